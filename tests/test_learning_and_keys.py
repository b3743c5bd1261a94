"""Dense ids against a brute-force numbering, and the learned jobs' held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from evstar.operators.keys import dense_ids_by_group
from evstar.plans import learning
from evstar.plans.warehouse import build_warehouse
from evstar.sources.tables import read_staging


def test_dense_ids_by_group_match_brute_force(spark):
    # odd rows: NULL group, NULL order values, one hot group holding most rows
    rows = [("hot", i % 7, None if i % 5 == 0 else f"x{i:03d}") for i in range(300)]
    rows += [(None, 1, "a"), (None, None, "b"), ("cold", 2, None), ("cold", None, "c")]
    df = spark.createDataFrame(rows, "g string, k int, t string").repartition(7)
    numbered, counts = dense_ids_by_group(df, "g", [F.col("k").asc_nulls_last(), F.col("t").asc_nulls_last()],
                                          "id", start=1)
    got = sorted(((r["g"] or "", r["k"], r["t"], r["id"]) for r in numbered.collect()), key=str)

    def key(r):
        return ((r[1] is None, r[1] or 0), (r[2] is None, r[2] or ""))
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=key)
        expected += [(g or "", r[1], r[2], i + 1) for i, r in enumerate(members)]
    assert got == sorted(expected, key=str)
    assert counts["hot"] == 300 and counts["cold"] == 2 and counts[None] == 2


def test_range_imputation_holdout_error(spark, data_root):
    fact = build_warehouse(read_staging(spark, f"{data_root}/sf0.01")).electric_vehicles
    r = learning.range_holdout_error(fact).first()
    assert r["rows"] > 0 and r["mae"] <= 0.1 * r["mean_range"]
    pred = learning.impute_electric_range(fact)
    assert pred.where(F.col("predicted_range") < 0).count() == 0
    assert pred.count() == fact.where(F.col("electric_range").isNull()).count()


def test_eligibility_holdout_accuracy(spark, data_root):
    r = learning.eligibility_holdout_accuracy(read_staging(spark, f"{data_root}/sf0.01")).first()
    assert r["rows"] > 0 and r["accuracy"] >= 0.95


def test_location_clusters_cover_every_located_vehicle(spark, table_dir):
    from evstar.plans.staging_reports import vehicle_location_points
    points = vehicle_location_points(read_staging(spark, table_dir))
    clusters = learning.location_clusters(points, k=4).collect()
    located = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).count()
    assert sum(r["vehicles"] for r in clusters) == located
    assert len(clusters) <= 4
