"""Misspelt names against all pairs by edit distance, and span estimates against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F
from test_repair import snapshot

from evstar import jobs
from evstar.plans import spans, updates
from evstar.plans.names import misspelt_names
from evstar.plans.repair import with_normal_names
from evstar.sources.tables import read_staging, read_updates

SPANS = [(dt.date(2026, 1, 1), dt.date(2026, 1, 31)), (dt.date(2026, 2, 10), dt.date(2026, 2, 16)),
         (dt.date(2026, 1, 1), dt.date(2026, 3, 31))]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(staging) -> list[tuple]:
    vehicles = {r["dolvehicleid"]: r for r in with_normal_names(staging).collect()}
    names = defaultdict(lambda: defaultdict(list))
    for r in vehicles.values():
        if r["make"]:
            names["make", None][r["make"]].append(r["vin"])
            if r["model"]:
                names["model", r["make"]][r["model"]].append(r["vin"])
    found = []
    for (kind, make), known in names.items():
        for suspect, vins in known.items():
            for likely, others in known.items():
                rarer = (len(vins), [-ord(c) for c in suspect] + [1]) < (len(others), [-ord(c) for c in likely] + [1])
                if one_edit(suspect, likely) and rarer:
                    found.append((kind, make, suspect, likely, len(vins), len(others),
                                  len((set(vins) & set(others)) - {None})))
    return sorted(found, key=str)


def test_misspelt_names_equal_all_pairs_on_tables(spark, table_dir):
    assert sorted(map(tuple, jobs.misspelt_names(spark, table_dir).collect()), key=str) == \
        all_pairs(read_staging(spark, table_dir))


def test_misspelt_names_made_up(spark):
    made_up = [("A", "TESLA", "MODEL 3"), ("A", "TESLA", "MODEL Y"), ("A", "TESLA", "MODEL"), ("A", "TESLA ", "MODEL  3"),
               ("A", "TELSA", "MODEL 3"), ("A", "TESL", "X"), ("B", "TESLAA", "x"), ("B", "tesla", "MODEL3"),
               (None, "É", "E"), (None, "E", "É"), (None, "EE", None), ("C", None, "MODEL 4"), ("C", "KIA", "AAB"),
               ("C", "KIA", "AB"), ("C", "KIA", "ABB")]
    staging = snapshot(spark, [(i, *row, "BEV") for i, row in enumerate(made_up)])
    found = sorted(map(tuple, misspelt_names(staging).collect()), key=str)
    assert found == all_pairs(staging)
    assert ("make", None, "TESL", "TESLA", 1, 5, 1) in found and not any("TELSA" in r for r in found)


def exact(feed, first, last) -> dict:
    found = defaultdict(list)
    for m in updates.valid_messages(feed).where("op = 'U'").collect():
        if first <= m["changed_at"].date() <= last:
            found[m["county"]].append(m["dolvehicleid"])
    return found


def test_estimates_are_near_and_exact_when_few(spark, data_root, table_dir):
    for folder in (table_dir, f"{data_root}/sf0.1"):
        found = defaultdict(dict)
        for r in jobs.changed_vehicles_by_span(spark, folder, SPANS).collect():
            found[r["from_day"], r["to_day"]][r["county"]] = (r["messages"], r["est_vehicles"])
        for span in SPANS:
            counties = exact(read_updates(spark, folder), *span)
            assert found[span].keys() == counties.keys()
            for county, vehicles in counties.items():
                messages, estimate = found[span][county]
                true = len(set(vehicles))
                assert messages == len(vehicles)
                assert estimate == true if true < 100 else abs(estimate - true) <= 0.05 * true


def test_estimates_stay_near_for_many_vehicles_over_many_days(spark):
    rows = (spark.range(400_000).select(
        F.date_add(F.lit(SPANS[0][0]), (F.col("id") % 10).cast("int")).alias("day"), F.lit("King").alias("county"),
        (F.col("id") % 123_457).alias("vehicle")).groupBy("day", "county")
        .agg(F.count("*").alias("messages"), F.hll_sketch_agg("vehicle", spans.SKETCH_SIZE).alias("vehicles")))
    found = spans.changed_vehicles(rows, SPANS[:1]).first()
    assert found["messages"] == 400_000 and abs(found["est_vehicles"] - 123_457) < 0.05 * 123_457
