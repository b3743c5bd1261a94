"""Repaired snapshots: rows worked out by hand, laws, and a plain vote on the stored tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from helpers import rows_of

from evstar import jobs
from evstar.plans.repair import REPAIRED, repair_staging
from evstar.plans.updates import snapshot_vehicles
from evstar.schema import REGISTRATION_NAMES, STAGING_NAMES, STAGING_SCHEMA
from evstar.sources.tables import read_staging


def snapshot(spark, rows: list[tuple]):
    """Rows (dolvehicleid, vin, make, model, electricvehicletype), all made up."""
    columns = ("dolvehicleid", "vin", *REPAIRED)
    filled = [dict.fromkeys(STAGING_NAMES) | dict(zip(columns, r)) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in STAGING_SCHEMA.names) for r in filled], STAGING_SCHEMA)


def test_gaps_take_the_usual_value_of_the_vin(spark):
    rows = [
        (1, "A", " tesla ", "MODEL  3", "BEV"), (1, "A", " tesla ", "MODEL  3", "BEV"), (2, "A", "TESLA", None, "bev "),
        (3, "A", "BMW", "I3", None), (4, "A", None, "  ", None), (5, "A", "BMW", "I3", "BEV"),
        (6, "B", None, None, None), (7, None, None, "I3", "BEV"), (8, "a", "KIA", "EV6", "BEV"),
    ]
    found = {r["dolvehicleid"]: (r["make"], r["model"], r["electricvehicletype"], r["filled"])
             for r in repair_staging(snapshot(spark, rows)).collect()}
    assert found == {
        1: ("TESLA", "MODEL 3", "BEV", []), 2: ("TESLA", "I3", "BEV", ["model"]),
        3: ("BMW", "I3", "BEV", ["electricvehicletype"]),
        # two vehicles each say BMW and TESLA: the smaller text wins
        4: ("BMW", "I3", "BEV", ["make", "model", "electricvehicletype"]), 5: ("BMW", "I3", "BEV", []),
        6: (None, None, None, []), 7: (None, "I3", "BEV", []), 8: ("KIA", "EV6", "BEV", [])}


def test_repair_equals_a_plain_vote_and_is_stable(spark, table_dir):
    normal = lambda t: re.sub(r"\s+", " ", t.strip()).upper() or None if t else None
    vehicles = {r["dolvehicleid"]: r.asDict() for r in read_staging(spark, table_dir).collect()}
    votes = defaultdict(Counter)
    for v in vehicles.values():
        for c in REPAIRED:
            v[c] = normal(v[c])
            if v["vin"] is not None and v[c] is not None:
                votes[v["vin"], c][v[c]] += 1
    expected = {}
    for i, v in vehicles.items():
        filled = [c for c in REPAIRED if v[c] is None and votes[v["vin"], c]]
        new = {c: min(votes[v["vin"], c].items(), key=lambda x: (-x[1], x[0].encode()))[0] for c in filled}
        expected[i] = (*[(v | new)[c] for c in REGISTRATION_NAMES], filled)
    repaired = jobs.repair_staging(spark, table_dir)
    assert {r["dolvehicleid"]: tuple(r) for r in repaired.collect()} == expected
    again = repair_staging(repaired.select(*STAGING_NAMES))
    assert rows_of(again.drop("filled")) == rows_of(repaired.drop("filled"))


def test_input_is_not_sorted_before_it_is_shuffled(spark, table_dir):
    plan = snapshot_vehicles(jobs._staging(spark, table_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
