"""The extract audit and the as-of join against nested loops in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from evstar import jobs
from evstar.operators.asof import as_of_join
from evstar.plans import extracts
from evstar.plans.audit import COMPARED, audit_extracts
from evstar.schema import SOURCE_HEADERS, STAGING_COLUMNS
from evstar.sources.tables import read_extract_lines


def test_as_of_join_takes_the_latest_partner(spark):
    left = spark.createDataFrame([("a", 5, "x"), ("a", 1, "y"), ("a", None, "z"), ("b", 9, "x"), ("a", 5, "x")],
                                 "k string, t int, v string")
    right = spark.createDataFrame([("a", 2, 10), ("a", 5, 20), ("a", 6, 30), ("c", None, 40)], "k string, t int, n int")
    join = lambda r: sorted(((*row[:3], row["r"] and row["r"]["n"]) for row in as_of_join(
        left, r, ["k"], F.col("t"), F.col("t"), "r").collect()), key=str)
    assert join(right) == sorted([("a", 5, "x", 20), ("a", 5, "x", 20), ("a", 1, "y", None), ("a", None, "z", None),
                                  ("b", 9, "x", None)], key=str)
    always = spark.createDataFrame([("a", None, 1)], "k string, t int, n int")
    assert {r[-1] for r in join(always) if r[0] == "a" and r[1]} == {1}


def test_audit_equals_nested_loops(spark, table_dir):
    lines = read_extract_lines(spark, table_dir)
    mapped = {r["file_name"]: [c for c in COMPARED if r[extracts._idx(c)] > 0]
              for r in extracts.file_headers(lines).collect()}
    states = defaultdict(list)
    for r in jobs.vehicle_history(spark, table_dir).collect():
        states[r["dolvehicleid"]].append(r)
    expected = {}
    for r in extracts.parse_extract_lines(lines).collect():
        if r["dolvehicleid"] is None:
            continue
        day = dt.datetime.strptime(re.search(r"\d{8}", r["file_name"])[0], "%Y%m%d")
        begun = [s for s in states[r["dolvehicleid"]] if s["valid_from"] is None or s["valid_from"] <= day]
        differ = lambda s: [c for c in mapped[r["file_name"]] if r[c] != s[c]]
        holding = [s for s in begun if s["valid_to"] is None or s["valid_to"] > day]
        ended = [s["valid_to"] for s in begun if s not in holding and not differ(s)]
        changed = differ(holding[0]) if holding else None
        status = ("unknown" if not begun else "current" if changed == [] else "outdated" if ended else "different")
        expected[r["file_name"], r["line_no"]] = (
            r["dolvehicleid"], day.date(), status, max(ended) if status == "outdated" else None, changed)
    found = jobs.audit_extracts(spark, table_dir).collect()
    assert len(found) == len(expected)
    assert {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in found} == expected
    assert len({e[2] for e in expected.values()}) > 1


def test_statuses_worked_out_by_hand(spark):
    """One made-up vehicle that moved from King to Pierce on January 10 and was removed on January 20."""
    at = lambda day: dt.datetime(2026, 1, day)
    lines = [(f"ev_202601{day:02d}.csv", n, line, at(day)) for day in (5, 12, 25) for n, line in enumerate(
        [",".join(f'"{h}"' for h in SOURCE_HEADERS), *[
            ",".join({"dolvehicleid": i, "county": c}.get(SOURCE_HEADERS[h], "") for h in SOURCE_HEADERS)
            for i, c in (("1", "King"), ("1", "Pierce"), ("2", "King"))]], start=1)]
    kinds = dict(STAGING_COLUMNS)
    rest = [F.lit(None).cast(kinds[c]).alias(c) for c in COMPARED if c != "county"]
    history = spark.createDataFrame([(1, None, at(10), "King"), (1, at(10), at(20), "Pierce")],
                                    "dolvehicleid long, valid_from timestamp, valid_to timestamp, county string"
                                    ).select("*", *rest)
    found = audit_extracts(spark.createDataFrame(lines, "file_name string, line_no long, line string, "
                                                        "landed_at timestamp"), history)
    assert [(r["extract_date"].day, r["line_no"], r["status"], r["outdated_since"], r["changed_columns"])
            for r in found.orderBy("extract_date", "line_no").collect()] == [
        (5, 2, "current", None, []), (5, 3, "different", None, ["county"]), (5, 4, "unknown", None, None),
        (12, 2, "outdated", at(10), ["county"]), (12, 3, "current", None, []), (12, 4, "unknown", None, None),
        (25, 2, "outdated", at(10), None), (25, 3, "outdated", at(20), None), (25, 4, "unknown", None, None)]
