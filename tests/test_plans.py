"""Plan shape of the main jobs: no Python in the row path, no cartesian product, pruned scans."""

from __future__ import annotations

import pytest

from evstar import jobs
from evstar.plans.siting import vehicles_by_place

JOBS = ["fact_vehicles", "report_top_makes", "report_avg_range_by_make", "make_share_by_county",
        "utility_vehicle_counts", "geography_rollup", "vin_conflicts", "upsert_registrations",
        "parse_extract_lines", "latest_extract_rows", "column_profile"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.report_by_model_year(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema" in plan
    assert "basemsrp" not in plan and "censustract" not in plan


def test_copies_are_counted_after_the_shuffle(spark, table_dir):
    counted = jobs.staging_duplicate_rows(spark, table_dir)
    before_shuffle = _plan(counted).split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle


def test_a_location_is_matched_once_per_coordinate(spark, table_dir):
    points = jobs.vehicle_location_points(spark, table_dir).where("lon IS NOT NULL AND lat IS NOT NULL")
    assert 1 <= _plan(points).count("regexp_extract(") <= 4
    assert "Aggregate" not in _plan(points).split("Exchange")[-1]


def test_a_vehicle_makes_two_rows_per_row_of_places(spark):
    one = spark.createDataFrame([(-122.3, 47.6, 1)], "lon double, lat double, n long")
    served = vehicles_by_place(one, 5.0)
    assert served.count() > 90
    # only the starts and ends of runs are shuffled, not each place
    plan = _plan(served)
    assert plan.index("explode(sequence") < plan.index("Window") < plan.index("Exchange")
