"""A failed refresh changes nothing; long chains and many categories are no limits; plans stay lean."""

from __future__ import annotations

import pytest

from evstar import jobs
from evstar.plans import learning, load


def test_one_long_chain_is_one_component(spark):
    regions = [(f"{z:05d}", f"county {c:02d}") for z in range(40) for c in (z, z + 1)]
    found = learning.zip_county_components(spark.createDataFrame(regions, "zipcode string, county string")).collect()
    assert {(r["component"], r["zips"], r["counties"]) for r in found} == {("00000", 40, 41)}


def test_more_fuel_types_than_default_bins(spark):
    rows = [(i, f"fuel {i % 40}", None if i > 400 else ("yes", "no")[i % 2], 100.0, 2020, 0.0) for i in range(440)]
    staging = spark.createDataFrame(rows, "dolvehicleid long, electricvehicletype string, cafv_eligibility string, "
                                          "electricrange double, modelyear long, basemsrp double")
    assert learning.predict_cafv_eligibility(staging).count() == 39


def test_fact_reduces_rows_before_the_region_lookup(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs._fact(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan") == 2 and plan.count("SortMergeJoin") == 1
    assert "HashAggregate" in plan[plan.index("SortMergeJoin"):]
