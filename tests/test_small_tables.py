"""Jobs over a small made-up snapshot, with results worked out by hand, and over tables without rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from evstar import jobs
from evstar.plans import analytics, extracts, learning, staging_reports
from evstar.schema import EXTRACT_LINES_SCHEMA, REQUIRED_HEADERS, STAGING_NAMES, STAGING_SCHEMA

VEHICLES = [
    # dolvehicleid, vin, make, model, county, electricrange
    (5, "T1", "TESLA", "MODEL 3", "King", 200.0), (3, "T2", "TESLA", "MODEL 3", "King", 300.0),
    (3, "T2", "TESLA", "MODEL 3", "King", 300.0), (9, "T1", "TESLA", "MODEL 3", "Pierce", 100.0),
    (1, "K1", "KIA", "NIRO", "King", 0.0), (7, None, "KIA", None, "King", 10.0),
]


@pytest.fixture(scope="module")
def snapshot(spark):
    fixed = {"city": "Town", "state": "WA", "zipcode": 98101.0, "modelyear": 2020, "electricvehicletype": "BEV"}
    rows = [dict.fromkeys(STAGING_NAMES) | fixed | dict(
        zip(("dolvehicleid", "vin", "make", "model", "county", "electricrange"), v)) for v in VEHICLES]
    return spark.createDataFrame([tuple(r[c] for c in STAGING_SCHEMA.names) for r in rows], STAGING_SCHEMA)


@pytest.fixture(scope="module")
def folder(snapshot, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("small")
    snapshot.write.parquet(str(path / "stagingev.parquet"))
    return str(path)


def test_appending_twice_doubles_every_row(spark, folder):
    found = jobs.staging_append(spark, folder)
    assert found.columns == STAGING_NAMES
    assert Counter(r["dolvehicleid"] for r in found.collect()) == {5: 2, 3: 4, 9: 2, 1: 2, 7: 2}


def test_profile_names_rows_and_columns(spark, folder):
    assert [tuple(r) for r in jobs.dataset_profile(spark, folder).collect()] == [(6, 17, STAGING_NAMES)]


def test_preview_has_the_first_rows_in_order(spark, folder):
    assert [r["dolvehicleid"] for r in jobs.preview_rows(spark, folder).collect()] == [1, 3, 3, 5, 7]
    assert [r["vin"] for r in jobs.preview_rows(spark, folder, n=2).collect()] == ["K1", "T2"]


def test_sql_over_the_warehouse(spark, folder):
    found = jobs.sql_query(spark, folder, "SELECT m.make_name, count(*), max(e.electric_range) FROM electric_vehicles e "
                                          "JOIN makes m USING (make_id) GROUP BY 1 ORDER BY 1")
    # of the two vehicles T1 the fact keeps the one with the smaller range; a range of 0 is unknown
    assert [tuple(r) for r in found.collect()] == [("KIA", 1, None), ("TESLA", 2, 300)]
    by_type = jobs.sql_query(spark, folder).collect()
    assert sorted(map(tuple, by_type)) == [("KIA", "BEV", 1, None), ("TESLA", "BEV", 2, 200.0)]


def test_estimates_on_tables_keep_their_bounds(spark, table_dir):
    fact = jobs.fact_dim_join(spark, table_dir).collect()
    by_county, by_make = defaultdict(list), defaultdict(list)
    for r in fact:
        by_county[r["county"]].append(r["vin"])
        if r["electric_range"] is not None:
            by_make[r["make_name"]].append(r["electric_range"])
    found = {r["county"]: tuple(r)[1:] for r in jobs.approx_distinct_vins_by_county(spark, table_dir).collect()}
    assert found.keys() == by_county.keys()
    for county, vins in by_county.items():
        exact = len(set(vins) - {None})
        assert found[county][0] == len(vins)
        assert found[county][1] == exact if exact < 100 else abs(found[county][1] - exact) <= 0.05 * exact
    quantiles = {r["make_name"]: tuple(r)[1:] for r in jobs.approx_range_quantiles_by_make(spark, table_dir).collect()}
    assert quantiles.keys() == by_make.keys()
    for make, ranges in by_make.items():
        n, ranges = len(ranges), sorted(ranges)
        at = lambda hundredths: ranges[min(n, max(1, -(-hundredths * n // 100))) - 1]
        assert quantiles[make][0] == n
        assert at(49) <= quantiles[make][1] <= at(51) and at(89) <= quantiles[make][2] <= at(91)


def test_frequent_vins_are_listed_with_their_rows(spark, table_dir):
    rows = Counter(r["vin"] for r in jobs._staging(spark, table_dir).collect() if r["vin"] is not None)
    found = {r["vin"]: r["est_rows"] for r in jobs.approx_top_vin_prefixes(spark, table_dir).collect()}
    total = sum(rows.values())
    assert {v for v, n in rows.items() if n >= 0.01 * total} <= found.keys()
    assert all(rows[v] == n >= 0.005 * total for v, n in found.items())


def test_headers_of_made_up_files(spark):
    landed = dt.datetime(2026, 1, 2)
    header = ",".join(f'"{h}"' for h in [*REQUIRED_HEADERS, "Colour"])
    lines = [("a.csv", 1, header, landed), ("a.csv", 2, "x", landed), ("a.csv", 3, "", landed),
             ("b.csv", 1, "﻿County,vin", landed), ("late.csv", 2, "x", landed)]
    found = {r["file_name"]: tuple(r)[1:] for r in extracts.header_mapping_report(
        spark.createDataFrame(lines, EXTRACT_LINES_SCHEMA)).collect()}
    required, n = sorted(REQUIRED_HEADERS), len(REQUIRED_HEADERS)
    assert found == {"a.csv": (landed, n + 1, n, ["Colour"], [], True, 1),
                     "b.csv": (landed, 2, 1, ["vin"], [h for h in required if h != "County"], False, 0),
                     "late.csv": (landed, 0, 0, [], required, False, 1)}


def test_tables_without_rows(spark, snapshot):
    none = snapshot.limit(0)
    profile = staging_reports.column_profile(none).orderBy("position").collect()
    assert [r["column_name"] for r in profile] == STAGING_NAMES
    assert all(tuple(r)[3:] == (0, 0, 0) for r in profile)
    fact = none.select("state", "county", "city")
    assert [tuple(r) for r in analytics.geography_rollup(fact).collect()] == [(0, None, None, None, 0)]
    assert learning.predict_cafv_eligibility(none).count() == 0
