"""A hand-made 16-row extract with fully known warehouse and report output.

The rows are made up for the test.  They cover repeats that merge, one
VIN with conflicting rows, a zero range, one ZIP in two counties, NULL
make, model, ZIP and fuel type, a ZIP with a lost leading zero, a NULL VIN
that fans out over two regions, and a quoted field with a comma.
"""

from __future__ import annotations

import datetime as dt

import pytest
from evstar.plans.warehouse import build_warehouse
from evstar.sources.csv import csv_scan

GOLDEN_CSV = '''VIN (1-10),County,City,State,Postal Code,Model Year,Make,Model,Electric Vehicle Type,CAFV Eligibility,Electric Range,Base MSRP,Legislative District,DOL Vehicle ID,Vehicle Location,Electric Utility,Census Tract 2020
AAAAAAAAA1,King,Seattle,WA,98101,2020,TESLA,MODEL 3,BEV,Eligible,266,0,43,1,POINT (-122.3 47.6),U1,53033008100
AAAAAAAAA1,King,Seattle,WA,98101,2020,TESLA,MODEL 3,BEV,Eligible,266,0,43,2,,U1,
AAAAAAAAA1,Pierce,Tacoma,WA,98402,2020,TESLA,MODEL 3,BEV,Eligible,266,0,27,3,,U2,
AAAAAAAAA2,King,Seattle,WA,98101,2023,TESLA,MODEL Y,BEV,Unknown,0,0,43,4,,U1,
AAAAAAAAA3,Pierce,Tacoma,WA,98402,2018,TESLA,MODEL 3,BEV,Eligible,215,0,27,5,,U2,
BBBBBBBBB1,King,Bothell,WA,98011,2019,NISSAN,LEAF,BEV,Eligible,150,0,1,6,,U3,
BBBBBBBBB2,Snohomish,Bothell,WA,98011,2013,NISSAN,LEAF,BEV,Eligible,75,0,1,7,,U3,
CCCCCCCCC1,,,BC,,2021,KIA,NIRO,PHEV,No,26,0,,8,,,
DDDDDDDDD1,Middlesex,Bedford,MA,01730,2011,TH!NK,CITY,BEV,Eligible,100,0,,9,,,
EEEEEEEEE1,King,Seattle,WA,98101,2022,,GHOST,BEV,Unknown,,,43,10,,U1,
FFFFFFFFF1,King,Seattle,WA,98101,2022,FORD,N/A,PHEV,No,21,0,43,11,,U1,
GGGGGGGGG1,King,Seattle,WA,98101,2022,FORD,ESCAPE,,Eligible,38,0,43,12,,U1,
,King,Bothell,WA,98011,2017,VOLVO,XC90,PHEV,No,13,0,1,13,,U3,
HHHHHHHHH1,,Yakima,WA,98901,2024,RIVIAN,CITY,BEV,Unknown,0,0,14,14,,"POWER, ""EAST"" INC",
BBBBBBBBB3,Pierce,Tacoma,WA,98402,2015,NISSAN,LEAF,BEV,Eligible,84,0,27,15,,U2,
BBBBBBBBB4,Pierce,Tacoma,WA,98402,2015,NISSAN,LEAF,BEV,Eligible,84,0,27,16,,U2,
'''

FACT = [
    (1, "AAAAAAAAA1", 2020, 266, "U1", 5, 5, 4, 1),
    (2, "AAAAAAAAA2", 2023, None, "U1", 5, 6, 4, 1),
    (3, "AAAAAAAAA3", 2018, 215, "U2", 5, 5, 5, 1),
    (4, "BBBBBBBBB1", 2019, 150, "U3", 3, 3, 2, 1),
    (5, "BBBBBBBBB2", 2013, 75, "U3", 3, 3, 2, 1),
    (6, "BBBBBBBBB3", 2015, 84, "U2", 3, 3, 5, 1),
    (7, "BBBBBBBBB4", 2015, 84, "U2", 3, 3, 5, 1),
    (8, "DDDDDDDDD1", 2011, 100, None, 6, 7, 1, 1),
    (9, "HHHHHHHHH1", 2024, None, 'POWER, "EAST" INC', 4, 4, 6, 1),
    (10, None, 2017, 13, "U3", 7, 8, 2, 2),
    (11, None, 2017, 13, "U3", 7, 8, 3, 2),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "extract.csv"
    path.write_text(GOLDEN_CSV)
    staging = csv_scan(spark, str(path), source_headers=True)
    return build_warehouse(staging, "2025-01-01")


def test_dimensions(golden):
    assert [tuple(r) for r in golden.makes.orderBy("make_id").collect()] == [
        (1, "FORD"), (2, "KIA"), (3, "NISSAN"), (4, "RIVIAN"), (5, "TESLA"), (6, "TH!NK"), (7, "VOLVO")]
    assert [tuple(r) for r in golden.models.orderBy("model_id").collect()] == [
        (1, 1, "ESCAPE"), (2, 2, "NIRO"), (3, 3, "LEAF"), (4, 4, "CITY"), (5, 5, "MODEL 3"),
        (6, 5, "MODEL Y"), (7, 6, "CITY"), (8, 7, "XC90")]
    assert [tuple(r) for r in golden.regions.orderBy("region_id").collect()] == [
        (1, "Bedford", "Middlesex", "1730", "MA"), (2, "Bothell", "King", "98011", "WA"),
        (3, "Bothell", "Snohomish", "98011", "WA"), (4, "Seattle", "King", "98101", "WA"),
        (5, "Tacoma", "Pierce", "98402", "WA"), (6, "Yakima", None, "98901", "WA"),
        (7, None, None, None, "BC")]
    assert [tuple(r) for r in golden.vehicle_types.orderBy("type_id").collect()] == [
        (1, "BEV", None), (2, "PHEV", None), (3, None, None)]


def test_fact(golden):
    rows = golden.electric_vehicles.orderBy("vehicle_id").collect()
    assert {r["registration_date"] for r in rows} == {dt.date(2025, 1, 1)}
    got = [(r["vehicle_id"], r["vin"], r["model_year"], r["electric_range"], r["electric_utility"],
            r["make_id"], r["model_id"], r["region_id"], r["type_id"]) for r in rows]
    assert got == FACT
