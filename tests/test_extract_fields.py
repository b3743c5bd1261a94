"""Hand-made extract lines: field splitting, numbers, files without a header, and the load from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from evstar.functions import split_csv_fields
from evstar.plans import extracts, load
from evstar.schema import SOURCE_HEADERS

LONG = "x" * 100_000


@pytest.mark.parametrize("line, fields", [
    (",King,Seattle", ["", "King", "Seattle"]),
    ("a,,", ["a", "", ""]),
    ('ab"c,d', ['ab"c', "d"]),
    ('"a, ""b""",c', ['a, "b"', "c"]),
    (f'"{LONG}",z', [LONG, "z"]),
    ('x,"cut, short', ["x", "cut, short"]),
    ('"",b', ["", "b"]),
])
def test_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_csv_fields(F.col("line"))).first()
    assert row[0] == fields


HEADERS = list(SOURCE_HEADERS)
ROW = {"VIN (1-10)": "VIN0000001", "County": "King", "City": "Seattle", "State": "WA", "Postal Code": "98101",
       "Model Year": "2020", "Make": "TESLA", "Model": "MODEL 3", "Electric Vehicle Type": "BEV",
       "Electric Range": "220", "Electric Utility": "CITY", "DOL Vehicle ID": "1"}


def _line(**changed) -> str:
    row = ROW | {k.replace("_", " "): v for k, v in changed.items()}
    return ",".join(row.get(h, "") for h in HEADERS)


def _lines(spark, files: dict[str, list[str]], first: int = 1):
    rows = [(name, i, line, dt.datetime(2025, 1, 1)) for name, lines in files.items()
            for i, line in enumerate(lines, first)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp")


@pytest.mark.parametrize("text, good", [("200", True), ("2.5e2", True), ("200d", False), ("200f", False),
                                        ("0x1p3", False), ("NaN2", False)])
def test_only_decimal_numbers_are_numbers(spark, text, good):
    lines = _lines(spark, {"ev_20250101.csv": [",".join(HEADERS), _line(Electric_Range=text)]})
    assert extracts.parse_extract_lines(lines).count() == good
    assert extracts.quarantine_extract_lines(lines).count() == (not good)


def test_large_ids_stay_exact(spark):
    lines = _lines(spark, {"ev_20250101.csv": [",".join(HEADERS), _line(DOL_Vehicle_ID="9007199254740993")]})
    assert extracts.parse_extract_lines(lines).first()["dolvehicleid"] == 9007199254740993


def test_a_file_without_its_first_line_is_quarantined(spark):
    lines = _lines(spark, {"ev_20250101.csv": [_line(), _line()]}, first=2)
    assert extracts.parse_extract_lines(lines).count() == 0
    assert [r["reason"] for r in extracts.quarantine_extract_lines(lines).collect()] == ["missing_header"] * 2
