"""Extract-line parsing against a line-by-line parser written with the csv module."""

from __future__ import annotations

import csv
import math

import pyarrow.parquet as pq

from evstar import jobs
from evstar.schema import MISSING_TOKENS, REQUIRED_HEADERS, SOURCE_HEADERS, STAGING_COLUMNS
from pyspark.sql import types as T


def _clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def _fields(line: str) -> list[str]:
    return next(csv.reader([line], strict=False)) if line else []


def _number(text, dtype):
    try:
        v = float(text.strip())
    except ValueError:
        return None, True
    if math.isinf(v) and text.strip().lower() not in ("infinity", "-infinity", "+infinity"):
        return None, True
    if isinstance(dtype, T.LongType):
        if v != math.floor(v):
            return None, True
        return int(v), False
    return v, False


def brute_force(folder: str):
    rows = pq.read_table(f"{folder}/extract_lines.parquet").to_pylist()
    files: dict[str, list[dict]] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    parsed, rejected = [], []
    for name, lines in files.items():
        header_line = next((r for r in lines if r["line_no"] == 1), None)
        header = _fields(_clean(header_line["line"])) if header_line else []
        accepted = all(h in header for h in REQUIRED_HEADERS)
        pos = {SOURCE_HEADERS[h]: i for i, h in reversed(list(enumerate(header))) if h in SOURCE_HEADERS}
        for r in lines:
            text = _clean(r["line"])
            if text == "":
                continue
            if not accepted:
                rejected.append((name, r["line_no"], "missing_header"))
                continue
            if r["line_no"] == 1:
                continue
            f = _fields(text)
            if len(f) > len(header):
                rejected.append((name, r["line_no"], "too_many_fields"))
                continue
            out, bad = [name, r["line_no"]], False
            for col, dtype in STAGING_COLUMNS:
                i = pos.get(col)
                value = f[i] if i is not None and i < len(f) else None
                if value in MISSING_TOKENS:
                    value = None
                if value is not None and not isinstance(dtype, T.StringType):
                    value, broken = _number(value, dtype)
                    bad = bad or broken
                out.append(value)
            if bad:
                rejected.append((name, r["line_no"], "bad_number"))
            else:
                parsed.append(tuple(out))
    return parsed, rejected


def _key(r):
    return tuple(str(x) for x in r)


def test_parse_and_quarantine_match_line_parser(spark, table_dir):
    parsed, rejected = brute_force(table_dir)
    got = sorted((tuple(r) for r in jobs.parse_extract_lines(spark, table_dir).collect()), key=_key)
    assert got == sorted(parsed, key=_key)
    got_q = sorted((r["file_name"], r["line_no"], r["reason"])
                   for r in jobs.quarantine_extract_lines(spark, table_dir).collect())
    assert got_q == sorted(rejected)


def _latest(folder: str):
    import datetime as dt
    import re
    parsed, _ = brute_force(folder)
    landed = {r["file_name"]: r["landed_at"] for r in pq.read_table(f"{folder}/extract_lines.parquet").to_pylist()}
    names = [n for n, _ in STAGING_COLUMNS]
    best = {}
    for row in parsed:
        values = dict(zip(names, row[2:]))
        vid = values["dolvehicleid"]
        if vid is None:
            continue
        m = re.search(r"(\d{8})", row[0])
        day = dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        key = (day is not None, day or dt.date.min, landed[row[0]], row[0], row[1])
        if vid not in best or key > best[vid][0]:
            best[vid] = (key, day, row, values)
    return {vid: (day, row, values) for vid, (_, day, row, values) in best.items()}


def test_latest_rows_and_diff_match_brute_force(spark, table_dir):
    latest = _latest(table_dir)
    got = {r["dolvehicleid"]: r for r in jobs.latest_extract_rows(spark, table_dir).collect()}
    assert set(got) == set(latest)
    for vid, (day, row, values) in latest.items():
        g = got[vid]
        assert (g["extract_date"], g["file_name"], g["line_no"]) == (day, row[0], row[1])
        assert all(g[c] == v for c, v in values.items())
    snapshot = {}
    for r in pq.read_table(f"{table_dir}/stagingev.parquet").to_pylist():
        snapshot.setdefault(r["dolvehicleid"], r)
    compared = [n for n, _ in STAGING_COLUMNS if n != "dolvehicleid"]
    diff = {r["dolvehicleid"]: (r["status"], r["changed_columns"])
            for r in jobs.extract_vs_snapshot_diff(spark, table_dir).collect()}
    for vid, (_, _, values) in latest.items():
        snap = snapshot.get(vid)
        if snap is None:
            assert diff[vid] == ("unknown", None)
            continue
        changed = [c for c in compared if values[c] != snap[c]]
        assert diff[vid] == ("changed" if changed else "same", changed)
