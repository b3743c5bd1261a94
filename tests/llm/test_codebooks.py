"""Vector codes against the same rounds with all distances taken; all vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from evstar.llm import codebooks, jobs

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain(rows: list[tuple], entries: int = 256, rounds: int = 4) -> tuple[dict, str]:
    """Codes and errors by Python integers, and the codebooks' digest."""
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, *_ in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(whole.values()))) // 4
    cut = {i: [v[p * size:(p + 1) * size] for p in range(4)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        own = {i: [min(range(len(b)), key=lambda e: (far(v[p], b[e]), e)) for p, b in enumerate(books)]
               for i, v in cut.items()}
        if turn < rounds:
            for p, book in enumerate(books):
                for e in range(len(book)):
                    parts = [cut[i][p] for i in cut if own[i][p] == e]
                    if parts:
                        book[e] = [sum(c) // len(parts) for c in zip(*parts)]
    found = {i: (bytes(own[i]).hex(), sum(far(v[p], books[p][own[i][p]]) for p in range(4))) for i, v in cut.items()}
    return found, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clustered vectors with ties, copies, nulls and odd components."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 0.3) for _ in range(8)] for _ in range(30)]
    vectors = [[x + draw.gauss(0, 0.05) for x in draw.choice(centres)] for _ in range(700)]
    vectors += [vectors[3], vectors[3], [0.0] * 8, [0.5, -0.5] * 4, None, [], [1.0] * 7 + [None],
                [float("nan")] + [0.0] * 7, [float("-inf")] + [0.0] * 7, [90.0, -200.0] * 4]
    ids = list(range(-5, len(vectors) - 5))
    draw.shuffle(ids)
    return [(i, v, i % 3 or None, "x") for i, v in zip(ids, vectors)]


@pytest.mark.parametrize("entries", [256, 20, 1])
def test_codes_equal_those_from_all_distances(spark, rows, entries):
    expected, digest = plain(rows, entries)
    found = codebooks.encode(spark.createDataFrame(rows, VECTORS).repartition(3), entries=entries).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    assert len(found) == len(expected) and {r["codebooks_sha256"] for r in found} == {digest}


def test_bounds_settle_most_parts_and_lose_none():
    draw = np.random.default_rng(1)
    points, entries = draw.integers(-900, 900, (3000, 6)), draw.integers(-900, 900, (64, 6))
    part = codebooks._search_all(points, entries, 16)
    for _ in range(4):
        now = entries + draw.integers(-9, 10, entries.shape)
        moved = codebooks._up(np.sqrt(((now - entries) ** 2).sum(axis=1)))
        entries, part = now, codebooks.search(points, now, moved, part)
        assert (part["own"] == codebooks.squared_distances(points, entries).argmin(axis=1)).all()
        assert (part["depth"] == 0).mean() > 0.5


def test_large_components_have_exact_distances():
    points = np.array([[1 << 27, -(1 << 27)], [3, 4]])
    found = codebooks.squared_distances(points, np.array([[0, 0], [1, 1]]))
    assert found[0, 0] == 2 << 54 and found[1].tolist() == [25, 13]
    assert found[0, 1] == ((1 << 27) - 1) ** 2 + ((1 << 27) + 1) ** 2


def test_odd_lengths_missing_ids_and_no_rows(spark):
    rows = [(1, [0.1, 0.2, 0.3], None, None), (None, [0.1, 0.2, 0.3], 5, None), (2, [0.1], 5, None),
            (1, [0.1, 0.2, 0.3], 5, None)]
    found = codebooks.encode(spark.createDataFrame(rows, VECTORS), ("label",)).orderBy("vec_id", "label").collect()
    assert [(r["vec_id"], r["label"], r["error"]) for r in found] == [(None, 5, 0), (1, None, 0), (1, 5, 0)]
    assert codebooks.encode(spark.createDataFrame([], VECTORS)).count() == 0


def test_errors_are_summed_over_labels(spark, rows, tmp_path):
    spark.createDataFrame(rows, VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.encode_vectors(spark, str(tmp_path)).join(
        spark.createDataFrame(rows, VECTORS).select("vec_id", "label"), "vec_id").collect()
    totals = {}
    for r in found:
        totals[r["label"]] = totals.get(r["label"], 0) + r["error"]
    assert len(totals) == 3 and all(r["label_error"] == totals[r["label"]] for r in found)
