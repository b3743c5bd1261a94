"""Near duplicates by MinHash coordinates against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from evstar.llm import coordinates

DOCS = "doc_id long, text string, component_id string"


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows: list[tuple], per_cent: int = 85) -> dict:
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= per_cent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """A large group of edited copies, chains of edits, shared passages, copies and odd texts."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    text = lambda n: [word() for _ in range(n)]
    edited = lambda words, n: [word() if i in set(draw.sample(range(len(words)), n)) else w
                               for i, w in enumerate(words)]
    base, shared, chain = text(150), text(60), text(120)
    texts = [" ".join(edited(base, draw.randint(1, 6))) for _ in range(150)] + [" ".join(base)]
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = edited(chain, 1)
    texts += [" ".join(text(draw.randint(3, 80)) + shared + text(draw.randint(3, 80))) for _ in range(40)]
    texts += [texts[0], texts[5].upper(), texts[160] + " \x00", "one two", "One\ttwo ", "one", "é É", "é é",
              None, "", None, " \n", "a b c d e", "a b c d e f", " ".join(text(20_000)), "a\x1cb c"]
    texts.append(texts[-2] + " more")
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(i * 2, t, "x") for i, t in zip(order, texts)]


def found(df) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_components_equal_those_of_all_pairs(spark, rows):
    result = coordinates.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert found(result) == all_pairs(rows)


def test_a_lower_threshold_links_more(spark, rows):
    assert found(coordinates.near_duplicates(spark.createDataFrame(rows, DOCS), per_cent=70)) == all_pairs(rows, 70)


def test_null_and_repeated_ids(spark):
    text = "a text of seven words in all"
    rows = [(None, text, None), (4, text, None), (4, text, None), (None, "alone in its own component here", None),
            (None, None, None)]
    result = sorted(map(tuple, coordinates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()), key=str)
    assert result == sorted([(None, 3, 4, False), (4, 3, 4, True), (4, 3, 4, True), (None, 2, None, True),
                             (None, 0, None, True)], key=str)


def test_no_rows(spark):
    assert coordinates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_few_pairs_at_the_threshold_have_too_few_collisions():
    assert coordinates.least_collisions(100) == coordinates.COORDINATES
    assert 30 < coordinates.least_collisions(85) < 0.85 * coordinates.COORDINATES
