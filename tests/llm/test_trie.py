"""The trie of conversation beginnings against a dictionary of all beginnings; all turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from evstar.llm import jobs, trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain(convs: dict[int, list[tuple]]) -> list[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in nodes}
    saved = {n: (len(c) - 1) * len(n[-1][1]) if n else 0 for n, c in nodes.items()}
    ends = {n: ",".join(str(c) for c in sorted(cs) if len(convs[c]) == len(n)) for n, cs in nodes.items()}
    return sorted(((min(cs), len(n), min(nodes[n[:-1]]) if n else None, len(cs), len(children[n]),
                    sum(not children[m] for m in below[n]), sum(saved[m] for m in below[n]),
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n, cs in nodes.items()), key=str)


@pytest.fixture(scope="module")
def convs() -> dict[int, list[tuple]]:
    """A third share one whole conversation, many a long beginning; some have no turns."""
    draw = random.Random(2)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "é\n", "bb", "a b c"]))
    common, start = [turn() for _ in range(4)], [turn() for _ in range(9)]
    kinds = [lambda: common, lambda: start + [turn() for _ in range(draw.randint(0, 3))],
             lambda: [turn() for _ in range(draw.randint(0, 4))]]
    return {i - 60: list(draw.choice(kinds)()) for i in range(400)}


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_trie_equals_a_dictionary_of_all_beginnings(spark, convs, ranges):
    rows = [(c, i, *t, "x") for c, turns in convs.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3),
                                 spark.createDataFrame([(c,) for c in convs], "conv_id long"))
        assert sorted(map(tuple, found.collect()), key=str) == plain(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_beginnings_deeper_than_splitters_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(trie, "DEEPEST", 2)
    convs = {c: [("user", "same")] * 5 + [("user", str(c % 7))] for c in range(300)}
    rows = [(c, i, *t, "x") for c, turns in convs.items() for i, t in enumerate(turns)]
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, found.collect()), key=str) == plain(convs)


def test_blocks_of_ids_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(trie, "_BLOCK", 3)
    found = trie._Range({b"": 0})
    for c in range(8):
        found.add(b"", [], c, 0)
    found.close(0)
    assert ",".join(r[-1] for r in found.done if r[-1]) == "0,1,2,3,4,5,6,7"


def test_nulls_repeated_turns_and_no_rows(spark, tmp_path):
    rows = [(1, None, "user", None, None), (1, 0, None, "b", None), (1, 0, None, "a", None), (1, 0, None, "a", None),
            (None, 0, "user", "lost", None)]
    spark.createDataFrame(rows, TURNS).write.parquet(str(tmp_path / "conversations.parquet"))
    expected = plain({1: [("user", ""), ("", "a"), ("", "a"), ("", "b")]})
    assert sorted(map(tuple, jobs.conversation_beginnings(spark, str(tmp_path)).collect()), key=str) == expected
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
