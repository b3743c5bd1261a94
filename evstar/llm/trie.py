"""The trie of conversation beginnings: what shared first turns would save.

Conversations are sorted by their paths, one digest per turn, and cut into ranges at
sampled splitters.  Only a node on a splitter's path, the skeleton, can have
conversations in two ranges.  The skeleton is small and sent to every task; each range
then streams its sorted conversations and finishes all its other nodes alone.  For
skeleton nodes the ranges give partial sums, which are added up at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.session import scratch_path

#: Bytes of a turn's digest in a path.
TURN = 16
#: Splitters are cut to as many turns, so the skeleton has at most that many nodes per range.
DEEPEST = 256
#: Conversations sampled for each splitter.
SAMPLED = 16
#: Ids that a range writes together for a skeleton node's digest.
_BLOCK = 8192

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_FOUND = [("skeleton", pa.int32()), ("block", pa.int64()), ("parent", pa.int32()), ("conv_id", pa.int64()),
          ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
          ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("length", pa.int64()), ("ends", pa.string())]
_FOUND_COLUMNS = ("skeleton int, block long, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, "
                  "n_children long, n_leaves long, saved_tokens long, length long, ends string")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, lengths) per conversation: the digests of its turns, and their texts' code points.

    Turns stream through sorted; only digests of one conversation are held.  ``conversations``
    (conv_id) may name some without turns.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                        F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit("").alias("role"), F.lit("").alias("text"),
                                                     F.lit(False).alias("said")), allowMissingColumns=True)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path, lengths = None, bytearray(), []
        done: list[tuple] = []

        def finished() -> pa.RecordBatch:
            ids, all_paths, all_lengths = zip(*done) if done else ((), (), ())
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(all_paths, pa.binary()), pa.array(all_lengths, pa.binary())],
                names=["conv_id", "path", "lengths"])

        for batch in batches:
            for conv_id, role, text, said in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "said"))):
                if conv_id != current:
                    if current is not None:
                        done.append((current, bytes(path), np.array(lengths, dtype="<i8").tobytes()))
                    current, path, lengths = conv_id, bytearray(), []
                if said:
                    name = role.encode()
                    path += xxhash.xxh3_128_digest(b"%d:%b%b" % (len(name), name, text.encode()))
                    lengths.append(len(text))
            yield finished()
        if current is not None:
            done.append((current, bytes(path), np.array(lengths, dtype="<i8").tobytes()))
            yield finished()

    return (rows.where("conv_id IS NOT NULL").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(walked, "conv_id long, path binary, lengths binary"))


def splitters(found: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    """At most ``ranges`` - 1 pairs (path, conv_id) that cut the sorted conversations into even ranges."""
    sample = sorted((bytes(r["start"]), r["conv_id"]) for r in found.select(
        F.substring("path", 1, DEEPEST * TURN).alias("start"), "conv_id", F.xxhash64("conv_id").alias("drawn")
    ).orderBy("drawn", "conv_id").limit(ranges * SAMPLED).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def skeleton(cuts: list[tuple[bytes, int]]) -> tuple[dict[bytes, int], list[int]]:
    """The number of each node on the splitters' paths, and each number's parent; 0 is the root."""
    numbers, parents = {b"": 0}, [-1]
    for path, _ in cuts:
        for end in range(TURN, len(path) + 1, TURN):
            if path[:end] not in numbers:
                numbers[path[:end]] = len(parents)
                parents.append(numbers[path[:end - TURN]])
    return numbers, parents


class _Node:
    """An open node: sums over its conversations so far."""

    __slots__ = ("number", "length", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "ids", "children")

    def __init__(self, number: int | None, length: int):
        self.number, self.length = number, length
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends, self.ids = None, []
        self.children: list[list] = []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


class _Range:
    """Walks one range's sorted paths; rows that are complete gather in ``done``."""

    def __init__(self, numbers: dict[bytes, int]):
        self.numbers, self.path, self.open = numbers, b"", [_Node(0, 0)]
        self.done: list[tuple | list] = []
        self.blocks = 0

    def add(self, path: bytes, lengths: np.ndarray, conv_id: int, shard: int) -> None:
        depth, turns = 0, min(len(self.path), len(path))
        if path == self.path:
            depth = turns // TURN
        while depth * TURN < turns and self.path.startswith(path[depth * TURN:(depth + 1) * TURN], depth * TURN):
            depth += 1
        while len(self.open) > depth + 1:
            self.close(shard)
        for d in range(depth, len(path) // TURN):
            known = self.open[-1].number is not None
            self.open.append(_Node(self.numbers.get(path[:(d + 1) * TURN]) if known else None, int(lengths[d])))
        self.path, node = path, self.open[-1]
        node.add(conv_id, 1)
        if node.number is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ids.append(conv_id)
            if len(node.ids) == _BLOCK:
                self.write_ids(node, shard)

    def write_ids(self, node: _Node, shard: int) -> None:
        if node.ids:
            self.done.append((node.number, (shard << 32) + self.blocks, *[None] * 9, ",".join(map(str, node.ids))))
            self.blocks += 1
            node.ids = []

    def close(self, shard: int) -> None:
        node, depth = self.open.pop(), len(self.open)
        if node.number is not None:
            self.write_ids(node, shard)
            self.done.append((node.number, None, None, node.conv_id, depth, None, node.n_convs, node.n_children,
                              node.n_leaves, node.saved, node.length, None))
            return
        parent = self.open[-1]
        saved, leaves = node.saved + (node.n_convs - 1) * node.length, node.n_leaves or 1
        row = [None, None, parent.number, node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved,
               None, (node.ends or hashlib.sha256()).hexdigest()]
        for child in node.children:
            child[5] = node.conv_id
        self.done += node.children
        if parent.number is None:
            parent.children.append(row)
        else:
            self.done.append(row)
        parent.add(node.conv_id, node.n_convs)
        parent.n_children += 1
        parent.n_leaves += leaves
        parent.saved += saved

    def written(self) -> pa.RecordBatch:
        columns = zip(*self.done) if self.done else [()] * len(_FOUND)
        batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _FOUND)],
                                           names=[name for name, _ in _FOUND])
        self.done = []
        return batch


def _walked(found: DataFrame, cuts: list[tuple[bytes, int]], numbers: dict[bytes, int]) -> DataFrame:
    """The finished nodes of every range, and its partial sums and ids for skeleton nodes."""
    shared = found.sparkSession.sparkContext.broadcast((cuts, numbers))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [bisect_right(shared.value[0], key)
                  for key in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())],
                                             names=[*batch.schema.names, "shard"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, shard = _Range(shared.value[1]), None
        for batch in batches:
            for path, lengths, conv_id, shard in zip(*(batch[c].to_pylist()
                                                       for c in ("path", "lengths", "conv_id", "shard"))):
                state.add(path, np.frombuffer(lengths, dtype="<i8"), conv_id, shard)
            yield state.written()
        while state.open and shard is not None:
            state.close(shard)
        yield state.written()

    return (found.select("conv_id", "path", "lengths")
            .mapInArrow(placed, "conv_id long, path binary, lengths binary, shard int")
            .repartitionById(len(cuts) + 1, "shard").sortWithinPartitions("path", "conv_id")
            .mapInArrow(walk, _FOUND_COLUMNS))


def _digests(parts: DataFrame) -> dict[int, str]:
    """The digest of the ids that end at each skeleton node; ids stream through in order."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, rows = None, None, []
        for batch in batches:
            for number, ids in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
                if number != current:
                    if current is not None:
                        rows.append((current, state.hexdigest()))
                    current, state = number, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if current is not None:
            rows.append((current, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                          pa.array([r[1] for r in rows], pa.string())], names=["skeleton", "ends"])

    blocks = parts.where("block IS NOT NULL").select("skeleton", "block", "ends")
    return dict(map(tuple, blocks.repartition("skeleton").sortWithinPartitions("skeleton", "block")
                    .mapInArrow(digested, "skeleton int, ends string").collect()))


def _reduced(parts: DataFrame, parents: list[int]) -> list[tuple]:
    """The finished skeleton nodes, in the order of their numbers, from all ranges' partial sums."""
    sums = parts.where("skeleton IS NOT NULL AND block IS NULL").groupBy("skeleton").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.first("length"), F.first("depth")).collect()
    nodes = [list(r)[1:] for r in sorted(sums, key=lambda r: r["skeleton"])]
    for number in range(len(nodes) - 1, -1, -1):
        own = nodes[number]
        own[3] = own[3] or 1
        own[4] += (own[1] - 1) * own[5]
        if number:
            above = nodes[parents[number]]
            above[0] = own[0] if above[0] is None else min(above[0], own[0])
            above[1] += own[1]
            above[2] += 1
            above[3] += own[3]
            above[4] += own[4]
    digests, none = _digests(parts), hashlib.sha256().hexdigest()
    return [(n[0], n[6], nodes[parents[i]][0] if i else None, *n[1:5], digests.get(i, none))
            for i, n in enumerate(nodes)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the one without turns on.

    A node stands for the first ``depth`` turns (role, text) that its conversations share.
    conv_id is the smallest of them and parent_conv_id its parent's; n_convs counts them,
    n_children the ways they go on and n_leaves the ends below.  saved_tokens sums, over the
    node and all below, the code points of the last text times the conversations beyond the
    first.  ends_sha256 is the digest of the ids of conversations that end here.

    ``turns`` (conv_id, turn, role, text) are ordered by turn, nulls first, then role and text;
    repeated rows are repeated turns.  Null roles and texts count as empty, and rows without a
    conv_id belong to no conversation.  ``conversations`` (conv_id) may name some without turns,
    which belong to the root.  No conversations give no rows.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "paths")
    paths(turns, conversations).write.parquet(path)
    found = spark.read.parquet(path)
    cuts = splitters(found, int(spark.conf.get("spark.sql.shuffle.partitions")))
    numbers, parents = skeleton(cuts)
    part_path = scratch_path(spark, "trie")
    _walked(found, cuts, numbers).write.parquet(part_path)
    parts = spark.read.parquet(part_path)
    if parts.isEmpty():
        return spark.createDataFrame([], NODES)
    # the skeleton has at most DEEPEST nodes per range
    shared = _reduced(parts, parents)
    tops = spark.createDataFrame([(i, node[0]) for i, node in enumerate(shared)], "parent int, top long")
    own = (parts.where("skeleton IS NULL").join(F.broadcast(tops), "parent", "left")
           .withColumn("parent_conv_id", F.coalesce("top", "parent_conv_id")).withColumnRenamed("ends", "ends_sha256"))
    finished = spark.createDataFrame(shared, NODES)
    return own.select(*finished.columns).unionByName(finished)
