"""Removing passages that an earlier document already holds, by sorted suffixes.

A passage of ``LENGTH`` bytes is removed where it also starts in a document with a
smaller id.  To find them, suffixes are sorted and merged across machines:

1. Documents are packed into compressed blocks, which every later step reads.
2. Each passage is filed under its anchor, the run of ``GRAM`` bytes in it with the
   smallest hash.  Equal passages have equal anchors, and neighbouring passages mostly
   share one, so a text has few anchors.  Only anchors that several documents hold can
   lead to repeats; the others need no further work.
3. Every block sorts its suffixes under the remaining anchors and sends them as
   front-coded runs: each suffix as the length of the prefix it shares with the one
   before, and its rest.  Copies inside a block are sent once.
4. For each share of the anchors, one task merges the runs with a loser tree that
   keeps the common prefix of every loser with its winner, so no known prefix is
   compared again.  Passages under one anchor then stand together; each learns the
   smallest document that holds it.
5. The blocks receive these answers and cut their texts.

Suffixes are cut off after the last passage they stand for.  Passages are told apart by
a 64-bit hash within one task's anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.session import ensure_checkpoint_dir

LENGTH = 50
GRAM = 16
#: Text bytes of a block, about; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Blocks for each task that merges runs.
_BLOCKS_A_SHARE = 3
#: Passages that one suffix stands for, at most.
_WIDEST = 32
_AT_ONCE = 1 << 20
_NO_ID = np.iinfo(np.int64).max

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _B
    return x ^ x >> np.uint64(29)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def passage_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from each start on."""
    words = _words(data)
    out = np.zeros(len(starts), dtype=np.uint64)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        out = (out ^ words[starts + at]) * _A
        out ^= out >> np.uint64(31)
    return out


def anchored(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor: first start, number of passages, the anchor's hash.

    ``data`` holds texts of the given ``sizes`` one after another; no passage crosses from
    one to the next.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = _words(data)
    least = _mixed(words[:len(data) - GRAM + 1] * _A + words[8:len(data) - GRAM + 9] * _C)
    width, reach = LENGTH - GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    whole = text[:len(least)] == text[LENGTH - 1:]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    parts = -(-(ends - starts) // _WIDEST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * _WIDEST
    return starts, np.minimum(np.repeat(ends, parts) - starts, _WIDEST), _mixed(least[starts])


class Block:
    """The documents of one block in the order of their ids, with their anchored passages."""

    def __init__(self, packed: bytes):
        self.rows = pa.ipc.open_stream(packed).read_all().to_pandas()
        self.rows = self.rows.sort_values("doc_id", kind="stable", ignore_index=True)
        self.ids = self.rows["doc_id"].fillna(_NO_ID).to_numpy(dtype=np.int64)
        texts = [(t or "").encode() for t in self.rows.pop("text").array]
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.text = b"".join(texts)
        self.data = np.frombuffer(self.text, dtype=np.uint8)
        self.ends = np.cumsum(self.sizes)
        found = []
        cuts = np.flatnonzero(np.diff((self.ends - self.sizes) // _AT_ONCE, prepend=-1)).tolist() + [len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            begin = self.ends[a] - self.sizes[a]
            starts, counts, anchors = anchored(self.data[begin:self.ends[b - 1]], self.sizes[a:b])
            found.append((starts + begin, counts, anchors))
        self.starts, self.counts, self.anchors = (np.concatenate(x) for x in zip(*found))
        self.text_of = np.searchsorted(self.ends, self.starts, side="right")
        self.known, self.at = np.unique(self.anchors, return_inverse=True)

    def by_share(self, shares: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The known anchors' order by share and value, their shares and 32-bit values in that order."""
        share, value = self.known % np.uint64(shares), (self.known >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((value, share))
        return order, share[order].astype(np.int64), value[order]

    def suffixes(self, shares: int, told: dict[int, bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """The runs whose anchors several documents hold; their distinct suffixes, sorted.

        Returns the runs' positions, the suffixes with share and anchor in front, the
        index of each run's suffix, and the first document of each suffix.
        """
        order, share, _ = self.by_share(shares)
        bits = [np.unpackbits(np.frombuffer(told[s], np.uint8), count=n).astype(bool)
                for s, n in zip(*np.unique(share, return_counts=True))]
        shared = np.zeros(len(self.known), dtype=bool)
        if bits:
            shared[order] = np.concatenate(bits)
        first, last = np.full(len(self.known), len(self.sizes)), np.full(len(self.known), -1)
        np.minimum.at(first, self.at, self.text_of)
        np.maximum.at(last, self.at, self.text_of)
        runs = np.flatnonzero((shared | (first < last))[self.at])
        anchors = self.anchors[runs]
        front = np.empty(len(runs), dtype=[("share", ">u4"), ("anchor", ">u8")])
        front["share"], front["anchor"] = anchors % np.uint64(shares), anchors
        marks, text = front.tobytes(), self.text
        starts = self.starts[runs]
        ends = starts + self.counts[runs] + LENGTH - 1
        made = [marks[i:i + 12] + text[a:b] for i, a, b in
                zip(range(0, 12 * len(runs), 12), starts.tolist(), ends.tolist())]
        holders: dict[bytes, int] = {}
        for suffix, holder in zip(made, self.text_of[runs].tolist()):
            holders.setdefault(suffix, holder)
        ordered = sorted(holders)
        place = {s: i for i, s in enumerate(ordered)}
        return (runs, ordered, np.fromiter((place[s] for s in made), np.int64, len(made)),
                np.fromiter((holders[s] for s in ordered), np.int64, len(ordered)))


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes as shared prefix lengths, lengths and rests; none is longer than 255 bytes."""
    sizes = np.array([len(s) for s in suffixes], dtype=np.int64)
    columns = np.arange(sizes.max(initial=0))
    table = np.zeros((len(suffixes), len(columns)), dtype=np.uint8)
    table[columns < sizes[:, None]] = np.frombuffer(b"".join(suffixes), dtype=np.uint8)
    shared = np.zeros(len(suffixes), dtype=np.int64)
    differs = table[1:] != table[:-1]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), sizes[1:])
    shared = np.minimum(shared, sizes)
    shared[1:] = np.minimum(shared[1:], sizes[:-1])
    rests = table[(columns >= shared[:, None]) & (columns < sizes[:, None])]
    return shared.astype(np.uint8).tobytes(), sizes.astype(np.uint8).tobytes(), rests.tobytes()


def unfolded(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Each suffix of a front-coded run with the length of the prefix it shares with the one before."""
    last, at = b"", 0
    for common, size in zip(shared, sizes):
        end = at + size - common
        last = last[:common] + rests[at:end]
        at = end
        yield common, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(shared prefix length with the one before, run, suffix) of all runs in one order.

    A loser tree: every inner node keeps the run that lost there and the length of the
    prefix it shares with the winner.  Two runs compared to the same winner are told apart
    by these lengths; bytes are compared only from a common length on.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    end = (-1, b"")
    common, suffix = [-1] * leaves, [b""] * leaves
    for i, run in enumerate(runs):
        common[i], suffix[i] = next(run, end)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common length becomes the one with the winner."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        known = common[a]
        if known < 0:
            return a, b
        x, y = suffix[a], suffix[b]
        if x == y:
            common[b] = len(x)
            return a, b
        size = min(len(x), len(y))
        apart = int.from_bytes(x[known:size]) ^ int.from_bytes(y[known:size])
        length = size - (apart.bit_length() + 7) // 8
        if x > y:
            a, b = b, a
        common[b] = length
        return a, b

    losers, winners = [-1] * leaves, [-1] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while common[best] >= 0:
        yield common[best], best, suffix[best]
        common[best], suffix[best] = next(runs[best], end)
        node = (best + leaves) >> 1
        while node:
            other = losers[node]
            if common[other] < common[best]:
                pass
            elif common[other] > common[best]:
                losers[node], best = best, other
            else:
                best, losers[node] = play(best, other)
            node >>= 1


def earlier_holders(runs: pd.DataFrame) -> dict[int, tuple[list[int], list[int]]]:
    """Per block, its suffixes with passages that an earlier document holds, and which as bits."""
    found: dict[int, tuple[list[int], list[int]]] = {}
    blocks, first = runs["block"].tolist(), runs["first"].tolist()
    holders = [np.frombuffer(h, np.int64).tolist() for h in runs["holders"]]
    position = [0] * len(blocks)
    texts: list[bytes] = []
    holder: list[int] = []
    sent: list[tuple[int, int, int, int]] = []  # text, block, suffix, holder

    def resolve() -> None:
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        counts = sizes - LENGTH + 1
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = passage_hashes(np.frombuffer(b"".join(texts), np.uint8),
                                np.repeat(np.cumsum(sizes) - sizes, counts) + nth)
        own = np.repeat(np.array(holder), counts)
        order = np.argsort(hashes)
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        least = np.empty_like(own)
        least[order] = np.repeat(np.minimum.reduceat(own[order], new), np.diff(np.append(new, len(order))))
        bits = np.add.reduceat((least < own).astype(np.int64) << nth, np.cumsum(counts) - counts).tolist()
        every = ((1 << counts) - 1).tolist()
        for text, block, suffix, held in sent:
            mask = bits[text] if held == holder[text] else every[text]
            if mask:
                suffixes, masks = found.setdefault(block, ([], []))
                suffixes.append(suffix)
                masks.append(mask)
        texts.clear(), holder.clear(), sent.clear()

    last = b""
    for common, run, suffix in merged([unfolded(*r) for r in zip(runs["shared"], runs["sizes"], runs["rests"])]):
        if common < 12 and len(texts) > 50_000:
            resolve()
            last = b""
        held = holders[run][position[run]]
        if suffix != last:
            texts.append(suffix[12:])
            holder.append(held)
            last = suffix
        elif held < holder[-1]:
            holder[-1] = held
        sent.append((len(texts) - 1, blocks[run], first[run] + position[run], held))
        position[run] += 1
    if texts:
        resolve()
    return found


def _shorten(block: Block, shares: int, told: dict[int, bytes], suffixes: np.ndarray, masks: np.ndarray) -> pd.DataFrame:
    """The block's rows with what is left of their texts."""
    runs, ordered, which, holders = block.suffixes(shares, told)
    answer = np.zeros(len(ordered), dtype=np.int64)
    answer[suffixes] = masks
    starts, counts, held = block.starts[runs], block.counts[runs], block.text_of[runs]
    mask = np.where(block.ids[held] > block.ids[holders[which]], (1 << counts) - 1, answer[which])
    change = np.zeros(len(block.data) + 1, dtype=np.int32)
    for bit in range(_WIDEST):
        at = starts[(mask >> bit & 1).astype(bool)] + bit
        np.add.at(change, at, 1)
        np.add.at(change, at + LENGTH, -1)
    removed = np.cumsum(change[:-1]) > 0
    out, begin = [], 0
    for end in block.ends.tolist():
        gone = removed[begin:end]
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        kept = block.data[begin:end][~gone].tobytes() if spans else block.text[begin:end]
        out.append((end - begin, int(gone.sum()), spans, kept))
        begin = end
    return pd.concat([block.rows, pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)


def remove_repeats(docs: DataFrame, carried: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Every row of ``docs`` without the passages that documents with smaller ids hold.

    Returns doc_id, the ``carried`` columns, ``n_bytes`` of the text in UTF-8, ``n_removed``
    bytes in ``n_spans`` runs, and ``kept``, the bytes that are left, or with ``as_text`` a
    text without the characters that a cut has split.  Passages are looked for in the texts
    as they came.  A null text counts as empty, a null doc_id as larger than
    all others; rows with the same doc_id do not shorten each other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select("doc_id", "text", *carried)
    packed = rows.mapInArrow(_pack, "block long, packed binary").checkpoint()
    shares = packed.count() // _BLOCKS_A_SHARE + 1

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, data in zip(batch["block"], batch["packed"]):
                _, share, value = Block(data).by_share(shares)
                cuts = np.flatnonzero(np.diff(share, prepend=-1))
                parts = np.split(value, cuts[1:]) if len(cuts) else []
                yield pd.DataFrame({"share": share[cuts], "block": block, "anchors": [p.tobytes() for p in parts]})

    def find_shared(_: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(a, np.uint32) for a in lists["anchors"]]
        values, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(values, kind="stable")
        ordered, owners = values[order], owner[order]
        new = np.flatnonzero(np.diff(ordered.astype(np.int64), prepend=-1))
        several = owners[new] != owners[np.append(new[1:], len(order)) - 1]
        shared = np.empty(len(order), dtype=bool)
        shared[order] = np.repeat(several, np.diff(np.append(new, len(order))))
        bits = np.split(shared, np.cumsum([len(p) for p in parts])[:-1])
        return pd.DataFrame({"block": lists["block"], "share": lists["share"],
                             "shared": [np.packbits(b).tobytes() for b in bits]})

    def send_runs(blocks: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        out = []
        for number, data in zip(blocks["block"], blocks["packed"]):
            block = Block(data)
            _, ordered, _, holders = block.suffixes(shares, dict(zip(told["share"], told["shared"])))
            share = np.array([int.from_bytes(s[:4]) for s in ordered], dtype=np.int64)
            cuts = np.flatnonzero(np.diff(share, prepend=-1)).tolist() + [len(ordered)]
            for a, b in zip(cuts, cuts[1:]):
                out.append((share[a], number, a, *front_coded(ordered[a:b]), block.ids[holders[a:b]].tobytes()))
        return pd.DataFrame(out, columns=["share", "block", "first", "shared", "sizes", "rests", "holders"])

    def merge_runs(_: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        found = earlier_holders(runs)
        return pd.DataFrame({"block": list(found), "share": -1, "shared": None,
                             "suffixes": [np.array(s, np.int64).tobytes() for s, _ in found.values()],
                             "masks": [np.array(m, np.int64).tobytes() for _, m in found.values()]})

    def shorten(blocks: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        shared, answers = told[told["share"] >= 0], told[told["share"] < 0]
        joined = [np.frombuffer(b"".join(answers[c]), np.int64) for c in ("suffixes", "masks")]
        out = pd.concat([_shorten(Block(data), shares, dict(zip(shared["share"], shared["shared"])), *joined)
                         for data in blocks["packed"]])
        if as_text:
            out["kept"] = [k.decode("utf-8", "ignore") for k in out["kept"]]
        return out[names]

    lists = packed.mapInPandas(list_anchors, "share long, block long, anchors binary")
    told = lists.groupBy("share").applyInPandas(find_shared, "block long, share long, shared binary").checkpoint()
    runs = packed.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(
        send_runs, "share long, block long, first long, shared binary, sizes binary, rests binary, holders binary")
    answers = runs.groupBy("share").applyInPandas(
        merge_runs, "block long, share long, shared binary, suffixes binary, masks binary")
    everything = told.withColumns({"suffixes": F.lit(None).cast("binary"), "masks": F.lit(None).cast("binary")}) \
        .unionByName(answers)
    kept = rows.drop("text")
    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes),
                        f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"])
    names = [*kept.columns, "n_bytes", "n_removed", "n_spans", "kept"]
    return packed.groupBy("block").cogroup(everything.groupBy("block")).applyInPandas(shorten, schema)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's documents as compressed blocks; a block's number holds the partition's in its high bits."""
    number = TaskContext.get().partitionId() << 32
    held: list[pa.RecordBatch] = []
    size = 0

    def written() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        return pa.record_batch({"block": pa.array([number], pa.int64()),
                                "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            held.append(batch.slice(at, 500))
            size += held[-1].nbytes
            if size >= BLOCK_BYTES:
                yield written()
                held, size, number = [], 0, number + 1
    if held:
        yield written()
