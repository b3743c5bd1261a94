"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by rounds of assigning every part to its nearest entry and moving
the entries to the means of their parts, all in integers, so the result is the same on any
cluster.  Hardly any part changes its entry after the first rounds.  To find those that
may, each part keeps a list of its closest entries with ordered lower bounds of their
distances, and one outer bound for all other entries.  When entries move, the bounds
shrink by as much.  A part whose own distance stays below its first bound is done; for the
others exact distances decide, to as many listed entries as the bounds leave open, and to
all entries only if the outer bound does.  The lists get shorter when their ends are idle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from evstar.session import ensure_checkpoint_dir, scratch_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: A list is halved when fewer parts than this share needed its second half.
IDLE = 0.01
#: Depth of a search that went beyond the list.
_BEYOND = 255


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _layout(listed: int) -> np.dtype:
    """What is kept of each part: its entry, how deep its last search went, and its bounds."""
    return np.dtype([("own", "u1"), ("depth", "u1"), ("upper", "f4"), ("outer", "f4"),
                     ("near", "u1", (listed,)), ("low", "f4", (listed,))])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per point and one column per entry."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 52:  # then 64-bit floats hold every sum exactly
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)).astype(np.int64)
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)


def _search_all(points: np.ndarray, entries: np.ndarray, listed: int) -> np.ndarray:
    """The kept values of points whose distances to all entries are taken; ties go to the lower index."""
    distances = squared_distances(points, entries)
    order = np.argsort(distances, axis=1, kind="stable")[:, :listed + 2]
    roots = np.sqrt(np.take_along_axis(distances, order, axis=1).astype(np.float64))
    found = np.zeros(len(points), dtype=_layout(listed))
    found["own"], found["depth"], found["upper"] = order[:, 0], _BEYOND, _up(roots[:, 0])
    near = order[:, 1:listed + 1]
    found["low"], found["outer"] = np.inf, np.inf
    found["near"][:, :near.shape[1]] = near
    found["low"][:, :near.shape[1]] = _down(roots[:, 1:listed + 1])
    if order.shape[1] == listed + 2:
        found["outer"] = _down(roots[:, -1])
    return found


def _ordered(part: np.ndarray) -> None:
    """Lowers bounds to those that follow, so that each also holds for all later entries."""
    bounds = np.concatenate([part["low"], part["outer"][:, None]], axis=1)
    part["low"] = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, :0:-1]


def search(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The kept values after entries have moved by the distances ``moved``."""
    listed = part["near"].shape[1]
    part["upper"] = _up(part["upper"] + moved[part["own"]])
    part["low"] = _down(part["low"] - moved[part["near"]])
    part["outer"] = _down(part["outer"] - moved.max())
    part["depth"] = 0
    _ordered(part)

    unsure = np.flatnonzero(part["upper"] >= part["low"][:, 0])
    exact = ((points[unsure] - entries[part["own"][unsure]]) ** 2).sum(axis=1)
    part["upper"][unsure] = _up(np.sqrt(exact.astype(np.float64)))
    unsure = unsure[part["upper"][unsure] >= part["low"][unsure, 0]]
    beyond = part["outer"][unsure] <= part["upper"][unsure]
    everywhere, here = unsure[beyond], unsure[~beyond]
    if len(everywhere):
        part[everywhere] = _search_all(points[everywhere], entries, listed)
    if len(here):
        depth = (part["low"][here] <= part["upper"][here, None]).sum(axis=1)
        deepest = depth.max()
        choice = np.concatenate([part["own"][here, None], part["near"][here, :deepest]], axis=1)
        distances = ((points[here, None, :] - entries[choice]) ** 2).sum(axis=2)
        order = np.lexsort((choice, distances), axis=1)
        choice, distances = np.take_along_axis(choice, order, axis=1), np.take_along_axis(distances, order, axis=1)
        roots, now = np.sqrt(distances.astype(np.float64)), part[here]
        now["own"], now["upper"], now["depth"] = choice[:, 0], _up(roots[:, 0]), depth
        now["near"][:, :deepest], now["low"][:, :deepest] = choice[:, 1:], _down(roots[:, 1:])
        _ordered(now)
        part[here] = now
    return part


def _shortened(part: np.ndarray, listed: int) -> np.ndarray:
    """The kept values with shorter lists; the outer bound takes in what is cut off."""
    if part["near"].shape[-1] == listed:
        return part.copy()
    out = np.zeros(part.shape, dtype=_layout(listed))
    for name in ("own", "depth", "upper"):
        out[name] = part[name]
    out["outer"] = np.minimum(part["outer"], part["low"][..., listed])
    out["near"], out["low"] = part["near"][..., :listed], part["low"][..., :listed]
    return out


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch, cut into parts: row, part, component."""
    return batch["vector"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, listed: int) -> DataFrame:
    """``rows`` with the column ``kept``: the kept values of every part for the entries ``books``."""
    others = [c for c in rows.columns if c != "kept"]
    schema = StructType([rows.schema[c] for c in others]).add("kept", BinaryType())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _points(batch, len(books))
            if moved is None:
                found = [_search_all(points[:, p], books[p], listed) for p in range(len(books))]
            else:
                was = _kept(batch, len(books))
                found = [search(points[:, p], books[p], moved[p], _shortened(was[:, p], listed))
                         for p in range(len(books))]
            kept = pa.array([row.tobytes() for row in np.stack(found, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], kept], names=[*others, "kept"])

    return rows.mapInArrow(assign, schema)


def _kept(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    size = len(batch["kept"][0].as_py()) // parts
    fixed = _layout(0).itemsize
    listed = (size - fixed) // (_layout(1).itemsize - fixed)
    return np.frombuffer(b"".join(batch["kept"].to_pylist()), dtype=_layout(listed)).reshape(-1, parts)


def _moved(rows: DataFrame, books: np.ndarray, listed: int) -> tuple[np.ndarray, float]:
    """The entries moved to the means of their parts, and the share of searches in the lists' second halves."""
    parts, entries, size = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # of each entry: its parts' number, the deep searches among them, and their components
        total = np.zeros((parts, entries, 2 + size), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                kept = _kept(batch, parts)
                points = _points(batch, parts)
                for p in range(parts):
                    deep = kept["depth"][:, p] > listed // 2
                    values = np.concatenate([np.ones((len(deep), 1), np.int64), deep[:, None], points[:, p]], axis=1)
                    np.add.at(total[p], kept["own"][:, p], values)
        used = np.flatnonzero(total[..., 0])
        values = total.reshape(parts * entries, -1)[used]
        at = np.tile(np.arange(2 + size, dtype=np.int32), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, 2 + size).astype(np.int32)), pa.array(at), pa.array(values.ravel())],
            names=["entry", "at", "total"])

    sums = np.zeros((parts * entries, 2 + size), dtype=np.int64)
    # parts x entries x components numbers, however many rows there are
    for entry, at, total in (rows.select("vector", "kept").mapInArrow(summed, "entry int, at int, total long")
                             .groupBy("entry", "at").agg(F.sum("total")).collect()):
        sums[entry, at] = total
    counts = sums[:, :1]
    means = np.where(counts > 0, sums[:, 2:] // np.maximum(counts, 1), books.reshape(parts * entries, size))
    return means.reshape(books.shape), sums[:, 1].sum() / max(1, counts.sum())


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` with the column ``vector``, floor(scale * x) of each component of ``embedding``.

    Rows whose embedding is null, empty or holds null or non-finite components are left out.
    Components stay within 2^30, so that they fit 32-bit integers.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(1 << 30)
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    return vectors.where("size(embedding) > 0").where(finite).withColumn("vector", whole)


def encode(vectors: DataFrame, carried: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
           rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, ``carried``, code, error, codebooks_sha256) per row of ``vectors`` (vec_id, embedding).

    ``code`` has two hexadecimal digits per part, the index of its codebook entry, and
    ``error`` is the squared distance to the entries, summed over the parts.  The digest is
    that of all entries' components, in order.  Codebooks start as the parts of the
    ``entries`` (256 at most) smallest ids; fewer vectors give smaller codebooks.

    Left out are rows that ``integer_vectors`` leaves out and those whose length differs from
    the smallest id's.  Zeros fill a vector up to equal parts.  Components so large that
    distances would leave 64 bits are cut to the largest that don't.  Repeated rows and ids
    stay; a row without an id is encoded but starts no entry.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = integer_vectors(vectors).select("vec_id", *carried, "vector")
    first = whole.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return whole.limit(0).select("vec_id", *carried, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                                     F.lit("").alias("codebooks_sha256"))
    length = len(first[0][0])
    filled = -(-length // parts) * parts
    limit = isqrt((1 << 62) // filled) // 2
    start = np.array([r[0] + [0] * (filled - length) for r in first if len(r[0]) == length], dtype=np.int64)
    books = np.clip(start, -limit, limit).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    fitted = F.transform("vector", lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), x)).cast("int"))
    rows = whole.where(F.size("vector") == length).withColumn(
        "vector", F.concat(fitted, F.array_repeat(F.lit(0), filled - length)))

    listed, moved = max(1, min(entries // 4, len(start) - 1)), None
    for turn in range(rounds + 1):
        path = scratch_path(spark, "codes")
        _assigned(rows, books, moved, listed).write.parquet(path)
        rows = spark.read.parquet(path)
        if turn < rounds:
            means, deep = _moved(rows, books, listed)
            moved = _up(np.sqrt(((means - books) ** 2).sum(axis=2).astype(np.float64)))
            books = means
            if turn and deep < IDLE:
                listed = max(1, listed // 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return _coded(rows, carried, books).withColumn("codebooks_sha256", F.lit(digest))


def _coded(rows: DataFrame, carried: tuple[str, ...], books: np.ndarray) -> DataFrame:
    names = ["vec_id", *carried]
    schema = StructType([rows.schema[c] for c in names]).add("code", "string").add("error", "long")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _kept(batch, len(books))["own"]
                nearest = books[np.arange(len(books)), own]
                error = ((_points(batch, len(books)) - nearest) ** 2).sum(axis=(1, 2))
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c] for c in names], pa.array([o.tobytes().hex() for o in own]), pa.array(error)],
                    names=[*names, "code", "error"])

    return rows.mapInArrow(coded, schema)
