"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after learned rotations, which are fitted
on a bounded sample so that the signs lose little of the vectors (iterative
quantization).  A code is split into bytes, and each byte position has an index
of its own.  If two codes differ in at most r bits, some byte differs in no more
than its share of r; probing every index within that share therefore finds every
code within r.  What is found is ranked by inner product of the original
vectors, in double precision.

The table is dealt into blocks, each indexed by one task; queries come to every
block in groups, so memory is bounded however many rows there are.  Work grows
with queries times rows where neighbours are hardly nearer than other vectors,
as no code can tell them apart sooner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors to learn rotations and the radius from, at most; all are indexed.
FIT_VECTORS = 20_000
CODE_BITS = 256
#: Share of true neighbours in the sample that the radius covers.
COVERED = 0.98
INDEX_ROWS = 16_384
QUERY_ROWS = 4_096

_NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def _rotation(x: np.ndarray, draw: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """An orthogonal matrix after which the rows of ``x`` lie close to their signs."""
    turn = np.linalg.qr(draw.normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(x.T @ np.sign(x @ turn))
        turn = left @ right
    return turn


@dataclass
class BinaryCodes:
    """Learned rotations, the longest vector's length and the search radius in bits."""

    rotations: np.ndarray
    longest: float
    radius: int = 0

    def encode(self, x: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as bytes.  One more dimension makes all rows equally long, so angles rank like products."""
        length = np.linalg.norm(x, axis=1, keepdims=True)
        if queries:
            full = np.hstack([x / length, np.zeros_like(length)])
        else:
            share = np.minimum(length / self.longest, 1)
            full = np.hstack([x / self.longest, np.sqrt(1 - share * share)])
        return np.packbits(full @ self.rotations > 0, axis=1)


def fit_codes(x: np.ndarray, longest: float, k: int, bits: int = CODE_BITS, seed: int = 7) -> BinaryCodes:
    """Codes for vectors like ``x``, and the radius that covers most of their k nearest neighbours."""
    draw = np.random.default_rng(seed)
    width = x.shape[1] + 1
    share = np.linalg.norm(x, axis=1, keepdims=True) / longest
    full = np.hstack([x / longest, np.sqrt(np.maximum(1 - share * share, 0))])
    turns = [_rotation(full[:5000], draw) for _ in range(-(-bits // width))]
    codes = BinaryCodes(np.hstack(turns)[:, :bits], longest)
    asked = draw.choice(len(x), min(len(x), 300), replace=False)
    products = x[asked] @ x.T
    products[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-products, axis=1)[:, :min(k, len(x) - 1)]
    table, queries = codes.encode(x), codes.encode(x[asked], queries=True)
    apart = np.bitwise_count(table[best] ^ queries[:, None, :]).sum(axis=2, dtype=np.int64)
    codes.radius = int(np.quantile(apart, COVERED)) if apart.size else bits
    return codes


class CodeIndex:
    """One index per byte position of a block's codes, as row bitmaps by byte value."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        places = codes.shape[1]
        # the shares add up so that a code within the radius is within one of them
        shares = [(radius + 1 + i) // places - 1 for i in range(places)]
        self.probed = []
        for place, share in enumerate(shares):
            rows = np.packbits(codes[:, place] == np.arange(256, dtype=np.uint8)[:, None], axis=1)
            self.probed.append(np.stack([np.bitwise_or.reduce(rows[_NEAR_BYTES[v] <= share], axis=0)
                                         for v in range(256)]) if share >= 0 else np.zeros_like(rows))

    def within(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows whose code is within the radius; the radius grows until there are ``least``."""
        bitmap = np.bitwise_or.reduce([p[v] for p, v in zip(self.probed, query)])
        rows = np.flatnonzero(np.unpackbits(bitmap, count=len(self.codes)))
        apart = np.bitwise_count(self.codes[rows] ^ query).sum(axis=1, dtype=np.int64)
        rows = rows[apart <= self.radius]
        if len(rows) >= min(least, len(self.codes)):
            return rows
        apart = np.bitwise_count(self.codes ^ query).sum(axis=1, dtype=np.int64)
        return np.flatnonzero(apart <= np.partition(apart, min(least, len(apart)) - 1)[min(least, len(apart)) - 1])


def search_block(codes: BinaryCodes, ids: np.ndarray, x: np.ndarray, asked: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """(query id, row id, product) of each query's k best rows found in the block."""
    index = CodeIndex(codes.encode(x), codes.radius)
    out = []
    for query_id, query, code in zip(asked, queries, codes.encode(queries, queries=True)):
        rows = index.within(code, k + int((ids == query_id).sum()))
        rows = rows[ids[rows] != query_id]
        score = (x[rows] * query).sum(axis=1)
        for i in np.lexsort((ids[rows], -score))[:k]:
            out.append((int(query_id), int(ids[rows[i]]), float(score[i])))
    return out


def usable(vector: str, width: int | None = None) -> Column:
    """Whether a vector takes part: finite, not null or zero, without nulls, and of the given width."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    found = F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    return found & (F.size(vector) == width) if width else found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows by inner product, itself excluded.

    Ties go to the smaller vec_id.  Vectors that are null, zero, not finite or of
    another width than most take no part, nor do rows without an id.  Fewer than k
    other rows are all returned.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asked")).where(
        usable("embedding") & F.col("vec_id").isNotNull())
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(usable("embedding", widths["width"]))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    counts = rows.agg(F.max(length).alias("longest"), F.count("*").alias("rows"),
                      F.count_if("asked").alias("queries")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("embedding").toPandas()
    codes = fit_codes(_matrix(sample["embedding"]), counts["longest"], k)

    blocks, groups = -(-counts["rows"] // INDEX_ROWS), -(-max(counts["queries"], 1) // QUERY_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    table = rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                        every(groups).alias("group"))
    queries = rows.where("asked").select("vec_id", "embedding", every(blocks).alias("block"),
                                         F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = search_block(codes, block["vec_id"].to_numpy(), _matrix(block["embedding"]),
                             asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), k) if len(block) and len(
                                 asked) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = table.groupBy("block", "group").cogroup(queries.groupBy("block", "group")).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: Sequence[np.ndarray]) -> np.ndarray:
    return np.vstack(list(vectors)).astype(np.float64) if len(vectors) else np.zeros((0, 1))
