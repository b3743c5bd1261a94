"""Near duplicates through an inverted index of MinHash coordinates.

A text's signature has one coordinate per universal hash function: the smallest
value that the function gives any of its shingles.  The index posts a text under each
pair of coordinate and value.  Near duplicates collide under most coordinates, so a
text is posted under its rarest values only, as many as it takes to meet every text
with enough collisions.  The long lists of common values are skipped; whether a pair
collides there is read from the two signatures.

A list's most widely shared text, the pivot, is the likeliest origin of the others,
so all others meet it first.  Pairs with enough collisions are confirmed on their full
shingle sets.  What links connect needs no more comparing.  Lists that stay divided
are replaced by lists of the rarest shingles of the same texts, split by size, which
hold few pairs below the threshold; these are compared until none is open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.llm.components import smallest_reachable
from evstar.session import ensure_checkpoint_dir, scratch_path

SHINGLE_WORDS = 5
COORDINATES = 64
#: Chance that a pair just at the threshold has too few collisions.
MISSED = 1e-7
#: Bits of the fixed-size filter that spares texts without company the second pass.
FILTER_BITS = 1 << 23

_RANDOM = np.random.default_rng(85)
_FACTORS = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles hashed together; their values stay in the processor's cache.
_AT_ONCE = 1 << 15


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a whole text's distinct shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), dtype=">u8").astype(np.uint64)
    size = min(SHINGLE_WORDS, len(hashes))
    if not size:
        return hashes
    runs = len(hashes) - size + 1
    mixed = np.full(runs, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + runs]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of coordinates, signed, per shingle set; values of different coordinates never mean the same."""
    out = np.zeros((len(sets), COORDINATES), dtype=np.uint64)
    filled = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
    sizes = np.array([len(sets[i]) for i in filled], dtype=np.int64)
    start = 0
    while start < len(filled):
        end = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start:]), _AT_ONCE, "right")))
        values = np.concatenate([sets[i] for i in filled[start:end]])
        first = np.cumsum(sizes[start:end]) - sizes[start:end]
        hashed = np.empty_like(values)
        for c in range(COORDINATES):
            np.multiply(values, _FACTORS[c], out=hashed)
            np.add(hashed, _OFFSETS[c], out=hashed)
            out[filled[start:end], c] = np.minimum.reduceat(hashed, first)
        start = end
    out = (out ^ _OFFSETS) * _MIX
    return (out ^ out >> np.uint64(32)).view(np.int64)


def least_collisions(per_cent: int, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """The collisions that all but a share ``missed`` of pairs with the given similarity reach."""
    p = per_cent / 100
    below = 0.0
    for n in range(coordinates + 1):
        below += comb(coordinates, n) * p ** n * (1 - p) ** (coordinates - n)
        if below > missed:
            return n
    return coordinates


def content_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _described(docs: DataFrame) -> DataFrame:
    """Each row's text hash, set size and signature; ``content`` is a digest of its shingle set."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingle_set(t) for t in b["text"].array]
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "text_hash": b["text_hash"], "content": [content_digest(s) for s in sets],
                "n_shingles": [len(s) for s in sets], "signature": list(signatures(sets))})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        described, "doc_id long, text_hash long, content binary, n_shingles long, signature array<long>")


def _marked(hashes: DataFrame) -> np.ndarray:
    """A bit array of fixed size with the places of all ``text_hash`` values set."""
    place = F.pmod("text_hash", F.lit(FILTER_BITS))
    words = (hashes.groupBy(F.shiftright(place, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(text_hash, {FILTER_BITS}) & 31 as int))")).alias("bits"))
             .toPandas())
    marks = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    marks[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return marks


def full_sets(docs: DataFrame, nodes: DataFrame, make: Callable[[str | None], np.ndarray] = shingle_set,
              element: str = "long") -> DataFrame:
    """``nodes`` with the ``shingles`` that ``make`` finds, from a second pass over the texts.

    Nodes are named by ``text_hash`` and the ``content`` digest of their set, which are left
    out; ``element`` is the signed SQL type of a shingle.
    """
    marks = docs.sparkSession.sparkContext.broadcast(_marked(nodes))

    def remade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            place = b["text_hash"].to_numpy() % FILTER_BITS
            b = b[(marks.value[place >> 5] >> (place & 31)) & 1 == 1].drop_duplicates("text_hash")
            sets = [make(t) for t in b["text"].array]
            yield pd.DataFrame({"content": [content_digest(s) for s in sets],
                                "shingles": [s.view(f"i{s.itemsize}") for s in sets]})

    sets = (docs.select("text", F.xxhash64("text").alias("text_hash"))
            .mapInPandas(remade, f"content binary, shingles array<{element}>"))
    kept = [c for c in nodes.columns if c not in ("node", "content", "text_hash")]
    return (sets.join(nodes.drop("text_hash"), "content").groupBy("node")
            .agg(*[F.first(c).alias(c) for c in (*kept, "shingles")]))


def rare_lists(posts: DataFrame, needed: Column) -> DataFrame:
    """(key, node, size, left, shared): the lists of the keys under which a node can meet all its partners.

    ``posts`` (node, size, key) names each of a node's ``size`` keys once, and partners have
    at least ``needed`` keys in common.  With all keys in one order, rarest first, two
    partners then share one of those that remain when each leaves out its last ``needed`` - 1.
    ``left`` counts a node's keys from this one on, and ``shared`` tells how widely its
    keys are shared.
    """
    common = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    found = (posts.withColumn("needed", needed).join(common, "key").groupBy("node", "size", "needed")
             .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("shared"))
             .where(F.size("keys") >= F.col("needed")))
    rarest = F.slice("keys", 1, (F.size("keys") - F.col("needed") + 1).cast("int"))
    return (found.select("node", "size", "shared", F.size("keys").alias("common"), F.posexplode(rarest).alias("at", "k"))
            .select("k.key", "node", "size", (F.col("common") - F.col("at")).alias("left"), "shared"))


def _by_size(lists: DataFrame, per_cent: float) -> DataFrame:
    """(key, node, shared, pivot): each list split by the size of the smaller partner of a pair.

    Partners that first meet under a key have at most ``left`` shingles in common, which
    bounds the sizes of possible partners.  A pair meets where the smaller one belongs by
    its own size; only such nodes may be pivots.
    """
    size_class = lambda size: F.floor(F.log(size) / F.log(F.lit(1.1)))
    largest = F.floor(F.col("left") * (100 + per_cent) / per_cent - F.col("size"))
    bounded = (lists.withColumn("low", F.ceil(F.col("size") * per_cent / 100))
               .withColumn("top", F.least(F.col("size"), largest)).where("top >= low"))
    classes = F.explode(F.sequence(size_class(F.col("low")), size_class(F.col("top")))).alias("class")
    return bounded.select("key", "node", "size", "top", "shared", classes).select(
        F.xxhash64("key", "class").alias("key"), "node", "shared",
        ((F.col("top") == F.col("size")) & (size_class(F.col("size")) == F.col("class"))).alias("pivot"))


def _divided(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, node, shared, pivot, root) of the lists where a possible pivot has a root that others have not."""
    members = lists.join(roots, "node").select("key", "node", "shared", "pivot", "root")
    mixed = (members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.max("pivot").alias("open")).where("low < high and open").select("key"))
    return members.join(mixed, "key", "left_semi").checkpoint()


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (node, pivot) with a column of both nodes."""
    other = sets.select(F.col("node").alias("pivot"), F.col(column).alias(f"pivot_{column}"))
    return pairs.join(sets.select("node", column), "node").join(other, "pivot")


def _colliding(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """The pairs whose signatures agree in enough coordinates."""
    collisions = F.size(F.array_intersect("signature", "pivot_signature"))
    return _with_both(pairs, sets, "signature").where(collisions >= least_collisions(per_cent)).select(*pairs.columns)


def confirmed(pairs: DataFrame, sets: DataFrame, per_cent: float) -> DataFrame:
    """Links (a, b) of the roots of pairs whose full sets are as similar as asked for."""
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    union = F.size("shingles") + F.size("pivot_shingles") - common
    return (_with_both(pairs, sets, "shingles").where(100 * common >= per_cent * union)
            .select(F.col("root").alias("a"), F.col("pivot_root").alias("b")).checkpoint())


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The rows (node, root) after the linked roots a and b have become one."""
    if links.isEmpty():
        return roots
    moved = smallest_reachable(links).select(F.col("node").alias("root"), F.col("root").alias("to"))
    return roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()


def _pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Every member with the pivots (key, p) of its lists that have other roots."""
    return (members.join(pivots.select("key", F.col("p.node").alias("met"), F.col("p.root").alias("met_root")), "key")
            .where("root != met_root")
            .select("node", "root", F.col("met").alias("pivot"), F.col("met_root").alias("pivot_root")).distinct())


def _most_shared(members: DataFrame) -> DataFrame:
    """The pivot of each list that shares its keys most widely."""
    return members.where("pivot").groupBy("key").agg(F.max(F.struct("shared", "node", "root")).alias("p"))


def joined_by_rarest(left: DataFrame, sets: DataFrame, roots: DataFrame, per_cent: float) -> DataFrame:
    """The rows (node, root) after all similar texts among the nodes ``left`` have been linked.

    They meet in lists of their rarest shingles, which miss no pair, until no list is open.
    ``sets`` has the ``n_shingles`` and ``shingles`` of each node.
    """
    shingles = (sets.join(left, "node", "left_semi")
                .select("node", F.col("n_shingles").alias("size"), F.explode("shingles").alias("key")))
    rare = _by_size(rare_lists(shingles, F.ceil(F.col("size") * per_cent / 100)), per_cent).checkpoint()
    members = _divided(rare, roots)
    roots = joined(roots, confirmed(_pairs(members, _most_shared(members)), sets, per_cent))
    # few nodes meet their whole lists before all do, as what they link needs no more comparing
    few = F.pmod(F.xxhash64("node"), F.lit(256)) == 0
    for chosen in (few, ~few):
        members = _divided(rare, roots)
        pivots = members.where("pivot").where(chosen).select("key", F.struct("node", "root").alias("p"))
        roots = joined(roots, confirmed(_pairs(members, pivots), sets, per_cent))
    return roots


def near_duplicates(docs: DataFrame, per_cent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs``.

    Texts are linked if the intersection of their sets of five-word shingles has at least
    ``per_cent`` of their union's size; component_id is the smallest doc_id that links
    reach.  Null texts and texts without words are linked with nothing.  Repeated rows
    stay.  A null doc_id names a component only if no row of it has another; ``kept``
    tells whether a row's own doc_id names its component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "coordinates")
    _described(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    # one row stands for all with the same shingles
    texts = (rows.where("n_shingles > 0").groupBy("content")
             .agg(F.min("row").alias("node"), F.min("doc_id").alias("least")).checkpoint())
    posts = (rows.select(F.col("row").alias("node"), "signature").join(texts.select("node"), "node", "left_semi")
             .select("node", F.lit(COORDINATES).alias("size"), F.explode("signature").alias("key")))
    lists = (rare_lists(posts, F.lit(least_collisions(per_cent)))
             .select("key", "node", "shared", F.lit(True).alias("pivot")).checkpoint())
    roots = lists.select("node", F.col("node").alias("root")).distinct().checkpoint()
    members = _divided(lists, roots)
    candidates = (rows.withColumnRenamed("row", "node")
                  .join(members.select("node").distinct(), "node", "left_semi").drop("doc_id"))
    set_path = scratch_path(spark, "shingles")
    full_sets(docs, candidates.checkpoint()).write.parquet(set_path)
    sets = spark.read.parquet(set_path)

    met = _colliding(_pairs(members, _most_shared(members)), sets, per_cent)
    roots = joined(roots, confirmed(met, sets, per_cent))
    left = _divided(lists, roots).select("node").distinct()
    roots = joined_by_rarest(left, sets, roots, per_cent)

    placed = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = placed.join(named, "root").select("content", "component_id").checkpoint()
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n_shingles", "content").join(labels, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
