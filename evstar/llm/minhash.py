"""MinHash fingerprints, and near-duplicate classes by their bands.

Shingles of five words are hashed to 32 bits, and each of the signature's slots
keeps the smallest value under its own universal hash function; all texts of a
batch go through a function in one numpy pass.  The share of equal slots
estimates the Jaccard similarity of two shingle sets.

Near duplicates agree in some band of their signatures.  Texts that share a band
form a bucket, and each is compared with the first text of the bucket that it shares
most bands with, by the Jaccard similarity of their whole shingle sets.  That joins
most near copies, and what is linked needs no more comparing.  Buckets that stay
divided mostly hold different texts around a common passage, whose pairs grow with the
square of their number.  So their texts meet in lists of their rarest shingles instead,
where every similar pair is found and few others are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.llm import coordinates
from evstar.session import scratch_path

SLOTS = 128
SHINGLE_WORDS = 5
SIMILAR = 0.8
#: Slots per band: a pair of similarity 0.8 misses all 32 bands once in 25 million times.
BAND = 4

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, SLOTS, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles hashed together; their values stay in the processor's cache.
_AT_ONCE = 1 << 15


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a whole text, in order."""
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in (text or "").encode().split()]), dtype=">u8")


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 32-bit hash of each run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    words = words.astype(np.uint64)
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    mixed = np.zeros(runs, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:i + runs]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed >> np.uint64(32)


def signatures(shingles: Sequence[np.ndarray]) -> np.ndarray:
    """One row of 16-bit slots per shingle array; texts without shingles have all slots 65535."""
    out = np.full((len(shingles), SLOTS), 0xFFFF, dtype=np.uint16)
    filled = np.array([i for i, s in enumerate(shingles) if len(s)], dtype=np.int64)
    sizes = np.array([len(shingles[i]) for i in filled], dtype=np.int64)
    start = 0
    while start < len(filled):
        end = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start:]), _AT_ONCE, "right")))
        values = np.concatenate([shingles[i] for i in filled[start:end]])
        first = np.cumsum(sizes[start:end]) - sizes[start:end]
        hashed = np.empty_like(values)
        least = np.empty((end - start, SLOTS), dtype=np.uint64)
        for slot in range(SLOTS):
            np.multiply(values, _FACTORS[slot], out=hashed)
            np.add(hashed, _OFFSETS[slot], out=hashed)
            least[:, slot] = np.minimum.reduceat(hashed, first)
        # the least of many values has few leading bits left, so they are mixed first
        out[filled[start:end]] = ((least ^ least >> np.uint64(32)) * _MIX >> np.uint64(48)).astype(np.uint16)
        start = end
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal slots of each pair of signatures, 0 to 1."""
    return (a == b).mean(axis=1)


def fingerprint(signature: np.ndarray) -> str:
    """A signature's slots as hexadecimal text, four digits a slot."""
    return signature.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row's whole text; null and empty texts share one fingerprint."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = signatures([shingle_hashes(word_hashes(t)) for t in b["text"].array])
            yield pd.DataFrame({"doc_id": b["doc_id"], "fingerprint": [fingerprint(s) for s in made]})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint string")


def compare(rows: DataFrame, others: list[str], keep: list[str]) -> DataFrame:
    """How alike each row's ``text`` is to its texts in the columns ``others``.

    Returns the columns ``keep``, ``fingerprint``, and for every other column its
    ``<name>_fingerprint`` and ``near_<name>``, 0 to 1.  Texts that occur repeatedly
    in a batch are hashed once.
    """
    kept = rows.select(*keep)
    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes), "fingerprint string",
                        *(f"`{o}_fingerprint` string, `near_{o}` double" for o in others)])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            columns = ["text", *others]
            codes, texts = pd.factorize(pd.concat([b[c].fillna("") for c in columns], ignore_index=True))
            made = signatures([shingle_hashes(word_hashes(t)) for t in texts])
            written = np.array([fingerprint(s) for s in made], dtype=object)
            own, *theirs = codes.reshape(len(columns), -1)
            out = b[keep].assign(fingerprint=written[own])
            for name, their in zip(others, theirs):
                out[f"{name}_fingerprint"] = written[their]
                out[f"near_{name}"] = likeness(made[own], made[their])
            yield out

    return rows.select(*keep, "text", *others).mapInPandas(compared, schema)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 32-bit hashes of a whole text's distinct shingles."""
    return np.unique(shingle_hashes(word_hashes(text))).astype(np.uint32)


def _described(docs: DataFrame) -> DataFrame:
    """Each row's text hash, set size and bands; ``content`` is a digest of its shingle set.

    The bands together are the row's signature.
    """
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingle_set(t) for t in b["text"].array]
            made = signatures([s.astype(np.uint64) for s in sets]).astype(">u2")
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "text_hash": b["text_hash"],
                "content": [coordinates.content_digest(s) for s in sets], "n_shingles": [len(s) for s in sets],
                "bands": list(made.view(">i8").astype(np.int64))})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        described, "doc_id long, text_hash long, content binary, n_shingles long, bands array<long>")


def _undecided(members: DataFrame, root: str = "root") -> DataFrame:
    """The rows (node, bucket, root) of buckets that hold several roots."""
    mixed = (members.groupBy("bucket").agg(F.min(root).alias("low"), F.max(root).alias("high"))
             .where("low < high").select("bucket"))
    return members.join(mixed, "bucket", "left_semi").select("node", "bucket", F.col(root).alias("root"))


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(doc_id, fingerprint, class_id) per row of ``docs``.

    Texts whose sets of five-word shingles have a Jaccard similarity of ``similar`` or
    more are linked; class_id is the smallest doc_id that links reach.  Texts without
    words, null ones too, form one class.  Repeated rows stay; a null doc_id never names
    a class.
    """
    spark = docs.sparkSession
    per_cent = round(100 * similar, 9)
    path = scratch_path(spark, "minhash")
    _described(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    # one row stands for all with the same shingles
    texts = rows.groupBy("content").agg(F.min("row").alias("node"), F.min("doc_id").alias("least")).checkpoint()
    keys = F.transform("bands", lambda band, place: F.xxhash64(place, band))
    buckets = (rows.withColumnRenamed("row", "node").join(texts, "node", "left_semi")
               .select("node", F.explode(keys).alias("bucket")))
    members = _undecided(buckets, root="node").checkpoint()
    roots = members.select("node", "root").distinct().checkpoint()
    candidates = (rows.select(F.col("row").alias("node"), "content", "text_hash", "n_shingles")
                  .join(roots, "node", "left_semi").checkpoint())
    set_path = scratch_path(spark, "shingles")
    coordinates.full_sets(docs, candidates, shingle_set, "int").write.parquet(set_path)
    sets = spark.read.parquet(set_path)

    # first every text meets the one pivot that it shares most bands with, which joins most near copies
    least = members.groupBy("bucket").agg(F.min("node").alias("pivot"))
    met = (members.join(least, "bucket").groupBy("node").agg(F.mode("pivot", True).alias("pivot"))
           .where("node != pivot")
           .select("node", "pivot", F.col("node").alias("root"), F.col("pivot").alias("pivot_root")))
    roots = coordinates.joined(roots, coordinates.confirmed(met, sets, per_cent))
    left = _undecided(members.drop("root").join(roots, "node")).select("node").distinct()
    roots = coordinates.joined_by_rarest(left, sets, roots, per_cent)

    placed = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("root").agg(F.min("least").alias("class_id"))
    written = F.array_join(F.transform("bands", lambda b: F.lpad(F.hex(b), 16, "0")), "")
    return (rows.join(placed.join(classes, "root").select("content", "class_id"), "content")
            .select("doc_id", F.lower(written).alias("fingerprint"), "class_id"))
