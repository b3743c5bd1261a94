"""SimHash near-duplicates by covering locality-sensitive hashing.

A 64-bit fingerprint is the majority of its shingles' hash bits.  Each bit
position carries a non-zero vector of r + 1 bits, and every non-zero vector v
gives one table, whose mask keeps the positions with an odd product with v.
Positions of r differing bits never span all r + 1 dimensions, so some v is
orthogonal to all of them: in its table the two fingerprints agree.  No pair
within the radius r is missed.

Tables only tell which fingerprints have company.  Those are linked by their
neighbours at half the radius: two fingerprints at most r = 2h bits apart have a
common value within h bits of each.  A value has few such neighbours, so no
group is ever compared pair by pair, however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.llm.components import smallest_reachable
from evstar.session import ensure_checkpoint_dir

BITS = 64
SEED = 42


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of a whole text; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def table_masks(radius: int) -> list[int]:
    """One mask of bit positions per table; fingerprints within ``radius`` agree under one of them."""
    vectors = range(1, 1 << (radius + 1))
    position = [1 + i % (len(vectors)) for i in range(BITS)]
    return [sum(1 << i for i, p in enumerate(position) if (p & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, shingle_words: int = 3, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, bits) and the ``carried`` long columns: the fingerprint of every row's whole text, as a signed long."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"],
                                "bits": np.array([_signed(simhash(t, shingle_words)) for t in b["text"].array],
                                                 dtype=np.int64), **{c: b[c] for c in carried}})

    return docs.select("doc_id", "text", *carried).mapInPandas(
        hashed, ", ".join(f"{c} long" for c in ("doc_id", "bits", *carried)))


def with_company(bits: DataFrame, radius: int) -> DataFrame:
    """The distinct fingerprints that share a table's bucket with another one."""
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
                      for i, m in enumerate(table_masks(radius))])
    tables = bits.select("bits", F.explode(masks).alias("t")).select("bits", "t.table", "t.key")
    shared = (tables.groupBy("table", "key").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
              .where("low < high").select("table", "key"))
    return tables.join(shared, ["table", "key"], "left_semi").select("bits").distinct()


def links(bits: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``radius``, an even number, of each other."""
    flips = [0] + [sum(1 << i for i in c) for n in range(1, radius // 2 + 1) for c in combinations(range(BITS), n)]
    near = F.transform(F.array(*[F.lit(_signed(m)) for m in flips]), lambda m: F.col("bits").bitwiseXOR(m))
    # a value has at most len(flips) neighbours, so the lists are short
    return (bits.select("bits", F.explode(near).alias("middle"))
            .groupBy("middle").agg(F.collect_set("bits").alias("all"))
            .where(F.size("all") > 1)
            .select(F.array_min("all").alias("b"), F.explode("all").alias("a")).where("a != b").distinct())


def _grouped(rows: DataFrame, radius: int, least: Column) -> DataFrame:
    """(bits, least, root) per distinct fingerprint: its smallest ``least``, and its component's root."""
    if radius % 2:
        raise ValueError("the radius must be even")
    distinct = rows.groupBy("bits").agg(F.min(least).alias("least"))
    roots = smallest_reachable(links(with_company(distinct.select("bits"), radius), radius))
    return (distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
            .withColumn("root", F.coalesce("root", "bits")))


def first_of_components(docs: DataFrame, key: tuple[str, ...], shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The ``key``, long columns, of one row of every near-duplicate component.

    That is the row with the smallest doc_id, nulls last, and then the smallest key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, key).checkpoint()
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *key)
    return (_grouped(rows, radius, order).groupBy("root").agg(F.min("least").alias("least"))
            .select(*[f"least.{k}" for k in key]))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  Rows whose fingerprints differ
    in at most ``radius`` bits are linked; component_id is the smallest doc_id
    that links reach.  Null and empty texts have fingerprint zero and are linked
    like others.  Repeated rows stay; a null doc_id never names a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    grouped = _grouped(rows, radius, F.col("doc_id"))
    component = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = grouped.join(component, "root").select("bits", "component_id")
    return rows.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
