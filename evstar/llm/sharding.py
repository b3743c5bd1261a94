"""Balanced shards by vector bin packing over bytes, tokens and rows.

Groups of equal texts stay in one shard.  Small groups are first bundled by
hash into a fixed number of units, each a tiny part of the table, so the
driver packs a bounded list however many rows there are: largest first, every
item goes to the shard where its vector has the highest dot product with the
capacity left.  A group larger than a fair shard cannot stay whole; its units
are placed one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evstar.session import ensure_checkpoint_dir

#: Units that the small groups of one shard are bundled into; sizes differ by about 1 / UNITS at most.
UNITS = 1024
#: How much a difference in bytes, tokens and rows counts.
WEIGHTS = (1.0, 0.02, 0.02)


def pack_vectors(vectors: np.ndarray, shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The shard of each row of ``vectors``; columns are resources to balance jointly."""
    totals = vectors.sum(axis=0)
    parts = vectors / np.where(totals > 0, totals, 1) * np.sqrt(weights)
    residual = np.tile(parts.sum(axis=0) / shards, (shards, 1))
    chosen = np.zeros(len(vectors), dtype=np.int64)
    for i in np.argsort(-parts.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(residual @ parts[i])
        residual[chosen[i]] -= parts[i]
    return chosen


def measured(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, size (UTF-8 bytes and one), tokens (words), text_crc32, and the text's hash."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")
        .alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, tokens, text_crc32, shard, slot) for every row of ``docs``.

    Null texts count as empty, with size 1.  ``slot`` numbers a shard's rows from
    0 without gaps.  Repeated rows are equal texts and share a shard.  Shards of an
    empty table are empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = measured(docs).checkpoint()
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    bundles = shards * UNITS
    share = F.greatest(*[F.col(c) / F.lit(max(total[c] or 0, 1)) for c in ("size", "tokens", "rows")])
    # a group counts as large from four units on, so there are fewer of them than units
    large = (rows.groupBy("same").agg(*sums).withColumn("share", share)
             .where(F.col("share") > 4 / bundles).select("same", "share").orderBy("same").collect())
    first, groups = bundles, []
    for group in large:
        units = int(group["share"] * bundles) + 1
        groups.append((group["same"], first, units, group["share"] <= 1 / shards))
        first += units
    named = spark.createDataFrame(groups, "same long, first long, units long, whole boolean")
    placed = rows.join(F.broadcast(named), "same", "left").withColumn("unit", F.coalesce(
        F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("units")), F.pmod("same", F.lit(bundles))))
    counts = placed.groupBy("unit").agg(*sums, F.first(F.when(F.col("whole"), F.col("first"))).alias("whole"))
    units = counts.orderBy("unit").toPandas()
    item = units["whole"].fillna(units["unit"]).astype("int64")
    vectors = units[["size", "tokens", "rows"]].groupby(item).sum()
    shard = dict(zip(vectors.index, pack_vectors(vectors.to_numpy(dtype=float), shards)))
    units["shard"] = item.map(shard).astype("int64") if len(units) else item
    units["before"] = units.groupby("shard")["rows"].cumsum() - units["rows"]
    table = [tuple(map(int, u)) for u in units[["unit", "shard", "before"]].itertuples(index=False)]
    where = spark.createDataFrame(table, "unit long, shard int, before long")
    order = Window.partitionBy("unit").orderBy("doc_id", "text_crc32")
    return placed.join(F.broadcast(where), "unit").select(
        "doc_id", "size", "tokens", "text_crc32", "shard",
        (F.col("before") + F.row_number().over(order) - 1).alias("slot"))
