"""As-of joins: each row with what was the latest at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: Column, right_time: Column,
               name: str) -> DataFrame:
    """``left`` with the struct ``name``: the row of ``right`` with equal ``keys`` and the latest time up to its own.

    A null time on the right is before all others; a left row without a time or partner gets null.
    Both sides are sorted together once per key, so no row meets more than one partner, however
    many share the key.  Keys are never null.
    """
    kind = right.select(F.struct(*right.columns).alias(name)).schema[name].dataType
    row = left.select(F.struct(*left.columns).alias("row")).schema["row"].dataType
    events = left.select(*keys, left_time.alias("at"), F.lit(1).alias("side"), F.struct(*left.columns).alias("row"),
                         F.lit(None).cast(kind).alias(name)).unionByName(
        right.select(*keys, right_time.alias("at"), F.lit(0).alias("side"), F.lit(None).cast(row).alias("row"),
                     F.struct(*right.columns).alias(name)))
    so_far = Window.partitionBy(*keys).orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.when((F.col("side") == 1) & F.col("at").isNotNull(), F.last(name, ignorenulls=True).over(so_far))
    return events.withColumn(name, latest).where("side = 1").select("row.*", name)
