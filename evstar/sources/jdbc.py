"""Relational databases over JDBC: append staging rows, read the fact back in parallel slices.

The driver jar of the database must be on the cluster's classpath.  Reads
are split into ``num_partitions`` ranges of a numeric column, so every
executor reads its own slice; writes go out in batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Append ``df`` to ``table`` (created from the frame's schema when absent)."""
    out = df.coalesce(max_connections) if max_connections else df
    (out.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, read with one pushed-down query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row[0] or 0), int(row[1] or 0)  # by place, as databases fold the names' case


def jdbc_read(spark: SparkSession, url: str, table: str, column: str = "vehicle_id",
              num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """``table`` read in ``num_partitions`` parallel slices of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=properties or {})

