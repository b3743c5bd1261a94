"""Dense surrogate keys in a stated order, computed in parallel.

``row_number()`` over a window without ``PARTITION BY`` moves every row to
one task.  Instead the rows are range-partitioned and sorted by the key
order, each row records its partition and its position inside it, the
result is written to the shared scratch folder (cutting lineage so a lost
executor cannot renumber anything), and every partition's starting offset
is added.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.session import scratch_path

_PID = "__ev_pid"
_POS = "__ev_pos"


def dense_ids_counted(df: DataFrame, order_by: list[Column], id_col: str, start: int = 1,
                      label: str = "ids") -> tuple[DataFrame, int]:
    """Number the rows of ``df`` densely from ``start`` in ``order_by`` order; also returns their number.

    ``order_by`` must be a total order over the rows (ties would be numbered
    arbitrarily).  The id column comes first, typed bigint.
    """
    numbered, counts = dense_ids_by_group(df, None, order_by, id_col, start, label)
    return numbered, counts.get(None, 0)


def dense_ids_by_group(df: DataFrame, group: str | None, order_by: list[Column], id_col: str,
                       start: int = 1, label: str = "ids") -> tuple[DataFrame, dict]:
    """Dense ids from ``start`` within each value of ``group``, in ``order_by`` order.

    Like ``row_number() OVER (PARTITION BY group ORDER BY ...)`` but a large
    group is spread over many tasks: rows are range-sorted by (group, order),
    so each partition holds a contiguous run, and every (partition, group)
    pair gets the running count of the rows before it.  Returns the numbered
    rows and the row count per group (key ``None`` without a group).
    """
    spark = df.sparkSession
    cols = df.columns
    path = scratch_path(spark, label)
    sort_cols = ([F.col(group).asc_nulls_last()] if group else []) + list(order_by)
    tagged = (
        df.orderBy(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    gcol = F.col(group) if group else F.lit(None).cast("string")
    # one row per (partition, group) run: bounded by partitions + groups
    runs = (stored.groupBy(F.col(_PID), gcol.alias("__ev_g"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(_POS).alias("first")).collect())
    totals: dict = {}
    offsets = []
    for row in sorted(runs, key=lambda r: r[_PID]):
        g = row["__ev_g"]
        seen = totals.get(g, 0)
        # the run's first row (position ``first`` in its partition) gets id start + seen
        offsets.append((row[_PID], g, start + seen - row["first"]))
        totals[g] = seen + row["n"]
    if not offsets:
        return stored.select(F.lit(None).cast("long").alias(id_col), *cols).limit(0), {}
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, __ev_g string, __ev_off long")
    cond = stored[_PID] == offset_df[_PID]
    cond = cond & (stored[group].cast("string").eqNullSafe(offset_df["__ev_g"]) if group
                   else F.lit(True))
    numbered = (
        stored.join(F.broadcast(offset_df), cond)
        .select((F.col("__ev_off") + F.col(_POS)).alias(id_col), *[stored[c] for c in cols])
    )
    return numbered, totals


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id stored, 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
