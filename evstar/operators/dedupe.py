"""Keep one row per key without sending a hot key to one task.

``row_number().over(Window.partitionBy(key))`` shuffles every row of a key
to one task; when one key holds a large share of the data that task is the
whole job.  Taking the minimum of a struct is an ordinary aggregate with a
map-side partial step, so each task forwards at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_last_key(name: str) -> list[Column]:
    """Sort fields for one column: a NULL flag first, so NULL sorts after any value."""
    c = F.col(name)
    return [c.isNull().alias(f"__n_{name}"), c.alias(f"__v_{name}")]


def first_per_key(df: DataFrame, key: list[str], order: list[str],
                  keep_null_keys: bool = False) -> DataFrame:
    """One row per ``key``: the first by ``order`` ascending, NULLs last in each column.

    Rows whose key holds a NULL are dropped, or with ``keep_null_keys`` all
    kept (a NULL never equals another key).  ``order`` together with the
    remaining columns decides ties, so the survivor is repeatable.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    fields: list[Column] = []
    for name in order + rest:
        fields.extend(_null_last_key(name))
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    best = keyed.groupBy(*key).agg(F.min(F.struct(*fields)).alias("__best"))
    out = best.select(*[F.col(k) for k in key],
                      *[F.col(f"__best.__v_{n}").alias(n) for n in order + rest]).select(*df.columns)
    if keep_null_keys:
        out = out.unionByName(df.where(~has_key))
    return out
