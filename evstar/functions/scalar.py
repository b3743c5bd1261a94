"""Scalar column expressions.

Each function returns a Spark ``Column`` built from JVM-side functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from evstar.schema import MISSING_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_to_null(c: str | Column) -> Column:
    """A value of 0 means "not researched": treat it as unknown."""
    return F.nullif(_col(c), F.lit(0))


def assignment_int(c: str | Column) -> Column:
    """Coerce a float to an integer column the way an insert does: round, not truncate."""
    return F.bround(_col(c), 0).cast("int")


def zip_text(c: str | Column) -> Column:
    """Render a postal code read as a number as whole-number text.

    ``98101.0`` gives ``'98101'`` and ``1730.0`` gives ``'1730'``; leading
    zeros lost by the number are not restored, and nothing is truncated.
    Text input passes through unchanged.
    """
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        col.cast("long").cast("string")
    )


def null_string() -> Column:
    """An untyped NULL for an attribute the source lacks."""
    return F.lit(None).cast("string")


def stamp_load_date(load_date: dt.date | str | None = None) -> Column:
    """The day of the load; ``current_date()`` unless a date is given."""
    if load_date is None:
        return F.current_date()
    if isinstance(load_date, str):
        load_date = dt.date.fromisoformat(load_date)
    return F.lit(load_date).cast("date")


def text_length(c: str | Column) -> Column:
    """Characters counted the way a VARCHAR/CHAR limit counts them: trailing blanks are free."""
    return F.length(F.rtrim(_col(c)))


def round_half_up_ratio(total: str | Column, count: str | Column, digits: int = 1) -> Column:
    """``round(total / count, digits)`` with halves away from zero, in exact integer arithmetic.

    ``total`` and ``count`` are integral (a sum of integers and a row
    count), so the quotient is rounded as exact decimal arithmetic would:
    98.25 gives 98.3.  Returns a double; NULL when ``count`` is 0 or NULL.
    """
    t = _col(total).cast("long")
    n = _col(count).cast("long")
    scale = 10 ** digits
    # |t| * scale / n rounded half up == floor((2 * |t| * scale + n) / (2 * n))
    num = F.abs(t) * (2 * scale) + n
    den = n * 2
    whole = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(n.isNull() | (n == 0), F.lit(None).cast("double")).otherwise(
        (F.signum(t) * whole) / scale
    )


def missing_to_null(c: str | Column) -> Column:
    """NULL for the tokens the source reader treats as missing, else the text itself."""
    col = _col(c)
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def clean_line(c: str | Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\x{FEFF}", ""), r"\r$", "")


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space by Unicode rules (``trim`` strips only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_make(c: str | Column) -> Column:
    """Trim white space, collapse inner runs of it to one blank, upper-case by Unicode rules."""
    return F.upper(F.regexp_replace(trim_space(c), r"(?U)\s+", " "))


_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
POINT_PATTERN = rf"^(?U:\s*)POINT \(({_DECIMAL} +{_DECIMAL})\)(?U:\s*)$"


def parse_point(c: str | Column) -> tuple[Column, Column]:
    """Longitude and latitude from ``POINT (lon lat)`` text; NULL pair when invalid."""
    def point(numbers: Column) -> Column:
        lon, lat = [F.substring_index(numbers, " ", i).try_cast("double") for i in (1, -1)]
        return F.when(lon.between(-180, 180) & lat.between(-90, 90), F.struct(lon.alias("lon"), lat.alias("lat")))

    # a lambda's argument is matched once, however often it is used
    found = F.transform(F.array(F.regexp_extract(_col(c), POINT_PATTERN, 1)), point)[0]
    return found["lon"], found["lat"]
