"""Column expressions used by the jobs; all are built-in Spark SQL functions."""

from evstar.functions.scalar import (
    assignment_int,
    clean_line,
    missing_to_null,
    normalize_make,
    null_string,
    parse_point,
    trim_space,
    round_half_up_ratio,
    stamp_load_date,
    text_length,
    zero_to_null,
    zip_text,
)
from evstar.functions.csvline import split_csv_fields

__all__ = [
    "assignment_int",
    "clean_line",
    "missing_to_null",
    "normalize_make",
    "null_string",
    "parse_point",
    "round_half_up_ratio",
    "split_csv_fields",
    "stamp_load_date",
    "text_length",
    "trim_space",
    "zero_to_null",
    "zip_text",
]
