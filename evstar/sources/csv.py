"""CSV extracts: read with a header, null the missing-value tokens, type the columns.

The source reader treats 19 tokens (``N/A``, ``NULL``, ``nan`` ...) as
missing, while Spark's CSV reader keeps them as text.  Every field is read
as text, the tokens become NULL, and known columns are cast to the staging
types.  ``multiLine`` stays off so Spark can split large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evstar.functions import missing_to_null
from evstar.schema import SOURCE_HEADERS, STAGING_COLUMNS, STAGING_NAMES

_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                 "nullValue": "\u0000", "emptyValue": "", "enforceSchema": "false",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Every field as text exactly as written; empty fields are empty strings."""
    return (spark.read.options(**_READ_OPTIONS).option("inferSchema", "false")
            .option("multiLine", str(multi_line).lower()).csv(path))


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source headers to staging names; only exact matches, others pass through."""
    mapping = SOURCE_HEADERS if mapping is None else mapping
    exact = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(exact) if exact else df


def type_staging(df: DataFrame) -> DataFrame:
    """Null the missing tokens in every text field and cast staging columns to their types.

    Columns missing from the file are NULL; columns not in staging pass
    through as text after the staging columns.  A malformed number fails
    the job (ANSI casts), as a typed insert would.
    """
    present = set(df.columns)
    out = []
    for name, dtype in STAGING_COLUMNS:
        if name in present:
            v = missing_to_null(F.col(f"`{name}`"))
            out.append((v if isinstance(dtype, T.StringType) else F.trim(v).cast(dtype)).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    extra = [missing_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns if c not in STAGING_NAMES]
    return df.select(*out, *extra)


def csv_scan(spark: SparkSession, path: str | list[str], source_headers: bool = False,
             multi_line: bool = False) -> DataFrame:
    """Typed staging rows from CSV files with a header.

    With ``source_headers`` the files carry the source's header names and are
    renamed first; otherwise the header already uses staging names.
    """
    df = read_csv_text(spark, path, multi_line)
    if source_headers:
        df = rename_columns(df)
    return type_staging(df)


def write_staging_csv(df: DataFrame, path: str, source_headers: bool = False) -> None:
    """Write staging rows as CSV with a header; NULL is an empty field, text quoted as needed."""
    out = df.select(*STAGING_NAMES)
    if source_headers:
        inverse = {v: k for k, v in SOURCE_HEADERS.items()}
        out = out.withColumnsRenamed(inverse)
    (out.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
