"""Raw extract lines: per-file header mapping, parsing, quarantine and the latest row per vehicle.

Files land line by line (one row per physical line), each with its own
header, so ``spark.read.csv`` cannot map columns per file.  Instead:

* the header lines (one per file) are split and turned into a per-file
  position for every staging column;
* that small per-file table is joined to the data lines by file name,
  broadcast when the number of files is within a checked bound (a single
  large file would otherwise put all of its lines in one shuffle task);
* every data line is split with a JVM-side regular expression and each
  staging column is picked by its file's position, so parsing stays inside
  whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evstar.functions import clean_line, missing_to_null, split_csv_fields
from evstar.operators.joins import broadcast_if_small
from evstar.schema import REQUIRED_HEADERS, SOURCE_HEADERS, STAGING_COLUMNS, STAGING_NAMES
from evstar.session import ensure_checkpoint_dir

# Files whose header table is shipped to every task at or below this count; only the file's name
# and twenty numbers of each are sent, some 15 MB.
MAX_BROADCAST_FILES = 50_000

_FIELDS = "__fields"

WHOLE = r"^\s*[+-]?\d+\s*\z"
DECIMAL = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def _idx(name: str) -> str:
    return f"__idx_{name}"


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: landed_at, header fields, and each staging column's 1-based position (0 if absent)."""
    header = split_csv_fields(clean_line("line"))
    h = lines.where(F.col("line_no") == 1).select("file_name", "landed_at", header.alias("header"))
    source_of = {v: k for k, v in SOURCE_HEADERS.items()}
    required = F.array(*[F.lit(r) for r in REQUIRED_HEADERS])
    missing = F.array_sort(F.array_except(required, F.col("header")))
    sources = F.array(*[F.lit(s) for s in SOURCE_HEADERS])
    return h.select(
        "file_name", "landed_at", "header",
        F.size("header").alias("n_columns"),
        F.size(F.filter("header", lambda x: F.array_contains(sources, x))).alias("mapped"),
        F.array_sort(F.filter("header", lambda x: ~F.array_contains(sources, x))).alias("unmapped_headers"),
        missing.alias("missing_required"),
        (F.size(missing) == 0).alias("accepted"),
        *[F.array_position("header", F.lit(source_of[n])).cast("int").alias(_idx(n)) for n in STAGING_NAMES],
    )


def _with_headers(lines: DataFrame) -> DataFrame:
    """Non-blank lines, their fields split once, joined to their file's header places.

    The places are stored first, so that counting and joining them reads no lines again.
    The fields are split below the join on purpose: a later filter on a
    value parsed from them refers to both sides of the join, so the
    optimizer cannot push it under the split and evaluate the split again
    inside the filter for every column it reads.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    places = file_headers(lines).select(
        "file_name", "accepted", "n_columns", *[_idx(n) for n in STAGING_NAMES]).checkpoint()
    places = broadcast_if_small(places, max_rows=MAX_BROADCAST_FILES)
    text = lines.withColumn("__clean", clean_line("line")).where(F.col("__clean") != "")
    # a file whose first line has not arrived has no header; its lines stay, to be quarantined
    # and header lines have no fields; missing tokens are judged here once, not in each column's code
    fields = F.when(F.col("line_no") > 1, F.transform(split_csv_fields(F.col("__clean")), missing_to_null))
    return text.withColumn(_FIELDS, fields).join(places, "file_name", "left")


def _field(name: str) -> Column:
    """The text of staging column ``name`` in the current line, NULL when absent or a missing token."""
    return F.get(_FIELDS, F.col(_idx(name)) - 1)


def _number(text: Column, dtype: T.DataType) -> Column:
    """Numeric value of decimal text, NULL for anything else; integer columns also take ``98101.0``."""
    d = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(WHOLE), text.try_cast("long")).otherwise(
            F.when(d == F.floor(d), d.try_cast("long")))
    return d


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parsed staging columns and a rejection reason (NULL when accepted).

    Header lines of accepted files carry ``kind = 'header'``; data lines
    ``kind = 'data'``.
    """
    data = _with_headers(lines)
    header = F.col("line_no") == 1
    values = []
    bad = F.lit(False)
    for name, dtype in STAGING_COLUMNS:
        t = _field(name)
        if isinstance(dtype, T.StringType):
            values.append(t.alias(name))
        else:
            v = _number(t, dtype)
            bad = bad | (t.isNotNull() & v.isNull())
            values.append(v.alias(name))
    reason = (F.when(~F.coalesce("accepted", F.lit(False)), F.lit("missing_header"))
              .when(header, F.lit(None).cast("string"))
              .when(F.size(_FIELDS) > F.col("n_columns"), F.lit("too_many_fields"))
              .when(bad, F.lit("bad_number")))
    return data.select("file_name", "line_no", "line", "landed_at",
                       F.when(header, F.lit("header")).otherwise(F.lit("data")).alias("kind"),
                       reason.alias("reason"), *values)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every data line and every rejected header, its reason NULL when accepted."""
    return classified_lines(lines).where((F.col("kind") == "data") | F.col("reason").isNotNull())


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Typed staging rows of every accepted data line, keyed by (file_name, line_no)."""
    c = classified_lines(lines)
    return (c.where((F.col("kind") == "data") & F.col("reason").isNull())
            .select("file_name", "line_no", *STAGING_NAMES))


def quarantine_extract_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their original text and one reason."""
    return (classified_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def header_mapping_report(lines: DataFrame) -> DataFrame:
    """Per file: header width, mapped and unmapped headers, missing required ones, data lines.

    A file whose first line has not arrived is listed without headers.
    """
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if((F.col("line_no") > 1) & (clean_line("line") != "")).alias("data_lines"))
    none = F.array().cast("array<string>")
    required = F.array_sort(F.array(*[F.lit(r) for r in REQUIRED_HEADERS]))
    absent = {"n_columns": F.lit(0), "mapped": F.lit(0), "unmapped_headers": none, "missing_required": required,
              "accepted": F.lit(False)}
    return (files.join(file_headers(lines).drop("landed_at"), "file_name", "left")
            .select("file_name", "landed_at", *[F.coalesce(c, value).alias(c) for c, value in absent.items()],
                    "data_lines"))


def extract_date(file_name: Column) -> Column:
    """The YYYYMMDD date carried in a file name."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{8})", 1), "yyyyMMdd")


LATEST_COLUMNS = ["dolvehicleid", "extract_date", "file_name", "line_no"] + [
    n for n in STAGING_NAMES if n != "dolvehicleid"]


def latest_rows(parsed: DataFrame) -> DataFrame:
    """Per vehicle of the accepted rows, the one from the newest extract date (then landed_at, file, line)."""
    rows = parsed.where(F.col("dolvehicleid").isNotNull()).withColumn("extract_date", extract_date(F.col("file_name")))
    rest = [n for n in STAGING_NAMES if n != "dolvehicleid"]
    best = rows.groupBy("dolvehicleid").agg(
        F.max(F.struct("extract_date", "landed_at", "file_name", "line_no", *rest)).alias("r"))
    return best.select("dolvehicleid", *[F.col(f"r.{n}").alias(n) for n in LATEST_COLUMNS[1:]])


def latest_extract_rows(lines: DataFrame) -> DataFrame:
    """Per vehicle, its accepted row from the most recent extract."""
    return latest_rows(judged_lines(lines).where(F.col("reason").isNull()))


def extract_vs_snapshot_diff(latest: DataFrame, staging: DataFrame) -> DataFrame:
    """Per vehicle of the latest extract rows: 'unknown', 'same' or 'changed' and the differing columns."""
    compared = [n for n in STAGING_NAMES if n != "dolvehicleid"]
    snap = staging.dropDuplicates(["dolvehicleid"]).select(
        "dolvehicleid", F.lit(True).alias("__known"), *[F.col(n).alias(f"__s_{n}") for n in compared])
    j = latest.join(snap, "dolvehicleid", "left")
    flags = F.array(*[F.when(~F.col(n).eqNullSafe(F.col(f"__s_{n}")), F.lit(n)) for n in compared])
    changed = F.filter(flags, lambda x: x.isNotNull())
    known = F.col("__known").isNotNull()
    return j.select(
        "dolvehicleid",
        F.when(~known, F.lit("unknown")).when(F.size(changed) == 0, F.lit("same"))
        .otherwise(F.lit("changed")).alias("status"),
        F.when(known, changed).alias("changed_columns"))
