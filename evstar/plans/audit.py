"""Delivered extract rows held against what was registered on their extract date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.operators.asof import as_of_join
from evstar.plans.extracts import _idx, extract_date, file_headers, parse_extract_lines
from evstar.plans.history import STATE_COLUMNS
from evstar.schema import STAGING_NAMES

COMPARED = [c for c in STAGING_NAMES if c in STATE_COLUMNS]


def _content() -> Column:
    """A hash of the mapped columns; nulls count by their places."""
    return F.xxhash64(*[x for i, c in enumerate(COMPARED) for x in (
        F.col("mapped")[i], F.col("mapped")[i] & F.col(c).isNull(), F.when(F.col("mapped")[i], F.col(c)))])


def audit_extracts(lines: DataFrame, history: DataFrame) -> DataFrame:
    """One row per accepted extract line of a vehicle: was it true at the start of its extract date?

    ``status`` is 'unknown' if the vehicle had no state by then, 'current' if the row equals the
    state that held, 'outdated' if it equals an earlier one, else 'different'.  ``outdated_since`` is
    when the latest such earlier state ended, and ``changed_columns`` names the columns that differ
    from the state that held, null if none did.  Only columns that the file's header maps count.

    Rows meet the state of their day in one as-of join, and equal earlier states in another that
    also has the row's content as key, so a vehicle's rows never meet all of its states.
    """
    mapped = file_headers(lines).select("file_name", F.array(*[F.col(_idx(c)) > 0 for c in COMPARED]).alias("mapped"))
    day = extract_date(F.col("file_name"))
    rows = (parse_extract_lines(lines).where("dolvehicleid IS NOT NULL").join(mapped, "file_name")
            .withColumn("extract_date", day).withColumn("judged_at", F.timestamp_seconds(F.unix_date(day) * 86_400))
            .withColumn("content", _content()))

    states = history.select("dolvehicleid", "valid_from", "valid_to", *COMPARED)
    dated = as_of_join(rows, states, ["dolvehicleid"], F.col("judged_at"), F.col("valid_from"), "held")

    ended = (states.where("valid_to IS NOT NULL").join(rows.select("dolvehicleid", "mapped").distinct(), "dolvehicleid")
             .select("dolvehicleid", _content().alias("content"), "valid_to"))
    found = as_of_join(dated, ended, ["dolvehicleid", "content"], F.col("judged_at"), F.col("valid_to"), "ended")

    holds = F.col("held").isNotNull() & F.coalesce(F.col("held.valid_to") > F.col("judged_at"), F.lit(True))
    changes = F.filter(F.array(*[F.when(F.col("mapped")[i] & ~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c))
                                 for i, c in enumerate(COMPARED)]), lambda c: c.isNotNull())
    changed = F.when(holds, changes)
    status = (F.when(F.col("held").isNull(), "unknown").when(F.size(changed) == 0, "current")
              .when(F.col("ended").isNotNull(), "outdated").otherwise("different"))
    return (found.withColumn("changed_columns", changed).withColumn("status", status)
            .select("file_name", "line_no", "dolvehicleid", "extract_date", "status",
                    F.when(F.col("status") == "outdated", F.col("ended.valid_to")).alias("outdated_since"),
                    "changed_columns"))
