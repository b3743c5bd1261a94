"""Load jobs: schema lifecycle, staging, normalize and the full refresh.

``normalize`` validates the staging snapshot, builds the five tables and
publishes them in one commit of a ``WarehouseStore``; a broken rule raises
``LoadError`` before anything is written.  ``full_refresh`` stages,
normalizes and reports inside one change, so a failure at any step leaves
the last good warehouse and reports as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evstar.operators.topk import order_by
from evstar.plans.extracts import judged_lines, latest_rows
from evstar.plans.reports import REPORTS, run_report_batch
from evstar.plans.store import Change, WarehouseStore
from evstar.plans.updates import upsert_registrations, validate_updates
from evstar.plans.validate import breaks_rules, broken_rules, validate_staging
from evstar.plans.warehouse import build_warehouse
from evstar.schema import STAGING_NAMES, STAGING_SCHEMA, TABLE_SPECS, WAREHOUSE_TABLES, dependents
from evstar.sources.csv import csv_scan

log = logging.getLogger(__name__)

STAGING_TABLE = "stagingev"


class LoadError(RuntimeError):
    """A load step failed; ``broken`` lists violated rules when validation failed."""

    def __init__(self, message: str, broken: list[str] | None = None):
        super().__init__(message)
        self.broken = broken or []


def _empty(spark: SparkSession, name: str) -> DataFrame:
    schema = STAGING_SCHEMA if name == STAGING_TABLE else TABLE_SPECS[name].schema
    return spark.createDataFrame([], schema)


# schema lifecycle -------------------------------------------------------

def truncate_tables(store: WarehouseStore, names: list[str], cascade: bool = True) -> list[str]:
    """Empty the named tables and every table referencing them; schemas stay.

    If any named table does not exist nothing changes and ``LoadError`` is raised.
    """
    change = store.begin()
    missing = [n for n in names if n not in change.state]
    if missing:
        raise LoadError(f"cannot truncate missing tables: {', '.join(missing)}")
    targets = list(names)
    if cascade:
        for n in names:
            targets += [d for d in dependents(n) if d in change.state and d not in targets]
    for n in targets:
        change.write(n, _empty(store.spark, n))
    change.commit()
    return targets


def reset_schema(change: Change) -> None:
    """Replace the five warehouse tables with empty typed ones inside ``change``."""
    for spec in WAREHOUSE_TABLES:
        change.write(spec.name, _empty(change.store.spark, spec.name))


# normalize ---------------------------------------------------------------

def normalize_into(change: Change, staging: DataFrame, load_date: dt.date | str | None = None) -> dict[str, int]:
    """Validate ``staging`` and stage all five tables in ``change`` (not committed)."""
    broken = broken_rules(validate_staging(staging))
    if broken:
        raise LoadError("staging breaks warehouse rules: " + "; ".join(broken), broken)
    wh = build_warehouse(staging, load_date)
    return {name: change.write(name, df) for name, df in wh.tables().items()}


def normalize(store: WarehouseStore, staging: DataFrame,
              load_date: dt.date | str | None = None) -> DataFrame:
    """Build and publish the five tables together; returns ``table_name, row_count``."""
    change = store.begin()
    counts = normalize_into(change, staging, load_date)
    change.commit()
    rows = [(n, counts[n]) for n in counts]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


# load one extract ----------------------------------------------------------

@dataclass
class LoadResult:
    counts: DataFrame
    rows: int
    columns: list[str]
    preview: list[tuple] = field(default_factory=list)


def dataset_profile(df: DataFrame, keys: list[str] | None = None, n: int = 5) -> tuple[int, list[str], list[tuple]]:
    """Row count, column names and the first ``n`` rows under an explicit order."""
    rows = df.count()
    preview = [tuple(r) for r in order_by(df, *(keys or df.columns)).limit(n).collect()]
    return rows, list(df.columns), preview


def load_registrations(store: WarehouseStore, csv_path: str | list[str],
                       load_date: dt.date | str | None = None) -> LoadResult:
    """Empty staging and the warehouse, stage one CSV extract, normalize it, profile it.

    Three commits, as three separate steps: the emptying, the staging
    append, and the all-or-nothing normalize.
    """
    spark = store.spark
    emptied = store.begin()
    for name in [STAGING_TABLE] + [t.name for t in WAREHOUSE_TABLES]:
        emptied.write(name, _empty(spark, name))
    emptied.commit()

    rows = csv_scan(spark, csv_path, source_headers=True)
    staged = store.begin()
    current = store.table(STAGING_TABLE)
    staged.write(STAGING_TABLE, current.unionByName(rows.select(*current.columns)))
    staged.commit()

    staging = store.table(STAGING_TABLE)
    normalize(store, staging, load_date)
    n, cols, preview = dataset_profile(staging, ["dolvehicleid"] + [c for c in STAGING_NAMES if c != "dolvehicleid"])
    log.info("staged %d rows x %d columns: %s", n, len(cols), cols)
    for row in preview:
        log.info("  %s", row)
    return LoadResult(store.row_counts(), n, cols, preview)


def extract_load(store: WarehouseStore, lines: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Build the warehouse from raw extract lines; returns the new fact table.

    Staging is each vehicle's latest accepted row.  Rejected lines are
    quarantined with their reason, and so are latest rows that break a
    warehouse rule; no older row takes their place.  Everything is
    published in one commit, so a failure leaves the last warehouse as it was.
    """
    change = store.begin()
    change.write_split(judged_lines(lines), F.col("reason").isNull(), ("extract_lines_parsed", "extract_quarantine"))
    latest = latest_rows(change.read("extract_lines_parsed")).select(*STAGING_NAMES)
    change.write_split(latest, ~breaks_rules(), (STAGING_TABLE, "staging_quarantine"))
    normalize_into(change, change.read(STAGING_TABLE).select(*STAGING_NAMES), load_date)
    change.commit()
    return store.table("electric_vehicles")


# reports ---------------------------------------------------------------------

def reports_into(change: Change) -> dict[str, int]:
    """Run the reports on the tables of ``change`` and stage their results; returns their row counts."""
    folder = f"{change.store.root}/runs/{change.run}/reports"
    status = run_report_batch(change.store.spark, change.read, folder).collect()
    failed = [row["title"] for row in status if row["status"] == "error"]
    if failed:
        raise LoadError("reports failed: " + ", ".join(failed), failed)
    for row in status:
        change.state[row["title"]] = (f"{folder}/{row['title']}", row["row_count"])
    return {row["title"]: row["row_count"] for row in status}


# feed refresh ------------------------------------------------------------------

REGISTRATIONS_TABLE = "registrations"


def publish(store: WarehouseStore, registrations: DataFrame, load_date: dt.date | str | None = None,
            rejected_updates: DataFrame | None = None) -> None:
    """Store the registrations, the warehouse built from them and its reports in one commit.

    Rows that break a warehouse rule are quarantined instead of loaded, and so are
    ``rejected_updates``.  If any step fails, everything stored before stays as it was.
    """
    change = store.begin()
    if rejected_updates is not None:
        change.write("update_quarantine", rejected_updates)
    change.write_split(registrations, ~breaks_rules(), (STAGING_TABLE, "staging_quarantine"), REGISTRATIONS_TABLE)
    normalize_into(change, change.read(STAGING_TABLE).select(*STAGING_NAMES), load_date)
    reports_into(change)
    change.commit()


def feed_refresh(store: WarehouseStore, updates: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Bring a published warehouse up to date with the change feed; returns how its reports changed.

    One row per report and label of its old or new result, with the number that each has for
    it, null where the label is missing, as when a make enters the leading ten.
    """
    before = {r.name: store.table(r.name) for r in REPORTS}
    merged = upsert_registrations(store.table(REGISTRATIONS_TABLE), updates)
    publish(store, merged, load_date, validate_updates(updates))

    def numbers(result: DataFrame, name: str, value: str) -> DataFrame:
        label = F.col(result.columns[0]).cast("string") if len(result.columns) > 1 else F.lit("total")
        number = F.col(result.columns[-1]).cast("double")
        empty = {"old_value", "new_value"} - {value}
        return result.select(F.lit(name).alias("report"), label.alias("label"), number.alias(value),
                             *[F.lit(None).cast("double").alias(c) for c in empty])

    sides = [numbers(found, name, value) for name in before
             for found, value in ((before[name], "old_value"), (store.table(name), "new_value"))]
    return (reduce(DataFrame.unionByName, sides).groupBy("report", "label")
            .agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")))


# full refresh ----------------------------------------------------------------

def full_refresh(store: WarehouseStore, staging: DataFrame,
                 load_date: dt.date | str | None = None) -> DataFrame:
    """Reset, stage, normalize and report in one change; returns ``object_name, row_count``.

    The first failing step raises and nothing is committed, so the last
    good warehouse and reports stay readable.  Re-running with the same
    snapshot and load date gives identical tables.
    """
    spark = store.spark
    change = store.begin()
    reset_schema(change)
    n_staging = change.write(STAGING_TABLE, staging.select(*STAGING_NAMES))
    staged = change.read(STAGING_TABLE)
    counts = normalize_into(change, staged, load_date)

    report_counts = reports_into(change)
    change.commit()
    rows = [(STAGING_TABLE, n_staging)] + list(counts.items()) + list(report_counts.items())
    return spark.createDataFrame(rows, "object_name string, row_count bigint")


def _counts_sql(names: list[str], label: str) -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS {label}, count(*) AS row_count FROM {n}" for n in names)


# Reference SQL (DuckDB) for the load jobs: follow the warehouse CTEs.
NORMALIZE_SQL = _counts_sql([t.name for t in WAREHOUSE_TABLES], "table_name")
TRUNCATE_CASCADE_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, "
    + ("count(*) * 0" if t.name in ("makes", "models", "electric_vehicles") else "count(*)")
    + f" AS row_count FROM {t.name}" for t in WAREHOUSE_TABLES)


def full_refresh_sql() -> str:
    """Row counts of staging, the five tables and the five report results, after the warehouse CTEs."""
    from evstar.plans.reports import REPORT_ROW_COUNTS_SQL
    rows = [f"SELECT '{STAGING_TABLE}' AS object_name, count(*) AS row_count FROM stagingev",
            _counts_sql([t.name for t in WAREHOUSE_TABLES], "object_name")]
    rows += [f"SELECT '{name}' AS object_name, CAST(({sql}) AS BIGINT) AS row_count"
             for name, sql in REPORT_ROW_COUNTS_SQL.items()]
    return " UNION ALL ".join(rows)
