"""The change feed: validation, the merge into registrations, lateness and churn.

A change message carries a vehicle's full new state ('U') or its removal
('D').  Messages can be delivered twice, arrive out of order and days late,
so every job first keeps each ``update_id`` once and decides per vehicle by
the time the change took effect, never by arrival order.

All per-vehicle decisions are ``max(struct(...))`` aggregates: a map-side
partial step keeps one candidate per vehicle per task, so a vehicle with
many messages never gathers its rows in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.functions import text_length, zip_text
from evstar.schema import REGISTRATION_NAMES, STAGING_NAMES

# Length limits a 'U' message must meet: the warehouse's text column limits.
UPDATE_LENGTH_LIMITS: list[tuple[str, int]] = [
    ("make", 100), ("model", 100), ("city", 100), ("county", 100), ("state", 50),
    ("electricvehicletype", 50), ("vin", 50), ("electricutility", 150), ("zipcode", 5),
]

REASONS = ["bad_op", "null_model_year", "too_long"]


def distinct_messages(updates: DataFrame) -> DataFrame:
    """Each update_id once (redeliveries are identical rows)."""
    return updates.dropDuplicates(["update_id"])


def rejection_reason() -> Column:
    """The first rule a message breaks, or NULL when it can be applied."""
    op = F.col("op")
    too_long = F.lit(False)
    for name, limit in UPDATE_LENGTH_LIMITS:
        value = zip_text(name) if name == "zipcode" else F.col(name)
        too_long = too_long | F.coalesce(text_length(value) > limit, F.lit(False))
    is_u = op == "U"
    return (F.when(op.isNull() | ~op.isin("U", "D"), F.lit("bad_op"))
            .when(is_u & F.col("modelyear").isNull(), F.lit("null_model_year"))
            .when(is_u & too_long, F.lit("too_long")))


def with_reason(updates: DataFrame) -> DataFrame:
    return distinct_messages(updates).withColumn("reason", rejection_reason())


def validate_updates(updates: DataFrame) -> DataFrame:
    """One row per message that cannot be applied, with the first reason it fails."""
    return (with_reason(updates).where(F.col("reason").isNotNull())
            .select("update_id", "dolvehicleid", "op", "reason"))


def valid_messages(updates: DataFrame) -> DataFrame:
    """Applicable messages, each update_id once, in the feed's columns."""
    return with_reason(updates).where(F.col("reason").isNull()).drop("reason")


def update_batch(updates: DataFrame) -> DataFrame:
    """The applicable 'U' messages, each once, as staging rows (a batch for the warehouse)."""
    return valid_messages(updates).where(F.col("op") == "U").select(*STAGING_NAMES)


def deciding_messages(valid: DataFrame) -> DataFrame:
    """Per vehicle, the message with the latest changed_at (then received_at, then update_id)."""
    payload = ["op"] + [c for c in STAGING_NAMES if c != "dolvehicleid"]
    best = valid.groupBy("dolvehicleid").agg(
        F.max(F.struct("changed_at", "received_at", "update_id", *payload)).alias("m"))
    return best.select("dolvehicleid", *[F.col(f"m.{c}").alias(c)
                                         for c in ["changed_at", "received_at", "update_id"] + payload])


def snapshot_vehicles(staging: DataFrame) -> DataFrame:
    """The snapshot keyed by vehicle: copies of one dolvehicleid are one row.

    Few vehicles have copies, so rows are shuffled first; sorting each input split before
    would hold all of it in memory and drop next to nothing.
    """
    return staging.repartition("dolvehicleid").dropDuplicates(["dolvehicleid"]).select(*REGISTRATION_NAMES)


def merge_decisions(current: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply one decision per vehicle: 'D' removes it, 'U' replaces or adds its row.

    Vehicles without a decision keep their row.  Applying the same
    decisions twice gives the same table.
    """
    untouched = current.join(decisions.select("dolvehicleid"), "dolvehicleid", "left_anti")
    upserted = decisions.where(F.col("op") == "U").select(*REGISTRATION_NAMES)
    return untouched.select(*REGISTRATION_NAMES).unionByName(upserted)


def upsert_registrations(staging: DataFrame, updates: DataFrame) -> DataFrame:
    """The snapshot after the whole change feed, one row per remaining vehicle."""
    return merge_decisions(snapshot_vehicles(staging), deciding_messages(valid_messages(updates)))


def utc_day(moment: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def registrations_as_of(staging: DataFrame, updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The registrations as they stood at ``as_of`` (with a time zone), one row per vehicle.

    Changes count by when they took effect, also those that arrived later.
    """
    micros = round(as_of.timestamp() * 1_000_000)
    known = updates.where(F.unix_micros("changed_at") <= micros)
    return upsert_registrations(staging, known)


def late_updates_report(updates: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per UTC day of changed_at: messages, those later than ``late_hours``, worst delay."""
    delay_h = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(3_600_000_000.0)
    per = (distinct_messages(updates)
           .groupBy(utc_day("changed_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count_if(delay_h > late_hours).alias("late_messages"),
                F.max(delay_h).alias("max_delay_hours")))
    return per.withColumn("p_late", F.col("late_messages") / F.col("messages"))


def update_churn_by_county(staging: DataFrame, updates: DataFrame) -> DataFrame:
    """New, changed and removed vehicles per county among the applicable messages.

    A 'U' counts in its own county; a 'D' in the county of the snapshot row
    it removes.  The snapshot is reduced to (id, county) once, so the join
    moves two columns.
    """
    known = staging.dropDuplicates(["dolvehicleid"]).select(
        "dolvehicleid", F.col("county").alias("snapshot_county"), F.lit(True).alias("in_snapshot"))
    msgs = valid_messages(updates).select("dolvehicleid", "op", "county")
    j = msgs.join(known, "dolvehicleid", "left")
    kind = (F.when(F.col("op") == "D", F.lit("removed"))
            .when(F.col("in_snapshot"), F.lit("changed")).otherwise(F.lit("new")))
    county = F.when(F.col("op") == "D", F.col("snapshot_county")).otherwise(F.col("county"))
    return (j.groupBy(county.alias("county"), kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("dolvehicleid").alias("vehicles")))


# Reference SQL (DuckDB) for the change-feed jobs over ``stagingev`` and
# ``stagingev_updates`` views.
def _too_long_sql() -> str:
    parts = []
    for name, limit in UPDATE_LENGTH_LIMITS:
        value = "CAST(CAST(zipcode AS BIGINT) AS VARCHAR)" if name == "zipcode" else name
        parts.append(f"coalesce(length(rtrim({value})) > {limit}, false)")
    return " OR ".join(parts)


FEED_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM stagingev_updates),
r AS (
  SELECT *, CASE WHEN op IS NULL OR op NOT IN ('U', 'D') THEN 'bad_op'
                 WHEN op = 'U' AND modelyear IS NULL THEN 'null_model_year'
                 WHEN op = 'U' AND ({_too_long_sql()}) THEN 'too_long' END AS reason
  FROM m
),
v AS (SELECT * EXCLUDE (reason) FROM r WHERE reason IS NULL)
"""

VALIDATE_UPDATES_SQL = FEED_SQL + (
    "SELECT update_id, dolvehicleid, op, reason FROM r WHERE reason IS NOT NULL")
LATE_UPDATES_REPORT_SQL = """
WITH m AS (SELECT DISTINCT * FROM stagingev_updates),
d AS (SELECT CAST(changed_at AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 AS delay FROM m)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE delay > 48) AS late_messages,
       max(delay) AS max_delay_hours, count(*) FILTER (WHERE delay > 48) / count(*) AS p_late
FROM d GROUP BY day
"""
UPSERT_REGISTRATIONS_SQL = FEED_SQL + f"""
, ranked AS (SELECT *, row_number() OVER (PARTITION BY dolvehicleid
               ORDER BY changed_at DESC, received_at DESC, update_id DESC) AS rn FROM v)
, decided AS (SELECT * FROM ranked WHERE rn = 1)
, snap AS (SELECT DISTINCT * FROM stagingev)
SELECT {", ".join(REGISTRATION_NAMES)} FROM snap
WHERE dolvehicleid NOT IN (SELECT dolvehicleid FROM decided)
UNION ALL
SELECT {", ".join(REGISTRATION_NAMES)} FROM decided WHERE op = 'U'
"""
UPDATE_CHURN_BY_COUNTY_SQL = FEED_SQL + """
, s AS (SELECT DISTINCT dolvehicleid, county FROM stagingev)
SELECT CASE WHEN v.op = 'D' THEN s.county ELSE v.county END AS county,
       CASE WHEN v.op = 'D' THEN 'removed' WHEN s.dolvehicleid IS NOT NULL THEN 'changed' ELSE 'new' END AS kind,
       count(*) AS messages, count(DISTINCT v.dolvehicleid) AS vehicles
FROM v LEFT JOIN s ON s.dolvehicleid = v.dolvehicleid
GROUP BY 1, 2
"""
