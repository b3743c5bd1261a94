"""What was registered when: each vehicle's states over time, and counts from them.

The snapshot row is a vehicle's first state and every change message may start or end one.
All of it is one sorted pass per vehicle, so the snapshot and the feed are shuffled once:
redelivered messages and copies of snapshot rows have the same time of effect as their
originals, and only the last message of a moment counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evstar.plans.updates import rejection_reason, utc_day
from evstar.schema import REGISTRATION_NAMES, UPDATES_SCHEMA

STATE_COLUMNS = [c for c in REGISTRATION_NAMES if c != "dolvehicleid"]
VERSION = ["changed_at", "received_at", "update_id"]


def applicable(updates: DataFrame) -> DataFrame:
    """The messages that can be applied, redeliveries included."""
    return updates.where(rejection_reason().isNull())


def vehicle_history(staging: DataFrame, updates: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """(dolvehicleid, valid_from, valid_to, ``columns``): one row per state of a vehicle.

    A state holds from ``valid_from``, null for the snapshot's, until just before ``valid_to``,
    null while it still holds.  Messages that leave all ``columns`` as they were start no new
    state, so with fewer columns there are fewer and longer states.  Messages apply by when they
    took effect, whenever they arrived.

    A vehicle's messages are sorted in one task, which spills to disk if they are many.
    """
    kinds = {f.name: f.dataType for f in UPDATES_SCHEMA}
    first = staging.select("dolvehicleid", *[F.lit(None).cast(kinds[c]).alias(c) for c in VERSION],
                           F.lit("U").alias("op"), F.struct(*columns).alias("state"))
    events = first.unionByName(applicable(updates).select(
        "dolvehicleid", *VERSION, "op", F.struct(*columns).alias("state")))

    in_time = Window.partitionBy("dolvehicleid").orderBy(*VERSION)
    following = F.lead(F.struct("changed_at")).over(in_time)
    last_of_moment = events.withColumn("following", following).where(
        F.col("following").isNull() | ~F.col("following.changed_at").eqNullSafe(F.col("changed_at")))

    before = F.lag(F.struct("op", "state")).over(in_time)
    registered = F.coalesce(F.col("before.op") == "U", F.lit(False))
    same = registered & F.col("before.state").eqNullSafe(F.col("state"))
    turns = last_of_moment.withColumn("before", before).where(
        F.when(F.col("op") == "U", ~same).otherwise(registered))

    return (turns.withColumn("valid_to", F.lead("changed_at").over(in_time)).where("op = 'U'")
            .select("dolvehicleid", F.col("changed_at").alias("valid_from"), "valid_to",
                    *[F.col(f"state.{c}").alias(c) for c in columns]))


def registered_vehicles_by_day(staging: DataFrame, updates: DataFrame) -> DataFrame:
    """(day, county, vehicles): registered vehicles at the end of each UTC day of the feed.

    Every day from the first to the last change has a row for every county that the snapshot
    or an applicable message names, null being one.  A vehicle adds one to its county on the day
    it comes and takes one off on the day it goes; the daily sums are then run up per county.
    Without applicable messages there are no days.
    """
    valid = applicable(updates)
    first, last = valid.agg(F.min(utc_day("changed_at")), F.max(utc_day("changed_at"))).first()
    if first is None:
        return staging.sparkSession.createDataFrame([], "day date, county string, vehicles bigint")
    stays = vehicle_history(staging, updates, ["county"])
    moves = F.explode(F.array(
        F.struct(F.coalesce(utc_day("valid_from"), F.lit(first)).alias("day"), F.lit(1).alias("change")),
        F.struct(utc_day("valid_to").alias("day"), F.lit(-1).alias("change")))).alias("m")
    changes = stays.select("county", moves).select("county", "m.day", "m.change").where("day IS NOT NULL")
    counties = staging.select("county").unionByName(valid.where("op = 'U'").select("county")).distinct()
    grid = counties.select("county", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
                           F.lit(0).alias("change"))
    daily = changes.unionByName(grid).groupBy("county", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("county").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "county", F.sum("change").over(so_far).alias("vehicles"))
