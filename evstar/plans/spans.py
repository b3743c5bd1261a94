"""How many vehicles changed in any span of days, from one small summary per day and county."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.plans.updates import utc_day, valid_messages

#: Sketches of 2^14 registers are within 5% of the true number but for one case in a billion,
#: and exact while they hold few vehicles.
SKETCH_SIZE = 14


def daily_changes(updates: DataFrame) -> DataFrame:
    """(day, county, messages, vehicles): each day's applicable new states per county.

    ``vehicles`` is a sketch of the vehicles' ids; sketches of several days can be merged without
    counting a vehicle twice.
    """
    return (valid_messages(updates).where("op = 'U'").groupBy(utc_day("changed_at").alias("day"), "county")
            .agg(F.count("*").alias("messages"),
                 F.hll_sketch_agg("dolvehicleid", SKETCH_SIZE).alias("vehicles")))


def changed_vehicles(summaries: DataFrame, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """(from_day, to_day, county, messages, est_vehicles) per span, both ends included, and county with a change."""
    asked = F.array(*[F.struct(F.lit(a).alias("from_day"), F.lit(b).alias("to_day")) for a, b in spans])
    return (summaries.select("*", F.explode(asked).alias("span")).select("*", "span.*")
            .where("day BETWEEN from_day AND to_day").groupBy("from_day", "to_day", "county")
            .agg(F.sum("messages").alias("messages"),
                 F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("est_vehicles")))
