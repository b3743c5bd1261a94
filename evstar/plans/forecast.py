"""Forecasts of registered vehicles from their daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_registrations(daily: DataFrame, days_ahead: int = 30, learned_days: int = 90) -> DataFrame:
    """(day, county, vehicles): each county's forecast for the days after the last of ``daily`` (day, county, vehicles).

    Registrations come and go in small numbers every day, so a county is expected to go on from
    its last count by its mean daily change over the last ``learned_days``, and never below none.
    A county with a single known day stays as it is.
    """
    in_time = Window.partitionBy("county").orderBy(F.desc("day"))
    recent = daily.withColumn("last_day", F.first("day").over(in_time)).where(
        F.datediff("last_day", "day") <= learned_days)
    per = recent.groupBy("county", "last_day").agg(
        F.max_by("vehicles", "day").alias("now"), F.min_by("vehicles", "day").alias("before"),
        F.datediff("last_day", F.min("day")).alias("span"))
    change = F.when(F.col("span") > 0, (F.col("now") - F.col("before")) / F.col("span")).otherwise(0.0)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("ahead")
    return per.select("*", change.alias("change"), ahead).select(
        F.date_add("last_day", F.col("ahead")).alias("day"), "county",
        F.greatest(F.lit(0.0), F.col("now") + F.col("change") * F.col("ahead")).alias("vehicles"))
