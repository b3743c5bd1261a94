"""Places for charging sites, chosen one by one by the vehicles they add.

Possible places form a grid.  In each row of it the places within the radius of a vehicle are
one run, so a vehicle counts where the run starts and is taken off where it ends, and running
totals along the rows count the vehicles of every place.  When a site is chosen, only the
vehicles that it newly serves are taken off the places around them.
"""

from __future__ import annotations

from math import degrees, pi, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evstar.plans.circles import EARTH_KM
from evstar.session import scratch_path

#: Grid places per degree.
PER_DEGREE = 100
HALF_TURN = 180 * PER_DEGREE


def _run(y: Column, radius_km: float) -> tuple[Column, Column]:
    """The first place and the length of the run within the radius of (lon, lat) in grid row ``y``, or nulls.

    A run may go on beyond longitude 180.
    """
    row = y / F.lit(PER_DEGREE)
    across = F.sin(F.radians(row - F.col("lat")) / 2) ** 2
    along = ((F.lit(sin(min(radius_km / EARTH_KM, pi) / 2) ** 2) - across)
             / (F.cos(F.radians("lat")) * F.cos(F.radians(row))))
    wide = F.degrees(2 * F.asin(F.sqrt(along)))
    first = F.ceil((F.col("lon") - wide) * PER_DEGREE)
    length = F.least(F.floor((F.col("lon") + wide) * PER_DEGREE) - first + 1, F.lit(2 * HALF_TURN))
    # near a pole the circle holds all longitudes
    return (F.when(along >= 1, 1 - HALF_TURN).when(along >= 0, F.pmod(first + HALF_TURN - 1, F.lit(2 * HALF_TURN))
                                                   - HALF_TURN + 1).cast("int"),
            F.when(along >= 1, 2 * HALF_TURN).when(along >= 0, length).cast("int"))


def vehicles_by_place(points: DataFrame, radius_km: float) -> DataFrame:
    """(x, y, vehicles): the vehicles of ``points`` (lon, lat, n) within the radius of each grid place."""
    reach = degrees(radius_km / EARTH_KM)
    rows = points.withColumn("y", F.explode(F.sequence(
        F.ceil(F.greatest(F.lit(-90.0), F.col("lat") - reach - 0.01) * PER_DEGREE).cast("int"),
        F.floor(F.least(F.lit(90.0), F.col("lat") + reach + 0.01) * PER_DEGREE).cast("int"))))
    first, length = _run(F.col("y"), radius_km)
    runs = (rows.select("y", "n", first.alias("first"), length.alias("length")).where("length > 0")
            .withColumn("end", F.col("first") + F.col("length")))

    def step(x: Column, n: Column) -> Column:
        return F.struct(x.cast("int").alias("x"), n.alias("n"))

    n, end, last = F.col("n"), F.col("end"), F.lit(HALF_TURN + 1)
    steps = F.when(end <= last, F.array(step(F.col("first"), n), step(end, -n))).otherwise(
        F.array(step(F.col("first"), n), step(last, -n), step(F.lit(1 - HALF_TURN), n), step(end - 2 * HALF_TURN, -n)))
    changes = (runs.select("y", F.explode(steps).alias("s")).groupBy("y", F.col("s.x").alias("x"))
               .agg(F.sum("s.n").alias("n")))
    row = Window.partitionBy("y").orderBy("x")
    counted = changes.select("y", "x", F.sum("n").over(row).alias("vehicles"), F.lead("x").over(row).alias("next"))
    return counted.where("vehicles > 0").select(
        F.explode(F.sequence(F.col("x"), F.col("next") - 1)).alias("x"), "y", "vehicles")


def plan_charging_sites(points: DataFrame, radius_km: float = 5.0, sites: int = 20) -> DataFrame:
    """(site, lon, lat, vehicles, new_vehicles): each site serves the most vehicles that none before it serves.

    ``points`` (lon, lat) has one row per vehicle; those without a location take no part.  Ties go
    to the smaller longitude, then latitude.  There are fewer sites if no place would serve a
    further vehicle.
    """
    spark = points.sparkSession
    base = scratch_path(spark, "sites")
    (points.where("lon IS NOT NULL AND lat IS NOT NULL").groupBy("lon", "lat").agg(F.count("*").alias("n"))
     .write.parquet(f"{base}/points"))
    located = spark.read.parquet(f"{base}/points")
    vehicles_by_place(located, radius_km).write.parquet(f"{base}/served")
    served = spark.read.parquet(f"{base}/served")

    def within(x: int, y: int) -> Column:
        first, length = _run(F.lit(y), radius_km)
        reach = degrees(radius_km / EARTH_KM) + 0.01
        near = F.col("lat").between(y / PER_DEGREE - reach, y / PER_DEGREE + reach)
        return near & F.coalesce(F.pmod(F.lit(x) - first, F.lit(2 * HALF_TURN)) < length, F.lit(False))

    left, unserved, chosen = served, F.lit(True), []
    while len(chosen) < sites:
        best = left.orderBy(F.desc("vehicles"), "x", "y").first()
        if best is None or best["vehicles"] < 1:
            break
        x, y = best["x"], best["y"]
        total = served.where((F.col("x") == x) & (F.col("y") == y)).first()["vehicles"]
        chosen.append((len(chosen) + 1, x / PER_DEGREE, y / PER_DEGREE, total, best["vehicles"]))
        taken = vehicles_by_place(located.where(within(x, y) & unserved), radius_km)
        taken.withColumn("vehicles", -F.col("vehicles")).write.mode("append").parquet(f"{base}/taken")
        unserved = unserved & ~within(x, y)
        left = (served.unionByName(spark.read.parquet(f"{base}/taken")).groupBy("x", "y")
                .agg(F.sum("vehicles").alias("vehicles")))
    return spark.createDataFrame(chosen, "site int, lon double, lat double, vehicles bigint, new_vehicles bigint")
