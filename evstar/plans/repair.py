"""Repairs of a staging snapshot before it is loaded.

Different spellings of one make would each become a make of their own, and rows without
a make, model or vehicle type never reach the fact.  Vehicles with the same VIN prefix are
of one kind, so most of what is missing can be read from their other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.functions import normalize_make
from evstar.plans.updates import snapshot_vehicles
from evstar.schema import REGISTRATION_NAMES

#: Columns that the VIN prefix determines, in staging order.
REPAIRED = ["make", "model", "electricvehicletype"]


def with_normal_names(staging: DataFrame, columns: Sequence[str] = REPAIRED) -> DataFrame:
    """``staging`` with one spelling per make, model and vehicle type; blank names are null."""
    def normal(name):
        text = normalize_make(F.col(name))
        return F.when(text != "", text)

    return staging.withColumns({c: normal(c) for c in columns})


def usual_names(vehicles: DataFrame) -> DataFrame:
    """(vin, usual_<column>): the value that most vehicles of a VIN prefix have, ties to the smaller text.

    Vehicles are first counted by all three values together, so that a VIN prefix with very many
    vehicles arrives as a few rows.
    """
    kinds = vehicles.where("vin IS NOT NULL").groupBy("vin", *REPAIRED).agg(F.count("*").alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("value"))
                                 for i, c in enumerate(REPAIRED)])).alias("v")
    votes = (kinds.select("vin", "n", values).where("v.value IS NOT NULL")
             .groupBy("vin", "v.at", "v.value").agg(F.sum("n").alias("n")))
    best = [F.min(F.when(F.col("at") == i, F.struct(-F.col("n"), "value"))).getField("value").alias(f"usual_{c}")
            for i, c in enumerate(REPAIRED)]
    return votes.groupBy("vin").agg(*best)


def repair_staging(staging: DataFrame) -> DataFrame:
    """One row per vehicle with unified names, gaps filled from its VIN prefix, and the ``filled`` columns' names.

    A gap stays where the VIN is missing or no vehicle of the prefix has a value.  Filled
    values are no votes, so repairing the result again changes nothing.
    """
    vehicles = with_normal_names(snapshot_vehicles(staging))
    gap = F.greatest(*[F.col(c).isNull() for c in REPAIRED]) & F.col("vin").isNotNull()
    none = F.array().cast("array<string>")
    # whole rows, nearly all, pass by the join
    whole = vehicles.where(~gap).withColumn("filled", none)
    gaps = vehicles.where(gap).join(usual_names(vehicles), "vin", "left")
    filled = F.filter(F.array(*[F.when(F.col(c).isNull() & F.col(f"usual_{c}").isNotNull(), F.lit(c))
                                for c in REPAIRED]), lambda name: name.isNotNull())
    mended = (gaps.withColumn("filled", filled)
              .withColumns({c: F.coalesce(c, f"usual_{c}") for c in REPAIRED}))
    columns = [*REGISTRATION_NAMES, "filled"]
    return whole.select(*columns).unionByName(mended.select(*columns))
