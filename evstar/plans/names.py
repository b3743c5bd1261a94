"""Makes and models that may be misspelt: names one character apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.plans.repair import with_normal_names
from evstar.plans.updates import snapshot_vehicles
from evstar.session import ensure_checkpoint_dir


def one_apart(names: DataFrame) -> DataFrame:
    """(kind, make_name, a, b): names of one kind and make that one inserted, deleted or replaced character parts.

    Every name is listed as it is and without each of its characters.  An insertion leaves a name
    equal to another one without a character, and a replacement leaves two equal without the
    character at the same place, so only names that share a list are ever paired.  ``a`` is the
    shorter name, or the smaller text if equally long.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    cut = names.select("*", place).withColumn(
        "rest", F.concat(F.substring("name", F.lit(1), F.col("place") - 1), F.expr("substring(name, place + 1)")))
    # makes have no make of their own; an empty text stands for it, as names are never empty
    key = ["kind", "of", "rest"]
    cut = cut.withColumn("of", F.coalesce("make_name", F.lit("")))
    whole = names.select("kind", F.coalesce("make_name", F.lit("")).alias("of"), F.col("name").alias("rest"),
                         F.col("name").alias("a"))
    longer = whole.join(cut.withColumnRenamed("name", "b"), key)
    replaced = cut.withColumnRenamed("name", "a").drop("make_name").join(
        cut.withColumnRenamed("name", "b"), [*key, "place"]).where("a < b")
    return longer.select("kind", "make_name", "a", "b").unionByName(
        replaced.select("kind", "make_name", "a", "b")).distinct()


def misspelt_names(staging: DataFrame) -> DataFrame:
    """(kind, make_name, suspect, likely, suspect_vehicles, likely_vehicles, shared_vins) per pair of close names.

    The suspect has fewer vehicles; on a tie it is the greater text.  ``shared_vins`` counts the VIN
    prefixes listed with both names, which speaks for a misspelling.  Models are compared and
    counted within their make.
    """
    # vehicles are counted by their exact spellings first, which leaves few texts to normalize
    spelt = (snapshot_vehicles(staging).where("make IS NOT NULL").groupBy("make", "model", "vin")
             .agg(F.count("*").alias("n")))
    listed = with_normal_names(spelt, ["make", "model"]).where("make IS NOT NULL")
    makes = listed.select(F.lit("make").alias("kind"), F.lit(None).cast("string").alias("make_name"),
                          F.col("make").alias("name"), "vin", "n")
    models = listed.where("model IS NOT NULL").select(
        F.lit("model").alias("kind"), F.col("make").alias("make_name"), F.col("model").alias("name"), "vin", "n")
    ensure_checkpoint_dir(staging.sparkSession)
    by_vin = (makes.unionByName(models).groupBy("kind", "make_name", "name", "vin").agg(F.sum("n").alias("n"))
              .checkpoint())
    names = by_vin.groupBy("kind", "make_name", "name").agg(F.sum("n").alias("vehicles"))
    pairs = one_apart(names.drop("vehicles"))

    def named(df: DataFrame, name: str, value: str) -> DataFrame:
        return df.select("kind", F.coalesce("make_name", F.lit("")).alias("of"), F.col("name").alias(name),
                         F.col(value).alias(f"{name}_{value}"))

    keyed = pairs.withColumn("of", F.coalesce("make_name", F.lit("")))
    counted = (keyed.join(named(names, "a", "vehicles"), ["kind", "of", "a"])
               .join(named(names, "b", "vehicles"), ["kind", "of", "b"]))
    vins = by_vin.where("vin IS NOT NULL")
    both = (keyed.join(named(vins, "a", "vin"), ["kind", "of", "a"]).join(named(vins, "b", "vin"), ["kind", "of", "b"])
            .where("a_vin = b_vin").groupBy("kind", "of", "a", "b").agg(F.count("*").alias("shared_vins")))
    a_suspect = (F.col("a_vehicles") < F.col("b_vehicles")) | (
        (F.col("a_vehicles") == F.col("b_vehicles")) & (F.col("a") > F.col("b")))
    choose = lambda yes, no: F.when(a_suspect, F.col(yes)).otherwise(F.col(no))
    return counted.join(both, ["kind", "of", "a", "b"], "left").select(
        "kind", "make_name", choose("a", "b").alias("suspect"), choose("b", "a").alias("likely"),
        choose("a_vehicles", "b_vehicles").alias("suspect_vehicles"),
        choose("b_vehicles", "a_vehicles").alias("likely_vehicles"),
        F.coalesce("shared_vins", F.lit(0)).cast("long").alias("shared_vins"))
