"""Analytical reports over the warehouse fact.

Every report here reads the fact in natural keys (``fact_rows``): make and
model names, the region's city, county, ZIP and state, and the fuel type
ride along with each fact row.  Dimension ids are dense in natural-key
order, so grouping by a name is grouping by its id, and no report has to
join the fact back to a dimension.  Reports that do show ids join the
small per-group aggregate to the numbered dimension afterwards.

Each aggregation groups by a low-cardinality key (county, make, model
year) with a map-side partial step, so a hot group costs one row per task
in the shuffle.  Windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evstar.functions import trim_space
from evstar.operators.joins import broadcast_if_small
from evstar.plans.warehouse import Dimensions

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


def counts_by_year_and_type(fact: DataFrame) -> DataFrame:
    """Fact rows per model year and exact fuel type text."""
    return fact.groupBy("model_year", "fuel_type").agg(_n().alias("vehicles"))


def make_share_by_county(fact: DataFrame) -> DataFrame:
    """Each make's share of a county's fact rows; counties by name alone, NULL a group."""
    per = fact.groupBy("county", "make_name").agg(_n().alias("vehicles"))
    county_total = F.sum("vehicles").over(Window.partitionBy("county"))
    return per.select("county", "make_name", "vehicles",
                      (F.col("vehicles") / county_total).alias("share"))


def top_models_per_make(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` models with most fact rows in each make; ties by model name."""
    per = fact.groupBy("make_name", "model_name").agg(_n().alias("vehicles"))
    w = Window.partitionBy("make_name").orderBy(F.col("vehicles").desc(), F.col("model_name").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("make_name", F.col("rank").cast("int"), "model_name", "vehicles"))


def yoy_growth_by_make(fact: DataFrame) -> DataFrame:
    """Fact rows per make and model year, against the same make one model year earlier."""
    per = fact.groupBy("make_name", "model_year").agg(_n().alias("vehicles"))
    prev = per.select("make_name", (F.col("model_year") + 1).alias("model_year"),
                      F.col("vehicles").alias("prev_vehicles"))
    j = per.join(prev, ["make_name", "model_year"], "left")
    growth = (F.col("vehicles") - F.col("prev_vehicles")) / F.col("prev_vehicles")
    return j.select("make_name", "model_year", "vehicles", "prev_vehicles", growth.alias("growth"))


def cumulative_by_model_year(fact: DataFrame) -> DataFrame:
    """Fact rows per model year with the running total in ascending year order.

    The running sum is a window over the per-year counts (one row per year),
    so its single ordered partition holds a few dozen rows.
    """
    per = fact.groupBy("model_year").agg(_n().alias("vehicles"))
    w = Window.orderBy(F.col("model_year").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.select("model_year", "vehicles", F.sum("vehicles").over(w).cast("long").alias("cumulative"))


def range_stats_by_make(fact: DataFrame) -> DataFrame:
    """Count, extremes, mean and sample standard deviation of known range per make."""
    known = fact.where(F.col("electric_range").isNotNull())
    return known.groupBy("make_name").agg(
        _n().alias("vehicles"),
        F.min("electric_range").cast("int").alias("min_range"),
        F.max("electric_range").cast("int").alias("max_range"),
        F.avg("electric_range").alias("mean_range"),
        F.stddev_samp("electric_range").alias("stddev_range"),
    )


def utility_names(utility: str = "electric_utility"):
    """The distinct, trimmed, non-empty utility names of a ``||``-joined text (array)."""
    parts = F.transform(F.split(F.col(utility), r"\|\|"), lambda p: trim_space(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def utility_vehicle_counts(fact: DataFrame) -> DataFrame:
    """Fact rows naming each utility; a row naming k utilities counts once for each."""
    named = fact.where(F.col("electric_utility").isNotNull()).select(
        F.explode(utility_names()).alias("utility"))
    return named.groupBy("utility").agg(_n().alias("vehicles"))


def bev_phev_by_county(fact: DataFrame) -> DataFrame:
    """Battery-electric, plug-in-hybrid and other fact rows per county, with the BEV share."""
    t = F.col("fuel_type")
    per = fact.groupBy("county").agg(
        F.count_if(t == "BEV").alias("bev"),
        F.count_if(t == "PHEV").alias("phev"),
        F.count_if(~t.isin("BEV", "PHEV") | t.isNull()).alias("other"))
    total = F.col("bev") + F.col("phev") + F.col("other")
    return per.select("county", "bev", "phev", "other", (F.col("bev") / total).alias("bev_share"))


def geography_rollup(fact: DataFrame) -> DataFrame:
    """Fact rows per (state, county, city), rolled up to county, state and a grand total.

    The fact is first counted per city (one partial-aggregated shuffle), and
    the roll-up runs over those counts, so the fact is not expanded four times.
    ``level`` tells a rolled-up NULL from a NULL in the data.
    """
    per_city = fact.groupBy("state", "county", "city").agg(_n().alias("n"))
    # a count of nothing, so that an empty fact has its grand total
    nothing = fact.sparkSession.createDataFrame([(None, None, None, 0)], per_city.schema)
    rolled = per_city.unionByName(nothing).rollup("state", "county", "city").agg(
        F.sum("n").cast("long").alias("vehicles"), F.grouping_id().alias("gid")).where("vehicles > 0 OR gid = 7")
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "state", "county", "city", "vehicles")


def new_models_by_year(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per model in the fact: its first and last model year and its fact row count."""
    per = fact.groupBy("make_name", "model_name").agg(
        F.min("model_year").alias("first_year"), F.max("model_year").alias("last_year"),
        _n().alias("vehicles"))
    makes = broadcast_if_small(dims.makes, dims.rows.get("makes"))
    models = broadcast_if_small(dims.models, dims.rows.get("models"))
    named_models = models.join(makes, "make_id").select("model_id", "make_name", "model_name")
    return per.join(named_models, ["make_name", "model_name"]).select(
        "model_id", "make_name", "model_name", "first_year", "last_year", "vehicles")


def county_top_make(fact: DataFrame) -> DataFrame:
    """The make with most fact rows in each county (ties to the smaller name), with counts."""
    per = fact.groupBy("county", "make_name").agg(_n().alias("vehicles"))
    best = per.groupBy("county").agg(
        F.min(F.struct((-F.col("vehicles")).alias("neg"), F.col("make_name").alias("name"))).alias("b"),
        F.sum("vehicles").cast("long").alias("county_vehicles"))
    return best.select("county", F.col("b.name").alias("make_name"),
                       (-F.col("b.neg")).alias("vehicles"), "county_vehicles")


def range_outliers(fact_with_ids: DataFrame, max_groups_broadcast: int = 2_000_000) -> DataFrame:
    """Fact rows whose known range is more than half the group median away from it.

    Groups are (make_id, model_id, model_year).  The exact median keeps one
    counter per distinct range value in each task, so a hot group is
    pre-aggregated before its shuffle; the per-group medians are joined back
    to the rows, broadcast when the number of groups is within the bound.
    """
    keys = ["make_id", "model_id", "model_year"]
    known = fact_with_ids.where(F.col("electric_range").isNotNull())
    stats = known.groupBy(*keys).agg(F.median("electric_range").alias("group_median"),
                                     _n().alias("group_size"))
    stats = broadcast_if_small(stats, stats.count(), max_groups_broadcast)
    j = known.join(stats, keys)
    far = F.abs(F.col("electric_range") - F.col("group_median")) > F.col("group_median") / 2
    return j.where(far).select("vehicle_id", "vin", "electric_range", "group_median", "group_size")


def approx_distinct_vins_by_county(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact fact rows and an HLL estimate of distinct non-NULL VINs per county.

    Each task builds one mergeable HLL sketch per county; the sketch stays
    exact for small counts and has a relative standard error near
    1.04 / sqrt(2 ** lg_config_k) (0.8% at the default) for large ones.
    """
    per = fact.groupBy("county").agg(
        _n().alias("vehicles"), F.hll_sketch_agg(F.col("vin"), lg_config_k).alias("sk"))
    return per.select("county", "vehicles",
                      F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("long").alias("est_distinct_vins"))


def approx_range_quantiles_by_make(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of known range per make, rank error at most n / accuracy."""
    known = fact.where(F.col("electric_range").isNotNull())
    per = known.groupBy("make_name").agg(
        _n().alias("vehicles"),
        F.percentile_approx("electric_range", [0.5, 0.9], accuracy).alias("q"))
    return per.select("make_name", "vehicles", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


# Reference SQL (DuckDB) for the reports above; each follows the warehouse
# CTEs of ``WAREHOUSE_SQL`` and joins the dimensions by id.
_FACT_NAMED = """, f AS (
  SELECT e.*, m.make_name, mo.model_name, r.city, r.county, r.zipcode, r.state, t.fuel_type
  FROM electric_vehicles e JOIN makes m USING (make_id) JOIN models mo USING (model_id)
  JOIN regions r USING (region_id) JOIN vehicle_types t USING (type_id)
)
"""

COUNTS_BY_YEAR_AND_TYPE_SQL = _FACT_NAMED + (
    "SELECT model_year, fuel_type, count(*) AS vehicles FROM f GROUP BY ALL")
MAKE_SHARE_BY_COUNTY_SQL = _FACT_NAMED + (
    "SELECT county, make_name, count(*) AS vehicles, "
    "count(*) / sum(count(*)) OVER (PARTITION BY county) AS share FROM f GROUP BY county, make_name")
TOP_MODELS_PER_MAKE_SQL = _FACT_NAMED + (
    "SELECT make_name, CAST(rn AS INTEGER) AS rank, model_name, vehicles FROM ("
    "SELECT make_name, model_name, count(*) AS vehicles, row_number() OVER ("
    "PARTITION BY make_name ORDER BY count(*) DESC, model_name) AS rn FROM f "
    "GROUP BY make_name, model_name) "
    "WHERE rn <= 3")
YOY_GROWTH_BY_MAKE_SQL = _FACT_NAMED + (
    ", g AS (SELECT make_name, model_year, count(*) AS vehicles FROM f GROUP BY ALL) "
    "SELECT a.make_name, a.model_year, a.vehicles, b.vehicles AS prev_vehicles, "
    "(a.vehicles - b.vehicles) / b.vehicles AS growth FROM g a LEFT JOIN g b "
    "ON a.make_name = b.make_name AND b.model_year = a.model_year - 1")
CUMULATIVE_BY_MODEL_YEAR_SQL = _FACT_NAMED + (
    "SELECT model_year, count(*) AS vehicles, CAST(sum(count(*)) OVER (ORDER BY model_year) AS BIGINT) "
    "AS cumulative FROM f GROUP BY model_year")
RANGE_STATS_BY_MAKE_SQL = _FACT_NAMED + (
    "SELECT make_name, count(*) AS vehicles, min(electric_range) AS min_range, "
    "max(electric_range) AS max_range, avg(electric_range) AS mean_range, "
    "stddev_samp(electric_range) AS stddev_range FROM f WHERE electric_range IS NOT NULL GROUP BY ALL")
UTILITY_VEHICLE_COUNTS_SQL = _FACT_NAMED + (
    "SELECT utility, count(*) AS vehicles FROM (SELECT DISTINCT vehicle_id, "
    "trim(u, ' \t\n\r') AS utility FROM f, unnest(string_split(electric_utility, '||')) AS t(u) "
    "WHERE electric_utility IS NOT NULL) WHERE utility <> '' GROUP BY ALL")
BEV_PHEV_BY_COUNTY_SQL = _FACT_NAMED + (
    "SELECT county, count(*) FILTER (WHERE fuel_type = 'BEV') AS bev, "
    "count(*) FILTER (WHERE fuel_type = 'PHEV') AS phev, "
    "count(*) FILTER (WHERE fuel_type IS NULL OR fuel_type NOT IN ('BEV', 'PHEV')) AS other, "
    "count(*) FILTER (WHERE fuel_type = 'BEV') / count(*) AS bev_share FROM f GROUP BY ALL")
GEOGRAPHY_ROLLUP_SQL = _FACT_NAMED + (
    "SELECT CAST(3 - grouping(state) - grouping(county) - grouping(city) AS INTEGER) AS level, "
    "state, county, city, count(*) AS vehicles FROM f GROUP BY ROLLUP (state, county, city)")
NEW_MODELS_BY_YEAR_SQL = _FACT_NAMED + (
    "SELECT model_id, make_name, model_name, min(model_year) AS first_year, "
    "max(model_year) AS last_year, count(*) AS vehicles FROM f GROUP BY ALL")
COUNTY_TOP_MAKE_SQL = _FACT_NAMED + (
    ", g AS (SELECT county, make_name, count(*) AS vehicles FROM f GROUP BY ALL) "
    "SELECT county, arg_min(make_name, (-vehicles, make_name)) AS make_name, max(vehicles) AS vehicles, "
    "sum(vehicles)::BIGINT AS county_vehicles FROM g GROUP BY county")
RANGE_OUTLIERS_SQL = (
    ", k AS (SELECT * FROM electric_vehicles WHERE electric_range IS NOT NULL), "
    "g AS (SELECT make_id, model_id, model_year, median(electric_range)::DOUBLE AS group_median, "
    "count(*) AS group_size FROM k GROUP BY ALL) "
    "SELECT vehicle_id, vin, electric_range, group_median, group_size FROM k JOIN g "
    "USING (make_id, model_id, model_year) WHERE abs(electric_range - group_median) > group_median / 2")
FACT_DIM_JOIN_SQL = _FACT_NAMED + "SELECT * FROM f"
