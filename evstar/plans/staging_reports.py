"""Reports over the staging snapshot itself: data quality, hot keys and locations.

These read ``stagingev`` directly, before or beside the warehouse load.
"Vehicle" means one ``dolvehicleid``: rows sharing it are copies of one
listing, so per-vehicle reports first drop the copies with one shuffle on
that id (an id has at most a handful of copies, so it is never hot).
Reports that count rows count every staging row, copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evstar.functions import normalize_make, parse_point, zip_text
from evstar.operators.topk import top_k
from evstar.plans.warehouse import fact_candidates

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


def vehicles(staging: DataFrame) -> DataFrame:
    """One row per dolvehicleid (its copies are equal rows).

    Few vehicles have copies, so rows are shuffled before they are compared.
    """
    return staging.repartition("dolvehicleid").dropDuplicates(["dolvehicleid"])


def msrp_stats_by_model(staging: DataFrame) -> DataFrame:
    """List-price count, extremes and mean per exact (make, model), over vehicles with a price."""
    priced = staging.where((F.col("basemsrp") > 0) & F.col("make").isNotNull() & F.col("model").isNotNull())
    return vehicles(priced).groupBy("make", "model").agg(
        _n().alias("vehicles"), F.min("basemsrp").alias("min_msrp"),
        F.max("basemsrp").alias("max_msrp"), F.avg("basemsrp").alias("avg_msrp"))


def legislative_district_counts(staging: DataFrame) -> DataFrame:
    """Vehicles and battery-electric vehicles per legislative district (NULL a group)."""
    return (vehicles(staging)
            .groupBy(F.col("legislativedistrict").cast("int").alias("district"))
            .agg(_n().alias("vehicles"), F.count_if(F.col("electricvehicletype") == "BEV").alias("bev")))


def vehicle_location_points(staging: DataFrame) -> DataFrame:
    """Longitude and latitude parsed from each vehicle's ``POINT (lon lat)`` text."""
    lon, lat = parse_point(F.col("vehiclelocation"))
    return vehicles(staging).select("dolvehicleid", lon.alias("lon"), lat.alias("lat"))


def grid_cell_counts(points: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Vehicles per grid cell of ``1 / cells_per_degree`` degrees, with the cell's south-west corner."""
    valid = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    cx = F.floor(F.col("lon") * cells_per_degree).cast("int")
    cy = F.floor(F.col("lat") * cells_per_degree).cast("int")
    per = valid.groupBy(cx.alias("cell_x"), cy.alias("cell_y")).agg(_n().alias("vehicles"))
    return per.select("cell_x", "cell_y", (F.col("cell_x") / cells_per_degree).alias("min_lon"),
                      (F.col("cell_y") / cells_per_degree).alias("min_lat"), "vehicles")


def cafv_eligibility_by_make(staging: DataFrame) -> DataFrame:
    """Vehicles per exact (make, eligibility) and their share of the make's vehicles.

    The make total is a window over the already-aggregated pairs (a few rows
    per make), so no second pass over the vehicles is needed.
    """
    per = vehicles(staging).groupBy("make", "cafv_eligibility").agg(_n().alias("vehicles"))
    make_total = F.sum("vehicles").over(Window.partitionBy("make"))
    return per.select("make", "cafv_eligibility", "vehicles",
                      (F.col("vehicles") / make_total).alias("share"))


def vin_prefix_top(staging: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` VIN prefixes on most staging rows, with their share of rows that have a VIN."""
    with_vin = staging.where(F.col("vin").isNotNull())
    total = with_vin.select(_n()).scalar()
    per = with_vin.groupBy("vin").agg(_n().alias("rows"))
    return top_k(per, "rows", "vin", k).select("vin", "rows", (F.col("rows") / total).alias("share"))


def approx_top_vin_prefixes(staging: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter VIN prefixes: every prefix on at least ``report_share`` of VIN rows.

    Counting is one scan with a map-side partial count per prefix, so the
    shuffle carries one row per prefix per task and the counts are exact
    (zero count error).  With the default share every prefix holding 1% of
    the rows is listed and none below 0.5%.
    """
    per = staging.where(F.col("vin").isNotNull()).groupBy("vin").agg(_n().alias("est_rows"))
    total = per.select(F.sum("est_rows")).scalar()  # from the same counts, so the scan is not repeated
    return per.where(F.col("est_rows") >= total * report_share)


def make_name_variants(staging: DataFrame) -> DataFrame:
    """Normal forms of make names spelled in two or more exact ways, with the spellings."""
    per = staging.where(F.col("make").isNotNull()).groupBy("make").agg(_n().alias("n"))
    grouped = per.groupBy(normalize_make(F.col("make")).alias("normalized_make")).agg(
        F.array_sort(F.collect_list("make")).alias("variants"), F.sum("n").cast("long").alias("rows"))
    return grouped.where(F.size("variants") >= 2)


def staging_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Groups of staging rows equal in all columns (NULL equal to NULL) with their size.

    Few rows have copies, so counting within each input split before the shuffle would hold
    nearly all of it in memory.
    """
    return (staging.repartition("dolvehicleid").groupBy(*staging.columns).agg(_n().alias("copies"))
            .where(F.col("copies") > 1))


def column_profile(staging: DataFrame) -> DataFrame:
    """Position, type, row count, NULL count and distinct non-NULL count of every column.

    Every row becomes narrow (column, value) pairs, and equal pairs are
    counted before they are shuffled; the pairs' counts give all the rest.
    """
    cols = staging.columns
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(c).cast("string").alias("value"))
                      for i, c in enumerate(cols)])
    counted = (staging.select(F.explode(pairs).alias("p")).groupBy("p.position", "p.value").agg(_n().alias("n")))
    per = counted.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"))
    known = staging.sparkSession.createDataFrame(
        [(c, i + 1, staging.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "column_name string, position int, data_type string")
    # a table without rows still has columns
    return known.join(per, "position", "left").select(
        "column_name", "position", "data_type",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count")])


def dropped_rows_report(staging: DataFrame) -> DataFrame:
    """Staging rows per first missing lookup key (or ``reached`` when all are present)."""
    reason = (F.when(F.col("make").isNull(), "null_make")
              .when(F.col("model").isNull(), "null_model")
              .when(F.col("zipcode").isNull(), "null_zipcode")
              .when(F.col("electricvehicletype").isNull(), "null_vehicle_type")
              .otherwise("reached"))
    return staging.groupBy(reason.alias("reason")).agg(_n().alias("rows"))


def vin_conflicts(staging: DataFrame) -> DataFrame:
    """VIN prefixes with more than one distinct fact candidate, and what varies among them.

    Candidates are first made distinct with a shuffle on all their columns,
    which spreads a hot prefix over many tasks; the per-prefix counts then
    aggregate partially.  A region is its (city, county, zipcode, state).
    """
    cands = fact_candidates(staging).where(F.col("vin").isNotNull()).distinct()
    region = F.struct("city", "county", "zipcode", "state")
    per = cands.groupBy("vin").agg(
        _n().alias("candidates"),
        F.count_distinct("model_year").alias("model_years"),
        F.count_distinct(region).alias("regions"),
        F.count_distinct("electric_utility").alias("utilities"))
    return per.where(F.col("candidates") > 1)


def zip_fanout_report(staging: DataFrame) -> DataFrame:
    """ZIP texts matching several region rows, with their counties and staging row count."""
    regions = (staging.where(F.col("zipcode").isNotNull())
               .select("city", "county", zip_text("zipcode").alias("zipcode"), "state").distinct())
    fan = regions.groupBy("zipcode").agg(
        _n().alias("regions"), F.array_sort(F.collect_set("county")).alias("counties"))
    fan = fan.where(F.col("regions") > 1)
    rows = (staging.where(F.col("zipcode").isNotNull())
            .groupBy(zip_text("zipcode").alias("zipcode")).agg(_n().alias("staging_rows")))
    return fan.join(rows, "zipcode").select("zipcode", "regions", "counties", "staging_rows")


STAGING_DUPLICATE_ROWS_SQL = (
    "SELECT *, count(*) AS copies FROM stagingev GROUP BY ALL HAVING count(*) > 1")
DROPPED_ROWS_REPORT_SQL = (
    "SELECT CASE WHEN make IS NULL THEN 'null_make' WHEN model IS NULL THEN 'null_model' "
    "WHEN zipcode IS NULL THEN 'null_zipcode' WHEN electricvehicletype IS NULL "
    "THEN 'null_vehicle_type' ELSE 'reached' END AS reason, count(*) AS rows FROM stagingev GROUP BY 1")
VIN_PREFIX_TOP_SQL = (
    "SELECT vin, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM stagingev "
    "WHERE vin IS NOT NULL GROUP BY vin ORDER BY rows DESC, vin LIMIT 20")
LEGISLATIVE_DISTRICT_COUNTS_SQL = (
    "SELECT CAST(legislativedistrict AS INTEGER) AS district, count(DISTINCT dolvehicleid) AS vehicles, "
    "count(DISTINCT dolvehicleid) FILTER (WHERE electricvehicletype = 'BEV') AS bev "
    "FROM stagingev GROUP BY 1")
MSRP_STATS_BY_MODEL_SQL = (
    "SELECT make, model, count(*) AS vehicles, min(basemsrp) AS min_msrp, max(basemsrp) AS max_msrp, "
    "avg(basemsrp) AS avg_msrp FROM (SELECT DISTINCT dolvehicleid, make, model, basemsrp FROM stagingev "
    "WHERE basemsrp > 0 AND make IS NOT NULL AND model IS NOT NULL) GROUP BY ALL")
CAFV_ELIGIBILITY_BY_MAKE_SQL = (
    "SELECT make, cafv_eligibility, count(*) AS vehicles, "
    "count(*) / sum(count(*)) OVER (PARTITION BY make) AS share FROM (SELECT DISTINCT dolvehicleid, "
    "make, cafv_eligibility FROM stagingev) GROUP BY make, cafv_eligibility")

_POINT_SQL = r"^POINT \(([+-]?(?:\d+\.?\d*|\.\d+)) +([+-]?(?:\d+\.?\d*|\.\d+))\)$"
VEHICLE_LOCATION_POINTS_SQL = f"""
WITH v AS (SELECT DISTINCT dolvehicleid, regexp_replace(vehiclelocation, '^\\s+|\\s+$', '', 'g') AS t
           FROM stagingev),
p AS (SELECT dolvehicleid,
             CASE WHEN regexp_full_match(t, '{_POINT_SQL}') THEN CAST(regexp_extract(t, '{_POINT_SQL}', 1) AS DOUBLE) END AS x,
             CASE WHEN regexp_full_match(t, '{_POINT_SQL}') THEN CAST(regexp_extract(t, '{_POINT_SQL}', 2) AS DOUBLE) END AS y
      FROM v)
SELECT dolvehicleid,
       CASE WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN x END AS lon,
       CASE WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN y END AS lat
FROM p
"""
GRID_CELL_COUNTS_SQL = f"""
WITH pts AS ({VEHICLE_LOCATION_POINTS_SQL})
SELECT CAST(floor(lon * 10) AS INTEGER) AS cell_x, CAST(floor(lat * 10) AS INTEGER) AS cell_y,
       CAST(floor(lon * 10) AS INTEGER) / 10 AS min_lon, CAST(floor(lat * 10) AS INTEGER) / 10 AS min_lat,
       count(*) AS vehicles
FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2
"""


def column_profile_sql() -> str:
    """One SELECT per staging column, in table order."""
    from evstar.schema import STAGING_COLUMNS
    parts = [f"SELECT '{n}' AS column_name, CAST({i} AS INTEGER) AS position, '{t.simpleString()}' AS data_type, "
             f"count(*) AS row_count, count(*) - count({n}) AS null_count, count(DISTINCT {n}) AS distinct_count "
             f"FROM stagingev" for i, (n, t) in enumerate(STAGING_COLUMNS, start=1)]
    return " UNION ALL ".join(parts)


# These follow the warehouse CTEs of ``WAREHOUSE_SQL``.
ZIP_FANOUT_REPORT_SQL = """
SELECT r.zipcode, count(*) AS regions,
       coalesce(list_sort(list(DISTINCT r.county) FILTER (WHERE r.county IS NOT NULL)), []) AS counties,
       (SELECT count(*) FROM s WHERE s.ziptext = r.zipcode) AS staging_rows
FROM regions r WHERE r.zipcode IS NOT NULL GROUP BY r.zipcode HAVING count(*) > 1
"""
VIN_CONFLICTS_SQL = """
SELECT vin, count(*) AS candidates, count(DISTINCT model_year) AS model_years,
       count(DISTINCT region_id) AS regions, count(DISTINCT electric_utility) AS utilities
FROM (SELECT DISTINCT * FROM placed) WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1
"""
MAKE_NAME_VARIANTS_SQL = """
WITH m AS (SELECT make, upper(regexp_replace(regexp_replace(make, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS norm
           FROM stagingev WHERE make IS NOT NULL)
SELECT norm AS normalized_make, list_sort(list(DISTINCT make)) AS variants, count(*) AS rows
FROM m GROUP BY norm HAVING count(DISTINCT make) > 1
"""
