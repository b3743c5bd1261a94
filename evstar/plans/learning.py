"""Graph and learning jobs over the warehouse and the snapshot.

* ``zip_county_components``: connected areas of ZIPs and counties, by
  minimum-label propagation.  Each round takes the smallest label of a
  ZIP's counties and then the label of that label, so the rounds grow with
  the logarithm of the longest chain.  Labels are checkpointed every round
  and the loop stops when none changes.
* ``impute_electric_range``: known ranges averaged per (model, model
  year), then per model, per (make, fuel type) and per make; an unknown
  range takes the most specific average that exists.  All levels are
  grouped aggregates, so training is one pass over the known rows.
* ``predict_cafv_eligibility``: a decision tree (Spark ML) on fuel type,
  range, model year and list price; eligibility follows rules on exactly
  these fields.
* ``location_clusters``: k-means (Spark ML) over vehicle longitude and
  latitude, summarised per cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.operators.joins import broadcast_if_small
from evstar.session import ensure_checkpoint_dir

# connected components ------------------------------------------------------------


def zip_county_edges(regions: DataFrame) -> DataFrame:
    """One edge per distinct (zipcode, county) of the regions with both present."""
    return (regions.where(F.col("zipcode").isNotNull() & F.col("county").isNotNull())
            .select("zipcode", "county").distinct())


def zip_county_components(regions: DataFrame) -> DataFrame:
    """Per ZIP: its component (smallest ZIP text in it) and the component's ZIPs and counties."""
    edges = zip_county_edges(regions).checkpoint()
    labels = edges.select("zipcode", F.col("zipcode").alias("label")).distinct().checkpoint()
    while True:
        county_label = (edges.join(labels, "zipcode").groupBy("county")
                        .agg(F.min("label").alias("label")))
        near = edges.join(county_label, "county").groupBy("zipcode").agg(F.min("label").alias("near"))
        further = labels.select(F.col("zipcode").alias("near"), "label")
        new = near.join(further, "near").select("zipcode", "label").checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), "zipcode")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = (edges.join(labels, "zipcode").groupBy("label")
             .agg(F.countDistinct("zipcode").alias("zips"), F.countDistinct("county").alias("counties")))
    return (labels.join(sizes, "label")
            .select("zipcode", F.col("label").alias("component"), "zips", "counties"))


# range imputation ------------------------------------------------------------------

RANGE_LEVELS: list[list[str]] = [["model_id", "model_year"], ["model_id"], ["make_id", "type_id"], ["make_id"]]


def fit_range_means(known: DataFrame) -> tuple[list[DataFrame], float]:
    """Mean known range per key of each level, most specific first, and the overall mean."""
    levels = [known.groupBy(*key).agg(F.avg("electric_range").alias(f"m{i}"))
              for i, key in enumerate(RANGE_LEVELS)]
    overall = known.agg(F.avg("electric_range")).first()[0]
    return levels, float(overall) if overall is not None else 0.0


def with_predicted_range(rows: DataFrame, model: tuple[list[DataFrame], float]) -> DataFrame:
    """``rows`` with predicted_range, the most specific level mean that exists (never negative)."""
    levels, overall = model
    out = rows
    for i, key in enumerate(RANGE_LEVELS):
        out = out.join(levels[i], key, "left")
    best = F.coalesce(*[F.col(f"m{i}") for i in range(len(levels))], F.lit(overall))
    return out.withColumn("predicted_range", F.greatest(best, F.lit(0.0)).cast("double"))


def impute_electric_range(fact: DataFrame) -> DataFrame:
    """Per fact row with unknown range: vehicle_id and predicted_range."""
    levels = fit_range_means(fact.where(F.col("electric_range").isNotNull()))
    unknown = fact.where(F.col("electric_range").isNull())
    return with_predicted_range(unknown, levels).select("vehicle_id", "predicted_range")


def _holdout(df: DataFrame, key: str, share: float, seed: int) -> Column:
    """True for about ``share`` of the rows, chosen by a seeded hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000))
    return bucket < int(share * 10_000)


def range_holdout_error(fact: DataFrame, share: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on the other rows, predict a held-out share: rows, mean absolute error, mean range."""
    known = fact.where(F.col("electric_range").isNotNull())
    test = known.where(_holdout(known, "vehicle_id", share, seed))
    levels = fit_range_means(known.where(~_holdout(known, "vehicle_id", share, seed)))
    scored = with_predicted_range(test, levels)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg(F.abs(F.col("predicted_range") - F.col("electric_range"))).alias("mae"),
                      F.avg("electric_range").alias("mean_range"))


# eligibility classification ------------------------------------------------------------

ELIGIBILITY_FEATURES = ["type_index", "range_or_missing", "year_or_missing", "msrp_or_missing"]


def eligibility_vehicles(staging: DataFrame) -> DataFrame:
    """One row per vehicle with the features the classifier uses (-1 stands for unknown)."""
    v = staging.dropDuplicates(["dolvehicleid"])
    return v.select(
        "dolvehicleid", "cafv_eligibility",
        F.coalesce(F.trim(F.col("electricvehicletype")), F.lit("")).alias("fuel_type"),
        F.coalesce(F.col("electricrange"), F.lit(-1.0)).alias("range_or_missing"),
        F.coalesce(F.col("modelyear").cast("double"), F.lit(-1.0)).alias("year_or_missing"),
        F.coalesce(F.col("basemsrp"), F.lit(-1.0)).alias("msrp_or_missing"))


def fit_eligibility(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Decision tree from the features to the eligibility phrase."""
    label = StringIndexer(inputCol="cafv_eligibility", outputCol="label")
    fuel = StringIndexer(inputCol="fuel_type", outputCol="type_index", handleInvalid="keep").fit(train)
    features = VectorAssembler(inputCols=ELIGIBILITY_FEATURES, outputCol="features")
    # a tree needs a bin for every fuel type, and one for those it has not seen
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=8, seed=seed,
                                  maxBins=max(32, len(fuel.labels) + 1))
    model = Pipeline(stages=[label, fuel, features, tree]).fit(train)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_eligibility",
                            labels=model.stages[0].labels)
    return PipelineModel(stages=[*model.stages[1:], to_text])


def predict_cafv_eligibility(staging: DataFrame) -> DataFrame:
    """Per vehicle without an eligibility phrase: dolvehicleid and predicted_eligibility.

    Without any known phrase there is nothing to learn from, and no rows.
    """
    vehicles = eligibility_vehicles(staging)
    known = vehicles.where(F.col("cafv_eligibility").isNotNull())
    if known.isEmpty():
        return staging.sparkSession.createDataFrame([], "dolvehicleid bigint, predicted_eligibility string")
    model = fit_eligibility(known)
    missing = vehicles.where(F.col("cafv_eligibility").isNull())
    return model.transform(missing).select("dolvehicleid", "predicted_eligibility")


def eligibility_holdout_accuracy(staging: DataFrame, share: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on the other vehicles, score a held-out share: rows and share of correct phrases."""
    known = eligibility_vehicles(staging).where(F.col("cafv_eligibility").isNotNull())
    held = _holdout(known, "dolvehicleid", share, seed)
    model = fit_eligibility(known.where(~held), seed)
    scored = model.transform(known.where(held))
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("predicted_eligibility") == F.col("cafv_eligibility")).cast("double"))
                      .alias("accuracy"))


# location clusters ------------------------------------------------------------------------

def location_clusters(points: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """k-means over (lon, lat): per cluster its centre, vehicles and spread in degrees."""
    # read several times
    ensure_checkpoint_dir(points.sparkSession)
    located = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("lon", "lat").checkpoint()
    assembled = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(assembled)
    assigned = model.transform(assembled)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    spark = points.sparkSession
    centre_df = broadcast_if_small(
        spark.createDataFrame(centres, "cluster int, center_lon double, center_lat double"), len(centres))
    dist = F.sqrt((F.col("lon") - F.col("center_lon")) ** 2 + (F.col("lat") - F.col("center_lat")) ** 2)
    return (assigned.join(centre_df, "cluster")
            .groupBy("cluster", "center_lon", "center_lat")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.avg(dist).alias("mean_distance"),
                 F.max(dist).alias("max_distance")))



# Reference SQL (DuckDB) for the components over a ``stagingev`` view: the
# transitive closure of "shares a county" between ZIPs, each ZIP labelled
# with the smallest ZIP it reaches.
_COMPONENTS_TAIL = """
, e AS (SELECT DISTINCT zipcode AS z, county AS c FROM regions
        WHERE zipcode IS NOT NULL AND county IS NOT NULL)
, zz AS (SELECT DISTINCT a.z AS z1, b.z AS z2 FROM e a JOIN e b ON a.c = b.c)
, reach(z, r) AS (SELECT z1, z2 FROM zz
                  UNION
                  SELECT reach.z, zz.z2 FROM reach JOIN zz ON reach.r = zz.z1)
, comp AS (SELECT z, min(r) AS component FROM reach GROUP BY z)
, sizes AS (SELECT component, count(DISTINCT comp.z) AS zips, count(DISTINCT e.c) AS counties
            FROM comp JOIN e ON e.z = comp.z GROUP BY component)
SELECT comp.z AS zipcode, comp.component, sizes.zips, sizes.counties
FROM comp JOIN sizes USING (component)
"""


def zip_county_components_sql() -> str:
    from evstar.plans.warehouse import WAREHOUSE_SQL
    return WAREHOUSE_SQL.replace("WITH s AS", "WITH RECURSIVE s AS", 1) + _COMPONENTS_TAIL
