"""Build the dimensional warehouse from a staging snapshot.

Four dimensions (makes, models, regions, vehicle types) and one fact
(electric_vehicles).  Surrogate ids are dense from 1 in natural-key order,
NULLs last, so a rebuild from the same snapshot gives identical tables.

Plan shape: the four dimensions are one map-side-combined DISTINCT over
staging, numbered together in one distributed pass and written once.  The
fact is resolved in natural keys (ids are dense in natural-key order, so
the two orders agree), keeps the first candidate per VIN prefix with a
partial aggregate (one VIN prefix can hold a tenth of all rows), and only
when ids are wanted is joined to the numbered dimensions (broadcast behind
a row-count check) and numbered the same way.  Reports use the natural-key
fact directly: one lazy plan, no writes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.functions import assignment_int, null_string, stamp_load_date, zero_to_null, zip_text
from evstar.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from evstar.operators.keys import dense_ids_by_group, dense_ids_counted

# Candidate order among rows of one VIN prefix, in surrogate-key terms ...
FACT_ORDER = ["model_year", "electric_range", "electric_utility", "make_id", "model_id",
              "region_id", "type_id"]
# ... and the same order in natural keys.  Ids are dense in natural-key order,
# so make_id orders like make_name, model_id like (make, model), region_id
# like (city, county, zipcode, state) and type_id like fuel_type, NULLs last.
NATURAL_ORDER = ["model_year", "electric_range", "electric_utility", "make_name", "model_name",
                 "city", "county", "zipcode", "state", "fuel_type"]
NATURAL_FACT = ["vin", "model_year", "electric_range", "registration_date", "electric_utility",
                "make_name", "model_name", "city", "county", "zipcode", "state", "fuel_type"]
FACT_COLUMNS = ["vin", "model_year", "electric_range", "registration_date", "electric_utility",
                "make_id", "model_id", "region_id", "type_id"]
REGION_KEY = ["city", "county", "zipcode", "state"]


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# members of each dimension, by natural key ----------------------------------

def dimension_members(staging: DataFrame, wanted: list[str]) -> DataFrame:
    """The wanted dimensions' distinct members in one frame, (dim, a, b, c, d), from one scan.

    Makes and models are non-NULL texts, compared exactly; in regions and
    vehicle types NULL is a value of its own.
    """
    make, model = F.col("make"), F.col("model")
    keys = {"makes": ([make], make.isNotNull()), "models": ([make, model], make.isNotNull() & model.isNotNull()),
            "regions": ([F.col("city"), F.col("county"), zip_text("zipcode"), F.col("state")], F.lit(True)),
            "vehicle_types": ([F.col("electricvehicletype")], F.lit(True))}
    members = []
    for name in wanted:
        key, present = keys[name]
        parts = [*key, *[F.lit(None).cast("string")] * (4 - len(key))]
        members.append(F.when(present, F.struct(F.lit(name).alias("dim"),
                                                *[p.alias(c) for p, c in zip(parts, "abcd")])))
    each = staging.select(F.explode(F.array(*members)).alias("m")).where(F.col("m").isNotNull())
    return each.select("m.*").distinct()


@dataclass
class Dimensions:
    makes: DataFrame
    models: DataFrame
    regions: DataFrame
    vehicle_types: DataFrame
    rows: dict[str, int]


DIMENSIONS = ["makes", "models", "regions", "vehicle_types"]


def build_dimensions(staging: DataFrame, wanted: list[str] = DIMENSIONS) -> Dimensions:
    """The wanted dimensions with dense ids, numbered together; the others stay empty."""
    numbered, counts = dense_ids_by_group(dimension_members(staging, wanted), "dim", _asc("a", "b", "c", "d"),
                                          "id", label="dimensions")
    dim = F.col("dim")
    makes = numbered.where(dim == "makes").select(F.col("id").alias("make_id"), F.col("a").alias("make_name"))
    n_makes = counts.get("makes", 0)
    pairs = numbered.where(dim == "models").select(F.col("id").alias("model_id"),
                                                   F.col("a").alias("make_name"),
                                                   F.col("b").alias("model_name"))
    models = pairs.join(broadcast_if_small(makes, n_makes), "make_name").select(
        "model_id", "make_id", "model_name")
    regions = numbered.where(dim == "regions").select(
        F.col("id").alias("region_id"), F.col("a").alias("city"), F.col("b").alias("county"),
        F.col("c").alias("zipcode"), F.col("d").alias("state"))
    types = numbered.where(dim == "vehicle_types").select(
        F.col("id").alias("type_id"), F.col("a").alias("fuel_type"), null_string().alias("vehicle_class"))
    rows = {name: counts.get(name, 0) for name in DIMENSIONS}
    return Dimensions(makes, models, regions, types, rows)


# the fact -------------------------------------------------------------------

def _fact_inputs(staging: DataFrame, load_date: dt.date | str | None) -> DataFrame:
    """Staging rows that match every dimension, in natural keys, before the region lookup."""
    s = staging.where(F.col("make").isNotNull() & F.col("model").isNotNull()
                      & F.col("zipcode").isNotNull() & F.col("electricvehicletype").isNotNull())
    return s.select(
        "vin",
        F.col("modelyear").cast("int").alias("model_year"),
        zero_to_null(assignment_int("electricrange")).alias("electric_range"),
        stamp_load_date(load_date).alias("registration_date"),
        F.col("electricutility").alias("electric_utility"),
        F.col("make").alias("make_name"), F.col("model").alias("model_name"),
        zip_text("zipcode").alias("zipcode"), F.col("electricvehicletype").alias("fuel_type"))


def _by_zip(regions: DataFrame) -> DataFrame:
    """Per ZIP text its regions in id order; a ZIP has a handful of them."""
    region = F.struct(*[f(c) for c in REGION_KEY for f in (
        lambda c: F.col(c).isNull().alias(f"no_{c}"), lambda c: F.col(c).alias(c))])
    return (regions.where(F.col("zipcode").isNotNull())
            .groupBy("zipcode").agg(F.sort_array(F.collect_list(region)).alias("regions")))


def _regions_by_zip(staging: DataFrame) -> DataFrame:
    return _by_zip(staging.select("city", "county", zip_text("zipcode").alias("zipcode"), "state").distinct())


def fact_candidates(staging: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Every staging row resolved against the dimensions, in natural keys.

    A row with a NULL make, model, ZIP or fuel type has no dimension match
    and drops out; every other row matches its make, model and fuel type,
    and every region sharing its ZIP text (one candidate per region).
    """
    j = _fact_inputs(staging, load_date).join(_regions_by_zip(staging), "zipcode")
    j = j.withColumn("region", F.explode("regions"))
    return j.select(*[F.col(f"region.{c}") if c in REGION_KEY else F.col(c) for c in NATURAL_FACT])


def fact_rows(staging: DataFrame, load_date: dt.date | str | None = None,
              dims: Dimensions | None = None) -> DataFrame:
    """The fact in natural keys, without ids: one lazy plan, enough for counts and aggregates.

    Equal candidates merge, each VIN prefix keeps its first, and candidates
    without a VIN all stay.  Repeated rows merge before the region lookup, and
    a row with a VIN meets only its ZIP's first region, since a later one never
    survives.  One aggregate keeps the first per VIN; rows without one are each
    a key of their own in it.  If ``dims`` are given and hold few regions, these are
    looked up where the rows are, and only that aggregate shuffles.
    """
    inputs = _fact_inputs(staging, load_date)
    if dims and dims.rows["regions"] <= BROADCAST_MAX_ROWS:
        j = inputs.join(F.broadcast(_by_zip(dims.regions)), "zipcode")
    else:
        j = inputs.distinct().join(_regions_by_zip(staging), "zipcode")
    has_vin = F.col("vin").isNotNull()
    j = j.withColumn("region", F.explode(F.when(has_vin, F.slice("regions", 1, 1)).otherwise(F.col("regions"))))
    rows = j.select(*[F.col(f"region.{c}") if c in REGION_KEY else F.col(c) for c in NATURAL_FACT])
    fields = [f for c in NATURAL_ORDER for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]
    first = (rows.groupBy("vin", "registration_date", F.when(~has_vin, F.struct(*NATURAL_ORDER)).alias("own"))
             .agg(F.min(F.struct(*fields)).alias("first")))
    return first.select(*[F.col(c) if c in ("vin", "registration_date") else F.col(f"first.{c}") for c in NATURAL_FACT])


def attach_ids(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Replace natural keys by dimension ids (size-checked broadcast lookups)."""
    mk = broadcast_if_small(dims.makes, dims.rows.get("makes"))
    md = broadcast_if_small(dims.models, dims.rows.get("models"))
    rg = broadcast_if_small(dims.regions, dims.rows.get("regions"))
    vt = broadcast_if_small(dims.vehicle_types.select("type_id", "fuel_type"),
                            dims.rows.get("vehicle_types"))
    f = rows.alias("f")
    j = (f.join(mk.alias("mk"), F.col("f.make_name") == F.col("mk.make_name"))
         .join(md.alias("md"), (F.col("md.make_id") == F.col("mk.make_id"))
               & (F.col("md.model_name") == F.col("f.model_name")))
         .join(rg.alias("rg"), [F.col(f"f.{c}").eqNullSafe(F.col(f"rg.{c}")) for c in REGION_KEY])
         .join(vt.alias("vt"), F.col("vt.fuel_type") == F.col("f.fuel_type")))
    return j.select(
        "f.vin", "f.model_year", "f.electric_range", "f.registration_date", "f.electric_utility",
        "mk.make_id", "md.model_id", "rg.region_id", "vt.type_id",
        *[F.col(f"f.{c}").alias(c) for c in NATURAL_ORDER if c not in FACT_COLUMNS])


def number_fact(rows: DataFrame, dims: Dimensions, start: int = 1) -> tuple[DataFrame, int]:
    """Fact rows with ids, numbered densely by VIN then the candidate order, NULLs last."""
    with_ids = attach_ids(rows, dims)
    numbered, n = dense_ids_counted(with_ids, _asc("vin", *NATURAL_ORDER), "vehicle_id", start=start,
                                    label="electric_vehicles")
    return numbered.select("vehicle_id", *FACT_COLUMNS), n


@dataclass
class Warehouse:
    makes: DataFrame
    models: DataFrame
    regions: DataFrame
    vehicle_types: DataFrame
    electric_vehicles: DataFrame
    rows: dict[str, int]

    def tables(self) -> dict[str, DataFrame]:
        return {"makes": self.makes, "models": self.models, "regions": self.regions,
                "vehicle_types": self.vehicle_types, "electric_vehicles": self.electric_vehicles}


def build_warehouse(staging: DataFrame, load_date: dt.date | str | None = None) -> Warehouse:
    """All five tables with ids: two distributed numbering passes (dimensions, fact)."""
    dims = build_dimensions(staging)
    fact, n_fact = number_fact(fact_rows(staging, load_date, dims), dims)
    return Warehouse(dims.makes, dims.models, dims.regions, dims.vehicle_types, fact,
                     {**dims.rows, "electric_vehicles": n_fact})


# Reference SQL (DuckDB dialect) for the warehouse over a ``stagingev`` view,
# used by tests to check the Spark plans.  Append a final SELECT.  The load
# date is CURRENT_DATE, as in the jobs when no date is given.
_WAREHOUSE_SQL_TEMPLATE = """
WITH s AS (
  SELECT *, CAST(CAST(zipcode AS BIGINT) AS VARCHAR) AS ziptext FROM stagingev
), makes AS (
  SELECT CAST(row_number() OVER (ORDER BY make) AS BIGINT) AS make_id, make AS make_name
  FROM (SELECT DISTINCT make FROM s WHERE make IS NOT NULL)
), models AS (
  SELECT CAST(row_number() OVER (ORDER BY make_id, model) AS BIGINT) AS model_id,
         make_id, model AS model_name
  FROM (SELECT DISTINCT m.make_id, s.model FROM s JOIN makes m ON m.make_name = s.make
        WHERE s.model IS NOT NULL)
), regions AS (
  SELECT CAST(row_number() OVER (ORDER BY city NULLS LAST, county NULLS LAST,
                                 zipcode NULLS LAST, state NULLS LAST) AS BIGINT) AS region_id,
         city, county, zipcode, state
  FROM (SELECT DISTINCT city, county, ziptext AS zipcode, state FROM s)
), vehicle_types AS (
  SELECT CAST(row_number() OVER (ORDER BY fuel_type NULLS LAST) AS BIGINT) AS type_id,
         fuel_type, CAST(NULL AS VARCHAR) AS vehicle_class
  FROM (SELECT DISTINCT electricvehicletype AS fuel_type FROM s)
), placed AS (
  SELECT s.vin, CAST(s.modelyear AS INTEGER) AS model_year,
         CAST(nullif(CAST(round_even(s.electricrange, 0) AS INTEGER), 0) AS INTEGER) AS electric_range,
         s.electricutility AS electric_utility, s.make, s.model, s.electricvehicletype AS fuel_type,
         unnest(places.region_ids) AS region_id
  FROM s JOIN (SELECT zipcode, list(region_id) AS region_ids FROM regions GROUP BY zipcode) places
    ON places.zipcode = s.ziptext
  WHERE s.make IS NOT NULL AND s.model IS NOT NULL AND s.electricvehicletype IS NOT NULL
), survivors AS (
  SELECT DISTINCT * FROM placed
  QUALIFY vin IS NULL OR row_number() OVER (PARTITION BY vin ORDER BY model_year NULLS LAST,
    electric_range NULLS LAST, electric_utility NULLS LAST, make, model, region_id, fuel_type) = 1
), identified AS (
  SELECT p.* EXCLUDE (make, model, fuel_type), {load_date} AS registration_date,
         (SELECT make_id FROM makes WHERE make_name = p.make) AS make_id,
         (SELECT min(model_id) FROM models
          WHERE model_name = p.model AND make_id = (SELECT make_id FROM makes WHERE make_name = p.make)) AS model_id,
         (SELECT type_id FROM vehicle_types t WHERE t.fuel_type = p.fuel_type) AS type_id
  FROM {fact_input} p
), electric_vehicles AS (
  SELECT CAST(row_number() OVER (ORDER BY vin NULLS LAST, model_year NULLS LAST, electric_range NULLS LAST,
           electric_utility NULLS LAST, make_id, model_id, region_id, type_id) AS BIGINT) AS vehicle_id,
         vin, model_year, electric_range, registration_date, electric_utility,
         make_id, model_id, region_id, type_id
  FROM identified
)
"""



def warehouse_sql(load_date: dt.date | str | None = None) -> str:
    """The warehouse CTEs with the given load date (CURRENT_DATE when None)."""
    stamp = "CURRENT_DATE" if load_date is None else f"DATE '{load_date}'"
    return _WAREHOUSE_SQL_TEMPLATE.replace("{load_date}", stamp).replace("{fact_input}", "survivors")


WAREHOUSE_SQL = warehouse_sql()
DIM_MAKES_SQL = WAREHOUSE_SQL + "SELECT * FROM makes"
DIM_MODELS_SQL = WAREHOUSE_SQL + "SELECT * FROM models"
DIM_REGIONS_SQL = WAREHOUSE_SQL + "SELECT * FROM regions"
DIM_VEHICLE_TYPES_SQL = WAREHOUSE_SQL + "SELECT * FROM vehicle_types"
FACT_VEHICLES_SQL = WAREHOUSE_SQL + "SELECT * FROM electric_vehicles"

#: Every candidate with its ids, repeats included.
RESOLVE_KEYS_SQL = (_WAREHOUSE_SQL_TEMPLATE.replace("{load_date}", "CURRENT_DATE").replace("{fact_input}", "placed")
                    + "SELECT * EXCLUDE (vehicle_id) FROM electric_vehicles")
