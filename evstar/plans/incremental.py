"""A stored warehouse over time: key checks, insert-if-absent and incremental loads.

A new batch of staging rows extends the stored warehouse without touching
what is stored: dimension members not seen before get ids after the
table's largest, and fact rows are appended only for VIN prefixes not yet
stored.  Every new row is written as one more data folder of its table, so
an append costs the size of the batch, not of the warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evstar.functions import assignment_int, null_string, stamp_load_date, zero_to_null, zip_text
from evstar.operators.dedupe import first_per_key
from evstar.operators.joins import broadcast_if_small, insert_if_absent
from evstar.operators.keys import dense_ids_counted, max_id
from evstar.plans.store import WarehouseStore
from evstar.plans.validate import broken_rules, validate_staging
from evstar.plans.warehouse import FACT_COLUMNS, FACT_ORDER, REGION_KEY, Dimensions

DIMENSION_TABLES = ["makes", "models", "regions", "vehicle_types"]
ALL_TABLES = DIMENSION_TABLES + ["electric_vehicles"]


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# key checks -------------------------------------------------------------------

def _key_violations(df: DataFrame, key: list[str], nulls_offend: bool) -> Column:
    """Rows sharing a repeated key (and, for a primary key, rows with a NULL key)."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    offending = (has_null | (F.col("n") > 1)) if nulls_offend else (~has_null & (F.col("n") > 1))
    return groups.agg(F.coalesce(F.sum(F.when(offending, F.col("n"))), F.lit(0)).alias("v"))


def check_warehouse_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per primary, unique, foreign and not-null key: table_name, columns, kind, violations.

    Each key check is one aggregate over its table; the four foreign keys
    of the fact are checked in one pass over it, each parent's id set
    joined to it (broadcast when its row count is small).
    """
    checks: list[tuple[str, str, str, DataFrame]] = []
    for table, key in [("makes", "make_id"), ("models", "model_id"), ("regions", "region_id"),
                       ("vehicle_types", "type_id"), ("electric_vehicles", "vehicle_id")]:
        checks.append((table, key, "primary_key", _key_violations(tables[table], [key], True)))
    for table, key in [("makes", ["make_name"]), ("models", ["make_id", "model_name"]),
                       ("electric_vehicles", ["vin"])]:
        checks.append((table, ",".join(key), "unique", _key_violations(tables[table], key, False)))
    models = tables["models"]
    makes_ids = broadcast_if_small(tables["makes"].select(F.col("make_id").alias("p")).distinct())
    checks.append(("models", "make_id", "foreign_key",
                   models.join(makes_ids, models["make_id"] == makes_ids["p"], "left")
                   .agg(F.count_if(F.col("make_id").isNotNull() & F.col("p").isNull()).alias("v"))))
    fact = tables["electric_vehicles"]
    fks = [("make_id", "makes"), ("model_id", "models"), ("region_id", "regions"), ("type_id", "vehicle_types")]
    j = fact.select(*[c for c, _ in fks])
    for col, parent in fks:
        ids = broadcast_if_small(tables[parent].select(F.col(col).alias(f"__p_{col}")).distinct())
        j = j.join(ids, F.col(col) == F.col(f"__p_{col}"), "left")
    fact_counts = j.agg(
        *[F.count_if(F.col(c).isNotNull() & F.col(f"__p_{c}").isNull()).alias(f"fk_{c}") for c, _ in fks],
        F.count_if(F.col("make_id").isNull()).alias("nn_make_id"),
        F.count_if(F.col("model_id").isNull()).alias("nn_model_id")).first()
    rows = [(t, c, k, int(df.first()[0])) for t, c, k, df in checks]
    rows += [("electric_vehicles", c, "foreign_key", int(fact_counts[f"fk_{c}"])) for c, _ in fks]
    rows += [("electric_vehicles", c, "not_null", int(fact_counts[f"nn_{c}"])) for c in ("make_id", "model_id")]
    spark = fact.sparkSession
    return spark.createDataFrame(rows, "table_name string, columns string, kind string, violations bigint")


# insert-if-absent ---------------------------------------------------------------

def resolve_against(batch: DataFrame, dims: Dimensions, load_date: dt.date | str | None = None) -> DataFrame:
    """Fact candidates of ``batch`` resolved against stored dimension ids.

    Rows whose make, model, ZIP or fuel type has no stored member drop out;
    a ZIP matching several regions gives one candidate per region.
    """
    s = batch.where(F.col("make").isNotNull() & F.col("model").isNotNull()
                    & F.col("zipcode").isNotNull() & F.col("electricvehicletype").isNotNull())
    s = s.select(
        "vin",
        F.col("modelyear").cast("int").alias("model_year"),
        zero_to_null(assignment_int("electricrange")).alias("electric_range"),
        stamp_load_date(load_date).alias("registration_date"),
        F.col("electricutility").alias("electric_utility"),
        F.col("make").alias("make_name"), F.col("model").alias("model_name"),
        zip_text("zipcode").alias("zip"), F.col("electricvehicletype").alias("fuel_type"))
    mk = broadcast_if_small(dims.makes, dims.rows.get("makes"))
    md = broadcast_if_small(dims.models, dims.rows.get("models"))
    rg = broadcast_if_small(dims.regions.where(F.col("zipcode").isNotNull()).select("region_id", "zipcode"),
                            dims.rows.get("regions"))
    vt = broadcast_if_small(dims.vehicle_types.select("type_id", "fuel_type"), dims.rows.get("vehicle_types"))
    j = (s.join(mk, "make_name")
         .join(md, ["make_id", "model_name"])
         .join(rg, s["zip"] == rg["zipcode"])
         .join(vt, "fuel_type"))
    return j.select(*FACT_COLUMNS).distinct()


def new_fact_rows(target: DataFrame, candidates: DataFrame, start: int) -> tuple[DataFrame, int]:
    """Candidates for VIN prefixes the target lacks, one per VIN, numbered from ``start``."""
    fresh = insert_if_absent(candidates, target, ["vin"])
    keyed = first_per_key(fresh, ["vin"], FACT_ORDER)
    chosen = keyed.unionByName(fresh.where(F.col("vin").isNull()))
    numbered, n = dense_ids_counted(chosen, _asc("vin", *FACT_ORDER), "vehicle_id", start=start,
                                    label="appended_vehicles")
    return numbered.select("vehicle_id", *FACT_COLUMNS), n


def stored_dimensions(store: WarehouseStore) -> Dimensions:
    m = store.manifest()
    return Dimensions(store.table("makes"), store.table("models"), store.table("regions"),
                      store.table("vehicle_types"), {n: m[n][1] for n in DIMENSION_TABLES})


def append_if_absent(store: WarehouseStore, batch: DataFrame,
                     load_date: dt.date | str | None = None) -> DataFrame:
    """Append the batch's fact rows for VIN prefixes not yet stored; returns the appended rows."""
    dims = stored_dimensions(store)
    target = store.table("electric_vehicles")
    rows, _ = new_fact_rows(target, resolve_against(batch, dims, load_date), max_id(target, "vehicle_id") + 1)
    change = store.begin()
    change.append("electric_vehicles", rows)
    change.commit()
    return rows


# incremental load ---------------------------------------------------------------

def _new_members(stored: DataFrame, members: DataFrame, key: list[str]) -> DataFrame:
    """Members not stored yet, compared on ``key`` with NULLs equal."""
    cond = [members[k].eqNullSafe(stored[k]) for k in key]
    return members.join(stored.select(*key), cond, "left_anti")


def _extend(stored: DataFrame, fresh: DataFrame, id_col: str, order: list[str],
            label: str) -> tuple[DataFrame, int]:
    """Number the fresh members after the stored maximum, in natural-key order."""
    start = max_id(stored, id_col) + 1
    numbered, n = dense_ids_counted(fresh, _asc(*order), id_col, start=start, label=label)
    return numbered.select(*stored.columns), n


def incremental_load(store: WarehouseStore, batch: DataFrame,
                     load_date: dt.date | str | None = None) -> DataFrame:
    """Extend all five tables with one batch, in one commit; ``table_name, rows_before, rows_after``.

    The batch is checked against the warehouse rules first; if any rule
    breaks nothing is written and ``LoadError`` is raised.
    """
    from evstar.plans.load import LoadError

    broken = broken_rules(validate_staging(batch))
    if broken:
        raise LoadError("batch breaks warehouse rules: " + "; ".join(broken), broken)
    before = {n: c for n, (_, c) in store.manifest().items()}
    change = store.begin()
    old = stored_dimensions(store)

    makes_new = _new_members(old.makes, batch.where(F.col("make").isNotNull())
                             .select(F.col("make").alias("make_name")).distinct(), ["make_name"])
    makes_add, n_makes = _extend(old.makes, makes_new, "make_id", ["make_name"], "makes")
    change.append("makes", makes_add)
    makes = change.read("makes")

    pairs = (batch.where(F.col("make").isNotNull() & F.col("model").isNotNull())
             .select(F.col("make").alias("make_name"), F.col("model").alias("model_name")).distinct()
             .join(broadcast_if_small(makes, before["makes"] + n_makes), "make_name")
             .select("make_id", "model_name"))
    models_add, n_models = _extend(old.models, _new_members(old.models, pairs, ["make_id", "model_name"]),
                                   "model_id", ["make_id", "model_name"], "models")
    change.append("models", models_add)

    regions = batch.select("city", "county", zip_text("zipcode").alias("zipcode"), "state").distinct()
    regions_add, n_regions = _extend(old.regions, _new_members(old.regions, regions, REGION_KEY),
                                     "region_id", REGION_KEY, "regions")
    change.append("regions", regions_add)

    types = batch.select(F.col("electricvehicletype").alias("fuel_type")).distinct()
    types_add, n_types = _extend(old.vehicle_types,
                                 _new_members(old.vehicle_types, types, ["fuel_type"])
                                 .withColumn("vehicle_class", null_string()),
                                 "type_id", ["fuel_type"], "vehicle_types")
    change.append("vehicle_types", types_add)

    dims = Dimensions(change.read("makes"), change.read("models"), change.read("regions"),
                      change.read("vehicle_types"),
                      {"makes": before["makes"] + n_makes, "models": before["models"] + n_models,
                       "regions": before["regions"] + n_regions,
                       "vehicle_types": before["vehicle_types"] + n_types})
    target = store.table("electric_vehicles")
    rows, _ = new_fact_rows(target, resolve_against(batch, dims, load_date),
                            max_id(target, "vehicle_id") + 1)
    change.append("electric_vehicles", rows)
    change.commit()
    after = {n: c for n, (_, c) in store.manifest().items()}
    out = [(n, before.get(n, 0), after.get(n, 0)) for n in ALL_TABLES]
    return store.spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint")
