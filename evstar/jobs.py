"""Batch jobs over one folder of raw tables, one function per job.

Every job takes ``(spark, folder)``: ``folder`` holds ``stagingev.parquet``
and, for the change-feed and extract jobs, ``stagingev_updates.parquet`` and
``extract_lines.parquet``.  Each returns a DataFrame; jobs that write
(normalize, refresh, loads) do so under a fresh folder in the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evstar.plans import (analytics, audit, extracts, forecast, history, incremental, learning, names, nearby, repair,
                          siting, spans, staging_reports, updates)
from evstar.plans import load as load_plans
from evstar.plans import reports as report_plans
from evstar.operators.topk import order_by
from evstar.plans.store import WarehouseStore
from evstar.plans.validate import validate_staging as _validate_staging
from evstar.plans.warehouse import (FACT_COLUMNS, attach_ids, build_dimensions, build_warehouse, fact_candidates,
                                    fact_rows)
from evstar.schema import STAGING_NAMES
from evstar.session import scratch_path
from evstar.streaming import changefeed
from evstar.sources.tables import read_extract_lines, read_staging, read_updates

LoadDate = dt.date | str | None


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_staging(spark, folder)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# warehouse tables -----------------------------------------------------------

def dim_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Makes dimension: one row per distinct non-NULL make text."""
    return build_dimensions(_staging(spark, folder), ["makes"]).makes


def dim_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models dimension: one row per make id and non-NULL model name found together."""
    return build_dimensions(_staging(spark, folder), ["makes", "models"]).models


def dim_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions dimension: one row per distinct city, county, ZIP text and state."""
    return build_dimensions(_staging(spark, folder), ["regions"]).regions


def dim_vehicle_types(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle types dimension: one row per distinct fuel type, NULL included."""
    return build_dimensions(_staging(spark, folder), ["vehicle_types"]).vehicle_types


def fact_vehicles(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """The electric_vehicles fact: one row per VIN prefix (NULL-VIN candidates all kept)."""
    return build_warehouse(_staging(spark, folder), load_date).electric_vehicles


def validate_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each NOT NULL and length rule the warehouse enforces, before any write."""
    return _validate_staging(_staging(spark, folder))


def normalize(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """Build and publish all five tables in a fresh warehouse folder; row counts per table."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    return load_plans.normalize(store, _staging(spark, folder), load_date)


def full_refresh(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """Reset, stage the snapshot, normalize and run the report batch; counts per written object."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    return load_plans.full_refresh(store, _staging(spark, folder), load_date)


def _stored_warehouse(spark: SparkSession, folder: str, load_date: LoadDate = None) -> WarehouseStore:
    """A fresh warehouse folder holding the five tables built from the snapshot."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load_plans.normalize(store, _staging(spark, folder), load_date)
    return store


def _update_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The applicable 'U' messages of the change feed, each once, as staging rows."""
    return updates.update_batch(read_updates(spark, folder))


def check_warehouse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each primary, unique, foreign and not-null key of the stored warehouse."""
    store = _stored_warehouse(spark, folder)
    return incremental.check_warehouse_keys({n: store.table(n) for n in incremental.ALL_TABLES})


def insert_if_absent(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """Fact rows appended from the change feed's batch for VIN prefixes not yet stored."""
    store = _stored_warehouse(spark, folder, load_date)
    return incremental.append_if_absent(store, _update_batch(spark, folder), load_date)


def incremental_warehouse_load(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """Rows per table before and after adding the change feed's batch to the stored warehouse."""
    store = _stored_warehouse(spark, folder, load_date)
    return incremental.incremental_load(store, _update_batch(spark, folder), load_date)


DEFAULT_SQL = """
SELECT m.make_name, t.fuel_type, count(*) AS vehicles, round(avg(e.electric_range), 1) AS mean_range
FROM electric_vehicles e
JOIN makes m ON m.make_id = e.make_id
JOIN vehicle_types t ON t.type_id = e.type_id
GROUP BY m.make_name, t.fuel_type
"""


def sql_query(spark: SparkSession, folder: str, text: str = DEFAULT_SQL) -> DataFrame:
    """Any SQL text over the warehouse tables, exposed as temporary views under their names."""
    store = _stored_warehouse(spark, folder)
    store.register_views()
    return spark.sql(text)


# reports ---------------------------------------------------------------------

def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(_staging(spark, folder))


def report_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of fact rows."""
    return report_plans.report_total(_fact(spark, folder))


def report_by_model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per model year, ascending."""
    return report_plans.report_by_model_year(_fact(spark, folder))


def report_top_makes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten makes with most fact rows."""
    return report_plans.top_makes_named(_fact(spark, folder))


def report_top_counties(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counties with most fact rows, by county name alone."""
    return report_plans.top_counties_named(_fact(spark, folder))


def report_avg_range_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """The ten makes with the highest rounded mean known range."""
    return report_plans.avg_range_by_make_named(_fact(spark, folder))


def report_batch(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """Publish the warehouse, then run the five reports in order, each stored; their statuses."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load_plans.normalize(store, _staging(spark, folder), load_date)
    return report_plans.run_report_batch(spark, store.table, scratch_path(spark, "reports"))



# analytics over the fact -----------------------------------------------------

def counts_by_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per model year and exact fuel type text."""
    return analytics.counts_by_year_and_type(_fact(spark, folder))


def make_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Each make's share of the fact rows of a county."""
    return analytics.make_share_by_county(_fact(spark, folder))


def top_models_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """The three models with most fact rows in each make."""
    return analytics.top_models_per_make(_fact(spark, folder))


def yoy_growth_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per make and model year against the previous model year."""
    return analytics.yoy_growth_by_make(_fact(spark, folder))


def cumulative_by_model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per model year with the running total."""
    return analytics.cumulative_by_model_year(_fact(spark, folder))


def range_stats_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes, mean and sample deviation of known range per make."""
    return analytics.range_stats_by_make(_fact(spark, folder))


def utility_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows served by each utility, multi-utility texts split."""
    return analytics.utility_vehicle_counts(_fact(spark, folder))


def bev_phev_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Battery-electric against plug-in-hybrid fact rows per county."""
    return analytics.bev_phev_by_county(_fact(spark, folder))


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows rolled up from city to county to state to a grand total."""
    return analytics.geography_rollup(_fact(spark, folder))


def new_models_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """First and last model year and fact rows of each model, with its id."""
    staging = _staging(spark, folder)
    return analytics.new_models_by_year(fact_rows(staging), build_dimensions(staging))


def county_top_make(spark: SparkSession, folder: str) -> DataFrame:
    """The leading make of each county."""
    return analytics.county_top_make(_fact(spark, folder))


def range_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose range is far from the median of their make, model and year."""
    return analytics.range_outliers(build_warehouse(_staging(spark, folder)).electric_vehicles)


def approx_distinct_vins_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fact rows and a sketch estimate of distinct VIN prefixes per county."""
    return analytics.approx_distinct_vins_by_county(_fact(spark, folder))


def approx_range_quantiles_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of known range per make."""
    return analytics.approx_range_quantiles_by_make(_fact(spark, folder))


# reports over the staging snapshot ------------------------------------------

def msrp_stats_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """List-price statistics per exact make and model, per vehicle."""
    return staging_reports.msrp_stats_by_model(_staging(spark, folder))


def legislative_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles and battery-electric vehicles per legislative district."""
    return staging_reports.legislative_district_counts(_staging(spark, folder))


def vehicle_location_points(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude and latitude of each vehicle's location text."""
    return staging_reports.vehicle_location_points(_staging(spark, folder))


def grid_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per tenth-of-a-degree grid cell."""
    points = staging_reports.vehicle_location_points(_staging(spark, folder))
    return staging_reports.grid_cell_counts(points)


def cafv_eligibility_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per make and clean-fuel eligibility, with the make share."""
    return staging_reports.cafv_eligibility_by_make(_staging(spark, folder))


def vin_prefix_top(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty VIN prefixes on most staging rows."""
    return staging_reports.vin_prefix_top(_staging(spark, folder))


def approx_top_vin_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter VIN prefixes with their row counts."""
    return staging_reports.approx_top_vin_prefixes(_staging(spark, folder))


def make_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Make names that differ only in case or blanks."""
    return staging_reports.make_name_variants(_staging(spark, folder))


def staging_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows listed more than once, with their copy count."""
    return staging_reports.staging_duplicate_rows(_staging(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, NULL count and distinct count of every staging column."""
    return staging_reports.column_profile(_staging(spark, folder))


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows per lookup key that keeps them from the fact."""
    return staging_reports.dropped_rows_report(_staging(spark, folder))


def vin_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """VIN prefixes with several distinct fact candidates."""
    return staging_reports.vin_conflicts(_staging(spark, folder))


def zip_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP texts matching several regions."""
    return staging_reports.zip_fanout_report(_staging(spark, folder))


# the change feed --------------------------------------------------------------

def validate_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages that cannot be applied, one reason each, written to a quarantine table."""
    store = WarehouseStore(spark, scratch_path(spark, "feed"))
    change = store.begin()
    change.write("update_quarantine", updates.validate_updates(read_updates(spark, folder)))
    change.commit()
    return store.table("update_quarantine")


def upsert_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The stored registrations after merging the feed's latest valid change of every vehicle.

    Invalid messages go to a quarantine table.  Merging the same messages
    again would change nothing.
    """
    feed = read_updates(spark, folder)
    store = WarehouseStore(spark, scratch_path(spark, "feed"))
    change = store.begin()
    change.write("registrations", updates.upsert_registrations(_staging(spark, folder), feed))
    change.write("update_quarantine", updates.validate_updates(feed))
    change.commit()
    return store.table("registrations")


def registrations_as_of(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """The registrations as they stood at a given time, replayed from the snapshot and the feed."""
    return updates.registrations_as_of(_staging(spark, folder), read_updates(spark, folder), as_of)


def late_updates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay of change messages per day of effect."""
    return updates.late_updates_report(read_updates(spark, folder))


def update_churn_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and removed vehicles per county in the change feed."""
    return updates.update_churn_by_county(_staging(spark, folder), read_updates(spark, folder))


def vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every vehicle with the time in which it held, written as a table."""
    return _stored(history.vehicle_history(_staging(spark, folder), read_updates(spark, folder)), "history")


def registered_vehicles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Registered vehicles per county at the end of every day of the change feed."""
    return history.registered_vehicles_by_day(_staging(spark, folder), read_updates(spark, folder))


def forecast_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registered vehicles per county expected on each of the 30 days after the change feed."""
    return forecast.forecast_registrations(registered_vehicles_by_day(spark, folder))


def feed_refresh(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """How the five reports change when the warehouse takes in the change feed."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load_plans.publish(store, updates.snapshot_vehicles(_staging(spark, folder)), load_date)
    return load_plans.feed_refresh(store, read_updates(spark, folder), load_date)


def changed_vehicles_by_span(spark: SparkSession, folder: str,
                             days: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated changed vehicles per county in spans of days, from stored daily summaries."""
    return spans.changed_vehicles(_stored(spans.daily_changes(read_updates(spark, folder)), "daily-changes"), days)


def misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of makes, and of models of one make, that are one character apart."""
    return names.misspelt_names(_staging(spark, folder))


def repair_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot with unified names and gaps filled from the VIN prefix, written as a table."""
    return _stored(repair.repair_staging(_staging(spark, folder)), "repaired")


# raw extract lines -------------------------------------------------------------

def parse_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of the accepted extract lines, each file by its own header.

    Lines are parsed once; accepted rows become the staging table and rejected
    lines a quarantine table in one commit.
    """
    store = WarehouseStore(spark, scratch_path(spark, "extracts"))
    change = store.begin()
    change.write_split(extracts.judged_lines(read_extract_lines(spark, folder)), F.col("reason").isNull(),
                       ("extract_staging", "extract_quarantine"))
    change.commit()
    return store.table("extract_staging").select("file_name", "line_no", *STAGING_NAMES)


def extract_load(spark: SparkSession, folder: str, load_date: LoadDate = None) -> DataFrame:
    """The fact of a warehouse built from delivered extract files: each vehicle's latest accepted row."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    return load_plans.extract_load(store, read_extract_lines(spark, folder), load_date)


def quarantine_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines the parser rejects, with one reason each."""
    return extracts.quarantine_extract_lines(read_extract_lines(spark, folder))


def header_mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each extract file's header maps to staging columns."""
    return extracts.header_mapping_report(read_extract_lines(spark, folder))


def latest_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's row from its most recent extract."""
    return extracts.latest_extract_rows(read_extract_lines(spark, folder))


def extract_vs_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Columns in which each vehicle's latest extract row differs from the snapshot."""
    latest = extracts.latest_extract_rows(read_extract_lines(spark, folder))
    return extracts.extract_vs_snapshot_diff(latest, _staging(spark, folder))


def audit_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accepted extract row was true on its extract date."""
    return audit.audit_extracts(read_extract_lines(spark, folder), vehicle_history(spark, folder))


# the change feed as streams ------------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()


def stream_ingest_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the change files as a stream; the table."""
    out, checkpoint = scratch_path(spark, "updates"), scratch_path(spark, "updates-checkpoint")
    _run(changefeed.ingest_updates(changefeed.read_feed(spark, folder), out, checkpoint))
    return spark.read.parquet(out)


def stream_upsert_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations kept current from the change stream."""
    out, checkpoint = scratch_path(spark, "changes"), scratch_path(spark, "changes-checkpoint")
    _run(changefeed.keep_changes(changefeed.read_feed(spark, folder), out, checkpoint))
    return changefeed.live_registrations(_staging(spark, folder), spark.read.parquet(out))


def stream_update_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Applied changes per day of effect and op from the stream, open days included."""
    out, checkpoint = scratch_path(spark, "daily-counts"), scratch_path(spark, "daily-checkpoint")
    _run(changefeed.count_updates_by_day(changefeed.read_feed(spark, folder), out, checkpoint))
    return changefeed.latest_counts(spark.read.parquet(out))


def stream_registration_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registered vehicles and their mean range per county, make and model year, kept current from the stream."""
    counts = changefeed.RegistrationCounts(spark, scratch_path(spark, "live-counts"), _staging(spark, folder))
    _run(counts.start(changefeed.read_feed(spark, folder), scratch_path(spark, "live-counts-checkpoint")))
    return counts.current()


# graph and learning jobs ------------------------------------------------------------

def zip_county_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected areas of ZIPs and counties linked by the regions dimension; one row per ZIP."""
    return learning.zip_county_components(build_dimensions(_staging(spark, folder), ["regions"]).regions)


def impute_electric_range(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted range of every fact vehicle whose range is unknown."""
    return learning.impute_electric_range(build_warehouse(_staging(spark, folder)).electric_vehicles)


def predict_cafv_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted eligibility phrase of every vehicle without one."""
    return learning.predict_cafv_eligibility(_staging(spark, folder))


def location_clusters(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """k geographic clusters of vehicle locations with their centres and sizes."""
    points = staging_reports.vehicle_location_points(_staging(spark, folder))
    return learning.location_clusters(points, k)


def plan_charging_sites(spark: SparkSession, folder: str, radius_km: float = 5.0, sites: int = 20) -> DataFrame:
    """Charging sites chosen one by one, each where it serves the most vehicles not yet served."""
    return siting.plan_charging_sites(staging_reports.vehicle_location_points(_staging(spark, folder)), radius_km, sites)


def vehicles_nearby(spark: SparkSession, folder: str, radius_km: float = 5.0) -> DataFrame:
    """Every vehicle with its location and the number of other vehicles within the radius."""
    return nearby.vehicles_nearby(staging_reports.vehicle_location_points(_staging(spark, folder)), radius_km)


# table lifecycle and single operators ------------------------------------------------

def staging_append(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table after appending the snapshot twice, read back from the store."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    rows = _staging(spark, folder)
    for _ in range(2):
        change = store.begin()
        change.append(load_plans.STAGING_TABLE, rows)
        change.commit()
    return store.table(load_plans.STAGING_TABLE).select(*STAGING_NAMES)


def truncate_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after emptying makes in a built warehouse: its dependents empty too."""
    store = _stored_warehouse(spark, folder)
    load_plans.truncate_tables(store, ["makes"], cascade=True)
    return store.row_counts()


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of the staging snapshot."""
    staging = _staging(spark, folder)
    return staging.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(staging.columns)).alias("columns"),
        F.array(*[F.lit(c) for c in staging.columns]).alias("column_names"))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` staging rows by vehicle id, then every other column."""
    staging = _staging(spark, folder)
    keys = ["dolvehicleid"] + [c for c in staging.columns if c != "dolvehicleid"]
    return order_by(staging, *keys).limit(n)


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every staging row's fact candidates with their four dimension ids, before any dedupe."""
    staging = _staging(spark, folder)
    dims = build_dimensions(staging)
    return attach_ids(fact_candidates(staging, None), dims).select(*FACT_COLUMNS)


def fact_dim_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with the attributes of their make, model, region and fuel type."""
    wh = build_warehouse(_staging(spark, folder))
    return report_plans.fact_with_names(wh)
