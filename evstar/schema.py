"""Schemas, header mapping and warehouse table specs.

Everything here is data: the staging layout a CSV extract lands in, the
names the source files use for those columns, the tokens the source reader
treats as missing, and the typed warehouse tables with their keys and
length limits.  Operators elsewhere take these specs as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Staging columns in table order, with the types a CSV reader infers for
# them (numbers that may be blank are doubles).
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vin", T.StringType()),
    ("county", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zipcode", T.DoubleType()),
    ("modelyear", T.LongType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("electricvehicletype", T.StringType()),
    ("cafv_eligibility", T.StringType()),
    ("electricrange", T.DoubleType()),
    ("basemsrp", T.DoubleType()),
    ("legislativedistrict", T.DoubleType()),
    ("dolvehicleid", T.LongType()),
    ("vehiclelocation", T.StringType()),
    ("electricutility", T.StringType()),
    ("censustract", T.DoubleType()),
]
STAGING_NAMES: list[str] = [n for n, _ in STAGING_COLUMNS]
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])
NUMERIC_STAGING = [n for n, t in STAGING_COLUMNS if not isinstance(t, T.StringType)]

# Source CSV header -> staging column, in source order.
SOURCE_HEADERS: dict[str, str] = {
    "VIN (1-10)": "vin",
    "County": "county",
    "City": "city",
    "State": "state",
    "Postal Code": "zipcode",
    "Model Year": "modelyear",
    "Make": "make",
    "Model": "model",
    "Electric Vehicle Type": "electricvehicletype",
    "CAFV Eligibility": "cafv_eligibility",
    "Electric Range": "electricrange",
    "Base MSRP": "basemsrp",
    "Legislative District": "legislativedistrict",
    "DOL Vehicle ID": "dolvehicleid",
    "Vehicle Location": "vehiclelocation",
    "Electric Utility": "electricutility",
    "Census Tract 2020": "censustract",
}

# Source headers an extract file must carry: the columns the warehouse uses.
REQUIRED_HEADERS: list[str] = [
    "VIN (1-10)", "County", "City", "State", "Postal Code", "Model Year", "Make",
    "Model", "Electric Vehicle Type", "Electric Range", "Electric Utility",
]

# Field texts the source's CSV reader (pandas defaults) reads as missing.
MISSING_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The change feed: message metadata followed by the full staging row.
UPDATE_META: list[tuple[str, T.DataType]] = [
    ("update_id", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
]
UPDATES_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in UPDATE_META + STAGING_COLUMNS]
)

# Registrations keyed by vehicle: staging columns with dolvehicleid first.
REGISTRATION_NAMES: list[str] = ["dolvehicleid"] + [n for n in STAGING_NAMES if n != "dolvehicleid"]

EXTRACT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: typed columns plus the constraints to enforce."""

    name: str
    columns: list[tuple[str, T.DataType]]
    key: str
    not_null: list[str] = field(default_factory=list)
    unique: list[tuple[str, ...]] = field(default_factory=list)
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])


MAKES = TableSpec(
    "makes",
    [("make_id", T.LongType()), ("make_name", T.StringType())],
    key="make_id",
    not_null=["make_name"],
    unique=[("make_name",)],
    max_length={"make_name": 100},
)
MODELS = TableSpec(
    "models",
    [("model_id", T.LongType()), ("make_id", T.LongType()), ("model_name", T.StringType())],
    key="model_id",
    not_null=["make_id", "model_name"],
    unique=[("make_id", "model_name")],
    foreign_keys=[ForeignKey("make_id", "makes", "make_id")],
    max_length={"model_name": 100},
)
REGIONS = TableSpec(
    "regions",
    [("region_id", T.LongType()), ("city", T.StringType()), ("county", T.StringType()),
     ("zipcode", T.StringType()), ("state", T.StringType())],
    key="region_id",
    max_length={"city": 100, "county": 100, "zipcode": 5, "state": 50},
)
VEHICLE_TYPES = TableSpec(
    "vehicle_types",
    [("type_id", T.LongType()), ("fuel_type", T.StringType()), ("vehicle_class", T.StringType())],
    key="type_id",
    max_length={"fuel_type": 50, "vehicle_class": 50},
)
ELECTRIC_VEHICLES = TableSpec(
    "electric_vehicles",
    [("vehicle_id", T.LongType()), ("vin", T.StringType()), ("model_year", T.IntegerType()),
     ("electric_range", T.IntegerType()), ("registration_date", T.DateType()),
     ("electric_utility", T.StringType()), ("make_id", T.LongType()), ("model_id", T.LongType()),
     ("region_id", T.LongType()), ("type_id", T.LongType())],
    key="vehicle_id",
    not_null=["model_year", "make_id", "model_id"],
    unique=[("vin",)],
    foreign_keys=[
        ForeignKey("make_id", "makes", "make_id"),
        ForeignKey("model_id", "models", "model_id"),
        ForeignKey("region_id", "regions", "region_id"),
        ForeignKey("type_id", "vehicle_types", "type_id"),
    ],
    max_length={"vin": 50, "electric_utility": 150},
)

# Parents before children: the order tables are created and filled in.
WAREHOUSE_TABLES: list[TableSpec] = [MAKES, MODELS, REGIONS, VEHICLE_TYPES, ELECTRIC_VEHICLES]
TABLE_SPECS: dict[str, TableSpec] = {t.name: t for t in WAREHOUSE_TABLES}


def dependents(table: str) -> list[str]:
    """Tables whose foreign keys reach ``table``, directly or transitively."""
    out: list[str] = []
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for spec in WAREHOUSE_TABLES:
            if spec.name not in out and any(fk.parent == parent for fk in spec.foreign_keys):
                out.append(spec.name)
                frontier.append(spec.name)
    return out
