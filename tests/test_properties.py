"""Laws of the warehouse: independent of input order and partitioning, reports that add up."""

from __future__ import annotations

from pyspark.sql import functions as F
from evstar.plans.warehouse import build_warehouse
from evstar.sources.tables import read_staging


def test_fact_independent_of_partitioning_and_order(spark, table_dir):
    staging = read_staging(spark, table_dir)
    a = build_warehouse(staging.repartition(1), "2025-01-01").electric_vehicles
    b = build_warehouse(staging.repartition(13, "county").orderBy(F.rand(3)), "2025-01-01").electric_vehicles
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
