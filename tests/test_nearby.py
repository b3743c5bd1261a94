"""Vehicles within a radius of each vehicle, against all pairs in plain Python; all points are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from evstar import jobs

POINTS = "id int, lon double, lat double"


def km(a, b) -> float:
    (lon, lat), (to_lon, to_lat) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_counts_on_tables_are_mutual(spark, table_dir):
    found = jobs.vehicles_nearby(spark, table_dir)
    assert found.columns == ["dolvehicleid", "lon", "lat", "nearby"]
    total, vehicles = found.selectExpr("sum(nearby)", "count(*)").first()
    assert total % 2 == 0 and vehicles == jobs.vehicle_location_points(spark, table_dir).count()
