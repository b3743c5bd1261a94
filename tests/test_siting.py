"""Charging sites against a greedy choice over all grid places in plain Python; all points are made up."""

from __future__ import annotations

import math
import random

import pytest

from evstar import jobs
from evstar.plans.siting import plan_charging_sites


def km(a, b) -> float:
    (lon, lat), (to_lon, to_lat) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def greedy(points, places, radius, sites) -> list[tuple]:
    reach = {p: {i for i, q in enumerate(points) if km(p, q) <= radius} for p in places}
    left, found = set(range(len(points))), []
    while len(found) < sites:
        best = min(places, key=lambda p: (-len(reach[p] & left), p))
        if not reach[best] & left:
            break
        found.append((len(found) + 1, *best, len(reach[best]), len(reach[best] & left)))
        left -= reach[best]
    return found


@pytest.mark.parametrize("lon, lat", [(-122.3, 47.6), (179.98, 10.0), (10.0, -0.02)])
def test_sites_equal_a_greedy_choice_over_the_grid(spark, lon, lat):
    draw = random.Random(4)
    wrap = lambda x: x - 360 if x > 180 else x
    points = [(wrap(lon + draw.gauss(0, 0.06)), lat + draw.gauss(0, 0.04)) for _ in range(150)]
    points += points[:20]
    grid = lambda v, n: range(math.floor(v * 100) - n, math.floor(v * 100) + n)
    places = [((x - 36000 if x > 18000 else x) / 100, y / 100) for x in grid(lon, 35) for y in grid(lat, 25)]
    rows = spark.createDataFrame([*points, (None, None)], "lon double, lat double")
    assert [tuple(r) for r in plan_charging_sites(rows, 3.0, 6).collect()] == greedy(points, places, 3.0, 6)


def test_one_vehicle_at_a_pole_needs_one_site(spark):
    found = plan_charging_sites(spark.createDataFrame([(5.0, 90.0)], "lon double, lat double")).collect()
    assert [tuple(r) for r in found] == [(1, -179.99, 89.96, 1, 1)]


def test_sites_on_tables(spark, table_dir):
    found = jobs.plan_charging_sites(spark, table_dir, sites=5).collect()
    gains = [r["new_vehicles"] for r in found]
    assert len(found) == 5 and gains == sorted(gains, reverse=True) and gains[-1] >= 1
    assert all(r["vehicles"] >= r["new_vehicles"] for r in found)


def test_no_points(spark):
    assert plan_charging_sites(spark.createDataFrame([], "lon double, lat double")).count() == 0
