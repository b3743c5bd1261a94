"""Forecasts worked out by hand, and their errors on held-out days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from evstar import jobs
from evstar.plans.forecast import forecast_registrations

DAILY = "day date, county string, vehicles bigint"


def test_counties_go_on_by_their_mean_change(spark):
    day = lambda d: dt.date(2026, 3, d)
    rows = [(day(1), "King", 10), (day(2), "King", 30), (day(3), "King", 20), (day(1), None, 5), (day(2), None, 3),
            (day(3), None, 1), (day(1), "New", 0), (day(2), "New", 0), (day(3), "New", 0)]
    found = {(r["day"].day, r["county"]): r["vehicles"]
             for r in forecast_registrations(spark.createDataFrame(rows, DAILY), 2).collect()}
    assert found == {(4, "King"): 25, (5, "King"): 30, (4, None): 0, (5, None): 0, (4, "New"): 0, (5, "New"): 0}


def test_one_day_is_repeated_and_none_gives_none(spark):
    one = spark.createDataFrame([(dt.date(2026, 3, 1), "King", 7)], DAILY)
    assert {r["vehicles"] for r in forecast_registrations(one).collect()} == {7.0}
    assert forecast_registrations(one).count() == 30
    assert forecast_registrations(one.limit(0)).count() == 0


def test_held_out_days_are_nearer_than_the_last_counts(spark, data_root):
    daily = jobs.registered_vehicles_by_day(spark, f"{data_root}/sf0.1").cache()
    days = sorted(r["day"] for r in daily.select("day").distinct().collect())
    cut = days[-15]
    known = daily.where(daily["day"] <= cut)
    true = {(r["day"], r["county"]): r["vehicles"] for r in daily.collect()}
    guess = {(r["day"], r["county"]): r["vehicles"] for r in forecast_registrations(known, 14).collect()}
    assert guess.keys() == {k for k in true if k[0] > cut}
    sums = defaultdict(lambda: [0.0, 0.0])
    single = [0.0, 0.0]
    for (day, county), value in guess.items():
        errors = (value - true[day, county], true[cut, county] - true[day, county])
        for i, e in enumerate(errors):
            sums[day][i] += e
            single[i] += abs(e)
    total = [sum(abs(s[i]) for s in sums.values()) for i in (0, 1)]
    assert total[0] <= 0.5 * total[1] and single[0] <= 1.2 * single[1]
