"""Vehicle histories and daily counts against a message-by-message replay in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from helpers import rows_of

from evstar import jobs
from evstar.plans import history, updates
from evstar.schema import REGISTRATION_NAMES, STAGING_SCHEMA, UPDATES_SCHEMA
from evstar.sources.tables import read_staging, read_updates

STATE = history.STATE_COLUMNS


def replay(staging, feed) -> list[tuple]:
    """(dolvehicleid, valid_from, valid_to, state) by applying one message after the other."""
    bad = {r["update_id"] for r in updates.validate_updates(feed).collect()}
    messages = {r["update_id"]: r for r in feed.collect() if r["update_id"] not in bad}
    current = {r["dolvehicleid"]: (None, tuple(r[c] for c in STATE)) for r in staging.collect()}
    done = []
    by_moment = {}
    for m in sorted(messages.values(), key=lambda m: (m["changed_at"], m["received_at"], m["update_id"])):
        by_moment[m["changed_at"], m["dolvehicleid"]] = m
    for (at, vehicle), m in sorted(by_moment.items(), key=lambda x: x[0]):
        state = tuple(m[c] for c in STATE) if m["op"] == "U" else None
        since, was = current.get(vehicle, (None, None))
        if state == was:
            continue
        if was is not None:
            done.append((vehicle, since, at, *was))
        current.pop(vehicle, None)
        if state is not None:
            current[vehicle] = (at, state)
    return done + [(v, since, None, *state) for v, (since, state) in current.items()]


def test_history_equals_a_replay(spark, table_dir):
    staging, feed = read_staging(spark, table_dir), read_updates(spark, table_dir)
    found = jobs.vehicle_history(spark, table_dir)
    assert found.columns == ["dolvehicleid", "valid_from", "valid_to", *STATE]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, replay(staging, feed)))
    now = found.where("valid_to IS NULL").select(*REGISTRATION_NAMES)
    assert rows_of(now) == rows_of(updates.upsert_registrations(staging, feed))


def test_daily_counts_equal_a_replay(spark, table_dir):
    staging, feed = read_staging(spark, table_dir), read_updates(spark, table_dir)
    valid = [r for r in updates.valid_messages(feed).collect()]
    days = sorted({m["changed_at"].date() for m in valid})
    days = [days[0] + dt.timedelta(d) for d in range((days[-1] - days[0]).days + 1)]
    counties = {r["county"] for r in staging.collect()} | {m["county"] for m in valid if m["op"] == "U"}
    expected = {(d, c): 0 for d in days for c in counties}
    county = STATE.index("county") + 3
    for row in replay(staging, feed):
        for d in days:
            midnight = dt.datetime.combine(d + dt.timedelta(1), dt.time())
            if (row[1] is None or row[1] < midnight) and (row[2] is None or row[2] >= midnight):
                expected[d, row[county]] += 1
    found = jobs.registered_vehicles_by_day(spark, table_dir).collect()
    assert len(found) == len(expected)
    assert {(r["day"], r["county"]): r["vehicles"] for r in found} == expected


@pytest.fixture(scope="module")
def made_up(spark):
    """One vehicle that leaves, comes back, changes twice in a moment and hears of it late; all made up."""
    vehicle = dict.fromkeys(STAGING_SCHEMA.names) | {"dolvehicleid": 1, "county": "King", "modelyear": 2020}
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    message = lambda i, op, changed, received, **new: (
        {"update_id": i, "op": op, "changed_at": changed, "received_at": received} | vehicle | new)
    feed = [
        message(1, "U", at(2), at(2), county="King"),  # nothing changes
        message(2, "D", at(3), at(9), county=None),
        message(2, "D", at(3), at(9), county=None),  # delivered twice
        message(3, "D", at(4), at(4)),  # already gone
        message(4, "U", at(5), at(5), county=None),
        message(5, "U", at(6, 1), at(7), county="Pierce"),
        message(6, "U", at(6, 1), at(6, 2), county="Kitsap"),  # overruled in the same moment
        message(7, "X", at(8), at(8), county="Clark"),
    ]
    rows = lambda found, schema: spark.createDataFrame([tuple(r[c] for c in schema.names) for r in found], schema)
    return rows([vehicle, vehicle], STAGING_SCHEMA), rows(feed, UPDATES_SCHEMA)


def test_removal_return_and_overruled_messages(made_up):
    found = history.vehicle_history(*made_up, ["county"]).orderBy("valid_from").collect()
    day = lambda d, hour=0: dt.datetime(2026, 1, d, hour)
    assert list(map(tuple, found)) == [(1, None, day(3), "King"), (1, day(5), day(6, 1), None),
                                       (1, day(6, 1), None, "Pierce")]


def test_days_without_messages_and_counties_never_reached(made_up):
    counts = defaultdict(dict)
    for day, county, vehicles in history.registered_vehicles_by_day(*made_up).collect():
        counts[county][day.day] = vehicles
    assert counts == {"King": {2: 1, 3: 0, 4: 0, 5: 0, 6: 0}, None: {2: 0, 3: 0, 4: 0, 5: 1, 6: 0},
                      "Pierce": {2: 0, 3: 0, 4: 0, 5: 0, 6: 1}, "Kitsap": {2: 0, 3: 0, 4: 0, 5: 0, 6: 0}}


def test_no_messages_leave_the_snapshot(made_up):
    staging, feed = made_up
    assert [tuple(r) for r in history.vehicle_history(staging, feed.limit(0), ["county"]).collect()] == [
        (1, None, None, "King")]
    assert history.registered_vehicles_by_day(staging, feed.limit(0)).count() == 0
