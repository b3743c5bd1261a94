"""The change-feed merge against a brute-force replay, and the streams against the batch jobs.

The messages below are made up for the test: a late older change after a
newer one, a removal followed by a late older change, a redelivery, a bad
operation and a brand-new vehicle.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from evstar import jobs
from evstar.plans import updates
from evstar.schema import REGISTRATION_NAMES, STAGING_SCHEMA, UPDATES_SCHEMA
from evstar.streaming import changefeed
from helpers import rows_of


def _staging_row(vid, county, make="KIA", year=2020):
    return {"vin": f"VIN{vid:07d}", "county": county, "city": "Town", "state": "WA", "zipcode": 98000.0,
            "modelyear": year, "make": make, "model": "NIRO", "electricvehicletype": "BEV",
            "cafv_eligibility": "Eligible", "electricrange": 100.0, "basemsrp": 0.0,
            "legislativedistrict": 1.0, "dolvehicleid": vid, "vehiclelocation": None,
            "electricutility": "U1", "censustract": None}


T0 = dt.datetime(2026, 1, 1)


def _msg(uid, op, vid, changed_h, received_h, county="Moved", year=2021):
    row = _staging_row(vid, county, year=year) if op != "D" else {k: None for k in _staging_row(0, "")}
    row["dolvehicleid"] = vid
    return {"update_id": uid, "op": op, "changed_at": T0 + dt.timedelta(hours=changed_h),
            "received_at": T0 + dt.timedelta(hours=received_h), **row}


SNAPSHOT = [_staging_row(1, "A"), _staging_row(1, "A"), _staging_row(2, "B"), _staging_row(3, "C"),
            _staging_row(4, "D")]
MESSAGES = [
    _msg(10, "U", 1, 50, 51, county="Newer"),
    _msg(11, "U", 1, 10, 300, county="Older"),      # older change arriving later: must lose
    _msg(12, "D", 2, 20, 21),
    _msg(13, "U", 2, 5, 400, county="Ghost"),       # older than the removal: must not revive
    _msg(14, "U", 5, 30, 31, county="New"),         # a vehicle absent from the snapshot
    _msg(14, "U", 5, 30, 31, county="New"),         # redelivered copy
    _msg(15, "X", 3, 40, 41),                       # unknown operation: quarantined
    _msg(16, "U", 4, 60, 61, county="Same", year=None),  # no model year: quarantined
]


def _brute_force(snapshot, messages):
    current = {}
    for r in snapshot:
        current.setdefault(r["dolvehicleid"], r)
    seen, valid = set(), []
    for m in messages:
        if m["update_id"] in seen:
            continue
        seen.add(m["update_id"])
        if m["op"] not in ("U", "D") or (m["op"] == "U" and m["modelyear"] is None):
            continue
        valid.append(m)
    latest = {}
    for m in valid:
        k = (m["changed_at"], m["received_at"], m["update_id"])
        if m["dolvehicleid"] not in latest or k > latest[m["dolvehicleid"]][0]:
            latest[m["dolvehicleid"]] = (k, m)
    for vid, (_, m) in latest.items():
        if m["op"] == "D":
            current.pop(vid, None)
        else:
            current[vid] = {c: m[c] for c in current.get(vid, m) if c in m}
    return sorted(tuple(r[c] for c in REGISTRATION_NAMES) for r in current.values())


def _frames(spark):
    staging = spark.createDataFrame(SNAPSHOT, STAGING_SCHEMA)
    feed = spark.createDataFrame([{f.name: m[f.name] for f in UPDATES_SCHEMA.fields} for m in MESSAGES],
                                 UPDATES_SCHEMA)
    return staging, feed


def test_upsert_matches_replay(spark):
    staging, feed = _frames(spark)
    got = sorted(tuple(r) for r in updates.upsert_registrations(staging, feed).select(*REGISTRATION_NAMES).collect())
    assert got == _brute_force(SNAPSHOT, MESSAGES)
    ci = REGISTRATION_NAMES.index("county")
    counties = {r[0]: r[ci] for r in got}
    assert counties == {1: "Newer", 3: "C", 4: "D", 5: "New"}


def test_validate_updates_reasons(spark):
    _, feed = _frames(spark)
    got = {(r["update_id"], r["reason"]) for r in updates.validate_updates(feed).collect()}
    assert got == {(15, "bad_op"), (16, "null_model_year")}


@pytest.fixture
def landed(spark, tmp_path) -> str:
    """The feed as three files, out of arrival order and with the invalid messages twice."""
    land = tmp_path / "feed"
    invalid = [m for m in MESSAGES if m["update_id"] in (15, 16)]
    order = [MESSAGES[4:6] + invalid, MESSAGES[0:2], MESSAGES[2:4] + MESSAGES[6:]]
    for i, part in enumerate(order):
        df = spark.createDataFrame([{f.name: m[f.name] for f in UPDATES_SCHEMA.fields} for m in part],
                                   UPDATES_SCHEMA)
        df.coalesce(1).write.parquet(str(land / f"part{i}"))
        for f in (land / f"part{i}").glob("*.parquet"):
            f.rename(land / f"stagingev_updates_{i}.parquet")
    return str(land)


def test_stream_merge_matches_batch_in_any_batching(spark, landed, tmp_path):
    staging, _ = _frames(spark)
    out, checkpoint = str(tmp_path / "changes"), str(tmp_path / "ck")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        changefeed.keep_changes(changefeed.read_feed(spark, landed, max_files_per_trigger=1), out,
                                checkpoint).awaitTermination()
    changes = spark.read.parquet(out)
    got = sorted(tuple(r) for r in changefeed.live_registrations(staging, changes).collect())
    assert got == _brute_force(SNAPSHOT, MESSAGES)
    assert sorted(r["update_id"] for r in changefeed.rejected_changes(changes).collect()) == [15, 16]


def _full_counts(registrations) -> list[tuple]:
    """Registration counts from whole rows, in plain Python."""
    groups = defaultdict(list)
    for r in registrations.collect():
        groups[r["county"], r["make"], r["modelyear"]].append(round(r["electricrange"] or 0) or None)
    found = []
    for key, ranges in groups.items():
        known = [x for x in ranges if x]
        found.append((*key, len(ranges), len(known), round(sum(known) / len(known), 6) if known else None))
    return sorted(found, key=str)


def test_live_counts_equal_a_full_count_after_every_batch(spark, landed, tmp_path):
    staging, feed = _frames(spark)
    counts = changefeed.RegistrationCounts(spark, str(tmp_path / "counts"), staging)
    checkpoint = str(tmp_path / "ck")
    for _ in range(2):
        counts.start(changefeed.read_feed(spark, landed, max_files_per_trigger=1), checkpoint).awaitTermination()
    expected = _full_counts(updates.upsert_registrations(staging, feed))
    assert sorted(rows_of(counts.current()), key=str) == expected
    assert sorted(r["update_id"] for r in counts.rejected().collect()) == [15, 16]
    # a batch that runs again, whole or up to its counts, changes nothing
    counts.merge_batch(feed, 2)
    counts.merge_batch(feed, 3)
    assert sorted(rows_of(counts.current()), key=str) == expected


def test_live_counts_on_tables(spark, table_dir):
    assert sorted(rows_of(jobs.stream_registration_counts(spark, table_dir)), key=str) == \
        _full_counts(jobs.upsert_registrations(spark, table_dir))


def test_streams_match_batch_on_tables(spark, table_dir):
    assert rows_of(jobs.stream_upsert_registrations(spark, table_dir)) == \
        rows_of(jobs.upsert_registrations(spark, table_dir))
    ingested = jobs.stream_ingest_updates(spark, table_dir)
    raw = spark.read.parquet(f"{table_dir}/stagingev_updates.parquet").distinct()
    assert rows_of(ingested) == rows_of(raw.select(*ingested.columns))


def _timely(spark, table_dir) -> dict:
    """Valid messages at most 48 hours late per day and op."""
    feed = updates.valid_messages(spark.read.parquet(f"{table_dir}/stagingev_updates.parquet"))
    found = Counter((dt.datetime.combine(m["changed_at"].date(), dt.time()), m["op"]) for m in feed.collect()
                    if m["received_at"] - m["changed_at"] <= dt.timedelta(hours=48))
    return dict(found)


def test_daily_counts_hold_all_valid_timely_messages(spark, table_dir):
    found = jobs.stream_update_counts_by_day(spark, table_dir).collect()
    assert {(r["window_start"], r["op"]): r["updates"] for r in found} == _timely(spark, table_dir)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(days=1) for r in found)


@pytest.fixture(scope="module")
def parted(spark, data_root, tmp_path_factory) -> str:
    """Tables stored as folders of several files."""
    folder = tmp_path_factory.mktemp("parted")
    for name in ("stagingev", "stagingev_updates"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_ingest_of_a_folder_of_files(spark, parted):
    ingested = jobs.stream_ingest_updates(spark, parted)
    raw = spark.read.parquet(f"{parted}/stagingev_updates.parquet").distinct()
    assert rows_of(ingested) == rows_of(raw.select(*ingested.columns))


def test_live_counts_of_a_folder_of_files(spark, parted):
    assert sorted(rows_of(jobs.stream_registration_counts(spark, parted)), key=str) == \
        _full_counts(jobs.upsert_registrations(spark, parted))


def test_daily_counts_of_a_folder_of_files(spark, parted):
    found = jobs.stream_update_counts_by_day(spark, parted).collect()
    assert {(r["window_start"], r["op"]): r["updates"] for r in found} == _timely(spark, parted)


def test_registrations_kept_from_a_folder_of_files(spark, parted):
    assert rows_of(jobs.stream_upsert_registrations(spark, parted)) == rows_of(jobs.upsert_registrations(spark, parted))


def test_daily_counts_in_many_batches_and_after_a_restart(spark, table_dir, tmp_path):
    feed = spark.read.parquet(f"{table_dir}/stagingev_updates.parquet")
    ordered = [(r["update_id"],) for r in feed.select("update_id", "received_at").distinct()
               .orderBy("received_at", "update_id").collect()]
    land, out, checkpoint = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ck")
    land.mkdir()
    size = -(-len(ordered) // 4)
    for i in range(4):
        ids = spark.createDataFrame(ordered[i * size:(i + 1) * size], "update_id long")
        part = feed.join(ids, "update_id").select(feed.columns)
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in (tmp_path / f"part{i}").glob("*.parquet"):
            f.rename(land / f"stagingev_updates_{i}.parquet")
        changefeed.count_updates_by_day(changefeed.read_feed(spark, str(land)), out, checkpoint).awaitTermination()
    found = changefeed.latest_counts(spark.read.parquet(out)).collect()
    assert {(r["window_start"], r["op"]): r["updates"] for r in found} == _timely(spark, table_dir)


def test_days_are_utc_in_any_session_zone(spark, table_dir):
    expected = rows_of(jobs.late_updates_report(spark, table_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows_of(jobs.late_updates_report(spark, table_dir)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_registrations_as_of_meets_snapshot_and_full_feed(spark, table_dir):
    early, late = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2020, 2030))
    snapshot = updates.snapshot_vehicles(jobs._staging(spark, table_dir))
    assert rows_of(jobs.registrations_as_of(spark, table_dir, early)) == rows_of(snapshot)
    assert rows_of(jobs.registrations_as_of(spark, table_dir, late)) == \
        rows_of(jobs.upsert_registrations(spark, table_dir))
