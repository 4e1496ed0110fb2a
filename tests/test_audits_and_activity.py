"""Audits, the topic's backup and fleet activity: against DuckDB, brute force and their own laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

import pytest

from geopulse.operators import activity, audits
from geopulse.plans import audits as audit_jobs
from geopulse.plans import duckdb_sql, tracking
from geopulse.sources import backup
from geopulse.sources.warehouse import Warehouse
from tests.builders import BRONZE_SCHEMA, envelope
from tests.compare import duck, same_rows
from tests.conftest import data_dir

CASES = {
    "position_faults": (audit_jobs.position_faults, audit_jobs.POSITION_FAULTS_SQL),
    "lost_changes": (audit_jobs.lost_changes, audit_jobs.LOST_CHANGES_SQL),
    "migration_check": (audit_jobs.migration_check, audit_jobs.MIGRATION_CHECK_SQL),
    "telemetry_backup": (audit_jobs.telemetry_backup, audit_jobs.TELEMETRY_BACKUP_SQL),
    "fleet_time_series": (tracking.fleet_time_series, tracking.FLEET_TIME_SERIES_SQL),
}
DAY = dt.datetime(2026, 3, 5)
READINGS = "id bigint, device_id string, latitude double, longitude double, event_timestamp timestamp_ntz"
IMAGES = f"{READINGS}, ingested_at timestamp_ntz"
SILVER = "device_id string, latitude double, longitude double, event_timestamp timestamp_ntz, ingested_at timestamp_ntz, data_quality_severity string"


def _rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, statement = CASES[name]
    assert same_rows(_rows(job(spark, data_dir(folder))), duck(data_dir(folder), statement)) is None


def _sites_by_search(readings: list[tuple]) -> list[tuple]:
    """Sites of (device, latitude, longitude, time) rows by a walk from cell to cell."""
    cells = defaultdict(list)
    for device, lat, lon, at in readings:
        if abs(lat) <= 90 and abs(lon) <= 180:
            cells[tuple(int((Decimal(repr(v)) * 100).to_integral_value(ROUND_FLOOR)) for v in (lat, lon))].append((device, at))
    found, left = [], set(cells)
    while left:
        first = min(left)
        left.remove(first)
        site, todo = [], [first]
        while todo:
            y, x = todo.pop()
            site.append((y, x))
            near = {(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            todo += near
        visits = [visit for cell in site for visit in cells[cell]]
        found.append((*first, len(site), len(visits), len({d for d, _ in visits}), max(at for _, at in visits)))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sites_match_a_search_over_cells(spark, folder):
    silver = duck(data_dir(folder), f"SELECT device_id, latitude, longitude, event_timestamp FROM ({duckdb_sql.SILVER_EVENTS})")
    assert same_rows(_rows(tracking.fleet_sites(spark, data_dir(folder))), _sites_by_search(silver)) is None


def test_sites_at_edges_and_along_chains(spark):
    chain = [("walker", 10 + n / 100, 20 + (n % 2) / 100, DAY + dt.timedelta(hours=n)) for n in range(60)]
    edges = [("a", 51.57, -0.001, DAY), ("b", 51.57, 0.0, DAY), ("a", 5.0, -180.0, DAY), ("a", 5.0, 180.0, DAY), ("a", 90.0, 0.0, DAY), ("a", -90.0, 0.0, DAY)]
    rows = chain + edges + [("a", 90.5, 0.0, DAY), ("a", 0.0, -181.0, DAY)]
    silver = spark.createDataFrame([(*row, None, "on_time") for row in rows], SILVER)
    found = _rows(activity.fleet_sites(silver))
    assert same_rows(found, _sites_by_search(rows)) is None
    assert len(found) == 6 and sum(row[3] for row in found) == len(rows) - 2
    assert activity.fleet_sites(silver.limit(0)).count() == 0


def test_series_shows_days_without_landings_and_is_not_doubled(spark, scratch_dir, odd):
    landings = [DAY, DAY + dt.timedelta(minutes=5), DAY + dt.timedelta(minutes=9, seconds=59), DAY + dt.timedelta(days=2, hours=23), None]
    silver = spark.createDataFrame([("a", 1.0, 1.0, DAY, at, "delayed") for at in landings], SILVER)
    found = {row.slot_start: tuple(row)[1:] for row in activity.fleet_time_series(silver).collect()}
    assert len(found) == 3 * 288 and max(found) == DAY + dt.timedelta(days=2, hours=23, minutes=55)
    assert {at: counts for at, counts in found.items() if counts != (0, 0, 0)} == {
        DAY: (1, 1, 1), DAY + dt.timedelta(minutes=5): (2, 1, 2), DAY + dt.timedelta(days=2, hours=23): (1, 1, 1),
    }
    assert activity.fleet_time_series(silver.where("ingested_at IS NULL")).count() == 0


def test_faults_match_a_walk_over_ordered_readings(spark):
    # Made-up readings; one device sends most of them, many at the same moment or just before midnight.
    rng = random.Random(5)
    rows, at = [], DAY
    for number in range(1200):
        at += rng.choice([dt.timedelta(0), dt.timedelta(minutes=1), dt.timedelta(hours=7), dt.timedelta(days=3)])
        rows.append((number, rng.choice(["busy"] * 6 + ["Busy", ""]), rng.choice([0.0, 5.0, 9.0, 90.0, 90.1]), rng.choice([0.0, 0.5, 180.0, -180.5]), at))
    expected, last = [], {}
    for number, device, lat, lon, at in rows:
        if abs(lat) > 90 or abs(lon) > 180:
            expected.append((number, device, at, "out_of_range", None, None))
            continue
        if device in last:
            before, lat_0, lon_0, since = last[device]
            north, east = math.radians(lat - lat_0) / 2, math.radians(lon - lon_0) / 2
            km = 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, math.sin(north) ** 2 + math.cos(math.radians(lat_0)) * math.cos(math.radians(lat)) * math.sin(east) ** 2)))
            if km > 1000 * (at - since).total_seconds() / 3600:
                expected.append((number, device, at, "too_fast", before, km))
        last[device] = (number, lat, lon, at)
    unknown = [(9001, None, 99.0, 1.0, DAY), (9002, "busy", None, 999.0, DAY), (9003, "busy", 99.0, 1.0, None)]
    readings = spark.createDataFrame(rows + unknown, READINGS)
    found = audits.position_faults(readings).select("id", "device_id", "event_timestamp", "reason", "previous_id", "distance_km")
    assert same_rows(_rows(found), expected) is None
    assert audits.position_faults(readings.limit(0)).count() == 0


def test_reasons_for_holes(spark):
    histories = {1: "cud", 2: "ru", 3: "ucd", 4: "cdu", 5: "cdcu", 6: "d", 7: "", 8: "cddu"}
    rows = []
    for key, ops in histories.items():
        record = lambda at, content: ("cdc.public.iot_events", 0, at, DAY + dt.timedelta(seconds=at), json.dumps({"id": key}), content)
        changes = [record(n, envelope(id_=key, op=op, src_ms=1000 + n, ts_ms=2000 + n)) for n, op in enumerate(ops)]
        rows += changes + changes[:1] + [record(9, None), record(8, "{}")]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    found = {row.id: (row.reason, row.bronze_rows) for row in audits.lost_changes(bronze).collect()}
    assert found == {3: ("no_start", 6), 4: ("after_delete", 6), 6: ("no_start", 4), 7: ("no_change", 2), 8: ("after_delete", 7)}
    assert audits.lost_changes(bronze.limit(0)).count() == 0


def test_rows_that_differ_from_their_source(spark):
    good = lambda key, lat=1.0, landed=DAY: (key, "a", lat, 1.0, DAY, landed)
    source = spark.createDataFrame([good(1), good(2), good(3), good(4, landed=None), good(5)], IMAGES)
    images = spark.createDataFrame([good(1), good(2), good(2), good(2, 7.0), good(4, landed=None), good(5, 7.0), good(6), good(None)], IMAGES)
    assert sorted(_rows(audits.deviating_rows(source, images)), key=str) == sorted(
        [(2, True, 3, 2), (3, True, 0, 0), (5, True, 1, 0), (6, False, 1, 0), (None, False, 1, 0)], key=str
    )


def test_backup_restores_the_topic_and_keeps_deleted_messages(spark, sf0001, scratch_dir):
    topic = spark.read.parquet(f"{sf0001}/iot_messages.parquet")
    wh = Warehouse(spark, scratch_dir)
    early, late = topic.where("kafka_offset < 20"), topic.where("kafka_offset >= 10")
    for part in (early, late, late):
        backup.back_up_messages(wh, part, "messages")
        assert backup.backup_deviations(wh, part, "messages").count() == 0
    restored = backup.restore_messages(wh, "messages", topic.schema)
    assert restored.count() == topic.count()
    assert restored.exceptAll(topic).count() == topic.exceptAll(restored).count() == 0
    assert backup.backup_deviations(wh, topic.selectExpr("* EXCEPT (msg_value)", "X'00' AS msg_value").select(topic.columns), "messages").count() > 0
