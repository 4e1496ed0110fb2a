"""Row ids of the operational table over several loads of the same messages."""

from __future__ import annotations

import datetime as dt
import os

from geopulse.plans import ingest
from geopulse.sources.warehouse import Warehouse
from geopulse.streaming import jobs
from tests.conftest import data_dir

LANDED = dt.datetime(2026, 4, 1)


def test_ids_stay_unique_after_a_stream_and_batch_loads(spark, scratch_dir):
    tables = data_dir("odd")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    streamed = jobs.telemetry_to_operational(spark, tables, wh).count()
    for _ in range(2):
        ingest.operational_batch_load(spark, tables, wh)
    ids = [row.id for row in ingest.read_operational(wh).select("id").collect()]
    assert len(ids) == len(set(ids)) == 3 * streamed
    assert None not in ids


def test_a_retried_load_keeps_its_ids(spark, scratch_dir):
    messages = ingest.messages(spark, data_dir("odd"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))

    def load(load_id: str) -> list[int]:
        path, _ = ingest.load_operational(wh, messages, load_id, LANDED)
        return sorted(row.id for row in spark.read.parquet(path).select("id").collect())

    first = load("first")
    second = load("second")
    assert load("first") == first
    assert second[0] > first[-1]


def test_a_load_without_messages_reserves_nothing(spark, scratch_dir):
    messages = ingest.messages(spark, data_dir("odd"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    ingest.load_operational(wh, messages.limit(0), "empty", LANDED)
    assert ingest.next_operational_id(wh) == 0
