"""Changes to the stored layers that must keep every other row: erasure of devices and compaction of Silver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geopulse.operators import gold, silver
from geopulse.plans import compaction, duckdb_sql, erasure, fleet, layers
from geopulse.sources import bronze as bronze_io
from geopulse.sources.warehouse import SILVER, Warehouse
from geopulse.streaming import jobs
from tests.compare import duck, same_rows
from tests.conftest import data_dir


def _rows(df):
    return [tuple(row) for row in df.collect()]


def _equal_to_rebuild(wh, bronze):
    expected = silver.silver_events(bronze)
    assert same_rows(_rows(layers.stored_silver(wh)), _rows(expected)) is None
    assert same_rows(_rows(layers.stored_gold(wh)), _rows(gold.daily_device_metrics(expected))) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_leaves_the_layers_of_all_other_rows(spark, folder, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    tables = data_dir(folder)
    erased = erasure.erase_devices(spark, tables, warehouse=wh)
    log = _rows(erased)
    assert same_rows(log, duck(tables, erasure.ERASE_DEVICES_SQL)) is None and log
    before = layers.bronze(spark, tables)
    rest = before.join(erased.select("record_key").distinct(), "record_key", "left_anti").select(*before.columns)
    assert same_rows(_rows(bronze_io.read_bronze(wh)), _rows(rest)) is None
    _equal_to_rebuild(wh, rest)
    assert erasure.erase_devices(spark, tables, warehouse=wh).count() == 0


def test_erasure_ends_what_an_earlier_run_began(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    bronze = layers.bronze(spark, sf0001)
    bronze_io.write_loads_by_day(wh, bronze)
    layers.store_silver(wh, silver.silver_events(bronze))
    layers.store_gold(wh, gold.daily_device_metrics(layers.stored_silver(wh)))
    devices = fleet.watchlist(spark, sf0001, fleet.PILOT)
    keys = erasure.records_of_devices(bronze, devices)
    everything = bronze.join(keys, "record_key", "left_semi").select(*erasure.LOG_COLUMNS)
    # An earlier run wrote its log and took the rows that name a device out of Bronze, then died.
    everything.write.parquet(f"{wh.path(erasure.PRIVACY, erasure.LOG_TABLE)}/erasure_id=first")
    naming = F.variant_get(F.try_parse_json("record_content"), "$.payload.after.device_id", "string").isNotNull()
    gone = bronze.join(keys, "record_key", "left_semi").where(naming)
    bronze_io.write_loads_by_day(wh, bronze.exceptAll(gone.select(*bronze.columns)))
    layers.store_silver(wh, silver.silver_events(bronze_io.read_bronze(wh)))
    erasure.erase_devices(spark, sf0001, warehouse=wh)
    rest = bronze.join(keys, "record_key", "left_anti").select(*bronze.columns)
    assert same_rows(_rows(bronze_io.read_bronze(wh)), _rows(rest)) is None


def _files_per_day(wh):
    files = layers.stored_silver_by_day(wh).select("event_date", "_metadata.file_path").distinct()
    return dict(map(tuple, files.groupBy("event_date").count().collect()))


def test_compaction_changes_no_row_and_survives_replays(spark, sf001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    bronze = layers.bronze(spark, sf001)
    parts = bronze.randomSplit([1.0] * 4, seed=2)
    for number, part in enumerate(parts[:3]):
        layers.store_silver(wh, silver.silver_events(part), f"batch-{number}", replace=False)
    assert max(_files_per_day(wh).values()) >= 3
    assert compaction.compact_silver(wh)
    assert set(_files_per_day(wh).values()) == {1}
    consumed = parts[0].union(parts[1]).union(parts[2])
    assert same_rows(_rows(layers.stored_silver(wh)), _rows(silver.silver_events(consumed))) is None
    # The last micro-batch is replayed, as after a failure before its commit; then the stream goes on.
    for number in (2, 3):
        layers.store_silver(wh, silver.silver_events(parts[number]), f"batch-{number}", replace=False)
        layers.advance_gold_of_load(wh, f"batch-{number}")
    _equal_to_rebuild(wh, bronze)
    assert compaction.compact_silver(wh) and not compaction.compact_silver(wh)
    _equal_to_rebuild(wh, bronze)


def test_a_compaction_that_was_cut_short_is_finished_by_the_next_writer(spark, sf0001, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    first, second = layers.bronze(spark, sf0001).randomSplit([1.0, 1.0], seed=4)
    for number, part in enumerate(first.randomSplit([1.0, 1.0], seed=4)):
        layers.store_silver(wh, silver.silver_events(part), f"batch-{number}", replace=False)
    publish = layers.publish_merged_days
    with monkeypatch.context() as patch:
        patch.setattr(layers, "publish_merged_days", lambda wh: None)
        compaction.compact_silver(wh)
    # One of the days is lost on the way.
    (day, *_), = [tuple(r) for r in wh.read(SILVER, layers.PENDING_TABLE).limit(1).collect()]
    wh.overwrite(layers.stored_silver_by_day(wh).limit(0).drop("event_date"), SILVER, f"{layers.SILVER_TABLE}/event_date={day}", ("load_id",))
    assert layers.publish_merged_days is publish
    layers.store_silver(wh, silver.silver_events(second), "batch-2", replace=False)
    assert same_rows(_rows(layers.stored_silver(wh)), _rows(silver.silver_events(layers.bronze(spark, sf0001)))) is None


def test_compaction_job_returns_silver(spark, sf001):
    assert same_rows(_rows(jobs.silver_compaction(spark, sf001)), duck(sf001, duckdb_sql.SILVER_EVENTS)) is None
