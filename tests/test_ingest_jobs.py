"""Jobs without a SQL statement: approximate KPIs and the operational batch load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geopulse.plans import fleet, ingest
from geopulse.sources.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_kpis_within_five_percent(spark, folder):
    tables = data_dir(folder)
    (exact,) = fleet.fleet_kpis(spark, tables).collect()
    (approx,) = fleet.fleet_kpis_approx(spark, tables).collect()
    assert abs(approx.total_devices - exact.total_devices) <= 0.05 * exact.total_devices
    assert (approx.total_readings, approx.avg_lag_seconds, approx.on_time_pct) == (
        exact.total_readings,
        exact.avg_lag_seconds,
        exact.on_time_pct,
    )


def test_operational_batch_load_appends_accepted_readings(spark, scratch_dir):
    tables = data_dir("odd")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = ingest.operational_batch_load(spark, tables, wh)
    accepted = ingest.read_telemetry(spark, tables)
    cols = ["device_id", "latitude", "longitude", "event_timestamp"]
    assert first.count() == accepted.count() == first.select("id").distinct().count()
    assert first.where(F.col("ingested_at").isNull()).count() == 0
    assert first.select(*cols).exceptAll(accepted.select(*cols)).count() == 0
    assert accepted.select(*cols).exceptAll(first.select(*cols)).count() == 0
    # A second load appends its own rows and leaves the first ones as they were.
    before = sorted(map(tuple, ingest.read_operational(wh).collect()), key=repr)
    second = ingest.operational_batch_load(spark, tables, wh)
    after = ingest.read_operational(wh)
    assert after.count() == len(before) + second.count()
    assert after.exceptAll(second).count() == len(before)
