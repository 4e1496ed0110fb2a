"""Every layer and report job equals its DuckDB statement on real and odd tables."""

from __future__ import annotations

import pytest

from geopulse.plans import duckdb_sql as sql
from geopulse.plans import fleet, ingest, layers
from geopulse.streaming import jobs as streams
from tests.compare import duck, same_rows

# job, DuckDB statement, whether row order is part of the result
CASES = {
    "flatten_changes": (layers.flatten_changes, sql.FLATTEN_CHANGES, False),
    "drop_deletes": (layers.drop_deletes, sql.DROP_DELETES, False),
    "severity_classes": (layers.severity_classes, sql.SEVERITY_CLASSES, False),
    "silver_build": (layers.silver_build, sql.SILVER_EVENTS, False),
    "silver_rejects": (layers.silver_rejects, sql.SILVER_REJECTS, False),
    "gold_build": (layers.gold_build, sql.GOLD_DAILY_DEVICE_METRICS, False),
    "medallion_refresh": (layers.medallion_refresh, sql.GOLD_DAILY_DEVICE_METRICS, False),
    "not_null_counts": (layers.not_null_counts, sql.NOT_NULL_COUNTS, False),
    "accepted_values_failures": (layers.accepted_values_failures, sql.ACCEPTED_VALUES_FAILURES, False),
    "data_tests": (layers.data_tests, sql.DATA_TESTS, False),
    "gold_backfill_dates": (layers.gold_backfill_dates, sql.GOLD_BACKFILL_DATES, False),
    "device_list": (fleet.device_list, sql.DEVICE_LIST, True),
    "fleet_kpis": (fleet.fleet_kpis, sql.FLEET_KPIS, False),
    "empty_selection_kpis": (fleet.empty_selection_kpis, sql.EMPTY_SELECTION_KPIS, False),
    "single_day_kpis": (fleet.single_day_kpis, sql.SINGLE_DAY_KPIS, False),
    "watchlist_fleet_kpis": (fleet.watchlist_fleet_kpis, sql.WATCHLIST_FLEET_KPIS, False),
    "live_count": (fleet.live_count, sql.LIVE_COUNT, False),
    "watchlist_live_count": (fleet.watchlist_live_count, sql.WATCHLIST_LIVE_COUNT, False),
    "daily_volume": (fleet.daily_volume, sql.DAILY_VOLUME, True),
    "range_daily_volume": (fleet.range_daily_volume, sql.RANGE_DAILY_VOLUME, True),
    "device_locations": (fleet.device_locations, sql.DEVICE_LOCATIONS, True),
    "watchlist_device_locations": (fleet.watchlist_device_locations, sql.WATCHLIST_DEVICE_LOCATIONS, True),
    "device_summary": (fleet.device_summary, sql.DEVICE_SUMMARY, True),
    "range_device_summary": (fleet.range_device_summary, sql.RANGE_DEVICE_SUMMARY, True),
    "quality_totals": (fleet.quality_totals, sql.QUALITY_TOTALS, False),
    "quality_breakdown": (fleet.quality_breakdown, sql.QUALITY_BREAKDOWN, True),
    "range_quality_breakdown": (fleet.range_quality_breakdown, sql.RANGE_QUALITY_BREAKDOWN, True),
    "top_devices": (fleet.top_devices, sql.TOP_DEVICES, True),
    "watchlist_top_devices": (fleet.watchlist_top_devices, sql.WATCHLIST_TOP_DEVICES, True),
    "worst_devices": (fleet.worst_devices, sql.WORST_DEVICES, True),
    "watchlist_worst_devices": (fleet.watchlist_worst_devices, sql.WATCHLIST_WORST_DEVICES, True),
    "latest_events": (fleet.latest_events, sql.LATEST_EVENTS, False),
    "watchlist_latest_events": (fleet.watchlist_latest_events, sql.WATCHLIST_LATEST_EVENTS, False),
    "watchlist_events": (fleet.watchlist_events, sql.WATCHLIST_EVENTS, False),
    "date_bounds": (fleet.date_bounds, sql.DATE_BOUNDS, False),
    "bronze_ingest": (ingest.bronze_ingest, sql.BRONZE_INGEST, False),
    "read_telemetry": (ingest.read_telemetry, sql.READ_TELEMETRY, False),
    "telemetry_rejects": (ingest.telemetry_rejects, sql.TELEMETRY_REJECTS, False),
    "replica_apply_changes": (ingest.replica_apply_changes, sql.REPLICA_APPLY_CHANGES, False),
    "messages_to_gold": (ingest.messages_to_gold, sql.MESSAGES_TO_GOLD, False),
    "bronze_ingest_stream": (streams.bronze_ingest_stream, sql.BRONZE_INGEST, False),
    "cdc_stream_to_silver": (streams.cdc_stream_to_silver, sql.CDC_SILVER_EVENTS, False),
    "layers_stream_refresh": (streams.layers_stream_refresh, sql.GOLD_DAILY_DEVICE_METRICS, False),
    "lag_profile": (fleet.lag_profile, sql.LAG_PROFILE, True),
    "redelivery_report": (layers.redelivery_report, sql.REDELIVERY_REPORT, False),
    "replica_gold": (ingest.replica_gold, sql.REPLICA_GOLD, False),
    "silent_devices": (fleet.silent_devices, sql.SILENT_DEVICES, True),
    "lag_percentiles": (fleet.lag_percentiles, sql.LAG_PERCENTILES, True),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, name, folder):
    from tests.conftest import data_dir

    job, statement, ordered = CASES[name]
    tables = data_dir(folder)
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = duck(tables, statement)
    problem = same_rows(actual, expected, ordered=ordered)
    assert problem is None, f"{name} on {folder}: {problem}"
