"""Batch refreshes: a rerun changes nothing; a backfill touches only its days."""

from __future__ import annotations

import datetime as dt
import os

from geopulse.plans import layers
from geopulse.sources.warehouse import GOLD, GOLD_TABLE, Warehouse
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_medallion_rerun_changes_nothing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    tables = data_dir("sf0.001")
    first = (_rows(layers.medallion_refresh(spark, tables, wh)), _rows(layers.stored_silver(wh)),
             _rows(wh.read(layers.REPORT_LAYER, layers.REPORT_TABLE)))
    second = (_rows(layers.medallion_refresh(spark, tables, wh)), _rows(layers.stored_silver(wh)),
              _rows(wh.read(layers.REPORT_LAYER, layers.REPORT_TABLE)))
    assert first == second


def _files(path: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[os.path.relpath(p, path)] = os.path.getmtime(p)
    return out


def test_backfill_leaves_other_days_untouched(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    tables = data_dir("sf0.01")
    start, end = dt.date(2026, 3, 9), dt.date(2026, 3, 15)
    layers.medallion_refresh(spark, tables, wh)
    before = _files(wh.path(GOLD, GOLD_TABLE))
    got = layers.gold_backfill_dates(spark, tables, start, end, warehouse=wh)
    after = _files(wh.path(GOLD, GOLD_TABLE))
    outside = {k: v for k, v in before.items() if not any(f"event_date=2026-03-{d:02d}" in k for d in range(9, 16))}
    assert outside and all(after.get(k) == v for k, v in outside.items())
    inside = [k for k in after if k not in before]
    assert inside  # the range's partitions were rewritten
    expected = layers.gold_of(spark, tables).where(f"event_date between '{start}' and '{end}'")
    assert _rows(got) == _rows(expected.select(*got.columns))
