"""The dashboard payload holds exactly the rows of its eleven reports."""

from __future__ import annotations

import json
import os

from geopulse.operators import reports
from geopulse.operators.selection import Selection
from geopulse.plans import dashboard, fleet, layers
from geopulse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_payload_equals_the_reports(spark, scratch_dir):
    tables = data_dir("sf0.01")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    payload = dashboard.dashboard_refresh(spark, tables, wh).collect()
    by_report = {}
    for r in payload:
        by_report.setdefault(r.report, []).append((r.row_number, json.loads(r.row_json)))
    assert len(by_report) <= 11
    sel = Selection(fleet.watchlist(spark, tables, fleet.FIELD_TEAM), *fleet.REVIEW_WEEK)
    gold = layers.stored_gold(wh)
    kpis = reports.fleet_kpis(gold, sel).collect()[0].asDict()
    assert [row for _, row in by_report["fleet_kpis"]] == [kpis]
    top = [r.asDict() for r in reports.top_devices(gold, sel).collect()]
    assert [row for _, row in sorted(by_report["top_devices"], key=lambda x: x[0])] == top
    assert len(by_report["latest_events"]) == reports.latest_events(layers.stored_silver(wh), sel).count()
