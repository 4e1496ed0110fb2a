"""The command line lists jobs and runs one into a folder."""

from __future__ import annotations

import os

from geopulse.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_every_job_with_the_job_signature():
    jobs = available_jobs()
    for name in ("gold_build", "fleet_kpis", "capture_changes", "layers_stream_refresh", "dashboard_refresh"):
        assert name in jobs


def test_runs_a_job_into_a_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    assert main(["fleet_kpis", data_dir("sf0.001"), "--output", out]) == 0
    (row,) = spark.read.parquet(out).collect()
    assert row.total_devices > 0
