"""Snapshot refreshes keep the source's rows and stamp them with the run's time."""

from datetime import datetime

import pytest

from driftload.football import jobs
from oracle import duck, rows_equal

SOURCES = {
    "refresh_teams": "teams",
    "refresh_player_ids": "players",
    "refresh_draft_picks": "draft_picks",
    "refresh_qbr_pro": "qbr_ratings WHERE level = 'pro' AND frequency = 'weekly'",
    "refresh_qbr_college": "qbr_ratings WHERE level = 'college' AND frequency = 'weekly'",
}


@pytest.mark.parametrize("name", sorted(SOURCES))
def test_refresh_equals_its_source(spark, odd_dir, name):
    table = getattr(jobs, name)(spark, odd_dir, run_ts=datetime(2024, 5, 6, 7, 8, 9))
    assert [str(r[0]) for r in table.selectExpr("CAST(_date_loaded AS string)").distinct().collect()] == ["2024-05-06 07:08:09"]
    stale = "EXCLUDE (_date_loaded)" if name == "refresh_player_ids" else ""
    ok, msg = rows_equal(table.drop("_date_loaded"), duck(odd_dir), f"SELECT * {stale} FROM {SOURCES[name]}")
    assert ok, msg
