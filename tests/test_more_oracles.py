"""Name-based, catalog, merge and report jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from paddock.plans import laps as L
from paddock.plans import merges as G
from paddock.plans import motion as M
from paddock.plans import reports as R
from paddock.plans import sessions as S
from paddock.plans import setups as U
from tests.conftest import assert_same_rows

CASES = [
    (S.driver_names_canonical, S.DRIVER_NAMES_CANONICAL_SQL),
    (S.session_catalog, S.SESSION_CATALOG_SQL),
    (S.driver_activity_daily, S.DRIVER_ACTIVITY_DAILY_SQL),
    (S.rolling_active_drivers_7d, S.ROLLING_ACTIVE_DRIVERS_7D_SQL),
    (S.driver_team_history, S.DRIVER_TEAM_HISTORY_SQL),
    (L.personal_best_per_driver_track, L.PERSONAL_BEST_PER_DRIVER_TRACK_SQL),
    (L.track_leaderboard_top10, L.TRACK_LEADERBOARD_TOP10_SQL),
    (G.personal_best_merge_daily, L.PERSONAL_BEST_MERGE_DAILY_SQL),
    (G.session_dimension_merge, G.SESSION_DIMENSION_MERGE_SQL),
    (M.telemetry_motion_frame_join, M.TELEMETRY_MOTION_FRAME_JOIN_SQL),
    (U.setup_for_best_lap, U.SETUP_FOR_BEST_LAP_SQL),
    (U.setup_vs_lap_time, U.SETUP_VS_LAP_TIME_SQL),
    (R.session_report, R.SESSION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
