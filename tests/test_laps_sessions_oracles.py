"""Lap and session jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from paddock.plans import laps as L
from paddock.plans import sessions as S
from tests.conftest import assert_same_rows

CASES = [
    (L.completed_laps, L.COMPLETED_LAPS_SQL),
    (L.best_lap_per_session, L.BEST_LAP_PER_SESSION_SQL),
    (L.theoretical_best_lap, L.THEORETICAL_BEST_LAP_SQL),
    (L.lap_consistency, L.LAP_CONSISTENCY_SQL),
    (L.stints_and_pit_stops, L.STINTS_AND_PIT_STOPS_SQL),
    (L.stint_pace_trend, L.STINT_PACE_TREND_SQL),
    (L.pit_stop_time_loss, L.PIT_STOP_TIME_LOSS_SQL),
    (L.lap_sector_splits, L.LAP_SECTOR_SPLITS_SQL),
    (L.position_changes_per_session, L.POSITION_CHANGES_PER_SESSION_SQL),
    (L.laps_rollup_by_track_type_weather, L.LAPS_ROLLUP_BY_TRACK_TYPE_WEATHER_SQL),
    (S.orphan_sessions, S.ORPHAN_SESSIONS_SQL),
    (S.sessions_crossing_midnight, S.SESSIONS_CROSSING_MIDNIGHT_SQL),
    (S.weather_changes, S.WEATHER_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
