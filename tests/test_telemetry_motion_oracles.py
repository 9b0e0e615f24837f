"""Telemetry, motion and setup jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from paddock.plans import motion as M
from paddock.plans import setups as U
from paddock.plans import telemetry as T
from tests.conftest import assert_same_rows

CASES = [
    (T.latest_frame_version, T.LATEST_FRAME_VERSION_SQL),
    (T.exact_duplicate_removal, T.EXACT_DUPLICATE_REMOVAL_SQL),
    (T.replayed_frames, T.REPLAYED_FRAMES_SQL),
    (T.busiest_sessions_top10, T.BUSIEST_SESSIONS_TOP10_SQL),
    (T.packet_format_mix, T.PACKET_FORMAT_MIX_SQL),
    (T.top_speed_per_session, T.TOP_SPEED_PER_SESSION_SQL),
    (T.speed_histogram_per_track, T.SPEED_HISTOGRAM_PER_TRACK_SQL),
    (T.gear_time_pivot, T.GEAR_TIME_PIVOT_SQL),
    (T.telemetry_per_second_rollup, T.TELEMETRY_PER_SECOND_ROLLUP_SQL),
    (T.telemetry_lap_asof_join, T.TELEMETRY_LAP_ASOF_JOIN_SQL),
    (T.telemetry_lap_stats, T.TELEMETRY_LAP_STATS_SQL),
    (T.drs_usage_per_lap, T.DRS_USAGE_PER_LAP_SQL),
    (T.braking_zones, T.BRAKING_ZONES_SQL),
    (T.driving_style_summary, T.DRIVING_STYLE_SUMMARY_SQL),
    (M.distance_driven_per_session, M.DISTANCE_DRIVEN_PER_SESSION_SQL),
    (M.g_force_peaks, M.G_FORCE_PEAKS_SQL),
    (M.wheel_slip_events, M.WHEEL_SLIP_EVENTS_SQL),
    (M.trajectory_resample_1s, M.TRAJECTORY_RESAMPLE_1S_SQL),
    (M.track_position_heatmap, M.TRACK_POSITION_HEATMAP_SQL),
    (U.setup_change_history, U.SETUP_CHANGE_HISTORY_SQL),
    (U.popular_setups_per_track, U.POPULAR_SETUPS_PER_TRACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
