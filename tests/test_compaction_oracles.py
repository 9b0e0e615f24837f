"""Compaction and day jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from paddock.plans import compaction as C
from paddock.plans import days as D
from paddock.plans import reloads as R
from paddock.plans import stored as S
from tests.conftest import assert_same_rows

CASES = [
    (C.compact_telemetry_daily, C.COMPACT_TELEMETRY_DAILY_SQL),
    (C.compact_laps_daily, C.COMPACT_LAPS_DAILY_SQL),
    (C.compact_motion_daily, C.COMPACT_MOTION_DAILY_SQL),
    (C.compact_car_setup_daily, C.COMPACT_CAR_SETUP_DAILY_SQL),
    (C.compact_session_daily, C.COMPACT_SESSION_DAILY_SQL),
    (C.compact_all_packet_types, C.COMPACT_ALL_PACKET_TYPES_SQL),
    (C.compaction_restart_after_stop, C.COMPACT_TELEMETRY_DAILY_SQL),
    (S.compact_to_catalog_tables, S.COMPACT_TO_CATALOG_TABLES_SQL),
    (R.rerun_day_overwrite, C.COMPACT_LAPS_DAILY_SQL),
    (D.resume_day, D.RESUME_DAY_SQL),
    (D.pending_days, D.PENDING_DAYS_SQL),
    (D.telemetry_day_in_time_order, D.TELEMETRY_DAY_IN_TIME_ORDER_SQL),
    (D.flatten_wheel_arrays, D.FLATTEN_WHEEL_ARRAYS_SQL),
    (D.event_dates_from_parts, D.EVENT_DATES_FROM_PARTS_SQL),
    (R.late_rows_missed_by_daily_runs, R.LATE_ROWS_MISSED_BY_DAILY_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
