"""Approximate jobs stay within their promised error against exact answers."""

from __future__ import annotations

import bisect

from paddock.plans import laps as L
from paddock.plans import motion as M
from paddock.plans import sessions as S
from paddock.plans.laps import COMPLETED_LAPS_SQL
from paddock.plans.motion import _CLEAN_MOTION_SQL
from tests.conftest import duck_connection


def _rank_ok(sorted_values, value, q, tol=0.01):
    """True if ``value`` occurs and one of its ranks lies within tol*n of q*n.

    One rank of slack covers the rank convention (q*n is rarely a whole rank;
    for small groups no value could otherwise satisfy the bound).
    """
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    # Ranks lo+1 .. hi (1-based) hold the value.
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= tol * n + 1


def test_lap_time_quantiles_within_rank_error(spark, sf001):
    got = L.lap_time_quantiles_approx(spark, sf001).collect()
    con = duck_connection(sf001)
    exact = con.sql(
        f"""WITH l AS ({COMPLETED_LAPS_SQL}),
        t AS (SELECT sessionUID, MAX(trackId) AS track_id FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY 1)
        SELECT track_id, list_sort(list(lap_time_ms)) FROM l JOIN t USING (sessionUID)
        WHERE invalid = FALSE AND lap_time_ms IS NOT NULL AND track_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    times = dict(exact)
    assert {r["track_id"] for r in got} == set(times)
    for r in got:
        values = times[r["track_id"]]
        assert r["laps"] == len(values)
        assert _rank_ok(values, r["p50_ms"], 0.5)
        assert _rank_ok(values, r["p90_ms"], 0.9)


def test_suspension_quantiles_within_rank_error(spark, sf001):
    got = M.suspension_travel_quantiles_approx(spark, sf001).collect()
    con = duck_connection(sf001)
    exact = con.sql(
        f"""WITH c AS ({_CLEAN_MOTION_SQL}),
        w AS (SELECT sessionUID, UNNEST([{{'wheel': 'RL', 'v': suspensionPosition[1]}}, {{'wheel': 'RR', 'v': suspensionPosition[2]}},
              {{'wheel': 'FL', 'v': suspensionPosition[3]}}, {{'wheel': 'FR', 'v': suspensionPosition[4]}}]) AS e FROM c)
        SELECT sessionUID, e.wheel, list_sort(list(e.v)) FROM w WHERE e.v IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    values = {(s, w): v for s, w, v in exact}
    assert {(r["sessionUID"], r["wheel"]) for r in got} == set(values)
    for r in got:
        v = values[(r["sessionUID"], r["wheel"])]
        assert r["samples"] == len(v)
        for col, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(v, r[col], q)


def test_approx_distinct_sessions_and_drivers_per_day(spark, sf001):
    got = {r["event_date"]: r for r in S.approx_distinct_sessions_per_day(spark, sf001).collect()}
    con = duck_connection(sf001)
    from paddock.functions.dates import VALID_DAY_SQL
    from paddock.functions.names import canonical_name_sql

    sessions = dict(con.sql(
        f"SELECT {VALID_DAY_SQL} d, COUNT(DISTINCT sessionUID) FROM car_telemetry WHERE sessionUID IS NOT NULL "
        f"AND {VALID_DAY_SQL} IS NOT NULL GROUP BY 1"
    ).fetchall())
    drivers = dict(con.sql(
        f"SELECT d, COUNT(DISTINCT n) FROM (SELECT {VALID_DAY_SQL} d, {canonical_name_sql('name')} n FROM participants) "
        "WHERE d IS NOT NULL AND n IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(sessions)
    for day, r in got.items():
        for est, exact in ((r["sessions"], sessions[day]), (r["drivers"], drivers.get(day, 0))):
            if exact < 10:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_arrival_latency_within_rank_error(spark, sf001):
    from paddock.functions.dates import VALID_DAY_SQL
    from paddock.plans import quality as Q

    got = Q.arrival_latency_per_day(spark, sf001).collect()
    con = duck_connection(sf001)
    union = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {VALID_DAY_SQL} AS d, ingestTime FROM {t}"
        for t in ("car_telemetry", "lap_data", "car_motion", "car_setups", "session_packets", "participants")
    )
    exact = con.sql(
        f"""SELECT table_name, d, list_sort(list(epoch_us(ingestTime - CAST(d + 1 AS TIMESTAMP)) / 3.6e9))
            FROM ({union}) WHERE d IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    delays = {(t, d): v for t, d, v in exact}
    assert {(r["table_name"], r["event_date"]) for r in got} == set(delays)
    for r in got:
        v = delays[(r["table_name"], r["event_date"])]
        assert r["rows"] == len(v) and abs(r["max_delay_hours"] - v[-1]) < 1e-9
        assert _rank_ok(v, r["p50_delay_hours"], 0.5) and _rank_ok(v, r["p99_delay_hours"], 0.99)
