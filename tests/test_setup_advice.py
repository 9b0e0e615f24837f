"""Recommended setups: the quicker one for each track and style is found among noise."""

from __future__ import annotations

import random

from paddock.plans.setup_advice import recommend_setups, setup_recommendation

SESSIONS = "driver string, track_id int, weather int, style int, lap_time_ms long, frontWing int, rearWing int, brakeBias int"


def test_quicker_setups_are_found(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        driver, track, wing = i % 30, rng.choice([-1, 3]), rng.choice([10, 30, 50])
        style = driver % 2
        wanted = 10 if track == 3 else 50 if style else 30  # track -1 suits each style with another wing
        lap = 80_000 * (1 + 0.1 * (track == 3)) * (1 + 0.002 * driver) * (1 + 0.03 * (wing != wanted)) * rng.uniform(0.995, 1.005)
        rows.append((f"d{driver}", track, rng.choice([0, 0, 1]), style, int(lap), wing, 20, 56))
    rows.append((None, 3, 0, 0, 80_000, 10, 20, 56))
    advice = recommend_setups(spark.createDataFrame(rows, SESSIONS)).collect()
    assert len(advice) == 60 == len({(r.driver, r.track_id) for r in advice})
    for r in advice:
        assert r.frontWing == (10 if r.track_id == 3 else 50 if r.style else 30)
        assert r.weather == 0 and r.expected_gap < 0


def test_drivers_without_a_complete_session_get_advice(spark):
    rng = random.Random(7)
    rows = [(f"d{i % 5}", 3, 0, i % 2, 80_000 + rng.randrange(900), rng.choice([10, 30]), 20, 56) for i in range(60)]
    rows += [("no lap", 3, None, None, None, 10, 20, 56), ("d1", 8, 1, 0, 80_000, None, 20, 56)]
    advice = {(r.driver, r.track_id): r for r in recommend_setups(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert set(advice) == {(f"d{i}", 3) for i in range(5)} | {("no lap", 3), ("d1", 8)}
    assert all(None not in r for r in advice.values())
    assert advice["no lap", 3].sessions == 0 == advice["d1", 8].sessions and advice["d1", 3].sessions == 12


def test_no_sessions_give_no_advice(spark):
    assert recommend_setups(spark.createDataFrame([], SESSIONS)).count() == 0


def test_every_driver_and_track_has_one_setup(spark, odd):
    advice = setup_recommendation(spark, odd).toPandas()
    assert len(advice) and not advice.duplicated(["driver", "track_id"]).any() and advice.notna().all(axis=None)
