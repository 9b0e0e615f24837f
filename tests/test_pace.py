"""Gaps along a lap and drivers' pace across tracks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paddock.plans import pace
from paddock.plans.laps import personal_best_per_driver_track
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lap_deltas_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(pace.lap_delta_to_best(spark, source), pace.LAP_DELTA_TO_BEST_SQL, source)


def solved_in_full(rows):
    """Pace by dense least squares over all drivers and tracks at once."""
    drivers, tracks = sorted({d for d, *_ in rows}), sorted({t for _, t, _ in rows})
    design = np.zeros((len(rows), len(drivers) + len(tracks)))
    for i, (d, t, _) in enumerate(rows):
        design[i, drivers.index(d)] = design[i, len(drivers) + tracks.index(t)] = 1
    effect = np.linalg.lstsq(design, np.log([ms for *_, ms in rows]), rcond=None)[0]
    linked = (design.T @ design > 0).astype(int)
    for _ in range(len(linked)):
        linked = (linked @ linked > 0).astype(int)
    out = {}
    for i, driver in enumerate(drivers):
        group = np.flatnonzero(linked[i, : len(drivers)])
        out[driver] = (drivers[group[0]], sum(d == driver for d, *_ in rows), np.exp(effect[i] - effect[group].mean()))
    return out


def assert_solved(bests):
    want = solved_in_full([(r.driver, r.track_id, r.best_lap_ms) for r in bests.collect()])
    got = {r.driver: (r.group_name, r.tracks, r.pace) for r in pace.driver_pace(bests).collect()}
    assert got.keys() == want.keys()
    for driver, (group, tracks, value) in want.items():
        assert got[driver][:2] == (group, tracks) and got[driver][2] == pytest.approx(value, rel=1e-8)


def test_pace_of_all_drivers(spark, sf001):
    assert_solved(personal_best_per_driver_track(spark, sf001).where("best_lap_ms > 0"))


def test_pace_of_chained_separate_and_single_drivers(spark):
    rng = random.Random(3)
    chain = [(f"c{i:02}", t, rng.randrange(60_000, 120_000)) for i in range(12) for t in (i, i + 1)]
    pair = [("a", 40, 80_000), ("b", 40, 88_000), ("b", 41, 70_000)]
    rows = spark.createDataFrame([*chain, *pair, ("alone", -1, 5)], "driver string, track_id int, best_lap_ms long")
    assert_solved(rows)
    got = {r.driver: r.pace for r in pace.driver_pace(rows).collect()}
    assert got["alone"] == 1 and got["b"] / got["a"] == pytest.approx(1.1)
    assert pace.driver_pace(rows.limit(0)).count() == 0
