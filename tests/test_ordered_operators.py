"""The chunked ordered operators equal plain per-session windows, across chunk boundaries and gaps."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ordered import asof_join, forward_fill, totals_with_steps, with_previous
from paddock.plans import motion, telemetry


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for session in (1, 2, 3):
        frame = 0
        for _ in range(300):
            # Jumps leave whole chunks empty.
            frame += rng.choice([1, 1, 2, 3, 25, 60])
            value = None if rng.random() < 0.3 else rng.randint(0, 9)
            rows.append((session, frame, value))
    return rows


def test_with_previous_matches_lag(spark):
    df = spark.createDataFrame(_rows(), "s int, f int, v int")
    got = with_previous(df, ["s"], ["f"], ["v", "f"], F.floor(F.col("f") / 10)).select(
        "s", "f", F.col("prev.v").alias("pv"), F.col("prev.f").alias("pf")
    )
    w = Window.partitionBy("s").orderBy("f")
    want = df.select("s", "f", F.lag("v").over(w).alias("pv"), F.lag("f").over(w).alias("pf"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_forward_fill_matches_last_non_null(spark):
    df = spark.createDataFrame(_rows(5), "s int, f int, v int")
    got = forward_fill(df, ["s"], ["f"], F.col("v"), F.floor(F.col("f") / 10), "filled").select("s", "f", "filled")
    w = Window.partitionBy("s").orderBy("f").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("s", "f", F.last("v", ignorenulls=True).over(w).alias("filled"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(11)
    events = [(s, f, rng.randint(1, 50)) for s in (1, 2) for f in sorted(rng.sample(range(0, 2000), 40))]
    rows = [(s, rng.randint(0, 2100)) for s in (1, 2, 3) for _ in range(200)]
    ev = spark.createDataFrame(events, "s int, f int, lap int")
    left = spark.createDataFrame(rows, "s int, f int")
    got = asof_join(left, ev, ["s"], "f", F.struct(F.col("lap")), "m", chunk_width=64).select(
        "s", "f", F.col("m.lap").alias("lap")
    ).collect()
    expected = []
    for s, f in rows:
        best = [e for e in events if e[0] == s and e[1] <= f]
        expected.append((s, f, max(best, key=lambda e: e[1])[2] if best else None))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_steps_are_summed_across_chunks(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "s int, f int, v int")
    got = totals_with_steps(
        df, ["s"], "f", F.col("v"), lambda a, b: F.abs(b - a), F.floor(F.col("f") / 10), {"n": F.lit(1)}, {"top": F.col("v")}
    )
    known = {s: [v for t, _, v in rows if t == s and v is not None] for s in (1, 2, 3)}
    want = [(s, sum(abs(b - a) for a, b in zip(vs, vs[1:])), 300, max(vs)) for s, vs in known.items()]
    assert sorted(map(tuple, got.select("s", "steps", "n", "top").collect())) == want


@pytest.mark.parametrize(
    "job",
    [telemetry.telemetry_lap_stats, telemetry.drs_usage_per_lap, telemetry.braking_zones,
     telemetry.driving_style_summary, telemetry.telemetry_lap_asof_join, motion.distance_driven_per_session],
)
def test_long_sessions_spread_over_tasks_without_stored_copies(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan
    assert "chunk" in plan.split("hashpartitioning(sessionUID", 1)[1]


def test_duplicate_removal_keeps_rows_that_differ_in_the_sign_of_zero(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/car_telemetry.parquet").limit(1)
    rows = raw.withColumn("steer", F.explode(F.array(F.lit(-0.0), F.lit(0.0), F.lit(-0.0), F.lit(0.5))))
    rows.write.parquet(str(tmp_path / "car_telemetry.parquet"))
    kept = telemetry.exact_duplicate_removal(spark, str(tmp_path)).select("steer").collect()
    assert sorted((math.copysign(1, r.steer), abs(r.steer)) for r in kept) == [(-1, 0), (1, 0), (1, 0.5)]
