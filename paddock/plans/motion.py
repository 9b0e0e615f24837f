"""Car-motion jobs: distance, g-forces, wheel slip, suspension travel, trajectories and heatmaps.

"Clean motion" is one row per (session, frame): the latest arrival, ties to
the greatest (sessionTime, worldPositionX, worldPositionZ, gForceLateral).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.arrays import wheel_values
from paddock.operators.ordered import frame_chunk, totals_with_steps
from paddock.operators.rows import latest_per_key
from paddock.plans.sessions import session_attributes
from paddock.sources.packets import read_packets

MOTION_ORDER = ("ingestTime", "sessionTime", "worldPositionX", "worldPositionZ", "gForceLateral")

MOTION_VALUES = (
    "sessionTime", "worldPositionX", "worldPositionY", "worldPositionZ", "worldVelocityX", "worldVelocityY",
    "worldVelocityZ", "gForceLateral", "gForceLongitudinal", "gForceVertical", "wheelSlip", "suspensionPosition",
    "ingestTime",
)


def latest_motion(motion: DataFrame) -> DataFrame:
    """One motion row per (session, frame): latest arrival, then the documented tie-break."""
    rows = motion.where(F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull())
    return latest_per_key(rows, ("sessionUID", "frameIdentifier"), MOTION_ORDER, MOTION_VALUES)


def clean_motion(spark: SparkSession, source_dir: str) -> DataFrame:
    """One motion row per (session, frame) from the raw table; see :func:`latest_motion`."""
    return latest_motion(read_packets(spark, source_dir, "car_motion"))


_CLEAN_MOTION_SQL = f"""
SELECT * FROM car_motion WHERE sessionUID IS NOT NULL AND frameIdentifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sessionUID, frameIdentifier ORDER BY
  {', '.join(f'{c} DESC NULLS LAST' for c in MOTION_ORDER)}, worldPositionY DESC NULLS LAST,
  worldVelocityX DESC NULLS LAST, worldVelocityY DESC NULLS LAST, worldVelocityZ DESC NULLS LAST,
  gForceLongitudinal DESC NULLS LAST, gForceVertical DESC NULLS LAST) = 1
"""


def distance_driven_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance travelled per session: summed 3-D steps between consecutive frames."""
    clean = clean_motion(spark, source_dir).where(
        F.col("worldPositionX").isNotNull() & F.col("worldPositionY").isNotNull() & F.col("worldPositionZ").isNotNull()
    )
    position = F.struct("worldPositionX", "worldPositionY", "worldPositionZ")

    def metres(before, now):
        return F.sqrt(sum((now[i] - before[i]) ** 2 for i in ("worldPositionX", "worldPositionY", "worldPositionZ")))

    totals = totals_with_steps(
        clean, ["sessionUID"], "frameIdentifier", position, metres, frame_chunk(), sums={"samples": F.lit(1)}
    )
    return totals.select("sessionUID", "samples", F.col("steps").cast("double").alias("distance_m"))


DISTANCE_DRIVEN_PER_SESSION_SQL = f"""
WITH c AS ({_CLEAN_MOTION_SQL}),
k AS (SELECT sessionUID, worldPositionX x, worldPositionY y, worldPositionZ z,
        lag(worldPositionX) OVER w px, lag(worldPositionY) OVER w py, lag(worldPositionZ) OVER w pz
      FROM c WHERE worldPositionX IS NOT NULL AND worldPositionY IS NOT NULL AND worldPositionZ IS NOT NULL
      WINDOW w AS (PARTITION BY sessionUID ORDER BY frameIdentifier))
SELECT sessionUID, COUNT(*) AS samples,
       COALESCE(SUM(sqrt((x - px) * (x - px) + (y - py) * (y - py) + (z - pz) * (z - pz))), 0.0) AS distance_m
FROM k GROUP BY sessionUID
"""


def g_force_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak lateral, accelerating, braking and vertical g-force per session."""
    clean = clean_motion(spark, source_dir)
    return clean.groupBy("sessionUID").agg(
        F.max(F.abs("gForceLateral")).alias("max_lateral_g"),
        F.max("gForceLongitudinal").alias("max_accel_g"),
        (-F.min("gForceLongitudinal")).alias("max_braking_g"),
        F.max("gForceVertical").alias("max_vertical_g"),
    )


G_FORCE_PEAKS_SQL = f"""
WITH c AS ({_CLEAN_MOTION_SQL})
SELECT sessionUID, MAX(ABS(gForceLateral)) AS max_lateral_g, MAX(gForceLongitudinal) AS max_accel_g,
       -MIN(gForceLongitudinal) AS max_braking_g, MAX(gForceVertical) AS max_vertical_g
FROM c GROUP BY sessionUID
"""


def wheel_slip_events(spark: SparkSession, source_dir: str, threshold: float = 0.15) -> DataFrame:
    """Every (session, frame, wheel) whose slip exceeds the threshold (map-only after cleaning)."""
    clean = clean_motion(spark, source_dir)
    wheels = clean.select("sessionUID", "frameIdentifier", "sessionTime", F.inline(wheel_values("wheelSlip")))
    return wheels.where(F.col("value") > threshold).select(
        "sessionUID", "frameIdentifier", "wheel", "sessionTime", F.col("value").alias("slip")
    )


WHEEL_SLIP_EVENTS_SQL = f"""
WITH c AS ({_CLEAN_MOTION_SQL}),
w AS (SELECT sessionUID, frameIdentifier, sessionTime, UNNEST([
        {{'wheel': 'RL', 'v': wheelSlip[1]}}, {{'wheel': 'RR', 'v': wheelSlip[2]}},
        {{'wheel': 'FL', 'v': wheelSlip[3]}}, {{'wheel': 'FR', 'v': wheelSlip[4]}}]) AS e FROM c)
SELECT sessionUID, frameIdentifier, e.wheel AS wheel, sessionTime, e.v AS slip FROM w WHERE e.v > 0.15
"""


def suspension_travel_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of suspension position per session and wheel."""
    clean = clean_motion(spark, source_dir)
    wheels = clean.select("sessionUID", F.inline(wheel_values("suspensionPosition"))).where(F.col("value").isNotNull())
    agg = wheels.groupBy("sessionUID", "wheel").agg(
        F.count(F.lit(1)).alias("samples"), F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("q")
    )
    return agg.select(
        "sessionUID", "wheel", "samples", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def trajectory_resample_1s(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each session's (x, z) position on a one-second grid, last known position carried forward.

    Samples are first reduced per (session, ceil(sessionTime)): a sample at
    time t is known from second ceil(t) on, so only the latest sample of each
    such bucket matters. The carry-forward then runs over at most one row
    per second of session, a size bounded by the session's duration.
    """
    clean = clean_motion(spark, source_dir).where(
        F.col("sessionTime").isNotNull() & F.col("worldPositionX").isNotNull() & F.col("worldPositionZ").isNotNull()
    )
    sample = F.struct("sessionTime", "frameIdentifier", "worldPositionX", "worldPositionZ")
    buckets = clean.groupBy("sessionUID", F.ceil("sessionTime").alias("second")).agg(F.max(sample).alias("last"))
    bounds = clean.groupBy("sessionUID").agg(
        F.floor(F.min("sessionTime")).alias("lo"), F.floor(F.max("sessionTime")).alias("hi"),
        F.min(sample).alias("first"),
    )
    grid = bounds.select("sessionUID", "first", F.explode(F.sequence("lo", "hi")).alias("second"))
    merged = grid.join(buckets, ["sessionUID", "second"], "full")
    w = Window.partitionBy("sessionUID").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = merged.withColumn("known", F.last("last", ignorenulls=True).over(w)).where(F.col("first").isNotNull())
    pick = F.coalesce(F.col("known"), F.col("first"))
    return filled.select(
        "sessionUID", F.col("second").cast("bigint").alias("second"),
        pick.getField("worldPositionX").alias("x"), pick.getField("worldPositionZ").alias("z"),
        (F.col("second") - pick.getField("sessionTime")).alias("stale_s"),
    )


TRAJECTORY_RESAMPLE_1S_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_MOTION_SQL}) WHERE sessionTime IS NOT NULL AND worldPositionX IS NOT NULL
           AND worldPositionZ IS NOT NULL),
b AS (SELECT sessionUID, CAST(FLOOR(MIN(sessionTime)) AS BIGINT) lo, CAST(FLOOR(MAX(sessionTime)) AS BIGINT) hi FROM c GROUP BY 1),
g AS (SELECT sessionUID, UNNEST(range(lo, hi + 1)) AS second FROM b),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY sessionUID ORDER BY sessionTime, frameIdentifier) = 1),
p AS (SELECT g.sessionUID, g.second, c.worldPositionX x, c.worldPositionZ z, c.sessionTime t FROM g
      ASOF LEFT JOIN (SELECT * FROM c ORDER BY sessionTime, frameIdentifier) c
      ON g.sessionUID = c.sessionUID AND CAST(g.second AS DOUBLE) >= c.sessionTime)
SELECT p.sessionUID, p.second, COALESCE(p.x, f.worldPositionX) AS x, COALESCE(p.z, f.worldPositionZ) AS z,
       p.second - COALESCE(p.t, f.sessionTime) AS stale_s
FROM p JOIN f USING (sessionUID)
"""


def track_position_heatmap(spark: SparkSession, source_dir: str, cell: float = 50.0) -> DataFrame:
    """Samples and mean speed per 50 m grid cell on each track.

    Cells are counted per session first; the per-session track is attached
    to those partial counts, not to every sample.
    """
    clean = clean_motion(spark, source_dir).where(
        F.col("worldPositionX").isNotNull() & F.col("worldPositionZ").isNotNull()
        & F.col("worldVelocityX").isNotNull() & F.col("worldVelocityY").isNotNull() & F.col("worldVelocityZ").isNotNull()
    )
    speed = F.sqrt(F.col("worldVelocityX") ** 2 + F.col("worldVelocityY") ** 2 + F.col("worldVelocityZ") ** 2)
    per_session = clean.groupBy(
        "sessionUID",
        F.floor(F.col("worldPositionX") / cell).alias("cell_x"),
        F.floor(F.col("worldPositionZ") / cell).alias("cell_z"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(speed).alias("s"))
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    agg = per_session.join(tracks, "sessionUID").groupBy("track_id", "cell_x", "cell_z").agg(
        F.sum("n").alias("samples"), F.sum("s").alias("s")
    )
    return agg.select(
        "track_id", "cell_x", "cell_z", F.col("samples").cast("bigint").alias("samples"),
        (F.col("s") / F.col("samples")).alias("mean_speed_ms"),
    )


TRACK_POSITION_HEATMAP_SQL = f"""
WITH c AS ({_CLEAN_MOTION_SQL}),
t AS (SELECT sessionUID, MAX(trackId) AS track_id FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY 1)
SELECT t.track_id, CAST(FLOOR(worldPositionX / 50) AS BIGINT) AS cell_x, CAST(FLOOR(worldPositionZ / 50) AS BIGINT) AS cell_z,
       COUNT(*) AS samples,
       AVG(sqrt(worldVelocityX * worldVelocityX + worldVelocityY * worldVelocityY + worldVelocityZ * worldVelocityZ))
         AS mean_speed_ms
FROM c JOIN t USING (sessionUID)
WHERE t.track_id IS NOT NULL AND worldPositionX IS NOT NULL AND worldPositionZ IS NOT NULL
  AND worldVelocityX IS NOT NULL AND worldVelocityY IS NOT NULL AND worldVelocityZ IS NOT NULL
GROUP BY 1, 2, 3
"""


def telemetry_motion_frame_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Car inputs joined with position and forces frame by frame.

    Both sides are reduced to one row per (session, frame), so they arrive
    partitioned on the join key and the join adds no shuffle of its own.
    """
    from paddock.plans.telemetry import clean_telemetry

    tel = clean_telemetry(spark, source_dir).select("sessionUID", "frameIdentifier", "speed", "throttle", "brake")
    mot = clean_motion(spark, source_dir).select(
        "sessionUID", "frameIdentifier", "worldPositionX", "worldPositionZ", "gForceLateral", "gForceLongitudinal"
    )
    return tel.join(mot, ["sessionUID", "frameIdentifier"])


TELEMETRY_MOTION_FRAME_JOIN_SQL = f"""
WITH t AS (
  SELECT * FROM car_telemetry WHERE sessionUID IS NOT NULL AND frameIdentifier IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sessionUID, frameIdentifier ORDER BY ingestTime DESC NULLS LAST,
    sessionTime DESC NULLS LAST, speed DESC NULLS LAST, throttle DESC NULLS LAST, brake DESC NULLS LAST,
    steer DESC NULLS LAST, gear DESC NULLS LAST, engineRPM DESC NULLS LAST, clutch DESC NULLS LAST,
    drs DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST) = 1),
m AS ({_CLEAN_MOTION_SQL})
SELECT t.sessionUID, t.frameIdentifier, t.speed, t.throttle, t.brake, m.worldPositionX, m.worldPositionZ,
       m.gForceLateral, m.gForceLongitudinal
FROM t JOIN m USING (sessionUID, frameIdentifier)
"""
