"""Per-session summary report combining the catalog with lap, telemetry and motion results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.laps import BEST_LAP_PER_SESSION_SQL, COMPLETED_LAPS_SQL, best_lap_per_session, completed_laps
from paddock.plans.motion import DISTANCE_DRIVEN_PER_SESSION_SQL, distance_driven_per_session
from paddock.plans.sessions import SESSION_CATALOG_SQL, session_catalog
from paddock.plans.telemetry import TOP_SPEED_PER_SESSION_SQL, top_speed_per_session


def session_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per session: driver, track, first day, completed laps, best lap, top speed, distance.

    Every input is already one row per session, so the report is a chain of
    joins between small per-session tables.
    """
    catalog = session_catalog(spark, source_dir).select("sessionUID", "driver", "track_id", "first_event_date")
    laps = completed_laps(spark, source_dir).groupBy("sessionUID").agg(F.count(F.lit(1)).alias("laps_completed"))
    best = best_lap_per_session(spark, source_dir).select("sessionUID", F.col("lap_time_ms").alias("best_lap_ms"))
    speed = top_speed_per_session(spark, source_dir).select("sessionUID", "top_speed")
    dist = distance_driven_per_session(spark, source_dir).select("sessionUID", "distance_m")
    out = (
        catalog.join(laps, "sessionUID", "left")
        .join(best, "sessionUID", "left")
        .join(speed, "sessionUID", "left")
        .join(dist, "sessionUID", "left")
    )
    return out.select(
        "sessionUID", "driver", "track_id", "first_event_date",
        F.coalesce("laps_completed", F.lit(0)).cast("bigint").alias("laps_completed"),
        "best_lap_ms", "top_speed", "distance_m",
    )


SESSION_REPORT_SQL = f"""
WITH c AS ({SESSION_CATALOG_SQL}),
l AS (SELECT sessionUID, COUNT(*) AS n FROM ({COMPLETED_LAPS_SQL}) GROUP BY 1),
b AS ({BEST_LAP_PER_SESSION_SQL}),
t AS ({TOP_SPEED_PER_SESSION_SQL}),
d AS ({DISTANCE_DRIVEN_PER_SESSION_SQL})
SELECT c.sessionUID, c.driver, c.track_id, c.first_event_date, COALESCE(l.n, 0) AS laps_completed,
       b.lap_time_ms AS best_lap_ms, t.top_speed, d.distance_m
FROM c LEFT JOIN l USING (sessionUID) LEFT JOIN b USING (sessionUID) LEFT JOIN t USING (sessionUID)
LEFT JOIN d USING (sessionUID)
"""
