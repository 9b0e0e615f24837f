"""Car-setup jobs: change history, setup behind the best lap, popular setups per track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import number_within, time_chunk, with_previous
from paddock.plans.laps import BEST_LAP_PER_SESSION_SQL, best_lap_per_session
from paddock.plans.sessions import session_attributes
from paddock.schemas import SETUP_VALUES
from paddock.sources.packets import read_packets


def setup_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each packet whose setup differs from the previous packet's, per session.

    The first packet counts as a change with all 22 values changed. Values are
    compared NULL-safe (NaN equals NaN). Both the comparison with the previous
    packet and the numbering of changes run per chunk of session time, so a
    session whose setup changes at every packet is still spread over tasks.
    """
    setups = read_packets(spark, source_dir, "car_setups").where(F.col("sessionUID").isNotNull())
    order = ["sessionTime", "frameIdentifier", "ingestTime", *SETUP_VALUES]
    prev = with_previous(setups.select("sessionUID", *order), ["sessionUID"], order, list(SETUP_VALUES), time_chunk())
    diffs = sum(
        F.when(F.col(c).eqNullSafe(F.col(f"prev.{c}")), F.lit(0)).otherwise(F.lit(1)) for c in SETUP_VALUES
    )
    changed = F.when(F.col("prev").isNull(), F.lit(len(SETUP_VALUES))).otherwise(diffs)
    changes = prev.withColumn("changed_values", changed.cast("int")).where(F.col("changed_values") > 0)
    numbered = number_within(changes, ["sessionUID"], order, time_chunk(), "change_number")
    return numbered.select("sessionUID", "change_number", "sessionTime", "frameIdentifier", "changed_values")


SETUP_CHANGE_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM car_setups WHERE sessionUID IS NOT NULL),
l AS (SELECT sessionUID, sessionTime, frameIdentifier, ingestTime, {', '.join(SETUP_VALUES)},
        row_number() OVER w AS rn,
        {' + '.join(f'CASE WHEN {c} IS NOT DISTINCT FROM lag({c}) OVER w THEN 0 ELSE 1 END' for c in SETUP_VALUES)} AS d
      FROM s WINDOW w AS (PARTITION BY sessionUID ORDER BY sessionTime, frameIdentifier, ingestTime,
        {', '.join(f'{c} NULLS FIRST' for c in SETUP_VALUES)})),
c AS (SELECT *, CASE WHEN rn = 1 THEN 22 ELSE d END AS changed_values FROM l)
SELECT sessionUID, CAST(row_number() OVER (PARTITION BY sessionUID ORDER BY sessionTime, frameIdentifier, ingestTime,
         {', '.join(f'{c} NULLS FIRST' for c in SETUP_VALUES)}) AS INTEGER) AS change_number,
       sessionTime, frameIdentifier, CAST(changed_values AS INTEGER) AS changed_values
FROM c WHERE changed_values > 0
"""

SHOWN_SETUP = ("frontWing", "rearWing", "brakeBias", "onThrottle", "offThrottle", "fuelLoad", "ballast")


def setup_for_best_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The setup in effect when each session's best lap began.

    That is the latest setup packet at or before the lap's first frame (ties
    to the latest arrival), or the session's first setup packet if none
    precedes it. Setup packets meet one start frame per session, so this is
    a join against a per-session table, then two per-session reductions.
    """
    best = best_lap_per_session(spark, source_dir).select("sessionUID", "lap_number", "lap_time_ms")
    laps = read_packets(spark, source_dir, "lap_data").where(F.col("sessionUID").isNotNull())
    starts = laps.groupBy("sessionUID", F.col("currentLapNum").alias("lap_number")).agg(
        F.min("frameIdentifier").alias("start_frame")
    )
    best = best.join(starts, ["sessionUID", "lap_number"])
    setups = read_packets(spark, source_dir, "car_setups").where(F.col("sessionUID").isNotNull())
    rec = F.struct("frameIdentifier", "ingestTime", *SHOWN_SETUP)
    # Fallback: the earliest frame; among packets on it, the latest arrival.
    first_rec = F.struct("frameIdentifier", F.unix_micros(F.col("ingestTime").cast("timestamp")) * -1, *SHOWN_SETUP)
    joined = setups.join(best.select("sessionUID", "start_frame"), "sessionUID")
    picks = joined.groupBy("sessionUID").agg(
        F.max(F.when(F.col("frameIdentifier") <= F.col("start_frame"), rec)).alias("before"),
        F.min(first_rec).alias("first"),
    )
    out = best.join(picks, "sessionUID")
    return out.select(
        "sessionUID", "lap_number", "lap_time_ms",
        *[F.when(F.col("before").isNotNull(), F.col(f"before.{c}")).otherwise(F.col(f"first.{c}")).alias(c)
          for c in SHOWN_SETUP],
    )


def popular_setups_per_track(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The most used (frontWing, rearWing, brakeBias) combinations per track, by sessions."""
    setups = read_packets(spark, source_dir, "car_setups").where(F.col("sessionUID").isNotNull())
    combos = setups.select("sessionUID", "frontWing", "rearWing", "brakeBias").distinct()
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    counted = combos.join(tracks, "sessionUID").groupBy("track_id", "frontWing", "rearWing", "brakeBias").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    w = Window.partitionBy("track_id").orderBy(
        F.col("sessions").desc(), F.col("frontWing").asc_nulls_first(), F.col("rearWing").asc_nulls_first(),
        F.col("brakeBias").asc_nulls_first(),
    )
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("track_id", "rank", "frontWing", "rearWing", "brakeBias", "sessions")


POPULAR_SETUPS_PER_TRACK_SQL = """
WITH c AS (SELECT DISTINCT sessionUID, frontWing, rearWing, brakeBias FROM car_setups WHERE sessionUID IS NOT NULL),
t AS (SELECT sessionUID, MAX(trackId) AS track_id FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY 1),
g AS (SELECT track_id, frontWing, rearWing, brakeBias, COUNT(*) AS sessions FROM c JOIN t USING (sessionUID)
      WHERE track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY track_id ORDER BY sessions DESC, frontWing NULLS FIRST,
        rearWing NULLS FIRST, brakeBias NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT track_id, rank, frontWing, rearWing, brakeBias, sessions FROM r WHERE rank <= 3
"""


def setup_vs_lap_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-lap times grouped by wing settings on each track."""
    rows = setup_for_best_lap(spark, source_dir)
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    return rows.join(tracks, "sessionUID").groupBy("track_id", "frontWing", "rearWing").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("lap_time_ms").alias("mean_best_lap_ms"),
        F.min("lap_time_ms").alias("min_best_lap_ms"),
    )


_SHOWN = ", ".join(SHOWN_SETUP)

SETUP_FOR_BEST_LAP_SQL = f"""
WITH b AS ({BEST_LAP_PER_SESSION_SQL}),
st AS (SELECT sessionUID, currentLapNum AS lap_number, MIN(frameIdentifier) AS start_frame FROM lap_data
       WHERE sessionUID IS NOT NULL GROUP BY 1, 2),
bs AS (SELECT b.sessionUID, b.lap_number, b.lap_time_ms, st.start_frame FROM b JOIN st USING (sessionUID, lap_number)),
s AS (SELECT * FROM car_setups WHERE sessionUID IS NOT NULL AND sessionUID IN (SELECT sessionUID FROM bs)),
before AS (SELECT s.sessionUID, {', '.join(f's.{c}' for c in SHOWN_SETUP)} FROM s JOIN bs USING (sessionUID)
           WHERE s.frameIdentifier <= bs.start_frame
           QUALIFY row_number() OVER (PARTITION BY s.sessionUID ORDER BY s.frameIdentifier DESC, s.ingestTime DESC,
             {', '.join(f's.{c} DESC NULLS LAST' for c in SHOWN_SETUP)}) = 1),
first AS (SELECT sessionUID, {_SHOWN} FROM s
          QUALIFY row_number() OVER (PARTITION BY sessionUID ORDER BY frameIdentifier, ingestTime DESC,
            {', '.join(f'{c} NULLS FIRST' for c in SHOWN_SETUP)}) = 1)
SELECT bs.sessionUID, bs.lap_number, bs.lap_time_ms,
       {', '.join(f'CASE WHEN before.sessionUID IS NOT NULL THEN before.{c} ELSE first.{c} END AS {c}' for c in SHOWN_SETUP)}
FROM bs JOIN first USING (sessionUID) LEFT JOIN before USING (sessionUID)
"""

SETUP_VS_LAP_TIME_SQL = f"""
WITH r AS ({SETUP_FOR_BEST_LAP_SQL}),
t AS (SELECT sessionUID, MAX(trackId) AS track_id FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY 1)
SELECT t.track_id, frontWing, rearWing, COUNT(*) AS sessions, AVG(lap_time_ms) AS mean_best_lap_ms,
       MIN(lap_time_ms) AS min_best_lap_ms
FROM r JOIN t USING (sessionUID) WHERE t.track_id IS NOT NULL GROUP BY 1, 2, 3
"""
