"""Lap analytics built from raw lap packets.

Lap packets are samples taken many times per lap. A lap ``n`` is completed
once a packet of lap ``n + 1`` exists; that lap's earliest packet carries the
time of lap ``n`` in ``lastLapTimeInMS``. Everything here reduces packets to
one row per (session, lap) first, with partial aggregation before the
shuffle, so later steps work on small per-lap tables whatever the size of the
packet stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, event_date
from paddock.plans.sessions import SESSION_ATTRIBUTES_SQL, SESSION_DRIVERS_SQL, session_attributes, session_drivers
from paddock.sources.packets import read_packets


LAP_TOTALS = ("sessionUID", "lap", "close", "s1", "s2", "invalid", "pit")


def lap_totals(laps: DataFrame) -> DataFrame:
    """One row per lap with packets: greatest sector times, flags, and its first packet (``close``), which closes the lap before it."""
    rows = laps.where(F.col("sessionUID").isNotNull() & F.col("currentLapNum").isNotNull())
    first = F.struct("sessionTime", "frameIdentifier", "ingestTime", "lastLapTimeInMS", event_date().alias("event_date"))
    return rows.groupBy("sessionUID", F.col("currentLapNum").alias("lap")).agg(
        F.min(first).alias("close"),
        F.max("sector1TimeInMS").alias("s1"),
        F.max("sector2TimeInMS").alias("s2"),
        F.coalesce(F.bool_or(F.col("currentLapInvalid") == 1), F.lit(False)).alias("invalid"),
        F.coalesce(F.bool_or(F.col("pitStatus") > 0), F.lit(False)).alias("pit"),
    )


def laps_from_totals(per_lap: DataFrame) -> DataFrame:
    """One row per completed lap, from the totals of neighbouring laps."""
    closing = per_lap.select("sessionUID", (F.col("lap") - 1).alias("lap"), "close")
    done = closing.join(per_lap.drop("close"), ["sessionUID", "lap"], "left")
    lap_time = F.when(F.col("close.lastLapTimeInMS") != 0, F.col("close.lastLapTimeInMS"))
    s1 = F.when(F.col("s1") != 0, F.col("s1")).cast("bigint")
    s2 = F.when(F.col("s2") != 0, F.col("s2")).cast("bigint")
    return done.select(
        "sessionUID",
        F.col("lap").cast("int").alias("lap_number"),
        lap_time.cast("bigint").alias("lap_time_ms"),
        s1.alias("sector1_ms"),
        s2.alias("sector2_ms"),
        (lap_time - s1 - s2).cast("bigint").alias("sector3_ms"),
        "invalid",
        "pit",
        F.col("close.event_date").alias("event_date"),
    )


def completed_laps_from(laps: DataFrame) -> DataFrame:
    """One row per completed lap: time, sectors, validity, pit flag and closing day.

    Packets are reduced to one row per lap before laps meet their neighbours.
    """
    return laps_from_totals(lap_totals(laps))


def completed_laps(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per completed lap of every session."""
    return completed_laps_from(read_packets(spark, source_dir, "lap_data"))


COMPLETED_LAPS_SQL = f"""
WITH p AS (SELECT *, {VALID_DAY_SQL} AS event_date FROM lap_data
           WHERE sessionUID IS NOT NULL AND currentLapNum IS NOT NULL),
closing AS (
  SELECT sessionUID, currentLapNum - 1 AS lap, lastLapTimeInMS, event_date FROM p
  QUALIFY row_number() OVER (PARTITION BY sessionUID, currentLapNum
          ORDER BY sessionTime, frameIdentifier, ingestTime, lastLapTimeInMS NULLS FIRST, event_date NULLS FIRST) = 1),
member AS (
  SELECT sessionUID, currentLapNum AS lap, MAX(sector1TimeInMS) AS s1, MAX(sector2TimeInMS) AS s2,
         COALESCE(BOOL_OR(currentLapInvalid = 1), FALSE) AS invalid, COALESCE(BOOL_OR(pitStatus > 0), FALSE) AS pit
  FROM p GROUP BY 1, 2)
SELECT c.sessionUID, CAST(c.lap AS INTEGER) AS lap_number, NULLIF(c.lastLapTimeInMS, 0) AS lap_time_ms,
       CAST(NULLIF(m.s1, 0) AS BIGINT) AS sector1_ms, CAST(NULLIF(m.s2, 0) AS BIGINT) AS sector2_ms,
       NULLIF(c.lastLapTimeInMS, 0) - NULLIF(m.s1, 0) - NULLIF(m.s2, 0) AS sector3_ms,
       m.invalid, m.pit, c.event_date
FROM closing c LEFT JOIN member m ON m.sessionUID = c.sessionUID AND m.lap = c.lap
"""


def counting_laps(laps: DataFrame) -> DataFrame:
    """Laps that count for best-lap purposes: valid and timed (pit laps included)."""
    return laps.where((F.col("invalid") == F.lit(False)) & F.col("lap_time_ms").isNotNull())


def best_lap_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fastest valid lap of each session, ties to the smaller lap number."""
    laps = counting_laps(completed_laps(spark, source_dir))
    agg = laps.groupBy("sessionUID").agg(
        F.min(F.struct("lap_time_ms", "lap_number")).alias("best"), F.count(F.lit(1)).alias("valid_laps")
    )
    return agg.select("sessionUID", "best.lap_number", "best.lap_time_ms", "valid_laps")


BEST_LAP_PER_SESSION_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}), c AS (SELECT * FROM l WHERE invalid = FALSE AND lap_time_ms IS NOT NULL)
SELECT sessionUID, arg_min(lap_number, (lap_time_ms, lap_number)) AS lap_number, MIN(lap_time_ms) AS lap_time_ms,
       COUNT(*) AS valid_laps
FROM c GROUP BY sessionUID
"""


def _laps_with_driver_track(spark: SparkSession, source_dir: str) -> DataFrame:
    laps = counting_laps(completed_laps(spark, source_dir))
    drivers = session_drivers(spark, source_dir)
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id")
    return (
        laps.join(drivers, "sessionUID")
        .join(tracks, "sessionUID")
        .where(F.col("driver").isNotNull() & F.col("track_id").isNotNull())
    )


def personal_bests_from(laps: DataFrame) -> DataFrame:
    """Per (driver, track_id): best lap and count, ties by day (NULL last), session, lap."""
    pick = F.struct(
        "lap_time_ms",
        F.col("event_date").isNull().alias("no_day"),
        "event_date",
        "sessionUID",
        "lap_number",
    )
    agg = laps.groupBy("driver", "track_id").agg(F.min(pick).alias("best"), F.count(F.lit(1)).alias("laps"))
    return agg.select(
        "driver",
        "track_id",
        F.col("best.lap_time_ms").alias("best_lap_ms"),
        F.col("best.sessionUID").alias("sessionUID"),
        F.col("best.lap_number").alias("lap_number"),
        "laps",
    )


def personal_best_per_driver_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's personal best valid lap on each track, across all sessions."""
    return personal_bests_from(_laps_with_driver_track(spark, source_dir))


def track_leaderboard_top10(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Top drivers per track by personal best; the window runs over one row per driver and track."""
    pb = personal_best_per_driver_track(spark, source_dir)
    w = Window.partitionBy("track_id").orderBy(F.col("best_lap_ms").asc(), F.col("driver").asc())
    ranked = pb.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("track_id", "rank", "driver", "best_lap_ms")


def theoretical_best_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best sectors of a session summed, against its actual best lap."""
    laps = completed_laps(spark, source_dir).where(F.col("invalid") == F.lit(False))
    agg = laps.groupBy("sessionUID").agg(
        F.min("sector1_ms").alias("best_s1_ms"),
        F.min("sector2_ms").alias("best_s2_ms"),
        F.min("sector3_ms").alias("best_s3_ms"),
        F.min("lap_time_ms").alias("best_lap_ms"),
    )
    theo = F.col("best_s1_ms") + F.col("best_s2_ms") + F.col("best_s3_ms")
    out = agg.select(
        "sessionUID", "best_s1_ms", "best_s2_ms", "best_s3_ms", theo.alias("theoretical_ms"), "best_lap_ms",
        (F.col("best_lap_ms") - theo).alias("gap_ms"),
    )
    return out.where(F.col("theoretical_ms").isNotNull() & F.col("best_lap_ms").isNotNull())


THEORETICAL_BEST_LAP_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}),
a AS (SELECT sessionUID, MIN(sector1_ms) s1, MIN(sector2_ms) s2, MIN(sector3_ms) s3, MIN(lap_time_ms) b
      FROM l WHERE invalid = FALSE GROUP BY 1)
SELECT sessionUID, s1 AS best_s1_ms, s2 AS best_s2_ms, s3 AS best_s3_ms, s1 + s2 + s3 AS theoretical_ms,
       b AS best_lap_ms, b - (s1 + s2 + s3) AS gap_ms
FROM a WHERE s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND b IS NOT NULL
"""


def lap_consistency(spark: SparkSession, source_dir: str, min_laps: int = 3) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of clean laps."""
    laps = clean_laps(completed_laps(spark, source_dir))
    agg = laps.groupBy("sessionUID").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("lap_time_ms").alias("mean_ms"),
        F.stddev_samp("lap_time_ms").alias("stddev_ms"),
    )
    return agg.where(F.col("laps") >= min_laps).withColumn("cv", F.try_divide(F.col("stddev_ms"), F.col("mean_ms")))


LAP_CONSISTENCY_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL})
SELECT sessionUID, COUNT(*) AS laps, AVG(lap_time_ms) AS mean_ms, STDDEV_SAMP(lap_time_ms) AS stddev_ms,
       STDDEV_SAMP(lap_time_ms) / AVG(lap_time_ms) AS cv
FROM l WHERE invalid = FALSE AND pit = FALSE AND lap_time_ms IS NOT NULL
GROUP BY sessionUID HAVING COUNT(*) >= 3
"""


def laps_with_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lap that has packets, whether it is a pit lap, and the number of its stint.

    Packets are first reduced to one row per (session, lap); the ordered
    window then runs over laps, a few hundred per session at most.
    """
    laps = read_packets(spark, source_dir, "lap_data").where(
        F.col("sessionUID").isNotNull() & F.col("currentLapNum").isNotNull()
    )
    per_lap = laps.groupBy("sessionUID", F.col("currentLapNum").alias("lap")).agg(
        F.coalesce(F.bool_or(F.col("pitStatus") == 1), F.lit(False)).alias("pit_lap")
    )
    w = Window.partitionBy("sessionUID").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = F.coalesce(F.sum(F.col("pit_lap").cast("int")).over(w), F.lit(0)) + 1
    return per_lap.withColumn("stint_number", stint.cast("int"))


def stints_and_pit_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints between pit stops: a pit lap ends its stint, the next lap opens another."""
    return laps_with_stints(spark, source_dir).groupBy("sessionUID", "stint_number").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.bool_or("pit_lap").alias("ends_in_pit"),
    )


STINTS_AND_PIT_STOPS_SQL = """
WITH l AS (SELECT sessionUID, currentLapNum AS lap, COALESCE(BOOL_OR(pitStatus = 1), FALSE) AS pit_lap
           FROM lap_data WHERE sessionUID IS NOT NULL AND currentLapNum IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, CAST(1 + COALESCE(SUM(CAST(pit_lap AS INTEGER)) OVER (PARTITION BY sessionUID ORDER BY lap
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS stint_number FROM l)
SELECT sessionUID, stint_number, MIN(lap) AS first_lap, MAX(lap) AS last_lap, COUNT(*) AS laps,
       BOOL_OR(pit_lap) AS ends_in_pit
FROM n GROUP BY 1, 2
"""


def clean_laps(laps: DataFrame) -> DataFrame:
    """Laps that show a driver's pace: valid, timed and without the pit lane."""
    return laps.where(~F.col("invalid") & ~F.col("pit") & F.col("lap_time_ms").isNotNull())


def stint_pace_trend(spark: SparkSession, source_dir: str, min_laps: int = 3) -> DataFrame:
    """Milliseconds a driver gains or loses per lap of a stint: the slope of a line through its clean laps.

    Above 0 the driver gets slower. Stints with fewer than ``min_laps`` clean
    laps are left out.
    """
    stints = laps_with_stints(spark, source_dir).select("sessionUID", F.col("lap").alias("lap_number"), "stint_number")
    laps = clean_laps(completed_laps(spark, source_dir)).join(stints, ["sessionUID", "lap_number"])
    trend = laps.groupBy("sessionUID", "stint_number").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.avg("lap_time_ms").alias("mean_ms"),
        F.regr_slope("lap_time_ms", "lap_number").alias("trend_ms_per_lap"),
    )
    return trend.where(F.col("clean_laps") >= min_laps)


STINT_PACE_TREND_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}), s AS ({STINTS_AND_PIT_STOPS_SQL})
SELECT l.sessionUID, s.stint_number, COUNT(*) AS clean_laps, AVG(lap_time_ms) AS mean_ms,
       REGR_SLOPE(lap_time_ms, lap_number) AS trend_ms_per_lap
FROM l JOIN s ON l.sessionUID = s.sessionUID AND l.lap_number BETWEEN s.first_lap AND s.last_lap
WHERE invalid = FALSE AND pit = FALSE AND lap_time_ms IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""


def pit_stop_time_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """The median time a pit stop costs on each track: in and out lap against two normal laps of the session.

    A stop needs the times of the pit lap and of the next one, which must not
    be a pit lap itself. Invalid laps count as stops too.
    """
    laps = completed_laps(spark, source_dir)
    normal = clean_laps(laps).groupBy("sessionUID").agg(F.median("lap_time_ms").alias("normal_ms"))
    pits = laps_with_stints(spark, source_dir).where("pit_lap").select("sessionUID", F.col("lap").alias("lap_number"), "pit_lap")
    timed = laps.where("lap_time_ms IS NOT NULL").join(pits, ["sessionUID", "lap_number"], "left")
    in_session = Window.partitionBy("sessionUID").orderBy("lap_number")
    out_lap = F.lead(F.struct("lap_number", "lap_time_ms", "pit_lap")).over(in_session)
    stops = timed.withColumn("out", out_lap).where("pit_lap AND out.lap_number = lap_number + 1 AND out.pit_lap IS NULL")
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where("track_id IS NOT NULL")
    loss = F.col("lap_time_ms") + F.col("out.lap_time_ms") - 2 * F.col("normal_ms")
    return stops.join(normal, "sessionUID").join(tracks, "sessionUID").groupBy("track_id").agg(
        F.count(F.lit(1)).alias("stops"), F.median(loss).alias("median_loss_ms")
    )


PIT_STOP_TIME_LOSS_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}),
p AS (SELECT DISTINCT sessionUID, currentLapNum AS lap FROM lap_data WHERE pitStatus = 1),
n AS (SELECT sessionUID, MEDIAN(lap_time_ms) AS normal FROM l
      WHERE invalid = FALSE AND pit = FALSE AND lap_time_ms IS NOT NULL GROUP BY 1),
t AS (SELECT sessionUID, MAX(trackId) AS track_id FROM session_packets GROUP BY 1)
SELECT track_id, COUNT(*) AS stops, MEDIAN(a.lap_time_ms + b.lap_time_ms - 2 * normal) AS median_loss_ms
FROM l a JOIN l b ON a.sessionUID = b.sessionUID AND b.lap_number = a.lap_number + 1
JOIN n ON n.sessionUID = a.sessionUID JOIN t ON t.sessionUID = a.sessionUID
WHERE track_id IS NOT NULL AND a.lap_time_ms IS NOT NULL AND b.lap_time_ms IS NOT NULL
  AND EXISTS (FROM p WHERE p.sessionUID = a.sessionUID AND p.lap = a.lap_number)
  AND NOT EXISTS (FROM p WHERE p.sessionUID = b.sessionUID AND p.lap = b.lap_number)
GROUP BY 1
"""


def lap_sector_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector times of every timed lap; where the game sent none, from the first packet of the next sector.

    A time found this way must be above 0, and is marked as derived.
    """
    def entered(sector: int):
        return F.min(F.when(F.col("sector") == sector, F.col("currentLapTimeInMS"))).alias(f"entered{sector + 1}")

    entries = read_packets(spark, source_dir, "lap_data").groupBy("sessionUID", F.col("currentLapNum").alias("lap_number")).agg(
        entered(1), entered(2)
    )
    laps = completed_laps(spark, source_dir).where("lap_time_ms IS NOT NULL").join(entries, ["sessionUID", "lap_number"], "left")
    first = F.coalesce("sector1_ms", F.when(F.col("entered2") > 0, F.col("entered2")))
    second = F.col("entered3") - F.col("first")
    return laps.withColumn("first", first).withColumn("second", F.coalesce("sector2_ms", F.when(second > 0, second))).select(
        "sessionUID",
        "lap_number",
        "lap_time_ms",
        F.col("first").alias("sector1_ms"),
        F.col("second").alias("sector2_ms"),
        (F.col("lap_time_ms") - F.col("first") - F.col("second")).alias("sector3_ms"),
        (F.col("sector1_ms").isNull() & F.col("first").isNotNull()).alias("sector1_derived"),
        (F.col("sector2_ms").isNull() & F.col("second").isNotNull()).alias("sector2_derived"),
    )


LAP_SECTOR_SPLITS_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}),
e AS (SELECT sessionUID, currentLapNum AS lap_number, MIN(currentLapTimeInMS) FILTER (WHERE sector = 1) AS in2,
             MIN(currentLapTimeInMS) FILTER (WHERE sector = 2) AS in3 FROM lap_data GROUP BY 1, 2),
a AS (SELECT l.*, in3, COALESCE(sector1_ms, CASE WHEN in2 > 0 THEN in2 END) AS s1
      FROM l LEFT JOIN e USING (sessionUID, lap_number) WHERE lap_time_ms IS NOT NULL),
b AS (SELECT *, COALESCE(sector2_ms, CASE WHEN in3 - s1 > 0 THEN in3 - s1 END) AS s2 FROM a)
SELECT sessionUID, lap_number, lap_time_ms, s1 AS sector1_ms, s2 AS sector2_ms, lap_time_ms - s1 - s2 AS sector3_ms,
       sector1_ms IS NULL AND s1 IS NOT NULL AS sector1_derived, sector2_ms IS NULL AND s2 IS NOT NULL AS sector2_derived
FROM b
"""


def position_changes_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, finish, best and worst running position per session (pure aggregation)."""
    laps = read_packets(spark, source_dir, "lap_data").where(
        F.col("sessionUID").isNotNull() & F.col("carPosition").isNotNull()
    )
    first = F.min(F.struct("sessionTime", "frameIdentifier", "ingestTime", "carPosition"))
    last = F.max(F.struct("sessionTime", "frameIdentifier", "ingestTime", (-F.col("carPosition")).alias("neg")))
    agg = laps.groupBy("sessionUID").agg(
        first.alias("f"), last.alias("l"), F.min("carPosition").alias("best_position"),
        F.max("carPosition").alias("worst_position"),
    )
    return agg.select(
        "sessionUID",
        F.col("f.carPosition").alias("start_position"),
        (-F.col("l.neg")).alias("finish_position"),
        "best_position",
        "worst_position",
        (F.col("f.carPosition") + F.col("l.neg")).alias("positions_gained"),
    )


POSITION_CHANGES_PER_SESSION_SQL = """
WITH p AS (SELECT * FROM lap_data WHERE sessionUID IS NOT NULL AND carPosition IS NOT NULL),
f AS (SELECT sessionUID, carPosition FROM p QUALIFY row_number() OVER (PARTITION BY sessionUID
        ORDER BY sessionTime, frameIdentifier, ingestTime, carPosition) = 1),
l AS (SELECT sessionUID, carPosition FROM p QUALIFY row_number() OVER (PARTITION BY sessionUID
        ORDER BY sessionTime DESC, frameIdentifier DESC, ingestTime DESC, carPosition) = 1),
m AS (SELECT sessionUID, MIN(carPosition) b, MAX(carPosition) w FROM p GROUP BY 1)
SELECT m.sessionUID, f.carPosition AS start_position, l.carPosition AS finish_position, m.b AS best_position,
       m.w AS worst_position, f.carPosition - l.carPosition AS positions_gained
FROM m JOIN f USING (sessionUID) JOIN l USING (sessionUID)
"""


def lap_time_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of counting lap times per track.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    partial sketches across tasks; with accuracy 10000 the rank error is at
    most 1/10000 of the group size, and the results are actual lap times.
    """
    laps = counting_laps(completed_laps(spark, source_dir))
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id")
    joined = laps.join(tracks, "sessionUID").where(F.col("track_id").isNotNull())
    agg = joined.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("lap_time_ms", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("track_id", "laps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))


def laps_rollup_by_track_type_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed and valid lap counts with subtotals per track and type, per track, and overall."""
    laps = completed_laps(spark, source_dir)
    attrs = session_attributes(spark, source_dir).select("sessionUID", "track_id", "session_type", "weather")
    joined = laps.join(attrs, "sessionUID", "left")
    agg = joined.rollup("track_id", "session_type", "weather").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count(F.when(F.col("invalid") == F.lit(False), F.lit(1))).alias("valid_laps"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return agg.select(level.cast("int").alias("level"), "track_id", "session_type", "weather", "laps", "valid_laps")


_SESSION_ATTRS_SQL = """
SELECT sessionUID, MAX(trackId) AS track_id, MAX(sessionType) AS session_type, MAX(weather) AS weather
FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY sessionUID
"""

LAPS_ROLLUP_BY_TRACK_TYPE_WEATHER_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}), s AS ({_SESSION_ATTRS_SQL}),
j AS (SELECT l.*, s.track_id, s.session_type, s.weather FROM l LEFT JOIN s USING (sessionUID))
SELECT CAST(CASE GROUPING(track_id, session_type, weather) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS level,
       track_id, session_type, weather, COUNT(*) AS laps, COUNT(*) FILTER (WHERE invalid = FALSE) AS valid_laps
FROM j GROUP BY ROLLUP (track_id, session_type, weather)
"""


def _personal_best_sql(extra_filter: str = "TRUE") -> str:
    return f"""
WITH l AS ({COMPLETED_LAPS_SQL}), dr AS ({SESSION_DRIVERS_SQL}), a AS ({SESSION_ATTRIBUTES_SQL}),
c AS (SELECT l.*, dr.driver, a.track_id FROM l JOIN dr USING (sessionUID) JOIN a USING (sessionUID)
      WHERE l.invalid = FALSE AND l.lap_time_ms IS NOT NULL AND dr.driver IS NOT NULL AND a.track_id IS NOT NULL
        AND {extra_filter})
SELECT driver, track_id, lap_time_ms AS best_lap_ms, sessionUID, lap_number,
       COUNT(*) OVER (PARTITION BY driver, track_id) AS laps
FROM c QUALIFY row_number() OVER (PARTITION BY driver, track_id
                                  ORDER BY lap_time_ms, event_date NULLS LAST, sessionUID, lap_number) = 1
"""


PERSONAL_BEST_PER_DRIVER_TRACK_SQL = _personal_best_sql()

PERSONAL_BEST_MERGE_DAILY_SQL = _personal_best_sql("l.event_date IS NOT NULL")

TRACK_LEADERBOARD_TOP10_SQL = f"""
WITH pb AS ({PERSONAL_BEST_PER_DRIVER_TRACK_SQL}),
r AS (SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY best_lap_ms, driver) AS INTEGER) AS rank,
             driver, best_lap_ms FROM pb)
SELECT * FROM r WHERE rank <= 10
"""
