"""Car-telemetry jobs: cleaning, per-session and per-lap statistics, and lap attribution.

Telemetry is the largest stream. Every job reduces it with aggregations that
combine partially before the shuffle, or runs order-dependent steps per chunk
of frames (see :mod:`paddock.operators.ordered`), so a single very long
session never lands in one task.

"Clean telemetry" is one row per (session, frame): the version that arrived
last, with a fixed tie-break, so a frame replayed after a rewind counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, event_date
from paddock.operators.ordered import asof_join, frame_chunk, totals_with_steps
from paddock.operators.rows import latest_per_key
from paddock.plans.sessions import session_attributes
from paddock.session import join_path, new_run_dir
from paddock.sources.packets import read_packets

FRAME_KEY = ("sessionUID", "frameIdentifier")

# Order deciding which version of a frame is kept: arrival first, then payload.
LATEST_ORDER = ("ingestTime", "sessionTime", "speed", "throttle", "brake", "steer", "gear", "engineRPM", "clutch", "drs")

CLEAN_COLUMNS = (
    "sessionUID", "frameIdentifier", "sessionTime", "speed", "throttle", "steer", "brake", "clutch", "gear",
    "engineRPM", "drs", "year", "month", "day", "ingestTime",
)


def latest_frames(telemetry: DataFrame) -> DataFrame:
    """One row per (session, frame): the version that arrived last (payload breaks ties)."""
    rows = telemetry.where(F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull())
    values = [c for c in CLEAN_COLUMNS if c not in FRAME_KEY]
    return latest_per_key(rows, FRAME_KEY, LATEST_ORDER, values).select(*CLEAN_COLUMNS)


def clean_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """One telemetry row per (session, frame) from the raw table; see :func:`latest_frames`."""
    return latest_frames(read_packets(spark, source_dir, "car_telemetry"))


def merge_latest_frames(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert telemetry versions into a table keyed by (session, frame).

    The merge keeps the latest version of every key over both inputs, so it
    is commutative and idempotent: merging the same rows twice, or in any
    order, gives the same table.
    """
    incoming = updates.select(*CLEAN_COLUMNS)
    merged = incoming if current is None else current.select(*CLEAN_COLUMNS).unionByName(incoming)
    return latest_frames(merged)


def latest_frame_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all raw telemetry into a table keyed by session and frame and return it."""
    raw = read_packets(spark, source_dir, "car_telemetry")
    path = join_path(new_run_dir(spark, "latest-frames"), "telemetry_latest")
    merge_latest_frames(None, raw.select(*CLEAN_COLUMNS)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


_CLEAN_SQL = f"""
SELECT {', '.join(CLEAN_COLUMNS)} FROM car_telemetry WHERE sessionUID IS NOT NULL AND frameIdentifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sessionUID, frameIdentifier ORDER BY
  {', '.join(f'{c} DESC NULLS LAST' for c in LATEST_ORDER)}, year DESC NULLS LAST, month DESC NULLS LAST,
  day DESC NULLS LAST) = 1
"""

LATEST_FRAME_VERSION_SQL = _CLEAN_SQL


def exact_duplicate_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one copy of every fully identical telemetry row and return the written table.

    Grouping takes -0.0 and 0.0 for equal, so the places of negative zeros are
    part of the key, and the zeros get their sign back.
    """
    raw = read_packets(spark, source_dir, "car_telemetry")
    doubles = [f.name for f in raw.schema.fields if f.dataType.typeName() == "double"]
    negative = F.array(*[F.when(F.col(c) == 0, F.col(c).cast("string") == "-0.0") for c in doubles])
    distinct = raw.withColumn("negative_zeros", negative).dropDuplicates()
    signed = {c: F.when(F.get("negative_zeros", F.lit(i)), F.lit(-0.0)).otherwise(F.col(c)) for i, c in enumerate(doubles)}
    path = join_path(new_run_dir(spark, "dedup"), "telemetry_distinct")
    distinct.withColumns(signed).select(*raw.columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*raw.columns)


EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM car_telemetry"


CONTENT_COLUMNS = (
    "packetFormat", "sessionTime", "speed", "throttle", "steer", "brake", "clutch", "gear", "engineRPM", "drs",
    "engineTemperature", "year", "month", "day",
)


def replayed_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frames sent more than once with different contents, with their arrival span."""
    rows = read_packets(spark, source_dir, "car_telemetry").where(
        F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull()
    )
    versions = rows.groupBy(*FRAME_KEY, *CONTENT_COLUMNS).agg(
        F.min("ingestTime").alias("lo"), F.max("ingestTime").alias("hi")
    )
    per_frame = versions.groupBy(*FRAME_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min("lo").alias("first_arrival"), F.max("hi").alias("last_arrival")
    )
    return per_frame.where(F.col("versions") >= 2)


REPLAYED_FRAMES_SQL = f"""
WITH v AS (SELECT sessionUID, frameIdentifier, {', '.join(CONTENT_COLUMNS)}, MIN(ingestTime) lo, MAX(ingestTime) hi
           FROM car_telemetry WHERE sessionUID IS NOT NULL AND frameIdentifier IS NOT NULL GROUP BY ALL)
SELECT sessionUID, frameIdentifier, COUNT(*) AS versions, MIN(lo) AS first_arrival, MAX(hi) AS last_arrival
FROM v GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def busiest_sessions_top10(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Sessions with the most telemetry rows and their share of the table (a parallel top-k)."""
    tel = read_packets(spark, source_dir, "car_telemetry")
    counts = tel.groupBy("sessionUID").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("total")).withColumn("__k", F.lit(1))
    ranked = (
        counts.where(F.col("sessionUID").isNotNull())
        .orderBy(F.col("rows").desc(), F.col("sessionUID").asc())
        .limit(top)
        .withColumn("__k", F.lit(1))
    )
    w = Window.orderBy(F.col("rows").desc(), F.col("sessionUID").asc())
    out = ranked.join(total, "__k").withColumn("rank", F.row_number().over(w).cast("int"))
    return out.select("rank", "sessionUID", "rows", (F.col("rows") / F.col("total")).alias("share"))


BUSIEST_SESSIONS_TOP10_SQL = """
WITH c AS (SELECT sessionUID, COUNT(*) AS rows FROM car_telemetry GROUP BY 1),
t AS (SELECT SUM(rows) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, sessionUID) AS INTEGER) AS rank, sessionUID, rows,
       rows / total AS share
FROM c, t WHERE sessionUID IS NOT NULL ORDER BY rows DESC, sessionUID LIMIT 10
"""


def packet_format_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid day and game edition: distinct sessions and rows of telemetry."""
    tel = read_packets(spark, source_dir, "car_telemetry").select(
        event_date().alias("event_date"), "packetFormat", "sessionUID"
    )
    tel = tel.where(F.col("event_date").isNotNull())
    return tel.groupBy("event_date", "packetFormat").agg(
        F.countDistinct("sessionUID").alias("sessions"), F.count(F.lit(1)).alias("rows")
    )


PACKET_FORMAT_MIX_SQL = f"""
SELECT {VALID_DAY_SQL} AS event_date, packetFormat, COUNT(DISTINCT sessionUID) AS sessions, COUNT(*) AS rows
FROM car_telemetry WHERE {VALID_DAY_SQL} IS NOT NULL GROUP BY 1, 2
"""


def top_speed_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest speed of each session and the first frame that reached it."""
    tel = read_packets(spark, source_dir, "car_telemetry").where(
        F.col("sessionUID").isNotNull() & F.col("speed").isNotNull()
    )
    pick = F.struct(
        (-F.col("speed")).alias("neg"), "frameIdentifier", "sessionTime", "ingestTime", event_date().alias("event_date")
    )
    agg = tel.groupBy("sessionUID").agg(F.min(pick).alias("p"))
    return agg.select(
        "sessionUID", (-F.col("p.neg")).alias("top_speed"), "p.frameIdentifier", "p.sessionTime", "p.event_date"
    )


TOP_SPEED_PER_SESSION_SQL = f"""
SELECT sessionUID, speed AS top_speed, frameIdentifier, sessionTime, {VALID_DAY_SQL} AS event_date
FROM car_telemetry WHERE sessionUID IS NOT NULL AND speed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sessionUID ORDER BY speed DESC, frameIdentifier, sessionTime, ingestTime,
                           {VALID_DAY_SQL} NULLS FIRST) = 1
"""


def speed_histogram_per_track(spark: SparkSession, source_dir: str, width: int = 20) -> DataFrame:
    """Speed samples per track in fixed-width buckets, with each bucket's share of the track.

    Samples are counted per (session, bucket) before the session's track is
    attached, so the join only sees a few rows per session.
    """
    clean = clean_telemetry(spark, source_dir).where(F.col("speed").isNotNull())
    bucket = (F.floor(F.col("speed") / width) * width).cast("int")
    per_session = clean.groupBy("sessionUID", bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("n"))
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    per_track = per_session.join(tracks, "sessionUID").groupBy("track_id", "bucket_low").agg(F.sum("n").alias("samples"))
    w = Window.partitionBy("track_id")
    return per_track.select(
        "track_id", "bucket_low", F.col("samples").cast("bigint").alias("samples"),
        (F.col("samples") / F.sum("samples").over(w)).alias("share"),
    )


_TRACKS_SQL = "SELECT sessionUID, MAX(trackId) AS track_id FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY 1"

SPEED_HISTOGRAM_PER_TRACK_SQL = f"""
WITH c AS ({_CLEAN_SQL}), t AS ({_TRACKS_SQL}),
j AS (SELECT t.track_id, CAST(FLOOR(speed / 20) * 20 AS INTEGER) AS bucket_low FROM c JOIN t USING (sessionUID)
      WHERE speed IS NOT NULL AND t.track_id IS NOT NULL)
SELECT track_id, bucket_low, COUNT(*) AS samples, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY track_id) AS share
FROM j GROUP BY 1, 2
"""

GEARS = {"gear_r": -1, "gear_n": 0, **{f"gear_{g}": g for g in range(1, 9)}}


def gear_time_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples per gear per session, one column per gear (conditional counts in one pass)."""
    clean = clean_telemetry(spark, source_dir)
    known = F.col("gear").isin(list(GEARS.values()))
    return clean.groupBy("sessionUID").agg(
        *[F.count(F.when(F.col("gear") == g, F.lit(1))).alias(name) for name, g in GEARS.items()],
        F.count(F.when(~known | F.col("gear").isNull(), F.lit(1))).alias("other_or_null"),
    )


GEAR_TIME_PIVOT_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT sessionUID, {', '.join(f'COUNT(*) FILTER (WHERE gear = {g}) AS {n}' for n, g in GEARS.items())},
       COUNT(*) FILTER (WHERE gear IS NULL OR gear NOT IN ({', '.join(str(g) for g in GEARS.values())})) AS other_or_null
FROM c GROUP BY sessionUID
"""


def telemetry_per_second_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per session and whole second of session time."""
    clean = clean_telemetry(spark, source_dir).where(F.col("sessionTime").isNotNull())
    return clean.groupBy("sessionUID", F.floor("sessionTime").alias("second")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("throttle").alias("mean_throttle"),
        F.avg("brake").alias("mean_brake"),
        F.max(F.struct("frameIdentifier", "gear")).getField("gear").alias("last_gear"),
    )


TELEMETRY_PER_SECOND_ROLLUP_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT sessionUID, CAST(FLOOR(sessionTime) AS BIGINT) AS second, COUNT(*) AS samples, AVG(speed) AS mean_speed,
       MAX(speed) AS max_speed, AVG(throttle) AS mean_throttle, AVG(brake) AS mean_brake,
       first(gear ORDER BY frameIdentifier DESC) AS last_gear
FROM c WHERE sessionTime IS NOT NULL GROUP BY 1, 2
"""


def lap_events(laps: DataFrame) -> DataFrame:
    """One lap packet per (session, frame): latest arrival, then greatest lap number."""
    rows = laps.where(F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull())
    agg = rows.groupBy("sessionUID", "frameIdentifier").agg(
        F.max(F.struct("ingestTime", "currentLapNum")).alias("e")
    )
    return agg.select("sessionUID", "frameIdentifier", F.col("e.currentLapNum").alias("lap"))


def with_lap_numbers(telemetry: DataFrame, laps: DataFrame) -> DataFrame:
    """Add ``lap_number`` from the latest lap packet at or before each telemetry frame (as-of join)."""
    events = lap_events(laps)
    joined = asof_join(
        telemetry, events, ["sessionUID"], "frameIdentifier", F.struct(F.col("lap").alias("lap")), "__lap"
    )
    return joined.withColumn("lap_number", F.col("__lap.lap")).drop("__lap", "lap")


def telemetry_lap_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every telemetry packet with the lap the car was on at its frame."""
    tel = read_packets(spark, source_dir, "car_telemetry").where(
        F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull()
    ).select("sessionUID", "frameIdentifier", "ingestTime", "speed")
    laps = read_packets(spark, source_dir, "lap_data")
    return with_lap_numbers(tel, laps).select("sessionUID", "frameIdentifier", "ingestTime", "speed", "lap_number")


_LAP_EVENTS_SQL = """
SELECT sessionUID, frameIdentifier, currentLapNum AS lap FROM lap_data
WHERE sessionUID IS NOT NULL AND frameIdentifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sessionUID, frameIdentifier ORDER BY ingestTime DESC,
                           currentLapNum DESC NULLS LAST) = 1
"""

TELEMETRY_LAP_ASOF_JOIN_SQL = f"""
WITH e AS ({_LAP_EVENTS_SQL}),
t AS (SELECT sessionUID, frameIdentifier, ingestTime, speed FROM car_telemetry
      WHERE sessionUID IS NOT NULL AND frameIdentifier IS NOT NULL)
SELECT t.sessionUID, t.frameIdentifier, t.ingestTime, t.speed, e.lap AS lap_number
FROM t ASOF LEFT JOIN e ON t.sessionUID = e.sessionUID AND t.frameIdentifier >= e.frameIdentifier
"""


def _driving_totals(rows: DataFrame, part: list[str]) -> DataFrame:
    """Per ``part``: counts and sums of the driver's inputs, and ``steps``, the changes of gear in frame order."""
    def known(name: str):
        return F.col(name).isNotNull().cast("long")

    def share(condition):
        return F.coalesce(condition, F.lit(False)).cast("long")

    return totals_with_steps(
        rows, part, "frameIdentifier", F.col("gear"), lambda before, now: (before != now).cast("long"), frame_chunk(),
        sums={
            "samples": F.lit(1), "speed_sum": F.col("speed"), "speeds": known("speed"),
            "throttle_sum": F.col("throttle"), "throttles": known("throttle"), "full": share(F.col("throttle") >= 0.99),
            "braking": share(F.col("brake") >= 0.1), "brakes": known("brake"),
        },
        maxima={"max_speed": F.col("speed"), "last_time": F.col("sessionTime"), "neg_first_time": -F.col("sessionTime")},
    )


def telemetry_lap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session and lap: samples, speeds, throttle, braking share and gear changes."""
    laps = read_packets(spark, source_dir, "lap_data")
    rows = with_lap_numbers(clean_telemetry(spark, source_dir), laps).where(F.col("lap_number").isNotNull())
    return _driving_totals(rows, ["sessionUID", "lap_number"]).select(
        "sessionUID", "lap_number", "samples", "max_speed",
        F.try_divide("speed_sum", "speeds").alias("mean_speed"),
        F.try_divide("throttle_sum", "throttles").alias("mean_throttle"),
        F.try_divide("braking", "brakes").alias("brake_share"),
        F.col("steps").alias("gear_changes"),
    )


TELEMETRY_LAP_STATS_SQL = f"""
WITH c AS ({_CLEAN_SQL}), e AS ({_LAP_EVENTS_SQL}),
r AS (SELECT c.*, e.lap AS lap_number FROM c ASOF LEFT JOIN e
      ON c.sessionUID = e.sessionUID AND c.frameIdentifier >= e.frameIdentifier),
g AS (SELECT sessionUID, lap_number, gear, lag(gear) OVER (PARTITION BY sessionUID, lap_number ORDER BY frameIdentifier) AS pg
      FROM r WHERE lap_number IS NOT NULL AND gear IS NOT NULL),
gc AS (SELECT sessionUID, lap_number, COUNT(*) FILTER (WHERE pg IS NOT NULL AND pg <> gear) AS gear_changes FROM g GROUP BY 1, 2)
SELECT sessionUID, lap_number, COUNT(*) AS samples, MAX(speed) AS max_speed, AVG(speed) AS mean_speed,
       AVG(throttle) AS mean_throttle, COUNT(*) FILTER (WHERE brake >= 0.1) / NULLIF(COUNT(brake), 0) AS brake_share,
       COALESCE(MAX(gc.gear_changes), 0) AS gear_changes
FROM r LEFT JOIN gc USING (sessionUID, lap_number) WHERE lap_number IS NOT NULL GROUP BY 1, 2
"""


def drs_usage_per_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each lap's samples with the drag reduction system open."""
    clean = clean_telemetry(spark, source_dir)
    laps = read_packets(spark, source_dir, "lap_data")
    rows = with_lap_numbers(clean, laps).where(F.col("lap_number").isNotNull())
    agg = rows.groupBy("sessionUID", "lap_number").agg(
        F.count(F.when(F.col("drs") == 1, F.lit(1))).alias("drs_samples"), F.count("drs").alias("known")
    )
    return agg.where(F.col("known") > 0).select(
        "sessionUID", "lap_number", "drs_samples", F.try_divide(F.col("drs_samples"), F.col("known")).alias("drs_share")
    )


DRS_USAGE_PER_LAP_SQL = f"""
WITH c AS ({_CLEAN_SQL}), e AS ({_LAP_EVENTS_SQL}),
r AS (SELECT c.*, e.lap AS lap_number FROM c ASOF LEFT JOIN e
      ON c.sessionUID = e.sessionUID AND c.frameIdentifier >= e.frameIdentifier)
SELECT sessionUID, lap_number, COUNT(*) FILTER (WHERE drs = 1) AS drs_samples,
       COUNT(*) FILTER (WHERE drs = 1) / COUNT(drs) AS drs_share
FROM r WHERE lap_number IS NOT NULL GROUP BY 1, 2 HAVING COUNT(drs) > 0
"""


def braking_zones(spark: SparkSession, source_dir: str, threshold: float = 0.1) -> DataFrame:
    """Runs of consecutive braking samples per session, with entry and exit speed.

    Samples are reduced to runs of equal braking state per chunk of frames.
    A braking run that continues one from the chunk before belongs to the
    same zone; that is found on the runs, of which there are few.
    """
    clean = clean_telemetry(spark, source_dir).select(
        "sessionUID", "frameIdentifier", "brake", "speed", frame_chunk().alias("chunk"),
        F.coalesce(F.col("brake") >= threshold, F.lit(False)).alias("braking"),
    )
    frames = Window.partitionBy("sessionUID", "chunk").orderBy("frameIdentifier")
    changed = ~F.col("braking").eqNullSafe(F.lag("braking").over(frames))
    marked = clean.withColumn("changed_at", F.when(changed, F.col("frameIdentifier")))
    runs = marked.withColumn("run", F.last("changed_at", ignorenulls=True).over(frames))

    def zone_totals(first, last, samples):
        return [
            F.max("end_frame").alias("end_frame"), samples.alias("samples"), F.max("brake").alias("max_brake"),
            F.min(first)["speed"].alias("entry_speed"), F.max(last)["speed"].alias("exit_speed"),
        ]

    sample = F.struct("frameIdentifier", "speed")
    per_run = runs.withColumn("end_frame", F.col("frameIdentifier")).groupBy("sessionUID", "chunk", "run", "braking").agg(
        *zone_totals(sample, sample, F.count(F.lit(1)))
    )
    in_session = Window.partitionBy("sessionUID").orderBy("run")
    starts = F.when(~F.coalesce(F.lag("braking").over(in_session), F.lit(False)), F.col("run"))
    zones = per_run.withColumn("starts", F.when(F.col("braking"), starts))
    zones = zones.withColumn("start_frame", F.last("starts", ignorenulls=True).over(in_session)).where("braking")
    zones = zones.withColumnRenamed("max_brake", "brake")
    first, last = (F.struct("run", F.col(c).alias("speed")) for c in ("entry_speed", "exit_speed"))
    return zones.groupBy("sessionUID", "start_frame").agg(*zone_totals(first, last, F.sum("samples")))


BRAKING_ZONES_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
f AS (SELECT sessionUID, frameIdentifier, brake, speed, COALESCE(brake >= 0.1, FALSE) AS b,
             COALESCE(lag(COALESCE(brake >= 0.1, FALSE)) OVER (PARTITION BY sessionUID ORDER BY frameIdentifier), FALSE) AS pb
      FROM c),
z AS (SELECT *, MAX(CASE WHEN b AND NOT pb THEN frameIdentifier END) OVER (PARTITION BY sessionUID ORDER BY frameIdentifier
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_frame FROM f)
SELECT sessionUID, start_frame, MAX(frameIdentifier) AS end_frame, COUNT(*) AS samples, MAX(brake) AS max_brake,
       first(speed ORDER BY frameIdentifier) AS entry_speed, first(speed ORDER BY frameIdentifier DESC) AS exit_speed
FROM z WHERE b GROUP BY 1, 2
"""


def driving_style_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session: full-throttle and braking shares, speeds and gear changes per minute."""
    totals = _driving_totals(clean_telemetry(spark, source_dir), ["sessionUID"])
    minutes = (F.col("last_time") + F.col("neg_first_time")) / 60.0
    return totals.select(
        "sessionUID", "samples",
        F.try_divide("full", "throttles").alias("full_throttle_share"),
        F.try_divide("braking", "brakes").alias("brake_share"),
        F.try_divide("speed_sum", "speeds").alias("mean_speed"),
        "max_speed",
        F.col("steps").alias("gear_changes"),
        minutes.alias("minutes"),
        F.try_divide(F.col("steps"), minutes).alias("gear_changes_per_minute"),
    )


DRIVING_STYLE_SUMMARY_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
g AS (SELECT sessionUID, gear, lag(gear) OVER (PARTITION BY sessionUID ORDER BY frameIdentifier) AS pg
      FROM c WHERE gear IS NOT NULL),
gc AS (SELECT sessionUID, COUNT(*) FILTER (WHERE pg IS NOT NULL AND pg <> gear) AS gear_changes FROM g GROUP BY 1),
s AS (SELECT sessionUID, COUNT(*) AS samples,
        COUNT(*) FILTER (WHERE throttle >= 0.99) / NULLIF(COUNT(throttle), 0) AS full_throttle_share,
        COUNT(*) FILTER (WHERE brake >= 0.1) / NULLIF(COUNT(brake), 0) AS brake_share,
        AVG(speed) AS mean_speed, MAX(speed) AS max_speed, (MAX(sessionTime) - MIN(sessionTime)) / 60.0 AS minutes
      FROM c GROUP BY 1)
SELECT s.sessionUID, samples, full_throttle_share, brake_share, mean_speed, max_speed,
       COALESCE(gc.gear_changes, 0) AS gear_changes, minutes,
       CASE WHEN minutes <> 0 THEN COALESCE(gc.gear_changes, 0) / minutes END AS gear_changes_per_minute
FROM s LEFT JOIN gc USING (sessionUID)
"""
