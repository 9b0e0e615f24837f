"""Day bookkeeping around the compacted tables and day-level views of raw packets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.arrays import wheel_columns
from paddock.functions.dates import VALID_DAY_SQL, date_text, day_equals, event_date, parse_day
from paddock.plans.compaction import DEFAULT_AS_OF, DEFAULT_START, LAPS, run_incremental
from paddock.schemas import STREAMS, TELEMETRY_COLUMNS
from paddock.session import checkpoint_root, join_path, new_run_dir
from paddock.sinks.tables import Target, read_target
from paddock.sources.packets import read_packets



def last_and_resume_day(spark: SparkSession, target: Target, default_start: dt.date = DEFAULT_START) -> DataFrame:
    """One row: the target's last stored day (compared as dates) and the next run's start day."""
    stored = read_target(spark, target)
    if stored is None:
        base = spark.range(1).select(F.lit(None).cast("date").alias("last_stored_day"))
    else:
        base = stored.agg(F.max(event_date()).alias("last_stored_day"))
    return base.select(
        "last_stored_day",
        F.coalesce(F.date_add("last_stored_day", 1), F.lit(default_start)).alias("resume_day"),
    )


def resume_day(spark, source_dir, build_as_of=dt.date(2024, 10, 15), default_start=DEFAULT_START) -> DataFrame:
    """Build a laps table up to ``build_as_of`` and report where the next run resumes."""
    target = Target(path=join_path(new_run_dir(spark, "resume-day"), "laps"))
    run_incremental(spark, LAPS, source_dir, target, build_as_of, default_start)
    return last_and_resume_day(spark, target, default_start)


RESUME_DAY_SQL = f"""
SELECT MAX({VALID_DAY_SQL}) AS last_stored_day,
       COALESCE(MAX({VALID_DAY_SQL}) + INTERVAL 1 DAY, DATE '2024-09-19')::DATE AS resume_day
FROM lap_data
WHERE {VALID_DAY_SQL} BETWEEN DATE '2024-09-19' AND DATE '2024-10-14'
"""


def pending_days(spark, source_dir, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every calendar day from ``start`` to ``as_of`` minus one, with its raw telemetry rows.

    The calendar is generated from the two bounds; counts come from one
    aggregate over the table (partial counts per task, one small shuffle).
    """
    start, as_of = parse_day(start), parse_day(as_of)
    end = as_of - dt.timedelta(days=1)
    if start > end:
        return spark.createDataFrame([], "event_date date, raw_rows bigint")
    counts = (
        read_packets(spark, source_dir, "car_telemetry")
        .select(event_date().alias("event_date"))
        .where(F.col("event_date").between(F.lit(start), F.lit(end)))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))
    return calendar.join(counts, "event_date", "left").select(
        "event_date", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows")
    )


PENDING_DAYS_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date FROM range(DATE '2024-09-19', DATE '2024-11-08', INTERVAL 1 DAY) t(d)),
c AS (SELECT {VALID_DAY_SQL} AS event_date, COUNT(*) AS n FROM car_telemetry GROUP BY 1)
SELECT cal.event_date, COALESCE(c.n, 0)::BIGINT AS raw_rows FROM cal LEFT JOIN c USING (event_date)
"""


DAY_ORDER = ("sessionTime", "frameIdentifier", "ingestTime")


def number_in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``: the 1-based place of each row in a global order, without a single-task window.

    Rows are range-partitioned and sorted in parallel, tagged with their
    partition and in-partition index, and materialised once with a reliable
    checkpoint, so the numbering cannot change between the two passes. Each
    partition's offset is the sum of the sizes of the partitions before it,
    computed from a table with one row per partition (broadcast, bounded by
    the partition count).
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (
        tagged.join(offsets, "__pid")
        .withColumn("position", (F.col("__offset") + local + 1).cast("bigint"))
        .drop("__pid", "__mid", "__offset")
    )


def telemetry_day_in_time_order(spark, source_dir, day=dt.date(2024, 9, 28)) -> DataFrame:
    """All telemetry of one day with its place in session-time order across sessions.

    Ties on (sessionTime, frameIdentifier, ingestTime) are broken by the
    remaining columns, so only fully identical rows share a key.
    """
    day = parse_day(day)
    cols = [*TELEMETRY_COLUMNS, "ingestTime"]
    rows = read_packets(spark, source_dir, "car_telemetry").where(day_equals(day)).select(*cols)
    order = [*DAY_ORDER, *[c for c in cols if c not in DAY_ORDER]]
    return number_in_order(rows, order).select("position", *cols)


TELEMETRY_DAY_IN_TIME_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY sessionTime NULLS FIRST, frameIdentifier NULLS FIRST, ingestTime NULLS FIRST,
         packetId NULLS FIRST, sessionUID NULLS FIRST, engineRPM NULLS FIRST, throttle NULLS FIRST, brake NULLS FIRST,
         clutch NULLS FIRST, gear NULLS FIRST, speed NULLS FIRST, steer NULLS FIRST, drs NULLS FIRST) AS position,
       packetId, sessionUID, sessionTime, frameIdentifier, engineRPM, throttle, brake, clutch, gear, speed, steer, drs,
       year, month, day, ingestTime
FROM car_telemetry WHERE year = 2024 AND month = 9 AND day = 28
"""


def flatten_wheel_arrays(spark, source_dir) -> DataFrame:
    """Every motion packet with its five wheel arrays as twenty named columns (map-only)."""
    motion = read_packets(spark, source_dir, "car_motion")
    return motion.select("sessionUID", "frameIdentifier", "ingestTime", *wheel_columns())


FLATTEN_WHEEL_ARRAYS_SQL = "SELECT sessionUID, frameIdentifier, ingestTime, " + ", ".join(
    f"{a}[{i + 1}] AS {a}{w}"
    for a in ("wheelSpeed", "wheelSlip", "suspensionPosition", "suspensionVelocity", "suspensionAcceleration")
    for i, w in enumerate(("RL", "RR", "FL", "FR"))
) + " FROM car_motion"


def event_dates_from_parts(spark, source_dir) -> DataFrame:
    """Every distinct stored (year, month, day) over all six streams, as text and as a date."""
    parts = None
    for stream in STREAMS:
        df = read_packets(spark, source_dir, stream).select("year", "month", "day")
        parts = df if parts is None else parts.unionByName(df)
    counted = parts.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "year", "month", "day", date_text().alias("date_text"), event_date().alias("event_date"), "rows"
    )


EVENT_DATES_FROM_PARTS_SQL = f"""
WITH p AS (
  SELECT year, month, day FROM car_telemetry UNION ALL SELECT year, month, day FROM lap_data
  UNION ALL SELECT year, month, day FROM car_motion UNION ALL SELECT year, month, day FROM car_setups
  UNION ALL SELECT year, month, day FROM session_packets UNION ALL SELECT year, month, day FROM participants)
SELECT year, month, day, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' || CAST(day AS VARCHAR) AS date_text,
       {VALID_DAY_SQL} AS event_date, COUNT(*) AS rows
FROM p GROUP BY year, month, day
"""
