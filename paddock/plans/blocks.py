"""The building blocks of the compaction jobs, each run on its own over whole raw tables.

Every function applies one operator (scan, sink, projection, day filter,
per-key reduction, join, sort, flatten, resume and pending-day logic) to the
complete packet tables, so each block can be checked and timed in isolation.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.arrays import wheel_columns
from paddock.functions.dates import VALID_DAY_SQL, day_equals, day_range, event_date, parse_day
from paddock.operators.aggregates import agg_first_per_key as first_per_key
from paddock.operators.aggregates import agg_max_per_key as max_per_key
from paddock.operators.aggregates import join_on_keys
from paddock.operators.rows import project_columns as project
from paddock.operators.rows import sort_by_session_time as sort_time
from paddock.plans.compaction import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    LAPS,
    SESSION_KEY,
    SETUP_KEY,
    TELEMETRY,
    car_setup_transform,
    load_days,
    read_compacted,
    run_incremental,
)
from paddock.schemas import (
    PARTICIPANT_VALUES,
    SESSION_ATTRIBUTES,
    SETUP_COLUMNS,
    TELEMETRY_COLUMNS,
    WHEELS,
)
from paddock.session import join_path, new_run_dir
from paddock.sinks.tables import Target, append_days
from paddock.sources.packets import read_packets, read_streams

_TEL = ", ".join(TELEMETRY_COLUMNS)


def scan_packet_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw telemetry packet, read with its declared schema."""
    return read_packets(spark, source_dir, "car_telemetry")


SCAN_PACKET_PARQUET_SQL = "SELECT * FROM car_telemetry"


def scan_multi_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session and participant packets read as two separate sources, with their row counts."""
    frames = read_streams(spark, source_dir, ("session_packets", "participants"))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stream"), "rows") for name, df in frames.items()]
    return counts[0].unionByName(counts[1])


SCAN_MULTI_SOURCE_SQL = (
    "SELECT 'session_packets' AS stream, COUNT(*) AS rows FROM session_packets "
    "UNION ALL SELECT 'participants', COUNT(*) FROM participants"
)


def scan_catalog_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap packets registered as a catalog table (files in the checkpoint area) and read back by name."""
    name = f"lap_data_{uuid.uuid4().hex[:12]}"
    path = join_path(new_run_dir(spark, "catalog"), name)
    read_packets(spark, source_dir, "lap_data").write.option("path", path).saveAsTable(name)
    return spark.table(name)


SCAN_CATALOG_TABLE_SQL = "SELECT * FROM lap_data"


def sink_partitioned_append(
    spark: SparkSession,
    source_dir: str,
    split: dt.date = dt.date(2024, 9, 29),
) -> DataFrame:
    """Append all valid days of telemetry to a day-partitioned table, those from ``split`` on second; read it back."""
    target = Target(path=join_path(new_run_dir(spark, "append"), "telemetry"))
    frames = read_streams(spark, source_dir, TELEMETRY.streams)
    for days in (event_date() < F.lit(split), event_date() >= F.lit(split)):
        rows = TELEMETRY.transform({name: df.where(days) for name, df in frames.items()})
        append_days(rows, target, TELEMETRY.sort_within)
    return read_compacted(spark, target, TELEMETRY.columns)


SINK_PARTITIONED_APPEND_SQL = (
    f"SELECT {_TEL} FROM car_telemetry WHERE {VALID_DAY_SQL} IS NOT NULL"
)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen compacted telemetry columns of every raw packet, in order."""
    return project(read_packets(spark, source_dir, "car_telemetry"), TELEMETRY_COLUMNS)


PROJECT_COLUMNS_SQL = f"SELECT {_TEL} FROM car_telemetry"


def filter_by_date(spark: SparkSession, source_dir: str, day=dt.date(2024, 9, 28)) -> DataFrame:
    """Raw telemetry whose three stored date parts equal one day (a NULL part drops the row)."""
    return read_packets(spark, source_dir, "car_telemetry").where(day_equals(parse_day(day)))


FILTER_BY_DATE_SQL = "SELECT * FROM car_telemetry WHERE year = 2024 AND month = 9 AND day = 28"


def agg_max_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session and stored day, the maximum of each session attribute, column by column."""
    packets = read_packets(spark, source_dir, "session_packets").where(F.col("sessionUID").isNotNull())
    return max_per_key(packets, SESSION_KEY, SESSION_ATTRIBUTES)


AGG_MAX_PER_KEY_SQL = (
    f"SELECT sessionUID, year, month, day, {', '.join(f'MAX({c}) AS {c}' for c in SESSION_ATTRIBUTES)} "
    "FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY sessionUID, year, month, day"
)


def agg_first_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session and stored day, name and team of the earliest participant packet, NULLs kept."""
    people = read_packets(spark, source_dir, "participants").where(F.col("sessionUID").isNotNull())
    return first_per_key(people, SESSION_KEY, PARTICIPANT_VALUES, order=("sessionTime", "frameIdentifier"))


AGG_FIRST_PER_KEY_SQL = """
SELECT sessionUID, year, month, day, name, teamId FROM participants WHERE sessionUID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sessionUID, year, month, day
                           ORDER BY sessionTime, frameIdentifier, name NULLS FIRST, teamId NULLS FIRST) = 1
"""


def join_session_participant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session maxima joined one-to-one with the first participant, per session and stored day."""
    return join_on_keys(agg_max_per_key(spark, source_dir), agg_first_per_key(spark, source_dir), SESSION_KEY)


JOIN_SESSION_PARTICIPANT_SQL = (
    f"SELECT * FROM ({AGG_MAX_PER_KEY_SQL}) JOIN ({AGG_FIRST_PER_KEY_SQL}) USING (sessionUID, year, month, day)"
)


def agg_max_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The greatest valid event day over all telemetry, as one row (NULL for an empty table)."""
    return read_packets(spark, source_dir, "car_telemetry").agg(F.max(event_date()).alias("last_date"))


AGG_MAX_DATE_SQL = f"SELECT MAX({VALID_DAY_SQL}) AS last_date FROM car_telemetry"


def dedup_by_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct setup key over all setup packets, from its earliest packet."""
    return car_setup_transform({"car_setups": read_packets(spark, source_dir, "car_setups")})


DEDUP_BY_SUBSET_SQL = f"""
SELECT {', '.join(SETUP_COLUMNS)} FROM car_setups
QUALIFY row_number() OVER (PARTITION BY {', '.join(SETUP_KEY)} ORDER BY sessionTime, frameIdentifier) = 1
"""


def sort_by_session_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """All telemetry in (day, sessionTime, frameIdentifier) order, NULLs first (a range-partitioned sort)."""
    return sort_time(project(read_packets(spark, source_dir, "car_telemetry"), TELEMETRY_COLUMNS))


SORT_BY_SESSION_TIME_SQL = PROJECT_COLUMNS_SQL


def flatten_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wheel-speed array of every motion packet as four wheel columns."""
    motion = read_packets(spark, source_dir, "car_motion")
    return motion.select("sessionUID", "frameIdentifier", *wheel_columns(["wheelSpeed"]))


FLATTEN_ARRAY_SQL = (
    "SELECT sessionUID, frameIdentifier, "
    + ", ".join(f"wheelSpeed[{i + 1}] AS wheelSpeed{w}" for i, w in enumerate(WHEELS))
    + " FROM car_motion"
)


def filter_pending_days(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, as_of=dt.date(2024, 10, 15)
) -> DataFrame:
    """Compacted telemetry rows of the completed days from ``start`` to ``as_of`` minus one."""
    start, as_of = parse_day(start), parse_day(as_of)
    raw = read_packets(spark, source_dir, "car_telemetry")
    return project(raw.where(day_range(start, as_of - dt.timedelta(days=1))), TELEMETRY_COLUMNS)


FILTER_PENDING_DAYS_SQL = (
    f"SELECT {_TEL} FROM car_telemetry WHERE {VALID_DAY_SQL} BETWEEN DATE '2024-09-19' AND DATE '2024-10-14'"
)


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A laps table loaded by three runs: a first backfill, a catch-up, and a rerun that adds nothing."""
    target = Target(path=join_path(new_run_dir(spark, "incremental"), "laps"))
    frames = read_streams(spark, source_dir, LAPS.streams)
    for as_of in (dt.date(2024, 10, 15), DEFAULT_AS_OF, DEFAULT_AS_OF):
        run_incremental(spark, LAPS, source_dir, target, as_of, DEFAULT_START, frames=frames)
    return read_compacted(spark, target, LAPS.columns)
