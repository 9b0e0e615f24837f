"""Incremental compaction of raw packet streams into day-partitioned tables.

Five compactions share one runner. Each is a specification: the raw streams
it reads, a ``DataFrame -> DataFrame`` transform, its output columns and the
order promised within every written file.

The runner finds the resume day (the day after the target's greatest stored
day, or a default start when the target is missing or empty), keeps only rows
whose valid event day lies between the resume day and the day before
``as_of``, transforms them in one plan for the whole day range and appends
them partitioned by ``year, month, day``. Every per-key step keys on the day
too, so processing many days at once equals processing them one by one.

Days can be committed in batches (``days_per_commit``), always in ascending
order, so a run that stops part-way leaves a prefix of days and the next run
resumes right after it. Late rows for days already stored are not loaded by
this runner; see :mod:`paddock.plans.reloads` for the jobs that handle them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.arrays import wheel_columns
from paddock.functions.dates import VALID_DAY_SQL, day_range, event_date, parse_day
from paddock.operators.aggregates import agg_first_per_key, agg_max_per_key, join_on_keys
from paddock.operators.rows import earliest_per_key, project_columns
from paddock.schemas import (
    DATE_COLS,
    HEADER,
    LAPS_COLUMNS,
    MOTION_COLUMNS,
    MOTION_SCALARS,
    PARTICIPANT_VALUES,
    SESSION_ATTRIBUTES,
    SESSION_COLUMNS,
    SETUP_COLUMNS,
    TELEMETRY_COLUMNS,
)
from paddock.session import join_path, new_run_dir
from paddock.sinks.tables import LoadLog, Target, append_days, last_stored_day, read_committed, read_target, replace_days
from paddock.sources.packets import read_streams

# First day loaded into an empty target.
DEFAULT_START = dt.date(2024, 9, 19)
# Day of the run; days up to the day before are complete and get loaded.
DEFAULT_AS_OF = dt.date(2024, 11, 8)


# --- transforms -------------------------------------------------------------


def telemetry_transform(frames: dict[str, DataFrame]) -> DataFrame:
    """Driver inputs and engine state, every row kept."""
    return project_columns(frames["car_telemetry"], TELEMETRY_COLUMNS)


def laps_transform(frames: dict[str, DataFrame]) -> DataFrame:
    """Lap and sector timing samples, every row kept, invalid laps included."""
    return project_columns(frames["lap_data"], LAPS_COLUMNS)


def motion_transform(frames: dict[str, DataFrame]) -> DataFrame:
    """Motion scalars plus the five per-wheel arrays as twenty wheel columns."""
    return frames["car_motion"].select(*HEADER, *MOTION_SCALARS, *DATE_COLS, *wheel_columns())


SETUP_KEY = tuple(c for c in SETUP_COLUMNS if c not in ("sessionTime", "frameIdentifier"))


def car_setup_transform(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct setup per session per day, from its earliest packet.

    A distinct, not change detection: setups A, B, A in one session-day give
    two rows. The key includes the day, so a setup seen on two days gives two.
    """
    return earliest_per_key(
        frames["car_setups"],
        key=SETUP_KEY,
        order=("sessionTime", "frameIdentifier"),
        keep=SETUP_COLUMNS,
    )


SESSION_KEY = ("sessionUID",) + DATE_COLS


def session_transform(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per session and day: column-wise maxima joined with the first participant.

    Both sides are reduced to one row per (session, day) before the join, so
    the join is one-to-one and needs no further shuffle.
    """
    sessions = frames["session_packets"].where(F.col("sessionUID").isNotNull())
    people = frames["participants"].where(F.col("sessionUID").isNotNull())
    maxima = agg_max_per_key(sessions, SESSION_KEY, SESSION_ATTRIBUTES)
    first = agg_first_per_key(people, SESSION_KEY, PARTICIPANT_VALUES, order=("sessionTime", "frameIdentifier"))
    return join_on_keys(maxima, first, SESSION_KEY).select(*SESSION_COLUMNS)


@dataclass(frozen=True)
class Compaction:
    """What one compaction reads, how it reshapes the rows and what it writes."""

    name: str
    streams: tuple[str, ...]
    transform: Callable[[dict[str, DataFrame]], DataFrame]
    columns: tuple[str, ...]
    sort_within: tuple[str, ...] = ()


TELEMETRY = Compaction("telemetry", ("car_telemetry",), telemetry_transform, TELEMETRY_COLUMNS, ("sessionTime", "frameIdentifier"))
LAPS = Compaction("laps", ("lap_data",), laps_transform, LAPS_COLUMNS, ("sessionTime", "frameIdentifier"))
MOTION = Compaction("motion", ("car_motion",), motion_transform, MOTION_COLUMNS, ("sessionTime", "frameIdentifier"))
CAR_SETUP = Compaction("car_setup", ("car_setups",), car_setup_transform, SETUP_COLUMNS, ("sessionTime", "frameIdentifier"))
SESSION = Compaction("session", ("session_packets", "participants"), session_transform, SESSION_COLUMNS)

ALL_COMPACTIONS = (TELEMETRY, LAPS, MOTION, CAR_SETUP, SESSION)


# --- the incremental runner -------------------------------------------------


def resume_day(spark: SparkSession, target: Target, default_start: dt.date = DEFAULT_START) -> dt.date:
    """The day after the target's last completely stored day, or ``default_start`` if it has none.

    Days beyond the last recorded commit may be stored in part, by a run that
    died while publishing, and so may days that a reload was replacing; they are
    loaded again.
    """
    last, log = last_stored_day(spark, target), LoadLog(spark, target)
    if last is None:
        return default_start
    begun = [log.rebuilding] if log.rebuilding else []
    return min([min(last, log.through or last) + dt.timedelta(days=1), *begun])


def pending_range(
    spark: SparkSession, target: Target, as_of: dt.date, default_start: dt.date = DEFAULT_START
) -> tuple[dt.date, dt.date] | None:
    """Completed days still to load: resume day to ``as_of`` minus one, or None."""
    start = resume_day(spark, target, default_start)
    end = as_of - dt.timedelta(days=1)
    return (start, end) if start <= end else None


def load_days(
    spark: SparkSession,
    spec: Compaction,
    source_dir: str,
    start: dt.date,
    end: dt.date,
    frames: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The compacted rows of the valid days in [start, end], as one plan."""
    raw = frames if frames is not None else read_streams(spark, source_dir, spec.streams)
    window = {name: df.where(day_range(start, end)) for name, df in raw.items()}
    return spec.transform(window).select(*spec.columns)


def day_batches(start: dt.date, end: dt.date, days_per_commit: int | None) -> list[tuple[dt.date, dt.date]]:
    """Split [start, end] into ascending commit batches."""
    if days_per_commit is None:
        return [(start, end)]
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be positive")
    out = []
    lo = start
    while lo <= end:
        hi = min(end, lo + dt.timedelta(days=days_per_commit - 1))
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


@dataclass
class RunResult:
    """Day ranges a run committed, in commit order."""

    name: str
    target: Target
    committed: list[tuple[dt.date, dt.date]] = field(default_factory=list)


def run_incremental(
    spark: SparkSession,
    spec: Compaction,
    source_dir: str,
    target: Target,
    as_of: dt.date | str = DEFAULT_AS_OF,
    default_start: dt.date | str = DEFAULT_START,
    days_per_commit: int | None = None,
    on_commit: Callable[[dt.date, dt.date], None] | None = None,
    frames: dict[str, DataFrame] | None = None,
) -> RunResult:
    """Load every pending day of one compaction into the target.

    Each batch replaces its days and is then recorded, so a run may die at any
    moment: the next one loads again whatever was not recorded.

    ``on_commit`` is called after each committed batch; an exception raised
    there stops the run with the earlier batches kept, exactly like a job
    that dies between two commits.
    """
    as_of, default_start = parse_day(as_of), parse_day(default_start)
    result = RunResult(spec.name, target)
    span = pending_range(spark, target, as_of, default_start)
    if span is None:
        return result
    # One listing of the raw files serves every commit batch of this run.
    frames = frames if frames is not None else read_streams(spark, source_dir, spec.streams)
    log, before = LoadLog(spark, target), span[0] - dt.timedelta(days=1)
    if log.through is None or log.through > before:  # a first run, also after the table was dropped, or days to repair
        if target.table is not None and not spark.catalog.tableExists(target.table):
            append_days(load_days(spark, spec, source_dir, before, before, frames).limit(0), target)
        log.record(before)
    for lo, hi in day_batches(span[0], span[1], days_per_commit):
        replace_days(load_days(spark, spec, source_dir, lo, hi, frames), target, spec.sort_within)
        log.record(hi)
        result.committed.append((lo, hi))
        if on_commit is not None:
            on_commit(lo, hi)
    return result


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)


def read_compacted(spark: SparkSession, target: Target, columns: Sequence[str], like: DataFrame | None = None) -> DataFrame:
    """The rows of the target's complete days with columns in stored order (partition columns are read last)."""
    df = read_committed(spark, target)
    if df is None:
        if like is None:
            raise ValueError(f"target {target.label} holds no rows")
        return empty_frame(spark, like.schema)
    return df.select(*columns)


class CompactionFailed(RuntimeError):
    """One or more compactions failed; the others kept their commits."""

    def __init__(self, errors: dict[str, BaseException], results: dict[str, RunResult]):
        super().__init__("compactions failed: " + ", ".join(f"{k}: {v!r}" for k, v in errors.items()))
        self.errors = errors
        self.results = results


def run_all(
    spark: SparkSession,
    source_dir: str,
    targets: dict[str, Target],
    as_of: dt.date | str = DEFAULT_AS_OF,
    default_start: dt.date | str = DEFAULT_START,
    specs: Sequence[Compaction] = ALL_COMPACTIONS,
    parallel: bool = True,
    days_per_commit: int | None = None,
) -> dict[str, RunResult]:
    """Run several compactions for one ``as_of``, each resuming on its own target.

    They are submitted concurrently (Spark schedules the jobs side by side).
    A failing compaction does not undo another's committed days; failures
    are raised together once every compaction has finished.
    """
    results: dict[str, RunResult] = {}
    errors: dict[str, BaseException] = {}

    def one(spec: Compaction) -> RunResult:
        return run_incremental(spark, spec, source_dir, targets[spec.name], as_of, default_start, days_per_commit)

    if parallel:
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            futures = {spec.name: pool.submit(one, spec) for spec in specs}
            for name, fut in futures.items():
                try:
                    results[name] = fut.result()
                except Exception as err:
                    errors[name] = err
    else:
        for spec in specs:
            try:
                results[spec.name] = one(spec)
            except Exception as err:
                errors[spec.name] = err
    if errors:
        raise CompactionFailed(errors, results)
    return results


def rows_written(spark: SparkSession, results: dict[str, RunResult]) -> DataFrame:
    """Rows appended per target and day, read back from the committed day ranges."""
    parts = []
    for name, res in results.items():
        if not res.committed:
            continue
        stored = read_target(spark, res.target)
        if stored is None:
            continue
        cond = None
        for lo, hi in res.committed:
            c = day_range(lo, hi)
            cond = c if cond is None else cond | c
        parts.append(
            stored.where(cond)
            .groupBy(event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("target"), "event_date", "rows_written")
        )
    if not parts:
        return spark.createDataFrame([], "target string, event_date date, rows_written bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs over a source folder ---------------------------------------------


def _compact_one(spark: SparkSession, source_dir: str, spec: Compaction, as_of, default_start, target) -> DataFrame:
    target = target or Target(path=join_path(new_run_dir(spark, f"compact-{spec.name}"), spec.name))
    frames = read_streams(spark, source_dir, spec.streams)
    run_incremental(spark, spec, source_dir, target, as_of, default_start, frames=frames)
    like = load_days(spark, spec, source_dir, DEFAULT_START, DEFAULT_START, frames).limit(0)
    return read_compacted(spark, target, spec.columns, like)


def compact_telemetry_daily(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, target=None):
    """Incrementally load raw car telemetry into a day-partitioned table of 15 columns."""
    return _compact_one(spark, source_dir, TELEMETRY, as_of, default_start, target)


def compact_laps_daily(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, target=None):
    """Incrementally load raw lap-timing packets into a day-partitioned table of 16 columns."""
    return _compact_one(spark, source_dir, LAPS, as_of, default_start, target)


def compact_motion_daily(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, target=None):
    """Incrementally load raw motion packets, wheel arrays flattened to twenty columns."""
    return _compact_one(spark, source_dir, MOTION, as_of, default_start, target)


def compact_car_setup_daily(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, target=None):
    """Incrementally load distinct car setups per session per day."""
    return _compact_one(spark, source_dir, CAR_SETUP, as_of, default_start, target)


def compact_session_daily(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, target=None):
    """Incrementally build one row per session per day from session and participant packets."""
    return _compact_one(spark, source_dir, SESSION, as_of, default_start, target)


def compact_all_packet_types(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, root=None):
    """Run all five compactions for one ``as_of``; report rows written per target and day."""
    root = root or new_run_dir(spark, "compact-all")
    targets = {spec.name: Target(path=join_path(root, spec.name)) for spec in ALL_COMPACTIONS}
    results = run_all(spark, source_dir, targets, as_of, default_start)
    return rows_written(spark, results)


class StopRun(Exception):
    """Raised to end a run between two commits."""


def compaction_restart_after_stop(
    spark,
    source_dir,
    first_as_of=dt.date(2024, 10, 6),
    stop_after=dt.date(2024, 9, 30),
    as_of=DEFAULT_AS_OF,
    default_start=DEFAULT_START,
    days_per_commit: int = 4,
):
    """Stop a telemetry load after some committed days, rerun it twice, return the table.

    The first run commits batches of days in ascending order and is stopped
    once ``stop_after`` is committed. The second run resumes after the last
    stored day; the third finds nothing left to load.
    """
    target = Target(path=join_path(new_run_dir(spark, "restart"), "telemetry"))
    frames = read_streams(spark, source_dir, TELEMETRY.streams)

    def stop(lo: dt.date, hi: dt.date) -> None:
        if hi >= stop_after:
            raise StopRun(hi)

    try:
        run_incremental(spark, TELEMETRY, source_dir, target, first_as_of, default_start, days_per_commit, stop, frames)
    except StopRun:
        pass
    run_incremental(spark, TELEMETRY, source_dir, target, as_of, default_start, frames=frames)
    run_incremental(spark, TELEMETRY, source_dir, target, as_of, default_start, frames=frames)
    like = load_days(spark, TELEMETRY, source_dir, default_start, default_start, frames).limit(0)
    return read_compacted(spark, target, TELEMETRY.columns, like)


# --- the same results stated in SQL (DuckDB), over the raw tables -----------

_PENDING_SQL = f"{VALID_DAY_SQL} BETWEEN DATE '2024-09-19' AND DATE '2024-11-07'"

COMPACT_TELEMETRY_DAILY_SQL = f"SELECT {', '.join(TELEMETRY_COLUMNS)} FROM car_telemetry WHERE {_PENDING_SQL}"

COMPACT_LAPS_DAILY_SQL = f"SELECT {', '.join(LAPS_COLUMNS)} FROM lap_data WHERE {_PENDING_SQL}"

COMPACT_MOTION_DAILY_SQL = (
    f"SELECT {', '.join(HEADER + MOTION_SCALARS + DATE_COLS)}, "
    + ", ".join(
        f"{a}[{i + 1}] AS {a}{w}"
        for a in ("wheelSpeed", "wheelSlip", "suspensionPosition", "suspensionVelocity", "suspensionAcceleration")
        for i, w in enumerate(("RL", "RR", "FL", "FR"))
    )
    + f" FROM car_motion WHERE {_PENDING_SQL}"
)

COMPACT_CAR_SETUP_DAILY_SQL = f"""
SELECT {', '.join(SETUP_COLUMNS)} FROM car_setups WHERE {_PENDING_SQL}
QUALIFY row_number() OVER (PARTITION BY {', '.join(SETUP_KEY)} ORDER BY sessionTime, frameIdentifier) = 1
"""

COMPACT_SESSION_DAILY_SQL = f"""
WITH s AS (
  SELECT sessionUID, year, month, day, {', '.join(f'MAX({c}) AS {c}' for c in SESSION_ATTRIBUTES)}
  FROM session_packets WHERE sessionUID IS NOT NULL AND {_PENDING_SQL} GROUP BY sessionUID, year, month, day),
p AS (
  SELECT sessionUID, year, month, day, name, teamId FROM participants
  WHERE sessionUID IS NOT NULL AND {_PENDING_SQL}
  QUALIFY row_number() OVER (PARTITION BY sessionUID, year, month, day
                             ORDER BY sessionTime, frameIdentifier, name NULLS FIRST, teamId NULLS FIRST) = 1)
SELECT {', '.join(SESSION_COLUMNS)} FROM s JOIN p USING (sessionUID, year, month, day)
"""

COMPACT_ALL_PACKET_TYPES_SQL = f"""
SELECT 'telemetry' AS target, {VALID_DAY_SQL} AS event_date, COUNT(*) AS rows_written
  FROM car_telemetry WHERE {_PENDING_SQL} GROUP BY 2
UNION ALL SELECT 'laps', {VALID_DAY_SQL}, COUNT(*) FROM lap_data WHERE {_PENDING_SQL} GROUP BY 2
UNION ALL SELECT 'motion', {VALID_DAY_SQL}, COUNT(*) FROM car_motion WHERE {_PENDING_SQL} GROUP BY 2
UNION ALL SELECT 'car_setup', make_date(year, month, day), COUNT(*) FROM ({COMPACT_CAR_SETUP_DAILY_SQL}) GROUP BY 2
UNION ALL SELECT 'session', make_date(year, month, day), COUNT(*) FROM ({COMPACT_SESSION_DAILY_SQL}) GROUP BY 2
"""


def file_layout(spark: SparkSession, target: Target) -> DataFrame:
    """Per written file of a compacted table: its day, rows, session-time span and order check.

    Rows are read with their file and position (``_metadata``); the order
    check compares each row with the one before it in the same file, so the
    window is bounded by the file size the writer produces.
    """
    from pyspark.sql import Window

    df = read_target(spark, target)
    if df is None:
        return spark.createDataFrame(
            [], "event_date date, file_name string, rows bigint, first_session_time double, "
            "last_session_time double, days bigint, out_of_order_rows bigint, sorted boolean"
        )
    rows = df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"),
        "sessionTime", event_date().alias("event_date"),
    )
    w = Window.partitionBy("file_path").orderBy("row_index")
    marked = rows.withColumn("back", F.col("sessionTime") < F.lag("sessionTime").over(w))
    per_file = marked.groupBy("file_path").agg(
        F.min("event_date").alias("event_date"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("sessionTime", "row_index").alias("first_session_time"),
        F.max_by("sessionTime", "row_index").alias("last_session_time"),
        F.countDistinct("event_date").alias("days"),
        F.count(F.when(F.col("back"), F.lit(1))).alias("out_of_order_rows"),
    )
    return per_file.select(
        "event_date", F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"), "rows",
        "first_session_time", "last_session_time", "days", "out_of_order_rows",
        (F.col("out_of_order_rows") == 0).alias("sorted"),
    )


def compacted_file_layout(spark, source_dir, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START) -> DataFrame:
    """Compact telemetry, then report every written file: one day each, rows in session-time order."""
    target = Target(path=join_path(new_run_dir(spark, "file-layout"), TELEMETRY.name))
    run_incremental(spark, TELEMETRY, source_dir, target, as_of, default_start)
    return file_layout(spark, target)
