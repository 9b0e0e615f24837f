"""Late-arriving rows: idempotent day reruns, missed-row accounting and reloads.

Packets can arrive days after their event day. The plain incremental runner
never revisits a stored day, so such rows are missed. These jobs measure the
loss and repair it by rebuilding whole day partitions (dynamic partition
overwrite), which makes every rerun idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, day_equals, day_range, event_date, ntz_literal, parse_day
from paddock.plans.compaction import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    LAPS,
    TELEMETRY,
    Compaction,
    load_days,
    read_compacted,
    run_incremental,
)
from paddock.schemas import STREAMS
from paddock.session import join_path, new_run_dir
from paddock.sinks.tables import LoadLog, Target, append_days, clear_days, last_stored_day, replace_days
from paddock.sources.packets import read_packets, read_streams


def _days_filter(days: Sequence[dt.date]):
    """Rows of the given days, by plain comparisons that reach the scan."""
    return reduce(or_, [day_equals(day) for day in days], F.lit(False))


def recompute_days(
    spark: SparkSession,
    spec: Compaction,
    source_dir: str,
    target: Target,
    days: Iterable[dt.date | str],
    frames: dict[str, DataFrame] | None = None,
) -> None:
    """Rebuild exactly the named day partitions of a compacted table from raw packets.

    All named days are recomputed in one plan and swapped in with dynamic
    partition overwrite; a day without raw rows is emptied. Other days are
    untouched, and running it twice gives the same table. If it stops midway,
    the next nightly run loads everything from the first named day on again.
    """
    days = sorted({parse_day(d) for d in days})
    if not days:
        return
    raw = frames if frames is not None else read_streams(spark, source_dir, spec.streams)
    log = LoadLog(spark, target)
    rows = spec.transform({name: df.where(_days_filter(days)) for name, df in raw.items()}).select(*spec.columns)
    log.record(log.through, days[0])
    replace_days(rows, target, spec.sort_within)
    filled = {r[0] for r in rows.select(event_date()).distinct().collect()}
    clear_days(spark, target, [day for day in days if day not in filled])
    log.record(log.through)


def rerun_day_overwrite(
    spark,
    source_dir,
    days=(dt.date(2024, 9, 28), dt.date(2024, 9, 29)),
    as_of=DEFAULT_AS_OF,
    default_start=DEFAULT_START,
) -> DataFrame:
    """Build the laps table, recompute the named days twice, and return the whole table."""
    target = Target(path=join_path(new_run_dir(spark, "rerun-days"), "laps"))
    frames = read_streams(spark, source_dir, LAPS.streams)
    run_incremental(spark, LAPS, source_dir, target, as_of, default_start, frames=frames)
    recompute_days(spark, LAPS, source_dir, target, days, frames)
    recompute_days(spark, LAPS, source_dir, target, days, frames)
    like = load_days(spark, LAPS, source_dir, default_start, default_start, frames).limit(0)
    return read_compacted(spark, target, LAPS.columns, like)


def nightly_runs(first: dt.date, last: dt.date) -> list[dt.date]:
    """The midnights of a nightly schedule, both ends included."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def missed_by_nightly_runs(
    spark: SparkSession,
    arrivals: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    default_start: dt.date = DEFAULT_START,
) -> DataFrame:
    """Rows that nightly incremental runs never load, per table and event day.

    ``arrivals`` holds ``table_name, event_date, ingest_date, n``: raw row
    counts per table, valid event day and arrival day. A run at midnight
    ``A`` sees rows that arrived before ``A`` and loads days after the last
    stored day up to ``A`` minus one that have visible rows.

    Day ``D`` first becomes loadable at run ``A(D) = max(D + 1, first
    arrival day + 1, first_run)``. Since the stored marker only grows, ``D``
    is loaded at ``A(D)`` exactly when no later day became loadable earlier;
    otherwise the marker passes ``D`` and it is never loaded. A loaded day
    keeps the rows that arrived before ``A(D)``. Everything is computed on the
    per-day arrival counts, which are bounded by the calendar.
    """
    per_day = arrivals.groupBy("table_name", "event_date").agg(F.min("ingest_date").alias("first_arrival"))
    ready = F.greatest(
        F.date_add("event_date", 1), F.date_add("first_arrival", 1), F.lit(first_run)
    )
    later = Window.partitionBy("table_name").orderBy("event_date").rowsBetween(1, Window.unboundedFollowing)
    days = per_day.withColumn("load_run", ready).withColumn("later_min", F.min("load_run").over(later))
    days = days.withColumn(
        "loaded",
        (F.col("load_run") <= F.lit(last_run))
        & (F.col("later_min").isNull() | (F.col("later_min") >= F.col("load_run"))),
    )
    joined = arrivals.join(days.select("table_name", "event_date", "load_run", "loaded"), ["table_name", "event_date"])
    missed = joined.where(~F.col("loaded") | (F.col("ingest_date") >= F.col("load_run")))
    return missed.groupBy("table_name", "event_date").agg(F.sum("n").cast("bigint").alias("missed_rows"))


def arrival_counts(spark: SparkSession, source_dir: str, streams: Sequence[str], default_start: dt.date) -> DataFrame:
    """Raw row counts per table, valid event day and arrival day (a small aggregate)."""
    parts = None
    for stream in streams:
        df = read_packets(spark, source_dir, stream).select(
            F.lit(stream).alias("table_name"),
            event_date().alias("event_date"),
            F.to_date("ingestTime").alias("ingest_date"),
        )
        parts = df if parts is None else parts.unionByName(df)
    return (
        parts.where(F.col("event_date") >= F.lit(default_start))
        .groupBy("table_name", "event_date", "ingest_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def late_rows_missed_by_daily_runs(
    spark,
    source_dir,
    first_run=dt.date(2024, 9, 20),
    last_run=DEFAULT_AS_OF,
    default_start=DEFAULT_START,
) -> DataFrame:
    """Per table and event day, raw rows that nightly runs never load because they came late."""
    arrivals = arrival_counts(spark, source_dir, STREAMS, default_start)
    return missed_by_nightly_runs(spark, arrivals, parse_day(first_run), parse_day(last_run), default_start)


def days_with_rows(frames: dict[str, DataFrame], first: dt.date, last: dt.date, since: dt.datetime | None) -> dict[dt.date, bool]:
    """The event days from ``first`` to ``last`` that have rows, each with whether some of these arrived since ``since``."""
    late = F.col("ingestTime") >= ntz_literal(since) if since is not None else F.lit(False)
    rows = reduce(DataFrame.unionByName, [df.select(event_date().alias("event_date"), late.alias("late")) for df in frames.values()])
    days = rows.where(F.col("event_date").between(F.lit(first), F.lit(last))).groupBy("event_date").agg(F.max("late").alias("late"))
    return {r["event_date"]: bool(r["late"]) for r in days.collect()}


def days_by_first_run(frames: dict[str, DataFrame], first_run: dt.date) -> dict[dt.date, set[dt.date]]:
    """Per nightly run, the event days of the rows which that run is the first to see.

    A row is seen from the midnight after its arrival on. The result is bounded by the calendar.
    """
    run = F.greatest(F.date_add(F.to_date("ingestTime"), 1), F.lit(first_run))
    rows = reduce(DataFrame.unionByName, [df.select(run.alias("run"), event_date().alias("event_date")) for df in frames.values()])
    days: dict[dt.date, set[dt.date]] = {}
    for r in rows.distinct().collect():
        days.setdefault(r["run"], set()).add(r["event_date"])
    return days


def kept_by_day(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once below the checkpoint folder, partitioned by event day, and read them back.

    Loads that each take a few days then open only the folders of these days.
    """
    kept = Target(path=new_run_dir(rows.sparkSession, label))
    append_days(rows, kept)
    return rows.sparkSession.read.schema(rows.schema).parquet(kept.path)


def reload_and_append(
    spark: SparkSession,
    spec: Compaction,
    frames: dict[str, DataFrame],
    target: Target,
    as_of: dt.date,
    since: dt.datetime | None,
    default_start: dt.date = DEFAULT_START,
    last_stored: dt.date | None = None,
    log: LoadLog | None = None,
    arrivals: dict[dt.date, bool] | None = None,
) -> list[dt.date]:
    """One run that rebuilds stored days with rows arrived since ``since`` and appends new days.

    ``frames`` are the raw rows visible to this run. The days to write are
    found with one aggregate (their number is bounded by the calendar) and
    written in one dynamic-overwrite job: changed stored days are replaced,
    new days are added. Returns the days written. ``last_stored``, ``log`` and
    ``arrivals`` may pass the target's last stored day, its load log and the
    event days of ``frames`` (as ``days_with_rows`` gives them) when the caller already
    knows them (a loop of runs in one process); otherwise they are read. A run
    that died is repaired by the next one, which starts from the first day it
    was replacing.
    """
    log = log or LoadLog(spark, target)
    last = last_stored if last_stored is not None else last_stored_day(spark, target)
    if last is None:
        log.through = default_start - dt.timedelta(days=1)
    elif log.rebuilding:
        last = min(last, log.rebuilding - dt.timedelta(days=1))
    end = as_of - dt.timedelta(days=1)
    start = last + dt.timedelta(days=1) if last is not None else default_start
    if arrivals is None:
        arrivals = days_with_rows(frames, min(start, default_start), max(end, last or end), since)
    days = sorted(day for day, late in arrivals.items() if start <= day <= end or (late and last is not None and default_start <= day <= last))
    if not days:
        return []
    window = {name: df.where(_days_filter(days)) for name, df in frames.items()}
    log.record(log.through, days[0])
    replace_days(spec.transform(window).select(*spec.columns), target, spec.sort_within)
    log.record(max(filter(None, (log.through, end))))
    return days


def reload_late_days(
    spark,
    source_dir,
    first_run=dt.date(2024, 9, 20),
    last_run=DEFAULT_AS_OF,
    default_start=DEFAULT_START,
) -> DataFrame:
    """Nightly telemetry runs that also rebuild stored days which received late rows.

    Each run sees only rows that arrived before its midnight. The final table
    equals a single compaction over the complete raw table. The raw packets are
    read once and kept by event day, as every run rebuilds only a few days.
    """
    first_run, last_run = parse_day(first_run), parse_day(last_run)
    target = Target(path=join_path(new_run_dir(spark, "reload-late"), "telemetry"))
    raw = read_streams(spark, source_dir, TELEMETRY.streams)
    loadable = day_range(parse_day(default_start), last_run - dt.timedelta(days=1)) & (F.col("ingestTime") < ntz_literal(last_run))
    raw = {name: kept_by_day(df.where(loadable).select(*TELEMETRY.columns, "ingestTime"), name) for name, df in raw.items()}
    first_seen, days = days_by_first_run(raw, first_run), set()
    previous: dt.datetime | None = None
    last: dt.date | None = None
    log = LoadLog(spark, target)
    for run in nightly_runs(first_run, last_run):
        cutoff = dt.datetime.combine(run, dt.time())
        visible = {name: df.where(F.col("ingestTime") < ntz_literal(cutoff)) for name, df in raw.items()}
        late = first_seen.get(run, set())
        days |= late
        written = reload_and_append(spark, TELEMETRY, visible, target, run, previous, default_start, last, log, {day: day in late for day in days})
        if written:
            last = max(written) if last is None else max(last, max(written))
        previous = cutoff
    like = load_days(spark, TELEMETRY, source_dir, default_start, default_start, raw).limit(0)
    return read_compacted(spark, target, TELEMETRY.columns, like)


# Literal simulation of the nightly runs (one recursive step per run), as a
# brute-force statement of which rows are never loaded.
LATE_ROWS_MISSED_BY_DAILY_RUNS_SQL = f"""
WITH RECURSIVE a AS (
  SELECT 'car_telemetry' AS table_name, {VALID_DAY_SQL} AS event_date, ingestTime FROM car_telemetry
  UNION ALL SELECT 'lap_data', {VALID_DAY_SQL}, ingestTime FROM lap_data
  UNION ALL SELECT 'car_motion', {VALID_DAY_SQL}, ingestTime FROM car_motion
  UNION ALL SELECT 'car_setups', {VALID_DAY_SQL}, ingestTime FROM car_setups
  UNION ALL SELECT 'session_packets', {VALID_DAY_SQL}, ingestTime FROM session_packets
  UNION ALL SELECT 'participants', {VALID_DAY_SQL}, ingestTime FROM participants),
v AS (SELECT * FROM a WHERE event_date >= DATE '2024-09-19'),
runs AS (SELECT CAST(d AS DATE) AS run, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS k
         FROM range(DATE '2024-09-20', DATE '2024-11-09', INTERVAL 1 DAY) t(d)),
state(table_name, k, last_day) AS (
  SELECT DISTINCT table_name, 0, DATE '2024-09-18' FROM v
  UNION ALL
  SELECT s.table_name, s.k + 1,
         COALESCE((SELECT MAX(x.event_date) FROM v x, runs r
                   WHERE r.k = s.k + 1 AND x.table_name = s.table_name AND x.event_date > s.last_day
                     AND x.event_date <= r.run - 1 AND x.ingestTime < CAST(r.run AS TIMESTAMP)), s.last_day)
  FROM state s WHERE s.k < (SELECT MAX(k) FROM runs)),
loaded AS (
  SELECT v.table_name, v.event_date, v.ingestTime FROM v
  JOIN runs r ON v.ingestTime < CAST(r.run AS TIMESTAMP) AND v.event_date <= r.run - 1
  JOIN state s ON s.table_name = v.table_name AND s.k = r.k - 1 AND v.event_date > s.last_day)
SELECT table_name, event_date, COUNT(*) AS missed_rows FROM v
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.table_name = v.table_name AND l.event_date = v.event_date
                  AND l.ingestTime IS NOT DISTINCT FROM v.ingestTime)
GROUP BY table_name, event_date
"""
