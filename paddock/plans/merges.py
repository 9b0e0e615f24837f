"""Incrementally maintained keyed tables: personal bests and the session dimension.

Each merge is an associative, idempotent per-key reduction (see
:mod:`paddock.sinks.snapshots`), so the final table does not depend on how
days are batched, and merging a day twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import event_date
from paddock.plans.compaction import (
    COMPACT_SESSION_DAILY_SQL,
    DEFAULT_AS_OF,
    DEFAULT_START,
    SESSION,
    read_compacted,
    run_incremental,
)
from paddock.plans.laps import _laps_with_driver_track
from paddock.plans.sessions import driver_day_teams, team_stints
from paddock.schemas import SESSION_COLUMNS
from paddock.session import checkpoint_root, join_path, new_run_dir
from paddock.sinks.snapshots import SnapshotTable
from paddock.sinks.tables import Target

PB_COLUMNS = ("driver", "track_id", "best_lap_ms", "sessionUID", "lap_number", "laps")


def merge_personal_bests(current: DataFrame | None, day_laps: DataFrame) -> DataFrame:
    """Merge counting laps (driver, track_id, lap_time_ms, event_date, sessionUID, lap_number).

    A faster lap replaces the stored best; on equal times the earlier day,
    then the smaller session and lap number, keep it; lap counts add up.
    """
    best = F.struct(
        F.col("best_lap_ms"), F.col("best_day"), F.col("sessionUID"), F.col("lap_number")
    )
    incoming = day_laps.select(
        "driver", "track_id", F.col("lap_time_ms").alias("best_lap_ms"), F.col("event_date").alias("best_day"),
        "sessionUID", "lap_number", F.lit(1).cast("bigint").alias("laps"),
    )
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    agg = rows.groupBy("driver", "track_id").agg(F.min(best).alias("b"), F.sum("laps").alias("laps"))
    return agg.select(
        "driver", "track_id", "b.best_lap_ms", "b.best_day", "b.sessionUID", "b.lap_number",
        F.col("laps").cast("bigint").alias("laps"),
    )


def merge_by_day(
    spark: SparkSession,
    table: SnapshotTable,
    updates: DataFrame,
    day_col: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    days_per_merge: int = 1,
) -> None:
    """Merge ``updates`` into ``table`` day by day in ascending order, resuming after the last merged day.

    The distinct days are collected (their number is bounded by the
    calendar); the updates are checkpointed once so each merge reads only its
    days instead of recomputing the whole input.
    """
    checkpoint_root(spark)
    last = table.last_marker(spark)
    pending = updates if last is None else updates.where(F.col(day_col) > F.lit(last))
    pending = pending.checkpoint(eager=True)
    days = sorted(r[0] for r in pending.select(day_col).distinct().collect())
    marker = last
    for i in range(0, len(days), days_per_merge):
        batch = days[i : i + days_per_merge]
        current = table.latest(spark, marker)
        merged = merge(current, pending.where(F.col(day_col).isin([F.lit(d) for d in batch])))
        table.commit(merged, batch[-1])
        marker = batch[-1]


def personal_best_merge_daily(spark: SparkSession, source_dir: str, days_per_merge: int = 1) -> DataFrame:
    """Keep the personal-best table current by merging each day's counting laps in turn."""
    laps = _laps_with_driver_track(spark, source_dir).where(F.col("event_date").isNotNull())
    table = SnapshotTable(join_path(new_run_dir(spark, "personal-bests"), "personal_best"))
    merge_by_day(spark, table, laps, "event_date", merge_personal_bests, days_per_merge)
    out = table.latest(spark)
    if out is None:
        return spark.createDataFrame([], "driver string, track_id int, best_lap_ms bigint, sessionUID bigint, lap_number int, laps bigint")
    return out.select(*PB_COLUMNS)


DIM_VALUES = tuple(c for c in SESSION_COLUMNS if c not in ("sessionUID", "year", "month", "day"))


def merge_session_dimension(current: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Upsert daily session rows: the row of the later day wins; first and last seen days widen."""
    incoming = day_rows.select(
        "sessionUID", *DIM_VALUES, event_date().alias("first_seen_date"), event_date().alias("last_seen_date")
    )
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    latest = F.struct(F.col("last_seen_date"), *[F.col(c) for c in DIM_VALUES])
    agg = rows.groupBy("sessionUID").agg(
        F.max(latest).alias("r"), F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
    )
    return agg.select("sessionUID", *[F.col(f"r.{c}").alias(c) for c in DIM_VALUES], "first_seen_date", "last_seen_date")


def session_dimension_merge(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, default_start=DEFAULT_START, days_per_merge: int = 1
) -> DataFrame:
    """Compact daily session rows, then upsert them day by day into a session dimension."""
    root = new_run_dir(spark, "session-dimension")
    target = Target(path=join_path(root, "session_daily"))
    run_incremental(spark, SESSION, source_dir, target, as_of, default_start)
    daily = read_compacted(spark, target, SESSION.columns).withColumn("__day", event_date())
    table = SnapshotTable(join_path(root, "session_dim"))
    merge_by_day(spark, table, daily, "__day", merge_session_dimension, days_per_merge)
    return table.latest(spark).select("sessionUID", *DIM_VALUES, "first_seen_date", "last_seen_date")



def _session_dimension_sql() -> str:
    values = ", ".join(DIM_VALUES)
    return f"""
WITH s AS ({COMPACT_SESSION_DAILY_SQL}), x AS (SELECT *, make_date(year, month, day) AS d FROM s)
SELECT sessionUID, {values}, MIN(d) OVER (PARTITION BY sessionUID) AS first_seen_date,
       MAX(d) OVER (PARTITION BY sessionUID) AS last_seen_date
FROM x QUALIFY row_number() OVER (PARTITION BY sessionUID ORDER BY d DESC) = 1
"""


SESSION_DIMENSION_MERGE_SQL = _session_dimension_sql()


TEAM_HISTORY_COLUMNS = ("driver", "team_id", "valid_from", "valid_to", "is_current")


def merge_team_history(current: DataFrame | None, day_teams: DataFrame) -> DataFrame:
    """Merge (driver, event_date, team_id) rows of days after the history's end into the history.

    A driver's open stint is extended while the team stays the same and closed
    when it changes; a new stint opens. Only each driver's open stint takes part
    in the recomputation; closed stints are carried over unchanged.
    """
    if current is None:
        return team_stints(day_teams).select(*TEAM_HISTORY_COLUMNS)
    open_stints = current.where(F.col("is_current"))
    closed = current.where(~F.col("is_current"))
    # The open stint enters as its last day, so consecutive equal teams join it.
    anchor = open_stints.select("driver", F.col("valid_to").alias("event_date"), "team_id", F.col("valid_from").alias("since"))
    rows = anchor.unionByName(day_teams.withColumn("since", F.lit(None).cast("date")))
    stints = team_stints_with_start(rows)
    return closed.select(*TEAM_HISTORY_COLUMNS).unionByName(stints).transform(_mark_current)


def team_stints_with_start(rows: DataFrame) -> DataFrame:
    """Stints of (driver, event_date, team_id, since) rows; a stint keeps the earliest ``since`` it holds."""
    w = Window.partitionBy("driver").orderBy("event_date")
    new = (F.lag("team_id").over(w).isNull()) | (F.lag("team_id").over(w) != F.col("team_id"))
    marked = rows.withColumn("new", new.cast("int"))
    marked = marked.withColumn("stint", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = marked.groupBy("driver", "stint", "team_id").agg(
        F.coalesce(F.min("since"), F.min("event_date")).alias("valid_from"), F.max("event_date").alias("valid_to")
    )
    return grouped.select("driver", "team_id", "valid_from", "valid_to", F.lit(False).alias("is_current"))


def _mark_current(history: DataFrame) -> DataFrame:
    latest = F.max("valid_from").over(Window.partitionBy("driver"))
    return history.withColumn("is_current", F.col("valid_from") == latest).select(*TEAM_HISTORY_COLUMNS)


def driver_team_history_merge(spark: SparkSession, source_dir: str, days_per_merge: int = 7) -> DataFrame:
    """Build the team history by merging participant days into it in ascending batches."""
    per_day = driver_day_teams(spark, source_dir)
    table = SnapshotTable(join_path(new_run_dir(spark, "team-history"), "team_history"))
    merge_by_day(spark, table, per_day, "event_date", merge_team_history, days_per_merge)
    out = table.latest(spark)
    if out is None:
        return spark.createDataFrame([], "driver string, team_id int, valid_from date, valid_to date, is_current boolean")
    return out.select(*TEAM_HISTORY_COLUMNS)
