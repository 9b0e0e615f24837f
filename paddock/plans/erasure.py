"""Erasing a driver from the compacted tables, for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import event_date
from paddock.functions.names import canonical_name_sql, with_canonical_names
from paddock.plans.compaction import ALL_COMPACTIONS, run_all
from paddock.plans.reloads import _days_filter
from paddock.plans.sessions import SESSION_DRIVERS_SQL, session_drivers
from paddock.plans.stored import COMPACTED_SQL
from paddock.session import join_path, materialize, new_run_dir
from paddock.sinks.tables import LoadLog, Target, append_beside, clear_days, read_target, replace_days
from paddock.sources.packets import read_packets


def sessions_of_driver(spark: SparkSession, source_dir: str, driver: str) -> DataFrame:
    """Every ``sessionUID`` with a participant packet whose name has the canonical form ``driver``, on any day."""
    people = read_packets(spark, source_dir, "participants").where("sessionUID IS NOT NULL").select("sessionUID", "name")
    return with_canonical_names(people).where(F.col("driver") == driver).select("sessionUID").distinct()


def erase_sessions(spark: SparkSession, target: Target, sessions: DataFrame, sort_within: tuple[str, ...] = ()) -> tuple[int, int]:
    """Remove all rows of ``sessions`` from a compacted table; return how many went and how many are left.

    The sessions are first listed beside the target (``<target>_erased``), which
    every later load and rebuild leaves out. Then only the days that hold such
    rows are replaced, from a copy without them. If this stops midway, the next
    nightly run loads these days again, still without the sessions.
    """
    append_beside(sessions.select(F.col("sessionUID").cast("long")), target, "erased")
    stored = read_target(spark, target)
    if stored is None:
        return 0, 0
    held = stored.join(sessions, "sessionUID", "left_semi").groupBy(event_date().alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
    days = sorted(row["day"] for row in held)  # as many as the calendar has, at most
    if days:
        kept = materialize(stored.where(_days_filter(days)).join(sessions, "sessionUID", "left_anti").select(*stored.columns))
        log = LoadLog(spark, target)
        log.record(log.through, days[0])
        replace_days(kept, target, sort_within)
        filled = {row[0] for row in kept.select(event_date()).distinct().collect()}
        clear_days(spark, target, [day for day in days if day not in filled])
        log.record(log.through)
    return sum(row["n"] for row in held), read_target(spark, target).count()


def erase_driver_from(spark: SparkSession, source_dir: str, targets: dict[str, Target], driver: str | None = None) -> DataFrame:
    """Erase one driver's sessions from all targets; report the rows that went and stayed.

    The driver is given by canonical name; by default it is the one with most
    sessions (ties: the least name).
    """
    if driver is None:
        by_sessions = session_drivers(spark, source_dir).where("driver IS NOT NULL").groupBy("driver").count()
        busiest = by_sessions.orderBy(F.desc("count"), "driver").first()
        driver = busiest["driver"] if busiest else ""
    sessions = materialize(sessions_of_driver(spark, source_dir, driver))
    orders = {spec.name: spec.sort_within for spec in ALL_COMPACTIONS}
    report = [(name, *erase_sessions(spark, target, sessions, orders[name])) for name, target in targets.items()]
    return spark.createDataFrame(report, "target string, rows_erased long, rows_left long")


def erase_driver(spark: SparkSession, source_dir: str, driver: str | None = None) -> DataFrame:
    """Load the five compacted tables, then erase one driver from all of them and report what went and what stayed."""
    root = new_run_dir(spark, "erase-driver")
    targets = {spec.name: Target(path=join_path(root, spec.name)) for spec in ALL_COMPACTIONS}
    run_all(spark, source_dir, targets)
    return erase_driver_from(spark, source_dir, targets, driver)


_SESSIONS_SQL = f"""
SELECT sessionUID FROM participants WHERE {canonical_name_sql("name")} = (
  SELECT driver FROM ({SESSION_DRIVERS_SQL}) WHERE driver IS NOT NULL GROUP BY driver ORDER BY COUNT(*) DESC, driver LIMIT 1)
  AND sessionUID IS NOT NULL"""

ERASE_DRIVER_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS target, COUNT(*) FILTER (COALESCE(sessionUID IN ({_SESSIONS_SQL}), FALSE)) AS rows_erased,
  COUNT(*) FILTER (NOT COALESCE(sessionUID IN ({_SESSIONS_SQL}), FALSE)) AS rows_left FROM ({sql})"""
    for name, sql in COMPACTED_SQL.items()
)
