"""Reports on compacted tables after their loads: catalog tables and stored days."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, event_date
from paddock.plans.compaction import (
    ALL_COMPACTIONS,
    COMPACT_CAR_SETUP_DAILY_SQL,
    COMPACT_LAPS_DAILY_SQL,
    COMPACT_MOTION_DAILY_SQL,
    COMPACT_SESSION_DAILY_SQL,
    COMPACT_TELEMETRY_DAILY_SQL,
    DEFAULT_AS_OF,
    run_all,
)
from paddock.sinks.tables import Target, read_committed, table_provider


def catalog_summary(spark: SparkSession, table: str) -> DataFrame:
    """One row on a compacted catalog table: format, partition columns, rows and the days it spans."""
    partitions = ",".join(c.name for c in spark.catalog.listColumns(table) if c.isPartition)
    return spark.table(table).agg(
        F.lit(table.rsplit(".", 1)[-1]).alias("table_name"),
        F.lit(table_provider(spark, table)).alias("format"),
        F.lit(partitions).alias("partition_columns"),
        F.count(F.lit(1)).alias("rows"),
        F.min(event_date()).alias("first_day"),
        F.max(event_date()).alias("last_day"),
    )


def compact_to_catalog_tables(
    spark: SparkSession,
    source_dir: str,
    database: str | None = None,
    table_format: str = "orc",
    runs: Sequence[dt.date] = (dt.date(2024, 10, 6), DEFAULT_AS_OF),
) -> DataFrame:
    """Load all five compactions into tables of a catalog database, once per day in ``runs``, and sum them up.

    The database is created if missing; without a name a new one is made. The
    first run creates the tables in ``table_format``, later ones add the days
    that have become complete.
    """
    database = database or f"compacted_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    targets = {c.name: Target(table=f"{database}.{c.name}", format=table_format) for c in ALL_COMPACTIONS}
    for as_of in runs:
        run_all(spark, source_dir, targets, as_of)
    return reduce(DataFrame.unionByName, [catalog_summary(spark, t.table) for t in targets.values()])


#: The rows of each compacted table, in DuckDB SQL.
COMPACTED_SQL = {
    "telemetry": COMPACT_TELEMETRY_DAILY_SQL,
    "laps": COMPACT_LAPS_DAILY_SQL,
    "motion": COMPACT_MOTION_DAILY_SQL,
    "car_setup": COMPACT_CAR_SETUP_DAILY_SQL,
    "session": COMPACT_SESSION_DAILY_SQL,
}

COMPACT_TO_CATALOG_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, 'orc' AS format, 'year,month,day' AS partition_columns, COUNT(*) AS rows,
  MIN({VALID_DAY_SQL}) AS first_day, MAX({VALID_DAY_SQL}) AS last_day FROM ({sql})"""
    for name, sql in COMPACTED_SQL.items()
)


def stored_days(spark: SparkSession, targets: dict[str, Target]) -> DataFrame:
    """Rows and distinct rows of every completely stored day, per target."""
    reports = []
    for name, target in targets.items():
        rows = read_committed(spark, target)
        if rows is None:
            continue
        copies = rows.groupBy(event_date().alias("event_date"), *rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_day = copies.groupBy("event_date").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        reports.append(per_day.select(F.lit(name).alias("target"), "event_date", "rows", "distinct_rows"))
    empty = spark.createDataFrame([], "target string, event_date date, rows bigint, distinct_rows bigint")
    return reduce(DataFrame.unionByName, reports, empty)


STORED_DAYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS target, {VALID_DAY_SQL} AS event_date, SUM(n)::BIGINT AS rows, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM ({sql}) GROUP BY ALL) GROUP BY 2"""
    for name, sql in COMPACTED_SQL.items()
)
