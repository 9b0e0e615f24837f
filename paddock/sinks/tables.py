"""Day-partitioned compacted tables: read, append and replace days.

A target is either a folder (any file format Spark can write, Parquet by
default) or a catalog table name. Rows are written partitioned by
``year, month, day``. Before writing, rows are rebalanced by day, which lets
AQE split a heavy day over several tasks instead of one, and each task sorts
its rows so that every written file is in order (the writer keeps the order
because it only needs the day prefix).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import event_date
from paddock.schemas import DATE_COLS

#: Formats of catalog tables that are plain files; others replace partitions by themselves.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text", "hive")
#: Held while a load changes the session's overwrite mode, as several loads may share the session.
_OVERWRITE_MODE = Lock()


@dataclass(frozen=True)
class Target:
    """Where a compacted table lives: a folder path or a catalog table name."""

    path: str | None = None
    table: str | None = None
    format: str = "parquet"

    def __post_init__(self) -> None:
        if (self.path is None) == (self.table is None):
            raise ValueError("a target needs exactly one of path or table")

    @property
    def label(self) -> str:
        return self.table or self.path or ""


def _is_missing_path(err: AnalysisException) -> bool:
    """A missing folder, or one holding no data files yet (only empty commits)."""
    condition = err.getCondition() if hasattr(err, "getCondition") else None
    return condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(err)


def read_target(spark: SparkSession, target: Target, columns: Sequence[str] | None = None) -> DataFrame | None:
    """The stored rows, or None when the target does not exist yet.

    Only a missing table or folder counts as absent; any other failure to
    read it is raised, so a broken target is never taken for a first run.
    """
    if target.table is not None:
        if not spark.catalog.tableExists(target.table):
            return None
        df = spark.table(target.table)
    else:
        try:
            df = spark.read.format(target.format).load(target.path)
        except AnalysisException as err:
            if _is_missing_path(err):
                return None
            raise
    return df.select(*columns) if columns else df


def table_provider(spark: SparkSession, table: str) -> str:
    """The format that the catalog records for a table, in lower case."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return described.where("col_name = 'Provider'").first()["data_type"].lower()


def last_stored_day(spark: SparkSession, target: Target) -> dt.date | None:
    """Greatest calendar day stored in the target, comparing as dates; None if empty or missing.

    One aggregate over the date parts only; with a partitioned layout the
    scan reads no data columns.
    """
    df = read_target(spark, target)
    if df is None:
        return None
    if target.table is not None:
        listed = _last_listed_partition(spark, target.table)
        if listed is not None:
            return listed
    row = df.select(F.max(event_date()).alias("last_date")).first()
    return row["last_date"] if row else None


def beside(target: Target, name: str) -> Target:
    """A small table of its own beside a target, such as its load log."""
    if target.table is not None:
        return Target(table=f"{target.table}_{name}", format=target.format)
    return Target(path=f"{target.path.rstrip('/')}_{name}", format=target.format)


def read_beside(spark: SparkSession, target: Target, name: str, schema: str) -> DataFrame | None:
    """The small table ``name`` beside a target, or None if it was never written."""
    small = beside(target, name)
    if small.table is not None:
        return spark.table(small.table) if spark.catalog.tableExists(small.table) else None
    try:
        return spark.read.format(small.format).schema(schema).load(small.path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def append_beside(rows: DataFrame, target: Target, name: str) -> None:
    small = beside(target, name)
    writer = rows.write.format(small.format).mode("append")
    writer.saveAsTable(small.table) if small.table is not None else writer.save(small.path)


class LoadLog:
    """How far the loads of a target have finished; the last entry holds.

    ``through`` is the last day up to which every day is completely stored.
    ``rebuilding`` is the first of the days that a reload is replacing just now:
    if it is set when the next load begins, that reload died, and its days may be
    stored in part. One writer per target is assumed.
    """

    SCHEMA = "number long, through date, rebuilding date"

    def __init__(self, spark: SparkSession, target: Target):
        self.spark, self.target = spark, target
        log = read_beside(spark, target, "commits", self.SCHEMA)
        last = log.agg(F.max(F.struct(*(c.split()[0] for c in self.SCHEMA.split(", "))))).first()[0] if log is not None else None
        self.number, self.through, self.rebuilding = last or (-1, None, None)

    def record(self, through: dt.date | None, rebuilding: dt.date | None = None) -> None:
        self.number, self.through, self.rebuilding = self.number + 1, through, rebuilding
        entry = (F.lit(self.number).cast("long").alias("number"), F.lit(through).cast("date").alias("through"), F.lit(rebuilding).cast("date").alias("rebuilding"))
        append_beside(self.spark.range(1).select(*entry), self.target, "commits")
        if through is not None and self.target.table is not None and self.spark.catalog.tableExists(self.target.table):
            _limit_view(self.spark, self.target.table, through)


def _limit_view(spark: SparkSession, table: str, through: dt.date) -> None:
    """Let the view ``<table>_ready`` show the days up to ``through``.

    Formats that replace partitions by themselves publish all days of a load at once and need no view.
    """
    if table_provider(spark, table) in FILE_FORMATS:
        y, m, d = through.year, through.month, through.day
        days = f"year < {y} OR (year = {y} AND (month < {m} OR (month = {m} AND day <= {d})))"
        spark.sql(f"CREATE OR REPLACE VIEW {table}_ready AS SELECT * FROM {table} WHERE {days}")


def record_commit(spark: SparkSession, target: Target, through: dt.date) -> None:
    """Note that every day up to ``through`` is completely stored in the target."""
    LoadLog(spark, target).record(through)


def committed_through(spark: SparkSession, target: Target) -> dt.date | None:
    """The last day that a finished load has recorded, or None if the target has no log."""
    return LoadLog(spark, target).through


def read_committed(spark: SparkSession, target: Target) -> DataFrame | None:
    """The rows of completely stored days, as readers should see them.

    Days that a load is still publishing stay out of sight, so no day appears
    before the earlier ones. For catalog tables of plain files the view
    ``<table>_ready`` shows the same rows.
    """
    stored, through = read_target(spark, target), committed_through(spark, target)
    return stored if stored is None or through is None else stored.where(event_date() <= F.lit(through))


def without_erased(df: DataFrame, target: Target) -> DataFrame:
    """Leave out the sessions that were erased from the target for good."""
    erased = read_beside(df.sparkSession, target, "erased", "sessionUID long") if "sessionUID" in df.columns else None
    return df if erased is None else df.join(erased.distinct(), "sessionUID", "left_anti").select(*df.columns)


def _last_listed_partition(spark: SparkSession, table: str) -> dt.date | None:
    """Greatest day among a catalog table's listed partitions (metadata only), if it lists them.

    ``SHOW PARTITIONS`` answers from the catalog without reading data files.
    Tables whose catalog does not list partitions fall back to the aggregate.
    """
    try:
        parts = spark.sql(f"SHOW PARTITIONS {table}")
    except AnalysisException:
        return None
    spec = parts.select(F.col(parts.columns[0]).alias("p"))
    day = F.regexp_extract("p", r"year=(-?\d+)/month=(-?\d+)/day=(-?\d+)", 0)
    parsed = spec.where(day != "").select(
        F.regexp_extract("p", r"year=(-?\d+)", 1).cast("int").alias("year"),
        F.regexp_extract("p", r"month=(-?\d+)", 1).cast("int").alias("month"),
        F.regexp_extract("p", r"day=(-?\d+)", 1).cast("int").alias("day"),
    )
    row = parsed.select(F.max(event_date()).alias("d"), F.count(F.lit(1)).alias("n")).first()
    return row["d"] if row and row["n"] else None


def _prepare(df: DataFrame, sort_within: Sequence[str]) -> DataFrame:
    out = df.hint("rebalance", *DATE_COLS)
    return out.sortWithinPartitions(*DATE_COLS, *sort_within)


def append_days(
    df: DataFrame,
    target: Target,
    sort_within: Sequence[str] = (),
    partition_cols: Sequence[str] = DATE_COLS,
) -> None:
    """Append rows to the target, partitioned by day, creating it if needed.

    An existing catalog table keeps its own format and layout: rows are
    inserted in its stored column order (partition columns may come last).
    """
    out = _prepare(without_erased(df, target), sort_within)
    if target.table is not None:
        spark = df.sparkSession
        if spark.catalog.tableExists(target.table):
            stored = [f.name for f in spark.table(target.table).schema.fields]
            out.select(*stored).write.insertInto(target.table)
            return
        out.write.format(target.format).mode("append").partitionBy(*partition_cols).saveAsTable(target.table)
    else:
        out.write.format(target.format).mode("append").partitionBy(*partition_cols).save(target.path)


def replace_days(
    df: DataFrame,
    target: Target,
    sort_within: Sequence[str] = (),
    partition_cols: Sequence[str] = DATE_COLS,
) -> None:
    """Replace exactly the day partitions present in ``df``; other days stay untouched.

    Uses dynamic partition overwrite, so rerunning a day is idempotent.
    """
    if target.table is not None and not df.sparkSession.catalog.tableExists(target.table):
        append_days(df, target, sort_within, partition_cols)
    else:
        overwrite_days(_prepare(without_erased(df, target), sort_within), target, partition_cols)


def overwrite_days(out: DataFrame, target: Target, partition_cols: Sequence[str] = DATE_COLS) -> None:
    """Replace the day partitions present in ``out`` in an existing target, a file per task and day, rows in their order."""
    if target.table is not None:
        spark = out.sparkSession
        stored = [f.name for f in spark.table(target.table).schema.fields]
        rows = out.select(*stored)
        if table_provider(spark, target.table) not in FILE_FORMATS:
            rows.writeTo(target.table).overwritePartitions()
            return
        # Built-in file tables take the overwrite mode from the session, not from writer options.
        key = "spark.sql.sources.partitionOverwriteMode"
        with _OVERWRITE_MODE:
            previous = spark.conf.get(key)
            spark.conf.set(key, "dynamic")
            try:
                rows.write.insertInto(target.table, overwrite=True)
            finally:
                spark.conf.set(key, previous)
    else:
        (
            out.write.format(target.format)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy(*partition_cols)
            .save(target.path)
        )


def clear_days(spark: SparkSession, target: Target, days: Sequence[dt.date]) -> None:
    """Leave no rows in the given stored days; other days stay untouched."""
    stored = read_target(spark, target) if days else None
    if stored is None:
        return
    nothing = spark.createDataFrame([], stored.drop(*DATE_COLS).schema)
    if target.table is None:
        for day in days:
            folder = f"{target.path.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"
            nothing.write.format(target.format).mode("overwrite").save(folder)
    elif table_provider(spark, target.table) in FILE_FORMATS:
        for day in days:
            spark.sql(
                f"INSERT OVERWRITE TABLE {target.table} PARTITION (year = {day.year}, month = {day.month}, day = {day.day}) SELECT * FROM {{nothing}}",
                nothing=nothing,
            )
    else:
        spark.createDataFrame([], stored.schema).writeTo(target.table).overwrite(event_date().isin(*days))
