"""Merging the small files that frequent loads leave in compacted tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import event_date
from paddock.schemas import DATE_COLS
from paddock.session import materialize, new_run_dir
from paddock.sinks.tables import Target, overwrite_days, read_target

#: Days smaller than this lie in one file after a merge, others in files of about this size.
FILE_BYTES = 128 * 1024 * 1024


def day_files(spark: SparkSession, target: Target, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Per stored day: rows, data files that hold any, their bytes, and how many take less than half of ``file_bytes``."""
    stored = read_target(spark, target)
    files = stored.groupBy(*DATE_COLS, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("size")
    )
    return files.groupBy(*DATE_COLS).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.count_if(F.col("size") < file_bytes / 2).alias("small"),
    )


def _write_merged(spark: SparkSession, copy: str, target: Target, sort_within: Sequence[str], file_bytes: int) -> None:
    """Replace the days in ``copy`` by the same rows in as few files as their size allows.

    Each future file is one shuffle partition, addressed by its number.
    """
    source = Target(path=copy)
    so_far = Window.orderBy(*DATE_COLS).rowsBetween(Window.unboundedPreceding, -1)  # a row per day
    days = materialize(
        day_files(spark, source)
        .withColumn("_files", F.when(F.col("bytes") < file_bytes, 1).otherwise(F.greatest(F.lit(2), F.floor(F.col("bytes") / file_bytes))).cast("int"))
        .select(*DATE_COLS, "_files", F.coalesce(F.sum("_files").over(so_far), F.lit(0)).alias("_first"))
    )
    total = days.agg(F.sum("_files")).first()[0]
    rows = read_target(spark, source)
    number = F.col("_first") + F.pmod(F.xxhash64(*[c for c in rows.columns if c not in DATE_COLS]), F.col("_files"))
    placed = rows.join(days, list(DATE_COLS)).withColumn("_file", number.cast("int")).repartitionById(total, "_file")
    overwrite_days(placed.select(*rows.columns).sortWithinPartitions(*DATE_COLS, *sort_within), target)


def merge_files(
    spark: SparkSession, target: Target, sort_within: Sequence[str] = ("sessionTime", "frameIdentifier"), file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Rewrite the days of a compacted table that lie in needlessly many files; report files before and after.

    The days are first copied to the shared checkpoint folder, and the copy is
    noted in a log beside the target. A merge that stops while it replaces
    days is finished from that copy by the next one, so no row is lost or
    doubled; nothing else may write these days in between. Days that are
    stored well stay untouched.
    """
    log = Target(table=f"{target.table}_merges") if target.table else Target(path=f"{target.path.rstrip('/')}_merges")

    def note(copy: str, finished: bool) -> None:
        row = spark.range(1).select(F.lit(copy).alias("copy"), F.lit(finished).alias("finished")).write.mode("append")
        row.saveAsTable(log.table) if log.table else row.parquet(log.path)

    def merge(copy: str) -> None:
        _write_merged(spark, copy, target, sort_within, file_bytes)
        note(copy, True)

    noted = read_target(spark, log)
    if noted is not None:
        for row in noted.groupBy("copy").agg(F.bool_or("finished").alias("finished")).where("NOT finished").collect():
            merge(row["copy"])
    before = materialize(day_files(spark, target, file_bytes))
    large = F.col("bytes") >= file_bytes
    scattered = before.where((~large & (F.col("files") > 1)) | (large & ((F.col("files") == 1) | (F.col("small") > 1))))
    if not scattered.isEmpty():
        copy = new_run_dir(spark, "days-to-merge")
        stored = read_target(spark, target)
        stored.join(scattered.select(*DATE_COLS), list(DATE_COLS), "left_semi").write.partitionBy(*DATE_COLS).parquet(copy)
        note(copy, False)
        merge(copy)
    after = day_files(spark, target, file_bytes).select(*DATE_COLS, "rows", F.col("files").alias("files_after"))
    return after.join(before.select(*DATE_COLS, F.col("files").alias("files_before")), list(DATE_COLS)).select(
        event_date().alias("event_date"), "rows", "files_before", "files_after"
    )
