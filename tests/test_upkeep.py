"""Merging small files: same rows, few files in order, and no loss when a merge stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import upkeep
from paddock.plans.compaction import file_layout
from paddock.session import new_run_dir
from paddock.sinks.tables import Target, read_target


@pytest.fixture
def scattered(spark):
    """Three days in five files each, repeated rows included, and one day in a single file."""
    target = Target(path=new_run_dir(spark, "scattered"))
    rows = spark.range(3000).select(
        F.pmod(F.hash("id"), F.lit(50)).cast("double").alias("sessionTime"),
        (F.col("id") % 7).alias("frameIdentifier"),
        F.lit(2024).alias("year"), F.lit(10).alias("month"), (F.col("id") % 3 + 1).cast("int").alias("day"),
    )
    rows.repartition(5).write.partitionBy("year", "month", "day").parquet(target.path)
    rows.limit(10).withColumn("day", F.lit(9)).coalesce(1).write.mode("append").partitionBy("year", "month", "day").parquet(target.path)
    return target


def counted(spark, target):
    rows = read_target(spark, target)
    return sorted(map(tuple, rows.groupBy(*sorted(rows.columns)).count().collect()))


def test_merge_keeps_rows_and_orders_files(spark, scattered):
    before = counted(spark, scattered)
    report = {r.event_date.day: (r.rows, r.files_before, r.files_after) for r in upkeep.merge_files(spark, scattered).collect()}
    assert report == {1: (1000, 5, 1), 2: (1000, 5, 1), 3: (1000, 5, 1), 9: (10, 1, 1)}
    assert counted(spark, scattered) == before
    layout = file_layout(spark, scattered).where("event_date < '2024-10-09'").collect()
    assert len(layout) == 3 and all(f.sorted and f.days == 1 for f in layout)
    files = {f.file_name for f in file_layout(spark, scattered).collect()}
    assert all(r.files_before == r.files_after == 1 for r in upkeep.merge_files(spark, scattered).collect())
    assert {f.file_name for f in file_layout(spark, scattered).collect()} == files


def test_large_days_lie_in_several_files(spark, scattered):
    before = counted(spark, scattered)
    upkeep.merge_files(spark, scattered)
    size = upkeep.day_files(spark, scattered).where("day = 1").first()["bytes"]
    upkeep.merge_files(spark, scattered, file_bytes=size * 2 // 3)
    assert upkeep.day_files(spark, scattered).where("day = 1").first()["files"] == 2
    assert counted(spark, scattered) == before


def test_a_stopped_merge_is_finished_from_its_copy(spark, scattered, monkeypatch):
    before = counted(spark, scattered)
    overwrite = upkeep.overwrite_days

    def half(out, target):
        overwrite(out.where("day = 1 AND sessionTime < 9"), target)  # as if the other rows were never published
        raise RuntimeError("stopped")

    monkeypatch.setattr(upkeep, "overwrite_days", half)
    with pytest.raises(RuntimeError):
        upkeep.merge_files(spark, scattered)
    assert counted(spark, scattered) != before
    monkeypatch.setattr(upkeep, "overwrite_days", overwrite)
    assert {r.files_after for r in upkeep.merge_files(spark, scattered).collect()} == {1}
    assert counted(spark, scattered) == before
