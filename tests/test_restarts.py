"""Loads and streams that stop at a bad moment, and data that comes late."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from paddock.functions.dates import event_date
from paddock.plans.blocks import sink_partitioned_append
from paddock.plans.compaction import DEFAULT_AS_OF, LAPS, TELEMETRY, load_days, run_incremental
from paddock.plans.learning import lap_time_regression
from paddock.plans.reloads import _days_filter, recompute_days, reload_and_append, reload_late_days
from paddock.sinks.snapshots import MARKER, SnapshotTable
from paddock.sinks.tables import Target, last_stored_day, read_committed, record_commit, replace_days
from paddock.sources.packets import read_packets


def rows_by_day(spark, target):
    return sorted(map(tuple, spark.read.parquet(target.path).groupBy("year", "month", "day").count().collect()))


@pytest.mark.parametrize("earlier", [None, dt.date(2024, 9, 15)])
def test_a_batch_published_in_part_is_loaded_again(spark, sf0001, tmp_path, monkeypatch, earlier):
    whole, torn = (Target(path=str(tmp_path / name)) for name in ("whole", "torn"))
    run_incremental(spark, LAPS, sf0001, whole)
    if earlier:
        run_incremental(spark, LAPS, sf0001, torn, as_of=earlier)

    def publish_some_days(df, target, sort_within=()):
        replace_days(df.where("day % 3 = 0"), target, sort_within)
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="executor lost"):
        patched.setattr("paddock.plans.compaction.replace_days", publish_some_days)
        run_incremental(spark, LAPS, sf0001, torn)
    assert last_stored_day(spark, torn) > dt.date(2024, 10, 20)
    run_incremental(spark, LAPS, sf0001, torn)
    assert rows_by_day(spark, torn) == rows_by_day(spark, whole)


def test_day_filters_of_reloads_reach_the_scan(spark, sf0001):
    days = [dt.date(2024, 9, 20), dt.date(2024, 9, 22)]
    raw = read_packets(spark, sf0001, "lap_data").where(_days_filter(days))
    pushed = raw._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert all(f"EqualTo({part}," in pushed for part in ("year", "month", "day"))
    assert {r[0] for r in raw.select("day").distinct().collect()} <= {20, 22}


def test_lap_times_on_unknown_tracks_are_predicted(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "session_packets.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    packets = spark.read.parquet(f"{sf0001}/session_packets.parquet")
    packets.withColumn("trackId", F.when(F.col("sessionUID") % 2 == 0, -1).otherwise(F.col("trackId"))).write.parquet(str(tmp_path / "session_packets.parquet"))
    scored = lap_time_regression(spark, str(tmp_path))
    assert scored.where("track_id = -1 AND predicted_ms > 0").count() > 0


def test_snapshots_are_unseen_until_their_write_has_finished(spark, tmp_path):
    table, first, second = SnapshotTable(str(tmp_path / "best")), dt.date(2024, 9, 20), dt.date(2024, 9, 21)
    table.commit(spark.createDataFrame([(1, "a")], "k int, v string"), first)
    spark.createDataFrame([(9, "torn")], "k int, v string").write.parquet(f"{table.path}/{MARKER}={second}")
    assert table.last_marker(spark) == first
    assert list(map(tuple, table.latest(spark).collect())) == [(1, "a")]
    table.commit(spark.createDataFrame([(1, "b")], "k int, v string"), second)
    assert list(map(tuple, table.latest(spark).collect())) == [(1, "b")]


def test_days_beyond_the_last_finished_batch_can_be_hidden(spark, sf0001, tmp_path):
    target = Target(path=str(tmp_path / "laps"))
    record_commit(spark, target, dt.date(2024, 9, 25))
    replace_days(load_days(spark, LAPS, sf0001, dt.date(2024, 9, 19), dt.date(2024, 10, 5)), target)
    assert last_stored_day(spark, target) > dt.date(2024, 9, 25)
    assert read_committed(spark, target).agg(F.max(F.make_date("year", "month", "day"))).first()[0] <= dt.date(2024, 9, 25)


def test_a_dropped_table_is_rebuilt_completely_though_its_first_rebuild_dies(spark, sf0001, tmp_path, monkeypatch):
    whole, dropped = (Target(path=str(tmp_path / name)) for name in ("whole", "dropped"))
    run_incremental(spark, LAPS, sf0001, whole)
    run_incremental(spark, LAPS, sf0001, dropped)
    shutil.rmtree(dropped.path)  # its load log stays

    def publish_some_days(df, target, sort_within=()):
        replace_days(df.where("day % 3 = 0"), target, sort_within)
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="executor lost"):
        patched.setattr("paddock.plans.compaction.replace_days", publish_some_days)
        run_incremental(spark, LAPS, sf0001, dropped)
    run_incremental(spark, LAPS, sf0001, dropped)
    assert rows_by_day(spark, dropped) == rows_by_day(spark, whole)


@pytest.mark.parametrize("next_run", ["reload", "nightly"])
def test_days_of_a_reload_that_dies_are_loaded_again(spark, sf0001, tmp_path, monkeypatch, next_run):
    whole, torn = (Target(path=str(tmp_path / name)) for name in ("whole", "torn"))
    frames = {"lap_data": read_packets(spark, sf0001, "lap_data")}
    run_incremental(spark, LAPS, sf0001, whole)
    run_incremental(spark, LAPS, sf0001, torn, as_of=dt.date(2024, 10, 6))

    def publish_some_days(df, target, sort_within=()):
        replace_days(df.where("day % 3 = 0 AND lap_data_half"), target, sort_within)
        raise RuntimeError("executor lost")

    def halved(df, target, sort_within=()):
        publish_some_days(df.withColumn("lap_data_half", F.col("frameIdentifier") % 2 == 0), target, sort_within)

    since = dt.datetime(2024, 9, 20)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="executor lost"):
        patched.setattr("paddock.plans.reloads.replace_days", halved)
        reload_and_append(spark, LAPS, frames, torn, DEFAULT_AS_OF, since)
    if next_run == "reload":
        reload_and_append(spark, LAPS, frames, torn, DEFAULT_AS_OF, since)
    else:
        run_incremental(spark, LAPS, sf0001, torn)
    assert rows_by_day(spark, torn) == rows_by_day(spark, whole)


def test_nightly_reloads_open_only_the_days_they_rebuild(spark, sf0001, tmp_path, monkeypatch):
    """The added rows are invented: repeated ones, and some without a day, a session, or an arrival time."""
    raw = read_packets(spark, sf0001, "car_telemetry").where("month = 9")
    few = raw.where("frameIdentifier % 5 = 0")
    odd = [few, few.withColumn("day", F.lit(None).cast("int")), few.withColumn("day", F.lit(31)), few.withColumn("ingestTime", F.lit(None).cast("timestamp_ntz"))]
    odd += [few.withColumns({"speed": F.lit(None).cast("int"), "ingestTime": F.lit(f"{day} 00:00:00").cast("timestamp_ntz")}) for day in ("2024-09-27", "2024-09-29", "9999-12-31")]
    for rows in odd:
        raw = raw.unionByName(rows)
    raw.write.parquet(str(tmp_path / "car_telemetry.parquet"))
    first, last, opened = dt.date(2024, 9, 24), dt.date(2024, 9, 29), []

    def noted(df, target, sort_within=()):
        by_day = re.findall(r"PartitionFilters: \[[^\]]*day", df._jdf.queryExecution().executedPlan().toString())
        opened.append(len(by_day) == 1 and not any("car_telemetry.parquet" in file for file in df.inputFiles()))
        replace_days(df, target, sort_within)

    with monkeypatch.context() as patched:
        patched.setattr("paddock.plans.reloads.replace_days", noted)
        got = reload_late_days(spark, str(tmp_path), first, last)
    assert len(opened) > 2 and all(opened)
    rows = read_packets(spark, str(tmp_path), "car_telemetry").where(F.col("ingestTime") < F.lit("2024-09-29").cast("timestamp_ntz"))
    want = load_days(spark, TELEMETRY, "", dt.date(2024, 9, 19), dt.date(2024, 9, 28), {"car_telemetry": rows})
    assert got.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


@pytest.mark.parametrize("catalog", [False, True])
def test_readers_never_see_a_day_before_the_earlier_ones(spark, sf0001, tmp_path, monkeypatch, catalog):
    target = Target(table="ordered_laps") if catalog else Target(path=str(tmp_path / "laps"))
    seen = []

    def days():
        if catalog and not spark.catalog.tableExists("ordered_laps_ready"):
            return []
        rows = spark.table("ordered_laps_ready") if catalog else read_committed(spark, target)
        return sorted(r[0] for r in rows.select(F.make_date("year", "month", "day")).distinct().collect()) if rows is not None else []

    def latest_days_first(df, target, sort_within=()):
        replace_days(df.where("day > 15"), target, sort_within)
        seen.append(days())
        replace_days(df, target, sort_within)

    monkeypatch.setattr("paddock.plans.compaction.replace_days", latest_days_first)
    run_incremental(spark, LAPS, sf0001, target, as_of=dt.date(2024, 10, 20), days_per_commit=10)
    everything = days()
    assert len(seen) > 2 and everything
    assert all(part == everything[: len(part)] for part in seen) and seen[0] == []


def test_a_named_day_without_raw_rows_is_emptied(spark, sf0001, tmp_path):
    raw = read_packets(spark, sf0001, "lap_data")
    for target in (Target(path=str(tmp_path / "laps")), Target(table="emptied_laps")):
        run_incremental(spark, LAPS, sf0001, target, frames={"lap_data": raw})
        before = read_committed(spark, target).groupBy("year", "month", "day").count().collect()
        gone = before[0]
        day = dt.date(gone.year, gone.month, gone.day)
        recompute_days(spark, LAPS, sf0001, target, [day], {"lap_data": raw.where(event_date() != F.lit(day))})
        after = read_committed(spark, target).groupBy("year", "month", "day").count().collect()
        assert sorted(map(tuple, after)) == sorted(map(tuple, before[1:]))


def test_days_of_any_year_are_stored(spark, sf0001, tmp_path):
    old = read_packets(spark, sf0001, "car_telemetry").limit(3).withColumn("year", F.lit(1969)).withColumn("month", F.lit(7)).withColumn("day", F.lit(20))
    old.write.parquet(str(tmp_path / "car_telemetry.parquet"))
    assert sink_partitioned_append(spark, str(tmp_path)).count() == 3
