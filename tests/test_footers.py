"""Datasets in which single files lack a declared column."""

from __future__ import annotations

import os

import pytest

from paddock.sources import footers
from paddock.sources.packets import MissingColumnsError, read_packets


def write_days(spark, source, folder, incomplete=None):
    """Lap packets of some days in ``year=/month=/day=`` folders; ``incomplete`` names a day whose files lack the sectors."""
    laps = spark.read.parquet(f"{source}/lap_data.parquet").filter("month = 9 AND day BETWEEN 1 AND 9")
    for day in (r.day for r in laps.select("day").distinct().collect()):
        rows = laps.filter(laps.day == day).drop("year", "month", "day")
        rows = rows.drop("sector", "pitStatus") if day == incomplete else rows
        rows.repartition(3).write.parquet(f"{folder}/lap_data/year=2024/month=9/day={day}")
    return laps


def test_one_incomplete_file_of_many_is_an_error(spark, sf0001, tmp_path):
    whole, torn = f"{tmp_path}/all days", f"{tmp_path}/one day short"
    laps = write_days(spark, sf0001, whole)
    assert read_packets(spark, whole, "lap_data").count() == laps.count()
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{whole}/lap_data/year=2024/month=9"))
    write_days(spark, sf0001, torn, incomplete=last)
    with pytest.raises(MissingColumnsError, match=f"day={last}/.*pitStatus, sector|missing from the files"):
        read_packets(spark, torn, "lap_data")
    assert read_packets(spark, torn, "lap_data", validate=False).count() == laps.count()
    found = footers.files_missing_columns(spark, f"{torn}/lap_data", ["sector", "Day", "sessionUID"]).collect()
    assert found and all(f"/day={last}/" in r.path and r.missing == ["sector"] for r in found)


def test_files_that_tasks_cannot_open_are_read_by_spark(spark, sf0001, tmp_path, monkeypatch):
    spark.range(3).write.parquet(f"{tmp_path}/t")
    unopened = spark.createDataFrame([(f"{tmp_path}/t", None)], "path string, missing array<string>")
    monkeypatch.setattr(footers, "files_missing_columns", lambda *_: unopened)
    assert footers.first_incomplete_file(spark, f"{tmp_path}/t", ["id"]) is None
    assert footers.first_incomplete_file(spark, f"{tmp_path}/t", ["id", "other"]) == (f"{tmp_path}/t", ["other"])
    assert footers._footer_columns("viewfs://cluster/t.parquet") is None
