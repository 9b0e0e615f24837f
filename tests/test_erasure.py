"""Erasing a driver: all rows go, other rows stay, and no later load brings the sessions back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans.compaction import ALL_COMPACTIONS, LAPS, run_all, run_incremental
from paddock.plans.erasure import ERASE_DRIVER_SQL, erase_driver, erase_driver_from, sessions_of_driver
from paddock.plans.reloads import recompute_days
from paddock.sinks.tables import Target, read_target
from tests.conftest import assert_same_rows


def test_report_equals_sql(spark, sf001):
    assert_same_rows(erase_driver(spark, sf001), ERASE_DRIVER_SQL, sf001)


def test_sessions_stay_away(spark, sf0001, tmp_path):
    targets = {spec.name: Target(path=str(tmp_path / spec.name)) for spec in ALL_COMPACTIONS}
    run_all(spark, sf0001, targets, as_of=dt.date(2024, 10, 10))
    before = {name: read_target(spark, target).count() for name, target in targets.items()}
    people = spark.read.parquet(f"{sf0001}/participants.parquet").where("name IS NOT NULL")
    driver = people.join(read_target(spark, targets["laps"]), "sessionUID", "left_semi").first()["name"].replace("\0", "").strip().casefold()
    report = {r.target: (r.rows_erased, r.rows_left) for r in erase_driver_from(spark, sf0001, targets, driver).collect()}
    assert {name: sum(rows) for name, rows in report.items()} == before and report["laps"][0] > 0
    again = {r.target: (r.rows_erased, r.rows_left) for r in erase_driver_from(spark, sf0001, targets, driver).collect()}
    assert again == {name: (0, left) for name, (_, left) in report.items()}

    run_incremental(spark, LAPS, sf0001, targets["laps"])
    laps = read_target(spark, targets["laps"])
    recompute_days(spark, LAPS, sf0001, targets["laps"], [r[0] for r in laps.select(F.make_date("year", "month", "day")).distinct().collect()])
    sessions = sessions_of_driver(spark, sf0001, driver)
    whole = Target(path=str(tmp_path / "whole"))
    run_incremental(spark, LAPS, sf0001, whole)
    expected = read_target(spark, whole).join(sessions, "sessionUID", "left_anti").count()
    assert read_target(spark, targets["laps"]).count() == expected
    assert read_target(spark, targets["laps"]).join(sessions, "sessionUID", "left_semi").isEmpty()
