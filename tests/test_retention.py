"""New and returning drivers from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans import retention as R
from paddock.sources.packets import read_packets
from tests.conftest import assert_same_rows


def test_few_drivers_are_counted_exactly(spark, sf001):
    assert assert_same_rows(R.new_and_returning_drivers_approx(spark, sf001), R.NEW_AND_RETURNING_DRIVERS_SQL, sf001) > 0


def test_adding_days_again_changes_nothing(spark, sf0001, tmp_path):
    people, path = read_packets(spark, sf0001, "participants"), str(tmp_path / "days")
    R.store_driver_summaries(people, path)
    once = sorted(R.weekly_drivers(spark, path).collect())
    R.store_driver_summaries(people.where("month = 10").unionByName(people.where("month = 10")), path)
    assert sorted(R.weekly_drivers(spark, path).collect()) == once
    october = R.weekly_drivers(spark, path, start=dt.date(2024, 10, 7)).orderBy("week_start").first()
    assert october.week_start >= dt.date(2024, 10, 7) and october.new_drivers == october.drivers


def test_many_drivers_stay_within_the_error(spark, tmp_path):
    """Made-up drivers 0 to 59,999 in the first week and 40,000 to 99,999 in the second."""
    first = spark.range(60_000).select("id", F.lit(7).alias("day"))
    second = spark.range(40_000, 100_000).select("id", F.lit(14).alias("day"))
    people = first.unionByName(second).select(F.concat(F.lit("driver "), "id").alias("name"), F.lit(2024).alias("year"), F.lit(10).alias("month"), "day")
    R.store_driver_summaries(people, str(tmp_path / "days"))
    one, two = R.weekly_drivers(spark, str(tmp_path / "days")).orderBy("week_start").collect()
    for found, true, seen in ((one.drivers, 60_000, 60_000), (one.returning_drivers, 0, 60_000), (two.drivers, 60_000, 100_000), (two.new_drivers, 40_000, 100_000), (two.returning_drivers, 20_000, 100_000)):
        assert abs(found - true) <= 0.05 * seen
