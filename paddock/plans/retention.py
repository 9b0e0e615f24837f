"""New and returning drivers, from one small stored summary per day.

Each day's drivers are kept as a theta sketch: a sample of hashes that unites
with others and can be subtracted. It is exact up to 16,384 drivers, and its
size is bounded beyond that (128 kB), with an error of about 1%. Any range of days
is answered from the sketches alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, event_date
from paddock.functions.names import canonical_name_sql, with_canonical_names
from paddock.session import join_path, new_run_dir
from paddock.sources.packets import read_packets

#: Power of two of the hashes that a sketch keeps.
SKETCH_SIZE = 14
SUMMARIES = "drivers binary, event_date date"


def store_driver_summaries(participants: DataFrame, path: str) -> None:
    """Store one summary per valid day of ``participants``; days stored before are replaced, other days stay.

    Adding a day again, or a day with repeated rows, gives the same summary.
    """
    seen = participants.select(event_date().alias("event_date"), "name").where("event_date IS NOT NULL").distinct()
    named = with_canonical_names(seen).where("driver IS NOT NULL")
    days = named.groupBy("event_date").agg(F.theta_sketch_agg("driver", SKETCH_SIZE).alias("drivers"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def weekly_drivers(spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per week (from Monday) with a driver: distinct ``drivers``, and how many of them are new or returning.

    A driver is new in a week if no earlier day of [start, end] has them. Reads
    the stored summaries only.
    """
    days = spark.read.schema(SUMMARIES).parquet(path)
    if start is not None:
        days = days.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        days = days.where(F.col("event_date") <= F.lit(end))
    weeks = days.groupBy(F.trunc("event_date", "week").alias("week_start")).agg(F.theta_union_agg("drivers", SKETCH_SIZE).alias("week"))
    # One row a week: the calendar bounds this window.
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    both = weeks.withColumn("before", F.theta_union_agg("week", SKETCH_SIZE).over(earlier))
    drivers = F.theta_sketch_estimate("week")
    new = F.least(drivers, F.theta_sketch_estimate(F.theta_difference("week", "before")))
    return both.select("week_start", drivers.alias("drivers"), new.alias("new_drivers"), (drivers - new).alias("returning_drivers"))


def new_and_returning_drivers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise every day's drivers, then count new and returning ones per week from the summaries."""
    path = join_path(new_run_dir(spark, "driver-summaries"), "days")
    store_driver_summaries(read_packets(spark, source_dir, "participants"), path)
    return weekly_drivers(spark, path)


#: The exact counts.
NEW_AND_RETURNING_DRIVERS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT {canonical_name_sql("name")} AS driver, date_trunc('week', {VALID_DAY_SQL})::DATE AS week_start FROM participants
  WHERE {VALID_DAY_SQL} IS NOT NULL AND {canonical_name_sql("name")} IS NOT NULL),
firsts AS (SELECT *, MIN(week_start) OVER (PARTITION BY driver) AS first_week FROM seen)
SELECT week_start, COUNT(*) AS drivers, COUNT(*) FILTER (week_start = first_week) AS new_drivers,
  COUNT(*) FILTER (week_start > first_week) AS returning_drivers
FROM firsts GROUP BY week_start
"""
