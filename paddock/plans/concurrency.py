"""How many sessions run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.packets import read_packets

#: Order of events at the same moment: sessions that only touch don't overlap.
END, ASK, START = 0, 1, 2


def session_spans(telemetry: DataFrame) -> DataFrame:
    """When each session started and ended, from packets that may arrive late but never early."""
    time = F.col("sessionTime")
    finite = telemetry.where(F.col("sessionUID").isNotNull() & time.isNotNull() & ~F.isnan(time) & (F.abs(time) != float("inf")))
    seconds = F.lit(0), F.lit(0), F.lit(0), time.cast("decimal(18,6)")
    spans = finite.groupBy("sessionUID").agg(F.min(F.col("ingestTime") - F.make_dt_interval(*seconds)).alias("started_at"), F.max(F.make_dt_interval(*seconds)).alias("length"))
    return spans.select("sessionUID", "started_at", (F.col("started_at") + F.col("length")).alias("ended_at"))


def with_overlaps(spans: DataFrame) -> DataFrame:
    """Add ``running_together``: how many other spans overlap each one.

    These are the spans that started before this one ended, less those that had
    ended when it started. Both numbers come from one sweep over all starts and
    ends in time order, day by day, with the totals of earlier days (one row a
    day) added; no pair of sessions is ever built.
    """
    moments = F.array(
        *[
            F.struct(F.col(at).alias("at"), F.lit(order).alias("order"), F.lit(asks).alias("asks"))
            for at, order, asks in (("started_at", START, None), ("started_at", ASK, "ended"), ("ended_at", END, None), ("ended_at", ASK, "started"))
        ]
    )
    events = spans.select("sessionUID", F.inline(moments)).withColumn("day", F.to_date("at"))
    begun, over = (F.col("order") == START).cast("long"), (F.col("order") == END).cast("long")
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("day").agg(F.sum(begun).alias("begun"), F.sum(over).alias("over"))
    days = days.select("day", *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("begun", "over")))
    so_far = Window.partitionBy("day").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.select("*", F.sum(begun).over(so_far).alias("begun"), F.sum(over).over(so_far).alias("over")).where("asks IS NOT NULL").join(days, "day")
    answers = swept.groupBy("sessionUID").agg(
        (F.sum(F.when(F.col("asks") == "started", F.col("begun") + F.col("begun_before")).otherwise(0))
         - F.sum(F.when(F.col("asks") == "ended", F.col("over") + F.col("over_before")).otherwise(0))).alias("difference")
    )
    # A session counts itself; one without length, and others like it at that moment, were only counted as ended.
    moment = F.when(F.col("started_at") == F.col("ended_at"), F.col("started_at"))
    alike = F.when(moment.isNull(), -1).otherwise(F.count(moment).over(Window.partitionBy("started_at", "ended_at")))
    return spans.withColumn("_own", alike).join(answers, "sessionUID").select(*spans.columns, (F.col("difference") + F.col("_own")).alias("running_together"))


def sessions_running_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many other sessions ran at the same time as each session."""
    return with_overlaps(session_spans(read_packets(spark, source_dir, "car_telemetry")))


SESSIONS_RUNNING_TOGETHER_SQL = """
WITH t AS (SELECT sessionUID, ingestTime, CAST(round(sessionTime * 1000000) AS BIGINT) AS us FROM car_telemetry
           WHERE sessionUID IS NOT NULL AND isfinite(sessionTime)),
s AS (SELECT sessionUID, MIN(ingestTime - to_microseconds(us)) AS started_at,
             MIN(ingestTime - to_microseconds(us)) + to_microseconds(MAX(us)) AS ended_at FROM t GROUP BY 1)
SELECT a.*, (SELECT COUNT(*) FROM s b WHERE b.sessionUID <> a.sessionUID AND b.started_at < a.ended_at AND b.ended_at > a.started_at) AS running_together
FROM s a
"""
