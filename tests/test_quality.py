"""Sampling and validation side effects."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans import quality as Q
from paddock.schemas import STREAMS
from paddock.sources.packets import read_packets


def test_sample_is_reproducible_stratified_and_covers_every_session(spark, sf001):
    a = Q.sample_telemetry_per_session(spark, sf001)
    b = Q.sample_telemetry_per_session(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    tel = read_packets(spark, sf001, "car_telemetry")
    sessions = tel.select("sessionUID").distinct().count()
    assert a.select("sessionUID").distinct().count() == sessions
    per = a.groupBy("sessionUID").count().join(tel.groupBy("sessionUID").agg(F.count(F.lit(1)).alias("total")), "sessionUID")
    big = per.where(F.col("total") >= 500)
    pooled = big.agg((F.sum("count") / F.sum("total")).alias("f"), F.max(F.col("count") / F.col("total")).alias("m")).first()
    assert big.count() > 0 and 0.005 <= pooled["f"] <= 0.02 and pooled["m"] <= 0.05
    # Every sampled row is a real row of the table.
    assert a.exceptAll(tel).count() == 0


def test_quarantine_holds_exactly_the_rows_that_are_not_ok(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "quarantine")
    counts = Q.validate_streams(spark, sf001, path)
    bad = counts.where(F.col("reason") != "ok").groupBy("table_name", "reason").agg(F.sum("rows").alias("n"))
    stored = spark.read.parquet(path).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    assert bad.exceptAll(stored).count() == 0 and stored.exceptAll(bad).count() == 0
    per_table = counts.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()
    for r in per_table:
        assert r["n"] == read_packets(spark, sf001, r["table_name"]).count()


def test_rows_that_differ_in_the_place_of_a_null_are_not_repeated(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for stream in STREAMS:
        row = read_packets(spark, sf0001, stream).where("year IS NOT NULL AND sessionUID IS NOT NULL").limit(1)
        if stream == "car_telemetry":
            half, none = F.lit(0.5), F.lit(None).cast("double")
            pairs = [(half, none), (none, half), (none, half)]
            row = reduce(DataFrame.unionByName, [row.withColumns({"throttle": a, "brake": b}) for a, b in pairs])
        row.write.parquet(os.path.join(folder, f"{stream}.parquet"))
    counts = {r.table_name: (r.rows, r.repeated_rows) for r in Q.packet_counts_per_day(spark, folder).collect()}
    assert counts["car_telemetry"] == (3, 1)


def test_content_hash_tells_shapes_of_arrays_apart(spark):
    rows = [([0.5, None], [1.0]), ([None, 0.5], [1.0]), ([0.5], [1.0]), ([0.5, 1.0], []), ([0.5, 1.0], None), (None, [0.5, 1.0])]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    assert df.select(Q.content_hash(df).alias("h")).distinct().count() == len(rows)
