"""Running totals of large groups, computed in parallel chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_chunk(key: Column, chunks: int) -> Column:
    """The chunk of a 64-bit hash when its range is cut into ``chunks`` equal parts, in key order."""
    return F.floor((key / F.lit(2.0**64) + 0.5) * chunks)


def total_before(rows: DataFrame, group: str, key: str, value: str, name: str, tie: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row's predecessors in its group.

    Rows of a group are ordered by the 64-bit hash ``key``, then ``tie``. The
    hash range is cut into chunks, so that one large group spreads over many
    tasks: only the totals of chunks are summed per group, and rows are sorted
    within their chunk. ``group`` must not be NULL.
    """
    chunks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_chunk", hash_chunk(F.col(key), chunks))
    earlier_chunks = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_chunk")
        .agg(F.sum(value).alias("_total"))
        .select(group, "_chunk", F.coalesce(F.sum("_total").over(earlier_chunks), F.lit(0)).alias("_start"))
    )
    earlier_rows = Window.partitionBy(group, "_chunk").orderBy(key, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
        .join(starts, [group, "_chunk"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_chunk", "_start", "_within")
    )
