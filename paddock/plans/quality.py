"""Data-quality jobs over the raw packet streams: validation with quarantine, daily counts, sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paddock.functions.dates import VALID_DAY_SQL, event_date, midnight
from paddock.schemas import PACKET_IDS, STREAMS
from paddock.session import join_path, new_run_dir
from paddock.sources.packets import read_packets

REASONS = ("wrong_packet_id", "null_session", "bad_date", "ok")
#: How packets are written as JSON: arrival times keep their microseconds.
PACKET_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def packet_reason(stream: str):
    """The first failed check of a raw row, or 'ok'. Payload NULLs are not a reason."""
    return (
        F.when(F.col("packetId").isNull() | (F.col("packetId") != PACKET_IDS[stream]), F.lit("wrong_packet_id"))
        .when(F.col("sessionUID").isNull(), F.lit("null_session"))
        .when(event_date().isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )


def validate_streams(spark: SparkSession, source_dir: str, quarantine_path: str) -> DataFrame:
    """Read every stream with its declared schema, quarantine bad rows, return counts per reason.

    Bad rows are written with their table name and reason and the full row as
    JSON (the six streams have different schemas), partitioned by table. A
    declared column missing from the files fails the read.
    """
    tagged = []
    for stream in STREAMS:
        df = read_packets(spark, source_dir, stream)
        tagged.append(
            df.select(
                F.lit(stream).alias("table_name"),
                packet_reason(stream).alias("reason"),
                F.to_json(F.struct(*df.columns), PACKET_JSON).alias("row"),
            )
        )
    rows = tagged[0]
    for t in tagged[1:]:
        rows = rows.unionByName(t)
    rows.where(F.col("reason") != "ok").write.mode("overwrite").partitionBy("table_name").parquet(quarantine_path)
    return rows.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def validate_raw_packets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of good and bad raw rows per table and reason, with bad rows quarantined."""
    path = join_path(new_run_dir(spark, "quarantine"), "raw_packets")
    return validate_streams(spark, source_dir, path)


VALIDATE_RAW_PACKETS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS table_name,
  CASE WHEN packetId IS NULL OR packetId <> {pid} THEN 'wrong_packet_id' WHEN sessionUID IS NULL THEN 'null_session'
       WHEN {VALID_DAY_SQL} IS NULL THEN 'bad_date' ELSE 'ok' END AS reason, COUNT(*) AS rows
FROM {s} GROUP BY 1, 2"""
    for s, pid in PACKET_IDS.items()
)


def content_hash(df: DataFrame) -> Column:
    """A 64-bit hash of all columns of ``df`` that also tells where NULLs are and how long arrays are.

    Spark's hash skips NULLs and runs on from one array into the next.
    """
    arrays = [f.name for f in df.schema if isinstance(f.dataType, ArrayType)]
    shape = [F.col(c).isNull() for c in df.columns]
    shape += [part for c in arrays for part in (F.size(c), F.transform(c, lambda x: x.isNull()))]
    return F.xxhash64(*df.columns, *shape)


def packet_counts_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stream and valid day: rows, sessions, repeated rows and late arrivals.

    Rows are identical if session, frame, arrival and a 64-bit hash of all
    columns agree, so only these few columns are shuffled. Each group keeps its
    multiplicity; the daily figures are sums over the groups.
    """
    parts = []
    for stream in STREAMS:
        df = read_packets(spark, source_dir, stream)
        day = F.col("event_date")
        content = content_hash(df).alias("content")
        dup = df.groupBy(event_date().alias("event_date"), "sessionUID", "frameIdentifier", "ingestTime", content).agg(
            F.count(F.lit(1)).alias("n")
        )
        late = F.to_date("ingestTime") > day
        daily = (
            dup.where(day.isNotNull())
            .groupBy("event_date")
            .agg(
                F.sum("n").alias("rows"),
                F.countDistinct("sessionUID").alias("sessions"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).alias("late_rows"),
            )
        )
        parts.append(
            daily.select(
                F.lit(stream).alias("table_name"), "event_date", F.col("rows").cast("bigint").alias("rows"), "sessions",
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                F.col("late_rows").cast("bigint").alias("late_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PACKET_COUNTS_PER_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS table_name, d AS event_date, SUM(n)::BIGINT AS rows, COUNT(DISTINCT sessionUID) AS sessions,
  (SUM(n) - COUNT(*))::BIGINT AS repeated_rows, COALESCE(SUM(n) FILTER (WHERE CAST(ingestTime AS DATE) > d), 0)::BIGINT AS late_rows
FROM (SELECT *, {VALID_DAY_SQL} AS d FROM (SELECT *, COUNT(*) AS n FROM {s} GROUP BY ALL)) t
WHERE d IS NOT NULL GROUP BY d"""
    for s in STREAMS
)


def sample_telemetry_per_session(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample of about ``fraction`` of every session's telemetry.

    Each row is kept when a hash of its content and the seed falls below the
    fraction, so the sample does not depend on partitioning or file order and
    every session is sampled at the same rate. The row with the smallest hash
    of each session is always kept, so small sessions are represented too.
    """
    tel = read_packets(spark, source_dir, "car_telemetry")
    cols = tel.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    scored = tel.withColumn("u", F.pmod(h, F.lit(1 << 30)) / float(1 << 30))
    sampled = scored.where(F.col("u") < fraction).select(*cols)
    # Sessions whose every row missed the sample still contribute their lowest-hash row.
    lowest = scored.groupBy("sessionUID").agg(F.min(F.struct("u", *cols)).alias("m"))
    extra = lowest.where(F.col("m.u") >= fraction).select(*[F.col(f"m.{c}").alias(c) for c in cols])
    return sampled.unionByName(extra)


def arrival_latency_per_day(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """How long after each event day ended its packets arrived, per stream and valid day.

    Delay is measured in hours from the midnight that ends the event day
    (negative for packets that arrived during the day). The median and 99th
    percentile come from mergeable quantile sketches (rank error at most
    1/accuracy of the day's rows); the count and maximum are exact. This
    tells how long to wait before compacting a day and how far back reloads
    must reach.
    """
    parts = []
    for stream in STREAMS:
        df = read_packets(spark, source_dir, stream).select(event_date().alias("event_date"), "ingestTime")
        parts.append(df.where(F.col("event_date").isNotNull()).select(F.lit(stream).alias("table_name"), "*"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    delay = F.timestamp_diff("MICROSECOND", midnight(F.date_add("event_date", 1)), F.col("ingestTime")) / 3.6e9
    agg = rows.withColumn("delay", delay).groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay_hours"),
    )
    return agg.select(
        "table_name", "event_date", "rows", F.col("q")[0].alias("p50_delay_hours"),
        F.col("q")[1].alias("p99_delay_hours"), "max_delay_hours",
    )
