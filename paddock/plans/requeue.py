"""Bringing quarantined packets without a valid event day back into the compacted tables, exactly once.

The files of the quarantine are never rewritten. Two small tables beside it say
what has left it: ``<quarantine>_requeued`` holds every corrected packet with its
day and number of copies, ``<quarantine>_reloaded`` the finished runs. A run that
stops anywhere is completed by the next one: packets that it had not yet written
are still quarantined, and days are rebuilt as a whole, so repeating that changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, event_date
from paddock.operators.ordered import asof_join
from paddock.plans.compaction import ALL_COMPACTIONS, DEFAULT_AS_OF, DEFAULT_START, run_all
from paddock.plans.quality import PACKET_JSON, packet_reason, validate_streams
from paddock.plans.reloads import _days_filter, recompute_days
from paddock.plans.stored import COMPACTED_SQL
from paddock.schemas import PACKET_IDS, RAW_SCHEMAS
from paddock.session import join_path, materialize, new_run_dir
from paddock.sinks.tables import Target, append_beside, read_beside, read_target
from paddock.sources.packets import read_packets, read_streams

QUARANTINED = "reason string, row string, table_name string"
REQUEUED = "table_name string, row string, copies long, event_date date, run long"


def requeued_packets(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every packet that has left the quarantine: its table, text, copies, corrected day and the run that took it."""
    found = read_beside(spark, Target(path=quarantine), "requeued", REQUEUED)
    return found if found is not None else spark.createDataFrame([], REQUEUED)


def quarantined_packets(spark: SparkSession, quarantine: str) -> DataFrame:
    """What is still quarantined: ``table_name``, ``reason``, ``row`` (the packet as JSON) and its ``copies``."""
    key = ["table_name", "row"]
    held = spark.read.schema(QUARANTINED).parquet(quarantine).groupBy(*key, "reason").agg(F.count(F.lit(1)).alias("held"))
    left = requeued_packets(spark, quarantine).groupBy(*key).agg(F.sum("copies").alias("left"))
    copies = F.col("held") - F.coalesce("left", F.lit(0))
    return held.join(left, key, "left").select("table_name", "reason", "row", copies.alias("copies")).where("copies > 0")


def corrected_days(spark: SparkSession, source_dir: str, stream: str, packets: DataFrame) -> DataFrame:
    """``packets`` (``row`` and ``copies``) of one stream with the ``event_date`` of their neighbour in the session.

    The neighbour is the sound packet with the greatest frame at or before
    their own, or else the first one after it; of several on one frame the
    earliest day counts. Packets of sessions without a sound packet are left out.
    """
    head = F.from_json("row", "sessionUID long, frameIdentifier long")
    lost = packets.select("row", "copies", head.alias("head")).select("row", "copies", "head.*")
    sound = (
        read_packets(spark, source_dir, stream)
        .where(packet_reason(stream) == "ok")
        .join(lost.select("sessionUID").distinct(), "sessionUID", "left_semi")
        .groupBy("sessionUID", "frameIdentifier")
        .agg(F.min(event_date()).alias("day"))
    )
    first = sound.groupBy("sessionUID").agg(F.min_by("day", "frameIdentifier").alias("first"))
    placed = asof_join(lost, sound, ["sessionUID"], "frameIdentifier", F.col("day"), "before").join(first, "sessionUID")
    return placed.select(F.lit(stream).alias("table_name"), "row", "copies", F.coalesce("before", "first").alias("event_date"))


def streams_with_requeued(spark: SparkSession, source_dir: str, streams: Iterable[str], quarantine: str) -> dict[str, DataFrame]:
    """The raw packet streams and, with their corrected days, the packets that have left the quarantine.

    Pass these frames to every later load or rebuild of the same tables, so that
    it keeps the requeued packets.
    """
    frames = read_streams(spark, source_dir, streams)
    for stream, raw in frames.items():
        back = requeued_packets(spark, quarantine).where(F.col("table_name") == stream)
        packet = F.from_json("row", RAW_SCHEMAS[stream], PACKET_JSON).alias("packet")
        each = back.select(packet, "event_date", F.explode(F.expr("array_repeat(0, CAST(copies AS INT))")))
        day = {part: getattr(F, part)("event_date") for part in ("year", "month", "day")}
        frames[stream] = raw.unionByName(each.select("packet.*", "event_date").withColumns(day).drop("event_date"))
    return frames


def _rows_per_day(spark: SparkSession, target: Target, days: list[dt.date]) -> dict[dt.date, int]:
    stored = read_target(spark, target)
    if stored is None:
        return {}
    return {row[0]: row[1] for row in stored.where(_days_filter(days)).groupBy(event_date()).count().collect()}


def requeue_packets(
    spark: SparkSession,
    source_dir: str,
    targets: dict[str, Target],
    quarantine: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_AS_OF - dt.timedelta(days=1),
) -> DataFrame:
    """Correct the quarantined packets without a valid day and rebuild their days in the compacted tables.

    Packets without a neighbour, with another fault, or whose corrected day lies
    outside [start, end] stay quarantined. Returns, per target and corrected day,
    the packets ``requeued`` (copies included) and the target's rows of that day
    before and after. After a stopped run, the next one reports its packets too.
    """
    store = Target(path=quarantine)
    finished = read_beside(spark, store, "reloaded", "run long")
    last = finished.agg(F.max("run")).first()[0] if finished is not None else None
    run = 0 if last is None else last + 1
    undated = materialize(quarantined_packets(spark, quarantine).where("reason = 'bad_date'"))
    parts = [corrected_days(spark, source_dir, stream, undated.where(F.col("table_name") == stream)) for stream in PACKET_IDS]
    corrected = reduce(DataFrame.unionByName, parts).where(F.col("event_date").between(F.lit(start), F.lit(end)))
    append_beside(corrected.withColumn("run", F.lit(run).cast("long")), store, "requeued")

    taken = requeued_packets(spark, quarantine).where(F.col("run") == run)
    per_day = taken.groupBy("table_name", "event_date").agg(F.sum("copies").alias("n")).collect()  # at most six a calendar day
    report = []
    for spec in ALL_COMPACTIONS:
        requeued: dict[dt.date, int] = {}
        for row in per_day:
            if row["table_name"] in spec.streams:
                requeued[row["event_date"]] = requeued.get(row["event_date"], 0) + row["n"]
        if requeued and spec.name in targets:
            target, days = targets[spec.name], sorted(requeued)
            before = _rows_per_day(spark, target, days)
            recompute_days(spark, spec, source_dir, target, days, streams_with_requeued(spark, source_dir, spec.streams, quarantine))
            after = _rows_per_day(spark, target, days)
            report += [(spec.name, day, requeued[day], before.get(day, 0), after.get(day, 0)) for day in days]
    if per_day:
        append_beside(spark.range(1).select(F.lit(run).cast("long").alias("run")), store, "reloaded")
    return spark.createDataFrame(report, "target string, event_date date, requeued long, rows_before long, rows_after long")


def requeue_quarantined_packets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five compacted tables, quarantine the bad packets, then bring back those whose day can be corrected."""
    root = new_run_dir(spark, "requeue")
    targets = {spec.name: Target(path=join_path(root, spec.name)) for spec in ALL_COMPACTIONS}
    run_all(spark, source_dir, targets)
    quarantine = join_path(root, "quarantine")
    validate_streams(spark, source_dir, quarantine)
    return requeue_packets(spark, source_dir, targets, quarantine)


def _placed_sql(stream: str) -> str:
    """Session, frame and corrected day ``d`` of every undated packet of a stream, in DuckDB SQL, by comparing all pairs."""
    own = f"packetId = {PACKET_IDS[stream]} AND sessionUID IS NOT NULL AND {VALID_DAY_SQL}"
    near = "MIN({'f': -o.f, 'd': o.d}) FILTER (o.f <= b.f)"
    return f"""(SELECT b.s, b.f, COALESCE(({near}).d, (MIN({{'f': o.f, 'd': o.d}})).d) AS d
  FROM (SELECT DISTINCT sessionUID AS s, frameIdentifier AS f FROM main.{stream} WHERE {own} IS NULL) b
  JOIN (SELECT sessionUID AS s, frameIdentifier AS f, {VALID_DAY_SQL} AS d FROM main.{stream} WHERE {own} IS NOT NULL) o ON o.s = b.s
  GROUP BY b.s, b.f HAVING d BETWEEN DATE '2024-09-19' AND DATE '2024-11-07')"""


def _joined_sql(stream: str, kind: str) -> str:
    return f"""main.{stream} t {kind} JOIN {_placed_sql(stream)} n
  ON t.packetId = {PACKET_IDS[stream]} AND {VALID_DAY_SQL} IS NULL AND t.sessionUID = n.s AND t.frameIdentifier = n.f"""


def _requeue_sql(name: str, streams: tuple[str, ...]) -> str:
    requeued = " UNION ALL ".join(f"SELECT n.d FROM {_joined_sql(stream, 'INNER')}" for stream in streams)
    corrected = ", ".join(
        f"""{stream} AS (SELECT t.* REPLACE (COALESCE(year(n.d), t.year) AS year, COALESCE(month(n.d), t.month) AS month,
  COALESCE(day(n.d), t.day) AS day) FROM {_joined_sql(stream, 'LEFT')})"""
        for stream in streams
    )
    rows = f"SELECT {VALID_DAY_SQL} AS d, COUNT(*) AS n FROM ({COMPACTED_SQL[name]}) GROUP BY 1"
    return f"""SELECT '{name}' AS target, r.d AS event_date, r.n AS requeued, COALESCE(b.n, 0) AS rows_before, COALESCE(a.n, 0) AS rows_after
FROM (SELECT d, COUNT(*) AS n FROM ({requeued}) GROUP BY d) r
LEFT JOIN ({rows}) b ON b.d = r.d LEFT JOIN (WITH {corrected} {rows}) a ON a.d = r.d"""


REQUEUE_QUARANTINED_PACKETS_SQL = " UNION ALL ".join(_requeue_sql(spec.name, spec.streams) for spec in ALL_COMPACTIONS)
