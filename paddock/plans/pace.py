"""Where laps gain and lose time, and how drivers compare who never met on a track."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.laps import (
    BEST_LAP_PER_SESSION_SQL,
    COMPLETED_LAPS_SQL,
    completed_laps,
    counting_laps,
    personal_best_per_driver_track,
)
from paddock.session import materialize
from paddock.sources.packets import read_packets


def lap_delta_to_best(spark: SparkSession, source_dir: str, step_m: int = 100) -> DataFrame:
    """Time of every timed lap at every ``step_m`` metres, and its gap to the session's best lap there.

    A lap's time at a distance lies on the line between the first packet that
    reached the distance and the last one before it. The start and the finish
    count as packets. Each packet yields the distances it was first to reach,
    so packets are shuffled once, by lap.
    """
    laps = completed_laps(spark, source_dir)
    best = counting_laps(laps).groupBy("sessionUID").agg(F.min(F.struct("lap_time_ms", "lap_number")).alias("best"))
    lengths = read_packets(spark, source_dir, "session_packets").groupBy("sessionUID").agg(F.max("trackLength").alias("track_m"))
    timed = materialize(
        laps.where("lap_time_ms > 0 AND pit IS NOT NULL")  # pit is NULL for laps without packets
        .join(best.where("best.lap_time_ms > 0"), "sessionUID")
        .join(lengths.where("track_m IS NOT NULL"), "sessionUID")
        .select("sessionUID", "lap_number", "lap_time_ms", "track_m", (F.col("lap_number") == F.col("best.lap_number")).alias("is_best"))
    )
    packets = read_packets(spark, source_dir, "lap_data").select(
        "sessionUID", F.col("currentLapNum").alias("lap_number"), F.col("currentLapTimeInMS").alias("ms"), F.col("lapDistance").alias("m")
    )
    packets = packets.where((F.col("ms") > 0) & (F.col("m") > 0) & (F.col("m") < float("inf")))
    ends = timed.select(
        "sessionUID", "lap_number",
        F.inline(F.array(
            F.struct(F.lit(0).cast("bigint").alias("ms"), F.lit(0.0).alias("m")),
            F.struct(F.col("lap_time_ms").alias("ms"), F.col("track_m").cast("double").alias("m")),
        )),
    )
    lap = Window.partitionBy("sessionUID", "lap_number")
    points = packets.unionByName(ends).join(timed, ["sessionUID", "lap_number"])
    reached = F.max("m").over(lap.orderBy("ms", "m").rowsBetween(Window.unboundedPreceding, -1))
    before = F.max(F.struct("ms", "m")).over(lap.orderBy("ms").rangeBetween(Window.unboundedPreceding, -1))
    first = (F.floor(F.col("reached") / step_m) + 1) * step_m
    last = F.floor(F.least("m", "track_m") / step_m) * step_m
    crossed = (
        points.withColumn("reached", reached)
        .withColumn("before", before)
        .where(last >= first)
        .withColumn("distance_m", F.explode(F.sequence(first.cast("int"), last.cast("int"), F.lit(step_m))))
    )
    share = (F.col("distance_m") - F.col("before.m")) / (F.col("m") - F.col("before.m"))
    times = crossed.withColumn("lap_ms", F.col("before.ms") + (F.col("ms") - F.col("before.ms")) * share)
    best_ms = F.max(F.when(F.col("is_best"), F.col("lap_ms"))).over(Window.partitionBy("sessionUID", "distance_m"))
    return times.withColumn("best_ms", best_ms).select(
        "sessionUID", "lap_number", "distance_m", "lap_ms", "best_ms", (F.col("lap_ms") - F.col("best_ms")).alias("delta_ms")
    )


LAP_DELTA_TO_BEST_SQL = f"""
WITH l AS ({COMPLETED_LAPS_SQL}), b AS ({BEST_LAP_PER_SESSION_SQL}),
packets AS (SELECT sessionUID, currentLapNum AS lap_number, currentLapTimeInMS AS ms, lapDistance AS m FROM lap_data),
t AS (SELECT l.sessionUID, l.lap_number, l.lap_time_ms, track_m, b.lap_number AS best_number
      FROM l JOIN b ON b.sessionUID = l.sessionUID AND b.lap_time_ms > 0
      JOIN (SELECT sessionUID, MAX(trackLength) AS track_m FROM session_packets GROUP BY 1) s ON s.sessionUID = l.sessionUID
      WHERE l.lap_time_ms > 0 AND track_m IS NOT NULL
        AND EXISTS (FROM packets p WHERE p.sessionUID = l.sessionUID AND p.lap_number = l.lap_number)),
p AS (SELECT * FROM packets WHERE ms > 0 AND m > 0 AND isfinite(m)
      UNION ALL SELECT sessionUID, lap_number, 0, 0 FROM t
      UNION ALL SELECT sessionUID, lap_number, lap_time_ms, track_m FROM t),
d AS (SELECT *, unnest(range(100, track_m + 1, 100)) AS distance_m FROM t),
a AS (SELECT d.sessionUID, d.lap_number, best_number, distance_m, MIN(p.ms) AS ms, arg_min(p.m, (p.ms, p.m)) AS m
      FROM d JOIN p ON p.sessionUID = d.sessionUID AND p.lap_number = d.lap_number AND p.m >= distance_m GROUP BY ALL),
x AS (SELECT a.*, MAX(p.ms) AS ms0, arg_max(p.m, (p.ms, p.m)) AS m0
      FROM a JOIN p ON p.sessionUID = a.sessionUID AND p.lap_number = a.lap_number AND p.ms < a.ms GROUP BY ALL),
y AS (SELECT *, ms0 + (ms - ms0) * (distance_m - m0) / (m - m0) AS lap_ms FROM x)
SELECT y.sessionUID, y.lap_number, CAST(y.distance_m AS INTEGER) AS distance_m, y.lap_ms, z.lap_ms AS best_ms, y.lap_ms - z.lap_ms AS delta_ms
FROM y JOIN y AS z ON z.sessionUID = y.sessionUID AND z.distance_m = y.distance_m AND z.lap_number = y.best_number
"""


def track_effects(shared: np.ndarray, drivers: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group and effect of each track, from the least-squares equations left once driver effects are eliminated.

    ``shared[i, j]`` sums 1 / (number of tracks) over the drivers of both
    tracks, ``drivers`` counts each track's drivers, and ``gaps`` sums how far
    they are above their own mean there. Tracks are of one group if drivers
    link them; each group's first track has effect 0.
    """
    group, effect = np.full(len(drivers), -1), np.zeros(len(drivers))
    for first in range(len(drivers)):
        if group[first] >= 0:
            continue
        members = np.arange(len(drivers)) == first
        while (grown := (shared[members] > 0).any(axis=0)).sum() > members.sum():
            members = grown
        group[members] = first
        rest = np.flatnonzero(members)[1:]
        effect[rest] = np.linalg.solve(np.diag(drivers[rest]) - shared[np.ix_(rest, rest)], gaps[rest])
    return group, effect


def driver_pace(bests: DataFrame) -> DataFrame:
    """Pace of each driver relative to all drivers that a chain of shared tracks links to them.

    ``bests`` has one ``best_lap_ms`` above 0 per ``driver`` and ``track_id``.
    Its logarithm is split into a driver and a track effect by least squares.
    Drivers are aggregated away first, so what is solved directly is as small
    as the game's list of tracks, whatever the number of drivers.
    """
    spark = bests.sparkSession
    bests = materialize(bests.select("driver", "track_id", F.ln("best_lap_ms").alias("y")))
    per_driver = bests.groupBy("driver").agg(F.collect_list(F.struct("track_id", "y")).alias("of"), F.avg("y").alias("mean"))
    pairs = per_driver.select("*", F.explode("of").alias("a")).select("*", F.explode("of.track_id").alias("b"))
    sums = pairs.groupBy(F.col("a.track_id").alias("a"), "b").agg(
        F.sum(1 / F.size("of")).alias("shared"), F.count(F.lit(1)).alias("drivers"), F.sum(F.col("a.y") - F.col("mean")).alias("gap")
    ).toPandas()
    tracks = np.unique(sums["a"])
    row, column = np.searchsorted(tracks, sums["a"]), np.searchsorted(tracks, sums["b"])
    shared = np.zeros((len(tracks), len(tracks)))
    shared[row, column] = sums["shared"]
    own = sums[row == column].sort_values("a")
    group, effect = track_effects(shared, own["drivers"].to_numpy(float), own["gap"].to_numpy())
    solved = spark.createDataFrame(
        list(zip(tracks.tolist(), group.tolist(), effect.tolist(), strict=True)), "track_id int, track_group int, track_effect double"
    )
    drivers = bests.join(solved, "track_id").groupBy("track_group", "driver").agg(
        F.count(F.lit(1)).alias("tracks"), F.avg(F.col("y") - F.col("track_effect")).alias("effect")
    )
    groups = drivers.groupBy("track_group").agg(F.min("driver").alias("group_name"), F.avg("effect").alias("average"))
    return drivers.join(groups, "track_group").select(
        "driver", "group_name", "tracks", F.exp(F.col("effect") - F.col("average")).alias("pace")
    )


def driver_pace_across_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's pace over all personal bests, with the tracks' own speed taken out."""
    return driver_pace(personal_best_per_driver_track(spark, source_dir).where("best_lap_ms > 0"))
