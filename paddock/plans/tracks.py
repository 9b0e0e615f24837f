"""Track-level models: telemetry anomaly scores, corner locations and reference racing lines.

Each reduces samples to a table whose size is bounded by the track, not by
the data (speed buckets per track, grid cells of the track area, distance
bins along the lap) before any step that gathers a whole track.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from paddock.operators.ordered import asof_join
from paddock.plans.motion import clean_motion
from paddock.plans.sessions import session_attributes
from paddock.plans.telemetry import braking_zones, clean_telemetry
from paddock.session import checkpoint_root, materialize
from paddock.sources.packets import read_packets

ANOMALY_FEATURES = ("throttle", "brake", "engineRPM", "gear", "gForceLateral", "gForceLongitudinal")


def telemetry_anomaly_detection(
    spark: SparkSession, source_dir: str, bucket_kmh: int = 20, threshold: float = 4.0
) -> DataFrame:
    """Score each clean telemetry frame by how far it lies from typical frames of its track and speed.

    For every (track, speed bucket) the mean and standard deviation of the
    inputs and forces are computed; a frame's score is the largest absolute
    z-score over the features, and frames above ``threshold`` are flagged.
    The statistics table is bounded by tracks times speed buckets.
    """
    tel = clean_telemetry(spark, source_dir).select(
        "sessionUID", "frameIdentifier", "speed", "throttle", "brake", "engineRPM", "gear"
    )
    mot = clean_motion(spark, source_dir).select("sessionUID", "frameIdentifier", "gForceLateral", "gForceLongitudinal")
    frames = tel.join(mot, ["sessionUID", "frameIdentifier"], "left").where(F.col("speed").isNotNull())
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    rows = frames.join(tracks, "sessionUID").withColumn(
        "speed_bucket", (F.floor(F.col("speed") / bucket_kmh) * bucket_kmh).cast("int")
    )
    scored = zscore_scores(rows, ["track_id", "speed_bucket"], ANOMALY_FEATURES)
    return scored.select(
        "sessionUID", "frameIdentifier", "track_id", "speed_bucket", "speed", "score",
        (F.col("score") > threshold).alias("is_anomaly"),
    )


def zscore_scores(rows: DataFrame, key: list[str], features) -> DataFrame:
    """Add ``score``: the largest absolute z-score of the features within the row's key group.

    NULL values and features without spread in their group contribute 0.
    The per-group statistics are one row per key; the caller keeps the key
    space bounded (here tracks times speed buckets) so it can be broadcast.
    """
    stats = rows.groupBy(*key).agg(
        *[F.avg(c).alias(f"{c}_mu") for c in features],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in features],
    )
    joined = rows.join(stats, key)
    z = [F.when(F.col(f"{c}_sd") > 0, F.abs(F.col(c) - F.col(f"{c}_mu")) / F.col(f"{c}_sd")) for c in features]
    score = F.greatest(*[F.coalesce(e, F.lit(0.0)) for e in z])
    return joined.withColumn("score", score).drop(*[f"{c}_mu" for c in features], *[f"{c}_sd" for c in features])


CORNER_SCHEMA = StructType([
    StructField("track_id", IntegerType()),
    StructField("corner", IntegerType()),
    StructField("x", DoubleType()),
    StructField("z", DoubleType()),
    StructField("zones", LongType()),
    StructField("cells", IntegerType()),
])


def _cluster_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Connected groups of occupied grid cells of one track (8-neighbourhood), weighted centres."""
    track = int(cells["track_id"].iloc[0])
    coords = list(zip(cells["cx"].astype(int), cells["cz"].astype(int)))
    index = {c: i for i, c in enumerate(coords)}
    parent = list(range(len(coords)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for (x, z), i in index.items():
        for dx in (-1, 0, 1):
            for dz in (-1, 0, 1):
                j = index.get((x + dx, z + dz))
                if j is not None:
                    a, b = find(i), find(j)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    roots = np.array([find(i) for i in range(len(coords))])
    n = cells["n"].to_numpy(dtype=float)
    sx = cells["sx"].to_numpy(dtype=float)
    sz = cells["sz"].to_numpy(dtype=float)
    out = []
    for root in np.unique(roots):
        m = roots == root
        out.append((track, float(sx[m].sum() / n[m].sum()), float(sz[m].sum() / n[m].sum()), int(n[m].sum()), int(m.sum())))
    out.sort(key=lambda r: -r[3])
    return pd.DataFrame(
        [(t, i + 1, x, z, zones, k) for i, (t, x, z, zones, k) in enumerate(out)],
        columns=["track_id", "corner", "x", "z", "zones", "cells"],
    )


def corner_detection_clustering(
    spark: SparkSession, source_dir: str, cell_m: float = 25.0, min_share: float = 0.2
) -> DataFrame:
    """Locate each track's corners by clustering where braking zones start.

    Braking-zone start frames are joined to car positions and snapped to a
    grid. Cells where at least ``min_share`` of the track's sessions started
    braking are kept, and touching cells form one corner. Only the per-track
    cell table, bounded by the track's area, is gathered per track.
    """
    zones = braking_zones(spark, source_dir).select("sessionUID", F.col("start_frame").alias("frameIdentifier"))
    pos = clean_motion(spark, source_dir).select("sessionUID", "frameIdentifier", "worldPositionX", "worldPositionZ")
    starts = zones.join(pos, ["sessionUID", "frameIdentifier"]).where(
        F.col("worldPositionX").isNotNull() & F.col("worldPositionZ").isNotNull()
    )
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    starts = starts.join(tracks, "sessionUID")
    cells = starts.groupBy(
        "track_id",
        F.floor(F.col("worldPositionX") / cell_m).alias("cx"),
        F.floor(F.col("worldPositionZ") / cell_m).alias("cz"),
    ).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("sessionUID").alias("sessions"),
        F.sum("worldPositionX").alias("sx"), F.sum("worldPositionZ").alias("sz"),
    )
    per_track = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("track_sessions"))
    dense = cells.join(per_track, "track_id").where(F.col("sessions") >= F.col("track_sessions") * min_share)
    return dense.groupBy("track_id").applyInPandas(_cluster_cells, CORNER_SCHEMA)


RACING_LINE_COLUMNS = ("track_id", "distance_m", "x", "z", "laps", "iterations", "converged")


def racing_line_reference(
    spark: SparkSession,
    source_dir: str,
    bin_m: float = 10.0,
    tolerance_m: float = 1.0,
) -> DataFrame:
    """Each track's reference line: positions averaged over laps aligned by lap distance, refined until stable.

    Motion samples take the lap distance of the latest lap packet at their
    frame (as-of join) and are averaged per (lap, distance bin), so each lap
    contributes one point per bin. :func:`refine_line` then averages the laps,
    weighting unusual ones down, until no point moves more than ``tolerance_m``.
    """
    checkpoint_root(spark)
    laps = read_packets(spark, source_dir, "lap_data").where(
        F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull()
    )
    events = laps.groupBy("sessionUID", "frameIdentifier").agg(
        F.max(F.struct("ingestTime", "currentLapNum", "lapDistance")).alias("e")
    ).select("sessionUID", "frameIdentifier", F.struct("e.currentLapNum", "e.lapDistance").alias("v"))
    pos = clean_motion(spark, source_dir).select("sessionUID", "frameIdentifier", "worldPositionX", "worldPositionZ")
    pos = pos.where(F.col("worldPositionX").isNotNull() & F.col("worldPositionZ").isNotNull())
    tagged = asof_join(pos, events, ["sessionUID"], "frameIdentifier", F.col("v"), "lap")
    tagged = tagged.where(F.col("lap.currentLapNum").isNotNull() & (F.col("lap.lapDistance") >= 0))
    tracks = session_attributes(spark, source_dir).select("sessionUID", "track_id").where(F.col("track_id").isNotNull())
    points = (
        tagged.join(tracks, "sessionUID")
        .groupBy(
            "track_id", "sessionUID", F.col("lap.currentLapNum").alias("lap"),
            (F.floor(F.col("lap.lapDistance") / bin_m) * bin_m).alias("distance_m"),
        )
        .agg(F.avg("worldPositionX").alias("px"), F.avg("worldPositionZ").alias("pz"))
        .checkpoint(eager=True)
    )
    return refine_line(points, tolerance_m)


def refine_line(points: DataFrame, tolerance_m: float = 1.0) -> DataFrame:
    """The mean line of each track over its laps, with unusual laps weighted down until it is stable.

    ``points`` has (track_id, sessionUID, lap, distance_m, px, pz). Each round
    weights a lap by 1 / (1 + D / s), where D is its mean squared distance to the
    current line and s the track's median of D against the plain mean, and
    averages again. No round can raise the sum of n log(1 + D / s) over laps of
    n points, so the moves die out; a track is done when none of its points
    moves by ``tolerance_m`` or more, and later rounds leave it out.
    """
    checkpoint_root(points.sparkSession)
    key, lap = ["track_id", "distance_m"], ["track_id", "sessionUID", "lap"]

    def averaged(weighted: DataFrame) -> DataFrame:
        mean = [(F.sum(F.col("w") * F.col(p)) / F.sum("w")).alias(x) for p, x in (("px", "x"), ("pz", "z"))]
        return materialize(weighted.groupBy(*key).agg(*mean, F.count(F.lit(1)).alias("laps")))

    def squared_distances(line: DataFrame) -> DataFrame:
        away = (F.col("px") - F.col("x")) ** 2 + (F.col("pz") - F.col("z")) ** 2
        return points.join(line, key).groupBy(*lap).agg(F.avg(away).alias("away"))

    line = averaged(points.withColumn("w", F.lit(1.0)))
    scale = materialize(squared_distances(line).groupBy("track_id").agg(F.percentile_approx("away", 0.5).alias("usual")))
    done, rounds = [], 0
    while True:
        rounds += 1
        share = F.coalesce(F.try_divide("away", "usual"), F.lit(0.0))
        weights = squared_distances(line).join(scale, "track_id").select(*lap, (1 / (1 + share)).alias("w"))
        new = averaged(points.join(weights, lap))
        step = F.max(F.hypot(F.col("x") - F.col("old_x"), F.col("z") - F.col("old_z")))
        old = line.select(*key, F.col("x").alias("old_x"), F.col("z").alias("old_z"))
        moved = materialize(new.join(old, key).groupBy("track_id").agg((step >= tolerance_m).alias("moves")))
        settled = new.join(moved.filter(~F.col("moves")), "track_id", "left_semi")
        done.append(settled.select(*key, "x", "z", "laps", F.lit(rounds).alias("iterations"), F.lit(True).alias("converged")))
        if moved.filter("moves").isEmpty():
            return reduce(DataFrame.unionByName, done)
        line = materialize(new.join(moved.filter("moves"), "track_id", "left_semi"))
