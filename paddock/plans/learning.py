"""Learned models over per-lap and per-session features.

Features are built with the same distributed aggregations as the analytics
jobs (one row per lap or per session), then fitted with Spark ML, which
trains on partitioned data. Models are evaluated on held-out sessions: a
session is held out when a hash of its id falls in the held-out fraction, so
the split is reproducible and never leaks laps of one session across it.
Every lap or session is scored, held out or not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import asof_join
from paddock.plans.laps import completed_laps, stints_and_pit_stops
from paddock.plans.motion import clean_motion
from paddock.plans.telemetry import driving_style_summary, lap_events, telemetry_lap_stats
from paddock.session import materialize
from paddock.sources.packets import read_packets

HELD_OUT_FRACTION = 0.2


def held_out(session: str = "sessionUID", fraction: float = HELD_OUT_FRACTION, seed: int = 7) -> Column:
    """True for sessions in the held-out share, by a stable hash of the session id."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col(session)), F.lit(1000)) < int(fraction * 1000))


def lap_start_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """First frame of every (session, lap) seen in lap packets."""
    laps = read_packets(spark, source_dir, "lap_data").where(
        F.col("sessionUID").isNotNull() & F.col("currentLapNum").isNotNull()
    )
    return laps.groupBy("sessionUID", F.col("currentLapNum").alias("lap_number")).agg(
        F.min("frameIdentifier").alias("frameIdentifier")
    )


SETUP_FEATURES = ("frontWing", "rearWing", "brakeBias", "onThrottle", "offThrottle", "fuelLoad")


def setup_at_lap_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """The setup in effect at each lap's first frame (as-of join on frames within the session)."""
    setups = read_packets(spark, source_dir, "car_setups").where(
        F.col("sessionUID").isNotNull() & F.col("frameIdentifier").isNotNull()
    )
    events = setups.groupBy("sessionUID", "frameIdentifier").agg(
        F.max(F.struct("ingestTime", *SETUP_FEATURES)).alias("s")
    )
    starts = lap_start_frames(spark, source_dir)
    joined = asof_join(starts, events, ["sessionUID"], "frameIdentifier", F.col("s"), "setup")
    return joined.select("sessionUID", "lap_number", *[F.col(f"setup.{c}").alias(c) for c in SETUP_FEATURES])


def motion_lap_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (session, lap): peak lateral g, peak wheel slip and mean vertical g from clean motion."""
    motion = clean_motion(spark, source_dir).select(
        "sessionUID", "frameIdentifier", "gForceLateral", "gForceVertical",
        F.array_max(F.slice("wheelSlip", 1, 4)).alias("slip"),
    )
    events = lap_events(read_packets(spark, source_dir, "lap_data"))
    tagged = asof_join(motion, events, ["sessionUID"], "frameIdentifier", F.struct(F.col("lap")), "__lap")
    tagged = tagged.withColumn("lap_number", F.col("__lap.lap")).where(F.col("lap_number").isNotNull())
    return tagged.groupBy("sessionUID", "lap_number").agg(
        F.max(F.abs("gForceLateral")).alias("max_lateral_g"),
        F.max("slip").alias("max_wheel_slip"),
        F.avg("gForceVertical").alias("mean_vertical_g"),
    )


TELEMETRY_FEATURES = ("samples", "max_speed", "mean_speed", "mean_throttle", "brake_share", "gear_changes")


RELATIVE_FEATURES = ("speed_ratio", "samples_ratio", "throttle_ratio")


def relative_lap_features(stats: DataFrame) -> DataFrame:
    """Each lap's pace relative to its session's typical lap (a window over one row per lap)."""
    w = Window.partitionBy("sessionUID")
    return stats.select(
        "*",
        F.try_divide(F.col("mean_speed"), F.avg("mean_speed").over(w)).alias("speed_ratio"),
        F.try_divide(F.col("samples"), F.avg("samples").over(w)).alias("samples_ratio"),
        F.try_divide(F.col("mean_throttle"), F.avg("mean_throttle").over(w)).alias("throttle_ratio"),
    )


def _fill(df: DataFrame, cols) -> DataFrame:
    return df.fillna(0.0, subset=list(cols))


def track_encoder() -> list:
    """Stages that turn any ``track_id``, unknown (-1) and NULL ones included, into a vector."""
    return [
        StringIndexer(inputCol="track_id", outputCol="track_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["track_index"], outputCols=["track_vec"], handleInvalid="keep"),
    ]


def lap_time_regression(spark: SparkSession, source_dir: str, num_trees: int = 40, seed: int = 11) -> DataFrame:
    """Predict each completed lap's time from telemetry profile, track, weather and setup.

    Trained on valid timed laps of the training sessions; every lap is
    scored and flagged ``held_out`` when its session was not used for
    training.
    """
    laps = completed_laps(spark, source_dir).select("sessionUID", "lap_number", "lap_time_ms", "invalid")
    stats = relative_lap_features(telemetry_lap_stats(spark, source_dir))
    attrs = read_packets(spark, source_dir, "session_packets").where(F.col("sessionUID").isNotNull()).groupBy(
        "sessionUID"
    ).agg(F.max("trackId").alias("track_id"), F.max("weather").alias("weather"), F.max("trackLength").alias("track_m"))
    setup = setup_at_lap_start(spark, source_dir)
    rows = (
        laps.join(stats, ["sessionUID", "lap_number"])
        .join(attrs, "sessionUID", "left")
        .join(setup, ["sessionUID", "lap_number"], "left")
    )
    # Distance over mean speed: the time the lap would take at its average pace.
    rows = rows.withColumn("pace_ms", F.try_divide(F.col("track_m") * 3600.0, F.col("mean_speed")))
    feats = [*TELEMETRY_FEATURES, *RELATIVE_FEATURES, "pace_ms", "track_m", "weather", *SETUP_FEATURES]
    rows = _fill(rows.withColumn("weather", F.col("weather").cast("double")), feats)
    rows = materialize(rows.withColumn("held_out", held_out()).withColumn("label", F.col("lap_time_ms").cast("double")))
    pipeline = Pipeline(stages=[
        *track_encoder(),
        VectorAssembler(inputCols=[*feats, "track_vec"], outputCol="features", handleInvalid="keep"),
        RandomForestRegressor(numTrees=num_trees, maxDepth=8, seed=seed, labelCol="label"),
    ])
    usable = ~F.col("held_out") & ~F.coalesce("invalid", F.lit(True)) & F.col("label").isNotNull()
    model = pipeline.fit(rows.where(usable))
    scored = model.transform(rows)
    return scored.select(
        "sessionUID", "lap_number", "track_id", "lap_time_ms", F.col("prediction").alias("predicted_ms"), "held_out"
    )


def invalid_lap_classifier(spark: SparkSession, source_dir: str, num_trees: int = 40, seed: int = 13) -> DataFrame:
    """Estimate the probability that a lap gets invalidated, from its telemetry and motion profile.

    Trained on the recorded invalid flag of the training sessions' completed
    laps; every lap is scored.
    """
    laps = completed_laps(spark, source_dir).where(F.col("invalid").isNotNull()).select(
        "sessionUID", "lap_number", "invalid"
    )
    stats = relative_lap_features(telemetry_lap_stats(spark, source_dir))
    motion = motion_lap_features(spark, source_dir)
    rows = laps.join(stats, ["sessionUID", "lap_number"]).join(motion, ["sessionUID", "lap_number"], "left")
    feats = [*TELEMETRY_FEATURES, *RELATIVE_FEATURES, "max_lateral_g", "max_wheel_slip", "mean_vertical_g"]
    rows = _fill(rows, feats).withColumn("held_out", held_out()).withColumn("label", F.col("invalid").cast("double"))
    rows = materialize(rows)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(numTrees=num_trees, maxDepth=6, seed=seed, labelCol="label"),
    ])
    model = pipeline.fit(rows.where(~F.col("held_out")))
    scored = model.transform(rows)
    return scored.select(
        "sessionUID", "lap_number", "invalid",
        vector_to_array("probability")[1].alias("p_invalid"),
        (F.col("prediction") == 1.0).alias("predicted_invalid"),
        "held_out",
    )


STYLE_FEATURES = ("full_throttle_share", "brake_share", "mean_speed", "max_speed", "gear_changes_per_minute")


def driver_style_clustering(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 5) -> DataFrame:
    """Group sessions into ``k`` driving styles by k-means on standardised style profiles."""
    profiles = driving_style_summary(spark, source_dir)
    rows = materialize(_fill(profiles.withColumn("max_speed", F.col("max_speed").cast("double")), STYLE_FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="style"),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("sessionUID", *STYLE_FEATURES, "style", vector_to_array("features").alias("scaled"))


STINT_FEATURES = ("total_laps", "stint_number", "first_lap", "fuelLoad")


def stint_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints with their track, race length and fuel load at the stint's first lap (one row per stint)."""
    stints = stints_and_pit_stops(spark, source_dir)
    attrs = read_packets(spark, source_dir, "session_packets").where(F.col("sessionUID").isNotNull()).groupBy(
        "sessionUID"
    ).agg(F.max("trackId").alias("track_id"), F.max("totalLaps").alias("total_laps"))
    setups = setup_at_lap_start(spark, source_dir).select(
        "sessionUID", F.col("lap_number").alias("first_lap"), "fuelLoad"
    )
    rows = stints.join(attrs, "sessionUID").join(setups, ["sessionUID", "first_lap"], "left").where(
        F.col("track_id").isNotNull()
    )
    return _fill(rows, STINT_FEATURES).withColumn("label", F.col("laps").cast("double"))


def fit_stint_model(train: DataFrame, num_trees: int = 40, seed: int = 17):
    """A forest predicting a stint's length in laps from track, race length, stint number, start and fuel."""
    pipeline = Pipeline(stages=[
        *track_encoder(),
        VectorAssembler(inputCols=[*STINT_FEATURES, "track_vec"], outputCol="features", handleInvalid="keep"),
        RandomForestRegressor(numTrees=num_trees, maxDepth=6, seed=seed, labelCol="label"),
    ])
    return pipeline.fit(train)


def pit_window_forecast(spark: SparkSession, source_dir: str, num_trees: int = 40, seed: int = 17) -> DataFrame:
    """Learn stint lengths before a pit stop per track, and forecast the pit lap of open stints.

    Training examples are the stints of training sessions that ended in the
    pit. Every session's last stint that has not ended in the pit gets a
    forecast pit lap: its first lap plus the predicted length, never earlier
    than the lap after the laps already driven. Without any training example
    the predicted length is NULL and the forecast is that next lap.
    """
    rows = materialize(stint_rows(spark, source_dir))
    finished = rows.where(F.col("ends_in_pit") & ~held_out())
    w = F.max("stint_number").over(Window.partitionBy("sessionUID"))
    open_stints = rows.withColumn("last_stint", F.col("stint_number") == w).where(
        F.col("last_stint") & ~F.col("ends_in_pit")
    )
    if finished.isEmpty():
        scored = open_stints.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = fit_stint_model(finished, num_trees, seed).transform(open_stints)
    forecast = F.greatest(
        F.col("last_lap") + 1, F.col("first_lap") + F.round(F.col("prediction")).cast("int") - 1
    ).cast("int")
    return scored.select(
        "sessionUID", "track_id", "stint_number", "first_lap", F.col("last_lap").alias("current_lap"),
        F.col("prediction").alias("predicted_stint_laps"), forecast.alias("forecast_pit_lap"),
    )
