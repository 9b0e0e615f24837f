"""Car setups recommended to each driver, learned from all sessions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.learning import driver_style_clustering, track_encoder
from paddock.plans.sessions import session_attributes, session_drivers
from paddock.plans.setups import setup_for_best_lap
from paddock.session import materialize

#: Settings that are recommended, in steps that drivers would feel; the steps also bound the number of candidates.
STEPS = {"frontWing": 5, "rearWing": 5, "brakeBias": 2}


def recommend_setups(sessions: DataFrame, num_trees: int = 60, seed: int = 23) -> DataFrame:
    """One setup per driver and track, for the weather that the track mostly has and the driver's usual style.

    ``sessions`` has ``driver``, ``track_id``, ``weather``, ``style``,
    ``lap_time_ms`` and the settings in ``STEPS``. A forest learns how far a
    session's best lap lies from what its track and driver would suggest.
    Candidates are the setups tried on the track in any weather or style;
    they are scored once per track, weather and style, not once per driver.
    ``expected_gap`` is the predicted gap of the best one: -0.01 means 1%
    quicker. Sessions that lack a value teach nothing, but their drivers get
    advice for the track all the same; ``sessions`` counts those that taught.
    A track where no session is complete is offered the setups of all tracks.
    """
    driven = materialize(sessions.select("driver", "track_id", "weather", "style", F.ln("lap_time_ms").alias("y"), *[
        (F.round(F.col(name) / step) * step).cast("double").alias(name) for name, step in STEPS.items()
    ]).dropna(subset=["driver", "track_id"]))
    rows = driven.dropna()
    on_track = F.col("y") - F.avg("y").over(Window.partitionBy("track_id"))
    rows = rows.withColumn("gap", on_track).withColumn("gap", F.col("gap") - F.avg("gap").over(Window.partitionBy("driver")))
    rows = materialize(rows)
    complete = reduce(and_, [F.col(c).isNotNull() for c in driven.columns])
    drivers = driven.groupBy("driver", "track_id").agg(F.count_if(complete).alias("sessions"))
    styles = driven.groupBy("driver").agg(F.mode("style", deterministic=True).alias("style"))
    weathers = driven.groupBy("track_id").agg(F.mode("weather", deterministic=True).alias("weather"))
    asked = drivers.join(styles, "driver").join(weathers, "track_id")
    if rows.isEmpty():
        return asked.limit(0).select("driver", "track_id", "weather", "style", *[F.lit(0.0).alias(s) for s in STEPS], F.lit(0.0).alias("expected_gap"), "sessions")
    usual = rows.agg(*[F.mode(c, deterministic=True).alias(c) for c in ("weather", "style")]).first()
    asked = asked.fillna(usual.asDict())
    model = Pipeline(stages=[
        *track_encoder(),
        OneHotEncoder(inputCols=["weather", "style"], outputCols=["weather_vec", "style_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*STEPS, "track_vec", "weather_vec", "style_vec"], outputCol="features"),
        RandomForestRegressor(numTrees=num_trees, maxDepth=8, featureSubsetStrategy="onethird", seed=seed, labelCol="gap"),
    ]).fit(rows)
    candidates = rows.select("track_id", *STEPS).distinct()
    untried = asked.select("track_id").distinct().join(candidates, "track_id", "left_anti")
    candidates = candidates.unionByName(untried.crossJoin(candidates.select(*STEPS).distinct()))
    cases = asked.select("track_id", "weather", "style").distinct().join(candidates, "track_id")
    scored = model.transform(cases).groupBy("track_id", "weather", "style").agg(F.min(F.struct("prediction", *STEPS)).alias("best"))
    return asked.join(scored, ["track_id", "weather", "style"]).select(
        "driver", "track_id", "weather", "style", *[f"best.{s}" for s in STEPS], F.col("best.prediction").alias("expected_gap"), "sessions"
    )


def setup_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend a setup to every driver on every track they have driven, from the best laps of all sessions."""
    attributes = session_attributes(spark, source_dir).select("sessionUID", "track_id", "weather")
    styles = driver_style_clustering(spark, source_dir).select("sessionUID", "style")
    best = setup_for_best_lap(spark, source_dir).where("lap_time_ms > 0")
    driven = session_drivers(spark, source_dir).join(attributes, "sessionUID")
    return recommend_setups(driven.join(best, "sessionUID", "left").join(styles, "sessionUID", "left"))
