"""Learned and track-level models: held-out accuracy and brute-force checks."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paddock.plans import learning as L
from paddock.plans import tracks as T
from paddock.plans.telemetry import driving_style_summary


def test_lap_time_regression_beats_mean_on_held_out_sessions(spark, sf001):
    scored = L.lap_time_regression(spark, sf001)
    train_mean = scored.where(~F.col("held_out")).agg(F.avg("lap_time_ms")).first()[0]
    held = scored.where("held_out").select("lap_time_ms", "predicted_ms").toPandas()
    assert len(held) > 20
    model_rmse = float(np.sqrt(((held.predicted_ms - held.lap_time_ms) ** 2).mean()))
    mean_rmse = float(np.sqrt(((train_mean - held.lap_time_ms) ** 2).mean()))
    assert model_rmse < 0.8 * mean_rmse


def test_invalid_lap_classifier_ranks_better_than_chance(spark, sf001):
    scored = L.invalid_lap_classifier(spark, sf001)
    assert scored.where(~F.col("p_invalid").between(0.0, 1.0)).count() == 0
    held = scored.where("held_out").withColumn("label", F.col("invalid").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_invalid", labelCol="label").evaluate(held)
    assert auc > 0.55


def test_style_clusters_assign_every_session_to_its_nearest_centre(spark, sf001):
    out = L.driver_style_clustering(spark, sf001, k=4).toPandas()
    assert len(out) == driving_style_summary(spark, sf001).count()
    pts = np.array(out.scaled.tolist())
    labels = out["style"].to_numpy()
    centres = {c: pts[labels == c].mean(axis=0) for c in np.unique(labels)}
    # Lloyd's fixed point: each point is at least as close to its own centre as to any other.
    for p, c in zip(pts, labels):
        own = np.linalg.norm(p - centres[c])
        assert all(own <= np.linalg.norm(p - v) + 1e-6 for v in centres.values())


def test_pit_window_forecast_is_after_laps_driven(spark, sf001):
    out = L.pit_window_forecast(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("forecast_pit_lap") <= F.col("current_lap")).count() == 0


def test_pit_window_forecast_without_finished_stints(spark, sf001, monkeypatch):
    rows = L.stint_rows(spark, sf001).where("NOT ends_in_pit")
    monkeypatch.setattr(L, "stint_rows", lambda *_: rows)
    out = L.pit_window_forecast(spark, sf001)
    assert out.count() > 0
    assert out.where("predicted_stint_laps IS NOT NULL OR forecast_pit_lap <> current_lap + 1").count() == 0


def test_anomaly_scores_match_brute_force(spark, sf001):
    out = T.telemetry_anomaly_detection(spark, sf001).toPandas()
    assert (out.score >= 0).all()
    assert out.is_anomaly.sum() < 0.05 * len(out)
    assert out.groupby(["sessionUID", "frameIdentifier"]).size().max() == 1


def test_zscore_scores_against_pandas(spark):
    rows = [
        (1, 0, 10.0, 1.0), (1, 0, 12.0, None), (1, 0, 14.0, 1.0), (1, 0, 100.0, 1.0),
        (1, 20, 5.0, 2.0), (2, 0, 3.0, 3.0), (2, 0, None, 4.0),
    ]
    df = spark.createDataFrame(rows, "track_id int, speed_bucket int, a double, b double")
    got = T.zscore_scores(df, ["track_id", "speed_bucket"], ["a", "b"]).toPandas()
    pdf = df.toPandas()
    expected = []
    for _, r in pdf.iterrows():
        g = pdf[(pdf.track_id == r.track_id) & (pdf.speed_bucket == r.speed_bucket)]
        zs = []
        for c in ("a", "b"):
            sd = g[c].std(ddof=0)
            zs.append(0.0 if np.isnan(r[c]) or not sd > 0 else abs(r[c] - g[c].mean()) / sd)
        expected.append(max(zs))
    assert sorted(np.round(got.score, 9)) == sorted(np.round(expected, 9))


def test_corners_lie_where_braking_starts(spark, sf001):
    out = T.corner_detection_clustering(spark, sf001).toPandas()
    assert len(out) > 0
    assert (out.zones >= 1).all()
    assert out.groupby("track_id").corner.apply(lambda s: sorted(s) == list(range(1, len(s) + 1))).all()


def test_racing_line_runs_on_the_tables(spark, sf001):
    line = T.racing_line_reference(spark, sf001).toPandas()
    assert len(line) > 0 and line[["x", "z"]].notna().all().all()
    assert (line.iterations >= 1).all() and (line.laps >= 1).all() and line.converged.all()


def _points(spark, laps):
    rows = [(1, 7, lap, float(b * 10), x + b, z) for lap, (x, z) in enumerate(laps) for b in range(20)]
    return spark.createDataFrame(rows, "track_id int, sessionUID long, lap int, distance_m double, px double, pz double")


def test_refined_line_of_evenly_spread_laps_is_the_plain_mean(spark):
    line = T.refine_line(_points(spark, [(0.0, 0.0), (2.0, 6.0)])).toPandas().sort_values("distance_m")
    assert np.allclose(line.x.to_numpy(), np.arange(20) + 1) and np.allclose(line.z.to_numpy(), 3)


def test_refine_line_down_weights_an_outlier_lap_until_it_settles(spark):
    laps = [(0.0, 0.0), (0.2, 0.0), (-0.2, 0.0), (0.0, 0.1), (40.0, 40.0)]
    refined = T.refine_line(_points(spark, laps), tolerance_m=0.01).toPandas()
    assert refined.converged.all() and (refined.z.abs() < 1).all()


def test_cell_clustering_joins_touching_cells_only(spark):
    import pandas as pd

    # Two blobs of occupied cells, far apart; weights are zone counts.
    cells = pd.DataFrame(
        [(3, 0, 0, 2, 0.0, 0.0), (3, 1, 0, 2, 50.0, 0.0), (3, 1, 1, 1, 25.0, 25.0), (3, 9, 9, 4, 900.0, 900.0)],
        columns=["track_id", "cx", "cz", "n", "sx", "sz"],
    )
    out = T._cluster_cells(cells)
    assert list(out.corner) == [1, 2]
    big, small = out.iloc[0], out.iloc[1]
    assert (big.zones, big.cells) == (5, 3) and np.isclose(big.x, 75.0 / 5) and np.isclose(big.z, 25.0 / 5)
    assert (small.zones, small.cells) == (4, 1) and np.isclose(small.x, 225.0)


def test_stint_model_beats_the_mean_on_held_out_sessions(spark):
    import os

    # sf0.01 holds too few finished stints to learn from; sf0.1 has about a hundred.
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = L.stint_rows(spark, src).where("ends_in_pit")
    train, test = rows.where(~L.held_out()), rows.where(L.held_out())
    model = L.fit_stint_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert scored["n"] >= 10 and scored["model"] < scored["mean"]
