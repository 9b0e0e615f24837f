"""Quarantined packets without a valid day come back exactly once, whatever stops the run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans import requeue as R
from paddock.plans.compaction import DEFAULT_AS_OF, DEFAULT_START, LAPS, load_days, run_all
from paddock.plans.quality import validate_streams
from paddock.schemas import STREAMS
from paddock.sinks.tables import Target, read_target
from paddock.sources.packets import read_packets
from tests.conftest import assert_same_rows


def test_report_equals_sql(spark, sf001):
    assert assert_same_rows(R.requeue_quarantined_packets(spark, sf001), R.REQUEUE_QUARANTINED_PACKETS_SQL, sf001) > 0


def test_neighbours(spark, sf0001, tmp_path):
    """Made-up packets of one session: before the first sound frame, on a tie, between two frames, and in a session of its own."""
    lap = read_packets(spark, sf0001, "lap_data").where("sessionUID IS NOT NULL").limit(1)
    places = [(1, 10, 5), (1, 20, 7), (1, 20, 6), (1, 30, 8), (1, 4, None), (1, 20, None), (1, 29, None), (1, 29, None), (2, 1, None)]
    rows = spark.createDataFrame(places, "s long, f long, d int")
    columns = {"sessionUID": F.col("s"), "frameIdentifier": F.col("f"), "year": F.lit(2024), "month": F.lit(10), "day": F.col("d"), "packetId": F.lit(2)}
    lap.crossJoin(rows).withColumns(columns).drop("s", "f", "d").write.parquet(str(tmp_path / "lap_data.parquet"))
    lost = spark.createDataFrame([(f'{{"sessionUID":{s},"frameIdentifier":{f}}}', 1) for s, f, d in places if d is None], "row string, copies long")
    days = R.corrected_days(spark, str(tmp_path), "lap_data", lost.distinct()).select("row", F.day("event_date")).collect()
    assert {row: day for row, day in days} == {f'{{"sessionUID":1,"frameIdentifier":{f}}}': day for f, day in ((4, 5), (20, 6), (29, 6))}


def test_a_stopped_run_is_completed_once(spark, sf001, tmp_path, monkeypatch):
    targets = {"laps": Target(path=str(tmp_path / "laps"))}
    quarantine = str(tmp_path / "quarantine")
    run_all(spark, sf001, targets, specs=(LAPS,))
    validate_streams(spark, sf001, quarantine)
    held = R.quarantined_packets(spark, quarantine).agg(F.sum("copies")).first()[0]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(R, "recompute_days", stop)
        R.requeue_packets(spark, sf001, targets, quarantine)
    report = R.requeue_packets(spark, sf001, targets, quarantine).collect()
    assert report and all(row.rows_after == row.rows_before + row.requeued for row in report)

    frames = R.streams_with_requeued(spark, sf001, LAPS.streams, quarantine)
    whole = load_days(spark, LAPS, sf001, DEFAULT_START, DEFAULT_AS_OF - dt.timedelta(days=1), frames)
    stored = read_target(spark, targets["laps"]).select(*LAPS.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    left = R.quarantined_packets(spark, quarantine).agg(F.sum("copies")).first()[0]
    assert left + R.requeued_packets(spark, quarantine).agg(F.sum("copies")).first()[0] == held

    before = stored.count()
    assert R.requeue_packets(spark, sf001, targets, quarantine).collect() == []
    assert read_target(spark, targets["laps"]).count() == before


def test_packets_keep_their_values(spark, sf001, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    validate_streams(spark, sf001, quarantine)
    R.requeue_packets(spark, sf001, {}, quarantine)
    for stream, corrected in R.streams_with_requeued(spark, sf001, STREAMS, quarantine).items():
        raw = read_packets(spark, sf001, stream)
        back = corrected.exceptAll(raw).drop("year", "month", "day")
        requeued = R.requeued_packets(spark, quarantine).where(F.col("table_name") == stream).agg(F.sum("copies")).first()[0]
        assert back.count() == (requeued or 0) and back.exceptAll(raw.drop("year", "month", "day")).isEmpty(), stream
