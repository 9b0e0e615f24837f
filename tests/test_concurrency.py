"""Sessions that run at the same time, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from paddock.plans.concurrency import SESSIONS_RUNNING_TOGETHER_SQL, sessions_running_together, with_overlaps
from tests.conftest import assert_same_rows


def test_all_sessions(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(sessions_running_together(spark, folder), SESSIONS_RUNNING_TOGETHER_SQL, folder)


def test_touching_empty_and_midnight_spans(spark):
    rng, midnight = random.Random(3), dt.datetime(2024, 9, 29)
    spans = []
    for i in range(80):
        start = midnight + dt.timedelta(hours=rng.randrange(-30, 30))
        spans.append((i, start, start + dt.timedelta(hours=rng.choice([0, 0, 1, 2, 30]))))
    got = with_overlaps(spark.createDataFrame(spans, "sessionUID long, started_at timestamp_ntz, ended_at timestamp_ntz")).collect()
    want = {i: sum(j != i and s < end and e > start for j, s, e in spans) for i, start, end in spans}
    assert {r.sessionUID: r.running_together for r in got} == want
