"""Laws of the keyed merges: batching, repetition and order do not change the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans import merges as G
from paddock.plans.compaction import DEFAULT_AS_OF, DEFAULT_START, SESSION, load_days
from paddock.plans import sessions as S
from paddock.plans import telemetry as T
from paddock.sources.packets import read_packets


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_team_history_merges_equal_a_rebuild(spark, sf001):
    rebuilt = S.driver_team_history(spark, sf001)
    daily = G.driver_team_history_merge(spark, sf001, days_per_merge=1)
    weekly = G.driver_team_history_merge(spark, sf001, days_per_merge=7)
    assert same(daily, rebuilt) and same(weekly, rebuilt)


def test_personal_best_merge_does_not_depend_on_batching(spark, sf001):
    a = G.personal_best_merge_daily(spark, sf001, days_per_merge=1)
    b = G.personal_best_merge_daily(spark, sf001, days_per_merge=5)
    assert same(a, b)


def test_session_dimension_merge_twice_and_out_of_order(spark, sf0001):
    rows = load_days(spark, SESSION, sf0001, DEFAULT_START, DEFAULT_AS_OF - dt.timedelta(days=1))
    once = G.merge_session_dimension(None, rows)
    twice = G.merge_session_dimension(once, rows)
    late_first = rows.where(F.col("day") >= 15)
    early = rows.where(~(F.col("day") >= 15) | F.col("day").isNull())
    reversed_order = G.merge_session_dimension(G.merge_session_dimension(None, late_first), early)
    assert same(once, twice) and same(once, reversed_order)


def test_latest_frames_merge_is_order_free_and_idempotent(spark, sf0001):
    raw = read_packets(spark, sf0001, "car_telemetry").select(*T.CLEAN_COLUMNS)
    first, second = raw.where(F.col("frameIdentifier") % 2 == 0), raw.where(F.col("frameIdentifier") % 2 == 1)
    all_at_once = T.merge_latest_frames(None, raw)
    in_order = T.merge_latest_frames(T.merge_latest_frames(None, first), second)
    reverse = T.merge_latest_frames(T.merge_latest_frames(None, second), first)
    again = T.merge_latest_frames(all_at_once, raw)
    assert same(all_at_once, in_order) and same(all_at_once, reverse) and same(all_at_once, again)
