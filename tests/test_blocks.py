"""Each building block over whole raw tables against a DuckDB statement of its result."""

from __future__ import annotations

import pytest

from paddock.plans import blocks as B
from paddock.plans.compaction import COMPACT_LAPS_DAILY_SQL
from tests.conftest import assert_same_rows

CASES = [
    (B.scan_packet_parquet, B.SCAN_PACKET_PARQUET_SQL),
    (B.scan_multi_source, B.SCAN_MULTI_SOURCE_SQL),
    (B.scan_catalog_table, B.SCAN_CATALOG_TABLE_SQL),
    (B.sink_partitioned_append, B.SINK_PARTITIONED_APPEND_SQL),
    (B.project_columns, B.PROJECT_COLUMNS_SQL),
    (B.filter_by_date, B.FILTER_BY_DATE_SQL),
    (B.join_session_participant, B.JOIN_SESSION_PARTICIPANT_SQL),
    (B.agg_max_per_key, B.AGG_MAX_PER_KEY_SQL),
    (B.agg_first_per_key, B.AGG_FIRST_PER_KEY_SQL),
    (B.agg_max_date, B.AGG_MAX_DATE_SQL),
    (B.dedup_by_subset, B.DEDUP_BY_SUBSET_SQL),
    (B.sort_by_session_time, B.SORT_BY_SESSION_TIME_SQL),
    (B.flatten_array, B.FLATTEN_ARRAY_SQL),
    (B.filter_pending_days, B.FILTER_PENDING_DAYS_SQL),
    (B.incremental_load, COMPACT_LAPS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_sort_is_in_session_time_order(spark, sf0001):
    rows = B.sort_by_session_time(spark, sf0001).collect()
    keys = [tuple(-1 if v is None else v for v in (r["year"], r["month"], r["day"], r["sessionTime"])) for r in rows]
    assert keys == sorted(keys)
