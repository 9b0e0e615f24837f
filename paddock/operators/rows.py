"""Row-level operators: projection, ordering, deduplication and version picking.

All of them are declarative, so Catalyst prunes columns and pushes filters to
the scan. Deduplication is an aggregation keyed by the distinct columns;
Spark normalises -0.0 to 0.0 and all NaNs to one NaN in grouping keys, so
they compare equal, and NULL equals NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in list order; a missing column is an error."""
    return df.select(*[F.col(c) for c in columns])


def sort_by_session_time(df: DataFrame, tie_breakers: Sequence[str] = ("frameIdentifier",)) -> DataFrame:
    """Globally order rows by day, then sessionTime (NULLs first), then tie-breakers."""
    keys = [F.col(c).asc_nulls_first() for c in ("year", "month", "day", "sessionTime", *tie_breakers)]
    return df.orderBy(*keys)


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key: the one with the least ``order`` values (NULL lowest).

    The order columns of that row are returned alongside the key. Runs as an
    aggregation with partial (map-side) combining, so a key repeated millions
    of times shuffles once per partition, not once per row.
    """
    keep = list(keep) if keep is not None else list(df.columns)
    agg = df.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("__first"))
    out = agg.select(*key, *[F.col(f"__first.{c}").alias(c) for c in order])
    return out.select(*keep)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` (NULL lowest).

    ``values`` are appended to the ordering as final tie-breakers, so the
    choice never depends on arrival or partitioning.
    """
    fields = list(dict.fromkeys([*order, *values]))
    agg = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__last"))
    return agg.select(*key, *[F.col(f"__last.{c}").alias(c) for c in values if c not in key])
