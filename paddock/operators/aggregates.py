"""Per-key reductions and the join of two per-key aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agg_max_per_key(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the independent maximum of each column, keeping its name.

    Each column is reduced on its own, so the result may match no input row;
    NULLs are ignored (NULL only when all are NULL).
    """
    return df.groupBy(*key).agg(*[F.max(c).alias(c) for c in columns])


def agg_first_per_key(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Per key, the values of its earliest row by ``order``, taken together, NULLs kept.

    Ties on ``order`` (or no order at all) are broken by the values
    themselves, so the pick is deterministic.
    """
    fields = [*order, *values]
    agg = df.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("__first"))
    return agg.select(*key, *[F.col(f"__first.{c}").alias(c) for c in values])


def join_on_keys(left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared key columns, which appear once and first.

    Both sides are usually aggregates on the same key, so they arrive
    hash-partitioned alike and the sort-merge join adds no shuffle. No
    broadcast hint: both sides grow with the number of sessions; AQE may
    still broadcast a side whose measured size is small.
    """
    return left.join(right, list(key), how)
