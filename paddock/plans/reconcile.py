"""Comparing compacted tables with the raw packets they come from."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import event_date
from paddock.plans.compaction import ALL_COMPACTIONS, DEFAULT_AS_OF, DEFAULT_START, Compaction, load_days
from paddock.schemas import DATE_COLS
from paddock.session import join_path, new_run_dir
from paddock.sinks.tables import Target, read_committed, without_erased


def _any_of(column: str, values: set) -> Column:
    """Rows whose ``column`` holds one of ``values``, which may include None; a plain test that reaches the scan."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def row_differences(expected: DataFrame, stored: DataFrame, parts: tuple[str, ...], bounded: tuple[str, ...] = ()) -> DataFrame:
    """Whole rows that ``stored`` lost or added, as multisets: the columns, ``change`` and the number of such ``rows``.

    Both sides are first summed up per value of ``parts``: the number of rows
    and a sum of their hashes, which does not depend on their order. Only parts
    whose sums differ are compared row by row. NULL equals NULL, NaN equals NaN.
    These parts are found and kept first, so that the rows of all others are dropped
    before any shuffle. ``bounded`` names columns of ``parts`` with few values, such
    as the date parts; files and folders without the values in question aren't read again.
    """
    columns = expected.columns
    missing = F.concat(*(F.col(c).isNull().cast("string") for c in columns))  # the hash skips NULLs
    digest = F.xxhash64(missing, *columns).cast("decimal(38,0)")

    def sums(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy(*parts).agg((sign * F.count(F.lit(1))).alias("rows"), (sign * F.sum(digest)).alias("digest"))

    totals = sums(expected, 1).unionByName(sums(stored, -1)).groupBy(*parts).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
    suspect = totals.where("rows <> 0 OR digest <> 0").select(*(F.col(c).alias(f"_{c}") for c in parts))
    kept = new_run_dir(expected.sparkSession, "differing-parts")
    suspect.write.parquet(kept)
    suspect = expected.sparkSession.read.schema(suspect.schema).parquet(kept)
    if bounded:
        found = suspect.select(*(f"_{c}" for c in bounded)).distinct().collect()
        near = reduce(lambda a, b: a & b, (_any_of(c, {r[f"_{c}"] for r in found}) for c in bounded))
        expected, stored = expected.where(near), stored.where(near)
    same_part = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts))
    signed = [rows.select(*columns, F.lit(sign).alias("_sign")).join(suspect, same_part, "left_semi") for rows, sign in ((expected, -1), (stored, 1))]
    surplus = signed[0].unionByName(signed[1]).groupBy(*columns).agg(F.sum("_sign").alias("_surplus")).where("_surplus <> 0")
    change = F.when(F.col("_surplus") < 0, "lost").otherwise("added")
    return surplus.select(*columns, change.alias("change"), F.abs("_surplus").cast("long").alias("rows"))


def reconcile(spark: SparkSession, spec: Compaction, source_dir: str, target: Target, report: str, as_of: dt.date = DEFAULT_AS_OF, start: dt.date = DEFAULT_START) -> DataFrame:
    """Write every row that a compacted table lost or added since ``start`` to the folder ``report``, and return them.

    The rows to expect are those that one load up to ``as_of`` gives from the
    raw packets, without erased sessions. The compared table is only read.
    """
    expected = without_erased(load_days(spark, spec, source_dir, start, as_of - dt.timedelta(days=1)), target)
    stored = read_committed(spark, target)
    stored = expected.limit(0) if stored is None else stored.select(*expected.columns)
    differences = row_differences(expected, stored, (*DATE_COLS, "sessionUID"), DATE_COLS)
    differences.write.parquet(report)
    return spark.read.schema(differences.schema).parquet(report)


def reconcile_tables(spark: SparkSession, source_dir: str, targets: dict[str, Target], reports: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lost and added rows of several compacted tables, counted per day, session and frame; the full rows lie in ``reports``."""
    reports = reports or new_run_dir(spark, "differences")
    found = []
    for spec in ALL_COMPACTIONS:
        if spec.name in targets:
            rows = reconcile(spark, spec, source_dir, targets[spec.name], join_path(reports, spec.name), as_of)
            frame = F.col("frameIdentifier") if "frameIdentifier" in rows.columns else F.lit(None).cast("long")
            keys = F.lit(spec.name).alias("target"), event_date().alias("event_date"), F.col("sessionUID"), frame.alias("frameIdentifier"), F.col("change")
            found.append(rows.groupBy(*keys).agg(F.sum("rows").alias("rows")))
    return reduce(DataFrame.unionByName, found)
