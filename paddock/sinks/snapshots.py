"""Keyed tables maintained by merges, stored as dated snapshots.

Plain Parquet has no MERGE statement. A merge here reads the latest snapshot,
combines it with the incoming rows through an associative per-key reduction,
and writes the result as a new snapshot partition ``merged_through=<day>``.
A snapshot becomes visible once its write has finished and is recorded, so a
failed merge leaves the previous one in place, and the last recorded
``merged_through`` is the point a later run resumes after. With a table
format that supports MERGE (Delta, Iceberg) the same reduction can be issued
as a MERGE statement instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sinks.tables import Target, committed_through, record_commit

MARKER = "merged_through"


@dataclass(frozen=True)
class SnapshotTable:
    path: str

    def _read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as err:
            condition = err.getCondition() if hasattr(err, "getCondition") else None
            if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def last_marker(self, spark: SparkSession) -> dt.date | None:
        """The day the latest snapshot covers, or None before the first merge."""
        return committed_through(spark, Target(path=self.path))

    def latest(self, spark: SparkSession, marker=None) -> DataFrame | None:
        """Rows of the latest snapshot, or of ``marker``'s when the caller knows it (one folder read)."""
        if marker is None:
            marker = self.last_marker(spark)
        stored = self._read(spark) if marker is not None else None
        if stored is None:
            return None
        return stored.where(F.col(MARKER) == F.lit(marker)).drop(MARKER)

    def commit(self, df: DataFrame, marker: dt.date) -> None:
        """Write ``df`` as the snapshot merged through ``marker``; earlier snapshots stay.

        Each marker has its own partition folder, so the write never touches
        the snapshot it was computed from, and a repeated one replaces what a
        failed write left.
        """
        dated = df.withColumn(MARKER, F.lit(marker))
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MARKER).parquet(self.path)
        record_commit(df.sparkSession, Target(path=self.path), marker)
