"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import join_path, new_run_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, e.g. ``documents`` (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once below the session's checkpoint folder and read them back.

    Later reads scan the files, so neither a second use nor a lost executor
    recomputes what came before.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
