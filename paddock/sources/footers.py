"""Columns of every file of a Parquet dataset, read from the files' footers.

Spark infers a dataset's schema from one file and fills columns that others
lack with NULLs. Here tasks open many footers each, so a single file without a
declared column is found before its NULLs spread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def _missing(columns: list[str], present: list[str], path: str) -> list[str]:
    """Those of ``columns`` that neither the file nor its folders' names (``year=2024``) hold."""
    known = {name.lower() for name in [*present, *re.findall(r"([^/=]+)=[^/]*/", path)]}
    return [name for name in columns if name.lower() not in known]


def _footer_columns(path: str) -> list[str] | None:
    """The file's top-level columns, or None if this process cannot open it."""
    try:
        store, name = FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", path), safe="/:@"))
        return pq.read_schema(name, filesystem=store).names
    except (ValueError, NotImplementedError, OSError):
        return None


def files_missing_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``path`` and ``missing`` columns of each file that lacks some of ``columns``.

    ``missing`` is NULL for files in a store that only Spark's own readers open.
    """

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(file, _footer_columns(file)) for file in frame["path"]]
            yield pd.DataFrame({"path": frame["path"], "missing": [None if names is None else _missing(columns, names, file) for file, names in found]})

    files = spark.read.format("binaryFile").load(path).select("path")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.coalesce(tasks).mapInPandas(check, "path string, missing array<string>").filter("missing IS NULL OR size(missing) > 0")


def first_incomplete_file(spark: SparkSession, path: str, columns: list[str]) -> tuple[str, list[str]] | None:
    """A file that lacks some of ``columns``, and which; None if all files are complete.

    Files that tasks cannot open are looked at by Spark's reader, one after the other.
    """
    for row in files_missing_columns(spark, path, columns).toLocalIterator():
        missing = row.missing
        if missing is None:
            missing = _missing(columns, spark.read.parquet(row.path).columns, row.path)
        if missing:
            return row.path, list(missing)
    return None
