"""Raw packet sources.

Each packet stream is one Parquet dataset: a single file ``<stream>.parquet``
or a folder of files, optionally laid out Hive-style by ``year=/month=/day=``
(or below ``packetId=N``). Streams are read with their declared schema so that
filters and projections reach the scan, and a declared column missing from the
files is an error rather than a column of NULLs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.schemas import RAW_SCHEMAS
from paddock.session import is_packet_type_folder, table_path
from paddock.sources.footers import first_incomplete_file


class MissingColumnsError(ValueError):
    """A raw stream lacks columns its declared schema requires."""


def check_columns(declared: StructType, found: StructType, label: str) -> None:
    """Fail loudly when a declared column is missing from the files."""
    present = {f.name.lower() for f in found.fields}
    missing = [f.name for f in declared.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{label}: declared columns missing from the files: {', '.join(missing)}")


def read_packets(
    spark: SparkSession,
    source_dir: str,
    stream: str,
    *,
    validate: bool = True,
    base_path: str | None = None,
) -> DataFrame:
    """Read one raw packet stream with its declared schema.

    ``validate`` compares the declared schema with every file's own (footers
    are read, no data; once per path and process). ``base_path`` keeps partition columns that exist only
    as folder names, such as ``packetId=6``, when reading below them.
    """
    schema = RAW_SCHEMAS[stream]
    path = table_path(source_dir, stream)
    if base_path is None and is_packet_type_folder(path):
        # Keep packetId, which then exists only as the folder name.
        base_path = source_dir
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    if validate and (path, base_path) not in _VALIDATED:
        found = reader.parquet(path).schema
        check_columns(schema, found, stream)
        if not _is_local_file(path) and (incomplete := first_incomplete_file(spark, path, schema.fieldNames())):
            file, missing = incomplete
            raise MissingColumnsError(f"{stream}: declared columns missing from {file}: {', '.join(missing)}")
        _VALIDATED.add((path, base_path))
    # Partition columns (from folder names) are read last; restore the declared order.
    return reader.schema(schema).parquet(path).select(*schema.fieldNames())


def _is_local_file(path: str) -> bool:
    return "://" not in path and os.path.isfile(path)


# Paths whose files were already checked against their declared schema in this
# process; this lists every file and opens its footer, which is costly on large datasets.
_VALIDATED: set[tuple[str, str | None]] = set()


def read_streams(spark: SparkSession, source_dir: str, streams: Iterable[str], **kw) -> dict[str, DataFrame]:
    """Read several packet streams as separate frames (no union: their schemas differ)."""
    return {s: read_packets(spark, source_dir, s, **kw) for s in streams}


def stream_packets(spark: SparkSession, source_dir: str, stream: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw packet stream as a stream of landing files, with its declared schema.

    A stream held in a single ``<stream>.parquet`` file next to other streams
    is picked out of its folder with a file-name filter; a folder per stream
    is watched as a whole.
    """
    schema = RAW_SCHEMAS[stream]
    path = table_path(source_dir, stream)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
