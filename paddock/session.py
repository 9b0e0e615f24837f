"""Session helpers: a local session for tests and tools, and the shared scratch area.

Jobs that must materialise intermediate tables (compaction targets built on
the fly, lineage cuts in iterative algorithms) write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
real cluster, so a lost executor never loses a written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "paddock",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    The web UI stays off. AQE is on so that shuffle partitions are coalesced
    or split at runtime, joins are demoted to broadcast only when the measured
    side is small, and skewed partitions are split.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither is set (a bare local session), a folder below the SQL
    warehouse is used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` and written scratch tables share one place.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server owns the checkpoint folder.
        sc = None
    if sc is None:
        if configured:
            return configured
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_paddock_checkpoints"
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_paddock_checkpoints"
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder; report the folder actually used.
    return sc.getCheckpointDir() or configured


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a frame reading it.

    Used where a plan reads the same expensive input twice: both reads then
    scan the checkpoint instead of recomputing its shuffles, and the lineage
    is cut, so a lost executor never forces a recomputation from the raw data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def table_path(source_dir: str, table: str) -> str:
    """Location of one raw packet table inside a source folder.

    Accepted layouts, tried in order for local folders: ``<table>.parquet``
    (file or folder), a ``<table>`` folder, and a ``packetId=<id>`` folder as
    written by a sink connector partitioning by packet type. Remote URIs use
    ``<table>.parquet``.
    """
    from paddock.schemas import PACKET_IDS

    candidates = [
        join_path(source_dir, f"{table}.parquet"),
        join_path(source_dir, table),
        join_path(source_dir, f"packetId={PACKET_IDS[table]}") if table in PACKET_IDS else None,
    ]
    if "://" not in source_dir or source_dir.startswith("file:"):
        local = source_dir[len("file:"):] if source_dir.startswith("file:") else source_dir
        for cand in candidates:
            if cand and os.path.exists(cand.replace(source_dir, local, 1)):
                return cand
    return candidates[0]


def is_packet_type_folder(path: str) -> bool:
    """True for a ``packetId=<id>`` folder, whose packet id lives only in the folder name."""
    return path.rstrip("/").rsplit("/", 1)[-1].startswith("packetId=")
