"""Command line: run the incremental compactions against persistent targets.

    python -m paddock compact --source /data/raw --target-root /data/compacted \\
        [--only telemetry laps ...] [--as-of 2024-11-08] [--days-per-commit 7] [--format parquet]

Each compaction resumes after the last day stored in its own target
(``<target-root>/<name>``), or writes to catalog tables named
``<database>.<name>`` with ``--database``. Without ``--as-of`` the run loads
every completed day up to yesterday. The rows written per target and day are
printed when the run ends. The session comes from ``spark-submit`` (or a
local one when run directly).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from paddock.plans.compaction import ALL_COMPACTIONS, DEFAULT_START, CompactionFailed, rows_written, run_all
from paddock.session import join_path
from paddock.sinks.tables import Target


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m paddock", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    compact = sub.add_parser("compact", help="load pending days of raw packets into compacted tables")
    compact.add_argument("--source", required=True, help="folder holding one dataset per packet stream")
    where = compact.add_mutually_exclusive_group(required=True)
    where.add_argument("--target-root", help="folder holding one target folder per compaction")
    where.add_argument("--database", help="catalog database holding one table per compaction")
    compact.add_argument("--only", nargs="*", choices=[c.name for c in ALL_COMPACTIONS], help="compactions to run")
    compact.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="run day (default: today)")
    compact.add_argument("--default-start", type=dt.date.fromisoformat, default=DEFAULT_START)
    compact.add_argument("--days-per-commit", type=int, default=None)
    compact.add_argument("--format", default="parquet", help="format of new tables, such as parquet or iceberg")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("paddock-compact").getOrCreate()
    specs = [c for c in ALL_COMPACTIONS if not args.only or c.name in args.only]
    targets = {
        c.name: (
            Target(table=f"{args.database}.{c.name}", format=args.format)
            if args.database
            else Target(path=join_path(args.target_root, c.name), format=args.format)
        )
        for c in specs
    }
    as_of = args.as_of or dt.date.today()
    status = 0
    try:
        results = run_all(spark, args.source, targets, as_of, args.default_start, specs, days_per_commit=args.days_per_commit)
    except CompactionFailed as err:
        results = err.results
        for name, exc in err.errors.items():
            print(f"{name}: failed: {exc!r}", file=sys.stderr)
        status = 1
    for row in rows_written(spark, results).orderBy("target", "event_date").collect():
        print(f"{row['target']}\t{row['event_date']}\t{row['rows_written']}")
    return status


if __name__ == "__main__":
    sys.exit(main())
