"""paddock: Spark jobs that compact and analyse racing-game telemetry packets.

The raw input is six packet streams (motion, session, laps, participants, car
setups, car telemetry), each landed as Parquet by a message-sink connector.
The library turns them into day-partitioned compacted tables with an
incremental loader, and offers per-session, per-lap and per-track analytics,
data-quality reports, streaming variants and a few learned models on top.

Every job is a plain ``DataFrame -> DataFrame`` composition of built-in Spark
operators; Python runs inside tasks only for small per-row helpers.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
