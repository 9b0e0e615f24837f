"""Session-level views across all six packet streams, and driver identity.

Per-session facts (track, type, weather, driver, counts per stream) are
reduced to one row per session with partial aggregation, so joining them to
other per-session or per-lap results is a join of small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import VALID_DAY_SQL, event_date
from paddock.functions.names import canonical_name, canonical_name_sql, with_canonical_names
from paddock.operators.ordered import time_chunk, with_previous
from paddock.schemas import STREAMS
from paddock.sources.packets import read_packets

# Short names of the streams in per-stream count columns.
STREAM_LABELS = {
    "car_telemetry": "telemetry",
    "lap_data": "lap",
    "car_motion": "motion",
    "car_setups": "setup",
    "session_packets": "session",
    "participants": "participant",
}


def session_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session: greatest trackId, sessionType and weather over its session packets."""
    packets = read_packets(spark, source_dir, "session_packets").where(F.col("sessionUID").isNotNull())
    return packets.groupBy("sessionUID").agg(
        F.max("trackId").alias("track_id"),
        F.max("sessionType").alias("session_type"),
        F.max("weather").alias("weather"),
    )


def session_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session: canonical name from its earliest participant packet with a name.

    Ties on (sessionTime, frameIdentifier) go to the least canonical name.
    """
    people = read_packets(spark, source_dir, "participants").where(
        F.col("sessionUID").isNotNull() & F.col("name").isNotNull()
    )
    named = with_canonical_names(people, "name", "driver")
    agg = named.groupBy("sessionUID").agg(F.min(F.struct("sessionTime", "frameIdentifier", "driver")).alias("f"))
    return agg.select("sessionUID", F.col("f.driver").alias("driver"))


def _stream_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = None
    for i, stream in enumerate(STREAMS):
        df = read_packets(spark, source_dir, stream).select(
            "sessionUID", event_date().alias("event_date"), F.lit(i).alias("stream")
        )
        parts = df if parts is None else parts.unionByName(df)
    return parts.where(F.col("sessionUID").isNotNull())


def session_stream_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session: first and last valid day over all streams and rows per stream (one shuffle)."""
    rows = _stream_rows(spark, source_dir)
    counts = [
        F.count(F.when(F.col("stream") == i, F.lit(1))).alias(f"{STREAM_LABELS[s]}_rows") for i, s in enumerate(STREAMS)
    ]
    return rows.groupBy("sessionUID").agg(
        F.min("event_date").alias("first_event_date"), F.max("event_date").alias("last_event_date"), *counts
    )


def session_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per session seen in any stream: days, track, type, driver and rows per stream."""
    counts = session_stream_counts(spark, source_dir)
    attrs = session_attributes(spark, source_dir)
    drivers = session_drivers(spark, source_dir)
    out = counts.join(attrs, "sessionUID", "left").join(drivers, "sessionUID", "left")
    return out.select(
        "sessionUID", "first_event_date", "last_event_date", "session_type", "track_id", "driver",
        *[f"{STREAM_LABELS[s]}_rows" for s in ("car_telemetry", "lap_data", "car_motion", "car_setups", "session_packets", "participants")],
    )


def driver_names_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw driver name with its canonical form and row count."""
    people = read_packets(spark, source_dir, "participants").where(F.col("name").isNotNull())
    counted = people.groupBy(F.col("name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_name", canonical_name("raw_name").alias("canonical_name"), "rows")


def orphan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions missing from at least one packet stream."""
    counts = session_stream_counts(spark, source_dir)
    names = {
        "car_telemetry": "has_telemetry",
        "lap_data": "has_laps",
        "car_motion": "has_motion",
        "car_setups": "has_setups",
        "session_packets": "has_session",
        "participants": "has_participants",
    }
    flags = [(F.col(f"{STREAM_LABELS[s]}_rows") > 0).alias(n) for s, n in names.items()]
    out = counts.select("sessionUID", *flags)
    missing = None
    for n in names.values():
        cond = ~F.col(n)
        missing = cond if missing is None else missing | cond
    return out.where(missing)


ORPHAN_SESSIONS_SQL = """
WITH s AS (SELECT sessionUID FROM car_telemetry UNION SELECT sessionUID FROM lap_data UNION SELECT sessionUID FROM car_motion
           UNION SELECT sessionUID FROM car_setups UNION SELECT sessionUID FROM session_packets
           UNION SELECT sessionUID FROM participants),
f AS (SELECT sessionUID,
        sessionUID IN (SELECT sessionUID FROM car_telemetry WHERE sessionUID IS NOT NULL) AS has_telemetry,
        sessionUID IN (SELECT sessionUID FROM lap_data WHERE sessionUID IS NOT NULL) AS has_laps,
        sessionUID IN (SELECT sessionUID FROM car_motion WHERE sessionUID IS NOT NULL) AS has_motion,
        sessionUID IN (SELECT sessionUID FROM car_setups WHERE sessionUID IS NOT NULL) AS has_setups,
        sessionUID IN (SELECT sessionUID FROM session_packets WHERE sessionUID IS NOT NULL) AS has_session,
        sessionUID IN (SELECT sessionUID FROM participants WHERE sessionUID IS NOT NULL) AS has_participants
      FROM s WHERE sessionUID IS NOT NULL)
SELECT * FROM f WHERE NOT (has_telemetry AND has_laps AND has_motion AND has_setups AND has_session AND has_participants)
"""


def sessions_crossing_midnight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose telemetry spans more than one valid calendar day."""
    tel = read_packets(spark, source_dir, "car_telemetry").select("sessionUID", event_date().alias("d"))
    tel = tel.where(F.col("sessionUID").isNotNull() & F.col("d").isNotNull())
    per_day = tel.groupBy("sessionUID", "d").agg(F.count(F.lit(1)).alias("n"))
    agg = per_day.groupBy("sessionUID").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count(F.lit(1)).alias("days")
    )
    return agg.where(F.col("days") >= 2)


SESSIONS_CROSSING_MIDNIGHT_SQL = f"""
SELECT sessionUID, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT d) AS days
FROM (SELECT sessionUID, {VALID_DAY_SQL} AS d FROM car_telemetry) t
WHERE sessionUID IS NOT NULL AND d IS NOT NULL GROUP BY sessionUID HAVING COUNT(DISTINCT d) >= 2
"""


def weather_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of weather within a session, in session-time order.

    Packets sharing (session, time, frame) collapse to one with the greatest
    weather; the comparison with the previous packet runs per chunk of session
    time, so a long session is spread over many tasks.
    """
    packets = read_packets(spark, source_dir, "session_packets").where(
        F.col("sessionUID").isNotNull() & F.col("weather").isNotNull()
    )
    points = packets.groupBy("sessionUID", "sessionTime", "frameIdentifier").agg(F.max("weather").alias("weather"))
    prev = with_previous(points, ["sessionUID"], ["sessionTime", "frameIdentifier"], ["weather"], time_chunk())
    changed = prev.where(F.col("prev").isNotNull() & (F.col("prev.weather") != F.col("weather")))
    return changed.select(
        "sessionUID", "sessionTime", "frameIdentifier",
        F.col("prev.weather").alias("from_weather"), F.col("weather").alias("to_weather"),
    )


WEATHER_CHANGES_SQL = """
WITH p AS (SELECT sessionUID, sessionTime, frameIdentifier, MAX(weather) AS weather FROM session_packets
           WHERE sessionUID IS NOT NULL AND weather IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, lag(weather) OVER (PARTITION BY sessionUID ORDER BY sessionTime, frameIdentifier) AS prev FROM p)
SELECT sessionUID, sessionTime, frameIdentifier, prev AS from_weather, weather AS to_weather
FROM l WHERE prev IS NOT NULL AND prev <> weather
"""


def _driver_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (canonical driver, valid day) pairs from participant packets."""
    people = read_packets(spark, source_dir, "participants").select("name", event_date().alias("event_date"))
    people = people.where(F.col("name").isNotNull() & F.col("event_date").isNotNull())
    named = with_canonical_names(people, "name", "driver").where(F.col("driver").isNotNull())
    return named.select("driver", "event_date").distinct()


def driver_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid day: distinct drivers, distinct sessions and telemetry rows."""
    drivers = _driver_days(spark, source_dir).groupBy("event_date").agg(F.count(F.lit(1)).alias("drivers"))
    sess = (
        read_packets(spark, source_dir, "session_packets")
        .select(event_date().alias("event_date"), "sessionUID")
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.countDistinct("sessionUID").alias("sessions"))
    )
    tel = (
        read_packets(spark, source_dir, "car_telemetry")
        .select(event_date().alias("event_date"))
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("telemetry_rows"))
    )
    # Days present in participants with no usable name still count as days.
    people_days = (
        read_packets(spark, source_dir, "participants")
        .select(event_date().alias("event_date"))
        .where(F.col("event_date").isNotNull())
        .distinct()
    )
    days = people_days.unionByName(sess.select("event_date")).unionByName(tel.select("event_date")).distinct()
    out = days.join(drivers, "event_date", "left").join(sess, "event_date", "left").join(tel, "event_date", "left")
    return out.select(
        "event_date",
        F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("telemetry_rows", F.lit(0)).cast("bigint").alias("telemetry_rows"),
    )


def rolling_active_drivers_7d(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """For each day, distinct drivers seen in the seven days ending that day.

    Each distinct (driver, day) pair is spread over the days it counts for,
    then counted per day; the calendar covers every day between the first
    and last active day.
    """
    pairs = _driver_days(spark, source_dir)
    spread = pairs.select("driver", F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("d"))
    bounds = pairs.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    counts = spread.groupBy("d").agg(F.countDistinct("driver").alias("active_drivers"))
    out = calendar.join(counts, calendar["event_date"] == counts["d"], "left")
    return out.select("event_date", F.coalesce("active_drivers", F.lit(0)).cast("bigint").alias("active_drivers"))


def approx_distinct_sessions_per_day(spark: SparkSession, source_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct sessions (telemetry) and drivers (participants) per valid day.

    Mergeable HLL sketches are built per task and merged per day, so the cost
    is one small sketch per day however many rows there are. Small counts are
    exact (the sketch keeps individual hashes until it fills up).
    """
    tel = read_packets(spark, source_dir, "car_telemetry").select(event_date().alias("event_date"), "sessionUID")
    tel = tel.where(F.col("event_date").isNotNull() & F.col("sessionUID").isNotNull())
    sessions = tel.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sessionUID", lg_config_k)).alias("sessions")
    )
    people = read_packets(spark, source_dir, "participants").select("name", event_date().alias("event_date"))
    people = people.where(F.col("name").isNotNull() & F.col("event_date").isNotNull())
    named = with_canonical_names(people, "name", "driver").where(F.col("driver").isNotNull())
    drivers = named.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver", lg_config_k)).alias("drivers")
    )
    out = sessions.join(drivers, "event_date", "left")
    return out.select(
        "event_date", F.col("sessions").cast("bigint").alias("sessions"),
        F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"),
    )


def driver_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slowly changing history of each driver's team: one row per stint of consecutive observed days.

    The day's team is the most frequent teamId that day (ties to the
    smallest). The window runs over one row per driver and day.
    """
    return team_stints(driver_day_teams(spark, source_dir))


def driver_day_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical driver and valid day: the most frequent teamId that day, ties to the smallest."""
    people = read_packets(spark, source_dir, "participants").select("name", "teamId", event_date().alias("event_date"))
    people = people.where(F.col("name").isNotNull() & F.col("teamId").isNotNull() & F.col("event_date").isNotNull())
    named = with_canonical_names(people, "name", "driver").where(F.col("driver").isNotNull())
    per_team = named.groupBy("driver", "event_date", "teamId").agg(F.count(F.lit(1)).alias("n"))
    return per_team.groupBy("driver", "event_date").agg(
        F.max(F.struct("n", (-F.col("teamId")).alias("neg"))).alias("top")
    ).select("driver", "event_date", (-F.col("top.neg")).alias("team_id"))


def team_stints(per_day: DataFrame) -> DataFrame:
    """Collapse (driver, event_date, team_id) rows into stints of consecutive equal teams."""
    w = Window.partitionBy("driver").orderBy("event_date")
    changed = (F.lag("team_id").over(w).isNull()) | (F.lag("team_id").over(w) != F.col("team_id"))
    marked = per_day.withColumn("new", changed.cast("int"))
    marked = marked.withColumn("stint", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stints = marked.groupBy("driver", "stint", "team_id").agg(
        F.min("event_date").alias("valid_from"), F.max("event_date").alias("valid_to")
    )
    latest = Window.partitionBy("driver")
    return stints.select(
        "driver", "team_id", "valid_from", "valid_to",
        (F.col("valid_from") == F.max("valid_from").over(latest)).alias("is_current"),
    )


# --- the same results stated in SQL (DuckDB) ---------------------------------

_CANON = canonical_name_sql("name")

DRIVER_NAMES_CANONICAL_SQL = f"""
SELECT name AS raw_name, {_CANON} AS canonical_name, COUNT(*) AS rows
FROM participants WHERE name IS NOT NULL GROUP BY name
"""

SESSION_DRIVERS_SQL = f"""
SELECT sessionUID, driver FROM (
  SELECT sessionUID, sessionTime, frameIdentifier, {_CANON} AS driver FROM participants
  WHERE sessionUID IS NOT NULL AND name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY sessionUID ORDER BY sessionTime, frameIdentifier, driver NULLS FIRST) = 1
"""

SESSION_ATTRIBUTES_SQL = """
SELECT sessionUID, MAX(trackId) AS track_id, MAX(sessionType) AS session_type, MAX(weather) AS weather
FROM session_packets WHERE sessionUID IS NOT NULL GROUP BY sessionUID
"""

SESSION_CATALOG_SQL = f"""
WITH r AS (
  SELECT sessionUID, {VALID_DAY_SQL} AS d, 'telemetry' AS s FROM car_telemetry
  UNION ALL SELECT sessionUID, {VALID_DAY_SQL}, 'lap' FROM lap_data
  UNION ALL SELECT sessionUID, {VALID_DAY_SQL}, 'motion' FROM car_motion
  UNION ALL SELECT sessionUID, {VALID_DAY_SQL}, 'setup' FROM car_setups
  UNION ALL SELECT sessionUID, {VALID_DAY_SQL}, 'session' FROM session_packets
  UNION ALL SELECT sessionUID, {VALID_DAY_SQL}, 'participant' FROM participants),
c AS (SELECT sessionUID, MIN(d) AS first_event_date, MAX(d) AS last_event_date,
        {', '.join(f"COUNT(*) FILTER (WHERE s = '{k}') AS {k}_rows" for k in ('telemetry', 'lap', 'motion', 'setup', 'session', 'participant'))}
      FROM r WHERE sessionUID IS NOT NULL GROUP BY sessionUID),
a AS ({SESSION_ATTRIBUTES_SQL}), v AS ({SESSION_DRIVERS_SQL})
SELECT c.sessionUID, first_event_date, last_event_date, a.session_type, a.track_id, v.driver,
       telemetry_rows, lap_rows, motion_rows, setup_rows, session_rows, participant_rows
FROM c LEFT JOIN a USING (sessionUID) LEFT JOIN v USING (sessionUID)
"""

_DRIVER_DAYS_SQL = f"""
SELECT DISTINCT driver, d FROM (SELECT {_CANON} AS driver, {VALID_DAY_SQL} AS d FROM participants WHERE name IS NOT NULL)
WHERE driver IS NOT NULL AND d IS NOT NULL
"""

DRIVER_ACTIVITY_DAILY_SQL = f"""
WITH drv AS (SELECT d, COUNT(*) AS n FROM ({_DRIVER_DAYS_SQL}) GROUP BY d),
ses AS (SELECT {VALID_DAY_SQL} AS d, COUNT(DISTINCT sessionUID) AS n FROM session_packets GROUP BY 1),
tel AS (SELECT {VALID_DAY_SQL} AS d, COUNT(*) AS n FROM car_telemetry GROUP BY 1),
days AS (SELECT {VALID_DAY_SQL} AS d FROM participants UNION SELECT {VALID_DAY_SQL} FROM session_packets
         UNION SELECT {VALID_DAY_SQL} FROM car_telemetry)
SELECT days.d AS event_date, COALESCE(drv.n, 0) AS drivers, COALESCE(ses.n, 0) AS sessions,
       COALESCE(tel.n, 0) AS telemetry_rows
FROM days LEFT JOIN drv USING (d) LEFT JOIN ses USING (d) LEFT JOIN tel USING (d) WHERE days.d IS NOT NULL
"""

ROLLING_ACTIVE_DRIVERS_7D_SQL = f"""
WITH v AS ({_DRIVER_DAYS_SQL}),
cal AS (SELECT CAST(unnest(range(MIN(d), MAX(d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS event_date FROM v)
SELECT cal.event_date,
       (SELECT COUNT(DISTINCT driver) FROM v WHERE v.d BETWEEN cal.event_date - 6 AND cal.event_date) AS active_drivers
FROM cal
"""

DRIVER_TEAM_HISTORY_SQL = f"""
WITH p AS (SELECT {_CANON} AS driver, teamId, {VALID_DAY_SQL} AS d FROM participants
           WHERE name IS NOT NULL AND teamId IS NOT NULL),
dt AS (SELECT driver, d, teamId, COUNT(*) AS n FROM p WHERE driver IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
day_team AS (SELECT driver, d, teamId FROM dt QUALIFY row_number() OVER (PARTITION BY driver, d ORDER BY n DESC, teamId) = 1),
m AS (SELECT *, CASE WHEN lag(teamId) OVER (PARTITION BY driver ORDER BY d) IS DISTINCT FROM teamId THEN 1 ELSE 0 END AS new
      FROM day_team),
s AS (SELECT *, SUM(new) OVER (PARTITION BY driver ORDER BY d ROWS UNBOUNDED PRECEDING) AS stint FROM m),
g AS (SELECT driver, stint, teamId AS team_id, MIN(d) AS valid_from, MAX(d) AS valid_to FROM s GROUP BY driver, stint, teamId)
SELECT driver, team_id, valid_from, valid_to, valid_from = MAX(valid_from) OVER (PARTITION BY driver) AS is_current FROM g
"""
