"""Date functions over the stored (year, month, day) parts of a packet.

The packet's event day is sent as three integer columns and is never derived
from a timestamp. These helpers turn the parts into a calendar date without
ever raising: a NULL part or an impossible day (day 0, 31 September) gives
NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# The same valid-day rule as a DuckDB expression, for SQL statements of job results.
VALID_DAY_SQL = "TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_string(c: str | Column) -> Column:
    """Cast a column to text."""
    return _col(c).cast("string")


def date_text(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """Unpadded 'y-m-d' text of the parts, e.g. '2024-9-5'; NULL if any part is NULL."""
    return F.concat(to_string(year), F.lit("-"), to_string(month), F.lit("-"), to_string(day))


def date_from_parts(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """Calendar date of the parts, or NULL when a part is NULL or the day does not exist.

    The parts are zero-padded to ISO text and parsed with ``try_cast``, so an
    impossible day is NULL rather than an error under ANSI mode, and days
    compare as dates rather than as text.
    """
    iso = F.concat(
        F.lpad(to_string(year), 4, "0"),
        F.lit("-"),
        F.lpad(to_string(month), 2, "0"),
        F.lit("-"),
        F.lpad(to_string(day), 2, "0"),
    )
    plausible = (
        _col(year).between(1, 9999)
        & _col(month).between(1, 12)
        & _col(day).between(1, 31)
    )
    return F.when(plausible, iso.try_cast("date"))


def event_date() -> Column:
    """The packet's valid event day from its stored parts (NULL if none)."""
    return date_from_parts("year", "month", "day")


def day_equals(day: dt.date) -> Column:
    """Rows whose three stored date parts equal the given day; a NULL part drops the row.

    Plain equalities on the stored columns, so Parquet row groups and
    Hive-style ``year=/month=/day=`` folders are pruned.
    """
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def day_range(start: dt.date, end: dt.date) -> Column:
    """Rows whose valid event day lies in [start, end], both inclusive.

    Besides the exact test on the computed date, plain bounds on the stored
    parts are added, which the reader can push into the scan (row-group
    statistics and partition folders); they never change the result.
    """
    exact = event_date().between(F.lit(start), F.lit(end))
    bounds = F.col("year").between(start.year, end.year)
    if start.year == end.year:
        bounds = bounds & F.col("month").between(start.month, end.month)
        if start.month == end.month:
            bounds = bounds & F.col("day").between(start.day, end.day)
    return bounds & exact


def midnight(day: Column) -> Column:
    """Start of a calendar day as a timestamp without time zone."""
    return day.cast("timestamp_ntz")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp-without-time-zone literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_day(value: str | dt.date) -> dt.date:
    """Accept an ISO 'YYYY-MM-DD' string or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
