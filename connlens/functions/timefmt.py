"""Time conversions and display forms, as Spark column expressions.

All forms assume the session zone is UTC (``connlens.session.ensure_utc``);
millisecond forms truncate, never round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connlens.config import (
    HEADER_TIME_FORMAT,
    ISO_MILLIS_FORMAT,
    REPORT_STAMP_FORMAT,
    TIME_LABEL_FORMAT,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Holds epoch seconds beyond the latest instant that a timestamp can name.
EPOCH_DECIMAL = "decimal(26,6)"


def _instant(seconds: Column) -> Column:
    """The instant of decimal seconds; NULL beyond the range of timestamps."""
    return F.timestamp_micros((seconds * F.lit(1_000_000)).try_cast("bigint"))


def epoch_text_to_timestamp(text) -> Column:
    """Epoch seconds written as text (up to six decimals) to an exact instant.

    Parsed through a decimal so no microsecond is lost to a double.
    """
    return _instant(_col(text).try_cast(EPOCH_DECIMAL))


def epoch_double_to_timestamp(seconds) -> Column:
    """Epoch seconds held in a DOUBLE to the instant rounded to the microsecond.

    The double is first turned into a decimal (shortest decimal form,
    rounded half-up at six places), which gives back the written value for
    any time that was written with at most six decimals.
    """
    return _instant(_col(seconds).try_cast(EPOCH_DECIMAL))


def time_label(ts) -> Column:
    """Report label: time of day with milliseconds, then month/day (no year)."""
    return F.date_format(_col(ts), TIME_LABEL_FORMAT)


def iso_millis(ts) -> Column:
    """ISO 8601 in UTC with milliseconds and a ``Z`` suffix."""
    return F.date_format(_col(ts), ISO_MILLIS_FORMAT)


def epoch_millis(ts) -> Column:
    """Whole milliseconds since 1970-01-01 00:00 UTC (truncated)."""
    return F.unix_millis(_col(ts))


def report_stamp(as_of=None) -> Column:
    """When a report was made, to the second: ``yyyy/MM/dd HH:mm:ss``.

    ``as_of`` may be a timestamp/ISO string (fixed stamp, reproducible) or
    None for the query's current time.
    """
    t = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return F.date_format(t, REPORT_STAMP_FORMAT)


def header_time(text) -> Column:
    """Parse a log header time such as ``2026-10-05-00-00-54`` (UTC)."""
    return F.try_to_timestamp(_col(text), F.lit(HEADER_TIME_FORMAT))


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def utc_hour(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def stamp_report_time(df, as_of=None):
    """``df`` plus ``generated_at``: when the report was made, to the second."""
    return df.withColumn("generated_at", report_stamp(as_of))
