"""Wall-clock time arithmetic.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert a naive timestamp through the session time
zone, which shifts times that fall in a daylight-saving gap. These helpers are independent of that zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.schemas import TIMESTAMP_NTZ


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def in_time_range(
    timestamp: Column, start: date | datetime, end: date | datetime
) -> Column:
    """Check that ``start <= timestamp < end``. Both predicates are pushed down to the Parquet scan."""
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def seconds_since_year_one(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01, which is non-negative for every valid timestamp."""
    return seconds_between(timestamp_literal(datetime.min), timestamp)


def start_of_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast(TIMESTAMP_NTZ) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
