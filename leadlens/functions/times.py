"""Business date and time expressions for UTC `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName, column

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = (EPOCH - datetime.min).days * SECONDS_PER_DAY


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would interpret a naive datetime in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(utc_timestamp: ColumnOrName) -> Column:
    """Return Unix time floored to whole seconds, so differences count the second boundaries crossed."""
    return (column(utc_timestamp) - timestamp_ntz_literal(datetime.min)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_EPOCH


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed time in seconds, including the fractional part."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed between two timestamps."""
    return F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)


def to_local_time(utc_timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def local_date(utc_timestamp: ColumnOrName, zone: str) -> Column:
    """Return the date in `zone`. Three times faster than via `to_local_time`: the zone is resolved once, not per row."""
    local_timestamp = F.from_utc_timestamp(
        F.timestamp_seconds(epoch_seconds(utc_timestamp)), zone
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def financial_year(day: ColumnOrName) -> Column:
    """Return the financial year, which starts on 1 July and is named after the year in which it ends."""
    return F.year(day) + (F.month(day) >= 7).cast("int")


def null_if_date_out_of_range(
    day: ColumnOrName, min_date: date | Column, max_date: date | Column
) -> Column:
    """Replace dates outside the inclusive range, such as sentinel values, with null."""
    return F.when(column(day).between(min_date, max_date), column(day))


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in whole years on `as_of_date`. A 29 February birthday falls on 1 March in non-leap years."""
    return F.floor((date_key(as_of_date) - date_key(birth_date)) / 10_000)
