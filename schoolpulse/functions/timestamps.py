"""Timestamp, duration and UTC date helpers, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import floor_div

DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are ambiguous and raise ``ValueError``."""
    if moment.utcoffset() is None:
        raise ValueError(f"{moment} needs a time zone")
    return moment.astimezone(UTC)


def timestamp_column(moment: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal. Columns are returned unchanged."""
    return moment if isinstance(moment, Column) else F.lit(to_utc(moment))


def format_iso_timestamp(moment: datetime) -> str:
    """The instant as it is stamped on outputs, such as ``2026-03-01T12:00:00+00:00``."""
    return to_utc(moment).isoformat()


def format_path_timestamp(moment: datetime) -> str:
    """Format a datetime as a filename-safe UTC string that sorts chronologically."""
    return to_utc(moment).strftime("%Y%m%dT%H%M%S.%fZ")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounded down: minus one hour gives -1."""
    return floor_div(elapsed_micros(start, end), to_micros(DAY))


def time_bucket(moment: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(moment), to_micros(width))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(moment, DAY))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month, cheaper to group by than a string."""
    return F.trunc(utc_date(moment), "month")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because Spark's cast also accepts partial dates such as ``2026``.
    """
    value = F.trim(text)
    suffix = (
        F.when(value.rlike(rf"^{_DATE}{_TIME}\z"), "Z")
        .when(value.rlike(rf"^{_DATE}\z"), "T00:00:00Z")
        .when(value.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"), "")
    )
    return F.concat(value, suffix).try_cast("timestamp")
