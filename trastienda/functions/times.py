"""Date and `timestamp_ntz` helpers, independent of the session time zone and daylight saving."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"


def parse_timestamp(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid `yyyy-MM-dd` date, optionally followed by a space or `T` and `HH:mm:ss`.

    Falls back to `other_formats` and returns null if none matches. The order of day and month is
    never inferred.
    """
    iso_timestamp = F.when(
        text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )
    fallbacks = [
        F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt))
        for fmt in map(F.lit, other_formats)
    ]
    return F.coalesce(iso_timestamp, *fallbacks)


def shift_time(timestamp: Column, days: int = 0, minutes: int = 0) -> Column:
    return timestamp + F.make_dt_interval(days=F.lit(days), mins=F.lit(minutes))


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as `yyyy-MM`, returning `UNDATED` for null input."""
    return F.coalesce(
        F.substring(F.to_date(timestamp).cast("string"), 1, 7), F.lit(UNDATED)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(24, 6)"
    )
    return (seconds * 10**6).cast("long")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def completed_years(born: Column | str, day: Column | str) -> Column:
    """Return the age in years on `day`. 29 February birthdays fall on 1 March in non-leap years."""
    birth_mmdd, as_of_mmdd = (
        F.month(date) * 100 + F.dayofmonth(date) for date in (born, day)
    )
    return F.year(day) - F.year(born) - (as_of_mmdd < birth_mmdd).cast("int")


def chronological_sort_keys(time_col: str, tiebreak_col: str) -> list[Column]:
    """Return ascending sort keys by time, with nulls last and ties broken by a unique column."""
    return [F.isnull(time_col), F.col(time_col), F.col(tiebreak_col)]
