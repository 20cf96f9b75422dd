"""Time parsing and calendar helpers on naive (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow.schema import TIME_FORMATS
from riverflow.functions.numbers import strip_ws


# Times of the layouts in TIME_FORMATS with nothing around them; a cast reads these (with dashes) as the layouts do.
DASHED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SLASHED_TIME = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0\z"


def parse_line_time(text: Column) -> Column:
    """:func:`parse_time` with the layouts of ``TIME_FORMATS``, but much faster on texts without anything around the time."""
    return (F.when(text.rlike(DASHED_TIME), text.try_cast("timestamp_ntz"))
             .when(text.rlike(SLASHED_TIME), F.translate(text, "/", "-").try_cast("timestamp_ntz"))
             .otherwise(parse_time(text)))


def parse_time(text: Column, formats: list[str] | None = None) -> Column:
    """First layout that parses wins; NULL when none does.  Result is TIMESTAMP_NTZ."""
    t = strip_ws(text)
    tries = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in (formats or TIME_FORMATS)]
    return F.coalesce(*tries).cast("timestamp_ntz")


def add_hours(ts: Column, hours: Column) -> Column:
    """Shift a naive time by a whole number of hours (e.g. local time to UTC)."""
    return F.timestamp_add("HOUR", hours, ts)


def floor_minutes(ts: Column, step_minutes: int) -> Column:
    """Start of the ``step_minutes`` bin holding ``ts``, bins counted from midnight.

    ``step_minutes`` must divide a day, so bins also line up with the epoch.
    """
    if 1440 % step_minutes:
        raise ValueError(f"step of {step_minutes} minutes does not divide a day")
    secs = F.unix_seconds(ts.cast("timestamp"))
    start = secs - F.pmod(secs, F.lit(step_minutes * 60))
    return F.timestamp_seconds(start).cast("timestamp_ntz")


def season_of(ts: Column) -> Column:
    """Hydrological season label: a season starts on 1 May and carries the year it ends in."""
    return F.when(F.month(ts) <= 4, F.year(ts)).otherwise(F.year(ts) + 1)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Report calendar parts: year, month, day, hour, day of year, days since 2000-01-01."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_year": F.dayofyear(ts),
        "days_since_2000": F.datediff(F.to_date(ts), F.lit("2000-01-01").cast("date")),
    }
