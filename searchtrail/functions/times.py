"""Calendar features and timestamp parsing.

Stored timestamps are timezone-naive and represent UTC. Everything here stays in `TIMESTAMP_NTZ`, so results
do not depend on the session time zone.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    dayofmonth,
    format_number,
    lit,
    make_dt_interval,
    minute,
    regexp_extract,
    substring,
    to_date,
    trunc,
    unix_micros,
    weekday,
    when,
)

TIME_PERIODS = ("Night", "Morning", "Afternoon", "Evening")
ACTIVITY_PERIOD_DAYS = 30

_ISO_DATE_TIME = (
    r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)
_ZONE_LABEL = r"\(UTC([+-])(\d\d?)(?::(\d\d))?\)\z"


def time_literal(dt: datetime | None) -> Column:
    """Return a UTC timestamp literal, converting aware datetimes. `lit` would treat naive ones as local time."""
    if dt and dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt and dt.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `TIMESTAMP_NTZ` in UTC."""
    epoch_seconds = (unix_micros(timestamp).cast("decimal(24,0)") / 1_000_000).cast(
        "decimal(18,6)"
    )
    return time_literal(datetime(1970, 1, 1)) + make_dt_interval(secs=epoch_seconds)


def interval_literal(duration: timedelta) -> Column:
    return make_dt_interval(lit(duration.days), secs=lit(duration.seconds))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Return null for other formats or invalid timestamps."""
    sign = substring(text, -6, 1)
    hours = substring(text, -5, 2)
    minutes = substring(text, -2, 2)
    offset = when(sign.isin("+", "-"), _offset(sign, hours, minutes)).otherwise(
        interval_literal(timedelta(0))
    )
    return when(text.rlike(_ISO_DATE_TIME), text.try_cast("timestamp_ntz") - offset)


def zone_label_offset(label: Column | str) -> Column:
    """Extract the UTC offset from a label such as `DRZT (UTC-3:30)` as an interval, or null if it has none."""
    return _offset(*(regexp_extract(label, _ZONE_LABEL, group) for group in (1, 2, 3)))


def _offset(sign: Column, hours: Column, minutes: Column) -> Column:
    total_minutes = hours.try_cast("int") * 60 + coalesce(
        minutes.try_cast("int"), lit(0)
    )
    return make_dt_interval(mins=when(sign == "-", -1).otherwise(1) * total_minutes)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def month_key(time: Column | str) -> Column:
    """Return the month as yyyy-MM, the key used for directories and lookup table snapshots."""
    return substring(to_date(time).cast("string"), 1, 7)


def shift_month(key: Column | str, months: int) -> Column:
    return month_key(add_months(concat(key, lit("-01")).try_cast("date"), months))


def format_month(year: int, month: int) -> str:
    return validate_month(f"{year:04d}-{month:02d}")


def previous_month(name: str) -> str:
    year, month = parse_month(name)
    return format_month(year, month - 1) if month > 1 else format_month(year - 1, 12)


def validate_month(name: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", name):
        raise ValueError(f"not a month of the form yyyy-MM: {name!r}")
    return name


def parse_month(name: str) -> tuple[int, int]:
    year, month = validate_month(name).split("-")
    return int(year), int(month)


def week_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(time), "week")


def floor_time(time: Column | str, minutes: int) -> Column:
    """Round a timestamp down to the start of its bucket. Buckets are `minutes` long and restart at midnight."""
    minute_of_day = F.hour(time) * 60 + minute(time)
    midnight = to_date(time).cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def is_weekend(time: Column | str) -> Column:
    """Return true for Saturday and Sunday. A null timestamp counts as a weekday."""
    return coalesce(weekday(time) >= 5, lit(False))


def time_period(time: Column | str) -> Column:
    """Return the label of the six-hour period of the day. A null timestamp counts as evening."""
    night, morning, afternoon, evening = TIME_PERIODS
    hour = F.hour(time)
    return (
        when(hour < 6, night)
        .when(hour < 12, morning)
        .when(hour < 18, afternoon)
        .otherwise(evening)
    )


def day_bit(time: Column | str) -> Column:
    """Return a day-of-month bitmask. Aggregate with `bit_or`, then use `bit_count` for an exact active-day count."""
    return call_function("shiftleft", lit(1), dayofmonth(time) - 1)


def activeness(active_days: Column, period_days: int = ACTIVITY_PERIOD_DAYS) -> Column:
    """Format active days as a percentage of a fixed period: 31 of 30 days is `103.33`, and 300 is `1,000.00`."""
    return format_number((active_days / period_days * 100).cast("decimal(18,2)"), 2)
