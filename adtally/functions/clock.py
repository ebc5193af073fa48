"""UTC time arithmetic that does not depend on the session time zone.

Jobs group by integer epoch hours or days and format them as strings only after aggregation.
This keeps shuffle keys small and formats each label only once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    pmod,
    replace,
    sequence,
    unix_micros,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# Timestamp format used in reports and the run log.
TIME_FORMAT = "%Y-%m-%dT%H:%M:%S"

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_WEEKDAY = 3


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def day_number(day: date) -> int:
    """Convert a date to days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``, so pre-1970 times are also bucketed correctly."""
    return floor(_to_column(value) / divisor)


def epoch_hour(seconds: Column | str = "timestamp") -> Column:
    """Convert epoch seconds to an epoch hour, aliased as ``hour``."""
    return floor_div(seconds, SECONDS_PER_HOUR).alias("hour")


def epoch_day(seconds: Column | str = "timestamp") -> Column:
    """Convert epoch seconds to an epoch day, aliased as ``day``."""
    return floor_div(seconds, SECONDS_PER_DAY).alias("day")


def within_days(first_day: int, last_day: int) -> Column:
    """Build a ``timestamp`` filter for an inclusive epoch day range that supports pushdown."""
    return col("timestamp").between(
        first_day * SECONDS_PER_DAY, (last_day + 1) * SECONDS_PER_DAY - 1
    )


def hour_to_epoch_day(hour: Column | str = "hour") -> Column:
    """Convert an epoch hour to an epoch day, aliased as ``day``."""
    return floor_div(hour, HOURS_PER_DAY).alias("day")


def hour_of_day(hour: Column | str = "hour") -> Column:
    """Return the hour of day (0 to 23) of an epoch hour, aliased as ``hour_of_day``."""
    return pmod(hour, lit(HOURS_PER_DAY)).cast("int").alias("hour_of_day")


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return sequence(lit(0), lit(HOURS_PER_DAY - 1))


def weekday(day: Column | str) -> Column:
    """Return the day of the week of an epoch day, with Monday as 0."""
    return pmod(_to_column(day) + _EPOCH_WEEKDAY, lit(DAYS_PER_WEEK))


def week_start(day: Column | str) -> Column:
    """Truncate an epoch day to the start of its week (Monday)."""
    return _to_column(day) - weekday(day)


def month_start(day: Column | str) -> Column:
    """Truncate an epoch day to the first day of its month."""
    return _to_column(day) - dayofmonth(_epoch_day_to_date(day)) + 1


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, rounding down."""
    return floor((_to_column(timestamp) - expr(_EPOCH)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + _to_column(seconds).cast("interval second")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a ``timestamp_ntz``; return null for any other input."""
    text = _to_column(text)
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_epoch_seconds(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-ddTHH:mm:ss``."""
    # Avoid date_format: it uses the session time zone and shifts times that fall in a DST gap.
    return replace(from_epoch_seconds(seconds).cast("string"), lit(" "), lit("T"))


def format_epoch_hour(hour: Column | str = "hour") -> Column:
    """Format the start of an epoch hour as ``yyyy-MM-ddTHH:00:00``."""
    return format_epoch_seconds(_to_column(hour) * SECONDS_PER_HOUR)


def format_epoch_day(day: Column | str = "day") -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return _epoch_day_to_date(day).cast("string")


def label_hours(df: DataFrame) -> DataFrame:
    """Replace the column ``hour`` with ``start_time_utc`` and the inclusive ``end_time_utc``."""
    start = col("hour") * SECONDS_PER_HOUR
    return _replace_column(
        df,
        "hour",
        format_epoch_seconds(start).alias("start_time_utc"),
        format_epoch_seconds(start + (SECONDS_PER_HOUR - 1)).alias("end_time_utc"),
    )


def label_days(df: DataFrame) -> DataFrame:
    """Replace the column ``day`` with ``date``."""
    return _replace_column(df, "day", format_epoch_day().alias("date"))


def _epoch_day_to_date(day: Column | str) -> Column:
    return date_from_unix_date(_to_column(day).cast("int"))


def _replace_column(df: DataFrame, name: str, *replacements: Column) -> DataFrame:
    columns = df.columns
    position = columns.index(name)
    return df.select(*columns[:position], *replacements, *columns[position + 1 :])
