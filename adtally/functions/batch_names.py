"""Parse and format hourly batch file names: ``YYYY-MM-DD_hh-00-00_sample_data.csv``, in UTC."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, translate, unix_date

from adtally.functions.clock import HOURS_PER_DAY

BATCH_SUFFIX = "_sample_data.csv"

_BATCH_NAME_PATTERN = (
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})_([01][0-9]|2[0-3])-00-00"
    + re.escape(BATCH_SUFFIX)
)


def parse_batch_hour(file_name: Column | str = "file_name") -> Column:
    """Parse the epoch hour from a batch file name; return null for an invalid name or date."""
    date, hour = (
        regexp_extract(file_name, rf"\A{_BATCH_NAME_PATTERN}\z", group)
        for group in (1, 2)
    )
    return unix_date(date.try_cast("date")) * HOURS_PER_DAY + hour.try_cast("bigint")


def parse_batch_name(file_name: str) -> datetime | None:
    """Parse one file name like :func:`parse_batch_hour`, returning a naive UTC datetime or None."""
    match = re.fullmatch(_BATCH_NAME_PATTERN, file_name)
    try:
        return datetime.fromisoformat("T".join(match.groups())) if match else None
    except ValueError:
        return None


def format_batch_name(start_time: Column | str) -> Column:
    """Build the batch file name from a start time formatted as ``yyyy-MM-ddTHH:00:00``."""
    return concat(translate(start_time, "T:", "_-"), lit(BATCH_SUFFIX))
