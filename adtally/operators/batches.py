"""Delivery checks for hourly batch files.

``files`` has one row per delivery (``file_id``, ``folder``, ``file_name``, ``arrived_at``,
``header_line``). Where possible, events are aggregated to a few rows per delivery before being
joined to it. Spark broadcasts ``files`` only when it is small enough.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    format_string,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    substring_index,
    when,
)

from adtally.functions import clock
from adtally.functions.batch_names import parse_batch_hour
from adtally.functions.decoding import LINE_ERROR_TYPES, parse_csv_lines
from adtally.functions.measures import is_view, sum_columns
from adtally.log_texts import INCOMPLETE_DAY
from adtally.operators.traffic import compute_hourly_stats
from adtally.schemas import EVENT_HEADER, SUCCESS, WARNING, check_grouping_field

# Retry schedule of both report jobs, in seconds after the end of the reporting period.
FIRST_ATTEMPT_SECONDS = 5
RETRY_INTERVAL_SECONDS = 15
MAX_RETRIES = 10
LAST_ATTEMPT_SECONDS = FIRST_ATTEMPT_SECONDS + RETRY_INTERVAL_SECONDS * MAX_RETRIES

BATCHES_PER_DAY = 24


def has_standard_header() -> Column:
    """Check whether a delivery's header lists exactly the six event fields, in order."""
    return col("header_line").eqNullSafe(EVENT_HEADER)


def filter_valid_batch_names(files: DataFrame) -> DataFrame:
    """Keep deliveries with a valid batch name and add the epoch ``hour`` parsed from it."""
    return files.withColumn("hour", parse_batch_hour()).filter(col("hour").isNotNull())


def get_latest_deliveries(files: DataFrame, *keys: Column | str) -> DataFrame:
    """Deduplicate deliveries by ``keys``, keeping the latest (highest ``file_id``)."""
    recency_window = Window.partitionBy(*keys).orderBy(desc("file_id"))
    ranked = files.withColumn("_recency", row_number().over(recency_window))
    return ranked.filter(col("_recency") == 1).drop("_recency")


def get_current_batches(files: DataFrame) -> DataFrame:
    """Return the latest delivery for each batch name, which supersedes the earlier ones."""
    return get_latest_deliveries(filter_valid_batch_names(files), "file_name")


def filter_by_file_ids(df: DataFrame, file_ids: Collection[int]) -> DataFrame:
    """Keep the rows of the given deliveries. Unlike a join, the filter pushes down to the scan."""
    id_list_sql = ", ".join(f"{file_id:d}" for file_id in sorted(file_ids))
    return df.filter(f"file_id IN ({id_list_sql})" if id_list_sql else "false")


def compute_latest_batch_stats(
    files: DataFrame, events: DataFrame, field: str
) -> DataFrame:
    """Compute hourly statistics for the loaded batch with the latest hour in its file name."""
    latest_batch = (
        filter_valid_batch_names(files)
        .join(events.select("file_id").distinct(), "file_id")
        .orderBy(desc("hour"), desc("file_id"))
        .first()
    )
    file_ids, file_name = (
        ([latest_batch.file_id], latest_batch.file_name) if latest_batch else ([], None)
    )
    stats = compute_hourly_stats(filter_by_file_ids(events, file_ids), field)
    return stats.select(lit(file_name).cast("string").alias("file_name"), "*")


def check_folder_completeness(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Check each day folder for missing or empty batches among the 24 expected.

    ``rows`` holds a ``file_id`` for every delivered row. A redelivered batch counts once, and a
    batch in another day's folder does not count.
    """
    non_empty_files = rows.select("file_id").distinct().withColumn("filled", lit(True))
    matches_folder = substring_index("file_name", "_", 1) == col("folder")
    entries = (
        files.groupBy("folder", "file_name")
        .agg(F.max("file_id").alias("file_id"))
        .join(non_empty_files, "file_id", "left")
        .withColumn(
            "hour_of_day", when(matches_folder, clock.hour_of_day(parse_batch_hour()))
        )
    )
    folder_stats = entries.groupBy("folder").agg(
        count("*").alias("n_entries"),
        count("hour_of_day").alias("n_batches"),
        count_if(col("hour_of_day").isNotNull() & col("filled").isNull()).alias(
            "n_empty"
        ),
        array_except(clock.hours_of_day(), collect_set("hour_of_day")).alias(
            "missing_hours"
        ),
    )
    is_complete = col("n_batches") == BATCHES_PER_DAY
    return folder_stats.select(
        "*",
        when(is_complete, SUCCESS).otherwise(WARNING).alias("status"),
        when(~is_complete, format_string(INCOMPLETE_DAY, "n_batches")).alias("message"),
    )


def compute_delivery_delays(files: DataFrame) -> DataFrame:
    """Compute the delivery delay, retries and status for every hour of each day with a batch."""
    arrivals = (
        filter_valid_batch_names(files)
        .groupBy("hour")
        .agg(count("*").alias("deliveries"), F.min("arrived_at").alias("arrived_at"))
    )
    day_start_hour = col("day") * clock.HOURS_PER_DAY
    expected_hours = (
        arrivals.select(clock.hour_to_epoch_day())
        .distinct()
        .select(
            explode(
                sequence(day_start_hour, day_start_hour + (clock.HOURS_PER_DAY - 1))
            ).alias("hour")
        )
    )
    delay = col("delay_seconds")
    retries = col("retries")
    retries_needed = greatest(
        ceil((delay - FIRST_ATTEMPT_SECONDS) / RETRY_INTERVAL_SECONDS), lit(0)
    )
    due_ts = (col("hour") + 1) * clock.SECONDS_PER_HOUR
    return (
        expected_hours.join(arrivals, "hour", "left")
        .select(
            clock.format_epoch_hour().alias("batch_hour"),
            coalesce("deliveries", lit(0)).alias("deliveries"),
            (clock.epoch_seconds("arrived_at") - due_ts).alias("delay_seconds"),
        )
        .withColumn(
            "retries", when(delay <= LAST_ATTEMPT_SECONDS, retries_needed).cast("int")
        )
        .withColumn(
            "status",
            when(delay.isNull(), "missing")
            .when(retries == 0, "on_time")
            .when(retries > 0, "retried")
            .otherwise("late"),
        )
    )


def compute_day_close_runs(files: DataFrame) -> DataFrame:
    """Compute the day-close runs per batch ``date``, with ``n_batches`` and current ``file_ids``.

    Run 1 happens on the first attempt after midnight that finds 24 batches, or else on the final
    attempt, and records its number of ``retries``. If any file arrives later, run 2 covers all
    deliveries.
    """
    arrival_ts = clock.epoch_seconds("arrived_at")
    arrival_ts += (col("arrived_at") > clock.from_epoch_seconds(arrival_ts)).cast("int")
    delay = arrival_ts - (col("day") + 1) * clock.SECONDS_PER_DAY
    deliveries = (
        filter_valid_batch_names(files)
        .select("*", clock.hour_to_epoch_day())
        .withColumn(
            "look",
            greatest(
                ceil((delay - FIRST_ATTEMPT_SECONDS) / RETRY_INTERVAL_SECONDS), lit(0)
            ),
        )
    )
    retries_to_complete = when(count("*") == BATCHES_PER_DAY, F.max("first_look"))
    daily_attempts = (
        deliveries.groupBy("day", "hour")
        .agg(F.min("look").alias("first_look"), F.max("look").alias("last_look"))
        .groupBy("day")
        .agg(least(retries_to_complete, lit(MAX_RETRIES)), F.max("last_look"))
        .toDF("day", "retries", "last_look")
    )
    n_runs = when(col("last_look") > col("retries"), 2).otherwise(1)
    is_available = (col("run_no") == 2) | (col("look") <= col("retries"))
    retries = when(col("run_no") == 1, col("retries")).cast("int").alias("retries")
    return (
        daily_attempts.withColumn("run_no", explode(sequence(lit(1), n_runs)))
        .join(deliveries, "day")
        .groupBy(clock.format_epoch_day().alias("date"), "run_no", retries, "hour")
        .agg(F.max(when(is_available, col("file_id"))).alias("file_id"))
        .groupBy("date", "run_no", "retries")
        .agg(
            count("file_id").alias("n_batches"),
            collect_list("file_id").alias("file_ids"),
        )
    )


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each delivery's name and header, and count its raw lines by error type."""
    error_type = col("fault")
    line_counts = (
        parse_csv_lines(lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(error_type == name).alias(f"n_{name}")
                for name in LINE_ERROR_TYPES
            ),
            count_if(error_type.isNull()).alias("n_good"),
        )
    )
    file_checks = files.select(
        "file_id",
        parse_batch_hour().isNotNull().alias("name_ok"),
        has_standard_header().alias("header_ok"),
    )
    return file_checks.join(line_counts, "file_id", "left").fillna(
        0, line_counts.columns[1:]
    )


def audit_event_times(files: DataFrame, events: DataFrame) -> DataFrame:
    """Count each delivery's events that fall within, before or after its batch hour."""
    hourly_counts = events.groupBy(
        "file_id", clock.epoch_hour().alias("event_hour")
    ).agg(count("*").alias("n"), F.min("timestamp").alias("earliest"))
    batch_hour = col("hour")
    event_hour = col("event_hour")

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    lateness = when(
        event_hour < batch_hour, batch_hour * clock.SECONDS_PER_HOUR - col("earliest")
    )
    return (
        hourly_counts.join(filter_valid_batch_names(files), "file_id")
        .groupBy("file_id", clock.format_epoch_hour().alias("batch_hour"))
        .agg(
            F.sum("n").alias("n_events"),
            count_events_if(event_hour == batch_hour).alias("n_in_hour"),
            count_events_if(event_hour < batch_hour).alias("n_earlier"),
            count_events_if(event_hour > batch_hour).alias("n_later"),
            count_events_if(event_hour.isNull()).alias("n_untimed"),
            count(event_hour).alias("n_event_hours"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )


def restate_late_rows(files: DataFrame, events: DataFrame, field: str) -> DataFrame:
    """Compare each day's metrics as of its scheduled run with the metrics including late data.

    A row is on time if its file arrived by the final attempt after the end of the row's day.
    Rows whose file is missing from ``files`` count as late.
    """
    keys = [check_grouping_field(field), "day"]
    deadline = clock.from_epoch_seconds(
        (col("day") + 1) * clock.SECONDS_PER_DAY + LAST_ATTEMPT_SECONDS
    )
    on_time = col("on_time")
    per_user = (
        events.dropna(subset="timestamp")
        .join(files.select("file_id", "arrived_at"), "file_id", "left")
        .select("*", clock.epoch_day())
        .withColumn("on_time", (col("arrived_at") <= deadline).eqNullSafe(True))
        .groupBy(*keys, "user_id")
        .agg(
            count_if(on_time & is_view()).alias("first_views"),
            F.sum(when(on_time, col("event_type"))).alias("first_clicks"),
            bool_or(on_time).alias("on_time"),
            count_if(is_view()).alias("n_views"),
            F.sum("event_type").alias("n_clicks"),
            count_if(~on_time).alias("late_rows"),
        )
    )
    stats = per_user.groupBy(*keys).agg(
        *sum_columns("first_views", "first_clicks"),
        count(when(on_time, col("user_id"))).alias("first_users"),
        *sum_columns("n_views", "n_clicks"),
        count("user_id").alias("distinct_users"),
        *sum_columns("late_rows"),
    )
    return clock.label_days(stats)
