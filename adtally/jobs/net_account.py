"""Daily net traffic per banner, and the rows excluded from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.functions import clock
from adtally.operators.net_traffic import (
    DEDUCTIONS,
    NET,
    compute_banner_net_traffic,
    classify_events,
)
from adtally.schemas import EVENT_SCHEMA, to_ddl
from adtally.sinks.serving_table import ServingTable
from adtally.workspace import materialize

_METRIC_COLUMNS = (
    "n_rows",
    *(f"n_{name}" for name in DEDUCTIONS),
    "net_views",
    "net_clicks",
    "net_users",
)


class NetAccount:
    """Stores the net traffic and quarantine tables. Each run fully overwrites both."""

    def __init__(self, spark: SparkSession, root: str):
        metrics_ddl = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
        quarantine_keys_ddl = (
            f"file_id bigint, {to_ddl(EVENT_SCHEMA)}, class string, day bigint"
        )
        keys_ddl = "banner_id string, day bigint"
        self._table = ServingTable(spark, f"{root}/account", keys_ddl, metrics_ddl)
        self._quarantine = ServingTable(
            spark, f"{root}/quarantine", quarantine_keys_ddl, "copies bigint"
        )

    def publish(self, files: DataFrame, events: DataFrame) -> None:
        """Classify all delivered ``events`` and overwrite both tables.

        The excluded rows are written first, so they are available when the totals appear.
        """
        classified_events = materialize(classify_events(files, events))
        excluded_events = classified_events.filter(col("class") != NET)
        self._quarantine.replace(excluded_events.select("*", clock.epoch_day()))
        self._table.replace(compute_banner_net_traffic(classified_events))

    def read(self) -> DataFrame:
        """Return net traffic per ``banner_id`` and ``date``. Class counts sum to ``n_rows``."""
        return clock.label_days(self._table.read())

    def quarantine(self) -> DataFrame:
        """Return each row excluded from net traffic, with its ``class`` and ``copies`` count."""
        return self._quarantine.read().drop("day")
