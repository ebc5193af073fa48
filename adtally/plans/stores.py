"""Plans that load persisted tables and query the run log."""

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs.incremental import DeliveredDailyStats
from adtally.jobs.ingest import EventStore, LogStore
from adtally.jobs.net_account import NetAccount
from adtally.jobs.upkeep import write_removable_deliveries
from adtally.operators.run_history import summarise_report_status
from adtally.sources.replay import replay_events
from adtally.sources.tables import ad_events, batch_files, batch_lines, run_log_lines
from adtally.workspace import new_folder


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw deliveries into a typed table partitioned by batch day and hour, and return it."""
    store = EventStore(spark, new_folder(spark, "event-store"))
    store.load(batch_files(spark, data_dir), batch_lines(spark, data_dir))
    return store.events.read().drop("batch_date", "hour_of_day")


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert deliveries into a daily placement stats table and return it."""
    table = DeliveredDailyStats(spark, new_folder(spark, "daily-stats"), "placement_id")
    for increment in replay_events(ad_events(spark, data_dir)):
        table.merge(increment)
    return table.read()


def net_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily gross-to-net traffic per banner and quarantine the excluded rows."""
    report = NetAccount(spark, new_folder(spark, "net-account"))
    report.publish(batch_files(spark, data_dir), ad_events(spark, data_dir))
    return report.read()


def run_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines run log into a table and return each line with its parsed record."""
    store = LogStore(spark, new_folder(spark, "log-store"))
    store.load(run_log_lines(spark, data_dir))
    return store.read()


def run_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged report's latest status and whether it recovered from failures."""
    return summarise_report_status(run_log_lines(spark, data_dir))


def removable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files that are safe to delete because both daily reports cover them."""
    files = batch_files(spark, data_dir)
    events = ad_events(spark, data_dir)
    path = new_folder(spark, "removable")
    return write_removable_deliveries(
        files, run_log_lines(spark, data_dir), events, path
    ).drop("file_name")
