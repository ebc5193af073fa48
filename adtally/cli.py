"""Command-line interface for report jobs, streaming jobs and predefined queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs.output import LOG_DAYS, ReportOutput
from adtally.jobs.reports import DEFAULT_INPUT, InvalidRequestError, ReportJobs
from adtally.operators.run_history import summarise_report_status
from adtally.plans.catalogue import all_queries
from adtally.schemas import GROUPING_FIELDS, SUCCESS
from adtally.session import build_session
from adtally.sinks.reports import Report
from adtally.sources import landing, topic
from adtally.streaming import live, stats
from adtally.streaming.bursts import ClickBursts
from adtally.streaming.folder import FolderStats
from adtally.streaming.ingest import TopicIngest
from adtally.streaming.job import StreamJob

logger = logging.getLogger(__name__)

EXIT_INVALID_REQUEST = 2

_TOPIC_JOBS = {
    "provisional": live.ProvisionalStats,
    "bursts": ClickBursts,
    "ingest": TopicIngest,
}
_TOPIC_JOBS_BY_FIELD = {
    "closed": live.ClosedHours,
    "hourly": stats.HourlyStats,
    "cutoff": stats.HourlyStatsWithCutoff,
    "approx": stats.ApproxHourlyStats,
    "daily": stats.FilteredDailyStats,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        arguments.run(build_session(f"adtally {arguments.command}"), arguments)
    except InvalidRequestError:
        return EXIT_INVALID_REQUEST
    return 0


def _run_hourly(spark: SparkSession, arguments: Namespace) -> None:
    jobs, output = _create_report_jobs(spark, arguments)
    _show_report(output, jobs.hourly(arguments.input, arguments.grouping_field))


def _run_daily(spark: SparkSession, arguments: Namespace) -> None:
    jobs, output = _create_report_jobs(spark, arguments)
    for report in jobs.daily(
        arguments.input, arguments.grouping_field, arguments.log_day
    ):
        _show_report(output, report)


def _run_backfill(spark: SparkSession, arguments: Namespace) -> None:
    jobs, _ = _create_report_jobs(spark, arguments)
    reports = jobs.every_batch(arguments.input) + jobs.every_day(arguments.input)
    logger.info("Published %d reports in %s", len(reports), arguments.output)


def _create_report_jobs(
    spark: SparkSession, arguments: Namespace
) -> tuple[ReportJobs, ReportOutput]:
    output = ReportOutput(spark, arguments.output, arguments.single_file)
    return ReportJobs(spark, output, arguments.drop_incomplete), output


def _show_failures(spark: SparkSession, arguments: Namespace) -> None:
    statuses = summarise_report_status(
        ReportOutput(spark, arguments.output).log.lines()
    )
    failures = statuses.filter(statuses.last_status != SUCCESS).drop(
        "last_line_id", "recovered"
    )
    failures.orderBy(failures.batch_timestamp.desc()).show(truncate=False)


def _run_watch(spark: SparkSession, arguments: Namespace) -> None:
    job = FolderStats(spark, arguments.output, arguments.grouping_field)
    limit = arguments.max_per_batch or topic.MAX_FILES
    _run_streaming_job(job, landing.watch(spark, arguments.input, limit), arguments)


def _run_topic_job(spark: SparkSession, arguments: Namespace) -> None:
    limit = arguments.max_per_batch or (
        topic.MAX_FILES if arguments.spool else topic.MAX_MESSAGES
    )
    if arguments.spool:
        messages = topic.read_spool_stream(spark, arguments.spool, limit)
    else:
        messages = topic.subscribe(spark, arguments.servers, arguments.topic, limit)
    if arguments.job in _TOPIC_JOBS:
        job = _TOPIC_JOBS[arguments.job](spark, arguments.output)
    else:
        job = _TOPIC_JOBS_BY_FIELD[arguments.job](
            spark, arguments.output, arguments.grouping_field
        )
    _run_streaming_job(job, messages, arguments)


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    result = all_queries()[arguments.name](spark, arguments.input)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _show_report(output: ReportOutput, report: Report) -> None:
    logger.info("Published %s", output.reports.path(report))
    output.reports.read_report(report).show()


def _run_streaming_job(job: StreamJob, source: DataFrame, arguments: Namespace) -> None:
    if arguments.once:
        job.catch_up(source)
        job.read().show()
    else:
        with job.running(source, arguments.every):
            job.spark.streams.awaitAnyTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="adtally", description="Views, clicks and users of website ads."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, summary: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        return command

    _add_report_commands(add_command)
    _add_stream_commands(add_command)
    query = add_command("query", _run_query, "run a ready-made query")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "-i", "--input", required=True, help="the folder of Parquet tables"
    )
    query.add_argument(
        "-o", "--output", help="a new folder for the result (default: show it)"
    )
    return parser


def _add_report_commands(add_command: Callable[..., ArgumentParser]) -> None:
    hourly = add_command("hourly", _run_hourly, "publish the report of one CSV batch")
    hourly.add_argument("-i", "--input", required=True, help="the batch file")
    daily = add_command(
        "daily", _run_daily, "publish the daily reports of one folder of CSV batches"
    )
    daily.add_argument(
        "-i", "--input", default=DEFAULT_INPUT, help="a day folder or a flat one"
    )
    backfill = add_command(
        "backfill", _run_backfill, "publish all reports of a landing folder"
    )
    backfill.add_argument(
        "-i", "--input", default=DEFAULT_INPUT, help="the landing folder"
    )
    failures = add_command(
        "failures", _show_failures, "show the reports whose last run failed"
    )

    # The jobs validate these arguments so that invalid requests are recorded in the run log.
    daily.add_argument("-t", "--log-day", default="today", help=" or ".join(LOG_DAYS))
    for command in (hourly, daily):
        fields_help = " or ".join(GROUPING_FIELDS)
        command.add_argument("-g", "--grouping-field", required=True, help=fields_help)
    for command in (hourly, daily, backfill):
        help_text = (
            "leave out events without user or key, and log the share that is kept"
        )
        command.add_argument("--drop-incomplete", action="store_true", help=help_text)
        help_text = "publish each report as one file instead of a folder of parts"
        command.add_argument("--single-file", action="store_true", help=help_text)
    for command in (hourly, daily, backfill, failures):
        command.add_argument(
            "-o", "--output", default="data", help="the folder of stats and logs"
        )


def _add_stream_commands(add_command: Callable[..., ArgumentParser]) -> None:
    watch = add_command(
        "watch", _run_watch, "keep hourly statistics current as CSV batches land"
    )
    watch.add_argument("-i", "--input", required=True, help="the landing folder")
    consume = add_command("topic", _run_topic_job, "run a job on the event topic")
    consume.add_argument("job", choices=[*_TOPIC_JOBS, *_TOPIC_JOBS_BY_FIELD])
    source = consume.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="the Kafka brokers, as host:port,...")
    source.add_argument(
        "--spool", help="a folder to which Parquet files of messages are added"
    )
    consume.add_argument("--topic", default="ad_events", help="the Kafka topic")
    for command in (watch, consume):
        fields = GROUPING_FIELDS
        command.add_argument(
            "-g", "--grouping-field", choices=fields, default=fields[0]
        )
        command.add_argument(
            "-o", "--output", required=True, help="the job's own folder"
        )
        command.add_argument(
            "--every", help="the time between micro-batches, such as '1 minute'"
        )
        command.add_argument("--once", action="store_true", help="catch up, then stop")
        help_text = "the most files or Kafka messages in a micro-batch; the rest wait for the next"
        command.add_argument("--max-per-batch", type=int, help=help_text)
