"""List, validate and read hourly CSV batches in the landing directory.

A batch is stored at ``<root>/<day folder>/<batch name>``, or at ``<root>/<batch name>`` in a flat
layout. It is either a single file or a directory of part files, each with a header row. A
redelivered batch goes to its own numbered directory, ``<day folder>/<number>/<batch name>``, so
that files are never modified while a job is reading them.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    substring_index,
    trim,
)

from adtally.functions.batch_names import parse_batch_name
from adtally.functions.decoding import parse_csv_lines
from adtally.schemas import EVENT_FIELDS, EVENT_HEADER
from adtally.session import tune_file_listing
from adtally.sources.tables import local_table
from adtally.sources.topic import UNLIMITED_FILE_AGE, MAX_FILES
from adtally.storage import (
    Entry,
    Storage,
    parallel_map,
    literal_path,
    decode_path_segment,
)

BAD_NAME = "bad_name"
BAD_HEADER = "bad_header"

_HEADER_LINE = re.compile(re.escape(EVENT_HEADER) + r"(\r\n|\r|\n|\Z)")
# Number of trailing path segments that identify a file: directory, batch name and part.
_LOCATION_DEPTH = 3
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20


class CsvPart(NamedTuple):
    """A CSV file with a valid header, and the line separator detected from that header."""

    file: Entry
    line_end: str


@dataclass(frozen=True)
class LandedFile:
    """A landing directory entry. ``fault`` is the rejection reason, or None for a valid batch."""

    path: str
    hour: datetime | None
    parts: tuple[CsvPart, ...]
    fault: str | None

    @property
    def label(self) -> str:
        """The display name shown to operators: ``<folder>/<name>``."""
        return "/".join(decode_path_segment(name) for name in self.path.split("/")[-2:])


def check_header(storage: Storage, file: Entry) -> CsvPart | None:
    """Read only the file's header and return a :class:`CsvPart` if it is valid, otherwise None."""
    header = _HEADER_LINE.match(
        storage.read_text(file.path, max_bytes=len(EVENT_HEADER) + 2)
    )
    return header and CsvPart(file, header[1] or "\n")


def validate_entries(storage: Storage, entries: Sequence[Entry]) -> list[LandedFile]:
    """Validate each entry's name, then check the part file headers in parallel."""

    def list_part_files(entry: Entry) -> list[Entry]:
        candidates = storage.entries(entry.path) if entry.is_folder else [entry]
        return [
            file for file in candidates if not file.is_folder and not file.is_hidden
        ]

    def validate_entry(entry: Entry) -> LandedFile:
        if entry not in files_by_entry:
            return LandedFile(entry.path, None, (), BAD_NAME)
        hour = parse_batch_name(entry.name)
        entry_parts = tuple(parts[file] for file in files_by_entry[entry])
        if entry_parts and all(entry_parts):
            return LandedFile(entry.path, hour, entry_parts, None)
        return LandedFile(entry.path, hour, (), BAD_HEADER)

    batch_entries = [entry for entry in entries if parse_batch_name(entry.name)]
    files_by_entry = dict(
        zip(batch_entries, parallel_map(list_part_files, batch_entries))
    )
    all_files = [file for files in files_by_entry.values() for file in files]
    parts = dict(
        zip(
            all_files, parallel_map(lambda file: check_header(storage, file), all_files)
        )
    )
    return list(map(validate_entry, entries))


def list_folder(storage: Storage, folder: str) -> list[LandedFile]:
    """List the latest delivery of each file name in ``folder``, including invalid files."""
    return validate_entries(storage, _list_latest_deliveries(storage, folder))


def group_by_batch_date(
    files: Iterable[LandedFile],
) -> dict[str | None, list[LandedFile]]:
    """Group files by the date in their name.

    Files with an invalid name, or whose date has no valid batch, are grouped under None.
    """
    files, files_by_day = list(files), defaultdict(list)
    valid_dates = {file.hour.date() for file in files if not file.fault}
    for file in files:
        has_valid_batch = file.hour and file.hour.date() in valid_dates
        files_by_day[file.hour.date().isoformat() if has_valid_batch else None].append(
            file
        )
    return files_by_day


def list_landing(spark: SparkSession, root: str) -> dict[str | None, list[LandedFile]]:
    """List files by day directory name. Top-level files use :func:`group_by_batch_date`."""
    storage = Storage(spark, root)
    entries = [
        entry for entry in _list_latest_deliveries(storage, root) if not entry.is_hidden
    ]
    folders = [
        entry
        for entry in entries
        if entry.is_folder and not parse_batch_name(entry.name)
    ]
    top_level_files = sorted({*entries} - {*folders})
    listings = parallel_map(
        lambda folder: _list_latest_deliveries(storage, folder.path), folders
    )
    files = iter(validate_entries(storage, list(chain(top_level_files, *listings))))
    files_by_day = group_by_batch_date(islice(files, len(top_level_files)))
    for folder, listing in zip(folders, listings):
        files_by_day.setdefault(decode_path_segment(folder.name), []).extend(
            islice(files, len(listing))
        )
    return files_by_day


def watch(spark: SparkSession, root: str, max_files: int = MAX_FILES) -> DataFrame:
    """Stream the ``uri`` and ``length`` of files arriving under ``root``, once per file.

    Each micro-batch processes at most ``max_files``; the rest are deferred to the next one.
    """
    Storage(spark, root).make_folder(root)
    files_df = spark.readStream.load(
        literal_path(root),
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return files_df.select(col("_metadata.file_path").alias("uri"), "length")


def read_events(spark: SparkSession, parts: Collection[CsvPart]) -> DataFrame:
    """Read CSV files with the event schema, skipping headers and blank lines.

    Lines are parsed by :func:`adtally.functions.decoding.parse_csv_lines`, so malformed lines are
    kept as events and never fail the read.
    """
    return parse_csv_lines(_read_data_lines(spark, parts)).select(*EVENT_FIELDS)


def read_batches(
    spark: SparkSession, batch_periods: Mapping[LandedFile, str]
) -> DataFrame:
    """Read the given batches in a single scan, tagging each event with its batch's ``period``."""
    parts = {
        part: period for batch, period in batch_periods.items() for part in batch.parts
    }
    if len(set(parts.values())) <= 1:
        return read_events(spark, parts).withColumn(
            "period", lit(next(iter(parts.values()), ""))
        )
    location_periods = (
        ("/".join(part.file.uri.split("/")[-_LOCATION_DEPTH:]), period)
        for part, period in parts.items()
    )
    return (
        parse_csv_lines(_read_data_lines(spark, parts))
        .join(
            local_table(spark, location_periods, "location string, period string"),
            "location",
        )
        .select(*EVENT_FIELDS, "period")
    )


def _list_latest_deliveries(storage: Storage, folder: str) -> list[Entry]:
    entries = storage.entries(folder)
    delivery_dirs = [
        entry for entry in entries if entry.is_folder and entry.name.isdecimal()
    ]
    for delivery_dir in sorted(delivery_dirs, key=lambda entry: int(entry.name)):
        entries.remove(delivery_dir)
        entries += storage.entries(delivery_dir.path)
    return list({entry.name: entry for entry in entries}.values())


def _read_data_lines(spark: SparkSession, parts: Collection[CsvPart]) -> DataFrame:
    """Read each non-blank ``line`` after the header, along with its file's ``location``.

    A repeated header later in a file counts as an event, so the real header must be identified by
    position. The files are read in a separate session configured for one split per task, which
    makes the header the first row of the task whose split starts at byte 0.
    """
    paths_by_line_sep = defaultdict(list)
    total_bytes = 0
    for file, line_sep in parts:
        if file.n_bytes > len(EVENT_HEADER + line_sep):
            paths_by_line_sep[line_sep].append(literal_path(file.path))
            total_bytes += file.n_bytes
    session = spark.newSession()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf.set(
            conf_key, min(max(bytes_per_core + 1, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
        )
    session.conf.unset("spark.sql.files.maxPartitionNum")

    row_in_task = monotonically_increasing_id() % 2**33
    location = substring_index("_metadata.file_path", "/", -_LOCATION_DEPTH)
    lines_df = local_table(spark, [], "line string, location string, place bigint")
    for line_sep, paths in paths_by_line_sep.items():
        with tune_file_listing(session):
            text_df = session.read.text(paths, lineSep=line_sep)
        position = row_in_task + col("_metadata.file_block_start")
        lines_df = lines_df.union(text_df.select("value", location, position))
    return lines_df.filter((col("place") > 0) & (trim("line") != "")).drop("place")
