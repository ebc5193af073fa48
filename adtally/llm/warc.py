"""Write web pages as WARC archives, and read archives in splits of any size."""

import math
import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from adtally.llm import boundary_chain
from adtally.llm.files import create_output_folder, new_file, open_file
from adtally.llm.joins import salted_left_join, broadcast_if_small, text_or_empty
from adtally.llm.warc_records import (
    find_candidate_offsets,
    parse_record,
    payload_digest,
    serialise_record,
)
from adtally.llm.workers import BATCH_BYTES, map_partitions
from adtally.storage import Storage, literal_path
from adtally.workspace import materialize

SPLIT_BYTES = 4 * 2**20
TASK_BYTES = 128 * 2**20

_TASKS_PER_CORE = 4
# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNKNOWN_URL = "about:invalid"
_SCAN_SCHEMA = (
    "file string, start bigint, offsets array<bigint>, successors array<bigint>,"
    " exits array<bigint>"
)
_RECORD_SCHEMA = "file string, offset bigint, fields map<string, string>, payload binary, payload_digest string"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes the response record and the others become revisit records that refer to it.
    A null id sorts lowest, null ``html`` is treated as empty, and a missing ``url`` defaults to
    ``about:invalid``. Duplicate rows are all written, with the same record id. Each non-empty
    partition produces one file, and a ``_SUCCESS`` marker indicates that the output is complete.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    url = coalesce(nullif("url", lit("")), lit(_UNKNOWN_URL))
    payload = text_or_empty("html").cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    records = (
        pages.select("page_id", url.alias("url"), payload.alias("payload"))
        .withColumn("content", unhex(sha2("payload", 256)))
        .withColumn("record_id", format_string("<urn:uuid:%s>", uuid))
    )
    dedup_candidates = records.filter(octet_length("payload") >= min_revisit_bytes)
    revisits = broadcast_if_small(
        _find_revisits(dedup_candidates), "record_id", "original_id", "original_url"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_file, folder=folder, date=date, gzip_level=gzip_level
    )
    map_partitions(
        records.join(revisits, "record_id", "left"), write_partition, "name string"
    ).count()
    Storage(spark, folder).write_text(f"{folder}/_SUCCESS", "")


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Returns ``file``, ``offset``, ``fields`` (keyed by lowercase name), ``payload`` and the
    ``payload_digest`` computed from the bytes read. Record-like bytes embedded in a payload are
    not treated as records. If a file's record chain does not end at EOF, raises ``ValueError``
    when ``strict`` is set, and otherwise returns the records up to that point.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(literal_path(folder))
        .filter("length > 0")
        .select(col("path").alias("file"), "length")
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    n_splits, max_splits_per_file = files.agg(
        F.sum(size(split_starts)), F.max(size(split_starts))
    ).first()
    n_tasks = task_count(
        n_splits or 1, split_bytes, spark.sparkContext.defaultParallelism
    )
    splits = files.select("file", explode(split_starts).alias("start"))
    scan_partition = partial(_scan_splits, split_bytes=split_bytes)
    scanned_splits = materialize(
        map_partitions(
            _range_partition_splits(splits, n_tasks), scan_partition, _SCAN_SCHEMA
        )
    )

    edges = scanned_splits.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (offset, exit)"
    )
    entry_points = boundary_chain.entries(edges, max_splits_per_file or 1)
    if strict:
        _validate_files_complete(files, entry_points)
    split_start = (col("offset") - col("offset") % split_bytes).alias("start")
    splits_to_read = scanned_splits.join(
        entry_points.select("*", split_start), ["file", "start"]
    ).drop("exits")
    return map_partitions(
        _range_partition_splits(splits_to_read, n_tasks), _read_splits, _RECORD_SCHEMA
    )


def task_count(n_splits: int, split_bytes: int, n_cores: int) -> int:
    """Return a task count targeting ``TASK_BYTES`` per task, or less to keep all cores busy.

    A task processes one split at a time, so split size bounds memory independently of task count.
    """
    n_tasks_by_size = math.ceil(n_splits * split_bytes / TASK_BYTES)
    return min(n_splits, max(n_tasks_by_size, _TASKS_PER_CORE * n_cores))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record from :func:`read_warc`.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``url``. A revisit takes its payload size and digest from the response it refers to, or nulls
    if that response is missing.
    """
    fields = col("fields")
    captures = materialize(
        records.select(
            fields["warc-type"].alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("original_id"),
            fields["warc-target-uri"].alias("url"),
            struct(
                fields["warc-page-id"].try_cast("bigint").alias("page_id"),
                octet_length("payload").cast("bigint").alias("payload_bytes"),
                "payload_digest",
            ).alias("own"),
        ).filter(col("record_type").isin("response", "revisit"))
    )
    is_response = col("record_type") == "response"
    originals = captures.filter(is_response).groupBy(
        col("record_id").alias("original_id")
    )
    originals = originals.agg(F.max("own").alias("original"))
    payload_info = when(is_response, col("own")).otherwise(col("original"))
    return salted_left_join(
        captures, originals, "original_id", spread_by="record_id"
    ).select(
        "own.page_id",
        payload_info["payload_bytes"].alias("payload_bytes"),
        payload_info["payload_digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "url",
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each revisit to its ``original_id`` and ``original_url``."""
    captures = materialize(
        records.select("content", "page_id", "record_id", "url").distinct()
    )
    originals = captures.groupBy("content").agg(
        F.max(struct("page_id", "record_id", "url")).alias("original"),
        count("*").alias("n"),
    )
    return (
        salted_left_join(
            captures, originals.filter("n > 1"), "content", spread_by="record_id"
        )
        .filter("record_id != original.record_id")
        .select("record_id", "original.record_id", "original.url")
        .toDF("record_id", "original_id", "original_url")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, gzip_level: int | None
) -> Iterator[list]:
    records = (
        serialise_record(*_build_record(page, date), gzip_level)
        for page in _iter_rows(batches)
    )
    if first_record := next(records, None):
        suffix = "warc" if gzip_level is None else "warc.gz"
        filename = f"pages-{TaskContext.get().partitionId():08d}.{suffix}"
        with new_file(f"{folder}/{filename}") as file:
            file.writelines(chain([first_record], records))
        yield [[filename]]


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return fields, _HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": quote(page["original_url"], string.punctuation),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, _HTTP_HEADER % len(payload)


def _range_partition_splits(splits: DataFrame, n_tasks: int) -> DataFrame:
    return splits.repartitionByRange(n_tasks, "file", "start")


def _scan_splits(batches: Iterable[pa.RecordBatch], split_bytes: int) -> Iterator[list]:
    for split in _iter_rows(batches):
        with open_file(split["file"]) as file:
            candidates = list(
                find_candidate_offsets(
                    file, split["start"], split["start"] + split_bytes
                )
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        exit_offsets = boundary_chain.exits(offsets, successors)
        yield [
            [split["file"]],
            [split["start"]],
            [offsets],
            [successors],
            [exit_offsets],
        ]


def _validate_files_complete(files: DataFrame, entry_points: DataFrame) -> None:
    end_offsets = entry_points.groupBy("file").agg(F.max("exit").alias("end"))
    if (
        corrupt_file := files.join(end_offsets, "file", "left")
        .filter("NOT end <=> length")
        .first()
    ):
        raise ValueError(
            f"{corrupt_file.file} has {corrupt_file.length} bytes, but its records end at {corrupt_file.end or 0}"
        )


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for split in _iter_rows(batches):
        offsets = np.array(split["offsets"])
        successors = np.array(split["successors"])
        entry_offset = split["offset"]
        is_record = boundary_chain.find_reachable_offsets(
            offsets, successors, entry_offset
        )
        with open_file(split["file"]) as file:
            data = file.read_at(split["exit"] - entry_offset, entry_offset)
        is_record &= successors <= entry_offset + len(data)
        records, n_bytes = [], 0
        for offset, successor in zip(
            offsets[is_record], successors[is_record], strict=True
        ):
            fields, payload = parse_record(
                data[offset - entry_offset : successor - entry_offset]
            )
            records.append(
                (split["file"], offset, fields, payload, payload_digest(payload))
            )
            n_bytes += len(payload)
            if n_bytes >= BATCH_BYTES:
                yield list(zip(*records, strict=True))
                records, n_bytes = [], 0
        if records:
            yield list(zip(*records, strict=True))
