"""Tests that WARC archives round-trip pages without spurious records. All pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from adtally.llm.warc import (
    SPLIT_BYTES,
    build_page_index,
    read_warc,
    task_count,
    write_warc,
)
from adtally.llm.warc_records import serialise_record
from adtally.sources.tables import local_table
from tests.llm.support import in_order, random_text, with_clashing_columns

# A fake WARC record to embed in payloads.
FORGED_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nfake"
)


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_clashing_columns(local_table(spark, rows, schema))


def figures(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(root, name, content):
    Path(root).mkdir(exist_ok=True)
    Path(root, name).write_bytes(content)


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_duplicates_become_revisit_records_referencing_largest_id(
    spark, root, gzip_level
):
    long_html = random_text(60_000, 0) + FORGED_RECORD * 3
    cases = [
        *[
            (1, "<p>é</p>", 3),
            (3, "<p>é</p>", None),
            (None, "<p>é</p>", 3),
            (4, None, 5),
        ],
        *[
            (5, "", None),
            (6, "twice", None),
            (6, "twice", None),
            (7, long_html, 8),
            (8, long_html, None),
        ],
    ]
    urls = [None, "", "http://example.com/a b\r\nWARC-Type: revisit"]
    rows = [(page_id, urls[(page_id or 0) % 3], html) for page_id, html, _ in cases]
    write_warc(make_pages_df(spark, rows).coalesce(2), root, gzip_level=gzip_level)
    index = build_page_index(read_warc(spark, root, split_bytes=100_000)).drop("url")
    assert in_order(index.collect()) == in_order(
        (page_id, *figures(html), "revisit" if original_id else "response", original_id)
        for page_id, html, original_id in cases
    )


def test_small_payloads_are_written_as_standard_response_records(spark, root):
    pages = make_pages_df(
        spark, [(page_id, "http://example.com/", "ab") for page_id in (1, 2)]
    ).coalesce(1)
    write_warc(
        pages, root, min_revisit_bytes=3, captured_at=datetime(2024, 3, 1, tzinfo=UTC)
    )
    (file,) = Path(root).glob("*.warc.gz")
    _, *records = gzip.decompress(file.read_bytes()).split(b"WARC/1.1\r\n")
    assert len(records) == 2
    for header, _, block in (record.partition(b"\r\n\r\n") for record in records):
        fields = dict(line.split(": ") for line in header.decode().split("\r\n"))
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            "response",
            "2024-03-01T00:00:00Z",
        )
        assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(
            b"\r\n\r\nab\r\n\r\n"
        )
        assert int(fields["Content-Length"]) == len(block) - 4


@pytest.mark.parametrize("split_bytes", [331, 10**6])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, root, split_bytes
):
    expected = []
    for name, level in (("plain.warc", None), ("stored.warc.gz", 0)):
        nested_record = serialise_record({"WARC-Type": "resource"}, b"inner", level)
        payloads = [
            nested_record * count + FORGED_RECORD.encode()
            for count in (0, 9, 1, 0, 20, 2)
        ]
        records = [
            serialise_record({"WARC-Type": "resource"}, payload, level)
            for payload in payloads
        ]
        write_archive(root, name, b"".join(records))
        expected += [
            (len(b"".join(records[:i])), payload) for i, payload in enumerate(payloads)
        ]
    rows = read_warc(spark, root, split_bytes).collect()
    assert sorted((row.offset, bytes(row.payload)) for row in rows) == sorted(expected)


@pytest.mark.parametrize(("name", "level"), [("cut.warc", None), ("cut.warc.gz", 6)])
def test_truncated_file_raises_if_strict_and_otherwise_returns_complete_records(
    spark, root, name, level
):
    record = serialise_record(
        {"WARC-Type": "resource", "Note": "folded\r\n line"}, b"x" * 50, level
    )
    write_archive(root, name, (record * 3)[:-9])
    with pytest.raises(ValueError, match="its records end at"):
        read_warc(spark, root)
    rows = read_warc(spark, root, strict=False).collect()
    assert [row.fields["note"] for row in rows] == ["folded line"] * 2


@pytest.mark.parametrize(
    ("n_splits", "n_tasks"), [(3, 3), (500, 32), (32_000_000, 1_000_000)]
)
def test_task_count_scales_with_cores_then_input_size(n_splits, n_tasks):
    assert task_count(n_splits, SPLIT_BYTES, n_cores=8) == n_tasks


def test_empty_input_returns_no_rows(spark, root):
    write_warc(make_pages_df(spark, []), root)
    assert build_page_index(read_warc(spark, root)).collect() == []
