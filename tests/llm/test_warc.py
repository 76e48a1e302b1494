"""Test WARC round trips and the handling of deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import prose
from tillback.llm.queries import archive_round_trip, read_table
from tillback.llm.warc import list_archives, read_archives, write_archives
from tillback.llm.warc_format import (
    build_gzip_member,
    compute_warc_digest,
    read_records,
)

NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload):
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": compute_warc_digest(payload),
    }
    return build_gzip_member(headers, payload)


def make_modified_member(old, new):
    return gzip.compress(gzip.decompress(member(b"middle")).replace(old, new, 1))


def test_members_are_framed_by_length_regardless_of_payload():
    random_bytes = random.Random(0).randbytes(300_000)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        member(b"inner"),
        random_bytes,
        b"a" * 5_000_000,
        b"z",
    ]
    members = list(map(member, payloads))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(6)
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_modified_member(b"middle", b"muddle"), "wrong block digest"),
        (
            make_modified_member(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "wrong payload digest",
        ),
        (make_modified_member(b"Length: 6", b"Length: 5"), "does not end"),
        (make_modified_member(b"Length: 6", b"Length: 700"), "does not end"),
        (make_modified_member(b"Length: 6", b"Length: six"), "no Content-Length"),
        (make_modified_member(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (member(b"middle")[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all", "incorrect header check"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    first, corrupt, last = read_records(
        io.BytesIO(member(b"first") + damaged + member(b"last"))
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"first", None, b"last")
    assert problem in corrupt.problem


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut off.warc.gz").write_bytes(member(b"whole") + member(b"cut")[:-20])
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    files = list_archives(spark, str(tmp_path))
    actual = rows(read_archives(files, strict=False), "payload", "problem")
    assert actual == [(None, "the archive ends inside a record"), (b"whole", None)]
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(files).collect()


@pytest.mark.parametrize("least", [0, 5])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, least):
    long_page = prose(500_000)
    input_rows = [
        (1, "a\r\nb", "é😀"),
        (9, None, "é😀"),
        (4, "u", None),
        (2, "u", ""),
        (2, "u", ""),
    ]
    input_rows += [(None, "u", "é😀"), (-7, "u", long_page)]
    pages = spark.createDataFrame(input_rows, PAGES_SCHEMA).withColumn(
        "payload", F.lit(0)
    )
    files = write_archives(pages, str(tmp_path / "a b"), NOON, least, file_bytes=1)
    records = read_archives(files)
    empty_page_fields = ("response", None, 0, b"") if least else ("revisit", 4, 0, None)
    columns = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload")
    assert rows(records, *columns) == [
        (None, "u", "response", None, 6, "é😀".encode()),
        (-7, "u", "response", None, len(long_page), long_page.encode()),
        (1, "a%0D%0Ab", "revisit", 9, 6, None),
        *[(2, "u", *empty_page_fields)] * 2,
        (4, "u", "response", None, 0, b""),
        (9, "about:blank", "response", None, 6, "é😀".encode()),
    ]
    revisit, response = records.filter("page_id IN (1, 9)").orderBy("page_id").collect()
    assert revisit.refers_to_record == response.record_id != revisit.record_id
    assert files.count() == list_archives(spark, str(tmp_path)).count() == 7


def test_empty_input_writes_no_files(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), NOON)
    assert files.collect() == read_archives(files).collect() == []


def test_generated_pages_round_trip(spark):
    data_dir = get_data_dir("sf0.01")
    expected = []
    for page_id, html in rows(read_table(spark, data_dir, "pages"), "page_id", "html"):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected.append((page_id, len(html.encode()), digest, "response", None))
    assert rows(archive_round_trip(spark, data_dir)) == expected
