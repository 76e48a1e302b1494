"""Read and write WARC archives, with each task processing one file at a time.

Tasks stream files through ``pyarrow.fs``, so memory use stays low regardless of archive size.
Archives can be stored on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.llm.bounded import broadcast_if_small
from tillback.llm.tasks import (
    map_batches,
    map_partitions,
    sanitize_text,
    slice_texts_by_bytes,
)
from tillback.llm.warc_format import (
    WarcRecord,
    build_gzip_member,
    compute_warc_digest,
    read_records,
)
from tillback.operators.relational import lookup_join
from tillback.session import get_shuffle_partitions
from tillback.sources.files import Folder
from tillback.sources.scratch import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record, and the others as revisit records. The manifest (``path``,
    ``records``, ``length``) is written to ``<folder>/manifest``, which must not already exist. It
    is committed only after all tasks succeed, and omits files from failed or duplicate attempts.

    A null ``html`` becomes an empty payload. A null URL is written as ``about:blank``, and spaces
    and control characters in URLs are percent-encoded. A row with a null id is always a response.
    Duplicate rows each get a record. Other columns are ignored, and empty input writes no archives.
    """
    spark = pages_df.sparkSession
    output_dir = Folder(pages_df.sparkSession, folder)
    payload = sanitize_text("html").cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256))
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload, content_hash
    )
    hashed_df = hashed_df.toDF("page_id", "url", "payload", "content")
    revisits_df = _find_revisits(
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
    )
    records_df = hashed_df.join(
        broadcast_if_small(revisits_df), ["page_id", "content"], "left"
    )
    output_dir.make_folder("archives")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, output_dir.uri("archives"), date, file_bytes
    )
    map_partitions(records_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        output_dir.path("manifest")
    )
    return spark.read.parquet(output_dir.path("manifest"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``*.warc.gz`` under a folder, for archives without a manifest."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files_df = spark.read.format("binaryFile").options(**options).load(folder)
    return files_df.selectExpr("_metadata.file_path AS path")


def read_archives(files_df: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives whose URIs are in the ``path`` column, returning one row per record.

    Each gzip member is decompressed incrementally and framed by its Content-Length, and its block
    and payload digests are verified. A corrupt record raises an error with the file and offset. If
    ``strict`` is false, it instead yields a row with ``problem`` set and no payload, and reading
    continues.

    ``payload`` is the record block without its HTTP header. A revisit record has no payload, but
    carries the ``payload_bytes`` and ``payload_digest`` of the record it refers to. Missing fields
    are null. An empty file produces no rows, and null or duplicate paths are ignored.
    """

    def read_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for path in batch["path"].to_pylist():
            fs, fs_path = _resolve_file_system(path)
            rows, buffered_bytes = [], 0
            with fs.open_input_file(fs_path) as stream:
                for record in read_records(stream):
                    if strict and record.problem:
                        raise ValueError(
                            f"{path}, offset {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths_df = files_df.select("path").dropna().distinct()
    return map_batches(
        paths_df.repartition(get_shuffle_partitions(files_df.sparkSession)),
        read_files,
        _RECORD_SCHEMA,
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping Hadoop's ``s3a`` to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Return duplicate pages, with ``original`` set to the largest id with the same ``content``."""
    hashes_df = materialize(pages_df.select("page_id", "content"))
    groups_df = hashes_df.groupBy("content").agg(F.max("page_id"), F.count("*"))
    originals_df = (
        groups_df.toDF("content", "original", "pages").filter("pages > 1").drop("pages")
    )
    revisits_df = lookup_join(hashes_df, originals_df, "content").filter(
        "page_id < original"
    )
    return materialize(revisits_df.distinct())


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    fs, fs_path = _resolve_file_system(folder)
    chunks = (
        batch[span]
        for batch in batches
        for span in slice_texts_by_bytes(batch["payload"])
    )
    members = (
        _serialize_page(page, folder, date)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for first_member in members:
        filename = f"{uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(f"{fs_path}/{filename}", compression=None) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= file_bytes:
                    break
        yield {
            "path": [f"{folder}/{filename}"],
            "records": [n_records],
            "length": [n_bytes],
        }


def _serialize_page(page: dict, folder: str, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{folder}/{page_id}/' + page['content'].hex()).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] is not None
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "")
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = build_record_id(page["original"])
        headers["Refers-To-Page-ID"] = page["original"]
    return build_gzip_member(
        headers, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _record_to_row(path: str, record: WarcRecord) -> dict:
    def parse_int64(text: str | None) -> int | None:
        is_int64 = (
            re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_int64 else None

    get_header = record.headers.get
    payload = record.payload
    content_length = parse_int64(record.http_headers.get("content-length"))
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": parse_int64(get_header("page-id")),
        "refers_to": parse_int64(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "content_type": record.http_headers.get(
            "content-type", get_header("content-type")
        ),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": get_header("warc-payload-digest"),
        "payload": payload,
        "problem": record.problem,
    }
