"""Queries that run each corpus operator over a full table with its production settings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.llm.embedding_dedup import find_embedding_components
from tillback.llm.jaccard_join import find_jaccard_components
from tillback.llm.main_text import extract_main_text
from tillback.llm.packing import tokenize_and_split, pack_pieces, estimate_pool_count
from tillback.llm.pii import redact_personal_data
from tillback.llm.pii_spans import BASE_KINDS
from tillback.llm.repetition import BASE_COUNT_COLUMNS, evaluate_quality
from tillback.llm.secret_scan import DETECTORS, find_secrets, group_secrets_by_document
from tillback.llm.segmentation import sample_segmentations
from tillback.llm.token_ids import get_tokenizer_path
from tillback.llm.url_filter import UrlRule, classify_urls, extract_path
from tillback.llm.warc import read_archives, write_archives
from tillback.operators.relational import lookup_join
from tillback.sources.scratch import new_scratch_path
from tillback.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their inclusion scores."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is labelled
    bad if its document is low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path("url"), r"/([0-9]{1,18})(/|\.html)?\z", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "greatest(quality = 0, toxic = 1) AS bad"
    )
    labelled_urls = lookup_join(
        pages.select("url", doc_id.alias("doc_id")), labels, "doc_id"
    )
    reputation_cols = ("labelled_pages", "bad_rate", "bad_rate_bound")
    classified = classify_urls(pages, labelled_urls, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *reputation_cols
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER))
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, estimate_pool_count(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document, using ``doc_id`` as repository and ``source`` as owner."""
    docs = read_table(spark, data_dir, "documents")
    secrets_by_doc = group_secrets_by_document(
        docs, find_secrets(docs, repository="doc_id", owner="source")
    )
    base_kinds = [detector.kind for detector in DETECTORS if detector.base]
    verdict_counts = (
        F.expr(
            f"bigint(size(filter(secrets, s -> s.verdict = '{verdict}'))) AS n_{verdict}"
        )
        for verdict in ("live", "example", "placeholder")
    )
    return secrets_by_doc.select(
        "doc_id", *_summarize_spans("secrets", base_kinds), *verdict_counts
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans detected in each document."""
    redacted = redact_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return redacted.select("doc_id", *_summarize_spans("pii", BASE_KINDS))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a word 5-gram Jaccard threshold of 0.8."""
    return find_jaccard_components(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's component and link count at a cosine similarity threshold of 0.9."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch directory and read the records back."""
    pages = read_table(spark, data_dir, "pages")
    files = write_archives(pages, new_scratch_path(spark, "warc"), datetime.now(UTC))
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    records = read_archives(files)
    return records.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(docs).drop("text")
    leading_cols = ["doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def _summarize_spans(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for base span counts by kind, a base span checksum, and all spans as text."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = f"filter({spans_col}, s -> s.base)"
    counts = (
        f"bigint(size(filter({base_spans}, s -> s.kind = '{k}'))) AS n_{k}"
        for k in base_kinds
    )
    checksum = f"sha2({serialize_spans(base_spans)}, 256) AS base_sha256"
    return [
        F.expr(expr)
        for expr in (*counts, checksum, f"{serialize_spans(spans_col)} AS spans")
    ]
