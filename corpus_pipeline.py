"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized as Parquet on shared storage, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.llm.jaccard_join import drop_near_duplicates
from tillback.llm.packing import pack_documents
from tillback.llm.pii import redact_text_column
from tillback.llm.queries import PACKING_TOKENIZER, read_table
from tillback.llm.repetition import drop_low_quality
from tillback.llm.token_ids import get_tokenizer_path
from tillback.session import build_session
from tillback.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    All other rows pass through unchanged, including duplicates and rows with nulls in other columns.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster: the lowest ``doc_id``.

    Rows with a null ID or no words in their text are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and update ``n_chars`` for modified texts.

    No rows are dropped. Null, empty and PII-free texts, and all other columns, are unchanged.
    """
    return redact_text_column(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids`` and position in a 2048-token sequence.

    Every row is packed; a null or empty text produces only the end-of-document token.
    """
    packed_df = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    piece_cols = (
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    )
    return packed_df.select(*piece_cols, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)
