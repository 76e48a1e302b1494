"""Tests for the corpus pipeline on a small corpus. All texts and email addresses are synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.comparing import rows
from tests.llm.corpus import replace_random_words, prose, make_docs_with_ids
from tillback.llm.queries import PACKING_TOKENIZER
from tillback.llm.token_ids import get_tokenizer_path
from tillback.sources.scratch import materialize

CLEAN = prose(300, 1)
PRIVATE = prose(80, 2)
LONG = prose(30_000, 3)
CORPUS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, CLEAN),
    (3, replace_random_words(CLEAN, 2, 0)),
    (4, f"{PRIVATE} jo@example.com"),
    (5, "spam " * 200),
    (6, None),
    (7, ""),
    (None, LONG),
]
CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "class_id",
    "pii",
    "redacted",
    "ids",
    "offset",
    "a.b",
)


def corpus(spark):
    null_string = F.lit(None).cast("string")
    metadata_cols = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return make_docs_with_ids(spark, CORPUS).withColumns(
        metadata_cols | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(spark):
    docs = corpus(spark)
    expected_ids_by_stage = [
        [None, 1, 1, 2, 3, 4],
        [None, 1, 4, 5, 6, 7],
        [None, 1, 1, 2, 3, 4, 5, 6, 7],
    ]
    for (_, stage), expected_ids in zip(
        STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs, ""))
        assert result_df.dtypes == docs.dtypes
        assert [(row[0], *row[5:]) for row in rows(result_df)] == [
            (n, *["own"] * 8) for n in expected_ids
        ]
    assert STAGES[-1][1](spark, docs, "").filter("piece = 0").count() == len(CORPUS)


def test_output_is_filtered_deduplicated_and_redacted(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    ids_by_doc = {}
    for doc_id, _, id_bytes in rows(
        run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {1: CLEAN, 4: f"{PRIVATE} [EMAIL]", None: LONG}


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpus(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
