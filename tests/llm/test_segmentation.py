"""Test segmentation sampling against exhaustive enumeration on short texts."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import make_docs, prose, make_docs_with_ids
from tillback.llm.piece_lattice import Vocabulary
from tillback.llm.queries import PIECE_MODEL, sampled_segmentations
from tillback.llm.segmentation import decode_ids, sample_segmentations, sample_texts
from tillback.llm.token_ids import get_tokenizer_path


@cache
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(PIECE_MODEL))


def enumerate_segmentations(text, alpha):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))

    def find_paths(suffix):
        splits = [
            (model.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return (
            [(n, *tail) for n, rest in splits if n for tail in find_paths(rest)]
            if suffix
            else [()]
        )

    paths = find_paths(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [alpha * vocabulary().log_weight[list(path)].sum() for path in paths]
    )
    return dict(zip(paths, weights / weights.sum(), strict=True))


def draw_samples(text, num_trials, num_samples, alpha):
    seeds = np.arange(num_trials, dtype=np.uint64)
    _, columns = sample_texts(
        vocabulary(), pa.array([text] * num_trials), seeds, num_samples, alpha
    )
    return [row | {"ids": tuple(row["ids"])} for row in pa.table(columns).to_pylist()]


def test_oversized_sample_returns_every_segmentation_once():
    probs = enumerate_segmentations("then it", 0.5)
    samples = draw_samples("then it", 1, 1000, 0.5)
    assert len(samples) == len(probs) > 20
    assert {row["ids"]: math.exp(row["log_prob"]) for row in samples} == pytest.approx(
        probs
    )
    assert {row["log_inclusion"] for row in samples} == {0}
    assert sorted(samples, key=lambda row: -row["perturbed"]) == samples


def test_samples_without_replacement_with_unbiased_importance_weights():
    probs = enumerate_segmentations("of it", 0.1)
    num_trials = 20_000
    samples = draw_samples("of it", num_trials, 2, 0.1)
    counts = Counter((row["sample"], row["ids"]) for row in samples)
    weights = Counter()
    for row in samples:
        weights[row["ids"]] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_trials
        )
    for path, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in probs.items() if other != path
        )
        assert counts[0, path] / num_trials == pytest.approx(prob, abs=0.012)
        assert counts[1, path] / num_trials == pytest.approx(
            second_draw_prob, abs=0.012
        )
        assert weights[path] == pytest.approx(prob, abs=0.012)


def test_every_sample_is_distinct_and_decodes_to_its_text(spark):
    rng = random.Random(0)
    symbols = [*"the an  \n\té😀中▁ﬁ\x00\U0010ffff", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(50))) for _ in range(300)]
    texts += [prose(400_000), "a" * 20_000, " " * 100]
    path = get_tokenizer_path(PIECE_MODEL)
    decoded = decode_ids(sample_segmentations(make_docs(spark, texts), path), path)
    decoded = rows(decoded.select("doc_id", F.xxhash64("ids"), "text", "round_trip"))
    assert all(
        text == texts[doc_id] and round_trip for doc_id, _, text, round_trip in decoded
    )
    assert len(set(decoded)) == len(decoded) and len(
        {row[0] for row in decoded}
    ) == len(texts)


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    text = " Grüße,  𝔴orld\n"
    ids = SentencePieceProcessor(model_file=path).encode(
        text, add_bos=True, add_eos=True
    )
    id_lists = [ids, [], None, [None], [32_000], [3 + 0xFF]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n long, ids array<int>")
    decoded = [row[1] for row in rows(decode_ids(df, path), "n", "text")]
    assert decoded == [text, "", None, None, None, "\ufffd"]


def test_sampling_is_deterministic_per_key_and_seed(spark):
    docs = make_docs(spark, [prose(30)] * 20)
    path = get_tokenizer_path(PIECE_MODEL)
    samples = rows(sample_segmentations(docs, path), "doc_id", "sample", "ids")
    resampled = sample_segmentations(docs.filter("doc_id >= 5").repartition(4), path)
    assert rows(resampled, "doc_id", "sample", "ids") == samples[15:]
    assert len({tuple(ids) for *_, ids in samples}) == 60
    assert (
        rows(sample_segmentations(docs, path, seed=1), "doc_id", "sample", "ids")
        != samples
    )


def test_handles_nulls_duplicates_and_column_collisions(spark):
    docs = make_docs_with_ids(spark, [(None, None), (1, ""), (1, "")]).withColumn(
        "ids", F.lit("x")
    )
    path = get_tokenizer_path(PIECE_MODEL)
    actual = rows(
        sample_segmentations(docs, path), "doc_id", "ids", "log_inclusion", "round_trip"
    )
    assert actual == [(None, [], 0, True), (1, [], 0, True), (1, [], 0, True)]
    assert sample_segmentations(docs.limit(0), path).collect() == []


def test_generated_documents_round_trip(spark):
    result = sampled_segmentations(spark, get_data_dir("sf0.001"))
    assert rows(result.selectExpr("count(DISTINCT doc_id)", "every(round_trip)")) == [
        (200, True)
    ]
