"""Tests for the Jaccard similarity join against a brute-force reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import (
    collect_by_key,
    reference_components,
    make_docs,
    replace_random_words,
    prose,
    make_docs_with_ids,
)
from tillback.llm import minhash
from tillback.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    find_jaccard_components,
)
from tillback.llm.queries import near_duplicate_texts, read_table


def shingles(text):
    words = (text or "").encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]
    return reference_components(len(texts), edges)


def collect_sorted_by_id(df):
    return [
        (row.n_links, row.class_id) for _, row in sorted(collect_by_key(df).items())
    ]


@pytest.mark.parametrize("blocks", [{}, {"block_documents": 16, "block_bytes": 20_000}])
def test_edges_and_components_are_independent_of_block_size(spark, blocks):
    base_text = prose(150, 1)
    shared_prefix = prose(70, 2)
    chain_words = prose(400, 3).split()
    long_text = prose(60_000, 4)
    boundary_words = prose(54, 5).split()
    texts = [
        *(replace_random_words(base_text, n % 5, n) for n in range(120)),
        *(f"{shared_prefix} {prose(5 + n, 100 + n)}" for n in range(40)),
        *(" ".join(chain_words[n : n + 100]) for n in range(0, 300, 8)),
        *(" ".join(boundary_words[:n]) for n in (54, 44, 43)),
        *(
            long_text,
            replace_random_words(long_text, 500, 0),
            long_text[:100_000] + prose(40_000, 6),
        ),
        *(
            None,
            None,
            "",
            " ",
            "one",
            "one",
            " one\n",
            "one two",
            "One",
            "a " * 6,
            "a " * 5,
        ),
    ]
    result_df = find_jaccard_components(
        make_docs(spark, texts), JaccardSettings(**blocks)
    )
    assert collect_sorted_by_id(result_df) == brute_force_components(texts)


def test_generated_documents_match_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    texts = [
        text
        for _, text in rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    ]
    assert collect_sorted_by_id(
        near_duplicate_texts(spark, data_dir)
    ) == brute_force_components(texts)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text, other_text = prose(80), prose(80, 1)
    docs = make_docs_with_ids(
        spark,
        [(7, text), (7, text), (-3, other_text), (9, text), (None, text), (5, None)],
    )
    docs = docs.withColumns(
        dict.fromkeys(("id", "node", "kept", "class_id", "n_rows"), F.lit("x"))
    )
    assert rows(find_jaccard_components(docs)) == [
        (-3, -3, 0, True, 1),
        (5, 5, 0, True, 1),
        (7, 7, 1, True, 2),
        (9, 7, 1, False, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (-3, other_text),
        (5, None),
        (7, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs(spark, [])).collect() == []


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_min_required_matches_is_where_posterior_crosses_tolerance(compared):
    similarity = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = minhash.min_required_matches(compared, 0.8, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = []
    for seed in range(400):
        words = prose(104, seed).split()
        texts += [" ".join(words[:n]) for n in (104, 84, 44)]
    settings = JaccardSettings()
    base_indices = np.arange(0, len(texts), 3)
    signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 5), settings.signature_values
    )
    match_rates = (signatures[base_indices] == signatures[base_indices + 1]).mean(
        axis=1
    )
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.15)
    assert (
        len(
            minhash.prune_pairs(
                signatures, base_indices, base_indices + 1, settings.stages()
            )[0]
        )
        == 400
    )
    assert (
        len(
            minhash.prune_pairs(
                signatures, base_indices, base_indices + 2, settings.stages()
            )[0]
        )
        == 0
    )
