"""Tests for the multi-index and embedding deduplication against a brute-force reference."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import reference_components
from tillback.llm.embedding_dedup import (
    IndexSettings,
    find_embedding_components,
    measure_recall,
)
from tillback.llm.multi_index import MultiIndex, normalize_rows
from tillback.llm.queries import near_duplicate_vectors
from tillback.llm.sign_sketch import (
    SKETCH_BITS,
    hamming_distances,
    max_hamming_distance,
    compute_sign_sketches,
)


def table(spark, vectors, element_type="float"):
    records = [
        (n, v.tolist() if isinstance(v, np.ndarray) else v)
        for n, v in enumerate(vectors)
    ]
    return spark.createDataFrame(
        records, f"vec_id long, embedding array<{element_type}>"
    )


def make_neighbours(vectors, cosines, rng):
    noise = rng.standard_normal(vectors.shape)
    noise = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def brute_force_components(vectors):
    normalized = normalize_rows(vectors.astype(np.float32))
    return reference_components(
        len(normalized),
        np.argwhere(np.triu(normalized @ normalized.T >= 0.9, 1)).tolist(),
    )


def test_traversal_visits_all_cells_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6, 0.9, 0.9)
    centroids = np.array([[*row, *column] for row, column in product(*index.codebooks)])
    order = np.column_stack(list(index.traverse(vectors)))
    assert (np.sort(order, axis=1) == np.arange(36)).all()
    assert (
        np.diff(np.linalg.norm(vectors[:, None] - centroids[order], axis=2)) > -1e-5
    ).all()


def test_large_cluster_does_not_inflate_probe_count():
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.standard_normal((6000, 64)))
    cluster = make_neighbours(base[[0] * 3000], np.full(3000, 0.995), rng)
    index = MultiIndex.fit(np.concatenate([base, cluster]), 128, 0.9, 0.96)
    assert index.probes < 1.5 * MultiIndex.fit(base, 128, 0.9, 0.96).probes
    cells = index.nearest_cells(cluster)
    assert all(
        (cells == primary_cell).any(axis=1).all() for primary_cell in set(cells[:, 0])
    )


def test_single_cluster_sample_maps_to_one_cell():
    rng = np.random.default_rng(6)
    cluster = make_neighbours(
        normalize_rows(np.ones((500, 16))), np.full(500, 0.995), rng
    )
    assert not MultiIndex.fit(cluster, 8, 0.9, 0.96).nearest_cells(cluster).any()


@pytest.mark.parametrize("dimension", [64, 768])
def test_sketch_filter_keeps_pairs_at_threshold_and_rejects_unrelated_pairs(dimension):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((3000, dimension)))
    neighbours = make_neighbours(base, np.full(3000, 0.9), rng)
    distances = hamming_distances(
        compute_sign_sketches(base), compute_sign_sketches(neighbours)
    )
    passed = distances <= max_hamming_distance(0.9, IndexSettings().sketch_misses)
    assert passed.trace() >= 2995 and passed.sum() - passed.trace() <= 5
    assert max_hamming_distance(0.9, 0) == SKETCH_BITS


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((3000, 64)))
    vectors = np.concatenate(
        [base, 7 * make_neighbours(base, rng.uniform(0.89, 0.91, 3000), rng)]
    )
    input_df = table(spark, vectors)
    expected_degrees = np.array(brute_force_components(vectors))[:, 0]
    result_df = find_embedding_components(input_df)
    actual_degrees = np.array(rows(result_df, "vec_id", "n_links"))[:, 1]
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.93 * expected_degrees.sum()
    counts = expected_degrees[::50].sum(), actual_degrees[::50].sum()
    assert rows(measure_recall(input_df, result_df)) == [
        (*counts, counts[1] / counts[0])
    ]


@pytest.mark.parametrize("block", [8192, 64])
def test_clusters_duplicates_and_chains_match_brute_force_at_any_block_size(
    spark, block
):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((600, 16)))
    cluster = make_neighbours(base[[0] * 400], rng.uniform(0.995, 1, 400), rng)
    chain = [
        np.cos(angle) * base[1] + np.sin(angle) * base[2]
        for angle in np.arange(0, 2, 0.3)
    ]
    vectors = np.concatenate([base, cluster, base[[3] * 300], cluster[:20], chain])
    settings = IndexSettings(target_recall=1.0, block_vectors=block)
    actual = rows(find_embedding_components(table(spark, vectors), settings))
    assert [
        (degree, component_id) for _, degree, component_id, _ in actual
    ] == brute_force_components(vectors)
    assert all(
        is_kept == (vec_id == component_id)
        for vec_id, _, component_id, is_kept in actual
    )


@pytest.mark.parametrize("block", [8192, 64])
def test_sketch_filter_preserves_edges_in_large_cluster_and_isolated_pairs(
    spark, block
):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.standard_normal((2000, 64)))
    cluster = base[0] * rng.uniform(1, 2, (1100, 1))
    vectors = np.concatenate(
        [base, cluster, make_neighbours(base[:300], np.full(300, 0.995), rng)]
    )
    result_df = find_embedding_components(
        table(spark, vectors), IndexSettings(block_vectors=block)
    )
    assert [
        (degree, component_id) for _, degree, component_id, _ in rows(result_df)
    ] == brute_force_components(vectors)


def test_duplicate_id_matches_on_only_one_of_its_vectors(spark):
    records = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0]), (3, [0.0, 1.0])]
    input_df = spark.createDataFrame(records, "vec_id long, embedding array<float>")
    result_df = find_embedding_components(input_df)
    assert rows(result_df, "n_links") == [(0,), (1,), (1,)]
    assert rows(measure_recall(input_df, result_df, every=1)) == [(2, 2, 1.0)]


def test_handles_invalid_vectors_mixed_dimensions_and_duplicate_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    vectors = [
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, -0.0],
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
        *invalid,
    ]
    input_df = table(spark, vectors, "double")
    input_df = input_df.union(input_df).union(
        input_df.withColumn("vec_id", F.lit(None))
    )
    input_df = input_df.withColumns(
        dict.fromkeys(("vector", "kept", "node"), F.lit("x"))
    )
    expected_valid = [(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 0, 3), (4, 1, 4), (5, 1, 4)]
    actual = rows(
        find_embedding_components(input_df), "vec_id", "n_links", "component_id"
    )
    assert actual == expected_valid + [(n, 0, n) for n in range(6, 18)]
    assert find_embedding_components(input_df.limit(0)).collect() == []


def test_generated_vectors_have_no_near_duplicates(spark):
    result_df = near_duplicate_vectors(spark, get_data_dir("sf0.01"))
    assert rows(result_df) == [(n, 0, n, True) for n in range(500)]
