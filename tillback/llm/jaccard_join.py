"""Self-join documents on the Jaccard similarity of their word shingles.

1. Compute a MinHash signature per text and collapse identical shingle sets into one node.
2. Hash each signature band into an LSH bucket. Nodes that share a bucket are candidates.
3. Compare each candidate pair's signatures in stages, pruning the pair as soon as the posterior
   probability that it reaches the threshold falls below a tolerance (BayesLSH-Lite;
   Satuluri and Parthasarathy, 2012).
4. Shuffle the texts of the remaining pairs and compare their shingle sets exactly.

Steps 3 and 4 operate on tiles: two blocks of bounded size, or one block paired with itself. Large
buckets and clusters are spread over many tiles, and pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillback.llm import minhash
from tillback.llm.bounded import broadcast_if_small
from tillback.llm.links import (
    LINK_REPORT_SCHEMA,
    LinkAccumulator,
    collapse_exact_duplicates,
    assign_components,
    deduplicate_by_id,
)
from tillback.llm.tasks import (
    map_batches,
    map_groups,
    slice_by_size,
    sanitize_text,
    slice_texts_by_bytes,
    temp_column_name,
)
from tillback.llm.words import concat_ranges, to_byte_buffer
from tillback.operators.relational import lookup_join
from tillback.sources.scratch import materialize

_SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "fingerprint": pa.binary(),
        "text_bytes": pa.int64(),
        "signature": pa.binary(),
    }
)
_ASSIGNMENT_SCHEMA = pa.schema(
    {"node": pa.int64(), "home": pa.int64(), "partner_home": pa.int64()}
)
_PAIR_BATCH_SIZE = 1 << 16
_PAIR_SAMPLE_STRIDE = 61


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and MinHash LSH parameters for the join.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is
    pruned with probability about 2e-6. Both fall steeply above it. Block sizes only affect task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    values_per_stage: int = 32
    tolerance: float = 1e-6
    block_documents: int = 1024
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def signature_values(self) -> int:
        """Number of hash values in a MinHash signature."""
        return self.bands * self.band_values

    def stages(self) -> list[tuple[int, int]]:
        """Return the cumulative (values compared, matches required) for each pruning stage."""
        step = self.values_per_stage
        total = self.signature_values
        ends = [*range(step, total, step), total]
        return [
            (end, minhash.min_required_matches(end, self.threshold, self.tolerance))
            for end in ends
        ]


def find_jaccard_components(
    docs: DataFrame,
    settings: JaccardSettings | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with ``key``, ``class_id``, ``n_links``, ``kept`` and ``n_rows``.

    Two documents are linked if their similarity is at or above the threshold. ``n_links`` counts
    directly linked documents, including exact duplicates. ``class_id`` is the minimum key in the
    connected component, and the document with that key is marked ``kept``.

    Keys must be integers. Rows with the same key are counted in ``n_rows`` and treated as one
    document, whose text is chosen deterministically; null keys are dropped. Null texts and texts
    without words have no links. A text shorter than one shingle links only to texts with the same
    words. Texts are never truncated. Other columns are ignored. Empty input gives empty output.
    """
    settings = settings or JaccardSettings()
    texts = docs.select(
        F.col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    items = materialize(
        deduplicate_by_id(
            map_batches(texts, partial(_sketch_batch, settings), _SKETCH_SCHEMA)
        )
    )
    nodes = materialize(
        collapse_exact_duplicates(items, "text_hash", "text_bytes", "signature")
    )
    assignments = _prune_candidates(_find_candidates(nodes, settings), settings)
    components = assign_components(
        items, nodes, _verify_candidates(assignments, nodes, texts, settings)
    )
    return components.toDF(key, "class_id", "n_links", "kept", "n_rows")


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the minimum-key row, unchanged, of each component from :func:`find_jaccard_components`.

    If several rows share that key, keep one whose text was used in the comparison. Rows with a
    null key belong to no component and are all kept.
    """
    components = find_jaccard_components(docs, settings, key, text)
    affected = materialize(
        components.filter("NOT kept OR n_rows > 1").select(key, "kept")
    )
    unaffected = docs.join(broadcast_if_small(affected.select(key)), key, "left_anti")
    duplicate_key_rows = docs.join(
        broadcast_if_small(affected.filter("kept").select(key)), key, "left_semi"
    )
    row_col = temp_column_name()
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    selected_row = F.min_by(F.struct(*columns), F.xxhash64(sanitize_text(text))).alias(
        row_col
    )
    return unaffected.select(*columns).union(
        duplicate_key_rows.groupBy(key).agg(selected_row).select(f"{row_col}.*")
    )


def _sketch_batch(settings: JaccardSettings, batch: pa.RecordBatch) -> Iterator[dict]:
    for row_slice in slice_texts_by_bytes(batch["text"]):
        texts = batch["text"][row_slice]
        shingle_sets = minhash.compute_shingle_sets(texts, settings.shingle_words)
        signatures = minhash.compute_signatures(shingle_sets, settings.signature_values)
        yield {
            "id": batch["id"][row_slice],
            "text_hash": batch["text_hash"][row_slice],
            "fingerprint": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "text_bytes": np.diff(to_byte_buffer(texts)[1]),
            "signature": [signature.tobytes() for signature in signatures],
        }


def _find_candidates(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their shared ``buckets`` and ``home`` block.

    The home block is where the node's text will be verified. The assignment does not affect the
    resulting links. Keying on the minimum node across its buckets co-locates a cluster of near
    duplicates in one block, so most texts are shuffled to a single tile.
    """
    band_bytes = settings.band_values * minhash.SIGNATURE_DTYPE.itemsize
    bucket_exprs = [
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(settings.bands)
    ]
    banded = nodes.selectExpr(
        "node", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("min(node) AS lowest")
    )
    candidates = (
        lookup_join(banded, bucket_stats.filter("size > 1"), "bucket")
        .groupBy("node")
        .agg(
            F.expr("min(lowest) AS anchor"),
            F.expr("collect_list((bucket, size)) AS buckets"),
        )
    )
    candidates = materialize(
        candidates.join(nodes.select("node", "text_bytes", "signature"), "node")
    )
    byte_fraction = F.col("text_bytes") / settings.block_bytes
    block_fraction = F.greatest(F.lit(1 / settings.block_documents), byte_fraction)
    # Sum as integers so that block assignment is deterministic when a task is recomputed.
    n_blocks = F.ceil(F.sum(F.ceil(block_fraction * 1e6)) / 1e6).alias("blocks")
    with_block_counts = lookup_join(
        candidates, candidates.groupBy("anchor").agg(n_blocks), "anchor"
    )
    block_id_expr = "xxhash64(anchor, pmod(xxhash64(node), blocks)) AS home"
    return with_block_counts.selectExpr("node", "signature", "buckets", block_id_expr)


def _prune_candidates(candidates: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each node of an unpruned pair, its ``home`` and the ``partner_homes`` to compare with."""
    n_blocks_expr = f"ceil(size / {settings.block_documents})"
    tiles = (
        candidates.selectExpr("node", "signature", "home", "inline(buckets)")
        .selectExpr(
            "*",
            f"pmod(xxhash64(node, bucket), {n_blocks_expr}) AS block",
            f"explode(sequence(0L, {n_blocks_expr} - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("size", "other")
    )
    prune_fn = partial(_prune_tiles, settings.stages())
    assignments = map_groups(
        tiles, ["bucket", "low", "high"], prune_fn, _ASSIGNMENT_SCHEMA, order=["block"]
    )
    partner_blocks = F.expr("collect_set(partner_home) AS partner_homes")
    return assignments.groupBy("node", "home").agg(partner_blocks)


def _prune_tiles(
    stages: list[tuple[int, int]], tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    """Flag, for each row, the home blocks in its tile that hold a candidate that passes pruning.

    A pair with both flags already set will be verified regardless, so its signature test is skipped.
    Among near duplicates, testing a small sample of pairs first lets nearly all others be skipped.
    """
    signatures = (
        to_byte_buffer(tiles["signature"])[0]
        .view(minhash.SIGNATURE_DTYPE)
        .reshape(len(tiles), -1)
    )
    node_ids = tiles["node"].to_numpy()
    block_ids = tiles["home"].to_numpy()
    tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    tile_blocks, block_idx = np.unique(
        np.column_stack([tile_ids, block_ids]), axis=0, return_inverse=True
    )
    first_block_idx = tile_blocks[:, 0].searchsorted(tile_ids)
    flag_counts = np.bincount(tile_blocks[:, 0])[tile_ids]
    offsets = np.cumsum(flag_counts) - flag_counts
    block_idx = block_idx - first_block_idx
    flags = np.zeros(flag_counts.sum(), bool)
    for all_left, all_right in _iter_tile_pairs(tiles, bounds):
        for stride in (_PAIR_SAMPLE_STRIDE, 1):
            left = all_left[::stride]
            right = all_right[::stride]
            is_flagged = (
                flags[offsets[left] + block_idx[right]]
                & flags[offsets[right] + block_idx[left]]
            )
            left, right = minhash.prune_pairs(
                signatures, left[~is_flagged], right[~is_flagged], stages
            )
            flags[offsets[left] + block_idx[right]] = flags[
                offsets[right] + block_idx[left]
            ] = True
    flag_idx = np.flatnonzero(flags)
    row_idx = offsets.searchsorted(flag_idx, "right") - 1
    partner_idx = first_block_idx[row_idx] + flag_idx - offsets[row_idx]
    yield {
        "node": node_ids[row_idx],
        "home": block_ids[row_idx],
        "partner_home": tile_blocks[partner_idx, 1],
    }


def _iter_tile_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs across each tile's two blocks, or within its only block."""
    block, low, high = (tiles[name].to_numpy() for name in ("block", "low", "high"))
    row_idx = np.arange(len(tiles))
    tile_sizes = np.diff(bounds)
    second_block_starts = bounds[:-1] + np.add.reduceat(block == low, bounds[:-1])
    first_partner = np.where(
        low == high, row_idx + 1, np.repeat(second_block_starts, tile_sizes)
    )
    pair_counts = (np.repeat(bounds[1:], tile_sizes) - first_partner) * (block == low)
    for row_slice in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_idx[row_slice], pair_counts[row_slice])
        yield left, first_partner[left] + concat_ranges(pair_counts[row_slice])


def _verify_candidates(
    assignments: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Compare the candidate texts in each pair of home blocks exactly and return link reports."""
    candidates = materialize(
        assignments.join(nodes.select("node", "text_hash", "copies"), "node")
    )
    texts = texts.withColumnRenamed("id", "node")
    texts = texts.join(
        broadcast_if_small(candidates.select("node")), "node", "left_semi"
    ).distinct()
    tiles = (
        texts.join(candidates, ["node", "text_hash"])
        .selectExpr("node", "copies", "text", "home", "explode(partner_homes) AS other")
        .withColumns(
            {"low": F.least("home", "other"), "high": F.greatest("home", "other")}
        )
        .drop("other")
    )
    verify_fn = partial(_verify_tiles, settings)
    return map_groups(
        tiles, ["low", "high"], verify_fn, LINK_REPORT_SCHEMA, order=["home"]
    )


def _verify_tiles(
    settings: JaccardSettings, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    for tile_slice in slice_by_size(
        np.diff(to_byte_buffer(tiles["text"])[1][bounds]), 1 << 20
    ):
        chunk_bounds = bounds[tile_slice.start : tile_slice.stop + 1]
        chunk = tiles[chunk_bounds[0] : chunk_bounds[-1]]
        shingle_sets = minhash.compute_shingle_sets(
            chunk["text"], settings.shingle_words
        )
        in_first_block = chunk["home"].to_numpy() == chunk["low"].to_numpy()
        accumulator = LinkAccumulator(
            chunk["node"].to_numpy(), chunk["copies"].to_numpy()
        )
        for start, end in pairwise((chunk_bounds - chunk_bounds[0]).tolist()):
            left_size = np.count_nonzero(in_first_block[start:end])
            right_offset = left_size if start + left_size < end else 0
            similarities = minhash.jaccard_matrix(
                shingle_sets[start:end], slice(left_size), slice(right_offset, None)
            )
            left, right = np.nonzero(similarities >= settings.threshold)
            upper_triangle = left < right + right_offset
            accumulator.add(
                start + left[upper_triangle],
                start + right_offset + right[upper_triangle],
            )
        yield accumulator.report()
