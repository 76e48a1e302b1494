"""Near-duplicate detection for embeddings using an inverted multi-index.

1. Identical vectors are collapsed into one node, which is indexed in one cell of the grid and
   probes its nearest cells. Adjacent cells form a region, which is used as the shuffle key.
2. Probes carry a 32-byte sketch instead of the full vector. Most probes match no indexed vector
   with a similar sketch and are filtered out.
3. Full vectors are shuffled and compared exactly only for the remaining probes.

Steps 2 and 3 split skewed regions into tiles of bounded size and never materialize pairs as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillback.llm.bounded import bounded_sample, broadcast_if_small
from tillback.llm.links import (
    LINK_REPORT_SCHEMA,
    LinkAccumulator,
    collapse_exact_duplicates,
    assign_components,
    deduplicate_by_id,
)
from tillback.llm.multi_index import MultiIndex, normalize_rows
from tillback.llm.sign_sketch import (
    hamming_distances,
    max_hamming_distance,
    compute_sign_sketches,
)
from tillback.llm.tasks import map_batches, map_groups
from tillback.llm.words import to_byte_buffer
from tillback.operators.relational import lookup_join
from tillback.sources.scratch import materialize

_VALID_VECTOR_SQL = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
_TILE_KEYS = ("dimension", "region", "resident_block", "visitor_block")
_ROUTING_SCHEMA = pa.schema(
    {"sketch": pa.binary(), "cells": pa.list_(pa.int32()), "span": pa.int32()}
)
_ASSIGNMENT_SCHEMA = pa.schema(
    {"node": pa.int64(), "region": pa.int64(), "resides": pa.bool_()}
)
_PAIR_BATCH_SIZE = 1 << 18
# Larger cells hold a cluster of near duplicates, which sketch filtering would not reduce.
_DENSE_CELL_THRESHOLD = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Similarity threshold and index parameters for the near-duplicate search.

    The index is fitted on at most ``sample_size`` vectors to reach ``target_recall`` for pairs
    exactly at the threshold; recall is higher for more similar pairs. The grid is sized for
    ``cell_vectors`` vectors per cell, as long as the sample has 16 vectors per codeword.
    ``block_vectors`` limits how many vectors a task holds in memory.
    """

    threshold: float = 0.9
    target_recall: float = 0.96
    sample_size: int = 20_000
    cell_vectors: int = 16
    block_vectors: int = 8192

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError("threshold and target_recall must lie between 0 and 1")

    @property
    def sketch_misses(self) -> float:
        """Allowed sketch false-negative rate at the threshold. The index compensates for it."""
        return (1 - self.target_recall) / 100

    @property
    def sketch_blocks(self) -> tuple[int, int]:
        """Indexed and probe rows per sketch tile. Sketches are small and probes are numerous."""
        return 8 * self.block_vectors, 64 * self.block_vectors


def find_embedding_components(
    vectors: DataFrame,
    settings: IndexSettings | None = None,
    key: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return one row per vector with ``key``, ``n_links``, ``component_id`` and ``kept``.

    A candidate pair from the index is linked if its double-precision cosine similarity is at or
    above the threshold. Identical vectors are always found. ``component_id`` is the minimum key in
    the connected component, and the vector with that key is marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Keys must be integers: rows are deduplicated
    by key, and null keys are dropped. Other columns are ignored. Empty input gives empty output.
    """
    settings = settings or IndexSettings()
    fingerprinted = _fingerprint_vectors(vectors, key, embedding)
    items = materialize(deduplicate_by_id(fingerprinted.drop("vector")))
    nodes = materialize(collapse_exact_duplicates(items))
    routed = materialize(_route_to_cells(nodes, fingerprinted, settings))
    reports = _verify_candidates(_screen_candidates(routed, settings), routed, settings)
    components = assign_components(items, nodes, reports).select(
        "id", "n_links", "lowest", "kept"
    )
    return components.toDF(key, "n_links", "component_id", "kept")


def measure_recall(
    vectors: DataFrame,
    components: DataFrame,
    settings: IndexSettings | None = None,
    key: str = "vec_id",
    embedding: str = "embedding",
    every: int = 50,
) -> DataFrame:
    """Return one row with ``true_links``, ``found_links`` and ``recall``, measured by brute force.

    Vectors whose key is divisible by ``every`` are compared with all vectors, block by block.
    There are no false positives, so comparing counts is enough. Recall is null with no true links.
    """
    settings = settings or IndexSettings()
    items = deduplicate_by_id(_fingerprint_vectors(vectors, key, embedding)).where(
        "fingerprint IS NOT NULL"
    )
    valid_vectors = materialize(
        items.selectExpr(
            "id AS node", "vector", "size(vector) AS dimension", "0 AS region"
        )
    )

    def count_links(tiles: pa.RecordBatch, bounds: np.ndarray) -> Iterator[dict]:
        for indexed, queries in _split_tile_sides(tiles, bounds):
            targets = _extract_unit_vectors(indexed).T
            for start in range(
                0, len(queries), step := _PAIR_BATCH_SIZE // len(indexed) + 1
            ):
                chunk = queries[start : start + step]
                matches = _extract_unit_vectors(chunk) @ targets >= settings.threshold
                matches &= (
                    chunk["node"].to_numpy()[:, None] != indexed["node"].to_numpy()
                )
                yield {"links": [np.count_nonzero(matches)]}

    sides = _union_sides(valid_vectors, valid_vectors.where(F.col("node") % every == 0))
    tiles = _build_tiles(sides, settings.block_vectors, settings.block_vectors)
    true_links = map_groups(
        tiles, _TILE_KEYS, count_links, pa.schema({"links": pa.int64()})
    )
    found_links = components.where(F.col(key) % every == 0).selectExpr(
        "coalesce(sum(n_links), 0)"
    )
    return (
        true_links.selectExpr("coalesce(sum(links), 0) AS true_links")
        .withColumn("found_links", found_links.scalar())
        .withColumn("recall", F.try_divide("found_links", "true_links"))
    )


def _fingerprint_vectors(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """Return each row's ``id``, ``fingerprint`` (null for invalid vectors) and ``vector``."""
    df = vectors.select(F.col(key).cast("long"), embedding).toDF("id", "vector")
    digest = "struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high)"
    return df.selectExpr(
        "id",
        f"CASE WHEN {_VALID_VECTOR_SQL} THEN {digest} END AS fingerprint",
        "vector",
    )


def _join_vectors(nodes: DataFrame, fingerprinted: DataFrame) -> DataFrame:
    """Add each node's ``vector`` and ``dimension``, deduplicating vectors before the shuffle."""
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.expr("first(vector) AS vector")
    )
    joined = nodes.join(distinct, "fingerprint").drop("fingerprint")
    return joined.withColumn("dimension", F.size("vector"))


def _route_to_cells(
    nodes: DataFrame, fingerprinted: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Add each node's vector, ``sketch`` and ``cells`` to probe, starting with its own cell.

    A cell's region is its id divided by ``span``: one grid row, or as much of it as fits in a tile.
    """
    node_count = nodes.count()
    indexes = nodes.sparkSession.sparkContext.broadcast(
        _fit_indexes(nodes, fingerprinted, node_count, settings)
    )
    node_vectors = _join_vectors(nodes, fingerprinted)
    vectors_per_region = settings.sketch_blocks[0] // 2

    def route_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions).tolist():
            subset = batch.filter(dimensions == dimension)
            vectors, cells, span = (
                _extract_unit_vectors(subset),
                np.zeros((len(subset), 1), np.int32),
                1,
            )
            if index := indexes.value.get(dimension):
                cells = index.nearest_cells(vectors)
                span = np.clip(
                    vectors_per_region * index.words**2 // node_count, 1, index.words
                )
            yield dict(zip(subset.schema.names, subset.columns, strict=True)) | {
                "sketch": [
                    sketch.tobytes() for sketch in compute_sign_sketches(vectors)
                ],
                "cells": list(cells),
                "span": np.full(len(subset), span, np.int32),
            }

    return map_batches(
        node_vectors,
        route_batch,
        pa.schema([*to_arrow_schema(node_vectors.schema), *_ROUTING_SCHEMA]),
    )


def _fit_indexes(
    nodes: DataFrame, fingerprinted: DataFrame, node_count: int, settings: IndexSettings
) -> dict[int, MultiIndex]:
    """Fit one index per vector dimension. Dimensions with too few vectors use a single cell."""
    sampled_nodes = F.broadcast(
        bounded_sample(nodes, "node", settings.sample_size, node_count)
    )
    sample = _join_vectors(
        sampled_nodes, fingerprinted.join(sampled_nodes, "fingerprint", "left_semi")
    )
    sample = sample.toArrow().sort_by("node").combine_chunks()
    recall = settings.target_recall + settings.sketch_misses
    dimensions = sample["dimension"].to_numpy()
    indexes = {}
    for dimension in np.unique(dimensions[dimensions > 1]).tolist():
        vectors = _extract_unit_vectors(
            sample.filter(dimensions == dimension).to_batches()[0]
        )
        n_cells = node_count * len(vectors) // len(sample) // settings.cell_vectors
        if (n_codewords := min(isqrt(n_cells), len(vectors) // 16)) > 1:
            indexes[dimension] = MultiIndex.fit(
                vectors, n_codewords, settings.threshold, recall
            )
    return indexes


def _screen_candidates(routed: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return nodes that pass the sketch filter, with (region, side) assignments in ``meetings``."""
    common_cols = ("node", "dimension", "sketch")
    own_cell_exprs = ("cells[0] div span AS region", "slice(cells, 1, 1) AS cells")
    indexed = routed.selectExpr(*common_cols, *own_cell_exprs)
    regions = F.expr("explode(array_distinct(transform(cells, cell -> cell div span)))")
    probes = routed.withColumn("region", regions).selectExpr(
        *common_cols, "region", "filter(cells, cell -> cell div span = region)"
    )
    tiles = _build_tiles(_union_sides(indexed, probes), *settings.sketch_blocks)
    screen_fn = partial(
        _screen_tiles, max_hamming_distance(settings.threshold, settings.sketch_misses)
    )
    assignments = F.expr("collect_set((region, resides)) AS meetings")
    return (
        map_groups(tiles, _TILE_KEYS, screen_fn, _ASSIGNMENT_SCHEMA)
        .groupBy("node")
        .agg(assignments)
    )


def _verify_candidates(
    assignments: DataFrame, routed: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Compare the candidate vectors in each region exactly and return link reports."""
    assignments = materialize(assignments)
    candidates = routed.join(
        broadcast_if_small(assignments.select("node")), "node", "left_semi"
    )
    assigned = candidates.join(assignments, "node")
    sides = assigned.select(
        "node", "copies", "vector", "dimension", "cells", F.inline("meetings")
    )
    tiles = _build_tiles(sides, settings.block_vectors, settings.block_vectors)
    return map_groups(
        tiles,
        _TILE_KEYS,
        partial(_verify_tiles, settings.threshold),
        LINK_REPORT_SCHEMA,
    )


def _union_sides(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    return indexed.selectExpr("*", "true AS resides").union(
        probes.selectExpr("*", "false")
    )


def _build_tiles(
    df: DataFrame, indexed_block_size: int, probe_block_size: int
) -> DataFrame:
    """Split both sides of each region into blocks and replicate each for every opposite block."""
    block_counts = df.groupBy("dimension", "region").agg(
        F.expr(
            f"greatest(ceil(count_if(resides) / {indexed_block_size}), 1) AS resident_blocks"
        ),
        F.expr(
            f"greatest(ceil(count_if(NOT resides) / {probe_block_size}), 1) AS visitor_blocks"
        ),
    )
    df = lookup_join(df, materialize(block_counts), ["dimension", "region"])
    for side, predicate in (("resident", "resides"), ("visitor", "NOT resides")):
        count_col = f"{side}_blocks"
        block_ids = f"if({predicate}, array(pmod(xxhash64(node), {count_col})), sequence(0L, {count_col} - 1))"
        df = df.withColumn(f"{side}_block", F.explode(F.expr(block_ids))).drop(
            count_col
        )
    return df


def _split_tile_sides(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the indexed rows and probe rows of each tile that has both."""
    for start, end in pairwise(bounds):
        tile = tiles[start:end]
        is_indexed = tile["resides"].to_numpy(zero_copy_only=False)
        if is_indexed.any() and not is_indexed.all():
            yield tile.filter(is_indexed), tile.filter(~is_indexed)


def _group_by_cell(
    indexed: pa.RecordBatch, probes: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of the indexed rows and probe rows for each cell that has both."""
    indexed_cells = pc.list_element(indexed["cells"], 0).to_numpy()
    probed_cells = probes["cells"].flatten().to_numpy()
    indexed_order = np.argsort(indexed_cells)
    probe_order = np.argsort(probed_cells)
    probe_rows = pc.list_parent_indices(probes["cells"]).to_numpy()[probe_order]
    cells, starts = np.unique(indexed_cells[indexed_order], return_index=True)
    ranges = (
        probed_cells[probe_order].searchsorted(cells, side)
        for side in ("left", "right")
    )
    for indexed_rows, start, end in zip(
        np.split(indexed_order, starts[1:]), *ranges, strict=True
    ):
        if start < end:
            yield indexed_rows, probe_rows[start:end]


def _split_probe_batches(
    probe_rows: np.ndarray, indexed_rows: np.ndarray
) -> list[np.ndarray]:
    return np.array_split(
        probe_rows, len(probe_rows) * len(indexed_rows) // _PAIR_BATCH_SIZE + 1
    )


def _screen_tiles(
    most_bits: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    for indexed, probes in _split_tile_sides(tiles, bounds):
        indexed_sketches = _extract_sketches(indexed)
        probe_sketches = _extract_sketches(probes)
        indexed_mask = np.zeros(len(indexed), bool)
        probe_mask = np.zeros(len(probes), bool)
        for indexed_rows, probe_rows in _group_by_cell(indexed, probes):
            if len(indexed_rows) > _DENSE_CELL_THRESHOLD:
                indexed_mask[indexed_rows] = probe_mask[probe_rows] = True
                continue
            for chunk in _split_probe_batches(probe_rows, indexed_rows):
                matches = (
                    hamming_distances(
                        probe_sketches[chunk], indexed_sketches[indexed_rows]
                    )
                    <= most_bits
                )
                matches &= _nodes(probes)[chunk, None] != _nodes(indexed)[indexed_rows]
                indexed_mask[indexed_rows] |= matches.any(axis=0)
                probe_mask[chunk] |= matches.any(axis=1)
        for side, mask in ((indexed, indexed_mask), (probes, probe_mask)):
            yield {name: side[name].filter(mask) for name in _ASSIGNMENT_SCHEMA.names}


def _verify_tiles(
    threshold: float, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    for indexed, probes in _split_tile_sides(tiles, bounds):
        tile = pa.concat_batches([indexed, probes])
        node_ids = _nodes(tile)
        vectors = _extract_unit_vectors(tile)
        cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1)
        accumulator = LinkAccumulator(node_ids, tile["copies"].to_numpy())
        for indexed_rows, probe_rows in _group_by_cell(indexed, probes):
            targets = vectors[indexed_rows].T
            target_cells = cells[indexed_rows]
            for chunk in _split_probe_batches(len(indexed) + probe_rows, indexed_rows):
                matches = vectors[chunk] @ targets >= threshold
                has_match = matches.any(axis=1)
                matched_rows = chunk[has_match]
                # If two nodes probe each other's cells, count the pair only for the lower id's probe.
                own_cells, cell_idx = np.unique(
                    cells[matched_rows, 0], return_inverse=True
                )
                is_mutual = (target_cells == own_cells[:, None, None]).any(axis=2)[
                    cell_idx
                ]
                should_count = ~is_mutual | (
                    node_ids[matched_rows, None] < node_ids[indexed_rows]
                )
                accumulator.add_matrix(
                    matched_rows, indexed_rows, matches[has_match] & should_count
                )
        yield accumulator.report()


def _nodes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy()


def _extract_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return to_byte_buffer(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)


def _extract_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))
