"""Packing of tokenized documents into fixed-capacity training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillback.llm.tasks import (
    map_batches,
    map_partitioned_groups,
    slice_by_size,
    sanitize_text,
    slice_texts_by_bytes,
    temp_column_name,
)
from tillback.llm.token_ids import ID_TYPE, TextEncoder
from tillback.llm.words import to_binary_array, concat_ranges
from tillback.session import get_shuffle_partitions

SEQUENCE_CAPACITY = 2048
# A pool's last sequence is half empty on average, which wastes about 0.01% at this pool size.
PIECES_PER_POOL = 16_384

_TOKENS_PER_BATCH = 1 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack documents with :func:`tokenize_and_split` and :func:`pack_pieces`."""
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, eos_id)
    return pack_pieces(pieces, estimate_pool_count(docs, capacity), capacity)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split documents that exceed ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian uint32). Only a document's first piece can
    be shorter than ``capacity``.

    A null or empty text produces one piece containing only ``eos_id``. Each row is treated as a
    separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def split_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in slice_texts_by_bytes(batch["text"], 4 << 20):
            ids, bounds = encoder.value.encode(batch["text"][chunk])
            ids = np.insert(ids, bounds[1:], eos_id)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            byte_offsets = np.concatenate([[0], np.cumsum(length)]) * ID_TYPE.itemsize
            yield {
                "doc_id": batch["doc_id"][chunk].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary_array(ids.view(np.uint8), byte_offsets).cast(
                    pa.binary()
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text("text")).toDF(
        "doc_id", "text"
    )
    return map_batches(texts, split_batch, _PIECE_SCHEMA)


def estimate_pool_count(
    docs: DataFrame, capacity: int = SEQUENCE_CAPACITY, pool_size: int = PIECES_PER_POOL
) -> int:
    """Return the number of pools of ``pool_size`` pieces needed at worst (one token per byte)."""
    max_pieces = F.floor(F.octet_length(sanitize_text("text")) / capacity) + 1
    return -(-(docs.agg(F.sum(max_pieces)).first()[0] or 1) // pool_size)


def pack_pieces(
    pieces: DataFrame, n_pools: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, overwriting existing columns.

    Pieces are hash-partitioned into pools, so every pool follows the corpus's length distribution
    regardless of input order or partitioning. A single shuffle moves the pieces, along with any
    extra columns, to the task that packs their pool with :func:`assign_bins`. Ties are broken by
    document and piece.
    """
    pool_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    input_cols = pieces.columns
    placement_fields = [("sequence_id", pa.int64()), ("offset", pa.int64())]
    schema = pa.schema([*to_arrow_schema(pieces.schema), *placement_fields])

    def pack_pools(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[dict]:
        for start, end in pairwise(bounds):
            rows = batch[start:end]
            bins, offsets = assign_bins(rows["length"].to_pylist(), capacity)
            sequence_id = np.array(bins) * n_pools + rows[pool_col].to_numpy()
            columns = {name: rows[name] for name in input_cols}
            columns |= {"sequence_id": sequence_id, "offset": offsets}
            for chunk in slice_by_size(rows["length"].to_numpy(), _TOKENS_PER_BATCH):
                yield {name: values[chunk] for name, values in columns.items()}

    key_cols = ("doc_id", "piece", "length")
    pooled = pieces.withColumn(
        pool_col, F.pmod(F.xxhash64(*key_cols), F.lit(n_pools)).cast("int")
    )
    # Assign pools to partitions round-robin. Hashing would give some tasks several and others none.
    partitioned = pooled.repartitionById(
        min(n_pools, get_shuffle_partitions(pieces.sparkSession)), pool_col
    )
    return map_partitioned_groups(partitioned, [pool_col], pack_pools, schema, key_cols)


def assign_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin index and its offset within that bin.

    A bin holds at most two items larger than a third of the capacity, so packing those is a
    matching problem. Greedily pairing the largest remaining item with the largest one that still
    fits gives a maximum matching. The smaller items are then packed using best-fit decreasing.
    """
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def add_to_bin(item: int, bin_idx: int | None = None) -> int:
        if bin_idx is None:
            bin_idx = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += lengths[item]
        return bin_idx

    large_items = _SizeBuckets()
    bins_by_free_space = _SizeBuckets()
    for item, length in enumerate(lengths):
        if 3 * length > capacity:
            large_items.add(length, item)
    while (item := large_items.take_at_most(capacity)) is not None:
        bin_idx = add_to_bin(item)
        if (
            paired_item := large_items.take_at_most(capacity - lengths[item])
        ) is not None:
            add_to_bin(paired_item, bin_idx)
        bins_by_free_space.add(capacity - bin_loads[bin_idx], bin_idx)
    small_items = (
        item for item, length in enumerate(lengths) if 3 * length <= capacity
    )
    for item in sorted(small_items, key=lengths.__getitem__, reverse=True):
        bin_idx = add_to_bin(item, bins_by_free_space.take_at_least(lengths[item]))
        bins_by_free_space.add(capacity - bin_loads[bin_idx], bin_idx)
    return bins, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.expr("sum(length) AS length"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class _SizeBuckets:
    """Items bucketed by integer size, supporting removal of the closest item to a given size."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._shelves: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._shelves[size]:
            insort(self._sizes, size)
        self._shelves[size].append(item)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size + 1) - 1)

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        bucket = self._shelves[self._sizes[index]]
        if len(bucket) == 1:
            del self._sizes[index]
        return bucket.pop()
