"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from __future__ import annotations

from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from tillback.llm.words import ROLLING_HASH_BASE, TokenizedTexts

# Signatures store 16 bits per value. Collisions can only send extra pairs to the exact comparison;
# they never cause false negatives.
SIGNATURE_DTYPE = np.dtype("<u2")
_MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle of all its words. A text without words produces none.
    """
    words = TokenizedTexts.of(texts)
    remaining = words.remaining()
    rolling_hashes = words.hashes.copy()
    for offset in range(1, shingle_size):
        rolling_hashes *= ROLLING_HASH_BASE
        rolling_hashes[:-offset] += words.hashes[offset:] * (
            remaining[:-offset] > offset
        )
    shingle_sets = []
    for start, end in pairwise(accumulate(words.per_text.tolist(), initial=0)):
        hashes = np.sort(
            rolling_hashes[start : min(end, max(start + 1, end - shingle_size + 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return one row of ``num_perm`` MinHash values per set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.zeros((num_perm, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for perm_idx in range(num_perm):
        np.multiply(hashes, np.uint32(xxh32_intdigest(b"", perm_idx) | 1), out=permuted)
        min_hashes[perm_idx, sizes > 0] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray((min_hashes ^ min_hashes >> 16).T, SIGNATURE_DTYPE)


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum match count for which P(similarity >= threshold) reaches ``tolerance``.

    Under a uniform prior, m matches in n comparisons give the posterior Beta(m + 1, n - m + 1),
    whose mass above t equals P(Binomial(n + 1, t) <= m).
    """
    n, t = n_compared + 1, threshold
    posterior = accumulate(comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n))
    return next(
        (m for m, probability in enumerate(posterior) if probability >= tolerance),
        n_compared,
    )


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    stages: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signature pairs in stages, dropping pairs with too few matches after each stage.

    Each stage is a tuple of the cumulative number of values compared and the minimum number of
    matches required at that point.
    """
    matches, start = np.zeros(len(left), np.int64), 0
    for end, min_matches in stages:
        values = signatures[:, start:end]
        matches += np.count_nonzero(values[left] == values[right], axis=1)
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = end
    return left, right


def jaccard_matrix(
    shingle_sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return exact pairwise Jaccard similarities between two slices of ``shingle_sets``.

    All sets must be non-empty.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    col_idx = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]] - 1
    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    n_cols = np.count_nonzero(doc_freq > 1)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(shingle_sets))
    for start in range(0, n_cols, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, n_cols - start)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[None, right] - intersection)
