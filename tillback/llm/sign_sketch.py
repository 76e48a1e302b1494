"""32-byte SimHash sketches of a vector's direction, for any vector length (Charikar, 2002).

Each bit is the sign of a random hyperplane projection. For two vectors at angle a, each bit differs
with probability a / pi, so the Hamming distance follows a binomial distribution.
"""

from __future__ import annotations

from itertools import accumulate
from math import acos, comb, pi

import numpy as np

SKETCH_BITS = 256


def compute_sign_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's sketch as a row of 64-bit words. All tasks use the same hyperplanes."""
    hyperplanes = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.uint64)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the ``left`` and ``right`` sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T, strict=True):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def max_hamming_distance(cosine: float, tolerance: float) -> int:
    """Return the smallest distance threshold with a false negative rate below ``tolerance``.

    The rate is the probability that a pair with cosine similarity ``cosine`` exceeds the threshold.
    """
    p = acos(cosine) / pi
    distances = range(SKETCH_BITS, -1, -1)
    pmf = (
        comb(SKETCH_BITS, n) * p**n * (1 - p) ** (SKETCH_BITS - n) for n in distances
    )
    tail_probs = zip(distances, accumulate(pmf), strict=True)
    return next(
        distance for distance, tail_prob in tail_probs if tail_prob >= tolerance
    )
