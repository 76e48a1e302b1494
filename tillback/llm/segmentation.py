"""Sample distinct SentencePiece segmentations of each text, and decode token ids.

Uses the Gumbel-top-k trick: adding Gumbel noise to every segmentation's log-probability and taking
the top k gives k samples without replacement. The noise is sampled top-down, only for the sets of
segmentations visited by an A* search over the lattice (Maddison et al., 2014; Kool et al., 2019).
A set's priority is its maximum perturbed log-probability, so each pop yields the next sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillback.llm.piece_lattice import Lattice, Vocabulary
from tillback.llm.tasks import (
    map_batches,
    prepare_session,
    sanitize_text,
    slice_texts_by_bytes,
)

_SAMPLE_FIELDS = {
    "sample": pa.int32(),
    "ids": pa.list_(pa.int32()),
    "n_tokens": pa.int64(),
    "log_prob": pa.float64(),
    "perturbed": pa.float64(),
    "log_inclusion": pa.float64(),
    "round_trip": pa.bool_(),
}


def sample_segmentations(
    docs_df: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations of each full text, without a shuffle.

    ``alpha`` is the exponent applied to piece probabilities; lower values give more diverse
    samples. Returns one row per segmentation with ``key_col``, ``sample`` (0-based draw order),
    ``ids``, ``n_tokens``, ``log_prob``, ``perturbed`` (the Gumbel-perturbed log-probability),
    ``log_inclusion`` and ``round_trip`` (whether the ids decode back to the text).
    ``log_inclusion`` is the log inclusion probability, so weighting by
    ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of a mean over all segmentations.

    The random draws depend only on ``seed`` and the row's key (even if null), so duplicate rows and
    task retries produce the same samples. A text with fewer than ``samples`` segmentations returns
    all of them, with ``log_inclusion`` 0. A null or empty text returns one row with no ids. Other
    columns are ignored, and empty input produces empty output.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("samples must be at least 1, and alpha from 0 to 1")
    vocab_bc = docs_df.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def sample_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in slice_texts_by_bytes(batch["text"], 2 << 20):
            seeds = batch["seed"][chunk].to_numpy().view(np.uint64)
            row_indices, columns = sample_texts(
                vocab_bc.value, batch["text"][chunk], seeds, samples, alpha
            )
            yield columns | {"key": batch["key"][chunk].take(row_indices)}

    input_df = docs_df.select(
        key_col, sanitize_text(text_col), F.xxhash64(F.lit(seed), key_col)
    )
    schema = pa.schema(
        {"key": to_arrow_type(input_df.schema[0].dataType)} | _SAMPLE_FIELDS
    )
    return map_batches(input_df.toDF("key", "text", "seed"), sample_batch, schema).toDF(
        key_col, *_SAMPLE_FIELDS
    )


def decode_ids(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, replacing the column if it exists.

    Control pieces decode to an empty string, and invalid UTF-8 bytes become U+FFFD. The text is
    null if the id array is null, or contains a null or out-of-vocabulary id.
    """
    prepare_session(df.sparkSession)
    vocab_bc = df.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(vocab_bc.value.spellings))
        null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
        null_mask[np.repeat(np.arange(len(id_lists)), lengths)[~in_vocab]] = True
        decoded = vocab_bc.value.decode(
            flat_ids * in_vocab, np.concatenate([[0], np.cumsum(lengths)])
        )
        return pa.array(
            [s.decode(errors="replace") for s in decoded.to_pylist()],
            "string",
            null_mask,
        )

    return df.withColumn(text_col, F.arrow_udf(decode_batch, "string")(ids_col))


def sample_texts(
    vocabulary: Vocabulary,
    texts: pa.Array,
    seeds: np.ndarray,
    samples: int,
    alpha: float,
) -> tuple[np.ndarray, dict]:
    """Sample a batch of texts, returning each sample's input row index and the output columns."""
    lattice = Lattice(vocabulary, texts, alpha)
    searches = [_AStarSearch(lattice, seed, samples) for seed in seeds.tolist()]
    sizes = np.diff(lattice.text_bounds).tolist()
    for _ in range(samples):
        uniforms = [
            s.random.random(n, np.float32) for s, n in zip(searches, sizes, strict=True)
        ]
        paths = lattice.draw_paths(np.concatenate(uniforms))
        for search, path in zip(searches, paths, strict=True):
            search.advance(path)
    results = [
        (row, n, s)
        for row, search in enumerate(searches)
        for n, s in enumerate(search.found)
    ]
    row_indices = np.array([row for row, _, _ in results])
    ids = lattice.piece.take(np.concatenate([sample.path for _, _, sample in results]))
    offsets = np.cumsum([0, *(len(sample.path) for _, _, sample in results)])
    source_texts = texts.take(row_indices).cast(pa.large_binary())
    return row_indices, {
        "sample": [n for _, n, _ in results],
        "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        "n_tokens": np.diff(offsets),
        "log_prob": [sample.log_prob for _, _, sample in results],
        "perturbed": [sample.perturbed for _, _, sample in results],
        "log_inclusion": [
            searches[row].log_inclusion(sample) for row, _, sample in results
        ],
        "round_trip": pc.equal(vocabulary.decode(ids, offsets), source_texts),
    }


@dataclass(frozen=True)
class _Sample:
    path: np.ndarray
    log_prob: float
    perturbed: float


@dataclass(frozen=True, order=True)
class _Branch:
    """The set of segmentations with prefix ``path[:step]`` whose next edge is not in ``used``."""

    negated_priority: float
    path: np.ndarray = field(compare=False)
    step: int = field(compare=False)
    used: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """Gumbel-perturbed A* search over the segmentations of a single text."""

    def __init__(self, lattice: Lattice, seed: int, samples: int) -> None:
        self.random = np.random.default_rng(seed)
        self.found: list[_Sample] = []
        self._lattice, self._samples = lattice, samples
        self._agenda: list[_Branch] = []

    def advance(self, random_path: np.ndarray) -> None:
        """Find the next sample, if any remain. ``random_path`` must be sampled independently.

        The member of a set with the maximum perturbed value is distributed as an ordinary sample
        from that set, so ``random_path`` can supply the suffix after the word where it branches.
        """
        if not self.found:
            self._expand(random_path, self.random.gumbel(), 0, ())
        elif self._agenda:
            best = heapq.heappop(self._agenda)
            self._expand(
                self._descend(best, random_path),
                -best.negated_priority,
                best.step,
                best.used,
            )

    def log_inclusion(self, sample: _Sample) -> float:
        """Return the log-probability that a sample's perturbed value exceeds all unsampled ones."""
        if not self._agenda:
            return 0.0
        margin = sample.log_prob + self._agenda[0].negated_priority
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _descend(self, branch: _Branch, random_path: np.ndarray) -> np.ndarray:
        lattice, word_edges = self._lattice, []
        node = lattice.first_edge.searchsorted(branch.used[0], "right") - 1
        while node != lattice.end:
            edges = [
                e
                for e in range(*lattice.first_edge[node : node + 2])
                if e not in branch.used
            ]
            word_edges.append(
                max(edges, key=lambda e: lattice.log_prob[e] + self.random.gumbel())
            )
            node = lattice.target[word_edges[-1]]
        prefix = np.concatenate([branch.path[: branch.step], word_edges])
        prefix_len = lattice.length.take(prefix).sum()
        suffix_start = (
            lattice.length.take(random_path[:prefix_len])
            .cumsum()
            .searchsorted(prefix_len, "right")
        )
        return np.concatenate([prefix, random_path[suffix_start:]])

    def _expand(
        self, path: np.ndarray, perturbed: float, start: int, used: tuple[int, ...]
    ) -> None:
        """Record a sample and enqueue the branches that diverge from it at or after ``start``."""
        lattice = self._lattice
        log_prob = lattice.log_prob.take(path)
        self.found.append(_Sample(path, log_prob.sum(), perturbed))
        if not len(path):
            return
        prefix_log_prob = log_prob.cumsum() - log_prob
        log_mass = prefix_log_prob[start:] + lattice.log_other.take(path[start:])
        if used:
            node = lattice.first_edge.searchsorted(used[0], "right") - 1
            remaining = set(range(*lattice.first_edge[node : node + 2])) - {
                *used,
                path[start],
            }
            log_mass[0] = prefix_log_prob[start] + np.logaddexp.reduce(
                lattice.log_prob[sorted(remaining)]
            )
        gumbels = log_mass - np.log(self.random.standard_exponential(len(log_mass)))
        # Enqueue at most one branch per remaining sample, plus one to set the inclusion threshold.
        for _ in range(self._samples + 1 - len(self.found)):
            best = int(gumbels.argmax())
            if gumbels[best] == -np.inf:
                break
            excluded_edges = (int(path[start + best]), *(() if best else used))
            negated_priority = np.logaddexp(-perturbed, -gumbels[best])
            heapq.heappush(
                self._agenda,
                _Branch(negated_priority, path, start + best, excluded_edges),
            )
            gumbels[best] = -np.inf
