"""Quality filters based on repetition within a document."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.llm.tasks import (
    compute_text_struct,
    temp_column_name,
    with_columns_from_struct,
)
from tillback.llm.words import ROLLING_HASH_BASE, TokenizedTexts, to_byte_buffer

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BASE_NGRAM_SIZE = 3
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the quality filter.

    Coverage is the fraction of a text's word characters inside an n-gram or line that occurred
    earlier in the same text. Short phrases repeat often in normal prose, so shorter n-grams have
    higher thresholds. Up to ``free_repeat_chars`` repeated characters never violate a coverage
    threshold, since a short page may repeat its header as a footer.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.8, 3: 0.45, 4: 0.35, 5: 0.25, 7: 0.22, 10: 0.2}
    )
    max_line_coverage: float = 0.2
    free_repeat_chars: int = 120
    max_symbols_per_word: float = 0.2

    def __post_init__(self) -> None:
        if min(self.max_ngram_coverage, default=2) < 2:
            raise ValueError("an n-gram has at least two words")

    def coverage_limits(self) -> dict[str, float]:
        """Return the coverage thresholds, keyed by column name."""
        ngram_limits = {
            f"coverage_{n}": limit
            for n, limit in sorted(self.max_ngram_coverage.items())
        }
        return ngram_limits | {"line_coverage": self.max_line_coverage}


def evaluate_quality(
    docs: DataFrame, rules: QualityRules | None = None, text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and a pass/fail result to each row, in one pass with no shuffle.

    Adds the following columns, overwriting any with the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in a repeated trigram, including its first occurrence;
    - ``coverage_<n>`` for each n-gram length in the rules, and ``line_coverage``;
    - ``base_failed``: true if there are too few words or too many repeated words;
    - ``failed_rules``: the names of all failed rules, and ``kept``: true if there are none.

    Null or empty texts get zero for every metric and fail the minimum word count. Texts are never
    truncated, duplicate rows get identical results, and empty input produces empty output. N-grams
    are compared by 64-bit rolling hashes.
    """
    rules = rules or QualityRules()

    def build_columns(metrics: Column) -> dict[str, Column]:
        failed_rules = _get_failed_rules(metrics, rules)
        return {
            name: metrics[name]
            for name in (*BASE_COUNT_COLUMNS, *rules.coverage_limits())
        } | {
            "base_failed": F.arrays_overlap(
                failed_rules, F.lit(["few_words", "repeated_words"])
            ),
            "failed_rules": failed_rules,
            "kept": F.size(failed_rules) == 0,
        }

    return with_columns_from_struct(
        docs, _build_metrics_column(docs, rules, text_col), build_columns
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules | None = None, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with the input columns unchanged."""
    rules = rules or QualityRules()
    metrics_col = temp_column_name()
    with_metrics = docs.withColumn(
        metrics_col, _build_metrics_column(docs, rules, text_col)
    )
    return with_metrics.filter(
        F.size(_get_failed_rules(F.col(metrics_col), rules)) == 0
    ).drop(metrics_col)


def _get_failed_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    exempt_coverage = rules.free_repeat_chars / F.greatest(
        metrics["word_chars"], F.lit(1)
    )
    limits = {
        name: F.greatest(F.lit(limit), exempt_coverage)
        for name, limit in rules.coverage_limits().items()
    }
    violations = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * n_words,
        **{name: metrics[name] > limit for name, limit in limits.items()},
        "symbols": metrics["n_symbols"] > rules.max_symbols_per_word * n_words,
    }
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )


def _build_metrics_column(
    docs: DataFrame, rules: QualityRules, text_col: str
) -> Column:
    fields = dict.fromkeys(BASE_COUNT_COLUMNS, "int64") | dict.fromkeys(
        rules.coverage_limits(), "double"
    )
    metrics_fn = partial(_compute_metrics, lengths=list(rules.max_ngram_coverage))
    return compute_text_struct(
        docs.sparkSession, text_col, metrics_fn, pa.schema(fields)
    )


def _compute_metrics(texts: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def build_coverage_mask(starts: np.ndarray, n: int) -> np.ndarray:
        mask = np.zeros(len(words.text), bool)
        for offset in range(n):
            mask[starts + offset] = True
        return mask

    word_chars = count_per_text(words.text, words.chars)
    denominator = np.maximum(word_chars, 1)
    data, offsets = to_byte_buffer(texts)
    line_text_indices, line_chars = _find_repeated_lines(texts)
    metrics = {
        "n_words": words.per_text,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": count_per_text(line_text_indices),
        "line_coverage": count_per_text(line_text_indices, line_chars) / denominator,
    }
    for n, all_starts, duplicate_starts in _find_repeated_ngrams(
        words, max([_BASE_NGRAM_SIZE, *lengths])
    ):
        if n == _BASE_NGRAM_SIZE:
            metrics["n_repeat_words"] = count_per_text(
                words.text[build_coverage_mask(all_starts, n)]
            )
        if n in lengths:
            mask = build_coverage_mask(duplicate_starts, n)
            metrics[f"coverage_{n}"] = (
                count_per_text(words.text[mask], words.chars[mask]) / denominator
            )
    return metrics


def _find_repeated_ngrams(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n from 2 with the starts of repeated n-grams, with and without first occurrences.

    An n-gram can repeat only if its prefix does, so each iteration extends the rolling hashes of
    just the windows that repeated at the previous length.
    """
    remaining = words.remaining()
    starts = np.arange(len(remaining))
    ngram_hashes = words.text.astype(np.uint64) * ROLLING_HASH_BASE + words.hashes
    for n in range(2, max_n + 1):
        in_bounds = remaining[starts] >= n
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * ROLLING_HASH_BASE + words.hashes[starts + n - 1]
        )
        _, ngram_ids, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield n, starts, starts[_mark_duplicates(ngram_hashes)]


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word character count of each duplicate line containing a word."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    dup_indices = np.flatnonzero(
        _mark_duplicates(
            text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
        )
    )
    words = TokenizedTexts.of(lines.take(dup_indices))
    char_counts = np.bincount(words.text, words.chars, len(dup_indices))
    return text_indices[dup_indices][char_counts > 0], char_counts[char_counts > 0]


def _mark_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate
