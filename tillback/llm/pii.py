"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall generators propose overlapping candidate spans. The trees score each span by format and
context, the scores are calibrated per PII kind on held-out examples, and the most probable
non-overlapping spans are redacted. Matches of the strict base rules are always redacted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from tillback.llm.bounded import bounded_sample
from tillback.llm.pii_examples import SPAN_FIELDS, generate_synthetic_examples
from tillback.llm.pii_features import build_feature_matrix
from tillback.llm.pii_spans import KINDS, Span, find_base_spans, find_candidate_spans
from tillback.llm.tasks import (
    compute_text_struct,
    map_batches,
    with_columns_from_struct,
)
from tillback.sources.scratch import materialize

MAX_TRAINING_ROWS = 8000

_DETECTED_SPAN_TYPE = pa.struct(
    SPAN_FIELDS | {"base": pa.bool_(), "probability": pa.float64()}
)
_TRAINING_SCHEMA = pa.schema(
    {
        "features": pa.binary(),
        "kind": pa.int32(),
        "label": pa.bool_(),
        "held_out": pa.bool_(),
    }
)
_SCORING_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a Platt scaling slope and intercept for each PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray

    def probabilities(self, candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
        """Return the probability that each span exactly matches one PII entity of its kind."""
        slope, intercept = self.calibration[
            [KINDS.index(span.kind) for _, span in candidates]
        ].T
        return sigmoid(
            slope * self.trees.margins(build_feature_matrix(candidates)) + intercept
        )


def fit_pii_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PiiModel:
    """Train on at most ``max_rows`` short texts with ground-truth ``spans`` (kind, start, end).

    A quarter of the texts are held out from tree training and used for calibration.
    """
    labelled = materialize(labelled.select("text", "spans").filter("text IS NOT NULL"))
    sample = bounded_sample(labelled, "text", max_rows, labelled.count())
    sample = sample.withColumn("held_out", F.crc32("text") % 4 == 0)
    candidates = map_batches(sample, _label_candidates, _TRAINING_SCHEMA).toArrow()
    kind, label, held_out = (
        candidates[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if len(set(label[~held_out])) < 2:
        raise ValueError("the labelled texts must give both true and false candidates")
    features = np.frombuffer(
        b"".join(candidates["features"].to_pylist()), np.uint8
    ).reshape(len(candidates), -1)
    trees = BoostedTrees.fit(features[~held_out], label[~held_out])
    margins = trees.margins(features)
    calibration_masks = [held_out & (kind == i) for i in range(len(KINDS))]
    return PiiModel(
        trees,
        np.array(
            [
                fit_platt_scaling(margins[mask], label[mask])
                for mask in calibration_masks
            ]
        ),
    )


def redact_personal_data(
    docs: DataFrame,
    model: PiiModel | None = None,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``pii`` span and ``redacted`` text columns, overwriting them if they already exist.

    Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``base`` flag for
    base-rule matches and a ``probability`` (null for base spans). Spans are ordered by kind, then
    start. Redaction replaces each span with a placeholder for its kind, such as ``[EMAIL]``, and
    merges overlapping spans.

    If ``model`` is omitted, one is trained on ``MAX_TRAINING_ROWS`` examples built by injecting
    synthetic PII into prose from the corpus. Texts are scanned in full regardless of length, without
    a shuffle. Null or empty texts have no spans and are left unchanged. Duplicate rows are each
    redacted, and empty input produces empty output.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {"pii": result["pii"], "redacted": F.coalesce(result["changed"], text)}

    return with_columns_from_struct(
        docs, _detect_pii(docs, model, min_probability, text), build_columns
    )


def redact_text_column(
    docs: DataFrame, model: PiiModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Redact ``text`` as in :func:`redact_personal_data`, keeping the same rows and columns.

    If an ``n_chars`` column exists, it is updated for rows whose text changes.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        updates = {"text": result["changed"], "n_chars": F.length(result["changed"])}
        return {
            name: F.coalesce(updates[name], name)
            for name in updates
            if name in docs.columns
        }

    return with_columns_from_struct(
        docs, _detect_pii(docs, model, min_probability, "text"), build_columns
    )


def find_spans(
    texts: list[str], model: PiiModel, min_probability: float
) -> list[list[tuple]]:
    """Return each text's PII spans as ``(kind, start, end, base, probability)`` tuples."""
    scored_by_text = [[] for _ in texts]
    candidates = (
        (i, span) for i, text in enumerate(texts) for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
        probabilities = model.probabilities(
            [(texts[i], span) for i, span in batch]
        ).tolist()
        for (i, span), probability in zip(batch, probabilities, strict=True):
            if probability >= min_probability:
                scored_by_text[i].append((probability, span))
    return [
        _select_spans(text, scored_spans)
        for text, scored_spans in zip(texts, scored_by_text, strict=True)
    ]


def _detect_pii(
    docs: DataFrame, model: PiiModel | None, min_probability: float, text: str
) -> Column:
    """Return a struct column of ``pii`` spans and ``changed``, the redacted text (null if no PII)."""
    model = model or fit_pii_model(
        generate_synthetic_examples(docs, MAX_TRAINING_ROWS, text)
    )

    def detect_batch(batch: pa.Array) -> dict[str, list]:
        texts = batch.to_pylist()
        spans_by_text = find_spans(texts, model, min_probability)
        return {
            "pii": spans_by_text,
            "changed": list(map(_redact_spans, texts, spans_by_text)),
        }

    schema = pa.schema({"pii": pa.list_(_DETECTED_SPAN_TYPE), "changed": pa.string()})
    return compute_text_struct(docs.sparkSession, text, detect_batch, schema)


def _select_spans(text: str, scored_spans: list[tuple[float, Span]]) -> list[tuple]:
    """Select all base spans, then greedily add scored spans in descending order of probability.

    A scored span is added only if it covers new characters and overlaps no selected scored span.
    """
    selected = [(*span, True, None) for span in find_base_spans(text)]
    uncovered = b"\0"
    base_marker = b"\1"
    model_marker = b"\2"
    coverage = bytearray(len(text))
    for _, start, end, *_ in selected:
        coverage[start:end] = base_marker * (end - start)
    for probability, span in sorted(scored_spans, reverse=True):
        span_coverage = coverage[span.start : span.end]
        if uncovered in span_coverage and model_marker not in span_coverage:
            selected.append((*span, False, probability))
            coverage[span.start : span.end] = model_marker * len(span_coverage)
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1], span[2]))


def _redact_spans(text: str, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _label_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
    candidates, labels, held_out = [], [], []
    for row in batch.to_pylist():
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in row["spans"] or ()
        }
        for span in find_candidate_spans(row["text"]):
            candidates.append((row["text"], span))
            labels.append(span in true_spans)
            held_out.append(row["held_out"])
    if candidates:
        yield {
            "features": [row.tobytes() for row in build_feature_matrix(candidates)],
            "kind": [KINDS.index(span.kind) for _, span in candidates],
            "label": labels,
            "held_out": held_out,
        }
