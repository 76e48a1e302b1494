"""Tests for rule-based and model-based PII detection. All names and numbers are fictional."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import collect_by_key, make_docs, prose, make_docs_with_ids
from tillback.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from tillback.llm.pii import (
    MAX_TRAINING_ROWS,
    find_spans,
    fit_pii_model,
    redact_personal_data,
    redact_text_column,
)
from tillback.llm.pii_examples import generate_synthetic_examples
from tillback.llm.pii_spans import find_base_spans
from tillback.llm.queries import personal_data_spans, read_table


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(make_docs(spark, [prose(90)]), MAX_TRAINING_ROWS)
    )


def reference_base_spans(text):
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(get_digits(v)) <= 19 and passes_luhn(get_digits(v)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(get_digits(v)) <= 15),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_base_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..-+ (a_é😀01",
        "b.c",
        "1.2",
        "0255.",
        "256",
        "4242",
        "4242 4242",
        "+1",
        " " * 300,
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        assert find_base_spans(text) == reference_base_spans(text)
        seen_kinds |= {span.kind for span in find_base_spans(text)}
    assert len(seen_kinds) == 4


def test_boosted_trees_learn_interaction_and_platt_scaling_calibrates_margins():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(20_000, 4)).astype(np.uint8)
    true_probs = np.where((features[:, 0] > 4) & (features[:, 1] < 3), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    margins = (
        3 * BoostedTrees.fit(features[::2], labels[::2], 15, 2).margins(features[1::2])
        + 1
    )
    slope, intercept = fit_platt_scaling(margins, labels[1::2])
    assert np.abs(sigmoid(slope * margins + intercept) - true_probs[1::2]).mean() < 0.02


def test_held_out_precision_and_recall(spark, model):
    held_out = generate_synthetic_examples(
        make_docs(spark, [prose(90, 1)]), MAX_TRAINING_ROWS + 2000
    ).tail(2000)
    spans_per_text = find_spans([row.text for row in held_out], model, 0.5)
    true_spans = {(n, *span) for n, row in enumerate(held_out) for span in row.spans}
    predicted_spans = {
        (n, *span[:3]): span[3]
        for n, spans in enumerate(spans_per_text)
        for span in spans
    }
    model_spans = [span for span, is_base in predicted_spans.items() if not is_base]
    assert len(true_spans & set(predicted_spans)) > 0.96 * len(true_spans)
    assert sum(span in true_spans for span in model_spans) > 0.96 * len(model_spans)


def test_redacts_handwritten_sentences_by_format_and_context(spark, model):
    redactions = {
        "You can call her on 4155550134 tonight.": "You can call her on [PHONE] tonight.",
        "Our desk (212) 555-0188 opens at nine.": "Our desk [PHONE] opens at nine.",
        "Ask jo.doe [at] example [dot] org first.": "Ask [EMAIL] first.",
        "It was 4111 1111 1111 1111 12/27, she said.": "It was [CARD] 12/27, she said.",
        "Seen 192.0.2.173 9807915762804495 there.": "Seen [IP] [CARD] there.",
        "Try +1 (487) 555-7209 4736962573099581 now.": "Try [PHONE] [CARD] now.",
        "Pay with 3782 822463 10005 only.": "Pay with [CARD] only.",
        "Use DE89 3704 0044 0532 0130 00 instead.": "Use [IBAN] instead.",
        "His number is 078-05-1120.": "His number is [NATIONAL_ID].",
        "Dr. Jo Doe was born on 12 March 1984.": "Dr. [NAME] was born on [BIRTH_DATE].",
        "She moved to 42 Maple Street in spring.": "She moved to [ADDRESS] in spring.",
        "Seen from 2001:db8::8a2e:370 and 192.0.2.7.": "Seen from [IP] and [IP].",
        "😀 jo@example.com, +1 (415) 555-0134": "😀 [EMAIL], [PHONE]",
    }
    clean_texts = [
        "Your order 4155550134 has shipped.",
        "The treaty was published on 12 March 1984 and ran from 1984-2004.",
        "Pi is 3.14159265, the town has 1 204 331 people and made $1234567.89.",
        "See ISBN 978-3-16-148410-0, pages 112-119, or install version 4.17.21 at 10:30:15.",
        "Commit 3f2a9c1234567890b7e6d5c4 was made at 1700000000000.",
    ]
    redacted_df = redact_personal_data(
        make_docs(spark, [*redactions, *clean_texts]), model
    )
    assert [text for _, text in rows(redacted_df, "doc_id", "redacted")] == [
        *redactions.values(),
        *clean_texts,
    ]


def test_handles_null_long_and_duplicate_texts_and_conflicting_columns(spark, model):
    long_text = f"{prose(100_000)} {'a' * 200_000} {'7' * 200_000} jo@example.com"
    docs = make_docs_with_ids(
        spark, [(None, "a@b.c"), (1, None), (1, None), (2, ""), (3, long_text)]
    )
    docs = docs.withColumns(
        {"n_chars": F.lit(-1), "pii": F.lit("x"), "redacted": F.lit("y")}
    )
    assert rows(redact_text_column(docs, model)) == [
        (None, "[EMAIL]", 7, "x", "y"),
        *[(1, None, -1, "x", "y")] * 2,
        (2, "", -1, "x", "y"),
        (
            3,
            long_text.replace("jo@example.com", "[EMAIL]"),
            len(long_text) - 7,
            "x",
            "y",
        ),
    ]
    assert rows(redact_personal_data(docs, model), "pii.kind").count(([],)) == 3
    assert redact_personal_data(docs.limit(0)).collect() == []


def test_generated_documents_yield_base_spans_and_few_extra_spans(spark):
    data_dir = get_data_dir("sf0.1")
    rows_by_id = collect_by_key(personal_data_spans(spark, data_dir))
    for doc in read_table(spark, data_dir, "documents").collect():
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(doc.text)
        ]
        row = rows_by_id[doc.doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        assert row.spans == ",".join(base_spans) or re.search("[0-9] [0-9+]", doc.text)
