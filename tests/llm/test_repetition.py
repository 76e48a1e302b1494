"""Tests for the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir
from tests.llm.corpus import collect_by_key, make_docs, prose, make_docs_with_ids
from tillback.llm.queries import read_table, repetition_quality
from tillback.llm.repetition import QualityRules, evaluate_quality

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "line_coverage": len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in QualityRules().max_ngram_coverage:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        covered_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if first_index[ngram] < i
            for k in range(n)
        }
        metrics[f"coverage_{n}"] = sum(len(words[i]) for i in covered_indices) / max(
            word_chars, 1
        )
        if n == 3:
            ngram_counts = Counter(ngrams)
            repeated_indices = {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(3)
            }
            metrics["n_repeat_words"] = len(repeated_indices)
    return metrics | {
        "base_failed": len(words) < 50 or 2 * metrics["n_repeat_words"] > len(words)
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\xa0",
        "\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [None, "", " \n ", "a", "a a a", "a a a a", prose(250_000), prose(60) * 3]
    for doc_id, row in collect_by_key(
        evaluate_quality(make_docs(spark, texts)).drop("text")
    ).items():
        expected = reference_metrics(texts[doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic text, deliberately corrupted to trigger the rules.
    header = "Home/Products/Services/" * 5
    cases = {
        prose(200): [],
        f"{header}\n{prose(55)}\n{header}": [],
        prose(49): ["few_words"],
        " | ".join(prose(100).split()): ["symbols"],
        prose(60)
        + "\nhttp://example.com/a-long-address-that-comes-again" * 4: ["line_coverage"],
    }
    repetitive_text = f"{prose(30, 1)} " * 3 + prose(100)
    rows_by_id = collect_by_key(
        evaluate_quality(make_docs(spark, [*cases, repetitive_text]))
    )
    assert [rows_by_id[n].failed_rules for n in range(len(cases))] == list(
        cases.values()
    )
    assert [row.kept for _, row in sorted(rows_by_id.items())] == [
        True,
        True,
        *[False] * 4,
    ]
    assert "coverage_10" in rows_by_id[5].failed_rules and not rows_by_id[5].base_failed


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = make_docs_with_ids(spark, [(None, prose(60)), (1, None), (1, None)])
    docs = docs.withColumns(
        {"kept": F.lit("old"), "n_words": F.lit(-1), "note": F.lit("stays")}
    )
    actual = (
        evaluate_quality(docs).select("doc_id", "n_words", "kept", "note").collect()
    )
    assert Counter(map(tuple, actual)) == {
        (None, 60, True, "stays"): 1,
        (1, 0, False, "stays"): 2,
    }
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_filter_results_agree_with_quality_labels(spark):
    data_dir = get_data_dir("sf0.1")
    labelled_df = repetition_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.998 and pass_rates[0] < 0.01
