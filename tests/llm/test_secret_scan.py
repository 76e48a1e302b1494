"""Test the secret scanner against Python's regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.comparing import get_data_dir, rows, values
from tests.llm.corpus import collect_by_key, prose
from tillback.llm.queries import read_table, secret_spans
from tillback.llm.secret_scan import find_secrets, group_secrets_by_document

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_DETECTORS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
DOCS_SCHEMA = "doc_id long, text string, source string"


def base_result(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_DETECTORS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span[2] for span in spans)
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return (*counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)


def made_up_token(seed):
    return "ghp_" + "".join(
        random.Random(seed).choices("GHJKLMNPQRSTUVWghjkmnpqrstuvw2345", k=36)
    )


def test_base_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "ToKen",
        "secret",
        "api_key",
        "ſecret",
        "AKIA",
        "=",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
    ]
    parts += ["ZQ7WM2XK9", "0a1b2c3d", "abcdef", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    texts += [None, "", f"{prose(200_000)} token=0a1b2c3d4e5f6a7b8c"]
    texts += ["token=secret= ZQ7WM2XK9ZQ7WM2"]
    texts += values(read_table(spark, get_data_dir("sf0.01"), "documents"), "text")
    docs = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], DOCS_SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_key(secret_spans(spark, str(tmp_path)))
    assert [tuple(actual[n])[1:6] for n in range(len(texts))] == list(
        map(base_result, texts)
    )


def test_owner_count_separates_examples_from_live_credentials(spark):
    leaked, tutorial, forked = map(made_up_token, range(3))
    key_owners = [(leaked, "ann")] * 30 + [
        (tutorial, owner) for owner in ("ann", "bob", None)
    ]
    key_owners += [(forked, "ann"), (forked, "bob")] * 10 + [("ghp_" + "x" * 36, "cy")]
    input_rows = [
        (n, f"use {key} here", owner) for n, (key, owner) in enumerate(key_owners)
    ]
    docs = spark.createDataFrame(input_rows, DOCS_SCHEMA)
    findings = find_secrets(docs, "doc_id", "source")
    assert set(
        rows(findings, "n_repositories", "n_owners", "verdict", "start", "end")
    ) == {
        (30, 1, "live", 4, 44),
        (3, 3, "example", 4, 44),
        (20, 2, "example", 4, 44),
        (1, 1, "placeholder", 4, 44),
    }
    reported = group_secrets_by_document(docs, findings).filter("size(secrets) = 1")
    assert rows(reported, "doc_id") == [(n,) for n in range(30)]


def test_detects_additional_secret_formats(spark):
    key = made_up_token(0)[4:]
    texts = {
        "jwt": f"eyJ{key}.eyJ{key}.{key}",
        "bearer": f"Bearer {key}",
        "url_password": f"://user:{key}@",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{key}\n{key}\n-----END PRIVATE KEY-----",
    }
    input_rows = [(n, f"é {text} ", "ann") for n, text in enumerate(texts.values())]
    docs = spark.createDataFrame(input_rows, DOCS_SCHEMA)
    actual = rows(
        find_secrets(docs, "doc_id", "source"), "kind", "start", "end", "verdict"
    )
    assert actual == sorted(
        (kind, 2, 2 + len(text), "live") for kind, text in texts.items()
    )


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    text = "a 0a1b2c3d4e5f6a7b z 0a1b2c3d4e5f6a7b"
    docs = spark.createDataFrame(
        [(None, text, None), (1, text, "o"), (1, text, "o")], DOCS_SCHEMA
    )
    docs = docs.withColumns(
        dict.fromkeys(("owner", "kind", "secrets", "value"), F.lit(0))
    )
    result = group_secrets_by_document(docs, find_secrets(docs, "doc_id", "source"))
    assert rows(result, "doc_id", "secrets.start") == [
        (None, [2, 21]),
        (1, [2, 21]),
        (1, [2, 21]),
    ]
    empty = docs.limit(0)
    assert (
        group_secrets_by_document(
            empty, find_secrets(empty, "doc_id", "source")
        ).collect()
        == []
    )
