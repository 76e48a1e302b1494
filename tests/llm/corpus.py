"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

_COMMON_WORDS = "the of and to a in is that it for was on with as".split()


def prose(words: int, seed: int = 0) -> str:
    """Generate random words mixed with English stop words. Different seeds share no phrases."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bdghiklmnoprstuvwz", k=6)) for _ in range(words)
    )
    return " ".join(
        rng.choice(_COMMON_WORDS) if n % 3 == 0 else w
        for n, w in enumerate(random_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_docs(spark: SparkSession, texts) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def reference_components(num_nodes: int, edges) -> list[tuple[int, int]]:
    """Return each node's degree and the lowest node ID in its connected component, using DFS."""
    neighbours = [set() for _ in range(num_nodes)]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in range(num_nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return [(len(neighbours[node]), component_ids[node]) for node in range(num_nodes)]
