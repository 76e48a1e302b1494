"""Frequent itemset mining with exact support counts.

Uses the level-wise Apriori algorithm (Agrawal and Srikant, 1994): only frequent items are
combined, and only frequent itemsets are extended. Baskets are never truncated; large ones are
split into blocks that are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.operators.pairs import generate_group_pairs
from tillback.operators.relational import lookup_join, union_all
from tillback.sources.scratch import materialize


def find_frequent_itemsets(
    lines: DataFrame, min_support: int, max_size: int = 3
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    ``lines`` has the id columns ``basket`` and ``item`` and may contain duplicates. The result has
    the ascending array ``items`` and its exact ``support``.
    """
    candidates = lines.selectExpr("basket", "item AS item_1").distinct()
    results = []
    for size in range(1, max_size + 1):
        item_columns = [f"item_{position}" for position in range(1, size + 1)]
        if size < max_size:
            candidates = materialize(candidates)
        counts = candidates.groupBy(*item_columns).agg(F.expr("count(*) AS support"))
        frequent = materialize(counts.filter(F.col("support") >= min_support))
        if size > 1:
            results.append(
                frequent.select(F.array(*item_columns).alias("items"), "support")
            )
        if size < max_size:
            candidates = _extend_itemsets(
                materialize(
                    lookup_join(
                        candidates, frequent.select(*item_columns), item_columns
                    )
                ),
                item_columns,
            )
    return union_all(results)


def _extend_itemsets(basket_itemsets: DataFrame, item_columns: list[str]) -> DataFrame:
    """Within each basket, merge the frequent itemsets that differ only in their last item."""
    *prefix_columns, last_column = item_columns
    merged = generate_group_pairs(
        basket_itemsets, ["basket", *prefix_columns], last_column
    )
    return merged.toDF("basket", *item_columns, f"item_{len(item_columns) + 1}")
