"""Pair generation within groups of any size, with a bounded number of pairs per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.operators.relational import lookup_join, repartition_by_row_count
from tillback.sources.scratch import materialize

PAIR_BLOCK_SIZE = 128


def count_pairing_rows(members: DataFrame, group_keys: Sequence[str]) -> int:
    """Count the rows that pair generation processes: all group members plus their pairs."""
    sizes = members.groupBy(*group_keys).agg(
        F.expr("count(*) * (count(*) + 1) DIV 2 AS size")
    )
    return sizes.agg(F.sum("size")).first()[0] or 0


def generate_group_pairs(
    members: DataFrame,
    group_keys: Sequence[str],
    member_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Generate every unordered pair of members in a group, as ``low`` and ``high``, for counting.

    ``members`` must be distinct and is read repeatedly. Large groups are split into blocks by a
    hash of the member, and each pair of blocks is processed independently, so no group is
    truncated or overloads a task. The partition count is derived from :func:`count_pairing_rows`,
    which callers can pass as ``row_count`` if they already know it.
    """
    if row_count is None:
        row_count = count_pairing_rows(members, group_keys)
    num_blocks = F.ceil(F.count("*") / PAIR_BLOCK_SIZE).alias("blocks")
    large_groups = materialize(
        members.groupBy(*group_keys).agg(num_blocks).filter("blocks > 1")
    )
    replicated = (
        lookup_join(members, large_groups, group_keys, "left")
        .selectExpr(
            *group_keys, f"{member_column} AS member", "coalesce(blocks, 1) AS blocks"
        )
        .withColumn("own", F.expr("pmod(xxhash64(member), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"row": F.least("own", "other"), "column": F.greatest("own", "other")}
        )
    )
    # Repartition explicitly: Spark would size partitions by member count rather than pair count.
    block_pairs = (
        repartition_by_row_count(replicated, row_count, *group_keys, "row", "column")
        .groupBy(*group_keys, "row", "column")
        .agg(
            F.expr("collect_list(member) FILTER (WHERE own = row) AS across"),
            F.expr("collect_list(member) FILTER (WHERE own = column) AS down"),
        )
    )
    return (
        block_pairs.withColumn("one", F.explode("across"))
        .withColumn("two", F.explode("down"))
        .filter("row != column OR one < two")
        .selectExpr(*group_keys, "least(one, two) AS low", "greatest(one, two) AS high")
    )
