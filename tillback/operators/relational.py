"""Skew-tolerant joins, deduplication and general DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.session import get_shuffle_partitions, is_skew_join_enabled
from tillback.sources.scratch import materialize_if_nonempty

# Any key outside the top 1000 holds under 0.1% of the rows, so it is joined without salting.
_MAX_SALTED_KEYS = 1000

# Aggregating or sorting this many narrow rows takes a few hundred MB at most.
ROWS_PER_TASK = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup if its measured size allows. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only if both sides come directly from a shuffle and no
    downstream operator relies on the join's output partitioning. A lookup that was just grouped
    by the key, or a downstream operator on the same key, would silently disable that. Wrapping
    the key in an identity expression that is opaque to the optimizer avoids both cases.

    If AQE skew join handling is disabled, hot keys are salted at the cost of an extra pass.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not is_skew_join_enabled(df.sparkSession):
        return _salted_join(df, lookup_df, join_keys, how)
    opaque_keys = {key: F.expr(f"greatest(`{key}`, `{key}`)") for key in join_keys}
    return df.join(lookup_df.withColumns(opaque_keys), join_keys, how).withColumns(
        opaque_keys
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Reads no data."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by key into enough partitions to keep each one small.

    Spark sizes partitions by compressed bytes, so one can hold millions of ids, and it never
    uses more than the session's number of shuffle partitions.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), row_count // ROWS_PER_TASK + 1
    )
    return df.repartition(num_partitions, *keys)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a column's distinct non-null values, deduplicating map-side before the shuffle."""
    return df.selectExpr(f"`{key}`").filter(f"`{key}` IS NOT NULL").distinct()


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null flag for whether each row's key is in ``keys_df``, which must be distinct."""
    joined = lookup_join(
        df, keys_df.selectExpr("*", f"true AS `{flag_col}`"), keys_df.columns, "left"
    )
    return joined.withColumn(flag_col, F.expr(f"`{flag_col}` IS NOT NULL"))


def split_hot_keys(
    df: DataFrame, key: str, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those of keys with at most ``threshold`` rows and those of hot keys.

    The second result is None if there are no hot keys. Keys are counted eagerly and must not
    be null.
    """
    key_counts = df.groupBy(key).count()
    hot_keys = materialize_if_nonempty(
        key_counts.filter(F.col("count") > threshold).select(key)
    )
    if hot_keys is None:
        return df, None
    return lookup_join(df, hot_keys, key, "left_anti"), lookup_join(df, hot_keys, key)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_row = F.max(F.struct(*order_by, *other_cols)).alias("last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "last.*")


def id_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every non-null id in ``df`` and allows file skipping.

    Ids are bucketed on a logarithmic scale, so a few hundred buckets cover any id. Consecutive
    non-empty buckets are merged into one exact min/max range, which keeps a single old id from
    widening the predicate to the whole table.
    """
    ids = df.selectExpr(f"`{key}` AS id").filter("id IS NOT NULL")
    bucket_expr = F.expr("coalesce(floor(8 * log2(id)), -2)")
    ranges, prev_bucket = [], None
    for bucket, low, high in sorted(
        ids.groupBy(bucket_expr).agg(F.min("id"), F.max("id")).collect()
    ):
        ranges.append((ranges.pop()[0] if bucket - 1 == prev_bucket else low, high))
        prev_bucket = bucket
    conditions = (f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in ranges)
    return F.expr(" OR ".join(conditions) or "false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], /, **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literal values without starting a Python worker."""
    records_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows]
    )
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    parsed = F.from_json(F.lit(records_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted in proportion to row count, replicating lookup rows per salt."""
    # Cast keys to string so that both sides hash to the same value even if their types differ.
    key_hash = f"xxhash64({', '.join(f'string(`{key}`)' for key in join_keys)})"
    key_counts = df.selectExpr(f"{key_hash} AS hash").rollup("hash").count()
    top_counts = dict(key_counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS + 1))
    rows_per_task = (
        top_counts.pop(None, 0) // get_shuffle_partitions(df.sparkSession) + 1
    )
    hot_key_cases = [
        f"WHEN {key}L THEN {n // rows_per_task}"
        for key, n in top_counts.items()
        if n > 2 * rows_per_task
    ]
    if not hot_key_cases:
        return df.join(lookup_df, join_keys, how)
    num_salts = F.expr(f"CASE {key_hash} {' '.join(hot_key_cases)} ELSE 1 END")
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
