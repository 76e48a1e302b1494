"""Size-bounded sampling and broadcast helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ID table if it is small enough; otherwise it is shuffled.

    Broadcasting avoids shuffling the documents it is joined to. The join result is unaffected.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def bounded_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample about ``sample_size`` of ``total_rows`` rows, never more, by hashing the key column."""
    key_hash = F.pmod(F.xxhash64(key_col), F.lit(1 << 53))
    # Pre-filter so that each task does not send its own `sample_size` rows to the global limit.
    candidates_df = df.filter(
        key_hash < (2 * sample_size + 50) / max(total_rows, 1) * (1 << 53)
    )
    return candidates_df.orderBy(key_hash, *df.columns).limit(sample_size)
