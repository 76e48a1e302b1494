"""Consecutive row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.operators.relational import union_all
from tillback.sources.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def with_partition_positions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into range partitions and add ``position``, encoding partition id and row index.

    The ordering must have no ties. Materialize the result before passing it to
    :func:`positions_to_row_numbers`.
    """
    return df.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id())


def positions_to_row_numbers(materialized: DataFrame) -> DataFrame:
    """Convert materialized :func:`with_partition_positions` output to 1-based ``place`` numbers.

    Only the partition sizes are collected to the driver, to compute each partition's offset.
    """
    partition_id = f"CAST(shiftright(position, {_ROW_BITS}) AS INT)"
    sizes = dict(materialized.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = F.expr(f"{offset_sql} + position % {1 << _ROW_BITS}")
    return materialized.withColumn("place", row_number).drop("position")


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add the 1-based row number ``place``. The ordering must have no ties."""
    return positions_to_row_numbers(materialize(with_partition_positions(df, order_by)))


def max_id_subquery(tables: Sequence[DataFrame], column: str) -> Column:
    """Return a scalar subquery for the maximum of a column across the tables, or 0 if none."""
    ids = union_all(table.selectExpr(f"`{column}` AS id") for table in tables)
    return ids.selectExpr("coalesce(max(id), 0)").scalar()


def assign_ids(
    new_rows: DataFrame,
    used_ids: Mapping[str, Sequence[DataFrame]],
    order_by: Sequence[Column | str] = ("id_cart",),
) -> DataFrame:
    """Assign sequential ids to new rows, starting after the highest ids in use.

    ``used_ids`` maps each id column to add to all tables that reference such ids. For vouchers
    these must include the log and the uses, or a purged voucher's id would be reused and the new
    voucher would inherit its redemptions.
    """
    row_number = F.col("place")
    ids = {
        column: max_id_subquery(tables, column) + row_number
        for column, tables in used_ids.items()
    }
    return with_row_numbers(new_rows, order_by).withColumns(ids).drop("place")
