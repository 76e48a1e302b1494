"""Helpers for building small shop tables in tests. All people, shops and codes are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillback.sources.schemas import SCHEMAS, TableSchema
from tillback.sources.tables import ShopTables, table_path

NOW = datetime(2024, 1, 31, 12)

_ARROW_TYPES_BY_NAME = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(17,2)": pa.decimal128(17, 2),
}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES_BY_NAME[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def make_df(spark: SparkSession, rows: Iterable, /, **columns: str) -> DataFrame:
    """Create a DataFrame with the given column names and types."""
    return spark.createDataFrame(
        make_arrow_table(columns, rows), TableSchema(columns).ddl
    )


def table(spark: SparkSession, table_name: str, rows: Iterable = ()) -> DataFrame:
    """Create a DataFrame with the schema of the named shop table."""
    return make_df(spark, rows, **SCHEMAS[table_name].columns)


def make_shop_tables(spark: SparkSession, **rows_by_table: Iterable) -> ShopTables:
    """Build ``ShopTables`` from the given rows. Omitted tables are empty."""
    return ShopTables(lambda name: table(spark, name, rows_by_table.get(name, ())))


def write_parquet_rows(path: Path | str, table_name: str, rows: Iterable) -> None:
    """Write rows to a Parquet file using the schema of the named shop table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name].columns, rows), path)


def write_export(
    export_dir: Path, rows_by_table: Mapping[str, Iterable], prefix: str = ""
) -> str:
    """Write all shop tables as a Parquet export and return its directory."""
    for name in SCHEMAS:
        write_parquet_rows(
            table_path(str(export_dir), name, prefix), name, rows_by_table.get(name, ())
        )
    return str(export_dir)


def _coerce_value(value, dtype: str):
    if dtype == "timestamp_ntz" and isinstance(value, str):
        return parse_timestamp(value)
    if dtype.startswith("decimal") and value is not None:
        return Decimal(str(value))
    return value
