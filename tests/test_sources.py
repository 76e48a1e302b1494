"""Tests for loading Parquet exports, catalog tables, CSV files and JDBC sources."""

from itertools import product
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_arrow_table, table, write_export, write_parquet_rows
from tests.comparing import rows, values
from tests.small_shop import ROWS
from tillback.cli import main
from tillback.sources.csv_export import read_csv, write_csv
from tillback.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from tillback.sources.scratch import new_scratch_path
from tillback.sources.tables import (
    InvalidTableError,
    ShopTables,
    check_export_schemas,
    table_path,
)


@pytest.mark.parametrize("bad_part", ["a", "z"])
@pytest.mark.parametrize(
    "change, complaint",
    [(None, "shop_order.id_cart is missing"), ("int", "order.id_cart is int")],
)
def test_validates_schema_of_every_part_file(
    spark, store, tmp_path, bad_part, change, complaint
):
    export_dir = write_export(tmp_path / "an export", ROWS)
    declared_columns = SCHEMAS["shop_order"].columns
    table_dir = Path(table_path(export_dir, "shop_order"))
    table_dir.unlink()
    write_parquet_rows(
        table_dir / "m.parquet", "shop_order", [(1, 1, True, 1, "2024-01-01", 1)]
    )
    write_parquet_rows(table_dir / "nulls [1].parquet", "shop_order", [(2,)])
    check_export_schemas(spark, export_dir, names=["shop_order"])

    columns = {
        name: dtype
        for name, dtype in (declared_columns | {"id_cart": change}).items()
        if dtype
    }
    pq.write_table(
        make_arrow_table(columns, [{"id_order": 3}]), table_dir / f"{bad_part}.parquet"
    )
    for command in ("load", "run"):
        with pytest.raises(InvalidTableError, match=complaint):
            main([command, "--input", export_dir, "--store", store.root], spark)
    assert store.latest().number == 0


def test_catalog_tables_are_projected_to_declared_columns(spark):
    shops_df = table(spark, "shop", ROWS["shop"])
    shops_df.selectExpr("1 AS extra", "*").createOrReplaceTempView("eu_shop")
    assert rows(ShopTables.from_catalog(spark, "eu_").shop) == rows(shops_df)


def assert_csv_round_trip(spark, texts):
    original_df = table(
        spark, "shop_customer", [(n, t, t, t) for n, t in enumerate(texts)]
    )
    csv_dir = new_scratch_path(spark, "csv")
    write_csv(original_df, csv_dir)
    assert rows(read_csv(spark, csv_dir, "shop_customer")) == rows(original_df)


def test_csv_round_trips_special_character_combinations(spark):
    # Synthetic customer names that exercise CSV parser edge cases.
    combinations = [
        "".join(chars)
        for length in range(5)
        for chars in product('a,"\\\r\n \0', repeat=length)
    ]
    assert_csv_round_trip(
        spark, [*combinations, None, "null", "\\N", "\n#", "\ufeff", "x" * 100_000]
    )


@settings(max_examples=3)
@given(st.lists(st.text(), min_size=100, max_size=100))
def test_csv_round_trips_arbitrary_text(spark, texts):
    assert_csv_round_trip(spark, texts)


@pytest.mark.parametrize(
    "text",
    ["id_lang,active,iso_code\n1,true,en\n", "id_lang,iso_code,active\none,en,true\n"],
)
def test_malformed_csv_raises_instead_of_dropping_rows(spark, tmp_path, text):
    # The files are intentionally malformed.
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "shop_language").collect()


@pytest.fixture(scope="module")
def live_url(spark):
    """Return the JDBC URL of an in-memory Derby database with the sample tables, prefixed ``live_``."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    for name in SNAPSHOT_TABLES:
        df = table(spark, name, ROWS[name]).coalesce(1)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, f"live_{name}")
    return url


def execute_jdbc(spark, url, statement):
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().executeUpdate(statement)
    connection.close()
