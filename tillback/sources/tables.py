"""Read and validate the shop's tables using their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from tillback.sources.store import Store


class InvalidTableError(ValueError):
    """Raised when a table does not match its declared columns, types or keys."""


class IdConflictError(InvalidTableError):
    """Raised when the shop uses an ID or code that a run allocated for a different record."""


def check_id_conflicts(
    name: str,
    allocated_df: DataFrame,
    shop_df: DataFrame,
    key: str,
    compare_columns: Sequence[str],
) -> None:
    """Raise ``IdConflictError`` if a shop row has an allocated key but differs in ``compare_columns``."""
    join_sides = [
        df.select(key, F.struct(*compare_columns).alias("facts"))
        for df in (allocated_df, shop_df)
    ]
    conflicts_df = (
        join_sides[0]
        .join(join_sides[1].toDF(key, "other"), key)
        .filter("facts != other")
    )
    if conflict := conflicts_df.first():
        raise IdConflictError(
            f"the shop uses {name}.{key} {conflict[key]} for another {', '.join(compare_columns)}"
        )


def table_path(folder: str, name: str, prefix: str = "") -> str:
    """Return the path of an exported table, which is a Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{prefix}{name}.parquet"


def scan_table(
    spark: SparkSession, folder: str, name: str, prefix: str = ""
) -> DataFrame:
    """Read an exported table with its declared schema, without schema inference."""
    return spark.read.schema(SCHEMAS[name].ddl).parquet(
        table_path(folder, name, prefix)
    )


def stream_table(
    spark: SparkSession, input_path: str, name: str, **options: str | int
) -> DataFrame:
    """Stream a table's new rows from Parquet files added to a folder or its subfolders.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[name].ddl)
    return reader.options(recursiveFileLookup=True, **options).parquet(input_path)


def check_columns(name: str, df: DataFrame) -> None:
    """Raise ``InvalidTableError`` if a declared column is missing or has the wrong type."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    for column, expected_type in SCHEMAS[name].columns.items():
        if column not in actual_types:
            raise InvalidTableError(f"{name}.{column} is missing")
        if actual_types[column] != expected_type:
            raise InvalidTableError(
                f"{name}.{column} is {actual_types[column]}, expected {expected_type}"
            )


def check_export_schemas(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    names: Iterable[str] = SNAPSHOT_TABLES,
) -> None:
    """Validate every file of an export against its table's declared schema.

    Reading with a declared schema fills missing columns with nulls, so jobs that write call
    this first. Validating a multi-file table costs one scan of it.
    """
    for name in names:
        df = scan_table(spark, folder, name, prefix)
        files = df.inputFiles()
        if not files:
            raise InvalidTableError(f"{name} has no files")
        _check_file_schemas(spark, name, files)
        if len(files) > 1:
            # A file with a non-null value in every column cannot be missing one, so only the
            # other files are checked individually.
            min_non_null_count = F.least(*map(F.count, df.columns)).alias("fewest")
            file_counts_df = df.groupBy(F.col("_metadata.file_path")).agg(
                min_non_null_count
            )
            complete_paths = {
                urlsplit(file).path
                for file, _ in file_counts_df.filter("fewest > 0").collect()
            }
            for file in files:
                if urlsplit(file).path not in complete_paths:
                    _check_file_schemas(spark, name, [file])


def _check_file_schemas(spark: SparkSession, name: str, files: list[str]) -> None:
    """Validate the files' schema, merged on the executors, bisecting the list if the merge fails."""
    try:
        merged_df = spark.read.parquet(
            *map(_uri_to_escaped_path, files), mergeSchema=True
        )
    except (AnalysisException, Py4JJavaError):
        if len(files) == 1:
            raise
        _check_file_schemas(spark, name, files[::2])
        _check_file_schemas(spark, name, files[1::2])
    else:
        check_columns(name, merged_df)


def _uri_to_escaped_path(uri: str) -> str:
    """Percent-decode a file URI and escape its glob characters, as Spark's readers require."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class ShopTables:
    """The shop's tables by name, each opened lazily on first access."""

    cart = _table_property("cart")
    cart_event = _table_property("cart_event")
    cart_product = _table_property("cart_product")
    cart_rule = _table_property("cart_rule")
    log_email = _table_property("log_email")
    mail_delivery = _table_property("mail_delivery")
    mail_outbox = _table_property("mail_outbox")
    mail_template = _table_property("mail_template")
    order_cart_rule = _table_property("order_cart_rule")
    privacy_request = _table_property("privacy_request")
    product = _table_property("product")
    shop = _table_property("shop")
    shop_customer = _table_property("shop_customer")
    shop_language = _table_property("shop_language")
    shop_order = _table_property("shop_order")

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def replacing(self, **overrides: DataFrame) -> ShopTables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return ShopTables(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def filtering(self, names: Collection[str], predicate: Column) -> ShopTables:
        """Return a copy with the named tables filtered by ``predicate``."""
        return ShopTables(
            lambda name: self[name].filter(predicate) if name in names else self[name]
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, prefix: str = ""
    ) -> ShopTables:
        """Read tables exported as ``<folder>/<prefix><name>.parquet``."""
        return cls(lambda name: scan_table(spark, folder, name, prefix))

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> ShopTables:
        """Read tables or views from Spark's catalog. The prefix can name a database: ``"shop."``."""

        def open_table(name: str) -> DataFrame:
            df = spark.table(prefix + name)
            check_columns(name, df)
            return df.select(*SCHEMAS[name].columns)

        return cls(open_table)

    @classmethod
    def from_store(cls, store: Store) -> ShopTables:
        """Read tables from the store's current snapshot. Later loads are not visible."""
        version = store.latest()
        return cls(lambda name: version.read(name).select(*SCHEMAS[name].columns))
