"""Lossless CSV export and import that preserves every value, including nulls."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillback.sources.schemas import SCHEMAS

# Quotes are escaped by doubling and whitespace is preserved. An unquoted empty field is null,
# and "" is the empty string.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files with headers."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, table_name: str, line_sep: str = "\n"
) -> DataFrame:
    """Read a CSV export with its declared schema. Fail on a header mismatch or malformed row."""
    # Spark reads any field equal to nullValue as null, so use a sentinel that is not in the data.
    reader = spark.read.schema(SCHEMAS[table_name].ddl).options(
        **_CSV_OPTIONS, nullValue=uuid4().hex
    )
    return reader.csv(
        path, lineSep=line_sep, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
