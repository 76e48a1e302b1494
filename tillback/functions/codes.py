"""Voucher code generation and normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CODE_LENGTH = 10


def hide_secret_from_plan(spark: SparkSession, secret: str) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and event logs."""
    return spark.createDataFrame(pa.table({"secret": [secret]})).scalar()


def generate_voucher_code(secret: Column, prefix: str, *key_cols: Column) -> Column:
    """Return the prefix plus ten base-36 characters hashed from the secret and the key columns.

    A keyed hash is unguessable but deterministic, so a retried task generates the same code.
    """
    digest = F.sha2(F.concat_ws(":", secret, *key_cols), 256)
    base36 = F.conv(F.substring(digest, 1, 15), 16, 36)
    return F.concat(
        F.lit(prefix), F.lpad(F.right(base36, F.lit(CODE_LENGTH)), CODE_LENGTH, "0")
    )


def normalize_code(code: Column | str) -> Column:
    """Trim the code and uppercase a-z, so that variants a customer might type compare equal."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)
