"""Helpers for running NumPy and Arrow code inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillback.session import get_shuffle_partitions
from tillback.sources.files import Folder
from tillback.sources.scratch import new_scratch_path

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_configured_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, and limit the Arrow batch size.

    Spark's default limit is 64 MB, and both the JVM and each Python worker permanently retain
    several times the size of their largest batch. A limit already set on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, "4m")
    sc = spark.sparkContext
    if sc.applicationId in _configured_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.publish(zip_name, zip_buffer.getvalue())
    sc.addPyFile(folder.path(zip_name))
    _configured_app_ids.add(sc.applicationId)


def compute_text_struct(
    spark: SparkSession,
    text_col: str,
    func: Callable[[pa.Array], dict],
    schema: pa.Schema,
) -> Column:
    """Return a struct column computed by applying ``func`` to ``text_col`` in an Arrow UDF.

    ``func`` receives about 1 MB of complete texts per call, with nulls replaced by empty strings,
    and returns one sequence of values per field of ``schema``. No other column leaves the JVM.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(texts[chunk]), schema)
            for chunk in slice_texts_by_bytes(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    prepare_session(spark)
    # Marked nondeterministic only to stop a filter on the result from evaluating the UDF twice.
    struct_udf = F.arrow_udf(
        compute_batch, from_arrow_schema(schema)
    ).asNondeterministic()
    return struct_udf(sanitize_text(text_col))


def with_columns_from_struct(
    df: DataFrame,
    struct_col: Column,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Evaluate a struct once per row, then add or replace the columns derived from it."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Map each Arrow batch to any number of rows, which ``func`` yields as dicts of columns."""
    return map_partitions(
        df, lambda batches: (r for b in batches for r in func(b)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` receives an iterator over a partition's batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, schema)
        pa.default_memory_pool().release_unused()

    prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: pa.Schema,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``keys`` and call ``func(batch, offsets)`` on batches of complete groups.

    Group ``i`` is rows ``offsets[i]:offsets[i + 1]`` of the batch. Unlike ``applyInArrow``, there
    is no per-group overhead, which matters when most groups have two rows. Group sizes must be
    bounded, and keys must be non-null integers.
    """
    # An explicit count stops AQE from coalescing partitions that are small but costly to process.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_partitioned_groups(partitioned_df, keys, func, schema, order)


def map_partitioned_groups(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: pa.Schema,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_groups`, for input where each group is already in a single partition."""

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending = []
        for batch in batches:
            last_group_start = get_group_offsets(batch)[-2]
            boundary_rows = pa.concat_batches(
                [*(prev[-1:] for prev in pending[-1:]), batch[:1]]
            )
            if last_group_start or len(get_group_offsets(boundary_rows)) > 2:
                complete_groups, pending = (
                    pa.concat_batches([*pending, batch[:last_group_start]]),
                    [],
                )
                yield from func(complete_groups, get_group_offsets(complete_groups))
            pending.append(batch[last_group_start:])
        if pending:
            complete_groups, pending = pa.concat_batches(pending), []
            yield from func(complete_groups, get_group_offsets(complete_groups))

    return map_partitions(
        partitioned_df.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices totalling at most ``target_size`` plus their last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int = 1 << 20) -> list[slice]:
    """Return contiguous slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
