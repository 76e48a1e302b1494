"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillback.sources.files import Folder

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillback-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tillback-{app_id}/{prefix}-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write DataFrames materialized in this context to a temporary directory, deleted on exit.

    Use for work that persists all its results elsewhere before exit, such as a run or micro-batch.
    """
    with Folder(spark, get_shared_folder(spark)).temporary(
        "tillback-work"
    ) as workspace_dir:
        token = _workspace.set(workspace_dir)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back (using ``spark``, if given).

    This computes it once, truncates the lineage, survives executor loss and gives the optimizer
    accurate size statistics.
    """
    spark = spark or df.sparkSession
    workspace_dir = _workspace.get()
    path = (
        f"{workspace_dir}/{uuid4().hex}"
        if workspace_dir
        else new_scratch_path(spark, "step")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_nonempty(
    df: DataFrame, spark: SparkSession | None = None
) -> DataFrame | None:
    """Like :func:`materialize`, but return None if the result is empty."""
    materialized_df = materialize(df, spark)
    return None if materialized_df.isEmpty() else materialized_df
