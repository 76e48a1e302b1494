"""Helpers for inspecting a job's query plans and input metrics, including intermediate steps."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the block, from any thread."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def get_pushed_filters(plans: list[str], table: str) -> list[str]:
    """Return the partition and pushed filters of each scan of the table's directory or file."""
    scans = re.findall(r"FileScan parquet .*", "\n".join(plans))
    table_scans = (
        scan for scan in scans if re.search(rf"Location: [^]]*/{table}[./]", scan)
    )
    return [
        re.search(r"PartitionFilters: .*ReadSchema", scan)[0] for scan in table_scans
    ]


@contextmanager
def counting_rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input record count of each stage."""
    counts = []
    job_group = uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    counts += (
        status_store.lastStageAttempt(s).inputRecords()
        for s in stage_ids
        if tracker.getStageInfo(s)
    )
