"""Test that task functions get complete groups and bounded batches, however Spark splits the data."""

from itertools import pairwise

import pyarrow as pa
import pytest

from tests.comparing import rows, values
from tillback.llm.tasks import compute_text_struct, map_batches, map_groups


@pytest.mark.parametrize("batch_rows", [1, 4, 1000])
def test_map_groups_passes_each_complete_group_once(spark, configure, batch_rows):
    def compute_group_sizes(batch, bounds):
        for start, end in pairwise(bounds):
            yield {"key": batch["key"][start:end].unique(), "size": [end - start]}

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key")
    result = map_groups(
        df, ["key"], compute_group_sizes, pa.schema({"key": "int64", "size": "int64"})
    )
    assert rows(result) == [(key, 2 * key + 1) for key in range(30)]


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = map_batches(
        texts, lambda batch: [{"n": [batch.nbytes]}], pa.schema({"n": "int64"})
    )
    assert max(values(sizes, "n")) < 5_000_000


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    corrupt_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    passthrough = compute_text_struct(
        spark,
        "text",
        lambda texts: {"t": texts.to_pylist()},
        pa.schema({"t": "string"}),
    )
    assert rows(corrupt_df.select(passthrough["t"])) == [("a\ufffdb",)]
