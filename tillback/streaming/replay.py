"""Replay stored tables as streams, to backfill a job or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.functions.rules import is_valid_cart_event
from tillback.functions.times import timestamp_ntz_lit, floor_time_slot
from tillback.sources.files import Folder
from tillback.sources.schemas import SCHEMAS, TIMESTAMP_TYPE
from tillback.sources.scratch import new_scratch_path
from tillback.sources.tables import ShopTables, stream_table
from tillback.streaming.job import StreamJob

# The column that best approximates the original arrival order of each table's rows.
ARRIVAL_ORDER_COLUMNS = {
    "cart_event": "ts_logged",
    "log_email": "date_add",
    "order_cart_rule": "id_order",
    "shop_order": "date_add",
}


class StreamReplayer:
    """Split tables into equal-width batches by arrival order and feed them to a job one by one."""

    def __init__(
        self, spark: SparkSession, tables: ShopTables, deliveries: int = 3
    ) -> None:
        self._spark = spark
        self._tables = tables
        self._deliveries = deliveries
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._names: list[str] = []

    def stream(self, table_name: str) -> DataFrame:
        """Return a stream of all the table's rows, unchanged. Null arrival times come last."""
        return self._cut(table_name)[0]

    def whole_feed(self, cutoff: datetime) -> tuple[DataFrame, timedelta]:
        """Return the cart event stream and a watermark delay.

        The delay is long enough that no change up to ``cutoff`` is late.
        """
        event_time = F.when(
            is_valid_cart_event() & (F.col("ts") <= timestamp_ntz_lit(cutoff)),
            F.col("ts"),
        )
        max_delay_expr = F.greatest(
            F.max(event_time) - F.min(event_time),
            F.max(F.abs(F.col("ts_logged") - event_time)),
        )
        changes, max_delay = self._cut("cart_event", max_delay_expr)
        return changes, (max_delay or timedelta(0)) + timedelta(days=1)

    def run(
        self,
        job: StreamJob,
        on_delivered: Callable[[], None] | None = None,
        prompt: bool = False,
    ) -> None:
        """Replay the batches in order, stopping and restarting the job before the last one.

        ``on_delivered`` is called once all batches are delivered. Unless ``prompt`` is set, a job
        that waits for its watermark runs the extra no-data micro-batch only at the end.
        """
        # Spark never resizes state partitions, and its default of 200 suits few clusters.
        job = replace(job, state_partitions=self._spark.sparkContext.defaultParallelism)
        query = replace(
            job, waits_for_watermark=job.waits_for_watermark and prompt
        ).start()
        try:
            for batch_number in range(1, self._deliveries):
                self._deliver(batch_number)
                query.processAllAvailable()
        finally:
            query.stop()
        self._deliver(self._deliveries)
        if on_delivered:
            on_delivered()
        job.catch_up()

    def _cut(self, table_name: str, *extra_aggs: Column) -> tuple:
        """Stage a table in batches and return its stream, followed by the ``extra_aggs`` values.

        The extra aggregates are computed in the same pass as the arrival order bounds.
        """
        df = self._tables[table_name]
        order_column = ARRIVAL_ORDER_COLUMNS[table_name]
        is_timestamp = SCHEMAS[table_name].columns[order_column] == TIMESTAMP_TYPE
        order_key = (
            floor_time_slot(order_column, timedelta(seconds=1))
            if is_timestamp
            else F.col(order_column)
        )
        min_key, max_key, *agg_values = df.agg(
            F.min(order_key), F.max(order_key), *extra_aggs
        ).first()
        bucket = F.width_bucket(
            order_key, F.lit(min_key or 0), F.lit(max_key or 0), self._deliveries
        )
        batched_df = df.withColumn("delivery", F.least(bucket, F.lit(self._deliveries)))
        batched_df.write.partitionBy("delivery").parquet(
            self._folder.path(f"waiting/{table_name}")
        )
        self._folder.make_folder(f"inbox/{table_name}")
        self._names.append(table_name)
        return (
            stream_table(
                self._spark, self._folder.path(f"inbox/{table_name}"), table_name
            ),
            *agg_values,
        )

    def _deliver(self, batch_number: int) -> None:
        for table_name in self._names:
            staging_path = f"waiting/{table_name}/delivery={batch_number}"
            if not self._folder.exists(staging_path):
                self._tables[table_name].limit(0).write.parquet(
                    self._folder.path(staging_path)
                )
            self._folder.move(staging_path, f"inbox/{table_name}/{batch_number}")
