"""Emit each cart once, when it reaches the idle timeout without an order."""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.functions.rules import is_late_arrival, is_valid_cart_event
from tillback.functions.times import (
    MICROSECOND,
    to_calendar_date,
    timestamp_ntz_lit,
    to_watermark_time,
)
from tillback.operators.carts import CART_VALUE_COLUMNS
from tillback.operators.relational import union_all
from tillback.settings import IDLE_HOURS, LOOKBACK_DAYS
from tillback.sources.scratch import materialize
from tillback.sources.store import Transaction, Store
from tillback.streaming.job import StreamJob

IDLE_CARTS_TABLE = "idle_carts"
SETTLED_CARTS_TABLE = "settled_carts"
DROPPED_CHANGES_TABLE = "idle_carts_dropped_changes"

# How far the shop's clock may run ahead of the feed's.
CLOCK_SKEW = timedelta(minutes=10)

_CLOCK_PATH = "_streams/idle_carts_clock"


def idle_carts_job(
    feed: DataFrame,
    store: Store,
    lateness: timedelta,
    close: datetime | None = None,
    idle_hours: int = IDLE_HOURS,
    lookback_days: int = LOOKBACK_DAYS,
    max_ahead: timedelta = CLOCK_SKEW,
) -> StreamJob:
    """Append a cart to ``idle_carts`` the first time it goes idle within the lookback window.

    A cart's changes are grouped into session windows, which Spark closes in event-time order as the
    watermark advances. The first session that contains an order, or that ends within the lookback
    window, settles the cart's outcome. Settled carts are retained until they have been outside the
    lookback window for longer than ``lateness``. No cart goes idle after ``close``. ``emitted_in``
    is the store version that added a row, for incremental readers.

    Two kinds of change are dropped and written to ``idle_carts_dropped_changes``: ``late`` changes,
    which took at least ``lateness`` to reach the feed, and ``future`` changes, timestamped more than
    ``max_ahead`` after they reached it, which would advance the watermark past changes yet to
    arrive. Both checks use only the row itself, so they do not depend on batch boundaries.
    """
    if lateness <= timedelta(0):
        raise ValueError(
            "the lateness must be above zero, or every change would be late"
        )
    idle_timeout = timedelta(hours=idle_hours)
    feed = feed.filter(is_valid_cart_event())
    before_cutoff = F.col("idle_at") < _lookback_expiry(
        F.col("date_add"), lookback_days
    )
    if close is not None:
        before_cutoff &= F.col("idle_at") <= timestamp_ntz_lit(close)
        # Later changes cannot affect the result and must not advance the watermark past the rest.
        feed = feed.filter(F.col("ts") <= timestamp_ntz_lit(close))
    is_future = F.col("ts") > F.col("ts_logged") + F.lit(max_ahead)
    drop_reason = F.when(is_late_arrival(lateness), "late").when(is_future, "future")
    sessions_df = _sessionize_changes(
        feed.filter(drop_reason.isNull()), store, lateness, idle_timeout
    )
    qualifying_df = sessions_df.filter(F.col("ordered") | before_cutoff)
    output_streams = [
        qualifying_df.select(
            "id_cart",
            F.struct("idle_at", "ordered", *CART_VALUE_COLUMNS).alias("session"),
        ),
        feed.withColumn("reason", drop_reason)
        .dropna(subset="reason")
        .selectExpr("struct(*) dropped"),
    ]

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        output_df = materialize(batch_df, store.spark)
        session_count, dropped_count = output_df.selectExpr(
            "count(session)", "count(dropped)"
        ).first()
        if dropped_count:
            dropped_df = output_df.filter("dropped IS NOT NULL").select("dropped.*")
            txn.upsert(DROPPED_CHANGES_TABLE, dropped_df.distinct(), ["id_event"])
        sessions_by_cart = output_df.filter("session IS NOT NULL").groupBy("id_cart")
        new_df = sessions_by_cart.agg(F.expr("min(session) AS first")).select(
            "id_cart", "first.*"
        )
        if not session_count:
            if not txn.base.has(IDLE_CARTS_TABLE):
                _write_idle_carts(txn, new_df.limit(0))
            return
        max_idle_at = output_df.agg(F.max("session.idle_at")).scalar()
        retained_dfs = []
        for settled_df in txn.base.read_existing(SETTLED_CARTS_TABLE):
            new_df = new_df.join(settled_df, "id_cart", "left_anti")
            retained_dfs.append(settled_df.filter(F.col("forget_at") > max_idle_at))
        _write_idle_carts(txn, new_df)
        expires_at = _lookback_expiry(
            F.greatest("date_add", "idle_at"), lookback_days
        ) + F.lit(lateness)
        retained_dfs.append(new_df.select("id_cart", expires_at.alias("forget_at")))
        txn.replace(SETTLED_CARTS_TABLE, union_all(retained_dfs))

    return StreamJob(
        "idle_carts",
        union_all(output_streams),
        store,
        process_batch,
        waits_for_watermark=True,
    )


def advance_clock(
    store: Store, now: datetime, offset: timedelta = timedelta(0)
) -> None:
    """Write a heartbeat that advances event time to ``now + offset``, even if the feed is idle."""
    event_time = to_watermark_time(timestamp_ntz_lit(now) + F.lit(offset)).alias(
        "event_time"
    )
    heartbeat_df = store.spark.range(1, numPartitions=1).select(event_time)
    heartbeat_df.write.parquet(store.folder.path(f"{_CLOCK_PATH}/{uuid4().hex}"))


def _sessionize_changes(
    feed: DataFrame, store: Store, lateness: timedelta, idle_timeout: timedelta
) -> DataFrame:
    """Split each cart's changes into sessions by ``idle_timeout``, keeping each one's last values."""
    is_order = F.expr("kind = 'order'")
    # Spark merges adjacent sessions, so the gap is one microsecond short: an update exactly at
    # the idle timeout starts a new session. An order at that instant must still join the
    # session, so it is shifted one microsecond earlier.
    event_time = to_watermark_time(
        F.when(is_order, F.col("ts") - F.lit(MICROSECOND)).otherwise(F.col("ts"))
    )
    changes_df = feed.select(
        "id_cart",
        event_time.alias("event_time"),
        is_order.alias("ordered"),
        F.struct("ts", "id_event", *CART_VALUE_COLUMNS).alias("change"),
    )
    store.folder.make_folder(_CLOCK_PATH)
    heartbeats_df = store.spark.readStream.schema("event_time timestamp").parquet(
        store.folder.path(_CLOCK_PATH), recursiveFileLookup=True
    )
    return (
        union_all([changes_df, heartbeats_df])
        .withWatermark("event_time", _format_interval(lateness))
        .groupBy(
            "id_cart",
            F.session_window(
                "event_time", _format_interval(idle_timeout - MICROSECOND)
            ),
        )
        .agg(F.expr("max(ordered) AS ordered"), F.expr("max(change) AS last"))
        .select("id_cart", "ordered", "last.*")
        .withColumn("idle_at", F.col("ts") + F.lit(idle_timeout))
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"


def _lookback_expiry(created_at: Column, lookback_days: int) -> Column:
    return F.date_add(to_calendar_date(created_at), lookback_days + 1).cast(
        "timestamp_ntz"
    )


def _write_idle_carts(txn: Transaction, settled_df: DataFrame) -> None:
    idle_df = settled_df.filter("NOT ordered").withColumn(
        "emitted_in", F.lit(txn.number)
    )
    output_columns = (
        "id_cart",
        "id_customer",
        "id_lang",
        "id_shop",
        "idle_at",
        "emitted_in",
    )
    txn.append(IDLE_CARTS_TABLE, idle_df.select(*output_columns))
