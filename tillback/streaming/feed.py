"""Ingest the change feed and maintain cart state and shop activity metrics from it.

These jobs accept changes however late or out of order they are. No watermark can guarantee that,
so state is kept in stored tables, and each batch reads only the part it can affect. If
``lateness`` is given, a job drops changes that took at least that long to reach the feed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillback.functions.rules import (
    is_late_arrival,
    is_valid_cart_event,
    null_as_zero,
    null_as_false,
)
from tillback.functions.times import to_calendar_date, slot_start, floor_time_slot
from tillback.operators.carts import CART_VALUE_COLUMNS
from tillback.operators.relational import fits_broadcast, union_all, id_range_predicate
from tillback.sources.scratch import materialize
from tillback.sources.store import Transaction, Store
from tillback.streaming.job import StreamJob

CART_EVENT_TABLE = "cart_event"
QUARANTINE_TABLE = "cart_event_quarantine"
SEEN_EVENT_IDS_TABLE = "cart_event_ids"
CART_STATE_TABLE = "cart_state"
ACTIVITY_TABLE = "shop_activity"
ACTIVITY_SPANS_TABLE = "shop_activity_spans"
# Legacy table with one row per cart and period. Still read for compatibility with older stores.
ACTIVITY_CARTS_TABLE = "shop_activity_carts"

CART_STATE_COLUMNS = (
    "id_cart",
    *CART_VALUE_COLUMNS,
    "date_upd",
    "updates",
    "ordered_at",
)

_STATUS_SQL = """
    CASE WHEN (id_cart > 0) IS NOT TRUE THEN 'no_cart'
         WHEN ts IS NULL THEN 'no_time'
         WHEN (kind IN ('update', 'order')) IS NOT TRUE THEN 'bad_kind'
         ELSE 'accepted' END
"""


def filter_valid_changes(
    feed: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Return the feed's valid updates and orders, dropping late arrivals if ``lateness`` is given."""
    changes_df = feed.filter(is_valid_cart_event())
    return (
        changes_df
        if lateness is None
        else changes_df.filter(~is_late_arrival(lateness))
    )


def deduplicate_changes(
    batch_df: DataFrame, txn: Transaction, *columns: str
) -> DataFrame:
    """Deduplicate changes within the batch and against earlier batches, and record the new IDs.

    Whole rows are compared within the batch. If ``columns`` are given, the result is then
    projected to those columns plus ``id_event`` and ``logged_on``.
    """
    unseen_df = _filter_new_rows(batch_df, txn.base.read_existing(SEEN_EVENT_IDS_TABLE))
    if columns:
        unseen_df = unseen_df.select("id_event", "logged_on", *columns)
    new_df = materialize(unseen_df, txn.base.store.spark)
    txn.append(SEEN_EVENT_IDS_TABLE, new_df.select("id_event", "logged_on"))
    return new_df


def feed_ingest_job(
    feed: DataFrame, store: Store, late_after: timedelta = timedelta(hours=4)
) -> StreamJob:
    """Append each change exactly once to the event table or, if it is invalid, to the quarantine.

    A duplicate has the same ``ts_logged`` as its original, so only that day's partition is checked.
    This catches duplicates however far apart they arrive, without any streaming state.
    """

    def ingest_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_df = _filter_new_rows(
            batch_df, txn.base.read_existing(CART_EVENT_TABLE, QUARANTINE_TABLE)
        )
        is_late = null_as_false(F.col("ts_logged") > F.col("ts") + F.lit(late_after))
        rebalanced_df = new_df.hint("rebalance", "logged_on")
        classified_df = materialize(
            rebalanced_df.withColumns({"late": is_late, "status": F.expr(_STATUS_SQL)})
        )
        txn.append(
            CART_EVENT_TABLE, classified_df.filter("status = 'accepted'"), ["logged_on"]
        )
        txn.append(
            QUARANTINE_TABLE,
            classified_df.filter("status != 'accepted'"),
            ["logged_on"],
        )

    return StreamJob("feed_ingest", feed, store, ingest_batch)


def cart_upsert_job(
    feed: DataFrame, store: Store, lateness: timedelta | None = None
) -> StreamJob:
    """Maintain a table of each cart's latest values, update count and first order time.

    Each batch is aggregated per cart and merged with the stored rows of only those carts. The table
    keeps the ``id_event`` of the latest update to break ties with updates that arrive later.
    """

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        changes_df = deduplicate_changes(batch_df, txn).select(
            "id_cart",
            F.when(F.expr("kind = 'update'"), _update_struct(F.col("ts"))).alias(
                "latest"
            ),
            F.expr("if(kind = 'update', 1L, 0L) AS updates"),
            F.expr("if(kind = 'order', ts, NULL) AS ordered_at"),
        )
        states_df = _merge_cart_states(changes_df)
        if txn.base.has(CART_STATE_TABLE):
            states_df = materialize(states_df)
            cart_ids_df = states_df.select("id_cart")
            cart_id = F.col("id_cart")
            # The lower bound lets the scan skip the files of older carts.
            in_batch = (
                cart_id >= cart_ids_df.agg(F.min(cart_id)).scalar()
            ) & cart_id.isin(cart_ids_df)
            stored_df = txn.base.read(CART_STATE_TABLE, in_batch)
            previous_df = stored_df.withColumn(
                "latest", _update_struct(F.col("date_upd"))
            )
            states_df = _merge_cart_states(
                states_df.union(previous_df.select(*states_df.columns))
            )
        flattened_df = states_df.select("id_cart", "latest.*", "updates", "ordered_at")
        txn.upsert(
            CART_STATE_TABLE,
            flattened_df.select(*CART_STATE_COLUMNS, "id_event"),
            ["id_cart"],
        )

    return StreamJob(
        "cart_upsert", filter_valid_changes(feed, lateness), store, upsert_batch
    )


def shop_activity_job(
    feed: DataFrame,
    store: Store,
    lateness: timedelta | None = None,
    length: timedelta = timedelta(hours=4),
    every: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Maintain a table of update, order and distinct cart counts per shop and sliding window.

    A cart adds 1 to a window the first time it appears in it. This keeps the distinct count exact
    and partitions the work by cart, whereas a set per window would skew a large shop into one task.
    A cart's changes that fall in the same span of windows are aggregated and stored as one row.
    """
    key = ["period_start", "id_shop"]
    count_columns = ("updates", "order_count", "carts")

    def update_activity(batch_df: DataFrame, txn: Transaction) -> None:
        changes_df = deduplicate_changes(
            batch_df, txn, "id_shop", "id_cart", "kind", "ts"
        )
        spans_df = txn.append(
            ACTIVITY_SPANS_TABLE, _aggregate_cart_spans(changes_df, length, every)
        )
        spans_df = spans_df.withColumn("known", F.lit(False))
        if stored_span_dfs := txn.base.read_existing(
            ACTIVITY_SPANS_TABLE, ACTIVITY_CARTS_TABLE
        ):
            # Any stored span that overlaps a new one ends in one of these slots.
            end_slots = F.sequence("first_slot", F.col("slot") + length // every)
            may_overlap = id_range_predicate(
                spans_df.select(F.explode(end_slots).alias("slot")), "slot"
            )
            known_df = (
                union_all(stored_span_dfs)
                .filter(may_overlap)
                .drop(*count_columns)
                .withColumn("known", F.lit(True))
            )
            spans_df = union_all([spans_df, known_df])
        activity_df = _compute_activity_delta(spans_df, every)
        if txn.base.has(ACTIVITY_TABLE):
            stored_df = txn.base.read(ACTIVITY_TABLE).select(
                *key, F.struct(*count_columns).alias("stored")
            )
            total_exprs = (
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in count_columns
            )
            activity_df = activity_df.join(stored_df, key, "left").selectExpr(
                *key, *total_exprs
            )
        txn.upsert(ACTIVITY_TABLE, activity_df, key)

    if length < every:
        raise ValueError("periods must be at least as long as the step between them")
    return StreamJob(
        "shop_activity", filter_valid_changes(feed, lateness), store, update_activity
    )


def _filter_new_rows(batch_df: DataFrame, existing_dfs: list[DataFrame]) -> DataFrame:
    """Return the batch's distinct rows that are not yet stored, with a ``logged_on`` date added."""
    dated_df = batch_df.withColumn("logged_on", to_calendar_date("ts_logged"))
    if not existing_dfs:
        return dated_df.distinct()
    batch_dates = dated_df.agg(F.collect_set("logged_on")).first()[0]
    stored_df = union_all(existing_dfs).filter(F.col("logged_on").isin(batch_dates))
    event_ids_df = batch_df.select("id_event")
    if fits_broadcast(event_ids_df):
        # For a small batch, finding duplicates with a semi join first avoids shuffling the stored
        # IDs for those dates. A large batch would be read again and shuffled along with them.
        stored_df = stored_df.join(event_ids_df, "id_event", "left_semi")
    return dated_df.distinct().join(stored_df, "id_event", "left_anti")


def _aggregate_cart_spans(
    changes_df: DataFrame, length: timedelta, every: timedelta
) -> DataFrame:
    """Count updates and orders per shop, cart and span of windows (``first_slot`` to ``slot``)."""
    first_slot = (floor_time_slot(F.col("ts") - F.lit(length), every) + 1).alias(
        "first_slot"
    )
    last_slot = floor_time_slot("ts", every).alias("slot")
    return changes_df.groupBy(
        null_as_zero("id_shop"), "id_cart", first_slot, last_slot
    ).agg(
        F.expr("count_if(kind = 'update') AS updates"),
        F.expr("count_if(kind = 'order') AS order_count"),
    )


def _compute_activity_delta(spans_df: DataFrame, every: timedelta) -> DataFrame:
    """Compute each window's increments from new spans, given the already counted ``known`` spans.

    With a cart's spans ordered by start, each span counts the cart only in windows after the end of
    all preceding spans. A window's cart increment is its count over all spans minus its count over
    the known spans alone.
    """
    cart_window = Window.partitionBy("id_shop", "id_cart").orderBy("first_slot")
    preceding_rows = cart_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        spans_df.withColumn("first_slot", F.coalesce("first_slot", "slot"))
        .select(
            "*",
            F.max("slot").over(preceding_rows).alias("ended"),
            F.expr("max(if(known, slot, NULL))")
            .over(preceding_rows)
            .alias("known_ended"),
        )
        .withColumn("period", F.explode(F.sequence("first_slot", "slot")))
        .groupBy("period", "id_shop")
        .agg(
            F.expr("sum(updates) AS updates"),
            F.expr("sum(order_count) AS order_count"),
            F.expr("count_if((period > ended) IS NOT FALSE) AS carts"),
            F.expr(
                "count_if(known AND (period > known_ended) IS NOT FALSE) AS known_carts"
            ),
        )
        .filter("updates IS NOT NULL")
        .select(
            slot_start("period", every).alias("period_start"),
            "id_shop",
            "updates",
            "order_count",
            F.expr("carts - known_carts AS carts"),
        )
    )


def _update_struct(updated_at: Column) -> Column:
    return F.struct(updated_at.alias("date_upd"), "id_event", *CART_VALUE_COLUMNS)


def _merge_cart_states(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("id_cart").agg(
        F.expr("max(latest) AS latest"),
        F.expr("sum(updates) AS updates"),
        F.expr("min(ordered_at) AS ordered_at"),
    )
