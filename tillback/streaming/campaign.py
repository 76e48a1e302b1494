"""Run the campaign continuously on carts updated in the change feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.rules import is_recent
from tillback.functions.times import timestamp_ntz_lit
from tillback.operators.audience import (
    CART_KEYED_TABLES,
    prefilter_cart_tables,
    filter_open_carts,
)
from tillback.operators.carts import carts_non_empty
from tillback.operators.relational import union_all, id_range_predicate
from tillback.plans.daily_run import stage_campaign
from tillback.plans.send_log import LOG_TABLE, mailing_history
from tillback.settings import Settings
from tillback.sources.scratch import materialize
from tillback.sources.store import Transaction, Store
from tillback.sources.tables import ShopTables
from tillback.streaming.job import StreamJob

PENDING_CARTS_TABLE = "pending_carts"


def campaign_job(
    feed: DataFrame,
    store: Store,
    settings: Settings,
    open_tables: Callable[[], ShopTables],
    clock: Callable[[], datetime],
) -> StreamJob:
    """Add each batch's updated carts to a pending set, and run the campaign on that set.

    A cart stays pending until it is mailed, is ordered or leaves the lookback window, so one that
    was not selected or not yet idle is reconsidered later. Empty carts are excluded before
    selection. A customer can get one message per batch, so set the trigger interval to the allowed
    mailing frequency. ``open_tables`` and ``clock`` are called for every batch, and each batch
    reads only the ID ranges of the pending carts.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        tables = open_tables()
        now = clock().replace(microsecond=0)
        in_lookback = is_recent(now, settings.lookback_days)
        incoming_df = batch_df.withColumn(
            "date_add", F.coalesce("date_add", timestamp_ntz_lit(now))
        )
        candidates = union_all(
            [incoming_df, *txn.base.read_existing(PENDING_CARTS_TABLE)]
        ).groupBy("id_cart")
        candidates = materialize(
            candidates.agg(F.expr("max(date_add) AS announced")), store.spark
        )
        tables_with_history = tables.replacing(
            log_email=mailing_history(txn.base, tables.log_email)
        )
        pruned_tables = tables_with_history.filtering(
            CART_KEYED_TABLES, id_range_predicate(candidates, "id_cart")
        )
        carts_df = candidates.join(
            pruned_tables.cart.filter(in_lookback), "id_cart", "left"
        )
        # For carts not yet in the export, fall back to the creation time from the feed.
        carts_df = carts_df.withColumn(
            "date_add", F.coalesce("date_add", "announced")
        ).drop("announced")
        pending_df = materialize(
            filter_open_carts(carts_df.filter(in_lookback), pruned_tables)
        )
        if settings.enabled:
            due_tables = prefilter_cart_tables(
                pruned_tables.replacing(cart=pending_df), now, settings
            )
            non_empty_df = materialize(
                carts_non_empty(
                    due_tables.cart, due_tables.cart_product, due_tables.product
                )
            )
            run_id = f"stream {txn.number}"
            stage_campaign(
                txn, tables.replacing(cart=non_empty_df), run_id, now, settings
            )
            pending_df = pending_df.join(txn.written(LOG_TABLE), "id_cart", "left_anti")
        txn.replace(PENDING_CARTS_TABLE, pending_df.select("id_cart", "date_add"))

    updates_df = feed.filter("kind = 'update' AND id_cart IS NOT NULL").select(
        "id_cart", "date_add"
    )
    return StreamJob("campaign", updates_df, store, process_batch)
