"""Track message outcomes from streams of voucher uses and orders.

Either side of the join can arrive first, with a delay that no watermark can bound. Received rows
are therefore kept in narrow stored tables instead of stream-stream join state. These tables store
dates alongside their timestamps, because Spark can skip Parquet files by date but not by
``timestamp_ntz``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.times import to_calendar_date, timestamp_ntz_lit
from tillback.operators.conversion import conversion_rate, count_voucher_uses
from tillback.operators.recovery import with_recovering_order
from tillback.operators.relational import (
    distinct_keys,
    lookup_join,
    union_all,
    id_range_predicate,
)
from tillback.operators.send_log import campaign_messages
from tillback.settings import RECOVERY_WINDOW
from tillback.sources.scratch import materialize
from tillback.sources.store import Transaction, Store, StoreVersion
from tillback.streaming.job import StreamJob

LIVE_REPORT_TABLE = "live_conversion"
VOUCHER_COUNTS_TABLE = "voucher_tallies"
OUTCOMES_TABLE = "message_outcomes"
VALID_ORDERS_TABLE = "valid_orders"

_VOUCHER_COUNTS_KEY = ["id_cart_rule", "date_stat"]


def conversion_report_job(
    log_df: DataFrame,
    uses_df: DataFrame,
    orders_df: DataFrame,
    store: Store,
    since: datetime | None = None,
) -> StreamJob:
    """Maintain sent count, used count and conversion rate per send date, from ``since`` onwards.

    Each batch adds only its own delta to the report: its messages joined with all uses so far, and
    earlier messages joined with its uses. It reads only the ID ranges it references from the
    static ``orders_df`` and from the stored counts per voucher and day.
    """
    messages_df = campaign_messages(log_df)
    if since is not None:
        messages_df = messages_df.filter(F.col("date_add") >= timestamp_ntz_lit(since))
    events_df = union_all(
        [
            messages_df.select(
                "id_cart_rule", to_calendar_date("date_add").alias("date_stat")
            ),
            uses_df.select("id_cart_rule", "id_order"),
        ]
    )

    def update_report(batch_df: DataFrame, txn: Transaction) -> None:
        use_counts_df = count_voucher_uses(
            batch_df, orders_df.filter(id_range_predicate(batch_df, "id_order"))
        )
        sent_df = batch_df.filter("id_order IS NULL").withColumn("nb", F.lit(1))
        new_counts_df = materialize(
            _aggregate_voucher_counts([sent_df, use_counts_df]), store.spark
        )
        vouchers_df = new_counts_df.filter("id_cart_rule > 0")
        report_parts = [
            new_counts_df.filter("nb IS NOT NULL"),
            *txn.base.read_existing(LIVE_REPORT_TABLE),
        ]
        if txn.base.has(VOUCHER_COUNTS_TABLE):
            voucher_ids_df = vouchers_df.select("id_cart_rule")
            in_batch = id_range_predicate(voucher_ids_df, "id_cart_rule") & F.col(
                "id_cart_rule"
            ).isin(voucher_ids_df)
            stored_counts_df = materialize(
                txn.base.read(VOUCHER_COUNTS_TABLE, in_batch)
            )
            report_parts.append(_count_message_use_pairs(stored_counts_df, vouchers_df))
            vouchers_df = _aggregate_voucher_counts([vouchers_df, stored_counts_df])
        report_parts.append(
            _count_message_use_pairs(
                new_counts_df,
                txn.upsert(VOUCHER_COUNTS_TABLE, vouchers_df, _VOUCHER_COUNTS_KEY),
            )
        )
        report_df = (
            union_all(report_parts)
            .groupBy("date_stat")
            .agg(
                F.expr("sum(nb) AS nb"), F.expr("coalesce(sum(nb_used), 0) AS nb_used")
            )
        )
        txn.replace(LIVE_REPORT_TABLE, conversion_rate(report_df))

    return StreamJob("conversion_report", events_df, store, update_report)


def recovered_orders_job(
    log_df: DataFrame, orders_df: DataFrame, store: Store
) -> StreamJob:
    """Track, for each message, the first valid order on its cart in the week after it was sent.

    Each batch computes the outcomes of its own messages and recomputes those of earlier messages
    that its orders may affect.
    """
    messages_df = campaign_messages(log_df).select(
        "id_cart", "date_add", "id_log_email"
    )
    valid_orders_df = orders_df.filter("valid").select(
        "id_cart", "date_add", "id_order", "valid"
    )
    events_df = union_all([messages_df, valid_orders_df]).filter(
        "id_cart IS NOT NULL AND date_add IS NOT NULL"
    )

    def update_outcomes(batch_df: DataFrame, txn: Transaction) -> None:
        new_orders_df = (
            batch_df.filter("valid")
            .drop("id_log_email")
            .withColumn("day", to_calendar_date("date_add"))
        )
        candidates_df = txn.append(VALID_ORDERS_TABLE, new_orders_df)
        pending_df = batch_df.filter("valid IS NULL").select(
            "id_log_email", "id_cart", "date_add"
        )
        if txn.base.has(OUTCOMES_TABLE):
            pending_df = materialize(
                _find_affected_messages(txn.base, candidates_df).unionByName(pending_df)
            )
            min_date = pending_df.agg(to_calendar_date(F.min("date_add"))).scalar()
            stored_orders_df = txn.base.read(
                VALID_ORDERS_TABLE, F.col("day") >= min_date
            )
            candidates_df = candidates_df.unionByName(
                _filter_matching_carts(stored_orders_df, pending_df)
            )
        outcomes_df = with_recovering_order(pending_df, candidates_df).selectExpr(
            "id_log_email", "id_cart", "date_add AS sent_at", "id_order", "ordered_at"
        )
        txn.upsert(
            OUTCOMES_TABLE,
            outcomes_df.withColumn("day", to_calendar_date("sent_at")),
            ["id_log_email"],
        )

    return StreamJob("recovered_orders", events_df, store, update_outcomes)


def _find_affected_messages(version: StoreVersion, orders_df: DataFrame) -> DataFrame:
    """Return stored messages for the orders' carts that are recent enough to match an order."""
    min_date = orders_df.agg(
        to_calendar_date(F.min("date_add") - F.lit(RECOVERY_WINDOW))
    ).scalar()
    recent_df = version.read(OUTCOMES_TABLE, F.col("day") >= min_date)
    messages_df = recent_df.selectExpr("id_log_email", "id_cart", "sent_at AS date_add")
    return _filter_matching_carts(messages_df, orders_df)


def _filter_matching_carts(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return lookup_join(df, distinct_keys(other_df, "id_cart"), "id_cart")


def _aggregate_voucher_counts(count_dfs: list[DataFrame]) -> DataFrame:
    """Sum ``nb`` per voucher and send date, and ``uses`` per voucher in a row with a null date."""
    agg_exprs = F.expr("sum(nb) AS nb"), F.expr("sum(uses) AS uses")
    return union_all(count_dfs).groupBy(*_VOUCHER_COUNTS_KEY).agg(*agg_exprs)


def _count_message_use_pairs(
    sent_counts_df: DataFrame, use_counts_df: DataFrame
) -> DataFrame:
    """Count (message, voucher use) pairs by joining two sets of voucher counts."""
    uses_df = (
        use_counts_df.filter("uses > 0")
        .groupBy("id_cart_rule")
        .agg(F.expr("sum(uses) AS uses"))
    )
    messages_df = sent_counts_df.filter("nb > 0 AND id_cart_rule > 0").drop("uses")
    return messages_df.join(uses_df, "id_cart_rule").selectExpr(
        "date_stat", "nb * uses AS nb_used"
    )
