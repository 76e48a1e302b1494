"""Maintain the conversion history table with incremental upserts of the daily report.

Two date-partitioned ledger tables track send counts per voucher and use counts per voucher and
order. A refresh appends deltas to the ledgers and applies only those deltas to the report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.times import to_calendar_date, start_of_day, timestamp_ntz_lit
from tillback.operators.conversion import MEASURES, REPORT_KEY, conversion_rate
from tillback.operators.relational import lookup_join, union_all, id_range_predicate
from tillback.operators.send_log import filter_log_since
from tillback.sources.scratch import materialize, workspace
from tillback.sources.store import Transaction, Store
from tillback.sources.tables import ShopTables

HISTORY_TABLE = "conversion_history"
SENDS_LEDGER_TABLE = "conversion_history_sends"
USES_LEDGER_TABLE = "conversion_history_uses"

_SEND_KEY = ["id_cart_rule", *REPORT_KEY]
_USE_KEY = ["id_cart_rule", "id_order"]
_ORDER_COLUMNS = ("id_order", "valid", "date_add")


def refresh_history(
    store: Store, tables: ShopTables, refresh_id: str, since: datetime | None = None
) -> None:
    """Upsert the report rows for send dates affected by messages and orders from ``since`` onward.

    Orders with a null date are always reprocessed. Counts already in the ledgers are not added
    again, so refreshes are idempotent and may cover overlapping periods. The first refresh, or
    one without ``since``, does a full recompute.
    """
    txn = store.draft()
    with workspace(store.spark):
        if since is None or not txn.base.has(SENDS_LEDGER_TABLE):
            counts = _compute_full_report(txn, tables)
        else:
            counts = _compute_incremental_report(txn, tables, since)
        _upsert_changed(txn, conversion_rate(counts), refresh_id)
    txn.commit()


def get_refresh_outcome(store: Store, refresh_id: str) -> DataFrame:
    """Return the history with each row labeled ``inserted``, ``updated`` or ``kept`` by a refresh."""
    outcome = (
        F.when(F.col("added_by") == refresh_id, "inserted")
        .when(F.col("changed_by") == refresh_id, "updated")
        .otherwise("kept")
    )
    return store.read(HISTORY_TABLE).select(
        *REPORT_KEY, *MEASURES, outcome.alias("outcome")
    )


def _compute_full_report(txn: Transaction, tables: ShopTables) -> DataFrame:
    def overwrite_ledger(
        table_name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        return txn.replace(
            table_name, df.hint("rebalance", partition_col), [partition_col]
        )

    sends = overwrite_ledger(
        SENDS_LEDGER_TABLE, _aggregate_sends(tables.log_email), "date_stat"
    )
    uses = _aggregate_uses(tables.order_cart_rule, tables.shop_order.filter("valid"))
    return _aggregate_daily(
        sends, overwrite_ledger(USES_LEDGER_TABLE, uses, "ordered_on")
    )


def _compute_incremental_report(
    txn: Transaction, tables: ShopTables, since: datetime
) -> DataFrame:
    """Recompute send dates from ``since`` onward and apply voucher use deltas to earlier dates."""
    snapshot = txn.base
    is_recent = F.col("date_stat") >= since.date()
    order_ts = F.col("date_add")
    order_date = F.col("ordered_on")
    orders = tables.shop_order.filter(
        order_ts.isNull() | (order_ts >= timestamp_ntz_lit(since))
    )
    orders = materialize(orders.select(*_ORDER_COLUMNS))
    uses = _aggregate_uses(
        tables.order_cart_rule.filter(id_range_predicate(orders, "id_order")), orders
    )
    stored_uses = snapshot.read(
        USES_LEDGER_TABLE, order_date.isNull() | (order_date >= since.date())
    )
    use_deltas = txn.append(
        USES_LEDGER_TABLE,
        _compute_ledger_deltas(uses, stored_uses, _USE_KEY, "uses"),
        ["ordered_on"],
    )

    sends = materialize(
        _aggregate_sends(filter_log_since(tables.log_email, start_of_day(since)))
    )
    send_deltas = _compute_ledger_deltas(
        sends, snapshot.read(SENDS_LEDGER_TABLE, is_recent), _SEND_KEY, "nb"
    )
    txn.append(SENDS_LEDGER_TABLE, send_deltas, ["date_stat"])
    recent_counts = _aggregate_daily(
        sends,
        snapshot.read(
            USES_LEDGER_TABLE, id_range_predicate(sends, "id_cart_rule")
        ).union(use_deltas),
    )

    affected_sends = snapshot.read(
        SENDS_LEDGER_TABLE, ~is_recent & id_range_predicate(use_deltas, "id_cart_rule")
    )
    history_with_deltas = union_all(
        [
            snapshot.read(HISTORY_TABLE, ~is_recent),
            _aggregate_daily(affected_sends, use_deltas).drop("nb"),
        ]
    )
    earlier_counts = history_with_deltas.groupBy(*REPORT_KEY).agg(
        F.expr("sum(nb)"), F.expr("sum(nb_used)")
    )
    return recent_counts.union(earlier_counts)


def _aggregate_sends(log: DataFrame) -> DataFrame:
    dated_log = log.withColumn("date_stat", to_calendar_date("date_add"))
    return dated_log.groupBy(*_SEND_KEY).agg(F.expr("count(*) AS nb"))


def _aggregate_uses(order_cart_rule: DataFrame, orders: DataFrame) -> DataFrame:
    """Count uses per voucher and order. An invalid order yields 0, reversing any earlier count."""
    order_vouchers = order_cart_rule.filter("id_cart_rule > 0")
    uses = lookup_join(order_vouchers, orders.select(*_ORDER_COLUMNS), "id_order")
    dated_uses = uses.withColumn("ordered_on", to_calendar_date("date_add"))
    return dated_uses.groupBy(*_USE_KEY, "ordered_on").agg(
        F.expr("count_if(valid) AS uses")
    )


def _compute_ledger_deltas(
    counts: DataFrame, ledger: DataFrame, key_cols: list[str], count_col: str
) -> DataFrame:
    """Return the non-zero deltas to append so that the ledger totals match ``counts``."""
    ledger_totals = ledger.groupBy(*key_cols).agg(F.sum(count_col).alias("booked"))
    delta_expr = F.expr(f"{count_col} - coalesce(booked, 0)")
    deltas = counts.join(ledger_totals, key_cols, "left").withColumn(
        count_col, delta_expr
    )
    return deltas.filter(f"{count_col} != 0").select(*counts.columns)


def _aggregate_daily(sends: DataFrame, uses: DataFrame) -> DataFrame:
    uses_per_voucher = uses.groupBy("id_cart_rule").agg(F.expr("sum(uses) AS uses"))
    return (
        sends.join(uses_per_voucher, "id_cart_rule", "left")
        .groupBy(*REPORT_KEY)
        .agg(F.expr("sum(nb) AS nb"), F.expr("coalesce(sum(nb * uses), 0) AS nb_used"))
    )


def _upsert_changed(txn: Transaction, report: DataFrame, refresh_id: str) -> None:
    refresh_id_lit = F.lit(refresh_id)
    added_by = refresh_id_lit
    if txn.base.has(HISTORY_TABLE):
        history = txn.base.read(HISTORY_TABLE).selectExpr(
            *REPORT_KEY, "struct(nb, nb_used) AS before", "added_by"
        )
        report = report.join(history, REPORT_KEY, "left").filter(
            "NOT before <=> struct(nb, nb_used)"
        )
        added_by = F.coalesce("added_by", refresh_id_lit)
    changed_rows = report.select(
        *REPORT_KEY,
        *MEASURES,
        added_by.alias("added_by"),
        refresh_id_lit.alias("changed_by"),
    )
    txn.upsert(HISTORY_TABLE, changed_rows, REPORT_KEY)
