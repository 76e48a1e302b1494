"""Audits of issued vouchers: log reconciliation, misuse, code collisions and outstanding counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.codes import normalize_code
from tillback.functions.rules import is_campaign_voucher, null_as_false
from tillback.functions.times import ceil_time_slot, floor_time_slot
from tillback.operators.conversion import valid_voucher_uses
from tillback.operators.relational import lookup_join
from tillback.operators.send_log import campaign_messages
from tillback.settings import CODE_PREFIX
from tillback.sources.tables import ShopTables

_DAY = timedelta(days=1)


def voucher_log_reconcile(
    cart_rule: DataFrame, log: DataFrame, prefix: str = CODE_PREFIX
) -> DataFrame:
    """Reconcile the campaign's vouchers with those in its send log, in both directions."""
    logged_vouchers = (
        campaign_messages(log)
        .filter("id_cart_rule > 0")
        .groupBy("id_cart_rule")
        .agg(
            F.expr("count(*) AS log_rows"),
            F.expr("min(id_customer) AS lowest_recipient"),
            F.expr("max(id_customer) AS highest_recipient"),
        )
    )
    vouchers = cart_rule.select(
        "id_cart_rule",
        "id_customer",
        null_as_false(is_campaign_voucher(prefix)).alias("ours"),
    )
    status_expr = """
        CASE WHEN log_rows IS NULL THEN 'unlogged'
             WHEN ours IS NULL THEN 'deleted'
             WHEN NOT ours THEN 'other_code'
             WHEN id_customer != lowest_recipient OR id_customer != highest_recipient
                  THEN 'other_customer'
             ELSE 'matched' END AS status
    """
    return (
        vouchers.join(logged_vouchers, "id_cart_rule", "full")
        .filter("ours OR log_rows IS NOT NULL")
        .selectExpr("id_cart_rule", "coalesce(log_rows, 0) AS log_rows", status_expr)
    )


def voucher_misuse(tables: ShopTables) -> DataFrame:
    """Find vouchers redeemed too often, by another customer, or outside their validity period."""
    order_vouchers = tables.order_cart_rule.select(
        "id_order", "id_cart_rule"
    ).distinct()
    redemptions = valid_voucher_uses(
        order_vouchers, tables.shop_order, ["id_customer AS buyer", "date_add"]
    )
    return (
        lookup_join(redemptions, tables.cart_rule, "id_cart_rule")
        .groupBy("id_cart_rule")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("greatest(count(*) - max(quantity), 0) AS excess_uses"),
            F.expr(
                "count_if(id_customer != 0 AND buyer != id_customer) AS foreign_uses"
            ),
            F.expr(
                "count_if(date_add < date_from OR date_add > date_to) AS untimely_uses"
            ),
        )
        .filter("excess_uses + foreign_uses + untimely_uses > 0")
    )


def voucher_code_collisions(cart_rule: DataFrame) -> DataFrame:
    """Find vouchers with duplicate codes, ignoring case and leading or trailing spaces."""
    normalized = cart_rule.select(
        "id_cart_rule", "code", normalize_code("code").alias("code_key")
    )
    # Aggregate exact duplicates first, so the window sees only one row per variant of a code.
    code_variants = (
        normalized.filter("code_key != ''")
        .groupBy("code_key", "code")
        .agg(F.expr("count(*) AS copies"), F.expr("min(id_cart_rule) AS first_copy"))
    )
    collisions = code_variants.selectExpr(
        "code",
        "code_key",
        "sum(copies) OVER (PARTITION BY code_key) AS vouchers",
        "min(first_copy) OVER (PARTITION BY code_key) AS first_id",
        "copies > 1 AS same_text",
    ).filter("vouchers > 1")
    return lookup_join(
        cart_rule.select("id_cart_rule", "code"), collisions, "code"
    ).drop("code")


def vouchers_outstanding_daily(
    tables: ShopTables, first_snapshot: datetime, days: int, prefix: str = CODE_PREFIX
) -> DataFrame:
    """Count redeemable campaign vouchers and their distinct holders at each daily snapshot time.

    To avoid exploding every voucher into one row per day, each becomes a +1 and a -1 delta in its
    holder's running count. Only the intervals between deltas, summed over holders, are exploded.
    """
    deltas = (
        _outstanding_periods(tables, first_snapshot, days, prefix)
        .selectExpr("id_customer", "stack(2, opens, 1, closes, -1) AS (day, step)")
        .groupBy("id_customer", "day")
        .agg(F.expr("sum(step) AS step"))
    )
    customer_window = "OVER (PARTITION BY id_customer ORDER BY day)"
    intervals = (
        deltas.selectExpr(
            "*",
            f"sum(step) {customer_window} AS held",
            f"lead(day) {customer_window} AS next_step",
        )
        .filter("held > 0")
        .groupBy("day", "next_step")
        .agg(
            F.expr("sum(held) AS vouchers"),
            F.expr("count_if(id_customer > 0) AS holders"),
        )
    )
    daily_counts = intervals.selectExpr(
        "explode(sequence(day, next_step - 1)) AS day", "vouchers", "holders"
    )
    date_spine = daily_counts.sparkSession.range(days).selectExpr("id", "0L", "0L")
    date_stat = F.date_add(F.lit(first_snapshot.date()), F.col("day").cast("int"))
    return (
        daily_counts.union(date_spine)
        .groupBy(date_stat.alias("date_stat"))
        .agg(F.expr("sum(vouchers) AS vouchers"), F.expr("sum(holders) AS holders"))
    )


def _outstanding_periods(
    tables: ShopTables, first_snapshot: datetime, days: int, prefix: str
) -> DataFrame:
    """Return the range of snapshot indexes, ``[opens, closes)``, when each voucher is redeemable."""
    first_redemptions = (
        valid_voucher_uses(tables.order_cart_rule, tables.shop_order, ["date_add"])
        .groupBy("id_cart_rule")
        .agg(F.expr("min(date_add) AS used_at"))
    )
    vouchers = tables.cart_rule.filter(is_campaign_voucher(prefix)).filter(
        "active AND date_from IS NOT NULL AND date_to IS NOT NULL"
    )
    start_index = F.greatest(
        ceil_time_slot("date_from", _DAY, first_snapshot), F.lit(0)
    )
    end_index = F.least(
        floor_time_slot("date_to", _DAY, first_snapshot) + 1,
        ceil_time_slot("used_at", _DAY, first_snapshot),
        F.lit(days),
    )
    return (
        vouchers.join(first_redemptions, "id_cart_rule", "left")
        .select("id_customer", start_index.alias("opens"), end_index.alias("closes"))
        .filter("opens < closes")
    )
