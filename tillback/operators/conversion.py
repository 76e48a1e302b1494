"""The conversion report: messages sent, vouchers used on valid orders, and their ratio.

A use is attributed to the day its message was sent, regardless of the order date. Uses are
pre-aggregated per voucher before the join with the log, so they cannot inflate the message count
and a public voucher with millions of uses is a single row in the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.rates import percent_of
from tillback.functions.times import to_calendar_date
from tillback.operators.relational import lookup_join
from tillback.operators.send_log import filter_log_window
from tillback.settings import CAMPAIGN_TYPES, CART_CAMPAIGN_TYPE, REPORT_DAYS
from tillback.sources.tables import ShopTables

REPORT_KEY = ["date_stat", "id_email_type"]
MEASURES = ("nb", "nb_used", "rate")


def valid_voucher_uses(
    order_cart_rule: DataFrame, orders: DataFrame, order_columns: Sequence[str] = ()
) -> DataFrame:
    """Return voucher uses on valid orders, excluding manual discounts (voucher id 0)."""
    valid_orders = orders.filter("valid").selectExpr("id_order", *order_columns)
    return lookup_join(
        order_cart_rule.filter("id_cart_rule > 0"), valid_orders, "id_order"
    )


def count_voucher_uses(order_cart_rule: DataFrame, orders: DataFrame) -> DataFrame:
    """Count valid ``uses`` per voucher, including duplicate rows. Unused vouchers are omitted."""
    uses = valid_voucher_uses(order_cart_rule, orders)
    return uses.groupBy("id_cart_rule").agg(F.expr("count(*) AS uses"))


def valid_redemptions(
    log: DataFrame, order_cart_rule: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per valid voucher use and message that contained the voucher."""
    uses = valid_voucher_uses(order_cart_rule, orders)
    return log.join(uses, "id_cart_rule").selectExpr(
        "id_log_email",
        "id_email_type",
        "id_cart_rule",
        "date_add AS sent_at",
        "id_order",
    )


def daily_sent(log: DataFrame) -> DataFrame:
    """Count messages (``nb``) per send day and campaign type."""
    return _with_send_date(log).groupBy(*REPORT_KEY).agg(F.expr("count(*) AS nb"))


def daily_used(log: DataFrame, use_counts: DataFrame) -> DataFrame:
    """Sum valid voucher uses (``nb_used``) per send day and type, omitting groups with none."""
    used = lookup_join(
        _with_send_date(log).filter("id_cart_rule > 0"), use_counts, "id_cart_rule"
    )
    return used.groupBy(*REPORT_KEY).agg(F.expr("sum(uses) AS nb_used"))


def conversion_rate(stats: DataFrame) -> DataFrame:
    """Add ``rate``, the uses per hundred messages. It can exceed 100 if vouchers are reused."""
    return stats.withColumn("rate", percent_of("nb_used", "nb"))


def daily_conversion(log: DataFrame, use_counts: DataFrame) -> DataFrame:
    """Compute conversion per send day and type from log rows and :func:`count_voucher_uses`."""
    counts = daily_sent(log).join(daily_used(log, use_counts), REPORT_KEY, "left")
    return conversion_rate(counts.fillna(0, ["nb_used"]))


def conversion_report(
    tables: ShopTables,
    now: datetime,
    days: int = REPORT_DAYS,
    types: Sequence[int] = (CART_CAMPAIGN_TYPE,),
) -> DataFrame:
    """Report conversion for each send day since midnight ``days`` days ago, sorted by day."""
    use_counts = count_voucher_uses(tables.order_cart_rule, tables.shop_order)
    report = daily_conversion(
        filter_log_window(tables.log_email, now, days, types), use_counts
    )
    return report.orderBy(*REPORT_KEY)


def stats_pivot(stats: DataFrame, types: Sequence[int] = CAMPAIGN_TYPES) -> DataFrame:
    """Pivot to one row per day, sorted, with each type's three measures (zero if absent)."""
    pivot_columns = [
        F.expr(
            f"max(if(id_email_type = {type_id:d}, {measure}, 0)) AS {measure}_{type_id}"
        )
        for type_id in types
        for measure in MEASURES
    ]
    return stats.groupBy("date_stat").agg(*pivot_columns).orderBy("date_stat")


def stats_nested(stats: DataFrame, types: Sequence[int] = CAMPAIGN_TYPES) -> DataFrame:
    """Return one row per day, sorted, with ``stats``: an array of every type's measures."""

    def build_struct_sql(type_id: int) -> str:
        measures = ", ".join(
            f"{measure}_{type_id} AS {measure}" for measure in MEASURES
        )
        return f"struct({type_id:d}L AS id_email_type, {measures})"

    structs = ", ".join(build_struct_sql(type_id) for type_id in sorted(types))
    return stats_pivot(stats, types).selectExpr(
        "date_stat", f"array({structs}) AS stats"
    )


def stats_densify(stats: DataFrame, types: Sequence[int] = CAMPAIGN_TYPES) -> DataFrame:
    """Return a row per type on each reported day, zero-filling missing types. Adds no days."""
    return stats_nested(stats, types).selectExpr("date_stat", "inline(stats)")


def used_same_instant(log: DataFrame, use_counts: DataFrame) -> DataFrame:
    """Compare each day's total uses with those of messages logged at its earliest timestamp.

    Older reports matched uses on one exact send time per day; this shows how much they missed.
    """
    counts_by_timestamp = (
        _with_use_counts(log, use_counts)
        .groupBy("date_add")
        .agg(F.expr("count(*) AS nb"), F.expr("sum(uses) AS used"))
    )
    return (
        _with_send_date(counts_by_timestamp)
        .groupBy("date_stat")
        .agg(
            F.expr("min(date_add) AS first_sent"),
            F.expr("sum(nb) AS nb"),
            F.expr("sum(used) AS nb_used"),
            F.expr("min_by(used, date_add) AS nb_used_instant"),
        )
    )


def conversion_by_shop_language(
    log: DataFrame, use_counts: DataFrame, cart: DataFrame
) -> DataFrame:
    """Compute conversion by the cart's shop and language, with subtotals and a grand total.

    An unknown shop or language is 0; null marks a rolled-up dimension.
    """
    cart_dimensions = cart.select("id_cart", "id_shop", "id_lang")
    messages = lookup_join(
        _with_use_counts(log, use_counts), cart_dimensions, "id_cart", "left"
    )
    totals = (
        messages.fillna(0, ["id_shop", "id_lang"])
        .cube("id_shop", "id_lang")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'pair', 1, 'shop', 2, 'language', 'total') AS grain"
            ),
            F.expr("count(*) AS nb"),
            F.expr("sum(uses) AS nb_used"),
        )
    )
    counts = totals.filter("nb > 0").select(
        "grain", "id_shop", "id_lang", "nb", "nb_used"
    )
    return conversion_rate(counts)


def conversion_rolling(log: DataFrame, use_counts: DataFrame) -> DataFrame:
    """Compute sent and used counts per type and calendar day, with trailing 7-day totals and rate.

    Days without a run are zero-filled. The window functions process one row per day and type,
    regardless of the log's size.
    """
    window_spec = "PARTITION BY id_email_type ORDER BY date_stat"
    with_gap_end = daily_conversion(log, use_counts).selectExpr(
        "*",
        f"coalesce(date_sub(lead(date_stat) OVER ({window_spec}), 1), date_stat) AS gap_end",
    )
    days = with_gap_end.selectExpr(
        "*", "explode(sequence(date_stat, gap_end)) AS day"
    ).selectExpr(
        "day AS date_stat",
        "id_email_type",
        "if(day = date_stat, nb, 0) AS nb",
        "if(day = date_stat, nb_used, 0) AS nb_used",
    )
    over_7d = f"OVER ({window_spec} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    rolling = days.selectExpr(
        "*", f"sum(nb) {over_7d} AS nb_7d", f"sum(nb_used) {over_7d} AS nb_used_7d"
    )
    return rolling.withColumn("rate_7d", percent_of("nb_used_7d", "nb_7d"))


def _with_send_date(log: DataFrame) -> DataFrame:
    return log.withColumn("date_stat", to_calendar_date("date_add"))


def _with_use_counts(log: DataFrame, use_counts: DataFrame) -> DataFrame:
    return lookup_join(log, use_counts, "id_cart_rule", "left").fillna(0, ["uses"])
