"""Cart recovery metrics: recovery rates, time to order, attribution and revenue."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillback.functions.rates import wilson_interval
from tillback.functions.rules import null_as_zero, get_message_variant
from tillback.functions.times import (
    MICROSECOND,
    to_calendar_date,
    timestamp_ntz_lit,
    seconds_between,
)
from tillback.operators.audience import carts_without_order
from tillback.operators.conversion import valid_voucher_uses
from tillback.operators.relational import distinct_keys, lookup_join
from tillback.operators.send_log import campaign_messages
from tillback.operators.timeline import (
    count_events_in_window,
    next_event,
    previous_event,
)
from tillback.settings import RECOVERY_WINDOW
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables


def with_recovering_order(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``ordered_at`` and ``id_order`` of the cart's first valid order in the following week."""
    valid_orders = orders.filter("valid").selectExpr(
        "id_cart", "date_add AS ordered_at", "id_order"
    )
    return next_event(
        messages, valid_orders, "id_cart", "date_add", "ordered_at", RECOVERY_WINDOW
    )


def filter_matured_messages(log: DataFrame, now: datetime) -> DataFrame:
    """Return the campaign messages whose one-week recovery window has fully elapsed."""
    return campaign_messages(log).filter(
        F.col("date_add") <= timestamp_ntz_lit(now - RECOVERY_WINDOW)
    )


def recovery_by_variant(tables: ShopTables, now: datetime) -> DataFrame:
    """Compute the recovery rate per shop and message variant, with a 95% Wilson interval."""
    messages = filter_matured_messages(tables.log_email, now).select(
        "id_cart",
        "date_add",
        get_message_variant(F.expr("id_cart_rule > 0")).alias("variant"),
    )
    outcomes = with_recovering_order(messages, tables.shop_order)
    counts = (
        lookup_join(
            outcomes, tables.cart.select("id_cart", null_as_zero("id_shop")), "id_cart"
        )
        .groupBy("id_shop", "variant")
        .agg(F.expr("count(*) AS messages"), F.expr("count(ordered_at) AS recovered"))
    )
    recovered = F.col("recovered")
    sent = F.col("messages")
    low, high = wilson_interval(recovered, sent)
    return counts.withColumns(
        {"share": recovered / sent, "share_low": low, "share_high": high}
    )


def recovered_revenue(tables: ShopTables) -> DataFrame:
    """Aggregate valid orders per day: overall totals, campaign voucher totals and discount cost."""
    voucher_messages = campaign_messages(tables.log_email).filter("id_cart_rule > 0")
    discounts = (
        lookup_join(
            tables.order_cart_rule,
            distinct_keys(voucher_messages, "id_cart_rule"),
            "id_cart_rule",
        )
        .groupBy("id_order")
        .agg(F.expr("coalesce(sum(discount_value), 0) AS discount"))
    )
    orders = tables.shop_order.filter("valid AND date_add IS NOT NULL")
    decimal_sum_sql = "CAST(coalesce(sum({}), 0) AS DECIMAL(38, 2)) AS {}".format
    return (
        orders.join(discounts, "id_order", "left")
        .groupBy(to_calendar_date("date_add").alias("order_date"))
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(decimal_sum_sql("total_paid", "revenue")),
            F.expr("count(discount) AS campaign_orders"),
            F.expr(
                decimal_sum_sql(
                    "if(discount IS NULL, 0, total_paid)", "campaign_revenue"
                )
            ),
            F.expr(decimal_sum_sql("discount", "campaign_discount")),
        )
    )


def order_attribution(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Attribute each valid order to its customer's last message of any type in the prior week."""
    valid_orders = orders.filter("valid").select(
        "id_order", "id_cart", "id_customer", "date_add"
    )
    messages = log.filter("id_customer != 0").selectExpr(
        "id_customer",
        "date_add AS sent_at",
        "id_log_email",
        "id_email_type",
        "id_cart AS mailed",
    )
    matched = previous_event(
        valid_orders, messages, "id_customer", "date_add", "sent_at", RECOVERY_WINDOW
    )
    return matched.select(
        "id_order",
        "id_log_email",
        "id_email_type",
        seconds_between("sent_at", "date_add").alias("lag_seconds"),
        F.expr("if(sent_at IS NULL, NULL, (id_cart = mailed) IS TRUE) AS same_cart"),
    )


def redemption_cohorts(
    tables: ShopTables, now: datetime, max_age_days: int = 14
) -> DataFrame:
    """Count cumulative voucher redemptions per send-day cohort at ages 0 to ``max_age_days``."""
    sends = (
        campaign_messages(tables.log_email)
        .filter("id_cart_rule > 0")
        .select("id_cart_rule", "date_add")
    )
    uses = valid_voucher_uses(
        tables.order_cart_rule, tables.shop_order, ["date_add AS used_at"]
    )
    use_times = materialize(uses.select("id_cart_rule", "used_at"))
    first_uses = next_event(
        sends, use_times, "id_cart_rule", "date_add", "used_at", same_time=True
    )
    by_use_day = first_uses.groupBy(
        to_calendar_date("date_add").alias("date_stat"),
        to_calendar_date("used_at").alias("used_on"),
    ).count()
    return (
        by_use_day.selectExpr(
            "*", f"explode(sequence(0, {max_age_days:d})) AS age_days"
        )
        .filter(F.date_add("date_stat", F.col("age_days")) <= now.date())
        .groupBy("date_stat", "age_days")
        .agg(
            F.expr("sum(count) AS issued"),
            F.expr(
                "sum(if(used_on <= date_add(date_stat, age_days), count, 0)) AS redeemed"
            ),
        )
    )


def message_fatigue(
    tables: ShopTables, now: datetime, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count messages and recoveries by the customer's number of prior messages in ``lookback``."""
    messages = filter_matured_messages(tables.log_email, now).filter("id_customer > 0")
    sends = messages.select("id_customer", "id_cart", "date_add")
    window_bounds = (-lookback, -MICROSECOND)
    with_prior_counts = count_events_in_window(
        sends, sends, "id_customer", "date_add", window_bounds, "prior_messages"
    )
    return (
        with_recovering_order(materialize(with_prior_counts), tables.shop_order)
        .groupBy("prior_messages")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT id_customer) AS customers"),
            F.expr("count(ordered_at) AS recovered"),
        )
    )


def time_to_order_curve(tables: ShopTables, now: datetime) -> DataFrame:
    """Compute the Kaplan-Meier share of mailed carts with no order after each hour, per variant.

    A cart is observed from its first message. Carts with no order yet are right-censored at
    ``now`` and count as at risk until then.
    """
    until_now = F.col("date_add") <= timestamp_ntz_lit(now)
    first_message = F.min(F.struct("date_add", "id_log_email", "id_cart_rule")).alias(
        "first"
    )
    mailed_carts = (
        campaign_messages(tables.log_email)
        .filter(until_now & F.col("id_cart").isNotNull())
        .groupBy("id_cart")
        .agg(first_message)
        .selectExpr(
            "id_cart", "first.date_add AS sent_at", "first.id_cart_rule > 0 AS offered"
        )
    )
    orders = tables.shop_order.filter(until_now & F.col("valid")).select(
        "id_cart", "date_add"
    )
    first_orders = (
        lookup_join(orders, mailed_carts, "id_cart")
        .filter("date_add > sent_at")
        .groupBy("id_cart")
        .agg(F.expr("min(date_add) AS ordered_at"))
    )
    observed_seconds = seconds_between(
        "sent_at", F.coalesce("ordered_at", timestamp_ntz_lit(now))
    )
    hourly = (
        mailed_carts.join(first_orders, "id_cart", "left")
        .groupBy(
            get_message_variant(F.col("offered")).alias("variant"),
            F.floor(observed_seconds / 3600).alias("duration_hours"),
        )
        .agg(F.expr("count(*) AS leaving"), F.expr("count(ordered_at) AS ordered"))
    )
    variant_window = Window.partitionBy("variant")
    at_risk = F.sum("leaving").over(variant_window.orderBy(F.desc("duration_hours")))
    survival = F.product(F.expr("1 - ordered / at_risk")).over(
        variant_window.orderBy("duration_hours")
    )
    return (
        hourly.select("variant", "duration_hours", at_risk.alias("at_risk"), "ordered")
        .filter("ordered > 0")
        .withColumn("still_open", survival)
    )


def bought_through_other_cart(tables: ShopTables) -> DataFrame:
    """Find abandoned carts whose customer placed a valid order within a week of abandonment."""
    carts = tables.cart.filter("id_customer > 0").select(
        "id_cart", "id_customer", "date_upd"
    )
    orders = tables.shop_order.filter("valid").selectExpr(
        "id_customer", "date_add AS ordered_at", "id_order", "id_cart AS bought_cart"
    )
    with_next_order = next_event(
        carts, orders, "id_customer", "date_upd", "ordered_at", RECOVERY_WINDOW
    )
    matches = materialize(
        carts_without_order(
            with_next_order.filter("id_order IS NOT NULL"), tables.shop_order
        )
    )

    # Join on both the purchased cart and the product to avoid a cross product of the carts' lines.
    cart_items = tables.cart_product.select("id_cart", "id_product").distinct()
    abandoned_items = lookup_join(
        cart_items, matches.select("id_cart", "bought_cart"), "id_cart"
    )
    purchased_items = cart_items.withColumnRenamed("id_cart", "bought_cart")
    shared_counts = (
        lookup_join(abandoned_items, purchased_items, ["bought_cart", "id_product"])
        .groupBy("id_cart")
        .agg(F.expr("count(*) AS shared_products"))
    )
    last_sent = (
        campaign_messages(tables.log_email)
        .groupBy("id_cart")
        .agg(F.expr("max(date_add) AS last_sent"))
    )
    return (
        matches.join(shared_counts, "id_cart", "left")
        .join(last_sent, "id_cart", "left")
        .select(
            "id_cart",
            "id_order",
            seconds_between("date_upd", "ordered_at").alias("lag_seconds"),
            null_as_zero("shared_products"),
            F.expr("(last_sent > ordered_at) IS TRUE AS mailed_afterwards"),
        )
    )
