"""Cart abandonment metrics by day, shop and product."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillback.functions.rates import percent_of
from tillback.functions.rules import is_idle, is_recent, null_as_zero, null_as_false
from tillback.functions.times import to_calendar_date
from tillback.operators.audience import (
    cart_customers,
    carts_idle,
    carts_without_order,
    filter_open_carts,
)
from tillback.operators.carts import cart_totals, flag_carts
from tillback.operators.itemsets import find_frequent_itemsets
from tillback.operators.relational import lookup_join
from tillback.operators.send_log import campaign_messages
from tillback.operators.timeline import count_events_in_window
from tillback.settings import IDLE_HOURS, LOOKBACK_DAYS
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables


def abandonment_daily(
    tables: ShopTables, now: datetime, idle_hours: int = IDLE_HOURS
) -> DataFrame:
    """Aggregate order and abandonment metrics for non-empty carts by creation date and shop."""
    carts = tables.cart.filter("date_add IS NOT NULL").select(
        "id_cart",
        to_calendar_date("date_add").alias("cart_date"),
        null_as_zero("id_shop"),
        "date_upd",
    )
    carts_with_totals = carts.join(
        cart_totals(tables.cart_product, tables.product), "id_cart"
    )
    daily = (
        _flag_abandoned(carts_with_totals, tables.shop_order, now, idle_hours)
        .groupBy("cart_date", "id_shop")
        .agg(
            F.expr("count(*) AS carts"),
            F.expr("count_if(was_ordered) AS ordered"),
            F.expr("count_if(was_left) AS abandoned"),
            F.expr("sum(if(was_left, cart_value, 0)) AS abandoned_value"),
        )
    )
    return daily.withColumn("rate", percent_of("abandoned", "carts"))


def top_abandoned_products(
    tables: ShopTables, now: datetime, top_k: int = 20, idle_hours: int = IDLE_HOURS
) -> DataFrame:
    """Return each shop's ``top_k`` products by the number of abandoned carts containing them."""
    carts = _flag_abandoned(
        tables.cart.filter("id_shop IS NOT NULL"), tables.shop_order, now, idle_hours
    )
    cart_items = tables.cart_product.select("id_cart", "id_product").distinct()
    counts = (
        lookup_join(
            cart_items, carts.select("id_cart", "id_shop", "was_left"), "id_cart"
        )
        .groupBy("id_shop", "id_product")
        .agg(F.expr("count(*) AS carts"), F.expr("count_if(was_left) AS abandoned"))
        .filter("abandoned > 0")
        .join(tables.product.select("id_product", "name"), "id_product")
    )
    # Spark applies the limit in each task before the shuffle, so large shops do not cause skew.
    window = Window.partitionBy("id_shop").orderBy(F.desc("abandoned"), "id_product")
    return (
        counts.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_k)
        .select("id_shop", "place", "id_product", "name", "carts", "abandoned")
    )


def missed_carts(
    tables: ShopTables, now: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return known customers' non-empty carts that aged out without an order or a message.

    ``other_messages`` counts messages sent to the customer during this cart's lookback window.
    """
    expired_carts = tables.cart.filter(~is_recent(now, lookback_days))
    open_carts = filter_open_carts(
        expired_carts.select("id_cart", "id_customer", "date_add"), tables
    )
    carts_with_totals = open_carts.join(
        cart_totals(tables.cart_product, tables.product), "id_cart"
    )
    missed = materialize(
        cart_customers(carts_with_totals, tables.shop_customer, columns=())
    )
    messages = campaign_messages(tables.log_email)
    window = (timedelta(0), timedelta(lookback_days))
    with_counts = count_events_in_window(
        missed, messages, "id_customer", "date_add", window, "other_messages"
    )
    return with_counts.select(
        "id_cart", "id_customer", "line_count", "cart_value", "other_messages"
    )


def abandoned_bundles(
    tables: ShopTables, now: datetime, min_carts: int = 10, idle_hours: int = IDLE_HOURS
) -> DataFrame:
    """Find itemsets of two or three products that occur in at least ``min_carts`` abandoned carts."""
    abandoned = carts_without_order(
        carts_idle(tables.cart, now, idle_hours), tables.shop_order
    )
    lines = lookup_join(tables.cart_product, abandoned.select("id_cart"), "id_cart")
    itemsets = find_frequent_itemsets(
        lines.selectExpr("id_cart AS basket", "id_product AS item"), min_carts
    )
    return itemsets.selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS products",
        "size(items) AS set_size",
        "support AS abandoned",
    )


def _flag_abandoned(
    carts: DataFrame, orders: DataFrame, now: datetime, idle_hours: int
) -> DataFrame:
    is_abandoned = ~F.col("was_ordered") & null_as_false(is_idle(now, idle_hours))
    return flag_carts(carts, orders, "was_ordered").withColumn("was_left", is_abandoned)
