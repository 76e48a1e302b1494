"""Approximate aggregations based on fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillback.functions.rules import null_as_zero
from tillback.functions.times import to_calendar_date, seconds_between
from tillback.operators.relational import distinct_keys, lookup_join
from tillback.settings import REPORT_DAYS

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
HLL_REGISTER_BITS = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# A frequent-items sketch of m counters is off by at most 3.5 / m of all rows: 0.04 percent here.
MAX_TRACKED_PRODUCTS = 10_000


def approx_customer_reach(log: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Compute rolling message counts and approximate distinct customers per send date and type.

    The window covers each date and the preceding ``days`` days. The log is scanned once to build
    daily HyperLogLog sketches, so the window merges sketches rather than rows.
    """
    daily_sketches = (
        log.filter("id_customer > 0")
        .groupBy(to_calendar_date("date_add").alias("date_stat"), "id_email_type")
        .agg(
            F.expr("count(*) AS sent"),
            F.hll_sketch_agg("id_customer", HLL_REGISTER_BITS).alias("customers"),
        )
    )
    trailing_window = (
        Window.partitionBy("id_email_type")
        .orderBy(F.unix_date("date_stat"))
        .rangeBetween(-days, 0)
    )
    return daily_sketches.select(
        "date_stat",
        "id_email_type",
        F.sum("sent").over(trailing_window).alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(trailing_window)).alias(
            "reach"
        ),
    )


def approx_order_delay(
    cart: DataFrame, orders: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate per-shop percentiles of the seconds from cart creation to first valid order."""
    valid_orders = orders.filter("valid").selectExpr(
        "id_cart", "date_add AS ordered_at"
    )
    delays = (
        lookup_join(
            valid_orders,
            cart.select("id_cart", null_as_zero("id_shop"), "date_add"),
            "id_cart",
        )
        .filter("ordered_at >= date_add")
        .groupBy("id_cart", "id_shop")
        .agg(F.min(seconds_between("date_add", "ordered_at")).alias("delay"))
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    shop_stats = delays.groupBy("id_shop").agg(
        F.expr("count(*) AS carts"),
        F.lit(list(percentiles)).alias("percent_point"),
        F.percentile_approx("delay", quantiles, PERCENTILE_ACCURACY).alias(
            "delay_seconds"
        ),
    )
    exploded = shop_stats.selectExpr(
        "id_shop", "carts", "inline(arrays_zip(percent_point, delay_seconds))"
    )
    return exploded.select("id_shop", "percent_point", "carts", "delay_seconds")


def approx_heavy_products(
    cart_product: DataFrame, orders: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products that account for at least ``min_share`` of the lines in carts with no order.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    threshold = min_share - 3.5 / MAX_TRACKED_PRODUCTS
    if threshold < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to tell apart"
        )
    abandoned_lines = lookup_join(
        cart_product, distinct_keys(orders, "id_cart"), "id_cart", "left_anti"
    )
    top_k = abandoned_lines.selectExpr(
        f"approx_top_k(id_product, {math.ceil(1 / threshold)}, {MAX_TRACKED_PRODUCTS}) AS heaviest",
        "count(*) AS total_lines",
    )
    products = top_k.selectExpr(
        "inline(heaviest) AS (id_product, line_count)", "total_lines"
    )
    return products.filter(F.col("line_count") >= F.col("total_lines") * threshold)
