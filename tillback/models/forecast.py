"""Seven-day forecast of daily abandoned cart counts per shop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.times import to_calendar_date
from tillback.operators.relational import union_all
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables

# Prior weight, in carts, for smoothing a shop's weekday seasonality toward that of all shops.
WEEKDAY_PRIOR = 2000


def daily_abandoned_counts(cart: DataFrame, orders: DataFrame) -> DataFrame:
    """Count, per shop and creation date, the carts with no order by the end of that day."""
    first_orders = orders.groupBy("id_cart").agg(
        F.min(to_calendar_date("date_add")).alias("ordered_on")
    )
    return (
        cart.select(
            "id_cart", "id_shop", to_calendar_date("date_add").alias("cart_date")
        )
        .join(first_orders, "id_cart", "left")
        .filter("cart_date IS NOT NULL AND (ordered_on <= cart_date) IS NOT TRUE")
        .groupBy("id_shop", "cart_date")
        .agg(F.expr("count(*) AS carts"))
    )


def abandonment_forecast(tables: ShopTables, start_date: date) -> DataFrame:
    """Return ``actual`` and ``forecast`` abandoned carts per shop for seven days from ``start_date``.

    Uses all earlier history. A linear trend is extrapolated for each weekday, the seven values are
    summed to a weekly total, and the total is allocated to days by weekday seasonality. Weeks in
    which no shop has any cart are treated as missing data rather than zeros.
    """
    start = F.lit(start_date)
    daily_counts = materialize(
        daily_abandoned_counts(tables.cart, tables.shop_order)
        .withColumn("offset", F.datediff("cart_date", start))
        .filter("offset < 7")
        .selectExpr(
            "id_shop", "carts", "floor(offset / 7) AS week", "pmod(offset, 7) AS day"
        )
    )
    calendar = tables.shop.selectExpr(
        "id_shop", "explode(sequence(0, 6)) AS day", "true AS listed"
    )
    by_weekday = (
        union_all(
            [
                daily_counts.join(
                    _trend_weights(daily_counts), ["week", "day"], "left"
                ),
                calendar,
            ]
        )
        .groupBy("id_shop", "day")
        .agg(
            F.expr("max(listed) AS listed"),
            F.expr("sum(if(week = 0, carts, 0)) AS actual"),
            F.expr("sum(if(week < 0, carts, 0)) AS past"),
            F.expr("sum(carts * weight) AS trend"),
        )
        .filter("listed")
        .selectExpr("*", "1 + sum(past) OVER (PARTITION BY day) AS pooled")
    )
    shop_total = "sum({}) OVER (PARTITION BY id_shop)".format
    prior = f"{WEEKDAY_PRIOR} * pooled / {shop_total('pooled')}"
    weekday_share = f"(past + {prior}) / ({shop_total('past')} + {WEEKDAY_PRIOR})"
    return by_weekday.select(
        "id_shop",
        F.date_add(start, F.col("day")).alias("cart_date"),
        "actual",
        F.expr(f"greatest({shop_total('trend')}, 0) * {weekday_share} AS forecast"),
    )


def _trend_weights(daily_counts: DataFrame) -> DataFrame:
    """Compute each past day's least-squares weight in its weekday's trend value at week 0."""
    min_offset = daily_counts.selectExpr("min(7 * week + day)").scalar()
    weeks = daily_counts.filter("week < 0").select("week").distinct()
    days = weeks.selectExpr("week", "explode(sequence(0, 6)) AS day")
    moments = (
        f"{agg}(week) OVER (PARTITION BY day) AS {agg}"
        for agg in ("count", "avg", "var_pop")
    )
    weight = (
        "(1 - coalesce(try_divide((week - avg) * avg, var_pop), 0)) / count AS weight"
    )
    observed_days = days.filter(F.expr("7 * week + day") >= min_offset)
    return observed_days.selectExpr("*", *moments).selectExpr("week", "day", weight)
