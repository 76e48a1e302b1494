"""Exact and approximate (sketch-based) cart abandonment queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillback.operators import abandonment, bloom, sketches
from tillback.plans.send_log import MAILED_FILTER_TABLE, store_mailed_filter
from tillback.queries.defaults import NOW
from tillback.queries.fragments import (
    IS_IDLE,
    HAS_KNOWN_CUSTOMER,
    IS_MAILED,
    NOW_SQL,
    IS_ORDERED,
    percent,
)
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables, scan_table

_CARTS = f"(SELECT *, {IS_ORDERED} AS was_ordered, {IS_IDLE} AND NOT {IS_ORDERED} AS was_left FROM cart c)"

_CART_TOTALS = """(
    SELECT id_cart, count(*) AS line_count, coalesce(sum(quantity * price), 0) AS cart_value
    FROM cart_product JOIN product USING (id_product) GROUP BY id_cart)"""


def abandonment_daily(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return ordered and abandoned cart counts and the abandoned value per shop and day."""
    return abandonment.abandonment_daily(ShopTables.from_folder(spark, folder), now)


ABANDONMENT_DAILY_SQL = f"""
SELECT date_add::DATE AS cart_date, coalesce(id_shop, 0) AS id_shop, count(*) AS carts,
       count(*) FILTER (was_ordered) AS ordered, count(*) FILTER (was_left) AS abandoned,
       coalesce(sum(cart_value) FILTER (was_left), 0) AS abandoned_value,
       {percent("count(*) FILTER (was_left)", "count(*)")} AS rate
FROM {_CARTS} JOIN {_CART_TOTALS} USING (id_cart)
WHERE date_add IS NOT NULL GROUP BY 1, 2
"""


def top_abandoned_products(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return the 20 most frequently abandoned products per shop."""
    return abandonment.top_abandoned_products(
        ShopTables.from_folder(spark, folder), now
    )


TOP_ABANDONED_PRODUCTS_SQL = f"""
WITH counts AS (
    SELECT id_shop, id_product, name, count(DISTINCT id_cart) AS carts,
           count(DISTINCT id_cart) FILTER (was_left) AS abandoned
    FROM {_CARTS} JOIN cart_product USING (id_cart) JOIN product USING (id_product)
    WHERE id_shop IS NOT NULL GROUP BY ALL)
SELECT id_shop,
       (row_number() OVER (PARTITION BY id_shop ORDER BY abandoned DESC, id_product))::INT AS place,
       id_product, name, carts, abandoned
FROM counts WHERE abandoned > 0 QUALIFY place <= 20
"""


def missed_carts(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return carts older than the lookback window with no order or reminder, and their value."""
    return abandonment.missed_carts(ShopTables.from_folder(spark, folder), now)


MISSED_CARTS_SQL = f"""
SELECT id_cart, id_customer, line_count, cart_value, (
    SELECT count(*) FROM log_email l WHERE l.id_email_type = 1 AND l.id_customer = c.id_customer
    AND l.date_add BETWEEN c.date_add AND c.date_add + INTERVAL 7 DAY) AS other_messages
FROM cart c JOIN {_CART_TOTALS} USING (id_cart)
WHERE date_add < {NOW_SQL}::DATE - 7 AND {HAS_KNOWN_CUSTOMER} AND NOT {IS_ORDERED} AND NOT {IS_MAILED}
"""


def abandoned_bundles(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return frequent itemsets of two or three products in abandoned carts as bundle candidates."""
    return abandonment.abandoned_bundles(ShopTables.from_folder(spark, folder), now)


ABANDONED_BUNDLES_SQL = f"""
WITH held AS (
    SELECT DISTINCT id_cart, id_product AS item FROM {_CARTS} JOIN cart_product USING (id_cart)
    WHERE was_left),
pairs AS (
    SELECT id_cart, a.item || ',' || b.item AS products, b.item AS last
    FROM held a JOIN held b USING (id_cart) WHERE a.item < b.item),
sets AS (
    SELECT products, 2 AS set_size FROM pairs UNION ALL
    SELECT products || ',' || item, 3 FROM pairs JOIN held USING (id_cart) WHERE last < item)
SELECT products, set_size, count(*) AS abandoned FROM sets GROUP BY ALL HAVING abandoned >= 10
"""


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter products in carts with no order, with approximate line counts."""
    tables = ShopTables.from_folder(spark, folder)
    return sketches.approx_heavy_products(tables.cart_product, tables.shop_order)


def approx_order_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cart-to-order delay per shop, to help tune the idle time and lookback window."""
    tables = ShopTables.from_folder(spark, folder)
    return sketches.approx_order_delay(tables.cart, tables.shop_order)


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct customers reached per campaign type over a rolling one-month window."""
    return sketches.approx_customer_reach(scan_table(spark, folder, "log_email"))


def approx_suppression_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of mailed carts and test every cart for membership."""
    tables = ShopTables.from_folder(spark, folder)
    store = Store.scratch(spark, "filter")
    store_mailed_filter(store, tables.log_email)
    bloom_filter = store.read(MAILED_FILTER_TABLE)
    return bloom.might_contain(
        tables.cart.select("id_cart"), bloom_filter, "id_cart", "maybe_mailed"
    )
