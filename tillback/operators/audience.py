"""Audience selection: one recent, idle cart per customer that has no order or reminder yet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.addresses import is_valid_email, normalize_address
from tillback.functions.rules import in_shops, is_idle, is_recent, get_scope_index
from tillback.operators.carts import cart_products, carts_non_empty
from tillback.operators.relational import distinct_keys, last_per_key, lookup_join
from tillback.operators.send_log import reminded_carts
from tillback.settings import (
    CART_CAMPAIGN_TYPE,
    IDLE_HOURS,
    LINK_FIELDS,
    LOOKBACK_DAYS,
    Scope,
    Settings,
)
from tillback.sources.tables import ShopTables

# The most recently updated cart has the highest priority; ties are broken by the highest id.
CART_PRIORITY = ("date_upd", "id_cart")

CONTACT_COLUMNS = ("firstname", "lastname", "email")
RECIPIENT_COLUMNS = ("id_cart", "id_lang", "id_customer", "id_shop", *CONTACT_COLUMNS)

CART_KEYED_TABLES = ("cart", "shop_order", "log_email", "cart_product")


def filter_recent_carts(
    cart: DataFrame, now: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return carts created at or after midnight ``days`` days ago."""
    return cart.filter(is_recent(now, days))


def carts_idle(cart: DataFrame, now: datetime, hours: int = IDLE_HOURS) -> DataFrame:
    """Return carts last updated at least ``hours`` hours ago."""
    return cart.filter(is_idle(now, hours))


def shop_scope(cart: DataFrame, shop_ids: Sequence[int] | None = None) -> DataFrame:
    """Return carts from the given shops, or all carts if ``shop_ids`` is None."""
    return cart.filter(in_shops(shop_ids))


def carts_without_order(cart: DataFrame, orders: DataFrame) -> DataFrame:
    """Return carts with no matching order. Cancelled and unpaid orders also count as matches."""
    return cart.join(distinct_keys(orders, "id_cart"), "id_cart", "left_anti")


def carts_not_reminded(
    cart: DataFrame, email_log: DataFrame, email_type: int = CART_CAMPAIGN_TYPE
) -> DataFrame:
    """Return carts the campaign has never emailed, ignoring emails about the customer's other carts."""
    reminded_ids = distinct_keys(reminded_carts(email_log, email_type), "id_cart")
    return cart.join(reminded_ids, "id_cart", "left_anti")


def cart_customers(
    cart: DataFrame, customer: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS
) -> DataFrame:
    """Join customer columns onto carts, dropping the carts of guests and deleted accounts."""
    return lookup_join(cart, customer.select("id_customer", *columns), "id_customer")


def one_cart_per_customer(carts: DataFrame, scopes: Sequence[Scope] = ()) -> DataFrame:
    """Deduplicate to the latest cart per customer, or per customer and scope if there are several."""
    if len(scopes) < 2:
        return last_per_key(carts, ["id_customer"], CART_PRIORITY)
    scoped = carts.withColumn("_scope", get_scope_index(scopes))
    return last_per_key(scoped, ["id_customer", "_scope"], CART_PRIORITY).drop("_scope")


def recipient_columns(df: DataFrame) -> DataFrame:
    """Select the cart and customer columns needed to build a message."""
    return df.select(*RECIPIENT_COLUMNS)


def prefilter_cart_tables(
    tables: ShopTables, now: datetime, settings: Settings
) -> ShopTables:
    """Filter carts by the row-level rules and prune related tables by the minimum remaining cart id.

    Orders, log rows and cart lines with a lower cart id cannot match any remaining cart. This is
    correct however ids are assigned, and when they increase over time it lets the scans skip
    nearly all historical data.
    """
    recent_carts = filter_recent_carts(tables.cart, now, settings.lookback_days)
    carts = shop_scope(
        carts_idle(recent_carts, now, settings.idle_hours), settings.shop_ids
    )
    min_id_filter = F.col("id_cart") >= carts.selectExpr("min(id_cart)").scalar()
    return tables.replacing(cart=carts).filtering(CART_KEYED_TABLES, min_id_filter)


def filter_open_carts(carts: DataFrame, tables: ShopTables) -> DataFrame:
    """Return carts that were neither ordered nor emailed, using a single anti join."""
    closed_ids = tables.shop_order.select("id_cart").union(
        reminded_carts(tables.log_email)
    )
    return carts.join(distinct_keys(closed_ids, "id_cart"), "id_cart", "left_anti")


def eligible_carts(tables: ShopTables, now: datetime, settings: Settings) -> DataFrame:
    """Return all carts eligible for a message, with contact details, not deduplicated by customer."""
    tables = prefilter_cart_tables(tables, now, settings)
    return cart_customers(filter_open_carts(tables.cart, tables), tables.shop_customer)


def abandoned_carts(tables: ShopTables, now: datetime, settings: Settings) -> DataFrame:
    """Return the customers due a message now, with their selected cart and contact details.

    Does not check consent or exclude empty carts; see :func:`contactable_audience`.
    """
    selected_carts = _select_best_open_carts(
        prefilter_cart_tables(tables, now, settings), settings
    )
    return recipient_columns(cart_customers(selected_carts, tables.shop_customer))


def select_recipients(
    tables: ShopTables, now: datetime, settings: Settings
) -> DataFrame:
    """Return the abandoned carts that a run actually emails.

    If the selected cart is empty it is skipped, with no fallback to the customer's other carts.
    """
    return recipients_from_lines(
        selected_cart_lines(tables, now, settings), tables.shop_customer
    )


def selected_cart_lines(
    tables: ShopTables, now: datetime, settings: Settings
) -> DataFrame:
    """Return the lines of each customer's latest open cart, with the product fields a message shows."""
    tables = prefilter_cart_tables(tables, now, settings)
    product_details = tables.product.select("name", *LINK_FIELDS)
    return cart_products(
        _select_best_open_carts(tables, settings),
        tables.cart_product.drop("quantity"),
        product_details,
    )


def recipients_from_lines(lines: DataFrame, customer: DataFrame) -> DataFrame:
    """Return the carts in :func:`selected_cart_lines` with a known customer, plus contact details."""
    carts = lines.select("id_cart", "id_lang", "id_customer", "id_shop").distinct()
    return recipient_columns(cart_customers(carts, customer))


def pending_count(tables: ShopTables, now: datetime, settings: Settings) -> DataFrame:
    """Return one row with the abandoned cart count, an upper bound on the next run's messages."""
    return abandoned_carts(tables, now, settings).selectExpr("count(*) AS pending")


def contactable_audience(
    tables: ShopTables, now: datetime, settings: Settings
) -> DataFrame:
    """Return a stricter audience: one non-empty cart per email address, opted-in accounts only."""
    tables = prefilter_cart_tables(tables, now, settings)
    contactable_customers = (
        tables.shop_customer.filter("active AND optin")
        .withColumn("address", normalize_address("email"))
        .filter(is_valid_email(F.col("address")))
    )
    open_carts = filter_open_carts(
        tables.cart.select("id_cart", "id_customer", "date_upd"), tables
    )
    non_empty_carts = carts_non_empty(open_carts, tables.cart_product, tables.product)
    carts_with_address = cart_customers(
        non_empty_carts, contactable_customers, ["address"]
    )
    return last_per_key(carts_with_address, ["address"], CART_PRIORITY).drop("date_upd")


def _select_best_open_carts(candidates: ShopTables, settings: Settings) -> DataFrame:
    """Select the latest open cart per customer id, before the customer join.

    Deduplicating first reduces hot keys (shared accounts, the guest id) to one row in later joins.
    """
    open_carts = filter_open_carts(candidates.cart.drop("date_add"), candidates)
    return one_cart_per_customer(open_carts, settings.scopes).drop("date_upd")
