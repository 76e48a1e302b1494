"""Audience selection and exclusion queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillback.operators import audience, audience_analysis, carts, send_log
from tillback.queries import fragments
from tillback.queries.defaults import MAIN_SHOPS, NOW, BASE_SETTINGS
from tillback.queries.fragments import (
    ORDER_BY_CART_PRIORITY,
    IS_NON_EMPTY,
    IS_IDLE,
    HAS_KNOWN_CUSTOMER,
    IS_MAILED,
    NOW_SQL,
    IS_ORDERED,
    SELECTED_CARTS,
    is_eligible_sql,
)
from tillback.settings import Settings
from tillback.sources.tables import ShopTables, scan_table


def abandoned_carts(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Return each customer's latest eligible cart: recent, idle, not ordered and not yet mailed."""
    return audience.abandoned_carts(
        ShopTables.from_folder(spark, folder), now, settings
    )


ABANDONED_CARTS_SQL = f"""
SELECT id_cart, id_lang, id_customer, id_shop, firstname, lastname, email
FROM {SELECTED_CARTS} JOIN shop_customer USING (id_customer)
"""


def pending_count(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Return an upper bound on the number of messages in the next run, without writing anything."""
    return audience.pending_count(ShopTables.from_folder(spark, folder), now, settings)


PENDING_COUNT_SQL = f"SELECT count(DISTINCT id_customer) AS pending FROM cart c WHERE {is_eligible_sql()}"


def contactable_audience(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Return the opted-in audience, excluding empty carts and deduplicated by email address."""
    recipients = audience.contactable_audience(
        ShopTables.from_folder(spark, folder), now, settings
    )
    return recipients.select("address", "id_cart", "id_customer")


CONTACTABLE_AUDIENCE_SQL = f"""
SELECT address, id_cart, id_customer
FROM (SELECT * FROM cart c WHERE {is_eligible_sql()} AND {IS_NON_EMPTY})
JOIN (SELECT *, {fragments.normalize_address_sql("email")} AS address FROM shop_customer)
    USING (id_customer)
WHERE active AND optin AND {fragments.is_mailable_sql("address")}
QUALIFY row_number() OVER (PARTITION BY address {ORDER_BY_CART_PRIORITY}) = 1
"""


def cart_exclusion_reasons(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Label each cart with whether the next run mails it or, if not, the rule that excludes it."""
    tables = ShopTables.from_folder(spark, folder)
    return audience_analysis.cart_exclusion_reasons(tables, now, settings)


CART_EXCLUSION_REASONS_SQL = f"""
WITH picks AS (SELECT id_customer, id_cart AS pick, {IS_NON_EMPTY} AS filled FROM {SELECTED_CARTS} c),
judged AS (
    SELECT id_cart, pick, filled, CASE
        WHEN date_add IS NULL OR date_add < {NOW_SQL}::DATE - 7 THEN 'too_old'
        WHEN NOT {IS_IDLE} THEN 'not_idle'
        WHEN id_shop IS NULL OR id_shop NOT IN (1, 2) THEN 'out_of_scope'
        WHEN {IS_ORDERED} THEN 'ordered'
        WHEN {IS_MAILED} THEN 'already_mailed'
        WHEN NOT {HAS_KNOWN_CUSTOMER} THEN 'no_customer'
        WHEN id_cart <> pick THEN 'not_picked'
        WHEN NOT filled THEN 'empty'
        ELSE 'message' END AS outcome
    FROM cart c LEFT JOIN picks USING (id_customer))
SELECT id_cart, outcome, if(outcome = 'not_picked', pick, NULL) AS picked_cart,
       outcome = 'not_picked' AND NOT filled AS hidden_by_empty
FROM judged
"""


def audience_window_sweep(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Return the audience size for 25 combinations of lookback window and idle time."""
    tables = ShopTables.from_folder(spark, folder)
    return audience_analysis.audience_window_sweep(tables, now, settings)


AUDIENCE_WINDOW_SWEEP_SQL = f"""
WITH grid AS (
    SELECT lookback_days, unnest([1, 4, 12, 24, 48]) AS idle_hours
    FROM (SELECT unnest([1, 3, 7, 14, 30]) AS lookback_days)),
waiting AS (SELECT *, {IS_NON_EMPTY} AS filled FROM cart c WHERE {is_eligible_sql(days="30", hours="1")}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lookback_days, idle_hours, id_customer {ORDER_BY_CART_PRIORITY}) AS place
    FROM grid LEFT JOIN waiting ON date_add >= {NOW_SQL}::DATE - lookback_days
        AND date_upd <= {NOW_SQL} - to_hours(idle_hours))
SELECT lookback_days, idle_hours, count(id_cart) AS carts, count(DISTINCT id_customer) AS pending,
       count(*) FILTER (place = 1 AND filled) AS messages
FROM ranked GROUP BY ALL
"""


def backlog_drain(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Simulate repeated runs and return the run that mails each eligible cart, or null if none."""
    return audience_analysis.backlog_drain(
        ShopTables.from_folder(spark, folder), now, settings
    )


BACKLOG_DRAIN_SQL = f"""
WITH queue AS (
    SELECT id_cart, id_customer, {IS_NON_EMPTY} AS filled,
           row_number() OVER (PARTITION BY id_customer {ORDER_BY_CART_PRIORITY}) AS place
    FROM cart c WHERE {is_eligible_sql()}),
blockers AS (
    SELECT id_customer, min(place) AS stop, arg_min(id_cart, place) AS blocker
    FROM queue WHERE NOT filled GROUP BY ALL)
SELECT id_cart, id_customer, if(place >= stop, NULL, place) AS run_no,
       if(place >= stop, blocker, NULL) AS blocked_by
FROM queue LEFT JOIN blockers USING (id_customer)
"""


def audience_backfill(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Rebuild the audience as of 06:00 on each day of the month to date from the change feed."""
    first_run = datetime(now.year, now.month, 1, 6)
    tables = ShopTables.from_folder(spark, folder)
    return audience_analysis.audience_backfill(tables, first_run, now.day, settings)


AUDIENCE_BACKFILL_SQL = f"""
WITH runs AS (SELECT TIMESTAMP '2024-01-01 06:00' + to_days(range::INT) AS run_at FROM range(31)),
states AS (
    SELECT * FROM runs JOIN cart_event ON ts <= run_at
    WHERE kind = 'update' AND id_cart IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, id_cart ORDER BY ts DESC, id_event DESC) = 1)
SELECT run_at, id_customer, first(id_cart ORDER BY ts DESC, id_cart DESC) AS id_cart,
       count(*) AS carts
FROM states c
WHERE id_shop IN (1, 2) AND date_add >= run_at::DATE - 7 AND ts <= run_at - INTERVAL 4 HOUR
  AND {HAS_KNOWN_CUSTOMER}
  AND NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.id_cart = c.id_cart AND o.date_add <= run_at)
  AND NOT EXISTS (SELECT 1 FROM log_email l
                  WHERE l.id_cart = c.id_cart AND l.id_email_type = 1 AND l.date_add < run_at)
GROUP BY run_at, id_customer
"""


def carts_recent(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return carts within the lookback window, i.e. created since midnight seven days ago."""
    return audience.filter_recent_carts(scan_table(spark, folder, "cart"), now)


CARTS_RECENT_SQL = f"SELECT * FROM cart WHERE date_add >= {NOW_SQL}::DATE - 7"


def carts_idle(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return carts that have not been updated for at least four hours."""
    return audience.carts_idle(scan_table(spark, folder, "cart"), now)


CARTS_IDLE_SQL = f"SELECT * FROM cart c WHERE {IS_IDLE}"


def shop_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return carts from the shops in the campaign's scope."""
    return audience.shop_scope(scan_table(spark, folder, "cart"), MAIN_SHOPS)


SHOP_SCOPE_SQL = "SELECT * FROM cart WHERE id_shop IN (1, 2)"


def carts_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return carts with no matching order, whether valid or invalid."""
    tables = ShopTables.from_folder(spark, folder)
    return audience.carts_without_order(tables.cart, tables.shop_order)


CARTS_WITHOUT_ORDER_SQL = f"SELECT * FROM cart c WHERE NOT {IS_ORDERED}"


def reminded_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cart ID of every message that the campaign has sent."""
    return send_log.reminded_carts(scan_table(spark, folder, "log_email"))


REMINDED_CARTS_SQL = "SELECT id_cart FROM log_email WHERE id_email_type = 1"


def carts_not_reminded(spark: SparkSession, folder: str) -> DataFrame:
    """Return carts that the campaign has never mailed."""
    tables = ShopTables.from_folder(spark, folder)
    return audience.carts_not_reminded(tables.cart, tables.log_email)


CARTS_NOT_REMINDED_SQL = f"SELECT * FROM cart c WHERE NOT {IS_MAILED}"


def cart_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return carts of known customers, joined with the customer's name and email address."""
    tables = ShopTables.from_folder(spark, folder)
    return audience.cart_customers(tables.cart, tables.shop_customer)


CART_CUSTOMERS_SQL = """
SELECT id_customer, id_cart, id_lang, id_shop, date_add, date_upd, firstname, lastname, email
FROM cart JOIN shop_customer USING (id_customer)
"""


def recipient_columns(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Return the recipient columns of every eligible cart, before deduplication by customer."""
    tables = ShopTables.from_folder(spark, folder)
    return audience.recipient_columns(audience.eligible_carts(tables, now, settings))


RECIPIENT_COLUMNS_SQL = f"""
SELECT id_cart, id_lang, id_customer, id_shop, firstname, lastname, email
FROM (SELECT * FROM cart c WHERE {is_eligible_sql()}) JOIN shop_customer USING (id_customer)
"""


def one_cart_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently updated cart for each customer ID."""
    return audience.one_cart_per_customer(scan_table(spark, folder, "cart"))


ONE_CART_PER_CUSTOMER_SQL = f"""
SELECT id_customer, date_upd, id_cart, id_lang, id_shop, date_add FROM cart
QUALIFY row_number() OVER (PARTITION BY id_customer {ORDER_BY_CART_PRIORITY}) = 1
"""


def carts_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Return carts containing at least one product that still exists."""
    tables = ShopTables.from_folder(spark, folder)
    return carts.carts_non_empty(tables.cart, tables.cart_product, tables.product)


CARTS_NON_EMPTY_SQL = f"SELECT * FROM cart c WHERE {IS_NON_EMPTY}"
