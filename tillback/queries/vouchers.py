"""Queries that issue, persist, validate and purge vouchers."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.functions.rules import is_campaign_voucher, null_as_false
from tillback.functions.times import timestamp_ntz_lit
from tillback.operators import audience, numbering, voucher_checks, vouchers
from tillback.plans import voucher_table
from tillback.queries.defaults import (
    NOW,
    BASE_SETTINGS,
    TEN_PERCENT_SCOPE,
    THREE_SCOPE_SETTINGS,
    TRIAL_SECRET,
)
from tillback.queries.fragments import (
    MAX_LOG_ID,
    MAX_VOUCHER_ID,
    HAS_KNOWN_CUSTOMER,
    IS_MAILED,
    NOW_SQL,
    IS_ORDERED,
)
from tillback.settings import Settings
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables, scan_table

_EXPIRED = f"coalesce(date_to < {NOW_SQL} AND starts_with(code, 'FLW-1-'), false)"

# A cart's voucher code under TRIAL_SECRET, unless a collision forces it to be regenerated.
FIRST_CODE = f"""'FLW-1-' || right(to_base(
    ('0x' || left(sha256('{TRIAL_SECRET}:1:' || id_cart), 15))::BIGINT, 36, 10), 10)"""


def voucher_rows(
    spark: SparkSession, folder: str, now: datetime = NOW, secret: str = TRIAL_SECRET
) -> DataFrame:
    """Issue a single-use voucher (new ID and code) for each unordered cart of a known customer."""
    tables = ShopTables.from_folder(spark, folder)
    unordered_carts_df = audience.carts_without_order(tables.cart, tables.shop_order)
    customer_carts_df = audience.cart_customers(
        unordered_carts_df, tables.shop_customer, columns=()
    )
    settings = Settings(
        scopes=(replace(TEN_PERCENT_SCOPE, shop_ids=None),), secret=secret
    )
    return vouchers.issue_vouchers(customer_carts_df, tables, now, settings)


VOUCHER_ROWS_SQL = f"""
SELECT id_cart, {MAX_VOUCHER_ID} + row_number() OVER (ORDER BY id_cart) AS id_cart_rule,
       id_customer, {FIRST_CODE} AS code, 10::DECIMAL(5, 2) AS reduction_percent,
       {NOW_SQL} AS date_from, ({NOW_SQL}::DATE + 10)::TIMESTAMP AS date_to,
       1 AS quantity, 1 AS quantity_per_user, true AS cart_rule_restriction,
       0::DECIMAL(17, 2) AS minimum_amount, true AS active
FROM cart c WHERE {HAS_KNOWN_CUSTOMER} AND NOT {IS_ORDERED}
"""


def voucher_code(
    spark: SparkSession, folder: str, secret: str = TRIAL_SECRET
) -> DataFrame:
    """Generate a voucher code for each cart that is unique across new and existing codes."""
    tables = ShopTables.from_folder(spark, folder)
    return vouchers.assign_unique_codes(
        tables.cart.select("id_cart"), tables.cart_rule, secret
    )


VOUCHER_CODE_SQL = f"SELECT id_cart, {FIRST_CODE} AS code FROM cart"


def voucher_validity(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = THREE_SCOPE_SETTINGS,
) -> DataFrame:
    """Return the discount and validity period that each cart's scope would offer at ``now``."""
    offers_df = vouchers.with_offer(scan_table(spark, folder, "cart"), settings.scopes)
    validity_df = vouchers.voucher_validity(
        offers_df.filter("valid_days > 0"), now, F.col("valid_days")
    )
    return validity_df.select("id_cart", "reduction_percent", "date_from", "date_to")


VOUCHER_VALIDITY_SQL = f"""
SELECT id_cart, if(id_shop = 4, 15, 10)::DECIMAL(5, 2) AS reduction_percent, {NOW_SQL} AS date_from,
       ({NOW_SQL}::DATE + if(id_shop = 4, 7, 10))::TIMESTAMP AS date_to
FROM cart WHERE id_shop IN (1, 2, 4)
"""


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive log and voucher IDs to unmailed carts, above all previously used IDs."""
    tables = ShopTables.from_folder(spark, folder)
    unmailed_df = audience.carts_not_reminded(
        tables.cart.select("id_cart"), tables.log_email
    )
    id_sources = {
        "id_log_email": [tables.log_email],
        "id_cart_rule": vouchers.voucher_id_sources(tables),
    }
    return numbering.assign_ids(unmailed_df, id_sources)


ASSIGN_IDS_SQL = f"""
SELECT id_cart, {MAX_LOG_ID} + row_number() OVER (ORDER BY id_cart) AS id_log_email,
       {MAX_VOUCHER_ID} + row_number() OVER (ORDER BY id_cart) AS id_cart_rule
FROM cart c WHERE NOT {IS_MAILED}
"""


def voucher_names(
    spark: SparkSession, folder: str, description: str = BASE_SETTINGS.voucher_name
) -> DataFrame:
    """Return the display name of each campaign voucher in every active language."""
    tables = ShopTables.from_folder(spark, folder)
    campaign_vouchers_df = tables.cart_rule.filter(is_campaign_voucher())
    return vouchers.voucher_names(
        campaign_vouchers_df, tables.shop_language, description
    )


VOUCHER_NAMES_SQL = """
SELECT id_cart_rule, unnest((SELECT list(id_lang) FROM shop_language WHERE active)) AS id_lang,
       'A little off your basket' AS name
FROM cart_rule WHERE starts_with(code, 'FLW-1-')
"""


def voucher_append(
    spark: SparkSession, folder: str, new_from: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Seed the table with vouchers before ``new_from``, append the rest and return their status."""
    exported_df = scan_table(spark, folder, "cart_rule")
    is_new = null_as_false(F.col("date_from") >= timestamp_ntz_lit(new_from))
    store = Store.scratch(spark, "vouchers")
    seed_txn = store.draft()
    seed_txn.append(voucher_table.VOUCHERS_TABLE, exported_df.filter(~is_new))
    seed_txn.commit()

    voucher_table.voucher_append(store, exported_df.filter(is_new))
    saved_df = (
        store.read(voucher_table.VOUCHERS_TABLE)
        .filter(is_new)
        .withColumn("status", F.lit("saved"))
    )
    status_df = saved_df.unionByName(store.read(voucher_table.QUARANTINE_TABLE))
    return status_df.select("id_cart_rule", "code", "status")


VOUCHER_APPEND_SQL = """
WITH vouchers AS (SELECT *, coalesce(date_from >= DATE '2024-01-01', false) AS new FROM cart_rule)
SELECT id_cart_rule, code, CASE
    WHEN code IS NULL OR code = '' THEN 'no_code'
    WHEN EXISTS (SELECT 1 FROM vouchers w WHERE w.code = v.code
                 AND (NOT w.new OR w.id_cart_rule < v.id_cart_rule)) THEN 'duplicate_code'
    WHEN reduction_percent IS NULL OR reduction_percent <= 0 OR reduction_percent > 100
        THEN 'bad_percent'
    WHEN date_to IS NULL OR date_to <= date_from THEN 'bad_validity'
    ELSE 'saved' END AS status
FROM vouchers v WHERE new
"""


def vouchers_expired(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return the vouchers that a purge would delete, without deleting them."""
    return vouchers.vouchers_expired(scan_table(spark, folder, "cart_rule"), now)


VOUCHERS_EXPIRED_SQL = f"SELECT * FROM cart_rule WHERE {_EXPIRED}"


def voucher_purge(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Delete the campaign's expired vouchers and return the resulting voucher table."""
    store = Store.scratch(spark, "purge")
    voucher_table.purge_vouchers(store, scan_table(spark, folder, "cart_rule"), now)
    return store.read(voucher_table.VOUCHERS_TABLE)


VOUCHER_PURGE_SQL = f"SELECT * FROM cart_rule WHERE NOT {_EXPIRED}"


def voucher_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each campaign voucher with the send log rows that reference it."""
    tables = ShopTables.from_folder(spark, folder)
    return voucher_checks.voucher_log_reconcile(tables.cart_rule, tables.log_email)


VOUCHER_LOG_RECONCILE_SQL = """
WITH logged AS (SELECT * FROM log_email WHERE id_email_type = 1 AND id_cart_rule > 0),
ids AS (
    SELECT id_cart_rule FROM logged
    UNION SELECT id_cart_rule FROM cart_rule WHERE starts_with(code, 'FLW-1-'))
SELECT i.id_cart_rule, count(l.id_log_email) AS log_rows, CASE
    WHEN count(l.id_log_email) = 0 THEN 'unlogged'
    WHEN count(v.id_cart_rule) = 0 THEN 'deleted'
    WHEN bool_or(v.code IS NULL OR NOT starts_with(v.code, 'FLW-1-')) THEN 'other_code'
    WHEN bool_or(v.id_customer <> l.id_customer) THEN 'other_customer'
    ELSE 'matched' END AS status
FROM ids i LEFT JOIN logged l ON l.id_cart_rule = i.id_cart_rule
LEFT JOIN cart_rule v ON v.id_cart_rule = i.id_cart_rule
GROUP BY i.id_cart_rule
"""


def voucher_misuse(spark: SparkSession, folder: str) -> DataFrame:
    """Find vouchers redeemed too often, by another customer, or outside their validity period."""
    return voucher_checks.voucher_misuse(ShopTables.from_folder(spark, folder))


VOUCHER_MISUSE_SQL = """
SELECT id_cart_rule, count(*) AS uses,
       if(count(*) > quantity, count(*) - quantity, 0) AS excess_uses,
       count(*) FILTER (v.id_customer <> 0 AND o.id_customer <> v.id_customer) AS foreign_uses,
       count(*) FILTER (o.date_add < date_from OR o.date_add > date_to) AS untimely_uses
FROM cart_rule v JOIN (SELECT DISTINCT id_order, id_cart_rule FROM order_cart_rule)
    USING (id_cart_rule)
JOIN shop_order o USING (id_order)
WHERE id_cart_rule > 0 AND o.valid
GROUP BY id_cart_rule, quantity
HAVING excess_uses > 0 OR foreign_uses > 0 OR untimely_uses > 0
"""


def voucher_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find vouchers that share a normalized code; a customer can redeem only one of them."""
    return voucher_checks.voucher_code_collisions(
        scan_table(spark, folder, "cart_rule")
    )


VOUCHER_CODE_COLLISIONS_SQL = """
SELECT id_cart_rule, code_key, count(*) OVER (PARTITION BY code_key) AS vouchers,
       min(id_cart_rule) OVER (PARTITION BY code_key) AS first_id,
       count(*) OVER (PARTITION BY code) > 1 AS same_text
FROM (SELECT *, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code_key FROM cart_rule)
WHERE code_key <> ''
QUALIFY vouchers > 1
"""


def vouchers_outstanding_daily(
    spark: SparkSession,
    folder: str,
    first_check: datetime = datetime(2023, 12, 1, 12),
    days: int = 77,
) -> DataFrame:
    """Count redeemable campaign vouchers and their holders each day (at noon by default)."""
    tables = ShopTables.from_folder(spark, folder)
    return voucher_checks.vouchers_outstanding_daily(tables, first_check, days)


VOUCHERS_OUTSTANDING_DAILY_SQL = """
WITH checks AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2023-12-01 12:00', TIMESTAMP '2024-02-15 12:00', INTERVAL 1 DAY)) AS noon),
open AS (
    SELECT * FROM checks JOIN cart_rule v ON noon BETWEEN date_from AND date_to
    WHERE starts_with(code, 'FLW-1-') AND active AND NOT EXISTS (
        SELECT 1 FROM order_cart_rule r JOIN shop_order o USING (id_order)
        WHERE r.id_cart_rule = v.id_cart_rule AND o.valid AND o.date_add <= noon))
SELECT noon::DATE AS date_stat, count(id_cart_rule) AS vouchers,
       count(DISTINCT id_customer) FILTER (id_customer > 0) AS holders
FROM checks LEFT JOIN open USING (noon) GROUP BY ALL
"""
