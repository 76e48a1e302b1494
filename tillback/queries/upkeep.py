"""Maintenance queries that load, merge, audit and compact the shop's tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillback.functions.times import start_of_day
from tillback.operators import audits, identity
from tillback.plans import send_log, snapshot
from tillback.queries import fragments
from tillback.queries.defaults import NOW
from tillback.settings import REPORT_DAYS
from tillback.sources.csv_export import write_csv
from tillback.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from tillback.sources.scratch import new_scratch_path
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables, scan_table


def shop_tables_load(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Validate the shop's tables, store them as one snapshot, and profile each stored column."""
    store = Store.scratch(spark, "snapshot")
    snapshot.load_export(store, folder, prefix)
    return store.read(snapshot.PROFILE)


SHOP_TABLES_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table in SNAPSHOT_TABLES
    for column in SCHEMAS[table].columns
)


def customer_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip customers through CSV losslessly, quarantining those without a valid email."""
    export_path = new_scratch_path(spark, "csv")
    store = Store.scratch(spark, "customers")
    write_csv(scan_table(spark, folder, "shop_customer"), export_path)
    snapshot.ingest_customer_export(store, export_path)
    accepted_df = store.read("shop_customer").selectExpr("*", "'accepted' AS status")
    return accepted_df.unionByName(store.read(snapshot.CUSTOMER_QUARANTINE))


CUSTOMER_EXPORT_INGEST_SQL = f"""
SELECT *, CASE
    WHEN email IS NULL OR trim(email, ' ') = '' THEN 'no_email'
    WHEN {fragments.is_mailable_sql("trim(email, ' ')")} THEN 'accepted'
    ELSE 'bad_email' END AS status
FROM shop_customer
"""


def cart_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the exported cart table and return the stored result."""
    tables = ShopTables.from_folder(spark, folder)
    store = Store.scratch(spark, "carts")
    snapshot.merge_cart_feed(store, tables.cart, tables.cart_event)
    return store.read("cart")


CART_SNAPSHOT_MERGE_SQL = """
WITH newest AS (
    SELECT id_cart, id_customer, id_lang, id_shop, date_add, ts AS date_upd FROM cart_event
    WHERE kind = 'update' AND id_cart IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY ts DESC, id_event DESC) = 1),
changed AS (
    SELECT n.*, if(c.id_cart IS NULL, 'inserted', 'updated') AS outcome
    FROM newest n LEFT JOIN cart c ON c.id_cart = n.id_cart
    WHERE c.date_upd IS NULL OR n.date_upd > c.date_upd)
SELECT * FROM changed
UNION ALL SELECT *, 'kept' FROM cart WHERE id_cart NOT IN (SELECT id_cart FROM changed)
"""


def send_log_compact(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Archive log rows older than the report window and return the mailed carts table."""
    store = Store.scratch(spark, "log")
    send_log.append_external_log(
        store, scan_table(spark, folder, "log_email"), "import"
    )
    send_log.compact_log(store, start_of_day(now, -REPORT_DAYS).date())
    return store.read(send_log.MAILED_CARTS_TABLE)


SEND_LOG_COMPACT_SQL = f"""
SELECT id_cart, min(date_add) AS first_sent, max(date_add) AS last_sent,
       count(*) FILTER (NOT {fragments.IN_REPORT_WINDOW}) AS archived_rows,
       count(*) FILTER ({fragments.IN_REPORT_WINDOW}) AS live_rows
FROM log_email WHERE id_email_type = 1 AND id_cart IS NOT NULL GROUP BY id_cart
"""


def shop_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and dangling foreign keys in the shop's tables, for review before a run."""
    return audits.shop_reference_audit(ShopTables.from_folder(spark, folder))


SHOP_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(id) AS null_rows, count(*) FILTER (id = 0) AS zero_rows,
        count(*) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_ids
        FROM (SELECT {column} AS id, {column} <> 0 AND {column} NOT IN (
            SELECT {column} FROM {audits.KEY_OWNERS[column]}) AS lost FROM {table})"""
    for table, columns in audits.FOREIGN_KEYS.items()
    for column in columns
)


def send_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages sent twice, sent after the order, or logged for the wrong cart or customer."""
    return audits.send_log_audit(ShopTables.from_folder(spark, folder))


SEND_LOG_AUDIT_SQL = """
WITH sent AS (
    SELECT *, first(id_log_email) OVER (PARTITION BY id_cart ORDER BY date_add, id_log_email)
        AS first_id
    FROM log_email WHERE id_email_type = 1)
SELECT id_log_email, 'repeat' AS finding, first_id AS other_id FROM sent
WHERE id_cart IS NOT NULL AND first_id <> id_log_email
UNION ALL
SELECT id_log_email, 'after_order', min(id_order) FROM sent l JOIN shop_order o USING (id_cart)
WHERE o.date_add < l.date_add GROUP BY id_log_email
UNION ALL
SELECT id_log_email, 'no_cart', NULL FROM sent ANTI JOIN cart USING (id_cart)
UNION ALL
SELECT id_log_email, 'other_customer', c.id_customer FROM sent l JOIN cart c USING (id_cart)
WHERE l.id_customer <> c.id_customer
"""


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts by person or household to avoid sending a voucher to each account."""
    tables = ShopTables.from_folder(spark, folder)
    return identity.customer_identity_clusters(tables.shop_customer, tables.cart_event)


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE marks AS MATERIALIZED (
    SELECT id_customer, {fragments.normalize_address_sql("email")} AS mark FROM shop_customer
    WHERE regexp_full_match(trim(email, ' '), '[^@]+@[^@]+')
    UNION
    SELECT id_customer, id_cart::VARCHAR FROM cart_event JOIN shop_customer USING (id_customer)),
links AS MATERIALIZED (
    SELECT DISTINCT a.id_customer AS one, b.id_customer AS other
    FROM marks a JOIN marks b USING (mark) WHERE a.id_customer <> 0 AND b.id_customer <> 0),
reach(id_customer, member) AS (
    SELECT id_customer, id_customer FROM shop_customer
    UNION SELECT id_customer, other FROM reach JOIN links ON one = member)
SELECT id_customer, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
