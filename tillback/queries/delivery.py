"""Email delivery reconciliation and blocklist queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillback.plans import delivery
from tillback.queries.fragments import normalize_address_sql
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables


def outbox_delivery_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's delivery outcome based on the mailer's reports.

    The send log records a message as sent whether or not it was delivered.
    """
    store = Store.scratch(spark, "delivery")
    delivery.reconcile_deliveries(store, ShopTables.from_folder(spark, folder))
    return store.read(delivery.DELIVERY_OUTCOMES_TABLE)


OUTBOX_DELIVERY_RECONCILE_SQL = """
WITH usable AS (
    SELECT DISTINCT * FROM mail_delivery WHERE id_log_email > 0 AND ts IS NOT NULL
    AND status IN ('delivered', 'bounced', 'deferred', 'complained')),
deciding AS (
    SELECT * FROM usable WHERE status IN ('delivered', 'bounced')
    QUALIFY row_number() OVER (PARTITION BY id_log_email ORDER BY ts DESC, id_report DESC) = 1),
ids AS (
    SELECT id_log_email AS id FROM mail_outbox UNION SELECT id_log_email FROM log_email
    UNION SELECT id_log_email FROM usable)
SELECT id AS id_log_email, id IN (SELECT id_log_email FROM log_email) AS logged,
       (SELECT count(*) FROM usable WHERE id_log_email = id) AS reports,
       CASE WHEN o.id_log_email IS NULL THEN 'no_message'
            WHEN id NOT IN (SELECT id_log_email FROM usable) THEN 'unreported'
            ELSE coalesce(status, 'unsettled') END AS outcome,
       ts AS settled_at, reply_code, date_sub('second', o.date_add, ts) AS delay_seconds
FROM ids LEFT JOIN mail_outbox o ON o.id_log_email = id LEFT JOIN deciding d ON d.id_log_email = id
"""


def address_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the addresses blocked for complaints, hard bounces or repeated bounces."""
    store = Store.scratch(spark, "blocklist")
    delivery.refresh_blocklist(store, ShopTables.from_folder(spark, folder))
    return store.read(delivery.BLOCKLIST_TABLE)


ADDRESS_BLOCKLIST_SQL = f"""
WITH dated AS (
    SELECT DISTINCT *, {normalize_address_sql("recipient")} AS address FROM mail_delivery
    WHERE ts IS NOT NULL AND trim(recipient, ' ') <> ''),
open AS (
    SELECT * FROM dated b WHERE status = 'bounced' AND NOT EXISTS (
        SELECT 1 FROM dated WHERE address = b.address AND status = 'delivered' AND ts >= b.ts)),
findings AS (
    SELECT address, 'complaint' AS reason, count(*) AS reports, min(ts) AS first_ts FROM dated
    WHERE status = 'complained' GROUP BY address
    UNION ALL SELECT address, 'hard_bounce', count(*), min(ts) FROM open
    WHERE reply_code BETWEEN 500 AND 599 GROUP BY address
    UNION ALL SELECT address, 'repeated_bounce', count(*), min(ts) FROM open
    GROUP BY address HAVING count(DISTINCT id_log_email) FILTER (id_log_email > 0) >= 3)
SELECT *, (SELECT count(*) FROM shop_customer WHERE {normalize_address_sql("email")} = address) AS accounts
FROM findings QUALIFY row_number() OVER (PARTITION BY address ORDER BY reason) = 1
"""
