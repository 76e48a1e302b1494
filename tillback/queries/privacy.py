"""Queries for customer data access and erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.operators.relational import flag_matches, union_all
from tillback.plans import privacy
from tillback.plans.send_log import SUPPRESSED_CARTS_TABLE, log_append
from tillback.queries.fragments import normalize_address_sql
from tillback.sources.files import Folder
from tillback.sources.scratch import new_scratch_path, get_shared_folder
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables

_ERASABLE = ("shop_customer", "mail_outbox", "mail_delivery")


def customer_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all records for customers with an access request to JSON, and return them."""
    tables = ShopTables.from_folder(spark, folder)
    return privacy.export_customer_data(tables, new_scratch_path(spark, "access"))


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Apply erasure requests and summarize the personal data remaining in each row.

    Customers, messages and delivery reports are first staged in a temporary folder, which is
    deleted once the erased store has been fully written.
    """
    tables = ShopTables.from_folder(spark, folder)
    store = Store.scratch(spark, "erased")
    with Folder(spark, get_shared_folder(spark)).temporary("tillback-unerased") as root:
        staging_store = Store(spark, root)
        draft = staging_store.draft()
        draft.replace("shop_customer", tables.shop_customer)
        draft.replace("mail_outbox", tables.mail_outbox)
        draft.replace("mail_delivery", tables.mail_delivery.distinct())
        log_append(draft, tables.log_email, "import")
        draft.commit()
        privacy.erase_customers(store, tables, staging_store.latest())

    def summarize_pii(table_name: str) -> DataFrame:
        pii_spec = privacy.PII_TABLES[table_name]
        return store.read(table_name).select(
            F.lit(table_name).alias("table_name"),
            F.col(pii_spec.row_id).alias("row_id"),
            F.col(pii_spec.address).alias("address"),
            F.length(F.concat_ws("", *pii_spec.columns))
            .cast("bigint")
            .alias("personal_chars"),
        )

    erased_df = store.read(privacy.ERASED_ROWS_TABLE)
    suppressed_df = store.read(SUPPRESSED_CARTS_TABLE)
    outcome_expr = "if(erased, 'erased', 'kept') AS outcome"
    return (
        flag_matches(union_all(map(summarize_pii, _ERASABLE)), erased_df, "erased")
        .selectExpr("table_name", "row_id", outcome_expr, "address", "personal_chars")
        .union(
            suppressed_df.selectExpr("'cart'", "id_cart", "'suppressed'", "NULL", "0L")
        )
    )


CUSTOMER_ERASURE_SQL = f"""
WITH asking AS (SELECT id_customer FROM privacy_request WHERE kind = 'erase' AND id_customer > 0),
held AS (
    SELECT 'shop_customer' AS table_name, id_customer AS row_id, id_customer, NULL AS message,
           email AS address, concat(firstname, lastname, email) AS texts FROM shop_customer
    UNION ALL SELECT 'mail_outbox', id_log_email, id_customer, NULL, to_email,
           concat(to_email, to_name, subject, body_txt, body_html) FROM mail_outbox
    UNION ALL SELECT DISTINCT 'mail_delivery', id_report, NULL, id_log_email, recipient,
           concat(recipient, reply) FROM mail_delivery),
addresses AS (
    SELECT {normalize_address_sql("address")} FROM held SEMI JOIN asking USING (id_customer)
    WHERE regexp_full_match(trim(address, ' '), '[^@]+@[^@]+')),
direct AS (
    SELECT *, coalesce(id_customer IN (FROM asking)
                       OR {normalize_address_sql("address")} IN (FROM addresses), false) AS theirs
    FROM held),
judged AS (
    SELECT *, theirs OR coalesce(message IN (
        SELECT row_id FROM direct WHERE theirs AND table_name = 'mail_outbox'), false) AS erased
    FROM direct)
SELECT table_name, row_id, if(erased, 'erased', 'kept') AS outcome,
       if(erased, NULL, address) AS address, if(erased, 0, length(texts)) AS personal_chars
FROM judged
UNION ALL SELECT 'cart', id_cart, 'suppressed', NULL, 0 FROM cart WHERE id_customer IN (
    FROM asking UNION SELECT row_id FROM judged WHERE erased AND table_name = 'shop_customer')
"""
