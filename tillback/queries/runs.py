"""Queries that run the campaign end to end in a new store and return the stored results."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.functions.codes import CODE_LENGTH
from tillback.operators import send_log
from tillback.operators.audience import select_recipients
from tillback.operators.numbering import assign_ids
from tillback.operators.relational import flag_matches, union_all
from tillback.plans import daily_run as plan
from tillback.plans.daily_run import OUTBOX_TABLE
from tillback.plans.run_export import export_run
from tillback.plans.send_log import LOG_TABLE
from tillback.plans.voucher_table import ISSUED_TABLE, VOUCHERS_TABLE
from tillback.queries.defaults import (
    NOW,
    BASE_SETTINGS,
    SHORT_VALIDITY_SETTINGS,
    THREE_SCOPE_SETTINGS,
    PURGE_SETTINGS,
    VOUCHER_SETTINGS,
)
from tillback.queries.fragments import (
    ORDER_BY_CART_PRIORITY,
    IS_NON_EMPTY,
    MAX_LOG_ID,
    MAX_VOUCHER_ID,
    NON_EMPTY_SELECTED_CARTS,
    NOW_SQL,
    is_eligible_sql,
)
from tillback.queries.messages import (
    COMMON_VALUES,
    ESCAPED_PRODUCTS,
    PRODUCT_TABLE,
    escape_html_sql,
    render_template_sql,
    template_join_sql,
)
from tillback.queries.vouchers import FIRST_CODE, VOUCHERS_EXPIRED_SQL
from tillback.settings import Settings
from tillback.sources.scratch import new_scratch_path
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables


class RunInterrupted(Exception):
    """Raised deliberately to interrupt a run between steps."""


def make_interrupt_hook(last_step: str) -> Callable[[str], None]:
    """Return an ``after_step`` hook that interrupts a run after ``last_step``, to test restarts."""

    def hook(step: str) -> None:
        if step == last_step:
            raise RunInterrupted(f"stopped after the {step} step")

    return hook


def _run_in_scratch_store(
    spark: SparkSession, folder: str, now: datetime, settings: Settings
) -> Store:
    store = Store.scratch(spark, "run")
    plan.daily_run(
        ShopTables.from_folder(spark, folder), store, _run_id(now), now, settings
    )
    return store


def _run_id(now: datetime) -> str:
    return now.date().isoformat()


def _messages_sql(variant: str, values: dict[str, str]) -> str:
    html_values = {name: escape_html_sql(value) for name, value in values.items()}
    return f"""(
    WITH picks AS (
        SELECT *, row_number() OVER (ORDER BY id_cart) AS place, {FIRST_CODE} AS code
        FROM {NON_EMPTY_SELECTED_CARTS} LEFT JOIN shop USING (id_shop)),
    blocks AS (
        SELECT id_cart, {PRODUCT_TABLE} AS block
        FROM picks JOIN cart_product USING (id_cart) JOIN {ESCAPED_PRODUCTS} USING (id_product)
        GROUP BY id_cart),
    chosen AS (
        SELECT picks.*, block, firstname, lastname, email,
               coalesce(own.subject, spare.subject) AS subject,
               coalesce(own.body_txt, spare.body_txt) AS txt,
               coalesce(own.body_html, spare.body_html) AS html
        FROM picks JOIN blocks USING (id_cart) JOIN shop_customer USING (id_customer)
        {template_join_sql(f"'{variant}'")})
    SELECT *, {render_template_sql("txt", values)} AS body_txt,
           {render_template_sql("html", html_values | {"products_cart": "block"})} AS body_html
    FROM chosen)"""


def log_rows(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return the log rows that a run without vouchers would append, without writing them."""
    tables = ShopTables.from_folder(spark, folder)
    recipients_df = select_recipients(tables, now, BASE_SETTINGS).selectExpr(
        "id_cart", "id_customer", "0L id_cart_rule"
    )
    return send_log.build_log_rows(
        assign_ids(recipients_df, {"id_log_email": [tables.log_email]}), now
    )


LOG_ROWS_SQL = f"""
SELECT {MAX_LOG_ID} + row_number() OVER (ORDER BY id_cart) AS id_log_email,
       1::BIGINT AS id_email_type, 0::BIGINT AS id_cart_rule, id_customer, id_cart,
       {NOW_SQL} AS date_add
FROM {NON_EMPTY_SELECTED_CARTS}
"""


def campaign_plain(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Run the campaign without vouchers, and return each stored message with its log row."""
    outbox_df = _run_in_scratch_store(spark, folder, now, settings).read(OUTBOX_TABLE)
    message_cols = (
        "id_cart",
        "id_customer",
        "to_email",
        "to_name",
        "subject",
        "body_txt",
        "body_html",
    )
    return outbox_df.selectExpr(
        *message_cols, "id_log_email", "id_cart_rule", "sent_at AS date_add"
    )


CAMPAIGN_PLAIN_SQL = f"""
SELECT id_cart, id_customer, email AS to_email, concat(firstname, ' ', lastname) AS to_name,
       subject, body_txt, body_html, {MAX_LOG_ID} + place AS id_log_email,
       0::BIGINT AS id_cart_rule, {NOW_SQL} AS date_add
FROM {_messages_sql("no_voucher", COMMON_VALUES)}
"""


def campaign_voucher(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = VOUCHER_SETTINGS,
) -> DataFrame:
    """Run the campaign with vouchers, and return each stored message with voucher and log ID."""
    outbox_df = _run_in_scratch_store(spark, folder, now, settings).read(OUTBOX_TABLE)
    message_cols = ("to_email", "subject", "body_txt", "body_html", "id_log_email")
    return outbox_df.select(
        "id_cart", "id_customer", "id_cart_rule", "offer.*", *message_cols
    )


_OFFER_VALUES = {"voucher_num": "code", "amount": "'10'", "days": "'10'"}

CAMPAIGN_VOUCHER_SQL = f"""
SELECT id_cart, id_customer, {MAX_VOUCHER_ID} + place AS id_cart_rule, code,
       10::DECIMAL(5, 2) AS reduction_percent, {NOW_SQL} AS date_from,
       ({NOW_SQL}::DATE + 10)::TIMESTAMP AS date_to, email AS to_email, subject, body_txt,
       body_html, {MAX_LOG_ID} + place AS id_log_email
FROM {_messages_sql("voucher", COMMON_VALUES | _OFFER_VALUES)}
"""


def daily_run(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = PURGE_SETTINGS,
) -> DataFrame:
    """Run the campaign with vouchers, purge expired vouchers, and return all stored changes."""
    return plan.get_run_changes(
        _run_in_scratch_store(spark, folder, now, settings), _run_id(now)
    )


DAILY_RUN_SQL = f"""
SELECT unnest(['voucher_added', 'message_added', 'log_added']) AS effect, id_cart AS ref_id,
       id_customer
FROM {NON_EMPTY_SELECTED_CARTS}
UNION ALL SELECT 'voucher_deleted', id_cart_rule, id_customer FROM ({VOUCHERS_EXPIRED_SQL})
"""


def daily_run_restart(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = VOUCHER_SETTINGS,
) -> DataFrame:
    """Check that a run is idempotent by interrupting it twice, completing it and rerunning it.

    Return the voucher, message and log row counts per cart, with a consistency flag.
    """
    tables = ShopTables.from_folder(spark, folder)
    root = Store.scratch(spark, "restart").root

    def start_run(**hooks: Callable[[str], None]) -> None:
        plan.daily_run(tables, Store(spark, root), _run_id(now), now, settings, **hooks)

    for step in ("vouchers", "messages"):
        with suppress(RunInterrupted):
            start_run(after_step=make_interrupt_hook(step))
    start_run()
    start_run()

    snapshot = Store(spark, root).latest()
    code_pattern = F.lit(f"{re.escape(settings.code_prefix)}[A-Z0-9]{{{CODE_LENGTH}}}")
    body_codes = F.regexp_extract_all(
        F.concat_ws(" ", "body_txt", "body_html"), code_pattern, 0
    )
    combined_df = union_all(
        [
            snapshot.read(ISSUED_TABLE).selectExpr(
                "id_cart", "id_customer", "id_cart_rule issued", "code"
            ),
            snapshot.read(OUTBOX_TABLE).select(
                "id_cart", "id_customer", body_codes.alias("quoted")
            ),
            snapshot.read(LOG_TABLE).selectExpr(
                "id_cart", "id_customer", "id_cart_rule AS logged"
            ),
        ]
    )
    consistency_expr = (
        "array_contains(max(quoted), max(code)) AND max(logged) = max(issued)"
    )
    return combined_df.groupBy("id_cart", "id_customer").agg(
        F.expr("count(issued) AS vouchers"),
        F.expr("count(quoted) AS messages"),
        F.expr("count(logged) AS log_rows"),
        F.expr(f"({consistency_expr}) IS TRUE AS consistent"),
    )


DAILY_RUN_RESTART_SQL = f"""
SELECT id_cart, id_customer, 1::BIGINT AS vouchers, 1::BIGINT AS messages, 1::BIGINT AS log_rows,
       true AS consistent
FROM {NON_EMPTY_SELECTED_CARTS}
"""


def daily_run_sequence(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = SHORT_VALIDITY_SETTINGS,
    days: int = 5,
) -> DataFrame:
    """Run on consecutive days in one store, and flag each message whose voucher still exists."""
    tables = ShopTables.from_folder(spark, folder)
    store = Store.scratch(spark, "sequence")
    for day in range(days):
        run_time = now + timedelta(days=day)
        plan.daily_run(tables, store, _run_id(run_time), run_time, settings)
    snapshot = store.latest()
    remaining_vouchers_df = snapshot.read(VOUCHERS_TABLE).select("id_cart_rule")
    messages_df = flag_matches(
        snapshot.read(OUTBOX_TABLE), remaining_vouchers_df, "voucher_kept"
    )
    return messages_df.select("id_cart", "id_customer", "sent_at", "voucher_kept")


def _cumulative_sent_cte(day: int) -> str:
    now = f"{NOW_SQL} + INTERVAL {day} DAY"
    return f"""sent_{day + 1} AS MATERIALIZED (
        SELECT * FROM sent_{day} UNION ALL
        SELECT id_cart, id_customer, {now} FROM (
            SELECT * FROM cart c
            WHERE {is_eligible_sql(now)} AND id_cart NOT IN (SELECT id_cart FROM sent_{day})
            QUALIFY row_number() OVER (PARTITION BY id_customer {ORDER_BY_CART_PRIORITY}) = 1) c
        WHERE {IS_NON_EMPTY})"""


DAILY_RUN_SEQUENCE_SQL = f"""
WITH sent_0 AS (SELECT id_cart, id_customer, date_add AS sent_at FROM cart WHERE false),
{", ".join(_cumulative_sent_cte(day) for day in range(5))}
SELECT *, sent_at::DATE + 2 >= {NOW_SQL} + INTERVAL 4 DAY AS voucher_kept FROM sent_5
"""


def daily_run_per_scope(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = THREE_SCOPE_SETTINGS,
) -> DataFrame:
    """Run all multi-shop scopes in a single pass, each with its own offer and sharing one log."""
    snapshot = _run_in_scratch_store(spark, folder, now, settings).latest()
    terms_df = snapshot.read(ISSUED_TABLE).select(
        "id_cart", "reduction_percent", "date_to"
    )
    messages_df = snapshot.read(OUTBOX_TABLE).join(terms_df, "id_cart", "left")
    return messages_df.select(
        "id_cart", "id_customer", "id_shop", "variant", "reduction_percent", "date_to"
    )


DAILY_RUN_PER_SCOPE_SQL = f"""
SELECT id_cart, id_customer, id_shop, if(id_shop = 3, 'no_voucher', 'voucher') AS variant,
       ([10, 10, NULL, 15][id_shop])::DECIMAL(5, 2) AS reduction_percent,
       ({NOW_SQL}::DATE + [10, 10, NULL, 7][id_shop])::TIMESTAMP AS date_to
FROM (SELECT * FROM cart c WHERE {is_eligible_sql(shops="1, 2, 3, 4")}
      QUALIFY row_number() OVER (PARTITION BY id_customer, greatest(id_shop, 2) {ORDER_BY_CART_PRIORITY}) = 1) c
WHERE {IS_NON_EMPTY}
"""


def run_changes_export(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = PURGE_SETTINGS,
) -> DataFrame:
    """Run the campaign and export its vouchers, their names, log rows and deletions to the shop."""
    tables = ShopTables.from_folder(spark, folder)
    store = _run_in_scratch_store(spark, folder, now, settings)
    exports = export_run(tables, store, _run_id(now), new_scratch_path(spark, "export"))
    voucher_carts_df = exports["log_added"].selectExpr(
        "id_cart_rule", "id_cart AS ref_id"
    )
    voucher_cols = ("id_cart_rule", "id_customer", "code")
    terms_cols = ("reduction_percent", "date_from", "date_to")
    changes_by_effect = {
        "voucher_added": exports["voucher_added"].join(
            voucher_carts_df, "id_cart_rule"
        ),
        "name_added": exports["name_added"].join(voucher_carts_df, "id_cart_rule"),
        "log_added": exports["log_added"].withColumnRenamed("id_cart", "ref_id"),
        "voucher_deleted": exports["voucher_deleted"].selectExpr(
            "id_cart_rule AS ref_id", *voucher_cols
        ),
    }
    changes_df = union_all(
        df.withColumn("effect", F.lit(effect))
        for effect, df in changes_by_effect.items()
    )
    key_exprs = ("effect", "ref_id", "coalesce(id_lang, 0) AS id_lang")
    log_cols = ("id_log_email", "id_email_type", "date_add")
    return changes_df.selectExpr(
        *key_exprs, *voucher_cols, *terms_cols, "name", *log_cols
    )


RUN_CHANGES_EXPORT_SQL = f"""
WITH picks AS (
    SELECT id_cart AS ref_id, id_customer, {FIRST_CODE} AS code,
           {MAX_VOUCHER_ID} + row_number() OVER (ORDER BY id_cart) AS id_cart_rule,
           {MAX_LOG_ID} + row_number() OVER (ORDER BY id_cart) AS id_log_email
    FROM {NON_EMPTY_SELECTED_CARTS})
SELECT 'voucher_added' AS effect, ref_id, 0::BIGINT AS id_lang, id_cart_rule, id_customer, code,
       10::DECIMAL(5, 2) AS reduction_percent, {NOW_SQL} AS date_from,
       ({NOW_SQL}::DATE + 10)::TIMESTAMP AS date_to FROM picks
UNION ALL BY NAME
SELECT 'name_added' AS effect, ref_id, id_lang, id_cart_rule, 'A little off your basket' AS name
FROM picks JOIN shop_language ON active
UNION ALL BY NAME
SELECT 'log_added' AS effect, ref_id, 0 AS id_lang, id_cart_rule, id_customer, id_log_email,
       1::BIGINT AS id_email_type, {NOW_SQL} AS date_add FROM picks
UNION ALL BY NAME
SELECT 'voucher_deleted' AS effect, id_cart_rule AS ref_id, 0 AS id_lang, id_cart_rule,
       id_customer, code FROM ({VOUCHERS_EXPIRED_SQL})
"""
