"""The daily job: select carts, issue vouchers, write and log messages, and purge expired vouchers.

Each step reads the previous step's persisted output instead of recomputing it, so vouchers,
messages and log rows stay consistent even if the input changes or the run is restarted midway.
Nothing is visible to readers until the transaction commits after the last step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.rules import null_as_zero
from tillback.functions.times import timestamp_ntz_lit
from tillback.operators.audience import selected_cart_lines, recipients_from_lines
from tillback.operators.delivery import exclude_blocklisted
from tillback.operators.messages import compose_messages
from tillback.operators.numbering import (
    max_id_subquery,
    with_partition_positions,
    positions_to_row_numbers,
)
from tillback.operators.relational import union_all
from tillback.operators.send_log import build_log_rows
from tillback.operators.vouchers import (
    name_by_language,
    voucher_id_sources,
    build_voucher_rows,
    voucher_validity,
    with_offer,
)
from tillback.plans.delivery import BLOCKLIST_TABLE
from tillback.plans.send_log import (
    LOG_TABLE,
    check_log_ids,
    log_append,
    mailing_history,
)
from tillback.plans.voucher_table import (
    DELETED_TABLE,
    ISSUED_TABLE,
    check_mailed_vouchers,
    stage_purge,
    voucher_history,
)
from tillback.settings import Settings
from tillback.sources.scratch import workspace
from tillback.sources.store import Transaction, Store
from tillback.sources.tables import ShopTables

RECIPIENT_LINES_TABLE = "recipient_lines"
RECIPIENTS_TABLE = "recipients"
OUTBOX_TABLE = "outbox"

logger = logging.getLogger(__name__)


def _log_step(step: str) -> None:
    logger.info("the %s step has finished", step)


def run_job_name(run_id: str) -> str:
    """Return the job name under which the store records a completed run."""
    return f"run {run_id}"


def daily_run(
    tables: ShopTables,
    store: Store,
    run_id: str,
    now: datetime,
    settings: Settings,
    after_step: Callable[[str], None] = _log_step,
) -> bool:
    """Run the campaign and the purge, each if enabled, and commit them in one transaction.

    An interrupted run resumes after its last completed step when restarted with the same id, time
    and settings. Returns False without doing anything if this run id has already completed.
    Raises ``IdConflictError`` before any write if the shop has reused an id assigned by an
    earlier run. ``after_step`` is called with the name of each completed step: ``recipients``,
    ``vouchers``, ``messages``, ``log`` and ``purge``.
    """
    if not run_id:
        raise ValueError("a run needs an id")
    job_name = run_job_name(run_id)
    now = now.replace(microsecond=0)
    txn = store.draft(resume_key=repr((run_id, now, settings)))
    if txn.base.finished(job_name):
        return False
    if txn.base.has(ISSUED_TABLE):
        check_mailed_vouchers(txn.base, tables.cart_rule)
    for stored_log in txn.base.read_existing(LOG_TABLE):
        check_log_ids(stored_log, tables.log_email)
    with workspace(store.spark):
        if settings.enabled:
            stage_campaign(txn, tables, run_id, now, settings, after_step)
        if settings.purge_enabled:
            stage_purge(txn, tables.cart_rule, run_id, now, settings.code_prefix)
            after_step("purge")
    txn.commit(job_name)
    return True


def stage_campaign(
    txn: Transaction,
    tables: ShopTables,
    run_id: str,
    now: datetime,
    settings: Settings,
    after_step: Callable[[str], None] = _log_step,
) -> None:
    """Stage the campaign's vouchers, messages and log rows for all scopes in the transaction."""
    tables = tables.replacing(log_email=mailing_history(txn.base, tables.log_email))

    if not txn.holds(RECIPIENT_LINES_TABLE):
        txn.replace(RECIPIENT_LINES_TABLE, selected_cart_lines(tables, now, settings))
    cart_lines = txn.written(RECIPIENT_LINES_TABLE)
    if not txn.holds(RECIPIENTS_TABLE):
        candidates = with_offer(
            recipients_from_lines(cart_lines, tables.shop_customer), settings.scopes
        )
        for blocklist in txn.base.read_existing(BLOCKLIST_TABLE):
            candidates = exclude_blocklisted(candidates, blocklist)
        # Sort carts with an offer first, so one row number yields gapless log and voucher ids.
        order_by = [F.col("reduction_percent").isNull(), "id_cart"]
        txn.replace(RECIPIENTS_TABLE, with_partition_positions(candidates, order_by))
    recipients = positions_to_row_numbers(txn.written(RECIPIENTS_TABLE))
    after_step("recipients")

    vouchers = None
    if settings.issues_vouchers:
        if not txn.holds(ISSUED_TABLE):
            _stage_vouchers(txn, recipients, tables, run_id, now, settings)
        vouchers = txn.written(ISSUED_TABLE)
        after_step("vouchers")

    if not txn.holds(OUTBOX_TABLE):
        log_id = max_id_subquery([tables.log_email], "id_log_email") + F.col("place")
        recipients_with_ids = recipients.withColumn("id_log_email", log_id)
        messages = compose_messages(
            recipients_with_ids, cart_lines, vouchers, tables, settings
        )
        outbox_write(txn, messages, run_id, now)
    after_step("messages")

    if not txn.holds(LOG_TABLE):
        log_append(txn, build_log_rows(txn.written(OUTBOX_TABLE), now), run_id)
    after_step("log")


def outbox_write(
    txn: Transaction, messages: DataFrame, run_id: str, now: datetime
) -> DataFrame:
    """Append rendered messages to the outbox for the mailer to send.

    The ``offer`` is denormalized into each row, so readers never have to join the large bodies.
    """
    offer = F.struct("code", "reduction_percent", "date_from", "date_to")
    outbox_rows = voucher_validity(messages, now, F.col("valid_days")).select(
        "id_log_email",
        "id_cart",
        "id_customer",
        "id_shop",
        null_as_zero("id_cart_rule"),
        F.when(F.col("code").isNotNull(), offer).alias("offer"),
        "variant",
        "iso_code",
        "to_email",
        "to_name",
        "subject",
        "body_txt",
        "body_html",
        "unbound",
        timestamp_ntz_lit(now).alias("sent_at"),
        F.lit(run_id).alias("run_id"),
    )
    return txn.append(OUTBOX_TABLE, outbox_rows)


def get_run_changes(store: Store, run_id: str) -> DataFrame:
    """Return a completed run's changes: one row per voucher, message, log row or deletion."""
    effects_by_table = {
        ISSUED_TABLE: ("voucher_added", "id_cart"),
        OUTBOX_TABLE: ("message_added", "id_cart"),
        LOG_TABLE: ("log_added", "id_cart"),
        DELETED_TABLE: ("voucher_deleted", "id_cart_rule"),
    }
    version = store.latest()
    changes = [
        version.read(table)
        .filter(F.col("run_id") == run_id)
        .selectExpr(f"'{effect}' AS effect", f"{key} AS ref_id", "id_customer")
        for table, (effect, key) in effects_by_table.items()
        if version.has(table)
    ]
    empty_df = store.spark.range(0).selectExpr(
        "'' AS effect", "id AS ref_id", "id AS id_customer"
    )
    return union_all(changes or [empty_df])


def _stage_vouchers(
    txn: Transaction,
    recipients: DataFrame,
    tables: ShopTables,
    run_id: str,
    now: datetime,
    settings: Settings,
) -> None:
    tables = tables.replacing(cart_rule=voucher_history(txn.base, tables.cart_rule))
    voucher_id = max_id_subquery(voucher_id_sources(tables), "id_cart_rule") + F.col(
        "place"
    )
    offers = recipients.filter("reduction_percent IS NOT NULL").withColumn(
        "id_cart_rule", voucher_id
    )
    name_map = name_by_language(tables.shop_language, settings.voucher_name)
    vouchers = build_voucher_rows(offers, tables.cart_rule, now, settings)
    txn.append(
        ISSUED_TABLE, vouchers.withColumns({"name": name_map, "run_id": F.lit(run_id)})
    )
