"""Message delivery outcomes and the address blocklist, derived from the mailer's reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.functions.addresses import normalize_address
from tillback.functions.times import seconds_between
from tillback.operators.relational import lookup_join, union_all

# An address is blocklisted once this many distinct messages to it have bounced consecutively.
REPEATED_BOUNCE_THRESHOLD = 3


def is_usable_report() -> Column:
    """Check that a report has a message id, a timestamp and a known status. Never null."""
    has_known_status = "status IN ('delivered', 'bounced', 'deferred', 'complained')"
    return F.expr(
        f"(id_log_email > 0 AND ts IS NOT NULL AND {has_known_status}) IS TRUE"
    )


def resolve_delivery_outcomes(
    outbox: DataFrame, log: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per message id in the outbox, log or usable reports, with its ``outcome``.

    The latest ``delivered`` or ``bounced`` report determines the outcome. A message is
    ``unsettled`` if it has neither, ``unreported`` if it has no reports, and ``no_message`` if its
    id is not in the outbox. All three tables are unioned and aggregated once, so thousands of
    reports for one message cause no skew.
    """
    status_struct = "struct(ts, id_report, status, reply_code)"
    usable = reports.filter(is_usable_report()).drop("recipient", "reply").distinct()
    sources = [
        outbox.selectExpr("id_log_email", "true AS written", "date_add"),
        log.selectExpr("id_log_email", "true AS logged"),
        usable.selectExpr(
            "*",
            f"if(status IN ('delivered', 'bounced'), {status_struct}, NULL) verdict",
        ),
    ]
    messages = (
        union_all(sources)
        .groupBy("id_log_email")
        .agg(
            F.expr("count(written) > 0 AS written"),
            F.expr("count(logged) > 0 AS logged"),
            F.expr("max(date_add) AS written_at"),
            F.expr("count(id_report) AS reports"),
            F.expr("max(verdict) AS deciding"),
        )
    )
    outcome_sql = """
        CASE WHEN NOT written THEN 'no_message'
             WHEN reports = 0 THEN 'unreported'
             ELSE coalesce(deciding.status, 'unsettled') END AS outcome
    """
    return messages.select(
        "id_log_email",
        "logged",
        "reports",
        F.expr(outcome_sql),
        F.expr("deciding.ts AS settled_at"),
        "deciding.reply_code",
        seconds_between("written_at", "deciding.ts").alias("delay_seconds"),
    )


def address_blocklist(reports: DataFrame, customer: DataFrame) -> DataFrame:
    """Return the addresses to suppress, with ``reason``, ``reports``, ``first_ts``, ``accounts``.

    A ``complaint`` is permanent. ``hard_bounce`` and ``repeated_bounce`` only consider bounces
    since the address's last successful delivery.
    """
    address = normalize_address("recipient").alias("address")
    events = reports.select(
        address, "id_report", "id_log_email", "status", "ts", "reply_code"
    )
    events = events.filter("ts IS NOT NULL AND address != ''")
    deliveries = events.filter("status = 'delivered'").groupBy("address")
    failures = events.filter("status IN ('bounced', 'complained')").distinct()
    with_last_delivery = lookup_join(
        failures, deliveries.agg(F.expr("max(ts) AS delivered")), "address", "left"
    )

    def build_reason_sql(reason: str, condition: str) -> str:
        metrics = f"count_if({condition}) AS reports, min(ts) FILTER (WHERE {condition}) AS first_ts"
        return f"struct('{reason}' AS reason, {metrics})"

    is_complaint = "status = 'complained'"
    is_hard_bounce = "reply_code BETWEEN 500 AND 599"
    block_reason_sql = f"""
        CASE WHEN any({is_complaint}) THEN {build_reason_sql("complaint", is_complaint)}
             WHEN any({is_hard_bounce}) THEN {build_reason_sql("hard_bounce", is_hard_bounce)}
             WHEN count(DISTINCT if(id_log_email > 0, id_log_email, NULL)) >= {REPEATED_BOUNCE_THRESHOLD}
                  THEN {build_reason_sql("repeated_bounce", "true")} END AS finding
    """
    blocklist = (
        with_last_delivery.filter(f"{is_complaint} OR (ts <= delivered) IS NOT TRUE")
        .groupBy("address")
        .agg(F.expr(block_reason_sql))
        .filter("finding IS NOT NULL")
    )
    account_counts = customer.groupBy(
        normalize_address("email").alias("address")
    ).count()
    with_counts = blocklist.join(account_counts, "address", "left")
    return with_counts.selectExpr(
        "address", "finding.*", "coalesce(count, 0) AS accounts"
    )


def exclude_blocklisted(recipients: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the recipients whose ``email`` is not on an :func:`address_blocklist`."""
    with_address = recipients.withColumn("address", normalize_address("email"))
    allowed = lookup_join(
        with_address, blocklist.select("address"), "address", "left_anti"
    )
    return allowed.select(*recipients.columns)
