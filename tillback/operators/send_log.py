"""Filters and row builders for the send log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.rules import null_as_zero
from tillback.functions.times import start_of_day, timestamp_ntz_lit
from tillback.settings import CART_CAMPAIGN_TYPE, REPORT_DAYS


def campaign_messages(
    log: DataFrame, email_type: int = CART_CAMPAIGN_TYPE
) -> DataFrame:
    """Filter the log to one campaign type, by default the abandoned cart campaign."""
    return log.filter(F.col("id_email_type") == email_type)


def reminded_carts(log: DataFrame, email_type: int = CART_CAMPAIGN_TYPE) -> DataFrame:
    """Return the cart id of every message the campaign has sent, including duplicates and nulls."""
    return campaign_messages(log, email_type).select("id_cart")


def filter_log_window(
    log: DataFrame,
    now: datetime,
    days: int = REPORT_DAYS,
    email_types: Sequence[int] = (CART_CAMPAIGN_TYPE,),
) -> DataFrame:
    """Return log rows of the given types since midnight ``days`` days ago, with no upper bound."""
    return filter_log_since(log, start_of_day(now, -days)).filter(
        F.col("id_email_type").isin(*email_types)
    )


def filter_log_since(log: DataFrame, start: datetime) -> DataFrame:
    """Return log rows at or after ``start``, pruning ``log_date`` partitions if present."""
    if "log_date" in log.columns:
        log = log.filter(F.col("log_date") >= start.date())
    return log.filter(F.col("date_add") >= timestamp_ntz_lit(start))


def build_log_rows(
    messages: DataFrame, now: datetime, email_type: int = CART_CAMPAIGN_TYPE
) -> DataFrame:
    """Build one log row per message. Messages must already have an ``id_log_email``.

    A missing voucher is logged as 0, and a missing cart or customer as null.
    """
    return messages.select(
        "id_log_email",
        F.lit(email_type).cast("bigint").alias("id_email_type"),
        null_as_zero("id_cart_rule"),
        F.expr("nullif(id_customer, 0) AS id_customer"),
        F.expr("nullif(id_cart, 0) AS id_cart"),
        timestamp_ntz_lit(now).alias("date_add"),
    )
