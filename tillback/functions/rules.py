"""Row-level campaign rules, expressed as predicates and labels over the shop's columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillback.functions.times import start_of_day, timestamp_ntz_lit
from tillback.settings import (
    CODE_PREFIX,
    IDLE_HOURS,
    LOOKBACK_DAYS,
    WITH_VOUCHER,
    WITHOUT_VOUCHER,
    Scope,
)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_recent(now: datetime, days: int = LOOKBACK_DAYS) -> Column:
    """Check that the cart was created at or after midnight ``days`` days ago."""
    return F.col("date_add") >= timestamp_ntz_lit(start_of_day(now, -days))


def is_idle(now: datetime, hours: int = IDLE_HOURS) -> Column:
    """Check that the cart was last updated at least ``hours`` hours ago."""
    return F.col("date_upd") <= timestamp_ntz_lit(now - timedelta(hours=hours))


def in_shops(shop_ids: Sequence[int] | None) -> Column:
    """Check that the cart belongs to one of the given shops. ``None`` matches every cart."""
    return F.lit(True) if shop_ids is None else F.col("id_shop").isin(*shop_ids)


def get_scope_index(scopes: Sequence[Scope]) -> Column:
    """Return the index of the first scope containing the cart's shop, or null if there is none."""
    return F.coalesce(
        *(F.when(in_shops(scope.shop_ids), i) for i, scope in enumerate(scopes))
    )


def is_campaign_voucher(prefix: str = CODE_PREFIX) -> Column:
    """Check that the voucher code starts with the campaign prefix (case-sensitive)."""
    return F.col("code").startswith(prefix)


def is_expired(now: datetime, prefix: str = CODE_PREFIX) -> Column:
    """Check for a campaign voucher that expired strictly before ``now``, redeemed or not."""
    return (F.col("date_to") < timestamp_ntz_lit(now)) & is_campaign_voucher(prefix)


def get_message_variant(has_voucher: Column) -> Column:
    """Return the name of the message variant."""
    return F.when(has_voucher, WITH_VOUCHER).otherwise(WITHOUT_VOUCHER)


def is_valid_cart_event() -> Column:
    """Check that the event is an update or an order with a non-null cart ID and timestamp."""
    return F.expr(
        "id_cart IS NOT NULL AND ts IS NOT NULL AND kind IN ('update', 'order')"
    )


def is_late_arrival(lateness: timedelta) -> Column:
    """Check that the event was logged at least ``lateness`` after its event time."""
    return F.col("ts_logged") >= F.col("ts") + F.lit(lateness)


def null_as_zero(col_name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.expr(f"coalesce(`{col_name}`, 0) AS `{col_name}`")
