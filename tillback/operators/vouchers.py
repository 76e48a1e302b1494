"""Issue, validate and purge single-use discount vouchers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.functions.codes import hide_secret_from_plan, generate_voucher_code
from tillback.functions.rules import (
    in_shops,
    is_campaign_voucher,
    is_expired,
    null_as_false,
)
from tillback.functions.times import to_calendar_date, timestamp_ntz_lit
from tillback.operators.numbering import assign_ids
from tillback.operators.relational import flag_matches, lookup_join, union_all
from tillback.settings import CART_CAMPAIGN_TYPE, CODE_PREFIX, Scope, Settings
from tillback.sources.schemas import SCHEMAS
from tillback.sources.scratch import materialize_if_nonempty
from tillback.sources.tables import ShopTables

VOUCHER_COLUMNS = tuple(SCHEMAS["cart_rule"].columns)

# A few attempts resolve collisions even among a trillion codes. More implies a duplicate cart id.
MAX_CODE_ATTEMPTS = 8


def with_offer(carts: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Add the scope's ``reduction_percent`` and ``valid_days``, or nulls if it has no vouchers."""
    percent, valid_days = F.lit(None), F.lit(None)
    for scope in scopes:
        if scope.voucher_enabled:
            in_scope = in_shops(scope.shop_ids)
            percent = F.when(in_scope, Decimal(str(scope.percent))).otherwise(percent)
            valid_days = F.when(in_scope, scope.valid_days).otherwise(valid_days)
    return carts.withColumns(
        {
            "reduction_percent": percent.cast("decimal(5,2)"),
            "valid_days": valid_days.cast("int"),
        }
    )


def voucher_validity(
    df: DataFrame, now: datetime, valid_days: Column | int
) -> DataFrame:
    """Add ``date_from`` (now) and ``date_to`` (today's midnight plus ``valid_days`` days)."""
    start = timestamp_ntz_lit(now)
    end = F.date_add(to_calendar_date(start), valid_days).cast("timestamp_ntz")
    return df.withColumns({"date_from": start, "date_to": end})


def voucher_code(carts: DataFrame, secret: str, prefix: str = CODE_PREFIX) -> DataFrame:
    """Add each cart's initial ``code``. See :func:`assign_unique_codes` for collision handling."""
    return carts.withColumn("code", _generate_code(carts, secret, prefix))


def assign_unique_codes(
    carts: DataFrame,
    existing_vouchers: DataFrame,
    secret: str,
    prefix: str = CODE_PREFIX,
) -> DataFrame:
    """Add a ``code`` that is unique across both new and existing vouchers.

    Collisions are likely among a hundred million ten-character codes, so they are not an error:
    colliding codes are regenerated until none remain. The result is deterministic for a given
    input and secret.
    """
    existing_codes = existing_vouchers.filter(is_campaign_voucher(prefix)).selectExpr(
        "code", "false AS new"
    )
    candidates = voucher_code(carts, secret, prefix)
    for attempt in range(1, MAX_CODE_ATTEMPTS + 1):
        all_codes = candidates.selectExpr("code", "true AS new").union(existing_codes)
        flagged_codes = all_codes.groupBy("code").agg(
            F.expr("count(*) > 1 AND max(new) AS clash")
        )
        collisions = materialize_if_nonempty(
            flagged_codes.filter("clash").select("code")
        )
        if collisions is None:
            return candidates.select(*carts.columns, "code")
        retry_code = _generate_code(carts, secret, prefix, F.lit(attempt))
        updated_code = F.when(F.col("clash"), retry_code).otherwise(F.col("code"))
        candidates = (
            flag_matches(candidates, collisions, "clash")
            .withColumn("code", updated_code)
            .drop("clash")
        )
    raise ValueError(
        f"voucher codes still repeat after {MAX_CODE_ATTEMPTS} draws; are cart ids unique?"
    )


def voucher_id_sources(tables: ShopTables) -> list[DataFrame]:
    """Return every table that can contain a voucher id, including ids of purged vouchers."""
    return [tables.cart_rule, tables.log_email, tables.order_cart_rule]


def build_voucher_rows(
    offers: DataFrame, existing_vouchers: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Build a single-use, customer-specific voucher per offer. Ids must already be assigned."""
    with_codes = assign_unique_codes(
        offers, existing_vouchers, settings.secret, settings.code_prefix
    )
    terms = {
        "quantity": F.lit(1),
        "quantity_per_user": F.lit(1),
        "cart_rule_restriction": F.lit(True),
        "minimum_amount": F.lit(0).cast("decimal(17,2)"),
        "active": F.lit(True),
    }
    with_validity = voucher_validity(with_codes, now, F.col("valid_days"))
    return with_validity.withColumns(terms).select("id_cart", *VOUCHER_COLUMNS)


def issue_vouchers(
    carts: DataFrame, tables: ShopTables, now: datetime, settings: Settings
) -> DataFrame:
    """Create a voucher with a new id and code for each cart whose scope offers one."""
    offers = with_offer(
        carts.select("id_cart", "id_customer", "id_shop"), settings.scopes
    )
    offers_with_ids = assign_ids(
        offers.filter("reduction_percent IS NOT NULL"),
        {"id_cart_rule": voucher_id_sources(tables)},
    )
    return build_voucher_rows(offers_with_ids, tables.cart_rule, now, settings)


def name_by_language(language: DataFrame, description: str) -> Column:
    """Return a scalar subquery that maps each active language id to ``description``."""
    entries = F.sort_array(F.collect_list(F.struct("id_lang", F.lit(description))))
    return language.filter("active").agg(F.map_from_entries(entries)).scalar()


def voucher_names(
    vouchers: DataFrame, language: DataFrame, description: str
) -> DataFrame:
    """Return one name row per voucher and active language, without shuffling the vouchers."""
    with_names = vouchers.select(
        "id_cart_rule", name_by_language(language, description).alias("names")
    )
    return with_names.selectExpr("id_cart_rule", "explode(names) AS (id_lang, name)")


def validate_vouchers(
    new_vouchers: DataFrame, existing_vouchers: DataFrame
) -> DataFrame:
    """Add a ``status`` to each new voucher: ``saved``, or the reason it failed validation.

    For duplicate codes, an existing voucher takes precedence, then the new one with the lowest id.
    """
    all_codes = union_all(
        [
            existing_vouchers.selectExpr("code", "true AS stored"),
            new_vouchers.selectExpr("code", "false AS stored", "id_cart_rule"),
        ]
    )
    code_owners = (
        all_codes.filter("code != ''")
        .groupBy("code")
        .agg(F.expr("max(stored) AS taken"), F.expr("min(id_cart_rule) AS first_new"))
        .filter("first_new IS NOT NULL")
    )
    status_expr = """
        CASE WHEN coalesce(code, '') = '' THEN 'no_code'
             WHEN taken OR first_new < id_cart_rule THEN 'duplicate_code'
             WHEN (reduction_percent > 0 AND reduction_percent <= 100) IS NOT TRUE
                  THEN 'bad_percent'
             WHEN (date_to > date_from) IS NOT TRUE THEN 'bad_validity'
             ELSE 'saved' END AS status
    """
    return lookup_join(new_vouchers, code_owners, "code", "left").selectExpr(
        *new_vouchers.columns, status_expr
    )


def vouchers_expired(
    cart_rule: DataFrame, now: datetime, prefix: str = CODE_PREFIX
) -> DataFrame:
    """Return the campaign vouchers that expired strictly before ``now``."""
    return cart_rule.filter(is_expired(now, prefix))


def voucher_purge(
    cart_rule: DataFrame, now: datetime, prefix: str = CODE_PREFIX
) -> DataFrame:
    """Filter out :func:`vouchers_expired`. Vouchers with a null code or end date are kept."""
    return cart_rule.filter(~null_as_false(is_expired(now, prefix)))


def _generate_code(
    carts: DataFrame, secret: str, prefix: str, *attempt: Column
) -> Column:
    secret_key = hide_secret_from_plan(carts.sparkSession, secret)
    return generate_voucher_code(
        secret_key, prefix, F.lit(CART_CAMPAIGN_TYPE), F.col("id_cart"), *attempt
    )
