"""Queries for the conversion report and its variants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.functions.times import timestamp_ntz_lit
from tillback.operators import conversion, send_log
from tillback.plans.report_history import refresh_history, get_refresh_outcome
from tillback.queries.defaults import NOW
from tillback.queries.fragments import IN_REPORT_WINDOW, LOG_WITH_USES, percent
from tillback.settings import CAMPAIGN_TYPES
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables, scan_table

_MEASURES = f"""count(*) AS nb, sum(uses)::BIGINT AS nb_used,
    {percent("sum(uses)", "count(*)")} AS rate"""


def _voucher_use_counts(tables: ShopTables) -> DataFrame:
    return conversion.count_voucher_uses(tables.order_cart_rule, tables.shop_order)


def _dense_report_sql(types: str) -> str:
    return f"""
    WITH report AS (
        SELECT date_stat, id_email_type, {_MEASURES} FROM {LOG_WITH_USES}
        WHERE id_email_type IN ({types}) AND {IN_REPORT_WINDOW} GROUP BY date_stat, id_email_type),
    grid AS (SELECT DISTINCT date_stat, unnest(range(1, 5)) AS id_email_type FROM report)
    SELECT date_stat, id_email_type, coalesce(nb, 0) AS nb, coalesce(nb_used, 0) AS nb_used,
           coalesce(rate, 0) AS rate
    FROM grid LEFT JOIN report USING (date_stat, id_email_type)"""


def conversion_report(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return sends, voucher uses and conversion rate per send date for the last 30 days."""
    return conversion.conversion_report(ShopTables.from_folder(spark, folder), now)


CONVERSION_REPORT_SQL = f"""
SELECT date_stat, id_email_type, {_MEASURES} FROM {LOG_WITH_USES}
WHERE id_email_type = 1 AND {IN_REPORT_WINDOW}
GROUP BY date_stat, id_email_type ORDER BY date_stat
"""


def log_window(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return the campaign's log rows within the conversion report window."""
    return send_log.filter_log_window(scan_table(spark, folder, "log_email"), now)


LOG_WINDOW_SQL = (
    f"SELECT * FROM log_email WHERE id_email_type = 1 AND {IN_REPORT_WINDOW}"
)


def daily_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages sent per day and campaign type over the full log."""
    return conversion.daily_sent(scan_table(spark, folder, "log_email"))


DAILY_SENT_SQL = """
SELECT date_add::DATE AS date_stat, id_email_type, count(*) AS nb FROM log_email GROUP BY ALL
"""


def daily_used(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid voucher uses per send date and campaign type over the full log."""
    tables = ShopTables.from_folder(spark, folder)
    return conversion.daily_used(tables.log_email, _voucher_use_counts(tables))


DAILY_USED_SQL = f"""
SELECT date_stat, id_email_type, sum(uses)::BIGINT AS nb_used FROM {LOG_WITH_USES}
WHERE uses > 0 GROUP BY date_stat, id_email_type
"""


def conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion metrics per send date and campaign type over the full log."""
    tables = ShopTables.from_folder(spark, folder)
    return conversion.daily_conversion(tables.log_email, _voucher_use_counts(tables))


CONVERSION_RATE_SQL = f"""
SELECT date_stat, id_email_type, {_MEASURES} FROM {LOG_WITH_USES} GROUP BY date_stat, id_email_type
"""


def valid_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each redemption of an emailed voucher on a valid order, joined to its message."""
    tables = ShopTables.from_folder(spark, folder)
    return conversion.valid_redemptions(
        tables.log_email, tables.order_cart_rule, tables.shop_order
    )


VALID_REDEMPTIONS_SQL = """
SELECT id_log_email, id_email_type, id_cart_rule, l.date_add AS sent_at, id_order
FROM log_email l JOIN order_cart_rule USING (id_cart_rule) JOIN shop_order USING (id_order)
WHERE id_cart_rule > 0 AND valid
"""


def used_same_instant(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Compare daily voucher uses with the legacy metric.

    The legacy metric only counted messages sent at each day's earliest send timestamp.
    """
    tables = ShopTables.from_folder(spark, folder)
    recent_log_df = send_log.filter_log_window(tables.log_email, now)
    return conversion.used_same_instant(recent_log_df, _voucher_use_counts(tables))


USED_SAME_INSTANT_SQL = f"""
SELECT date_stat, first_sent, count(*) AS nb, sum(uses)::BIGINT AS nb_used,
       sum(if(date_add = first_sent, uses, 0))::BIGINT AS nb_used_instant
FROM (SELECT *, min(date_add) OVER (PARTITION BY date_stat) AS first_sent FROM {LOG_WITH_USES}
      WHERE id_email_type = 1 AND {IN_REPORT_WINDOW})
GROUP BY date_stat, first_sent
"""


def stats_densify(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Densify the conversion report with zero-filled rows for the other campaign types."""
    return conversion.stats_densify(conversion_report(spark, folder, now))


STATS_DENSIFY_SQL = _dense_report_sql("1")


def stats_pivot(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Pivot the conversion metrics of all four campaign types into one row per day."""
    tables = ShopTables.from_folder(spark, folder)
    return conversion.stats_pivot(
        conversion.conversion_report(tables, now, types=CAMPAIGN_TYPES)
    )


STATS_PIVOT_SQL = f"""
SELECT date_stat, {", ".join(
    f"any_value({measure}) FILTER (id_email_type = {email_type}) AS {measure}_{email_type}"
    for email_type in (1, 2, 3, 4) for measure in ("nb", "nb_used", "rate"))}
FROM ({_dense_report_sql("1, 2, 3, 4")}) GROUP BY date_stat ORDER BY date_stat
"""


def stats_nested(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Collect the conversion metrics of all four campaign types into one nested record per day."""
    tables = ShopTables.from_folder(spark, folder)
    return conversion.stats_nested(
        conversion.conversion_report(tables, now, types=CAMPAIGN_TYPES)
    )


STATS_NESTED_SQL = f"""
SELECT date_stat, list(struct_pack(id_email_type, nb, nb_used, rate) ORDER BY id_email_type) stats
FROM ({_dense_report_sql("1, 2, 3, 4")}) GROUP BY date_stat ORDER BY date_stat
"""


def conversion_by_shop_language(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Aggregate 30-day conversion by shop and language, with subtotals and a grand total."""
    tables = ShopTables.from_folder(spark, folder)
    recent_log_df = send_log.filter_log_window(tables.log_email, now)
    return conversion.conversion_by_shop_language(
        recent_log_df, _voucher_use_counts(tables), tables.cart
    )


CONVERSION_BY_SHOP_LANGUAGE_SQL = f"""
WITH sent AS (
    SELECT coalesce(id_shop, 0) AS id_shop, coalesce(id_lang, 0) AS id_lang, uses
    FROM (SELECT * FROM {LOG_WITH_USES} WHERE id_email_type = 1 AND {IN_REPORT_WINDOW})
    LEFT JOIN cart USING (id_cart))
SELECT 'pair' AS grain, id_shop, id_lang, {_MEASURES} FROM sent GROUP BY id_shop, id_lang
UNION ALL SELECT 'shop', id_shop, NULL, {_MEASURES} FROM sent GROUP BY id_shop
UNION ALL SELECT 'language', NULL, id_lang, {_MEASURES} FROM sent GROUP BY id_lang
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM sent HAVING count(*) > 0
"""


def conversion_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the campaign's rolling 7-day conversion rate over its full history."""
    tables = ShopTables.from_folder(spark, folder)
    messages_df = send_log.campaign_messages(tables.log_email)
    return conversion.conversion_rolling(messages_df, _voucher_use_counts(tables)).drop(
        "id_email_type"
    )


CONVERSION_ROLLING_SQL = f"""
WITH sent AS (SELECT date_stat AS sent_on, uses FROM {LOG_WITH_USES} WHERE id_email_type = 1),
days AS (
    SELECT unnest(generate_series(min(sent_on), max(sent_on), INTERVAL 1 DAY))::DATE AS date_stat
    FROM sent)
SELECT date_stat, count(*) FILTER (sent_on = date_stat) AS nb,
       sum(if(sent_on = date_stat, uses, 0))::BIGINT AS nb_used, count(sent_on) AS nb_7d,
       coalesce(sum(uses), 0)::BIGINT AS nb_used_7d,
       {percent("sum(uses)", "count(sent_on)")} AS rate_7d
FROM days LEFT JOIN sent ON sent_on BETWEEN date_stat - 6 AND date_stat
GROUP BY date_stat
"""


def conversion_report_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 1, 24)
) -> DataFrame:
    """Store the report as of ``cutoff``, refresh it incrementally and return each row's outcome."""
    tables = ShopTables.from_folder(spark, folder)
    store = Store.scratch(spark, "history")
    is_before_cutoff = F.col("date_add") < timestamp_ntz_lit(cutoff)
    tables_at_cutoff = tables.replacing(
        log_email=tables.log_email.filter(is_before_cutoff),
        shop_order=tables.shop_order.filter(is_before_cutoff),
    )
    refresh_history(store, tables_at_cutoff, "first")
    refresh_history(store, tables, "latest", since=cutoff)
    return get_refresh_outcome(store, "latest")


CONVERSION_REPORT_REFRESH_SQL = f"""
WITH sent AS (
    SELECT *, date_add < DATE '2024-01-24' AS known, (
        SELECT count(*) FROM order_cart_rule r JOIN shop_order o USING (id_order)
        WHERE r.id_cart_rule = l.id_cart_rule AND r.id_cart_rule > 0 AND o.valid
          AND o.date_add < DATE '2024-01-24') AS known_uses
    FROM {LOG_WITH_USES} l)
SELECT date_stat, id_email_type, {_MEASURES}, CASE
    WHEN NOT bool_or(known) THEN 'inserted'
    WHEN bool_and(known AND uses = known_uses) THEN 'kept'
    ELSE 'updated' END AS outcome
FROM sent GROUP BY date_stat, id_email_type
"""
