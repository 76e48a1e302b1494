"""Queries that measure campaign effectiveness beyond voucher redemptions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillback.operators import frequency, recovery
from tillback.queries.defaults import NOW
from tillback.queries.fragments import NOW_SQL, IS_ORDERED, IS_RECOVERED
from tillback.sources.tables import ShopTables, scan_table


def recovery_by_variant(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Compute the cart recovery rate per shop for messages with and without a voucher."""
    return recovery.recovery_by_variant(ShopTables.from_folder(spark, folder), now)


RECOVERY_BY_VARIANT_SQL = f"""
WITH sent AS (
    SELECT coalesce(id_shop, 0) AS id_shop, {IS_RECOVERED} AS came_back,
           if(id_cart_rule > 0, 'voucher', 'no_voucher') AS variant
    FROM log_email l JOIN cart USING (id_cart)
    WHERE id_email_type = 1 AND l.date_add <= {NOW_SQL} - INTERVAL 7 DAY),
counts AS (
    SELECT id_shop, variant, count(*) AS n, count(*) FILTER (came_back) AS k,
           avg(came_back::INT) AS p, 1.96::DOUBLE AS z
    FROM sent GROUP BY id_shop, variant),
limits AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM counts)
SELECT id_shop, variant, n AS messages, k AS recovered, p AS share,
       if(k = 0, 0, centre - margin) AS share_low, centre + margin AS share_high
FROM limits
"""


def recovered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the revenue and discount cost of campaign vouchers by order date."""
    return recovery.recovered_revenue(ShopTables.from_folder(spark, folder))


RECOVERED_REVENUE_SQL = """
WITH discounts AS (
    SELECT id_order, sum(discount_value) AS discount, true AS ours FROM order_cart_rule
    WHERE id_cart_rule > 0
      AND id_cart_rule IN (SELECT id_cart_rule FROM log_email WHERE id_email_type = 1)
    GROUP BY id_order)
SELECT date_add::DATE AS order_date, count(*) AS order_count,
       coalesce(sum(total_paid), 0) AS revenue, count(ours) AS campaign_orders,
       coalesce(sum(total_paid) FILTER (ours), 0) AS campaign_revenue,
       coalesce(sum(discount), 0) AS campaign_discount
FROM shop_order LEFT JOIN discounts USING (id_order)
WHERE valid AND date_add IS NOT NULL GROUP BY order_date
"""


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each valid order to the last message sent to its customer in the prior 7 days."""
    tables = ShopTables.from_folder(spark, folder)
    return recovery.order_attribution(tables.shop_order, tables.log_email)


ORDER_ATTRIBUTION_SQL = """
SELECT id_order, id_log_email, id_email_type,
       date_sub('second', l.date_add, o.date_add) AS lag_seconds,
       if(id_log_email IS NULL, NULL, coalesce(o.id_cart = l.id_cart, false)) AS same_cart
FROM shop_order o LEFT JOIN log_email l ON l.id_customer = nullif(o.id_customer, 0)
    AND l.date_add < o.date_add AND l.date_add >= o.date_add - INTERVAL 7 DAY
WHERE valid
QUALIFY row_number() OVER (PARTITION BY id_order ORDER BY l.date_add DESC, id_log_email DESC) = 1
"""


def redemption_cohorts(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Count cumulative redemptions over 14 days per send-date cohort, to tune voucher validity."""
    return recovery.redemption_cohorts(ShopTables.from_folder(spark, folder), now)


REDEMPTION_COHORTS_SQL = f"""
WITH aged AS (
    SELECT *, date_add::DATE AS date_stat, unnest(range(15))::INT AS age_days
    FROM log_email WHERE id_email_type = 1 AND id_cart_rule > 0),
judged AS (
    SELECT date_stat, age_days, EXISTS (
        SELECT 1 FROM order_cart_rule r JOIN shop_order o USING (id_order)
        WHERE r.id_cart_rule = l.id_cart_rule AND o.valid AND o.date_add >= l.date_add
          AND o.date_add::DATE <= date_stat + age_days) AS used
    FROM aged l WHERE date_stat + age_days <= {NOW_SQL}::DATE)
SELECT date_stat, age_days, count(*) AS issued, count(*) FILTER (used) AS redeemed
FROM judged GROUP BY ALL
"""


def message_fatigue(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Measure message fatigue: recoveries by number of prior abandoned-cart messages."""
    return recovery.message_fatigue(ShopTables.from_folder(spark, folder), now)


MESSAGE_FATIGUE_SQL = f"""
WITH sent AS (SELECT * FROM log_email WHERE id_email_type = 1 AND id_customer > 0),
judged AS (
    SELECT id_customer, {IS_RECOVERED} AS came_back, (
        SELECT count(*) FROM sent e WHERE e.id_customer = l.id_customer
        AND e.date_add < l.date_add AND e.date_add >= l.date_add - INTERVAL 30 DAY) prior_messages
    FROM sent l WHERE date_add <= {NOW_SQL} - INTERVAL 7 DAY)
SELECT prior_messages, count(*) AS messages, count(DISTINCT id_customer) AS customers,
       count(*) FILTER (came_back) AS recovered
FROM judged GROUP BY ALL
"""


def time_to_order_curve(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Estimate the share of emailed carts still unordered by hour since the first message.

    This is a Kaplan-Meier curve: carts not yet ordered are right-censored at ``now``, which
    accounts for recent sends.
    """
    return recovery.time_to_order_curve(ShopTables.from_folder(spark, folder), now)


TIME_TO_ORDER_CURVE_SQL = f"""
WITH first_sends AS (
    SELECT * FROM log_email WHERE id_email_type = 1 AND id_cart IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_add, id_log_email) = 1),
followed AS (
    SELECT *, (SELECT min(o.date_add) FROM shop_order o WHERE o.id_cart = l.id_cart AND o.valid
               AND o.date_add > l.date_add AND o.date_add <= {NOW_SQL}) AS ordered_at
    FROM first_sends l WHERE date_add <= {NOW_SQL}),
subjects AS (
    SELECT if(id_cart_rule > 0, 'voucher', 'no_voucher') AS variant, ordered_at,
           date_sub('hour', date_add, coalesce(ordered_at, {NOW_SQL})) AS duration_hours
    FROM followed),
steps AS (
    SELECT variant, duration_hours, (
        SELECT count(*) FROM subjects s
        WHERE s.variant = e.variant AND s.duration_hours >= e.duration_hours) AS at_risk, ordered
    FROM (SELECT variant, duration_hours, count(*) AS ordered FROM subjects
          WHERE ordered_at IS NOT NULL GROUP BY ALL) e)
SELECT *, product(1 - ordered / at_risk) OVER (PARTITION BY variant ORDER BY duration_hours)
    AS still_open
FROM steps
"""


def bought_through_other_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Find abandoned carts whose customer ordered through another cart within 7 days.

    The campaign itself does not detect these purchases.
    """
    return recovery.bought_through_other_cart(ShopTables.from_folder(spark, folder))


BOUGHT_THROUGH_OTHER_CART_SQL = f"""
WITH matches AS (
    SELECT c.id_cart, c.date_upd, b.id_order, b.id_cart AS bought_cart, b.date_add AS ordered_at
    FROM (SELECT * FROM cart c WHERE id_customer > 0 AND NOT {IS_ORDERED}) c
    JOIN shop_order b ON b.id_customer = c.id_customer AND b.valid
        AND b.date_add > c.date_upd AND b.date_add <= c.date_upd + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY c.id_cart ORDER BY b.date_add, b.id_order) = 1),
contents AS (SELECT id_cart, list(DISTINCT id_product) AS products FROM cart_product GROUP BY ALL)
SELECT m.id_cart, id_order, date_sub('second', date_upd, ordered_at) AS lag_seconds,
       coalesce(len(list_intersect(a.products, b.products)), 0) AS shared_products,
       EXISTS (SELECT 1 FROM log_email l WHERE l.id_email_type = 1 AND l.id_cart = m.id_cart
               AND l.date_add > m.ordered_at) AS mailed_afterwards
FROM matches m LEFT JOIN contents a ON a.id_cart = m.id_cart
LEFT JOIN contents b ON b.id_cart = m.bought_cart
"""


def frequency_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the logged messages that a cap of one per customer per 72 hours would have blocked."""
    return frequency.frequency_cap(scan_table(spark, folder, "log_email"))


FREQUENCY_CAP_SQL = """
WITH RECURSIVE sent AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id_customer ORDER BY date_add, id_log_email) AS place
    FROM log_email WHERE id_customer > 0),
walk(id_log_email, id_customer, place, last_id, last_at) AS (
    SELECT id_log_email, id_customer, place, id_log_email, date_add FROM sent WHERE place = 1
    UNION ALL
    SELECT s.id_log_email, s.id_customer, s.place,
           if(s.date_add >= last_at + INTERVAL 72 HOUR, s.id_log_email, last_id),
           if(s.date_add >= last_at + INTERVAL 72 HOUR, s.date_add, last_at)
    FROM walk w JOIN sent s ON s.id_customer = w.id_customer AND s.place = w.place + 1)
SELECT id_log_email, id_customer, last_id = id_log_email AS allowed,
       nullif(last_id, id_log_email) AS blocked_by
FROM walk
"""
