"""Streaming queries run on a replay of the stored tables. Each returns its persisted output."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillback.functions.times import start_of_day
from tillback.plans.daily_run import OUTBOX_TABLE
from tillback.queries.defaults import NOW, BASE_SETTINGS
from tillback.queries.reports import CONVERSION_REPORT_SQL
from tillback.settings import REPORT_DAYS, Settings
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables
from tillback.streaming import campaign, feed, idle_carts, outcomes, visits
from tillback.streaming.replay import StreamReplayer

# The change feed continues past the export time until the end of that day.
FEED_CLOSE = start_of_day(NOW, 1)

_CHANGES = """(
    SELECT DISTINCT * FROM cart_event
    WHERE id_cart IS NOT NULL AND ts IS NOT NULL AND kind IN ('update', 'order'))"""


def _setup_replay(
    spark: SparkSession, folder: str
) -> tuple[ShopTables, StreamReplayer, Store]:
    tables = ShopTables.from_folder(spark, folder)
    return tables, StreamReplayer(spark, tables), Store.scratch(spark, "stream")


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the change feed: deduplicate events, quarantine invalid ones and flag late ones."""
    _, replayer, store = _setup_replay(spark, folder)
    replayer.run(feed.feed_ingest_job(replayer.stream("cart_event"), store))
    ingested_df = store.read(feed.CART_EVENT_TABLE).unionByName(
        store.read(feed.QUARANTINE_TABLE)
    )
    return ingested_df.select("id_event", "id_cart", "kind", "ts", "status", "late")


STREAM_FEED_INGEST_SQL = """
SELECT DISTINCT id_event, id_cart, kind, ts, CASE
    WHEN id_cart IS NULL OR id_cart <= 0 THEN 'no_cart'
    WHEN ts IS NULL THEN 'no_time'
    WHEN kind IS NULL OR kind NOT IN ('update', 'order') THEN 'bad_kind'
    ELSE 'accepted' END AS status,
    coalesce(ts_logged > ts + INTERVAL 4 HOUR, false) AS late
FROM cart_event
"""


def stream_cart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change feed into the cart state table and return each cart's current state."""
    _, replayer, store = _setup_replay(spark, folder)
    replayer.run(feed.cart_upsert_job(replayer.stream("cart_event"), store))
    return store.read(feed.CART_STATE_TABLE).select(*feed.CART_STATE_COLUMNS)


STREAM_CART_UPSERT_SQL = f"""
WITH latest AS (
    SELECT * FROM {_CHANGES} WHERE kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY ts DESC, id_event DESC) = 1),
totals AS (
    SELECT id_cart, count(*) FILTER (kind = 'update') AS updates,
           min(ts) FILTER (kind = 'order') AS ordered_at
    FROM {_CHANGES} GROUP BY id_cart)
SELECT id_cart, id_customer, id_lang, id_shop, date_add, ts AS date_upd, updates, ordered_at
FROM totals LEFT JOIN latest USING (id_cart)
"""


def stream_shop_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count updates, orders and distinct carts per shop in four-hour windows that slide hourly."""
    _, replayer, store = _setup_replay(spark, folder)
    replayer.run(feed.shop_activity_job(replayer.stream("cart_event"), store))
    return store.read(feed.ACTIVITY_TABLE)


STREAM_SHOP_ACTIVITY_SQL = f"""
SELECT period_start, coalesce(id_shop, 0) AS id_shop, count(*) FILTER (kind = 'update') AS updates,
       count(*) FILTER (kind = 'order') AS order_count, count(DISTINCT id_cart) AS carts
FROM (SELECT *, date_trunc('hour', ts) - to_hours(unnest(range(4))) AS period_start FROM {_CHANGES})
GROUP BY 1, 2
"""


def stream_customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize customer events with a four-hour gap and flag visits that led to an order."""
    _, replayer, store = _setup_replay(spark, folder)
    replayer.run(visits.customer_visits_job(replayer.stream("cart_event"), store))
    return visits.read_visits(store)


STREAM_CUSTOMER_VISITS_SQL = f"""
WITH paused AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY id_customer ORDER BY ts) + INTERVAL 4 HOUR AS pause
    FROM {_CHANGES} WHERE id_customer > 0),
numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY id_customer ORDER BY ts) AS visit
    FROM paused)
SELECT id_customer, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS changes,
       count(DISTINCT id_cart) AS carts, bool_or(kind = 'order') AS ordered
FROM numbered GROUP BY id_customer, visit
"""


def stream_idle_carts(
    spark: SparkSession,
    folder: str,
    lateness: timedelta | None = None,
    close: datetime = FEED_CLOSE,
) -> DataFrame:
    """Emit each cart once, when it has been idle for four hours without an order.

    By default ``lateness`` spans the whole feed, so no event is late regardless of arrival order.
    """
    _, replayer, store = _setup_replay(spark, folder)
    events_df, span = replayer.whole_feed(close)
    lateness, max_ahead = (
        (span, span) if lateness is None else (lateness, idle_carts.CLOCK_SKEW)
    )
    job = idle_carts.idle_carts_job(
        events_df, store, lateness, close, max_ahead=max_ahead
    )
    replayer.run(job, lambda: idle_carts.advance_clock(store, close, lateness))
    return store.read(idle_carts.IDLE_CARTS_TABLE).drop("emitted_in")


_IDLE_CARTS_OF_CHANGES = f"""
updates AS (
    SELECT *, ts + INTERVAL 4 HOUR AS idle_at FROM changes WHERE kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY id_cart, ts ORDER BY id_event DESC) = 1)
SELECT id_cart, id_customer, id_lang, id_shop, idle_at FROM updates u
WHERE date_add >= idle_at::DATE - 7 AND idle_at <= TIMESTAMP '{FEED_CLOSE}'
  AND NOT EXISTS (SELECT 1 FROM changes e WHERE e.id_cart = u.id_cart AND e.kind = 'update'
                  AND e.ts > u.ts AND e.ts < u.idle_at)
  AND NOT EXISTS (SELECT 1 FROM changes e WHERE e.id_cart = u.id_cart AND e.kind = 'order'
                  AND e.ts <= u.idle_at)
QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY ts) = 1
"""

STREAM_IDLE_CARTS_SQL = f"WITH changes AS {_CHANGES}, {_IDLE_CARTS_OF_CHANGES}"


def stream_late_event_cutoff(
    spark: SparkSession,
    folder: str,
    lateness: timedelta = timedelta(hours=1),
    deliveries: int = 9,
) -> DataFrame:
    """Emit idle carts with low latency, dropping events that exceed the allowed lateness.

    Each cart is emitted in the replay batch in which the watermark passes its idle time. Which
    carts are emitted, and which events are dropped and stored, does not depend on the number of
    batches (``deliveries``).
    """
    tables = ShopTables.from_folder(spark, folder)
    store = Store.scratch(spark, "stream")
    replayer = StreamReplayer(spark, tables, deliveries)
    job = idle_carts.idle_carts_job(
        replayer.stream("cart_event"), store, lateness, FEED_CLOSE
    )
    replayer.run(
        job, lambda: idle_carts.advance_clock(store, FEED_CLOSE, lateness), prompt=True
    )
    return store.read(idle_carts.IDLE_CARTS_TABLE).drop("emitted_in")


STREAM_LATE_EVENT_CUTOFF_SQL = f"""
WITH changes AS (
    SELECT * FROM {_CHANGES}
    WHERE ts_logged < ts + INTERVAL 1 HOUR AND ts <= ts_logged + INTERVAL 10 MINUTE),
{_IDLE_CARTS_OF_CHANGES}
"""


def stream_campaign(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = BASE_SETTINGS,
) -> DataFrame:
    """Run the campaign on each micro-batch of the feed and aggregate the outbox by customer."""
    tables, replayer, store = _setup_replay(spark, folder)
    events_df = replayer.stream("cart_event")
    replayer.run(
        campaign.campaign_job(events_df, store, settings, lambda: tables, lambda: now)
    )
    send_counts_df = (
        store.read(OUTBOX_TABLE).groupBy("id_cart").agg(F.expr("count(*) AS times"))
    )
    return (
        send_counts_df.join(tables.cart, "id_cart")
        .groupBy("id_customer")
        .agg(
            F.expr("max(struct(date_upd, id_cart)).id_cart AS id_cart"),
            F.expr("sum(times) AS messages"),
            F.expr("count_if(times > 1) AS repeats"),
        )
    )


def stream_conversion_report(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Incrementally update the conversion report from the send log and redemption streams."""
    tables, replayer, store = _setup_replay(spark, folder)
    log_df = replayer.stream("log_email")
    redemptions_df = replayer.stream("order_cart_rule")
    since = start_of_day(now, -REPORT_DAYS)
    replayer.run(
        outcomes.conversion_report_job(
            log_df, redemptions_df, tables.shop_order, store, since
        )
    )
    return store.read(outcomes.LIVE_REPORT_TABLE)


STREAM_CONVERSION_REPORT_SQL = (
    f"SELECT * EXCLUDE (id_email_type) FROM ({CONVERSION_REPORT_SQL})"
)


def stream_recovered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Match each cart reminder against the order stream to determine if the cart was recovered."""
    _, replayer, store = _setup_replay(spark, folder)
    log_df = replayer.stream("log_email")
    orders_df = replayer.stream("shop_order")
    replayer.run(outcomes.recovered_orders_job(log_df, orders_df, store))
    return store.read(outcomes.OUTCOMES_TABLE).drop("day")


STREAM_RECOVERED_ORDERS_SQL = """
SELECT id_log_email, l.id_cart, l.date_add AS sent_at, id_order, o.date_add AS ordered_at
FROM log_email l LEFT JOIN (SELECT * FROM shop_order WHERE valid) o ON o.id_cart = l.id_cart
    AND o.date_add > l.date_add AND o.date_add <= l.date_add + INTERVAL 7 DAY
WHERE id_email_type = 1 AND l.id_cart IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_log_email ORDER BY o.date_add, id_order) = 1
"""
