"""Sessionize each customer's cart changes into visits that end after an idle timeout.

A session window would put all of a customer's changes in one task, and a shared account's visit
never ends. Changes are instead pre-aggregated into buckets by customer, cart and time slot, with
slots as long as the idle timeout. All of a customer's changes in one slot belong to the same visit,
so only the slots, a few per day, need to be sorted per customer.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillback.functions.rules import null_as_false
from tillback.functions.times import to_calendar_date, floor_time_slot
from tillback.operators.relational import lookup_join
from tillback.settings import IDLE_HOURS
from tillback.sources.scratch import materialize, materialize_if_nonempty
from tillback.sources.store import Transaction, Store, StoreVersion
from tillback.streaming.feed import deduplicate_changes, filter_valid_changes
from tillback.streaming.job import StreamJob

VISITS_TABLE = "customer_visits"
VISIT_BUCKETS_TABLE = "customer_visit_cells"

_VISIT_KEY = ["id_customer", "visit_start"]
_VISIT_COLUMNS = [*_VISIT_KEY, "visit_end", "changes", "carts", "ordered"]


def customer_visits_job(
    feed: DataFrame,
    store: Store,
    lateness: timedelta | None = None,
    idle_hours: int = IDLE_HOURS,
) -> StreamJob:
    """Build a streaming job that maintains a table of customer visits, including open ones.

    Each batch recomputes only the visits that its changes can extend or merge. A visit merged into
    another is overwritten by a tombstone (null ``changes``), which :func:`read_visits` filters out.
    """
    idle_timeout = timedelta(hours=idle_hours)
    changes = filter_valid_changes(feed.filter("id_customer > 0"), lateness)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_changes = deduplicate_changes(
            batch_df, txn, "id_customer", "id_cart", "kind", "ts"
        )
        buckets = txn.append(
            VISIT_BUCKETS_TABLE, aggregate_visit_buckets(new_changes, idle_timeout)
        )
        reopened_visits = _find_reopened_visits(txn.base, buckets, idle_timeout)
        if reopened_visits is None:
            visits = sessionize_buckets(buckets, idle_timeout)
        else:
            affected_buckets = buckets.unionByName(
                materialize(
                    _get_buckets_for_visits(txn.base, reopened_visits, idle_timeout)
                )
            )
            recomputed_visits = sessionize_buckets(affected_buckets, idle_timeout)
            visits = recomputed_visits.join(
                reopened_visits.withColumnRenamed("visit_end", "old_end"),
                _VISIT_KEY,
                "full",
            )
            visits = visits.withColumn("visit_end", F.coalesce("visit_end", "old_end"))
        # Spark supports Parquet data skipping on dates, but not on TIMESTAMP_NTZ columns.
        txn.upsert(
            VISITS_TABLE,
            visits.select(
                *_VISIT_COLUMNS, to_calendar_date("visit_end").alias("ended_on")
            ),
            _VISIT_KEY,
        )

    return StreamJob("customer_visits", changes, store, process_batch)


def read_visits(store: Store) -> DataFrame:
    """Return the visits stored so far, excluding tombstones."""
    return (
        store.read(VISITS_TABLE).filter("changes IS NOT NULL").select(*_VISIT_COLUMNS)
    )


def aggregate_visit_buckets(changes: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Aggregate deduplicated changes by customer, cart and time slot."""
    return changes.groupBy(
        "id_customer", "id_cart", floor_time_slot("ts", idle_timeout).alias("slot")
    ).agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count(*) AS changes"),
        F.expr("max(kind = 'order') AS ordered"),
    )


def sessionize_buckets(buckets: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Group each customer's buckets into visits, split at gaps of ``idle_timeout`` or more."""
    customer_window = Window.partitionBy("id_customer").orderBy("slot")
    is_same_visit = null_as_false(
        F.col("first_ts") < F.lag("last_ts").over(customer_window) + F.lit(idle_timeout)
    )
    slots = (
        buckets.groupBy("id_customer", "slot")
        .agg(F.expr("min(first_ts) AS first_ts"), F.expr("max(last_ts) AS last_ts"))
        .withColumn("opens_at", F.when(~is_same_visit, F.col("first_ts")))
        .select(
            "id_customer",
            "slot",
            F.max("opens_at").over(customer_window).alias("visit_start"),
        )
    )
    return (
        lookup_join(buckets, slots, ["id_customer", "slot"])
        .groupBy(*_VISIT_KEY)
        .agg(
            F.expr("max(last_ts) AS visit_end"),
            F.expr("sum(changes) AS changes"),
            F.expr("count(DISTINCT id_cart) AS carts"),
            F.expr("max(ordered) AS ordered"),
        )
    )


def _find_reopened_visits(
    snapshot: StoreVersion, buckets: DataFrame, idle_timeout: timedelta
) -> DataFrame | None:
    """Return stored visits that had not timed out by their customer's earliest new change."""
    if not snapshot.has(VISITS_TABLE):
        return None
    cutoff = F.min("first_ts") - F.lit(idle_timeout)
    recent_visits = snapshot.read(
        VISITS_TABLE,
        F.col("ended_on") >= buckets.agg(to_calendar_date(cutoff)).scalar(),
    )
    customer_cutoffs = buckets.groupBy("id_customer").agg(cutoff.alias("reach"))
    candidate_visits = lookup_join(recent_visits, customer_cutoffs, "id_customer")
    return materialize_if_nonempty(
        candidate_visits.filter("changes IS NOT NULL AND visit_end > reach").select(
            *_VISIT_KEY, "visit_end"
        )
    )


def _get_buckets_for_visits(
    snapshot: StoreVersion, visits: DataFrame, idle_timeout: timedelta
) -> DataFrame:
    """Return each customer's stored buckets from their earliest visit in ``visits`` onward."""
    start_slot = floor_time_slot(F.min("visit_start"), idle_timeout).alias("since")
    recent_buckets = snapshot.read(
        VISIT_BUCKETS_TABLE, F.col("slot") >= visits.agg(start_slot).scalar()
    )
    customer_start_slots = visits.groupBy("id_customer").agg(start_slot)
    return (
        lookup_join(recent_buckets, customer_start_slots, "id_customer")
        .filter("slot >= since")
        .drop("since")
    )
