"""Append to, read and archive the stored send log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.times import to_calendar_date
from tillback.operators.bloom import build_bloom_filter
from tillback.operators.relational import union_all
from tillback.operators.send_log import campaign_messages, reminded_carts
from tillback.settings import CART_CAMPAIGN_TYPE
from tillback.sources.schemas import SCHEMAS
from tillback.sources.store import Transaction, Store, StoreVersion
from tillback.sources.tables import InvalidTableError, check_columns, check_id_conflicts

LOG_TABLE = "log_email"
ARCHIVE_TABLE = "log_email_archive"
ARCHIVED_IDS_TABLE = "log_email_archived_ids"
MAILED_CARTS_TABLE = "mailed_carts"
SUPPRESSED_CARTS_TABLE = "suppressed_carts"
MAILED_FILTER_TABLE = "mailed_carts_filter"

_LOG_SCHEMA = SCHEMAS["log_email"]
_PARTITION_COLUMNS = ["log_date"]
# Log rows with the same ID are the same message only if these columns also match.
_MESSAGE_KEY = ("id_email_type", "id_cart", "date_add")


def log_append(txn: Transaction, new_rows: DataFrame, run_id: str) -> DataFrame:
    """Append rows to the log, partitioned by date so reads of recent days can prune partitions."""
    with_run_id = new_rows.select(*_LOG_SCHEMA.columns, F.lit(run_id).alias("run_id"))
    return txn.append(LOG_TABLE, _with_log_date(with_run_id), _PARTITION_COLUMNS)


def append_external_log(store: Store, batch: DataFrame, run_id: str) -> None:
    """Append log rows from an external sender, skipping IDs that are already stored or archived.

    The whole batch is rejected if any row has a null ID, type, voucher ID or timestamp.
    """
    check_columns("log_email", batch)
    null_count_exprs = [
        f"count_if({name} IS NULL) AS {name}" for name in _LOG_SCHEMA.required
    ]
    stats_df = batch.selectExpr(
        "min(id_log_email) AS low", "max(id_log_email) AS high", *null_count_exprs
    )
    stats = stats_df.first()
    for name in _LOG_SCHEMA.required:
        if stats[name]:
            raise InvalidTableError(
                f"log_email.{name} is null in {stats[name]} delivered rows"
            )

    txn = store.draft()
    new_rows = batch.dropDuplicates(["id_log_email"])
    for stored_log in txn.base.read_existing(LOG_TABLE, ARCHIVE_TABLE):
        # The range predicate lets the scan skip files outside the batch's ID range.
        overlap = stored_log.filter(
            F.col("id_log_email").between(stats.low, stats.high)
        )
        new_rows = new_rows.join(overlap, "id_log_email", "left_anti")
    # Rebalance to write few files per partition while still splitting skewed dates across tasks.
    log_append(
        txn, _with_log_date(new_rows).hint("rebalance", *_PARTITION_COLUMNS), run_id
    )
    txn.commit()


def compact_log(store: Store, cutoff_date: date) -> None:
    """Archive rows dated before ``cutoff_date`` and update the mailed carts table.

    Runs then read that table instead of the archive. It keeps cumulative counts, so later
    compactions do not need to scan the archive either.
    """
    txn = store.draft()
    live_log = txn.base.read(LOG_TABLE)
    is_old = F.col("log_date") < cutoff_date
    archived = txn.append(ARCHIVE_TABLE, live_log.filter(is_old), _PARTITION_COLUMNS)
    max_id_exprs = (
        "max(id_log_email) AS id_log_email",
        "max(id_cart_rule) AS id_cart_rule",
    )
    txn.append(ARCHIVED_IDS_TABLE, archived.selectExpr(*max_id_exprs))
    txn.replace(LOG_TABLE, live_log.filter(~is_old), _PARTITION_COLUMNS)

    sends = (
        campaign_messages(live_log)
        .filter("id_cart IS NOT NULL")
        .withColumn("old", is_old)
    )
    send_stats = sends.selectExpr(
        "id_cart",
        "date_add AS first_sent",
        "date_add AS last_sent",
        "if(old, 1L, 0L) AS archived_rows",
        "if(old, 0L, 1L) AS live_rows",
    )
    previous_stats = [
        df.drop("live_rows") for df in txn.base.read_existing(MAILED_CARTS_TABLE)
    ]
    mailed_carts = (
        union_all([send_stats, *previous_stats])
        .groupBy("id_cart")
        .agg(
            F.expr("min(first_sent) AS first_sent"),
            F.expr("max(last_sent) AS last_sent"),
            F.expr("sum(archived_rows) AS archived_rows"),
            F.expr("coalesce(sum(live_rows), 0) AS live_rows"),
        )
    )
    txn.replace(MAILED_CARTS_TABLE, mailed_carts)
    txn.commit()


def store_mailed_filter(store: Store, shop_log: DataFrame) -> None:
    """Store a Bloom filter of all carts mailed so far, using under two bytes per cart."""
    txn = store.draft()
    mailed_carts = reminded_carts(mailing_history(txn.base, shop_log))
    txn.replace(MAILED_FILTER_TABLE, build_bloom_filter(mailed_carts, "id_cart"))
    txn.commit()


def check_log_ids(log_rows: DataFrame, shop_log: DataFrame) -> None:
    """Raise if the shop's log uses an ID from ``log_rows`` for a different message."""
    candidates = shop_log.filter(
        F.col("id_log_email") >= log_rows.agg(F.min("id_log_email")).scalar()
    )
    check_id_conflicts("log_email", log_rows, candidates, "id_log_email", _MESSAGE_KEY)


def current_log(snapshot: StoreVersion, shop_log: DataFrame) -> DataFrame:
    """Return the union of the shop's log and the stored log, deduplicated by message, for reports.

    Filter on ``log_date`` to prune archive partitions.
    """
    if not snapshot.has(LOG_TABLE):
        return shop_log
    stored_log = union_all(snapshot.read_existing(LOG_TABLE, ARCHIVE_TABLE)).drop(
        "run_id"
    )
    message_struct = F.struct(*_MESSAGE_KEY)
    join_keys = ["id_log_email", "log_date", "message"]
    stored_keyed, shop_keyed = (
        df.withColumn("message", message_struct)
        for df in (stored_log, _with_log_date(shop_log))
    )
    return stored_log.unionByName(
        shop_keyed.join(stored_keyed, join_keys, "left_anti").drop("message")
    )


def mailing_history(snapshot: StoreVersion, shop_log: DataFrame) -> DataFrame:
    """Return rows that together cover all mailed or suppressed carts and the maximum logged IDs."""
    cart_dfs = [
        carts.select("id_cart", F.lit(CART_CAMPAIGN_TYPE).alias("id_email_type"))
        for carts in snapshot.read_existing(MAILED_CARTS_TABLE, SUPPRESSED_CARTS_TABLE)
    ]
    history = union_all(
        [shop_log, *snapshot.read_existing(LOG_TABLE, ARCHIVED_IDS_TABLE), *cart_dfs]
    )
    return history.select("id_log_email", "id_email_type", "id_cart_rule", "id_cart")


def _with_log_date(log: DataFrame) -> DataFrame:
    return log.withColumn("log_date", to_calendar_date("date_add"))
