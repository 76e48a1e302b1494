"""Append vouchers to the stored voucher table and purge expired ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.times import timestamp_ntz_lit
from tillback.operators.relational import union_all, id_range_predicate
from tillback.operators.vouchers import (
    VOUCHER_COLUMNS,
    validate_vouchers,
    voucher_purge,
    vouchers_expired,
)
from tillback.settings import CODE_PREFIX
from tillback.sources.scratch import materialize, workspace
from tillback.sources.store import Transaction, Store, StoreVersion
from tillback.sources.tables import check_id_conflicts

VOUCHERS_TABLE = "cart_rule"
ISSUED_TABLE = "cart_rule_issued"
DELETED_TABLE = "cart_rule_deleted"
QUARANTINE_TABLE = "cart_rule_quarantine"
# Single-row high-water mark: the time of the last purge and the maximum ID issued by then.
LAST_PURGE_TABLE = "cart_rule_last_purge"


def current_vouchers(snapshot: StoreVersion, shop_vouchers: DataFrame) -> DataFrame:
    """Merge exported, stored and issued vouchers, deduplicating by ID and excluding purged ones.

    The shop's export may contain vouchers that earlier runs purged or never saw. If the shop has
    edited a voucher, for example to extend it, the exported row takes precedence. All sources are
    merged in a single aggregation. Reads are limited to vouchers issued since the last purge and
    to purged vouchers within the export's ID range.
    """
    issued_dfs = snapshot.read_existing(ISSUED_TABLE)
    for last_purge in snapshot.read_existing(LAST_PURGE_TABLE):
        issued_dfs = [
            df.filter(df.id_cart_rule > last_purge.first().id_cart_rule)
            for df in issued_dfs
        ]
    sources = [shop_vouchers, *snapshot.read_existing(VOUCHERS_TABLE), *issued_dfs]
    if len(sources) == 1:
        return shop_vouchers.select(*VOUCHER_COLUMNS)
    merge_inputs = [
        source.selectExpr(
            "id_cart_rule", f"struct({rank} rank, {', '.join(VOUCHER_COLUMNS)}) row"
        )
        for rank, source in enumerate(sources)
    ]
    purged = shop_vouchers.limit(0)
    if snapshot.has(DELETED_TABLE):
        purged = snapshot.read(
            DELETED_TABLE, id_range_predicate(shop_vouchers, "id_cart_rule")
        )
    merge_inputs.append(purged.selectExpr("id_cart_rule", "code AS purged_code"))
    merged = (
        union_all(merge_inputs)
        .groupBy("id_cart_rule")
        .agg(F.expr("min(row) AS row"), F.expr("max(purged_code) AS purged_code"))
        .filter("row IS NOT NULL AND (row.code = purged_code) IS NOT TRUE")
    )
    return materialize(merged.select("row.*").drop("rank"))


def check_voucher_ids(vouchers: DataFrame, shop_vouchers: DataFrame) -> None:
    """Raise if the shop uses an ID from ``vouchers`` with a different code."""
    candidates = shop_vouchers.filter(
        F.col("id_cart_rule") >= vouchers.agg(F.min("id_cart_rule")).scalar()
    )
    check_id_conflicts("cart_rule", vouchers, candidates, "id_cart_rule", ["code"])


def check_voucher_codes(vouchers: DataFrame, shop_vouchers: DataFrame) -> None:
    """Raise if the shop uses a code from ``vouchers`` with a different ID."""
    check_id_conflicts("cart_rule", vouchers, shop_vouchers, "code", ["id_cart_rule"])


def check_mailed_vouchers(snapshot: StoreVersion, shop_vouchers: DataFrame) -> None:
    """Raise if a shop voucher's ID conflicts with a mailed voucher that is not yet purged."""
    for issued in snapshot.read_existing(ISSUED_TABLE):
        for last_purge in snapshot.read_existing(LAST_PURGE_TABLE):
            issued = issued.filter(
                F.col("date_to") >= last_purge.select("purged_at").scalar()
            )
        check_voucher_ids(issued, shop_vouchers)


def voucher_history(snapshot: StoreVersion, shop_vouchers: DataFrame) -> DataFrame:
    """Return the ID and code of every current or deleted voucher. May contain duplicates."""
    tables = (
        shop_vouchers,
        *snapshot.read_existing(VOUCHERS_TABLE, ISSUED_TABLE, DELETED_TABLE),
    )
    return union_all(table.select("id_cart_rule", "code") for table in tables)


def voucher_append(store: Store, new_vouchers: DataFrame) -> None:
    """Append valid vouchers to the table and quarantine those that fail validation.

    Vouchers that were already saved, or already rejected for the same reason, are skipped.
    """
    txn = store.draft()
    new_vouchers = new_vouchers.select(*VOUCHER_COLUMNS)
    existing = voucher_history(txn.base, new_vouchers.limit(0))
    validated = validate_vouchers(new_vouchers, existing).join(
        existing, "id_cart_rule", "left_anti"
    )
    rejected = validated.filter("status != 'saved'")
    for quarantined in txn.base.read_existing(QUARANTINE_TABLE):
        rejected = rejected.join(quarantined, ["id_cart_rule", "status"], "left_anti")
    txn.append(QUARANTINE_TABLE, rejected.select(*VOUCHER_COLUMNS, "status"))
    txn.append(
        VOUCHERS_TABLE, validated.filter("status = 'saved'").select(*VOUCHER_COLUMNS)
    )
    txn.commit()


def stage_purge(
    txn: Transaction, shop_vouchers: DataFrame, run_id: str, now: datetime, prefix: str
) -> None:
    """Stage a rewrite of the voucher table without expired vouchers, and record the deletions."""
    staged_issued_dfs = [txn.written(ISSUED_TABLE)] if txn.holds(ISSUED_TABLE) else []
    existing = current_vouchers(txn.base, shop_vouchers)
    vouchers = union_all([existing, *staged_issued_dfs]).select(*VOUCHER_COLUMNS)
    if not txn.holds(DELETED_TABLE):
        expired = vouchers_expired(vouchers, now, prefix)
        txn.append(DELETED_TABLE, expired.withColumn("run_id", F.lit(run_id)))
    if not txn.holds(VOUCHERS_TABLE):
        txn.replace(VOUCHERS_TABLE, voucher_purge(vouchers, now, prefix))
    issued_dfs = [*staged_issued_dfs, *txn.base.read_existing(ISSUED_TABLE)]
    if issued_dfs and not txn.holds(LAST_PURGE_TABLE):
        max_id_df = union_all(issued_dfs).selectExpr(
            "coalesce(max(id_cart_rule), 0) AS id_cart_rule"
        )
        txn.replace(
            LAST_PURGE_TABLE, max_id_df.withColumn("purged_at", timestamp_ntz_lit(now))
        )


def purge_vouchers(
    store: Store, shop_vouchers: DataFrame, now: datetime, prefix: str = CODE_PREFIX
) -> None:
    """Purge expired vouchers outside a daily run. The table is replaced atomically on commit."""
    txn = store.draft()
    check_mailed_vouchers(txn.base, shop_vouchers)
    with workspace(store.spark):
        stage_purge(txn, shop_vouchers, f"purge {now}", now, prefix)
    txn.commit()
