"""Export a completed run as Parquet files for the shop to import, so its codes can be redeemed."""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame

from tillback.operators.relational import union_all
from tillback.operators.vouchers import VOUCHER_COLUMNS
from tillback.plans.daily_run import run_job_name
from tillback.plans.send_log import ARCHIVE_TABLE, LOG_TABLE, check_log_ids
from tillback.plans.voucher_table import (
    DELETED_TABLE,
    ISSUED_TABLE,
    check_voucher_codes,
    check_voucher_ids,
)
from tillback.sources.files import Folder
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables

CHANGE_TYPES = ("voucher_added", "name_added", "log_added", "voucher_deleted")


class UnfinishedRunError(LookupError):
    """Raised when the store has no completed run with the given ID."""


def export_run(
    tables: ShopTables, store: Store, run_id: str, output_path: str
) -> dict[str, DataFrame]:
    """Write a run's changes to ``<output_path>/run-<id>/<change_type>.parquet`` and read them back.

    ``voucher_added`` and ``log_added`` hold rows to insert into the shop's tables, ``name_added``
    holds each new voucher's name per language, and ``voucher_deleted`` holds the rows to delete.
    The directory is published atomically and is never overwritten. ``tables`` must reflect the
    shop's current state: if an ID or code conflicts with a different record there,
    ``IdConflictError`` is raised before anything is written.
    """
    snapshot = store.latest()
    if not snapshot.finished(run_job_name(run_id)):
        raise UnfinishedRunError(f"{store.root} has no finished run {run_id!r}")

    def read_run_rows(schema_df: DataFrame, *table_names: str) -> DataFrame:
        run_dfs = [
            df.filter(df.run_id == run_id)
            for df in snapshot.read_existing(*table_names)
        ]
        return union_all([schema_df.limit(0), *run_dfs]).select(*schema_df.columns)

    issued_schema_df = tables.cart_rule.selectExpr(
        "*", "CAST(NULL AS MAP<BIGINT, STRING>) AS name"
    )
    issued = read_run_rows(issued_schema_df, ISSUED_TABLE)
    deleted = read_run_rows(tables.cart_rule, DELETED_TABLE)
    log_rows = read_run_rows(tables.log_email, LOG_TABLE, ARCHIVE_TABLE)
    check_voucher_ids(union_all([issued, deleted]), tables.cart_rule)
    check_voucher_codes(issued, tables.cart_rule)
    check_log_ids(log_rows, tables.log_email)

    folder = Folder(store.spark, output_path)
    run_dir = f"run-{quote(run_id, safe='')}"
    if not folder.exists(run_dir):
        voucher_names = issued.selectExpr(
            "id_cart_rule", "explode(name) AS (id_lang, name)"
        )
        changes = (issued.select(*VOUCHER_COLUMNS), voucher_names, log_rows, deleted)
        staging_dir = f"_unfinished-{uuid4().hex}"
        for change_type, df in zip(CHANGE_TYPES, changes, strict=True):
            df.write.parquet(folder.path(f"{staging_dir}/{change_type}.parquet"))
        folder.move(staging_dir, run_dir)
    return {
        name: store.spark.read.parquet(folder.path(f"{run_dir}/{name}.parquet"))
        for name in CHANGE_TYPES
    }
