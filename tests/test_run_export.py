"""Tests for exporting a run to the shop and rejecting IDs that the shop has since used."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import NOW, make_shop_tables, table
from tests.comparing import rows, values
from tests.small_shop import VOUCHER_SETTINGS, ROWS
from tests.watching import written_plans
from tillback.operators.vouchers import voucher_code
from tillback.plans.daily_run import daily_run
from tillback.plans.run_export import UnfinishedRunError, export_run
from tillback.plans.send_log import compact_log, current_log
from tillback.plans.voucher_table import VOUCHERS_TABLE, purge_vouchers
from tillback.settings import Settings
from tillback.sources.store import Store
from tillback.sources.tables import IdConflictError

# The secret is a dummy value for tests.
SETTINGS = replace(
    VOUCHER_SETTINGS, purge_enabled=True, secret="made-up-and-easy-to-spot"
)


@pytest.fixture(scope="module")
def tables(spark):
    return make_shop_tables(spark, **ROWS)


@pytest.fixture(scope="module")
def finished(spark, tables, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("finished")))
    with written_plans() as plans:
        daily_run(tables, store, "day/1", NOW, SETTINGS)
    assert SETTINGS.secret not in "".join(plans)
    daily_run(tables, store, "idle", NOW, Settings())
    return store


def append_row(spark, tables, table_name, row):
    return tables.replacing(
        **{table_name: tables[table_name].union(table(spark, table_name, [row]))}
    )


def test_applying_export_reproduces_post_run_tables(tables, finished, tmp_path):
    exported = export_run(tables, finished, "day/1", str(tmp_path))
    vouchers_df = tables.cart_rule.union(exported["voucher_added"]).subtract(
        exported["voucher_deleted"]
    )
    log_df = tables.log_email.union(exported["log_added"])
    assert rows(vouchers_df) == rows(finished.read(VOUCHERS_TABLE))
    assert rows(log_df) == rows(
        current_log(finished.latest(), tables.log_email).drop("log_date")
    )
    voucher_name = SETTINGS.voucher_name
    assert rows(exported["name_added"]) == [
        (n, i, voucher_name) for n in range(201, 207) for i in (1, 2, 3)
    ]

    updated_tables = tables.replacing(cart_rule=vouchers_df, log_email=log_df)
    reexported = export_run(updated_tables, finished, "day/1", str(tmp_path))
    assert rows(reexported["voucher_added"]) == rows(exported["voucher_added"])
    assert [path.name for path in tmp_path.iterdir()] == ["run-day%2F1"]
    assert not any(
        df.count()
        for df in export_run(tables, finished, "idle", str(tmp_path)).values()
    )


def test_unfinished_run_or_failed_export_publishes_nothing(
    tables, finished, tmp_path, monkeypatch
):
    with pytest.raises(UnfinishedRunError):
        export_run(tables, finished, "day/2", str(tmp_path))

    def fail_on_last_write(writer, path, original_write=DataFrameWriter.parquet):
        if "voucher_deleted" in path:
            raise OSError("the disk is full")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_last_write)
    with pytest.raises(OSError, match="full"):
        export_run(tables, finished, "day/1", str(tmp_path))
    assert not list(tmp_path.glob("[!_]*"))


def test_id_or_code_conflict_fails_before_writing(spark, tables, finished, tmp_path):
    code = values(finished.read(VOUCHERS_TABLE).filter("id_cart_rule = 201"), "code")[0]
    voucher_id_conflict = append_row(spark, tables, "cart_rule", (203, 1, "SHOP-OWN"))
    log_id_conflict = append_row(spark, tables, "log_email", (9, 3, 0, 1, None, NOW))
    for shop_tables in (
        voucher_id_conflict,
        log_id_conflict,
        append_row(spark, tables, "cart_rule", (900, 1, code)),
    ):
        with pytest.raises(IdConflictError):
            export_run(shop_tables, finished, "day/1", str(tmp_path))
    paths_before = finished.folder.names("*/*")
    for shop_tables in (voucher_id_conflict, log_id_conflict):
        with pytest.raises(IdConflictError):
            daily_run(shop_tables, finished, "day/2", NOW, SETTINGS)
    with pytest.raises(IdConflictError, match="cart_rule.id_cart_rule 203"):
        purge_vouchers(finished, voucher_id_conflict.cart_rule, NOW)
    assert finished.folder.names("*/*") == paths_before and not list(tmp_path.iterdir())
    assert current_log(finished.latest(), log_id_conflict.log_email).count() == 14


def test_run_can_be_exported_after_log_compaction(tables, store, tmp_path):
    daily_run(tables, store, "one", NOW, SETTINGS)
    compact_log(store, date(2024, 3, 1))
    assert export_run(tables, store, "one", str(tmp_path))["log_added"].count() == 6


def test_secret_does_not_leak_into_query_plans(spark, capsys):
    codes_df = voucher_code(spark.range(3).toDF("id_cart"), SETTINGS.secret)
    codes_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        codes_df.explain(mode)
    explain_output = capsys.readouterr().out
    assert "sha2" in explain_output and SETTINGS.secret not in explain_output
