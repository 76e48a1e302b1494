"""Tests that incremental jobs scan only the history that their new rows can affect."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.building import NOW, parse_timestamp, make_shop_tables
from tests.comparing import get_data_dir, rows
from tests.small_shop import VOUCHER_SETTINGS, ROWS
from tests.watching import counting_rows_read, get_pushed_filters, written_plans
from tillback.plans.daily_run import daily_run
from tillback.plans.report_history import (
    HISTORY_TABLE,
    refresh_history,
    get_refresh_outcome,
)
from tillback.plans.voucher_table import purge_vouchers
from tillback.queries import runs, streams
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables

STATS_COLUMNS = ("date_stat", "id_email_type", "nb", "nb_used")


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "9000",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def test_one_day_refresh_reads_fewer_rows_than_full_rebuild(spark, store, tmp_path):
    tables = ShopTables.from_folder(spark, get_data_dir("sf0.1"))
    before_cutoff = "date_add < TIMESTAMP_NTZ '2024-01-31'"
    refresh_history(
        store, tables.filtering(("log_email", "shop_order"), before_cutoff), "first"
    )
    with counting_rows_read(spark) as refresh_counts:
        refresh_history(store, tables, "second", parse_timestamp("2024-01-31"))
    rebuilt_store = Store(spark, str(tmp_path / "rebuilt"))
    with counting_rows_read(spark) as rebuild_counts:
        refresh_history(rebuilt_store, tables, "all")
    assert 0 < sum(refresh_counts) < sum(rebuild_counts)
    assert rows(store.read(HISTORY_TABLE), *STATS_COLUMNS) == rows(
        rebuilt_store.read(HISTORY_TABLE), *STATS_COLUMNS
    )


def test_refresh_handles_overlapping_ranges_and_cancelled_orders(spark, store):
    log = [(1, 1, 5, 1, 1, "2024-01-02"), (2, 1, 6, 1, 1, "2024-01-20 06:00")]
    orders = [
        (1, 1, True, 1, "2024-01-03"),
        (2, 2, True, 1, "2024-01-21"),
        (3, 3, True),
    ]
    redemptions = [(1, 6), (2, 5), (2, 5), (3, 6)]

    def run_refresh(refresh_id, since, log, orders):
        tables = make_shop_tables(
            spark, log_email=log, shop_order=orders, order_cart_rule=redemptions
        )
        refresh_history(store, tables, refresh_id, since and parse_timestamp(since))
        return [
            (row[3], row[5]) for row in rows(get_refresh_outcome(store, refresh_id))
        ]

    assert run_refresh("a", None, log[:1], orders[:1]) == [(0, "inserted")]
    assert run_refresh("b", "2024-01-20 12:00", log, orders) == [
        (2, "updated"),
        (2, "inserted"),
    ]
    assert run_refresh("c", "2024-01-01", log, orders) == [(2, "kept"), (2, "kept")]
    orders[1] = (2, 2, False, 1, "2024-01-21")
    assert run_refresh("d", "2024-01-21", log, orders) == [(0, "updated"), (2, "kept")]


def test_streaming_report_pushes_down_micro_batch_bounds(spark):
    with written_plans() as plans:
        streams.stream_conversion_report(spark, get_data_dir("sf0.001"))
    order_scans = get_pushed_filters(plans, "shop_order")
    assert order_scans and all(
        "LessThanOrEqual(id_order" in scan for scan in order_scans
    )
    tally_scans = get_pushed_filters(
        [plan for plan in plans if "LeftSemi" in plan], "voucher_tallies"
    )
    assert tally_scans and all(
        "LessThanOrEqual(id_cart_rule" in scan for scan in tally_scans
    )


def test_streaming_campaign_reads_only_recent_pending_carts(spark):
    with written_plans() as plans:
        streams.stream_campaign(spark, get_data_dir("sf0.001"))
    scans = get_pushed_filters(plans, "cart")
    assert scans and all("GreaterThanOrEqual(date_add" in scan for scan in scans)
    assert all("LessThanOrEqual(id_cart" in scan for scan in scans)


def test_purge_merges_layers_once_and_skips_already_merged_vouchers(spark, store):
    tables = make_shop_tables(spark, **ROWS)
    daily_run(tables, store, "one", NOW, replace(VOUCHER_SETTINGS, purge_enabled=True))
    with written_plans() as plans:
        purge_vouchers(store, tables.cart_rule, NOW + timedelta(days=20))
    (merge_plan,) = [plan for plan in plans if "cart_rule_deleted" in plan]
    assert "Join" not in "".join(plans)
    assert (
        "GreaterThan(id_cart_rule,206)"
        in get_pushed_filters([merge_plan], "cart_rule_issued")[0]
    )


def test_product_lists_and_message_bodies_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        messages_df = runs.campaign_voucher(spark, get_data_dir("sf0.001"))
    (product_list_plan,) = [
        plan for plan in plans if "collect_list(struct(unnumbered" in plan
    ]
    assert "body_html" in product_list_plan and "shop_customer" not in product_list_plan
    assert "Join" not in messages_df._jdf.queryExecution().sparkPlan().toString()
