"""Tests for the daily run: stored output, reruns, interruptions and disabled features."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.building import NOW, parse_timestamp, make_shop_tables, table
from tests.comparing import rows, values
from tests.small_shop import (
    FIRST_RUN_CART_IDS,
    VOUCHER_SETTINGS,
    NO_VOUCHER_SETTINGS,
    ROWS,
    SECOND_RUN_CART_IDS,
)
from tillback.plans.daily_run import OUTBOX_TABLE, daily_run, get_run_changes
from tillback.plans.send_log import LOG_TABLE, compact_log, current_log
from tillback.plans.voucher_table import ISSUED_TABLE, VOUCHERS_TABLE
from tillback.queries.runs import RunInterrupted, make_interrupt_hook
from tillback.settings import Scope, Settings


@pytest.fixture(scope="module")
def tables(spark):
    return make_shop_tables(spark, **ROWS)


def get_changed_ids(store, run_id, effect):
    return values(
        get_run_changes(store, run_id).filter(f"effect = '{effect}'"), "ref_id"
    )


def collect_by_cart(df):
    return {row.id_cart: row for row in df.collect()}


def test_messages_are_personalised_localised_and_logged(tables, store):
    assert daily_run(tables, store, "one", NOW, NO_VOUCHER_SETTINGS)
    outbox = collect_by_cart(store.read(OUTBOX_TABLE))

    assert (outbox[1].to_email, outbox[1].to_name) == (
        "c1@mail.example",
        "A&B {email} ",
    )
    assert outbox[1].body_txt == "A&B {email} https://s1.example/order"
    mug = "https://s1.example/kitchen/1-mug.html"
    tea = "https://s1.example/2-tea.html"
    assert outbox[1].body_html == (
        f'<p>A&amp;B {{email}}</p><table><tr><td><a href="{mug}" title="Mug">'
        '<img src="https://s1.example/11-small_default/mug.jpg" alt="Mug"></a></td>'
        f'<td><a href="{mug}">Mug</a></td></tr>'
        f'<tr><td><a href="{tea}" title="Thé &quot;vert&quot;">'
        '<img src="" alt="Thé &quot;vert&quot;"></a></td>'
        f'<td><a href="{tea}">Th&eacute; &quot;vert&quot;</a></td></tr></table>'
    )
    french_message = outbox[2]
    assert (french_message.subject, french_message.body_html) == (
        "Resté",
        "Shop &lt;1&gt;",
    )
    assert french_message.body_txt == "Shop <1> {products_cart} {days}"
    assert french_message.unbound == ["days", "products_cart"]
    assert (outbox[4].iso_code, outbox[4].body_txt) == (
        "en",
        "First4 https://s2.example/order",
    )

    log_rows = rows(
        store.read(LOG_TABLE),
        "id_log_email",
        "id_email_type",
        "id_cart_rule",
        "id_cart",
    )
    assert log_rows == [
        (log_id, 1, 0, cart_id)
        for log_id, cart_id in enumerate(FIRST_RUN_CART_IDS, start=8)
    ]
    assert not store.latest().has(ISSUED_TABLE)
    reexported_log_df = tables.log_email.unionByName(
        store.read(LOG_TABLE).drop("run_id", "log_date")
    )
    assert current_log(store.latest(), reexported_log_df).count() == 13


def test_runs_are_incremental_across_log_compaction(tables, store):
    settings = replace(VOUCHER_SETTINGS, purge_enabled=True)
    daily_run(tables, store, "one", NOW, settings)
    assert not daily_run(tables, store, "one", NOW + timedelta(hours=1), settings)
    assert collect_by_cart(store.read(ISSUED_TABLE))[1].asDict() == {
        "id_cart": 1,
        "id_cart_rule": 201,
        "id_customer": 1,
        "code": collect_by_cart(store.read(OUTBOX_TABLE))[1].body_txt.removeprefix(
            "7.5% for 10 days: "
        ),
        "reduction_percent": Decimal("7.50"),
        "date_from": NOW,
        "date_to": parse_timestamp("2024-02-10"),
        "quantity": 1,
        "quantity_per_user": 1,
        "cart_rule_restriction": True,
        "minimum_amount": 0,
        "active": True,
        "name": dict.fromkeys((1, 2, 3), settings.voucher_name),
        "run_id": "one",
    }
    assert get_changed_ids(store, "one", "voucher_deleted") == [104, 105]

    compact_log(store, date(2024, 3, 1))
    daily_run(tables, store, "two", NOW, settings)
    assert get_changed_ids(store, "two", "message_added") == SECOND_RUN_CART_IDS
    assert get_changed_ids(store, "two", "voucher_deleted") == []
    assert rows(store.read(LOG_TABLE), "id_log_email", "id_cart_rule") == [
        (14, 207),
        (15, 208),
    ]
    remaining_ids = values(store.read(VOUCHERS_TABLE), "id_cart_rule")
    assert remaining_ids == [101, 102, 103, 106, 107, *range(201, 209)]

    daily_run(tables, store, "three", parse_timestamp("2024-02-11"), settings)
    assert get_changed_ids(store, "three", "message_added") == []
    assert values(store.read(VOUCHERS_TABLE), "id_cart_rule") == [103, 106, 107]


def test_interrupted_run_commits_nothing_and_resumes_from_staged_writes(
    spark, tables, store, tmp_path
):
    settings = replace(VOUCHER_SETTINGS, purge_enabled=True)
    orders_df = table(spark, "shop_order", enumerate(range(20)))
    all_ordered_tables = tables.replacing(
        shop_order=orders_df, cart_product=table(spark, "cart_product")
    )
    for step in ("recipients", "vouchers", "messages", "log", "purge"):
        input_tables = tables if step == "recipients" else all_ordered_tables
        with pytest.raises(RunInterrupted):
            daily_run(
                input_tables, store, "one", NOW, settings, make_interrupt_hook(step)
            )
        assert not store.latest().tables

    daily_run(all_ordered_tables, store, "one", NOW, settings)
    for effect in ("voucher_added", "message_added", "log_added"):
        assert get_changed_ids(store, "one", effect) == FIRST_RUN_CART_IDS
    for name in (ISSUED_TABLE, OUTBOX_TABLE, LOG_TABLE):
        assert len(list(tmp_path.glob(f"store/{name}/*/*"))) == 1


def test_restart_with_different_settings_discards_staged_writes(tables, store):
    with pytest.raises(RunInterrupted):
        daily_run(
            tables, store, "one", NOW, VOUCHER_SETTINGS, make_interrupt_hook("vouchers")
        )
    daily_run(tables, store, "one", NOW, NO_VOUCHER_SETTINGS)
    assert not store.latest().has(ISSUED_TABLE)
    assert set(values(store.read(OUTBOX_TABLE), "variant")) == {"no_voucher"}


def test_scopes_share_id_sequences(tables, store):
    scopes = [Scope((1,)), Scope((2,), True, 5, 1), Scope((3,), True, 20, 3)]
    daily_run(tables, store, "one", NOW, replace(VOUCHER_SETTINGS, scopes=scopes))
    assert rows(
        store.read(ISSUED_TABLE),
        "id_cart_rule",
        "id_cart",
        "reduction_percent",
        "date_to",
    ) == [
        (201, 4, 5, parse_timestamp("2024-02-01")),
        (202, 14, 20, parse_timestamp("2024-02-03")),
    ]
    assert values(store.read(LOG_TABLE), "id_log_email") == list(range(8, 15))
    assert values(store.read(OUTBOX_TABLE).filter("id_customer = 1"), "id_cart") == [
        1,
        14,
    ]


def test_default_run_is_noop_and_purge_runs_without_campaign(tables, store):
    daily_run(tables, store, "off", NOW, Settings())
    assert rows(get_run_changes(store, "off")) == []
    daily_run(tables, store, "purge", NOW, Settings(purge_enabled=True))
    assert rows(get_run_changes(store, "purge")) == [
        ("voucher_deleted", 104, 1),
        ("voucher_deleted", 105, 1),
    ]
