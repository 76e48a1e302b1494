"""Test audience selection and the related reports against hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.building import NOW, parse_timestamp, make_shop_tables
from tests.comparing import rows, values
from tests.small_shop import (
    CARTS,
    FIRST_RUN_CART_IDS,
    NO_VOUCHER_SETTINGS,
    ROWS,
    SECOND_RUN_CART_IDS,
)
from tillback.operators import audience, audience_analysis, conversion
from tillback.operators.send_log import filter_log_window
from tillback.settings import Scope


@pytest.fixture(scope="module")
def tables(spark):
    return make_shop_tables(spark, **ROWS)


def test_selects_one_cart_per_customer_including_empty_carts(tables):
    selected = audience.abandoned_carts(tables, NOW, NO_VOUCHER_SETTINGS)
    assert values(selected, "id_cart") == [1, 2, 4, 8, 10, 13, 16]
    assert rows(audience.pending_count(tables, NOW, NO_VOUCHER_SETTINGS)) == [(7,)]
    assert (
        values(audience.select_recipients(tables, NOW, NO_VOUCHER_SETTINGS), "id_cart")
        == FIRST_RUN_CART_IDS
    )


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"lookback_days": 1}, [1, 4]),
        ({"lookback_days": 1, "idle_hours": 3}, [1, 4, 5]),
        ({"scopes": [Scope((2, 3))]}, [4, 14]),
        ({"scopes": [Scope()]}, [1, 2, 4, 8, 10, 13, 16]),
        ({"scopes": [Scope((1,)), Scope((3,))]}, [1, 2, 8, 10, 13, 14, 16]),
    ],
)
def test_cart_selection_respects_settings(tables, changes, expected):
    selected = audience.abandoned_carts(
        tables, NOW, replace(NO_VOUCHER_SETTINGS, **changes)
    )
    assert values(selected, "id_cart") == expected


def test_exclusion_reason_is_first_failing_rule(tables):
    reasons = rows(
        audience_analysis.cart_exclusion_reasons(tables, NOW, NO_VOUCHER_SETTINGS)
    )
    excluded = {
        case: row[1:] for case, row in zip(CARTS, reasons) if row[1] != "message"
    }
    assert excluded == {
        "a second too old": ("too_old", None, False),
        "a second too fresh": ("not_idle", None, False),
        "has an invalid order": ("ordered", None, False),
        "already mailed": ("already_mailed", None, False),
        "guest": ("no_customer", None, False),
        "waits for the next run": ("not_picked", 10, False),
        "hidden by an empty cart": ("not_picked", 13, True),
        "empty": ("empty", None, False),
        "another shop": ("out_of_scope", None, False),
        "loses a tie": ("not_picked", 16, False),
    }


def test_backlog_predicts_run_number_for_each_cart(tables):
    backlog = audience_analysis.backlog_drain(tables, NOW, NO_VOUCHER_SETTINGS)
    assert rows(backlog, "run_no", "id_cart", "blocked_by") == [
        (None, 12, 13),
        (None, 13, 13),
        *((1, cart, None) for cart in FIRST_RUN_CART_IDS),
        *((2, cart, None) for cart in SECOND_RUN_CART_IDS),
    ]


def test_conversion_report_is_sorted_by_date(tables):
    assert [
        tuple(row) for row in conversion.conversion_report(tables, NOW).collect()
    ] == [
        (date(2024, 1, 1), 1, 1, 2, Decimal("200.00")),
        (date(2024, 1, 15), 1, 1, 0, Decimal("0.00")),
        (date(2024, 1, 30), 1, 3, 2, Decimal("66.67")),
    ]


@pytest.mark.parametrize("reshape", [conversion.stats_pivot, conversion.stats_nested])
def test_reshaped_reports_are_sorted_by_date(tables, reshape):
    report = conversion.conversion_report(
        tables, NOW, days=60, types=(1, 2)
    ).repartition(3)
    assert [row.date_stat.day for row in reshape(report).collect()] == [31, 1, 15, 30]


def test_same_instant_count_excludes_messages_sent_a_second_later(tables):
    voucher_uses = conversion.count_voucher_uses(
        tables.order_cart_rule, tables.shop_order
    )
    last_day = rows(
        conversion.used_same_instant(
            filter_log_window(tables.log_email, NOW), voucher_uses
        )
    )[-1]
    assert last_day == (date(2024, 1, 30), parse_timestamp("2024-01-30 06:00"), 3, 2, 1)
