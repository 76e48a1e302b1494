"""Query tests on small synthetic datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import parse_timestamp, write_export
from tests.comparing import rows
from tests.small_shop import ROWS
from tillback.queries.catalog import all_queries


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        return rows(all_queries()[name](spark, write_export(tmp_path, tables)))

    return run_query


def jan_timestamp(day, time="00:00"):
    return parse_timestamp(f"2024-01-{day:02} {time}")


def update(event_id, cart_id, customer_id, event_time, created_at):
    return (
        event_id,
        cart_id,
        customer_id,
        1,
        1,
        created_at,
        "update",
        event_time,
        event_time,
    )


def test_audience_backfill(answer):
    # Cart 1 becomes idle exactly at the Jan 10 run and is ordered exactly at the Jan 13 run.
    # Cart 2 misses Jan 10 by one second; its email, sent exactly at the Jan 12 run, only excludes
    # it from later runs. Cart 3 changes customer on Jan 29 and leaves the lookback after Jan 30.
    actual = answer(
        "audience_backfill",
        cart_event=[
            update(1, 1, 7, jan_timestamp(10, "02:00"), jan_timestamp(10)),
            update(2, 2, 7, jan_timestamp(10, "02:00:01"), jan_timestamp(10)),
            update(3, 3, 7, jan_timestamp(28, "12:00"), jan_timestamp(23)),
            update(4, 3, 8, jan_timestamp(29, "12:00"), jan_timestamp(23)),
        ],
        shop_customer=[(7,), (8,)],
        shop_order=[
            (1, 1, False, 7, jan_timestamp(13, "06:00")),
            (2, 3, True, 7, None),
        ],
        log_email=[(1, 1, 0, 7, 2, jan_timestamp(12, "06:00"))],
    )
    expected = [
        (10, 7, 1, 1),
        (11, 7, 2, 2),
        (12, 7, 2, 2),
        (29, 7, 3, 1),
        (30, 8, 3, 1),
    ]
    assert actual == [(jan_timestamp(day, "06:00"), *rest) for day, *rest in expected]


def test_audience_window_sweep(answer):
    actual = {row[:2]: row[2:] for row in answer("audience_window_sweep", **ROWS)}
    assert len(actual) == 25
    assert actual[7, 4] == (10, 7, 6) and actual[14, 1] == (12, 9, 8)
    assert actual[1, 24] == (1, 1, 1) and actual[1, 48] == (0, 0, 0)
    # Cart 10 is outside the three-day lookback, so cart 11 is selected for its customer.
    assert actual[3, 48] == (5, 4, 3)


def test_contactable_audience(answer):
    accounts = [
        (" A@x", True),
        ("a@X", True),
        ("b@x", None),
        ("c d@x", True),
        ("É@x", True),
    ]
    actual = answer(
        "contactable_audience",
        shop_customer=[
            (n, "", "", email, True, opted_in)
            for n, (email, opted_in) in enumerate(accounts, 1)
        ],
        cart=[
            (n, n % 5 + 1, 1, 1, jan_timestamp(30), jan_timestamp(30, f"0{n}:00"))
            for n in range(7)
        ],
        cart_product=[(n, 1) for n in range(6)],
        product=[(1,)],
    )
    assert actual == [("a@x", 5, 1), ("É@x", 4, 5)]


def test_missed_carts(answer):
    send_times = [
        jan_timestamp(9, "23:59:59"),
        jan_timestamp(10),
        jan_timestamp(17),
        jan_timestamp(17, "00:00:01"),
    ]
    actual = answer(
        "missed_carts",
        cart=[
            (1, 7, 1, 9, jan_timestamp(10)),
            (2, 7, 1, 1, jan_timestamp(24)),
            (3, 7, 1, 1, jan_timestamp(10)),
        ],
        shop_customer=[(7,)],
        cart_product=[
            (1, 1, 1, 2),
            (1, 1, 1, 2),
            (1, 1, 2, None),
            (1, 99, 3, 1),
            (2, 1),
            (3, 1),
        ],
        product=[{"id_product": 1, "price": 2.25}],
        log_email=[(n, 1, 0, 7, 3, sent_at) for n, sent_at in enumerate(send_times)],
    )
    assert actual == [(1, 7, 3, Decimal("9.00"), 2)]


def test_bought_through_other_cart(answer):
    actual = answer(
        "bought_through_other_cart",
        cart=[
            (n, 7, 1, 1, jan_timestamp(1), jan_timestamp(day))
            for n, day in ((1, 3), (2, 9), (3, 2), (4, 10))
        ],
        shop_order=[
            (6, 8, True, 7, jan_timestamp(10)),
            (5, 9, True, 7, jan_timestamp(10)),
            (4, 9, False, 7, jan_timestamp(4)),
        ],
        cart_product=[(1, 1), (1, 1), (1, 2), (9, 1), (9, 3), (8, 2)],
        log_email=[
            (1, 1, 0, 7, 1, jan_timestamp(10)),
            (2, 1, 0, 7, 2, jan_timestamp(11)),
        ],
    )
    assert actual == [(1, 5, 7 * 86_400, 1, False), (2, 5, 86_400, 0, True)]


def test_time_to_order_curve(answer):
    # Of four carts, one converts in hour 1, one is censored after 2 hours, and one converts in hour 3.
    sends = [
        (1, jan_timestamp(20)),
        (2, jan_timestamp(20)),
        (3, jan_timestamp(20)),
        (4, jan_timestamp(31, "10:00")),
    ]
    actual = answer(
        "time_to_order_curve",
        log_email=[
            *((n, 1, 0, 7, n, sent_at) for n, sent_at in sends),
            (9, 1, 5, 7, 1, jan_timestamp(21)),
        ],
        shop_order=[
            (1, 1, True, 7, jan_timestamp(20, "01:59:59")),
            (2, 2, True, 7, jan_timestamp(20, "03:00")),
            (3, 3, True, 7, jan_timestamp(20)),
            (4, 4, True, 7, jan_timestamp(31, "12:00:01")),
        ],
    )
    expected = [(1, 4, 1, pytest.approx(0.75)), (3, 2, 1, pytest.approx(0.375))]
    assert actual == [("no_voucher", *row) for row in expected]


def test_redemption_cohorts(answer):
    actual = answer(
        "redemption_cohorts",
        log_email=[(n, 1, n, 7, n, jan_timestamp(29, "06:00")) for n in range(4)],
        shop_order=[
            (n, n, True, 7, jan_timestamp(day))
            for n, day in ((1, 30), (2, 31), (3, 29))
        ],
        order_cart_rule=[(1, 1), (2, 1), (2, 2), (3, 3)],
    )
    assert actual == [(date(2024, 1, 29), age, 3, age) for age in range(3)]


def test_recovered_revenue(answer):
    actual = answer(
        "recovered_revenue",
        log_email=[
            (1, 1, 5, 7, 1, jan_timestamp(1)),
            (2, 1, 5, 7, 1, jan_timestamp(1)),
            (3, 2, 6, 7, 1, jan_timestamp(1)),
        ],
        shop_order=[
            (1, 1, True, 7, jan_timestamp(5), 100),
            (2, 2, True, 7, jan_timestamp(5), 30),
            (3, 3, False, 7, jan_timestamp(5), 7),
            (4, 4, True, 7, jan_timestamp(6), None),
        ],
        order_cart_rule=[(1, 5, 4), (1, 5, 4), (1, 6, 50), (2, 6, 9), (3, 5, 1)],
    )
    assert actual == [
        (date(2024, 1, 5), 2, 130, 1, 100, 8),
        (date(2024, 1, 6), 1, 0, 0, 0, 0),
    ]


def test_conversion_rolling(answer):
    actual = answer(
        "conversion_rolling",
        log_email=[
            (n, 1, n, 7, n, jan_timestamp(day)) for n, day in enumerate([1, 1, 1, 9], 1)
        ],
        shop_order=[(1, 1, True)],
        order_cart_rule=[(1, 1), (1, 1)],
    )
    rolling_metrics = (3, 2, Decimal("66.67"))
    expected = [
        (3, 2, *rolling_metrics),
        *[(0, 0, *rolling_metrics)] * 6,
        (0, 0, 0, 0, 0),
        (1, 0, 1, 0, 0),
    ]
    assert actual == [(date(2024, 1, day), *row) for day, row in enumerate(expected, 1)]


def test_conversion_by_shop_language(answer):
    actual = answer(
        "conversion_by_shop_language",
        cart=[(1, 7, 1, 1), (2, 7, None, 1)],
        log_email=[(n, 1, n, 7, n, jan_timestamp(5)) for n in (1, 2, 3)],
        shop_order=[(1, 1, True)],
        order_cart_rule=[(1, 2)],
    )
    assert actual == [
        ("language", None, 0, 2, 1, 50),
        ("language", None, 1, 1, 0, 0),
        ("pair", 0, 0, 1, 0, 0),
        ("pair", 1, 0, 1, 1, 100),
        ("pair", 1, 1, 1, 0, 0),
        ("shop", 0, None, 1, 0, 0),
        ("shop", 1, None, 2, 1, 50),
        ("total", None, None, 3, 1, Decimal("33.33")),
    ]


def test_voucher_misuse(answer):
    actual = answer(
        "voucher_misuse",
        cart_rule=[
            (1, 7, "A", 10, jan_timestamp(5), jan_timestamp(10), 1),
            (2, 0, "B", 10, None, None, None),
            (3, 7, "C", 10, jan_timestamp(10), jan_timestamp(10), 1),
        ],
        shop_order=[
            (1, 1, True, 7, jan_timestamp(10)),
            (2, 2, True, 8, jan_timestamp(4)),
            (3, 3, False, 8, jan_timestamp(20)),
        ],
        order_cart_rule=[
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (1, 2),
            (2, 2),
            (1, 3),
            (3, 3),
        ],
    )
    assert actual == [(1, 2, 1, 1, 1)]


def test_voucher_log_reconcile(answer):
    vouchers = [
        (1, 7, "FLW-1-A"),
        (2, 7, "FLW-1-B"),
        (3, 8, "flw-1-c"),
        (4, 8, "FLW-1-D"),
    ]
    log_rows = [
        (n, 1, voucher_id, 7, 1, jan_timestamp(1))
        for n, voucher_id in enumerate([0, 1, 1, 3, 4, 5])
    ]
    actual = answer(
        "voucher_log_reconcile", cart_rule=[*vouchers, (6, 7, "X")], log_email=log_rows
    )
    assert actual == [
        (1, 2, "matched"),
        (2, 0, "unlogged"),
        (3, 1, "other_code"),
        (4, 1, "other_customer"),
        (5, 1, "deleted"),
    ]


def test_voucher_code_collisions(answer):
    codes = [" ab", "AB", "AB", "é", "É", " ", "", None, None]
    actual = answer(
        "voucher_code_collisions", cart_rule=[(n, 7, c) for n, c in enumerate(codes, 1)]
    )
    assert actual == [
        (1, "AB", 3, 1, False),
        (2, "AB", 3, 1, True),
        (3, "AB", 3, 1, True),
    ]


def test_vouchers_outstanding_daily(answer):
    def make_voucher(voucher_id, customer_id, start, end, active=True):
        return (
            voucher_id,
            customer_id,
            "FLW-1-X",
            10,
            start,
            end,
            1,
            1,
            True,
            0,
            active,
        )

    actual = answer(
        "vouchers_outstanding_daily",
        cart_rule=[
            make_voucher(1, 7, jan_timestamp(5, "12:00"), jan_timestamp(7, "12:00")),
            make_voucher(2, 7, jan_timestamp(5, "12:00:01"), jan_timestamp(20)),
            make_voucher(3, 0, jan_timestamp(8), jan_timestamp(9)),
            make_voucher(4, 8, jan_timestamp(1), jan_timestamp(20), active=None),
        ],
        shop_order=[(1, 1, True, 7, jan_timestamp(7, "12:00")), (2, 2, True, 7, None)],
        order_cart_rule=[(1, 2), (2, 1)],
    )
    assert len(actual) == 77
    outstanding_by_day = {
        day.day: tuple(counts) for day, *counts in actual if counts[0]
    }
    assert outstanding_by_day == {5: (1, 1), 6: (2, 1), 7: (1, 1), 8: (1, 0)}


def test_send_log_audit(answer):
    actual = answer(
        "send_log_audit",
        cart=[(1, 7)],
        log_email=[
            (1, 1, 0, 8, 1, jan_timestamp(6)),
            (2, 1, 0, 7, 1, jan_timestamp(5)),
            (3, 1, 0, 7, None, jan_timestamp(5)),
            (4, 2, 0, 8, 1, jan_timestamp(9)),
        ],
        shop_order=[(9, 1, False, 7, jan_timestamp(5)), (8, 1, True, 7, None)],
    )
    findings = [("after_order", 9), ("other_customer", 7), ("repeat", 2)]
    assert actual == [*((1, *finding) for finding in findings), (3, "no_cart", None)]


def test_shop_reference_audit(answer):
    customer_ids = [7, 0, None, 8, 8, 9]
    actual = answer(
        "shop_reference_audit", cart=list(enumerate(customer_ids)), shop_customer=[(7,)]
    )
    counts = {row[:2]: row[2:] for row in actual}
    assert len(counts) == 13
    assert counts["cart", "id_customer"] == (6, 1, 1, 3, 2)
    assert counts["cart", "id_shop"] == (6, 6, 0, 0, 0)
    assert counts["log_email", "id_cart"] == (0, 0, 0, 0, 0)
