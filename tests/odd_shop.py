"""Synthetic edge-case shop data: nulls, duplicates, ties, boundary values and adversarial text.

IDs and timestamps are sampled from small sets, so collisions that are rare in production data
are common here.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.building import NOW

_LARGE_INT = 2**40
_EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", <b>&amp;</b>',
    "back\\slash\\",
    "two\nlines\r\nand\rmore",
    "{email} {products_cart} $1 %s",
    "l'été €\xa0e\u0301 🌿",
    "null",
]
_EMAILS = ["a@x.example", " A@X.example", "É@x.example", "é@x.example", "a b@x.example"]
_INVALID_EMAILS = [
    None,
    "",
    "  ",
    "@x",
    "a@",
    "a@b@c",
    "a@x.example\n",
    "a" * 250 + "@x.example",
]
_VOUCHER_CODES = [
    None,
    "",
    " ",
    "FLW-1-SAME",
    "flw-1-same ",
    "FLW-10-X",
    "FLW_1_X",
    "FLW-2-X",
    "ß",
    "SS",
]
_GAP_SECONDS = [0, 1, 7200, 14399, 14400, 14400, 14401, 86400, 8 * 86400]


def make_edge_case_rows(seed: int = 5) -> dict[str, list]:
    """Return the rows for every table, keyed by table name."""
    tied_rows = _make_tied_timestamp_rows()
    return {
        name: rows + tied_rows.get(name, [])
        for name, rows in _make_random_rows(seed).items()
    }


def _make_tied_timestamp_rows() -> dict[str, list]:
    """Return rows for a customer whose messages, order and voucher share a daily run's timestamp."""
    abandoned_at = "2024-01-20 00:00"
    run_at = "2024-01-21 06:00"
    return {
        "shop_customer": [(500,)],
        "cart": [(cart, 500, 1, 1, abandoned_at, abandoned_at) for cart in (501, 502)],
        "cart_event": [
            (
                20_000 + n,
                n,
                500,
                2,
                1,
                abandoned_at,
                "update",
                abandoned_at,
                abandoned_at,
            )
            for n in (501, 502)
        ],
        "log_email": [(2000 + cart, 1, 500, 500, cart, run_at) for cart in (501, 502)],
        "shop_order": [(500, 502, True, 500, run_at, 1)],
        "cart_rule": [(500, 500, "FLW-1-500", 10, run_at, run_at, 1, 1, True, 0, True)],
        "order_cart_rule": [(500, 500, 1)],
    }


def _make_random_rows(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_fk(ids, hot_key_rate=0.3):
        if rng.random() < hot_key_rate:
            return ids[3]
        return choice([0, None, 999_999]) if rng.random() < 0.12 else choice(ids)

    def random_time():
        days_ago = choice([0, 0, 1, 2, 3, 4, 6, 7, 7, 8, 10, 14, 21, 30, 31, 37, 44])
        offset = timedelta(
            days=days_ago,
            hours=choice([-4, 0, 4, 6, 12]),
            seconds=choice([0, 0, 0, 1, -1]),
        )
        return NOW - offset

    def random_flag():
        return choice([True, True, True, False, None])

    def random_amount():
        return maybe_null(rng.randrange(20_000) / 100)

    def random_email(n):
        return choice(
            [f"c{n}@x.example"] * 4 + [choice(_EMAILS), choice(_INVALID_EMAILS)]
        )

    customers = [*range(1, 60), _LARGE_INT]
    products = [*range(1, 12), _LARGE_INT]
    carts = [*range(1, 380), *range(_LARGE_INT, _LARGE_INT + 20)]
    orders = [*range(1, 120), _LARGE_INT]
    vouchers = [*range(1, 60), _LARGE_INT]
    mailed_carts = carts[:90]

    def make_voucher(n):
        code = choice([f"FLW-1-{n}", f"FLW-1-{n}", choice(_VOUCHER_CODES)])
        terms = (
            maybe_null(random_time()),
            maybe_null(random_time()),
            maybe_null(choice([1, 2])),
            1,
            True,
            0,
            random_flag(),
        )
        return (
            n,
            random_fk(customers),
            code,
            choice([None, 0, 7.5, 10, 10, 100, 150]),
            *terms,
        )

    def make_email_log_row(n):
        fields = (
            random_fk(vouchers, 0.1) or 0,
            random_fk(customers),
            random_fk(mailed_carts, 0.1),
            random_time(),
        )
        return (n * 7919 % 1009, choice([1, 1, 1, 1, 1, 2, 4, 9]), *fields)

    def random_lang_and_shop():
        return maybe_null(choice([1, 2, 3, 4, 5, 9])), maybe_null(
            choice([1, 1, 1, 2, 2, 3, 4, 9])
        )

    cart_events = []
    for cart in [*carts[::3], 0, None]:
        event_time = random_time()
        customer = random_fk(customers)
        created_at = event_time
        for _ in range(rng.randint(1, 6)):
            customer = random_fk(customers, 0) if rng.random() < 0.06 else customer
            event_type = choice(["update"] * 9 + ["order", "order", "UPDATE", None])
            logged_at = event_time + timedelta(
                seconds=choice([0, 0, 0, 0, *_GAP_SECONDS])
            )
            values = (
                cart,
                customer,
                *random_lang_and_shop(),
                maybe_null(created_at),
                event_type,
                maybe_null(event_time),
                logged_at,
            )
            cart_events.append((len(cart_events) * 7919 % 10007, *values))
            event_time += timedelta(seconds=choice(_GAP_SECONDS))

    line_items = [
        (
            random_fk(carts, 0.05) or 0,
            random_fk(products) or 0,
            maybe_null(choice([1, 2, 3])),
            maybe_null(2),
        )
        for _ in range(1300)
    ]
    voucher_uses = [
        (random_fk(orders, 0.1) or 0, random_fk(vouchers, 0.2) or 0, random_amount())
        for _ in range(130)
    ]

    def make_outbox_row(n):
        recipient = random_fk(customers)
        texts = [choice(_EDGE_CASE_TEXTS) for _ in range(4)]
        return (
            n * 7919 % 1009,
            recipient,
            random_fk(mailed_carts),
            random_email(recipient),
            *texts,
            maybe_null(random_time()),
        )

    def make_delivery_report(n):
        status = choice(
            ["delivered", "bounced"] * 6 + ["deferred", "complained", "BOUNCED", None]
        )
        message_id = choice([rng.randrange(1, 300) * 7919 % 1009] * 9 + [0, None])
        smtp_code = choice([None, 250, 450, 450, 450, 450, 499, 500, 599, 600])
        return (
            n,
            message_id,
            status,
            maybe_null(random_time()),
            random_email(choice(customers)),
            smtp_code,
            choice(_EDGE_CASE_TEXTS),
        )

    def make_privacy_request(n):
        return (
            n,
            random_fk(customers, 0),
            choice(["erase", "access", "ERASE", None]),
            maybe_null(random_time()),
        )

    return {
        "cart": [
            (
                n,
                random_fk(customers),
                *random_lang_and_shop(),
                maybe_null(random_time()),
                maybe_null(random_time()),
            )
            for n in carts
        ],
        "cart_event": cart_events + rng.sample(cart_events, 40),
        "cart_product": [item for item in line_items + line_items[:60] if item[0] % 7],
        "shop_customer": [
            (
                n,
                choice(_EDGE_CASE_TEXTS),
                choice(_EDGE_CASE_TEXTS),
                random_email(n),
                random_flag(),
                random_flag(),
            )
            for n in customers
        ],
        "product": [
            (
                n,
                choice(_EDGE_CASE_TEXTS),
                choice(_EDGE_CASE_TEXTS),
                choice(_EDGE_CASE_TEXTS),
                choice([None, 0, n]),
                random_amount(),
            )
            for n in products
        ],
        "shop_order": [
            (
                n,
                random_fk(mailed_carts, 0.1),
                random_flag(),
                random_fk(customers),
                maybe_null(random_time()),
                random_amount(),
            )
            for n in orders
        ],
        "log_email": [make_email_log_row(n) for n in range(1, 260)],
        "cart_rule": [make_voucher(n) for n in vouchers],
        "order_cart_rule": voucher_uses + voucher_uses[:15],
        "shop": [
            (1, "<One> & 'co'", "https://one.example", "https://one.example/l?a&b"),
            (3, None, None, None),
            (4, "{firstname}", "https://four.example", None),
        ],
        "shop_language": [
            (1, "en", True),
            (2, "fr", None),
            (3, "EN", True),
            (4, "es", False),
            (5, None, True),
        ],
        "mail_template": [
            (
                "en",
                "no_voucher",
                "A",
                "{firstname}{lastname}i{}{products_cart}",
                "{{email}} {X}",
            ),
            (
                "en",
                "voucher",
                "B",
                "{shop_logo} {voucher_num}",
                "{amount}% {days} {voucher_num}",
            ),
            ("fr", "voucher", "C", "", "{voucher_num}{order_url}{products_cart}"),
            (
                "es",
                "no_voucher",
                "{email}",
                "{shop_name} {zip} {amount}",
                "$1 {shop_url} {a_b} {",
            ),
        ],
        "mail_outbox": [make_outbox_row(n) for n in range(20, 280)],
        "mail_delivery": (reports := [make_delivery_report(n) for n in range(500)])
        + reports[:30],
        "privacy_request": [
            *map(make_privacy_request, range(20)),
            (20, customers[3], "access"),
        ],
    }
