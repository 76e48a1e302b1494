"""Synthetic shop data, small enough to compute every expected result by hand."""

from tillback.settings import Scope, Settings

NO_VOUCHER_SETTINGS = Settings(enabled=True, scopes=[Scope((1, 2))])

# The secret is a dummy value for tests.
VOUCHER_SETTINGS = Settings(
    enabled=True,
    scopes=[Scope((1, 2), True, percent=7.5, valid_days=10)],
    secret="salt",
)

_MONDAY = "2024-01-29 09:00"

CARTS = {
    "ordinary": (1, 1, 1, 1, "2024-01-30 10:00", "2024-01-30 11:00"),
    "on the age limit, French": (2, 2, 2, 1, "2024-01-24 00:00", "2024-01-24 00:00"),
    "a second too old": (3, 3, 1, 1, "2024-01-23 23:59:59", "2024-01-30 00:00"),
    "on the idle limit, no template": (
        4,
        4,
        3,
        2,
        "2024-01-31 07:00",
        "2024-01-31 08:00",
    ),
    "a second too fresh": (5, 5, 1, 1, "2024-01-31 07:00", "2024-01-31 08:00:01"),
    "has an invalid order": (6, 6, 1, 1, _MONDAY, _MONDAY),
    "already mailed": (7, 7, 1, 1, _MONDAY, _MONDAY),
    "logged under another type": (8, 8, 1, 1, _MONDAY, _MONDAY),
    "guest": (9, 0, 1, 1, _MONDAY, _MONDAY),
    "lower id but changed later": (10, 9, 1, 1, "2024-01-27 09:00", _MONDAY),
    "waits for the next run": (11, 9, 1, 1, "2024-01-28 09:00", "2024-01-28 09:00"),
    "hidden by an empty cart": (12, 10, 1, 1, "2024-01-27 09:00", "2024-01-27 09:00"),
    "empty": (13, 10, 1, 1, _MONDAY, _MONDAY),
    "another shop": (14, 1, 1, 3, _MONDAY, _MONDAY),
    "loses a tie": (15, 12, 1, 1, _MONDAY, _MONDAY),
    "wins a tie": (16, 12, 1, 1, _MONDAY, _MONDAY),
}

FIRST_RUN_CART_IDS = [1, 2, 4, 8, 10, 16]
SECOND_RUN_CART_IDS = [11, 15]


def _make_voucher(voucher_id, code, expires_at):
    return {
        "id_cart_rule": voucher_id,
        "id_customer": 1,
        "code": code,
        "date_to": expires_at,
    }


ROWS = {
    "cart": list(CARTS.values()),
    "cart_product": [
        (1, 2, 2, 1),
        (13, 99, 1, 1),
        *((cart, 1, 1, 1) for cart in range(1, 17) if cart != 13),
    ],
    "product": [
        (1, "Mug", "mug", "kitchen", 11, 5),
        (2, 'Thé "vert"', "tea", None, None, 8),
    ],
    "shop_customer": [
        (1, "A&B {email}", None, "c1@mail.example", True, True),
        *(
            (n, f"First{n}", f"Last{n}", f"c{n}@mail.example", True, True)
            for n in range(2, 13)
        ),
    ],
    "shop_order": [
        (1, 6, False),
        (2, 30, True),
        (3, 31, True),
        (4, 32, True),
        (5, None, True),
    ],
    "order_cart_rule": [
        (1, 106),
        (2, 101),
        (2, 103),
        (3, 102),
        (3, 105),
        (4, 104),
        (4, 0),
        (5, 104),
        (77, 200),
    ],
    "log_email": [
        (1, 1, 101, 7, 7, "2024-01-30 06:00"),
        (2, 1, 102, 1, 20, "2024-01-30 06:00:01"),
        (3, 1, 0, 2, 21, "2024-01-30 06:00:01"),
        (4, 2, 103, 8, 8, "2024-01-30 06:00"),
        (5, 1, 104, 3, 22, "2024-01-01 00:00"),
        (6, 1, 105, 4, 23, "2023-12-31 23:59:59"),
        (7, 1, 106, None, None, "2024-01-15 06:00"),
    ],
    "cart_rule": [
        _make_voucher(101, "FLW-1-AAAAAAAAAA", "2024-02-09 00:00"),
        _make_voucher(102, "FLW-1-BBBBBBBBBB", "2024-01-31 12:00"),
        _make_voucher(103, "FLW-2-CCCCCCCCCC", "2024-01-31 00:00"),
        _make_voucher(104, "FLW-1-DDDDDDDDDD", "2024-01-31 11:59:59"),
        _make_voucher(105, "FLW-1-EEEEEEEEEE", "2024-01-10 00:00"),
        _make_voucher(106, "FLW-1-FFFFFFFFFF", None),
        _make_voucher(107, "flw-1-gggggggggg", "2024-01-10 00:00"),
    ],
    "shop": [(n, f"Shop <{n}>", f"https://s{n}.example", None) for n in (1, 2, 3)],
    "shop_language": [
        (1, "en", True),
        (2, "fr", True),
        (3, "de", True),
        (4, "es", False),
    ],
    "mail_template": [
        (
            "en",
            "no_voucher",
            "Hi",
            "<p>{firstname}</p>{products_cart}",
            "{firstname} {order_url}",
        ),
        (
            "en",
            "voucher",
            "Deal",
            "{voucher_num}",
            "{amount}% for {days} days: {voucher_num}",
        ),
        (
            "fr",
            "no_voucher",
            "Resté",
            "{shop_name}",
            "{shop_name} {products_cart} {days}",
        ),
    ],
}
