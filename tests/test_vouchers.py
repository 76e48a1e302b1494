"""Tests for voucher code generation and the voucher table. All secrets and codes are dummy values."""

import re

from tests.building import NOW, parse_timestamp, make_df, table
from tests.comparing import rows, values
from tests.small_shop import ROWS
from tillback.operators import vouchers
from tillback.operators.messages import route_variant
from tillback.plans import voucher_table


def make_carts_df(spark, *cart_ids):
    return make_df(spark, [(cart_id,) for cart_id in cart_ids], id_cart="bigint")


def test_code_depends_only_on_cart_id_and_secret(spark):
    assert values(vouchers.voucher_code(make_carts_df(spark, 7), "salt"), "code") == [
        "FLW-1-OMD04TG896"
    ]
    carts_df = spark.range(3000).toDF("id_cart")
    codes = [
        code
        for secret in "ab"
        for code in values(vouchers.voucher_code(carts_df, secret), "code")
    ]
    assert len(set(codes)) == 6000
    assert all(re.fullmatch("FLW-1-[A-Z0-9]{10}", code) for code in codes)


def test_regenerates_only_codes_that_collide_with_existing_codes(spark):
    def assign_codes(*existing_codes):
        existing_df = make_df(
            spark, [(code,) for code in existing_codes], code="string"
        )
        return dict(
            rows(
                vouchers.assign_unique_codes(
                    make_carts_df(spark, 7, 8), existing_df, "salt"
                )
            )
        )

    first_codes = assign_codes("FLW-1-OLD", "FLW-1-OLD", None)
    second_codes = assign_codes(first_codes[7])
    third_codes = assign_codes(first_codes[7], second_codes[7])
    assert len({first_codes[7], second_codes[7], third_codes[7]}) == 3
    assert first_codes[8] == second_codes[8] == third_codes[8]


def test_regenerates_codes_that_collide_within_batch(spark, monkeypatch):
    monkeypatch.setattr("tillback.functions.codes.CODE_LENGTH", 3)
    carts_df = spark.range(1000).toDF("id_cart")
    assert len(set(values(vouchers.voucher_code(carts_df, "salt"), "code"))) < 1000
    unique_codes_df = vouchers.assign_unique_codes(
        carts_df, table(spark, "cart_rule"), "salt"
    )
    assert len(set(values(unique_codes_df, "code"))) == unique_codes_df.count() == 1000


def test_routing_drops_voucher_offers_without_stored_voucher(spark):
    offers_df = make_df(
        spark, [(1, 10), (2, 10), (3, None)], id_cart="bigint", reduction_percent="int"
    )
    vouchers_df = make_df(
        spark, [(1, 9, "C")], id_cart="bigint", id_cart_rule="bigint", code="string"
    )
    routed_rows = rows(
        route_variant(offers_df, vouchers_df), "id_cart", "variant", "id_cart_rule"
    )
    assert routed_rows == [(1, "voucher", 9), (3, "no_voucher", None)]


def test_append_quarantines_invalid_vouchers_and_is_idempotent(spark, store):
    def append_vouchers(*records):
        voucher_rows = [
            (rule_id, 1, code, percent, "2024-01-02", date_to)
            for rule_id, code, percent, date_to in records
        ]
        voucher_table.voucher_append(store, table(spark, "cart_rule", voucher_rows))

    valid_date_to = "2024-01-03"
    append_vouchers((9, "OLD", 10, valid_date_to))
    batch = [
        (1, "", 0, valid_date_to),
        (2, "OLD", 10, valid_date_to),
        (3, "NEW", 101, valid_date_to),
        (4, "NEW", 10, valid_date_to),
        (5, "new", 100, valid_date_to),
        (6, "END", 10, "2024-01-02"),
    ]
    for _ in range(2):
        append_vouchers(*batch)
        assert values(store.read(voucher_table.VOUCHERS_TABLE), "id_cart_rule") == [
            5,
            9,
        ]
        assert rows(
            store.read(voucher_table.QUARANTINE_TABLE), "id_cart_rule", "status"
        ) == [
            (1, "no_code"),
            (2, "duplicate_code"),
            (3, "bad_percent"),
            (4, "duplicate_code"),
            (6, "bad_validity"),
        ]
    append_vouchers((6, "END", 10, valid_date_to))
    assert values(store.read(voucher_table.VOUCHERS_TABLE), "id_cart_rule") == [5, 6, 9]


def test_purge_is_atomic_and_merges_newly_exported_vouchers(spark, store):
    exported_df = table(spark, "cart_rule", ROWS["cart_rule"])
    voucher_table.purge_vouchers(store, exported_df, NOW)
    voucher_table.stage_purge(
        store.draft(), exported_df, "stopped", NOW.replace(year=2030), "FLW-1-"
    )
    assert values(store.read(voucher_table.VOUCHERS_TABLE), "id_cart_rule") == [
        101,
        102,
        103,
        106,
        107,
    ]

    voucher_table.purge_vouchers(
        store, exported_df.union(table(spark, "cart_rule", [(1,)])), NOW
    )
    retained_ids = values(store.read(voucher_table.VOUCHERS_TABLE), "id_cart_rule")
    assert retained_ids == [1, 101, 102, 103, 106, 107]
    assert values(store.read(voucher_table.DELETED_TABLE), "id_cart_rule") == [104, 105]


def test_purge_retains_voucher_with_extended_expiry(spark, store):
    def purge(now, date_to):
        voucher = {"id_cart_rule": 1, "code": "FLW-1-A", "date_to": date_to}
        voucher_table.purge_vouchers(
            store, table(spark, "cart_rule", [voucher]), parse_timestamp(now)
        )

    purge(now="2024-01-01", date_to="2024-01-05")
    purge(now="2024-01-10", date_to="2024-01-20")
    assert rows(store.read(voucher_table.VOUCHERS_TABLE), "date_to") == [
        (parse_timestamp("2024-01-20"),)
    ]
