"""Tests for delivery reports, the blocklist and privacy requests. All personal data is synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import NOW, parse_timestamp, make_shop_tables, write_export
from tests.comparing import rows, run_sql, values
from tests.odd_shop import make_edge_case_rows
from tests.small_shop import (
    FIRST_RUN_CART_IDS,
    VOUCHER_SETTINGS,
    NO_VOUCHER_SETTINGS,
    ROWS,
)
from tillback.plans import delivery, privacy
from tillback.plans.daily_run import OUTBOX_TABLE, daily_run, get_run_changes
from tillback.queries.privacy import customer_data_export
from tillback.sources.store import Transaction, Store


def report(report_id, message_id, status, day, recipient="a@x.example", code=None):
    return (report_id, message_id, status, day and f"2024-01-{day:02}", recipient, code)


def test_reconciliation_resolves_one_delivery_outcome_per_message(spark, store):
    reports = [
        *[report(1, 1, "delivered", 3, code=250)] * 2,
        report(2, 1, "bounced", 3, code=550),
        report(3, 1, "complained", 9),
        report(4, 2, "deferred", 3),
        report(5, 3, "DELIVERED", 3),
        report(6, 3, "delivered", None),
        report(7, 5, "delivered", 1, code=250),
    ]
    outbox = [{"id_log_email": n, "date_add": "2024-01-02"} for n in (1, 2, 3)]
    log = [(n, 1, 0, 1, 1, "2024-01-02") for n in (1, 4)]
    tables = make_shop_tables(
        spark, mail_delivery=reports, mail_outbox=outbox, log_email=log
    )
    delivery.reconcile_deliveries(store, tables)
    assert rows(store.read(delivery.DELIVERY_OUTCOMES_TABLE)) == [
        (1, True, 3, "bounced", parse_timestamp("2024-01-03"), 550, 86_400),
        (2, False, 1, "unsettled", None, None, None),
        (3, False, 0, "unreported", None, None, None),
        (4, True, 0, "no_message", None, None, None),
        (5, False, 1, "no_message", parse_timestamp("2024-01-01"), 250, None),
    ]
    assert values(store.read(delivery.REPORT_QUARANTINE_TABLE), "id_report") == [5, 6]


def test_daily_run_excludes_blocklisted_addresses(spark, store):
    histories = {
        " C1@mail.example": [(1, "complained", 1), (1, "delivered", 2)],
        "c2@mail.example": [(1, "bounced", 3, 550), (2, "bounced", 2, 450)],
        "c4@mail.example": [(n, "bounced", n + 1, 450) for n in range(4)],
        "c8@mail.example": [(1, "bounced", 2, 550), (1, "delivered", 2)],
        "c9@mail.example": [(n // 2, "bounced", 5, 450) for n in range(6)],
    }
    report_args = [
        (*r[:3], address, *r[3:])
        for address, history in histories.items()
        for r in history
    ]
    tables = make_shop_tables(
        spark, **ROWS, mail_delivery=[report(n, *r) for n, r in enumerate(report_args)]
    )
    delivery.refresh_blocklist(store, tables)
    assert rows(store.read(delivery.BLOCKLIST_TABLE)) == [
        ("c1@mail.example", "complaint", 1, parse_timestamp("2024-01-01"), 1),
        ("c2@mail.example", "hard_bounce", 1, parse_timestamp("2024-01-03"), 1),
        ("c4@mail.example", "repeated_bounce", 4, parse_timestamp("2024-01-01"), 1),
    ]
    daily_run(tables, store, "one", NOW, VOUCHER_SETTINGS)
    assert Counter(values(get_run_changes(store, "one"), "ref_id")) == {
        8: 3,
        10: 3,
        16: 3,
    }


def test_customer_data_export_is_complete_and_lossless(spark, tmp_path):
    rows_by_table = make_edge_case_rows()
    rows_by_table["shop_order"].append((9000, 1, True, 4, NOW, "123456789012345.67"))
    data_dir = write_export(tmp_path, rows_by_table)
    customer_tables = (
        "shop_customer cart shop_order cart_rule log_email mail_outbox".split()
    )
    sources = {name: f"{name} t" for name in customer_tables} | {
        "cart_event": "(SELECT DISTINCT * FROM cart_event) t",
        "cart_product": "cart_product t JOIN cart USING (id_cart)",
        "order_cart_rule": "order_cart_rule t JOIN shop_order USING (id_order)",
        "mail_delivery": "(FROM mail_delivery UNION FROM mail_delivery) t NATURAL JOIN mail_outbox",
    }
    requesters_sql = "SELECT id_customer FROM privacy_request WHERE kind = 'access' AND id_customer > 0"
    expected = Counter()
    for name, source in sources.items():
        sql = f"SELECT id_customer, t FROM {source} WHERE id_customer IN ({requesters_sql})"
        for customer_id, record in (
            row.values() for row in run_sql(sql, data_dir).to_pylist()
        ):
            timestamps = {c: v for c, v in record.items() if isinstance(v, datetime)}
            record |= {
                c: ts.isoformat(timespec="microseconds") for c, ts in timestamps.items()
            }
            expected[
                customer_id, name, next(iter(record.values())), *record.items()
            ] += 1
    actual = rows(customer_data_export(spark, data_dir))
    parsed = (
        (*keys, *json.loads(record, parse_float=Decimal).items())
        for *keys, record in actual
    )
    assert Counter(parsed) == expected and {key[1] for key in expected} == set(sources)


def read_store_as_text(store):
    files = Path(store.root).rglob("*.parquet")
    return "".join(str(pq.ParquetFile(file).read().to_pylist()) for file in files)


def test_erasure_is_atomic_idempotent_and_excludes_carts_from_later_runs(
    spark, store, tmp_path, monkeypatch
):
    requests = [(1, 9, "erase"), (2, 9, "erase"), (3, 12, "ERASE"), (4, 1, "access")]
    reports = [report(1, 12, "odd", 1, "C9@mail.example")]
    reports += [report(2, 99, "complained", 1, "c9@mail.example")]
    tables = make_shop_tables(
        spark, **ROWS, privacy_request=requests, mail_delivery=reports
    )
    daily_run(tables, store, "one", NOW, NO_VOUCHER_SETTINGS)
    delivery.reconcile_deliveries(store, tables)
    delivery.refresh_blocklist(store, tables)

    target_store = Store(spark, str(tmp_path / "copy"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda txn: 1 / 0)
        privacy.erase_customers(target_store, tables, store.latest())
    assert not target_store.latest().tables
    privacy.erase_customers(target_store, tables, store.latest())
    for value in ("First9", "c9@mail", "C9@mail"):
        assert value in read_store_as_text(store) and value not in read_store_as_text(
            target_store
        )
    assert values(target_store.read(OUTBOX_TABLE), "id_cart") == FIRST_RUN_CART_IDS
    assert values(
        target_store.read(OUTBOX_TABLE).filter("to_email IS NULL"), "id_cart"
    ) == [10]

    before = {
        name: rows(target_store.read(name))
        for name in (OUTBOX_TABLE, privacy.ERASED_ROWS_TABLE, "log_email")
    }
    privacy.erase_customers(target_store, tables)
    assert before == {name: rows(target_store.read(name)) for name in before}
    daily_run(tables, target_store, "two", NOW, NO_VOUCHER_SETTINGS)
    assert set(values(get_run_changes(target_store, "two"), "ref_id")) == {15}
