"""Tests for the persisted send log and the report history derived from it."""

from datetime import date

import pytest

from tests.building import NOW, parse_timestamp, make_shop_tables, table
from tests.comparing import rows, values
from tests.small_shop import ROWS
from tillback.operators.send_log import filter_log_window
from tillback.plans import send_log
from tillback.plans.report_history import refresh_history, get_refresh_outcome


def record_delivery(spark, store, run_id, *messages):
    log_rows = [
        (log_id, email_type, 0, None, cart_id, sent_at)
        for log_id, email_type, cart_id, sent_at in messages
    ]
    send_log.append_external_log(store, table(spark, "log_email", log_rows), run_id)


def test_append_skips_existing_ids_and_preserves_existing_files(spark, store):
    record_delivery(spark, store, "a", (1, 1, 5, "2023-12-01"), (1, 1, 5, "2023-12-01"))
    initial_files = set(store.read(send_log.LOG_TABLE).inputFiles())
    record_delivery(spark, store, "none")
    record_delivery(spark, store, "b", (1, 1, 5, "2024-01-20"), (2, 1, 5, "2024-01-20"))

    log_df = store.read(send_log.LOG_TABLE)
    assert rows(log_df, "id_log_email", "run_id", "log_date") == [
        (1, "a", date(2023, 12, 1)),
        (2, "b", date(2024, 1, 20)),
    ]
    assert initial_files < set(log_df.inputFiles())
    plan = (
        filter_log_window(log_df, NOW)._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters: [isnotnull(log_date" in plan


def test_null_timestamp_rejects_entire_batch(spark, store):
    with pytest.raises(ValueError, match="log_email.date_add"):
        record_delivery(spark, store, "a", (1, 1, 5, "2023-12-01"), (2, 1, 5, None))
    assert store.latest().number == 0


def test_compaction_preserves_rows_and_accumulates_counts(spark, store):
    old_ts = parse_timestamp("2023-12-31 23:59:59")
    middle_ts = parse_timestamp("2024-01-01")
    new_ts = parse_timestamp("2024-01-20")
    messages = [
        (1, 1, 5, old_ts),
        (2, 1, 5, middle_ts),
        (3, 2, 6, old_ts),
        (4, 1, None, new_ts),
    ]
    record_delivery(spark, store, "a", *messages)
    for _ in range(2):
        send_log.compact_log(store, date(2024, 1, 1))
        assert values(store.read(send_log.ARCHIVE_TABLE), "id_log_email") == [1, 3]
        assert values(store.read(send_log.LOG_TABLE), "id_log_email") == [2, 4]
        assert rows(store.read(send_log.MAILED_CARTS_TABLE)) == [
            (5, old_ts, middle_ts, 1, 1)
        ]

    record_delivery(spark, store, "b", *messages, (5, 1, 7, new_ts))
    send_log.compact_log(store, date(2024, 1, 10))
    assert values(store.read(send_log.ARCHIVE_TABLE), "id_log_email") == [1, 2, 3]
    assert rows(store.read(send_log.MAILED_CARTS_TABLE)) == [
        (5, old_ts, middle_ts, 2, 0),
        (7, new_ts, new_ts, 0, 1),
    ]


def test_late_redemption_increments_send_date_count_once(spark, store):
    refresh_history(store, make_shop_tables(spark, **ROWS), "first")
    updated_tables = make_shop_tables(
        spark,
        log_email=[*ROWS["log_email"], (8, 1, 0, 1, 1, "2024-02-01")],
        shop_order=[*ROWS["shop_order"], (6, 40, True, 1, "2024-02-01")],
        order_cart_rule=[*ROWS["order_cart_rule"], (6, 106)],
    )
    for _ in range(2):
        refresh_history(
            store, updated_tables, "second", since=parse_timestamp("2024-02-01")
        )
        assert rows(
            get_refresh_outcome(store, "second"), "date_stat", "nb_used", "outcome"
        ) == [
            (date(2023, 12, 31), 1, "kept"),
            (date(2024, 1, 1), 2, "kept"),
            (date(2024, 1, 15), 1, "updated"),
            (date(2024, 1, 30), 1, "kept"),
            (date(2024, 1, 30), 2, "kept"),
            (date(2024, 2, 1), 0, "inserted"),
        ]
