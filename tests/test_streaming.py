"""Tests for streaming jobs with out-of-order events, late data, restarts and replayed batches."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import batched, count
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    NOW,
    parse_timestamp,
    make_df,
    make_shop_tables,
    table,
    write_export,
    write_parquet_rows,
)
from tests.comparing import (
    assert_matches_sql,
    get_data_dir,
    sort_rows,
    rows,
    fetch_sql_rows,
    values,
)
from tests.odd_shop import make_edge_case_rows
from tests.small_shop import NO_VOUCHER_SETTINGS, ROWS
from tests.watching import get_pushed_filters, written_plans
from tillback.plans.daily_run import OUTBOX_TABLE
from tillback.plans.send_log import LOG_TABLE
from tillback.queries import streams
from tillback.queries.catalog import get_query_sql
from tillback.queries.fragments import (
    ORDER_BY_CART_PRIORITY,
    IS_NON_EMPTY,
    is_eligible_sql,
)
from tillback.sources.schemas import SCHEMAS
from tillback.sources.store import StoreConflictError
from tillback.sources.tables import stream_table
from tillback.streaming import campaign, feed, idle_carts, outcomes, visits

START = parse_timestamp("2024-01-10")
HOUR = timedelta(hours=1)
YEAR = timedelta(days=365)
EVENT_IDS = count(1)


class StreamInput:
    """A file stream source for one table, backed by a directory that tests write rows to."""

    def __init__(self, spark, base_dir, name="cart_event"):
        self.name = name
        self._folder = base_dir / "inbox" / name
        self._folder.mkdir(parents=True)
        self.stream = stream_table(spark, str(self._folder), name)

    def drop(self, *new_rows):
        write_parquet_rows(self._folder / f"{uuid4().hex}.parquet", self.name, new_rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInput(spark, tmp_path)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


def make_cart_event(cart_id, offset_hours, kind="update", customer=1, created=START):
    event_time = START + offset_hours * HOUR
    return (
        next(EVENT_IDS),
        cart_id,
        customer,
        1,
        1,
        created,
        kind,
        event_time,
        event_time,
    )


def delete_last_checkpoint_commit(job):
    """Simulate a crash between the store commit and Spark's checkpoint commit."""
    commits_dir = Path(job.store.root, "_streams", job.name, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def feed_out_of_order(job, *sources):
    """Feed the shuffled edge-case rows to the job in three batches, replaying the second."""
    rows_by_source = {source: make_edge_case_rows()[source.name] for source in sources}
    for source_rows in rows_by_source.values():
        random.Random(3).shuffle(source_rows)
    for batch_index in range(3):
        for source, source_rows in rows_by_source.items():
            source.drop(*source_rows[batch_index::3])
        job.catch_up()
        if batch_index == 1:
            delete_last_checkpoint_commit(job)


def test_ingest_handles_out_of_order_events(store, inbox, awkward):
    feed_out_of_order(feed.feed_ingest_job(inbox.stream, store), inbox)
    accepted_df = store.read(feed.CART_EVENT_TABLE)
    quarantined_df = store.read(feed.QUARANTINE_TABLE)
    assert set(values(accepted_df, "status")) == {"accepted"}
    assert set(inbox.stream.columns) < set(accepted_df.columns)
    combined_df = accepted_df.union(quarantined_df).select(
        "id_event", "id_cart", "kind", "ts", "status", "late"
    )
    assert_matches_sql(combined_df, streams.STREAM_FEED_INGEST_SQL, awkward)


def test_cart_upsert_handles_out_of_order_events(store, inbox, awkward):
    feed_out_of_order(feed.cart_upsert_job(inbox.stream, store), inbox)
    carts_df = store.read(feed.CART_STATE_TABLE).select(*feed.CART_STATE_COLUMNS)
    assert_matches_sql(carts_df, streams.STREAM_CART_UPSERT_SQL, awkward)


def test_shop_activity_handles_out_of_order_events(store, inbox, awkward):
    feed_out_of_order(feed.shop_activity_job(inbox.stream, store), inbox)
    assert_matches_sql(
        store.read(feed.ACTIVITY_TABLE), streams.STREAM_SHOP_ACTIVITY_SQL, awkward
    )


def test_visits_handle_out_of_order_events(store, inbox, awkward):
    feed_out_of_order(visits.customer_visits_job(inbox.stream, store), inbox)
    assert_matches_sql(
        visits.read_visits(store), streams.STREAM_CUSTOMER_VISITS_SQL, awkward
    )


def test_idle_carts_handle_out_of_order_events(store, inbox, awkward):
    job = idle_carts.idle_carts_job(inbox.stream, store, YEAR, streams.FEED_CLOSE)
    feed_out_of_order(job, inbox)
    idle_carts.advance_clock(store, streams.FEED_CLOSE + YEAR)
    job.catch_up()
    emitted_df = store.read(idle_carts.IDLE_CARTS_TABLE).drop("emitted_in")
    assert_matches_sql(emitted_df, streams.STREAM_IDLE_CARTS_SQL, awkward)


def test_live_report_handles_out_of_order_events(spark, store, tmp_path, awkward):
    log_source = StreamInput(spark, tmp_path, "log_email")
    redemption_source = StreamInput(spark, tmp_path, "order_cart_rule")
    orders_df = table(spark, "shop_order", make_edge_case_rows()["shop_order"])
    job = outcomes.conversion_report_job(
        log_source.stream,
        redemption_source.stream,
        orders_df,
        store,
        parse_timestamp("2024-01-01"),
    )
    feed_out_of_order(job, log_source, redemption_source)
    report_df = store.read(outcomes.LIVE_REPORT_TABLE)
    assert_matches_sql(report_df, streams.STREAM_CONVERSION_REPORT_SQL, awkward)


def test_recovered_orders_handle_out_of_order_events(spark, store, tmp_path, awkward):
    log_source = StreamInput(spark, tmp_path, "log_email")
    order_source = StreamInput(spark, tmp_path, "shop_order")
    feed_out_of_order(
        outcomes.recovered_orders_job(log_source.stream, order_source.stream, store),
        log_source,
        order_source,
    )
    outcomes_df = store.read(outcomes.OUTCOMES_TABLE).drop("day")
    assert_matches_sql(outcomes_df, streams.STREAM_RECOVERED_ORDERS_SQL, awkward)


def test_batch_failing_after_write_commits_nothing(store, inbox):
    job = feed.cart_upsert_job(inbox.stream, store)

    def write_and_fail(batch_df, draft):
        job.apply(batch_df, draft)
        raise RuntimeError("the machine went away")

    inbox.drop(make_cart_event(1, 0), make_cart_event(1, 1))
    with pytest.raises(StreamingQueryException):
        replace(job, apply=write_and_fail).catch_up()
    assert not store.latest().tables
    job.catch_up()
    assert rows(store.read(feed.CART_STATE_TABLE), "id_cart", "updates") == [(1, 2)]


def test_reset_checkpoint_raises_instead_of_skipping_batches(spark, store, inbox):
    job = feed.feed_ingest_job(inbox.stream, store)
    store.draft().commit(job.name, 5)
    with pytest.raises(StoreConflictError):
        job.process(table(spark, "cart_event", [make_cart_event(1, 0)]), 0)


def test_short_watermark_delay_emits_promptly_drops_late_events_and_evicts_state(
    store, inbox, caplog
):
    job = idle_carts.idle_carts_job(inbox.stream, store, HOUR)

    def run_and_get_emitted(*events):
        inbox.drop(*events)
        job.catch_up()
        emitted_rows = rows(
            store.read(idle_carts.IDLE_CARTS_TABLE), "id_cart", "idle_at"
        )
        return [
            (cart_id, (idle_at - START) / HOUR) for cart_id, idle_at in emitted_rows
        ]

    ordered_at_timeout = (make_cart_event(2, 0), make_cart_event(2, 4, "order"))
    updated_at_timeout = (make_cart_event(3, 0), make_cart_event(3, 4))
    first_result = run_and_get_emitted(
        make_cart_event(1, 0),
        *ordered_at_timeout,
        *updated_at_timeout,
        make_cart_event(4, 10),
    )
    assert first_result == [(1, 4), (3, 4)]

    too_late_event = make_cart_event(5, 1)
    accepted_late_event = make_cart_event(6, 8)
    reactivation_events = (make_cart_event(1, 11), make_cart_event(2, 11))
    second_result = run_and_get_emitted(
        too_late_event,
        accepted_late_event,
        *reactivation_events,
        make_cart_event(4, 13),
        make_cart_event(7, 30),
    )
    assert second_result == [(1, 4), (3, 4), (4, 17), (6, 12)]
    assert "idle_carts dropped" in caplog.text

    much_later = START + 400 * HOUR
    expired_cart_event = make_cart_event(1, 399)
    third_result = run_and_get_emitted(
        expired_cart_event,
        make_cart_event(8, 400, created=much_later),
        make_cart_event(9, 500),
    )
    assert third_result == [*second_result, (7, 34), (8, 404)]
    assert not {1, 2, 3, 4, 6} & set(
        values(store.read(idle_carts.SETTLED_CARTS_TABLE), "id_cart")
    )


def reference_idle_carts(batches, lateness, idle_timeout=4 * HOUR):
    """Compute expected idle carts event by event, closing idle windows as the watermark advances."""
    pending_by_cart = defaultdict(list)
    result_by_cart = {}
    watermark = datetime.min
    for batch in [*batches, None]:
        for event_id, cart_id, customer, _, _, created, kind, event_time, _ in (
            batch or ()
        ):
            if event_time + idle_timeout > watermark:
                pending_by_cart[cart_id].append(
                    (event_time, kind == "update", event_id, customer, created)
                )
        batch_watermark = (
            max(row[7] for row in batch) - lateness if batch else datetime.max
        )
        watermark = max(watermark, batch_watermark)
        for cart_id, events in pending_by_cart.items():
            events.sort(key=lambda row: row[:3])
            while events and events[0][0] + idle_timeout <= watermark:
                event_time, is_update, _, customer, created = events.pop(0)
                idle_at = event_time + idle_timeout
                is_superseded = bool(events) and events[0][:2] <= (idle_at, False)
                is_recent = created and (idle_at.date() - created.date()).days <= 7
                if not is_update:
                    result_by_cart.setdefault(cart_id, None)
                elif is_recent and not is_superseded:
                    result_by_cart.setdefault(cart_id, (cart_id, customer, idle_at))
    return sort_rows(filter(None, result_by_cart.values()))


def test_idle_carts_with_short_watermark_delay_match_reference(store, inbox):
    rng = random.Random(9)
    events = [
        make_cart_event(
            cart_id,
            rng.randrange(30),
            rng.choice(["update"] * 5 + ["order"]),
            rng.randrange(9),
        )
        for cart_id in range(150)
        for _ in range(rng.randint(1, 4))
    ]
    events.sort(key=lambda row: row[7] + rng.choice([0, 0, 0, 2, 5, 12]) * HOUR)
    batches = list(batched(events, 100))
    job = idle_carts.idle_carts_job(inbox.stream, store, HOUR)
    for batch in batches:
        inbox.drop(*batch)
        job.catch_up()
    idle_carts.advance_clock(store, START + YEAR)
    job.catch_up()

    expected = reference_idle_carts(batches, HOUR)
    assert expected != reference_idle_carts(batches, YEAR)
    assert (
        rows(
            store.read(idle_carts.IDLE_CARTS_TABLE), "id_cart", "id_customer", "idle_at"
        )
        == expected
    )


def with_arrival_time(row, offset_hours):
    return (*row[:8], START + offset_hours * HOUR)


def test_lateness_limit_finalizes_closed_windows_without_state_operators(store, inbox):
    job = feed.shop_activity_job(inbox.stream, store, lateness=HOUR)
    inbox.drop(
        *(make_cart_event(cart_id, cart_id) for cart_id in range(50)),
        make_cart_event(99, 100),
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators

    rows_before = rows(store.read(feed.ACTIVITY_TABLE))
    inbox.drop(with_arrival_time(make_cart_event(77, 3), 100))
    job.catch_up()
    assert rows(store.read(feed.ACTIVITY_TABLE)) == rows_before


@pytest.mark.parametrize(
    "name", ["cart_upsert", "customer_visits", "shop_activity", "idle_carts"]
)
def test_extreme_event_timestamps_cause_no_data_loss(spark, tmp_path, name):
    event_times = [
        "9999-12-31",
        "2034-01-01",
        "1970-01-01",
        "1969-12-31",
        "2024-01-20",
        "0001-01-02",
    ]
    events = [
        (n, n, n, 1, 1, event_time, "update", event_time, START + n * HOUR)
        for n, event_time in enumerate(event_times, 1)
    ]
    export_dir = write_export(tmp_path, {"cart_event": events})
    query = getattr(streams, f"stream_{name}")
    assert (
        assert_matches_sql(query(spark, export_dir), get_query_sql(query), export_dir)
        >= 4
    )


def test_late_and_future_events_are_quarantined_without_affecting_other_events(
    store, inbox
):
    job = idle_carts.idle_carts_job(inbox.stream, store, HOUR)
    future_event = with_arrival_time(make_cart_event(1, 90_000), 0)
    late_event = with_arrival_time(make_cart_event(2, 2, "order"), 3)
    for batch in (
        [future_event, make_cart_event(2, 0), late_event],
        [late_event],
        [make_cart_event(3, 5), make_cart_event(4, 20)],
    ):
        inbox.drop(*batch)
        job.catch_up()
    assert values(store.read(idle_carts.IDLE_CARTS_TABLE), "id_cart") == [2, 3]
    assert rows(store.read(idle_carts.DROPPED_CHANGES_TABLE), "id_cart", "reason") == [
        (1, "future"),
        (2, "late"),
    ]


def process_batches(job, inbox, *batches):
    """Run the job on each batch in order and return the query plans of the last batch's writes."""
    for batch in batches:
        inbox.drop(*batch)
        with written_plans() as plans:
            job.catch_up()
    return plans


def override_event_fields(row, **changed):
    return dict(zip(SCHEMAS["cart_event"].columns, row, strict=True)) | changed


def make_edge_case_batches():
    """Build three synthetic batches with duplicates, reused IDs and nulls; the second is empty."""
    base_event = make_cart_event(1, 0)
    null_id_event = override_event_fields(make_cart_event(2, 1), id_event=None)
    null_metadata_event = override_event_fields(
        make_cart_event(3, 2, "order"), id_shop=None, ts_logged=None
    )
    invalid_events = [
        override_event_fields(make_cart_event(4, 0), **{name: None})
        for name in ("id_cart", "kind", "ts")
    ]
    return (
        [
            base_event,
            base_event,
            override_event_fields(base_event, id_lang=2),
            null_id_event,
            null_id_event,
            null_metadata_event,
            *invalid_events,
        ],
        [],
        [
            base_event,
            override_event_fields(base_event, id_cart=9),
            null_id_event,
            null_metadata_event,
            make_cart_event(5, 0, customer=None),
        ],
    )


@pytest.mark.parametrize("broadcast_limit, scans", [("1", 1), ("10m", 2)])
def test_deduplication_rescans_batch_only_below_broadcast_threshold(
    store, inbox, configure, broadcast_limit, scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plans = process_batches(
        visits.customer_visits_job(inbox.stream, store),
        inbox,
        *make_edge_case_batches(),
    )
    assert rows(visits.read_visits(store)) == [(1, START, START + 2 * HOUR, 6, 3, True)]
    assert "".join(plans).count("Scan ExistingRDD") == scans


def test_visits_are_merged_without_duplicating_new_buckets(store, inbox, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    job = visits.customer_visits_job(inbox.stream, store)
    plans = process_batches(
        job,
        inbox,
        [make_cart_event(1, 0), make_cart_event(2, 6)],
        [make_cart_event(1, 3, "order")],
    )
    assert rows(visits.read_visits(store)) == [(1, START, START + 6 * HOUR, 3, 2, True)]
    assert get_pushed_filters(plans[-1:], visits.VISIT_BUCKETS_TABLE)


def reference_shop_activity(events, window_length=4 * HOUR):
    kinds_by_window = defaultdict(list)
    carts_by_window = defaultdict(set)
    for _, cart_id, _, _, shop_id, _, kind, event_time, _ in set(events):
        window_start = event_time.replace(minute=0)
        while event_time < window_start + window_length:
            kinds_by_window[window_start, shop_id].append(kind)
            carts_by_window[window_start, shop_id].add(cart_id)
            window_start -= HOUR
    return sorted(
        (*key, kinds.count("update"), kinds.count("order"), len(carts_by_window[key]))
        for key, kinds in kinds_by_window.items()
    )


@pytest.mark.parametrize(
    "length, around", [(4 * HOUR, START), (2.5 * HOUR, parse_timestamp("1970-01-01"))]
)
def test_activity_matches_reference(store, inbox, length, around):
    rng = random.Random(5)
    offset_hours = (around - START) / HOUR
    events = [
        make_cart_event(
            cart_id,
            offset_hours + rng.randrange(-20, 60) / 4,
            rng.choice(["update", "order"]),
        )
        for cart_id in rng.choices(range(20), k=150)
    ]
    newest_first = sorted(events[:100], key=lambda row: row[7], reverse=True)
    job = feed.shop_activity_job(inbox.stream, store, length=length)
    process_batches(job, inbox, *batched(newest_first, 50), events[90:])
    assert rows(store.read(feed.ACTIVITY_TABLE)) == reference_shop_activity(
        events, length
    )


def test_activity_handles_duplicates_and_nulls(store, inbox):
    process_batches(
        feed.shop_activity_job(inbox.stream, store), inbox, *make_edge_case_batches()
    )
    actual = [
        row[1:] for row in rows(store.read(feed.ACTIVITY_TABLE)) if row[0] == START
    ]
    assert actual == [(0, 0, 2, 1), (1, 5, 0, 3)]


def test_activity_scans_new_events_once_and_rewrites_only_affected_windows(
    store, inbox
):
    job = feed.shop_activity_job(inbox.stream, store)
    plans = process_batches(
        job, inbox, [make_cart_event(1, 0)], [make_cart_event(1, 1)]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*\bts#", "".join(plans))) == 1
    latest_folder = store.latest().tables[feed.ACTIVITY_TABLE].folders[-1]
    assert (
        store.spark.read.parquet(
            store.folder.path(f"{feed.ACTIVITY_TABLE}/{latest_folder}")
        ).count()
        == 4
    )


def test_activity_resumes_from_store_with_per_window_cart_rows(spark, store, inbox):
    events = [
        make_cart_event(1, 0),
        make_cart_event(1, 2),
        make_cart_event(2, 2),
        make_cart_event(1, -1),
    ]
    draft = store.draft()
    slot_rows = [
        ((START - parse_timestamp("1970-01-01")) // HOUR - hours_back, 1, 1)
        for hours_back in range(4)
    ]
    slot_schema = dict.fromkeys(("slot", "id_shop", "id_cart"), "bigint")
    draft.append(feed.ACTIVITY_CARTS_TABLE, make_df(spark, slot_rows, **slot_schema))
    activity_schema = dict.fromkeys(
        ("id_shop", "updates", "order_count", "carts"), "bigint"
    )
    existing_df = make_df(
        spark,
        reference_shop_activity(events[:1]),
        period_start="timestamp_ntz",
        **activity_schema,
    )
    draft.upsert(feed.ACTIVITY_TABLE, existing_df, ["period_start", "id_shop"])
    draft.commit()
    process_batches(
        feed.shop_activity_job(inbox.stream, store), inbox, events[1:3], events[3:]
    )
    assert rows(store.read(feed.ACTIVITY_TABLE)) == reference_shop_activity(events)


def test_late_event_cutoff_applies_regardless_of_batching(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = streams.stream_late_event_cutoff(spark, data_dir, deliveries=1)
    assert_matches_sql(result_df, streams.STREAM_LATE_EVENT_CUTOFF_SQL, data_dir)
    assert rows(result_df) != sort_rows(
        fetch_sql_rows(streams.STREAM_IDLE_CARTS_SQL, data_dir)
    )


def test_campaign_retains_pending_carts_and_sends_no_duplicate_emails(
    spark, store, inbox
):
    tables = make_shop_tables(spark, **ROWS)
    run_times = iter([NOW, NOW + HOUR])
    job = campaign.campaign_job(
        inbox.stream,
        store,
        NO_VOUCHER_SETTINGS,
        lambda: tables,
        lambda: next(run_times),
    )
    inbox.drop(
        *(make_cart_event(cart_id, 0) for cart_id in (3, 5, 10, 11, 12, 13, 99)),
        make_cart_event(1, 0, "order"),
    )
    job.catch_up()
    assert values(store.read(OUTBOX_TABLE), "id_cart") == [10, 12]
    assert values(store.read(campaign.PENDING_CARTS_TABLE), "id_cart") == [5, 11, 13]

    delete_last_checkpoint_commit(job)
    job.catch_up()
    assert values(store.read(OUTBOX_TABLE), "id_cart") == [10, 12]

    inbox.drop(make_cart_event(10, 1))
    job.catch_up()
    assert values(store.read(OUTBOX_TABLE), "id_cart") == values(
        store.read(LOG_TABLE), "id_cart"
    )
    assert values(store.read(OUTBOX_TABLE), "id_cart") == [5, 10, 11, 12]


def test_replayed_campaign_emails_every_eligible_customer(spark):
    data_dir = get_data_dir("sf0.01")
    eligible_sql = f"""
        SELECT id_customer, first(id_cart {ORDER_BY_CART_PRIORITY}), count(*) FROM cart c
        WHERE {is_eligible_sql()} AND {IS_NON_EMPTY}
          AND id_cart IN (SELECT id_cart FROM cart_event WHERE kind = 'update')
        GROUP BY ALL ORDER BY ALL
    """
    actual_rows = rows(streams.stream_campaign(spark, data_dir))
    for (*actual_ids, message_count, duplicate_count), (
        *expected_ids,
        cart_count,
    ) in zip(actual_rows, fetch_sql_rows(eligible_sql, data_dir), strict=True):
        assert (
            actual_ids == expected_ids
            and 1 <= message_count <= cart_count
            and duplicate_count == 0
        )
