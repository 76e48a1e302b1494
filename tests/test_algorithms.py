"""Test the distributed algorithms against brute-force results on random data with many ties."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import NOW, make_df, table
from tests.comparing import sort_rows, rows
from tillback.operators import timeline
from tillback.operators.frequency import frequency_cap
from tillback.operators.identity import connected_components
from tillback.operators.itemsets import find_frequent_itemsets
from tillback.operators.numbering import assign_ids
from tillback.operators.pairs import generate_group_pairs

ID, TIME = "bigint", "timestamp_ntz"


def make_random_events(
    seed, count, keys=(1, 1, 1, 2, 3, None), step=timedelta(minutes=20), span=60
):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 10 * count), count)
    return [(n, rng.choice(keys), NOW + step * rng.randrange(span)) for n in ids]


@pytest.fixture(params=[1000, 80], ids=["no key is busy", "one key is busy"])
def either_route(request, monkeypatch):
    monkeypatch.setattr(timeline, "WINDOW_LIMIT", request.param)


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("same_time", [False, True])
@pytest.mark.parametrize(
    "sign, find", [(1, timeline.next_event), (-1, timeline.previous_event)]
)
def test_nearest_event(spark, sign, find, same_time):
    probes = make_random_events(1, 200)
    events = make_random_events(2, 70)
    max_gap = timedelta(hours=2)

    def find_nearest(key, time):
        distances = [
            ((event_time - time) * sign, n * sign)
            for n, k, event_time in events
            if k == key and k
        ]
        min_gap = timedelta(0) if same_time else timedelta(seconds=1)
        nearest = min(
            (pair for pair in distances if min_gap <= pair[0] <= max_gap), default=None
        )
        return nearest and abs(nearest[1])

    result = find(
        make_df(spark, [*probes, (0, 1, None)], id=ID, key=ID, time=TIME),
        make_df(spark, [*events, (0, 1, None)], event=ID, key=ID, happened=TIME),
        *("key", "time", "happened", max_gap, same_time),
    )
    expected = [(0, None), *((n, find_nearest(key, time)) for n, key, time in probes)]
    assert rows(result, "id", "event") == sort_rows(expected)


@pytest.mark.usefixtures("either_route")
def test_event_count_window_bounds_are_inclusive(spark):
    probes = make_random_events(3, 200)
    events = make_random_events(4, 80)
    start = timedelta(minutes=-100)
    end = timedelta(minutes=40)

    def count_events(key, time):
        return sum(
            start <= event_time - time <= end
            for _, k, event_time in events
            if key and k == key
        )

    result = timeline.count_events_in_window(
        make_df(spark, probes, id=ID, key=ID, time=TIME),
        make_df(spark, [*events, (0, 1, None)], id=ID, key=ID, time=TIME),
        *("key", "time", (start, end), "total"),
    )
    assert rows(result, "id", "total") == sort_rows(
        (n, count_events(k, t)) for n, k, t in probes
    )


@pytest.mark.parametrize(
    "array_limit", [1000, 100], ids=["all in arrays", "busy by hopping"]
)
def test_frequency_cap(spark, array_limit):
    sends = make_random_events(
        5, 300, (1, 1, 1, 2, 3, 0, None), timedelta(hours=12), span=90
    )
    expected, last_allowed = [], {}
    for send_id, customer, time in sorted(sends, key=lambda send: (send[2], send[0])):
        if customer and (
            customer not in last_allowed
            or time - last_allowed[customer][1] >= timedelta(hours=72)
        ):
            last_allowed[customer] = (send_id, time)
            expected.append((send_id, customer, True, None))
        elif customer:
            expected.append((send_id, customer, False, last_allowed[customer][0]))

    log = table(
        spark,
        "log_email",
        [(n, 1, 0, customer_id, None, time) for n, customer_id, time in sends],
    )
    assert rows(frequency_cap(log, array_limit=array_limit)) == sort_rows(expected)


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(1000, 1150), 150)
    edges = [
        *pairwise(range(1, 200)),
        *pairwise(shuffled),
        *((3000, n) for n in range(2000, 2100)),
    ]
    edges += [rng.sample(range(5000, 5200), 2) for _ in range(120)]
    labels = {node: node for edge in edges for node in edge}
    while unconverged := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged:
            labels[a] = labels[b] = min(labels[a], labels[b])

    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], high=ID, low=ID
    )
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert rows(connected_components(edges_df)) == sort_rows(expected)


def test_frequent_itemsets_with_oversized_and_identical_baskets(spark):
    rng = random.Random(7)
    baskets = [
        {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 6))}
        for _ in range(600)
    ]
    baskets += [set(range(100, 125))] * 4 + [set(range(200, 210))] * 3
    counts = Counter()
    for basket in map(sorted, baskets):
        counts.update([*combinations(basket, 2), *combinations(basket, 3)])
    # Every item in this basket is frequent; enumerating it would yield over four billion itemsets.
    large_basket = set(range(3000))
    baskets += [large_basket, *({item} for item in large_basket for _ in range(4))]

    line_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    result = find_frequent_itemsets(
        make_df(spark, line_items + line_items[:50], basket=ID, item=ID), min_support=5
    )
    assert rows(result) == sort_rows(
        (list(items), n + 1) for items, n in counts.items() if n >= 4
    )


def test_frequent_itemsets_with_hundreds_of_large_baskets(spark):
    incidence = np.random.default_rng(0).random((300, 1500)) < 0.1
    incidence[::10, :4] = True
    pair_counts = np.triu(incidence.T.astype(np.float32) @ incidence, 1)
    expected = []
    for a, b in np.argwhere(pair_counts >= 12).tolist():
        triple_counts = incidence[incidence[:, a] & incidence[:, b]].sum(axis=0)
        expected += [([a, b], pair_counts[a, b])]
        expected += [
            ([a, b, c], triple_counts[c])
            for c in np.flatnonzero(triple_counts >= 12).tolist()
            if c > b
        ]
    line_items = make_df(spark, np.argwhere(incidence).tolist(), basket=ID, item=ID)
    assert rows(find_frequent_itemsets(line_items, min_support=12)) == sort_rows(
        expected
    )


def test_pairs_of_large_group_are_spread_across_partitions(spark):
    line_items = make_df(spark, [(1, item) for item in range(1500)], basket=ID, item=ID)
    pairs = generate_group_pairs(line_items, ["basket"], "item")
    partition_sizes = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == pairs.filter("low < high").distinct().count()
        == 1500 * 1499 / 2
    )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_pair_generation_scales_beyond_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    line_items = spark.range(60_000).selectExpr("id DIV 100 AS basket", "id AS item")
    pairs = generate_group_pairs(line_items, ["basket"], "item")
    partition_sizes = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 100 * 99 / 2
    assert max(partition_sizes) < 600_000


def test_ids_have_no_gaps_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cart_ids = random.Random(8).sample(range(-(2**61), 2**61), 500) + list(range(500))
    existing_ids = [
        make_df(spark, [(2**33,), (None,)], new_id=ID),
        make_df(spark, [], new_id=ID),
    ]
    new_carts = make_df(spark, [(n,) for n in cart_ids], id_cart=ID).repartition(5)
    result = assign_ids(new_carts, {"new_id": existing_ids}).select(
        F.col("new_id") - 2**33, "id_cart"
    )
    assert len(result.inputFiles()) > 1
    assert rows(result) == list(enumerate(sorted(cart_ids), start=1))
