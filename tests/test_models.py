"""Tests for model quality on held-out data and for data leakage."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import NOW, parse_timestamp, make_shop_tables
from tests.comparing import get_data_dir, rows, fetch_sql_rows, values
from tests.small_shop import VOUCHER_SETTINGS
from tests.watching import written_plans
from tillback.models import forecast, response, segments, suggestions
from tillback.queries import learning
from tillback.queries.fragments import IS_RECOVERED
from tillback.sources.tables import ShopTables


def compute_roc_auc(scored_pdf):
    ranks = scored_pdf.score.rank()[scored_pdf.recovered]
    positives = len(ranks)
    negatives = len(scored_pdf) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_propensity_meets_auc_threshold_on_test_fold(spark):
    data_dir = get_data_dir("sf0.1")
    scored_pdf = learning.recovery_propensity(spark, data_dir).toPandas()
    labels_sql = f"""
        SELECT id_log_email, CASE
            WHEN date_add < DATE '2024-01-08' THEN 'train'
            WHEN date_add >= DATE '2024-01-15' AND date_add < DATE '2024-01-24' THEN 'test'
            ELSE 'other' END, {IS_RECOVERED}
        FROM log_email l WHERE id_email_type = 1 AND id_cart IS NOT NULL ORDER BY ALL
    """
    labels = sorted(zip(scored_pdf.id_log_email, scored_pdf.fold, scored_pdf.recovered))
    assert labels == fetch_sql_rows(labels_sql, data_dir)
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf[scored_pdf.fold == "test"]) >= 0.62


def test_propensity_does_not_leak_future_data(spark):
    tables = ShopTables.from_folder(spark, get_data_dir("sf0.001"))
    before_cutoff = "date_add < TIMESTAMP_NTZ '2024-01-16'"
    truncated_tables = tables.replacing(
        log_email=tables.log_email.where(before_cutoff),
        shop_order=tables.shop_order.where(before_cutoff),
        cart=tables.cart.drop("date_upd"),
    )

    def compute_scores(input_tables):
        periods = (
            parse_timestamp("2024-01-08"),
            (parse_timestamp("2024-01-15"), parse_timestamp("2024-01-24")),
        )
        return dict(
            rows(
                response.recovery_propensity(input_tables, *periods),
                "id_log_email",
                "score",
            )
        )

    without_future = compute_scores(truncated_tables)
    with_future = compute_scores(tables)
    assert without_future == pytest.approx(
        {n: with_future[n] for n in without_future}, abs=1e-4
    )


@pytest.mark.parametrize(
    "orders, chance", [([], 0), ([(1, 1, True, 1, "2024-01-02")], 1)]
)
def test_propensity_is_constant_for_single_class_training_data(spark, orders, chance):
    log = [(1, 1, 0, 1, 1, "2024-01-01"), (2, 1, 0, None, 2, "2024-01-20")]
    tables = make_shop_tables(spark, log_email=log, shop_order=orders)
    scored_df = response.recovery_propensity(
        tables, parse_timestamp("2024-01-08"), (NOW, NOW)
    )
    assert values(scored_df, "score") == [chance, chance]


def test_uplift_identifies_voucher_responsive_carts(spark):
    # In this synthetic data, a voucher raises conversion from 20% to 60% for cheap carts only.
    rng = random.Random(1)
    sent_at = parse_timestamp("2024-01-10")
    cheap = 1
    expensive = 2
    past_carts = range(10, 3010)
    product_by_cart = {
        1: cheap,
        2: expensive,
        **{n: rng.choice([cheap, expensive]) for n in past_carts},
    }
    treated = {n for n in past_carts if rng.random() < 0.5}
    converted = [
        n
        for n in past_carts
        if rng.random() < 0.2 + 0.4 * (n in treated and product_by_cart[n] == cheap)
    ]
    created_at = {
        n: (sent_at if n in past_carts else NOW) - timedelta(days=1)
        for n in product_by_cart
    }
    tables = make_shop_tables(
        spark,
        cart=[(n, n, 1, 1, ts, ts) for n, ts in created_at.items()],
        shop_customer=[(n,) for n in product_by_cart],
        product=[
            {"id_product": cheap, "price": 10},
            {"id_product": expensive, "price": 500},
        ],
        cart_product=[(n, item, 1, 1) for n, item in product_by_cart.items()],
        log_email=[(n, 1, n * (n in treated), n, n, sent_at) for n in past_carts],
        cart_rule=[(n, n, None, 7.5) for n in treated if n % 2],
        shop_order=[(n, n, True, n, sent_at + timedelta(days=1)) for n in converted],
    )
    responsive, unresponsive = sorted(
        response.voucher_uplift(tables, NOW, VOUCHER_SETTINGS).collect()
    )
    assert (
        responsive.uplift == pytest.approx(0.4, abs=0.07) and responsive.offer_voucher
    )
    assert unresponsive.uplift == pytest.approx(0, abs=0.07)
    assert unresponsive.offer_voucher == (
        unresponsive.chance_with * 0.925 > unresponsive.chance_without
    )


def test_suggestions_outperform_bestseller_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    baskets = """
        SELECT any_value(date_add) < DATE '2024-01-24', list(DISTINCT id_product)
        FROM cart JOIN cart_product USING (id_cart) JOIN product USING (id_product)
        WHERE date_add IS NOT NULL GROUP BY id_cart
    """
    baskets = fetch_sql_rows(baskets, data_dir)
    sales = Counter(item for is_train, items in baskets if is_train for item in items)
    bestsellers = sorted(sales, key=lambda item: (-sales[item], item))[:6]
    suggestions_by_item = defaultdict(list)
    for item, rank, suggested_item in rows(
        learning.product_suggestions(spark, data_dir)
    ):
        suggestions_by_item[item].append(suggested_item)
        assert rank == len(suggestions_by_item[item]) and suggested_item in sales

    def count_hits(suggest):
        test_baskets = [set(items) for is_train, items in baskets if not is_train]
        return sum(
            len(items & set(suggest(i)))
            for items in test_baskets
            for i in items
            if i in sales
        )

    assert suggestions_by_item.keys() == sales.keys()
    assert all(
        len(set(suggested) - {item}) == 5
        for item, suggested in suggestions_by_item.items()
    )
    assert count_hits(suggestions_by_item.get) >= 1.2 * count_hits(
        lambda item: [b for b in bestsellers if b != item][:5]
    )


def test_suggestions_handle_small_catalog(spark):
    tables = make_shop_tables(
        spark,
        cart=[
            (1, 1, 1, 1, "2024-01-01"),
            (2, 1, 1, 1, "2024-01-01"),
            (3, 1, 1, 1, NOW),
            (4,),
        ],
        cart_product=[(1, 3), (1, 2), (1, 2), (1, 9), (2, 1), (3, 4), (4, 5)],
        product=[(n,) for n in range(1, 6)],
    )
    actual = rows(
        suggestions.product_suggestions(tables, parse_timestamp("2024-01-24"))
    )
    assert actual == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1), (3, 1, 2), (3, 2, 1)]


def test_suggestions_use_full_baskets_regardless_of_line_order_or_duplicates(spark):
    # Products 1 and 2 co-occur only in the middle of carts, one of which is very large.
    baskets = {n: [100 + n, 1, 2, 200 + n] for n in range(9)} | {
        9: [*range(300, 600), 1, 2, 700]
    }
    baskets |= {n: [n % 6 + 10] for n in range(10, 130)}
    lines = [
        (n, item, line_no)
        for n, items in baskets.items()
        for line_no, item in enumerate(items)
    ]
    carts = [(n, 1, 1, 1, "2024-01-01") for n in baskets]
    products = [(n,) for n in range(701)]

    def compute_suggestions(cart_lines):
        tables = make_shop_tables(
            spark, cart=carts, cart_product=cart_lines, product=products
        )
        return rows(suggestions.product_suggestions(tables, NOW))

    actual = compute_suggestions(lines)
    assert (1, 1, 2) in actual and (2, 1, 1) in actual
    assert (
        compute_suggestions(
            [(n, item, -line_no % 3) for n, item, line_no in lines] + lines[::2]
        )
        == actual
    )


@pytest.mark.parametrize(
    "slice_baskets", [1000, 8], ids=["no product is busy", "many are busy"]
)
def test_suggestions_match_brute_force_pairwise_scoring(
    spark, monkeypatch, slice_baskets
):
    monkeypatch.setattr(suggestions, "SLICE_BASKETS", slice_baskets)
    rng = random.Random(9)
    baskets = [
        {0, *(int(rng.expovariate(0.04)) % 200 for _ in range(n % 5))}
        for n in range(400)
    ]
    baskets += [set(range(20, 170)), {200}, {201}]
    categories = {item: (None, "easels", "paints")[item % 3] for item in range(202)}
    sales = Counter(item for basket in baskets for item in basket)
    cooccurrences = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    category_sales = Counter(categories[item] for item in sales.elements())

    def get_top_suggestions(item):
        def score(candidate):
            shop_prior = suggestions.SHOP_PRIOR * (sales[candidate] / sales.total())
            same_category = (
                categories[item] is not None
                and categories[item] == categories[candidate]
            )
            category_share = (
                same_category * sales[candidate] / category_sales[categories[candidate]]
            )
            return (
                cooccurrences[item, candidate]
                + shop_prior
                + suggestions.CATEGORY_PRIOR * category_share
            )

        return sorted(
            sales.keys() - {item}, key=lambda candidate: (-score(candidate), candidate)
        )[:5]

    tables = make_shop_tables(
        spark,
        cart=[(n, 1, 1, 1, "2024-01-01") for n in range(len(baskets))],
        cart_product=[(n, item) for n, basket in enumerate(baskets) for item in basket],
        product=[(item, None, None, categories[item]) for item in [*categories, 4, 50]],
    )
    expected = [
        (item, *ranked)
        for item in sorted(sales)
        for ranked in enumerate(get_top_suggestions(item), 1)
    ]
    assert rows(suggestions.product_suggestions(tables, NOW)) == expected


def test_suggestion_ranking_scales_partitions_with_pair_count(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    tables = make_shop_tables(
        spark,
        cart=[(1, 1, 1, 1, "2024-01-01")],
        cart_product=[(1, item) for item in range(1500)],
        product=[(item,) for item in range(1500)],
    )
    suggestions_df = suggestions.product_suggestions(tables, NOW)
    with written_plans() as plans:
        suggestions_df.write.parquet(str(tmp_path / "found"))
    partition_counts = re.findall(
        r"hashpartitioning\(id_product[^)]*, (\d+)\)", plans[0]
    )
    assert 1500 * 1499 / max(map(int, partition_counts), default=2) < 500_000
    assert spark.read.parquet(str(tmp_path / "found")).count() == 1500 * 5


def test_recovery_model_fits_separate_coefficient_per_shop(spark):
    shops_df = spark.range(6030).selectExpr(
        "id", "least(id DIV 100, 60) AS id_shop", "1L AS id_lang"
    )
    training_df = shops_df.withColumn(
        "recovered", F.expr("id_shop = 60 OR id % 10 = 0")
    )
    scored_df = response.fit_recovery_model(training_df, ["1"]).with_chance(
        training_df, "chance"
    )
    probability_by_shop = dict(rows(scored_df.select("id_shop", "chance").distinct()))
    assert (
        probability_by_shop.pop(60) > 0.9 and max(probability_by_shop.values()) < 0.12
    )


def test_segments_are_compact_and_converged(spark):
    data_dir = get_data_dir("sf0.01")
    segment_rows = rows(learning.customer_segments(spark, data_dir))
    features_sql = """
        SELECT id_customer, (SELECT count(*) FROM cart WHERE id_customer = u.id_customer),
            (SELECT count(*) FROM shop_order WHERE id_customer = u.id_customer AND valid),
            (SELECT count(*) FROM log_email WHERE id_customer = u.id_customer
             AND id_email_type = 1),
            (SELECT count(*) FROM shop_order WHERE id_customer = u.id_customer AND valid
             AND id_order IN (SELECT id_order FROM order_cart_rule WHERE id_cart_rule > 0))
        FROM shop_customer u ORDER BY ALL
    """
    assert [row[:5] for row in segment_rows] == fetch_sql_rows(features_sql, data_dir)

    points, labels = (
        np.log1p(np.array(segment_rows)[:, 1:5]),
        np.array(segment_rows)[:, 5],
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    "cart_counts", [[0, 0, 3], [0, 1, 2, 3, 4, 4], [0] * 50 + [1, 2, 3, 4, 90]]
)
def test_few_distinct_feature_vectors_each_get_a_segment(spark, cart_counts):
    owner_ids = [
        customer_id
        for customer_id, num_carts in enumerate(cart_counts, 1)
        for _ in range(num_carts)
    ]
    customers = [(n + 1,) for n in range(len(cart_counts))]
    tables = make_shop_tables(
        spark, shop_customer=customers, cart=list(enumerate(owner_ids))
    )
    assignments = set(rows(segments.customer_segments(tables), "carts", "segment"))
    assert len(assignments) == len(set(cart_counts))
    assert {segment for _, segment in assignments} == set(
        range(min(5, len(assignments)))
    )


def test_forecast_outperforms_mean_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    abandoned = """
        SELECT id_shop, date_add::DATE FROM cart c WHERE date_add IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM shop_order o
            WHERE o.id_cart = c.id_cart AND o.date_add::DATE <= c.date_add::DATE)
    """
    abandoned = Counter(fetch_sql_rows(abandoned, data_dir))
    train_totals = Counter(
        shop for shop, day in abandoned.elements() if day < date(2024, 1, 24)
    )
    forecast_rows = rows(learning.abandonment_forecast(spark, data_dir))
    assert len(forecast_rows) == 35 and all(
        actual == abandoned[shop, day] for shop, day, actual, _ in forecast_rows
    )
    baseline_error = sum(
        abs(actual - train_totals[shop] / 54) for shop, _, actual, _ in forecast_rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in forecast_rows)
        <= 0.75 * baseline_error
    )


def test_forecast_extrapolates_trend_and_is_non_negative(spark):
    forecast_start = parse_timestamp("2024-01-24")
    weekly_totals = {1: [10, 20, 30, 999], 2: [30, 5, 0, 999], 3: []}
    carts = [
        {"id_shop": shop, "date_add": forecast_start + timedelta(weeks=week)}
        for shop, totals in weekly_totals.items()
        for week, total in enumerate(totals, start=-3)
        for _ in range(total)
    ]
    tables = make_shop_tables(
        spark, cart=carts, shop=[(shop,) for shop in weekly_totals]
    )
    daily_df = forecast.abandonment_forecast(tables, forecast_start.date())
    weekly_df = daily_df.groupBy("id_shop").agg(F.sum("forecast").alias("total"))
    assert values(weekly_df, "total") == pytest.approx([0, 0, 40])


def test_forecast_uses_full_history(spark):
    forecast_start = parse_timestamp("2024-01-24")
    counts = {day: 1 + day * 7 % 5 + day // 30 for day in range(1, 101)}
    created_at = [
        forecast_start - timedelta(days=day)
        for day, count in counts.items()
        for _ in range(count)
    ]
    tables = make_shop_tables(
        spark, cart=[{"id_shop": 1, "date_add": ts} for ts in created_at], shop=[(1,)]
    )
    lags_by_weekday = [range(min_lag, 101, 7) for min_lag in range(1, 8)]
    linear_fits = [
        np.polyfit(range(1, len(lags) + 1), [counts[lag] for lag in lags], 1)
        for lags in lags_by_weekday
    ]
    total = sum(
        values(forecast.abandonment_forecast(tables, forecast_start.date()), "forecast")
    )
    assert total == pytest.approx(sum(fit[1] for fit in linear_fits))
