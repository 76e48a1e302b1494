"""Tests that approximate queries stay within their error bounds of the exact results."""

from pathlib import Path

import pytest

from tests.building import write_export
from tests.comparing import get_data_dir, rows, fetch_sql_rows
from tests.odd_shop import make_edge_case_rows
from tillback.operators import bloom
from tillback.queries import abandonment
from tillback.queries.fragments import IS_MAILED, IS_ORDERED


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "generated":
        return get_data_dir("sf0.1")
    return write_export(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


def test_reach_is_within_five_percent(spark, folder):
    exact_sql = """
        WITH sent AS (SELECT *, date_add::DATE AS sent_on FROM log_email WHERE id_customer > 0)
        SELECT d.sent_on, id_email_type, count(*), count(DISTINCT id_customer)
        FROM (SELECT DISTINCT sent_on, id_email_type FROM sent) d JOIN sent s USING (id_email_type)
        WHERE s.sent_on BETWEEN d.sent_on - 30 AND d.sent_on GROUP BY ALL ORDER BY ALL
    """
    approx_rows = rows(abandonment.approx_customer_reach(spark, folder))
    for approx_row, exact_row in zip(
        approx_rows, fetch_sql_rows(exact_sql, folder), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = """
        SELECT id_shop, list(delay) FROM (
            SELECT coalesce(id_shop, 0) AS id_shop, id_cart,
                   min(date_sub('second', c.date_add, o.date_add)) AS delay
            FROM cart c JOIN shop_order o USING (id_cart)
            WHERE valid AND o.date_add >= c.date_add GROUP BY ALL)
        GROUP BY id_shop
    """
    delays = dict(fetch_sql_rows(exact_sql, folder))
    approx_rows = rows(abandonment.approx_order_delay(spark, folder))
    assert [row[:2] for row in approx_rows] == [
        (s, p) for s in sorted(delays) for p in (50, 75, 90, 99)
    ]
    for shop_id, percentile, cart_count, estimate in approx_rows:
        assert cart_count == len(delays[shop_id])
        assert (
            100 * sum(delay <= estimate for delay in delays[shop_id])
            >= (percentile - 0.5) * cart_count
        )
        assert (
            100 * sum(delay < estimate for delay in delays[shop_id])
            <= (percentile + 0.5) * cart_count
        )


def test_heavy_hitters_include_all_frequent_products_and_exclude_rare_ones(
    spark, folder
):
    exact_sql = f"SELECT id_product, count(*) FROM cart_product c WHERE NOT {IS_ORDERED} GROUP BY ALL"
    counts = dict(fetch_sql_rows(exact_sql, folder))
    total = sum(counts.values())
    approx_rows = rows(abandonment.approx_heavy_products(spark, folder))
    assert {product_id for product_id, n in counts.items() if n >= 0.005 * total} <= {
        r[0] for r in approx_rows
    }
    for product_id, estimate, total_lines in approx_rows:
        assert total_lines == total and counts[product_id] >= 0.004 * total
        assert abs(estimate - counts[product_id]) <= 0.001 * total


def test_suppression_filter_has_no_false_negatives(spark, folder):
    mailed_by_cart = dict(
        fetch_sql_rows(f"SELECT id_cart, {IS_MAILED} FROM cart c", folder)
    )
    results = rows(abandonment.approx_suppression_filter(spark, folder))
    assert [cart_id for cart_id, _ in results] == sorted(mailed_by_cart)
    assert all(is_match for cart_id, is_match in results if mailed_by_cart[cart_id])
    unmailed_results = [
        is_match for cart_id, is_match in results if not mailed_by_cart[cart_id]
    ]
    assert sum(unmailed_results) <= 0.02 * len(unmailed_results) + 10


@pytest.mark.parametrize("keys", [0, 30, 400, 100_000])
def test_stored_bloom_filter_uses_at_most_two_bytes_per_key(spark, store, keys):
    duplicate_keys_df = spark.range(3 * keys).selectExpr("id div 3 AS id")
    filter_df = store.draft().replace(
        "filter", bloom.build_bloom_filter(duplicate_keys_df, "id")
    )
    size_bytes = sum(
        Path.from_uri(file).stat().st_size for file in filter_df.inputFiles()
    )
    assert size_bytes <= 2 * keys + 1024
