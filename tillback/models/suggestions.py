"""Item-to-item product recommendations based on cart co-occurrence.

Each basket containing both products counts as one co-occurrence, regardless of basket size.
Products with few co-occurrences fall back on category-level and shop-level popularity priors.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillback.functions.times import timestamp_ntz_lit
from tillback.operators.carts import cart_products
from tillback.operators.pairs import count_pairing_rows, generate_group_pairs
from tillback.operators.relational import (
    lookup_join,
    repartition_by_row_count,
    union_all,
)
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables

# Co-occurrence pseudo-counts for every product, distributed by popularity across the products in
# its category and in the whole shop.
CATEGORY_PRIOR = 15.0
SHOP_PRIOR = 35.0

# A product in more baskets than this is a hot key: its candidates are salted into several slices,
# and only the top candidates of each slice enter the final ranking.
SLICE_BASKETS = 10_000


def product_suggestions(
    tables: ShopTables, train_until: datetime, top_k: int = 5
) -> DataFrame:
    """Recommend ``top_k`` other products for each product in carts created before ``train_until``."""
    carts = tables.cart.filter(
        F.col("date_add") < timestamp_ntz_lit(train_until)
    ).select("id_cart")
    lines = cart_products(
        carts, tables.cart_product, tables.product.select("id_product")
    )
    keys = ("id_cart", "id_product")
    repartitioned = repartition_by_row_count(
        lines.select(*keys), tables.cart_product.count(), *keys
    )
    baskets = materialize(repartitioned.distinct())
    products = materialize(_product_popularity(baskets, tables.product))

    pairing_rows = count_pairing_rows(baskets, ["id_cart"])
    pairs = union_all(
        [
            _count_cooccurrences(baskets, products, pairing_rows),
            _bestseller_candidates(products, top_k + 1),
        ]
    )
    estimated_rows = 2 * pairing_rows + 2 * (top_k + 1) * products.count()
    top_per_slice = _top_k_per_key(
        _score_candidates(pairs, estimated_rows), ["id_product", "slice"], top_k
    )
    return _top_k_per_key(top_per_slice, ["id_product"], top_k).select(
        "id_product", "place", "id_suggested"
    )


def _product_popularity(baskets: DataFrame, product: DataFrame) -> DataFrame:
    """Compute each product's share of category and shop basket lines, and its number of slices."""
    product_categories = product.groupBy("id_product").agg(
        F.expr("min(category) AS category")
    )
    product_counts = (
        baskets.groupBy("id_product").count().join(product_categories, "id_product")
    )
    category_counts = product_counts.groupBy("category").agg(
        F.expr("sum(count) AS category_count")
    )
    return lookup_join(product_counts, category_counts, "category", "left").select(
        "id_product",
        "category",
        F.expr("count / category_count AS category_share"),
        (F.col("count") / baskets.selectExpr("count(*)").scalar()).alias("shop_share"),
        F.expr(f"ceil(count / {SLICE_BASKETS}) AS slices"),
    )


def _count_cooccurrences(
    baskets: DataFrame, products: DataFrame, size: int
) -> DataFrame:
    """Return partial co-occurrence counts (``ties``) for each product pair, in both directions.

    Product attributes are joined before pairing to avoid a join on the much larger set of pairs.
    Only pairs of two hot products can have very high counts, so those are pre-aggregated before
    the shuffle.
    """
    lines = materialize(lookup_join(baskets, products, "id_product"))
    basket_items = lines.select("id_cart", F.struct(*products.columns).alias("item"))
    regular_pairs = generate_group_pairs(
        basket_items, ["id_cart"], "item", size
    ).filter("low.slices = 1 OR high.slices = 1")
    partial_counts = [regular_pairs.selectExpr("low", "high", "1L AS count")]
    if not products.filter("slices > 1").isEmpty():
        hot_pairs = generate_group_pairs(
            basket_items.filter("item.slices > 1"), ["id_cart"], "item"
        )
        partial_counts.append(hot_pairs.groupBy("low", "high").count())
    return union_all(partial_counts).selectExpr(
        "inline(array(struct(low AS own, high AS other), struct(high AS own, low AS other)))",
        "count AS ties",
    )


def _bestseller_candidates(products: DataFrame, top_k: int) -> DataFrame:
    """Pair each product with the ``top_k`` bestsellers of its category and of the shop.

    No other product without co-occurrences can outscore these, so no more candidates are needed.
    """
    item = F.struct(*products.columns)
    popularity_order = (F.desc("shop_share"), "id_product")
    shop_top = (
        products.orderBy(*popularity_order)
        .limit(top_k)
        .agg(F.collect_list(item))
        .scalar()
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(*popularity_order)
    )
    category_top = products.withColumn("place", rank).filter(F.col("place") <= top_k)
    by_category = category_top.groupBy("category").agg(
        F.collect_list(item).alias("leaders")
    )
    return (
        lookup_join(products, by_category, "category", "left")
        .withColumns({"own": item, "overall": shop_top})
        .selectExpr(
            "own",
            "explode(concat(overall, coalesce(leaders, array()))) AS other",
            "0L AS ties",
        )
    )


def _score_candidates(pairs: DataFrame, estimated_rows: int) -> DataFrame:
    """Sum each candidate's co-occurrences and priors. ``estimated_rows`` sizes the shuffle."""
    candidates = pairs.filter("own.id_product != other.id_product").selectExpr(
        "own.id_product AS id_product",
        "pmod(xxhash64(other.id_product), own.slices) AS slice",
        "other.id_product AS id_suggested",
        "ties",
        f"{SHOP_PRIOR} * other.shop_share AS by_shop",
        f"if(other.category = own.category, {CATEGORY_PRIOR} * other.category_share, 0)"
        " AS by_category",
    )
    return (
        repartition_by_row_count(candidates, estimated_rows, "id_product", "slice")
        .groupBy("id_product", "slice", "id_suggested")
        .agg(F.expr("sum(ties) + max(by_shop) + max(by_category) AS score"))
    )


def _top_k_per_key(scores: DataFrame, keys: list[str], top_k: int) -> DataFrame:
    """Return the ``top_k`` scores per key with their rank as ``place``, breaking ties by lowest id."""
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), "id_suggested")
    return scores.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_k
    )
