"""K-means customer segmentation on cart, order, message and voucher activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.operators.numbering import with_row_numbers
from tillback.operators.relational import (
    distinct_keys,
    flag_matches,
    lookup_join,
    union_all,
)
from tillback.operators.send_log import campaign_messages
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables

ACTIVITY_COLUMNS = ("carts", "valid_orders", "messages", "voucher_orders")

# In rare cases an initialization yields an empty cluster; the fit then retries with the next seed.
KMEANS_SEEDS = range(20)


def customer_activity(tables: ShopTables) -> DataFrame:
    """Compute the ``ACTIVITY_COLUMNS`` counts per customer with one shuffle of all activity rows."""
    discounted_orders = distinct_keys(
        tables.order_cart_rule.filter("id_cart_rule > 0"), "id_order"
    )
    orders = flag_matches(
        tables.shop_order.filter("valid"), discounted_orders, "voucher_orders"
    )
    activity = union_all(
        [
            tables.shop_customer.selectExpr("id_customer", "true AS known"),
            tables.cart.selectExpr("id_customer", "true AS carts"),
            orders.selectExpr("id_customer", "true AS valid_orders", "voucher_orders"),
            campaign_messages(tables.log_email).selectExpr(
                "id_customer", "true AS messages"
            ),
        ]
    )
    count_exprs = (
        F.expr(f"count_if({name}) AS {name}") for name in (*ACTIVITY_COLUMNS, "known")
    )
    return (
        activity.groupBy("id_customer")
        .agg(*count_exprs)
        .filter("known > 0")
        .drop("known")
    )


def customer_segments(tables: ShopTables, num_segments: int = 5) -> DataFrame:
    """Return each customer's counts and k-means ``segment``, fitted on standardized log counts.

    Customers with identical counts are collapsed into one weighted point, so k-means iterates over
    far fewer rows than there are customers.
    """
    activity = materialize(customer_activity(tables))
    points = materialize(
        activity.groupBy(*ACTIVITY_COLUMNS).agg(F.expr("count(*) AS customers"))
    )
    labels = _run_kmeans(points, num_segments).selectExpr(
        *ACTIVITY_COLUMNS, "CAST(segment AS INT) AS segment"
    )
    return lookup_join(activity, labels, ACTIVITY_COLUMNS).select(
        "id_customer", *ACTIVITY_COLUMNS, "segment"
    )


def _run_kmeans(points: DataFrame, num_segments: int) -> DataFrame:
    weighted_mean = "sum(customers * {}) / sum(customers)".format
    variances = (
        f"{weighted_mean(f'pow(log1p({name}), 2)')} - pow({weighted_mean(f'log1p({name})')}, 2) AS {name}"
        for name in ACTIVITY_COLUMNS
    )
    stats = points.selectExpr("count(*) AS points", *variances).first()
    if stats.points <= num_segments:
        return with_row_numbers(points, ACTIVITY_COLUMNS).withColumn(
            "segment", F.col("place") - 1
        )

    # Distances are translation-invariant, so the features need scaling but not centering.
    scaled_cols = [
        F.log1p(name) / stats[name] ** 0.5
        for name in ACTIVITY_COLUMNS
        if stats[name] > 1e-14
    ]
    features_df = points.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    kmeans = KMeans(
        k=num_segments,
        weightCol="customers",
        predictionCol="segment",
        maxIter=200,
        tol=1e-3,
    )
    for seed in KMEANS_SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(features_df)
    raise RuntimeError(
        f"no start of {len(KMEANS_SEEDS)} gave {num_segments} segments that all have customers"
    )
