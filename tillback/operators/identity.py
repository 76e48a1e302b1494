"""Identity resolution: clustering the accounts that belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.addresses import has_email_format, normalize_address
from tillback.operators.relational import lookup_join
from tillback.sources.scratch import materialize


def customer_identity_clusters(customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each account with its ``cluster_id`` (the lowest member id) and ``cluster_size``.

    Accounts are linked if they share a normalised email address or have owned the same cart.
    Clusters are the connected components of these links.
    """
    accounts = customer.select("id_customer")
    addresses = customer.select(
        "id_customer", normalize_address("email").alias("address")
    )
    cart_owners = (
        changes.filter("id_cart IS NOT NULL")
        .select("id_customer", "id_cart")
        .distinct()
    )
    edges = _links(
        addresses.filter(has_email_format(F.col("address"))), "address"
    ).union(_links(lookup_join(cart_owners, accounts, "id_customer"), "id_cart"))
    members = connected_components(edges).toDF("id_customer", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    labelled = accounts.join(members, "id_customer", "left").selectExpr(
        "id_customer", "coalesce(cluster_id, id_customer) AS cluster_id"
    )
    return lookup_join(labelled, cluster_sizes, "cluster_id", "left").selectExpr(
        "id_customer", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high``, ``low``) until each node points to its component's minimum node.

    The minimum node has no row of its own. This is the alternating large-star and small-star
    algorithm (Kiveris et al., 2014): it never increases the edge count, collects no adjacency
    lists, and roughly halves the length of a chain in each iteration.
    """
    edges = materialize(edges)
    while True:
        min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
        large_star = lookup_join(edges, min_neighbours, "low", "left").selectExpr(
            "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
        )
        centres = large_star.groupBy("high").agg(F.expr("min(low) AS centre"))
        small_star = lookup_join(large_star, centres, "high").selectExpr(
            "if(low = centre, high, low) AS high",
            "centre AS low",
            "moved OR low != centre AS moved",
        )
        deduplicated = materialize(
            small_star.groupBy("high", "low").agg(F.expr("max(moved) AS moved"))
        )
        edges = deduplicated.drop("moved")
        if deduplicated.filter("moved").isEmpty():
            return edges


def _links(accounts: DataFrame, match_key: str) -> DataFrame:
    """Link each account to the lowest id with the same key: one edge per account, not per pair."""
    accounts = accounts.filter("id_customer != 0")
    groups = (
        accounts.groupBy(match_key)
        .agg(F.expr("min(id_customer) AS low"), F.expr("count(*) AS accounts"))
        .filter("accounts > 1")
    )
    linked = lookup_join(accounts, groups, match_key).filter("id_customer != low")
    return linked.selectExpr("id_customer AS high", "low")
