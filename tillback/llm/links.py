"""Shared similarity join helpers: deduplication, link aggregation and connected components.

The number of links in a cluster of near duplicates grows quadratically with its size, so links are
never materialized as rows. Instead, each task reports, for every linked item, the number of links
it found and the minimum id reachable through them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.operators.identity import connected_components
from tillback.operators.relational import lookup_join
from tillback.sources.scratch import materialize

LINK_REPORT_SCHEMA = pa.schema(
    {"node": pa.int64(), "links": pa.int64(), "lowest": pa.int64()}
)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the minimum row per non-null ``id``, with the original row count in ``n_rows``."""
    value_cols = [name for name in df.columns if name != "id"]
    grouped = df.filter("id IS NOT NULL").groupBy("id")
    deduplicated = grouped.agg(
        F.min(F.struct(*value_cols)).alias("first"), F.expr("count(*) AS n_rows")
    )
    return deduplicated.select("id", "n_rows", "first.*")


def collapse_exact_duplicates(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each ``fingerprint``'s minimum id as ``node``, its extra columns and a ``copies`` count."""
    min_row = F.min(F.struct(F.col("id").alias("node"), *extra_cols)).alias("first")
    grouped = items.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    deduplicated = grouped.agg(min_row, F.expr("count(*) AS copies"))
    return deduplicated.select("fingerprint", "copies", "first.*")


class LinkAccumulator:
    """Track one task's link counts and components (union-find) in memory linear in its rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._slot = np.unique(nodes, return_inverse=True)
        self._copies = copies
        self._links = np.zeros(len(self._nodes), np.int64)
        self._lowest = np.arange(len(self._nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count a link per row pair, weighted by the other row's copies, and merge their components."""
        left_slots = self._slot[left]
        right_slots = self._slot[right]
        np.add.at(self._links, left_slots, self._copies[right])
        np.add.at(self._links, right_slots, self._copies[left])
        self._connect(left_slots, right_slots)

    def add_matrix(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Like :meth:`add` for each true ``adjacency[i, j]``, but much faster for dense matrices."""
        left_slots = self._slot[left]
        right_slots = self._slot[right]
        np.add.at(
            self._links,
            left_slots,
            np.einsum("ij,j->i", adjacency, self._copies[right]),
        )
        np.add.at(
            self._links,
            right_slots,
            np.einsum("ij,i->j", adjacency, self._copies[left]),
        )
        unmerged = np.nonzero(
            adjacency & (self._lowest[left_slots, None] != self._lowest[right_slots])
        )
        self._connect(left_slots[unmerged[0]], right_slots[unmerged[1]])

    def report(self) -> dict[str, np.ndarray]:
        """Return the ``LINK_REPORT_SCHEMA`` columns for nodes with at least one link."""
        has_links = self._links > 0
        root_ids = self._nodes[self._lowest[has_links]]
        return {
            "node": self._nodes[has_links],
            "links": self._links[has_links],
            "lowest": root_ids,
        }

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self._lowest
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]


def assign_components(
    items: DataFrame, nodes: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per item with ``id``, ``lowest``, ``n_links``, ``kept`` and ``n_rows``.

    ``lowest`` is the component's minimum id; that item is ``kept``. Exact duplicates count as links.
    """
    # Rebalance to avoid small files, since each task produces very little output.
    reports = materialize(reports.hint("rebalance"))
    edges = (
        reports.filter("node != lowest")
        .selectExpr("node AS high", "lowest AS low")
        .distinct()
    )
    roots = connected_components(edges).selectExpr(
        "high AS node", "0L AS links", "low AS lowest"
    )
    totals = reports.unionByName(roots).groupBy("node")
    totals = totals.agg(F.expr("sum(links) AS links"), F.expr("min(lowest) AS lowest"))
    linked_nodes = (
        nodes.select("fingerprint", "node", "copies")
        .join(totals, "node", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(lowest, node) AS lowest",
        )
        .filter("n_links > 0")
    )
    joined = lookup_join(
        items.select("id", "n_rows", "fingerprint"), linked_nodes, "fingerprint", "left"
    )
    return joined.selectExpr(
        "id",
        "coalesce(lowest, id) AS lowest",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(lowest, id) = id AS kept",
        "n_rows",
    )
