"""Cart contents, cart totals and upserts from the cart change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.rules import is_valid_cart_event
from tillback.operators.relational import distinct_keys, lookup_join, union_all

CART_VALUE_COLUMNS = ("id_customer", "id_lang", "id_shop", "date_add")


def cart_products(
    carts: DataFrame, cart_product: DataFrame, product: DataFrame
) -> DataFrame:
    """Return one row per cart line with its product columns, excluding deleted products."""
    return lookup_join(
        lookup_join(cart_product, carts, "id_cart"), product, "id_product"
    )


def carts_non_empty(
    carts: DataFrame, cart_product: DataFrame, product: DataFrame
) -> DataFrame:
    """Return carts with at least one line whose product still exists.

    Lines are deduplicated by cart first, so this join can share its shuffle with others.
    """
    non_empty_ids = distinct_keys(
        _lines_with_existing_product(cart_product, product), "id_cart"
    )
    return carts.join(non_empty_ids, "id_cart", "left_semi").select(*carts.columns)


def flag_carts(carts: DataFrame, references: DataFrame, flag_column: str) -> DataFrame:
    """Add a non-null flag to unique carts: whether their ``id_cart`` is in ``references``."""
    flags = distinct_keys(references, "id_cart").selectExpr(
        "id_cart", f"true AS `{flag_column}`"
    )
    return carts.join(flags, "id_cart", "left").fillna(False, [flag_column])


def flag_non_empty(
    carts: DataFrame, cart_product: DataFrame, product: DataFrame
) -> DataFrame:
    """Add ``filled``: whether the cart has a line whose product still exists."""
    return flag_carts(
        carts, _lines_with_existing_product(cart_product, product), "filled"
    )


def cart_totals(cart_product: DataFrame, product: DataFrame) -> DataFrame:
    """Compute the ``line_count`` and exact ``cart_value`` of every non-empty cart.

    Duplicate lines are each counted, and a line with a null quantity or price adds no value.
    """
    lines = lookup_join(
        cart_product, product.select("id_product", "price"), "id_product"
    )
    return lines.groupBy("id_cart").agg(
        F.expr("count(*) AS line_count"),
        F.expr(
            "CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38, 2)) AS cart_value"
        ),
    )


def cart_updates(changes: DataFrame) -> DataFrame:
    """Filter the change feed to valid events of kind ``update``."""
    return changes.filter(is_valid_cart_event()).filter("kind = 'update'")


def merge_cart_changes(cart: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each cart's latest change into the cart table, if it is strictly newer.

    ``outcome`` is ``inserted``, ``updated`` or ``kept``. Existing rows and changes are merged in a
    single aggregation, and the existing row takes precedence on equal timestamps.
    """
    existing = cart.selectExpr(
        "id_cart", *CART_VALUE_COLUMNS, "date_upd", "true AS saved"
    )
    updates = cart_updates(changes).selectExpr(
        "id_cart", *CART_VALUE_COLUMNS, "ts AS date_upd", "false AS saved", "id_event"
    )
    merged = (
        union_all([existing, updates])
        .groupBy("id_cart")
        .agg(
            F.max(F.struct("date_upd", "saved", "id_event", *CART_VALUE_COLUMNS)).alias(
                "newest"
            ),
            F.max("saved").alias("known"),
        )
    )
    return merged.selectExpr(
        "id_cart",
        *(f"newest.{name} AS {name}" for name in (*CART_VALUE_COLUMNS, "date_upd")),
        "CASE WHEN newest.saved THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END outcome",
    )


def _lines_with_existing_product(
    cart_product: DataFrame, product: DataFrame
) -> DataFrame:
    return lookup_join(cart_product, product.select("id_product"), "id_product")
