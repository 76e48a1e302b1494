"""Formatting cart products for messages: escaped names, links and the product list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.links import (
    build_order_url,
    render_product_table,
    build_product_urls,
)
from tillback.functions.markup import escape_html, encode_named_entities
from tillback.operators.relational import lookup_join
from tillback.settings import LINK_FIELDS, LinkPatterns
from tillback.sources.tables import ShopTables


def html_escape(product: DataFrame) -> DataFrame:
    """Add the name escaped for attributes (``name_special``) and for link text (``name_all``)."""
    escaped = product.withColumn("name_special", escape_html(F.col("name")))
    return escaped.withColumn("name_all", encode_named_entities(F.col("name_special")))


def product_lists(lines: DataFrame) -> DataFrame:
    """Return one row per cart with ``products``, an array of its escaped lines in display order.

    A message shows a whole cart, so all its lines must be collected into one row. The result is
    partitioned by cart, so a join on ``id_cart`` does not shuffle the arrays.
    """
    display_columns = ("line_no", *LINK_FIELDS, "name_special", "name_all")
    line = F.struct(F.expr("line_no IS NULL AS unnumbered"), *display_columns)
    sorted_lines = F.sort_array(F.collect_list(line)).alias("products")
    # Repartition first: map-side partial aggregation into lists would not shrink the shuffle.
    return lines.repartition("id_cart").groupBy("id_cart").agg(sorted_lines)


def product_links(lines: DataFrame, shop: DataFrame, links: LinkPatterns) -> DataFrame:
    """Add ``product_url``, ``image_url`` and ``order_url`` using each cart line's shop URL."""
    shop_url = F.col("shop_url")
    page_url, image_url = build_product_urls(shop_url, F.struct(*LINK_FIELDS), links)
    urls = {
        "product_url": page_url,
        "image_url": image_url,
        "order_url": build_order_url(shop_url, links),
    }
    return lines.join(shop.select("id_shop", "shop_url"), "id_shop").withColumns(urls)


def cart_product_block(
    carts: DataFrame, tables: ShopTables, links: LinkPatterns
) -> DataFrame:
    """Render each non-empty cart of a known shop as an HTML table of linked images and names."""
    lines = lookup_join(tables.cart_product, html_escape(tables.product), "id_product")
    with_products = product_lists(lines).join(carts, "id_cart")
    return with_products.join(tables.shop, "id_shop").select(
        "id_cart",
        F.expr("CAST(size(products) AS BIGINT) AS line_count"),
        render_product_table(F.col("shop_url"), F.col("products"), links).alias("html"),
    )
