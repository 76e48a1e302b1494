"""Product, image and checkout URLs, and the HTML product table for emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillback.functions.templates import render_static_template
from tillback.settings import LINK_FIELDS, LinkPatterns

PRODUCT_ROW_TEMPLATE = (
    '<tr><td><a href="{url}" title="{title}"><img src="{image}" alt="{title}"></a></td>'
    '<td><a href="{url}">{text}</a></td></tr>'
)


def build_product_urls(
    shop_url: Column, product: Column, link_patterns: LinkPatterns
) -> tuple[Column, Column]:
    """Return the page and image URLs for a ``LINK_FIELDS`` struct. A missing image yields null."""
    values = {name: product[name] for name in LINK_FIELDS}
    category = values["category"]
    values["category_path"] = F.when(category != "", F.concat(category, F.lit("/")))
    values["shop_url"] = shop_url
    image_url = F.when(
        values["id_image"].isNotNull(),
        render_static_template(link_patterns.image, values),
    )
    return render_static_template(link_patterns.product, values), image_url


def build_order_url(shop_url: Column, link_patterns: LinkPatterns) -> Column:
    """Return the shop's checkout URL."""
    return render_static_template(link_patterns.order, {"shop_url": shop_url})


def render_product_table(
    shop_url: Column, products: Column, link_patterns: LinkPatterns
) -> Column:
    """Render an array of product structs as an HTML table of linked images and names.

    Each struct must contain the ``LINK_FIELDS`` and the escaped ``name_special`` and ``name_all``.
    """

    def render_row(product: Column) -> Column:
        url, image_url = build_product_urls(shop_url, product, link_patterns)
        names = {"title": product["name_special"], "text": product["name_all"]}
        return render_static_template(
            PRODUCT_ROW_TEMPLATE, {"url": url, "image": image_url, **names}
        )

    rows_html = F.array_join(F.transform(products, render_row), "")
    return F.concat(F.lit("<table>"), rows_html, F.lit("</table>"))
