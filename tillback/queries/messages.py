"""Shop-wide queries for the individual components of a campaign message."""

from __future__ import annotations

from datetime import datetime
from html.entities import codepoint2name

from pyspark.sql import DataFrame, SparkSession

from tillback.operators import audience, carts, messages, products, vouchers
from tillback.queries.defaults import (
    NOW,
    BASE_SETTINGS,
    TEN_PERCENT_SCOPE,
    VOUCHER_SETTINGS,
)
from tillback.queries.fragments import NON_EMPTY_SELECTED_CARTS, SELECTED_CARTS
from tillback.queries.vouchers import FIRST_CODE
from tillback.settings import WITH_VOUCHER, WITHOUT_VOUCHER, Settings
from tillback.sources.scratch import materialize
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables, scan_table


def escape_html_sql(text: str) -> str:
    """Build a SQL expression that escapes the HTML special characters in ``text``."""
    return f"""replace(replace(replace(replace(replace({text},
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;')"""


def render_template_sql(body: str, values: dict[str, str]) -> str:
    """Build a SQL expression that substitutes ``values`` for tokens in ``body`` in one pass."""
    cases = " ".join(
        f"WHEN '{{{name}}}' THEN concat({value})" for name, value in values.items()
    )
    segments = rf"regexp_extract_all({body}, '\{{[a-z_]+\}}|[^{{]+|\{{')"
    return f"array_to_string([CASE piece {cases} ELSE piece END FOR piece IN {segments}], '')"


def template_join_sql(variant: str) -> str:
    """Build the SQL joins from ``id_lang`` to the localized template and the English fallback."""
    return f"""
        LEFT JOIN shop_language spoken USING (id_lang)
        LEFT JOIN mail_template own ON own.iso_code = spoken.iso_code AND own.variant = {variant}
        LEFT JOIN mail_template spare ON spare.iso_code = 'en' AND spare.variant = {variant}"""


COMMON_VALUES = {
    **{name: name for name in ("email", "firstname", "lastname")},
    **{name: name for name in ("shop_name", "shop_url", "shop_logo")},
    "order_url": "concat(shop_url, '/order')",
}

ESCAPED_PRODUCTS = f"""(
    WITH entities(letter, entity) AS (VALUES {", ".join(
        f"(chr({codepoint}), '&{name};')" for codepoint, name in codepoint2name.items() if codepoint > 127)}),
    special AS (SELECT *, {escape_html_sql("name")} AS name_special FROM product),
    letters AS (
        SELECT id_product, unnest(parts) AS letter, generate_subscripts(parts, 1) AS place
        FROM (SELECT id_product, regexp_extract_all(name_special, '(?s).') AS parts FROM special)),
    named AS (
        SELECT id_product, string_agg(coalesce(entity, letter), '' ORDER BY place) AS text
        FROM letters LEFT JOIN entities USING (letter) GROUP BY ALL)
    SELECT special.*, coalesce(text, name_special) AS name_all
    FROM special LEFT JOIN named USING (id_product))"""

_PRODUCT_URL = """concat(shop_url, '/', nullif(category, '') || '/', id_product, '-',
    link_rewrite, '.html')"""
_IMAGE_URL = """if(id_image IS NULL, NULL,
    concat(shop_url, '/', id_image, '-small_default/', link_rewrite, '.jpg'))"""

PRODUCT_TABLE = f"""'<table>' || string_agg(concat(
    '<tr><td><a href="', {_PRODUCT_URL}, '" title="', name_special, '"><img src="', {_IMAGE_URL},
    '" alt="', name_special, '"></a></td><td><a href="', {_PRODUCT_URL}, '">', name_all,
    '</a></td></tr>'), '' ORDER BY line_no NULLS LAST, id_product) || '</table>'"""


def html_escape(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product name HTML-escaped in two forms: for attributes and for link text."""
    escaped_df = products.html_escape(scan_table(spark, folder, "product"))
    return escaped_df.select("id_product", "name_special", "name_all")


HTML_ESCAPE_SQL = f"SELECT id_product, name_special, name_all FROM {ESCAPED_PRODUCTS}"


def cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cart line items with the product attributes displayed in a message."""
    tables = ShopTables.from_folder(spark, folder)
    lines_df = carts.cart_products(
        tables.cart.select("id_cart"), tables.cart_product, tables.product
    )
    product_cols = ("name", "link_rewrite", "category", "id_image")
    return lines_df.select("id_cart", "line_no", "id_product", *product_cols)


CART_PRODUCTS_SQL = """
SELECT id_cart, line_no, id_product, name, link_rewrite, category, id_image
FROM cart JOIN cart_product USING (id_cart) JOIN product USING (id_product)
"""


def product_links(
    spark: SparkSession, folder: str, settings: Settings = BASE_SETTINGS
) -> DataFrame:
    """Return the product, image and checkout URLs per cart and product, using the cart's shop."""
    tables = ShopTables.from_folder(spark, folder)
    cart_items_df = tables.cart_product.select("id_cart", "id_product").distinct()
    lines_df = carts.cart_products(tables.cart, cart_items_df, tables.product)
    links_df = products.product_links(lines_df, tables.shop, settings.links)
    return links_df.select(
        "id_cart", "id_product", "product_url", "image_url", "order_url"
    )


PRODUCT_LINKS_SQL = f"""
SELECT DISTINCT id_cart, id_product, {_PRODUCT_URL} AS product_url, {_IMAGE_URL} AS image_url,
       concat(shop_url, '/order') AS order_url
FROM cart JOIN cart_product USING (id_cart) JOIN product USING (id_product)
JOIN shop USING (id_shop)
"""


def cart_product_block(
    spark: SparkSession, folder: str, settings: Settings = BASE_SETTINGS
) -> DataFrame:
    """Render each cart's products as the message's HTML table of linked images and names."""
    tables = ShopTables.from_folder(spark, folder)
    return products.cart_product_block(tables.cart, tables, settings.links)


CART_PRODUCT_BLOCK_SQL = f"""
SELECT id_cart, count(*) AS line_count, {PRODUCT_TABLE} AS html
FROM cart JOIN cart_product USING (id_cart) JOIN {ESCAPED_PRODUCTS} USING (id_product)
JOIN shop USING (id_shop)
GROUP BY id_cart
"""


def template_lookup(
    spark: SparkSession, folder: str, settings: Settings = BASE_SETTINGS
) -> DataFrame:
    """Resolve the template for each cart and variant, flagging use of the fallback language."""
    tables = ShopTables.from_folder(spark, folder)
    variant_expr = f"explode(array('{WITH_VOUCHER}', '{WITHOUT_VOUCHER}')) AS variant"
    template_lengths_df = tables.mail_template.selectExpr(
        "iso_code",
        "variant",
        "subject",
        "length(body_html) AS html_chars",
        "length(body_txt) AS txt_chars",
    )
    resolved_df = messages.template_lookup(
        tables.cart.selectExpr("id_cart", "id_lang", variant_expr),
        tables.shop_language,
        template_lengths_df,
        settings.fallback_language,
    )
    return resolved_df.select(
        "id_cart",
        "variant",
        "iso_code",
        "fell_back",
        "subject",
        "html_chars",
        "txt_chars",
    )


TEMPLATE_LOOKUP_SQL = f"""
SELECT id_cart, c.variant, coalesce(own.iso_code, spare.iso_code) AS iso_code,
       own.iso_code IS NULL AS fell_back, coalesce(own.subject, spare.subject) AS subject,
       length(coalesce(own.body_html, spare.body_html))::INT AS html_chars,
       length(coalesce(own.body_txt, spare.body_txt))::INT AS txt_chars
FROM (SELECT *, unnest(['voucher', 'no_voucher']) AS variant FROM cart) c
{template_join_sql("c.variant")}
"""


def route_variant(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = VOUCHER_SETTINGS,
) -> DataFrame:
    """Return the variant and voucher code that each recipient of the next run would receive."""
    tables = ShopTables.from_folder(spark, folder)
    recipients_df = materialize(audience.select_recipients(tables, now, settings))
    issued_df = vouchers.issue_vouchers(recipients_df, tables, now, settings)
    routed_df = messages.route_variant(
        vouchers.with_offer(recipients_df, settings.scopes), issued_df
    )
    return routed_df.select("id_cart", "id_customer", "variant", "code")


ROUTE_VARIANT_SQL = f"""
SELECT id_cart, id_customer, 'voucher' AS variant, {FIRST_CODE} AS code FROM {NON_EMPTY_SELECTED_CARTS}
"""


def message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recipient email address and display name for each customer."""
    envelopes_df = messages.message_envelope(scan_table(spark, folder, "shop_customer"))
    return envelopes_df.select("id_customer", "to_email", "to_name")


MESSAGE_ENVELOPE_SQL = """
SELECT id_customer, email AS to_email, concat(firstname, ' ', lastname) AS to_name
FROM shop_customer
"""


def message_vars(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return each template token's value per abandoned cart, for a run without vouchers."""
    tables = ShopTables.from_folder(spark, folder)
    abandoned_df = vouchers.with_offer(
        audience.abandoned_carts(tables, now, BASE_SETTINGS), BASE_SETTINGS.scopes
    )
    vars_df = messages.message_vars(
        messages.route_variant(abandoned_df), tables.shop, BASE_SETTINGS.links
    )
    return vars_df.selectExpr("id_cart", "explode(vars) AS (token, value)")


MESSAGE_VARS_SQL = f"""
SELECT id_cart, unnest({list(COMMON_VALUES)}) AS token,
       concat(unnest([{", ".join(COMMON_VALUES.values())}])) AS value
FROM {SELECTED_CARTS} JOIN shop_customer USING (id_customer) LEFT JOIN shop USING (id_shop)
"""


def message_render(
    spark: SparkSession, folder: str, settings: Settings = BASE_SETTINGS
) -> DataFrame:
    """Render and store each logged message's text and HTML bodies, and list any unbound tokens."""
    tables = ShopTables.from_folder(spark, folder)
    draft = Store.scratch(spark, "rendered").draft()
    rendered_df = messages.render_logged_messages(
        tables, settings, TEN_PERCENT_SCOPE.valid_days
    )
    written_df = draft.append("rendered_messages", rendered_df)
    draft.commit()
    return written_df.selectExpr(
        "id_log_email",
        "variant",
        "body_txt",
        "sha2(body_html, 256) AS html_sha256",
        "array_join(unbound, ',') AS unbound",
    )


def _render_variant_sql(variant: str, condition: str, values: dict[str, str]) -> str:
    html_values = {name: escape_html_sql(value) for name, value in values.items()}
    return rf"""
    SELECT id_log_email, '{variant}' AS variant, {render_template_sql("txt", values)} AS body_txt,
           sha256({render_template_sql("html", html_values)}) AS html_sha256,
           coalesce(array_to_string(list_sort(list_distinct([
               token FOR token IN regexp_extract_all(txt || ' ' || html, '\{{([a-z_]+)\}}', 1)
               IF NOT list_contains({list(values)}, token)])), ','), '') AS unbound
    FROM (
        SELECT id_log_email, u.*, s.*, v.code, v.reduction_percent,
               coalesce(own.body_txt, spare.body_txt) AS txt,
               coalesce(own.body_html, spare.body_html) AS html
        FROM log_email l JOIN shop_customer u USING (id_customer) JOIN cart USING (id_cart)
        JOIN shop s USING (id_shop) LEFT JOIN cart_rule v ON v.id_cart_rule = l.id_cart_rule
        {template_join_sql(f"'{variant}'")}
        WHERE id_email_type = 1 AND {condition})
    WHERE txt IS NOT NULL"""


_VOUCHER_VALUES = {
    "voucher_num": "code",
    "amount": "rtrim(rtrim(reduction_percent::VARCHAR, '0'), '.')",
    "days": "'10'",
}

MESSAGE_RENDER_SQL = f"""
{_render_variant_sql("no_voucher", "v.id_cart_rule IS NULL", COMMON_VALUES)}
UNION ALL
{_render_variant_sql("voucher", "v.id_cart_rule IS NOT NULL", COMMON_VALUES | _VOUCHER_VALUES)}
"""
