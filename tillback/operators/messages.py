"""Rendering localised messages for recipients.

Bodies are kilobytes long while their input rows are small, so templates are joined and rendered
last, after every shuffle. The shop, language and template tables do not grow with the data, and
Spark broadcasts them once it knows their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.links import build_order_url, render_product_table
from tillback.functions.markup import escape_html
from tillback.functions.rules import get_message_variant
from tillback.functions.templates import (
    render_template,
    format_percent,
    parse_template,
    find_unresolved_tokens,
    build_token_map,
)
from tillback.operators.audience import cart_customers
from tillback.operators.products import html_escape, product_lists
from tillback.operators.relational import lookup_join
from tillback.operators.send_log import campaign_messages
from tillback.session import get_shuffle_partitions
from tillback.settings import WITH_VOUCHER, LinkPatterns, Settings
from tillback.sources.tables import ShopTables


def route_variant(
    recipients: DataFrame, vouchers: DataFrame | None = None
) -> DataFrame:
    """Add ``variant`` and the voucher's id and ``code`` to recipients that have offer columns.

    A recipient who is offered a discount but has no voucher is filtered out, and so stays eligible.
    """
    if vouchers is None:
        with_code = recipients.selectExpr(
            "*", "bigint(NULL) AS id_cart_rule", "string(NULL) AS code"
        )
    else:
        voucher_codes = vouchers.select("id_cart", "id_cart_rule", "code")
        with_code = recipients.join(voucher_codes, "id_cart", "left")
    routed = with_code.filter("reduction_percent IS NULL OR code IS NOT NULL")
    return routed.withColumn("variant", get_message_variant(F.col("code").isNotNull()))


def template_lookup(
    df: DataFrame,
    language: DataFrame,
    template: DataFrame,
    fallback_language: str = "en",
) -> DataFrame:
    """Add the template columns for each row's ``id_lang`` and ``variant``, and ``fell_back``.

    If the language has no template for that variant, the fallback language's is used. If neither
    exists, the template columns are null.
    """
    content = F.struct(*(name for name in template.columns if name != "variant"))
    localised_templates = template.select("iso_code", "variant", content.alias("own"))
    by_variant = F.map_from_entries(F.collect_set(F.struct("variant", content)))
    fallback_templates = (
        template.filter(F.col("iso_code") == fallback_language).agg(by_variant).scalar()
    )
    with_language = df.join(language.select("id_lang", "iso_code"), "id_lang", "left")
    with_template = with_language.join(
        localised_templates, ["iso_code", "variant"], "left"
    )
    resolved = with_template.withColumn(
        "spare", F.try_element_at(fallback_templates, "variant")
    ).selectExpr(
        *df.columns, "own IS NULL AS fell_back", "coalesce(own, spare) AS chosen"
    )
    return resolved.selectExpr(*df.columns, "fell_back", "chosen.*")


def message_vars(df: DataFrame, shop: DataFrame, links: LinkPatterns) -> DataFrame:
    """Add the shop's columns and ``vars``, a map from token to unescaped value (empty for null).

    Only the voucher variant has values for ``voucher_num``, ``amount`` and ``days``.
    """
    token_names = (
        "email",
        "firstname",
        "lastname",
        "shop_name",
        "shop_url",
        "shop_logo",
    )
    common_vars = {name: F.col(name) for name in token_names}
    common_vars["order_url"] = build_order_url(common_vars["shop_url"], links)
    voucher_vars = {
        "voucher_num": F.col("code"),
        "amount": format_percent(F.col("reduction_percent")),
        "days": F.col("valid_days"),
    }
    has_voucher = F.col("variant") == WITH_VOUCHER
    token_map = F.when(
        has_voucher, build_token_map(common_vars | voucher_vars)
    ).otherwise(build_token_map(common_vars))
    return df.join(shop, "id_shop", "left").withColumn("vars", token_map)


def message_envelope(df: DataFrame) -> DataFrame:
    """Add ``to_email`` and the display name ``to_name``."""
    return df.selectExpr(
        "*",
        "email AS to_email",
        "concat(coalesce(firstname, ''), ' ', coalesce(lastname, '')) AS to_name",
    )


def message_render(df: DataFrame, tables: ShopTables, settings: Settings) -> DataFrame:
    """Add ``subject``, the rendered ``body_txt`` and ``body_html``, and the ``unbound`` tokens.

    Values are escaped in the HTML body only. A ``products`` column, if present, is rendered into
    that body's ``{products_cart}`` token. Without a template, subject and bodies are null.
    """
    templates = tables.mail_template.select(
        "iso_code",
        "variant",
        "subject",
        parse_template("body_txt").alias("txt"),
        parse_template("body_html").alias("html"),
    )
    with_vars = message_vars(df, tables.shop, settings.links)
    with_template = template_lookup(
        with_vars, tables.shop_language, templates, settings.fallback_language
    )
    html_vars = F.transform_values("vars", lambda _, value: escape_html(value))
    if "products" in df.columns:
        product_table = render_product_table(
            F.col("shop_url"), F.col("products"), settings.links
        )
        html_vars = F.map_concat(
            html_vars, F.create_map(F.lit("products_cart"), product_table)
        )
    with_html_vars = with_template.withColumn("html_vars", html_vars)

    txt_args = (F.col("txt"), F.col("vars"))
    html_args = (F.col("html"), F.col("html_vars"))
    return with_html_vars.select(
        *df.columns,
        "iso_code",
        "subject",
        render_template(*txt_args).alias("body_txt"),
        render_template(*html_args).alias("body_html"),
        F.sort_array(
            F.array_union(
                find_unresolved_tokens(*txt_args), find_unresolved_tokens(*html_args)
            )
        ).alias("unbound"),
    )


def compose_messages(
    recipients: DataFrame,
    lines: DataFrame,
    vouchers: DataFrame | None,
    tables: ShopTables,
    settings: Settings,
) -> DataFrame:
    """Render each recipient's message, including the cart lines and the voucher code."""
    with_envelope = message_envelope(route_variant(recipients, vouchers))
    with_products = product_lists(html_escape(lines)).join(with_envelope, "id_cart")
    return message_render(with_products, tables, settings)


def render_logged_messages(
    tables: ShopTables, settings: Settings, valid_days: int
) -> DataFrame:
    """Render current templates for each logged message whose customer, cart and shop still exist.

    Use this to test templates on real data. A message whose voucher was deleted is rendered
    without one.
    """
    carts = tables.cart.join(tables.shop, "id_shop").select(
        "id_cart", "id_lang", "id_shop"
    )
    vouchers = tables.cart_rule.selectExpr(
        "id_cart_rule", "code", "reduction_percent", f"{valid_days:d} AS valid_days"
    )
    messages = lookup_join(campaign_messages(tables.log_email), carts, "id_cart")
    with_voucher = lookup_join(messages, vouchers, "id_cart_rule", "left")
    recipients = cart_customers(with_voucher, tables.shop_customer).withColumn(
        "variant", get_message_variant(F.col("valid_days").isNotNull())
    )
    # Repartition explicitly: Spark would size partitions by the input, which rendering grows 50x.
    num_partitions = get_shuffle_partitions(recipients.sparkSession)
    rendered = message_render(
        recipients.repartition(num_partitions, "id_log_email"), tables, settings
    )
    return rendered.filter("iso_code IS NOT NULL").select(
        "id_log_email", "variant", "body_txt", "body_html", "unbound"
    )
