"""Schemas of the shop's tables: columns, data types and keys."""

from __future__ import annotations

from dataclasses import dataclass

ID_TYPE = "bigint"
TEXT_TYPE = "string"
FLAG_TYPE = "boolean"
MONEY_TYPE = "decimal(17,2)"
# Timestamps are in the shop's local time and have no time zone.
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class TableSchema:
    """Column types by name, an optional primary key and other non-nullable columns (``filled``)."""

    columns: dict[str, str]
    key: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> tuple[str, ...]:
        """All columns that must not be null."""
        return self.key + self.filled


SCHEMAS = {
    "cart": TableSchema(
        dict(
            id_cart=ID_TYPE,
            id_customer=ID_TYPE,
            id_lang=ID_TYPE,
            id_shop=ID_TYPE,
            date_add=TIMESTAMP_TYPE,
            date_upd=TIMESTAMP_TYPE,
        ),
        key=("id_cart",),
    ),
    "cart_event": TableSchema(
        dict(
            id_event=ID_TYPE,
            id_cart=ID_TYPE,
            id_customer=ID_TYPE,
            id_lang=ID_TYPE,
            id_shop=ID_TYPE,
            date_add=TIMESTAMP_TYPE,
            kind=TEXT_TYPE,
            ts=TIMESTAMP_TYPE,
            ts_logged=TIMESTAMP_TYPE,
        ),
        filled=("id_event", "ts_logged"),
    ),
    "cart_product": TableSchema(
        dict(id_cart=ID_TYPE, id_product=ID_TYPE, line_no="int", quantity="int"),
        filled=("id_cart", "id_product"),
    ),
    "shop_customer": TableSchema(
        dict(
            id_customer=ID_TYPE,
            firstname=TEXT_TYPE,
            lastname=TEXT_TYPE,
            email=TEXT_TYPE,
            active=FLAG_TYPE,
            optin=FLAG_TYPE,
        ),
        key=("id_customer",),
    ),
    "product": TableSchema(
        dict(
            id_product=ID_TYPE,
            name=TEXT_TYPE,
            link_rewrite=TEXT_TYPE,
            category=TEXT_TYPE,
            id_image=ID_TYPE,
            price=MONEY_TYPE,
        ),
        key=("id_product",),
    ),
    "shop_order": TableSchema(
        dict(
            id_order=ID_TYPE,
            id_cart=ID_TYPE,
            valid=FLAG_TYPE,
            id_customer=ID_TYPE,
            date_add=TIMESTAMP_TYPE,
            total_paid=MONEY_TYPE,
        ),
        key=("id_order",),
    ),
    "log_email": TableSchema(
        dict(
            id_log_email=ID_TYPE,
            id_email_type=ID_TYPE,
            id_cart_rule=ID_TYPE,
            id_customer=ID_TYPE,
            id_cart=ID_TYPE,
            date_add=TIMESTAMP_TYPE,
        ),
        key=("id_log_email",),
        filled=("id_email_type", "id_cart_rule", "date_add"),
    ),
    "cart_rule": TableSchema(
        dict(
            id_cart_rule=ID_TYPE,
            id_customer=ID_TYPE,
            code=TEXT_TYPE,
            reduction_percent="decimal(5,2)",
            date_from=TIMESTAMP_TYPE,
            date_to=TIMESTAMP_TYPE,
            quantity="int",
            quantity_per_user="int",
            cart_rule_restriction=FLAG_TYPE,
            minimum_amount=MONEY_TYPE,
            active=FLAG_TYPE,
        ),
        key=("id_cart_rule",),
    ),
    "order_cart_rule": TableSchema(
        dict(id_order=ID_TYPE, id_cart_rule=ID_TYPE, discount_value=MONEY_TYPE),
        filled=("id_order", "id_cart_rule"),
    ),
    "shop": TableSchema(
        dict(
            id_shop=ID_TYPE,
            shop_name=TEXT_TYPE,
            shop_url=TEXT_TYPE,
            shop_logo=TEXT_TYPE,
        ),
        key=("id_shop",),
    ),
    "shop_language": TableSchema(
        dict(id_lang=ID_TYPE, iso_code=TEXT_TYPE, active=FLAG_TYPE),
        key=("id_lang",),
    ),
    "mail_template": TableSchema(
        dict(
            iso_code=TEXT_TYPE,
            variant=TEXT_TYPE,
            subject=TEXT_TYPE,
            body_html=TEXT_TYPE,
            body_txt=TEXT_TYPE,
        ),
        key=("iso_code", "variant"),
        filled=("subject", "body_html", "body_txt"),
    ),
    "mail_outbox": TableSchema(
        dict(
            id_log_email=ID_TYPE,
            id_customer=ID_TYPE,
            id_cart=ID_TYPE,
            to_email=TEXT_TYPE,
            to_name=TEXT_TYPE,
            subject=TEXT_TYPE,
            body_txt=TEXT_TYPE,
            body_html=TEXT_TYPE,
            date_add=TIMESTAMP_TYPE,
        ),
        key=("id_log_email",),
    ),
    "mail_delivery": TableSchema(
        dict(
            id_report=ID_TYPE,
            id_log_email=ID_TYPE,
            status=TEXT_TYPE,
            ts=TIMESTAMP_TYPE,
            recipient=TEXT_TYPE,
            reply_code="int",
            reply=TEXT_TYPE,
        ),
        filled=("id_report",),
    ),
    "privacy_request": TableSchema(
        dict(
            id_request=ID_TYPE,
            id_customer=ID_TYPE,
            kind=TEXT_TYPE,
            date_add=TIMESTAMP_TYPE,
        ),
        key=("id_request",),
    ),
}

# Snapshot tables hold the shop's point-in-time state. Feed tables are not required for a run.
_FEED_TABLES = ("cart_event", "mail_outbox", "mail_delivery", "privacy_request")
SNAPSHOT_TABLES = tuple(name for name in SCHEMAS if name not in _FEED_TABLES)
