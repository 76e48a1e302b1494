"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from tillback.queries.defaults import NOW

NOW_SQL = f"TIMESTAMP '{NOW}'"

# Predicates on the cart table, aliased as c.
IS_ORDERED = "EXISTS (SELECT 1 FROM shop_order o WHERE o.id_cart = c.id_cart)"
IS_MAILED = "EXISTS (SELECT 1 FROM log_email l WHERE l.id_cart = c.id_cart AND l.id_email_type = 1)"
HAS_KNOWN_CUSTOMER = (
    "EXISTS (SELECT 1 FROM shop_customer u WHERE u.id_customer = c.id_customer)"
)
IS_NON_EMPTY = """EXISTS (
    SELECT 1 FROM cart_product p JOIN product USING (id_product) WHERE p.id_cart = c.id_cart)"""
IS_IDLE = f"coalesce(c.date_upd <= {NOW_SQL} - INTERVAL 4 HOUR, false)"

ORDER_BY_CART_PRIORITY = "ORDER BY date_upd DESC, id_cart DESC"

# Predicate on the send log, aliased as l.
IS_RECOVERED = """EXISTS (
    SELECT 1 FROM shop_order o WHERE o.id_cart = l.id_cart AND o.valid
    AND o.date_add > l.date_add AND o.date_add <= l.date_add + INTERVAL 7 DAY)"""

# The send log, with the number of times each row's voucher was used on a valid order.
LOG_WITH_USES = """(
    SELECT *, date_add::DATE AS date_stat, (
        SELECT count(*) FROM order_cart_rule r JOIN shop_order o USING (id_order)
        WHERE r.id_cart_rule = l.id_cart_rule AND r.id_cart_rule > 0 AND o.valid) AS uses
    FROM log_email l)"""

IN_REPORT_WINDOW = f"date_add >= {NOW_SQL}::DATE - 30"


def is_eligible_sql(
    now: str = NOW_SQL, shops: str = "1, 2", days: str = "7", hours: str = "4"
) -> str:
    """Return a SQL predicate that checks whether the cart aliased as ``c`` is eligible to mail."""
    return f"""(
        c.id_shop IN ({shops}) AND c.date_add >= ({now})::DATE - {days}
        AND c.date_upd <= {now} - to_hours({hours})
        AND {HAS_KNOWN_CUSTOMER} AND NOT {IS_ORDERED} AND NOT {IS_MAILED})"""


SELECTED_CARTS = f"""(
    SELECT * FROM cart c WHERE {is_eligible_sql()}
    QUALIFY row_number() OVER (PARTITION BY id_customer {ORDER_BY_CART_PRIORITY}) = 1)"""

NON_EMPTY_SELECTED_CARTS = f"(SELECT * FROM {SELECTED_CARTS} c WHERE {IS_NON_EMPTY})"

MAX_LOG_ID = "(SELECT coalesce(max(id_log_email), 0) FROM log_email)"
MAX_VOUCHER_ID = """(
    SELECT coalesce(max(id_cart_rule), 0) FROM (
        SELECT id_cart_rule FROM cart_rule UNION ALL SELECT id_cart_rule FROM log_email
        UNION ALL SELECT id_cart_rule FROM order_cart_rule))"""


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals, or 0 if it is undefined."""
    scaled_ratio = f"(100000 * {numerator}) // nullif({denominator}, 0)"
    return f"(coalesce(({scaled_ratio} + 5) // 10, 0)::BIGINT * 0.01)::DECIMAL(12, 2)"


def is_mailable_sql(address: str) -> str:
    """Return a SQL predicate that validates the format and length of a trimmed email address."""
    pattern = r"[^@ \t\r\n]+@[^@ \t\r\n]+"
    return f"(regexp_full_match({address}, '{pattern}') AND length({address}) <= 254)"


def normalize_address_sql(email: str) -> str:
    """Return SQL that trims spaces from an email address and lowercases only its ASCII letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({email}, ' '), '{letters.upper()}', '{letters}')"
