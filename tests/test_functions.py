"""Edge-case and property-based tests for column expressions."""

import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from html.entities import name2codepoint

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import parse_timestamp, make_df
from tillback.functions import times
from tillback.functions.addresses import address_status, normalize_address
from tillback.functions.markup import escape_html, encode_named_entities
from tillback.functions.rates import percent_of, wilson_interval
from tillback.functions.templates import (
    render_static_template,
    render_template,
    format_percent,
    parse_template,
    find_unresolved_tokens,
)


def evaluate_expression(spark, expression, inputs, **column_types):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in make_df(spark, rows, **column_types).select(expression).collect()
    ]


def test_percent_of_rounds_half_up(spark):
    counts = [(1, 32), (23, 160), (2, 3), (2, 1), (0, 5), (0, 0), (10**12, 3 * 10**12)]
    rates = evaluate_expression(
        spark, percent_of("a", "b"), counts, a="bigint", b="bigint"
    )
    assert rates == [Decimal(rate) for rate in "3.13 14.38 66.67 200 0 0 33.33".split()]


def test_wilson_interval_bounds(spark):
    bounds = F.array(*wilson_interval(F.col("k"), F.col("n")))
    zero_rate, partial_rate, full_rate = evaluate_expression(
        spark, bounds, [(0, 7), (81, 263), (9, 9)], k="bigint", n="bigint"
    )
    assert zero_rate[0] == 0 and full_rate[1] == 1
    assert partial_rate == pytest.approx([0.2553, 0.3662], abs=1e-4)


def test_html_escaping_for_attributes_and_link_text(spark):
    escaped = escape_html(F.col("text"))
    texts = ['<"été" & l\'eau>', "&amp; €\xa0🌿e\u0301", "", None]
    assert evaluate_expression(
        spark, F.array(escaped, encode_named_entities(escaped)), texts, text="string"
    ) == [
        [
            "&lt;&quot;été&quot; &amp; l&#039;eau&gt;",
            "&lt;&quot;&eacute;t&eacute;&quot; &amp; l&#039;eau&gt;",
        ],
        ["&amp;amp; €\xa0🌿e\u0301", "&amp;amp; &euro;&nbsp;🌿e\u0301"],
        ["", ""],
        [None, None],
    ]


@settings(max_examples=5)
@given(st.lists(st.text(), min_size=40, max_size=40))
def test_html_escaping_round_trips(spark, texts):
    entity_to_char = {
        "#039": "'",
        **{name: chr(codepoint) for name, codepoint in name2codepoint.items()},
    }
    texts = [*texts, "".join(entity_to_char.values()) * 20]
    escaped = evaluate_expression(
        spark, encode_named_entities(escape_html(F.col("text"))), texts, text="string"
    )
    assert [
        re.sub(r"&(#?\w+);", lambda m: entity_to_char[m[1]], text) for text in escaped
    ] == texts
    assert escaped[-1].isascii()


def test_render_template_is_not_recursive_and_preserves_unknown_tokens(spark):
    template = parse_template("body")
    values = F.expr("map('a', '{b}$1', 'b', 'B', 'c', '')")
    result_col = F.struct(
        render_template(template, values), find_unresolved_tokens(template, values)
    )
    bodies = ["Hi {a}{b}, {zz}% css{x:1}{zz}", "{{b}}{B}{}{c}", "", None]
    assert [
        tuple(row)
        for row in evaluate_expression(spark, result_col, bodies, body="string")
    ] == [
        ("Hi {b}$1B, {zz}% css{x:1}{zz}", ["zz"]),
        ("{B}{B}{}", []),
        ("", []),
        (None, None),
    ]


def test_render_static_template_handles_numbers_and_nulls(spark):
    link = render_static_template(
        "/p?id={id}&s={slug}%", {"id": F.col("id"), "slug": F.col("slug")}
    )
    assert evaluate_expression(
        spark, link, [(2**40, None)], id="bigint", slug="string"
    ) == ["/p?id=1099511627776&s=%"]


def test_format_percent_strips_only_trailing_decimal_zeros(spark):
    texts = evaluate_expression(
        spark, format_percent(F.col("p")), [10, 100, 7.5, 0.05, 0], p="decimal(5,2)"
    )
    assert texts == ["10", "100", "7.5", "0.05", "0"]


def test_address_validation_and_normalization(spark):
    # These addresses are synthetic test data.
    statuses = {
        None: "no_email",
        "  ": "no_email",
        " A@b ": "accepted",
        "🌿" * 252 + "@b": "accepted",
        "a" * 253 + "@b": "bad_email",
        "a@b\n": "bad_email",
        "a b@c": "bad_email",
        "a@b@c": "bad_email",
        "@b": "bad_email",
    }
    assert evaluate_expression(
        spark, address_status("e"), statuses, e="string"
    ) == list(statuses.values())
    assert evaluate_expression(
        spark, normalize_address("e"), [" ÉA@B\t"], e="string"
    ) == ["Éa@b\t"]


def test_time_functions_ignore_daylight_saving(spark):
    # In the session time zone, the first timestamp does not exist and the second occurs twice.
    timestamps = [
        parse_timestamp("2023-10-01 02:30:00.000001"),
        parse_timestamp("2024-04-07 02:30"),
        parse_timestamp("1969-12-31 23:59:59"),
    ]
    round_trip = times.from_watermark_time(times.to_watermark_time("t"))
    assert (
        evaluate_expression(spark, round_trip, timestamps, t="timestamp_ntz")
        == timestamps
    )
    elapsed = times.seconds_between(
        times.timestamp_ntz_lit(parse_timestamp("2023-10-01")), "t"
    )
    assert evaluate_expression(
        spark, elapsed, ["2023-10-01 04:00:00.9"], t="timestamp_ntz"
    ) == [14400]


def test_floor_and_ceil_time_slot_around_boundary(spark):
    slot_args = ("t", timedelta(days=1), parse_timestamp("2024-01-01 06:00"))
    slots = F.array(times.floor_time_slot(*slot_args), times.ceil_time_slot(*slot_args))
    timestamps = [
        "2024-01-01 05:59:59.999999",
        "2024-01-01 06:00",
        "2024-01-01 06:00:00.000001",
    ]
    assert evaluate_expression(spark, slots, timestamps, t="timestamp_ntz") == [
        [-1, 0],
        [0, 0],
        [0, 1],
    ]


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="zone"):
        times.timestamp_ntz_lit(datetime.now(UTC))
