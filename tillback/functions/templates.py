"""Substitution of ``{tokens}`` in email bodies and link patterns.

Each body is parsed once, in the small template table. Rendering a message then only concatenates
the text segments with that message's values, so substituted values are never scanned for tokens.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillback.settings import TOKEN_PATTERN


def text_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def parse_template(body: Column | str) -> Column:
    """Parse a body into a struct of its token names and the literal text segments around them."""
    return F.struct(
        F.split(body, TOKEN_PATTERN).alias("texts"),
        F.regexp_extract_all(body, F.lit(TOKEN_PATTERN), 1).alias("tokens"),
    )


def build_token_map(values: Mapping[str, Column]) -> Column:
    """Build a map column from token name to string value. Nulls become empty strings."""
    string_values = F.array(*map(text_or_empty, values.values()))
    return F.map_from_arrays(F.lit(list(values)), string_values)


def render_template(template: Column, token_map: Column) -> Column:
    """Render a parsed template with a token map. Unresolved tokens are left as they are."""

    def render_segment(text: Column, token: Column) -> Column:
        placeholder = F.concat(F.lit("{"), token, F.lit("}"))
        return F.concat(
            text, F.coalesce(F.try_element_at(token_map, token), placeholder, F.lit(""))
        )

    return F.array_join(
        F.zip_with(template["texts"], template["tokens"], render_segment), ""
    )


def find_unresolved_tokens(template: Column, token_map: Column) -> Column:
    """Return the distinct token names in a parsed template that are missing from the token map."""
    return F.array_except(template["tokens"], F.map_keys(token_map))


def render_static_template(pattern: str, values: Mapping[str, Column]) -> Column:
    """Render a template that is the same for every row. Null values become empty strings."""
    parts = [
        text_or_empty(values[segment]) if i % 2 else F.lit(segment)
        for i, segment in enumerate(re.split(TOKEN_PATTERN, pattern))
        if segment
    ]
    return F.concat(*parts)


def format_percent(percent: Column) -> Column:
    """Format a percentage without trailing decimal zeros, e.g. 10 or 7.5."""
    return F.regexp_replace(percent.cast("decimal(5,2)").cast("string"), r"\.?0+$", "")
