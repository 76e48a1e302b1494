"""HTML escaping and entity encoding."""

from __future__ import annotations

import json
from html.entities import codepoint2name

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters and their escapes. The ampersand must be first to avoid double escaping.
MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}

# Non-ASCII characters that have a named entity in HTML 4.01.
NAMED_ENTITIES = {
    chr(codepoint): f"&{name};"
    for codepoint, name in codepoint2name.items()
    if codepoint > 127
}


def escape_html(text: Column) -> Column:
    """Escape text for use in an element or quoted attribute. Existing entities are re-escaped."""
    for character, escape in MARKUP_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def encode_named_entities(text: Column) -> Column:
    """Replace each non-ASCII character with its named HTML entity, if it has one."""
    entities = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string, string>")
    segments = F.regexp_extract_all(text, F.lit(r"\p{ASCII}++|\P{ASCII}"), 0)
    encoded = F.transform(
        segments,
        lambda segment: F.coalesce(F.try_element_at(entities, segment), segment),
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(F.array_join(encoded, ""))
