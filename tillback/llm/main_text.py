"""Main-content extraction from web pages using two-pass block classification.

The first pass classifies each block independently by its length, link density, stop-word density
and whether the markup identifies it as a menu, advert, comment or similar. This resolves long prose
and obvious boilerplate. The second pass labels the undecided blocks from their nearest decided
neighbours (based on Pomikálek, 2011).

If the article element can be identified, its boundaries count as good neighbours for the blocks
inside it. This retains headlines, short lines, tables and prose in languages without a stop-word
list.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, chain, compress

import pyarrow as pa
from pyspark.sql import DataFrame

from tillback.llm.html_blocks import Block, Element, Page, split_blocks
from tillback.llm.stop_words import STOP_WORDS
from tillback.llm.tasks import compute_text_struct, with_columns_from_struct

_EXTRACTION_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_blocks": pa.int64(),
        "n_dropped": pa.int64(),
    }
)


class BlockLabel(Enum):
    """Block classification. ``NEAR_GOOD`` and ``SHORT`` are undecided until the second pass."""

    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities range from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.22
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockRules | None = None, html_col: str = "html"
) -> DataFrame:
    """Add each page's main content as a ``text`` column, in one pass and without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and retained blocks
    are joined with newlines in page order. ``n_chars`` is the text length in code points,
    ``n_blocks`` the number of retained blocks and ``n_dropped`` the number of dropped blocks.
    Existing columns with these names are overwritten.

    Null or empty pages, and pages without an article, produce an empty string. Pages are parsed in
    full regardless of length, nesting depth or malformed markup. Duplicate rows are preserved, and
    empty input produces empty output.
    """
    rules = rules or BlockRules()

    def extract_batch(html_batch: pa.Array) -> dict[str, list]:
        columns = {name: [] for name in _EXTRACTION_SCHEMA.names}
        for html in html_batch.to_pylist():
            page = split_blocks(html)
            labelled_blocks = zip(page.blocks, label_blocks(page, rules), strict=True)
            good_texts = [
                block.text
                for block, label in labelled_blocks
                if label is BlockLabel.GOOD
            ]
            columns["text"].append("\n".join(good_texts))
            columns["n_chars"].append(len(columns["text"][-1]))
            columns["n_blocks"].append(len(good_texts))
            columns["n_dropped"].append(len(page.blocks) - len(good_texts))
        return columns

    struct_col = compute_text_struct(
        pages.sparkSession, html_col, extract_batch, _EXTRACTION_SCHEMA
    )
    return with_columns_from_struct(
        pages,
        struct_col,
        lambda s: {name: s[name] for name in _EXTRACTION_SCHEMA.names},
    )


def label_blocks(page: Page, rules: BlockRules) -> list[BlockLabel]:
    """Run both passes and return a ``GOOD`` or ``BAD`` label for every block on the page."""
    labels = [classify_block(block, rules) for block in page.blocks]
    article = _find_article(page, labels)
    if article is None:
        return reclassify_by_context(labels, edge=BlockLabel.BAD)
    preceding = page.blocks[max(article.first - 1, 0)].element
    follows_headline = (
        article.first > 0 and preceding.heading == "h1" and not preceding.header
    )
    article_slice = slice(article.first - follows_headline, article.end)
    labels = [BlockLabel.BAD] * len(labels)
    article_labels = [
        classify_block(block, rules, in_article=True)
        for block in page.blocks[article_slice]
    ]
    labels[article_slice] = reclassify_by_context(article_labels, edge=BlockLabel.GOOD)
    return labels


def classify_block(
    block: Block, rules: BlockRules, in_article: bool = False
) -> BlockLabel | None:
    """Return a block's context-free label, or None if its markup excludes it."""
    element, length = block.element, len(block.text)
    if element.furniture or element.header and not (element.heading and in_article):
        return None
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.link_density > max_link_density:
        return (
            BlockLabel.SHORT
            if in_article and element.heading == "h1"
            else BlockLabel.BAD
        )
    if element.heading == "h1":
        return BlockLabel.NEAR_GOOD
    if length < rules.short_length:
        return BlockLabel.SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?\"'()") in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return BlockLabel.GOOD
    return (
        BlockLabel.NEAR_GOOD
        if in_article or stop_density >= rules.low_stop_density
        else BlockLabel.BAD
    )


def reclassify_by_context(
    labels: list[BlockLabel | None], edge: BlockLabel
) -> list[BlockLabel]:
    """Label undecided blocks from their nearest decided neighbours, padding both ends with ``edge``.

    Near-good blocks are resolved first and need one good neighbour. Short blocks need two, or one
    inside an article. Blocks excluded by markup are labelled bad but are skipped as neighbours, so
    an advert does not split an article.
    """

    def count_good_neighbours() -> list[int]:
        def forward_fill(previous: BlockLabel, label: BlockLabel | None) -> BlockLabel:
            return label if label in (BlockLabel.GOOD, BlockLabel.BAD) else previous

        before = list(accumulate(labels, forward_fill, initial=edge))[:-1]
        after = list(accumulate(reversed(labels), forward_fill, initial=edge))[-2::-1]
        return [pair.count(BlockLabel.GOOD) for pair in zip(before, after, strict=True)]

    for undecided, min_good in (
        (BlockLabel.NEAR_GOOD, 1),
        (BlockLabel.SHORT, 1 if edge is BlockLabel.GOOD else 2),
    ):
        labels = [
            (
                label
                if label is not undecided
                else BlockLabel.GOOD if n_good >= min_good else BlockLabel.BAD
            )
            for label, n_good in zip(labels, count_good_neighbours(), strict=True)
        ]
    return [label or BlockLabel.BAD for label in labels]


def _find_article(page: Page, labels: list[BlockLabel | None]) -> Element | None:
    """Return the element containing the article, or None if it cannot be identified.

    Prefer an element explicitly marked up as the article. Fall back to the headline's nearest
    ancestor with at least a third of the page's prose, then to the longest paragraph's nearest
    ancestor with at least two thirds.
    """
    blocks = page.blocks
    pairs = list(zip(blocks, labels, strict=True))
    prose_lengths = [
        len(b.text) * (label in (BlockLabel.GOOD, BlockLabel.NEAR_GOOD))
        for b, label in pairs
    ]
    is_headline = [
        b.element.heading == "h1" and not b.element.furniture for b in blocks
    ]
    non_link_chars = _BlockPrefixSums(
        len(b.text) * (1 - b.link_density) * bool(label) for b, label in pairs
    )
    prose_chars = _BlockPrefixSums(prose_lengths)
    headlines = _BlockPrefixSums(is_headline)

    def find_ancestor(block_idx: int, min_share: float) -> Element | None:
        element = blocks[block_idx].element
        while element.tag not in (
            "body",
            "html",
            "",
        ) and element.end - element.first < len(blocks):
            if (
                element.end - element.first > 1
                and prose_chars.of(element) >= min_share * prose_chars.whole
            ):
                return element
            element = element.parent
        return None

    candidates = [e for e in page.marked if non_link_chars.of(e) and not e.furniture]
    if candidates := [
        e
        for e in candidates
        if headlines.of(e) or 4 * prose_chars.of(e) >= prose_chars.whole
    ]:
        outer = max(
            candidates, key=lambda e: (headlines.of(e) > 0, non_link_chars.of(e))
        )
        nested = [
            e
            for e in candidates
            if e.tag == "article" and outer.first <= e.first < outer.end
        ]
        with_headline = (
            e for e in nested if headlines.of(e) == headlines.of(outer) == 1
        )
        with_most_text = (
            e for e in nested if 2 * non_link_chars.of(e) > non_link_chars.of(outer)
        )
        return next(chain(with_headline, with_most_text), outer)
    for block_idx in compress(range(len(blocks)), is_headline):
        # A headline followed by a navigation menu is the site name, not the article title.
        is_site_name = (
            sum(
                block.link_density > 0.9
                for block in blocks[block_idx + 1 : block_idx + 4]
            )
            > 1
        )
        if (
            not is_site_name
            and (element := find_ancestor(block_idx, 1 / 3))
            and headlines.of(element) == 1
        ):
            return element
    return (
        find_ancestor(prose_lengths.index(max(prose_lengths)), 2 / 3)
        if prose_chars.whole
        else None
    )


class _BlockPrefixSums:
    """Prefix sums of per-block values, for constant-time totals over any element."""

    def __init__(self, block_values: Iterable[float]) -> None:
        self._before = [0, *accumulate(block_values)]
        self.whole = self._before[-1]

    def of(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]
