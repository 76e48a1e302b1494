"""Split an HTML page into text blocks annotated with features from their markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML tags grouped by how they affect the text inside them.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure header hgroup hr legend li main ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
    )
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_PAGE_LEVEL_TAGS = frozenset("html body main".split())

# ARIA roles and class or id tokens that identify boilerplate around the main content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply respond share sidebar
    social sponsor sponsored subscribe toolbar topbar""".split()
)
# Headings that start a user comment section.
_COMMENT_HEADING = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"( \(\d+\))?|leave a (comment|reply)"
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|tag|(?:\S*?-)?(?:has|no|with))-\S*")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# int() raises on thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element with state inherited from its ancestors and its block range ``first:end``."""

    tag: str
    parent: Element | None = None
    first: int = 0
    end: int = 0
    unseen: bool = False
    nearest_furniture: Element | None = None
    wraps_page: bool = False
    header: bool = False
    link: bool = False
    heading: str | None = None

    @property
    def furniture(self) -> bool:
        """Whether this element is part of boilerplate such as a menu, ad, form or comment."""
        return (
            self.nearest_furniture is not None and not self.nearest_furniture.wraps_page
        )


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    link_density: float
    element: Element


@dataclass(slots=True)
class Page:
    """A page's blocks in order, and the elements marked up as an article or as main content."""

    blocks: list[Block]
    marked: list[Element]


def split_blocks(html: str) -> Page:
    """Parse possibly malformed HTML into text blocks. Unclosed elements end with their parent."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(lambda m: f"&#{m[1].lstrip('0')[:8] or 0}", html)
    )
    parser.close()
    _unflag_content_wrappers(parser.page.blocks)
    return parser.page


def _unflag_content_wrappers(blocks: list[Block]) -> None:
    """Treat a form, "sidebar-layout" or similar as content if it wraps the h1 and most text."""
    offsets = [0, *accumulate(len(block.text) for block in blocks)]
    for block in blocks:
        if block.element.heading == "h1" and (
            wrapper := block.element.nearest_furniture
        ):
            wrapper.wraps_page = (
                2 * (offsets[wrapper.end] - offsets[wrapper.first]) > offsets[-1]
            )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([], [])
        self._current = self._owner = Element("")
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br" and self._parts:
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and self._open["p"] and not self._current.unseen:
            self._close_through("p")
        elif tag == self._current.tag and tag in _SIBLING_CLOSED_TAGS | {"p"}:
            self._close_through(tag)
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        is_blank = not data.strip()
        if self._current.unseen or is_blank and not self._parts:
            return
        if not self._parts:
            self._owner = self._current
        self._parts.append(data)
        self._after_break &= is_blank
        if self._current.link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._current.parent:
            self._close_through(self._current.tag)
        self._current.end = len(self.page.blocks)

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._current
        role = attrs.get("role")
        tokens = set()
        if (
            attrs
            and tag not in _PAGE_LEVEL_TAGS
            and not (self._open["pre"] or self._open["code"])
        ):
            # Ignore heading ids: they are generated from the text and do not indicate a purpose.
            class_and_id = f"{attrs.get('class', '')} {'' if tag in _HEADING_TAGS else attrs.get('id', '')}"
            tokens = {
                token.lower()
                for token in _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", class_and_id))
            }
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or bool(tokens & _BOILERPLATE_NAMES)
        )
        is_main_content = bool(
            {tag, role, attrs.get("itemprop")} & {"article", "main", "articleBody"}
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        self._current = Element(
            tag,
            parent,
            first=len(self.page.blocks),
            unseen=parent.unseen
            or tag in _IGNORED_TAGS
            or is_hidden
            or is_boilerplate
            and tag not in _BLOCK_TAGS,
            nearest_furniture=None if tag == "main" else parent.nearest_furniture,
            header="header" in (tag, *tokens) or parent.header and not is_main_content,
            link=parent.link
            and tag not in ("p", "article")
            or tag == "a"
            and "href" in attrs,
            heading=(
                tag
                if tag in _HEADING_TAGS
                else None if tag in _BLOCK_TAGS else parent.heading
            ),
        )
        # Treat a nested article as a comment on the outer article.
        if is_boilerplate or tag == "article" and self._open[tag]:
            self._current.nearest_furniture = self._current
        self._open[tag] += 1
        if is_main_content:
            self.page.marked.append(self._current)

    def _close_through(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            closed.end = len(self.page.blocks)
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _open_comments(self, heading: Element) -> None:
        section = heading.parent
        if section.tag in ("div", "section") and section.first == len(self.page.blocks):
            heading.nearest_furniture = section.nearest_furniture = section

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if self._owner.heading not in (None, "h1") and _COMMENT_HEADING.fullmatch(
                text
            ):
                self._open_comments(self._owner)
            self.page.blocks.append(
                Block(text, self._link_chars / len(text), self._owner)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False
