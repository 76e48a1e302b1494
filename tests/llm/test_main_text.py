"""Tests for main-text extraction across HTML page layouts. All pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir, rows
from tests.llm.corpus import collect_by_key, prose
from tillback.llm.html_blocks import split_blocks
from tillback.llm.main_text import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    label_blocks,
    reclassify_by_context,
)
from tillback.llm.queries import page_main_text, read_table

ONE = prose(60, 1)
TWO = prose(70, 2)
OTHER = prose(45, 3)
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BODY_HTML = f"<p>{ONE}<p>Short.<p>{TWO}"
ARTICLE_BLOCKS = [ONE, "Short.", TWO]


def kept(page_html):
    page = split_blocks(page_html)
    labelled_blocks = zip(page.blocks, label_blocks(page, BlockRules()), strict=True)
    return [block.text for block, label in labelled_blocks if label is BlockLabel.GOOD]


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><h1>Title</h1>{BODY_HTML}
        <aside>{OTHER}</aside><section id="comments"><p>{OTHER}</section></article>
        <p>{OTHER}</p></main><footer>{OTHER}</footer>""",
        f"""<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar"><div class="post">
        <h1>Title</h1><p>{ONE}</p><div class="adSlot">{OTHER}</div><p>Short.</p><p>{TWO}</p>
        <form><label>{OTHER}</label></form></div><div id="sidebar">{OTHER}</div></div>""",
        f"""<div><ul>{MENU_HTML}</ul></div><div><p>{OTHER}</div><div><h1>Title</h1>{BODY_HTML}</div>
        <div><h3>Replies</h3><p>{OTHER}</div><div>All rights reserved</div>""",
        f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}</td><td>{MENU_HTML}</table><div>Imprint</div>",
        f"""<article><header><h1><a href="/">Title</a></h1><p>By someone</header>{BODY_HTML}
        <article>{OTHER}</article></article><article><a href="/next">Teaser</a> more</article>""",
        f'<form><div class="content-sidebar-wrap"><main><h1>Title</h1>{BODY_HTML}</main></div></form>',
        f"<main><h1>Title</h1><article>{BODY_HTML}</article><p>Back to top</main>",
        f"<header>Site<article><h1>Title</h1>{BODY_HTML}</article>",
        f"<form><ul>{MENU_HTML}</ul><div><h1>Title</h1>{BODY_HTML}</div><div>Imprint</div></form>",
        f"<article><h1>Title</h1>{BODY_HTML}<div><h3>2 comments</h3><p>{OTHER}<p>Me too</div></article>",
        f"<div><h1>Site</h1><ul>{MENU_HTML}</ul><div><h2>Title</h2>{BODY_HTML}</div><p>Imprint</div><p>Top",
        f"<article><h1>Title</h1>{BODY_HTML}</article><article><p>{OTHER * 4}</article>",
    ],
)
def test_extracts_only_the_article_from_each_layout(page):
    assert kept(page) == ["Title", *ARTICLE_BLOCKS]


def test_falls_back_to_block_rules_without_markup_hints():
    keywords = " ".join(f"keyword{n}" for n in range(40))
    assert (
        kept(
            f"<p>Log in<ul>{MENU_HTML}</ul><p>Home{BODY_HTML}<p>Share<p>{keywords}<p>Legal"
        )
        == ARTICLE_BLOCKS
    )
    assert kept(f"<ul>{MENU_HTML}</ul><h1>Title</h1>{BODY_HTML}<p>Legal") == [
        "Title",
        *ARTICLE_BLOCKS,
    ]


def test_reclassifies_ambiguous_blocks_from_nearest_classified_neighbours():
    good, near_good, short, bad = BlockLabel
    labels = [short, good, short, None, short, near_good, short, bad, near_good, bad]
    assert reclassify_by_context(labels, edge=bad) == [
        bad,
        good,
        good,
        bad,
        good,
        good,
        bad,
        bad,
        bad,
        bad,
    ]
    assert reclassify_by_context([short, bad, short, bad, near_good], edge=good) == [
        good,
        bad,
        bad,
        bad,
        good,
    ]


def test_handles_html_entities_whitespace_and_hidden_content():
    page = """<title>No</title><article><h1> A&amp;B&nbsp;&#x1F600; </h1><!-- no --><![odd]>
        <p>one<b>two</b>\n\t<i>three</i><br>four<br> <br>five &lt;p&gt;<script>"</p>"</script>
        <style>p{}</style><span hidden>no</span> <a href="/">six</a></article><a href="cut of"""
    assert kept(page) == ["A&B 😀", "onetwo three four", "five <p> six"]


def test_preserves_comments_in_code_blocks():
    code_block = '<pre>x = 1 <span class="token comment"># one</span></pre>'
    assert kept(f"<article><p>{ONE}{code_block}</article>") == [ONE, "x = 1 # one"]


def test_parses_random_malformed_html():
    rng = random.Random(0)
    fragments = (
        '< > / ! [ - -- = " & # ; ? p a h1 article main br script x 1 CDATA'.split()
        + [" "]
    )
    fragments += [
        "<p>",
        "</p>",
        "<h1>",
        "<article>",
        "</article>",
        "<li>",
        "<br>",
        "&#" + "9" * 5000,
    ]
    for _ in range(3000):
        assert all(kept("".join(rng.choices(fragments, k=rng.randrange(40)))))


def test_handles_null_long_nested_and_duplicate_pages_and_conflicting_columns(spark):
    long_page = "<article>" + "<div>" * 20_000 + f"<p>{ONE}" * 5000
    records = [(1, None), (2, ""), (None, f"<p>{ONE}"), (3, long_page), (1, None)]
    pages_df = spark.createDataFrame(records, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    long_text = "\n".join([ONE] * 5000)
    assert rows(extract_main_text(pages_df), "page_id", "text", "n_chars") == [
        (None, ONE, len(ONE)),
        *((page_id, "", 0) for page_id in (1, 1, 2)),
        (3, long_text, len(long_text)),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_generated_pages(spark):
    data_dir = get_data_dir("sf0.1")
    rows_by_id = collect_by_key(page_main_text(spark, data_dir), "page_id")
    for page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert rows_by_id[page.page_id].text == "\n".join(filter(None, lines))
