"""Tests for main-text extraction on held-out layouts, recorded pages and malformed HTML."""

import html
import itertools
import re

import numpy as np
import pytest

from mirrorline.llm import queries
from mirrorline.llm.boosting import fit_trees
from mirrorline.llm.html_layouts import generate_synthetic_pages
from mirrorline.llm.html_nodes import HtmlNodes
from mirrorline.llm.html_text import (
    decode_tree,
    extract_text,
    fit_extractor,
    general_extractor,
    extract_main_texts,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df, read_records

# A synthetic news article and its surrounding boilerplate.
TITLE = "River festival returns"
FIRST = "The festival opens on Friday, with boats, music and a market by the bridge."
SECOND_PARAGRAPH = "Organisers expect four thousand visitors. Parking is limited, so they advise taking the tram."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"
LONG_COMMENT_HTML = (
    "<p>"
    + "I went last year, and I must say that the queues were far too long. " * 9
    + "</p>"
)
LAYOUTS = [
    f"<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article>{LONG_COMMENT_HTML}</article></section></main><aside>{LONG_COMMENT_HTML}</aside><footer>© 2024</footer>",
    f"<div class='cookieBar'>We use cookies to improve this site.</div><div id='top-menu'>{NAV_LINKS_HTML}</div>"
    f"<div class='wrap has-sidebar'><div class='entry'>{ARTICLE_HTML}</div><div class='sidebar'>{LONG_COMMENT_HTML}</div></div>"
    f"<div class='comment-list'><div>{LONG_COMMENT_HTML}</div><div>{LONG_COMMENT_HTML}</div></div><div class='footer'>All rights reserved.</div>",
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class='ad-slot'>New shoes today, half price.</div>"
    f"<p>{SECOND_PARAGRAPH}</p><form><p>Get our letter every week.</p><input></form><div class='comments'>{LONG_COMMENT_HTML}</div></article>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2024 The Gazette</table>",
    f"<div class='x1'>{NAV_LINKS_HTML}</div><div class='x2'>{ARTICLE_HTML}</div><div class='x3'><h3>Read on</h3>{NAV_LINKS_HTML}</div>",
    f"<form><nav>{NAV_LINKS_HTML}</nav><div id='content'>{ARTICLE_HTML}<p style='display: none'>Unseen words.</p></div></form>",
    f"<nav><a href='/'>Home <button>Open <svg/></nav><div>{ARTICLE_HTML}</div><footer><button>Top</button></footer>",
    f"<html><body>{ARTICLE_HTML}</body></html>",
]


def extract_text_blocks(page):
    return [text for text in HtmlNodes([page]).texts if text]


@pytest.mark.parametrize("page", LAYOUTS)
def test_extracts_article_without_boilerplate(page):
    assert extract_main_texts([page], general_extractor()) == [
        f"{TITLE}\n\n{FIRST}\n\n{SECOND_PARAGRAPH}"
    ]


def test_block_precision_and_recall_on_held_out_layouts():
    pages, expected_texts = zip(*generate_synthetic_pages(200, seed=77))
    actual, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (
            extract_main_texts(list(pages), general_extractor()),
            expected_texts,
        )
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a &amp;lt; b&nbsp;\n &#x1F9EA;<b>c</b>d<p>e<br>f<br> <br>g",
            ["a &lt; b 🧪cd", "e f", "g"],
        ),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>1 < 2</div></p>3",
            ["1 < 2", "3"],
        ),
        (
            "<title>no</title><![if x]><ul><li>a<li>b<ul><li>c</ul></ul><button>no</button><p>d <a hre",
            [*"abcd"],
        ),
        (
            "<p>a<span hidden>no</span><span>b</span><span style='display:none'>n<span>o</span>!</span>c",
            ["abc"],
        ),
        ("<p>&#" + "9" * 5000 + ";&#00065;", ["\ufffdA"]),
        ("<div>" * 30_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_html_parsing_matches_browser_behavior(page, blocks):
    assert extract_text_blocks(page) == blocks


def test_decode_tree_finds_optimal_consistent_labeling():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parents = np.array([0, *(rng.integers(node) for node in range(1, 8))])
        is_text, log_odds = ~np.isin(np.arange(8), parents), rng.normal(size=8)
        valid_labelings = [
            labels
            for labels in map(np.array, itertools.product([False, True], repeat=8))
            if set(parents[1:][labels[1:]]) == set(np.flatnonzero(labels & ~is_text))
        ]
        assert (
            decode_tree(parents, is_text, log_odds).tolist()
            == max(valid_labelings, key=log_odds.dot).tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 4, (6, 3000)).astype(np.float32)
    labels = (features[0] > 1) ^ (features[3] > 0)
    assert (
        (fit_trees(features[:, :2000], labels[:2000]).log_odds(features[:, 2000:]) > 0)
        == labels[2000:]
    ).all()


def test_extracts_articles_from_recorded_pages(spark, recorded_dir):
    def parse_article(page):
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in read_records(recorded_dir, "pages")
    ]
    assert to_multiset(queries.page_texts(spark, recorded_dir)) == to_multiset(expected)


def test_extractor_learns_from_custom_labels(spark):
    pages = [
        (f"<article><p>{'skip ' * n}</p></article><aside>keep {n}</aside>", f"keep {n}")
        for n in range(1, 40)
    ]
    training_df = create_df(
        spark, [*pages, (None, "x"), ("<p>x", None)], "html string, text string"
    )
    assert extract_main_texts(
        ["<article><p>other words</p></article><aside>this</aside>"],
        fit_extractor(training_df),
    ) == ["this"]


def test_extract_text_handles_edge_cases_and_duplicate_pages(spark):
    long_page = "<article><h1>Log</h1>" + f"<p>{FIRST}</p>" * 12_000
    records = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, "<p>Only this."),
        (None, "<p>Only this."),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [*records, (4, long_page)], "page_id bigint, html string"),
        "text",
        "nodes",
    )
    expected = [(1, ""), (2, ""), (3, ""), (None, "Only this."), (None, "Only this.")]
    expected.append((4, "\n\n".join(["Log", *[FIRST] * 12_000])))
    assert to_multiset(extract_text(pages_df).select("page_id", "text")) == to_multiset(
        expected
    )
    assert extract_text(pages_df.limit(0)).collect() == []
