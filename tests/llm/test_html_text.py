"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from oddsmill.llm import queries
from oddsmill.llm.html_text import main_text, with_main_text
from tests.helpers import values

LONG_PARAGRAPH = " ".join(
    ["This is the part of the story that goes on, and it has all the words."] * 3
)
OTHER_PARAGRAPH = LONG_PARAGRAPH.replace("story", "notice")
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
ARTICLE = f"<article><h1>T</h1><p>{LONG_PARAGRAPH}</p></article>"
RUSSIAN = "Вчера городской совет утвердил новый план развития набережной, сообщает пресс-служба."
CHINESE = (
    "市议会昨天批准了新的滨江发展计划，工程将于明年春天开始，预计三年之内全部完成。"
)

# Case name -> (page HTML, expected text blocks).
PAGES = {
    "bare": (
        f"<div>Site</div>{MENU}<h1>Title</h1><p>{LONG_PARAGRAPH}<p>Yes.<p>{LONG_PARAGRAPH}</p>{MENU}<div>Imprint</div>",
        ["Title", LONG_PARAGRAPH, "Yes.", LONG_PARAGRAPH],
    ),
    "short between menus": (
        f"{MENU}<p>Log in</p>{MENU}<p>{LONG_PARAGRAPH}</p>",
        [LONG_PARAGRAPH],
    ),
    "heading of a link list": (
        f"<p>{LONG_PARAGRAPH}</p><h2>More</h2>{MENU}",
        [LONG_PARAGRAPH],
    ),
    "furniture in an article": (
        f'<article><h1>T</h1><p>One.</p><div class="ad-slot">{OTHER_PARAGRAPH}</div>'
        f"<p>Two<button>Like</button>.</p><aside>{OTHER_PARAGRAPH}</aside>"
        f"<form><p>{OTHER_PARAGRAPH}</form><footer>Tags</footer></article>",
        ["T", "One.", "Two."],
    ),
    "comments and notices": (
        f'<div id="cookieBanner">{OTHER_PARAGRAPH}</div><p>{LONG_PARAGRAPH}</p><div class="comments"><p>{OTHER_PARAGRAPH}</div>',
        [LONG_PARAGRAPH],
    ),
    "nested article": (
        f"<article><p>{LONG_PARAGRAPH}</p><article>{OTHER_PARAGRAPH}</article></article>",
        [LONG_PARAGRAPH],
    ),
    "prose beside the article": (
        f"<article><h1>T</h1>Brief.</article><p>{OTHER_PARAGRAPH}",
        ["T", "Brief."],
    ),
    "teaser beside the prose": (
        f"<article>Read this</article>{MENU}<p>{LONG_PARAGRAPH}</p>",
        [LONG_PARAGRAPH],
    ),
    "title above the content": (
        f'<header>Site</header><h1>T</h1><div class="post has-sidebar"><p>{LONG_PARAGRAPH}</div>',
        ["T", LONG_PARAGRAPH],
    ),
    "pieces with one class": (
        f'{MENU}<p class="story-text">{LONG_PARAGRAPH}</p><div class="story-text">The end.</div>',
        [LONG_PARAGRAPH, "The end."],
    ),
    "references and spaces": (
        "<main>a&amp;b&#8364;&#x21;\n &lt;p&gt;&nbsp;c<b>d</b><br>e<br> <br>f < g</main>",
        ["a&b€! <p> cd e", "f < g"],
    ),
    "scripts and hidden text": (
        '<title>x</title><main><script>a="</p>"</script><!-- <p>x --><p title="a>b">Seen'
        '<p hidden>x<p style="display: none">x</main><style>p{}',
        ["Seen"],
    ),
    **{
        f"wrapped in {wrapper}": (
            f'<{wrapper}>{MENU}{ARTICLE}<div class="sidebar"><p>{OTHER_PARAGRAPH}</p></div>',
            ["T", LONG_PARAGRAPH],
        )
        for wrapper in (
            'div class="content-sidebar-wrap"',
            'div class="a right-sidebar"',
            "form",
        )
    },
    "bare prose in a page-wide form": (
        f"<form>{MENU}<p>{LONG_PARAGRAPH}</p></form><div>Imprint",
        [LONG_PARAGRAPH],
    ),
    "open for comments": (
        f'{MENU}<article class="post comments-open"><p>{LONG_PARAGRAPH}',
        [LONG_PARAGRAPH],
    ),
    "more comments than article": (
        f'<p>{LONG_PARAGRAPH}</p><div class="comment-list">{f"<article>{OTHER_PARAGRAPH}</article>" * 9}</div>',
        [LONG_PARAGRAPH],
    ),
    "more sidebar than article": (
        f'<p>{LONG_PARAGRAPH}</p><div id="sidebar"><p>{OTHER_PARAGRAPH * 9}</div>',
        [LONG_PARAGRAPH],
    ),
    "comments without a class": (
        f"<h1>T</h1><p>{LONG_PARAGRAPH}<h2>Comments (2)</h2><h4>Ann</h4><p>{OTHER_PARAGRAPH}<p>Agreed.",
        ["T", LONG_PARAGRAPH],
    ),
    "russian": (f"{MENU}{f'<p>{RUSSIAN}</p>' * 3}{MENU}", [RUSSIAN] * 3),
    "chinese": (f"{MENU}{f'<div>{CHINESE}</div>' * 3}{MENU}", [CHINESE] * 3),
    "related work and related posts": (
        f'<article><p>{LONG_PARAGRAPH}<section id="related-work"><h2>Related work</h2><p>Little.</section>'
        f'<div class="related-posts">{OTHER_PARAGRAPH}</div></article>',
        [LONG_PARAGRAPH, "Related work", "Little."],
    ),
    "second article and teaser": (
        f"{ARTICLE}<article><p>{OTHER_PARAGRAPH}</p></article><article>Read this too</article>",
        ["T", LONG_PARAGRAPH, OTHER_PARAGRAPH],
    ),
    "closing list": (
        f"{MENU}<p>{LONG_PARAGRAPH}</p><ul><li>Eggs<li>Milk</ul>{MENU}",
        [LONG_PARAGRAPH, "Eggs", "Milk"],
    ),
    "words in links": (
        f'<article><p>{LONG_PARAGRAPH}<p>See <a href="/r">the whole report of the council</a>.'
        '<p>Ask the <a class="popup">mayor</a> today</article>',
        [LONG_PARAGRAPH, "See the whole report of the council.", "Ask the mayor today"],
    ),
    "no markup": ("Just text", ["Just text"]),
    "only furniture": (f"<nav>{MENU}</nav><footer>{OTHER_PARAGRAPH}</footer>", []),
    "huge reference": (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    page, expected_blocks = PAGES[name]
    assert main_text(page) == "\n\n".join(expected_blocks)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'& ax", "<p", "<article>", "</a>", "<!--", "<h1>", LONG_PARAGRAPH]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</b>", '<a b="', "<!", "<script ", "<form>"]
)
def test_terminates_on_long_repetitive_markup(piece):
    assert main_text(piece * 100_000) == ""


def test_handles_nulls_duplicates_and_column_name_collision(spark):
    pages_df = spark.createDataFrame(
        [(None,), ("",), ("<p>Hi",), ("<p>Hi",)], "html string"
    )
    collision_df = pages_df.withColumn("text", lit(1))
    assert values(with_main_text(collision_df), "text") == ["", "", "Hi", "Hi"]
    assert with_main_text(pages_df.limit(0)).isEmpty()


def article(page: str) -> str:
    blocks = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", " ", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_precision_and_recall_without_semantic_markup(data_root):
    num_extracted = num_expected = true_positives = 0
    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet")[
        "html"
    ].to_pylist():
        plain_html = re.sub(
            ' class="[^"]*"', "", re.sub(r"(</?)(article|nav|footer)", r"\1div", page)
        )
        actual, expected = (
            Counter(text.split()) for text in (main_text(plain_html), article(page))
        )
        num_extracted = num_extracted + actual.total()
        num_expected = num_expected + expected.total()
        true_positives += (actual & expected).total()
    assert (
        true_positives / num_extracted > 0.95 and true_positives / num_expected > 0.95
    )


def test_page_texts_extracts_all_sample_articles(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = values(queries.read_table(spark, data_dir, "pages"), "page_id", "html")
    expected = [(page_id, article(page), len(article(page))) for page_id, page in pages]
    assert (
        values(queries.page_texts(spark, data_dir), "page_id", "text", "n_chars")
        == expected
    )
