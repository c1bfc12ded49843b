"""Test main text extraction on synthetic HTML pages, many of them deliberately malformed."""

import html
import random
import re

import pytest

from tallyframe.llm import queries
from tallyframe.llm.corpus import PAGES
from tallyframe.llm.main_text import extract_article
from tests.llm.corpora import store, read_rows, with_clashing_columns
from tests.support import assert_rows_equal, table

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town, the mill, and the old stone bridge."
SECOND_PARAGRAPH = (
    "By noon, however, the water had gone back, and people began to clear the streets."
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Well, I was there, and, honestly, it was much, much worse than this says.</p>"
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(20)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <aside>{COMMENTS_HTML}</aside></main><footer>{COMMENTS_HTML}</footer>""",
    "named": f"""<div id=cookieNotice>{COMMENTS_HTML}</div><div class="page has-sidebar">
        <div class='post'>{ARTICLE_HTML}</div><div class="post-comments">{COMMENTS_HTML}</div></div>""",
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Contact us</table>",
    "form around all": f"<form><main>{ARTICLE_HTML}<form><p>Search, here<input></form></main></form>",
    "comments as articles": f"<div>{ARTICLE_HTML}</div><ol id=comments><article>{COMMENTS_HTML}</article></ol>",
    "comments by heading": f"<div>{ARTICLE_HTML}</div><div><h3>9 Comments</h3>{COMMENTS_HTML}</div>",
    "chatter beside an article": f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML[:200]}</div>",
    "boxed headline": f"<div><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>",
    "furniture inside": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, now</div>
        <script>write("<p>no</p>")</script><!-- <p>no</p> --><p hidden>no<p>{SECOND_PARAGRAPH}<ul>{LINKS_HTML}""",
    "headline in a header": f"""<article><header><h1>Flood</h1><p>By our staff</p></header>
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>""",
    "siblings": f"""<h1>Flood</h1><div class=part><p>{FIRST_PARAGRAPH}</p></div><div><ul>{LINKS_HTML}</ul></div>
        <div class=part><p>{SECOND_PARAGRAPH}</p></div><div>Top</div>""",
    "sections": f"""<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section>
        <section><p>{SECOND_PARAGRAPH}</section>""",
    "line breaks": f"<div>Menu</div><div>Flood<br><br>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</div>",
    "frame named after its sidebar": f"""<nav>{LINKS_HTML}</nav><div class="layout sidebar-left">
        <div>{ARTICLE_HTML}</div><div class=sidebar><p>About us</div></div><footer>Contact</footer>""",
    "unmarked story in a form": f"<form id=postback><div>{ARTICLE_HTML}</div></form>",
    "main by its role": f"""<div class=sidebar-right><div role="main"><div>{ARTICLE_HTML}</div></div>
        </div><div><p>{FIRST_PARAGRAPH}</div>""",
    "open for comments": f"""<article class="post comments-open"><header><h1>Flood</h1></header>
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>""",
    "menu left open": f"<body><header><nav><ul>{LINKS_HTML}<article>{ARTICLE_HTML}</article></body>",
    "teaser in a menu": f"<nav><article>{COMMENTS_HTML}</article></nav><div>{ARTICLE_HTML}</div>",
    "not shown": f"""<article style="backface-visibility: hidden">{ARTICLE_HTML}<video>No player</video>
        <p style="DISPLAY: NONE">no<p style="color: red; visibility: hidden">no</article>""",
    "cut off": f"<HTML><HEAD><TITLE>Site</TITLE><BODY><DIV>{ARTICLE_HTML}<a href='/x",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article(LAYOUTS[layout])
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "box",
    ["div class=sidebar", "div class=comments-wrapper", "form id=newsletter", "aside"],
)
def test_boilerplate_only_page_yields_empty_text(box):
    assert (
        extract_article(
            f"<nav>{LINKS_HTML}</nav><{box}><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
        )
        == ""
    )


def test_excludes_text_heavy_form_from_short_article():
    assert (
        extract_article(
            f"<article><p>Brief.<form><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</form>"
        )
        == "Brief."
    )


def test_article_text_is_decoded_and_complete():
    page = """<article><p title="a > b"> Fish &amp;amp; <b>chi</b>ps&nbsp;&#x1F642;\n for<br>1 < 2
        <ul><li>one<li>two</ul><blockquote>said</blockquote>loose<p><a href=/>See this</a></p>
        <table><tr class=header><td>a<td>b</table>
        <pre>x  =  <i class=comment>&lt;p&gt;</i></pre></article>"""
    blocks = [
        "Fish &amp; chips 🙂 for 1 < 2",
        "one",
        "two",
        "said",
        "loose",
        "See this",
        "a",
        "b",
    ]
    assert extract_article(page).split("\n\n") == [*blocks, "x = <p>"]


def test_scoring_rewards_commas_penalises_links_and_prefers_first_on_tie():
    def extract_best_candidate(*texts):
        return extract_article(
            "".join(f"<div><div><p>{text}</p></div></div>" for text in texts)
        )

    assert extract_best_candidate("a b c d e f", "a, b, c, d") == "a, b, c, d"
    assert (
        extract_best_candidate("<a href=/>a, b, c,</a> d", "e, f g h i") == "e, f g h i"
    )
    assert extract_best_candidate("first", "other") == "first"


def test_parses_pathological_markup_in_linear_time():
    assert extract_article("<div>" * 50_000 + "deep") == "deep"
    assert extract_article("<p>x" * 30_000).count("x") == 30_000
    assert (
        extract_article("<nav>" * 20_000 + "<main>x</main>" * 20_000).count("x")
        == 20_000
    )
    assert extract_article(f"<p>&#{'9' * 5000};") == "\ufffd"
    for fragment in ("<a ", "<!--", '<a b="', "</b>", "<![", "<script>", "<i =' "):
        assert extract_article(fragment * 50_000) == ""


def test_fuzzed_pages_yield_whitespace_normalised_blocks():
    rng = random.Random(1)
    for page in list(LAYOUTS.values()) * 60:
        for _ in range(6):
            pos = rng.randrange(len(page))
            page = page[:pos] + rng.choice("<>/\"'&=") + page[pos + rng.randrange(9) :]
        assert all(
            block == " ".join(block.split())
            for block in extract_article(page).split("\n\n")
        )


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            "</?p>|</h1>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_articles(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>Home</nav>"),
        *[(None, "u", "🙂")] * 2,
    ]
    pages = with_clashing_columns(table(spark, PAGES, rows))
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        *[(None, "u", "🙂", 1)] * 2,
    ]
    assert_rows_equal(
        queries.page_articles(spark, store(tmp_path, pages, "pages")), expected
    )
    assert queries.page_articles(
        spark, store(tmp_path / "none", pages.limit(0), "pages")
    ).isEmpty()
