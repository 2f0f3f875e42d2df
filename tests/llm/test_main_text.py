"""Test main text extraction across page layouts. The pages and their reader comments are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm import queries
from lexitally.llm.main_text import LineBlocks, extract_main_text
from tests.helpers import assert_rows, table
from tests.llm.inputs import documents

SCHEMA = "page_id long, url string, html string"
FIRST = "The river rose all night. " * 8 + "Nobody slept."
SECOND = "By morning it had turned. " * 6 + "We went home."
ARTICLE_TEXT = f"Flood\n{FIRST}\nSo.\n{SECOND}"
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p>"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Another section</a>" * 6 + "</ul>"
COMMENT_TEXT = "I disagree with all of this, and here is why. " * 3

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}<footer>Tags</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT * 9}</article></section></main><aside>{COMMENT_TEXT}</aside>""",
    "classes": f"""<body class="has-sidebar"><div class=cookieNotice>{COMMENT_TEXT}</div>
        <div class="post tag-ads">{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_TEXT}</div><form><label>Your name</label></form>""",
    "no hints at all": f"""<div><p>Welcome</p>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><div><p>{COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</div></div><div>{NAV_LINKS_HTML}<p>Imprint</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><b>Flood</b><br>{FIRST}<br><br>So.<br>{SECOND}<td>Buy now</table>",
    "interrupted": f"""<div><h1>Flood</h1></div><div><div class=text><p>{FIRST}<p>So.</div><div class=ad>{COMMENT_TEXT}</div>
        <div class=text><p class=advert>Buy<p>{SECOND}</div></div>""",
    "inside one form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "title in a header": f"""<article><header><h1><a href=/>Flood</a></h1></header><div><div><p>{FIRST}</div></div>
        <aside>{COMMENT_TEXT}</aside><p>S<span hidden>x</span>o.<script>"<p>no</p>"</script><!-- <p>no --><p>{SECOND}""",
}
HTML_FRAGMENTS = [
    *"<>/&#;x1 '",
    "<![",
    "<!--",
    "9" * 5_000,
    *re.findall("<[^>]+>", PAGE_LAYOUTS["semantic"]),
]


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_only_article_text(design):
    assert LineBlocks().main_text(PAGE_LAYOUTS[design]) == ARTICLE_TEXT


def test_window_size_controls_which_gaps_end_main_text():
    page = f"<p>{FIRST}</p>{NAV_LINKS_HTML}<p>Imprint</p>"
    assert LineBlocks(window=3).main_text(page) == FIRST
    assert LineBlocks(window=8).main_text(page).endswith("Another section\nImprint")


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p title='a > b'>\n 1 &lt; 2\t&amp;amp;&nbsp;<i>caf</i>&#233; < 3 </p>"
    assert LineBlocks().main_text(page) == "1 < 2 &amp; café < 3"


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line and line == line.strip()
        for line in LineBlocks().main_text("".join(fragments)).splitlines()
    )


def test_sample_main_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_handles_nulls_duplicates_and_long_deeply_nested_page(spark):
    nested_html = "<div>" * 5_000 + "<p><b>word 😀" * 20_000
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", NAV_LINKS_HTML, ""),
        *[(3, "u", "Hi", "Hi")] * 2,
    ]
    cases.append((4, "u", nested_html, "\n".join(["word 😀"] * 20_000)))
    result_df = extract_main_text(
        documents(spark, [case[:3] for case in cases], SCHEMA)
    )
    assert_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(documents(spark, [], SCHEMA)).count() == 0
