"""Test main-text extraction on HTML pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from socialmart.llm.extraction import extract_main_text, extract_article
from socialmart.llm.queries import page_texts
from tests.llm.corpora import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import make_df, values

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 50)
NOISE = generate_text(4, 25)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><h2>More</h2><p>{THIRD}</p>"
ARTICLE = "\n".join(["Title", FIRST, SECOND, "More", THIRD])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(9))
    + "</ul>"
)
COMMENT = f'<div><a href="/u">reader</a><p>{generate_text(5, 70)}</p><a href="#">Reply</a></div>'
HTML_FRAGMENTS = "<p> </p> <a> </a> <td> <li> </div> <div> <! <![ &# < x é".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>{NOISE}</footer></article>
        <section id="comments"><article>{COMMENT * 9}</article></section></main>
        <aside><p>{NOISE}</p></aside><form><p>{NOISE}</p><input></form>""",
    "named boxes": f"""<div id="header">{NOISE}</div><div class="cookieNotice"><p>{NOISE}</p></div>
        <div class="page has-sidebar"><div class="post"><h1>Title</h1><div class="text">{BODY}
        <div class="ad-slot">{NOISE}</div></div></div>
        <div class="comments">{COMMENT * 9}</div></div>""",
    "unnamed boxes": f"""<div>{LINKS}</div><div>{NOISE}</div><div><div><h1>Title</h1>{BODY}
        <div>{LINKS}</div></div><div>{COMMENT * 6}</div></div><div><p>{NOISE}</p></div>""",
    "one name for all": f"""<div class="box">{LINKS}</div><div class="box"><p>{NOISE}</p></div>
        <div class="box"><h1>Title</h1>{BODY}</div><div class="box"><p>{NOISE}</p></div>""",
    "table": f"""<table><tr><td colspan=2>{NOISE}<tr><td>{LINKS}<td><h1>Title</h1>{BODY}
        <tr><td>{NOISE}</table>""",
    "sections": f"""<div>{LINKS}</div><h1>Title</h1><section><p>{FIRST}<p>{SECOND}</section>
        <div>{NOISE}</div><section><h2>More</h2><p>{THIRD}</section>""",
    "mixed blocks": f"""<div>{LINKS}</div><div><h1>Title</h1><section><p>{FIRST}</section>
        <div>{SECOND}</div><section><h2>More</h2><ul><li>{THIRD}</ul></section></div>""",
    "line breaks": f"""<div>{LINKS}</div><div><h1>Title</h1>{FIRST}<br><br>{SECOND}<h2>More</h2>
        {THIRD}</div><div>{NOISE}</div>""",
    "inside a form": f"<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>",
    "lead in a box": f"""<div>{LINKS}</div><div><div><h1>Title</h1></div>
        <div class="a">{FIRST}</div><div class="b"><p>{SECOND}</p><h2>More</h2><p>{THIRD}</p></div>
        </div><div>{NOISE}</div>""",
    "comments inside": f"<article><h1>Title</h1>{BODY}{f'<article>{COMMENT}</article>' * 20}",
    "mostly furniture": f"<h1>Title</h1>{BODY}<footer>{NOISE * 40}</footer>",
    "bare": f"<title>Site</title><h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp; b &#233;&#x4e2d; &lt;p&gt;\n\t c </p>", "a & b é中 <p> c"),
        (
            "<p>un<b>brok</b>en <a href=/>link</a> stays in</p>",
            "unbroken link stays in",
        ),
        ('<p>a<script>x="</p>"</script><!-- no --><style>p{}</style>b</p>', "ab"),
        (
            '<p>seen</p><p hidden>no<p>too</p><div style="display: none">no</div>',
            "seen\ntoo",
        ),
        ("<![bad]><p>cut off <b", "cut off"),
        (f"<nav>{NOISE}</nav><footer>{NOISE}</footer>", ""),
        (LINKS, ""),
        pytest.param("&#" + "9" * 5_000, "\ufffd", id="endless reference"),
    ],
)
def test_strips_markup_and_normalizes_text(page, text):
    assert extract_article(page) == text


def test_separates_short_untitled_article_from_unlabelled_boilerplate():
    notice = f"<div>{generate_text(6, 12)}</div>"
    page = f"<div>{LINKS}{notice}<div><div><p>{FIRST}</p></div></div>{notice}{notice}</div>"
    assert extract_article(page) == FIRST


def test_handles_deeply_nested_and_long_pages():
    assert extract_article("<div>" * 20_000 + FIRST) == FIRST
    assert extract_article(f"<p>{FIRST}" * 5_000) == "\n".join([FIRST] * 5_000)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_article("".join(fragments)).splitlines()
    )


def test_preserves_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "<p>😀é</p>"), (3, "<p>😀é</p>"), (None, "plain")]
    pages = with_conflicting_columns(
        make_df(spark, "page_id BIGINT, html STRING", rows), "text", "n_chars"
    )
    assert values(extract_main_text(pages), "page_id", "text", "n_chars") == [
        *[(1, "", 0), (2, "", 0), (3, "😀é", 2), (3, "😀é", 2), (None, "plain", 5)]
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def parse_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], parse_article_text(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert values(page_texts(spark, sample_dir), "page_id", "text") == sorted(expected)
