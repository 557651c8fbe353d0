import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriescast.llm.jobs import page_texts
from seriescast.llm.main_text import extract_content_blocks, extract_main_text
from tests.helpers import physical_plan
from tests.llm.corpus import (
    preserves_conflicting_columns,
    read_table,
    with_conflicting_columns,
)

# The article, comments and notices are synthetic test data.
ARTICLE_PARAGRAPHS = [
    "The harbour reopened on Monday, after three weeks of repairs. Boats came back, one by one.",
    "Engineers replaced the gate, the pumps and most of the quay. It cost less than planned.",
    "Short one.",
    "A ferry will run again from May, twice a day, if the weather allows. Tickets are on sale.",
]
BODY_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
MENU_HTML = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 8 + "</ul>"
COMMENT_HTML = "<p>I was there, and I must say, it was fine. Really, it was. More of this, please.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Title"
    f"</h1></header>{BODY_HTML}<footer>Filed as news.</footer></article><aside>{COMMENT_HTML}</aside></main>",
    "named boxes": f"<div id=cookieNotice>{COMMENT_HTML}</div><div class='page with-sidebar'><div "
    f"class=post><h1>Title</h1>{BODY_HTML}</div><div class=sidebar-left>{COMMENT_HTML}</div></div>",
    "unnamed boxes": f"<div class=a>{MENU_HTML}</div><div class=b><h1>Title</h1><div class=c>{BODY_HTML}"
    "</div></div><div class=d><p>All rights reserved.</p></div><div class=e>Buy two now!</div>",
    "long named comments": f"<div><h1>Title</h1>{BODY_HTML}<div id=comments>{COMMENT_HTML * 40}</div></div>",
    "long unnamed comments": f"<div class=a><h1>Title</h1>{BODY_HTML}</div><div class=b>"
    f"{f'<div class=c>{COMMENT_HTML}</div>' * 12}</div>",
    "nested articles": f"<article><h1>Title</h1>{BODY_HTML}<article>{COMMENT_HTML * 9}</article></article>",
    "page in a form": f"<form><div><h1>Title</h1>{BODY_HTML}</div></form><form id=x>{COMMENT_HTML}</form>",
    "inserts": f"<div><h1>Title</h1><div class=zq>Buy now!</div>{BODY_HTML}<p hidden>No.</p>{MENU_HTML}"
    "<script>var p = '<p>No.</p>';</script><button>Send</button><!-- <p>No.</p> --></div>",
    "table layout": f"<table><tr><td class=l>{MENU_HTML}<td class=m><h1>Title</h1>{BODY_HTML}"
    "<td class=r>Weather: dry.</table>",
    "site name as top heading": "<div class=a><h1>Site</h1><p>News, views, and more.</p></div>"
    f"<div class=b><h2>Title</h2>{BODY_HTML}</div>",
    "boxes as paragraphs": "<div><h1>Title</h1>"
    + "".join(
        f"<div class={name}>{text}</div>"
        for name, text in zip("wxyz", ARTICLE_PARAGRAPHS)
    ),
    "unclosed": "<article><h1>Title</h1>"
    + "".join(f"<p><b>{text}" for text in ARTICLE_PARAGRAPHS),
    "unclosed link": f"<a href=x>Home<a href=y>About</a><div><h1>Title</h1>{BODY_HTML}</div>",
    "teasers": f"<main><article><h1>Title</h1>{BODY_HTML}</article>"
    + f"<article><h3><a href=x>Another story</a></h3>{COMMENT_HTML}</article>" * 3,
    "bare boxes": f"<div><p>Welcome!</p></div><div>{MENU_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div>"
    "<div><p>All rights reserved.</p></div>",
    "lead in a bare box": f"<div><div><h1>Title</h1>{BODY_HTML.replace('</p>', '</p></div><div>', 1)}",
    "numbered columns": f"<div class=col-8><h1>Title</h1>{BODY_HTML}</div><div class=col-4>{COMMENT_HTML}",
    "furniture by other marks": f"<div><h1>Title</h1>{BODY_HTML}<cookie-banner>{COMMENT_HTML}</cookie-banner>"
    f"<div itemprop=comment>{COMMENT_HTML}</div><div aria-hidden=true>{COMMENT_HTML}</div>"
    f"<ol class=commentlist><li>{COMMENT_HTML}</ol><label>Your address <input></label></div>",
}
WRAPPERS = {
    "described box": f"<div class='page has-sidebar'>{BODY_HTML}<div class=sidebar>{COMMENT_HTML}</div></div>",
    "filed article": f"<article class='post category-social'>{BODY_HTML}</article><p>Imprint</p>",
    "form": f"<form><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div></form><form>{COMMENT_HTML}</form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<head><title>Title - Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_content_blocks(page) == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_article_without_headline_is_not_treated_as_boilerplate(wrapper):
    assert extract_content_blocks(WRAPPERS[wrapper]) == ARTICLE_PARAGRAPHS


def test_ratio_heuristics_find_article_without_markup_hints():
    page = f"<div class=a><p>Home</p><p>About</p></div><div class=b>{BODY_HTML}</div><div>© 2020</div>"
    assert extract_content_blocks(page) == ARTICLE_PARAGRAPHS


def test_smoothing_keeps_short_article_blocks():
    short_blocks = "<h2 id=comments>Costs</h2><ul><li>Gate<li>Pumps</ul><table><tr><td>1<td>2</table>"
    page = f"<div>{BODY_HTML}{short_blocks}<blockquote><p>Done</blockquote></div><p>Imprint</p>"
    assert extract_content_blocks(page) == [
        *ARTICLE_PARAGRAPHS,
        "Costs",
        "Gate",
        "Pumps",
        "1",
        "2",
        "Done",
    ]


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p>\n A&amp;B &lt;i&gt; &#x1F600;&#233;,  un<b>der</b>\t<a href=x>line</a><br>end. </p>"
    assert extract_content_blocks(page) == ["A&B <i> 😀é, under line end."]
    assert extract_content_blocks("<b><p>one</b> two</p>") == ["one two"]
    assert extract_content_blocks("<p>one</br>t<my-mark>w</my-mark>o</p>") == [
        "one two"
    ]


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_content_blocks("<div>" * 20_000 + BODY_HTML) == ARTICLE_PARAGRAPHS
    assert (
        extract_content_blocks(f"<article>{BODY_HTML * 3000}</article>")
        == ARTICLE_PARAGRAPHS * 3000
    )


TAG_SOUP = "<p> </p> <li> <a href=x> </a> <nav> <h1> <article> </div> <svg> <!-- <![ < & x. <tr>"


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP.split())))
def test_malformed_html_yields_nonempty_normalized_blocks(tokens):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_content_blocks(" ".join(tokens))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{COMMENT_HTML}</nav>"),
        (None, BODY_HTML),
        (None, BODY_HTML),
        (4, "Hi"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "blocks"
    )
    result = extract_main_text(pages).orderBy("page_id").collect()
    assert [row.blocks for row in result] == [
        ARTICLE_PARAGRAPHS,
        ARTICLE_PARAGRAPHS,
        [],
        [],
        [],
        ["Hi"],
    ]
    assert preserves_conflicting_columns(result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_every_article_without_shuffle(spark, data_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table(data_dir, "pages")
    }
    result = page_texts(spark, data_dir)
    assert {row.page_id: (row.text, row.n_chars) for row in result.collect()} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
    assert "Exchange" not in physical_plan(result)
