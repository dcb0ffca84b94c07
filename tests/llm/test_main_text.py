"""Tests for main text extraction across HTML layouts. All pages and their content are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.main_text import extract_main_text, main_text
from tallymill.llm.queries import page_texts
from tests.llm.support import table
from tests.support import in_order, get_executed_plan, collect_sorted_rows


def make_paragraph(topic):
    return (
        f"The {topic} was the subject of a long meeting in the town hall, and it is not yet clear "
        "to any of the people who were there what will be done about it in the coming year."
    )


FIRST = make_paragraph("bridge")
SECOND = make_paragraph("harbour")
OTHER = make_paragraph("offer")
BODY = f"<h1>Town news</h1><p>{FIRST}</p><p>Not so.</p><p>{SECOND}</p><p>The end.</p>"
ARTICLE = f"Town news {FIRST} Not so. {SECOND} The end."
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About the town</a></ul>"
POST = f"<div><a href=/bo>Bo</a> on Monday<p>{OTHER}</p></div>"

LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><main><article>{BODY}"
    f"<footer>{OTHER}</footer></article><aside>{OTHER}</aside></main>",
    "class_names": f"<div class=cookieBanner>{OTHER}</div><div>{BODY}<div class='box ad'>Buy</div>"
    f"</div><div id=comments><article><p>{OTHER}</p></article></div>",
    "no_hints": f"<div>{MENU}</div><div>{OTHER}</div><div>{BODY}</div><div><h3>2 thoughts</h3>"
    f"<div><p>{OTHER}</p></div></div><div>&copy; 2025</div>",
    "no_headline": f"<div class=a>{OTHER}</div><div class=b>{BODY.replace('h1', 'h2')}</div>"
    f"<div class=c><div class=d><b>Bo</b><p>{OTHER}</p></div></div>",
    "sections": f"{MENU}<div class=s><h2><a href=/>Town news</a></h2><p>{FIRST}<p>Not so.</div>"
    f"<div class=t>{OTHER}</div><div class=s><p>{SECOND}<p><a href=/e>The end</a>.</div>",
    "signed_posts": f"<main>{BODY}<div><h3>Your views</h3>{POST}{POST}</div></main>",
    "layout_table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint | Terms</table>",
    "wrapping_form": f"<form><div class=sidebar-layout>{MENU}<div>{BODY}</div></div></form>",
    "article_header": f"<article><header><h1>Town news</h1></header>{BODY[18:]}"
    f"<form><label>{OTHER}</label><button>Send</button></form>{MENU}</article>",
    "teasers": f"<article><p>{OTHER}</article><article class=tag-cookies>{BODY}</article>",
    "unseen": f"<title>T</title><style>p{{}}</style><script>a='</p>{OTHER}'</script><!-- x -->"
    f"<div>{BODY}<p hidden>{OTHER}<p style='display: none'>x</p><noscript>{OTHER}</noscript></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    keywords = (
        "cheap flights hotels cars deals tickets tours cruises insurance offers coupons"
    )
    blocks = [
        "Log in",
        MENU,
        "Print",
        FIRST,
        "Quite.",
        "Yes.",
        SECOND,
        "Tags",
        keywords,
        "Top",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page) == f"{FIRST} Quite. Yes. {SECOND}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> A&amp;B&nbsp;\n <b>bo</b>ld<br>&#233;&#x1F600; &lt;p&gt;<p>1 < 2</article>"
    assert main_text(page) == "A&B bold é😀 <p> 1 < 2"
    assert (
        main_text("<main>a<span hidden>b<span>c</span>d</span>e<span hidden>f<p>g")
        == "ae g"
    )


def test_parses_deeply_nested_long_and_malformed_pages_without_truncation():
    assert main_text("<div>" * 50_000 + FIRST) == FIRST
    assert main_text(f"<p>{FIRST}" * 10_000) == " ".join([FIRST] * 10_000)
    assert main_text(f"<article><![odd[ ]]>&#{'9' * 5000};</span></div>x") == "\ufffd x"


TAGS = "<p> </p> <div> </div> <article> </article> <h1> </h1> <td> <li> <svg> <form> <main>".split()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*TAGS, FIRST, "<a href=x>", "<", "<![", "<!--", "&#", "x", " "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_column_name_collision(spark):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, MENU, None),
        *[(3, BODY, "old")] * 2,
    ]
    result_df = extract_main_text(
        table(spark, rows, "page_id long, html string, text string")
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        *[(3, ARTICLE)] * 2,
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_extracts_articles_from_sample_pages(spark, samples):
    def make_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(samples / "sf0.1" / "pages.parquet").to_pylist()
    assert collect_sorted_rows(page_texts(spark, samples / "sf0.1")) == in_order(
        map(make_expected_row, pages)
    )
