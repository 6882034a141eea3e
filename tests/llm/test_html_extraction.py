"""Test article extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

import html
import re

import pytest

from martwright.llm.html_extraction import extract_main_text, extract_article
from martwright.llm.queries import page_articles
from tests.comparing import assert_same_rows
from tests.llm.texts import make_df_with_conflicting_columns, make_random_text, stored

ONE = make_random_text(1, 60)
TWO = make_random_text(2, 40)
OTHER = make_random_text(3, 25)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Link number {n}</a>' for n in range(6))
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>No.</p><p>{TWO}</p>"
PAGES = {
    "declared": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>
        <aside>{OTHER}</aside><footer>{OTHER}</footer>""",
    "named": f"""<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar">{BODY}
        <div class="sidebar">{OTHER}</div><div class="comments"><p>{OTHER * 9}</div></div>""",
    "anonymous": f"""<div>{OTHER}</div><div>{LINKS}</div><div><div>{BODY}</div>
        <div><h3>More</h3>{LINKS}</div></div><div><p>{OTHER}</p></div>""",
    "unnamed comments": f"""<div class="a">{BODY}</div>
        <div class="b">{f'<div class="c"><b>Reader</b><p>{OTHER}</p></div>' * 8}</div>""",
    "interrupted": f"""<article><header><h1><a href="/">Title</a></h1></header><div><p>{ONE}</p>
        <div class="ad">{OTHER}</div><p>No.</p></div><form><p>{OTHER}</p></form><p hidden>x</p>
        <section><p>{TWO}<button>Share</button></p></section>{LINKS}
        <article><p>{OTHER}</p></article></article>""",
    "in sections": f"""<div class="t"><h1>Title</h1></div><div class="s"><p>{ONE}<p>No.</div>
        <div class="x"><p>Buy now</p></div><div class="s"><p>{TWO}</div>""",
    "table": f"""<TABLE><TR><TD>{LINKS}<TD><H1>Title</H1>{ONE}<BR><BR>No.<BR><BR>{TWO}
        <TD>{OTHER}<TR><TD>Imprint</TABLE>""",
    "bare text": f"""<div>{OTHER}</div><div><h1>Title</h1>{ONE}<br>No.<p>{TWO}</p></div>
        <div>End</div>""",
    "blocks as divs": f"""<div>{OTHER}</div><div class="m"><div>Title</div><div>{ONE}</div>
        <div>No.</div><div>{TWO}</div></div>""",
    "named post": f"""<div>{OTHER}</div><div class="post"><header><h1>Title</h1>
        <p class="byline">By someone</p></header><div class="a"><p>{ONE}</div>
        <div class="b"><p>No.</div><div class="c"><p>{TWO}</div></div>""",
    "lead and body": f"""<main><h1>Title</h1><div class="a"><p>{ONE}<p>No.</div>
        <div class="b"><p>{TWO}</div><div class="c"><p>Top</div></main><div><p>{OTHER}</div>""",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "flat": f"<body>{LINKS}{BODY}{LINKS}<p>Imprint</p></body>",
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_article_without_boilerplate(build):
    assert extract_article(PAGES[build]) == f"Title\n{ONE}\nNo.\n{TWO}"


@pytest.mark.parametrize("words", [40, 400])
@pytest.mark.parametrize(
    "start", ["<article>", '<div><article class="b">', '<div class="b">']
)
def test_extraction_resumes_at_dense_text_after_article_element(start, words):
    second_body = make_random_text(4, words)
    page = f"""<main><article><h1>Title</h1><p>{ONE}</p></article>{LINKS}
        <article><p>Buy now</p></article><aside><article><p>{OTHER}</p></article></aside>
        {start}<p>No.</p><p>{second_body}</p></main><div><p>{OTHER}</p></div>"""
    assert extract_article(page) == f"Title\n{ONE}\nNo.\n{second_body}"


def test_extracts_second_article_in_full():
    page = f"<article><p>{ONE}</article><article><p>{TWO}</p>{LINKS}<p>End.</article>"
    assert extract_article(page) == f"{ONE}\n{TWO}\nEnd."


def test_strips_markup_and_decodes_entities_once():
    page = """<title>t</title><style>p>a{}</style><script>x="</p><p>code"</script><!-- <p>c</p> -->
        <p title="a>b">1 < 2 &amp;amp; <b>bo</b>ld&nbsp;\n &lt;i&gt; <a href=x>&#233;</a>&#x21;"""
    assert extract_article(page) == "1 < 2 &amp; bold <i> é!"


def test_window_retains_short_runs_of_link_lines():
    assert (
        extract_article(f'<p>{ONE}<p><a href="/">Source</a><p>Ok')
        == f"{ONE}\nSource\nOk"
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "</x>", "<", "&#9", "9", "<b><p>"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    # Deliberately corrupted pages.
    assert extract_article(f"<p>{ONE}</p>&#" + unit * 50_000) is not None


def test_edge_case_rows(spark):
    paragraphs = [make_random_text(seed, 30) for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{OTHER}</nav>", ""),
        *[("plain", "plain")] * 2,
    ]
    cases += [("<p>".join(paragraphs), "\n".join(paragraphs))]
    cases += [("<div id=x><p>aa</div><main><p>bb</main>", "aa")]
    schema = "page_id long, html string, text string"
    pages = make_df_with_conflicting_columns(
        spark, [(None, page, "old") for page, _ in cases], schema
    )
    assert_same_rows(extract_main_text(pages).select("html", "text"), cases)
    assert extract_main_text(pages).columns == pages.columns
    assert extract_main_text(
        make_df_with_conflicting_columns(spark, [], schema)
    ).isEmpty()


def test_job_extracts_article_element_from_sample_pages(spark, medium_dir):
    expected_rows = []
    for page_id, url, page in stored(medium_dir, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected_rows.append((page_id, url, text, len(text)))
    assert_same_rows(page_articles(spark, medium_dir), expected_rows)
