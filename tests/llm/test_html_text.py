import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mendwood.llm import jobs
from mendwood.llm.html_text import (
    LineBlockSettings,
    find_dense_ranges,
    extract_main_text,
    extract_page_text,
)
from mendwood.local import create_local_dataframe
from tests.helpers import explain_plan, sorted_rows
from tests.llm.corpus import make_prose

# All pages in this module, including their comments and notices, are synthetic test data.
FIRST, SECOND, OTHER = (make_prose(seed, 36) for seed in range(3))
MENU_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))


def test_dense_ranges_span_from_density_rise_to_drop():
    lengths = [30, 0, 0, 0, 10, 200, 0, 0, 5, 0, 0, 0, 40, 0, 0, 0, 70, 70]
    assert list(find_dense_ranges(lengths, LineBlockSettings())) == [
        slice(4, 9),
        slice(16, 18),
    ]
    assert list(find_dense_ranges([3, 0, 0, 0, 9], LineBlockSettings())) == [
        slice(4, 5)
    ]


def test_text_density_identifies_body_among_unlabelled_divs():
    body = f"<h2>Title</h2><p>{FIRST}<p>Yes.<p>{SECOND}"
    page = f"<div>Site name</div><div><ul>{MENU_HTML}</ul></div><div>{body}</div><div>© Us</div>"
    assert extract_page_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}"


def test_removes_boilerplate_even_when_longer_than_article():
    page = f"""<title>{OTHER}</title><script>if (a < b) w("</p>{OTHER}")</script><style>p{{}}</style>
        <body class="sidebar"><header>{OTHER}</header><div id="cookie-notice">{OTHER}</div><div class="has-sidebar">
        <article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad top"><div>{OTHER}</div>{OTHER}</div>
        <p hidden>{OTHER}<p><a href="/x?a>b">Only a link</a></p><!-- {OTHER} --><form>{OTHER}</form><p>End.</article>
        <section class="comments"><article>{OTHER * 9}</article></section><aside>{OTHER}</aside></div><footer>{OTHER}"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nOnly a link\nEnd."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>a &amp;lt; &#233;&#x41; <B>b</b>c\n\t d&nbsp;e</P>", "a &lt; éA bc d e"),
        ("<p>1 < 2 &lt;p&gt;<br>next", "1 < 2 <p>\nnext"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
        ("<p>cut off <a href='/some", "cut off"),
        ("</div></p>plain", "plain"),
        (
            "<form>Search<main>Text<aside>Aside</aside></main></form><footer>Footer",
            "Text",
        ),
        ("<script>never closed", ""),
        (f"<ul>{MENU_HTML}</ul>", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f'<article><p>{FIRST}<div class="ad"><p>{OTHER}</p></div><p>{SECOND}</article>',
        f"<article><p><b>{FIRST}<aside><p>{OTHER}</aside><p>{SECOND}</article>",
        f'<article><p>{FIRST}<p class="notice">{OTHER}<blockquote>{SECOND}</blockquote></article>',
        f'<article><ul><li>{FIRST}<li class="promo"><b>{OTHER}<li>{SECOND}</ul></article>',
        f"<article><p>{FIRST}<template><p>{OTHER}</p></template><p>{SECOND}</article>",
    ],
    ids=["advert", "aside", "notice", "list item", "template"],
)
def test_omitted_end_tags_do_not_leak_boilerplate_or_drop_text(page):
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<main><header>{other}</header><article>{body}</article><div><p>{other}</div></main>",
        "<main><div>Home / News</div><div>{body}</div><div>Back to top</div></main>",
        "<article>{body}<section><article>{other}</article><article>{other}</article></section></article>",
        "<article>{body}</article><section><article><h3>Reader</h3>{other}</article></section>",
        '<div class="content-sidebar-wrap"><article>{body}</article><div class="sidebar">{other}</div></div>',
        '<form><div>Search</div><article class="post comments-open">{body}</article>{other}</form>',
        '<div>{body}</div><div id="commentList">{other}</div><div class="ad2">{other}</div>',
        '<div role="dialog">{other}</div><div>{body}</div><div aria-hidden="true">{other}</div>',
        "<div>{body}</div><div><h3>12 Comments</h3><div>{other}</div><div>{other}</div></div>",
        "<div><p>{other}</div><div>{body}</div>",
        "<div>{body}</div><div><article><h3><a href='/next'>Next</a></h3>Read on.</article></div>",
        "<div>{body}</div><aside><article><h1>Teaser</h1>{other}</article></aside>",
    ],
)
def test_extracts_same_body_across_layouts(layout):
    page = layout.format(
        body=f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>", other=OTHER
    )
    assert extract_page_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}"


@pytest.mark.parametrize(
    "box",
    [
        f"<ul>{MENU_HTML}</ul>",
        f"<div><h3>More stories</h3><ul>{MENU_HTML}</ul></div>",
        "<div><h3><a href='/next'>The next story</a></h3><p>Read on.</p></div>",
    ],
    ids=["link list", "headed link list", "teaser"],
)
@pytest.mark.parametrize("place", [0, 2, 3])
def test_removes_unlabelled_links_and_teasers_inside_article(box, place):
    parts = ["<h1>Title</h1>", f"<p>{FIRST}</p>", f"<p>{SECOND}</p>"]
    parts.insert(place, box)
    assert (
        extract_page_text(f"<article>{''.join(parts)}</article>")
        == f"Title\n{FIRST}\n{SECOND}"
    )


def test_preserves_short_article_blocks_across_gaps():
    page = f"""<article><header><h1><a href="/self">Title</a></h1></header><div>Lead.</div><div>{FIRST}</div>
        <section><h2><a href="#two">Two</a></h2><p>{SECOND}<p><a href="/source">Source</a></section>
        <section><h2>Responses</h2><table><tr><td>a<td>b</table></section><div>End.</div></article>"""
    assert (
        extract_page_text(page)
        == f"Title\nLead.\n{FIRST}\nTwo\n{SECOND}\nSource\nResponses\na b\nEnd."
    )


def test_preserves_headline_in_separate_div_from_body():
    page = f"<div><h1>Site</h1></div><div><ul>{MENU_HTML}</ul></div><div><h1>Title</h1></div><div><p>{FIRST}</div>"
    assert extract_page_text(page) == f"Title\n{FIRST}"


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = '<article><h2 id="related-work">Related work</h2><pre>x <span class="comment"># why</span></pre></article>'
    assert extract_page_text(page) == "Related work\nx # why"


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<li><b>",
        "<ul><li>",
        "<article>",
        "<b>",
        "<a href='",
        "<!--",
        "<",
        "</x>",
    ],
)
def test_parses_malformed_markup_in_linear_time(opening):
    assert extract_page_text(f"<p>{FIRST}</p>" + opening * 100_000).startswith(FIRST)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = make_prose(5, 200_000)
    rows = [
        (None, "<p>🙂"),
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "<p>" + long_text.replace("\n", "<p>")),
    ]
    pages = create_local_dataframe(
        spark, rows, "page_id long, html string"
    ).withColumns({"text": F.lit(1), "n_chars": F.lit("x")})
    expected = [
        (None, "🙂", 1),
        (1, "", 0),
        (2, "", 0),
        (3, "a", 1),
        (3, "a", 1),
        (4, long_text, len(long_text)),
    ]
    assert sorted_rows(extract_main_text(pages).drop("html")) == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_articles_without_shuffle(spark, sample_dir):
    def extract_expected_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    result = jobs.extract_page_text(spark, sample_dir)
    expected = sorted(
        (page["page_id"], extract_expected_text(page["html"])) for page in pages
    )
    assert sorted_rows(result.select("page_id", "text")) == expected
    assert (
        "Exchange" not in explain_plan(result)
        and explain_plan(result, "simple").count("extract(") == 1
    )
