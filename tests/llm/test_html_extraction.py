import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexframe.llm import queries
from indexframe.llm.html_extraction import extract_main_text
from indexframe.llm.page_trees import parse_page
from indexframe.llm.wrappers import Wrapper
from tests.helpers import make_df, rows, read_stored_rows
from tests.llm.samples import random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <td> <nav> <article> <script> <!-- <![ < & &#0; é word"

PAGE_TEMPLATES = {
    "unnamed boxes": """<div>Gazette of Nowhere</div><div><div><p>{teaser}</p></div>
        <div><h1>{title}</h1><div>{body}</div><p>Pass this story on to a friend.</p></div></div>
        <div>Printed on recycled electrons</div>""",
    "named boxes": """<div class="page with-sidebar"><div id="cookieNotice">{teaser}</div>
        <main><h1>{title}</h1>{body}<div class="ad-slot">{teaser}</div>
        <section class="comments"><article><p>{rant}</p></article></section></main>
        <form><p>Sign up {teaser}</p></form></div>""",
    "tables": """<table><tr><td><a href=/>Home</a> {teaser}<td><h2>{title}</h2>{body}</table>
        <center>Best viewed with eyes</center>""",
    "article": """<header><h1>Gazette</h1></header><article><header><h1>{title}</h1></header>{body}
        <ul><li><a href=/1>{teaser}</a></ul><footer>{teaser}</footer></article>
        <aside>{rant}</aside>""",
}


def extract_contents(*pages):
    trees = [parse_page(page) for page in pages]
    wrapper = Wrapper(trees)
    return [wrapper.content(tree) for tree in trees]


def make_article(seed):
    return [
        random_text(seed, 5),
        *(random_text(f"{seed} {i}") for i in range(2 + seed % 3)),
    ]


def render_page(layout, seed):
    title, *paragraphs = make_article(seed)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
    boilerplate = {
        "teaser": random_text(-seed - 1, 6),
        "rant": random_text(-seed - 99, 900),
    }
    return PAGE_TEMPLATES[layout].format(title=title, body=body, **boilerplate)


def test_query_extracts_articles_from_stored_pages(spark, data_root):
    def extract_article(page):
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    corpus_dir = str(data_root / "sf0.01")
    expected = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in read_stored_rows(corpus_dir, "pages")
    ]
    assert rows(queries.extract_page_texts(spark, corpus_dir)) == sorted(
        (*e, len(e[2])) for e in expected
    )


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_removes_boilerplate_and_keeps_article(layout):
    assert extract_contents(*(render_page(layout, n) for n in range(6))) == [
        make_article(n) for n in range(6)
    ]


def test_handles_multiple_layouts_per_host():
    pages = [render_page(layout, n) for n, layout in enumerate([*PAGE_TEMPLATES] * 5)]
    assert extract_contents(*pages) == [make_article(n) for n in range(20)]


def test_exact_and_near_duplicates_are_not_treated_as_boilerplate():
    assert extract_contents(*[render_page("article", 1)] * 6) == [make_article(1)] * 6
    versions = [
        f"<article><p>{random_text(1)}<p>Version {n}</article>" for n in range(6)
    ]
    assert extract_contents(*versions) == [
        [random_text(1), f"Version {n}"] for n in range(6)
    ]


def test_html_parsing_matches_browser_behavior():
    page = """<title>No</title><style>p{}</style><![odd]><article><h1>Salt &amp;\n pepper</h2>
        <p>one<b>two</b><script>"</p>"</script> three<br>four<!-- no --><p hidden>no
        <p>&#x263A; &lt;p&gt;
        <ul><li>a<li>b <span class=ad>no</span></ul>cut o"""
    assert extract_contents(page) == [
        ["Salt & pepper", "onetwo three four", "☺ <p>", "a", "b", "cut o"]
    ]


def test_preserves_text_in_deep_and_wide_dom_trees():
    assert extract_contents("<div>" * 5000 + "deep") == [["deep"]]
    wide_pages = [
        "".join(f"<h2>{n} {i}</h2><p>{i} of {n}" for i in range(30_000))
        for n in range(2)
    ]
    assert [len(blocks) for blocks in extract_contents(*wide_pages)] == [60_000, 60_000]


@pytest.mark.parametrize(
    "edges", [[""] * 6, [f"<nav id={name}></nav>" for name in "abcdef"]]
)
def test_removes_unnamed_header_and_footer_from_long_flat_pages(edges):
    articles = [
        [random_text(f"{n} {i}", 4) for i in range(240 + 2 * n)] for n in range(6)
    ]
    bodies = [
        ("<h2>{}</h2><p>{}</p>" * (len(blocks) // 2)).format(*blocks)
        for blocks in articles
    ]
    pages = [
        f"{nav}<div>Gazette</div>{body}{'<div>Printed today</div>' * (n % 2)}{nav}"
        for n, (nav, body) in enumerate(zip(edges, bodies))
    ]
    assert extract_contents(*reversed(pages)) == articles[::-1]


def test_slots_from_later_pages_are_inserted_in_document_order():
    partial_page = "<h2>a</h2><h5>b</h5>"
    full_page = "".join(f"<h{n}>c</h{n}>" for n in range(1, 7))
    trees = [parse_page(page) for page in (partial_page, full_page, full_page)]
    slots = Wrapper(trees).slot_of[trees[0]].children
    assert [slot.label for slot in slots] == [(f"h{n}",) for n in range(1, 7)]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS.split())), min_size=1, max_size=4)
)
def test_handles_malformed_html(pages):
    assert all(all(blocks) for blocks in extract_contents(*map("".join, pages)))


def test_splits_large_host_without_dropping_pages(spark):
    input_rows = [
        (n, f"https://Big.test:80/{n}", render_page("unnamed boxes", n))
        for n in range(120)
    ]
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, input_rows), cohort_pages=30
    )
    assert rows(result_df, "page_id", "text") == [
        (n, "\n\n".join(make_article(n))) for n in range(120)
    ]


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    layouts = ["unnamed boxes"] * 6 + ["article"] * 600
    input_rows = [
        (n, f"//big.test/{n}", render_page(layout, n))
        for n, layout in enumerate(layouts)
    ]
    result_df = extract_main_text(make_df(spark, PAGES_SCHEMA, input_rows))
    assert rows(result_df, "page_id", "text") == [
        (n, "\n\n".join(make_article(n))) for n in range(606)
    ]


def test_minimum_cohort_size_matches_single_wrapper_per_host(spark):
    pages_by_host = {
        "//mixed.test": [
            render_page(layout, n) for n, layout in enumerate([*PAGE_TEMPLATES] * 5)
        ],
        "//varied.test": [
            render_page("unnamed boxes", n) + f"<nav id={'x' * n}>" for n in range(6)
        ],
        "//copies.test": [render_page("tables", 1)] * 6,
        "//versions.test": [
            f"<article><p>{random_text(1)}<p>Version {n}</article>" for n in range(6)
        ],
    }
    input_rows = [
        (n, url, page)
        for url, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    assert rows(
        extract_main_text(make_df(spark, PAGES_SCHEMA, input_rows), cohort_pages=2)
    ) == sorted(
        (n, url, "\n\n".join(blocks))
        for url, pages in pages_by_host.items()
        for n, blocks in enumerate(extract_contents(*pages))
    )


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark):
    input_rows = [(1, None, None), (2, "junk", ""), *[(None, "//a.test", "<p>hi")] * 2]
    pages_df = make_df(spark, PAGES_SCHEMA, input_rows).selectExpr(
        "*", "0 AS host", "0 AS text", "0 AS id"
    )
    expected = [*[(None, "//a.test", "hi")] * 2, (1, None, ""), (2, "junk", "")]
    assert rows(extract_main_text(pages_df)) == expected
    assert rows(extract_main_text(make_df(spark, PAGES_SCHEMA, []))) == []
