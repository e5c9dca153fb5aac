"""Test main text extraction against the source articles of each page. All sites and texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from html import escape, unescape

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_df, prose, read_table_rows
from tests.support import as_tuples, assert_same_rows
from wagelens.llm import queries
from wagelens.llm.page_tree import Page
from wagelens.llm.site_templates import extract_main_text, detect_site_templates

PAGES_SCHEMA = "page_id long, url string, html string"

# These layouts have no semantic tags or class names, so boilerplate is detectable only by repetition across pages.
NON_SEMANTIC_LAYOUTS = {
    "boxes": """<div class=q1><div class=k>{fixed}</div><div class=z>{advert}</div></div>
        <div class=w><div class="t post-{number}"><h1>{title}</h1>{paragraphs}</div><div class=r>{comments}</div></div>
        <div class=e><p>{long_fixed}</p></div>""",
    "flat": "<div class=a>{advert}</div><h1>{title}</h1>{paragraphs}<div class=b>{comments}</div><div>{fixed}</div>",
    "cells": """<table><tr><td class=l>{fixed}<td class=m><h1>{title}</h1>{paragraphs}<td class=n>{advert}
        <tr><td class=o>{comments}</table>""",
    "apart": """<div id=x><h1>The Site</h1>{fixed}</div><div id=y><h1>{title}</h1><div class=s>{advert}</div>
        <div class=c>{divs}</div></div><div id=z>{comments}</div>""",
    "inset": """<div class=c><h1>{title}</h1><div class=i><p>{fixed}</p></div>{paragraphs}<p>Tell your friends.</p>
        </div><div class=d>{advert}</div>""",
    "titled": """<title>{title} | S</title><div class=f>{advert}</div><div class=g>{title}</div>
        <div class="c3ad9 has-sidebar">{paragraphs}</div><div class=h>{comments}</div>""",
}
SEMANTIC_LAYOUT = """<html><head><title>{title}</title><style>p {{ color: red }}</style></head><body class=with-sidebar>
    <header><h1>The Site</h1><nav><a href=/>Home</a></nav></header><div id=cookieNotice>{fixed}</div>
    <form action=/><label>Find</label><input name=q></form><main><article class="post has-comments">
    <header><h1>{title}</h1></header><div class="ad-slot">{advert}</div>{paragraphs}<button>Like</button>
    <div><h3>More</h3><a href=/1>{fixed}</a></div><section id=comments>{comments}</section></article></main>
    <aside>{long_fixed}</aside><div>{advert}</div><footer>{fixed}</footer><script>show("<p>no</p>")</script>"""


def generate_site(host, layout, num_pages):
    """Return the page rows of a synthetic site and the expected main text by URL."""
    rng, rows, texts = random.Random(host), [], {}
    for page_id in range(num_pages):
        title, *body = [
            prose(rng.random(), length)
            for length in [4, *rng.choices([5, 60, 90], k=rng.randint(2, 5))]
        ]
        comments = [
            f"<div class=u><p>{prose(rng.random(), 25)}</p></div>"
            for _ in range(rng.randint(1, 6))
        ]
        html = layout.format(
            number=page_id,
            title=title,
            paragraphs="".join(f"<p>{text}" for text in body) + "</p>",
            divs="".join(f"<div class=p>{text}</div>" for text in body),
            comments="".join(comments),
            advert=prose(rng.random(), 12),
            fixed=prose(host, 9),
            long_fixed=prose(host, 400),
        )
        rows.append((page_id, f"https://{host}.test/{page_id}", html))
        texts[rows[-1][1]] = "\n".join([title, *body])
    return rows, texts


def extract_text_by_url(spark, rows, *templates, **options):
    return dict(
        as_tuples(
            extract_main_text(
                create_df(spark, rows, PAGES_SCHEMA), *templates, **options
            ).select("url", "text")
        )
    )


@pytest.fixture(scope="module")
def untelling_sites():
    sites = [
        generate_site(host, layout, 12) for host, layout in NON_SEMANTIC_LAYOUTS.items()
    ]
    return [row for rows, _ in sites for row in rows], {
        url: text for _, texts in sites for url, text in texts.items()
    }


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_extracts_article_text_from_sample_pages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for page_id, url, html in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub(
                "<b>|<br>", "", html.partition("<article>")[2].partition("</art")[0]
            ),
        )
        text = "\n".join(
            filter(None, [" ".join(unescape(block).split()) for block in blocks])
        )
        expected.append((page_id, url, text, len(text)))
    rows = as_tuples(queries.main_texts(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    if folder == "large_dir":
        assert all(
            template_chars > 0 and markup_chars == 0
            for *_, template_chars, markup_chars in rows
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_boilerplate_without_semantic_markup(
    spark, like_a_cluster, untelling_sites, broadcast_bytes
):
    rows, expected = untelling_sites
    assert extract_text_by_url(spark, rows, broadcast_bytes=broadcast_bytes) == expected


def test_single_page_requires_templates_from_previous_crawl(spark, untelling_sites):
    rows, expected = untelling_sites
    new_rows = [row for row in rows if row[0] == 0]
    previous_df = create_df(spark, [row for row in rows if row[0]], PAGES_SCHEMA)
    for url, text in extract_text_by_url(spark, new_rows).items():
        assert set(text.split("\n")) > set(expected[url].split("\n"))
    assert extract_text_by_url(spark, new_rows, detect_site_templates(previous_df)) == {
        url: expected[url] for _, url, _ in new_rows
    }


def test_recurring_subtrees_match_brute_force_counts(spark, untelling_sites):
    counts = defaultdict(Counter)
    for _, url, html in untelling_sites[0]:
        non_empty = [
            element for element in Page(html).elements if element.end > element.start
        ]
        counts[url.split("/")[2]].update(
            {key for element in non_empty for key in (element.layout, element.wording)}
        )
    expected = [
        (host, key, n / 12)
        for host, page_counts in counts.items()
        for key, n in page_counts.items()
        if n >= 6
    ]
    templates = detect_site_templates(
        create_df(spark, untelling_sites[0], PAGES_SCHEMA), min_share=0.5
    )
    assert_same_rows(
        templates.selectExpr("host", "inline(subtrees)").drop("text", "new_text"),
        expected,
    )


def test_semantic_markup_is_sufficient_for_any_site_size(spark):
    sites = [
        generate_site(f"of{num_pages}", SEMANTIC_LAYOUT, num_pages)
        for num_pages in (1, 2, 3, 20)
    ]
    actual = extract_text_by_url(spark, [row for rows, _ in sites for row in rows])
    assert actual == {url: text for _, texts in sites for url, text in texts.items()}


def test_removes_rotating_inline_ads_and_preserves_captions(spark):
    html = (
        "<article><p>{}<div class=x>{advert}</div><div class=y>{}</div><p>{}</article>"
    )
    texts = {
        f"http://a.test/{page_id}": [prose(f"{page_id} {part}", 20) for part in "abc"]
        for page_id in range(60)
    }
    rows = [
        (n, url, html.format(*text, advert=prose(n % 20, 9)))
        for n, (url, text) in enumerate(texts.items())
    ]
    assert extract_text_by_url(spark, rows) == {
        url: "\n".join(text) for url, text in texts.items()
    }


def test_preserves_duplicates_near_duplicates_and_shared_passages(spark):
    shared_blocks = [prose(i, 30) for i in range(4)]
    articles = {
        "mirror": [shared_blocks] * 5,
        "versions": [[*shared_blocks, prose(i, 8)] for i in range(5)],
        "third": [
            (
                shared_blocks
                if i % 3 == 0
                else [prose(f"{i} {part}", 30) for part in "abc"]
            )
            for i in range(12)
        ],
        "passage": [
            [prose(f"{i} {part}", 30) for part in "abc"] + shared_blocks[: i % 2]
            for i in range(12)
        ],
    }
    texts = {
        f"http://{host}.test/{n}": blocks
        for host, pages in articles.items()
        for n, blocks in enumerate(pages)
    }
    rows = [
        (1, url, f"<div class=a>Hi</div><div class=b><p>{'<p>'.join(text)}</div>")
        for url, text in texts.items()
    ]
    assert extract_text_by_url(spark, rows) == {
        url: "\n".join(blocks) for url, blocks in texts.items()
    }


def test_handles_block_elements_entities_and_malformed_html(spark):
    cases = {
        "<p>a <b>bo</b>ld\n\t move<br>on<p> two &amp;lt; &#x1F600;&nbsp;x &am": "a bold move on\ntwo &lt; 😀 x &am",
        "<div>one<br> <br>two<hr>three</div>": "one\ntwo\nthree",
        "<ARTICLE><UL><LI>a<LI>b</UL><table><tr><td>c<td>d</table></article>stray<p>x": "a\nb\nc\nd",
        '<p title="a>b">1 < 2<!-- <p>no --></i></div> > 0<a href="cut': "1 < 2 > 0",
        "<nav><a href=/>Home</a><article><h1>Open</h1><p><a href=/>Just a link</a></article>": "Open\nJust a link",
        "<p>seen<svg><text>no</text></svg><p hidden>no<p style='display: none'>no<script>no": "seen",
        "<form><button>Go</form><p>a<span hidden>b<span>c</span>d</span>e<noscript><p>f</p>g</noscript>": "ae",
        "<nav>Home</nav><article></article><footer>Bye</footer>": "",
        f"<p>&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\ufffd",
        "<div>x" * 30_000: "\n".join("x" * 30_000),
    }
    actual = extract_text_by_url(
        spark, [(page_id, str(page_id), html) for page_id, html in enumerate(cases)]
    )
    assert [actual[str(page_id)] for page_id in range(len(cases))] == list(
        cases.values()
    )


def test_handles_edge_cases_duplicate_rows_and_empty_input(spark):
    rows = [
        (i, f"http://a.test/{i}", text and escape(text))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, "no id"), (99, "no host", "twice"), (99, "no host", "twice")]
    expected = [
        (page_id, url, " ".join(unescape(html or "").split()))
        for page_id, url, html in rows
    ]
    assert_same_rows(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "url", "text"
        ),
        expected,
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()
