"""Tests for offer extraction on hand-written pages and crawls. All markup, valid or malformed, is synthetic."""

import time
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import MARKUP, PORTALS, REGION_NAMES
from tests.brute_force.pages import page_offers
from tests.support import assert_same_rows
from wagelens.frames import create_literal_df
from wagelens.operators.extraction import (
    DEFAULT_RULES,
    ExtractionRules,
    extract_pages,
    with_portal,
)
from wagelens.plans import pages
from wagelens.sources import markup
from wagelens.sources.page_archive import read_archive, write_archive
from wagelens.sources.tables import SCHEMAS

LINK = '<a href="/nabidka/1">Cook</a>'
NESTED_CARDS = '<div class="search"><div class="job"><p>32 000 Kč</p></div></div>'
CASES = [
    ("link.test", f"<li>{LINK} 30 000 Kč</li>", [(30_000, "Cook")]),
    ("link.test", f"<li>{LINK}<span>30 000 Kč</span></li>", [(30_000, None)]),
    (
        "link.test",
        f'<li>{LINK} 30 000 Kč <a href="/nabidka/2">Last</a><a href="/nabidka/3"></a>',
        [(30_000, "Last")],
    ),
    (
        "link.test",
        f"<li>{LINK}<br><span/></font>30 000 Kč<!--31 000 Kč-->",
        [(30_000, "Cook"), (31_000, "Cook")],
    ),
    (
        "link.test",
        f"<li>{LINK}<script>30 000 Kč</SCRIPT ><!--31&nbsp;000 Kč-->",
        [(30_000, None)],
    ),
    ("link.test", "<p><b>30 000</b> Kč</p>", []),
    ("link.test", "<p>30 000 Kč<script>31 000 Kč", [(30_000, None), (31_000, None)]),
    ("link.test", '<p>30 000 Kč<p data-pay="31 000 Kč', [(30_000, None)]),
    (
        "card.test",
        "<div class=job><h2 class=title>Cook</h2><p>150 Kč<p>32 000 Kč<p>50 000 Kč</div>",
        [(32_000, "Cook")],
    ),
    (
        "card.test",
        "<div class=job><h2 class=title> </h2><a class=name>Firm</a>32 000 Kč</div>",
        [(32_000, None)],
    ),
    ("card.test", NESTED_CARDS, [(32_000, None), (32_000, None)]),
    ("any.test", NESTED_CARDS, [(32_000, None)]),
    (
        "card.test",
        "<!-- <div class=job> --><p>32 000 Kč</p><p>41 000 CZK</p>",
        [(32_000, None), (41_000, None)],
    ),
    ("card.test", '<div class="job">Cook</div><p>32 000 Kč</p>', []),
    ("card.test", None, []),
]


def page(page_id, page_number, html, source="link.test", slug="north"):
    return page_id, 1, source, slug, page_number, datetime(2025, 1, 1), 200, html


def run_extraction(spark, page_rows, rules=DEFAULT_RULES):
    portals_df = create_literal_df(spark, PORTALS, SCHEMAS["portals"])
    return extract_pages(
        with_portal(
            create_literal_df(spark, page_rows, SCHEMAS["listing_pages"]), portals_df
        ),
        rules,
    )


def extract_offers_from_html(spark, source, html):
    return list(
        map(tuple, run_extraction(spark, [page(1, 1, html, source)]).first().offers)
    )


@pytest.mark.parametrize(("source", "html", "expected"), CASES)
def test_extracts_offers_from_page(spark, source, html, expected):
    assert extract_offers_from_html(spark, source, html) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP), max_size=30).map("".join),
        min_size=30,
        max_size=30,
    )
)
def test_extraction_matches_dom_reference_on_generated_markup(spark, documents):
    cases = [
        (source, profile, html) for source, profile, _ in PORTALS for html in documents
    ]
    page_rows = [
        page(page_id, 1, html, source)
        for page_id, (source, _, html) in enumerate(cases)
    ]
    for row in run_extraction(spark, page_rows).collect():
        _, profile, html = cases[row.page_id]
        assert (row.method, list(map(tuple, row.offers))) == page_offers(
            html, profile
        ), html


@pytest.mark.parametrize("source", ["link.test", "card.test"])
def test_large_page_is_not_truncated(spark, source):
    adverts = [(20_000 + number, f"Job {number}") for number in range(5_000)]
    cards = [
        f'<div class=job><a class=title href="/nabidka/">{title}</a>{pay} Kč</div>'
        for pay, title in adverts
    ]
    assert extract_offers_from_html(spark, source, "".join(cards)) == adverts


@pytest.mark.parametrize("source", ["link.test", "card.test"])
def test_unclosed_cards_and_unmatched_end_tags_parse_in_linear_time(spark, source):
    adverts = [(20_000 + number, f"Job {number}") for number in range(64_000)]
    cards = [
        f'<div class=job><a class=title href="/nabidka/">{title}</a>{pay} Kč</font>'
        for pay, title in adverts
    ]
    start_time = time.monotonic()
    assert extract_offers_from_html(spark, source, "".join(cards)) == adverts
    assert time.monotonic() - start_time < 40


def test_decodes_numeric_character_references_of_any_length(spark, tables):
    zero_padded_ref, out_of_range_ref = (
        "&#" + "0" * 5_000 + "51;",
        "&#" + "1" * 5_000 + ";",
    )
    html = f'<li><a class="{out_of_range_ref}" href="/nabidka/">A{out_of_range_ref}</a>{zero_padded_ref}0 000 Kč</li>'
    assert extract_offers_from_html(spark, "link.test", html) == [
        (30_000, "A\N{REPLACEMENT CHARACTER}")
    ]
    mentions_df = pages.parse_salaries(spark, tables(listing_pages=[page(1, 1, html)]))
    assert_same_rows(mentions_df, [(1, 1, "accepted", 30_000)])


def test_decoding_error_is_isolated_to_its_page(spark, monkeypatch):
    monkeypatch.setattr(
        markup, "_unescape", lambda text: text if "&" not in text else 1 / 0
    )
    result = run_extraction(
        spark, [page(1, 1, "<p>30 000 Kč &amp; more"), page(2, 1, "<p>30 000 Kč")]
    )
    expected = [
        (1, 0, True, "ZeroDivisionError: division by zero"),
        (2, 1, False, None),
    ]
    assert_same_rows(
        result.selectExpr("page_id", "size(offers)", "failed", "error"), expected
    )


def test_custom_extraction_rules_support_other_portals(spark):
    rules = ExtractionRules(
        card_tags=("li",),
        card_classes={"card": "ad"},
        currencies=("€", "$"),
        min_salary=500,
    )
    html = "<li class=ad><h2 class=title>Cook</h2><i>32 000 Kč</i><i>1 200 €</i></li><div class=job>1 300 $</div>"
    assert run_extraction(
        spark, [page(1, 1, html, "card.test")], rules
    ).first().offers == [(1_200, "Cook")]


def test_pagination_stops_before_first_page_without_offers(spark, tables):
    offer_html = "<p>30 000 Kč</p>"
    page_rows = [
        *[page(1, 1, offer_html * 2), page(2, 2, offer_html), page(3, 3, "")],
        *[page(4, 2, offer_html, slug="east")],
        *[page(5, 1, offer_html, slug=None), page(6, 1, None, slug=None)],
        *[page(6 + number, number, offer_html, "any.test") for number in (1, 2, 3)],
    ]
    data_dir = tables(
        listing_pages=page_rows, portals=PORTALS, region_names=REGION_NAMES
    )
    expected = [
        (1, "link.test", "north", 3, 2, 3, 0, "empty"),
        (1, "link.test", "east", 1, 0, 0, 1, "missing"),
        (1, "link.test", None, 1, 0, 0, 0, "failed"),
        (1, "any.test", "north", 3, 2, 2, 1, "cap"),
    ]
    assert_same_rows(pages.pagination_cutoff(spark, data_dir), expected)
    region_counts_df = pages.crawled_offers(spark, data_dir).groupBy("region").count()
    assert_same_rows(region_counts_df, [("North", 3), ("Neznamy", 2)])


def test_archive_round_trip_preserves_special_names_and_exact_content(spark, tmp_path):
    names = [
        "a b+c",
        "100%25",
        "../up",
        "_hidden",
        ".dot",
        "a=b,c",
        "{x}[y]*?",
        "Žluť:",
        "",
        "no_region",
    ]
    page_rows = [
        page(-i, i, f"\N{BYTE ORDER MARK} {name}\r\n\n", name, name)
        for i, name in enumerate(names)
    ]
    pages_df = create_literal_df(
        spark, [*page_rows, page(99, 1, "x", slug=None)], SCHEMAS["listing_pages"]
    )
    root = str(tmp_path / "my archive")
    for _ in range(2):
        write_archive(pages_df, root)
    archive_df = read_archive(spark, root)
    assert_same_rows(archive_df, pages_df.drop("fetched_at", "status"))
    assert archive_df.inputFiles() == []
    assert read_archive(spark, f"{root}/2025-01/source=link.test").count() == 1
