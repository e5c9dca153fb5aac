"""Reference implementations of the page jobs, using a DOM tree built with `html.parser`."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256
from html.parser import HTMLParser
from itertools import takewhile
from statistics import fmean

from tests.support import load

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
AMOUNT_PATTERN = re.compile(r"[0-9][0-9\s]+")


@dataclass(eq=False)
class Node:
    tag: str | None
    parent: "Node | None" = None
    attributes: dict = field(default_factory=dict)
    text: str = ""
    visible: bool = False
    children: list = field(default_factory=list)

    def descendants(self):
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]

    def label(self):
        return "".join(
            node.text.strip() for node in self.descendants() if node.visible
        )[:200]

    def is_a(self, tags, class_keywords):
        return self.tag in tags and any(
            word in (self.attributes.get("class") or "").lower()
            for word in class_keywords
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document")

    def add(self, tag, **fields):
        self.current.children.append(Node(tag, self.current, **fields))
        return self.current.children[-1]

    def handle_starttag(self, tag, attrs):
        node = self.add(tag, attributes=dict(attrs))
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.add(tag, attributes=dict(attrs))

    def handle_endtag(self, tag):
        self.add("end of text")
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        if self.current.children and self.current.children[-1].tag is None:
            self.current.children[-1].text += data
        else:
            self.add(
                None, text=data, visible=self.current.tag not in ("script", "style")
            )

    def handle_comment(self, data):
        self.add("a comment", text=data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def parse_amount(text):
    digits = text.replace(" ", "").replace("\xa0", "").rstrip()
    if not digits.isdigit():
        return "unreadable", None
    return (
        ("accepted", int(digits))
        if int(digits) in range(15_000, 200_001)
        else ("out_of_range", None)
    )


def find_salary_mentions(root):
    nodes = [
        node
        for node in root.descendants()
        if re.search(r"[0-9][0-9]\s*(kč|czk)", node.text.lower())
    ]
    return [
        (node, *parse_amount(AMOUNT_PATTERN.search(node.text).group()))
        for node in nodes
    ]


def salaries(root):
    return [(node, salary) for node, _, salary in find_salary_mentions(root) if salary]


def page_offers(html, profile):
    """Return the extraction method used and the page's offers as (salary, title) pairs."""
    root = parse_html(html)
    if profile == "link":

        def find_sibling_title(text_node):
            links = [node for node in text_node.parent.children if node.tag == "a"]
            titles = [
                link.label()
                for link in links
                if "/nabidka/" in (link.attributes.get("href") or "")
            ]
            return next(filter(None, reversed(titles)), None)

        return "link", [
            (salary, find_sibling_title(node)) for node, salary in salaries(root)
        ]
    class_keywords = ["offer", "job", "listing"] + ["search"] * (profile == "card")
    cards = [
        node
        for node in root.descendants()
        if node.is_a({"article", "div"}, class_keywords)
    ]
    if not cards:
        return "fallback", [(salary, None) for _, salary in salaries(root)]

    def find_card_title(card):
        titles = (
            node
            for node in card.descendants()
            if node.is_a({"h2", "h3", "a"}, ["title", "name", "position"])
        )
        return next((node.label() or None for node in titles), None)

    return "card", [
        (matches[0][1], find_card_title(card))
        for card in cards
        if (matches := salaries(card))
    ]


def load_extracted_pages(data_dir):
    portals = {portal.source: portal for portal in load(data_dir, "portals")}
    region_names = {
        row.region_slug: row.region for row in load(data_dir, "region_names")
    }
    pages = [page for page in load(data_dir, "listing_pages") if page.source in portals]
    for page in pages:
        page.portal = portals[page.source]
        page.method, page.offers = page_offers(page.html, page.portal.profile)
        page.region = (
            "Neznamy"
            if page.portal.profile == "generic"
            else region_names.get(page.region_slug, "Neznamy")
        )
    return pages


def load_crawls(data_dir):
    """Yield (key, latest pages by page number, pages retained before the cutoff, page limit) for each crawl."""
    latest_pages = defaultdict(dict)
    for page in sorted(load_extracted_pages(data_dir), key=lambda page: page.page_id):
        latest_pages[page.run_id, page.source, page.region_slug][page.page] = page
    for key, pages in latest_pages.items():
        max_pages = next(iter(pages.values())).portal.max_pages
        retained = []
        while (
            len(retained) < max_pages
            and len(retained) + 1 in pages
            and pages[len(retained) + 1].offers
        ):
            retained.append(pages[len(retained) + 1])
        yield key, pages, retained, max_pages


def page_scan(data_dir):
    return [
        (
            page.page_id,
            page.run_id,
            page.source,
            page.region_slug,
            page.page,
            len(data),
            sha256(data).hexdigest(),
        )
        for page in load(data_dir, "listing_pages")
        if (data := (page.html or "").encode())
    ]


def parse_salaries(data_dir):
    return [
        (page.page_id, position, outcome, salary)
        for page in load(data_dir, "listing_pages")
        for position, (_, outcome, salary) in enumerate(
            find_salary_mentions(parse_html(page.html)), 1
        )
    ]


def salary_range_bias(data_dir):
    ranges_by_source = defaultdict(list)
    for page in load(data_dir, "listing_pages"):
        for node, lower in salaries(parse_html(page.html)):
            suffix = node.text[AMOUNT_PATTERN.search(node.text).end() :]
            upper_match = suffix.startswith(("-", "–")) and AMOUNT_PATTERN.match(
                suffix[1:].lstrip()
            )
            upper = upper_match and parse_amount(upper_match.group())[1]
            ranges_by_source[page.source].append(
                (lower, upper if upper and upper >= lower else None)
            )
    rows = []
    for source, ranges in ranges_by_source.items():
        mean_lower = fmean(lower for lower, _ in ranges)
        mean_midpoint = fmean((lower + (upper or lower)) / 2 for lower, upper in ranges)
        rows.append(
            (
                source,
                len(ranges),
                sum(upper is not None for _, upper in ranges),
                mean_lower,
                mean_midpoint,
                mean_midpoint - mean_lower,
            )
        )
    return rows


def _filter_offers(data_dir, page_predicate):
    pages = filter(page_predicate, load_extracted_pages(data_dir))
    return [
        (page.page_id, position, *offer)
        for page in pages
        for position, offer in enumerate(page.offers, 1)
    ]


def extract_link_offers(data_dir):
    return _filter_offers(data_dir, lambda page: page.method == "link")


def extract_card_offers(data_dir):
    return _filter_offers(data_dir, lambda page: page.method == "card")


def extract_generic_offers(data_dir):
    return _filter_offers(
        data_dir,
        lambda page: page.method == "card" and page.portal.profile == "generic",
    )


def extract_fallback_offers(data_dir):
    return _filter_offers(data_dir, lambda page: page.method == "fallback")


def ingest_offers(data_dir):
    return [
        (
            page.page_id,
            position,
            page.run_id,
            page.region,
            *offer,
            page.source,
            page.page,
        )
        for _, _, retained, _ in load_crawls(data_dir)
        for page in retained
        for position, offer in enumerate(page.offers, 1)
    ]


def apply_deliveries(data_dir):
    latest_pages = defaultdict(dict)
    published = defaultdict(set)
    changelog = []
    for new_page in sorted(
        load_extracted_pages(data_dir), key=lambda page: page.page_id
    ):
        crawl_key = new_page.run_id, new_page.source, new_page.region_slug
        latest_pages[crawl_key][new_page.page] = new_page
        ordered_pages = map(
            latest_pages[crawl_key].get, range(1, new_page.portal.max_pages + 1)
        )
        offers = {
            (
                page.page_id,
                position,
                page.run_id,
                page.region,
                *offer,
                page.source,
                page.page,
            )
            for page in takewhile(lambda page: page and page.offers, ordered_pages)
            for position, offer in enumerate(page.offers, 1)
        }
        for change, delta in (
            ("published", offers - published[crawl_key]),
            ("withdrawn", published[crawl_key] - offers),
        ):
            changelog += [
                (new_page.page_id, *offer[:2], change, *offer[2:]) for offer in delta
            ]
        published[crawl_key] = offers
    return changelog


def replace_offer_snapshots(data_dir):
    salaries_by_run = defaultdict(lambda: defaultdict(list))
    previous_snapshot = {}
    changelog = []
    for _, _, run_id, region, salary, _, source, _ in ingest_offers(data_dir):
        salaries_by_run[run_id][region, source].append(salary)
    for run_id, groups in sorted(salaries_by_run.items()):
        rounding = Decimal("0.01"), ROUND_HALF_UP
        snapshot = {
            key: (
                len(amounts),
                (Decimal(sum(amounts)) / len(amounts)).quantize(*rounding),
            )
            for key, amounts in groups.items()
        }
        for key in previous_snapshot.keys() | snapshot.keys():
            if (old := previous_snapshot.get(key)) != (new := snapshot.get(key)):
                change = "updated" if old and new else "inserted" if new else "deleted"
                changelog.append(
                    (
                        run_id,
                        *key,
                        change,
                        *(old or (None, None)),
                        *(new or (None, None)),
                    )
                )
        previous_snapshot = snapshot
    return changelog


def pagination_cutoff(data_dir):
    rows = []
    for key, pages, retained, max_pages in load_crawls(data_dir):
        next_page = pages.get(len(retained) + 1)
        reason = (
            "cap"
            if len(retained) == max_pages
            else (
                "missing"
                if not next_page
                else "failed" if next_page.html is None else "empty"
            )
        )
        retained_offers, total_offers = (
            sum(len(page.offers) for page in group)
            for group in (retained, pages.values())
        )
        rows.append(
            (
                *key,
                len(pages),
                len(retained),
                retained_offers,
                total_offers - retained_offers,
                reason,
            )
        )
    return rows


def crawl_yield(data_dir):
    weekly_counts = defaultdict(list)
    for page in load_extracted_pages(data_dir):
        week_start = page.fetched_at.date() - timedelta(days=page.fetched_at.weekday())
        weekly_counts[page.source, week_start].append(
            (
                1,
                page.html is None,
                page.status not in (None, 200),
                page.html is not None and not page.offers,
                len(page.offers),
                sum(title is not None for _, title in page.offers),
                len(page.offers) * (page.method == "fallback"),
                sum(
                    salary is None
                    for _, _, salary in find_salary_mentions(parse_html(page.html))
                ),
            )
        )
    return [(*key, *map(sum, zip(*counts))) for key, counts in weekly_counts.items()]


def stream_page_offers(data_dir):
    return [
        (
            page.page_id,
            position,
            page.region,
            *offer,
            page.source,
            page.page,
            page.fetched_at,
        )
        for page in load_extracted_pages(data_dir)
        for position, offer in enumerate(page.offers, 1)
    ]


def stream_crawl_progress(data_dir):
    rows = []
    for key, _, retained, _ in load_crawls(data_dir):
        amounts = [salary for page in retained for salary, _ in page.offers]
        rows.append(
            (*key, len(retained), len(amounts), fmean(amounts) if amounts else None)
        )
    return rows
