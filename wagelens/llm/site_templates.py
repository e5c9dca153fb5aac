"""Main text extraction from web pages by removing boilerplate shared across a site.

Each element's subtree gets two hashes: a content hash (`wording`), which detects static menus and notices, and a layout
hash, which detects slots for dynamic ads and comments. Hashes are counted per host. As in a site style tree (Yi, Liu
and Li, KDD 2003), the slot whose text varies most across pages is the article, and other recurring subtrees are removed.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.frames import lookup_join
from wagelens.llm.batches import slice_text_batches
from wagelens.llm.corpus import null_to_empty
from wagelens.llm.page_tree import Element, Page
from wagelens.llm.skew import salted_lookup_join
from wagelens.session import materialize, register_pickle_by_value, spread

register_pickle_by_value(__name__)

# A paragraph inside the article counts as boilerplate if it appears on at least this fraction of the site's pages.
_SITE_WIDE_SHARE = 0.8
_LINK_SHARE = 2 / 3
# Score multiplier for a container inside an article element, applied again if it directly follows the headline.
_LANDMARK_WEIGHT = 4
_SUBTREE_BYTES = 48

_COUNT_COLUMNS = ["layout", "wording", "prose", "instances", "layout_pages"]
_SUBTREE_SCHEMA = pa.schema(
    {"host": pa.string()} | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)
_MAIN_TEXT_SCHEMA = pa.schema(
    dict(
        page_id=pa.int64(),
        url=pa.string(),
        text=pa.string(),
        template_chars=pa.int64(),
        markup_chars=pa.int64(),
    )
)


class SubtreeStats(NamedTuple):
    """Per-site statistics for a subtree, where `share` is the fraction of pages that contain it.

    Layouts also have `text`, the mean prose length in characters, and `new_text`, which counts duplicate content once.
    """

    share: float = 0.0
    text: float | None = None
    new_text: float | None = None


def detect_site_templates(
    pages_df: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return each `host` with the `subtrees` that appear on at least `min_pages` and `min_share` of its pages.

    Each subtree has a `hash` and the `SubtreeStats` fields. `min_share` bounds a host's list by its average page size,
    regardless of its page count. Only hashes are shuffled, after map-side aggregation.
    """
    host_pages_df = _with_host(pages_df).where(F.isnotnull("host"))
    content_counts_df = (
        spread(host_pages_df.select("host", "text"))
        .mapInArrow(_extract_subtrees, from_arrow_schema(_SUBTREE_SCHEMA))
        .groupBy("host", "layout", "wording")
        .agg(
            F.count("*").alias("pages"),
            F.max("prose").alias("prose"),
            *[F.sum(c).alias(c) for c in _COUNT_COLUMNS[3:]]
        )
    )
    stacked_hashes = F.expr(
        "stack(2, wording, pages, NULL, NULL, layout, layout_pages, prose, instances)"
    )
    sums = {
        "text": F.sum(F.col("prose") * F.col("instances")),
        "new_text": F.sum("prose"),
    }
    recurring_df = (
        content_counts_df.select(
            "host", stacked_hashes.alias("hash", "pages", "prose", "instances")
        )
        .where(F.isnotnull("prose") | (F.col("pages") >= min_pages))
        .groupBy("host", "hash")
        .agg(
            F.sum("pages").alias("pages"),
            *[(total / F.sum("instances")).alias(name) for name, total in sums.items()]
        )
        .where(F.col("pages") >= min_pages)
    )
    return (
        lookup_join(
            materialize(recurring_df),
            materialize(host_pages_df.groupBy("host").count()),
            "host",
        )
        .withColumn("share", F.col("pages") / F.col("count"))
        .where(F.col("share") >= min_share)
        .groupBy("host")
        .agg(F.collect_list(F.struct("hash", *SubtreeStats._fields)).alias("subtrees"))
    )


def extract_main_text(
    pages_df: DataFrame,
    templates: DataFrame | None = None,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`: the article's blocks in document order, one per line.

    `templates` are detected from `pages_df` by default; pass `detect_site_templates` output to reuse an earlier crawl's.
    `template_chars` counts the characters they remove. `markup_chars` counts those then removed by markup heuristics,
    which matter on sites with too few pages. Character references are decoded and whitespace is collapsed. Articles
    duplicated within a site and passages shared by many articles are kept.

    Templates are broadcast if they fit in `broadcast_bytes`; otherwise the pages are shuffled once, with salting to
    spread large sites across tasks. Pages are never truncated. Null HTML yields empty text, and a page without a host
    matches no site. Every row is processed, including duplicates and rows with a null id. If containers tie, the first
    is chosen as the article. Other columns are ignored, and empty input returns no rows.
    """
    templates = (
        materialize(detect_site_templates(pages_df))
        if templates is None
        else templates.select("host", "subtrees")
    )
    [size_bytes] = templates.agg(
        F.sum(F.octet_length("host") + (F.size("subtrees") + 1) * _SUBTREE_BYTES)
    ).first()
    if (size_bytes or 0) <= broadcast_bytes:
        joined_df = spread(_with_host(pages_df)).join(
            F.broadcast(templates), "host", "left"
        )
    else:
        joined_df = salted_lookup_join(_with_host(pages_df), templates, "host")
    return joined_df.mapInArrow(
        _extract_text_batches, from_arrow_schema(_MAIN_TEXT_SCHEMA)
    )


def _with_host(pages_df: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    return pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        host.alias("host"),
        null_to_empty("html").alias("text"),
    )


def _extract_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and distinct subtree with text. `layout_pages` is 1 for a layout's first row on a page."""
    for batch in slice_text_batches(batches):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
            text_elements = [
                element
                for element in Page(html).elements
                if element.end > element.start
            ]
            counts = Counter(element.wording for element in text_elements)
            seen_layouts = set()
            for content_hash, element in {
                element.wording: element for element in text_elements
            }.items():
                is_first = element.layout not in seen_layouts
                rows.append(
                    (
                        host,
                        element.layout,
                        content_hash,
                        element.prose,
                        counts[content_hash],
                        int(is_first),
                    )
                )
                seen_layouts.add(element.layout)
        if rows:
            yield pa.record_batch(list(zip(*rows)), _SUBTREE_SCHEMA)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        host_stats, results = {}, []
        for i, (host, html) in enumerate(
            zip(batch["host"].to_pylist(), batch["text"].to_pylist())
        ):
            if host not in host_stats:
                host_stats[host] = {
                    entry.pop("hash"): SubtreeStats(**entry)
                    for entry in batch["subtrees"][i].as_py() or []
                }
            results.append(_extract_page_text(Page(html), host_stats[host]))
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *zip(*results)], _MAIN_TEXT_SCHEMA
        )


def _extract_page_text(
    page: Page, site_stats: dict[int, SubtreeStats]
) -> tuple[str, int, int]:
    """Return a page's main text and the character counts removed by the site template and then by markup heuristics."""
    article = _ArticleBounds(page, site_stats)
    template_mask = _get_coverage_mask(page, article.template_subtrees())
    markup_mask = _get_coverage_mask(
        page, filter(article.is_marked_as_other, page.elements)
    )
    remaining_indices = [
        i for i, is_template in enumerate(template_mask) if not is_template
    ]
    blocks = [page.blocks[i] for i in remaining_indices if not markup_mask[i]]
    remaining_chars = sum(len(page.blocks[i]) for i in remaining_indices)
    return (
        "\n".join(blocks),
        page.chars(page.elements[0]) - remaining_chars,
        remaining_chars - sum(map(len, blocks)),
    )


class _ArticleBounds:
    """The location of a page's article: its main container (`_core`), prose span (`_body`) and outer span (`_frame`).

    The outer span runs from the headline to the end of the last container with the same layout as the main one.
    """

    def __init__(self, page: Page, site_stats: dict[int, SubtreeStats]):
        self._page, self._site = page, site_stats
        titles = sorted(
            filter(page.is_headline, page.elements),
            key=lambda title: (title.tag == "h1", title.start),
        )
        title_bounds = {bound for title in titles for bound in (title.start, title.end)}

        def score_container(container: Element) -> tuple[float, int]:
            new_text = site_stats.get(
                container.layout, SubtreeStats(new_text=container.prose)
            ).new_text
            num_landmarks = bool(container.article) + (container.first in title_bounds)
            return new_text * _LANDMARK_WEIGHT**num_landmarks, container.prose

        containers = [
            element for element in page.elements if element.prose
        ] or page.elements[:1]
        core = self._core = max(containers, key=score_container)
        self._is_tagged = bool(core.article) and core.article.tag == "article"
        if self._is_tagged:
            sections = [core.article]
            self._body = range(core.article.start, core.article.end)
        else:
            sections = [
                e
                for e in containers
                if e.layout == core.layout or (e.place == core.place and core.is_named)
            ]
            self._body = range(sections[0].first, sections[-1].last)
        self._kin = {core, *sections}
        article_titles = [
            title
            for title in titles
            if title.start < self._body.stop and not self._is_site_wide(title)
        ]
        self._headline = (
            range(article_titles[-1].start, article_titles[-1].end)
            if article_titles
            else self._body
        )
        self._frame = range(
            min(self._headline.start, sections[0].start), sections[-1].end
        )

    def template_subtrees(self) -> list[Element]:
        """Return subtrees outside the body with a recurring layout, and those inside it with recurring content."""
        outside_body, boxes, paragraphs = [], [], []
        for element in self._page.elements:
            if self._is_beside(element):
                outside_body += [element] * (element.layout in self._site)
            elif (
                self._is_part(element)
                and element.is_box
                and 2 * self._novelty(element) < self._novelty(self._core)
            ):
                boxes.append(element)
            elif self._is_part(element) and self._share(element) > self._share(
                self._core
            ):
                if element.is_box:
                    boxes.append(element)
                elif self._is_site_wide(element):
                    paragraphs.append(element)
        # If most paragraphs recur, the pages are near-duplicates of one article, so keep the paragraphs.
        is_near_duplicate = 2 * sum(_get_coverage_mask(self._page, paragraphs)) > len(
            self._frame
        )
        return outside_body + boxes + ([] if is_near_duplicate else paragraphs)

    def is_marked_as_other(self, element: Element) -> bool:
        """Return whether an element is boilerplate by tag, name, link density or position outside an article element."""
        is_outside = self._is_beside(element)
        is_link_dense = self._page.link_chars(element) > _LINK_SHARE * self._page.chars(
            element
        )
        is_menu = is_link_dense and (
            is_outside
            or (element.is_box and self._is_part(element) and not element.landmarks)
        )
        return element.is_furniture or is_menu or (is_outside and self._is_tagged)

    def _is_beside(self, element: Element) -> bool:
        spans = (self._body, self._headline) if element.is_box else (self._frame,)
        return all(
            element.end <= span.start or span.stop <= element.start for span in spans
        )

    def _is_part(self, element: Element) -> bool:
        return element not in self._kin and not (
            element.start <= self._core.first and self._core.last <= element.end
        )

    def _is_site_wide(self, element: Element) -> bool:
        return self._share(element) >= _SITE_WIDE_SHARE > self._share(self._core)

    def _novelty(self, element: Element) -> float:
        """Return the fraction of distinct text in the element's layout. It is low for a slot that rotates a few ads."""
        _, text, new_text = self._site.get(element.layout, SubtreeStats())
        return new_text / text if text else 1

    def _share(self, element: Element) -> float:
        return self._site.get(element.wording, SubtreeStats()).share


def _get_coverage_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the page's blocks that are covered by any of `elements`."""
    depth_changes = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_changes[element.start] += 1
        depth_changes[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_changes[:-1])]
