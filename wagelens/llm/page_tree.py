"""Parse an HTML page into text blocks and a tree of block elements, with structure and content hashes per subtree."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote address li dt dd figure figcaption caption hgroup".split()
)
_GROUP_TAGS = frozenset("ul ol dl section".split())
_BOILERPLATE_TAGS = frozenset("nav menu aside header footer form search dialog".split())
_CONTAINER_TAGS = frozenset(
    "body main article div center details summary fieldset table tr td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_NON_TEXT_TAGS = frozenset(
    "noscript template iframe object svg canvas audio video button select".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLICITLY_CLOSED_BY |= {
    tag: group for group in ({"dt", "dd"}, {"td", "th"}, _HEADING_TAGS) for tag in group
}

# Keywords in a class, id or role that identify menus, headers, footers, sidebars, notices, ads, forms and comments.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<!\bhas\ )(?<!\bwith\ )(?<!\bno\ )\b(nav|navbar|navigation|menu|menubar|breadcrumbs?
    |pagination|pager|toolbar|topbar
    |masthead|banner|(?<!article\ )(?<!entry\ )(?<!post\ )header|footer|foot|contentinfo|copyright
    |sidebar|side|aside|complementary|widget|related|recommended|share|sharing|social
    |notice|alert|cookies?|consent|gdpr|popup|modal|dialog
    |ads?|advert\w*|sponsor\w*|promo\w*
    |newsletter|subscribe|signup|login|search
    |comments?|replies|discussion)\d?\b""",
    re.VERBOSE,
)
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ([^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+) >?
           | !--.*?(?:-->|\Z) | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}
_TITLE_PATTERN = re.compile("<title>([^<]*)", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
# Eight significant digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# (preceding text, tag name, raw attributes, is end tag)
Token = tuple[str, str, str, bool]


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's text blocks in the range [`start`, `end`).

    `place` hashes the tags and classes on the path from the root. `layout` is the subtree's structure hash, ignoring
    text and repeated children; `wording` is its content hash, including both. `prose` counts the non-link characters in
    the paragraphs that have this element as their `container`, which lie in the block range [`first`, `last`).
    """

    tag: str
    parent: "Element | None"
    start: int
    place: int = 0
    is_named: bool = False
    is_furniture: bool = False
    end: int = 0
    layout: int = 0
    wording: int = 0
    prose: int = 0
    first: int = 0
    last: int = 0
    container: "Element | None" = None
    article: "Element | None" = None
    landmarks: set[str] = field(default_factory=set)
    layouts: set[int] = field(default_factory=set)
    wordings: list[int] = field(default_factory=list)

    @property
    def is_box(self) -> bool:
        """Whether this is a non-table container, which separates its text from the surrounding content."""
        return self.container is self and self.tag not in ("table", "tr", "td", "th")


class Page:
    """A page's `title`, visible text `blocks` and `elements` in document order, parsed in linear time for any input.

    Inline tags do not split a block. A single `<br>` becomes a space, and two in a row end the block. Bare text between
    elements is wrapped in an anonymous element, which is appended after all other elements.
    """

    def __init__(self, html: str):
        self.title = (
            " ".join(_decode_entities(match[1]).split())
            if (match := _TITLE_PATTERN.search(html))
            else ""
        )
        self.blocks: list[str] = []
        self.elements = [Element("", None, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._owners = []
        self._link_chars = []
        self._pieces = []
        self._linked = []
        self._link_depth = 0
        self._read(html)
        self._chars = list(accumulate(map(len, self.blocks), initial=0))
        self._links = list(accumulate(self._link_chars, initial=0))
        self._settle()

    def chars(self, element: Element) -> int:
        return self._chars[element.end] - self._chars[element.start]

    def link_chars(self, element: Element) -> int:
        return self._links[element.end] - self._links[element.start]

    def is_headline(self, element: Element) -> bool:
        """Return whether `element` is a single non-boilerplate block that is an `<h1>` or matches most of the title."""
        if element.is_furniture or element.end != element.start + 1:
            return False
        text = self.blocks[element.start]
        return element.tag == "h1" or (
            2 * len(text) > len(self.title) and text in self.title
        )

    def _read(self, html: str) -> None:
        after_break = False
        for text, tag, attributes, is_end_tag in _filter_visible_tokens(
            _tokenize_html(html)
        ):
            if text:
                self._pieces.append(text)
                self._linked += [text] * bool(self._link_depth)
                after_break = after_break and text.isspace()
            if tag in _BLOCK_TAGS and not is_end_tag:
                self._start(tag, attributes)
            elif tag in _BLOCK_TAGS and self._open_tags[tag]:
                self._end(tag)
            elif tag == "a":
                self._link_depth = (
                    len(self._open)
                    if not is_end_tag and "href" in attributes.lower()
                    else 0
                )
            elif tag == "hr" or (tag == "br" and after_break):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                after_break = True
        self._end_block()
        while self._open:
            self._close()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(text)
            self._owners.append(self._open[-1])
            self._link_chars.append(
                min(len(" ".join(" ".join(self._linked).split())), len(text))
            )
            self._open[-1].wordings.append(xxh3_64_intdigest(text.encode()))
        self._pieces, self._linked = [], []

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()
        names, is_hidden = _parse_attributes(attributes)
        has_boilerplate_name = tag not in _HEADING_TAGS and bool(
            _BOILERPLATE_NAME_PATTERN.search(
                " ".join(_NAME_WORD_PATTERN.findall(names)).lower()
            )
        )
        parent = self._open[-1]
        # Strip numeric suffixes, as in post-17: they identify a page, not a position in the template.
        path_hash = _hash(parent.place, tag, re.sub(r"[-_][0-9]+", "", names))
        is_boilerplate = tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_hidden
        element = Element(
            tag, parent, len(self.blocks), path_hash, bool(names), is_boilerplate
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth:
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._link_depth *= self._link_depth <= len(self._open)
        element.end = len(self.blocks)
        element.layout = _hash(element.place, sorted(element.layouts))
        element.wording = _hash(element.layout, element.wordings)
        if element.tag in ("h1", "main") or (
            element.tag == "article" and "h1" in element.landmarks
        ):
            element.landmarks.add(element.tag)
        if parent := element.parent:
            parent.layouts.add(element.layout)
            parent.wordings.append(element.wording)
            parent.landmarks |= element.landmarks

    def _settle(self) -> None:
        """Resolve the properties that need the complete tree: boilerplate flags and each paragraph's container."""
        root, *descendants = self.elements
        root.container = root
        leaf_counts = Counter(
            (element.parent, element.place)
            for element in descendants
            if not element.layouts
        )
        for element in descendants:
            tag, parent = element.tag, element.parent
            # An element wrapping the article is not boilerplate, regardless of its name and even if it is unclosed.
            has_most_text = 2 * self.chars(element) > self._chars[-1]
            wraps_article = (
                tag == "body"
                or element.landmarks - {"h1"}
                or (element.landmarks and (has_most_text or parent.article))
            )
            element.is_furniture = parent.is_furniture or (
                element.is_furniture and not wraps_article
            )
            is_repeated_leaf = (
                not element.layouts and leaf_counts[parent, element.place] > 1
            )
            is_paragraph = (
                tag in _PARAGRAPH_TAGS
                or (tag in _GROUP_TAGS and not element.is_named)
                or is_repeated_leaf
            )
            element.container = parent.container if is_paragraph else element
            element.article = element if tag in ("article", "main") else parent.article
        for index, (text, link_chars, owner) in enumerate(
            zip(self.blocks, self._link_chars, self._owners)
        ):
            container = owner.container
            if len(text) > link_chars and not owner.is_furniture:
                container.first, container.last = (
                    container.first if container.prose else index
                ), index + 1
                container.prose += len(text) - link_chars
            if owner.layouts:
                hashes = {
                    "layout": _hash(owner.place),
                    "wording": _hash(owner.place, text),
                }
                self.elements.append(
                    Element(
                        "", owner, index, end=index + 1, container=container, **hashes
                    )
                )


def _tokenize_html(html: str) -> Iterator[Token]:
    """Yield each tag with its preceding text, skipping comments and the content of raw text elements like scripts."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups("")
        yield _decode_entities(
            html[position : match.start()]
        ), name.lower(), attributes, bool(slash)
        position = match.end()
        if (
            (end_pattern := _RAW_TEXT_END_PATTERNS.get(name.lower()))
            and not slash
            and not attributes.endswith("/")
        ):
            position = end_pattern.search(html, position).start()
    yield _decode_entities(html[position:]), "", "", False


def _filter_visible_tokens(tokens: Iterator[Token]) -> Iterator[Token]:
    """Drop tokens inside controls, embedded media and hidden spans. If unclosed, these end with their parent block."""
    for token in tokens:
        yield token
        _, outer_tag, attributes, is_end_tag = token
        hides_content = outer_tag in _NON_TEXT_TAGS or (
            outer_tag == "span" and _parse_attributes(attributes)[1]
        )
        if hides_content and not is_end_tag and not attributes.endswith("/"):
            depths = Counter([outer_tag])
            for _, tag, attributes, is_end_tag in tokens:
                depths[tag] += -1 if is_end_tag else not attributes.endswith("/")
                if not depths[outer_tag] or (depths[tag] < 0 and tag in _BLOCK_TAGS):
                    yield "", tag, attributes, is_end_tag
                    break


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one space-separated string, and whether the element is hidden."""
    if not attributes:
        return "", False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        " ".join(values[name] for name in ("class", "id", "role") if name in values),
        is_hidden,
    )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest(repr(parts).encode()) >> 1
