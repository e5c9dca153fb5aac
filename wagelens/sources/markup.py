"""Parse stored HTML into flat arrays for use in Column expressions.

Matching end tags to start tags is sequential, so it runs in Python, page by page. Salaries, job listings and
data links are identified in Spark. Pages are tokenized with a single regex instead of `html.parser`, which is
three times slower and handles malformed markup differently across Python versions.

Only text nodes with two consecutive digits are returned, since every monetary amount contains them. The bodies of
comments, scripts and styles also count as text nodes, but their character references are not decoded.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TITLE_LENGTH = 200

# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_IN_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<( /[^>]*+>?
          | (?i:script)(?=[\s/>]){_IN_TAG}(?<!/)> .*? (?=</(?i:script)[\s/>]|\Z)
          | (?i:style)(?=[\s/>]){_IN_TAG}(?<!/)> .*? (?=</(?i:style)[\s/>]|\Z)
          | [a-zA-Z]{_IN_TAG}>?
          | !-- .*? (?:-->|\Z)
          | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"(/?)([a-zA-Z][^\s/>]*+)({_IN_TAG})>(.*)", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++|/\Z)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_TWO_DIGITS = re.compile("[0-9][0-9]")
# Eight significant digits already exceed the Unicode range, so any further digits can be dropped.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

_START, _EMPTY, _END, _CODE, _COMMENT = range(5)

_TEXT = pa.struct({"text": pa.string(), "parent": pa.int32()})
_ELEMENT = pa.struct(
    {
        "tag": pa.string(),
        "class": pa.string(),
        "href": pa.string(),
        "parent": pa.int32(),
        "first_text": pa.int32(),
        "texts": pa.int32(),
        "descendants": pa.int32(),
        "text": pa.string(),
    }
)
_OUTLINE = pa.struct(
    {"texts": pa.list_(_TEXT), "elements": pa.list_(_ELEMENT), "error": pa.string()}
)


def text_nodes(html: Column | str) -> Column:
    """Extract a page's text nodes in document order. Cheaper than `outline` because it does not track nesting."""

    @F.arrow_udf("array<string>")
    def read_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_text_nodes(tokens) for tokens in _tokenize(pages)],
            pa.list_(pa.string()),
        )

    return read_texts(html)


def outline(
    html: Column | str,
    containers: tuple[str, ...] = (),
    label_tags: tuple[str, ...] = (),
) -> Column:
    """Parse a page into `texts` and `elements`, both in document order. Sibling nodes have the same `parent` ID.

    `elements` includes only tags in `containers` or `label_tags`. Each element spans `texts` text nodes starting at
    index `first_text`, and the next `descendants` elements. For `label_tags`, `text` is the visible text, with
    its fragments stripped, concatenated and truncated to `MAX_TITLE_LENGTH`.

    A page that fails to parse gets empty arrays and a message in `error`. Other pages are unaffected.
    """

    def try_build_outline(tokens: Iterator[tuple]) -> tuple:
        try:
            return *_build_outline(tokens, {*containers, *label_tags}, label_tags), None
        except Exception as error:
            return [], [], f"{type(error).__name__}: {error}"

    @F.arrow_udf(from_arrow_type(_OUTLINE))
    def read_outlines(pages: pa.Array) -> pa.Array:
        return pa.array(
            [try_build_outline(tokens) for tokens in _tokenize(pages)], _OUTLINE
        )

    return read_outlines(html)


def _tokenize(pages: pa.Array) -> Iterator[Iterator[tuple]]:
    """Split each page into (text, following markup) pairs. Parsed tags are cached per batch, since most repeat."""
    parse_cached = cache(_parse_markup)
    for page in pages.cast(pa.large_binary()).to_pylist():
        parts = [*_MARKUP.split((page or b"").decode(errors="replace")), ""]
        yield zip(parts[::2], map(parse_cached, parts[1::2]))


def _unescape(text: str) -> str:
    """Decode character references, including those that exceed Python's digit limit for integer conversion."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))


def _parse_markup(markup: str) -> tuple:
    """Return the token type, tag name, body of a comment, script or style, and (class, href) attributes."""
    if not (match := _TAG.match(markup)):
        # Treat a doctype or truncated tag as an empty comment, so it still terminates the text node.
        return (
            _COMMENT,
            None,
            markup[3:].removesuffix("-->") if markup.startswith("!--") else "",
            None,
        )
    slash, tag, raw_attributes, body = match.groups()
    if slash or body:
        return _END if slash else _CODE, tag.lower(), body, None
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    token_type = _EMPTY if "/" in attributes or tag.lower() in _VOID_TAGS else _START
    return (
        token_type,
        tag.lower(),
        "",
        (_unescape(attributes.get("class", "")), _unescape(attributes.get("href", ""))),
    )


def _extract_text_nodes(tokens: Iterator[tuple]) -> list[str]:
    texts = []
    for text, (_, _, body, _) in tokens:
        if text:
            texts.append(_unescape(text) if "&" in text else text)
        if body:
            texts.append(body)
    return list(filter(_TWO_DIGITS.search, texts))


def _build_outline(
    tokens: Iterator[tuple], target_tags: set[str], label_tags: tuple[str, ...]
) -> tuple[list, list]:
    texts, elements, visible_parts = [], [], []
    open_tags = [None]
    parent_ids = [-1]
    open_elements = []
    open_tag_counts = defaultdict(int)

    def close_elements(depth: int) -> None:
        """Finalize the target elements that were opened at `depth` or deeper."""
        while open_elements and open_elements[-1][0] >= depth:
            _, index, first_text, first_part = open_elements.pop()
            parts = (
                visible_parts[first_part : first_part + MAX_TITLE_LENGTH]
                if elements[index][0] in label_tags
                else ()
            )
            elements[index] += (
                len(texts) - first_text,
                len(elements) - index - 1,
                "".join(parts)[:MAX_TITLE_LENGTH],
            )

    for node_id, (text, (token_type, tag, body, attributes)) in enumerate(tokens):
        if text:
            if "&" in text:
                text = _unescape(text)
            if _TWO_DIGITS.search(text):
                texts.append((text, parent_ids[-1]))
            if open_elements and (text := text.strip()):
                visible_parts.append(text[:MAX_TITLE_LENGTH])
        if attributes:
            if tag in target_tags:
                open_elements.append(
                    (len(open_tags), len(elements), len(texts), len(visible_parts))
                )
                elements.append((tag, *attributes, parent_ids[-1], len(texts)))
            if token_type == _START:
                open_tags.append(tag)
                parent_ids.append(node_id)
                open_tag_counts[tag] += 1
            else:
                close_elements(len(open_tags))
        elif token_type == _END:
            if open_tag_counts[tag]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag = open_tags.pop()
                    parent_ids.pop()
                    open_tag_counts[closed_tag] -= 1
                close_elements(len(open_tags))
        elif _TWO_DIGITS.search(body):
            texts.append((body, node_id if token_type == _CODE else parent_ids[-1]))
    close_elements(0)
    return texts, elements
