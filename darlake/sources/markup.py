"""Extract the text of selected elements from stored HTML.

Spark SQL regular expressions cannot match nested tags, so this step runs in Python on Arrow
batches. It only extracts text; all logic that interprets the text is written as Spark expressions.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Void elements, which have no content, and block elements, which implicitly close an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "article aside div footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p section table ul".split()
)

# Elements whose text is not rendered, and those allowed in the head without implicitly opening the body.
_HIDDEN_TAGS = frozenset("script style title".split())
_HEAD_TAGS = _HIDDEN_TAGS | frozenset(
    "html head base link meta noscript template".split()
)

_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_CHAR_REFERENCE = re.compile(r"&(#?[A-Za-z0-9]+[;=]?)")
# Lone surrogates never occur in stored text, so they are safe placeholders for line breaks and ampersands.
_BREAK, _AMPERSAND = "\ud800", "\ud801"

# Matches a well-formed tag and the text before it. Excludes elements that may contain raw text.
_TAG_NAME = r"[A-Za-z][-:A-Za-z0-9]*+"
_ATTRIBUTE_NAME = r"[-.:@_A-Za-z0-9]++"
_GAP = r"[ \t\n\r\f]"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'=>][^\s>]*+)"""
_RAW_TEXT = (
    r"(?i:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b"
)
_ATTRIBUTE = re.compile(rf"({_ATTRIBUTE_NAME})(?:=({_VALUE}))?")
_START_TAG = rf"(?!{_RAW_TEXT})({_TAG_NAME})((?:{_GAP}++{_ATTRIBUTE_NAME}(?:={_VALUE})?)*){_GAP}*+(/?)"
_PLAIN_TAG = re.compile(rf"([^<]*+)<(?:/({_TAG_NAME})|{_START_TAG})>")

# Either (name, value) pairs or a plain tag's raw attribute string, which is parsed lazily.
_Attributes = list[tuple[str, str | None]] | str


class Page(HTMLParser):
    """A parsed HTML page. Element IDs are assigned in document order, with 0 as the document root.

    Ampersands are masked before parsing because some ``HTMLParser`` versions decode attributes like
    text, turning ``&region=`` in a link into a symbol. Entities are only decoded when a value is read.

    The base parser is slow, so it is only used for markup that does not match ``_PLAIN_TAG``.
    """

    def __init__(self, html: str, url: str) -> None:
        super().__init__()
        self._url, self._in_body = url, False
        self._shown: list[str] = []
        self._elements = [_Element("", [], 0)]
        self._open = [self._elements[0]]
        self._open_count = defaultdict(int)
        self._by_tag: dict[str, list[int]] = defaultdict(list)
        self.feed(html.replace("&", _AMPERSAND))
        self.close()

    def inside(self, scope_id: int, tag: str) -> list[int]:
        """Return the IDs of descendants with the given tag. ``*`` matches any descendant in the page body."""
        ids = self._by_tag[tag]
        return ids[
            bisect_left(ids, scope_id + 1) : bisect_left(
                ids, self._elements[scope_id].end
            )
        ]

    def shown_text(self, element_id: int) -> str:
        """Return the trimmed visible text, with whitespace collapsed and each ``br`` replaced by a line feed."""
        element = self._elements[element_id]
        text = unescape(
            "".join(self._shown[element.text_start : element.text_end]).replace(
                _AMPERSAND, "&"
            )
        )
        return _WHITESPACE.sub(" ", text).replace(_BREAK, "\n").strip()

    def leaf_text(self, element_id: int) -> str | None:
        """Return the element's visible text, or None if it has child elements."""
        is_leaf = (
            min(self._elements[element_id].end, len(self._elements)) == element_id + 1
        )
        return self.shown_text(element_id) if is_leaf else None

    def source_text(self, element_id: int) -> str | None:
        """Return the raw content of a hidden element, such as a script."""
        return self._elements[element_id].hidden.replace(_AMPERSAND, "&")

    def attribute(self, element_id: int, name: str) -> str | None:
        """Return an attribute's value, decoding entities as a browser would."""
        for key, value in self._elements[element_id].pairs():
            if key == name:
                value = (value or "").replace(_AMPERSAND, "&")
                return (
                    _CHAR_REFERENCE.sub(_decode_in_attribute, value)
                    if "&" in value
                    else value
                )
        return None

    def link_target(self, element_id: int) -> str | None:
        """Resolve a link's ``href`` to an absolute URL."""
        try:
            return urljoin(
                self._url, (self.attribute(element_id, "href") or "").strip()
            )
        except ValueError:
            return None

    def has_class(self, element_id: int, class_name: str) -> bool:
        """Return whether the element's class list contains an exact match for ``class_name``."""
        attrs = self._elements[element_id].attributes
        if (
            isinstance(attrs, str)
            and class_name not in attrs
            and _AMPERSAND not in attrs
        ):
            return False
        return class_name in (self.attribute(element_id, "class") or "").split()

    def parse_starttag(self, i: int) -> int:
        """Parse consecutive plain tags from offset ``i``, using one regex match each, and return the end offset."""
        end = i
        while tag_match := _PLAIN_TAG.match(self.rawdata, end):
            text, end_tag, start_tag, attrs, self_closing = tag_match.groups()
            if text:
                self.handle_data(text)
            if start_tag:
                self.handle_starttag(start_tag.lower(), attrs)
            if end_tag or self_closing:
                self.handle_endtag((end_tag or start_tag).lower())
            end = tag_match.end()
        return end if end > i else super().parse_starttag(i)

    def handle_starttag(self, tag: str, attrs: _Attributes) -> None:
        if tag in _BLOCK_TAGS and self._open_count["p"]:
            self.handle_endtag("p")
        if tag == "br":
            self._shown.append(_BREAK)
        # The body tag is optional: the body starts at the first element that is not allowed in the head.
        self._in_body = self._in_body or (
            tag not in _HEAD_TAGS and self._open[-1].tag in ("", "html", "head")
        )
        element_id = len(self._elements)
        element = _Element(tag, attrs, len(self._shown))
        if self._in_body and tag != "body":
            self._by_tag["*"].append(element_id)
        self._by_tag[tag].append(element_id)
        self._elements.append(element)
        self._open.append(element)
        self._open_count[tag] += 1
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            element = self._open.pop()
            element.end, element.text_end, closed_tag = (
                len(self._elements),
                len(self._shown),
                element.tag,
            )
            self._open_count[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag in _HIDDEN_TAGS:
            self._open[-1].hidden += data
        else:
            self._shown.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)


@dataclass(slots=True)
class _Element:
    """An HTML element whose descendants have IDs below ``end``. If unclosed, it extends to the end of the page."""

    tag: str
    attributes: _Attributes
    text_start: int
    text_end: int = sys.maxsize
    end: int = sys.maxsize
    hidden: str = ""

    def pairs(self) -> list[tuple[str, str | None]]:
        if isinstance(self.attributes, str):
            self.attributes = [
                (name.lower(), _unquote(value))
                for name, value in _ATTRIBUTE.findall(self.attributes)
            ]
        return self.attributes


def _unquote(value: str) -> str:
    return value[1:-1] if value.startswith(('"', "'")) else value


def _decode_in_attribute(reference: re.Match) -> str:
    """Decode a character reference, skipping named ones with no semicolon before ``=``, a letter or a digit."""
    return (
        unescape(reference[0])
        if reference[1].startswith("#") or reference[1] in html5
        else reference[0]
    )


@dataclass(frozen=True)
class Selector:
    """Selects descendants by tag and, optionally, by CSS class and attribute value.

    With ``nth`` (0-based), each scope yields exactly one result, which is None if there is no match.
    This keeps fields with a common selector prefix aligned, such as a container's label and value.
    """

    tag: str
    css_class: str | None = None
    having: tuple[str, str] | None = None
    nth: int | None = None

    def search(self, page: Page, scope_ids: list[int | None]) -> list[int | None]:
        """Return the IDs of matching elements within the given scopes, in document order."""
        if self.nth is None:
            return list(
                dict.fromkeys(
                    match_id
                    for scope_id in scope_ids
                    for match_id in self._inside(page, scope_id)
                )
            )
        return [
            next(islice(self._inside(page, scope_id), self.nth, None), None)
            for scope_id in scope_ids
        ]

    def _inside(self, page: Page, scope_id: int | None) -> Iterator[int]:
        for element_id in () if scope_id is None else page.inside(scope_id, self.tag):
            if self.css_class and not page.has_class(element_id, self.css_class):
                continue
            if (
                not self.having
                or page.attribute(element_id, self.having[0]) == self.having[1]
            ):
                yield element_id


@dataclass(frozen=True)
class Field:
    """A chain of descendant selectors and a function that extracts a value from each matched element.

    If ``containing`` is set, only values that contain that substring are returned to Spark.
    """

    path: Sequence[Selector]
    read: Callable[[Page, int], str | None] = Page.shown_text
    containing: str = ""

    def values(self, page: Page) -> list[str | None]:
        """Extract the values of the elements matched by the selector chain."""
        element_ids: list[int | None] = [0]
        for selector in self.path:
            element_ids = selector.search(page, element_ids)
        values = [
            None if element_id is None else self.read(page, element_id)
            for element_id in element_ids
        ]
        return [value for value in values if self.containing in (value or "")]


def select_fields(
    pages: DataFrame,
    fields: Mapping[str, Mapping[str, Field]],
    field_names: Sequence[str],
) -> DataFrame:
    """Replace ``html`` with one ``array<string>`` column per field name, parsing each page once.

    ``fields`` maps each source to its fields; a field not defined for a source yields an empty array. Pages
    from other sources are dropped. Requires no shuffle and supports streaming DataFrames.
    """
    passthrough_columns = [column for column in pages.schema if column.name != "html"]
    schema = StructType(
        passthrough_columns
        + [StructField(name, ArrayType(StringType())) for name in field_names]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values_by_field: dict[str, list] = {name: [] for name in field_names}
            for source, url, html in zip(
                batch["source"].to_pylist(), batch["url"].to_pylist(), batch["html"]
            ):
                page = Page(html.as_py() or "", url)
                for name in field_names:
                    field = fields[source].get(name)
                    values_by_field[name].append(field.values(page) if field else [])
            extracted_columns = [
                pa.array(values_by_field[name], pa.list_(pa.string()))
                for name in field_names
            ]
            yield pa.RecordBatch.from_arrays(
                batch.drop_columns("html").columns + extracted_columns, schema.names
            )

    return pages.filter(pages["source"].isin(*fields)).mapInArrow(parse_batches, schema)
