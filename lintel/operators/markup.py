"""Extract fields from an HTML column. This is the only parsing step that runs in Python.

Real pages are not well-formed XML, and regular expressions cannot handle nesting, so Spark's
built-in functions cannot find "the first price inside this card". The parser returns raw strings
only; type conversion, validation and all cross-page logic are left to Spark.

Parsing rules: tag and attribute names are case-insensitive, and values are case-sensitive.
Comments, scripts and styles are skipped. An end tag closes the nearest open element of the same
name and its descendants, and is ignored if there is none. Void and self-closing elements are
empty. Unclosed elements run to the end of the page. Text is not trimmed; entities are decoded.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lintel.batches import split_batches, limit_arrow_batch_size
from lintel.operators.selectors import Find, OwnValue, Selector, struct_type

# As Python objects, a page's fields can use many times the memory of its HTML.
_SLICE_BYTES = 1 << 20

# HTML's void elements, which have no content and no end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""/?[A-Za-z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
_RAW_TEXT = r"(?i:{0})(?=[\s/>])[^<]*+(?:<(?!/(?i:{0})[\s/>])[^<]*+)*+"
# Matches a script, a style, a tag, a tag truncated at end of input, a comment or a declaration.
# Only complete tags are captured. No branch backtracks, so any page is tokenized in linear time.
_MARKUP = re.compile(
    rf"<(?:{_RAW_TEXT.format('script')}|{_RAW_TEXT.format('style')}"
    rf"|({_TAG_BODY})>|[A-Za-z].*+|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_TAG = re.compile(r"(/?)([^\s/]+)(.*)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMBER = re.compile(r"(?<=&#)[0-9]{9,}")

_IGNORED, _START, _EMPTY, _END = range(4)
_Token = tuple[int, str, tuple[int, ...], dict[str, str]]
_Reader = Callable[["_Page", int], object]


def extract(
    pages: DataFrame, fields: Mapping[str, Find], html: str = "html"
) -> DataFrame:
    """Replace the ``html`` column with one column per field, parsing each page once.

    The other columns pass through Python unchanged, so select only those that are needed.
    Task memory does not grow with the number of pages: input arrives in small batches (see
    :func:`limit_arrow_batch_size`), and results are yielded after each megabyte of HTML.
    """
    limit_arrow_batch_size(pages.sparkSession)
    passthrough_schema = pages.drop(html).schema
    extracted_schema = struct_type(fields)
    arrow_type = to_arrow_type(extracted_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, html, _SLICE_BYTES):
            # Rebuild the parser to bound memory: it caches tags, which can embed whole images.
            parse_page = build_page_parser(fields)
            parsed = pa.array(
                [parse_page(page.as_py()) for page in batch.column(html)], arrow_type
            )
            columns = [
                *batch.select(passthrough_schema.names).columns,
                *parsed.flatten(),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*passthrough_schema.names, *fields]
            )

    return pages.mapInArrow(
        parse_batches, StructType([*passthrough_schema, *extracted_schema])
    )


def build_page_parser(fields: Mapping[str, Find]) -> Callable[[str | None], dict]:
    """Build a function that parses one page's HTML into fields. Useful for testing selectors."""
    read_token = _build_token_reader(fields)
    read_fields = _build_fields_reader(fields)
    return lambda html: read_fields(_Page(html or "", read_token), -1)


def _unescape(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric character references.

    Eight digits already exceed the Unicode range, and thousands would make ``unescape`` raise.
    """
    if "&#" in text:
        text = _LONG_NUMBER.sub(lambda digits: digits[0].lstrip("0")[:8] or "0", text)
    return unescape(text)


def _iter_selectors(fields: Mapping[str, Find | OwnValue]) -> Iterator[Selector]:
    for rule in fields.values():
        if isinstance(rule, Find):
            yield rule.selector
            yield from _iter_selectors(rule.fields)


def _build_prefilter_pattern(selectors: list[Selector]) -> re.Pattern:
    """Build a regex that detects tags worth parsing: those with a selector keyword or an entity."""
    keywords = [
        text
        for selector in selectors
        for text in selector.classes or [selector.test_id or ""]
    ]
    return re.compile(
        "|".join(["&", *[re.escape("".join(text.split()[:1])) for text in keywords]])
    )


def _build_token_reader(fields: Mapping[str, Find]) -> Callable[[str | None], _Token]:
    """Build a reader that returns a token's kind, tag, matching selector ids and attributes.

    Results are cached because most tokens repeat.
    """
    selectors = {id(selector): selector for selector in _iter_selectors(fields)}
    by_tag = defaultdict(list)
    for selector in selectors.values():
        by_tag[selector.tag.lower()].append(selector)
    prefilters = {tag: _build_prefilter_pattern(group) for tag, group in by_tag.items()}

    @lru_cache(maxsize=1024)
    def read_token(token: str | None) -> _Token:
        if token is None:
            return _IGNORED, "", (), {}
        slash, tag, attr_text = _TAG.fullmatch(token).groups()
        tag = tag.lower()
        is_empty = tag in _VOID or (
            attr_text.endswith("/") and _ATTRIBUTE.sub("", attr_text).endswith("/")
        )
        kind = _END if slash else _EMPTY if is_empty else _START
        if (
            kind == _END
            or tag not in prefilters
            or not prefilters[tag].search(attr_text)
        ):
            return kind, tag, (), {}
        pairs = _ATTRIBUTE.findall(attr_text)
        attributes = {name.lower(): _unescape("".join(value)) for name, *value in pairs}
        selector_ids = tuple(
            id(selector) for selector in by_tag[tag] if selector.accepts(attributes)
        )
        return kind, tag, selector_ids, attributes

    return read_token


class _Page:
    """A tokenized page with the start and end token positions of its selected elements."""

    def __init__(self, html: str, read_token: Callable[[str | None], _Token]):
        parts = _MARKUP.split(html)
        self.text_before = parts[0::2]
        self.tokens = list(map(read_token, parts[1::2]))
        self.starts: dict[int, list[int]] = defaultdict(list)
        self.ends = ends = [len(self.tokens)] * (len(self.tokens) + 1)

        open_elements: list[tuple[str, int]] = []
        open_counts: dict[str, int] = defaultdict(int)
        for position, (kind, tag, selector_ids, _) in enumerate(self.tokens):
            if kind == _START:
                open_elements.append((tag, position))
                open_counts[tag] += 1
            elif kind == _END and open_counts[tag]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, start = open_elements.pop()
                    open_counts[closed_tag] -= 1
                    ends[start] = position
            elif kind == _EMPTY:
                ends[position] = position
            for selector_id in selector_ids:
                self.starts[selector_id].append(position)

    def text(self, element: int) -> str:
        fragments = self.text_before[element + 1 : self.ends[element] + 1]
        text = "".join(fragments)
        return "".join(map(_unescape, fragments)) if "&" in text else text


def _build_fields_reader(fields: Mapping[str, Find | OwnValue]) -> _Reader:
    """Build a reader for the fields of the element at a token position (-1 for the whole page)."""
    readers = [
        (
            (name, _build_finder(rule), rule.unless)
            if isinstance(rule, Find)
            else (name, _build_value_reader(rule.attribute), ())
        )
        for name, rule in fields.items()
    ]

    def read_fields(page: _Page, element: int) -> dict:
        values = {}
        for name, read, unless in readers:
            should_skip = unless and all(
                [values[other] not in (None, []) for other in unless]
            )
            values[name] = None if should_skip else read(page, element)
        return values

    return read_fields


def _build_finder(rule: Find) -> _Reader:
    read_element = (
        _build_fields_reader(rule.fields)
        if rule.fields
        else _build_value_reader(rule.attribute)
    )
    selector_id = id(rule.selector)

    def find_first(page: _Page, parent: int) -> object:
        starts = page.starts[selector_id]
        idx = bisect_right(starts, parent)
        is_descendant = idx < len(starts) and starts[idx] < page.ends[parent]
        return read_element(page, starts[idx]) if is_descendant else None

    def find_all(page: _Page, parent: int) -> list:
        starts = page.starts[selector_id]
        matches = starts[
            bisect_right(starts, parent) : bisect_left(starts, page.ends[parent])
        ]
        return [read_element(page, start) for start in matches]

    def find_with_attribute(page: _Page, parent: int) -> object:
        starts = page.starts[selector_id]
        name = rule.having.lower()
        matches = starts[
            bisect_right(starts, parent) : bisect_left(starts, page.ends[parent])
        ]
        values = (
            read_element(page, start)
            for start in matches
            if name in page.tokens[start][3]
        )
        return list(values) if rule.every else next(values, None)

    return (
        find_with_attribute if rule.having else find_all if rule.every else find_first
    )


def _build_value_reader(attribute: str | None) -> _Reader:
    if attribute is None:
        return _Page.text
    name = attribute.lower()
    return lambda page, element: page.tokens[element][3].get(name)
