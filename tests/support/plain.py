"""Pure Python, row-by-row reference implementation of ingestion using standard library parsers."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser

from lintel.schema import LISTING_COLUMNS, NUMBER_COLUMNS, STORED_COLUMNS, TEXT_COLUMNS
from tests.support.builders import NEXT_LINK


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def every(self, tag, css_class=None, test_id=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and child.has(css_class, test_id):
                    matches.append(child)
                matches += child.every(tag, css_class, test_id)
        return matches

    def first(self, tag, css_class=None, test_id=None):
        return next(iter(self.every(tag, css_class, test_id)), None)

    def has(self, css_class, test_id):
        classes = self.attributes.get("class", "").split()
        return css_class in (None, " ".join(classes), *classes) and test_id in (
            None,
            self.attributes.get("data-testid"),
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def text_of(element):
    return element and element.text


def parse_page_status(html):
    """Return the ``has_next`` and ``error`` fields for a page."""
    pagination = tree(html).first("div", test_id="pagination")
    link_container = pagination and pagination.first("div", "_14xj7k72")
    next_link = link_container and link_container.first("a", NEXT_LINK)
    if not tree(html).first("div", test_id="regular-listings"):
        return {"has_next": None, "error": "no_container"}
    if not next_link:
        return {"has_next": None, "error": "no_next_link" if pagination else "no_pager"}
    return {"has_next": bool(next_link.attributes.get("href")), "error": None}


def parse_listing_cards(html):
    container = tree(html).first("div", test_id="regular-listings")
    return [
        {
            "card_pos": position,
            "id": card.attributes.get("id"),
            "listing_title": text_of(card.first("h2", test_id="listing-title")),
            "description": text_of(card.first("p", "m6hnz63 _194zg6t9")),
            "address": text_of(card.first("address", "m6hnz62 _194zg6t9")),
            "date_text": text_of(card.first("li", "jlg7241")),
            "price_text": text_of(card.first("p", test_id="listing-price")),
            "tags": [
                tag.text for tag in card.every("div", "jc64990 jc64994 _194zg6tb")
            ],
            "chips": [chip.text for chip in card.every("li", "_1wickv1")],
        }
        for position, card in enumerate(
            container.every("div", "dkr2t82") if container else []
        )
    ]


def judge(card):
    """Validate a card and return it with either its parsed listing columns or an ``error``."""
    if card["id"] is None:
        return {**card, "error": "no_id"}
    parsed = {
        name: card[name] or "" for name in ("listing_title", "description", "address")
    }
    for error, parse in (
        ("bad_date", _parse_listed_date),
        ("bad_price", _parse_price),
        ("bad_rooms", _rooms),
    ):
        try:
            parsed.update(parse(card))
        except (ValueError, IndexError):
            return {**card, "error": error}
    derived = {
        "terms": repr(card["tags"]),
        "finger_print": f"{card['id']}{parsed['price']}",
    }
    return {**card, **parsed, **derived, "error": None}


def judge_stored(card):
    """Apply :func:`judge` to a stored card, whose arrays may be null or contain nulls."""
    array_fields = {name: card[name] or [] for name in ("tags", "chips")}
    array_fields = {
        name: [text for text in texts if text is not None]
        for name, texts in array_fields.items()
    }
    return judge({**card, **array_fields})


def _parse_listed_date(card):
    if card["date_text"] is None:
        return {"listed_date": ""}
    date_text = re.sub(
        r"(?<=\d)(st|nd|rd|th)", "", card["date_text"].split("on ")[1]
    ).lstrip()
    return {"listed_date": datetime.strptime(date_text, "%d %b %Y").date().isoformat()}


def _parse_integer(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def _parse_price(card):
    text = "0" if card["price_text"] is None else card["price_text"]
    return {"price": _parse_integer(re.sub("[£,]", "", text).strip(" \t\r\n"))}


def _rooms(card):
    room_counts = {"bedrooms": 0, "bathrooms": 0, "livingrooms": 0}
    for chip in card["chips"]:
        (count,) = map(_parse_integer, re.findall("[0-9]+", chip))
        room_types = [
            room for room in room_counts if room.removesuffix("rooms") in chip.lower()
        ]
        room_counts.update(dict.fromkeys(room_types[:1], count))
    return room_counts


def crawls(fetches):
    """Group fetches by crawl and page number, oldest first."""
    grouped = defaultdict(lambda: defaultdict(list))
    for fetch in sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        grouped[fetch["search_id"], fetch["crawl_date"]][fetch["page_no"]].append(fetch)
    return {
        crawl_key: dict(fetches_by_page)
        for crawl_key, fetches_by_page in grouped.items()
    }


def chain(crawl_key, fetches_by_page):
    """Follow a crawl's pagination from page 1, using the latest fetch of each page."""
    visited = []
    while not visited or visited[-1]["has_next"]:
        page_key = {
            "search_id": crawl_key[0],
            "crawl_date": crawl_key[1],
            "page_no": len(visited) + 1,
        }
        if page_fetches := fetches_by_page.get(page_key["page_no"]):
            visited.append(
                {**page_fetches[-1], **parse_page_status(page_fetches[-1]["html"])}
            )
        else:
            visited.append(
                {
                    **page_key,
                    "fetch_id": None,
                    "has_next": None,
                    "error": "missing_page",
                }
            )
    return visited


def validate_page(page):
    """Return one error record for an invalid page, otherwise a validation result per card."""
    if page["error"]:
        return [{**page, "card_pos": None, "id": None}]
    return [{**page, **judge(card)} for card in parse_listing_cards(page["html"])]


def ingest(fetches):
    """Return the validation results for every crawl, in page and card order."""
    reachable_pages = [
        page
        for crawl_key, pages in crawls(fetches).items()
        for page in chain(crawl_key, pages)
    ]
    return [result for page in reachable_pages for result in validate_page(page)]


def merge(lake_rows, batch_rows):
    existing_fingerprints = {row["finger_print"] for row in lake_rows}
    return lake_rows + [
        row for row in batch_rows if row["finger_print"] not in existing_fingerprints
    ]


def fits(row):
    return all(len((row[name] or "").encode()) <= 255 for name in TEXT_COLUMNS)


def parse_json_object(payload):
    try:
        value = json.loads(
            payload or "", parse_float=Decimal, parse_constant=_parse_integer
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def conform_payload(payload):
    record = parse_json_object(payload)
    null_row = dict.fromkeys(STORED_COLUMNS)
    if record is None or record.get("id") is None:
        return {**null_row, "error": "bad_json" if record is None else "no_id"}
    text_fields = {name: record.get(name) for name in TEXT_COLUMNS}
    try:
        numeric_fields = {
            name: _coerce_integer(record.get(name, 0)) for name in NUMBER_COLUMNS
        }
    except ValueError:
        return {**null_row, "error": "bad_type"}
    if not all(text is None or isinstance(text, str) for text in text_fields.values()):
        return {**null_row, "error": "bad_type"}
    return {
        **text_fields,
        **numeric_fields,
        "finger_print": f"{text_fields['id']}{numeric_fields['price']}",
        "error": None,
    }


def _coerce_integer(value):
    return _parse_integer(
        str(int(value) if isinstance(value, Decimal) and value == int(value) else value)
    )


def typed_record(payload):
    """Return a payload's listing columns, or None if it is malformed or has a type mismatch."""
    record = parse_json_object(payload)
    if record is None:
        return None
    row = {name: record.get(name) for name in LISTING_COLUMNS}
    for name, value in row.items():
        is_integer = type(value) is int and -(2**63) <= value < 2**63
        if value is not None and not (
            is_integer if name in NUMBER_COLUMNS else type(value) is str
        ):
            return None
    return row
