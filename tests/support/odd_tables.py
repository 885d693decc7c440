"""Generate small random tables from edge-case values, so that ties and collisions are common.

All data is synthetic, including the malformed HTML and corrupt JSON.
"""

import json
import random

from tests.support.builders import (
    card_html,
    day,
    fetch,
    timestamp_at,
    page_html,
    write_tables,
)

IDS = [
    "a1",
    "a12",
    "a",
    "",
    "A1",
    " a1",
    "é",
    "\uff5e",
    "🏡",
    *[f"h{n}" for n in range(150)],
]
AREAS = ["north", "north", "north", "North", "", "a/b=c%41", "007"]
PRICES = [
    0,
    -5,
    1,
    999,
    1000,
    50_000,
    250_000,
    249_999,
    260_000,
    275_000,
    300_001,
    9_000_000_000,
]
TEXTS = [
    None,
    "",
    " \t\r\n",
    "Bright  and\nquiet ",
    "x" * 255,
    "x" * 255 + " ",
    "é" * 128,
    "A garden flat with a view of the old harbour wall",
    " a GARDEN flat with a view of the old\tharbour wall",
    "<b>&amp; 'so' \"on\"",
]
STREETS = ["High Street", "High Stret", "HIGH  ST.", "Mill Lane"]
TOWNS = [
    "Exampleton EX1",
    "Exampleton ex1,\n",
    "Otherby EC1A",
    "Otherby ABC1",
    "Nowhere",
]
DATES = [None, "", "2024-1-5", "2023-02-29", "2024-01-05 ", "05/01/2024", "0000-01-01"]
TAGS = [
    "Freehold",
    " freehold ",
    "Buyer's fee",
    "6' 2\"",
    "a\\nb",
    "tab\t",
    "', '",
    "",
    "RETIREMENT",
]
TERMS = [
    None,
    "",
    "[]",
    "Freehold",
    "['open",
    "['a','b']",
    "['Shared Ownership']",
    "['\\q']",
]
DATE_TEXTS = [
    None,
    "Listed on 1st Mar 2024",
    "Reduced on  22nd\tfeb\n2024",
    "Listed on 29th Feb 2024",
]
BAD_DATE_TEXTS = [
    "",
    "Just added",
    "Reduction on 5th Mar 2024",
    "Listed on 29th Feb 2023",
]
PRICE_TEXTS = [None, "£250,000", " £50,000\n", "£-5", "+007"]
BAD_PRICE_TEXTS = ["", "POA", "£1.5", "£350 000", "9223372036854775808"]
CHIPS = [
    "3 beds",
    "2 BEDS",
    "02 Baths",
    "1 living/bedroom",
    "1 living room",
    "850 sq. ft",
    None,
]
BAD_CHIPS = ["Studio", "", "1.5 baths", "99999999999999999999 beds"]
JSON_NUMBERS = [
    "3",
    "3",
    "3",
    "-0",
    "3.0",
    "1e3",
    '"+3"',
    "1.5",
    '"3.0"',
    "null",
    "true",
    "[3]",
]
BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"id": "a"}]',
    '{"id": "a"',
    '{"id": "a"} x',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}]',
    "{'id': 'a'}",
    '{"id": "a", "price": NaN}',
    '{"ID": "a"}',
    '{"id": 7}',
    '{"id": 7,\r\n "id": "last"}',
    '{"id": "a", "finger_print": 5}',
    '{"id": "a", "price": 9223372036854775808}',
]
HTML_CORRUPTIONS = [
    lambda html: None,
    lambda html: "",
    lambda html: html.replace("regular-listings", "Regular-Listings"),
    lambda html: html.replace("pagination", "pages"),
    lambda html: html.replace("qimhss3 ", ""),
    lambda html: html[: html.index("Next") + 2],
    lambda html: html.replace("<div", "<DIV").replace("class=", "CLASS = "),
    lambda html: html.replace(
        "<body>", f"<body></div><!-- {html} --><script>'{html}'</script>"
    ),
    lambda html: html.replace("</h2>", "<br></b></h2>").replace("</li>", ""),
    lambda html: html + html,
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    lake_rows = [_listing(rng) for _ in range(450)]
    lake_rows = [row for row in lake_rows if row["id"] not in IDS[-60:]]
    lake_rows += rng.choices(lake_rows, k=20) + [lake_rows[0]] * 150
    warehouse_rows = rng.choices(lake_rows, k=150) + [_listing(rng) for _ in range(30)]
    warehouse_rows += [
        {**row, rng.choice(list(row)): None} for row in rng.choices(lake_rows, k=60)
    ]
    warehouse_rows += [dict.fromkeys(lake_rows[0])] * 2
    sightings = [_sighting(rng) for _ in range(1200)]
    records = [_record(rng, n) for n in range(250)]
    pages = [_fetch(rng) for _ in range(130)]
    return write_tables(
        output_dir,
        areas=[
            {"area": "north", "area_name": "North", "county": "upshire"},
            {"area": "007", "area_name": "Seven", "county": None},
        ],
        searches=[_search(rng) for _ in range(26)],
        listing_pages=pages,
        pages=[{**page, "html": _other_site(rng)} for page in pages],
        raw_cards=[_raw_card(rng) for _ in range(300)],
        listing_records=records + rng.choices(records, k=30) + [records[0]] * 120,
        daily_listings=sightings,
        lake_listings=lake_rows,
        warehouse_listings=warehouse_rows,
        bucket_objects=_generate_s3_objects(rng, sightings),
    )


def _listing(rng):
    listing_id = "hot" if rng.random() < 1 / 3 else rng.choice(IDS)
    price = {"a1": 250_000, "a12": 50_000}.get(listing_id) or rng.choice(PRICES)
    address = f"{rng.randint(1, 12)} {rng.choice(STREETS)}, {rng.choice(TOWNS)}"
    listed_date = day(-rng.choice([0, 20, 50, 110, 365, 385, 900])).isoformat()
    return {
        "id": listing_id,
        "listing_title": rng.choice([None, "", "Flat for sale", "House  for sale"]),
        "description": rng.choice(TEXTS),
        "listed_date": listed_date if rng.random() < 0.85 else rng.choice(DATES),
        "address": address if rng.random() < 0.85 else rng.choice([None, "", "EX1"]),
        "price": price,
        "bedrooms": rng.choice([0, 2, 2, 2, 3, -1]),
        "bathrooms": rng.randint(0, 2),
        "livingrooms": rng.randint(0, 1),
        "terms": _weighted_choice(rng, 0.3, TERMS, [repr(rng.choices(TAGS, k=2))]),
        "finger_print": f"{listing_id}{price}",
    }


def _sighting(rng):
    day_offset = rng.choice([1, 2, 6, 7, 20, 34, 49, 62])
    return {
        **_listing(rng),
        "search_id": rng.choice([1, 1, 2, rng.randint(3, 25), 99]),
        "area": rng.choice(AREAS),
        "snapshot_date": day(day_offset),
        "landed_at": timestamp_at(
            day_offset + rng.choice([0, 0, 0, 3, 4, 30, -20]), rng.choice([0, 1439])
        ),
    }


def _search(rng):
    return {
        "location": rng.choice(["upshire/north", "st mary's/café row", ""]),
        "area": rng.choice(AREAS),
        "minimum_beds": rng.randint(0, 3),
        "n_pages": rng.choice([None, -1, 0, 1, 4]),
    }


def _weighted_choice(rng, rare_probability, rare_values, common_values):
    return rng.choice(rare_values if rng.random() < rare_probability else common_values)


def _card_texts(rng):
    return {
        "listing_title": rng.choice(TEXTS[:4]),
        "description": rng.choice(TEXTS),
        "address": rng.choice(TOWNS + [None]),
        "date_text": _weighted_choice(rng, 0.05, BAD_DATE_TEXTS, DATE_TEXTS),
        "price_text": _weighted_choice(rng, 0.05, BAD_PRICE_TEXTS, PRICE_TEXTS),
        "tags": rng.choice([None, rng.choices([*TAGS, None], k=rng.randint(0, 3))]),
        "chips": rng.choice(
            [None, [_weighted_choice(rng, 0.03, BAD_CHIPS, CHIPS) for _ in range(3)]]
        ),
    }


def _raw_card(rng):
    card_metadata = {"search_id": 1, "crawl_date": day(0), "page_no": 1, "card_pos": 0}
    return {
        **card_metadata,
        "id": _weighted_choice(rng, 0.05, [None], IDS),
        **_card_texts(rng),
    }


def _fetch(rng):
    cards = [
        card_html(_weighted_choice(rng, 0.05, [None], IDS[:12]), **_card_texts(rng))
        for _ in range(rng.randint(0, 4))
    ]
    html = page_html(*cards, has_next=rng.random() < 0.7)
    if rng.random() < 0.3:
        html = rng.choice(HTML_CORRUPTIONS)(html)
    page_no = rng.choice([1, 1, 1, 2, 2, 3, 4, 7, 0, -1])
    search_id = rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 99])
    return fetch(
        html, page_no, search_id, on=rng.randint(0, 2), minutes=rng.choice([0, 5, 3000])
    )


def _other_site(rng):
    fragments = [
        "<nav>",
        "</nav>",
        "<li>",
        "</li>",
        "<H1>",
        "</h1>",
        "<div class='x ad'>",
        "</div>",
    ]
    fragments += ["a", " &amp ", "&copy;", "<script><h1>no</h1></script>", "<br>"]
    return _weighted_choice(rng, 0.05, [None], ["".join(rng.choices(fragments, k=14))])


def _record(rng, record_id):
    listing = _listing(rng)
    json_fields = [
        f'"{name}": {rng.choice(JSON_NUMBERS) if isinstance(value, int) else json.dumps(value)}'
        for name, value in listing.items()
        if rng.random() < (0.9 if name == "id" else 0.35)
    ]
    payload = "{" + ", ".join([*json_fields, '"agent": {"id": 1}']) + "}"
    return {
        "record_id": record_id,
        "search_id": rng.randint(1, 3),
        "received_at": timestamp_at(rng.randint(0, 3), rng.choice([0, 59, 60, 1439])),
        "payload": _weighted_choice(rng, 0.3, BAD_PAYLOADS, [payload]),
    }


def _generate_s3_objects(rng, sightings):
    keys = {
        "{snapshot_date}/{area}/{search_id}.parquet".format(**row)
        for row in sightings[:300]
    }
    keys |= {"lake/part-0.parquet", "Lake/part-0.parquet", "tmp/left over.parquet"}
    return [
        {
            "object_key": key,
            "size_bytes": rng.choice([0, 5, 5, 5]),
            "last_modified": timestamp_at(0),
        }
        for key in sorted(keys)
    ]
