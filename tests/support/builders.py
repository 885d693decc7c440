"""Builders for small test inputs. All listings, addresses and pages are synthetic."""

from datetime import date, datetime, timedelta
from html import escape

import pyarrow as pa
from pyarrow import parquet

from lintel.schema import INPUT_SCHEMAS

MONDAY = date(2024, 2, 5)
NEXT_LINK = "qimhss0 qimhss3 qimhss9 _194zg6t8"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_CARD_MARKUP = {
    "listing_title": '<h2 data-testid="listing-title">{}</h2>',
    "description": '<p class="m6hnz63 _194zg6t9">{}</p>',
    "address": '<address class="m6hnz62 _194zg6t9">{}</address>',
    "date_text": '<li class="jlg7241">{}</li>',
    "price_text": '<p data-testid="listing-price">{}</p>',
    "tags": '<div class="jc64990 jc64994 _194zg6tb">{}</div>',
    "chips": '<li class="_1wickv1"><span>{}</span></li>',
}


def day(n_days):
    return MONDAY + timedelta(days=n_days)


def timestamp_at(n_days, minutes=0):
    return datetime(2024, 2, 5) + timedelta(days=n_days, minutes=minutes)


def listing(listing_id, price=100_000, **changes):
    """Build a stored listing record, with ``changes`` overriding the defaults."""
    return {
        "id": listing_id,
        "listing_title": "2 bed flat for sale",
        "description": "Bright and quiet",
        "listed_date": "2024-01-15",
        "address": "1 High Street, Exampleton EX1",
        "price": price,
        "bedrooms": 2,
        "bathrooms": 1,
        "livingrooms": 1,
        "terms": "[]",
        "finger_print": f"{listing_id}{price}",
        **changes,
    }


def sighting(listing_id, price=100_000, on=0, **changes):
    """Build a listing snapshot record for a crawl ``on`` days after ``MONDAY``."""
    crawl_metadata = {
        "search_id": 1,
        "area": "north",
        "snapshot_date": day(on),
        "landed_at": timestamp_at(on),
    }
    return {**crawl_metadata, **listing(listing_id, price), **changes}


def card_html(listing_id, **texts):
    fragments = [
        _CARD_MARKUP[name].format(escape(text))
        for name, value in texts.items()
        for text in (value if isinstance(value, list) else [value])
        if text is not None
    ]
    id_attribute = "" if listing_id is None else f' id="{escape(listing_id)}"'
    return f'<div class="dkr2t82"{id_attribute}>{"".join(fragments)}</div>'


def page_html(*cards, has_next=False):
    href_attribute = ' href="?pn=2"' if has_next else ""
    return (
        f'<html><body><div data-testid="regular-listings">{"".join(cards)}</div>'
        '<div data-testid="pagination"><ul><li class="_14xj7k74">1</li></ul>'
        f'<div class="_14xj7k72"><a class="{NEXT_LINK}"{href_attribute}>Next</a></div></div></body></html>'
    )


def fetch(html, page_no=1, search_id=1, on=0, minutes=0):
    """Build a record for a fetched page."""
    return {
        "search_id": search_id,
        "crawl_date": day(on),
        "page_no": page_no,
        "fetched_at": timestamp_at(on, minutes),
        "url": "https://listings.example/",
        "html": html,
    }


def arrow_table(table_name, rows):
    """Build an Arrow table with the named input schema. The first column defaults to the row number."""
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    numbered_rows = [{schema.names[0]: n, **row} for n, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(numbered_rows, schema)


def frame(spark, table_name, rows):
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def sightings_frame(spark, *rows):
    return frame(spark, "daily_listings", rows)


def listings_frame(spark, *rows):
    return frame(spark, "lake_listings", rows)


def pages_frame(spark, *rows):
    return frame(spark, "listing_pages", rows)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        parquet.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
