"""Schemas for listing records and the jobs' input tables."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

LISTING_COLUMNS = (
    "id",
    "listing_title",
    "description",
    "listed_date",
    "address",
    "price",
    "bedrooms",
    "bathrooms",
    "livingrooms",
    "terms",
)
STORED_COLUMNS = (*LISTING_COLUMNS, "finger_print")
ROOM_COLUMNS = ("bedrooms", "bathrooms", "livingrooms")
NUMBER_COLUMNS = ("price", *ROOM_COLUMNS)
TEXT_COLUMNS = tuple(name for name in STORED_COLUMNS if name not in NUMBER_COLUMNS)

# Maximum length of a warehouse text column, in UTF-8 bytes.
TEXT_LIMIT_BYTES = 255

STORED_LISTING = StructType(
    [
        StructField(name, LongType() if name in NUMBER_COLUMNS else StringType())
        for name in STORED_COLUMNS
    ]
)


def listing_ddl(
    columns: tuple[str, ...] = STORED_COLUMNS, text_type: str = "string"
) -> str:
    """Return the DDL for the given listing columns, using ``text_type`` for text columns."""
    return ", ".join(
        f"{name} {'bigint' if name in NUMBER_COLUMNS else text_type}"
        for name in columns
    )


_FETCHES_SCHEMA = (
    "fetch_id bigint, search_id bigint, crawl_date date, page_no int, "
    "fetched_at timestamp_ntz, url string, html string"
)

INPUT_SCHEMAS = {
    "areas": "area string, area_name string, county string",
    "searches": "search_id bigint, location string, area string, minimum_beds int, n_pages int",
    "listing_pages": _FETCHES_SCHEMA,
    "restyled_pages": _FETCHES_SCHEMA,
    "raw_cards": (
        "card_id bigint, search_id bigint, crawl_date date, page_no int, card_pos int, "
        "id string, listing_title string, description string, address string, "
        "date_text string, price_text string, tags array<string>, chips array<string>"
    ),
    "listing_records": (
        "record_id bigint, search_id bigint, received_at timestamp_ntz, payload string"
    ),
    "daily_listings": (
        "row_id bigint, search_id bigint, area string, snapshot_date date, "
        f"landed_at timestamp_ntz, {listing_ddl(LISTING_COLUMNS)}"
    ),
    "lake_listings": listing_ddl(),
    "warehouse_listings": listing_ddl(),
    "bucket_objects": "object_key string, size_bytes bigint, last_modified timestamp_ntz",
    "pages": "page_id bigint, url string, html string",
}
