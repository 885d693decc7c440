"""Test the ingestion jobs."""

from collections import defaultdict
from dataclasses import replace

import pytest

from lintel.errors import RejectedInputError
from lintel.operators.selectors import DEFAULT_SITE, by_class
from lintel.plans import queries
from lintel.plans.ingest import (
    ingest,
    ingest_valid_crawls,
    rebuild_listings,
    validate_cards,
)
from lintel.schema import STORED_COLUMNS
from lintel.sources.tables import Table
from tests.support import plain
from tests.support.builders import card_html, day, fetch, frame, page_html, pages_frame
from tests.support.compare import assert_same_rows, table_rows

GOOD = card_html("good", price_text="£5")
BAD = card_html("bad", price_text="POA")


@pytest.fixture
def outcomes(data_dir):
    return plain.ingest(table_rows(data_dir, "listing_pages"))


def test_listings_match_reference(spark, data_dir, outcomes):
    expected = [row for row in outcomes if not row["error"]]
    assert_same_rows(queries.job_ingest(spark, data_dir), expected)


def test_rejects_match_reference(spark, data_dir, outcomes):
    expected = [row for row in outcomes if row["error"]]
    assert_same_rows(queries.ingest_rejects(spark, data_dir), expected)


def test_strict_ingest_reports_status_per_crawl(spark, data_dir, outcomes):
    by_crawl = defaultdict(list)
    for row in outcomes:
        by_crawl[row["search_id"], row["crawl_date"]].append(row)
    expected = []
    for crawl_key in plain.crawls(table_rows(data_dir, "listing_pages")):
        rows = by_crawl[crawl_key]
        if first_reject := next((row for row in rows if row["error"]), None):
            error_details = (
                first_reject["error"],
                first_reject["page_no"],
                first_reject["card_pos"],
            )
            expected.append((*crawl_key, "failed", *error_details, 0, 0))
        else:
            price_sum = sum(row["price"] for row in rows)
            expected.append((*crawl_key, "ok", None, None, None, len(rows), price_sum))
    assert {row[2] for row in expected} == {"ok", "failed"}
    assert_same_rows(queries.job_ingest_strict(spark, data_dir), expected)


def test_parses_populated_and_empty_cards(spark, tmp_path):
    full_card = card_html(
        "listing_101",
        price_text="£425,000",
        listing_title="3 bed flat for sale",
        address="1 High Street",
        description="Garden & garage",
        chips=["3 beds", "2 baths"],
        tags=["Freehold"],
        date_text="Listed on 1st Mar 2024",
    )
    html = card_html("outside_the_container") + page_html(
        full_card, card_html("listing_102")
    )
    listings = ingest(pages_frame(spark, fetch(html)), str(tmp_path))
    text_fields = (
        "3 bed flat for sale",
        "Garden & garage",
        "2024-03-01",
        "1 High Street",
    )
    assert_same_rows(
        listings.select(*STORED_COLUMNS),
        [
            (
                "listing_101",
                *text_fields,
                425000,
                3,
                2,
                0,
                "['Freehold']",
                "listing_101425000",
            ),
            ("listing_102", "", "", "", "", 0, 0, 0, 0, "[]", "listing_1020"),
        ],
    )


def test_bad_card_or_missing_page_does_not_drop_valid_cards(spark, tmp_path):
    pages = pages_frame(spark, fetch(page_html(BAD, GOOD, has_next=True)))
    assert_same_rows(
        ingest(pages, str(tmp_path)).select("card_pos", "id"), [(1, "good")]
    )
    assert_same_rows(
        Table(spark, str(tmp_path)).read(),
        [
            (1, day(0), 1, 0, "bad", "bad_price"),
            (1, day(0), 2, None, None, "missing_page"),
        ],
    )


def test_selectors_are_configurable(spark, tmp_path):
    pages = pages_frame(spark, fetch(page_html(GOOD.replace("dkr2t82", "tile"))))
    site = replace(DEFAULT_SITE, card=by_class("div", "tile"))
    assert_same_rows(ingest(pages, str(tmp_path), site).select("id"), [("good",)])


def test_only_valid_crawls_are_written(spark, tmp_path):
    pages = pages_frame(
        spark,
        fetch(page_html(GOOD, has_next=True)),
        fetch(page_html(BAD), page_no=2),
        fetch(page_html(GOOD), search_id=2),
        fetch(page_html(BAD), search_id=2, page_no=2),
    )
    ingest_valid_crawls(pages, str(tmp_path))
    assert_same_rows(
        Table(spark, str(tmp_path)).read().select("search_id", "id"), [(2, "good")]
    )


def test_price_sum_overflow_does_not_affect_other_crawls(spark, tmp_path):
    max_card = card_html("dear", price_text=str(2**63 - 1))
    crawls = [
        (max_card, max_card, card_html(None)),
        (max_card, max_card),
        (card_html("a", price_text="£5"),),
    ]
    pages = [fetch(page_html(*cards), search_id=n) for n, cards in enumerate(crawls)]
    status_df = ingest_valid_crawls(pages_frame(spark, *pages), str(tmp_path))
    expected = [("failed", 0), ("ok", None), ("ok", 5)]
    assert_same_rows(status_df.select("status", "price_sum"), expected)


def test_fail_fast_writes_nothing(spark, tmp_path):
    pages = pages_frame(
        spark, fetch(page_html(GOOD)), fetch(page_html(GOOD, BAD), search_id=2)
    )
    with pytest.raises(
        RejectedInputError, match="bad_price at search_id=2.*card_pos=1"
    ):
        ingest_valid_crawls(pages, str(tmp_path), fail_fast=True)
    assert not list(tmp_path.iterdir())


def test_rejected_cards_are_quarantined_with_raw_fields(spark, tmp_path):
    cards = frame(
        spark,
        "raw_cards",
        [{"id": "a"}, {"id": "b", "price_text": "POA", "chips": [""]}],
    )
    output_path = str(tmp_path / "listings")
    quarantine_path = str(tmp_path / "rejects")

    rebuild_listings(cards, output_path, quarantine_path)

    assert_same_rows(Table(spark, output_path).read().select("finger_print"), [("a0",)])
    rejects = Table(spark, quarantine_path).read()
    assert rejects.columns == [*cards.columns, "error"]
    assert_same_rows(
        rejects.select("price_text", "address", "error"), [("POA", None, "bad_price")]
    )
    with pytest.raises(RejectedInputError, match="bad_price"):
        validate_cards(cards, quarantine_path, fail_fast=True)
    assert (
        validate_cards(
            cards.filter("id = 'a'"), quarantine_path, fail_fast=True
        ).count()
        == 1
    )
