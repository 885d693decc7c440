"""Test queries over saved pages against a plain Python, page-by-page reference implementation."""

import pytest
from pyspark.sql.functions import col

from lintel.audits.queries import page_count_audit
from lintel.operators import crawls, manifests, pages, queries
from lintel.operators.ranges import explode_range
from tests.support import plain
from tests.support.builders import fetch, frame, page_html, pages_frame
from tests.support.compare import assert_same_rows, table_rows


@pytest.fixture
def fetches(data_dir):
    return table_rows(data_dir, "listing_pages")


def test_extract_element_matches_reference(spark, data_dir, fetches):
    expected = [
        (page["fetch_id"], test_id, element is not None, plain.text_of(element))
        for page in fetches
        for test_id in ("regular-listings", "pagination")
        for element in [plain.tree(page["html"]).first("div", test_id=test_id)]
    ]
    assert_same_rows(queries.extract_element(spark, data_dir), expected)


def test_page_has_next_matches_reference(spark, data_dir, fetches):
    expected = [{**page, **plain.parse_page_status(page["html"])} for page in fetches]
    assert_same_rows(queries.page_has_next(spark, data_dir), expected)


def test_page_link_count_matches_reference(spark, data_dir, fetches):
    pagers = {
        page["fetch_id"]: plain.tree(page["html"]).first("div", test_id="pagination")
        for page in fetches
    }
    expected = [
        (fetch_id, pager and len(pager.every("li", "_14xj7k74")))
        for fetch_id, pager in pagers.items()
    ]
    assert_same_rows(queries.page_link_count(spark, data_dir), expected)


def test_card_extraction_matches_reference(spark, data_dir, fetches):
    cards = [
        {**page, **card}
        for page in fetches
        for card in plain.parse_listing_cards(page["html"])
    ]
    assert_same_rows(queries.explode_cards(spark, data_dir), cards)
    text_fields = ("listing_title", "description", "address")
    filled_cards = [
        {**card, **{name: card[name] or "" for name in text_fields}} for card in cards
    ]
    assert_same_rows(queries.extract_text_fields(spark, data_dir), filled_cards)


def test_page_chain_matches_reference(spark, data_dir, fetches):
    expected = [
        page for item in plain.crawls(fetches).items() for page in plain.chain(*item)
    ]
    assert_same_rows(queries.page_chain(spark, data_dir), expected)


def test_refetch_manifest_matches_reference(spark, data_dir, fetches):
    urls = dict(queries.search_url(spark, data_dir).collect())
    expected = []
    for crawl_key, fetches_by_page in plain.crawls(fetches).items():
        last_page = plain.chain(crawl_key, fetches_by_page)[-1]
        for page_no in range(
            last_page["page_no"], max(last_page["page_no"], *fetches_by_page) + 1
        ):
            attempts = fetches_by_page.get(page_no, [])
            reason = (
                plain.parse_page_status(attempts[-1]["html"])["error"]
                if attempts
                else "missing_page"
            )
            url = f"{urls[crawl_key[0]]}&pn={page_no}" if crawl_key[0] in urls else None
            if last_page["error"] and reason:
                expected.append((*crawl_key, page_no, reason, len(attempts), url))
    assert_same_rows(queries.refetch_manifest(spark, data_dir), expected)


def test_page_count_audit_matches_reference(spark, data_dir, fetches):
    last_pages = [plain.chain(*item)[-1] for item in plain.crawls(fetches).items()]
    expected = []
    for search in table_rows(data_dir, "searches"):
        search_last_pages = [
            page for page in last_pages if page["search_id"] == search["search_id"]
        ]
        n_complete = sum(not page["error"] for page in search_last_pages)
        pages_needed = max(
            (page["page_no"] for page in search_last_pages), default=None
        )
        excess_pages = max(search["n_pages"] or 1, 1) - (pages_needed or 0)
        if excess_pages < 0 or not n_complete:
            verdict = "too_few" if excess_pages < 0 else "unknown"
        else:
            verdict = "too_many" if excess_pages else "right"
        expected.append(
            (search["search_id"], search["n_pages"], n_complete, pages_needed, verdict)
        )
    assert_same_rows(page_count_audit(spark, data_dir), expected)


def test_uses_latest_fetch_even_if_invalid_and_breaks_ties_by_fetch_id(spark):
    has_next_html = page_html(has_next=True)
    last_page_html = page_html()
    pages_df = pages_frame(
        spark,
        fetch(last_page_html, page_no=1),
        fetch(has_next_html, page_no=1),
        fetch(None, page_no=2, minutes=9),
        fetch(has_next_html, page_no=2),
        fetch(has_next_html, page_no=2**31 - 1),
    )
    chain_df = crawls.get_reachable_pages(pages.check_pages(pages_df)).select(
        "page_no", "fetch_id", "error"
    )
    assert_same_rows(chain_df, [(1, 2, None), (2, 3, "no_container")])


def test_manifest_accepts_custom_base_url(spark):
    searches_df = frame(
        spark, "searches", [{"location": "a b/é", "minimum_beds": 0, "n_pages": 1}]
    )
    (page,) = manifests.page_manifest(
        searches_df, "https://other.example/buy/"
    ).collect()
    assert page.url == (
        "https://other.example/buy/a b/é/?beds_min=0"
        "&is_retirement_home=false&is_shared_ownership=false&pn=1"
    )


def test_explode_range_returns_all_values_across_chunks(spark):
    bounds = [(1, 1), (1, 3), (1, 4), (5, 11), (2**31 - 5, 2**31 - 1)]
    bounds_df = spark.createDataFrame(bounds, "a int, b int")
    expected = [(a, b, n) for a, b in bounds for n in range(a, b + 1)]
    assert_same_rows(
        explode_range(bounds_df, col("a"), col("b"), "n", chunk=3), expected
    )
