"""Test selector drift detection and repair after the site renames its CSS classes."""

import re
from collections import defaultdict

import pytest

from lintel.audits import queries, site_changes
from lintel.audits.site_changes import (
    extract_field_evidence,
    infer_classes,
    infer_site_selectors,
    recover_fields,
    recover_missing,
    repair_selectors,
)
from lintel.operators.pages import count_page_links, extract_cards
from lintel.operators.selectors import CARD_FIELDS, DEFAULT_SITE, SiteSelectors
from lintel.plans.ingest import read_crawls
from lintel.plans.queries import job_recover_crawls
from tests.support import plain
from tests.support.builders import NEXT_LINK, card_html, fetch, page_html, pages_frame
from tests.support.compare import assert_same_rows, table_rows

RENAMED_CSS_CLASSES = {
    "m6hnz62 _194zg6t9": "where",
    "_1wickv1": "chip x9",
    "jlg7241": "when",
}
UNRELATED_HTML = '<div class="badge">Video tour</div><li class="agent">Call us</li>'


def build_results_page(class_renames):
    cards = [
        card_html(
            f"h{n}",
            address=f"{n} High Street",
            date_text=f"Listed on {n} Mar 2024",
            chips=[f"{n} beds", "1 bath"],
        ).replace("<address", UNRELATED_HTML + "<address")
        for n in range(1, 6)
    ]
    html = page_html(*cards)
    for old, new in class_renames.items():
        html = html.replace(old, new)
    return html


def test_selector_drift_matches_reference(spark, data_dir):
    cards_by_date = defaultdict(list)
    for page in table_rows(data_dir, "listing_pages"):
        cards_by_date[page["crawl_date"]] += plain.parse_listing_cards(page["html"])
    expected = []
    for field in CARD_FIELDS:
        prev_fill_rate = None
        for date, cards in sorted(cards_by_date.items()):
            n_found = sum(card[field] not in (None, []) for card in cards)
            fill_rate = n_found / len(cards)
            drifted = prev_fill_rate is not None and prev_fill_rate - fill_rate > 0.05
            expected.append(
                (date, field, len(cards), n_found, fill_rate, prev_fill_rate, drifted)
            )
            prev_fill_rate = fill_rate
    assert_same_rows(queries.selector_drift(spark, data_dir), expected)


def test_repaired_selectors_extract_same_cards_before_and_after_rename(spark):
    pages_df = pages_frame(
        spark,
        fetch(build_results_page({})),
        fetch(build_results_page(RENAMED_CSS_CLASSES), on=1),
    )
    evidence_df = extract_field_evidence(pages_df)
    classes_df = infer_classes(evidence_df)
    assert_same_rows(
        classes_df,
        [
            ("address", "where", 5, 1.0),
            ("chips", "chip x9", 5, 1.0),
            ("date_text", "when", 5, 1.0),
        ],
    )
    recovered_df = recover_fields(evidence_df, classes_df).filter("id = 'h2'")
    assert_same_rows(
        recovered_df.select("fetch_id", "field", "texts"),
        [
            (2, "address", ["2 High Street"]),
            (2, "chips", ["2 beds", "1 bath"]),
            (2, "date_text", ["Listed on 2 Mar 2024"]),
        ],
    )
    cards_df = extract_cards(pages_df.select("html"), repair_selectors(classes_df))
    assert_same_rows(cards_df, plain.parse_listing_cards(build_results_page({})) * 2)


def test_unchanged_site_keeps_default_selectors(spark):
    pages_df = pages_frame(
        spark, fetch(build_results_page({})), fetch(build_results_page({}), on=1)
    )
    assert infer_site_selectors(pages_df) == DEFAULT_SITE


def test_infers_renamed_card_selector_then_field_selectors(spark):
    redesigned_html = build_results_page({**RENAMED_CSS_CLASSES, "dkr2t82": "tile"})
    pages_df = pages_frame(
        spark, fetch(build_results_page({})), fetch(redesigned_html, on=1)
    )
    selectors = SiteSelectors.from_json(infer_site_selectors(pages_df).to_json())
    assert selectors.card.classes == ("dkr2t82", "tile")
    cards_df = extract_cards(pages_df.select("html"), selectors)
    assert_same_rows(cards_df, plain.parse_listing_cards(build_results_page({})) * 2)


@pytest.mark.parametrize("spelling", ["tile", "t&#105;le"])
def test_selector_inference_parses_pages_once(spark, monkeypatch, spelling):
    parsed_page_counts = []
    original_extract = site_changes.extract

    def extract_spy(pages_df, fields):
        parsed_page_counts.append(pages_df.count())
        return original_extract(pages_df, fields)

    monkeypatch.setattr(site_changes, "extract", extract_spy)
    redesigned_page = fetch(
        build_results_page({**RENAMED_CSS_CLASSES, "dkr2t82": spelling}), on=1
    )
    selectors = infer_site_selectors(
        pages_frame(spark, *[fetch(build_results_page({}))] * 3, redesigned_page)
    )
    assert parsed_page_counts == [4]
    assert (selectors.card.classes[1:], selectors.address.classes[1:]) == (
        ("tile",),
        ("where",),
    )


def test_inference_uses_renamed_cards_on_mixed_pages_and_ignores_other_elements(spark):
    def prepend_old_card(html):
        return html.replace(
            '"regular-listings">', f'"regular-listings">{card_html("old")}'
        )

    pages = [
        build_results_page({}),
        build_results_page({"dkr2t82": "tile"}),
        prepend_old_card(
            build_results_page({"dkr2t82": "wide tile", "jlg7241": "when"})
        ),
        prepend_old_card(build_results_page({"dkr2t82": "advert", "jlg7241": "since"})),
    ]
    selectors = infer_site_selectors(pages_frame(spark, *map(fetch, pages)))
    assert (selectors.card.classes[1:], selectors.date_text.classes[1:]) == (
        ("tile",),
        ("when",),
    )


def test_selector_repair_recovers_fields_missing_on_latest_crawl_date(
    spark, sample_dir
):
    pages = {page["fetch_id"]: page for page in table_rows(sample_dir, "listing_pages")}
    recovered_rows = queries.selector_repair(spark, sample_dir).collect()
    assert {row.field for row in recovered_rows} == {"address", "description", "chips"}
    for row in recovered_rows:
        page = pages[row.fetch_id]
        assert page["crawl_date"] == max(
            saved_page["crawl_date"] for saved_page in pages.values()
        )
        (old_class,) = getattr(DEFAULT_SITE, row.field).classes
        restored_card = plain.parse_listing_cards(
            page["html"].replace(row.css_class, old_class)
        )[row.card_pos]
        assert restored_card[row.field] == (
            row.texts if row.field == "chips" else row.texts[0]
        )


@pytest.mark.parametrize("renamed", [RENAMED_CSS_CLASSES, {}])
def test_all_fields_of_a_renamed_card_are_recovered(spark, renamed):
    redesigned_html = build_results_page({**renamed, "dkr2t82": "tile"})
    pages_df = pages_frame(
        spark, fetch(build_results_page({})), fetch(redesigned_html, on=1)
    )
    assert_same_rows(
        recover_missing(pages_df)
        .filter("id = 'h2'")
        .select("fetch_id", "field", "texts"),
        [
            (2, "address", ["2 High Street"]),
            (2, "chips", ["2 beds", "1 bath"]),
            (2, "date_text", ["Listed on 2 Mar 2024"]),
        ],
    )


def test_ingest_handles_renamed_pager_and_follows_only_next_link(spark):
    def build_redesigned_page(*cards, href_attr=""):
        return (
            f'<div data-testid="regular-listings">{"".join(cards)}</div>'
            '<div data-testid="pagination"><div class="bar">'
            '<div class="back"><a class="button" href="?pn=1">First</a></div>'
            '<li class="number">1</li><li class="number now">2</li><li class="gap">…</li>'
            f'<div class="onward"><a class="button" {href_attr}> Next </a></div></div></div>'
        )

    pages_df = pages_frame(
        spark,
        fetch(page_html()),
        fetch(build_redesigned_page(card_html("a"), href_attr='href="?pn=2"'), on=1),
        fetch(build_redesigned_page(card_html("b")), page_no=2, on=1),
    )
    selectors = infer_site_selectors(pages_df)
    assert selectors.next_box.classes[1:] == ("onward",)
    assert read_crawls(pages_df, selectors).rejects.isEmpty()
    assert_same_rows(
        read_crawls(pages_df, selectors).listings.select("id"), [("a",), ("b",)]
    )
    assert_same_rows(
        count_page_links(pages_df, selectors).select("n_links"), [(1,), (2,), (2,)]
    )


def restore_original_classes(html):
    """Restore a sample page's original CSS classes, identifying elements by surrounding markup."""
    replacements = [
        (r'(<div class=)"[^"]*"(?=><a [^>]*>Next)', "_14xj7k72"),
        (r'(<a class=)"[^"]*"', NEXT_LINK),
        (r"""(<address class=)["'][^"']*["']""", "m6hnz62 _194zg6t9"),
        (r"""(<p class=)["']\w+\s+\w+["']""", "m6hnz63 _194zg6t9"),
        (r"""(<div class=)["']\w+\s+\w+\s+\w+["']""", "jc64990 jc64994 _194zg6tb"),
        (r"""(<li class=)["']\w+["'](?=><span)""", "_1wickv1"),
        (r"""(<li class=)["']\w+["'](?=>[^<]|></li)""", "jlg7241"),
    ]
    for card_class in re.findall(r"<style>\.(\w+)>p", html or ""):
        html = html.replace(card_class, "dkr2t82")
        for pattern, css_class in replacements:
            html = re.sub(pattern, rf'\1"{css_class}"', html, flags=re.IGNORECASE)
    return html


def test_recovered_sample_crawls_match_crawls_with_original_classes(spark, sample_dir):
    pages_by_crawl, expected = defaultdict(list), []
    for page in table_rows(sample_dir, "restyled_pages"):
        pages_by_crawl[page["search_id"], page["crawl_date"]].append(page)
    for crawl_key, pages in pages_by_crawl.items():
        versions = pages, [
            {**page, "html": restore_original_classes(page["html"])} for page in pages
        ]
        errors = [
            plain.chain(crawl_key, plain.crawls(version)[crawl_key])[-1]["error"]
            for version in versions
        ]
        outcomes = map(plain.ingest, versions)
        before, after = ([row for row in rows if not row["error"]] for rows in outcomes)
        text_fields = ["description", "address", "listed_date", "terms"]
        non_empty_counts = [
            sum(row[name] not in ("", "[]") for row in after) for name in text_fields
        ]
        total_rooms = sum(
            row["bedrooms"] + row["bathrooms"] + row["livingrooms"] for row in after
        )
        total_price = sum(row["price"] for row in after)
        expected.append(
            (
                *crawl_key,
                *errors,
                len(before),
                len(after),
                *non_empty_counts,
                total_price,
                total_rooms,
            )
        )
    assert_same_rows(job_recover_crawls(spark, sample_dir), expected)
