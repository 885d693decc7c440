"""Test multi-sink loads against a plain Python reference that loads one date at a time."""

from collections import defaultdict
from statistics import fmean

import pytest

from lintel.errors import RejectedInputError
from lintel.plans import queries, withdrawal
from lintel.plans.all_sources import SOURCE_ORIGIN, load_all_sources
from lintel.plans.backfill import Backfill
from lintel.plans.cleaning import build_clean_layer
from lintel.plans.daily_load import SINKS, Destinations, daily_load
from lintel.plans.guarded_load import GuardedLoad
from lintel.plans.ingest import read_crawls
from lintel.plans.store import as_batches, create_or_merge
from lintel.sources.lake import Lake
from lintel.sources.snapshots import DatedRejects, Snapshots
from lintel.sources.tables import Table
from lintel.sources.warehouse import Warehouse, scratch_warehouse
from tests.support import plain
from tests.support.builders import (
    card_html,
    day,
    fetch,
    frame,
    listing,
    listings_frame,
    timestamp_at,
    page_html,
    pages_frame,
    sighting,
    sightings_frame,
)
from tests.support.compare import assert_same_rows, table_rows

WEEK_SIGHTINGS = [
    sighting("a", 10, on=0),
    sighting("a", 10, on=0),
    sighting("a", 9, on=1),
    sighting("a", 10, on=2),
    sighting("b", 5, on=2),
    sighting("b", 5, on=2, description="repeated in its batch"),
    sighting("b", 5, on=3, description="edited later"),
]
WEEK_LAKE_SIGHTINGS = [WEEK_SIGHTINGS[n] for n in (0, 1, 2, 4, 5)]


def read_daily_batches(data_dir):
    pages = table_rows(data_dir, "listing_pages")
    listings = [row for row in plain.ingest(pages) if not row["error"]]
    dates = sorted({page["crawl_date"] for page in pages})
    return {
        date: [row for row in listings if row["crawl_date"] == date] for date in dates
    }


def test_daily_totals_match_reference(spark, data_dir):
    lake, expected = table_rows(data_dir, "lake_listings"), []
    for date, batch in read_daily_batches(data_dir).items():
        lake = plain.merge(lake, batch)
        staging, too_long = (
            [row for row in lake if plain.fits(row) == fits] for fits in (True, False)
        )
        for sink, rows in zip(SINKS, (batch, lake, staging, too_long)):
            totals = (
                len(rows),
                len({row["id"] for row in rows}),
                sum(row["price"] for row in rows),
            )
            expected.append((date, sink, *totals))
    assert_same_rows(queries.job_daily_load(spark, data_dir), expected)


def test_price_chart_from_pages_matches_reference(spark, data_dir):
    lake, prices_by_bedrooms = [], defaultdict(list)
    for batch in read_daily_batches(data_dir).values():
        lake = plain.merge(lake, batch)
    for row in lake:
        prices_by_bedrooms[row["bedrooms"]].append(row["price"])
    expected = [
        (bedrooms, fmean(prices)) for bedrooms, prices in prices_by_bedrooms.items()
    ]
    assert_same_rows(queries.job_pages_to_price_chart(spark, data_dir), expected)


def test_daily_load_is_incremental_idempotent_and_clears_emptied_dates(spark, tmp_path):
    short = card_html("short", price_text="£5")
    long = card_html("long", description="x" * 300)
    pages = pages_frame(
        spark,
        fetch(page_html(short, card_html(None))),
        fetch(page_html(short, long), search_id=404, on=1),
    )
    searches = frame(spark, "searches", [{"search_id": 1, "area": "north"}])
    with scratch_warehouse(spark) as warehouse:
        snapshots = Snapshots(spark, str(tmp_path / "s"))
        lake = Lake(spark, str(tmp_path / "l"))
        sinks = Destinations(
            snapshots, lake, warehouse, DatedRejects(spark, str(tmp_path / "q"))
        )

        first_run = daily_load(pages, searches, sinks, [day(0)])
        row_counts = {report.name: report.n_rows for report in first_run.reports}
        assert row_counts == {"snapshot": 1, "lake": 1, "staging": 1, "too_long": 0}
        assert first_run.reports[1].preview[0].finger_print == "short5"

        for dates in ([day(1)], None):
            daily_load(pages, searches, sinks, dates)
            assert_same_rows(
                snapshots.read().select("snapshot_date", "area", "id"),
                [
                    (day(0), "north", "short"),
                    (day(1), "unknown", "short"),
                    (day(1), "unknown", "long"),
                ],
            )
            assert_same_rows(lake.read().select("id"), [("short",), ("long",)])
            assert_same_rows(
                warehouse.read(warehouse.staging).select("id"), [("short",)]
            )
            assert_same_rows(
                warehouse.quarantine(warehouse.staging).select("id"), [("long",)]
            )
            assert_same_rows(sinks.quarantine.read().select("error"), [("no_id",)])

        daily_load(pages_frame(spark, fetch(page_html())), searches, sinks)
        assert_same_rows(snapshots.read().select("snapshot_date"), [(day(1),)] * 2)
        assert sinks.quarantine.read().isEmpty()


@pytest.fixture
def load_pages(spark, tmp_path):
    """Yield a function that runs the daily load on given pages, reusing the same sinks."""
    with scratch_warehouse(spark) as warehouse:
        snapshots = Snapshots(spark, str(tmp_path / "s"))
        lake = Lake(spark, str(tmp_path / "l"))
        sinks = Destinations(
            snapshots, lake, warehouse, DatedRejects(spark, str(tmp_path / "q"))
        )

        def load(*pages, **options):
            searches = frame(spark, "searches", [])
            result = daily_load(pages_frame(spark, *pages), searches, sinks, **options)
            row_counts = {row.sink: row.n_rows for row in result.totals.collect()}
            return row_counts, warehouse.folder(warehouse.staging)

        yield load


def test_staging_is_rewritten_only_when_lake_changes(load_pages):
    pages = [fetch(page_html(card_html(listing_id))) for listing_id in "aab"]
    first_run, unchanged_run, changed_run = (load_pages(page) for page in pages)
    assert first_run == unchanged_run
    assert changed_run[0]["staging"] == 2


def test_totals_reflect_rows_dropped_by_staging_load(load_pages, monkeypatch):
    def load_subset(warehouse, listings, edition, original=Warehouse.load_staging):
        original(warehouse, listings.filter("id = 'a'"), edition)

    monkeypatch.setattr(Warehouse, "load_staging", load_subset)
    cards = card_html("a"), card_html("b"), card_html("c", address="x" * 300)
    row_counts, _ = load_pages(fetch(page_html(*cards)))
    assert row_counts == {"snapshot": 3, "lake": 3, "staging": 1, "too_long": 0}


def test_fail_fast_load_of_blocked_pages_writes_nothing(load_pages, tmp_path):
    with pytest.raises(RejectedInputError, match="no_container"):
        load_pages(fetch("Access denied"), fail_fast=True)
    assert not list(tmp_path.iterdir())


def test_guarded_load_matches_reference(spark, data_dir):
    lake = table_rows(data_dir, "lake_listings")
    expected = []
    pages = table_rows(data_dir, "listing_pages")
    for date in sorted({page["crawl_date"] for page in pages}):
        crawls, stored = (
            plain.crawls([page for page in pages if page["crawl_date"] == date]),
            {},
        )
        for run_no, fetch_slice in ((1, slice(1)), (2, slice(None))):
            outcomes = {
                key: plain.ingest(
                    [
                        page
                        for fetches in by_page.values()
                        for page in fetches[fetch_slice]
                    ]
                )
                for key, by_page in crawls.items()
            }
            failed = {
                key
                for key, rows in outcomes.items()
                if any(row["error"] for row in rows)
            }
            passed = {key: rows for key, rows in outcomes.items() if key not in failed}
            status_counts = len(passed), len(failed), len(failed & stored.keys())
            stored |= passed
            lake = plain.merge(lake, sum(passed.values(), []))
            prices = [row["price"] for rows in stored.values() for row in rows]
            totals = len(prices), sum(prices), len(lake), sum(map(plain.fits, lake))
            expected.append((date, run_no, *status_counts, *totals))
    assert_same_rows(queries.job_guarded_load(spark, data_dir), expected)


def test_blocked_rerun_is_reported_or_rejected_without_data_loss(spark, tmp_path):
    pages = fetch(page_html(card_html("a"))), fetch("Access denied")
    valid, blocked = (read_crawls(pages_frame(spark, page)) for page in pages)
    with scratch_warehouse(spark) as warehouse:
        load = GuardedLoad(
            str(tmp_path), Lake(spark, str(tmp_path / "lake")), warehouse
        )
        with pytest.raises(RejectedInputError):
            load.run(blocked, fail_fast=True)
        assert not list(tmp_path.iterdir())
        for crawls in (blocked, valid, blocked):
            load.run(crawls)
        status_df = load.verdicts.read().select(
            "status", "error", "error_page", "ever_passed"
        )
        assert_same_rows(status_df, [("failed", "no_container", 1, True)])
        for df in (
            load.snapshots.read(),
            load.lake.read(),
            warehouse.read(warehouse.staging),
        ):
            assert_same_rows(df.select("id"), [("a",)])


def test_load_all_sources_matches_reference(spark, data_dir):
    records = {
        row["record_id"]: row for row in table_rows(data_dir, "listing_records")
    }.values()
    sources = {
        "pages": plain.ingest(table_rows(data_dir, "listing_pages")),
        "cards": map(plain.judge_stored, table_rows(data_dir, "raw_cards")),
        "records": [
            {
                **row,
                **plain.conform_payload(row["payload"]),
                "crawl_date": row["received_at"].date(),
            }
            for row in records
        ],
        "typed": [
            dict(
                row,
                finger_print=f"{row['id']}{row['price']}",
                crawl_date=row["snapshot_date"],
            )
            for row in table_rows(data_dir, "daily_listings")
        ],
    }
    batches = defaultdict(list)
    for source, rows in sources.items():
        for row in rows:
            if not row.get("error"):
                date = row["crawl_date"]
                batches[date].append({**row, "source": source, "seen_date": date})
    lake = table_rows(data_dir, "lake_listings")
    for date in sorted(batches):
        lake = plain.merge(lake, batches[date])
    inserted = [row for row in lake if "source" in row]
    assert {row["source"] for row in inserted} == set(sources)
    assert_same_rows(queries.job_load_all_sources(spark, data_dir), inserted)


def test_load_all_sources_is_idempotent(spark, tmp_path):
    record = {"search_id": 2, "received_at": timestamp_at(1)}
    records = [{**record, "payload": payload} for payload in ('{"id":"a"}', "")]
    sources = [
        pages_frame(spark, fetch(page_html(card_html("a"), card_html(None)))),
        frame(spark, "raw_cards", [{"search_id": 3, "crawl_date": day(0), "id": "b"}]),
        frame(spark, "listing_records", records),
        sightings_frame(spark, sighting("a", 0)),
    ]
    for _ in range(2):
        loaded = load_all_sources(
            str(tmp_path / "lake"), str(tmp_path / "rejects"), *sources
        )
        expected = [("pages", "a"), ("cards", "b"), ("typed", "a")]
        assert_same_rows(loaded.select("source", "id"), expected)
    assert_same_rows(
        Table(spark, str(tmp_path / "rejects")).read(),
        [
            ("pages", 1, day(0), '{"page_no":1,"card_pos":1}', "no_id"),
            ("records", 2, day(1), '{"record_id":2}', "bad_json"),
        ],
    )


def test_withdrawal_rolls_back_superseded_run(spark, tmp_path):
    first_run = [sighting(listing_id) for listing_id in ("held", "again", "only once")]
    second_run = [
        sighting("again", landed_at=timestamp_at(0, 5), description="second run")
    ]
    sightings = sightings_frame(spark, *first_run, *second_run)
    lake_by_source = Lake(spark, str(tmp_path), origin=SOURCE_ORIGIN)
    existing = listings_frame(spark, listing("held"))
    lake_by_source.create(
        existing.selectExpr("*", "'cards' AS source", "1L AS search_id")
    )
    lake = Lake(spark, str(tmp_path), origin=withdrawal.RUN_ORIGIN)
    withdrawal.load_runs(lake, sightings)
    Lake(spark, lake.path).compact()

    versions = []
    for expected in ([("again", "replaced"), (None, "deleted")], []):
        changes = withdrawal.withdraw_runs(
            lake, withdrawal.superseded_runs(sightings), sightings
        )
        assert_same_rows(changes.select("id", "action"), expected)
        assert_same_rows(Lake(spark, lake.path).read(), [listing("held"), *second_run])
        versions.append(lake.edition())
    assert versions[0] == versions[1]
    assert_same_rows(
        lake_by_source.read().select("id", "source"),
        [("held", "cards"), ("again", None)],
    )


def test_backfill_ledger_is_correct_when_resumed_after_compaction(spark, tmp_path):
    backfill = Backfill(
        spark, *[str(tmp_path / name) for name in ("snapshots", "lake", "ledger")]
    )
    sightings = sightings_frame(spark, *WEEK_SIGHTINGS)
    backfill.write(sightings, [day(0), day(1)])
    for _ in range(2):
        backfill.lake.compact()
    assert_same_rows(
        backfill.run(sightings),
        [
            (day(0), 2, 2, 20, 2),
            (day(1), 1, 1, 9, 3),
            (day(2), 3, 2, 10, 4),
            (day(3), 1, 0, 0, 4),
        ],
    )


def test_bulk_load_matches_incremental_load(spark, tmp_path):
    bulk = Lake(spark, str(tmp_path / "a"))
    incremental = Lake(spark, str(tmp_path / "b"))
    batches = as_batches(sightings_frame(spark, *WEEK_SIGHTINGS))
    for _ in range(2):
        create_or_merge(bulk, batches)
    for n in (0, 1, 1, 2, 3, 0):
        create_or_merge(incremental, batches.filter(batches.batch_date == day(n)))
    assert_same_rows(bulk.read(), WEEK_LAKE_SIGHTINGS)
    assert_same_rows(incremental.read_with_dates(), bulk.read_with_dates().collect())


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Snapshots, "replace_dates"), (Lake, "merge_in_date_order"), (Backfill, "record")],
)
def test_backfill_resumes_after_interruption_before_any_step(
    spark, tmp_path, monkeypatch, owner, step
):
    paths = [str(tmp_path / name) for name in ("snapshots", "lake", "ledger")]
    sightings = sightings_frame(spark, *WEEK_SIGHTINGS)
    original = getattr(owner, step)
    calls = []

    def fail_on_second_call(*args):
        calls.append(step)
        if len(calls) == 2:
            raise InterruptedError
        return original(*args)

    monkeypatch.setattr(owner, step, fail_on_second_call)
    with pytest.raises(InterruptedError):
        Backfill(spark, *paths).run(sightings, dates_per_step=2)

    resumed = Backfill(spark, *paths)
    assert resumed.pending_dates(sightings) == [day(2), day(3)]
    completed_runs = set((tmp_path / "snapshots").glob(f"*{day(0)}/*"))
    ledger = resumed.run(sightings)

    assert_same_rows(
        ledger,
        [
            (day(0), 2, 2, 20, 2),
            (day(1), 1, 1, 9, 3),
            (day(2), 3, 2, 10, 5),
            (day(3), 1, 0, 0, 5),
        ],
    )
    assert_same_rows(resumed.lake.read(), WEEK_LAKE_SIGHTINGS)
    assert_same_rows(resumed.snapshots.read(), WEEK_SIGHTINGS)
    assert len(completed_runs) == 1
    assert set((tmp_path / "snapshots").glob(f"*{day(0)}/*")) == completed_runs


def test_rebuild_overwrites_clean_layer(spark, tmp_path):
    for listing_id in ("old", "new"):
        build_clean_layer(sightings_frame(spark, sighting(listing_id)), str(tmp_path))
    assert_same_rows(Table(spark, str(tmp_path)).read().select("id"), [("new",)])
