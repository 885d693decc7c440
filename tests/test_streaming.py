"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from lintel.operators.records import RECORD_ERRORS
from lintel.sources import filesystem
from lintel.sources.inputs import copy_of_lake
from lintel.sources.tables import Table
from lintel.sql_files import load_sql
from lintel.streaming import queries
from lintel.streaming.job import AppendJob
from lintel.streaming.listings import CurrentListings, LakeMerge, ListingSpells
from lintel.streaming.pages import CrawlStatus, PageIngest
from lintel.streaming.prices import PriceDropAlerts, PriceStats, RollingPrices
from lintel.streaming.records import RecordLoad
from tests.support import plain
from tests.support.builders import (
    arrow_table,
    card_html,
    day,
    fetch,
    listing,
    listings_frame,
    timestamp_at,
    page_html,
    sighting,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, table_rows


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a job's inbox as one file and processes pending input."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_process(job, rows):
        filename = f"{len(list(inbox.iterdir()))}.parquet"
        parquet.write_table(arrow_table(job.input_name, rows), inbox / filename)
        job.catch_up(job.read_inbox(str(inbox)))

    return write_and_process


@pytest.fixture
def run_with_a_crash(spark, tmp_path, deliver, monkeypatch):
    """Run a job over three batches, simulating a crash just after the second batch's first write."""

    def run(job_type, rows, **options):
        def create_job():
            return job_type(spark, str(tmp_path / "job"), **options)

        def write_then_fail(*args, original_write=Table._write):
            original_write(*args)
            raise InterruptedError

        batch_size = len(rows) // 3
        deliver(create_job(), rows[:batch_size])
        if issubclass(job_type, AppendJob):
            deliver(create_job(), rows[batch_size : 2 * batch_size])
            uncommit_batch(create_job(), 1)
        else:
            with monkeypatch.context() as patcher, pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                patcher.setattr(Table, "_write", write_then_fail)
                deliver(create_job(), rows[batch_size : 2 * batch_size])
        deliver(create_job(), rows[2 * batch_size :])
        return create_job()

    return run


def uncommit_batch(job, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        Path(job.folder, "checkpoint", "commits", filename).unlink()


def read_shuffled_rows(data_dir, table_name):
    rows = table_rows(data_dir, table_name)
    return random.Random(5).sample(rows, len(rows))


def read_listings_in_arrival_order(data_dir):
    return sorted(
        table_rows(data_dir, "daily_listings"),
        key=lambda row: (row["landed_at"], row["row_id"]),
    )


def compute_page_outcomes(pages):
    checked_pages = [
        {**page, **plain.parse_page_status(page["html"])} for page in pages
    ]
    return [outcome for page in checked_pages for outcome in plain.validate_page(page)]


def compute_crawl_statuses(pages):
    for crawl_key, fetches_by_page in plain.crawls(pages).items():
        last_page = plain.chain(crawl_key, fetches_by_page)[-1]
        status = {None: "complete", "missing_page": "waiting"}.get(
            last_page["error"], "broken"
        )
        yield *crawl_key, sum(map(len, fetches_by_page.values())), len(
            fetches_by_page
        ), last_page["page_no"], status


def conform_records(records):
    return [
        {
            **row,
            "received_date": row["received_at"].date(),
            **plain.conform_payload(row["payload"]),
        }
        for row in {row["record_id"]: row for row in records}.values()
    ]


def compute_hourly_counts(records):
    counts_by_hour = defaultdict(Counter)
    for row in conform_records(records):
        hour_counts = counts_by_hour[row["received_date"], row["received_at"].hour]
        hour_counts.update({row["error"]: 1, "price": row["price"] or 0})
    return [
        (*hour_key, *[counts[key] for key in (None, *RECORD_ERRORS, "price")])
        for hour_key, counts in counts_by_hour.items()
    ]


def test_rolling_prices_quarantine_late_rows(run_with_a_crash, odd_dir):
    rows = read_shuffled_rows(odd_dir, "daily_listings")
    job = run_with_a_crash(RollingPrices, rows)
    assert_matches_sql(
        job.result(), load_sql("streaming", "stream_rolling_prices"), odd_dir
    )
    late_rows = [
        row for row in rows if (row["landed_at"].date() - row["snapshot_date"]).days > 3
    ]
    assert_same_rows(job.too_late(), late_rows)


@pytest.mark.parametrize("in_order", [True, False])
def test_alerts_are_emitted_once_and_withdrawn_only_for_out_of_order_input(
    run_with_a_crash, odd_dir, in_order
):
    rows = (
        read_listings_in_arrival_order(odd_dir)
        if in_order
        else read_shuffled_rows(odd_dir, "daily_listings")
    )
    job = run_with_a_crash(PriceDropAlerts, rows)
    assert_matches_sql(
        job.result(), load_sql("streaming", "stream_price_drop_alerts"), odd_dir
    )
    assert job.stored().filter("withdrawn").isEmpty() == in_order


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [(PriceDropAlerts, [("a", 5)]), (LakeMerge, [("a", 9), ("a", 5), ("b1", 23)])],
)
def test_handles_delivery_split_across_out_of_order_files(
    spark, tmp_path, job_type, expected
):
    rows = [sighting("a", 9), sighting("b1", 23), sighting("a", 5), sighting("b12", 3)]
    input_table = arrow_table("daily_listings", rows)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for mtime, start in enumerate([2, 0], start=1):
        parquet.write_table(input_table[start : start + 2], inbox / f"{mtime}.parquet")
        os.utime(inbox / f"{mtime}.parquet", (mtime, mtime))
    job = job_type(spark, str(tmp_path / "job"))
    job.catch_up(job.read_inbox(str(inbox), max_files_per_batch=1))
    assert_same_rows(job.result().select("id", "price"), expected)


def test_merge_handles_other_writers_replayed_batches_and_out_of_order_rows(
    spark, tmp_path, deliver
):
    job = LakeMerge(spark, str(tmp_path / "job"))
    deliver(job, [sighting("first", on=1)])
    uncommit_batch(job, 0)
    job.lake.merge(listings_frame(spark, listing("loaded"), listing("also loaded")))
    deliver(
        job,
        [sighting("loaded", on=2), sighting("first", on=0, description="overtaken")],
    )
    job.lake.compact()
    deliver(
        job,
        [sighting(listing_id, on=3) for listing_id in ("also loaded", "first", "new")],
    )
    assert_same_rows(
        job.result(), map(listing, ["first", "loaded", "also loaded", "new"])
    )
    assert_same_rows(job.out_of_order.read().select("description"), [("overtaken",)])


@pytest.mark.parametrize(
    "job_type",
    [
        LakeMerge,
        CurrentListings,
        ListingSpells,
        PriceDropAlerts,
        PageIngest,
        CrawlStatus,
        RecordLoad,
    ],
)
def test_batch_does_not_access_output_of_earlier_batches(
    spark, tmp_path, deliver, monkeypatch, job_type
):
    job = job_type(spark, str(tmp_path / "job"))
    call_counts = Counter()
    original_resolve = filesystem._resolve

    def resolve_spy(*args):
        call_counts[batch_id] += 1
        return original_resolve(*args)

    monkeypatch.setattr(filesystem, "_resolve", resolve_spy)
    for batch_id in range(3):
        record = {
            "record_id": batch_id,
            "received_at": timestamp_at(0),
            "payload": '{"id": "a"}',
        }
        page = {**fetch(page_html(card_html("a"))), "fetch_id": batch_id}
        deliver(job, [{**sighting("a", 9 - batch_id, on=batch_id), **page, **record}])
        for output_file in Path(job.folder).rglob("*.parquet"):
            output_file.write_text("made up for the test: no longer Parquet")
    assert call_counts[2] == call_counts[1]


def test_lake_merge_preserves_existing_rows_and_inserts_each_fingerprint_once(
    spark, run_with_a_crash, odd_dir
):
    job = run_with_a_crash(
        LakeMerge,
        read_listings_in_arrival_order(odd_dir),
        lake=copy_of_lake(spark, odd_dir),
    )
    expected_sql = f"SELECT * FROM lake_listings UNION ALL ({load_sql('streaming', 'stream_lake_merge')})"
    assert_matches_sql(job.result(), expected_sql, odd_dir)


def test_pages_are_ingested_or_quarantined_once(run_with_a_crash, odd_dir):
    pages = read_shuffled_rows(odd_dir, "listing_pages")
    job = run_with_a_crash(PageIngest, pages)
    outcomes = compute_page_outcomes(pages)
    assert_same_rows(job.result(), [row for row in outcomes if not row["error"]])
    assert_same_rows(job.quarantine(), [row for row in outcomes if row["error"]])


def test_crawl_status_with_pages_in_any_order(run_with_a_crash, odd_dir, monkeypatch):
    monkeypatch.setattr(CrawlStatus, "stretch_pages", 2)
    pages = read_shuffled_rows(odd_dir, "listing_pages")
    assert_same_rows(
        run_with_a_crash(CrawlStatus, pages).result(), compute_crawl_statuses(pages)
    )


def test_redelivered_records_are_loaded_once(run_with_a_crash, odd_dir):
    records = read_shuffled_rows(odd_dir, "listing_records")
    job = run_with_a_crash(RecordLoad, records)
    assert_same_rows(job.result(), compute_hourly_counts(records))
    assert_same_rows(
        job.listings(), [row for row in conform_records(records) if not row["error"]]
    )
    assert_same_rows(
        job.quarantine(), [row for row in conform_records(records) if row["error"]]
    )


def test_replayed_pages_and_records_match_reference(spark, sample_dir):
    pages, records = (
        table_rows(sample_dir, name) for name in ("listing_pages", "listing_records")
    )
    listings = [row for row in compute_page_outcomes(pages) if not row["error"]]
    assert_same_rows(queries.stream_page_ingest(spark, sample_dir), listings)
    assert_same_rows(
        queries.stream_crawl_status(spark, sample_dir), compute_crawl_statuses(pages)
    )
    assert_same_rows(
        queries.stream_record_load(spark, sample_dir), compute_hourly_counts(records)
    )


def test_late_fetches_update_crawl_status(spark, tmp_path, deliver):
    job = CrawlStatus(spark, str(tmp_path / "job"))
    arrivals = [
        (fetch(page_html(), page_no=2), (1, "waiting")),
        (fetch(page_html(has_next=True), minutes=5), (2, "complete")),
        (fetch(None, minutes=1), (2, "complete")),
        (fetch(None, minutes=9), (1, "broken")),
    ]
    for fetch_id, (page, expected) in enumerate(arrivals):
        deliver(job, [{**page, "fetch_id": fetch_id}])
        assert_same_rows(job.result().select("end_page", "status"), [expected])


def test_late_observation_merges_two_listing_sessions(spark, tmp_path, deliver):
    job = ListingSpells(spark, str(tmp_path / "job"))
    deliver(
        job, [sighting("a", 0, on=0), sighting("a", 7, on=28), sighting("a", 0, on=43)]
    )
    assert job.result().count() == 3
    deliver(job, [sighting("a", 9, on=14)])
    job.fold()
    assert len(job.table.table.commits()) == 1
    assert_same_rows(
        job.result(), [("a", day(0), day(28), 3, 7), ("a", day(43), day(43), 1, None)]
    )


def test_state_row_count_is_bounded_and_only_changed_listings_are_written(
    spark, tmp_path
):
    job = ListingSpells(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    listing_ids = [f'home\t{n}\n"é' for n in range(10_000)]
    for day_offset, batch_listing_ids in enumerate([listing_ids, listing_ids[:10]]):
        rows = [
            sighting(listing_id, 9 - day_offset, on=day_offset)
            for listing_id in batch_listing_ids
        ]
        parquet.write_table(
            arrow_table(job.input_name, rows), inbox / f"{day_offset}.parquet"
        )
        (query,) = job.start(job.read_inbox(str(inbox)), availableNow=True)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal <= 4096
    assert job.table.table.read().count() == len(listing_ids) + 10
    updated_rows = [
        (listing_id, day(0), day(1), 2, 8) for listing_id in listing_ids[:10]
    ]
    assert_same_rows(
        job.result(),
        updated_rows
        + [(listing_id, day(0), day(0), 1, 9) for listing_id in listing_ids[10:]],
    )


def test_statistics_are_published_after_every_batch(spark, tmp_path, deliver):
    job = PriceStats(spark, str(tmp_path / "job"))
    for price, expected in [
        (10, (1, 10, 10, 10.0)),
        (20, (2, 10, 20, 15.0)),
        (10, (2, 10, 20, 15.0)),
    ]:
        deliver(job, [sighting("a", price)] * 2)
        assert_same_rows(job.result().drop("bedrooms"), [expected])
