"""End-to-end CLI tests, from ingesting saved pages to promoting the warehouse table."""

from dataclasses import replace

import pytest

from lintel.catalog import all_queries
from lintel.cli import main
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors, by_class
from lintel.sources.lake import Lake
from lintel.sources.page_files import save_pages
from tests.support.builders import (
    card_html,
    fetch,
    listing,
    page_html,
    pages_frame,
    sighting,
    sightings_frame,
    write_tables,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that points each path option at a temp directory of the same name."""
    (tmp_path / "data").mkdir()
    write_tables(
        tmp_path / "data",
        lake_listings=[listing("old", 7)] * 2,
        daily_listings=[sighting("typed", 3)],
    )

    def run_command(command, *path_options):
        main(
            [
                *command.split(),
                *[f"--{name}={tmp_path / name}" for name in path_options],
            ]
        )

    yield run_command
    for table in ("listings", "listings_staging"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _, *_ in lines] == list(all_queries())


def test_query_prints_result_or_writes_parquet(spark, run, tmp_path, capsys):
    run("query price_stats", "data")
    assert "7.0" in capsys.readouterr().out
    run("query price_stats", "data", "output")
    assert_same_rows(spark.read.parquet(str(tmp_path / "output")), [(2, 7, 7, 7.0)])


def test_loads_html_files_and_promotes_to_production(spark, run, tmp_path):
    pages = [
        fetch(page_html(card_html(listing_id)), on=n)
        for n, listing_id in enumerate(["new", "tomorrow"])
    ]
    save_pages(pages_frame(spark, *pages), str(tmp_path / "html"))

    run(f"import-lake --source={tmp_path}/data/lake_listings.parquet", "lake")
    run("compact", "lake")
    run(
        "daily-load --date 2024-02-05",
        "data",
        "html",
        "snapshots",
        "lake",
        "warehouse",
        "quarantine",
    )
    run("promote", "warehouse")

    assert_same_rows(spark.table("listings").select("id"), [("old",), ("new",)])


def test_stream_after_backfill_merges_only_new_records(spark, run, tmp_path):
    run("backfill", "data", "snapshots", "lake", "ledger")
    incoming_df = sightings_frame(spark, sighting("typed", 3), sighting("typed", 2))
    incoming_df.write.parquet(str(tmp_path / "inbox"))
    run("stream lake-merge", "inbox", "folder", "lake")
    assert_same_rows(
        Lake(spark, str(tmp_path / "lake")).read().select("price"), [(3,), (2,)]
    )


def test_list_objects_prints_bucket_keys(run, tmp_path, capsys):
    (tmp_path / "bucket" / "_log").mkdir(parents=True)
    (tmp_path / "bucket" / "_log" / "0.json").write_text("{}")
    run("list-objects", "bucket")
    assert "_log/0.json" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("load", "locations"),
    [("daily", ["snapshots", "quarantine"]), ("guarded", ["crawls"])],
)
def test_strict_load_exits_on_first_error(spark, run, tmp_path, load, locations):
    save_pages(pages_frame(spark, fetch("Access denied")), str(tmp_path / "html"))
    with pytest.raises(SystemExit, match="no_container"):
        run(f"{load}-load --strict", "data", "html", "lake", "warehouse", *locations)


def test_loads_runs_and_other_sources_into_same_lake(spark, run, tmp_path):
    run(f"import-lake --source={tmp_path}/data/lake_listings.parquet", "lake")
    run("load-runs", "data", "lake")
    run("load-all", "data", "lake", "quarantine")
    run("recover-crawls", "data", "recovered", "quarantine")
    prices_df = Lake(spark, str(tmp_path / "lake")).read().select("price")
    assert_same_rows(prices_df, [(7,), (7,), (3,)])


def test_printed_selectors_round_trip_through_json(run, tmp_path, capsys):
    (tmp_path / "selectors").write_text(
        '{"card": {"tag": "article", "classes": ["tile"]}}'
    )
    run("repair-selectors", "data", "selectors")
    expected = replace(DEFAULT_SITE, card=by_class("article", "tile"))
    assert SiteSelectors.from_json(capsys.readouterr().out) == expected


def test_missing_lake_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no table at"):
        run("compact", "lake")
