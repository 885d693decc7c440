"""Dry runs of the batch jobs against a data folder.

Input tables are read-only. All output goes to a scratch folder, and jobs that modify the lake
or the warehouse operate on a copy there.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lintel.analytics import prices
from lintel.operators.crawls import PAGE_KEYS
from lintel.operators.merge import ON_ID_AND_PRICE, with_finger_print
from lintel.operators.picks import first_per_key
from lintel.plans import ingest, store, withdrawal
from lintel.plans.all_sources import load_all_sources
from lintel.plans.backfill import Backfill
from lintel.plans.cleaning import build_clean_layer
from lintel.plans.daily_load import Destinations, daily_load
from lintel.plans.guarded_load import GuardedLoad
from lintel.plans.recovery import recover_crawls
from lintel.sources.inputs import (
    copy_of_lake,
    read_input,
    read_lake,
    read_pages,
    read_sightings,
    repartition_scan,
)
from lintel.sources.lake import Lake
from lintel.sources.scratch import materialize, scratch_folder
from lintel.sources.snapshots import DatedRejects, Snapshots
from lintel.sources.tables import publish
from lintel.sources.warehouse import scratch_warehouse


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings from each crawl's reachable pages, quarantining invalid pages and cards."""
    return ingest.ingest(read_pages(spark, data_dir), scratch_folder(spark, "rejects"))


def job_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict per crawl; any invalid page or card rejects the whole crawl."""
    pages = read_pages(spark, data_dir)
    return ingest.ingest_valid_crawls(pages, scratch_folder(spark, "listings"))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page and card rejected during ingestion, with its position and error."""
    rejects = ingest.read_crawls(read_pages(spark, data_dir)).rejects
    return publish(rejects, scratch_folder(spark, "rejects"))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each raw card is accepted, with its first validation error if not."""
    cards = repartition_scan(read_input(spark, data_dir, "raw_cards"))
    validated = ingest.validate_cards(cards, scratch_folder(spark, "rejects"))
    return validated.select(
        "card_id", "id", col("error").isNull().alias("accepted"), "error"
    )


def cards_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild typed, fingerprinted listings from the raw cards."""
    cards = repartition_scan(read_input(spark, data_dir, "raw_cards"))
    folder = scratch_folder(spark, "rebuild")
    return ingest.rebuild_listings(cards, f"{folder}/listings", f"{folder}/rejects")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer: one current row per listing, with placeholders replaced by nulls."""
    return build_clean_layer(
        read_sightings(spark, data_dir), scratch_folder(spark, "clean")
    )


def job_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot per date and area, then read each back and return its totals."""
    snapshots = Snapshots(spark, scratch_folder(spark, "snapshots"))
    stored = store.store_snapshots(read_sightings(spark, data_dir), snapshots)
    return stored.groupBy(*snapshots.keys).agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count_distinct("finger_print").alias("n_finger_prints"),
        F.sum("price").alias("price_sum"),
    )


def job_create_or_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lake table from the daily batches and return it."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    store.create_or_merge(lake, store.as_batches(read_sightings(spark, data_dir)))
    stored = lake.read()
    store.report("lake", stored)
    return stored


def merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sightings as one batch and return the lake with new rows flagged ``inserted``."""
    lake = copy_of_lake(spark, data_dir)
    merge_result = lake.merge(with_finger_print(read_sightings(spark, data_dir)))
    existing = lake.before(merge_result).withColumn("inserted", lit(False))
    return existing.unionByName(
        lake.inserted_by(merge_result).withColumn("inserted", lit(True))
    )


def merge_on_id_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on id and price to avoid fingerprint collisions, and return the inserted rows."""
    lake = copy_of_lake(spark, data_dir)
    sightings = read_sightings(spark, data_dir)
    return store.merge_first_sightings(
        lake, sightings, ["id", "price"], ON_ID_AND_PRICE
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake after compacting its files and removing exact duplicates."""
    lake = copy_of_lake(spark, data_dir)
    lake.compact()
    return lake.read()


def job_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table loaded from the lake, quarantining rows over the length limit."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.load_staging(read_lake(spark, data_dir))
        return warehouse.read(warehouse.staging)


def promote_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lake's distinct rows, upsert them into the production table and return it."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.ensure()
        warehouse.insert(
            warehouse.production, read_input(spark, data_dir, "warehouse_listings")
        )
        warehouse.load_staging(read_lake(spark, data_dir).distinct())
        warehouse.promote()
        return warehouse.read(warehouse.production)


def job_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every crawl date and return each sink's totals as of each date."""
    pages = read_pages(spark, data_dir)
    searches = read_input(spark, data_dir, "searches")
    folder = scratch_folder(spark, "daily-load")
    with scratch_warehouse(spark) as warehouse:
        destinations = Destinations(
            snapshots=Snapshots(spark, f"{folder}/snapshots"),
            lake=copy_of_lake(spark, data_dir),
            warehouse=warehouse,
            quarantine=DatedRejects(spark, f"{folder}/rejects"),
        )
        return daily_load(pages, searches, destinations).totals


def job_guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each date twice, rejecting invalid crawls: first the earliest fetches, then all."""
    validated = ingest.parse_and_validate_fetches(read_pages(spark, data_dir))
    first_fetch_ids = first_per_key(
        validated, PAGE_KEYS, ["fetched_at", "fetch_id"], ["fetch_id"]
    ).drop(*PAGE_KEYS)
    first_fetches = validated.join(
        materialize(first_fetch_ids, "fetches"), "fetch_id", "left_semi"
    )
    dates = sorted(
        day for (day,) in validated.select("crawl_date").distinct().collect()
    )
    lake, totals = copy_of_lake(spark, data_dir), []
    with scratch_warehouse(spark) as warehouse:
        loader = GuardedLoad(scratch_folder(spark, "crawls"), lake, warehouse)
        for day in dates or [None]:
            for run_no, fetches in enumerate([first_fetches, validated], start=1):
                run_totals = loader.run(
                    ingest.resolve_crawls(fetches.filter(col("crawl_date") == day))
                )
                columns = [
                    "crawl_date",
                    lit(run_no).alias("run_no"),
                    *run_totals.columns[1:],
                ]
                totals.append(materialize(run_totals.select(columns), "totals"))
    return reduce(DataFrame.union, totals)


def job_recover_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl of the restyled site before and after repairing the selectors."""
    pages = read_pages(spark, data_dir, "restyled_pages")
    earlier_pages = read_pages(spark, data_dir)
    folder = scratch_folder(spark, "recovery")
    return recover_crawls(
        pages, earlier_pages, f"{folder}/listings", f"{folder}/rejects"
    )


def job_load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages, cards, records and typed batches; return the new lake rows with their source."""
    return load_all_sources(
        lake=copy_of_lake(spark, data_dir).path,
        quarantine=scratch_folder(spark, "rejects"),
        pages=read_pages(spark, data_dir),
        cards=repartition_scan(read_input(spark, data_dir, "raw_cards")),
        records=read_input(spark, data_dir, "listing_records"),
        typed=read_sightings(spark, data_dir),
    )


def job_withdraw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back superseded runs and return the lake rows deleted or replaced by later sightings."""
    sightings = read_sightings(spark, data_dir)
    lake = Lake(spark, copy_of_lake(spark, data_dir).path, origin=withdrawal.RUN_ORIGIN)
    withdrawal.load_runs(lake, sightings)
    return withdrawal.withdraw_runs(
        lake, withdrawal.superseded_runs(sightings), sightings
    )


def job_resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate resuming an interrupted backfill and return its ledger.

    The first run completes a third of the dates, then writes the next without recording it.
    A second run, sharing no state except the stored tables, completes the load.
    """
    sightings = read_sightings(spark, data_dir)
    folder = scratch_folder(spark, "backfill")
    paths = (
        f"{folder}/snapshots",
        copy_of_lake(spark, data_dir).path,
        f"{folder}/ledger",
    )

    interrupted = Backfill(spark, *paths)
    dates = interrupted.pending_dates(sightings)
    n_completed = len(dates) // 3
    interrupted.write(sightings, dates[: n_completed + 1])
    interrupted.record(dates[:n_completed])
    return Backfill(spark, *paths).run(sightings)


def job_pages_to_price_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw pages into a new lake table and return the mean asking price by bedroom count."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    store.create_or_merge(
        lake, store.as_batches(job_ingest(spark, data_dir), "crawl_date")
    )
    return prices.chart_series(lake.read())
