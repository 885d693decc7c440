"""Tests for warehouse table creation, probing, loading and promotion."""

from dataclasses import replace

import pytest
from pyarrow import parquet
from pyspark.sql.functions import lit

from lintel.errors import (
    AmbiguousFolderError,
    ColumnMismatchError,
    TableExistsError,
    UnreachableFolderError,
)
from lintel.schema import STORED_COLUMNS
from lintel.sources.lake import Lake
from lintel.sources.snapshots import Snapshots
from lintel.sources.warehouse import scratch_warehouse
from tests.support.builders import (
    arrow_table,
    day,
    listing,
    listings_frame,
    sighting,
    sightings_frame,
)
from tests.support.compare import assert_same_rows

ALL_NULL_ROW = dict.fromkeys(STORED_COLUMNS)


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as scratch:
        yield scratch
    assert not spark.catalog.tableExists(scratch.production)


def test_ensure_creates_empty_table_and_preserves_existing_rows(spark, warehouse):
    table_name = warehouse.production
    columns = list(STORED_COLUMNS)
    assert_same_rows(warehouse.check(table_name), [("empty", 0, 0, columns)])
    warehouse.insert(table_name, listings_frame(spark, *[ALL_NULL_ROW] * 7))
    assert_same_rows(warehouse.check(table_name), [("populated", 5, 7, columns)])
    assert warehouse.probe(table_name).ids == [None] * 5


def test_table_schema_enforces_string_length_limit(spark, warehouse):
    warehouse.ensure()
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        listings_frame(spark, listing("a", terms="x" * 256)).write.insertInto(
            warehouse.staging
        )


def test_load_staging_quarantines_rows_exceeding_byte_limit(spark, warehouse):
    valid_rows = [
        listing("a", description="x" * 255),
        listing("b", description=""),
        ALL_NULL_ROW,
    ]
    invalid_rows = [
        listing("c", address="é" * 128),
        listing("d", address="x" * 255 + " ", terms="y" * 999),
    ]
    for _ in range(2):
        warehouse.load_staging(listings_frame(spark, *valid_rows, *invalid_rows))

    assert spark.catalog.tableExists(warehouse.production)
    assert_same_rows(warehouse.read(warehouse.staging), valid_rows)
    assert_same_rows(
        warehouse.quarantine(warehouse.staging).drop("too_long_columns"), invalid_rows
    )
    assert_same_rows(
        warehouse.quarantine(warehouse.staging).select("id", "too_long_columns"),
        [("c", ["address"]), ("d", ["address", "terms"])],
    )


def test_bulk_copy_appends_by_column_position_ignoring_names(
    spark, warehouse, tmp_path
):
    rows = [
        listing("a", bedrooms=5),
        listing("b", bedrooms=6),
        listing("c", terms="x" * 256),
    ]
    column_mapping = {"bedrooms": "bathrooms", "bathrooms": "bedrooms", "id": "key"}
    listings_frame(spark, rows[0]).write.parquet(str(tmp_path / "day=1"))
    renamed_df = listings_frame(spark, *rows[1:]).toDF(
        *[column_mapping.get(name, name) for name in STORED_COLUMNS]
    )
    renamed_df.write.parquet(str(tmp_path / "deep" / "er"))

    for _ in range(2):
        warehouse.bulk_copy(str(tmp_path))

    assert_same_rows(warehouse.read(warehouse.staging), rows[:2] * 2)
    assert_same_rows(warehouse.quarantine(warehouse.staging).select("id"), [("c",)] * 2)


@pytest.mark.parametrize("n_columns", [10, 12])
def test_bulk_copy_aborts_on_any_column_count_mismatch(
    spark, warehouse, tmp_path, n_columns
):
    valid_df = listings_frame(spark, listing("a"))
    valid_df.write.parquet(str(tmp_path / "good"))
    wide_df = valid_df.withColumn("extra", lit(1))
    wide_df.select(wide_df.columns[:n_columns]).write.parquet(str(tmp_path / "odd"))
    warehouse.ensure()

    with pytest.raises(ColumnMismatchError, match=f"odd/.* has {n_columns} columns"):
        warehouse.bulk_copy(str(tmp_path))
    assert warehouse.read(warehouse.staging).isEmpty()


def test_bulk_copy_loads_parquet_with_any_filename_and_rejects_other_formats(
    warehouse, tmp_path
):
    filenames = ["a.parquet", "000000_0", "b.parq", "_export"]
    (tmp_path / "_temporary").mkdir()
    for filename in [*filenames, "_temporary/unfinished"]:
        table = arrow_table("lake_listings", [listing(filename)] * 3)
        parquet.write_table(table, tmp_path / filename, row_group_size=2)
    (tmp_path / "_SUCCESS").touch()
    warehouse.bulk_copy(str(tmp_path))

    (tmp_path / "notes.txt").write_text("made up for the test: not Parquet")
    with pytest.raises(ColumnMismatchError, match="notes.txt is not a Parquet file"):
        warehouse.bulk_copy(str(tmp_path))
    assert_same_rows(warehouse.read(warehouse.staging), map(listing, filenames * 3))


def test_bulk_copy_loads_only_current_lake_and_snapshot_rows(
    spark, warehouse, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake")).create(
        listings_frame(spark, *[listing("old")] * 2)
    )
    lake.compact()
    lake.merge(listings_frame(spark, listing("merged")))
    snapshots = Snapshots(spark, str(tmp_path / "100%41"))
    areas = ["", "a/b=c%41+ é"]
    for listing_id in ("replaced", "rerun"):
        rows = [sighting(listing_id, area=area) for area in areas]
        snapshots.write(sightings_frame(spark, *rows, sighting("cleared", on=1)))
    snapshots.replace_dates(sightings_frame(spark), [day(1)])

    warehouse.bulk_copy(str(tmp_path))
    warehouse.bulk_copy(lake.path)

    assert_same_rows(
        warehouse.read(warehouse.staging), map(listing, ["old", "merged", "rerun"] * 2)
    )
    with pytest.raises(AmbiguousFolderError):
        warehouse.bulk_copy(f"{snapshots.path}/snapshot_date={day(0)}")


def test_insert_quarantines_oversized_rows_and_promote_preserves_quarantine(
    spark, warehouse
):
    rows = [listing("a"), listing("b", terms="x" * 256)]
    warehouse.insert(warehouse.production, listings_frame(spark, *rows))
    for _ in range(2):
        assert_same_rows(warehouse.read(warehouse.production), rows[:1])
        quarantined_df = warehouse.quarantine(warehouse.production)
        assert_same_rows(quarantined_df, [{**rows[1], "too_long_columns": ["terms"]}])
        warehouse.promote()


def test_load_staging_raises_if_table_exists_at_another_location(
    spark, warehouse, tmp_path
):
    other_warehouse = replace(warehouse, location=str(tmp_path / "another place"))
    for _ in range(2):
        other_warehouse.load_staging(listings_frame(spark, listing("a")))
    with pytest.raises(TableExistsError, match="another place"):
        warehouse.load_staging(listings_frame(spark, listing("b")))
    assert_same_rows(other_warehouse.read(other_warehouse.staging), [listing("a")])


def test_bulk_copy_loads_nothing_from_empty_prefix_and_raises_if_missing(
    warehouse, tmp_path
):
    warehouse.bulk_copy(str(tmp_path))
    assert warehouse.read(warehouse.staging).isEmpty()
    with pytest.raises(UnreachableFolderError):
        warehouse.bulk_copy(str(tmp_path / "nothing"))


def test_promote_upserts_by_fingerprint_and_is_idempotent(spark, warehouse):
    unmatched_rows = [listing("kept"), listing("kept"), ALL_NULL_ROW]
    staged_rows = [
        listing("a", address="new"),
        listing("a", address="newer"),
        listing("b"),
    ]
    warehouse.load_staging(listings_frame(spark, *staged_rows))
    warehouse.insert(
        warehouse.production, listings_frame(spark, listing("a"), *unmatched_rows)
    )

    for _ in range(2):
        warehouse.promote()
        assert_same_rows(
            warehouse.read(warehouse.production), unmatched_rows + staged_rows
        )


def test_interrupted_promotion_causes_no_data_loss(spark, warehouse, monkeypatch):
    warehouse.load_staging(listings_frame(spark, listing("a", address="new")))
    warehouse.insert(
        warehouse.production, listings_frame(spark, listing("a"), listing("b"))
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(spark, "sql", raise_interrupted)
        warehouse.promote()
    assert_same_rows(warehouse.read(warehouse.production), [listing("a"), listing("b")])

    warehouse.promote()
    assert_same_rows(
        warehouse.read(warehouse.production),
        [listing("a", address="new"), listing("b")],
    )


def test_ensure_reregisters_dropped_tables_with_existing_data(spark, warehouse):
    warehouse.load_staging(listings_frame(spark, listing("a")))
    warehouse.promote()
    for table_name in (warehouse.production, warehouse.staging):
        spark.sql(f"DROP TABLE {table_name}")
        warehouse.ensure()
        assert_same_rows(warehouse.read(table_name), [listing("a")])


def test_only_folders_older_than_current_table_location_are_expired(spark, warehouse):
    folders = []
    for listing_id in "abc":
        warehouse.load_staging(listings_frame(spark, listing(listing_id)))
        folders.append(warehouse.folder(warehouse.staging).removeprefix("file:"))
    # Simulate the last load being interrupted just before updating the catalog.
    spark.sql(f"ALTER TABLE {warehouse.staging} SET LOCATION '{folders[1]}'")
    expired = [folder.removeprefix("file:") for folder in warehouse.expired_folders()]
    assert [folder.rpartition("/")[0] in expired for folder in folders] == [
        True,
        False,
        False,
    ]
