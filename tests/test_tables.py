"""Test tables, the lake and date partitions with reruns, interrupted writes and unusual names."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from lintel.errors import (
    ColumnMismatchError,
    StaleVersionError,
    TableExistsError,
    TableNotFoundError,
)
from lintel.operators.merge import ON_ID_AND_PRICE
from lintel.schema import STORED_COLUMNS
from lintel.sources import filesystem
from lintel.sources.lake import Compaction, Lake
from lintel.sources.snapshots import Snapshots
from lintel.sources.tables import Commit, KeyedTable, Table
from tests.support.builders import (
    day,
    listing,
    listings_frame,
    sighting,
    sightings_frame,
)
from tests.support.compare import assert_same_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def delete_commit_marker(table, commit):
    """Delete the _SUCCESS marker to simulate a crash between writing files and committing."""
    Path(table.path, commit.folder, "_SUCCESS").unlink()


def test_append_adds_rows_and_replace_overwrites_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"))
    table.create(spark.range(2))
    table.append(spark.range(2, 3))
    previous_df = table.read()
    table.replace(previous_df.filter("id > 0"))
    table.append(spark.range(7, 8))
    assert ids(table.read()) == [1, 2, 7]
    assert ids(previous_df) == [0, 1, 2]
    assert len(table.expired_folders()) == 2


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.create(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    delete_commit_marker(table, table.replace(spark.range(50)))
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert ids(table.read()) == [0, 1]
    assert ids(table.read(before=1)) == [0]
    assert ids(table.read_or_empty(before=0)) == []
    with pytest.raises(StaleVersionError):
        table.append(spark.range(1), version=0)


def test_schema_mismatch_is_rejected_before_writing(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, note string")
    for columns in (["id"], ["'one' AS id", "'' AS note"]):
        with pytest.raises(PySparkException):
            table.append(spark.range(1).selectExpr(*columns))
    assert not list(tmp_path.iterdir())


def test_upserts_keep_latest_row_across_compactions_and_retries(spark, tmp_path):
    keyed_table = KeyedTable(
        Table(spark, str(tmp_path), "id bigint, n int"), ["id"], fold_after=2
    )
    for version in (0, 1, 2, 2, 3, 4):
        keyed_table.upsert(
            spark.range(version, version + 2).withColumn("n", lit(version)), version
        )
        assert len(keyed_table.table.commits()) <= 2
    assert_same_rows(
        keyed_table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    )
    assert_same_rows(keyed_table.read(before=4).filter("id >= 4"), [(4, 3)])


def test_missing_and_unreadable_lakes_raise_different_errors(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        Lake(spark, str(tmp_path / "nothing")).read()
    (tmp_path / "part-0.parquet").write_text("made up for the test: not Parquet at all")
    corrupt_lake = Lake(spark, str(tmp_path))
    assert corrupt_lake.exists()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        corrupt_lake.read().collect()


def test_create_fails_if_lake_already_exists(spark, tmp_path):
    lake = Lake(spark, str(tmp_path)).create(listings_frame(spark))
    assert lake.read().columns == list(STORED_COLUMNS)
    with pytest.raises(TableExistsError):
        lake.create(listings_frame(spark, listing("a")))


def test_externally_written_tables_are_read_only(spark, tmp_path):
    listings_df = listings_frame(spark, listing("a"))
    lake = Lake(spark, str(tmp_path / "plain"))
    listings_df.write.parquet(lake.path)
    assert ids(lake.read()) == ["a"]
    for write_op in (lake.create, lake.merge, lambda _: lake.compact()):
        with pytest.raises(TableExistsError):
            write_op(listings_df)
    Path(lake.path, "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        lake.read()


@pytest.mark.parametrize("large_bytes", [0, 2**30])
def test_merge_on_fingerprint_inserts_only_unmatched_rows(spark, tmp_path, large_bytes):
    existing_rows = [listing("a1", 250_000), listing("a1", 250_000), listing("b", 5)]
    new_rows = [
        listing("b", 4),
        listing("c", 0, terms=None),
        listing("c", 0, terms=None),
    ]
    colliding_row = listing("a12", 50_000)
    source_df = listings_frame(
        spark, listing("b", 5, description="edited"), colliding_row, *new_rows
    )
    lake = Lake(spark, str(tmp_path), large_bytes).create(
        listings_frame(spark, *existing_rows)
    )

    assert_same_rows(lake.inserted_by(lake.merge(source_df)), new_rows)
    assert_same_rows(lake.inserted_by(lake.merge(source_df)), [])
    assert_same_rows(
        lake.inserted_by(lake.merge(source_df, ON_ID_AND_PRICE)), [colliding_row]
    )
    assert_same_rows(lake.inserted_by(lake.merge(source_df, ON_ID_AND_PRICE)), [])
    assert_same_rows(lake.read(), [*existing_rows, *new_rows, colliding_row])


def test_merge_accepts_any_condition_with_an_equi_join_key(spark, tmp_path):
    lake = Lake(spark, str(tmp_path)).create(listings_frame(spark, listing("A", 100)))
    condition = (
        "source.id = lower(target.`ID`) AND abs(source.price - target.price) < 10"
    )
    lake.merge(listings_frame(spark, listing("a", 105), listing("a", 110)), condition)
    assert_same_rows(lake.read().select("id", "price"), [("A", 100), ("a", 110)])
    with pytest.raises(ValueError, match="no equality"):
        lake.merge(
            listings_frame(spark),
            "source.id = target.id OR source.price < target.price",
        )


def test_compaction_drops_only_exact_duplicates(spark, tmp_path):
    distinct_rows = [listing("a", terms=None), listing("a", terms=""), listing("b")]
    lake = Lake(spark, str(tmp_path)).create(
        listings_frame(spark, *distinct_rows[:2] * 3).repartition(4)
    )
    lake.merge(listings_frame(spark, distinct_rows[2], distinct_rows[2]))

    assert lake.compact() == Compaction(rows_before=8, rows_after=3)
    assert len(lake.read().inputFiles()) == 1
    assert lake.compact(file_bytes=100) == Compaction(rows_before=3, rows_after=3)
    assert_same_rows(lake.read(), distinct_rows)


@pytest.mark.parametrize("area", ["south", "", "007", "a/b=c%41 *é"])
def test_rerun_replaces_or_clears_only_its_own_snapshot(spark, tmp_path, area):
    snapshots = Snapshots(spark, str(tmp_path))
    other_rows = [sighting("other area"), sighting("other day", on=1, area=area)]
    snapshots.write(sightings_frame(spark, sighting("old", area=area), *other_rows))
    assert len(list(tmp_path.glob(f"snapshot_date={day(0)}/area=*"))) == 2

    snapshots.write(
        sightings_frame(spark, sighting("new", area=area)), covering=[(day(0), area)]
    )
    assert ids(snapshots.read().filter(col("area") == area)) == ["new", "other day"]

    snapshots.write(sightings_frame(spark), covering=[(day(0), area)])
    assert_same_rows(snapshots.read(), other_rows)
    assert_same_rows(snapshots.read([day(1), day(2)]), other_rows[1:])
    assert_same_rows(snapshots.read([day(2)]), [])
    expired_dirs = [
        Path(folder.removeprefix("file://")) for folder in snapshots.expired_folders()
    ]
    expired_tables = [
        parquet.ParquetFile(file).read()
        for path in expired_dirs
        for file in path.glob("*.parquet")
    ]
    assert sorted(table["id"].to_pylist() for table in expired_tables) == [
        ["new"],
        ["old"],
    ]


def test_interrupted_rerun_leaves_all_snapshots_unchanged(spark, tmp_path, monkeypatch):
    snapshots = Snapshots(spark, str(tmp_path))
    original_rows = [sighting("old"), sighting("old", on=1)]
    snapshots.write(sightings_frame(spark, *original_rows))

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(KeyedTable, "upsert", raise_interrupted)
    with pytest.raises(InterruptedError):
        snapshots.replace_dates(
            sightings_frame(spark, sighting("new")), [day(0), day(1)]
        )
    assert_same_rows(snapshots.read(), original_rows)


@pytest.mark.parametrize("key", [(), (day(0),), ("2024-02-05", "north")])
def test_malformed_partition_key_is_rejected_before_writing(spark, tmp_path, key):
    with pytest.raises(
        (ValueError, TypeError), match="LENGTH_MISMATCH|TYPE_UNACCEPTABLE"
    ):
        Snapshots(spark, str(tmp_path)).write(sightings_frame(spark), covering=[key])
    assert not list(tmp_path.iterdir())


def test_snapshots_cannot_be_opened_with_different_partition_keys(spark, tmp_path):
    Snapshots(spark, str(tmp_path)).write(sightings_frame(spark, sighting("a")))
    with pytest.raises(ColumnMismatchError, match="area"):
        Snapshots(spark, str(tmp_path), by_area=False)


@pytest.mark.parametrize("kind", ["lake", "keyed"])
def test_storage_calls_per_write_do_not_grow_with_commit_count(spark, tmp_path, kind):
    listings_df = listings_frame(spark, listing("a"))

    def count_storage_calls(n_commits):
        path = tmp_path / str(n_commits)
        for version in range(n_commits):
            folder = path / Commit(version, 0, "append").folder
            folder.mkdir(parents=True)
            (folder / "_SUCCESS").touch()
            # Intentionally invalid Parquet, so the write fails if it reads earlier commits.
            (folder / "part-0.parquet").write_text("unreadable")
        with patch.object(
            filesystem, "_resolve", wraps=filesystem._resolve
        ) as resolve_spy:
            if kind == "lake":
                Lake(spark, str(path)).insert(listings_df)
            else:
                KeyedTable(Table(spark, str(path)), ["id"], fold_after=None).upsert(
                    listings_df
                )
        assert Table(spark, str(path)).commits(since=n_commits) == [
            Commit(n_commits, 0, "append")
        ]
        return resolve_spy.call_count

    assert 0 < count_storage_calls(10) == count_storage_calls(500)
