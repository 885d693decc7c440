"""Test file storage: saved pages, object inventories and scratch space."""

import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from lintel.errors import (
    NoSharedFolderError,
    RejectedInputError,
    UnreachableFolderError,
)
from lintel.plans.ingest import read_crawls
from lintel.sources.inputs import read_pages
from lintel.sources.objects import list_objects
from lintel.sources.page_files import read_page_files, save_pages
from lintel.sources.scratch import materialize, materialized, shared_folder
from tests.support.builders import day, fetch, timestamp_at, pages_frame
from tests.support.compare import assert_same_rows

FILE_MODIFIED_AT = datetime(2024, 7, 1, 12, 30)


def backdate_mtime(path):
    seconds = FILE_MODIFIED_AT.replace(tzinfo=UTC).timestamp()
    os.utime(path, (seconds, seconds))


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    contents = ["\ufeff a\r\nb\n", "é🏡\x00", "same", "same", "line\n" * 500_000]
    pages = pages_frame(
        spark, *[fetch(html, page_no=-1) for html in [*contents, "", None]]
    )
    folder = tmp_path / "saved pages"

    assert [save_pages(pages, str(folder)) for _ in range(2)] == [5, 5]

    (first_file,) = folder.glob("2024-02-05/*/1_-1_1_20240205T000000.html")
    assert first_file.read_bytes() == contents[0].encode()
    (folder / "notes.txt").write_text("not a saved page")
    expected = [
        (day(0), 1, -1, n, timestamp_at(0), html)
        for n, html in enumerate(contents, start=1)
    ]
    for path in (folder, folder / "2024-02-05"):
        assert_same_rows(read_page_files(spark, str(path)), expected)

    (folder / "index.html").write_text("a page of unknown origin")
    with pytest.raises(RejectedInputError, match="index.html"):
        read_page_files(spark, str(folder))


def test_fetch_timestamp_round_trips_with_microseconds_in_dst_gap(spark, tmp_path):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 120)
    save_pages(
        pages_frame(spark, {**fetch("page"), "fetched_at": dst_gap_time}), str(tmp_path)
    )
    assert read_page_files(spark, str(tmp_path)).first().fetched_at == dst_gap_time


def test_saved_files_and_source_table_yield_same_listings(spark, tmp_path, sample_dir):
    pages = read_pages(spark, sample_dir).filter("html != ''")
    save_pages(pages, str(tmp_path))
    from_files = read_crawls(read_page_files(spark, str(tmp_path))).listings
    assert_same_rows(from_files, read_crawls(pages).listings.collect())


def test_date_filter_prunes_other_files(spark, tmp_path):
    save_pages(pages_frame(spark, fetch("first"), fetch("second", on=1)), str(tmp_path))
    pages = read_page_files(spark, str(tmp_path))
    next(tmp_path.glob("2024-02-05/*/*.html")).unlink()
    assert_same_rows(
        pages.filter(pages.crawl_date == day(1)).select("html"), [("second",)]
    )


def test_list_objects_is_recursive_and_includes_empty_files(spark, tmp_path):
    sizes = {"top.json": 3, "a/empty.parquet": 0, "a/b c/é/deep (copy)": 7}
    sizes |= {"_export.csv": 1, ".settings": 2, "a/_log/0.json": 4, "a/_SUCCESS.txt": 5}
    for key, size in {**sizes, "a/_SUCCESS": 0, "a/.empty.parquet.crc": 8}.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x" * size)
        backdate_mtime(tmp_path / key)
    (tmp_path / "no files").mkdir()

    expected = [
        (key, "a" if "/" in key else "", size, FILE_MODIFIED_AT)
        for key, size in sizes.items()
    ]
    assert_same_rows(list_objects(spark, str(tmp_path)), expected)


def test_list_objects_raises_on_unreachable_folder(spark, tmp_path):
    assert list_objects(spark, str(tmp_path)).isEmpty()
    with pytest.raises(UnreachableFolderError):
        list_objects(spark, str(tmp_path / "nothing"))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3), "numbers") as df:
        files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert df.count() == 3
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(NoSharedFolderError):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
