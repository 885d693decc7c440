"""Read and write saved pages as HTML files, one per fetch.

Each path encodes the page's keys and the fetch timestamp used to choose between fetches::

    <crawl_date>/<shard>/<search_id>_<page_no>_<fetch_id>_<yyyyMMddTHHmmss[.fraction]>.html

The shard only keeps folders small enough to list quickly; readers ignore it.
"""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    concat,
    format_string,
    isnull,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    xxhash64,
)

from lintel.errors import RejectedInputError
from lintel.sources import filesystem
from lintel.sources.filesystem import open_store
from lintel.sources.objects import repartition_by_size, list_objects

_PATH_KEYS = {
    "crawl_date": "date",
    "search_id": "bigint",
    "page_no": "int",
    "fetch_id": "bigint",
}
_PATH_PATTERN = (
    r"/(\d{4}-\d\d-\d\d)/(?:[^/]+/)?(-?\d+)_(-?\d+)_(-?\d+)_(\d{8}T[\d.]+)\.html\z"
)
_AS_ISO_TIME = (r"(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:")
_TASK_BYTES = 64 * 2**20


def save_pages(pages_df: DataFrame, folder: str, num_shards: int = 256) -> int:
    """Write each non-empty ``html`` value verbatim to a UTF-8 file and return the file count.

    Tasks write the files directly because Spark's text writer appends a newline and chooses its
    own file names. Each file is written to a temporary path and renamed once complete, so failed
    or retried tasks are safe.
    """
    root = filesystem.qualify_path(pages_df.sparkSession, folder)
    filesystem.make_folder(pages_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = open_store(root)
        for batch in batches:
            paths = [f"{base_path}/{key}" for key in batch.column("key").to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                store.create_dir(parent)
            for path, content in zip(paths, batch.column("html")):
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
                with store.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                store.move(temp_path, path)
            yield pa.record_batch({"n_files": [len(paths)]})

    crawl_date, *keys = (col(name).cast("string") for name in _PATH_KEYS)
    shard = pmod(xxhash64("fetch_id"), lit(num_shards))
    # Casting timestamp_ntz to string avoids a conversion through the session time zone.
    fetched_at = translate(col("fetched_at").cast("string"), " -:", "T")
    key = format_string("%s/%s/%s_%s_%s_%s.html", crawl_date, shard, *keys, fetched_at)
    files_df = pages_df.filter(col("html") != "").select(key.alias("key"), "html")
    return (
        files_df.mapInArrow(write_files, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the HTML files under ``folder`` as pages ready for ingestion, one row per file.

    Files are listed and read on the executors, and a filter on the keys opens only matching files.
    Raises :class:`RejectedInputError` if the keys cannot be parsed from an ``.html`` file's path.
    """
    root = filesystem.qualify_path(spark, folder)
    path = concat(lit(f"{root}/"), "object_key")
    *keys, timestamp = (
        regexp_extract(path, _PATH_PATTERN, i + 1) for i in range(len(_PATH_KEYS) + 1)
    )
    path_columns = {
        name: key.try_cast(dtype)
        for (name, dtype), key in zip(_PATH_KEYS.items(), keys)
    }
    path_columns["fetched_at"] = regexp_replace(timestamp, *_AS_ISO_TIME).try_cast(
        "timestamp_ntz"
    )
    files_df = (
        list_objects(spark, folder)
        .filter(path.endswith(".html"))
        .withColumns(path_columns)
    )
    for file in files_df.filter(
        array_contains(array(*map(isnull, path_columns)), True)
    ).take(1):
        raise RejectedInputError(f"{file.object_key} is not named as a saved page")

    @arrow_udf("binary")
    def read_contents(keys: pa.Array) -> pa.Array:
        store, base_path = open_store(root)

        def read_file(key: str) -> bytes:
            with store.open_input_file(f"{base_path}/{key}") as file:
                return file.read()

        return pa.array(map(read_file, keys.to_pylist()), pa.binary())

    html = read_contents("object_key").cast("string").alias("html")
    return repartition_by_size(files_df, _TASK_BYTES).select(*path_columns, html)
