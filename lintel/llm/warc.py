"""Read and write pages as WARC 1.1 archives (ISO 28500) with one gzip member per record.

Records are built and parsed with Spark expressions. Python only handles compression and I/O.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    timestamp_add,
    to_timestamp_ntz,
    translate,
    unix_seconds,
    when,
)

from lintel.llm import task_files
from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.sources.filesystem import qualify_path

_MANIFEST_SCHEMA = "archive string, records bigint, size bigint"
_MEMBER_SCHEMA = (
    "archive string, offset bigint, length bigint, warc string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 15
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 64 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html, optional fetched_at).

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the smallest page_id (nulls last) become
    response records and the rest become revisit records. Spaces, tabs and line breaks in URLs are
    percent-encoded, and missing fetch times default to the Unix epoch. The writer rolls over to a
    new archive once the current one reaches ``archive_bytes``.
    """
    folder = task_files.prepare_output_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce(_utc_date(pages), lit(_UNKNOWN_DATE)).alias("date"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    )
    originals = broadcast_if_small(
        originals.filter(col("copies") > 1).drop("copies"), F.length("digest")
    )
    records = join_lookup(captures, originals, "digest").select(
        _record().alias("record")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_iter = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        for first_record in record_iter:
            filename, file = task_files.create_task_file(folder, ".warc.gz")
            count = size = 0
            with file:
                for record in chain([first_record], record_iter):
                    count, size = count + 1, size + file.write(
                        zlib.compress(record, compression_level, _GZIP_WBITS)
                    )
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [filename], "records": [count], "size": [size]}
            )

    task_files.commit(records.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records written by :func:`write_archives`, failing on corrupt or truncated archives.

    Returns each record's location (archive, offset, length), record_id, record_type, page_id, url,
    fetched_at in UTC, the stored ``payload`` and, for revisit records, ``original_record_id``.
    """
    archives, folder = task_files.read_manifest(
        spark, folder, _MANIFEST_SCHEMA
    ), qualify_path(spark, folder)
    n_tasks = math.ceil((archives.agg(F.sum("size")).first()[0] or 0) / _TASK_BYTES)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_archive(folder, archive["archive"], archive["records"])

    def extract_header(name: str) -> Column:
        return nullif(regexp_extract("warc", rf"\r\n{name}: ([^\r]*)", 1), lit(""))

    repartitioned = archives.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )
    return repartitioned.mapInArrow(read_partition, _MEMBER_SCHEMA).select(
        "archive",
        "offset",
        "length",
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("WARC-Page-ID").cast("bigint").alias("page_id"),
        extract_header("WARC-Target-URI").alias("url"),
        to_timestamp_ntz(extract_header("WARC-Date"), lit(_DATE_FORMAT)).alias(
            "fetched_at"
        ),
        "payload",
        extract_header("WARC-Refers-To").alias("original_record_id"),
    )


def digest_payloads(records: DataFrame) -> DataFrame:
    """Replace the stored ``payload`` with its ``payload_bytes`` and SHA-256 ``payload_digest``."""
    size = F.length("payload").cast("bigint")
    digest = sha2("payload", 256)
    return records.withColumns({"payload_bytes": size, "payload_digest": digest}).drop(
        "payload"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Copy each original response's size, digest and page_id (as ``refers_to``) to its revisits.

    The input is scanned three times, so materialize it first.
    """
    original = struct("page_id", "payload_bytes", "payload_digest").alias("original")
    referenced_ids = (
        records.select(col("original_record_id").alias("record_id")).dropna().distinct()
    )
    responses = join_lookup(
        records, broadcast_if_small(referenced_ids), "record_id", "left_semi"
    )
    responses = broadcast_if_small(
        responses.select("record_id", original).distinct(), extra_bytes=128
    )
    # Responses join on their own ID rather than null, which avoids skew if the join shuffles.
    join_key = coalesce("original_record_id", "record_id")
    resolved = join_lookup(records, responses, {"record_id": join_key})
    is_revisit = col("record_type") == "revisit"
    payload_columns = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in ("payload_bytes", "payload_digest")
    }
    refers_to = when(is_revisit, col("original.page_id"))
    return resolved.withColumns({**payload_columns, "refers_to": refers_to}).drop(
        "original"
    )


def _utc_date(pages: DataFrame) -> Column:
    """Format the fetch time as a WARC-Date. Timezone-naive timestamps are assumed to be UTC."""
    dtype = dict(pages.dtypes).get("fetched_at")
    if dtype == "timestamp":
        epoch = lit(_UNKNOWN_DATE).cast("timestamp_ntz")
        timestamp = timestamp_add("SECOND", unix_seconds("fetched_at"), epoch)
    else:
        timestamp = col("fetched_at") if dtype == "timestamp_ntz" else lit(None)
    return concat(
        translate(substring(timestamp.cast("string"), 1, 19), " ", "T"), lit("Z")
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a join."""
    hex_digest = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record() -> Column:
    page_id = col("page_id")
    original_page_id = col("original")
    is_revisit = original_page_id.isNotNull() & ~original_page_id.eqNullSafe(page_id)
    url = coalesce("url", lit(""))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))

    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page_id),
            "WARC-Date": col("date"),
            "WARC-Target-URI": url,
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(original_page_id)),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(stored_payload),
        },
    )
    return concat(warc_header, http_header, stored_payload, lit(_HEADER_TERMINATOR))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a header block to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _read_archive(
    folder: str, filename: str, expected_count: int
) -> Iterator[pa.RecordBatch]:
    rows, size, count = [], 0, 0
    with task_files.open_file(folder, filename) as file:
        for offset, length, record in _iter_gzip_members(
            pa.BufferedInputStream(file, _BATCH_BYTES)
        ):
            warc_header, _, payload = record.removesuffix(_HEADER_TERMINATOR).split(
                _HEADER_TERMINATOR, 2
            )
            location = {"archive": filename, "offset": offset, "length": length}
            rows.append(
                {
                    **location,
                    "warc": warc_header.decode(errors="replace"),
                    "payload": payload,
                }
            )
            size, count = size + len(record), count + 1
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, size = [], 0
    if count != expected_count:
        raise OSError(
            f"{filename} holds {count} whole records instead of {expected_count}"
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each complete gzip member."""
    start = bytes_read = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while data := stream.read(_READ_BYTES):
        bytes_read += len(data)
        while data:
            parts.append(decompressor.decompress(data))
            data = decompressor.unused_data
            if decompressor.eof:
                end = bytes_read - len(data)
                yield start, end - start, b"".join(parts)
                start = end
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
