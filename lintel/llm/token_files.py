"""Store a corpus as entropy-coded token ids in independently decodable blocks.

The output folder contains ``.rans`` files, a shared ``frequencies`` table, and a ``manifest`` with
the location of every block. Each block contains whole documents in this little-endian layout:

    header    "RANS", document/lane/word counts, CRC-32 of the token ids (4 bytes each)
    contents  doc_ids (8 bytes each), lengths (4 bytes each), doc_id null flags (1 byte each)
    states    initial decoder states, 8 bytes per lane
    words     encoded stream, 4 bytes per word
    trailer   CRC-32 of all the above
"""

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.batches import split_batches
from lintel.llm import task_files
from lintel.llm.arrays import lengths_to_offsets
from lintel.llm.batches import from_binary, to_binary
from lintel.llm.joins import join_lookup, partition_offsets
from lintel.llm.rans import RansCoder, scale_frequencies
from lintel.llm.tokens import SLICE_BYTES, TextEncoder
from lintel.sources.filesystem import qualify_path
from lintel.sources.parquet import parquet_writer
from lintel.sources.scratch import materialized

_MANIFEST_SCHEMA = "part bigint, file string, offset bigint, ids_before bigint, size bigint, ids bigint"
_HEADER_FORMAT = "<4sIIII"
_MAGIC = b"RANS"
_READ_TASK_BYTES = 32 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    file_tokens: int = 1 << 24,
    block_tokens: int = 1 << 20,
) -> None:
    """Encode ``documents`` (doc_id, text) and write them in ascending doc_id order.

    Texts are tokenized once, and the frequency table is built from every token in the corpus.
    Null texts are stored as empty, null ids sort first, and duplicate ids are ordered by content.
    """
    spark = documents.sparkSession
    folder = task_files.prepare_output_folder(spark, folder)
    token_dtype = np.min_scalar_type(encoder.n_ids - 1)
    with materialized(
        _tokenise(documents, encoder, token_dtype), "token-ids", "zstd"
    ) as tokenized:
        counts = (
            tokenized.select(inline("counts")).groupBy("id").agg(F.sum("n").alias("n"))
        )
        counts = _to_dense_array(counts, encoder.n_ids)
        frequencies = scale_frequencies(counts)
        frequency_table = pa.table(
            {"id": np.arange(len(frequencies)), "frequency": frequencies}
        )
        parquet_writer(spark.createDataFrame(frequency_table).coalesce(1)).parquet(
            f"{folder}/frequencies"
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = split_batches(batches, "ids", block_tokens * token_dtype.itemsize)
            for first_block in blocks:
                yield _write_file(
                    folder,
                    chain([first_block], blocks),
                    RansCoder(frequencies),
                    token_dtype,
                )

        num_files = max(
            math.ceil(counts.sum() / file_tokens), spark.sparkContext.defaultParallelism
        )
        doc_rows = tokenized.where(col("check").isNotNull()).select(
            "doc_id", "check", "ids"
        )
        partitioned_docs = doc_rows.repartitionByRange(num_files, "doc_id", "check")
        sorted_docs = partitioned_docs.sortWithinPartitions(doc_rows.columns)
        task_files.commit(
            sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read stored documents as doc_id, start (token offset in the corpus), n_tokens and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    manifest, folder = task_files.read_manifest(
        spark, folder, _MANIFEST_SCHEMA
    ), qualify_path(spark, folder)
    frequencies = _to_dense_array(spark.read.parquet(f"{folder}/frequencies"))
    num_tasks = math.ceil(
        (manifest.agg(F.sum("size")).first()[0] or 0) / _READ_TASK_BYTES
    )
    manifest = join_lookup(
        manifest, partition_offsets(manifest, "part", col("ids"), "start"), "part"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with task_files.open_file(folder, file_name) as file:
                for entry in file_entries:
                    block = file.read_at(entry["size"], entry["offset"])
                    doc_ids, token_ids, offsets = decode_block(block, coder)
                    starts = entry["start"] + entry["ids_before"] + offsets[:-1]
                    columns = [
                        doc_ids,
                        starts,
                        np.diff(offsets),
                        to_binary(token_ids, offsets),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    partitioned_manifest = manifest.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_block(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, coder: RansCoder
) -> bytes:
    """Encode tokenized documents as a single checksummed block."""
    token_ids = token_ids.astype("<u4")
    states, words = coder.encode(token_ids)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(doc_ids),
        len(states),
        len(words),
        zlib.crc32(token_ids),
    )
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.diff(offsets).astype("<u4"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        states.astype("<u8"),
        words.astype("<u4"),
    ]
    body = b"".join([header, *(section.tobytes() for section in sections)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, coder: RansCoder
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into doc_ids, token ids and document offsets.

    Raises ``ValueError`` if the block is corrupt.
    """
    if block[:4] != _MAGIC or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError("a block of token ids does not match its checksum")
    _, num_docs, num_lanes, num_words, checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    layout = zip(
        ["<i8", "<u4", "?", "<u8", "<u4"], [num_docs] * 3 + [num_lanes, num_words]
    )
    sections = []
    position = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in layout:
        sections.append(np.frombuffer(block, dtype, count, position).copy())
        position += sections[-1].nbytes
    doc_ids, lengths, is_null, states, words = sections
    offsets = lengths_to_offsets(lengths)
    token_ids = coder.decode(states, words, offsets[-1])
    if zlib.crc32(token_ids) != checksum:
        raise ValueError("decoded token ids do not match their checksum")
    return pa.array(doc_ids, mask=is_null), token_ids, offsets


def _tokenise(
    documents: DataFrame, encoder: TextEncoder, token_dtype: np.dtype
) -> DataFrame:
    """Return each document's token ``ids`` and their checksum (``check``).

    Each task also emits one extra row containing its per-token ``counts``.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(encoder.n_ids, np.int64)
        for batch in split_batches(batches, "text", SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            counts += np.bincount(token_ids, minlength=len(counts))
            columns = [
                batch["doc_id"],
                to_binary(token_ids.astype(token_dtype), offsets),
            ]
            yield pa.record_batch(
                [*columns, pa.nulls(len(batch), arrow_schema[2].type)], arrow_schema
            )
        nonzero_counts = [
            {"id": token_id, "n": counts[token_id]}
            for token_id in np.flatnonzero(counts)
        ]
        yield pa.RecordBatch.from_pylist([{"counts": nonzero_counts}], arrow_schema)

    schema = "doc_id bigint, ids binary, counts array<struct<id: bigint, n: bigint>>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(tokenize_partition, schema).withColumn(
        "check", crc32("ids")
    )


def _write_file(
    folder: str,
    blocks: Iterator[pa.RecordBatch],
    coder: RansCoder,
    token_dtype: np.dtype,
) -> pa.RecordBatch:
    """Write a task's documents to a single file and return one manifest row per block."""
    file_name, file = task_files.create_task_file(folder, ".rans")
    location = {
        "part": TaskContext.get().partitionId(),
        "file": file_name,
        "offset": 0,
        "ids_before": 0,
    }
    manifest_rows = []
    with file:
        for batch in blocks:
            token_ids, offsets = from_binary(batch["ids"], token_dtype)
            bytes_written = file.write(
                encode_block(batch["doc_id"], token_ids, offsets, coder)
            )
            manifest_rows.append(
                {**location, "size": bytes_written, "ids": len(token_ids)}
            )
            location["offset"] += bytes_written
            location["ids_before"] += len(token_ids)
    return pa.RecordBatch.from_pylist(manifest_rows)


def _to_dense_array(df: DataFrame, min_size: int = 0) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by id. Expects at most one row per token id."""
    token_ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(max(min_size, len(token_ids)), np.int64)
    dense[token_ids] = values
    return dense
