"""Store a corpus once as bounded-size *chunks* of hashed tokens that any task can read.

Chunks are built map-side during the scan, so text is never shuffled and duplicates cannot skew a
chunk's size. They are written to shared storage, and later stages shuffle only their metadata.
Each chunk is dictionary-encoded: its distinct word hashes, followed by each token's index into them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lintel.batches import split_batches
from lintel.llm import task_files
from lintel.llm.arrays import GOLDEN_RATIO_64, pack_columns, run_offsets, unpack_columns
from lintel.llm.batches import from_binary, to_binary, to_lists, align_batches_to_groups
from lintel.llm.joins import join_lookup, partition_offsets
from lintel.llm.words import ALPHANUMERIC_OR_PUNCTUATION, split_words
from lintel.sources.scratch import scratch_folder

_END_TOKEN = GOLDEN_RATIO_64
_SLICE_BYTES = 2 << 20
_MANIFEST_SCHEMA = (
    "part bigint, nth bigint, file string, offset bigint, word_bytes bigint, code_bytes bigint, "
    "tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
)


@dataclass(frozen=True)
class ChunkReader:
    """Reads chunks on executors, given their metadata rows from :func:`store_chunks`."""

    folder: str

    def words(self, chunk: dict) -> np.ndarray:
        """Return the hashes of the chunk's distinct tokens."""
        return np.frombuffer(self._read(chunk, 0, chunk["word_bytes"]), "<u8")

    def tokens(self, chunk: dict) -> np.ndarray:
        """Return the hashes of all tokens in the chunk, in document order."""
        (codes,) = unpack_columns(
            self._read(chunk, chunk["word_bytes"], chunk["code_bytes"]), 1
        )
        return self.words(chunk)[codes]

    def _read(self, chunk: dict, relative_offset: int, size: int) -> bytes:
        with task_files.open_file(self.folder, chunk["file"]) as file:
            return file.read_at(size, chunk["offset"] + relative_offset)


def store_chunks(
    documents: DataFrame, chunk_tokens: int
) -> tuple[DataFrame, ChunkReader]:
    """Tokenise and store ``documents`` (doc_id, text), returning chunk metadata and a reader.

    Tokens are ASCII-lowercased words and punctuation runs, followed by an end-of-document token.
    Null or empty text yields only that token. Documents are never split, so a chunk can exceed
    ``chunk_tokens`` by at most one document. Each metadata row holds the zero-based ``chunk``
    index, the ``tokens`` count, the documents' ``doc_ids`` and ``lengths``, and the file location.
    """
    spark = documents.sparkSession
    folder = task_files.prepare_output_folder(
        spark, scratch_folder(spark, "word-chunks")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(folder, _split_into_chunks(batches, chunk_tokens))

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    task_files.commit(texts.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder)
    chunks = task_files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
    chunks = join_lookup(
        chunks, partition_offsets(chunks, "part", lit(1), "chunk"), "part"
    )
    indexed_chunks = chunks.withColumn("chunk", col("chunk") + col("nth")).drop(
        "part", "nth"
    )
    return indexed_chunks, ChunkReader(folder)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per chunk, with each document's doc_id and ``tokens``."""

    def tokenise_batches() -> Iterator[pa.RecordBatch]:
        tokens_seen = 0
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            words = split_words(batch["text"], ALPHANUMERIC_OR_PUNCTUATION)
            tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
            offsets = words.offsets + np.arange(len(words.offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tokens": to_binary(tokens, offsets),
                    "chunk": (tokens_seen + offsets[:-1]) // chunk_tokens,
                }
            )
            tokens_seen += len(tokens)

    for batch in align_batches_to_groups(tokenise_batches(), ["chunk"]):
        for start, end in pairwise(run_offsets(batch["chunk"].to_numpy()).tolist()):
            yield batch[start:end]


def _write_file(
    folder: str, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's chunks to one file and yield a manifest row for each."""
    filename, file = task_files.create_task_file(folder, ".words")
    with file:
        for chunk_index, documents in enumerate(chunks):
            tokens, offsets = from_binary(documents["tokens"], np.uint64)
            codes, vocabulary = pd.factorize(tokens)
            file_offset, list_offsets = file.tell(), np.array([0, len(documents)])
            word_bytes = file.write(vocabulary.astype("<u8").tobytes())
            code_bytes = file.write(pack_columns(codes))
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "nth": [chunk_index],
                    "file": [filename],
                    "offset": [file_offset],
                    "word_bytes": [word_bytes],
                    "code_bytes": [code_bytes],
                    "tokens": [len(tokens)],
                    "doc_ids": to_lists(documents["doc_id"], list_offsets),
                    "lengths": to_lists(np.diff(offsets), list_offsets),
                }
            )
