"""Detect benchmark passages in a corpus to keep test data from contaminating the training set."""

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    flatten,
    floor,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from lintel.batches import iter_slices
from lintel.llm import task_files
from lintel.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from lintel.llm.batches import to_lists
from lintel.llm.joins import join_lookup, partition_offsets
from lintel.llm.words import ALPHANUMERIC, Words, split_words
from lintel.llm.wu_manber import PatternTable
from lintel.sources.scratch import scratch_folder

_MATCHES_SCHEMA = (
    "array<struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>>"
)
_MANIFEST_SCHEMA = "file string"
_NUM_BUCKETS = 4096
_SLICE_BYTES = 4 << 20


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Search ``documents`` (text) for every ``window``-word n-gram of the ``benchmark`` items.

    Words are runs of letters and digits, with A-Z lowercased; all non-ASCII characters count as
    letters. Items shorter than ``window`` are matched whole, and items without words are ignored.
    Adds these columns:

    - ``n_words``: the word count, or 0 for null text.
    - ``hit_words``: the 0-based positions of the words covered by a match.
    - ``item_ids``: the matched item IDs, as sorted strings. ``benchmark`` rows (item_id, text)
      with the same ID form one item. Items with a null ID add to ``hit_words`` but are not listed.

    Tasks write the benchmark index to the shared folder, in shards that exceed ``shard_bytes`` of
    text by at most one item. Documents are scanned once and never shuffled: each batch is
    searched against every shard in turn.
    """
    spark = documents.sparkSession
    folder = task_files.prepare_output_folder(
        spark, scratch_folder(spark, "benchmark-index")
    )
    shard_matches = _search_shards(
        folder, _write_indexes(_assign_shards(benchmark, shard_bytes), window, folder)
    )

    def merge_matches(field: str) -> Column:
        return sort_array(array_distinct(flatten(col("item_ids")[field])))

    # Stage the per-shard matches in an output column to avoid overwriting any other input column.
    return documents.withColumn("item_ids", shard_matches).withColumns(
        {
            "n_words": col("item_ids")[0]["n_words"],
            "hit_words": merge_matches("hit_words"),
            "item_ids": merge_matches("item_ids"),
        }
    )


def _assign_shards(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    """Deduplicate the items and assign each a ``shard`` number. Shard 0 always exists."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    items = items.distinct().withColumn(
        "part", pmod(xxhash64("item_id", "text"), _NUM_BUCKETS)
    )
    n_bytes = octet_length("text")
    offset_in_bucket = (
        F.sum(n_bytes).over(Window.partitionBy("part").orderBy("item_id", "text"))
        - n_bytes
    )
    sharded_df = join_lookup(
        items, partition_offsets(items, "part", n_bytes, "start"), "part"
    ).select(
        "item_id",
        "text",
        floor((col("start") + offset_in_bucket) / shard_bytes).alias("shard"),
    )
    return sharded_df.union(
        benchmark.sparkSession.sql("SELECT CAST(NULL AS string), '', 0L")
    )


def _write_indexes(sharded_df: DataFrame, window: int, folder: str) -> list[str]:
    """Build and write each shard's :func:`_index` on the executors, and return the file names."""

    def write_shard_index(items: pa.Table) -> pa.Table:
        file_name, file = task_files.create_task_file(folder, ".index")
        with file:
            pickle.dump(_index(items, window), file, pickle.HIGHEST_PROTOCOL)
        return pa.table({"file": [file_name]})

    task_files.commit(
        sharded_df.groupBy("shard").applyInArrow(write_shard_index, _MANIFEST_SCHEMA),
        folder,
    )
    manifest_df = task_files.read_manifest(
        sharded_df.sparkSession, folder, _MANIFEST_SCHEMA
    )
    return [row.file for row in manifest_df.collect()]


def _index(items: pa.Table, window: int) -> dict:
    """Build a shard's search index as plain data that executors can load without this package.

    Duplicate n-grams share one pattern. ``patterns`` and ``items`` map it to all items that use it.
    """
    item_words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    word_ids = item_words.spellings().dictionary_encode().indices.to_numpy()
    n_words = np.diff(item_words.offsets)
    lengths = np.minimum(n_words, window)
    tables, pairs = [], [np.empty(0, np.int64)]
    for length in np.unique(lengths[lengths > 0]).tolist():
        same_length_items = np.flatnonzero(lengths == length)
        starts = concat_ranges(
            item_words.offsets[same_length_items],
            n_words[same_length_items] - length + 1,
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        ngrams = ngrams.view(f"V{ngrams.itemsize * length}").ravel()
        _, first_indices, inverse = np.unique(
            ngrams, return_index=True, return_inverse=True
        )
        tables.append(
            vars(PatternTable.build(item_words, starts[first_indices], length))
        )
        pairs.append(starts[first_indices][inverse] << 32 | item_words.text_of(starts))
    pattern_ids, item_indices = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    return {
        "source": vars(item_words),
        "tables": tables,
        "patterns": pattern_ids,
        "items": item_indices,
        "item_ids": items["item_id"].combine_chunks().cast(pa.string()),
    }


def _search_shards(folder: str, file_names: list[str]) -> Column:
    """Return an array column of each text's matches, with one element per index shard."""

    @arrow_udf(_MATCHES_SCHEMA)
    def search_benchmark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def load_index(name: str) -> dict:
            with task_files.open_file(folder, name) as file:
                return pickle.loads(file.read_buffer())

        for texts in filter(len, batches):
            slices = list(iter_slices(texts, _SLICE_BYTES))
            matches = [
                _search(texts[rows], load_index(name))
                for name in file_names
                for rows in slices
            ]
            text_order = (
                np.arange(len(file_names) * len(texts))
                .reshape(len(file_names), -1)
                .T.ravel()
            )
            offsets = len(file_names) * np.arange(len(texts) + 1)
            yield to_lists(pa.concat_arrays(matches).take(text_order), offsets)

    # Mark the UDF nondeterministic to block filter pushdown, which would search every text twice.
    return search_benchmark.asNondeterministic()("text")


def _search(texts: pa.Array, index: dict) -> pa.Array:
    item_words = Words(**index["source"])
    doc_words = split_words(texts, ALPHANUMERIC)
    is_hit = np.zeros(len(doc_words), bool)
    pairs = [np.empty(0, np.int64)]
    for table in index["tables"]:
        match_starts, pattern_ids = PatternTable(**table).search(item_words, doc_words)
        for word_offset in range(table["length"]):
            is_hit[match_starts + word_offset] = True
        pairs.append(doc_words.text_of(match_starts) << 32 | pattern_ids)
    hits = np.flatnonzero(is_hit)
    hit_positions = (hits - doc_words.offsets[doc_words.text_of(hits)]).astype(np.int32)

    pairs = np.sort(np.concatenate(pairs))
    text_indices, pattern_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
    posting_starts = np.searchsorted(index["patterns"], pattern_ids)
    posting_counts = (
        np.searchsorted(index["patterns"], pattern_ids, "right") - posting_starts
    )
    item_ids = [index["item_ids"][:0]] * len(texts)
    bounds = run_offsets(text_indices).tolist()
    for start, end in zip(bounds, bounds[1:]):
        item_indices = np.unique(
            index["items"][
                concat_ranges(posting_starts[start:end], posting_counts[start:end])
            ]
        )
        item_ids[text_indices[start]] = index["item_ids"].take(item_indices).drop_null()

    columns = [
        pa.array(np.diff(doc_words.offsets)),
        to_lists(hit_positions, np.searchsorted(hits, doc_words.offsets)),
        to_lists(
            pa.concat_arrays(item_ids),
            lengths_to_offsets([len(ids) for ids in item_ids]),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])
