"""Sort captures from multiple archives by URL and time using an external merge sort.

Each task sorts its captures into a *run* of CDXJ lines (``url_key timestamp {json}``), which
compare bytewise. Runs are range-partitioned on shared splitters, and one task merges the slices of
each range with a loser tree (Knuth, The Art of Computer Programming, vol. 3, 5.4.1). Splitters are
full lines and may repeat, so the captures of one URL, even duplicates, are spread across ranges.
"""

import math
import random
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    row_number,
    split,
    struct,
    substring,
    to_json,
    when,
)

from lintel.llm.host_reputation import url_host
from lintel.llm.joins import join_lookup, partition_offsets
from lintel.operators.lookup import lookup
from lintel.sources.scratch import materialize

Item = TypeVar("Item")

_SAMPLES_PER_RANGE = 32


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style key such as ``com,example)/a?b``, or ``-`` if it has no host.

    Ignores case, scheme, user info, a leading ``www``, default ports and the fragment.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\d*\.)?|\.?(:80|:443)?$", "")
    hostname, port = (
        regexp_extract(host, r"(?s)^(.*?)(:\d+)?$", group) for group in (1, 2)
    )
    path = lower(regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1))
    key = concat(
        array_join(reverse(split(hostname, r"\.")), ","), port, lit(")/"), path
    )
    return when(host == "", "-").otherwise(regexp_replace(key, r"[\x00-\x20]", "%20"))


def build_capture_histories(
    captures: DataFrame, captures_per_range: int = 100_000
) -> DataFrame:
    """Number ``captures`` (url, fetched_at, ...) ordered by URL key, time, then other columns.

    Adds ``url_key``, the 0-based global ``position``, the 1-based ``capture_no`` within each key,
    and the key's total ``n_captures``. Null timestamps sort first. Each task merges about
    ``captures_per_range`` rows. The input is read three times, so materialize it first.
    """
    captures = captures.drop("url_key", "position", "capture_no", "n_captures")
    index_df = merge_index(to_cdxj_lines(captures), captures_per_range)
    parts = split("line", " ", 3)
    index_df = index_df.select(
        parts[0].alias("url_key"), "position", parts[2].alias("fields")
    )
    url_stats_df = index_df.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    numbered_df = lookup(index_df, url_stats_df, ["url_key"]).withColumns(
        {
            "fields": from_json("fields", captures.schema),
            "capture_no": col("position") - col("first") + 1,
        }
    )
    return numbered_df.select(
        "fields.*", "url_key", "position", "capture_no", "n_captures"
    )


def to_cdxj_lines(captures: DataFrame) -> DataFrame:
    """Format each capture as a CDXJ ``line``: URL key, 14-digit timestamp and the row as JSON."""
    timestamp = substring(
        regexp_replace(col("fetched_at").cast("string"), r"\D", ""), 1, 14
    )
    fields = [url_key(col("url")), coalesce(timestamp, lit("-")), to_json(struct("*"))]
    return captures.select(concat_ws(" ", *fields).alias("line"))


def merge_index(lines: DataFrame, lines_per_range: int) -> DataFrame:
    """Return each ``line`` with its 0-based ``position`` in the global sort order."""
    n_lines = lines.count()
    sc = lines.sparkSession.sparkContext
    n_ranges = max(math.ceil(n_lines / lines_per_range), sc.defaultParallelism)
    splitters_bc = sc.broadcast(_sample_splitters(lines, n_lines, n_ranges))

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Seed with the partition ID so that task retries produce the same splits.
        rng = random.Random(TaskContext.get().partitionId())
        for batch in filter(len, batches):
            range_ids, slices = zip(
                *_partition_run(batch["line"].to_pylist(), splitters_bc.value, rng)
            )
            yield pa.record_batch({"part": range_ids, "lines": slices})

    def merge_range(slices: pa.Table) -> pa.Table:
        merged = list(loser_tree_merge(slices["lines"].to_pylist()))
        range_ids = pa.repeat(slices["part"][0], len(merged))
        return pa.table(
            {"part": range_ids, "rank": np.arange(len(merged)), "line": merged}
        )

    runs_df = lines.sortWithinPartitions("line").mapInArrow(
        split_runs, "part long, lines array<string>"
    )
    merged_df = runs_df.groupBy("part").applyInArrow(
        merge_range, "part long, rank long, line string"
    )
    merged_df = materialize(merged_df, "capture-index")
    with_offsets_df = join_lookup(
        merged_df, partition_offsets(merged_df, "part", lit(1), "start"), "part"
    )
    return with_offsets_df.select(
        (col("start") + col("rank")).alias("position"), "line"
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with one comparison per loser tree level. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run: int) -> tuple:
        """Return the run's next entry or, once exhausted, a sentinel that sorts last."""
        return next(((0, item, run) for item in iterators[run]), (1, run))

    winners = [None] * n_runs + [next_entry(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if n_runs else (1,)
    while winner[0] == 0:
        _, item, run = winner
        yield item
        winner = next_entry(run)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _partition_run(
    run: list[str], splitters: list[str], rng: random.Random
) -> Iterator[tuple[int, list]]:
    """Yield (range ID, slice) pairs. Lines equal to a repeated splitter spread over its ranges."""
    start = 0
    while start < len(run):
        left = bisect_left(splitters, run[start])
        right = bisect_right(splitters, run[start])
        if left == right:
            end = (
                bisect_left(run, splitters[left]) if left < len(splitters) else len(run)
            )
            range_ids = [left]
        else:
            end = bisect_right(run, run[start])
            range_ids = rng.sample(range(left, right), min(right - left, end - start))
        for offset, range_id in enumerate(range_ids):
            yield range_id, run[start + offset : end : len(range_ids)]
        start = end


def _sample_splitters(lines: DataFrame, n_lines: int, n_ranges: int) -> list[str]:
    """Sample about ``n_ranges`` sorted splitters that partition the lines evenly."""
    sample_df = lines.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_lines, 1)), seed=0
    )
    ranked_df = sample_df.withColumn("rank", row_number().over(Window.orderBy("line")))
    splitters_df = ranked_df.filter(col("rank") % _SAMPLES_PER_RANGE == 0)
    return sorted(row.line for row in splitters_df.collect())
