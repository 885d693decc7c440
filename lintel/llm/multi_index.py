"""Approximate maximum inner product search using an inverted multi-index.

See Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector is quantised
with its own codebook, and the pair of centroids is the vector's *cell*. A query pops cells from
a heap, nearest first, until it reaches its candidate budget, and only those entries are reranked.
The distance to a centroid is the negated inner product, which is additive over the two halves.

Cells are stored in *shards* of bounded size. Each task scores one shard against a block of queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lintel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from lintel.llm.batches import to_lists
from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.sources.scratch import materialize

_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_BLOCK_ROWS = 4096
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"


@dataclass(frozen=True)
class Cells:
    """The two codebooks, plus each cell's entry count, first shard and shard count."""

    codebooks: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    @classmethod
    def lay_out(cls, codebooks: tuple, sizes: np.ndarray, shard_rows: int) -> "Cells":
        """Pack adjacent cells into shared shards, and split oversized cells across dedicated ones."""
        shard_counts = np.maximum(-(-sizes // shard_rows), 1)
        oversized = shard_counts > 1
        offsets = lengths_to_offsets(sizes * ~oversized)
        first_shards = (
            offsets[:-1] * math.ceil(offsets[-1] / shard_rows) // (offsets[-1] + 1)
        )
        first_shards[oversized] = (
            first_shards[-1] + 1 + lengths_to_offsets(shard_counts[oversized])[:-1]
        )
        return cls(codebooks, sizes, first_shards, shard_counts)

    def half_distances(self, query: np.ndarray) -> list[np.ndarray]:
        return [
            -(codebook @ half)
            for codebook, half in zip(self.codebooks, np.split(query, 2))
        ]

    def nearest(self, query: np.ndarray, budget: int) -> np.ndarray:
        """Return the nearest cells covering ``budget`` entries, by the multi-sequence algorithm."""
        distances = self.half_distances(query)
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        selected_cells = []
        while heap and budget > 0:
            _, row, column = heapq.heappop(heap)
            cell = rows[row] * len(columns) + columns[column]
            if size := self.sizes.item(cell):
                selected_cells.append(cell)
                budget -= size
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        return np.array(selected_cells, np.int32)

    def budget_to_reach(self, query: np.ndarray, cells: np.ndarray) -> list[int]:
        """Return, for each cell, a candidate budget that guarantees the query probes it."""
        distances = np.add.outer(*self.half_distances(query)).ravel()
        cumulative_sizes = [
            self.sizes[distances <= distances[cell]].sum() for cell in cells
        ]
        return (cumulative_sizes - self.sizes[cells] + 1).tolist()


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors as ``entries`` (vec_id, embedding, cell), with its cell layout."""

    entries: DataFrame
    cells: Cells

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 20_000,
        shard_rows: int = 8192,
        seed: int = 0,
    ) -> "MultiIndex":
        """Index rows that pass :func:`filter_valid_vectors`, fitting codebooks on ``sample_rows``."""
        vectors = materialize(filter_valid_vectors(vectors), "vectors")
        total_rows, max_dimensions = vectors.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        sample = _as_matrix(
            _sample_vectors(vectors, total_rows, sample_rows)["embedding"],
            max_dimensions or 1,
        )
        num_centroids = min(max(round(math.sqrt(total_rows / 16)), 1), _MAX_CENTROIDS)
        rng = np.random.default_rng(seed)
        codebooks = tuple(
            _kmeans(half, num_centroids, rng) for half in np.hsplit(sample, 2)
        )

        @arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            halves = np.hsplit(_as_matrix(embeddings, 2 * codebooks[0].shape[1]), 2)
            row, column = map(_quantise, halves, codebooks)
            return pa.array(row * num_centroids + column, pa.int32())

        entries = materialize(
            vectors.withColumn("cell", assign_cell("embedding")), "multi-index"
        )
        counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(num_centroids**2, np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(entries, Cells.lay_out(codebooks, sizes, shard_rows))

    @property
    def dimensions(self) -> int:
        return 2 * self.cells.codebooks[0].shape[1]

    def budget_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_queries: int = 200,
    ) -> int:
        """Estimate the candidate budget per query that :meth:`search` needs to reach ``recall``.

        Ground truth comes from a brute-force search over all entries for a sample of the queries.
        """
        queries = filter_valid_vectors(queries)
        dimensions = self.dimensions
        sample = _sample_vectors(queries, queries.count(), sample_queries)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in batches:
                yield from _rerank(sample, entries, k, dimensions).to_batches()

        ground_truth = _top_k(
            self.entries.mapInArrow(score_partition, _SCORE_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        budgets = []
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), _embedding_matrix(sample, dimensions)
        ):
            budgets += self.cells.budget_to_reach(query, cells[query_ids == query_id])
        return int(np.quantile(budgets or [0], recall, method="higher"))

    def search(
        self, queries: DataFrame, k: int, budget: int, block_queries: int = 1024
    ) -> DataFrame:
        """Find the top ``k`` of at least ``budget`` candidates for each valid query.

        Returns query_id, rank (1-based), vec_id and score, the exact inner product in double
        precision. Ties go to the smaller vec_id, and the entry with the query's id is excluded.
        Queries are filtered by :func:`filter_valid_vectors`.
        """
        sc = queries.sparkSession.sparkContext
        dimensions = self.dimensions
        cells_broadcast = sc.broadcast(vars(self.cells))
        num_partitions = max(
            math.ceil(queries.count() / block_queries), sc.defaultParallelism
        )
        probes = _build_probes(
            filter_valid_vectors(queries).repartition(num_partitions),
            cells_broadcast,
            max(budget, k + 1),
        )
        probes = materialize(probes, "probes")
        # Replicate each shard once per query block that probes it. Unprobed shards are not shuffled.
        num_blocks = ceil(count("*") / block_queries).alias("blocks")
        probed_shards = broadcast_if_small(probes.groupBy("shard").agg(num_blocks))

        @arrow_udf("bigint")
        def assign_shard(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
            layout = Cells(**cells_broadcast.value)
            cell = cell.to_numpy()
            return pa.array(
                layout.first_shards[cell]
                + id_hash.to_numpy() % layout.shard_counts[cell]
            )

        def rerank(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(query_block, entries, k, dimensions)

        entries = self.entries.withColumn(
            "shard", assign_shard("cell", xxhash64("vec_id"))
        )
        entries, probes = (
            join_lookup(df, probed_shards, "shard", "inner") for df in (entries, probes)
        )
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        probes = probes.withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
        tiles = probes.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        neighbours = _top_k(tiles.applyInArrow(rerank, _SCORE_SCHEMA), k)
        return neighbours.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and search them with a candidate budget tuned to the target ``recall``."""
    index = MultiIndex.build(vectors)
    return index.search(queries, k, index.budget_for_recall(queries, k, recall))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid rows (vec_id, embedding), deduplicated by id.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite
    component. For duplicate ids, keeps the greatest vector in array order. Shorter vectors
    are treated as zero-padded.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = vectors.select(col("vec_id").cast("bigint"), vector).dropna()
    valid_df = valid_df.filter(is_finite & exists(vector, lambda value: value != 0))
    return valid_df.groupBy("vec_id").agg(F.max(vector).alias("embedding"))


def _sample_vectors(vectors: DataFrame, total_rows: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` rows deterministically by hashing their ids."""
    sample_key = pmod(xxhash64("vec_id"), lit(1 << 40)) / (1 << 40)
    return (
        vectors.filter(sample_key * total_rows < 2 * max_rows)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _embedding_matrix(batch: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return _as_matrix(batch["embedding"], dimensions)


def _as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix, truncated or zero-padded to ``dimensions`` rounded up to even."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    num_columns = dimensions + dimensions % 2
    matrix = np.zeros((len(lengths), max(num_columns, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :num_columns]


def _quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(1) / 2
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(1) for block in blocks]
    )


def _kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    unique_points = (
        np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    )
    centroids = unique_points[
        rng.choice(
            len(unique_points),
            num_centroids,
            replace=len(unique_points) < num_centroids,
        )
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _quantise(unique_points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_centroids)
        np.add.at(sums, assignments, unique_points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _build_probes(
    queries: DataFrame, cells_broadcast: Broadcast, budget: int
) -> DataFrame:
    """Return one row per query and probed shard, with the ``cells`` to scan in that shard."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Cells(**cells_broadcast.value)
        for batch in batches:
            for row, query in enumerate(
                _embedding_matrix(batch, 2 * layout.codebooks[0].shape[1])
            ):
                selected_cells = layout.nearest(query, budget)
                counts = layout.shard_counts[selected_cells]
                shards = concat_ranges(layout.first_shards[selected_cells], counts)
                order = np.argsort(shards)
                offsets = run_offsets(shards[order])
                probes = batch.take(np.full(len(offsets) - 1, row))
                probes = probes.append_column(
                    "shard", pa.array(shards[order][offsets[:-1]])
                )
                yield probes.append_column(
                    "cells", to_lists(selected_cells.repeat(counts)[order], offsets)
                )

    query_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    return queries.mapInArrow(
        generate_probes, f"{query_schema}, shard bigint, cells array<int>"
    )


def _rerank(
    queries: pa.Table, entries: pa.Table | pa.RecordBatch, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` entries, restricted to its ``cells`` if that column exists."""
    vectors = _embedding_matrix(entries, dimensions)
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _embedding_matrix(queries, dimensions)
    # Matmul can round identical vectors differently by position, so use it only to pick candidates.
    tolerance = 1e-12 * np.abs(query_vectors).sum(1) * np.abs(vectors).max(initial=0)
    top_indices, scores = [np.empty(0, np.int64)], [np.empty(0)]
    for row, approx_scores in enumerate(query_vectors @ vectors.T):
        is_candidate = ids != query_ids[row]
        if "cells" in queries.column_names:
            is_candidate &= np.isin(
                cells, queries["cells"][row].values.to_numpy(), kind="table"
            )
        candidates = np.flatnonzero(is_candidate)
        if len(candidates) > k:
            candidates = candidates[
                approx_scores[candidates]
                >= np.partition(approx_scores[candidates], -k)[-k] - tolerance[row]
            ]
        exact_scores = (vectors[candidates] * query_vectors[row]).sum(1)
        order = np.lexsort((ids[candidates], -exact_scores))[:k]
        top_indices.append(candidates[order])
        scores.append(exact_scores[order])
    query_indices, top_indices = offsets_to_run_ids(
        lengths_to_offsets([len(indices) for indices in top_indices[1:]])
    ), np.concatenate(top_indices)
    columns = [
        query_ids[query_indices],
        ids[top_indices],
        np.concatenate(scores),
        cells[top_indices],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "cell"])


def _top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
