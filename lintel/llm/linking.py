"""Find connected components from a pairwise predicate within groups, without listing all pairs.

Each group is split into blocks of bounded weight, and a task processes one pair of blocks (a
*tile*) at a time. It compares only members that are not yet connected, and emits at most one link
per member. The first pass compares adjacent blocks, which resolves a group of near-duplicates of
any size in linear time. Members outside their group's largest component are then compared against
all other blocks, so no link is missed.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lintel.batches import split_batches
from lintel.llm.arrays import offsets_to_run_ids, concat_ranges, run_offsets
from lintel.llm.batches import align_batches_to_groups
from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.operators.components import connected_components
from lintel.operators.lookup import lookup
from lintel.sources.scratch import materialize, materialized

# A factory takes a record batch and returns a predicate marking which row index pairs are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]

LINKS_PER_TASK = 2_000_000

_TILE_KEY_COLUMNS = ("group", "low", "high")
_LINK_SCHEMA = "node bigint, root bigint"
_BATCH_BYTES = 2 << 20


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    predicate_factory: PairPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``members`` has columns group, node and weight; a node may belong to multiple groups.
    ``payloads`` has node and the columns the predicate needs, with the widest column last.
    """
    sizes = members.groupBy("group").agg(
        F.sum("weight").alias("total"), count("*").alias("n")
    )
    sizes = broadcast_if_small(sizes.filter(col("n") > 1).drop("n"))
    # Shrink blocks by up to 16x if there would otherwise be fewer blocks than tasks.
    total_weight, max_group_weight = (
        weight or 0 for weight in sizes.agg(F.sum("total"), F.max("total")).first()
    )
    weight_per_task = total_weight / _num_shuffle_partitions(members)
    block_weight = math.ceil(min(max(weight_per_task, block_weight / 16), block_weight))
    sizes = sizes.select("group", ceil(col("total") / block_weight).alias("blocks"))
    with materialized(
        join_lookup(members, sizes, "group", "inner"), "members"
    ) as members:
        roots = find_connected_components(
            _link_tiles(_adjacent_block_tiles(members), payloads, predicate_factory)
        )
        # The first pass already covers every pair in groups of at most two blocks.
        if max_group_weight > 2 * block_weight:
            assignments = _remaining_tiles(
                members.filter(col("blocks") > 2), roots, block_weight
            )
            roots = find_connected_components(
                roots.unionByName(_link_tiles(assignments, payloads, predicate_factory))
            )
    return roots


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return the connected components of ``links`` (node, root) as (node, root), omitting roots.

    Links are first contracted locally within evenly sized, bounded partitions, so the
    distributed passes only need to merge components across partitions.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if endpoints := [np.stack([batch["node"], batch["root"]]) for batch in batches]:
            nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
            yield _contract_to_stars(nodes, endpoints.reshape(2, -1))

    with materialized(links, "links") as links:
        num_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
        stars = links.repartition(num_partitions).mapInArrow(
            contract_partition, _LINK_SCHEMA
        )
        return (
            connected_components(stars)
            if num_partitions > 1
            else materialize(stars, "links")
        )


def _contract_to_stars(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """Link each node to its component's minimum. ``links`` holds index pairs into sorted ``nodes``."""
    (src, dst), roots = links, np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        disconnected = roots[src] != roots[dst]
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), num_blocks)


def _assign_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column, label: Column
) -> DataFrame:
    """Assign each member to one tile per paired block. The higher block supplies the pivots."""
    assignments = members.select(
        "group",
        "node",
        label.alias("label"),
        block.alias("block"),
        explode(paired_blocks).alias("by"),
    )
    return assignments.select(
        "group",
        least("block", "by").alias("low"),
        greatest("block", "by").alias("high"),
        (col("block") >= col("by")).alias("leads"),
        "node",
        "label",
    )


def _adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the previous one in a tile. The first block gets a tile of its own."""
    block = _block_id(col("blocks"))
    paired_blocks = when(block + 1 < col("blocks"), array(block - 1, block + 1))
    return _assign_to_tiles(
        members, block, paired_blocks.otherwise(array(block - 1)), col("node")
    )


def _remaining_tiles(
    members: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles for all block pairs, except pairs within the group's largest component."""
    labelled = lookup(members, roots, ["node"], "left").select(
        "group", "node", "weight", coalesce("root", "node").alias("label")
    )
    components = labelled.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    layouts = components.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("stray_blocks"),
    )
    residual_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    members_with_layout = join_lookup(
        labelled,
        broadcast_if_small(layouts.filter(residual_blocks > 0)),
        "group",
        "inner",
    )
    is_main = col("label") == col("main")
    block = when(is_main, residual_blocks + _block_id(main_blocks)).otherwise(
        _block_id(residual_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_main, residual_blocks).otherwise(residual_blocks + main_blocks) - 1,
    )
    return _assign_to_tiles(members_with_layout, block, paired_blocks, col("label"))


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    widest_column = payloads.columns[-1]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(
            split_batches(batches, widest_column, _BATCH_BYTES), _TILE_KEY_COLUMNS
        ):
            yield _spanning_links(tiles, predicate_factory)

    # Distribute a group's tiles round-robin; hash partitioning alone would cause collisions.
    num_partitions = _num_shuffle_partitions(assignments)
    partition_id = pmod(
        F.hash("group", col("high") - col("low")) + col("high"), lit(num_partitions)
    )
    partitioned = lookup(assignments, payloads, ["node"]).repartitionById(
        num_partitions, partition_id.cast("int")
    )
    return partitioned.sortWithinPartitions(
        *_TILE_KEY_COLUMNS, desc("leads"), "node"
    ).mapInArrow(link_partition, _LINK_SCHEMA)


def _spanning_links(
    tiles: pa.RecordBatch, predicate_factory: PairPredicateFactory
) -> pa.RecordBatch:
    """Return links between member labels that span the predicate's components in each tile.

    Tiles are processed in lockstep. Each iteration compares one pivot per tile (a row with
    ``leads`` set) against the later members it is not yet connected to.
    """
    is_linked = predicate_factory(tiles)
    tile_offsets = run_offsets(*(tiles[key].to_numpy() for key in _TILE_KEY_COLUMNS))
    is_pivot = np.append(tiles["leads"].to_numpy(zero_copy_only=False), False)
    labels, label_indices = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    component_ids = np.unique(
        offsets_to_run_ids(tile_offsets) * len(labels) + label_indices,
        return_inverse=True,
    )[1]
    links = [np.empty((2, 0), np.int64)]
    pivots, ends = tile_offsets[:-1], tile_offsets[1:]
    while (active := is_pivot[pivots] & (pivots + 1 < ends)).any():
        pivots, ends = pivots[active], ends[active]
        left = np.repeat(pivots, ends - pivots - 1)
        right = concat_ranges(pivots + 1, ends - pivots - 1)
        disconnected = component_ids[left] != component_ids[right]
        left = left[disconnected]
        right = right[disconnected]
        linked = is_linked(left, right)
        if linked.any():
            links.append(
                np.stack([label_indices[left[linked]], label_indices[right[linked]]])
            )
            merged_ids = np.arange(len(component_ids))
            merged_ids[component_ids[right[linked]]] = component_ids[left[linked]]
            component_ids = merged_ids[component_ids]
        unresolved = np.isin(pivots, left[~linked], kind="table")
        pivots = pivots[unresolved] + 1
        ends = ends[unresolved]
    return _contract_to_stars(labels, np.hstack(links))
