"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in a chain's length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lintel.operators.lookup import lookup
from lintel.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Roots themselves get no row. Each iteration is materialized to shared storage, so a lost
    executor costs at most one iteration. Adjacency lists are never collected, so high-degree
    nodes are safe.
    """
    src, dst = edges.columns
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    links = materialize(links.filter(col("node") != col("root")).distinct(), "links")
    while not _is_forest_of_stars(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(edges, min_neighbours, ["node"])
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("n"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("n") > 1)).isEmpty()
