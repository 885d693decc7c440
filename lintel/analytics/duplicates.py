"""Detect duplicate listings that refer to the same home."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lintel.functions.text import (
    blank_to_null,
    normalize_alphanumeric,
    normalize_whitespace,
)
from lintel.operators.components import connected_components
from lintel.operators.lookup import lookup
from lintel.operators.near_texts import find_similar_pairs
from lintel.operators.sightings import first_sightings, latest_sightings
from lintel.sources.scratch import materialize

_PEER_GROUP_COLUMNS = ("area", "bedrooms")

# Shorter texts are too common to identify a home.
MIN_ADDRESS_LENGTH = 10
MIN_DESCRIPTION_LENGTH = 40


def find_similar_addresses(
    sightings: DataFrame, max_edits: int = 2, tile_size: int = 256
) -> DataFrame:
    """Find listing pairs with the same area and bedrooms and addresses within ``max_edits`` edits.

    Fuzzy matching runs on distinct addresses, and only the matches are joined back to listings.
    To limit skew, frequent addresses are salted into buckets (tiles) distributed across tasks.
    """
    address_keys = [*_PEER_GROUP_COLUMNS, "text"]
    homes = latest_sightings(sightings, [*_PEER_GROUP_COLUMNS, "address"])
    homes = homes.select(
        "id", *_PEER_GROUP_COLUMNS, normalize_alphanumeric(col("address")).alias("text")
    )
    homes = materialize(homes.filter(length("text") >= MIN_ADDRESS_LENGTH), "addresses")
    address_counts = homes.groupBy(*address_keys).count()

    exact_matches = address_counts.filter(col("count") > 1).select(
        *address_keys, "text", lit(0)
    )
    pairs = find_similar_pairs(
        address_counts.drop("count"), _PEER_GROUP_COLUMNS, max_edits
    ).union(exact_matches)

    tile_counts = address_counts.select(
        *address_keys, ceil(col("count") / tile_size).alias("tiles")
    )
    salted_homes = lookup(homes, tile_counts, address_keys).select(
        *address_keys, "id", pmod(xxhash64("id"), "tiles").alias("tile")
    )
    # The join fans out, so fix the partition count to stop AQE coalescing the small input.
    num_partitions = int(
        sightings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for side in ("a", "b"):
        pairs = (
            lookup(
                pairs.withColumn("text", col(f"text_{side}")), tile_counts, address_keys
            )
            .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
            .repartition(num_partitions, *address_keys, "tile")
            .join(salted_homes.withColumnRenamed("id", side), [*address_keys, "tile"])
            .drop("text", "tile", "tiles")
        )
    return pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "area",
        "distance",
    )


def find_relisted_homes(sightings: DataFrame) -> DataFrame:
    """Assign one ``home_id`` to listings transitively linked by equal addresses or descriptions.

    Listings with matching text are linked to their minimum id rather than pairwise, giving one
    edge per listing. Address groups are collapsed before computing connected components.
    """
    listings = first_sightings(
        sightings,
        [*_PEER_GROUP_COLUMNS, "address", "description"],
        first_seen=F.min("snapshot_date"),
        last_seen=F.max("snapshot_date"),
    )
    description = normalize_whitespace(lower("description"))
    normalized_cols = {
        "address": blank_to_null(normalize_whitespace(lower("address"))),
        "description": when(length(description) >= MIN_DESCRIPTION_LENGTH, description),
    }
    listings = materialize(listings.withColumns(normalized_cols), "homes")
    listings = _with_min_label(listings, "address", "id", "node")
    edges = _with_min_label(
        listings.dropna(subset=["description"]), "description", "node", "linked"
    )
    components = connected_components(edges.select("node", "linked"))

    home_id = coalesce("root", "node").alias("home_id")
    members = lookup(listings, components, ["node"], "left")
    members = materialize(
        members.select("id", home_id, "first_seen", "last_seen"), "members"
    )
    homes = members.groupBy("home_id").agg(
        count("*").alias("n_ids"),
        F.min("first_seen").alias("home_first_seen"),
        F.max("last_seen").alias("home_last_seen"),
    )
    return lookup(members.select("id", "home_id"), homes, ["home_id"])


def _with_min_label(
    listings: DataFrame, text_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Add the minimum label per peer group and ``text_col``; rows with null text keep their own."""
    group_keys = [*_PEER_GROUP_COLUMNS, text_col]
    min_labels = (
        listings.dropna(subset=[text_col])
        .groupBy(*group_keys)
        .agg(F.min(label_col).alias(output_col), count("*").alias("_n"))
        .filter(col("_n") > 1)
        .drop("_n")
    )
    return lookup(listings, min_labels, group_keys, "left").withColumn(
        output_col, coalesce(output_col, label_col)
    )
