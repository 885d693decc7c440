"""Find all pairs of texts that are a few edits apart, without comparing all pairs.

If a text is cut into k + 1 pieces, k edits must leave one piece whole, so a near text holds
that piece at almost the same place (Li et al., "Pass-Join", 2011). Texts that share a piece in
this way form a block, in which each is the ``shorter`` or the longer of a possible pair.

Addresses share long pieces, such as their town, so some blocks are huge. But cutting the
shared piece out of both texts leaves them just as near, and the same argument then applies to
what remains. Crowded blocks are split in this way until they are small; no pair is lost.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    call_function,
    col,
    concat,
    count_if,
    inline,
    least,
    left,
    levenshtein,
    lit,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from lintel.operators.lookup import lookup
from lintel.sources.scratch import materialize


def find_similar_pairs(
    texts: DataFrame, keys: Sequence[str], max_edits: int, crowd: int = 64
) -> DataFrame:
    """Pairs of different ``text`` values with equal keys and at most ``max_edits`` between them.

    Rows of ``texts`` must be distinct. Returns the keys, ``text_a``, ``text_b`` and ``distance``,
    once per pair. A block is compared once either of its sides has at most ``crowd`` texts.
    """
    roles = [
        struct(lit(shorter).alias("shorter"), lit(surplus).alias("surplus"))
        for shorter, surplus in [(True, 0), *[(False, n) for n in range(max_edits + 1)]]
    ]
    members = texts.select(
        *keys,
        "text",
        _parity_mask(col("text")).alias("parity"),
        xxhash64(*keys).alias("block"),
        col("text").alias("rest"),
    ).select("*", inline(array(*roles)))

    settled = []
    while True:
        members = materialize(
            _filter_candidate_blocks(
                _split_blocks(members, max_edits), max_edits, crowd
            ),
            "blocks",
        )
        settled.append(members.filter(~col("crowded")))
        members = members.filter("crowded").drop("crowded")
        if members.isEmpty():
            return _compare_within_blocks(
                reduce(DataFrame.unionByName, settled), keys, max_edits
            )


def _split_blocks(members: DataFrame, max_edits: int) -> DataFrame:
    """Move each member to a block for every piece it could share, and cut that piece out.

    ``surplus`` is how much longer a member is than the partners it is looking for. Some whole
    piece has at most as many edits before it as pieces, and likewise after it, which limits
    how far the piece can have shifted in the longer text.
    """
    choices = [
        struct(lit(piece).alias("piece"), lit(shift).alias("shift"))
        for piece in range(max_edits + 1)
        for shift in range(-piece, piece + 1)
    ]
    piece = col("piece")
    shift = col("shift")
    rest = col("rest")
    length = F.length(rest) - col("surplus")
    possible = when(col("shorter"), shift == 0).otherwise(
        F.abs(col("surplus") - shift) <= max_edits - piece
    )
    start, end = (
        ((piece + n) * length / (max_edits + 1)).cast("int") + shift for n in (0, 1)
    )
    shared = substring(rest, start + 1, end - start)
    return (
        members.select("*", inline(array(*choices)))
        .filter(possible & (length >= 0) & (start >= 0) & (end <= F.length(rest)))
        .withColumns(
            {
                "block": xxhash64("block", length, piece, shared),
                "rest": concat(left(rest, start), substr(rest, end + 1)),
            }
        )
        .drop("piece", "shift")
    )


def _filter_candidate_blocks(
    members: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """The members of blocks that hold a possible pair, marked if the block is still ``crowded``."""
    blocks = members.groupBy("block").agg(
        least(count_if("shorter"), count_if(~col("shorter"))).alias("smaller_side"),
        (F.min(xxhash64("text")) != F.max(xxhash64("text"))).alias("varied"),
    )
    blocks = blocks.filter(col("varied") & (col("smaller_side") > 0)).drop("varied")
    # With next to nothing left to differ in, the alphabet itself keeps a block small.
    divisible = F.length("rest") - col("surplus") > max_edits
    crowded = divisible & (col("smaller_side") > crowd)
    return (
        lookup(members, blocks, ["block"])
        .withColumn("crowded", crowded)
        .drop("smaller_side")
    )


def _parity_mask(text: Column) -> Column:
    """A bit for each character that occurs an odd number of times. An edit flips at most two."""

    def flip(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftleft", one, F.ascii(character)))

    one = lit(1).cast("bigint")
    return aggregate(array_remove(split(text, ""), ""), one, flip)


def _compare_within_blocks(
    members: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Pair up each block's two sides, and measure the pairs whose parities and rests are near."""

    def side(name: str, rows: DataFrame) -> DataFrame:
        own = ("text", "rest", "parity", "surplus")
        return rows.select(
            "block", *keys, *[col(each).alias(f"{each}_{name}") for each in own]
        )

    shorter = side("a", members.filter("shorter"))
    longer = side("b", members.filter("NOT shorter"))
    once = (col("surplus_b") > 0) | (col("text_a") < col("text_b"))
    flipped = bit_count(col("parity_a").bitwiseXOR(col("parity_b")))
    # Nesting the tests keeps the optimizer from moving the dear ones to the front.
    rests = when(
        (flipped <= 2 * max_edits) & once, levenshtein("rest_a", "rest_b", max_edits)
    )
    distance = when(rests >= 0, levenshtein("text_a", "text_b", max_edits))
    # Members compress so well that a side would pass for small enough to broadcast.
    return (
        shorter.join(longer.hint("merge"), ["block", *keys])
        .select(*keys, "text_a", "text_b", distance.alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )
