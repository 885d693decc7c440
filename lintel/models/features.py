"""Build categorical features, such as ``bedrooms=3``, and bag-of-words features for listings."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from lintel.functions.text import words
from lintel.schema import ROOM_COLUMNS
from lintel.sources.parquet import parquet_writer
from lintel.sources.scratch import scratch_folder


def categorical_feature(name: str, value: Column) -> Column:
    """Return ``name=value`` as a single-element array. Null is treated as its own category."""
    return array(concat_ws("=", lit(name), value.cast("string")))


def room_features() -> Column:
    """Return the three room counts as categorical features."""
    return concat(*[categorical_feature(room, col(room)) for room in ROOM_COLUMNS])


def title_and_tag_tokens() -> Column:
    """Return the title and tag tokens, each prefixed with its source column name."""

    def prefix_tokens(column: str) -> Column:
        return transform(
            words(col(column)), lambda word: concat(lit(f"{column}="), word)
        )

    return concat(prefix_tokens("listing_title"), prefix_tokens("terms"))


def with_hashed_features(
    df: DataFrame, n_category_buckets: int = 2**14, n_word_buckets: int = 2**16
) -> DataFrame:
    """Hash ``traits`` and ``words`` into a binary ``features`` vector and materialize the result.

    Feature hashing bounds model size without dropping features. Categorical features use a
    separate bucket range, so they never collide with text tokens.
    """

    def hash_indices(column: str, offset: int, n_buckets: int) -> Column:
        return transform(
            column, lambda value: offset + pmod(F.hash(value), lit(n_buckets))
        )

    indices = array_union(
        hash_indices("traits", 0, n_category_buckets),
        hash_indices("words", n_category_buckets, n_word_buckets),
    )
    # Build the sparse vector's Parquet representation directly. Combining two vectors with
    # VectorAssembler would add schema metadata for every bucket, costing each later step many seconds.
    vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(n_category_buckets + n_word_buckets).alias("size"),
        col("indices"),
        array_repeat(lit(1.0), size("indices")).alias("values"),
    )
    passthrough_schema = df.drop("traits", "words").schema
    path = f"{scratch_folder(df.sparkSession, 'features')}/rows"
    hashed = df.withColumn("indices", sort_array(indices))
    parquet_writer(
        hashed.select(*passthrough_schema.names, vector.alias("features"))
    ).parquet(path)
    schema = StructType(list(passthrough_schema)).add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)
