"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lintel.sources.inputs import input_path, repartition_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables, including any additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return repartition_scan(read_table(spark, data_dir, "documents"))
