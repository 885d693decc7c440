"""Queries that run each corpus operator on a full input table and summarise the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    crc32,
    regexp_extract,
    sha2,
    size,
)

from lintel.llm import packing, warc
from lintel.llm.capture_index import build_capture_histories
from lintel.llm.cross_entropy import cross_entropy_difference
from lintel.llm.decontamination import find_benchmark_passages
from lintel.llm.host_reputation import UrlRule, classify_urls, url_path
from lintel.llm.minhash import MinHash
from lintel.llm.multi_index import nearest_neighbours
from lintel.llm.near_duplicates import near_duplicate_components
from lintel.llm.repeated_lines import remove_repeated_runs
from lintel.llm.tables import read_documents, read_table
from lintel.llm.token_files import read_token_files, write_token_files
from lintel.llm.tokens import TextEncoder
from lintel.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_filter, is_held_out
from lintel.operators.lookup import lookup
from lintel.sources.inputs import repartition_scan
from lintel.sources.scratch import materialize, scratch_folder

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by manual rules, falling back to host reputation.

    Each page is joined to its label on the last number in its URL path, which is the doc_id.
    A page is bad if that document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1))
    labels = (
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad.alias("bad"))
    )
    url_doc_id = regexp_extract(url_path(col("url")), r"(\d+)\D*$", 1).try_cast(
        "bigint"
    )
    outcomes = lookup(
        pages.select("url", url_doc_id.alias("doc_id")).dropna(), labels, ["doc_id"]
    )
    return classify_urls(pages, outcomes, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_labelled",
        "bad_rate",
        "bad_rate_bound",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark: matched words and items."""
    matches = find_benchmark_passages(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return matches.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the 20% holdout labels."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = fit_toxicity_filter(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.judge(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their 4-word shingles."""
    return near_duplicate_components(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from each document's text."""
    deduplicated = remove_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", _array_size("removed_lines").alias("n_removed_lines")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and build each URL's capture history."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(repartition_scan(read_table(spark, data_dir, "pages")), folder)
    records = materialize(
        warc.digest_payloads(warc.read_archives(spark, folder)), "records"
    )
    metadata_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    index_cols = ["url", "fetched_at", "archive", "offset", "length"]
    histories = build_capture_histories(
        warc.resolve_revisits(records).select(*metadata_cols, *index_cols)
    )
    return histories.select(
        *metadata_cols, "url_key", "position", "capture_no", "n_captures"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's placement."""
    documents = read_documents(spark, data_dir)
    pieces = packing.split_into_pieces(documents, TextEncoder(spark, end_id=0))
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_to_sequences(pieces, packing.estimate_num_groups(documents))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token ids, then read back and summarise each one."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir), folder, TextEncoder(spark, end_id=2)
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    return cross_entropy_difference(
        read_documents(spark, data_dir), high_quality_ids.dropna()
    )


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("bigint")
