"""Corpus preprocessing pipeline, from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves its input columns.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from lintel.batches import limit_arrow_batch_size
from lintel.llm.decontamination import find_benchmark_passages
from lintel.llm.near_duplicates import drop_near_duplicates
from lintel.llm.packing import pack_documents
from lintel.llm.repeated_lines import remove_repeated_runs
from lintel.llm.tables import read_documents, read_table
from lintel.llm.tokens import TextEncoder
from lintel.llm.toxicity import fit_toxicity_filter, is_held_out
from lintel.sources.scratch import materialize, materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold."""
    limit_arrow_batch_size(spark)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id")))
    scored = fit_toxicity_filter(docs, labels).judge(
        _select_with_row_struct(docs, "text", "lang")
    )
    return scored.filter(~col("rejected")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents left blank as a result."""
    deduped = remove_repeated_runs(_select_with_row_struct(docs, "doc_id", "text"))
    changed = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    filtered = deduped.filter(~changed | col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    limit_arrow_batch_size(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    annotated = find_benchmark_passages(
        _select_with_row_struct(docs, "text"), benchmark
    )
    return annotated.filter(size("hit_words") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 2048-token sequence."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, TextEncoder(spark, end_id=0))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    cleanup_stack = ExitStack()
    for name, stage in STAGES[:-1]:
        # Delete a stage's intermediate input as soon as its output is materialized.
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                materialized(stage(spark, docs, sf_dir), name)
            )
    with cleanup_stack:
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``row`` struct, avoiding column name collisions."""
    return docs.select(*columns, struct("*").alias("row"))
