"""Test the pipeline end to end on synthetic cases, and every query on empty tables."""

import random
from functools import partial

import pyarrow as pa
import pytest
from pyarrow import parquet

import corpus_pipeline
from lintel.concurrency import run_concurrently
from lintel.llm.__main__ import QUERIES, main
from lintel.llm.tables import read_documents
from lintel.sources.scratch import materialize
from tests.llm.support import (
    ODD_TEXTS,
    as_bytes,
    edited,
    add_insults,
    random_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

NUMBER, TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
    },
    "labels": {"doc_id": NUMBER, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": NUMBER, "text": TEXT},
    "pages": {"page_id": NUMBER, "url": TEXT, "html": TEXT},
    "embeddings": {"vec_id": NUMBER, "embedding": pa.list_(pa.float32())},
}


def write_corpus(data_dir, **tables):
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        parquet.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: random_text(rng, 100) for n in range(300)}
    toxic_ids = set(range(0, 300, 6))
    texts.update({n: add_insults(rng, texts[n]) for n in toxic_ids})
    texts.update(enumerate(ODD_TEXTS, start=400))
    question = random_text(rng, 12)
    unique_line = random_text(rng, 30)
    texts[500], texts[501] = texts[1], f"{unique_line}\n{texts[2]}"
    texts[502], texts[503] = (
        edited(rng, texts[3], 1),
        f"{random_text(rng, 50)} {question}",
    )
    rows = [
        (n, text, ["en", None][n % 2], None, len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(250)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    conflicting_cols = [
        "row",
        "score",
        "rejected",
        "removed_lines",
        "node",
        "n_words",
        "hit_words",
    ]
    docs = with_conflicting_columns(read_documents(spark, data_dir), *conflicting_cols)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {500}, {502}, {503}]
    ):
        stage_output = materialize(stage(spark, docs, data_dir), name)
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        texts.update({501: unique_line} if name == "line_dedup" else {})
        assert stage_output.dtypes == docs.dtypes
        assert_same_rows(
            stage_output.select("doc_id", "text", "n_chars", *conflicting_cols),
            [
                (n, text, len(text or ""), *["mine"] * len(conflicting_cols))
                for n, text in texts.items()
            ],
        )
        docs = stage_output

    packed = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids")
    assert_same_rows(
        packed, [(n, as_bytes(token_ids(text, 0))) for n, text in texts.items()]
    )


def test_duplicate_with_short_trailing_lines_is_fully_removed(spark, tmp_path):
    rng = random.Random(3)
    clean = {n: random_text(rng, 100) for n in range(300) if n % 6}
    toxic = {n: add_insults(rng, random_text(rng, 100)) for n in range(0, 300, 6)}
    for n, words_per_line in enumerate(
        [(9, 20, 90, 2), (90, 2, 2), (90, 0, 40, 0, 1)], start=400
    ):
        clean[n] = "\n".join(random_text(rng, count) for count in words_per_line)
    duplicates = {n + 100: clean[n] for n in (400, 401, 402)}
    rows = [
        (n, text, "en", None, len(text))
        for n, text in (clean | toxic | duplicates).items()
    ]
    labels = [(n, 1, int(n in toxic)) for n in range(300)]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    packed = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids")
    assert_same_rows(
        packed, [(n, as_bytes(token_ids(text, 0))) for n, text in clean.items()]
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)

    def collect_rows(query):
        return query(spark, data_dir).collect()

    jobs = [
        partial(collect_rows, query)
        for query in [*QUERIES.values(), corpus_pipeline.run]
    ]
    assert run_concurrently(spark, *jobs) == [[]] * 11


def test_cli_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "two words")])
    main(["benchmark_overlap", f"--data={data_dir}", f"--output={data_dir}/result"])
    assert spark.read.parquet(f"{data_dir}/result").first().n_words == 2
