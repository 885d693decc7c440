"""Test that page queries keep the parsed fields of only a few large pages in memory at a time."""

import pytest

from lintel.catalog import all_queries
from tests.support.builders import card_html, fetch, page_html, write_tables

QUERIES = [
    "job_guarded_load",
    "selector_repair",
    "extract_text_fields",
    "ingest_rejects",
    "job_pages_to_price_chart",
    "page_has_next",
    "extract_element",
    "page_link_count",
]


@pytest.fixture(scope="module")
def large_pages_dir(spark, tmp_path_factory):
    """Write about four synthetic pages per core, each padded to 600 KB."""
    html = page_html(card_html("a", price_text="£1")).ljust(600_000)
    pages = [
        fetch(html, search_id=n)
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    return write_tables(tmp_path_factory.mktemp("large-pages"), listing_pages=pages)


@pytest.mark.parametrize("name", QUERIES)
def test_large_pages_are_parsed_in_batches_of_at_most_two(
    spark, large_pages_dir, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    n_small_batches = spark.sparkContext.accumulator(0)
    n_large_batches = spark.sparkContext.accumulator(0)

    def map_in_arrow_spy(df, map_batches, schema):
        def count_batches(batches):
            for batch in map_batches(batches):
                (n_small_batches if len(batch) <= 2 else n_large_batches).add(1)
                yield batch

        return original_map_in_arrow(
            df, count_batches if "html" in df.columns else map_batches, schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    all_queries()[name](spark, large_pages_dir).collect()
    assert n_small_batches.value > 0
    assert n_large_batches.value == 0
