"""Test that every query handles empty tables, which can occur on a first run or after an outage."""

import pytest

from lintel.catalog import all_queries
from tests.support.builders import write_tables

EMPTY_INPUT_ROW_COUNTS = {"table_profile": 3, "probe_table": 1, "price_model_rooms": 1}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return side_by_side(lambda name: all_queries()[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
