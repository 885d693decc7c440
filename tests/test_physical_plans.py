"""Test the physical plan properties that jobs need to handle large, skewed data."""

import re

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sha2, spark_partition_id, when

from lintel.catalog import all_queries
from lintel.operators.lookup import lookup
from lintel.operators.merge import (
    ON_ID_AND_PRICE,
    prefilter_target,
    unmatched_in_date_order,
    unmatched_rows,
)
from lintel.operators.pages import check_pages
from lintel.sources.inputs import repartition_scan
from lintel.sources.snapshots import Snapshots
from tests.support.builders import day, sighting, sightings_frame

# Thresholds that make Spark treat a few hundred thousand rows as a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, odd_dir):
    return lambda name: get_physical_plan(all_queries()[name](spark, odd_dir))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one listing ID and price."""
    session = spark.newSession()
    for name, value in LARGE_TABLE_CONF.items():
        session.conf.set(name, value)
    listing_id = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return session.range(240_000, numPartitions=16).select(
        listing_id.alias("id"),
        listing_id.alias("finger_print"),
        lit(1).alias("price"),
        lit(day(0)).alias("batch_date"),
        sha2(col("id").cast("string"), 256).alias("description"),
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup(df, df.groupBy("id").count(), ["id"]),
        lambda df: lookup(df, df.groupBy("id").count(), ["id"], "left"),
        lambda df: unmatched_rows(df, df.filter("id < '2'")),
        lambda df: unmatched_rows(df, df.filter("id < '2'"), ON_ID_AND_PRICE),
        lambda df: unmatched_in_date_order(df, df.filter("id < '2'"), "batch_date"),
    ],
    ids=[
        "lookup",
        "outer lookup",
        "merge",
        "merge on two columns",
        "merge in date order",
    ],
)
def test_skewed_join_splits_hot_key_across_tasks(lopsided, join):
    joined_df = join(lopsided).withColumn("task", spark_partition_id())
    task_stats_df = joined_df.groupBy("task").agg(
        count_if(col("id") == "hot"), F.max(F.hash("*"))
    )
    hot_key_counts = [row[1] for row in task_stats_df.collect()]
    assert sum(hot_key_counts) == 80_000
    assert max(hot_key_counts) <= 20_000


def test_prefilter_target_broadcasts_batch_only_within_max_keys(lopsided):
    batch_df = lopsided.filter(col("id").isin("1", "2"))
    filtered_df = prefilter_target(lopsided, batch_df, max_keys=2)
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert sorted(row.id for row in filtered_df.collect()) == ["1", "2"]
    assert prefilter_target(lopsided, batch_df, max_keys=1) is lopsided


@pytest.mark.parametrize(
    "name",
    ["search_url", "parse_listed_date", "parse_price", "parse_rooms", "format_terms"],
)
def test_parsers_avoid_python_udfs_and_shuffles(plan_of, name):
    assert not re.search("Python|Arrow|Exchange", plan_of(name))


def test_price_statistics_read_two_columns_and_shuffle_once(plan_of):
    plan = plan_of("price_stats")
    assert "ReadSchema: struct<price:bigint,bedrooms:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of("price_histogram")
    assert "GreaterThan(price,0)" in plan
    assert "description" not in plan


@pytest.mark.parametrize("name", ["preview_head", "best_value_listings"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_pages_are_parsed_once_without_shuffle_when_sufficiently_partitioned(spark):
    n_cores = spark.sparkContext.defaultParallelism
    pages_df = spark.range(n_cores, numPartitions=n_cores).withColumn(
        "html", lit("<p>")
    )
    plan = get_physical_plan(check_pages(repartition_scan(pages_df)).filter("has_next"))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan


def test_single_large_row_group_is_repartitioned_across_all_cores(spark, tmp_path):
    pages = pa.table({"html": [f"<p>page {n}</p>" * 9 for n in range(4000)]})
    parquet.write_table(pages, tmp_path / "pages.parquet", compression="none")
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", 400_000 // (2 * n_cores))
    scan_df = session.read.parquet(str(tmp_path))
    assert scan_df.rdd.getNumPartitions() > n_cores
    partition_counts = (
        repartition_scan(scan_df).groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) <= 4000 / n_cores


def test_exact_quantiles_scan_input_only_once(spark, odd_dir):
    percentiles_df = all_queries()["price_percentiles"](spark, odd_dir)
    percentiles_df.collect()
    final_plan = get_physical_plan(percentiles_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_replaced_snapshots_are_not_opened(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    snapshots.write(sightings_frame(spark, sighting("old")))
    (old_file,) = tmp_path.glob("snapshot_date=*/*/*/*.parquet")
    old_file.write_text("made up for the test: no longer Parquet")
    snapshots.write(sightings_frame(spark, sighting("new")))
    assert [row.id for row in snapshots.read().collect()] == ["new"]
