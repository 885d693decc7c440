"""Test exact quantiles against NumPy and sketch estimates against exact counts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, length, lit, pmod, when

from lintel.analytics import queries
from lintel.analytics.sketches import (
    QUANTILES,
    daily_id_sketches,
    estimate_distinct_listings,
    find_promoted_listings,
    weekly_price_quantiles,
)
from lintel.operators.quantiles import exact_quantiles
from tests.support.builders import day, sighting, sightings_frame
from tests.support.compare import assert_same_rows, table_rows


def test_exact_quantiles_match_numpy_on_edge_cases(spark):
    rng = random.Random(4)
    groups = {
        "single": [7.0],
        "far apart": [-1e18, 1e18],
        "mostly equal": [5.0] * 300 + [0.0, 9.0, None],
        "in one band": [1e9 + rng.random() for _ in range(101)],
        None: [rng.gauss(0, 100) for _ in range(500)],
    }
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "most": 1.0}
    expected = [("no values", 2, 0, None, *[None] * len(quantiles))]
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        stats = map(
            float, [np.mean(non_null), *np.quantile(non_null, list(quantiles.values()))]
        )
        expected.append((name, len(values), len(non_null), *stats))

    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        rows + [("no values", None)] * 2, "name string, x double"
    )
    assert_same_rows(
        exact_quantiles(df, ["name"], "x", quantiles), expected, rel_tol=1e-13
    )


def test_approx_distinct_listings_within_tolerance(spark, data_dir):
    by_area = defaultdict(list)
    for row in table_rows(data_dir, "daily_listings"):
        by_area[row["area"]].append((row["snapshot_date"], row["id"]))
    actual = queries.approx_distinct_listings(spark, data_dir).collect()
    counts = Counter((area, date) for area, rows in by_area.items() for date, _ in rows)
    assert_same_rows(
        [row[:3] for row in actual], [(*key, n) for key, n in counts.items()]
    )
    for area, date, _, *estimates in actual:
        for days, estimate in zip((1, 7, 10_000), estimates):
            exact = len(
                {
                    key
                    for seen_on, key in by_area[area]
                    if 0 <= (date - seen_on).days < days
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 3)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    sightings = spark.range(900_000).select(
        lit("north").alias("area"),
        date_add(lit(day(0)), (col("id") / 300_000).cast("int") * 5).alias(
            "snapshot_date"
        ),
        pmod("id", lit(700_000)).cast("string").alias("id"),
    )
    sketches = daily_id_sketches(sightings)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 20_000
    latest = estimate_distinct_listings(sketches).orderBy(desc("snapshot_date")).first()
    assert np.allclose(latest[3:], [300_000, 600_000, 700_000], rtol=0.03)


def test_price_quantiles_preserve_large_integer_precision(spark):
    (week,) = weekly_price_quantiles(
        sightings_frame(spark, sighting("a", 2**53 + 1))
    ).collect()
    assert week.p50 == 2**53 + 1


def test_approx_price_quantiles_within_rank_error(spark, data_dir):
    weeks = defaultdict(list)
    for row in table_rows(data_dir, "daily_listings"):
        if row["price"] > 0:
            week_start = row["snapshot_date"] - timedelta(
                row["snapshot_date"].weekday()
            )
            weeks[row["area"], week_start].append(row["price"])
    actual = queries.approx_price_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in weeks.items()],
    )
    for row in actual:
        prices = np.array(weeks[row[:2]])
        for name, quantile in QUANTILES.items():
            assert row[name] in prices
            assert (prices < row[name]).sum() <= (quantile + 0.01) * len(prices) + 1
            assert (prices <= row[name]).sum() >= (quantile - 0.01) * len(prices) - 1


def assert_heavy_hitters_found(actual, counts):
    total = counts.total()
    estimates = {row.id: row.n_estimate for row in actual}
    assert {row.n_total for row in actual} == {total}
    assert {key for key, n in counts.items() if n * 1000 >= total} <= set(estimates)
    for key, estimate in estimates.items():
        assert abs(estimate - counts[key]) <= total / 2000 <= counts[key]


def test_promoted_listings(spark, data_dir):
    counts = Counter(row["id"] for row in table_rows(data_dir, "daily_listings"))
    assert_heavy_hitters_found(
        queries.approx_promoted_listings(spark, data_dir).collect(), counts
    )


def test_promoted_listings_when_cardinality_exceeds_sketch_capacity(spark):
    n = col("id")
    listing_id = when(n % 1000 == 1, "just enough").when(n % 2500 == 2, "too rare")
    listing_id = listing_id.when(n % 3 == 0, "hot")
    sightings = spark.range(600_000, numPartitions=13).select(
        listing_id.otherwise(n.cast("string")).alias("id")
    )
    counts = Counter(sightings.toArrow()["id"].to_pylist())
    assert_heavy_hitters_found(find_promoted_listings(sightings).collect(), counts)
