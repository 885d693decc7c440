"""Test closed-form models against NumPy on all rows, and ML models on held-out listings."""

import math
import random
import re
from collections import defaultdict
from datetime import date
from functools import partial
from statistics import fmean, median

import numpy as np
import pytest

from lintel.concurrency import run_concurrently
from lintel.models import queries
from lintel.models.cut_risk import price_cut_risk
from lintel.models.forecast import price_forecast
from lintel.models.hedonic import predict_prices, predict_ranges
from lintel.models.mix_index import mix_adjusted_index
from lintel.models.rooms import fit_rooms_model, score_with_rooms_model
from lintel.models.segments import market_segments
from lintel.schema import ROOM_COLUMNS
from tests.support.builders import (
    listing,
    listings_frame,
    sighting,
    sightings_frame,
    write_tables,
)
from tests.support.compare import assert_same_rows, table_rows


def read_distinct_priced_listings(data_dir):
    rows = {tuple(row.values()): row for row in table_rows(data_dir, "lake_listings")}
    return [row for row in rows.values() if row["price"] > 0]


def add_months(rows):
    dated_rows = []
    for row in rows:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", row["listed_date"] or ""):
            try:
                dated_rows.append(
                    {
                        **row,
                        "month": date.fromisoformat(row["listed_date"]).replace(day=1),
                    }
                )
            except ValueError:
                continue
    return dated_rows


def read_listing_histories(data_dir, priced_only=False):
    histories = defaultdict(list)
    rows = table_rows(data_dir, "daily_listings")
    for row in sorted(rows, key=lambda row: (row["snapshot_date"], row["row_id"])):
        if row["price"] > 0 or not priced_only:
            histories[row["id"]].append(row)
    return histories


def build_design_matrix(rows):
    return np.array(
        [[1, *[row[column] for column in ROOM_COLUMNS]] for row in rows], float
    )


def build_price_vector(rows):
    return np.array([row["price"] for row in rows], float)


def fit_least_squares(x, y):
    coefs, _, rank, _ = np.linalg.lstsq(x, y)
    return coefs if rank == x.shape[1] else None


def test_rooms_model_matches_numpy(spark, data_dir):
    rows = read_distinct_priced_listings(data_dir)
    coefs = fit_least_squares(build_design_matrix(rows), build_price_vector(rows))
    mse = np.mean((build_price_vector(rows) - build_design_matrix(rows) @ coefs) ** 2)
    stats = map(
        float, [*coefs, math.sqrt(mse), 1 - mse / build_price_vector(rows).var()]
    )
    assert_same_rows(queries.price_model_rooms(spark, data_dir), [(len(rows), *stats)])


def test_saved_rooms_model_scores_new_listings(spark, tmp_path):
    room_counts = [(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 2), (4, 1, 2)]
    rows = [
        listing(
            "a",
            10 + 100 * beds + 20 * baths + 3 * living,
            bedrooms=beds,
            bathrooms=baths,
            livingrooms=living,
        )
        for beds, baths, living in room_counts
    ]
    fit_rooms_model(listings_frame(spark, *rows), str(tmp_path))
    unpriced = listings_frame(spark, listing("b", 0, bedrooms=9))
    scored = score_with_rooms_model(spark, unpriced, str(tmp_path))
    assert scored.first().expected_price == pytest.approx(933)


def test_collinear_room_counts_yield_null_coefficients(spark, tmp_path):
    rows = [
        listing("a", 1000 + n * n, bedrooms=n, bathrooms=n % 3, livingrooms=n + n % 3)
        for n in range(30)
    ]
    model = fit_rooms_model(listings_frame(spark, *rows), str(tmp_path))
    assert_same_rows(model, [(30, *[None] * 6)])


def test_models_by_area_match_numpy(spark, data_dir):
    latest = [rows[-1] for rows in read_listing_histories(data_dir).values()]
    expected = []
    for area in {row["area"] for row in latest}:
        area_rows = [row for row in latest if row["area"] == area]
        train = [row for row in area_rows if row["price"] > 0]
        coefs = (
            fit_least_squares(
                build_design_matrix(train), np.log(build_price_vector(train))
            )
            if len(train) >= 10
            else None
        )
        for row in area_rows:
            predicted = (
                None
                if coefs is None
                else math.exp(build_design_matrix([row])[0] @ coefs)
            )
            ratio = row["price"] / predicted if predicted and row["price"] > 0 else None
            expected.append(
                (row["id"], area, row["price"], len(train), predicted, ratio)
            )
    assert_same_rows(queries.price_model_by_area(spark, data_dir), expected)


def test_backtest_matches_numpy(spark, data_dir):
    rows = add_months(read_distinct_priced_listings(data_dir))
    expected = []
    for month in {row["month"] for row in rows}:
        train = [row for row in rows if row["month"] < month]
        test = [row for row in rows if row["month"] == month]
        if len(train) >= 100:
            errors = build_price_vector(test) - build_design_matrix(
                test
            ) @ fit_least_squares(build_design_matrix(train), build_price_vector(train))
            baseline = np.abs(
                build_price_vector(test) - build_price_vector(train).mean()
            ).mean()
            metrics = map(
                float, [np.abs(errors).mean(), np.sqrt(np.mean(errors**2)), baseline]
            )
            expected.append((month, len(train), len(test), *metrics))
    assert expected
    assert_same_rows(queries.price_model_backtest(spark, data_dir), expected)


def test_mix_adjusted_index_matches_dummy_variable_regression(spark, data_dir):
    rows = add_months(read_distinct_priced_listings(data_dir))
    strata = [
        ((row["address"] or "").split(",")[-1].strip(" ").lower(), row["bedrooms"])
        for row in rows
    ]
    months = sorted({row["month"] for row in rows})
    levels = sorted(set(strata))
    dummies = [
        [row["month"] == month for month in months[:-1]]
        + [stratum == level for level in levels]
        for row, stratum in zip(rows, strata)
    ]
    effects = [
        *fit_least_squares(np.array(dummies, float), np.log(build_price_vector(rows)))[
            : len(months) - 1
        ],
        0,
    ]
    expected = [
        (month, sum(row["month"] == month for row in rows), 100 * math.exp(effect))
        for month, effect in zip(months, effects)
    ]
    assert_same_rows(queries.mix_adjusted_index(spark, data_dir), expected)


def test_index_covers_only_months_connected_by_shared_strata(spark):
    observations = [
        ("A", 1, 100),
        ("B", 2, 100),
        ("B", 3, 200),
        ("C", 3, 1000),
        ("C", 4, 2000),
    ]
    rows = [
        listing("a", price, address=town, listed_date=f"2024-0{month}-09")
        for town, month, price in observations
    ]
    index = (
        mix_adjusted_index(listings_frame(spark, *rows))
        .orderBy("month_start")
        .collect()
    )
    assert [row.price_index for row in index] == pytest.approx([None, 25, 50, 100])


def test_market_segment_clustering_converges(spark, data_dir):
    latest = {
        key: rows[-1]
        for key, rows in read_listing_histories(data_dir, priced_only=True).items()
    }
    actual = queries.market_segments(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (key, row["price"]) for key, row in latest.items()
    )

    rows = [latest[row.id] for row in actual]
    segments = np.array([row.segment for row in actual])
    points = np.column_stack(
        [np.log(build_price_vector(rows)), build_design_matrix(rows)[:, 1:]]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(1, 7))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(1, 7)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments - 1]
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("n_points", [1, 3, 6, 7])
def test_segment_count_is_capped_by_distinct_points(spark, n_points):
    rows = [sighting(f"h{n}", 1000 * 2 ** (n % n_points)) for n in range(21)]
    actual = (
        market_segments(sightings_frame(spark, *rows))
        .select("price", "segment")
        .distinct()
    )
    segments = [row.segment for row in actual.orderBy("price").collect()]
    assert len(segments) == n_points
    assert segments == sorted(segments)
    assert set(segments) == set(range(1, min(n_points, 6) + 1))


def read_new_listings(data_dir):
    lake_ids = {row["id"] for row in table_rows(data_dir, "lake_listings")}
    return {
        key: rows[0]
        for key, rows in read_listing_histories(data_dir).items()
        if key not in lake_ids
    }


@pytest.fixture(scope="module", params=["as given", "long-winded"])
def learning_dir(request, sample_dir, tmp_path_factory):
    """Return the sample data directory, or a copy with 200 filler words added per description."""
    if request.param == "as given":
        return sample_dir
    folder = tmp_path_factory.mktemp("padded")
    filler = [f"filler{n}" for n in range(700)]

    def pad_description(row):
        words = random.Random(row["id"]).choices(filler, k=200)
        return {**row, "description": " ".join([row["description"] or "", *words])}

    names = ("lake_listings", "daily_listings")
    tables = {
        name: list(map(pad_description, table_rows(sample_dir, name))) for name in names
    }
    return write_tables(folder, **tables)


@pytest.fixture(scope="module")
def learned(spark, learning_dir):
    """Fit the three ML models concurrently and return their predictions by query name."""
    names = ["price_prediction", "price_ranges", "price_cut_risk"]
    jobs = [partial(getattr(queries, name), spark, learning_dir) for name in names]
    return {
        name: df.collect() for name, df in zip(names, run_concurrently(spark, *jobs))
    }


def test_predictions_beat_median_by_bedrooms_baseline(learned, learning_dir):
    holdout = read_new_listings(learning_dir)
    train = read_distinct_priced_listings(learning_dir)
    predictions = learned["price_prediction"]
    assert sorted(row[:2] for row in predictions) == sorted(
        (key, row["price"]) for key, row in holdout.items()
    )

    medians = {
        beds: np.median(
            build_price_vector(
                [row for row in train if row["bedrooms"] == beds] or train
            )
        )
        for beds in {row["bedrooms"] for row in holdout.values()}
    }
    eval_rows = [row for row in predictions if row.price > 0]
    error = fmean(abs(math.log(row.predicted_price / row.price)) for row in eval_rows)
    baseline = fmean(
        abs(math.log(medians[holdout[row.id]["bedrooms"]] / row.price))
        for row in eval_rows
    )
    assert error <= 0.6 * baseline


def test_predictions_ignore_price_and_id_and_handle_edge_case_text(spark, odd_dir):
    lake = listings_frame(spark, *table_rows(odd_dir, "lake_listings"))
    nulls = dict.fromkeys(
        ["listing_title", "description", "listed_date", "address", "terms"]
    )
    rows = [
        sighting("x", 5),
        sighting("y", 9_000_000),
        sighting("z", 0, bedrooms=10**12, **nulls),
    ]
    predictions = {
        row.id: row.predicted_price
        for row in predict_prices(sightings_frame(spark, *rows), lake).collect()
    }
    assert predictions["x"] == predictions["y"]
    assert 0 < predictions["z"] < math.inf


def test_prediction_intervals_are_calibrated_and_narrow(learned, learning_dir):
    intervals = learned["price_ranges"]
    assert {row.id for row in intervals} == set(read_new_listings(learning_dir))
    for row in intervals:
        assert 0 < row.low_price <= row.high_price < math.inf
        _, price, low, high, _ = row
        position = "below" if price < low else "above" if price > high else "within"
        assert row.verdict == (position if row.price > 0 else "unpriced")

    labels = np.array([row.verdict for row in intervals if row.price > 0])
    assert 0.72 <= np.mean(labels == "within") <= 0.88
    assert min(np.mean(labels == "below"), np.mean(labels == "above")) >= 0.05
    low, high = np.quantile(
        build_price_vector(read_distinct_priced_listings(learning_dir)), [0.1, 0.9]
    )
    width = median(math.log(row.high_price / row.low_price) for row in intervals)
    assert width <= 0.5 * math.log(high / low)


def test_single_training_listing_yields_wide_intervals(spark):
    new_df = sightings_frame(spark, sighting("new", 900))
    lakes = [listings_frame(spark, listing(listing_id, 500)) for listing_id in "abcd"]
    for intervals in run_concurrently(
        spark, *[partial(predict_ranges, new_df, lake) for lake in lakes]
    ):
        (row,) = intervals.collect()
        assert 300 < row.low_price < 400 < 600 < row.high_price < 800
        assert row.verdict == "above"


def test_learns_rare_bedroom_count_despite_near_constant_prices(spark):
    rows = [listing(f"h{n}", 500, description=f"word{n} " * 9) for n in range(700)]
    rows += [
        listing(f"mansion{n}", 1200, bedrooms=9, description="") for n in range(30)
    ]
    new_df = sightings_frame(
        spark, sighting("small", description=""), sighting("vast", bedrooms=9)
    )
    predictions = (
        predict_prices(new_df, listings_frame(spark, *rows)).orderBy("id").collect()
    )
    assert [row.predicted_price for row in predictions] == pytest.approx(
        [500, 1200], rel=0.1
    )


def test_risk_is_higher_for_listings_with_later_price_cuts(learned, learning_dir):
    histories = read_listing_histories(learning_dir, priced_only=True)
    end_date = max(rows[-1]["snapshot_date"] for rows in histories.values())
    first_seen = {key: rows[0]["snapshot_date"] for key, rows in histories.items()}
    predictions = learned["price_cut_risk"]
    assert {row[:2] for row in predictions} == {
        item for item in first_seen.items() if (end_date - item[1]).days < 35
    }

    risks = {True: [], False: []}
    for key, first_date, risk in predictions:
        assert 0 <= risk <= 1
        window = [
            row
            for row in histories[key]
            if 1 <= (row["snapshot_date"] - first_date).days <= 14
        ]
        if (end_date - first_date).days >= 14:
            risks[
                any(row["price"] < histories[key][0]["price"] for row in window)
            ].append(risk)
    assert np.mean(np.sign(np.subtract.outer(risks[True], risks[False])) + 1) / 2 >= 0.6


def test_risk_has_no_leakage_from_later_sightings(spark):
    train = [
        sighting(f"old{n}", 100 - offset * (n % 2), on=offset)
        for n in range(8)
        for offset in (0, 3)
    ]
    test = [
        sighting("cuts", 100, on=40),
        sighting("cuts", 50, on=44),
        sighting("holds", 100, on=40),
    ]
    reduced, unchanged = price_cut_risk(sightings_frame(spark, *train, *test)).collect()
    assert reduced.risk == unchanged.risk


def test_forecast_recovers_trend_and_seasonality_despite_mistyped_dates(spark):
    rng = random.Random(3)

    def true_price(bedrooms, year, month):
        years = year - 2022 + month / 12
        return (
            100_000
            * bedrooms
            * math.exp(0.08 * years + 0.04 * math.sin(math.tau * years))
        )

    rows = [
        listing(
            f"h{n}",
            round(true_price(bedrooms, year, month) * rng.lognormvariate(0, 0.1)),
            bedrooms=bedrooms,
            listed_date=f"{year}-{month:02d}-10",
        )
        for year in (2022, 2023)
        for month in range(1, 13)
        for bedrooms in (1, 2, 3)
        for n in range(60)
    ]
    rows += [
        listing("slip", listed_date=f"{year}-11-01") for year in (2203, 2024, 1023)
    ]
    rows += [listing(f"undated{n}", listed_date="9999-12-31") for n in range(100)]
    forecasts = price_forecast(listings_frame(spark, *rows)).collect()

    assert sorted(row[:2] for row in forecasts) == [
        (bedrooms, date(2024, n, 1)) for bedrooms in (1, 2, 3) for n in range(1, 7)
    ]
    for row in forecasts:
        expected = true_price(row.bedrooms, 2024, row.month_start.month)
        assert row.forecast_price == pytest.approx(expected, rel=0.015)
        assert row.low_price < expected < row.high_price
        assert row.annual_growth == pytest.approx(math.expm1(0.08), abs=0.01)
        assert (row.n_history, row.n_after_as_of) == (1440 + (row.bedrooms == 2), 102)


def test_forecast_starts_after_latest_prices_despite_gap_in_history(spark):
    rows = [
        listing(f"a{n}", 200_000, listed_date=f"2021-{n % 12 + 1:02d}-10")
        for n in range(600)
    ]
    rows += [
        listing(f"b{n}", 400_000, listed_date=f"2023-{n % 11 + 2:02d}-10")
        for n in range(550)
    ]
    (latest,) = price_forecast(listings_frame(spark, *rows), 1).collect()
    assert (latest.month_start, latest.n_history) == (date(2024, 1, 1), 1150)
    assert latest.forecast_price > 400_000

    (earlier,) = price_forecast(
        listings_frame(spark, *rows), 1, as_of=date(2021, 12, 15)
    ).collect()
    assert (earlier.month_start, earlier.n_after_as_of) == (date(2022, 1, 1), 550)
    assert earlier.forecast_price == pytest.approx(200_000)


def test_forecast_beats_last_median_on_held_out_months(spark, sample_dir):
    rows = add_months(read_distinct_priced_listings(sample_dir))
    cutoff = date(2023, 8, 1)
    actual = defaultdict(list)
    for row in rows:
        actual[row["bedrooms"], row["month"]].append(row["price"])
    train_df = listings_frame(spark, *[row for row in rows if row["month"] < cutoff])
    eval_rows = [
        row for row in price_forecast(train_df).collect() if len(actual[row[:2]]) >= 10
    ]

    errors = [
        abs(math.log(row.forecast_price / median(actual[row[:2]]))) for row in eval_rows
    ]
    last_medians = {
        row.bedrooms: median(actual[row.bedrooms, date(2023, 7, 1)])
        for row in eval_rows
    }
    naive_errors = [
        abs(math.log(last_medians[row.bedrooms] / median(actual[row[:2]])))
        for row in eval_rows
    ]
    assert fmean(errors) < fmean(naive_errors)
    assert (
        fmean(
            row.low_price <= median(actual[row[:2]]) <= row.high_price
            for row in eval_rows
        )
        >= 0.7
    )
