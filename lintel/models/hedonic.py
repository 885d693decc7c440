"""Predict a listing's asking price and a prediction interval from its other attributes."""

import math
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    trim,
    trunc,
    when,
    xxhash64,
)

from lintel.functions.dates import strict_date
from lintel.functions.text import words
from lintel.models.features import (
    title_and_tag_tokens,
    room_features,
    categorical_feature,
    with_hashed_features,
)
from lintel.models.places import PLACE_COLUMNS, PlaceEffects, with_place
from lintel.operators.sightings import first_sightings, filter_priced
from lintel.schema import LISTING_COLUMNS
from lintel.sources.inputs import repartition_scan
from lintel.sources.scratch import materialize, materialized

# L2 regularization strength, expressed as a pseudo-count of listings with zero effect.
_PRIOR_LISTINGS = 3
# Lower bound on the interdecile range (p90 - p10) of log prices.
_MIN_SPREAD = math.log(2)
# Prior standard deviation of the log errors.
_PRIOR_ERROR = 0.25
# Weight of the prior interval, expressed as a pseudo-count of held-out listings.
_PRIOR_HELD_OUT = 10


@dataclass(frozen=True)
class PriceModel:
    """Model of log price as a place effect plus a ridge regression on the other features.

    Log predictions are clamped to ``bounds``. Predictions are null if the training set was empty.
    """

    bounds: tuple[float, float] | None = None
    regression: LinearRegressionModel | None = None
    places: PlaceEffects | None = None
    known_until: date | None = None

    @classmethod
    def fit(
        cls, listings: DataFrame, outlier_factor: float = 1.5, max_iter: int = 30
    ) -> "PriceModel":
        """Fit on priced listings, clipping outliers (typos, placeholders) instead of dropping them.

        Log prices are clipped to at most ``outlier_factor`` times the interdecile range below
        the 10th percentile or above the 90th. Pass ``math.inf`` to disable clipping.

        Initial place effects are subtracted first, the sparse regression is solved with up to
        ``max_iter`` L-BFGS iterations, and the place effects are then refitted on its residuals.
        """
        deciles = percentile_approx(log("price"), [0.1, 0.5, 0.9], 1000)
        cutoff_date = percentile_approx(strict_date(col("listed_date")), 0.99, 1000)
        n_rows, decile_values, known_until = listings.agg(
            count("*"), deciles, cutoff_date
        ).first()
        if not n_rows:
            return cls()
        p10, median, p90 = decile_values
        spread = max(p90 - p10, _MIN_SPREAD)
        bounds = (p10 - outlier_factor * spread, p90 + outlier_factor * spread)

        log_price = _clamp(log("price"), bounds).alias("level")
        featurized = _with_features(listings, known_until)
        train_df = with_hashed_features(
            featurized.select(*PLACE_COLUMNS, "traits", "words", log_price)
        )
        initial_effects = PlaceEffects.fit(
            train_df.withColumn("residual", col("level") - median)
        )
        estimator = LinearRegression(
            # Spark divides the penalty by the label's standard deviation, about 0.3 of the spread.
            regParam=_PRIOR_LISTINGS / n_rows * 0.3 * spread,
            standardization=False,
            solver="l-bfgs",
            maxIter=max_iter,
        )
        labelled = initial_effects.apply(train_df).withColumn(
            "label", col("level") - col("place_effect")
        )
        with materialized(labelled.select("features", "label"), "labelled") as labelled:
            regression = estimator.fit(labelled)
        residual = col("level") - col("prediction")
        places = PlaceEffects.fit(
            regression.transform(train_df).withColumn("residual", residual)
        )
        return cls(bounds, regression, places, known_until)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price``. A listing's price and id are not used as features."""
        if self.regression is None:
            return listings.withColumn("predicted_price", lit(None).cast("double"))
        scored = self.regression.transform(
            with_hashed_features(_with_features(listings, self.known_until))
        )
        log_price = _clamp(col("prediction") + col("place_effect"), self.bounds)
        predicted = exp(log_price).alias("predicted_price")
        return self.places.apply(scored).select(*listings.columns, predicted)


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return greatest(lit(bounds[0]), least(value, lit(bounds[1])))


def _with_features(listings: DataFrame, known_until: date | None) -> DataFrame:
    """Add the feature columns, capping the date used for the quarter at ``known_until``."""
    listed_date = strict_date(col("listed_date"))
    as_of = when(listed_date > known_until, known_until).otherwise(listed_date)
    quarter = categorical_feature("quarter", trunc(as_of, "quarter"))
    return with_place(listings).withColumns(
        {
            "traits": concat(quarter, room_features()),
            "words": concat(title_and_tag_tokens(), words(col("description"))),
        }
    )


def training_rows(lake: DataFrame) -> DataFrame:
    """Return the lake's priced rows, deduplicated so that promoted adverts do not dominate."""
    return repartition_scan(
        materialize(filter_priced(lake).select(*LISTING_COLUMNS).distinct(), "training")
    )


def new_listings(sightings: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the first sighting of each listing that is not in the lake."""
    earliest = first_sightings(sightings, LISTING_COLUMNS[1:])
    return earliest.join(lake.select("id").distinct(), "id", "left_anti")


def predict_prices(sightings: DataFrame, lake: DataFrame) -> DataFrame:
    """Train on the lake and return the asking and predicted price of each new listing."""
    model = PriceModel.fit(training_rows(lake))
    return model.predict(new_listings(sightings, lake)).select(
        "id", "price", "predicted_price"
    )


def predict_ranges(
    sightings: DataFrame, lake: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Return each new listing's prediction interval at the target ``coverage``, and its verdict.

    Uses split conformal prediction: the model is trained on 75% of the lake's listings, and its
    errors on the other 25% calibrate the interval. Listings without an address are harder to
    price, so they are calibrated separately. Each group's interval is shrunk towards the overall
    interval, and that one towards a wide prior. Smaller samples are shrunk more.
    """
    listings = training_rows(lake)
    is_held_out = xxhash64("id") >= 2**62
    model = PriceModel.fit(listings.filter(~is_held_out))

    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    has_address = coalesce(trim("address") != "", lit(False))
    log_error = log(col("price") / col("predicted_price"))
    grouped = (
        model.predict(listings.filter(is_held_out))
        .withColumn("located", has_address)
        .rollup("located")
    )
    error_stats = grouped.agg(
        count(log_error), percentile_approx(log_error, quantiles, 1000)
    ).collect()
    error_stats = {
        group: (n, np.array(bounds)) for group, n, bounds in error_stats if n
    }

    def shrink_to_prior(group: bool | None, prior: np.ndarray) -> np.ndarray:
        n, bounds = error_stats.get(group, (0, prior))
        return (n * bounds + _PRIOR_HELD_OUT * prior) / (n + _PRIOR_HELD_OUT)

    overall = shrink_to_prior(
        None, np.array([NormalDist(0, _PRIOR_ERROR).inv_cdf(p) for p in quantiles])
    )
    with_address, without_address = (
        lit(np.exp(shrink_to_prior(group, overall))) for group in (True, False)
    )
    multipliers = when(has_address, with_address).otherwise(without_address)

    low, high = (col("predicted_price") * multipliers[i] for i in (0, 1))
    verdict = (
        when(col("price") <= 0, "unpriced")
        .when(col("price") < low, "below")
        .when(col("price") > high, "above")
        .when(low.isNotNull(), "within")
    )
    return model.predict(new_listings(sightings, lake)).select(
        "id",
        "price",
        low.alias("low_price"),
        high.alias("high_price"),
        verdict.alias("verdict"),
    )
