"""Predict which new listings will soon cut their asking price."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    exists,
    floor,
    lit,
    log2,
    struct,
)

from lintel.functions.dates import strict_date
from lintel.models.features import (
    title_and_tag_tokens,
    room_features,
    categorical_feature,
    with_hashed_features,
)
from lintel.models.hedonic import PriceModel
from lintel.operators.sightings import first_sightings, last_crawl_date, filter_priced
from lintel.schema import LISTING_COLUMNS
from lintel.sources.scratch import materialize

# L2 regularisation strength, expressed as an equivalent number of listings.
_PRIOR_LISTINGS = 20
# Bin edges for the ratio of asking price to predicted price. Risk can step up at each edge.
_MARKUP_BIN_EDGES = (0.85, 0.92, 1.0, 1.08, 1.17)


def price_cut_risk(
    sightings: DataFrame, horizon_days: int = 14, maturity_days: int = 35
) -> DataFrame:
    """Estimate each recent listing's probability of cutting its first price in ``horizon_days``.

    A logistic regression is trained on listings first seen at least ``maturity_days`` before the
    latest crawl, and scores the rest using only their first sighting. The price model behind the
    markup features is fitted on the same older listings.
    """
    sightings = filter_priced(sightings)
    is_mature = datediff(last_crawl_date(sightings), "first_seen") >= maturity_days
    listings = first_sightings(
        sightings, LISTING_COLUMNS[1:], first_seen=F.min("snapshot_date")
    )
    listings = materialize(listings.withColumn("settled", is_mature), "first-sightings")
    valuations = PriceModel.fit(listings.filter("settled")).predict(listings)
    feature_columns = [
        _categorical_features().alias("traits"),
        title_and_tag_tokens().alias("words"),
    ]
    listings = with_hashed_features(
        valuations.select("id", "first_seen", "price", "settled", *feature_columns)
    )
    training = materialize(
        _build_labelled_examples(listings.filter("settled"), sightings, horizon_days),
        "training",
    )
    recent = listings.filter(~col("settled"))

    n_rows, n_positive = training.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_rows):
        return recent.select(
            "id", "first_seen", lit((n_positive + 1) / (n_rows + 2)).alias("risk")
        )
    estimator = LogisticRegression(
        regParam=_PRIOR_LISTINGS / n_rows, standardization=False, maxIter=40, tol=1e-4
    )
    scored = estimator.fit(training).transform(recent)
    return scored.select(
        "id", "first_seen", vector_to_array("probability")[1].alias("risk")
    )


def _categorical_features() -> Column:
    """Build features for room counts, log2-binned listing age and markup over predicted price."""
    age = datediff("first_seen", strict_date(col("listed_date")))
    markup = col("price") / col("predicted_price")
    return concat(
        room_features(),
        categorical_feature("age", floor(log2(age + 1))),
        *[
            categorical_feature(f"markup>{edge}", markup > edge)
            for edge in _MARKUP_BIN_EDGES
        ],
    )


def _build_labelled_examples(
    listings: DataFrame, sightings: DataFrame, horizon_days: int
) -> DataFrame:
    """Return each listing's features, with ``label`` 1 if it cut its first price in the horizon."""
    daily_min_prices = (
        sightings.groupBy("id", "snapshot_date")
        .agg(F.min("price").alias("low"))
        .groupBy("id")
        .agg(collect_list(struct("snapshot_date", "low")).alias("days"))
    )

    def is_price_cut(day: Column) -> Column:
        days_elapsed = datediff(day["snapshot_date"], "first_seen")
        return days_elapsed.between(1, horizon_days) & (day["low"] < col("price"))

    label = exists("days", is_price_cut).cast("double").alias("label")
    return listings.join(daily_min_prices, "id").select("features", label)
