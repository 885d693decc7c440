"""Cluster listings into market segments of similar price and size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    log,
    row_number,
    stddev_pop,
    struct,
)

from lintel.operators.lookup import lookup
from lintel.operators.sightings import current_prices
from lintel.schema import NUMBER_COLUMNS, ROOM_COLUMNS
from lintel.sources.scratch import materialize


def market_segments(
    sightings: DataFrame,
    n_segments: int = 6,
    max_unexplained: float = 0.5,
    max_attempts: int = 5,
) -> DataFrame:
    """Assign each priced listing a k-means segment, numbered in ascending order of price.

    The features are standardised log price and room counts. Identical points are deduplicated
    and weighted by their count. Clustering is retried with a new seed if a segment is empty or
    the within-segment share of the variance exceeds ``max_unexplained``.
    """
    listings = materialize(current_prices(sightings, *ROOM_COLUMNS), "homes")
    points = materialize(listings.groupBy(*NUMBER_COLUMNS).count(), "points")
    features = [log("price"), *map(col, ROOM_COLUMNS)]
    stats = listings.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()

    if points.count() <= n_segments:
        clustered = points.withColumn("cluster", struct(*NUMBER_COLUMNS))
    else:
        scaled = [
            (feature - mean) / std
            for feature, (mean, std) in zip(features, stats)
            if std
        ]
        vectors = points.withColumn("features", array_to_vector(array(*scaled)))
        max_cost = max_unexplained * len(scaled) * listings.count()
        clustered = _best_clustering(vectors, n_segments, max_cost, max_attempts)

    mean_log_price = (F.sum(log("price") * col("count")) / F.sum("count")).alias(
        "level"
    )
    # An unpartitioned window is safe here: there is only one row per segment.
    rank = row_number().over(Window.orderBy("level", "cluster")).alias("segment")
    cluster_ranks = (
        clustered.groupBy("cluster").agg(mean_log_price).select("cluster", rank)
    )
    segments = clustered.join(broadcast(cluster_ranks), "cluster").select(
        *NUMBER_COLUMNS, "segment"
    )
    return lookup(listings, segments, NUMBER_COLUMNS).select("id", "price", "segment")


def _best_clustering(
    points: DataFrame, k: int, max_cost: float, max_attempts: int
) -> DataFrame:
    candidates = []
    for seed in range(max_attempts):
        estimator = KMeans(
            k=k,
            weightCol="count",
            predictionCol="cluster",
            seed=seed,
            initSteps=2 + 2 * seed,
            maxIter=200,
            tol=1e-3,
        )
        model = estimator.fit(points)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append((n_empty, model.summary.trainingCost, seed, model))
        if not n_empty and model.summary.trainingCost <= max_cost:
            break
    return min(candidates)[-1].transform(points)
