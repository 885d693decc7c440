"""Entry points that fit and apply each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lintel.models import cut_risk, forecast, hedonic, mix_index, rooms, segments
from lintel.sources.inputs import read_lake, read_sightings
from lintel.sources.scratch import scratch_folder


def price_model_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the linear room-count price model, and return its coefficients and metrics."""
    return rooms.fit_rooms_model(
        read_lake(spark, data_dir), scratch_folder(spark, "model")
    )


def price_model_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's expected price from a model fitted to its area."""
    return rooms.expected_prices_by_area(read_sightings(spark, data_dir))


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room-count model's monthly errors when trained only on earlier months."""
    return rooms.backtest_rooms_model(read_lake(spark, data_dir))


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that holds the mix of places and sizes constant."""
    return mix_index.mix_adjusted_index(read_lake(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each priced listing to one of six segments by price and size."""
    return segments.market_segments(read_sightings(spark, data_dir))


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the asking price of each listing that is not in the lake."""
    return hedonic.predict_prices(
        read_sightings(spark, data_dir), read_lake(spark, data_dir)
    )


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new listing's prediction interval and compare its asking price against it."""
    return hedonic.predict_ranges(
        read_sightings(spark, data_dir), read_lake(spark, data_dir)
    )


def price_cut_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recent listing's probability of a price cut within two weeks."""
    return cut_risk.price_cut_risk(read_sightings(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the median asking price by bedroom count for each of the next six months."""
    return forecast.price_forecast(read_lake(spark, data_dir))
