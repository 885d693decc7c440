"""Hierarchical location effects on price, per town and per district within a town.

The number of districts grows with the data, so effects are kept as DataFrames and applied by joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from lintel.functions.text import district, town
from lintel.operators.lookup import lookup
from lintel.sources.scratch import materialize

PLACE_COLUMNS = ("town", "district")

# Shrinkage strength, expressed as a pseudo-count of listings with zero effect.
_PRIOR_LISTINGS = 2


def with_place(listings: DataFrame) -> DataFrame:
    """Add the ``town`` and ``district`` parsed from ``address``."""
    address = col("address")
    return listings.withColumns({"town": town(address), "district": district(address)})


@dataclass(frozen=True)
class PlaceEffects:
    """Town and district effects, with shrinkage for small samples.

    A district with few listings shrinks towards its town, and a town with few towards zero.
    """

    towns: DataFrame
    districts: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "PlaceEffects":
        """Fit town effects to ``residual``, then district effects to the remaining residual."""
        sums = df.groupBy(*PLACE_COLUMNS).agg(
            count("*").alias("n"), F.sum("residual").alias("total")
        )
        sums = materialize(sums, "places")
        town_effect = F.sum("total") / (F.sum("n") + _PRIOR_LISTINGS)
        towns = sums.groupBy("town").agg(town_effect.alias("town_effect"))
        residual_sum = col("total") - col("n") * col("town_effect")
        district_effect = (residual_sum / (col("n") + _PRIOR_LISTINGS)).alias(
            "district_effect"
        )
        return cls(
            towns, lookup(sums, towns, ["town"]).select(*PLACE_COLUMNS, district_effect)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``place_effect``."""
        joined = lookup(
            lookup(df, self.towns, ["town"], "left"),
            self.districts,
            PLACE_COLUMNS,
            "left",
        )
        effect = zeroifnull("town_effect") + zeroifnull("district_effect")
        return joined.select(*df.columns, effect.alias("place_effect"))
