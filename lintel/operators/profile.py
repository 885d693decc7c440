"""Profile the tables written by a load: row counts, columns and previews."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, count, lit, row_number

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class TableReport:
    """Human-readable summary of a table: row count, columns and sample rows."""

    name: str
    n_rows: int
    columns: list[str]
    preview: list[Row]

    def __str__(self) -> str:
        shape = f"{self.name}: {self.n_rows} rows, {len(self.columns)} columns"
        lines = [f"  {tuple(row)}" for row in self.preview]
        return "\n".join([f"{shape} ({', '.join(self.columns)})", *lines])


def describe_table(name: str, df: DataFrame) -> TableReport:
    """Build a report for a stored table. Counting Parquet rows reads no column data."""
    return TableReport(name, df.count(), df.columns, df.take(PREVIEW_ROWS))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name, row count, column count and column names."""
    profiles = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            lit(df.columns).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def head_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = PREVIEW_ROWS,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit within each task before the shuffle, so full groups are not shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)
