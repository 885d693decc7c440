"""Production and staging warehouse tables in the session catalog.

Each load is written once, partitioned by which columns exceed the text length limit::

    <location>/<table>/<commit>/too_long=nothing/        valid rows (the table location)
    <location>/<table>/<commit>/too_long=address,terms/  quarantined rows, not truncated
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, count, lit, nullif, split

from lintel.errors import TableExistsError
from lintel.operators.limits import too_long_columns
from lintel.operators.merge import unmatched_rows
from lintel.operators.profile import PREVIEW_ROWS
from lintel.schema import STORED_COLUMNS, STORED_LISTING, TEXT_LIMIT_BYTES, listing_ddl
from lintel.sources import filesystem
from lintel.sources.parquet import conform_to_schema, parquet_writer
from lintel.sources.positional import read_by_position
from lintel.sources.scratch import scratch_folder
from lintel.sources.tables import Table

_COLUMNS = listing_ddl(text_type=f"varchar({TEXT_LIMIT_BYTES})")
_TOO_LONG, _NOTHING = "too_long", "nothing"
_FILE_SCHEMA = f"{listing_ddl()}, {_TOO_LONG} string"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSample:
    """A small sample of row ids, used to check whether a table is empty."""

    ids: list[str | None]

    @property
    def status(self) -> str:
        return "populated" if self.ids else "empty"


@dataclass(frozen=True)
class Warehouse:
    """Two catalog tables whose data files and quarantined rows are stored under ``location``."""

    spark: SparkSession
    location: str
    production: str = "listings"
    staging: str = "listings_staging"

    def ensure_table(self, name: str) -> None:
        """Create the table with the listing schema if it does not exist.

        Raises :class:`TableExistsError` if the name is taken by a table at another location.
        """
        if self.spark.catalog.tableExists(name):
            root = filesystem.qualify_path(self.spark, self._files(name).path)
            if not (location := self._catalog_folder(name)).startswith(f"{root}/"):
                raise TableExistsError(
                    f"the catalog's {name} lies at {location}, not under {root}"
                )
            return
        folder = self.folder(name)
        filesystem.make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({_COLUMNS}) "
            "USING parquet LOCATION :folder",
            args={"name": name, "folder": folder},
        )

    def ensure(self) -> None:
        """Create the production and staging tables if they do not exist."""
        self.ensure_table(self.production)
        self.ensure_table(self.staging)

    def read(self, name: str) -> DataFrame:
        """Read a table, converting varchar columns to plain strings."""
        return self.spark.table(name).to(STORED_LISTING)

    def probe(self, name: str) -> TableSample:
        """Return the ids of up to five arbitrary rows of a table."""
        sample = TableSample(
            [row.id for row in self.spark.table(name).select("id").take(PREVIEW_ROWS)]
        )
        logger.info("%s is %s: %s", name, sample.status, sample.ids)
        return sample

    def check(self, name: str) -> DataFrame:
        """Ensure a table exists; return one row of its status, sample size, count and columns."""
        self.ensure_table(name)
        sample = self.probe(name)
        df = self.spark.table(name)
        return df.agg(
            lit(sample.status).alias("status"),
            lit(len(sample.ids)).cast("bigint").alias("n_probed"),
            count("*").alias("n_rows"),
            lit(df.columns).alias("column_names"),
        )

    def quarantine(self, name: str) -> DataFrame:
        """Return the rows that exceed the text length limit, with their ``too_long_columns``."""
        df = self.spark.read.schema(_FILE_SCHEMA).parquet(self._load_folder(name))
        oversized_columns = split(_TOO_LONG, ",").alias("too_long_columns")
        return df.filter(col(_TOO_LONG) != _NOTHING).select(
            *STORED_COLUMNS, oversized_columns
        )

    def insert(self, name: str, listings: DataFrame) -> None:
        """Append valid listings to a table and quarantine oversized ones without truncation."""
        self.ensure_table(name)
        writer = parquet_writer(_with_too_long_column(listings))
        writer.parquet(self._load_folder(name), mode="append", partitionBy=_TOO_LONG)
        self._point_catalog(name)

    def load_staging(
        self, listings: DataFrame, source_version: str | None = None
    ) -> None:
        """Overwrite staging with the valid listings, and its quarantine with the oversized ones.

        ``source_version`` is a token that changes whenever the listings do. The load is skipped
        if staging was last loaded from that version and its size in bytes is unchanged.
        """
        self.ensure()
        if source_version and filesystem.is_folder(
            self.spark, self._receipt(source_version)
        ):
            logger.info("%s is up to date", self.staging)
            return
        self._replace(self.staging, listings)
        if source_version:
            filesystem.make_folder(self.spark, self._receipt(source_version))

    def bulk_copy(self, prefix: str) -> None:
        """Append all Parquet files under a prefix to staging, matching columns by position."""
        listings = read_by_position(self.spark, prefix, STORED_LISTING)
        self.ensure()
        self.insert(self.staging, listings)

    def promote(self) -> None:
        """Upsert staging into production, replacing all rows with a matching fingerprint."""
        self.ensure()
        staged = self.read(self.staging)
        unmatched = unmatched_rows(self.read(self.production), staged)
        quarantined = self.quarantine(self.production).select(*STORED_COLUMNS)
        self._replace(
            self.production, unmatched.unionByName(staged).unionByName(quarantined)
        )

    def folder(self, name: str) -> str:
        """Return the table's plain Parquet folder, from which a new catalog can recover it."""
        return f"{self._load_folder(name)}/{_TOO_LONG}={_NOTHING}"

    def expired_folders(self) -> list[str]:
        """Return the folders of superseded table versions."""
        self.ensure()
        expired = []
        for name in (self.production, self.staging):
            # An overwrite interrupted before the catalog update leaves an older folder in use.
            active_folder = self._catalog_folder(name).split("/")[-2]
            folders = self._files(name).expired_folders()
            expired += [
                folder for folder in folders if not folder.endswith(active_folder)
            ]
        return expired

    def _replace(self, name: str, listings: DataFrame) -> None:
        """Overwrite a table with ``listings``, which may be read from that same table.

        The data is written to a new folder before the catalog location is updated, so readers
        never see a partial table.
        """
        self._files(name).replace(_with_too_long_column(listings))
        self._point_catalog(name)

    def _point_catalog(self, name: str) -> None:
        folder = self.folder(name)
        filesystem.make_folder(self.spark, folder)
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            args={"name": name, "folder": folder},
        )

    def _catalog_folder(self, name: str) -> str:
        metadata = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
        )
        location = {row.col_name: row.data_type for row in metadata.collect()}.get(
            "Location", "/"
        )
        return filesystem.qualify_path(self.spark, location)

    def _load_folder(self, name: str) -> str:
        table = self._files(name)
        folders = [commit.folder for commit in table.commits()] or ["initial"]
        return filesystem.qualify_path(self.spark, f"{table.path}/{folders[-1]}")

    def _receipt(self, source_version: str) -> str:
        folder = self._load_folder(self.staging)
        return f"{folder}/_loaded-{source_version}-{filesystem.size_bytes(self.spark, folder)}"

    def _files(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}", _FILE_SCHEMA, [_TOO_LONG])


def _with_too_long_column(listings: DataFrame) -> DataFrame:
    oversized_columns = nullif(array_join(too_long_columns(), ","), lit(""))
    conformed = conform_to_schema(listings, STORED_LISTING)
    return conformed.withColumn(_TOO_LONG, coalesce(oversized_columns, lit(_NOTHING)))


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a warehouse in shared scratch space for trial runs, dropping its tables on exit.

    Its files are kept until the application ends, so DataFrames read from it stay usable.
    """
    name = f"lintel_{uuid.uuid4().hex}"
    warehouse = Warehouse(
        spark, scratch_folder(spark, "warehouse"), name, f"{name}_staging"
    )
    try:
        yield warehouse
    finally:
        for table in (warehouse.production, warehouse.staging):
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table})
