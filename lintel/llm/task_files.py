"""Write file formats that Spark does not support, tolerating failed or duplicate task attempts.

Each attempt writes uniquely named files and returns their names as rows. Spark commits the rows
from one successful attempt per task as a Parquet manifest. Readers only open files listed in the
manifest, so orphaned files from failed attempts are never read.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lintel.errors import TableExistsError, TableNotFoundError
from lintel.sources import filesystem
from lintel.sources.parquet import parquet_writer


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its fully qualified path for use in tasks.

    Raises :class:`TableExistsError` if the folder already contains a manifest.
    """
    if filesystem.is_folder(spark, f"{folder}/manifest"):
        raise TableExistsError(f"{folder} has been written to before")
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


def create_task_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this task attempt and return its name and output stream.

    Must be called from within a task.
    """
    file_name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    fs, path = filesystem.open_store(folder)
    return file_name, fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, file_name: str) -> pa.NativeFile:
    """Open a file in ``folder`` for random-access reads from within a task."""
    fs, path = filesystem.open_store(folder)
    return fs.open_input_file(f"{path}/{file_name}")


def commit(manifest: DataFrame, folder: str) -> None:
    """Write the manifest, which triggers the tasks that write the data files."""
    parquet_writer(manifest).parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest, raising :class:`TableNotFoundError` if :func:`commit` did not complete."""
    if not filesystem.is_file(spark, f"{folder}/manifest/_SUCCESS"):
        raise TableNotFoundError(f"{folder} holds no finished write")
    return spark.read.schema(schema).parquet(f"{folder}/manifest")
