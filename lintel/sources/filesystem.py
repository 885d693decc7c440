"""File system operations that DataFrame readers and writers do not provide."""

import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path as Spark resolves it, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, relative to the folder."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder.rstrip("/"))
    fs, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch the paths from the JVM as one string to avoid a Py4J call per path.
    matches = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


class TemporaryFolder:
    """A uniquely named folder created on instantiation. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._store, self._location = _resolve(spark, self.path)
        if not self._store.mkdirs(self._location):
            raise OSError(f"cannot make a folder at {self.path}")
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now, rather than when the application ends."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)


def open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a :func:`qualify_path` URI, for Python tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
