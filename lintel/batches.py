"""Limit the size of the Arrow batches that Spark passes to Python tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, size: str = "8m") -> None:
    """Set the session's maximum Arrow batch size, unless it is already configured.

    A batch is copied several times off-heap on its way to Python. At Spark's default of 64 MB,
    batches of whole documents use hundreds of megabytes per core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, size)


def iter_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of a string or binary column that exceed ``max_bytes`` by at most one value.

    Intermediate arrays are many times larger than the input text, so this bounds task memory.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of ``column``, using :func:`iter_slices`."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], max_bytes):
            yield batch[row_slice]
