"""Per-key state in Spark's state store, where each batch processes only the keys it contains.

Spark's ``dropDuplicates`` and custom stateful operators shuffle every row of a key to one task.
Both helpers here run a map-side combine first, to avoid skew from hot keys such as promoted ads.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

Fold = Callable[[list[dict]], list[dict]]

_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Up to this many rows per key, shuffling them is cheaper than an extra map-side fold.
_FEW_ROWS = 8


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, emitting each key in the batch where it first appears."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def fold_by_key(
    stream: DataFrame, keys: Sequence[str], fold: Fold, num_buckets: int = 4096
) -> DataFrame:
    """Maintain a summary of each key's rows, and emit it ``before`` and ``after`` each change.

    A summary is a short list of rows with the stream's non-key columns. ``fold`` reduces any mix
    of input and summary rows to one summary, and must not depend on their order or grouping.

    Passing a state row to Python costs far more than a fold, so keys are hashed into
    ``num_buckets`` buckets with one state row each. A batch folds only its own keys, but rewrites
    their buckets in full. ``num_buckets`` must not change after a stream's first run.
    """
    value_schema = stream.drop(*keys).schema
    serialized = stream.select(
        to_json(struct(*keys), _JSON).alias("key"),
        to_json(struct(*value_schema.names), _JSON).alias("rows"),
    )

    def fold_json(fragments: Sequence[str]) -> str:
        return json.dumps(fold(json.loads(f"[{','.join(filter(None, fragments))}]")))[
            1:-1
        ]

    def group_by_key(columns: Iterable[list[str]]) -> dict[str, list[str]]:
        groups = defaultdict(list)
        for key, row in zip(*columns):
            groups[key].append(row)
        return groups

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = group_by_key(batch.to_pydict().values())
            summaries = [
                fold_json(group) if len(group) > _FEW_ROWS else ",".join(group)
                for group in groups.values()
            ]
            yield pa.record_batch([list(groups), summaries], batch.schema)

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        # JSON escapes tabs and newlines, so they are safe delimiters for keys and summaries.
        lines = state.get[0].split("\n") if state.exists else []
        stored = dict(line.split("\t") for line in lines)
        updated = {}
        for pdf in pdfs:
            for key, group in group_by_key(
                [pdf["key"].tolist(), pdf["rows"].tolist()]
            ).items():
                updated[key] = fold_json([updated.get(key, stored.get(key)), *group])
        changes = [
            f'{{"key": {key}, "before": [{before}], "after": [{after}]}}'
            for key, after in updated.items()
            if after != (before := stored.get(key, ""))
        ]
        if changes:
            state.update(("\n".join(map("\t".join, (stored | updated).items())),))
            yield pd.DataFrame({"change": changes})

    changes = (
        serialized.mapInArrow(pre_aggregate, serialized.schema)
        .withColumn("bucket", pmod(xxhash64("key"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            "change string",
            "summaries string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    schema = StructType().add("key", stream.select(*keys).schema)
    schema = schema.add("before", ArrayType(value_schema)).add(
        "after", ArrayType(value_schema)
    )
    parsed = changes.select(inline(array(from_json("change", schema, _JSON))))
    return parsed.select("key.*", "before", "after")
