"""Aggregate per-chunk key counts and return the corpus-wide totals to each chunk.

Keys are range-partitioned into *shards*. A chunk sends each shard one packed message with its keys
and counts in that range, and receives their totals. With one shard per chunk, messages in a large
corpus would shrink to one key each, and a hot key's shard would get a message from every chunk.

Aggregation is therefore hierarchical. Chunks query only the shards of their own group, which sum
the counts and query the finer-grained shards of a larger group, until one group spans the corpus.
Totals return along the same path. Fan-in and fan-out are at most ``radix`` messages per level.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.llm.arrays import (
    lengths_to_offsets,
    pack_columns,
    run_offsets,
    unpack_columns,
)

MESSAGE_SCHEMA = "shard bigint, asker bigint, counts binary"


@dataclass(frozen=True)
class CountExchange:
    """Aggregates ``tallies`` counters per hashed key across ``chunks`` chunks numbered from 0."""

    chunks: int
    radix: int
    key_bits: int
    tallies: int

    @classmethod
    def among(
        cls, n_chunks: int, fan_out: int, key_bits: int, tallies: int
    ) -> "CountExchange":
        """Create an exchange with the fewest levels that ``fan_out`` allows and a uniform radix."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        levels = next(levels for levels in count(1) if fan_out**levels >= n_chunks)
        radix = next(radix for radix in count(1) if radix**levels >= n_chunks)
        return cls(n_chunks, radix, key_bits, tallies)

    def ask(self, chunk_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a chunk's requests from sorted unique ``keys`` and a ``counts`` row per counter."""
        return self._requests(chunk_id, keys, counts, self.radix)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return a reply with corpus-wide totals for each request, given all chunks' requests."""
        return self._answer(requests_df, self.radix)

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Unpack one requester's replies into totals aligned with the counts it sent."""
        payloads = replies.sort_by("shard")["counts"].to_pylist()
        return np.hstack(
            [unpack_columns(payload, self.tallies) for payload in payloads]
        )

    def _answer(self, requests_df: DataFrame, group_size: int) -> DataFrame:
        """Compute the replies from the shards that serve groups of ``group_size`` chunks."""

        def reply(requests: pa.Table) -> pa.Table:
            _, sums, key_indices = self._add_up(requests, sort=False)
            return _build_replies(requests, sums, key_indices)

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, sums, _ = self._add_up(requests, sort=True)
            return self._requests(
                requests["shard"][0].as_py(), keys, sums, group_size * self.radix
            )

        def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
            _, _, key_indices = self._add_up(requests, sort=True)
            return _build_replies(requests, self.totals(replies), key_indices)

        by_shard = requests_df.groupBy("shard")
        if group_size >= self.chunks:
            return by_shard.applyInArrow(reply, MESSAGE_SCHEMA)
        replies_df = self._answer(
            by_shard.applyInArrow(forward_requests, MESSAGE_SCHEMA),
            group_size * self.radix,
        )
        return by_shard.cogroup(replies_df.groupBy("asker")).applyInArrow(
            relay_replies, MESSAGE_SCHEMA
        )

    def _requests(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray, group_size: int
    ) -> pa.Table:
        """Build per-shard requests with delta-encoded keys. Shards reuse the group's chunk IDs."""
        high_bits = keys >> np.uint64(self.key_bits - 32)
        shard_ids = (high_bits * np.uint64(group_size) >> np.uint64(32)).view(
            np.int64
        ) + requester_id // group_size * group_size
        bounds = run_offsets(shard_ids)
        payloads = [
            pack_columns(np.diff(keys[rows], prepend=np.uint64(0)), *counts[:, rows])
            for rows in map(slice, bounds, bounds[1:])
        ]
        requester_ids = np.full(len(payloads), requester_id, np.int64)
        return pa.table(
            {
                "shard": shard_ids[bounds[:-1]],
                "asker": requester_ids,
                "counts": payloads,
            }
        )

    def _add_up(
        self, requests: pa.Table, sort: bool
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return a shard's distinct keys, their summed counts, and each request's key indices."""
        messages = [
            unpack_columns(payload, 1 + self.tallies)
            for payload in requests["counts"].to_pylist()
        ]
        key_indices, keys = pd.factorize(
            np.concatenate([msg[0].cumsum() for msg in messages]), sort=sort
        )
        sums = [
            np.bincount(
                key_indices, np.concatenate([msg[1 + counter] for msg in messages])
            )
            for counter in range(self.tallies)
        ]
        bounds = lengths_to_offsets([msg.shape[1] for msg in messages])
        return keys, np.stack(sums), np.split(key_indices, bounds[1:-1])


def _build_replies(
    requests: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    payloads = [pack_columns(*totals.take(indices, axis=1)) for indices in key_indices]
    return pa.table(
        {"shard": requests["shard"], "asker": requests["asker"], "counts": payloads}
    )
