"""Aggregate key counts across the corpus and join the totals back to the documents.

A corpus has too many words and n-grams to shuffle one row for each, and too many distinct ones to
broadcast. Documents are therefore partitioned into *blocks* of bounded size. A block pre-aggregates
its counts and sends one packed row to each *shard* of the key space. A shard sums the partial
counts and responds in the same format. Even a hot key reaches its shard at most once per block.

An all-to-all exchange would need a number of rows quadratic in the corpus size, with ever fewer
keys per row. Instead, each block has a bounded fanout, and keys are routed over as many *hops* as
needed. Each hop re-aggregates them and sets one more digit of the shard id, and responses follow
the reverse path. At the default block size, one hop handles 32 GB of text and two handle 128 TB.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotemill.llm.tables import store
from quotemill.llm.words import find_run_starts, splitmix64, split_batch

BLOCK_BYTES = 8 << 20

# Plain aliases are pickled with the task; a ``type`` alias would need the package on the executor.
KeyCounts = tuple[np.ndarray, np.ndarray]
Lookup = Callable[[np.ndarray], np.ndarray]

# A block emits at most one row per this many text bytes, so rows are large enough to compress well.
_TEXT_BYTES_PER_ROW = 2 << 10
_SLICES_PER_MERGE = 6
_MAX_TASKS = 1 << 17
_PACKED_SCHEMA = "block INT, shard INT, keys BINARY, values BINARY"


@dataclass(frozen=True)
class Blocks:
    """Documents with a ``block`` id of ``hops`` digits in base ``fanout``."""

    documents: DataFrame
    fanout: int
    hops: int

    @classmethod
    def deal(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Assign blocks by hashing id and text, which also spreads duplicate texts evenly."""
        total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        min_blocks = max(parallelism, math.ceil(total_bytes / block_bytes))
        fanout, hops = plan_fanout(
            min_blocks, max(2, block_bytes // _TEXT_BYTES_PER_ROW)
        )
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(fanout**hops)).cast("int")
        return cls(documents.withColumn("block", block), fanout, hops)

    @property
    def count(self) -> int:
        """The number of blocks, which equals the number of shards."""
        return self.fanout**self.hops

    def tally(
        self, count_keys: Callable[[pa.RecordBatch], Iterable[KeyCounts]]
    ) -> list[DataFrame]:
        """Materialize each hop's partial counts. ``count_keys`` yields uint64 keys and counts."""
        fanout = self.fanout

        def aggregate_block(key: tuple, documents: pa.Table) -> pa.Table:
            key_counts = _sum_by_key([])
            for batches in batched(split_batch(documents), _SLICES_PER_MERGE):
                key_counts = _sum_by_key(
                    [
                        key_counts,
                        *(part for batch in batches for part in count_keys(batch)),
                    ]
                )
            return _partition_by_shard(key[0].as_py(), key_counts, fanout)

        hop_counts = [
            store(
                self._by(self.documents, "block").applyInArrow(
                    aggregate_block, _PACKED_SCHEMA
                )
            )
        ]
        for hop in range(2, self.hops + 1):
            hop_counts.append(self._passed_on(hop_counts[-1], fanout**hop))
        return hop_counts

    def totals(self, hop_counts: list[DataFrame]) -> DataFrame:
        """Return one row per ``key`` (as signed int64) with its total ``count`` and ``shard``."""

        def aggregate_shard(key: tuple, rows: pa.Table) -> pa.Table:
            keys, counts = _sum_by_key(_unpack_rows(rows, np.int64))
            shard = pa.repeat(key[0], len(keys))
            return pa.table(
                {"shard": shard, "key": keys.view(np.int64), "count": counts}
            )

        schema = "shard INT, key BIGINT, count BIGINT"
        return self._by(hop_counts[-1], "shard").applyInArrow(aggregate_shard, schema)

    def answer_totals(self, hop_counts: list[DataFrame], at_least: int) -> DataFrame:
        """Return the global counts of each block's keys, omitting counts below ``at_least``."""

        def build_responses(requests: pa.Table) -> pa.Table:
            keys, counts = _sum_by_key(_unpack_rows(requests, np.int64))
            is_frequent = counts >= at_least
            return _resolve_requests(
                requests, _build_lookup(keys[is_frequent], counts[is_frequent])
            )

        responses = store(
            self._by(hop_counts[-1], "shard").applyInArrow(
                build_responses, _PACKED_SCHEMA
            )
        )
        return reduce(self._passed_back, reversed(hop_counts[:-1]), responses)

    def answer_from(
        self, hop_counts: list[DataFrame], lookup_df: DataFrame
    ) -> DataFrame:
        """Look up each block's keys in a table of ``shard``, ``key`` and ``value``."""

        def build_responses(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
            keys = lookup_table["key"].to_numpy().view(np.uint64)
            return _resolve_requests(
                requests, _build_lookup(keys, lookup_table["value"].to_numpy())
            )

        cogrouped = self._by(hop_counts[-1].drop("values"), "shard").cogroup(
            self._by(lookup_df, "shard")
        )
        responses = store(cogrouped.applyInArrow(build_responses, _PACKED_SCHEMA))
        return reduce(self._passed_back, reversed(hop_counts[:-1]), responses)

    def apply(
        self,
        responses: DataFrame,
        func: Callable[[pa.RecordBatch, Lookup], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to document batches with a key lookup that returns 0 for missing keys."""

        def process_block(documents: pa.Table, response_rows: pa.Table) -> pa.Table:
            lookup = _build_response_lookup(response_rows)
            return pa.Table.from_batches(
                [func(b, lookup) for b in split_batch(documents)]
            )

        cogrouped = self._by(self.documents, "block").cogroup(
            self._by(responses, "block")
        )
        return cogrouped.applyInArrow(process_block, schema)

    def _passed_on(self, partial_counts: DataFrame, group_size: int) -> DataFrame:
        """Run the next hop, in which each shard acts as a block and forwards its summed counts."""

        def forward_counts(key: tuple, rows: pa.Table) -> pa.Table:
            return _partition_by_shard(
                key[0].as_py(), _sum_by_key(_unpack_rows(rows, np.int64)), group_size
            )

        return store(
            self._by(partial_counts, "shard").applyInArrow(
                forward_counts, _PACKED_SCHEMA
            )
        )

    def _passed_back(self, responses: DataFrame, requests: DataFrame) -> DataFrame:
        """Resolve one hop's ``requests`` using the ``responses`` from the next hop."""

        def relay_responses(
            request_rows: pa.Table, response_rows: pa.Table
        ) -> pa.Table:
            return _resolve_requests(
                request_rows, _build_response_lookup(response_rows)
            )

        cogrouped = self._by(requests.drop("values"), "shard").cogroup(
            self._by(responses, "block")
        )
        return store(cogrouped.applyInArrow(relay_responses, _PACKED_SCHEMA))

    def _by(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group by block or shard id, assigning ids to tasks round-robin to avoid hash skew."""
        return df.repartitionById(min(self.count, _MAX_TASKS), id_col).groupBy(id_col)


def plan_fanout(num_blocks: int, max_fanout: int) -> tuple[int, int]:
    """Return ``(fanout, hops)`` connecting ``num_blocks``, minimising hops and then fanout."""
    hops = 1
    while max_fanout**hops < num_blocks:
        hops += 1
    return (
        bisect_left(range(max_fanout), num_blocks, key=lambda fanout: fanout**hops),
        hops,
    )


def _partition_by_shard(
    sender: int, key_counts: KeyCounts, group_size: int
) -> pa.Table:
    """Pack one row per destination shard in the sender's group of ``group_size`` shards."""
    keys, counts = key_counts
    buckets = (splitmix64(keys) % np.uint64(group_size)).astype(
        np.min_scalar_type(group_size)
    )
    order = np.argsort(buckets, kind="stable")
    base_shard = sender - sender % group_size
    partitions = np.split(order, find_run_starts(buckets[order]))[1:]
    return _packed(
        (sender, base_shard + int(buckets[idx[0]]), keys[idx], counts[idx])
        for idx in partitions
    )


def _concat_counts(parts: list[KeyCounts]) -> KeyCounts:
    keys, values = zip(
        (np.empty(0, np.uint64), np.empty(0, np.int64)), *parts, strict=True
    )
    return np.concatenate(keys), np.concatenate(values)


def _sum_by_key(parts: list[KeyCounts]) -> KeyCounts:
    keys, counts = _concat_counts(parts)
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def _build_lookup(keys: np.ndarray, values: np.ndarray) -> Lookup:
    index = pd.Index(keys)
    padded = np.append(values, 0.0)
    return lambda query_keys: padded[index.get_indexer(query_keys)]


def _build_response_lookup(responses: pa.Table) -> Lookup:
    return _build_lookup(*_concat_counts(_unpack_rows(responses, np.float64)))


def _resolve_requests(requests: pa.Table, lookup: Lookup) -> pa.Table:
    def resolve_row(row: dict) -> tuple:
        keys = np.cumsum(_unpack_array(row["keys"], np.uint64))
        values = lookup(keys)
        return row["block"], row["shard"], keys[values != 0], values[values != 0]

    return _packed(
        map(resolve_row, requests.select(["block", "shard", "keys"]).to_pylist())
    )


def _packed(rows: Iterable[tuple]) -> pa.Table:
    """Pack rows of block, shard, ascending keys and their values. Keys are delta-encoded."""
    fields = {
        "block": pa.int32(),
        "shard": pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
    compressor = zstandard.ZstdCompressor(level=1)

    def pack_array(array: np.ndarray) -> bytes:
        # Byte-shuffle (group bytes by significance) so that the unused high bytes compress away.
        return compressor.compress(array.view(np.uint8).reshape(-1, 8).T.tobytes())

    packed = [
        (
            block,
            shard,
            pack_array(np.diff(keys, prepend=np.uint64(0))),
            pack_array(values),
        )
        for block, shard, keys, values in rows
    ]
    return pa.Table.from_struct_array(pa.array(packed, pa.struct(fields)))


def _unpack_rows(rows: pa.Table, value_type: type) -> list[KeyCounts]:
    return [
        (
            np.cumsum(_unpack_array(row["keys"], np.uint64)),
            _unpack_array(row["values"], value_type),
        )
        for row in rows.to_pylist()
    ]


def _unpack_array(packed: bytes, dtype: type) -> np.ndarray:
    shuffled_bytes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return shuffled_bytes.reshape(8, -1).T.flatten().view(dtype)
