"""Block-based computation and lookup of corpus-wide n-gram aggregates.

With one row per n-gram, an aggregation and the join back would shuffle many times the size of the
text. Instead, documents are grouped into blocks. Each block pre-aggregates its n-grams and emits
one array per hash range; each range merges the partial aggregates and returns arrays in the same
order. An n-gram is therefore shuffled once per block, regardless of its frequency.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from emberlake.llm.arrays import HashGroups, changes, counts_to_offsets, concat_ranges
from emberlake.llm.frames import select_texts_with_id, get_shuffle_partitions

BLOCK_BYTES = 3 * 1024 * 1024
_MAX_BLOCKS_PER_TASK = 32
_ROW_BYTES = 32
_SPARE_HASH_BITS = 6

# Reduces segments of values given their start offsets, like ``np.add.reduceat``. It must accept
# its own output as input so that partial aggregates can be merged.
Aggregate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _byte_plane_indices(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the packed-buffer indices of every value's first byte, then second byte, and so on."""
    indices = concat_ranges(8 * counts_to_offsets(counts)[:-1], counts)
    strides = np.repeat(counts, counts)
    for _ in range(8):
        yield indices
        indices += strides


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack segments of 64-bit integers, grouping bytes by significance to improve compression."""
    packed = np.empty(8 * len(values), np.uint8)
    for plane, indices in zip(
        values.view(np.uint8).reshape(-1, 8).T, _byte_plane_indices(counts)
    ):
        packed[indices] = plane
    buffers = [None, pa.py_buffer(8 * counts_to_offsets(counts)), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed segments into their concatenated values and the length of each segment."""
    packed = np.frombuffer(b"".join(column.to_numpy()), np.uint8)
    counts = pc.binary_length(column).to_numpy() // 8
    planes = np.column_stack(
        [packed.take(indices) for indices in _byte_plane_indices(counts)]
    )
    return planes.ravel().view(np.int64), counts


def lookup_aggregates(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return the corpus-wide value of each key a block gave to :meth:`DocumentBlocks.aggregate`."""
    values, _ = _unpack(totals.sort_by("range")["values"])
    return HashGroups(keys).spread(values)


class DocumentBlocks:
    """Documents (``doc_id``, ``text``) hash-partitioned by id into blocks of about ``block_bytes``.

    Within a query, all passes over the blocks reuse the same shuffle of the texts.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts = select_texts_with_id(documents)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        self.total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
        min_blocks = max(self.total_bytes / block_bytes, 1)
        self._tasks = max(
            get_shuffle_partitions(texts), math.ceil(min_blocks / _MAX_BLOCKS_PER_TASK)
        )
        self.count = self._tasks * math.ceil(min_blocks / self._tasks)
        self._texts = self.place(texts)

    def place(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column by hashing each row's ``doc_id``."""
        return df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")
        )

    def short_hash_mask(self) -> np.uint64:
        """Return a hash prefix mask that keeps over 99% of this corpus's n-grams collision-free.

        Truncated hashes are cheaper to shuffle and suffice where a collision only costs an extra
        check.
        """
        bits = min(self.total_bytes.bit_length() + _SPARE_HASH_BITS, 64)
        return np.uint64((1 << 64) - (1 << 64 - bits))

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(self._tasks, key).groupBy(key)

    def map(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block's documents and its rows from each of ``side_inputs``."""
        blocks = self._grouped(self._texts, "block")
        if not side_inputs:
            return blocks.applyInArrow(lambda documents: func(documents), schema)
        side_indices = range(len(side_inputs))

        def process_block(documents: pa.Table, rows: pa.Table) -> pa.Table:
            return func(
                documents,
                *[rows.filter(pc.equal(rows["side"], i)) for i in side_indices],
            )

        tagged = [df.withColumn("side", F.lit(i)) for i, df in enumerate(side_inputs)]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
        )
        return blocks.cogroup(self._grouped(combined, "block")).applyInArrow(
            process_block, schema
        )

    def aggregate(
        self,
        extract_pairs: Callable[..., tuple[np.ndarray, np.ndarray]],
        agg_func: Aggregate,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Aggregate values by key over the whole corpus.

        ``extract_pairs`` is called like the function passed to :meth:`map`, and returns unsigned
        64-bit hashes with an integer value for each. The result is a side input for a later pass,
        which recomputes the same hashes and reads their totals with :func:`lookup_aggregates`.
        """
        num_ranges = self.count

        def pre_aggregate(documents: pa.Table, *side_rows: pa.Table) -> pa.Table:
            keys, values = extract_pairs(documents, *side_rows)
            groups = HashGroups(keys)
            values = agg_func(values[groups.order], groups.starts).astype(np.int64)
            range_ids = (groups.keys >> 32) * num_ranges >> 32
            range_starts = np.flatnonzero(changes(range_ids))
            counts = np.diff(range_starts, append=len(values))
            deltas = np.diff(groups.keys, prepend=np.uint64(0))
            deltas[range_starts] = groups.keys[range_starts]
            return pa.table(
                {
                    "block": pa.repeat(documents["block"][0], len(range_starts)),
                    "range": range_ids[range_starts].astype(np.int32),
                    "gaps": _pack(deltas, counts),
                    "values": _pack(values, counts),
                }
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            (deltas, counts), (values, _) = _unpack(partials["gaps"]), _unpack(
                partials["values"]
            )
            prefix_sums = counts_to_offsets(deltas)
            keys = prefix_sums[1:] - np.repeat(
                prefix_sums[counts_to_offsets(counts)[:-1]], counts
            )
            groups = HashGroups(keys.view(np.uint64))
            totals = groups.spread(agg_func(values[groups.order], groups.starts))
            return partials.select(["block", "range"]).append_column(
                "values", _pack(totals, counts)
            )

        partials = self.map(
            pre_aggregate,
            "block int, range int, gaps binary, values binary",
            *side_inputs,
        )
        by_range = self._grouped(partials, "range")
        return by_range.applyInArrow(
            merge_partials, "block int, range int, values binary"
        )
