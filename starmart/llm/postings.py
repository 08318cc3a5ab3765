"""A compact shuffle for postings, which are pairs of a document id and a 64-bit key.

A corpus has about as many postings as words. As Spark rows they would take several times the space of
the text, so they are shuffled as compressed blocks, one per map-side batch and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import run_offsets
from starmart.llm.corpus import Batches, map_batches

POSTING_BLOCK_SCHEMA = "bucket long, postings long, parcel binary"
_POSTING_BLOCK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "postings": pa.int64(), "parcel": pa.binary()}
)

# The number of postings a task buffers before flushing, and the maximum number of buckets it partitions them into.
MAX_BUFFERED_POSTINGS = 1 << 20
FAN_OUT = 8192


class Postings(NamedTuple):
    docs: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Postings:
        return Postings(self.docs[indices], self.keys[indices])


class BucketPartitioner:
    """Partitions postings into `buckets` buckets.

    With more than `fan_out` buckets the blocks would be tiny, so postings are first partitioned by bucket
    range and then repartitioned within each range.
    """

    def __init__(
        self,
        bucket_fn: Callable[[Postings], np.ndarray],
        buckets: int,
        fan_out: int = FAN_OUT,
    ):
        self._bucket_of = bucket_fn
        self._widths = [1]
        while self._widths[0] * fan_out < buckets:
            self._widths.insert(0, self._widths[0] * fan_out)

    def send(self, postings: Iterable[Postings]) -> Iterator[pa.RecordBatch]:
        """Serialize postings into `POSTING_BLOCK_SCHEMA` rows for the first shuffle stage. Runs inside a task."""
        return self._deal(postings, self._widths[0])

    def send_all(self, postings: Postings) -> pa.Table:
        """Like `send`, but for functions that must return a single Arrow table."""
        return pa.Table.from_batches(self.send([postings]), _POSTING_BLOCK_ARROW_SCHEMA)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run any intermediate shuffles and return blocks keyed by their final `bucket`, ready to group and unpack."""
        for width in self._widths[1:]:

            def repartition_blocks(
                batches: Batches, width: int = width
            ) -> Iterator[pa.RecordBatch]:
                return self._deal(
                    (part for batch in batches for part in _deserialize_blocks(batch)),
                    width,
                )

            shuffled = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            blocks = map_batches(shuffled, repartition_blocks, POSTING_BLOCK_SCHEMA)
        return blocks

    def _deal(
        self, postings: Iterable[Postings], width: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_postings(postings):
            buckets = self._bucket_of(batch) // width
            # Cast to the narrowest dtype so that numpy can use a radix sort.
            order = np.argsort(
                buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
            )
            buckets, batch = buckets[order], batch.take(order)
            offsets = run_offsets(buckets)
            blocks = [
                _serialize_postings(batch.take(slice(start, stop)))
                for start, stop in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                [buckets[offsets[:-1]], np.diff(offsets), blocks],
                _POSTING_BLOCK_ARROW_SCHEMA,
            )


def unpack(blocks: pa.Table) -> Postings:
    """Deserialize the blocks and concatenate their postings."""
    return _concatenate(list(_deserialize_blocks(blocks)))


def _batch_postings(postings: Iterable[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for part in postings:
        buffer.append(part)
        count += len(part.docs)
        if count >= MAX_BUFFERED_POSTINGS:
            yield _concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield _concatenate(buffer)


def _concatenate(parts: list[Postings]) -> Postings:
    return (
        Postings(*map(np.concatenate, zip(*parts)))
        if parts
        else Postings(*np.empty((2, 0), np.int64))
    )


def _serialize_postings(postings: Postings) -> bytes:
    """Compress postings with zstd, delta-encoding the ids and byte-shuffling all values for a better ratio."""
    values = np.column_stack([np.diff(postings.docs, prepend=0), postings.keys]).astype(
        "<i8", copy=False
    )
    return pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _deserialize_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[Postings]:
    for count, block in zip(blocks["postings"].to_pylist(), blocks["parcel"]):
        byte_planes = np.frombuffer(
            pa.decompress(block.as_buffer(), 16 * count, "zstd"), np.uint8
        )
        values = byte_planes.reshape(16, count).T.copy().view("<i8")
        yield Postings(np.cumsum(values[:, 0]), values[:, 1].copy())
