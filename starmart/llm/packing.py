"""Vector bin packing of training examples into sequences, using the dot-product heuristic.

Each sequence has three capacity limits: tokens, segments, and tokens that contribute to the loss.
The heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one sequence at a time,
always choosing the chunk whose demand vector has the largest dot product with the remaining capacity.

Chunks are hash-partitioned into pools of a few thousand examples and each pool is packed independently. This
takes one shuffle, mixes sources evenly, and costs at most about one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    batch_slices,
    to_binary,
)
from starmart.llm.corpus import Batches, map_batches, ship_package
from starmart.llm.tokenizing import ENCODE_BATCH_BYTES, broadcast_encoder
from starmart.llm.words import document_slices

POOL_BYTES = 8 << 20
POOL_EXAMPLES = 4096

# Longer conversations are split into multiple examples to bound the size of each aggregation group.
TURNS_PER_EXAMPLE = 256

_CHUNK_SCHEMA = "start long, length long, loss_tokens long, example_tokens long, ids binary, loss_mask binary"
_POOL_SHIFT = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize, chunk and pack documents (`doc_id`, `text`). Every token contributes to the loss.

    Returns one row per chunk: `doc_id`, `start` within the document's `example_tokens`, `length`,
    `loss_tokens`, `ids` (little-endian uint32), a null `loss_mask`, `sequence_id` and `offset`.

    Null or empty texts encode to just `end_id`. Long texts are split into multiple chunks. Each row is
    a separate example, even if its id is null or duplicated. Other columns are ignored. The result
    does not depend on partitioning; empty input produces an empty result.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches, ENCODE_BATCH_BYTES):
            ids, offsets = encoder.value.encode(texts, end_id)
            yield _split_into_chunks(
                rows.select(["doc_id"]), ids, None, offsets, limits
            )

    docs = docs.select(col("doc_id").cast("long"), "text")
    chunks = map_batches(docs, tokenize_and_chunk, f"doc_id long, {_CHUNK_SCHEMA}")
    return pack_chunks(chunks, limits, _pool_count(docs, F.count("*")))


def pack_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Pack conversations (`conv_id`, `turn`, `role`, `text`). Only turns from `loss_roles` contribute to the loss.

    An example is a conversation's turns in order, each followed by `end_id`; `part` is the turn number
    divided by `TURNS_PER_EXAMPLE`. Examples that fit the limits are not split. The output matches
    `pack_documents`, but is keyed by `conv_id` and `part` and has a `loss_mask` of one byte per token.

    Rows with a null `conv_id` or `turn` are dropped, and the rest are deduplicated on those columns, keeping
    the maximum (`role`, `text`). Turns with a null role are excluded from the loss, and null text is treated
    as empty. Other columns are ignored.
    """
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_file)

    def tokenize_and_chunk(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in batch_slices(
                    batch["bytes"].to_numpy(), ENCODE_BATCH_BYTES
                )
            ):
                flat_turns = rows["turns"].flatten()
                ids, offsets = encoder.value.encode(
                    flat_turns.field("text").cast(pa.large_binary()).to_pylist(), end_id
                )
                loss_mask = np.repeat(
                    flat_turns.field("learn").to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                first_turns = lengths_to_offsets(
                    pc.list_value_length(rows["turns"]).to_numpy()
                )
                yield _split_into_chunks(
                    rows.select(["conv_id", "part"]),
                    ids,
                    loss_mask,
                    offsets[first_turns],
                    limits,
                )

    turns = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), "role", "text"
    )
    turns = turns.dropna(subset=["conv_id", "turn"])
    unique_turns = turns.groupBy("conv_id", "turn").agg(
        F.max(struct("role", "text")).alias("said")
    )
    text = coalesce("said.text", lit(""))
    is_loss_role = coalesce(col("said.role").isin(*loss_roles), lit(False))
    examples = unique_turns.groupBy(
        "conv_id", floor(col("turn") / TURNS_PER_EXAMPLE).alias("part")
    ).agg(
        sort_array(
            collect_list(
                struct("turn", is_loss_role.alias("learn"), text.alias("text"))
            )
        ).alias("turns"),
        F.sum(octet_length(text) + 1).alias("bytes"),
    )
    chunks = map_batches(
        examples, tokenize_and_chunk, f"conv_id long, part long, {_CHUNK_SCHEMA}"
    )
    return pack_chunks(
        chunks, limits, _pool_count(turns, approx_count_distinct("conv_id"))
    )


def pack_chunks(chunks: DataFrame, limits: SequenceLimits, num_pools: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk (`length`, `loss_tokens`, plus any other columns).

    Every chunk must fit within `limits`.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(pool["_draw"]).to_numpy()
        tokens, loss_tokens = (
            pool[name].to_numpy()[order] for name in ("length", "loss_tokens")
        )
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        sequence_ids[order], offsets[order] = place(
            np.column_stack([tokens, np.ones_like(tokens), loss_tokens]), limits
        )
        sequence_ids += pool["_pool"][0].as_py() << _POOL_SHIFT
        packed = pool.drop_columns(["_draw", "_pool"])
        return packed.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    ship_package(chunks.sparkSession)
    schema = ", ".join(
        [
            *(f"`{name}` {type_}" for name, type_ in chunks.dtypes),
            "sequence_id long, offset long",
        ]
    )
    pooled = chunks.withColumn("_draw", xxhash64(*chunks.columns)).withColumn(
        "_pool", pmod("_draw", lit(num_pools))
    )
    return pooled.groupBy("_pool").applyInArrow(pack_pool, schema)


def assemble_sequences(chunks: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Build one training row per sequence, with padded `ids` and `loss_mask`, and its `segment_lengths`."""
    default_mask = rpad(lit(b""), col("length").cast("int"), lit(b"\x01"))
    segment = struct(
        "offset",
        "length",
        "ids",
        coalesce("loss_mask", default_mask).alias("loss_mask"),
    )

    def concat_and_pad(name: str, padding: bytes) -> Column:
        concatenated = aggregate(
            col("segments")[name], lit(b""), lambda acc, part: concat(acc, part)
        )
        return rpad(concatenated, length * len(padding), lit(padding)).alias(name)

    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("segments")
    )
    return sequences.select(
        "sequence_id",
        concat_and_pad("ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\x00"),
        col("segments.length").alias("segment_lengths"),
    )


def place(demands: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and token offset, given its demand vector (tokens, segments, loss tokens).

    Each dimension is weighted by total demand relative to capacity, so the tightest limit dominates. Chunks
    with equal demands are scored once and placed in input order.
    """
    capacity = np.array(astuple(limits))
    if (demands > capacity).any():
        raise ValueError(f"a piece does not fit {limits}")
    unique_demands, group_ids, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids, kind="stable")
    queue_ends = np.cumsum(pending_counts)
    weighted = unique_demands * demands.sum(axis=0) / capacity.astype(float) ** 3
    tokens = unique_demands[:, 0].copy()
    loss_tokens = unique_demands[:, 2].copy()

    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    sequence_id = 0
    available = capacity
    unplaced = len(demands)
    while unplaced:
        scores = np.where(
            (pending_counts > 0)
            & (tokens <= available[0])
            & (loss_tokens <= available[2]),
            weighted @ available,
            -1.0,
        )
        best = scores.argmax()
        if scores[best] < 0 or not available[1]:
            sequence_id, available = sequence_id + 1, capacity
            continue
        chunk_index = queue[queue_ends[best] - pending_counts[best]]
        sequence_ids[chunk_index], offsets[chunk_index] = (
            sequence_id,
            capacity[0] - available[0],
        )
        available = available - unique_demands[best]
        pending_counts[best] -= 1
        unplaced -= 1
    return sequence_ids, offsets


def _pool_count(rows: DataFrame, example_count: Column) -> int:
    """Return the number of pools needed to bound both the examples and the text size (and thus tokens) per pool."""
    count, total_bytes = rows.agg(example_count, F.sum(octet_length("text"))).first()
    return max(
        1, math.ceil(count / POOL_EXAMPLES), math.ceil((total_bytes or 0) / POOL_BYTES)
    )


def _split_into_chunks(
    keys: pa.RecordBatch,
    ids: np.ndarray,
    loss_mask: np.ndarray | None,
    offsets: np.ndarray,
    limits: SequenceLimits,
) -> pa.RecordBatch:
    """Split each example into the longest chunks that fit the limits. Without a mask, every token is a loss token."""
    sizes = np.diff(offsets)
    if loss_mask is None:
        chunk_size = min(limits.tokens, limits.loss_tokens)
        counts = -(-sizes // chunk_size)
        starts = np.repeat(offsets[:-1], counts) + chunk_size * concat_ranges(0, counts)
    else:
        starts = np.fromiter(
            _masked_chunk_starts(offsets, lengths_to_offsets(loss_mask), limits),
            np.int64,
        )
    chunk_offsets = np.append(starts, len(ids))
    example_indices = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        "start": starts - offsets[example_indices],
        "length": np.diff(chunk_offsets),
        "loss_tokens": (
            np.diff(chunk_offsets)
            if loss_mask is None
            else segment_sums(loss_mask, chunk_offsets)
        ),
        "example_tokens": sizes[example_indices],
        "ids": to_binary(ids, chunk_offsets),
        "loss_mask": (
            pa.nulls(len(starts), pa.binary())
            if loss_mask is None
            else to_binary(loss_mask.view(np.uint8), chunk_offsets)
        ),
    }
    return pa.record_batch(
        {**dict(zip(keys.column_names, keys.take(example_indices).columns)), **columns}
    )


def _masked_chunk_starts(
    offsets: np.ndarray, loss_prefix_sums: np.ndarray, limits: SequenceLimits
) -> Iterator[int]:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while start < end:
            yield start
            loss_limit_end = (
                np.searchsorted(
                    loss_prefix_sums,
                    loss_prefix_sums[start] + limits.loss_tokens,
                    "right",
                )
                - 1
            )
            start = min(start + limits.tokens, loss_limit_end)
