"""Represent documents as sets of word n-grams, sorted in a global order and range-partitioned into fragments.

N-grams are ordered by ascending corpus-wide document frequency, then by hash. Each is identified by a
56-bit hash, and its `key` stores the frequency level in the higher bits, so keys sort in the global order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.llm.arrays import (
    occurrence_counts,
    lookup_indices,
    run_offsets,
    segment_sums,
    mix64,
    value_counts,
)
from starmart.llm.corpus import Batches, map_batches, top_k_rows
from starmart.llm.postings import (
    POSTING_BLOCK_SCHEMA,
    MAX_BUFFERED_POSTINGS,
    Postings,
    BucketPartitioner,
    unpack,
)
from starmart.llm.words import Words, document_slices, window_hashes
from starmart.storage.scratch import Scratch

HASH_BITS = 56

# Frequencies below this each get their own level; higher ones are bucketed on a log2 scale.
EXACT_LEVELS = 64

# Fragment boundaries, as frequency levels. Most shared n-grams occur in only two or three documents.
PIVOTS = (
    np.array([2.25, 2.5, 2.75, 3, 3.5, 4, 8, 16, 64, 68]) * 2.0**HASH_BITS
).astype(np.int64)

# N-grams in at least this many documents are hot keys. Their postings are partitioned by document to avoid skew.
HOT_FREQUENCY = 1000
MAX_HOT_NGRAMS = 1 << 18

_PRIME = (1 << 31) - 1
_MULTIPLIER = 1_327_217_885


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes. A text shorter than `width` words is a single n-gram."""
    words = Words([text.lower() for text in texts])
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            shingles = windows[start : stop - width + 1]
        else:
            shingles = window_hashes(hashes[start:stop], max(stop - start, 1))
        sets.append(value_counts((shingles >> 64 - HASH_BITS).view(np.int64))[0])
    return sets


def compute_set_statistics(
    docs: DataFrame, width: int, scratch: Scratch
) -> tuple[DataFrame, pa.Table]:
    """Compute each set's `size` and `digest` and find the hot n-grams, in a single pass over the texts.

    `seen` approximates an n-gram's document frequency, counting only input slices where it occurs in at least
    three documents. It only affects load balancing and ordering, so it never changes which documents match.
    """
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "size": pa.int64(),
            "digest": pa.binary(),
            "ngram": pa.int64(),
            "seen": pa.int64(),
        }
    )

    def build_batch(count: int, **columns) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(count, field.type)) for field in schema],
            schema,
        )

    def compute_batch_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches, 4 << 20):
            sets = shingle_sets(texts, width)
            digests = [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ]
            yield build_batch(
                len(sets),
                doc_id=rows["doc_id"],
                size=list(map(len, sets)),
                digest=digests,
            )
            ngrams, counts = value_counts(np.concatenate(sets))
            yield build_batch(
                np.count_nonzero(counts >= 3),
                ngram=ngrams[counts >= 3],
                seen=counts[counts >= 3],
            )

    stats = scratch.keep(
        map_batches(
            docs,
            compute_batch_stats,
            "doc_id long, size long, digest binary, ngram long, seen long",
        )
    )
    ngram_counts = (
        stats.filter("ngram is not null")
        .groupBy("ngram")
        .agg(F.sum("seen").alias("seen"))
    )
    hot = top_k_rows(
        ngram_counts.filter(col("seen") >= HOT_FREQUENCY),
        col("seen"),
        "ngram",
        MAX_HOT_NGRAMS,
    )
    return (
        stats.filter("doc_id is not null").select("doc_id", "size", "digest"),
        hot.toArrow().combine_chunks(),
    )


def split_into_segments(
    docs: DataFrame,
    distinct_sets: DataFrame,
    hot: pa.Table,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Split each shingle set into segments, one per fragment of the global order.

    `distinct_sets` holds the `doc_id`, `size` and `copies` of one representative document per set. N-grams
    unique to one set cannot contribute to any overlap and are pruned, as are sets with too few shared n-grams
    to reach the threshold. Each row has `doc_id`, `size`, `fragment`, the sorted `keys`, the number of keys
    `remaining` in this and later segments, and the set's `rarity` (its mean inverse frequency level).
    """
    sc = docs.sparkSession.sparkContext
    total_postings = (
        distinct_sets.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    )
    buckets = max(
        math.ceil(total_postings / MAX_BUFFERED_POSTINGS), sc.defaultParallelism
    )

    doc_partitioner = BucketPartitioner(
        lambda postings: postings.docs
        % _PRIME
        * _MULTIPLIER
        % _PRIME
        * buckets
        // _PRIME,
        buckets,
    )
    doc_bucket = expr(
        f"pmod(doc_id, {_PRIME}) * {_MULTIPLIER} % {_PRIME} * {buckets} div {_PRIME}"
    )
    shared_ngrams = _rank_shared_ngrams(
        docs, width, sc.broadcast(hot), buckets, doc_partitioner
    )

    def build_segments(blocks: pa.Table, sets: pa.Table) -> pa.Table:
        return _segments(unpack(blocks), sets, threshold)

    grouped = shared_ngrams.groupBy("bucket").cogroup(
        distinct_sets.withColumn("bucket", doc_bucket).groupBy("bucket")
    )
    return grouped.applyInArrow(
        build_segments,
        "doc_id long, size long, rarity double, fragment long, remaining long, keys array<long>",
    )


def _rank_shared_ngrams(
    docs: DataFrame,
    width: int,
    hot: Broadcast[pa.Table],
    buckets: int,
    output_partitioner: BucketPartitioner,
) -> DataFrame:
    """Group postings by n-gram to count document frequency, then repartition the shared n-grams as sort keys."""

    def lookup_hot_indices(ngrams: np.ndarray) -> np.ndarray:
        return lookup_indices(ngrams, hot.value["ngram"].to_numpy())

    def assign_buckets(postings: Postings) -> np.ndarray:
        is_hot = lookup_hot_indices(postings.keys) >= 0
        partition_hash = postings.keys >> HASH_BITS - 31
        partition_hash[is_hot] = mix64(postings.docs[is_hot]) >> 64 - 31
        return partition_hash * buckets >> 31

    ngram_partitioner = BucketPartitioner(assign_buckets, buckets)

    def generate_postings(batches: Batches) -> Iterator[Postings]:
        for rows, texts in document_slices(batches):
            sets = shingle_sets(texts, width)
            yield Postings(
                np.repeat(rows["doc_id"].to_numpy(), list(map(len, sets))),
                np.concatenate(sets),
            )

    def rank_ngrams(blocks: pa.Table) -> pa.Table:
        doc_ids, ngrams = unpack(blocks)
        frequency = occurrence_counts(ngrams)
        hot_indices = lookup_hot_indices(ngrams)
        frequency[hot_indices >= 0] = np.maximum(
            hot.value["seen"].to_numpy()[hot_indices[hot_indices >= 0]], EXACT_LEVELS
        )
        is_shared = frequency > 1
        return output_partitioner.send_all(
            Postings(
                doc_ids[is_shared],
                _frequency_level(frequency[is_shared]) << HASH_BITS | ngrams[is_shared],
            )
        )

    blocks = ngram_partitioner.deliver(
        map_batches(
            docs,
            lambda batches: ngram_partitioner.send(generate_postings(batches)),
            POSTING_BLOCK_SCHEMA,
        )
    )
    return output_partitioner.deliver(
        blocks.groupBy("bucket").applyInArrow(rank_ngrams, POSTING_BLOCK_SCHEMA)
    )


def _frequency_level(frequency: np.ndarray) -> np.ndarray:
    doublings = np.log2(np.maximum(frequency // EXACT_LEVELS, 1)).astype(np.int64)
    return np.minimum(frequency, EXACT_LEVELS) + doublings


def _segments(postings: Postings, sets: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids, sizes, copies = (
        sets[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    set_indices = lookup_indices(postings.docs, doc_ids)
    set_indices, keys = set_indices[set_indices >= 0], postings.keys[set_indices >= 0]
    is_shared = keys >> HASH_BITS > np.minimum(copies, EXACT_LEVELS - 1)[set_indices]
    shared_counts = np.bincount(set_indices[is_shared], minlength=len(doc_ids))
    is_candidate = (
        is_shared
        & (shared_counts * threshold.denominator >= sizes * threshold.numerator)[
            set_indices
        ]
    )
    order = np.flatnonzero(is_candidate)[
        np.lexsort((keys[is_candidate], set_indices[is_candidate]))
    ]
    set_indices = set_indices[order].astype(np.int64)
    keys = keys[order]

    set_offsets = np.searchsorted(set_indices, np.arange(len(doc_ids) + 1))
    rarity = (
        sizes - shared_counts + segment_sums(1 / (keys >> HASH_BITS), set_offsets)
    ) / np.maximum(sizes, 1)
    fragments = np.searchsorted(PIVOTS, keys, "right")
    segment_offsets = run_offsets(set_indices * (len(PIVOTS) + 1) + fragments)
    starts = segment_offsets[:-1]
    return pa.table(
        {
            "doc_id": doc_ids[set_indices[starts]],
            "size": sizes[set_indices[starts]],
            "rarity": rarity[set_indices[starts]],
            "fragment": fragments[starts],
            "remaining": set_offsets[set_indices[starts] + 1] - starts,
            "keys": pa.ListArray.from_arrays(
                pa.array(segment_offsets, pa.int32()), keys
            ),
        }
    )
