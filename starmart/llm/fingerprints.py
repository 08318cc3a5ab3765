"""Context-triggered piecewise hashing (fuzzy hashing): short fingerprints that stay similar under text edits.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing" (2006).
A rolling hash of the last seven bytes triggers a chunk boundary about once per block size, and each chunk adds
one character to a signature. An edit changes only the characters of the affected chunks, so the edit distance
between two signatures estimates how much the texts differ.

The fingerprint format is `size:signature:signature`, where the second signature uses twice the block size.
The hash functions are specific to this module, so fingerprints are not compatible with those from other tools.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)

from starmart.llm.corpus import deduplicate_by_id, ship_package
from starmart.llm.words import text_slices
from starmart.operators.joins import lookup_join

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3

# The initial block size targets this chunk count and is adjusted if the actual count is outside the min/max range.
TARGET_CHUNKS = 64
MIN_CHUNKS = 32
MAX_CHUNKS = 128

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_BYTES = 1 << 16


def fingerprint(text: bytes) -> str:
    """Compute the fingerprint of the full text."""
    rolling_hashes = _rolling_hashes(text)

    def find_boundaries(block_size: int) -> np.ndarray:
        return np.flatnonzero(rolling_hashes > 0xFFFFFFFF - (1 << 32) // block_size) + 1

    block_size = MIN_BLOCK_SIZE
    while block_size * TARGET_CHUNKS < len(text):
        block_size *= 2
    boundaries = find_boundaries(block_size)
    while len(boundaries) > MAX_CHUNKS:
        block_size *= 2
        boundaries = find_boundaries(block_size)
    while len(boundaries) < MIN_CHUNKS and block_size > MIN_BLOCK_SIZE:
        if len(finer_boundaries := find_boundaries(block_size // 2)) > MAX_CHUNKS:
            break
        block_size, boundaries = block_size // 2, finer_boundaries
    return f"{block_size}:{_build_signature(text, boundaries)}:{_build_signature(text, find_boundaries(2 * block_size))}"


def fingerprint_column(spark: SparkSession, text_col: Column | str) -> Column:
    """Return the fingerprint of each text in a column. Null text is treated as empty and yields `3::`."""

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text) for _, texts in text_slices(batch) for text in texts],
            pa.string(),
        )

    ship_package(spark)
    return arrow_udf(fingerprint_batch, "string")(text_col)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from the full `text` without a shuffle.

    Fingerprints are deterministic and bounded in length regardless of text size. Null text is treated as empty.
    All rows are preserved, including duplicates, regardless of other columns. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint_column(docs.sparkSession, "text"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints: 1 - signature edit distance / longer signature length.

    Signatures are compared at each common block size and the highest score is used, or 0 if there is no common
    size. Identical fingerprints score 1 and unrelated texts about 0.1. The result is null if either input is null.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )

    def edit_similarity(left_signature: Column, right_signature: Column) -> Column:
        max_length = greatest(length(left_signature), length(right_signature))
        return when(
            max_length > 0,
            1 - levenshtein(left_signature, right_signature) / max_length,
        ).otherwise(0.0)

    return (
        when(left == right, 1.0)
        .when(
            left_size == right_size,
            greatest(
                edit_similarity(left_fine, right_fine),
                edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_size == 2 * right_size, edit_similarity(left_fine, right_coarse))
        .when(2 * left_size == right_size, edit_similarity(left_coarse, right_fine))
        .when(left_size != right_size, 0.0)
    )


def compare_pairs(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Compute the similarity (`likeness`) of each (`left`, `right`) id pair from a (`doc_id`, `fingerprint`) table.

    The similarity is null if either id is null or unmatched. If an id has several fingerprints, the greatest is used.
    """
    fingerprint_lookup = deduplicate_by_id(
        fingerprints.select("doc_id", "fingerprint"), prefer="fingerprint"
    )
    pairs = pairs.select("left", "right")
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, fingerprint_lookup.toDF(side, f"{side}_fingerprint"), side, "left"
        )
    similarity = fingerprint_similarity(
        col("left_fingerprint"), col("right_fingerprint")
    )
    return pairs.select("left", "right", similarity.alias("likeness"))


def _rolling_hashes(text: bytes) -> np.ndarray:
    """Return a 32-bit rolling hash of the last `WINDOW_BYTES` bytes at each byte position."""
    windows = np.ndarray(len(text), "<u8", bytes(7) + text, strides=(1,))
    hashes = np.empty(len(text), np.uint32)
    for start in range(0, len(text), _HASH_BATCH_BYTES):
        state = (
            windows[start : start + _HASH_BATCH_BYTES] >> 8 * (8 - WINDOW_BYTES)
        ) * _MULTIPLIER
        hashes[start : start + _HASH_BATCH_BYTES] = state >> 32
    return hashes


def _build_signature(text: bytes, boundaries: np.ndarray) -> str:
    offsets = [0, *boundaries.tolist(), len(text)]
    chunk_hashes = [
        zlib.crc32(text[start:end])
        for start, end in zip(offsets, offsets[1:])
        if start < end
    ]
    return bytes([ALPHABET[chunk_hash % 64] for chunk_hash in chunk_hashes]).decode()


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(part_num)) for part_num in (1, 2, 3)
    )
    return block_size.try_cast("long"), fine, coarse
