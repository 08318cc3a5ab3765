"""Tests for fuzzy-hash text fingerprints and their similarity scores."""

import zlib

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm.fingerprints import (
    ALPHABET,
    MAX_CHUNKS,
    compare_pairs,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_dirty_documents,
)


def compute_reference_signature(data, block_size):
    register, chunk_start, signature = 0, 0, []
    for position, byte in enumerate(data, 1):
        register = register >> 8 | byte << 48
        rolling_hash = register * 0x9E3779B97F4A7C15 % 2**64 >> 32
        if rolling_hash >= 2**32 - 2**32 // block_size or position == len(data):
            signature.append(ALPHABET[zlib.crc32(data[chunk_start:position]) % 64])
            chunk_start = position
    return bytes(signature).decode()


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(0),
        generate_prose(1, 30_000),
        "spam ham " * 9000,
    ],
    ids=len,
)
def test_signatures_match_reference_and_have_bounded_length(text):
    block_size, fine, coarse = fingerprint(text.encode()).split(":")
    assert fine == compute_reference_signature(text.encode(), int(block_size))
    assert coarse == compute_reference_signature(text.encode(), 2 * int(block_size))
    assert len(coarse) <= len(fine) <= MAX_CHUNKS + 1


def test_signatures_are_compared_at_matching_block_sizes(spark):
    cases = [
        ("6:abcd:xy", "6:abcd:xy", 1.0),
        ("3::", "3::", 1.0),
        ("6:abcd:xy", "6:abce:pq", 0.75),
        ("6:abcd:xy", "6:efgh:xq", 0.5),
        ("6:abcd:xy", "12:xz:q", 0.5),
        ("12:xz:q", "6:abcd:xy", 0.5),
        ("6:abcd:xy", "24:abcd:xy", 0.0),
        ("3::", "3:ab:c", 0.0),
        (None, "3::", None),
    ]
    pairs_df = create_dataframe(spark, "a string, b string, expected double", cases)
    assert (
        pairs_df.filter(
            ~fingerprint_similarity(col("a"), col("b")).eqNullSafe(col("expected"))
        ).collect()
        == []
    )


def test_similarity_decreases_as_more_text_changes(spark):
    text = generate_prose(0, 3000)
    other_text = generate_prose(1, 3000)
    quarter_len = len(text) // 4
    variants = [
        text,
        "A new start. " + text,
        text[:-quarter_len] + other_text[:quarter_len],
        text[:quarter_len] + other_text[quarter_len:],
        other_text,
    ]
    pairs_df = create_dataframe(
        spark, "left long, right long", [(0, doc_id) for doc_id in (0, 1, 2, 3, 4, 99)]
    )
    similarities = collect_sorted_tuples(
        compare_pairs(pairs_df, with_fingerprints(documents(spark, variants))),
        "right",
        "likeness",
    )
    identical, shifted, quarter_changed, mostly_changed, unrelated, missing = (
        value for _, value in similarities
    )
    assert (
        identical == 1
        and shifted > 0.9 > quarter_changed > 0.6 > mostly_changed > unrelated
        and unrelated < 0.2
        and missing is None
    )


def test_fingerprints_every_dirty_row(spark):
    dirty_df = create_dirty_documents(spark, generate_prose(0)).withColumn(
        "fingerprint", lit(0)
    )
    actual = collect_sorted_tuples(with_fingerprints(dirty_df), "text", "fingerprint")
    assert actual == [
        (text, fingerprint((text or "").encode()))
        for text, in collect_sorted_tuples(dirty_df, "text")
    ]
    assert actual[0] == (None, "3::")


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
