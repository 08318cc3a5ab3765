"""Tests for optimal, canonical Huffman coding and lossless token file round trips."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.huffman import HuffmanCode, compute_code_lengths
from starmart.llm.token_files import ShardReader, read_token_files, write_token_files
from starmart.llm.tokenizing import tokenizer_path
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_prose,
    create_dirty_documents,
)

VOCABULARY = "word_bpe_49k.json"


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.integers(1, 10**6) | st.integers(1, 5), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = compute_code_lengths(np.array([0, *counts]), max_length).astype(int)
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    assert (
        lengths[0] == 0
        and lengths.max() <= max_length
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert (
        lengths[1:] @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_rejects_too_many_symbols_for_max_length():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(5, int), 2)


def test_code_words_are_canonical():
    data, bit_offsets = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8)).encode(
        np.array([1, 0, 2, 4, 0]), np.array([0, 4, 5])
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert bit_offsets.tolist() == [0, 1, 3, 6, 16, 24]


@settings(deadline=None, database=None, max_examples=30)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=60), min_size=1, max_size=6
    )
)
def test_encode_decode_round_trip(sequences):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 20))
    offsets = lengths_to_offsets(list(map(len, sequences)))
    data, bit_offsets = code.encode(np.concatenate(sequences), offsets)
    assert code.decode(
        data.tobytes(), bit_offsets[offsets[:-1]], np.diff(offsets)
    ).tolist() == sum(sequences, [])


def test_token_files_are_complete_ordered_and_independent_of_partitioning(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, seed) for seed in range(120)),
    ]
    doc_ids = [(i - 60) * 2**55 for i in range(len(texts))]
    docs_df = documents(spark, dict(reversed(list(zip(doc_ids, texts)))))
    expected = get_reference_token_ids(VOCABULARY, texts, 2)
    output_dirs = [tmp_path / "one é", tmp_path / "other"]
    for output_dir, df in zip(output_dirs, (docs_df, docs_df.repartition(3))):
        write_token_files(
            df,
            str(output_dir),
            tokenizer_path(VOCABULARY),
            2,
            3000,
            min_shards=1,
            block_tokens=32,
        )

    offsets = lengths_to_offsets(list(map(len, expected)))
    assert collect_sorted_tuples(read_token_files(spark, str(output_dirs[0]))) == [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for doc_id, start, tokens in zip(doc_ids, offsets, expected)
    ]
    shard_bytes, repartitioned_bytes = (
        [path.read_bytes() for path in sorted(output_dir.glob("*.huf"))]
        for output_dir in output_dirs
    )
    shards = [ShardReader(pa.BufferReader(data)) for data in shard_bytes]
    assert shard_bytes == repartitioned_bytes and len(shards) > 3
    assert np.concatenate([shard.doc_ids for shard in shards]).tolist() == doc_ids
    assert (
        shards[-2].read(slice(3, 4)).tolist()
        == expected[doc_ids.index(shards[-2].doc_ids[3])]
    )
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(shard_bytes[0][:-1]))


def test_write_deduplicates_documents_and_drops_null_ids(spark, tmp_path):
    write_token_files(
        create_dirty_documents(spark, "a b"),
        str(tmp_path),
        tokenizer_path(VOCABULARY),
        2,
    )
    assert collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 3), (2, 3, 3)]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_single_token_corpus_round_trips(spark, tmp_path, texts):
    write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_path(VOCABULARY), 2
    )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path)), "ids") == [
        (b"\x02\0\0\0",)
    ] * len(texts)


def test_write_and_read_reject_partially_written_directory(spark, tmp_path):
    (tmp_path / "shard-00000000.huf").touch()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), tokenizer_path(VOCABULARY), 2
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
