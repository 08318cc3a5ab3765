"""Tests for word hashing, cached tokenization and shared operator helpers."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.corpus import deduplicate_by_id, top_k_rows
from starmart.llm.tokenizing import Encoder, tokenizer_path
from starmart.llm.words import Words, text_slices
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, create_dirty_documents, split_words

FRAGMENTS = [
    *"ab Z9'.,<>|\n\t\r\x00é\u0301\u00a0\u0085\u2003\u3000Σİ日×Яß",
    "'s",
    "'ll",
    "  ",
    "< >",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    parsed = Words([text.encode() for text in texts])
    words = [word for text in texts for word in split_words(text)]
    hashes = parsed.hashes().tolist()
    assert parsed.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hashes_depend_on_chunk_order():
    chunks = [b"aaaaaaaa", b"bbbbbbbb", b"cccccccc"]
    words = [
        first + second + third
        for first in chunks
        for second in chunks
        for third in chunks
    ]
    assert len(set(Words(words).hashes().tolist())) == 27


def test_slices_are_bounded_and_cover_every_row():
    texts = ["a" * 300, None, "b" * 5000, "", "c" * 300, "d" * 300]
    batches = [batch for _, batch in text_slices(pa.array(texts), 1000)]
    assert [len(batch) for batch in batches] == [2, 1, 3]
    assert sum(batches, []) == [(text or "").encode() for text in texts]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, memory_bytes=4000), Tokenizer.from_str(
        tokenizer_json
    )


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode([text.encode() for text in texts], end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    assert_same_ids(*tokenizers, texts)


def test_edge_case_encoding_matches_reference_tokenizer(tokenizers):
    assert_same_ids(*tokenizers, [text or "" for text in EDGE_CASE_TEXTS])


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Encoder(json.dumps(config)),
        Tokenizer.from_str(json.dumps(config)),
        ["One, two. a < > b"],
    )


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    df = create_dirty_documents(spark, "text")
    assert deduplicate_by_id(df).columns == df.columns
    assert collect_sorted_tuples(deduplicate_by_id(df), "doc_id", "text") == [
        (1, "text"),
        (2, "text"),
    ]


@pytest.mark.parametrize("count", [0, 1, 37, 5000])
def test_top_k_rows_matches_sort_and_limit(spark, count):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "id", "1 + 900 div (1 + id % 100) as score"
    )
    assert top_k_rows(df, df.score, "id", count).collect() == df.orderBy(
        -df.score, "id"
    ).take(count)
