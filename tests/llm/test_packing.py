"""Tests that packing preserves every token, respects the token, segment and loss-token limits, and adds little padding."""

from collections import defaultdict

import numpy as np
import pytest

from starmart.llm import packing
from starmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_documents,
    place,
)
from starmart.llm.tokenizing import tokenizer_path
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_prose,
    create_dirty_documents,
)

VOCABULARY = "byte_bpe_50k.json"


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def validate_packed_sequences(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return sequences


def test_packs_every_token_exactly_once_with_low_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 150)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, seed % 97) for seed in range(400)),
    ]
    limits = SequenceLimits(128, 16, 128)
    docs_df = documents(spark, texts)
    segments = pack_documents(docs_df, tokenizer_path(VOCABULARY), 0, limits).collect()

    reconstructed = defaultdict(list)
    expected = get_reference_token_ids(VOCABULARY, texts, 0)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.example_tokens) == (
            len(reconstructed[segment.doc_id]),
            len(expected[segment.doc_id]),
        )
        reconstructed[segment.doc_id] += decode_token_ids(segment.ids)
    assert reconstructed == dict(enumerate(expected))
    assert sum(map(len, expected)) > 0.98 * 128 * len(
        validate_packed_sequences(segments, limits)
    )
    repacked_df = pack_documents(
        docs_df.repartition(3), tokenizer_path(VOCABULARY), 0, limits
    )
    assert sorted(repacked_df.collect()) == sorted(segments)


def test_dot_product_heuristic_pairs_complementary_segments():
    loss_heavy, loss_light = [40, 1, 40], [60, 1, 5]
    sequence_ids, _ = place(
        np.array([loss_heavy] * 3 + [loss_light] * 3), SequenceLimits(100, 4, 50)
    )
    assert sequence_ids.tolist() == [0, 1, 2, 0, 1, 2]


def test_segment_limit_applies_to_short_segments():
    sequence_ids, offsets = place(
        np.array([[1, 1, 1]] * 7), SequenceLimits(100, 3, 100)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 0, 0, 1, 1, 1, 2],
        [0, 1, 2, 0, 1, 2, 0],
    )


def test_segment_exceeding_limits_raises():
    with pytest.raises(ValueError):
        place(np.array([[10, 1, 10]]), SequenceLimits(10, 1, 9))


def test_loss_mask_selects_only_assistant_turns(spark):
    # Synthetic conversation turns.
    turns = [
        (
            conv_id,
            turn,
            ["user", "assistant", None][turn % 3],
            generate_prose(conv_id * 10 + turn, (conv_id + turn) % 17) or None,
        )
        for conv_id in range(30)
        for turn in range(conv_id % 5 + 1)
    ]
    dirty_turns = [(None, 0, "user", "lost"), (3, None, "user", "lost"), turns[4]]
    turns_df = create_dataframe(
        spark,
        "conv_id long, turn long, role string, text string",
        turns[::-1] + dirty_turns,
    )
    limits = SequenceLimits(64, 3, 24)
    packed_df = pack_conversations(
        turns_df.selectExpr("*", "1 as part"), tokenizer_path(VOCABULARY), 0, limits
    )

    expected = defaultdict(list)
    reconstructed = defaultdict(list)
    segments = packed_df.collect()
    for (conv_id, _, role, _), token_ids in zip(
        turns, get_reference_token_ids(VOCABULARY, [turn[3] for turn in turns], 0)
    ):
        expected[conv_id] += [(id_, role == "assistant") for id_ in token_ids]
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.loss_tokens == sum(segment.loss_mask)
        reconstructed[segment.conv_id] += zip(
            decode_token_ids(segment.ids), map(bool, segment.loss_mask)
        )
    assert reconstructed == expected

    sequences = validate_packed_sequences(segments, limits)
    for row in assemble_sequences(packed_df, 64, pad_id=9).collect():
        sequence = sequences.pop(row.sequence_id)
        padding = 64 - sum(row.segment_lengths)
        assert (
            decode_token_ids(row.ids)
            == [id_ for segment in sequence for id_ in decode_token_ids(segment.ids)]
            + [9] * padding
        )
        assert row.loss_mask == b"".join(
            segment.loss_mask for segment in sequence
        ) + bytes(padding)
    assert not sequences


def test_packs_every_dirty_row(spark):
    packed_df = pack_documents(
        create_dirty_documents(spark, "a b"), tokenizer_path(VOCABULARY), 0
    )
    assert collect_sorted_tuples(packed_df, "doc_id", "length") == [
        (None, 3),
        (1, 3),
        (1, 3),
        (1, 3),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert collect_sorted_tuples(assemble_sequences(packed_df, 20, 9), "loss_mask") == [
        (b"\x01" * 18 + bytes(2),)
    ]


def test_empty_input_returns_no_segments(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(VOCABULARY), 0).count() == 0
    )
