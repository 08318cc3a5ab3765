"""Tests that source mixing meets its targets, caps repetition and outputs exactly the planned words."""

from collections import Counter

import numpy as np
import pytest

from starmart.llm.mixing import (
    SamplingPlan,
    SourceMixture,
    capped_targets,
    permute,
    repeating_weights,
)
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_dirty_documents,
    split_words,
)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = capped_targets(
        np.array([10, 90, 900, 0]), np.array([5.0, 2, 1, 5]), 1000, 3
    )
    assert targets.tolist() == [30, 270, 700, 0]
    assert capped_targets(np.array([10, 20]), np.array([1.0, 0]), 1000, 3).tolist() == [
        30,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_indexes_are_permuted(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 99)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1] != list(range(size))


def test_shards_are_full_have_multinomial_variance_and_sum_to_quotas():
    plan = SamplingPlan(
        np.array([9000, 4000, 0, 700]), np.array([6000, 3000, 0, 1030]), 1, 50, 0
    )
    offsets, counts = map(np.array, zip(*map(plan.source_counts, range(plan.shards))))
    assert counts.sum(axis=0).tolist() == [6000, 3000, 0, 1030]
    assert counts.sum(axis=1).tolist() == [50] * 200 + [30]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 0.7 < counts[:-1, 0].std() / np.sqrt(50 * 0.6 * 0.4) < 1.6


@pytest.fixture(scope="module")
def mixed(spark):
    """Mix skewed, null and tiny sources, including one very long text. Generated words encode their doc ID and position."""
    sizes = [i * 7 % 45 for i in range(150)] + [5000]
    texts = [
        "  ".join(f"{doc_id}:{position}" for position in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    sources = [
        ["hot", "hot", "Zed", None, "é"][doc_id % 5] for doc_id in range(len(texts))
    ] + ["a"] * len(EDGE_CASE_TEXTS)
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS, sources)
    mixture = SourceMixture(
        docs_df, repeating_weights(5, 2, 1), block_words=16, shard_blocks=20
    )
    return docs_df, mixture, {row.doc_id: row for row in mixture.usage().collect()}


def test_each_source_meets_its_target(mixed):
    docs_df, _, usage = mixed
    sizes, sampled_counts = Counter(), Counter()
    for doc in docs_df.collect():
        assert usage[doc.doc_id].size == len(split_words(doc.text))
        assert usage[doc.doc_id].taken <= 3 * len(split_words(doc.text))
        sizes[doc.source] += len(split_words(doc.text))
        sampled_counts[doc.source] += usage[doc.doc_id].taken
    sources = ["Zed", "a", "hot", "é", None]
    targets = capped_targets(
        np.array([sizes[source] for source in sources]),
        np.array([5.0, 2, 1, 5, 2]),
        sizes.total(),
        3,
    )
    assert [sampled_counts[source] for source in sources] == np.rint(targets).tolist()
    actual = {(row.source, row.source_size, row.target) for row in usage.values()}
    assert actual == {
        (source, sizes[source], target) for source, target in zip(sources, targets)
    }


def test_mixture_depends_on_seed_but_not_partitioning(mixed):
    docs_df, _, usage = mixed
    for seed in (0, 1):
        mixture = SourceMixture(
            docs_df.repartition(5),
            repeating_weights(5, 2, 1),
            block_words=16,
            shard_blocks=20,
            seed=seed,
        )
        assert ({row.doc_id: row for row in mixture.usage().collect()} == usage) == (
            seed == 0
        )


def test_documents_and_blocks_contain_planned_words(mixed):
    docs_df, mixture, usage = mixed
    rows = mixture.documents().collect()
    blocks = mixture.blocks().collect()
    word_counts = Counter(
        (row.doc_id, word) for row in rows for word in split_words(row.text)
    )
    segments = [
        segment for block in blocks for segment in zip(block.doc_ids, block.texts)
    ]
    assert word_counts == Counter(
        (doc_id, word) for doc_id, text in segments for word in split_words(text)
    )
    planned_counts = Counter(
        {id_: row.taken for id_, row in usage.items() if row.taken}
    )
    assert Counter(doc_id for doc_id, _ in word_counts.elements()) == planned_counts

    fully_sampled_docs = [
        doc
        for doc in docs_df.collect()
        if 0 < usage[doc.doc_id].size <= usage[doc.doc_id].taken
    ]
    assert fully_sampled_docs and set(fully_sampled_docs) <= set(rows)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert (
        max(Counter(block.source for block in blocks if block.n_words != 16).values())
        <= 3
    )


def test_deduplicates_dirty_rows_and_preserves_columns(spark):
    dirty_df = create_dirty_documents(spark, "a b c")
    mixture = SourceMixture(dirty_df, {None: 1})
    assert collect_sorted_tuples(mixture.usage(), "doc_id", "size", "taken") == [
        (1, 3, 3),
        (2, 3, 3),
    ]
    assert mixture.documents().columns == dirty_df.columns
    assert collect_sorted_tuples(mixture.documents(), "doc_id", "text", "span") == [
        (1, "a b c", "extra"),
        (2, "a b c", "extra"),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_samples_nothing_from_empty_or_blank_input(spark, texts):
    mixture = SourceMixture(documents(spark, texts), repeating_weights(1))
    assert collect_sorted_tuples(mixture.usage(), "target", "taken") == [(0, 0)] * len(
        texts
    )
    assert mixture.documents().count() == 0
