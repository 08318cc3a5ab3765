"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import shingles
from starmart.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starmart.llm.postings import Postings, BucketPartitioner, unpack
from starmart.operators import joins
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    lower,
    generate_prose,
    create_dirty_documents,
    split_words,
)


def build_shingle_set(text, width):
    words = split_words(lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    exact_threshold = Fraction(str(threshold))
    pairs = combinations(sorted(id_ for id_ in shingle_sets if shingle_sets[id_]), 2)
    return [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= exact_threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def find_connected_components(ids, edges):
    component_ids = {id_: id_ for id_ in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def corpus():
    """Return edge cases, exact duplicates, a large near-duplicate cluster, an edit chain, a shared passage and a very long pair."""
    edit_chain = [generate_prose(2, 120)]
    for step in range(25):
        edit_chain.append(perturb_text(edit_chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO THREE",
        *[generate_prose(0)] * 70,
        *(perturb_text(generate_prose(1, 150), seed % 8, seed) for seed in range(160)),
        *edit_chain,
        *(
            f"{generate_prose(3, 60)} {generate_prose(100 + seed, seed % 14)}"
            for seed in range(60)
        ),
        *(generate_prose(200 + seed) for seed in range(30)),
        generate_prose(4, 30_000),
        perturb_text(generate_prose(4, 30_000), 200, 0),
    ]
    return dict(zip(random.Random(0).sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, hot_frequency", [(4, 0.85, 1000), (5, 0.8, 20)]
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, corpus, width, threshold, hot_frequency
):
    monkeypatch.setattr(shingles, "HOT_FREQUENCY", hot_frequency)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", hot_frequency)
    shingle_sets = {id_: build_shingle_set(text, width) for id_, text in corpus.items()}
    edges = find_similar_pairs(shingle_sets, threshold)
    join = JaccardJoin(documents(spark, corpus), width, threshold)

    component_ids = find_connected_components(shingle_sets, edges)
    expected = sorted(
        (id_, len(shingle_sets[id_]), component_ids[id_]) for id_ in shingle_sets
    )
    assert (
        collect_sorted_tuples(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )

    degrees = Counter(vertex for edge in edges for vertex in edge)
    assert collect_sorted_tuples(join.link_counts()) == sorted(
        (id_, degrees[id_]) for id_ in shingle_sets
    )

    canonical_ids = {
        min(
            other_id
            for other_id in shingle_sets
            if shingle_sets[other_id] == shingle_sets[id_]
        )
        for id_ in shingle_sets
    }
    canonical_edges = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in edges
        if {a, b} <= canonical_ids
    ]
    assert (
        collect_sorted_tuples(join.links(), "left", "right", "overlap")
        == canonical_edges
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 3))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), 4, 0.85)
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplicates_dirty_rows_and_preserves_columns(spark):
    dirty_df = create_dirty_documents(spark, generate_prose(0))
    deduplicated_df = drop_near_duplicates(dirty_df)
    assert deduplicated_df.columns == dirty_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "size") == [
        (1, generate_prose(0), "extra")
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_multi_pass_shuffle_routes_postings_to_correct_buckets(spark):
    rng = np.random.default_rng(0)
    input_postings = Postings(
        rng.integers(-(2**63), 2**63, 3000), rng.integers(2**56, size=3000)
    )
    partitioner = BucketPartitioner(
        lambda postings: postings.keys % 20, buckets=20, fan_out=3
    )
    first_pass = partitioner.send_all(input_postings)
    assert set(first_pass["bucket"].to_pylist()) == {0, 1, 2}

    partitioned = partitioner.deliver(spark.createDataFrame(first_pass)).toArrow()
    for row_index, bucket in enumerate(partitioned["bucket"].to_pylist()):
        assert (unpack(partitioned.slice(row_index, 1)).keys % 20 == bucket).all()
    assert sorted(zip(*unpack(partitioned))) == sorted(zip(*input_postings))
