"""Tests for HMM forward-backward against path enumeration, and document scores against a Python reference."""

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.hmm import HiddenMarkovModel
from starmart.llm.language_model import (
    NUM_CLASSES,
    END_SYMBOL,
    LanguageModel,
    TrainingConfig,
    expected_counts,
    word_keys,
)
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_prose,
    create_dirty_documents,
    split_words,
)

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0], [2, 1]]
FAST_TRAINING_CONFIG = TrainingConfig(
    states=3, frequent_words=20, iterations=2, window=50
)


@pytest.fixture(scope="module")
def small_model():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(model, symbols):
    return {
        path: model.initial[path[0]]
        * np.prod([model.transitions[transition] for transition in zip(path, path[1:])])
        * np.prod(model.emissions[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths(small_model):
    actual = small_model.log10_likelihoods(
        np.concatenate(SEQUENCES), lengths_to_offsets(list(map(len, SEQUENCES)))
    )
    assert actual == pytest.approx(
        [
            log10(sum(compute_path_probabilities(small_model, sequence).values()))
            for sequence in SEQUENCES
        ]
    )


def test_expected_counts_across_partitions_match_path_enumeration(spark, small_model):
    expected = np.zeros((4 + 3 + 1, 3))
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(small_model, symbols)
        for path, probability in path_probs.items():
            indices = [
                *zip(symbols, path),
                *(
                    (4 + from_state, to_state)
                    for from_state, to_state in zip(path, path[1:])
                ),
                (7, path[0]),
            ]
            np.add.at(
                expected, tuple(zip(*indices)), probability / sum(path_probs.values())
            )
    sequences_df = create_dataframe(
        spark,
        "symbols binary",
        [(np.array(sequence, "<u2").tobytes(),) for sequence in SEQUENCES],
    )
    assert expected_counts(
        sequences_df.repartition(2), small_model, window=10
    ) == pytest.approx(expected)


def test_em_iterations_increase_training_likelihood():
    # Two synthetic languages with disjoint alphabets.
    rng = np.random.default_rng(0)
    frequencies = np.full(6, 1 / 6)
    symbols = np.concatenate(
        [rng.integers(3, size=50) + 3 * (i % 2) for i in range(40)]
    )
    offsets = lengths_to_offsets([50] * 40)
    model = HiddenMarkovModel.near_unigram(frequencies, 3, seed=0)
    mean_log_likelihoods = []
    for _ in range(4):
        mean_log_likelihoods.append(
            model.log10_likelihoods(symbols, offsets).sum() / len(symbols)
        )
        counts = np.zeros((6 + 3 + 1, 3))
        model.add_expected_counts(counts, symbols, offsets)
        model = HiddenMarkovModel.from_counts(counts, frequencies, prior_weight=0.01)
    assert mean_log_likelihoods == sorted(
        mean_log_likelihoods
    ) and mean_log_likelihoods[-1] == pytest.approx(log10(1 / 3), abs=0.02)


def test_scores_match_python_reference(spark):
    texts = [
        "a a\na\ta",
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed) for seed in range(40)),
        generate_prose(99, 20_000),
    ]
    model = LanguageModel(
        documents(spark, texts), col("doc_id") % 4 == 1, FAST_TRAINING_CONFIG
    )
    tokens_by_doc = [[*split_words(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for id_, doc_tokens in enumerate(tokens_by_doc)
        if id_ % 4 != 1
        for token in doc_tokens
    )

    keys = {
        word: int(word_keys([word.encode()])[0][0])
        for doc_tokens in tokens_by_doc
        for word in set(doc_tokens[:-1])
    }
    frequent_symbols = {
        key: END_SYMBOL + 1 + index
        for index, key in enumerate(model.vocabulary.words.tolist())
    }
    symbols = {None: END_SYMBOL} | {
        word: frequent_symbols.get(key, key % NUM_CLASSES) for word, key in keys.items()
    }
    class_sizes = Counter()
    for word, count in counts.items():
        class_sizes[symbols[word]] += count + 1

    rows = model.scores().collect()
    assert len(rows) == len(texts)
    for row in rows:
        doc_tokens, state_probs, score = tokens_by_doc[row.doc_id], model.hmm.initial, 0
        for token in doc_tokens:
            forward = state_probs * model.hmm.emissions[symbols[token]]
            in_class_prob = (
                (counts[token] + 1) / (class_sizes[symbols[token]] + 1)
                if symbols[token] < END_SYMBOL
                else 1
            )
            score = score + log10(forward.sum() * in_class_prob)
            state_probs = forward / forward.sum() @ model.hmm.transitions
        base_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:5] == (
            row.doc_id % 4 == 1,
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_counts_every_held_out_occurrence_of_rare_training_word(spark):
    texts = ["seldom seen", *["seldom " * 500] * 20]
    scores_df = (
        LanguageModel(documents(spark, texts), col("doc_id") > 0, FAST_TRAINING_CONFIG)
        .scores()
        .filter("held_out")
    )
    # The training set has three tokens, all distinct, so each has a smoothed probability of 2 / 7.
    assert (
        collect_sorted_tuples(scores_df, "n_known", "base_score")
        == [(501, pytest.approx(501 * log10(2 / 7)))] * 20
    )


def test_dirty_rows_are_deduplicated(spark):
    scores_df = LanguageModel(
        create_dirty_documents(spark, "a b"), lit(None), FAST_TRAINING_CONFIG
    ).scores()
    assert collect_sorted_tuples(
        scores_df, "doc_id", "held_out", "n_known", "train_tokens"
    ) == [(1, False, 3, 6), (2, False, 3, 6)]


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_empty_training_set_yields_uniform_symbol_distribution(spark, texts):
    scores_df = LanguageModel(
        documents(spark, texts), lit(True), FAST_TRAINING_CONFIG
    ).scores()
    assert collect_sorted_tuples(scores_df, "n_known", "base_score", "score") == [
        (0, 0, pytest.approx(-3 * log10(257)))
    ] * len(texts)
