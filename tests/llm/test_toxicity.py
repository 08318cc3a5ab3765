"""Tests that the factorization machine learns feature interactions and is accurate on held-out documents."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from starmart.llm.corpus import read_table
from starmart.llm.factorization import FactorizationMachine, AdaGradConfig
from starmart.llm.queries import toxicity_scores
from starmart.llm.toxicity import drop_toxic, fit_toxicity, hash_terms, score_toxicity
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_dirty_documents,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_probabilities_match_naive_pairwise_formula():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    features = rng.random((20, 6)) < 0.5
    for row, actual in zip(features, model.probabilities(features)):
        interactions = sum(
            left @ right for left, right in combinations(model.factors[row], 2)
        )
        assert actual == pytest.approx(
            1 / (1 + np.exp(-0.3 - model.weights[row].sum() - interactions))
        )


def test_hash_terms_ignores_case_and_punctuation():
    raw_hashes, normalized_hashes = (
        hash_terms([text.encode()])[1].tolist()
        for text in ("“ÉCRASEUR”, you... x!", "écraseur you x")
    )
    assert raw_hashes == normalized_hashes


def test_learns_interaction_between_insult_and_target_group(spark):
    # Each synthetic word is equally common in toxic and clean texts, so linear weights alone cannot separate them.
    rng = random.Random(0)
    samples = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    texts = [
        f"{generate_prose(seed, 6)} {['grub', 'weed'][insult]} {['zorbs', 'quuls'][group]}"
        for seed, (insult, group) in enumerate(samples)
    ]
    docs_df = documents(spark, texts)
    labels_df = create_dataframe(
        spark,
        LABELS_SCHEMA,
        [(id_, int(insult == group)) for id_, (insult, group) in enumerate(samples)],
    )

    def compute_held_out_accuracy(config):
        model = fit_toxicity(docs_df, labels_df.filter("doc_id < 1000"), fitting=config)
        scored_df = score_toxicity(docs_df, model).join(
            labels_df.filter("doc_id >= 1000"), "doc_id"
        )
        return scored_df.selectExpr("avg(int(int(score >= 0.5) = toxic))").first()[0]

    assert compute_held_out_accuracy(AdaGradConfig()) > 0.97
    assert compute_held_out_accuracy(replace(AdaGradConfig(), rank=0)) < 0.7


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, larger_folder):
    scored_df = toxicity_scores(spark, larger_folder).join(
        read_table(spark, larger_folder, "labels"), "doc_id"
    )
    recall, false_positive_rate = (
        scored_df.filter("held_out")
        .selectExpr(
            "avg(predicted) filter (where toxic = 1)",
            "avg(predicted) filter (where toxic = 0)",
        )
        .first()
    )
    assert recall >= 0.7 and false_positive_rate <= 0.03


def test_edge_cases_and_dirty_rows_are_scored_independently_on_full_text(spark):
    texts = [
        generate_prose(seed, 20) + " grub" * (seed % 4 == 0) for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df.union(docs_df).selectExpr("*", "0 as toxic"),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )

    edge_cases_df = documents(spark, [*EDGE_CASE_TEXTS, "ka " * 400_000 + "grub"])
    scores = [
        score
        for _, score in collect_sorted_tuples(score_toxicity(edge_cases_df, model))
    ]
    assert (
        scores[0] == scores[1]
        and all(0 < score < 0.3 for score in scores[:-1])
        and scores[-1] > 0.9
    )
    assert collect_sorted_tuples(
        drop_toxic(create_dirty_documents(spark, "kind"), model)
    ) == collect_sorted_tuples(create_dirty_documents(spark, "kind"))
    assert collect_sorted_tuples(
        drop_toxic(create_dirty_documents(spark, "a grub"), model), "doc_id", "text"
    ) == [(2, None), (2, "!")]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, ["anything"])
    model = fit_toxicity(docs_df, create_dataframe(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(score_toxicity(docs_df, model)) == [
        (0, pytest.approx(0.1))
    ]
