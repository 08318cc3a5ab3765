"""Tests for text statistics against a Python reference, and the label model against known accuracies and held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmart.llm.corpus import read_table
from starmart.llm.label_model import fit_label_model
from starmart.llm.quality import assess_quality, drop_low_quality
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_dirty_documents,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "#", "\n"], k=size))
        for size in range(120)
    ]
    one_fifth_repeated = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c",
        "d e a b c d e",
        one_fifth_repeated,
        generate_prose(0, 200_000),
    ]
    actual = collect_sorted_tuples(
        assess_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (id_, *compute_reference_counts(text)) for id_, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_labels_and_beats_unanimous_vote(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.8])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.7, 0.85])
    is_good = rng.random(30_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    votes_df = spark.createDataFrame(
        pa.table([*votes.T.astype("int32"), is_good], [*"abcde", "good"])
    )

    model = fit_label_model(votes_df.drop("good"))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    n_correct = votes_df.filter(
        (model.posterior([col(name) for name in "abcde"]) >= 0.5) == col("good")
    ).count()
    assert (
        n_correct / len(is_good)
        > 0.92
        > 0.75
        > np.mean((votes >= 0).all(axis=1) == is_good)
    )


def test_tolerates_one_failed_rule_but_rejects_spam(spark):
    clean_texts = [generate_prose(seed) for seed in range(100)]
    # Synthetic spam with a high symbol-to-word ratio.
    spam_texts = [text.replace(" ", "### ") for text in clean_texts[:10]]
    duplicate_line_text = "\n".join(
        line for seed in range(5) for line in (generate_prose(seed, 40), "Chorus.")
    )
    assessments = (
        assess_quality(
            documents(spark, [duplicate_line_text, *clean_texts, *spam_texts])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert assessments[0].failed_rules == ["distinct_lines"]
    assert [row.kept for row in assessments] == [True] * 101 + [False] * 10


def test_keeps_short_text_containing_numbers(spark):
    # The phone numbers are fictional.
    texts = [
        "Call the shop on +1 (555) 555-0100 or 555-0199 and ask.",
        *(generate_prose(seed) for seed in range(300)),
    ]
    assert drop_low_quality(documents(spark, texts)).count() == 301


@pytest.mark.parametrize("filler, kept", [(" ", 50), ("$$$ ", 0)])
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, filler, kept):
    texts = [
        generate_prose(seed, 12 + 9 * seed).replace(" ", filler) for seed in range(50)
    ]
    assert drop_low_quality(documents(spark, texts)).count() == kept


def test_predictions_match_held_out_labels(spark, larger_folder):
    docs_df = read_table(spark, larger_folder, "documents")
    assessments_df = assess_quality(docs_df)
    labels_df = read_table(spark, larger_folder, "labels")
    labelled_df = (
        assessments_df.filter("not base_failed")
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
    assert collect_sorted_tuples(
        drop_low_quality(docs_df), "doc_id"
    ) == collect_sorted_tuples(assessments_df.filter("kept"), "doc_id")


def test_assesses_every_dirty_row_and_preserves_columns(spark):
    dirty_df = create_dirty_documents(spark, generate_prose(0))
    assert assess_quality(dirty_df).count() == 7
    assert collect_sorted_tuples(drop_low_quality(dirty_df)) == collect_sorted_tuples(
        dirty_df.filter("length(text) > 1")
    )


def test_empty_input_returns_no_assessments(spark):
    assert (
        assess_quality(documents(spark, [])).count()
        == drop_low_quality(documents(spark, [])).count()
        == 0
    )
