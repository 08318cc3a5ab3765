"""Quality filtering that combines rule votes with a label model, so one failed rule need not reject a document."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, try_divide, when

from starmart.llm.corpus import filter_rows
from starmart.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from starmart.llm.text_statistics import text_statistics
from starmart.storage.scratch import Scratch

# Texts with fewer words or a higher percentage of repeated words are rejected regardless of the votes.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes on the ratio of two text statistics.

    `good` and `bad` are inclusive thresholds, and their order determines whether higher or lower is better.
    The rule abstains between them, or when the denominator is below `min_denominator` and the ratio is unreliable.
    """

    name: str
    numerator: str
    denominator: str
    good: float
    bad: float
    min_denominator: int = 1

    def vote(self, statistics: Column) -> Column:
        has_enough_data = statistics[self.denominator] >= self.min_denominator
        ratio = when(
            has_enough_data,
            try_divide(statistics[self.numerator], statistics[self.denominator]),
        )
        direction = 1 if self.good > self.bad else -1
        return (
            when(direction * ratio >= direction * self.good, GOOD)
            .when(direction * ratio <= direction * self.bad, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("few_symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    Rule(
        "mostly_letters",
        "n_letters",
        "word_chars",
        good=0.92,
        bad=0.75,
        min_denominator=150,
    ),
    Rule(
        "few_capitals", "n_capitals", "n_letters", good=0.1, bad=0.4, min_denominator=50
    ),
    Rule(
        "few_digits", "n_digits", "word_chars", good=0.05, bad=0.3, min_denominator=150
    ),
    Rule(
        "plain_words",
        "n_plain_words",
        "n_words",
        good=0.85,
        bad=0.7,
        min_denominator=20,
    ),
    Rule("short_words", "word_chars", "n_words", good=6.5, bad=7.5, min_denominator=20),
    Rule(
        "has_stop_words",
        "n_stop_words",
        "n_words",
        good=0.12,
        bad=0.05,
        min_denominator=50,
    ),
    Rule(
        "has_sentences",
        "n_sentence_ends",
        "n_words",
        good=0.03,
        bad=0.01,
        min_denominator=30,
    ),
    Rule(
        "distinct_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.3, min_denominator=4
    ),
    Rule("distinct_passages", "n_repeat_words", "n_words", good=0.05, bad=0.2),
    Rule("few_echoes", "n_echoes", "n_words", good=0.05, bad=0.3),
    Rule("varied_words", "n_single_words", "n_words", good=0.2, bad=0.02),
)


def fails_base_checks(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of rule votes."""
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )


def fit_quality_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on every `text`."""
    return _fit(
        docs.select(text_statistics(docs.sparkSession).alias("statistics")), rules
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, posterior `quality`, `failed_rules` and `kept` flag.

    Null or blank texts have all-zero counts and fail the base checks. Long texts are not truncated. The
    threshold is inclusive. Every row is scored and used to fit the model, including duplicates and rows with
    a null id. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    statistics = col("statistics")
    doc_stats = Scratch(spark).keep(
        docs.select("doc_id", text_statistics(spark).alias("statistics"))
    )
    votes = [rule.vote(statistics) for rule in rules]
    failed_rules = array_compact(
        array(*[when(vote == BAD, rule.name) for rule, vote in zip(rules, votes)])
    )
    scored = doc_stats.select(
        "doc_id",
        "statistics.*",
        fails_base_checks(statistics).alias("base_failed"),
        _fit(doc_stats, rules).posterior(votes).alias("quality"),
        failed_rules.alias("failed_rules"),
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns. Texts are read twice and never shuffled."""
    model = fit_quality_model(docs, rules)

    def passes_checks(statistics: Column) -> Column:
        return ~fails_base_checks(statistics) & (
            model.posterior([rule.vote(statistics) for rule in rules]) >= threshold
        )

    return filter_rows(docs, text_statistics(docs.sparkSession), passes_checks)


def _fit(doc_stats: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    return fit_label_model(
        doc_stats.select([rule.vote(col("statistics")).cast("byte") for rule in rules])
    )
