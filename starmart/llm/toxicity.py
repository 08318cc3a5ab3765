"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, so the model can learn that two terms are toxic only
in combination, such as a slur and the name of a group. Terms are lowercased words with punctuation
removed, plus short byte prefixes that approximate stems. A term that is repeated frequently within a
text also produces a second feature.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmart.llm.arrays import from_binary, lookup_indices, value_counts, to_binary
from starmart.llm.corpus import (
    Batches,
    filter_rows,
    map_batches,
    deduplicate_by_id,
    ship_package,
    top_k_rows,
)
from starmart.llm.factorization import FactorizationMachine, AdaGradConfig
from starmart.llm.words import Words, document_slices, text_slices
from starmart.storage.scratch import Scratch

TERM_BITS = 40
STEM_BYTES = (3, 4, 5, 6)

# A repeated term gets a second feature if it occurs at least once per this many words of the text.
REPEATED_TERM_WORDS = 150

# Minimum G statistic (p < 0.01) for a term to count as discriminative between toxic and non-toxic texts.
MIN_ASSOCIATION = 6.63

_TERM_MASK = (1 << TERM_BITS) - 1
_PUNCTUATION_TO_BLANKS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Matches UTF-8 encoded general punctuation and Latin-1 symbols.
_WIDE_PUNCTUATION = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\x80-\xbf]")


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed `terms` and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return the toxicity probability of each full text. Null is treated as empty text."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for _, texts in text_slices(batch):
                    yield pa.array(
                        self.machine.probabilities(
                            _term_presence_matrix(texts, self.terms)
                        )
                    )

        ship_package(spark)
        # Marked non-deterministic only to stop the optimiser from re-evaluating the UDF for each reference.
        return arrow_udf(score_batches, "double").asNondeterministic()(text_col)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_discriminative_terms: int = 1024,
    max_common_terms: int = 512,
    fitting: AdaGradConfig = AdaGradConfig(),
) -> ToxicityModel:
    """Train a toxicity model on the documents (`doc_id`, `text`) that have a label (`doc_id`, `toxic`).

    Up to `max_examples` documents are sampled by id hash. The features are the terms most strongly
    associated with toxicity, plus the most common terms, which may matter only in pairwise interactions.

    Null ids and labels are ignored. A duplicate id is toxic if any of its labels is, and keeps its
    lexicographically greatest text. With no training examples, every text scores 0.1.
    """
    spark = docs.sparkSession
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with Scratch(spark) as scratch:
        sample_priority = 1 / (shiftrightunsigned(xxhash64("doc_id"), 11) + 1)
        sampled_labels = scratch.keep(
            top_k_rows(
                scratch.keep(matched_labels), sample_priority, "doc_id", max_examples
            )
        )
        examples = deduplicate_by_id(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        n_toxic, n_total = sampled_labels.agg(count_if("toxic"), count("*")).first()
        counts = scratch.keep(_term_counts(examples, n_toxic, n_total - n_toxic))
        discriminative = counts.filter(col("association") >= MIN_ASSOCIATION).orderBy(
            desc("association"), "term"
        )
        common = counts.orderBy(desc("texts"), "term")
        selected = (
            discriminative.limit(max_discriminative_terms)
            .union(common.limit(max_common_terms))
            .toArrow()
        )
        terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
        packed_features, targets = _build_design_matrix(examples, terms)
    # Regularise a term's weight more heavily the weaker its individual association with toxicity.
    penalties = 100 / np.clip(selected["association"].to_numpy()[first_indices], 2, 100)
    return ToxicityModel(
        terms, FactorizationMachine.fit(packed_features, targets, penalties, fitting)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and toxicity `score`, which depends only on its full `text`.

    Null or empty text gets the score of a text with no terms. Duplicate rows and rows with a null id are
    scored normally. Other columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns. Requires no shuffle."""
    return filter_rows(
        docs, model.score(docs.sparkSession), lambda score: score < threshold
    )


def hash_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms of each text as parallel arrays of text indices and term hashes."""
    words = Words([_normalise_text(text) for text in texts])
    key_prefixes = words.owners << TERM_BITS
    term_groups = [(slice(None), words.hashes()), *map(words.stems, STEM_BYTES)]
    keys, counts = value_counts(
        np.concatenate(
            [
                key_prefixes[idx] | (hashes >> 64 - TERM_BITS).view(np.int64)
                for idx, hashes in term_groups
            ]
        )
    )
    repeated = np.flatnonzero(counts > 1)
    frequent = repeated[
        counts[repeated] * REPEATED_TERM_WORDS
        >= words.counts[keys[repeated] >> TERM_BITS]
    ]
    keys = np.concatenate([keys, keys[frequent] ^ _TERM_MASK])
    return keys >> TERM_BITS, keys & _TERM_MASK


def _normalise_text(text: bytes) -> bytes:
    if not text.isascii():
        text = _WIDE_PUNCTUATION.sub(
            b" ", text.decode(errors="replace").lower().encode()
        )
    return text.lower().translate(_PUNCTUATION_TO_BLANKS)


def _term_presence_matrix(texts: Sequence[bytes], terms: np.ndarray) -> np.ndarray:
    text_indices, hashes = hash_terms(texts)
    term_indices = lookup_indices(hashes, terms)
    is_present = np.zeros((len(texts), len(terms)), bool)
    is_present[text_indices[term_indices >= 0], term_indices[term_indices >= 0]] = True
    return is_present


def _term_counts(examples: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Compute the document frequency (`texts`) and toxicity `association` of each `term` found in multiple texts."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches, 2 << 20):
            text_indices, hashes = hash_terms(texts)
            keys, doc_counts = value_counts(
                hashes << 1 | rows["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            )
            yield pa.record_batch(
                {
                    "term": keys >> 1,
                    "texts": doc_counts,
                    "toxic": doc_counts * (keys & 1),
                }
            )

    partial_counts = map_batches(
        examples.select("text", "toxic"),
        count_terms,
        "term long, texts long, toxic long",
    )
    counts = (
        partial_counts.groupBy("term")
        .sum("texts", "toxic")
        .toDF("term", "texts", "toxic")
        .filter("texts > 1")
    )

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    toxic_freq = col("toxic")
    clean_freq = col("texts") - col("toxic")
    alt_loglik = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        clean_freq, n_clean
    )
    null_loglik = log_likelihood(col("texts"), n_toxic + n_clean)
    association = when(
        toxic_freq * n_clean > clean_freq * n_toxic, 2 * (alt_loglik - null_loglik)
    )
    return counts.select(
        "term", "texts", association.otherwise(0.0).alias("association")
    )


def _build_design_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the bit-packed term presence matrix and its labels, ordered by `doc_id`."""

    def pack_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches):
            bits = np.packbits(_term_presence_matrix(texts, terms), axis=1)
            packed = to_binary(bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1])
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "toxic": rows["toxic"], "bits": packed}
            )

    examples = examples.select(col("doc_id").cast("long"), "toxic", "text")
    sample = (
        map_batches(examples, pack_features, "doc_id long, toxic boolean, bits binary")
        .toArrow()
        .sort_by("doc_id")
    )
    bits, _ = from_binary(sample["bits"].combine_chunks(), "u1")
    return bits.reshape(len(sample), -(-len(terms) // 8)), sample[
        "toxic"
    ].to_numpy().astype(float)
