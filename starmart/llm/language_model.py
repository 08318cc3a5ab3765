"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Each text is tokenized into words, with A-Z lower-cased, plus an end token. States emit symbols: the end token,
one symbol per frequent word, and classes that bucket all other words by their last two bytes. A rare word's
probability is its class probability times its add-one smoothed probability within the class. The model therefore
covers the full training vocabulary while broadcasting only a fixed-size table to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, pmod

from starmart.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lookup_indices,
    concat_ranges,
    segment_sums,
    batch_slices,
    value_counts,
    to_binary,
)
from starmart.llm.corpus import Batches, map_batches, deduplicate_by_id, top_k_rows
from starmart.llm.hmm import HiddenMarkovModel
from starmart.llm.words import Words, document_slices
from starmart.operators.joins import salted_lookup
from starmart.storage.scratch import Scratch

CLASS_BITS = 8
NUM_CLASSES = 1 << CLASS_BITS
END_SYMBOL = NUM_CLASSES

# Minimum number of occurrences for a word to get its own symbol.
MIN_SYMBOL_COUNT = 5

_SYMBOL_DTYPE = "<u2"
_COUNT_BATCH_TOKENS = 1 << 22
_TRAIN_BATCH_TOKENS = 1 << 17
_SCORE_BATCH_TOKENS = 1 << 21


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Every iteration reads all training tokens, split into sequences of at most `window` tokens to bound
    memory usage. Scoring always uses the full text.
    """

    states: int = 12
    frequent_words: int = 30_000
    iterations: int = 6
    window: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.states, self.window) < 1
            or not 0 <= self.frequent_words < (1 << 16) - NUM_CLASSES
        ):
            raise ValueError(
                "states and window must be positive, and all symbols must fit 16 bits"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent `words`, training `counts` per symbol, and the distinct word count per class."""

    words: np.ndarray
    counts: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def distinct_tokens(self) -> int:
        return int(self.class_words.sum() + np.count_nonzero(self.counts[END_SYMBOL:]))


class LanguageModel:
    """A language model trained on documents where `held_out`, an expression over `doc_id` and `text`, is false or null.

    Null or blank text yields only the end token, and long texts are scored without truncation. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored. With no
    training data all symbols are equally likely, and empty input gives no scores. Words are identified by hash.
    """

    def __init__(
        self,
        docs: DataFrame,
        held_out: Column,
        config: TrainingConfig = TrainingConfig(),
    ):
        scratch = Scratch(docs.sparkSession)
        docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        docs = docs.withColumn("held_out", held_out.eqNullSafe(True))
        self._word_counts = scratch.keep(
            _count_words(docs.filter("not held_out").select("text"))
        )
        self.vocabulary = _build_vocabulary(
            self._word_counts, docs.filter("not held_out").count(), config
        )
        self._encoded = scratch.keep(_encode(docs, self.vocabulary))
        self.hmm = _baum_welch(
            self._encoded.filter("not held_out").select("symbols"),
            self.vocabulary,
            config,
        )

    def scores(self) -> DataFrame:
        """Return each document's `held_out`, `n_tokens`, `n_known`, `train_tokens` and two log10 probabilities.

        `n_known` counts tokens seen in training. `score` comes from the HMM and `base_score` from a unigram
        baseline with add-one smoothing.
        """
        train_tokens = self.vocabulary.tokens
        vocab_size = self.vocabulary.distinct_tokens
        rare_words = self._encoded.select(
            "doc_id", "held_out", explode("rare_words").alias("word")
        )
        # Frequent training words have their own symbols, so only held-out texts can skew this join with hot keys.
        matched_words = salted_lookup(
            rare_words,
            self._word_counts,
            "word",
            spread_by="doc_id",
            counted=rare_words.filter("held_out"),
        )
        rare_word_stats = matched_words.groupBy("doc_id").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
        joined = (
            self._score_symbols()
            .join(rare_word_stats, "doc_id", "left")
            .fillna(0, ["rare_known", "rare_log_counts"])
        )
        return joined.selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known + rare_known as n_known",
            f"{train_tokens}L as train_tokens",
            f"log_counts + rare_log_counts - n_tokens * log10({train_tokens + vocab_size + 1}L) as base_score",
            "likelihood + rare_log_counts as score",
        )

    def _score_symbols(self) -> DataFrame:
        """Compute the score terms that do not depend on individual rare-word counts."""
        counts = self.vocabulary.counts
        is_token_symbol = np.arange(len(self.vocabulary.counts)) >= END_SYMBOL
        class_sizes = np.ones(len(counts))
        class_sizes[:NUM_CLASSES] += counts[:NUM_CLASSES] + self.vocabulary.class_words
        tables = (
            self.hmm,
            is_token_symbol & (counts > 0),
            is_token_symbol * np.log10(counts + 1),
            np.log10(class_sizes),
        )
        broadcast_tables = self._encoded.sparkSession.sparkContext.broadcast(tables)

        def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            hmm, is_known, log_counts, log_class_sizes = broadcast_tables.value
            for batch, symbols, offsets in _iter_sequence_batches(
                batches, _SCORE_BATCH_TOKENS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "held_out": batch["held_out"],
                        "n_tokens": np.diff(offsets),
                        "n_known": segment_sums(is_known[symbols], offsets),
                        "log_counts": segment_sums(log_counts[symbols], offsets),
                        "likelihood": hmm.log10_likelihoods(symbols, offsets)
                        - segment_sums(log_class_sizes[symbols], offsets),
                    }
                )

        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, likelihood double"
        return map_batches(
            self._encoded.select("doc_id", "held_out", "symbols"),
            score_partition,
            schema,
        )


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, with its class id in the low bits, and the word offsets of each text."""
    words = Words([text.lower() for text in texts])
    class_ids = words.last_bytes(2) * np.uint8(37) + words.last_bytes()
    return (words.hashes() << CLASS_BITS | class_ids).view(np.int64), words.bounds


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for _, texts in document_slices(batches):
            key_buffer.append(word_keys(texts)[0])
            if sum(map(len, key_buffer)) >= _COUNT_BATCH_TOKENS:
                yield pa.record_batch(
                    [*value_counts(np.concatenate(key_buffer))], ["word", "count"]
                )
                key_buffer = []
        if key_buffer:
            yield pa.record_batch(
                [*value_counts(np.concatenate(key_buffer))], ["word", "count"]
            )

    return (
        map_batches(docs, count_partition_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(
    word_counts: DataFrame, num_docs: int, config: TrainingConfig
) -> Vocabulary:
    eligible_words = word_counts.filter(col("count") >= MIN_SYMBOL_COUNT)
    top_words = top_k_rows(
        eligible_words, col("count"), "word", config.frequent_words
    ).toArrow()
    words = top_words["word"].to_numpy()
    counts = top_words["count"].to_numpy()
    class_tokens, class_words = np.zeros((2, NUM_CLASSES), np.int64)
    class_stats = word_counts.groupBy(pmod("word", lit(NUM_CLASSES))).agg(
        F.sum("count"), count("*")
    )
    for class_id, num_tokens, num_distinct in class_stats.collect():
        class_tokens[class_id], class_words[class_id] = num_tokens, num_distinct
    np.subtract.at(class_tokens, words % NUM_CLASSES, counts)
    np.subtract.at(class_words, words % NUM_CLASSES, 1)
    return Vocabulary(
        words, np.concatenate([class_tokens, [num_docs], counts]), class_words
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as `symbols`, keeping the hashes of words mapped to class symbols in `rare_words`."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(vocabulary.words)

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in document_slices(batches):
            keys, offsets = word_keys(texts)
            vocab_indices = lookup_indices(keys, broadcast_words.value)
            is_rare = vocab_indices < 0
            symbols = np.insert(
                np.where(
                    is_rare, keys % NUM_CLASSES, END_SYMBOL + 1 + vocab_indices
                ).astype(_SYMBOL_DTYPE),
                offsets[1:],
                END_SYMBOL,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": to_binary(symbols, offsets + np.arange(len(offsets))),
                    "rare_words": pa.ListArray.from_arrays(
                        lengths_to_offsets(segment_sums(is_rare, offsets)).astype(
                            np.int32
                        ),
                        keys[is_rare],
                    ),
                }
            )

    return map_batches(
        docs,
        encode_partition,
        "doc_id long, held_out boolean, symbols binary, rare_words array<long>",
    )


def _baum_welch(
    sequences: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> HiddenMarkovModel:
    frequencies = (vocabulary.counts + 1) / (vocabulary.counts + 1).sum()
    model = HiddenMarkovModel.near_unigram(frequencies, config.states, config.seed)
    for _ in range(config.iterations):
        counts = expected_counts(sequences, model, config.window)
        model = HiddenMarkovModel.from_counts(
            counts, frequencies, prior_weight=len(frequencies)
        )
    return model


def expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, window: int
) -> np.ndarray:
    """Run one E-step: compute expected counts over `symbols` in each partition, then sum them in Spark."""
    num_symbols, num_states = model.emissions.shape
    shape = (num_symbols + num_states + 1, num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(model)

    def compute_partition_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, order="F")
        for _, symbols, offsets in _iter_sequence_batches(batches, _SCORE_BATCH_TOKENS):
            window_counts = -(-np.diff(offsets) // window)
            window_offsets = np.append(
                np.repeat(offsets[:-1], window_counts)
                + window * concat_ranges(0, window_counts),
                len(symbols),
            )
            for batch_slice in batch_slices(
                np.diff(window_offsets), _TRAIN_BATCH_TOKENS
            ):
                batch_offsets = window_offsets[batch_slice.start : batch_slice.stop + 1]
                broadcast_model.value.add_expected_counts(
                    counts,
                    symbols[batch_offsets[0] : batch_offsets[-1]],
                    batch_offsets - batch_offsets[0],
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T.astype(np.float32)],
            ["row", *state_cols],
        )

    partial_counts = map_batches(
        sequences,
        compute_partition_counts,
        ", ".join(["row long", *(f"{name} float" for name in state_cols)]),
    )
    summed = partial_counts.groupBy("row").sum(*state_cols).toArrow()
    broadcast_model.unpersist()
    totals = np.zeros(shape)
    totals[summed["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in summed.columns[1:]]
    )
    return totals


def _iter_sequence_batches(
    batches: Batches, tokens_per_batch: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in batch_slices(
            np.diff(from_binary(batch["symbols"], _SYMBOL_DTYPE)[1]), tokens_per_batch
        ):
            yield batch[row_slice], *from_binary(
                batch[row_slice]["symbols"], _SYMBOL_DTYPE
            )
