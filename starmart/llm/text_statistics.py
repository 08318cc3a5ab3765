"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrays import occurrence_counts, lookup_indices, segment_sums
from starmart.llm.corpus import ship_package
from starmart.llm.words import Words, text_slices, window_hashes

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among `SYMBOLS`",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of `REPEAT_WINDOW` words that occurs more than once",
    "n_lines": "lines with a word",
    "n_letters": "letters; every code point beyond ASCII counts as one",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_plain_words": "words that start and end with a letter, but for one closing punctuation mark",
    "n_sentence_ends": "plain words that end in a full stop, question mark or exclamation mark",
    "n_stop_words": "words that are stop words",
    "n_echoes": "words that equal the word before them",
    "n_single_words": "words that occur just once",
}

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with as on be by this are from at "
    "der die das und den von zu mit ist des sich im dem nicht ein eine als auch für auf "
    "de la le et les un une du en est que dans pour qui pas au sur avec "
    "el y los del se las por con no una su para es al"
).split()


def text_statistics(
    spark: SparkSession,
    text_col: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Compute the `STATISTICS` of a text column as a struct. All fields are 0 for null or blank text."""
    stop_hashes = Words([word.encode() for word in stop_words]).hashes()

    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_slices(batch):
                counts = {
                    **_character_counts(texts),
                    **_line_counts(texts),
                    **_word_counts(texts, stop_hashes),
                }
                yield pa.StructArray.from_arrays(
                    [counts[name] for name in STATISTICS], list(STATISTICS)
                )

    ship_package(spark)
    # Marked non-deterministic only to stop the optimiser from re-evaluating the UDF for each field reference.
    return arrow_udf(
        compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    ).asNondeterministic()(text_col)


def _character_counts(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )

    def count_chars(characters: bytes) -> np.ndarray:
        return histograms[:, list(characters)].sum(axis=1)

    n_non_ascii = histograms[:, 0xC0:].sum(axis=1)
    return {
        "word_chars": histograms[:, :0x80].sum(axis=1)
        + n_non_ascii
        - count_chars(string.whitespace.encode()),
        "n_symbols": count_chars(SYMBOLS),
        "n_letters": count_chars(string.ascii_letters.encode()) + n_non_ascii,
        "n_capitals": count_chars(string.ascii_uppercase.encode()),
        "n_digits": count_chars(string.digits.encode()),
    }


def _line_counts(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    non_blank_lines = (
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    )
    n_lines, n_distinct = np.array(
        [(len(lines), len(set(lines))) for lines in non_blank_lines], np.int64
    ).T
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _word_counts(
    texts: Sequence[bytes], stop_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    words = Words(texts)
    hashes = words.hashes()
    text_indices = words.owners

    ngrams = window_hashes(hashes, REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        text_indices[: len(ngrams)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    repeat_starts = valid_starts[
        occurrence_counts(
            ngrams[valid_starts] + text_indices[valid_starts].view(np.uint64)
        )
        > 1
    ]
    in_repeated_ngram = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True

    equals_previous = np.zeros(len(hashes), bool)
    equals_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    last_bytes = words.last_bytes()
    has_trailing_punctuation = (
        _IS_LETTER[words.last_bytes(2)] & _IS_TRAILING_PUNCTUATION[last_bytes]
    )
    is_plain = _IS_LETTER[words.data[words.starts]] & (
        _IS_LETTER[last_bytes] | has_trailing_punctuation
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": segment_sums(in_repeated_ngram, words.bounds),
        "n_plain_words": segment_sums(is_plain, words.bounds),
        "n_sentence_ends": segment_sums(
            is_plain & _IS_SENTENCE_END[last_bytes], words.bounds
        ),
        "n_stop_words": segment_sums(
            lookup_indices(hashes, stop_hashes) >= 0, words.bounds
        ),
        "n_echoes": segment_sums(equals_previous, words.bounds),
        "n_single_words": segment_sums(
            occurrence_counts(hashes + text_indices.view(np.uint64)) == 1, words.bounds
        ),
    }


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_lookup_table(
    string.ascii_letters.encode() + bytes(range(0x80, 0x100))
)
_IS_TRAILING_PUNCTUATION = _byte_lookup_table(b".,;:?!")
_IS_SENTENCE_END = _byte_lookup_table(b".?!")
