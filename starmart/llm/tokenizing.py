"""Encode text with a pretrained tokenizer, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lookup_indices,
    to_binary,
)

# The dtype of token ids stored in binary columns.
TOKEN_DTYPE = "<u4"

# The encoder's input batch size and the size limit of its word cache.
ENCODE_BATCH_BYTES = 4 << 20
MAX_CACHE_BYTES = 48 << 20
_WORD_BATCH_SIZE = 4096

# Characters whose normalisation is context-independent: the space and Latin and Cyrillic letters.
_PLAIN_CHARACTERS = [
    " ",
    *filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x250), *range(0x400, 0x460)])
    ),
]
_PROBE_TEXT = "It's 12.5%,  we'll  say: é ü.\n\nDon't\tSTOP x1 (a-b) \n camelCase,\nÉté. end ".encode()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast an encoder for a tokenizer file. Each worker reuses its encoder across tasks."""
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)` that runs several times faster.

    Texts are split into words at positions where byte-level and word-level tokenizers always end a token.
    Most words are cache hits. Misses go to the tokenizer library, and those made of plain letters are passed
    directly to its model. If splitting changes the token ids of a probe text, the encoder falls back to
    tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = MAX_CACHE_BYTES):
        self._definition = tokenizer_json
        self._room = memory_bytes
        self._words: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    @cached_property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets delimiting each text."""
        ids, offsets = (
            self._encode_by_word(texts)
            if self._respects_cuts
            else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _respects_cuts(self) -> bool:
        probe = b" x ".join([_PROBE_TEXT, *self._special_tokens, b""])
        return np.array_equal(
            self._encode_whole([probe])[0], self._encode_by_word([probe])[0]
        )

    @cached_property
    def _special_tokens(self) -> list[bytes]:
        return [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table mapping a leading space and each plain letter to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for character in _PLAIN_CHARACTERS if pre_tokenizer else ():
            word = f"{character}a"
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(word) if normalizer else word
            )
            if len(pre_tokens) == 1:
                char_map[ord(character)] = pre_tokens[0][0].removesuffix("a")
        return char_map

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries in `data`, excluding the two padding bytes at each end."""
        prev2 = data[:-3]
        prev = data[1:-2]
        current = data[2:-1]
        next_byte = data[3:]
        # A space starts a word unless it may be inside a whitespace run. Lead bytes C3 to E0 cover U+00C0 to U+0FFF.
        is_boundary = (current == 0x20) & (
            _is_visible(prev)
            | _is_visible(next_byte)
            | _in_range(next_byte, 0xC3, 0xE0)
        )
        is_boundary |= _is_visible(prev2) & (prev == 0x0A) & _is_letter(current)
        # U+00C0 to U+00FF are all letters except the multiplication and division signs.
        follows_letter = _is_letter(prev) | ((prev2 == 0xC3) & (prev | 0x20 != 0xB7))
        for delimiter in set(b"\n!,.:;?)#$%&*").difference(*self._special_tokens):
            is_boundary |= follows_letter & (current == delimiter)
        return is_boundary

    def _encode_whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            [self._tokenize(text.decode(errors="replace")) for text in texts]
        )

    def _encode_by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join([b"\0\0", *texts, b"\0\0"]), np.uint8)
        is_boundary = self._cuts(data)
        # Discard splits next to a text boundary, where the rules read bytes from the adjacent text.
        is_boundary[np.clip(text_offsets[:, None] + [-1, 1], 0, text_offsets[-1])] = (
            False
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(data[2:-2], word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        word_indices = lookup_indices(pa.chunked_array(self._words, pa.binary()), words)
        cached_ids = pa.chunked_array(self._ids, pa.binary()).filter(word_indices >= 0)
        is_new = np.ones(len(words), bool)
        is_new[word_indices[word_indices >= 0]] = False
        new_words = words.filter(is_new)
        new_ids = [pa.array([], pa.binary())]
        for start in range(0, len(new_words), _WORD_BATCH_SIZE):
            new_ids.append(
                self._tokenize_each(
                    new_words.slice(start, _WORD_BATCH_SIZE).to_pylist()
                )
            )
        if len(new_words) and self._room > 0:
            self._words.append(new_words)
            self._ids.append(pa.concat_arrays(new_ids))
            self._room -= new_words.nbytes + self._ids[-1].nbytes
        order = np.argsort(
            np.concatenate([word_indices[word_indices >= 0], np.flatnonzero(is_new)])
        )
        return pa.concat_arrays([*cached_ids.chunks, *new_ids]).take(order)

    def _tokenize_each(self, words: list[bytes]) -> pa.Array:
        char_map = self._spelling
        model_tokenize = self._tokenizer.model.tokenize
        letters = "".join(map(chr, char_map)).strip()
        is_plain = re.compile(
            f" ?[{letters}]+" if ord(" ") in char_map else "(?!)"
        ).fullmatch
        return to_binary(
            *_flatten_ids(
                [
                    (
                        [token.id for token in model_tokenize(word.translate(char_map))]
                        if is_plain(word)
                        else self._tokenize(word)
                    )
                    for word in (word.decode(errors="replace") for word in words)
                ]
            )
        )

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
        list(map(len, ids))
    )


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - low <= high - low


def _is_visible(data: np.ndarray) -> np.ndarray:
    return _in_range(data, ord("!"), ord("~"))


def _is_letter(data: np.ndarray) -> np.ndarray:
    return _in_range(data | 0x20, ord("a"), ord("z"))
