"""Vectorised word splitting and hashing for batches of text, without allocating a Python object per word.

Words are delimited by ASCII whitespace. Texts are processed as UTF-8 bytes, so `lower`, `split` and
`strip` only recognise A-Z and ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    mix64,
    batch_slices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays take about 20 times the size of the input, so tasks process text in slices of this size.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a text column into size-bounded (row slice, texts) pairs. Null is treated as empty text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in batch_slices(sizes + _BYTES_PER_ROW, max_bytes):
        yield row_slice, [
            text or b""
            for text in column[row_slice].cast(pa.large_binary()).to_pylist()
        ]
    release_memory()


def document_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Apply `text_slices` to each batch's `text` column, yielding the sliced batch and its texts."""
    for batch in batches:
        for row_slice, texts in text_slices(batch["text"], max_bytes):
            yield batch[row_slice], texts


class Words:
    """Ordered index of the words in a batch of texts. Text i spans word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def last_bytes(self, n: int = 1) -> np.ndarray:
        """Return each word's `n`-th byte from the end (1 is the last), or 0 if the word is too short."""
        return self.data[self.starts + self.lengths - n] * (self.lengths >= n)

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than `prefix_bytes`, which must be at most 8."""
        word_indices = np.flatnonzero(self.lengths > prefix_bytes)
        return word_indices, self._read(self.starts[word_indices], prefix_bytes)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        lengths = self.lengths
        hashes = self._read(self.starts, lengths) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = mix64(
            self._read(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            + offsets.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def _read(self, offsets: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)])


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words, indexed by the position of its first word."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        windows *= _GOLDEN_RATIO
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)
