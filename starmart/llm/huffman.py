"""Length-limited canonical Huffman coding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# A codeword must fit in a byte-aligned 32-bit read, regardless of its starting bit offset.
MAX_CODE_LENGTH = 25
_LANES = 4096


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` bits. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used) > 1 << max_length:
        raise ValueError(
            f"{len(used)} ids cannot have codes of 1 to {min(max_length, MAX_CODE_LENGTH)} bits"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_length):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used) - 2, len(used))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codewords ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        self._order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spans = 1 << self._longest - lengths[self._order].astype(np.int64)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty id sequences, most significant bit first, padding each sequence to a byte boundary.

        Return the encoded bytes and the bit offset of each id, followed by the end offset.
        """
        widths = self.lengths[ids]
        widths[offsets[1:] - 1] += (
            -np.add.reduceat(widths, offsets[:-1], dtype=np.uint8) & 7
        )
        bit_offsets = lengths_to_offsets(widths)
        # Codewords never overlap, so summing those that start in the same 32-bit word is equivalent to a bitwise OR.
        group_starts = run_offsets(bit_offsets[:-1] >> 5)[:-1]
        packed_codes = np.add.reduceat(
            self._left_aligned[ids] >> (bit_offsets[:-1] & 31).view(np.uint64),
            group_starts,
        )
        words = np.zeros(bit_offsets[-1] // 32 + 2, np.uint32)
        word_indices = bit_offsets[group_starts] >> 5
        words[word_indices] = packed_codes >> 32
        words[word_indices + 1] |= packed_codes.astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8], bit_offsets

    def decode(
        self, data: bytes, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of `counts` ids starting at the bit offsets in `checkpoints`, vectorized across blocks."""
        padded = np.frombuffer(
            data + bytes(4 + int(counts.max(initial=0)) * self._longest // 8 + 1),
            np.uint8,
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        decoded = [np.empty(0, np.uint32)]
        for start in range(0, len(counts), _LANES):
            bit_offsets = checkpoints[start : start + _LANES].astype(np.int64)
            sizes = counts[start : start + _LANES]
            step_entries = np.empty((sizes.max(), len(sizes)), np.uint32)
            for entries in step_entries:
                lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(
                    np.uint32
                )
                entries[:] = self._table[lookahead >> 32 - self._longest]
                bit_offsets += entries & 31
            decoded.append(
                step_entries.T.ravel()[
                    concat_ranges(np.arange(len(sizes)) * len(step_entries), sizes)
                ]
                >> 5
            )
        return np.concatenate(decoded)

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        """Each id's codeword, left-aligned in a 64-bit integer."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._order] = (
            lengths_to_offsets(self._spans)[:-1].astype(np.uint64) << 64 - self._longest
        )
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by the lookahead bits. Each entry is `id << 5 | code_length`."""
        return np.repeat(
            (self._order << 5 | self.lengths[self._order]).astype(np.uint32),
            self._spans,
        )
