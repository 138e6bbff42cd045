"""Vectorised word tokenisation and hashing for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from telegrid.llm.batches import (
    flat_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_POWERS_PER_ROW = 1024


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]``, in constant time per span using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(values)) * values, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_INVERSE_BASE, len(prefix_sums))[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    def geometric_sequence(ratio: int, size: int) -> np.ndarray:
        return np.cumulative_prod(
            np.full(size - 1, ratio, np.uint64), include_initial=True
        )

    row_factors = geometric_sequence(
        pow(base, _POWERS_PER_ROW, 2**64), count // _POWERS_PER_ROW + 1
    )
    return np.outer(row_factors, geometric_sequence(base, _POWERS_PER_ROW)).ravel()[
        :count
    ]


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte spans from ``starts`` to ``ends`` in the ``data`` buffer."""

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise non-null texts. The words of text ``i`` range from ``offsets[i]`` to ``offsets[i + 1]``."""
        data, text_offsets = flat_bytes(pc.ascii_lower(texts))
        in_word = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        return cls._runs_of(data, text_offsets, in_word)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Like ``of``, but split only on ASCII whitespace, preserving case and punctuation."""
        data, text_offsets = flat_bytes(texts)
        return cls._runs_of(data, text_offsets, ~is_white_space(data))

    @classmethod
    def _runs_of(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def spelled(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return rolling_hashes(self.data, self.starts, self.ends)


def windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-list offsets of all sliding windows of ``width`` values within each list.

    A non-empty list shorter than ``width`` produces a single window.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = concat_ranges(offsets[:-1], counts)
    window_offsets = sizes_to_offsets(counts)
    return (
        starts,
        starts + np.minimum(sizes, width)[parent_indices(window_offsets)],
        window_offsets,
    )
