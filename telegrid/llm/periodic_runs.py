"""Detect periodic runs of words (tandem repeats) using seed-and-extend along diagonals.

A run of period ``q`` matches itself at lag ``q`` on all but ``q`` of its words. That overlap has a guaranteed minimum
length ``k``, so the run starts with a k-gram that recurs ``q`` words later. Such a pair of occurrences is a seed.
Each seed is extended to the first mismatch, and the end of the match is tracked per lag to skip later seeds in the
same span.

Lags are searched in bands. Each band uses the longest k-grams its runs guarantee and covers lags up to that ``k``.
A k-gram then contains a full period and cannot recur sooner, so only consecutive occurrences need pairing, and their
lag is the smallest period. The cost is ``O(n log n)`` even for a single word repeated a million times. K-grams are
dictionary-encoded rather than hashed, so the result is exact. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from telegrid.llm.batches import (
    map_texts,
    sizes_to_offsets,
    parent_indices,
    to_lists,
    to_structs,
)
from telegrid.llm.columns import null_to_empty, with_fields
from telegrid.llm.words import Words

_RESULT_SCHEMA = (
    "n_words bigint, n_dropped bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,"
    " collapsed string"
)
_INITIAL_STRIDE = 64


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length in ``words`` and minimum ``repeats`` of the smallest period for a span to count as a run."""

    words: int = 6
    repeats: int = 4

    def __post_init__(self) -> None:
        if self.repeats < 3:
            raise ValueError("A run must hold its period at least three times.")

    def overlap(self, lag: int) -> int:
        """Return the minimum self-overlap, in words, of a run with period ``lag``."""
        return max(self.words, self.repeats * lag) - lag

    def seed_words(self, min_lag: int) -> int:
        """Return the overlap guaranteed for all runs with a period of at least ``min_lag``."""
        return min(map(self.overlap, range(min_lag, max(min_lag, self.words) + 1)))


def find_runs(documents: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Add the ``runs`` of each ``text``, and the ``collapsed`` text in which every run keeps only its first period.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and has a ``start``, ``length`` and
    smallest ``period``, all measured in words. Runs may overlap or nest, and are sorted by start, then period.
    ``collapsed`` joins the retained words with single spaces. ``n_words`` is the total word count and ``n_dropped``
    is the number removed.

    Existing columns with these names are replaced. Rows are independent; null or blank text has no words or runs.
    """
    summary = map_texts(
        partial(_summarize_runs, rule), null_to_empty("text"), _RESULT_SCHEMA
    )
    return with_fields(documents, summary, "n_words", "n_dropped", "runs", "collapsed")


class _Index(NamedTuple):
    """K-grams repeated within a document: sorted positions (``places``) and ids (``names``) shared by equal k-grams."""

    places: np.ndarray
    names: np.ndarray
    k: int

    @classmethod
    def of_repeats(cls, positions: np.ndarray, ids: np.ndarray, k: int) -> "_Index":
        is_repeated = np.bincount(ids)[ids] > 1
        return cls(positions[is_repeated], ids[is_repeated], k)

    def lengthened(self, k: int) -> "_Index":
        """Extend the index to length ``k`` by prefix doubling. A k-gram can repeat only if all its substrings do."""
        index = self
        while index.k < k:
            positions = index.places
            ids = index.names
            shift = min(index.k, k - index.k)
            candidates = np.flatnonzero(positions[shift:] - positions[:-shift] == shift)
            index = self.of_repeats(
                positions[candidates],
                _factorize_pairs(ids[candidates], ids[candidates + shift]),
                index.k + shift,
            )
        return index

    def seeds(self, min_lag: int) -> Iterator[tuple[int, int]]:
        """Return sorted (position, lag) pairs for k-grams that next occur ``min_lag`` to ``k`` words later."""
        order = np.argsort(self.names, kind="stable")
        lags = np.zeros(len(order), np.int64)
        lags[order[:-1]] = np.where(
            np.diff(self.names[order]) == 0, np.diff(self.places[order]), 0
        )
        in_band = (lags >= min_lag) & (lags <= self.k)
        return zip(self.places[in_band].tolist(), lags[in_band].tolist(), strict=True)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs as dense integer ids, with equal pairs sharing an id."""
    return pc.dictionary_encode(
        pa.array(left.astype(np.int64) << 32 | right)
    ).indices.to_numpy()


def _find_runs(
    symbols: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, period and length of every run. Symbols must not be shared across documents."""
    index = _Index.of_repeats(np.arange(len(symbols)), symbols, 1)
    min_lag = 1
    while len(index.places):
        index = index.lengthened(rule.seed_words(min_lag))
        match_ends = {}
        for position, lag in index.seeds(min_lag):
            # The first seed of a span is always at its start, so no left extension is needed.
            if position >= match_ends.get(lag, 0):
                match_ends[lag] = _find_first_mismatch(symbols, position + index.k, lag)
                if match_ends[lag] - position >= rule.overlap(lag):
                    yield position, lag, match_ends[lag] + lag - position
        min_lag = index.k + 1


def _find_first_mismatch(symbols: np.ndarray, start: int, lag: int) -> int:
    """Find the first index from ``start`` whose symbol does not recur ``lag`` later, doubling the stride each step."""
    end, stride = len(symbols) - lag, _INITIAL_STRIDE
    while start < end:
        stop = min(start + stride, end)
        mismatches = symbols[start:stop] != symbols[start + lag : stop + lag]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start, stride = stop, 2 * stride
    return end


def _summarize_runs(rule: RunThresholds, texts: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    tokens = words.spelled()
    doc_idx = parent_indices(words.offsets)
    symbols = _factorize_pairs(doc_idx, pc.dictionary_encode(tokens).indices.to_numpy())
    starts, periods, lengths = (
        np.array(sorted(_find_runs(symbols, rule)), np.int64).reshape(-1, 3).T
    )

    drop_starts, drop_ends = (
        np.bincount(starts + offset, minlength=len(symbols) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    collapsed_offsets = sizes_to_offsets(keep_mask)[words.offsets]
    runs = to_structs(
        start=starts - words.offsets[doc_idx[starts]], length=lengths, period=periods
    )
    return to_structs(
        n_words=np.diff(words.offsets),
        n_dropped=np.diff(words.offsets - collapsed_offsets),
        runs=to_lists(runs, np.searchsorted(starts, words.offsets)),
        collapsed=pc.binary_join(
            to_lists(tokens.filter(keep_mask), collapsed_offsets), b" "
        ).view(pa.string()),
    )
