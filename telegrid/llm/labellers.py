"""Heuristic labelling functions for text quality, and an unsupervised label model that estimates their accuracy."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from telegrid.llm.batches import flat_bytes, parent_indices, run_starts, segment_sums
from telegrid.llm.words import (
    Words,
    rolling_hashes,
    splitmix64,
    is_utf8_start_byte,
    windows,
)

ABSTAIN, BAD, GOOD = VOTES = range(3)

_PHRASE_WORDS = 4
_EM_STEPS = 200

# Inclusive range of UTF-8 lead bytes for each script. Digits and symbols count as Latin.
SCRIPTS = {
    "Latin": (0x00, 0xCC),
    "Greek": (0xCD, 0xCF),
    "Cyrillic": (0xD0, 0xD3),
    "Armenian": (0xD4, 0xD6),
    "Hebrew": (0xD7, 0xD7),
    "Arabic": (0xD8, 0xDF),
    "South and Southeast Asian": (0xE0, 0xE1),
    "Chinese and Japanese": (0xE3, 0xE9),
    "Korean": (0xEA, 0xED),
}
_FIRST_CASELESS = list(SCRIPTS).index("Hebrew")
_SCRIPT_OF_BYTE = np.select(
    [
        np.isin(np.arange(256), range(first, last + 1))
        for first, last in SCRIPTS.values()
    ],
    range(len(SCRIPTS)),
)
_IS_CAPITAL = np.array([chr(code).isupper() for code in range(0x800)])

# Insert a space after every two characters in unsegmented scripts, and normalize non-Latin punctuation to "." or ",".
_NORMALIZATION_RULES = {
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]{2}": r"\0 ",
    " ?[。！？।۔؟] ?": ". ",
    " ?[，、；：،؛] ?": ", ",
}


class Labeller(NamedTuple):
    """A rule that votes good if its metric is within ``good``, bad if outside ``tolerable``, and otherwise abstains.

    Labellers with ``for_alphabets`` set rely on letter or uppercase counts and are skipped for caseless scripts.
    """

    good: tuple[float, float]
    tolerable: tuple[float, float]
    for_alphabets: bool = False


_EMPTY_RANGE = (math.inf, math.inf)

# Several rules cover each type of quality issue, because the label model learns only from their agreement.
LABELLERS = {
    "distinct_words": Labeller(good=(40, math.inf), tolerable=(4, math.inf)),
    "sentence_ends_per_word": Labeller(good=(0.02, 0.2), tolerable=(0.005, 0.4)),
    "symbols_per_word": Labeller(good=(0, 0.05), tolerable=(0, 0.3)),
    "letter_share": Labeller(good=(0.75, 0.95), tolerable=(0.7, 1), for_alphabets=True),
    "plain_gap_share": Labeller(good=(0.7, 0.98), tolerable=(0.4, 1)),
    "capital_share": Labeller(
        good=(0.002, 0.1), tolerable=(0, 0.4), for_alphabets=True
    ),
    "short_word_share": Labeller(
        good=(0.2, 0.7), tolerable=(0.08, 0.9), for_alphabets=True
    ),
    "repeated_word_share": Labeller(good=_EMPTY_RANGE, tolerable=(0, 0.9)),
    "repeated_phrase_share": Labeller(good=(0, 0.1), tolerable=(0, 0.5)),
}


class TextProfile:
    """Features of a batch of non-null texts, shared by the labellers and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        for pattern, replacement in _NORMALIZATION_RULES.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        self.words = words = Words.of(texts)
        self.hashes = words.hashes()
        self.text_of_word = parent_indices(words.offsets)
        self.n_words = np.diff(words.offsets)
        self.is_capital = _uppercase_mask(flat_bytes(texts)[0])
        continuation_word_idx = np.searchsorted(
            words.ends, np.flatnonzero(~is_utf8_start_byte(words.data)), "right"
        )
        self.lengths = (
            words.ends
            - words.starts
            - np.bincount(continuation_word_idx, minlength=len(words.starts))
        )
        script_bins = (
            len(SCRIPTS) * self.text_of_word + _SCRIPT_OF_BYTE[words.data[words.starts]]
        )
        self.scripts = (
            np.bincount(script_bins, minlength=len(SCRIPTS) * len(texts))
            .reshape(len(texts), -1)
            .argmax(1)
        )
        next_starts = np.append(words.starts, len(words.data))[1:]
        self.gap_ends = np.minimum(
            next_starts, words.text_offsets[self.text_of_word + 1]
        )
        starts, ends, self.phrase_offsets = windows(words.offsets, _PHRASE_WORDS)
        self.phrase_uses = _term_frequencies(
            rolling_hashes(self.hashes, starts, ends),
            parent_indices(self.phrase_offsets),
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Compute each labeller's metric for every text."""
        words = self.words
        data = self.words.data
        n_words = np.maximum(self.n_words, 1)

        def count_separators(characters: bytes) -> np.ndarray:
            return segment_sums(
                np.isin(np.arange(256), list(characters))[data[separator_idx]],
                separator_offsets,
            )

        separator_idx = np.flatnonzero(~words.in_word)
        separator_offsets = np.searchsorted(separator_idx, words.text_offsets)
        n_letters = segment_sums(self.lengths, words.offsets)
        n_sentence_ends = count_separators(b".!?")
        n_distinct = segment_sums(
            1 / _term_frequencies(self.hashes, self.text_of_word), words.offsets
        ).round()
        n_repeated_phrases = segment_sums(
            1 - 1 / self.phrase_uses, self.phrase_offsets
        ).round()
        capitals = np.flatnonzero(self.is_capital)
        capitals = np.diff(
            np.searchsorted(
                capitals[is_utf8_start_byte(data[capitals])], words.text_offsets
            )
        )
        return {
            "distinct_words": n_distinct,
            "sentence_ends_per_word": n_sentence_ends / n_words,
            "symbols_per_word": count_separators(b"!#$%&*+<=>@[\\]^_`{|}~") / n_words,
            "letter_share": n_letters
            / np.maximum(n_letters + np.diff(separator_offsets), 1),
            "plain_gap_share": segment_sums(
                self.gap_ends - words.ends <= 1, words.offsets
            )
            / n_words,
            "capital_share": capitals / np.maximum(n_letters, 1),
            "short_word_share": segment_sums(self.lengths <= 3, words.offsets)
            / n_words,
            "repeated_word_share": 1 - n_distinct / n_words,
            "repeated_phrase_share": n_repeated_phrases
            / np.maximum(np.diff(self.phrase_offsets), 1),
        }

    def ballots(self) -> np.ndarray:
        """Encode each text's votes as base-3 digits (first labeller lowest), below a bitmask of skipped labellers."""
        skip_mask = sum(
            labeller.for_alphabets << i for i, labeller in enumerate(LABELLERS.values())
        )
        encoded_votes = skip_mask * (self.scripts >= _FIRST_CASELESS)
        metrics = self.measures()
        for name, (good, tolerable, _) in reversed(LABELLERS.items()):
            is_good, is_tolerable = (
                np.clip(metrics[name], *bounds) == metrics[name]
                for bounds in (good, tolerable)
            )
            encoded_votes = len(VOTES) * encoded_votes + np.select(
                [is_good, is_tolerable], [GOOD, ABSTAIN], BAD
            )
        return encoded_votes


def _uppercase_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of one- and two-byte uppercase letters, which covers Latin, Greek and Cyrillic."""
    is_upper = data - np.uint8(ord("A")) < 26
    lead_idx = np.flatnonzero(data & 0xE0 == 0xC0)
    code_points = (data[lead_idx] & 0x1F).astype(np.int32) << 6 | data[
        lead_idx + 1
    ] & 0x3F
    is_upper[lead_idx] = is_upper[lead_idx + 1] = _IS_CAPITAL[code_points]
    return is_upper


def _term_frequencies(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its text."""
    keys = hashes + splitmix64(text_idx.view(np.uint64))
    order = np.argsort(keys)
    frequencies = np.empty(len(keys), np.int64)
    run_lengths = np.diff(run_starts(keys[order]), append=len(keys))
    frequencies[order] = np.repeat(run_lengths, run_lengths)
    return frequencies


@dataclass(frozen=True)
class LabelModel:
    """Models votes as conditionally independent given the true label, with ``rates[bad or good][labeller][vote]``."""

    good_share: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        encoded_votes: np.ndarray,
        counts: np.ndarray,
        n_labellers: int = len(LABELLERS),
    ) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on distinct vote patterns and their text counts.

        Initialization assumes that each bad vote triples the odds that a text is bad. Pseudo-counts for one good
        and one bad text keep the model defined when the corpus is empty or contains only one class.
        """
        one_hot = _one_hot_votes(encoded_votes, n_labellers)
        pseudo_counts = np.array([[[0.45, 0.45, 0.1]], [[0.45, 0.01, 0.54]]])
        p_good = 1 / (1 + 3 ** (one_hot[:, :, BAD].sum(axis=1) - 1.5))
        for _ in range(_EM_STEPS):
            weights = np.array([1 - p_good, p_good]) * counts
            vote_counts = np.tensordot(weights, one_hot, 1) + pseudo_counts
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(encoded_votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, encoded_votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, given each vote pattern."""
        log_ratios = np.log(self.rates[1] / self.rates[0])
        log_odds = np.tensordot(
            _one_hot_votes(encoded_votes, len(log_ratios)), log_ratios
        )
        return 1 / (1 + (1 / self.good_share - 1) * np.exp(-log_odds))

    def accuracies(self) -> np.ndarray:
        """Estimate each labeller's accuracy, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.rates[0]
        joint_good = self.good_share * self.rates[1]
        p_correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        return p_correct / (p_correct + joint_bad[:, GOOD] + joint_good[:, BAD])


def _one_hot_votes(encoded_votes: np.ndarray, n_labellers: int) -> np.ndarray:
    """Decode votes into a one-hot ``[pattern][labeller][vote]`` array, with all zeros for skipped labellers."""
    labeller_idx = np.arange(n_labellers)
    is_applicable = (
        encoded_votes[:, None] // len(VOTES) ** n_labellers >> labeller_idx & 1 == 0
    )
    return (
        np.eye(len(VOTES))[
            encoded_votes[:, None] // len(VOTES) ** labeller_idx % len(VOTES)
        ]
        * is_applicable[:, :, None]
    )
