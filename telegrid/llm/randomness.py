"""Statistical tests that distinguish random keys from other long words, implemented with column expressions only.

A word's encoding is inferred as the smallest alphabet containing all its characters. The four test statistics are
standard normal if the characters are drawn uniformly and independently from that alphabet. Names, paths and prose
deviate more as they get longer, so a good fit is strong evidence of randomness for a long word but weak evidence
for a short one. The p-value quantifies this, and a length-weighted Benjamini-Hochberg procedure selects among a
document's words. Words whose length or shape rules out a significant p-value are not tested and do not count as
hypotheses (Tarone, 1990).
"""

import itertools
import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    exp,
    get,
    greatest,
    least,
    lit,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from telegrid.llm.columns import let_bind, total

# Key encodings and their character classes, ordered by ascending alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "lower_base32": ("234567", ascii_lowercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}

# Assumed minimum that each character of a non-random word adds to the misfit (the sum of squared statistics).
MISFIT_PER_CHARACTER = 0.8

# Abbreviations and model numbers up to this length may fit perfectly. Beyond it, the misfit ramps up at this rate.
FREE_CHARACTERS, CATCH_UP_PER_CHARACTER = 10, 1.8

# All-digit, single-case and capitalized words fit so poorly that their p-value exceeds this bound.
PLAIN_WORD = "[A-Z]?[a-z]{1,256}+|[A-Z]{1,256}+|[0-9]{1,256}+"
PLAIN_P_VALUE = 0.1

# Coefficients of Page's approximation of the standard normal CDF, accurate to 0.0002.
_LINEAR, _CUBIC = 1.5976, 0.070566

# Test long words in blocks of 256 to 511 characters, since splitting into characters multiplies memory usage.
_BLOCK_PATTERN = r".{256}(?=.{256})|.+"


def testable_words(extra_chars: str, rate: float) -> str:
    """Build a regex for maximal runs of letters, digits and ``extra_chars`` that could be significant at ``rate``."""
    if not 0 < rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1.")

    def can_be_significant(length: int) -> bool:
        max_z = math.sqrt(CATCH_UP_PER_CHARACTER * max(length - FREE_CHARACTERS, 0))
        return _LINEAR * max_z + _CUBIC * max_z**3 >= math.log(1 / rate - 1)

    char_class = f"[A-Za-z0-9{_escape_char_class((extra_chars,))}]"
    min_length = next(filter(can_be_significant, itertools.count(1)))
    not_plain = f"(?!(?:{PLAIN_WORD})(?!{char_class}))" if rate <= PLAIN_P_VALUE else ""
    return f"(?<!{char_class})(?={char_class}{{{min_length}}}){not_plain}{char_class}++"


def run_randomness_tests(word: Column) -> Column:
    """Return a word's ``encoding`` and its ``uniformity``, ``groups``, ``runs`` and ``serial`` test statistics.

    These are chi-squared tests over characters and over character classes, a runs test over character classes,
    and the serial correlation of adjacent characters. Returns null if no encoding matches the word.
    """
    candidates = (
        when(word.rlike(f"^[{_escape_char_class(groups)}]+$"), _encoding_struct(name))
        for name, groups in ENCODINGS.items()
    )

    def run_tests(encoding: Column) -> Column:
        symbols = transform(
            split(word, ""), lambda char: position(char, encoding["alphabet"]) - 1
        )
        return when(
            encoding.isNotNull(),
            let_bind(symbols, lambda bound: _compute_test_statistics(bound, encoding)),
        )

    return let_bind(coalesce(*candidates), run_tests)


def p_value(word: Column) -> Column:
    """Return the probability that a non-random word of this length fits at least as well, or 1 if no encoding matches."""

    def compute_misfit(stats: Column) -> Column:
        # One-sided: characters that are more uniform than expected are not evidence of a non-random word.
        squares = [
            greatest(stats[name], lit(0)) ** 2 for name in ("uniformity", "groups")
        ]
        return sum(squares) + stats["runs"] ** 2 + stats["serial"] ** 2

    def combine_blocks(blocks: Column) -> Column:
        observed_misfit = total(
            transform(
                blocks,
                lambda block: let_bind(run_randomness_tests(block), compute_misfit),
            )
        )
        short_word_misfit = CATCH_UP_PER_CHARACTER * greatest(
            F.length(word) - FREE_CHARACTERS, lit(0)
        )
        expected_misfit = least(
            MISFIT_PER_CHARACTER * F.length(word) + 2 * size(blocks), short_word_misfit
        )
        return _normal_cdf(sqrt(observed_misfit) - sqrt(expected_misfit))

    return coalesce(
        let_bind(regexp_extract_all(word, lit(_BLOCK_PATTERN), 0), combine_blocks),
        lit(1.0),
    )


def weighted_benjamini_hochberg(hypotheses: Column, rate: float) -> Column:
    """Filter structs with a ``p_value`` and ``weight`` to the discoveries of the weighted step-up procedure at ``rate``."""

    def step_up(candidates: Column, total_weight: Column) -> Column:
        def add_sort_key(hypothesis: Column) -> Column:
            return struct(
                (hypothesis["p_value"] * total_weight / hypothesis["weight"]).alias(
                    "level"
                ),
                hypothesis.alias("one"),
            )

        def select_discoveries(ranked: Column) -> Column:
            passing_ranks = transform(
                ranked, lambda entry, i: when(entry["level"] <= rate * (i + 1), i + 1)
            )
            return F.slice(ranked["one"], 1, zeroifnull(array_max(passing_ranks)))

        # A discovery must also have a significant unadjusted p-value, regardless of its weight.
        significant = F.filter(
            candidates, lambda hypothesis: hypothesis["p_value"] <= rate
        )
        return let_bind(
            sort_array(transform(significant, add_sort_key)), select_discoveries
        )

    return let_bind(
        hypotheses,
        lambda bound: let_bind(
            total(bound["weight"]), lambda total_weight: step_up(bound, total_weight)
        ),
    )


def _escape_char_class(groups: tuple[str, ...]) -> str:
    return "".join(groups).replace("-", r"\-")


def _encoding_struct(name: str) -> Column:
    groups = ENCODINGS[name]
    alphabet = "".join(groups)
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit("".join(str(i) * len(group) for i, group in enumerate(groups))).alias(
            "group_of"
        ),
        lit([len(group) / len(alphabet) for group in groups]).alias("shares"),
    )


def _compute_test_statistics(symbols: Column, encoding: Column) -> Column:
    length = size(symbols).cast("double")
    radix = F.length(encoding["alphabet"])
    group_probs = encoding["shares"]

    def sum_pairwise(
        values: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        return total(
            transform(
                values, lambda value, i: zeroifnull(func(value, get(values, i - 1)))
            )
        )

    def count(values: Column, target: Column) -> Column:
        return size(values) - size(array_remove(values, target))

    def compute_stats(groups: Column) -> Column:
        symbol_squares = total(
            transform(
                array_distinct(symbols), lambda symbol: count(symbols, symbol) ** 2
            )
        )
        group_squares = total(
            transform(group_probs, lambda p, group: count(groups, group) ** 2 / p)
        )
        p_same = total(transform(group_probs, lambda p: p**2))
        p_same_triple = total(transform(group_probs, lambda p: p**3))
        transitions = sum_pairwise(
            groups, lambda group, prev: (group != prev).cast("int")
        )
        transitions_variance = (length - 1) * p_same * (1 - p_same) + 2 * (
            length - 2
        ) * (p_same_triple - p_same**2)
        mean = (radix - 1) / 2
        lag_products = sum_pairwise(
            symbols, lambda symbol, prev: (symbol - mean) * (prev - mean)
        )
        return struct(
            encoding["name"].alias("encoding"),
            (
                (radix * symbol_squares / length - length - (radix - 1))
                / sqrt(2 * (radix - 1))
            ).alias("uniformity"),
            _chi_squared_to_z(
                group_squares / length - length, size(group_probs) - 1
            ).alias("groups"),
            (
                (transitions - (length - 1) * (1 - p_same)) / sqrt(transitions_variance)
            ).alias("runs"),
            (lag_products / ((radix**2 - 1) / 12 * sqrt(length - 1))).alias("serial"),
        )

    group_ids = transform(
        symbols, lambda symbol: substring(encoding["group_of"], symbol + 1, lit(1))
    )
    return let_bind(group_ids.cast("array<int>"), compute_stats)


def _chi_squared_to_z(chi_squared: Column, dof: Column) -> Column:
    """Convert chi-squared to a z-score with Fisher's approximation, for too few degrees of freedom to assume normality."""
    return sqrt(2 * F.abs(chi_squared)) - sqrt(2 * dof - 1)


def _normal_cdf(z: Column) -> Column:
    return let_bind(z, lambda x: 1 / (1 + exp(-_LINEAR * x - _CUBIC * x**3)))
