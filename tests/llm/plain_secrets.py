"""Pure-Python reference implementations of the randomness tests and their false discovery rate (FDR) control."""

import math
import re
from collections import Counter
from itertools import pairwise

from telegrid.llm.randomness import ENCODINGS
from tests.llm.plain import find_pattern_secrets


def normal_cdf(z):
    return (1 + math.tanh((1.5976 * z + 0.070566 * z**3) / 2)) / 2


def misfit(word):
    groups = next(
        groups for groups in ENCODINGS.values() if set(word) <= set("".join(groups))
    )
    alphabet, n = "".join(groups), len(word)
    size = len(alphabet)
    group_probs = [len(group) / len(alphabet) for group in groups]
    group_ids = [
        next(i for i, group in enumerate(groups) if char in group) for char in word
    ]
    char_chi2 = sum(
        (word.count(char) - n / size) ** 2 / (n / size) for char in alphabet
    )
    group_chi2 = sum(
        (Counter(group_ids)[i] - n * prob) ** 2 / (n * prob)
        for i, prob in enumerate(group_probs)
    )
    uniformity_z = (char_chi2 - (size - 1)) / math.sqrt(2 * (size - 1))
    group_z = math.sqrt(2 * group_chi2) - math.sqrt(2 * len(groups) - 3)
    sum_p2, sum_p3 = (sum(prob**power for prob in group_probs) for power in (2, 3))
    excess_transitions = sum(left != right for left, right in pairwise(group_ids)) - (
        n - 1
    ) * (1 - sum_p2)
    runs_z = excess_transitions / math.sqrt(
        (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
    )
    centred = [alphabet.index(char) - (size - 1) / 2 for char in word]
    serial_z = sum(left * right for left, right in pairwise(centred)) / (
        (size**2 - 1) / 12 * math.sqrt(n - 1)
    )
    return max(uniformity_z, 0) ** 2 + max(group_z, 0) ** 2 + runs_z**2 + serial_z**2


def p_value(word, statistic_fn=misfit):
    blocks = re.findall(".{256}(?=.{256})|.+", word)
    null_statistic = min(
        0.8 * len(word) + 2 * len(blocks), 1.8 * max(len(word) - 10, 0)
    )
    return normal_cdf(
        math.sqrt(sum(map(statistic_fn, blocks))) - math.sqrt(null_statistic)
    )


def is_testable(word, fdr):
    is_word_or_number = re.fullmatch(
        "[A-Z]?[a-z]{1,256}|[A-Z]{1,256}|[0-9]{1,256}", word
    )
    return not is_word_or_number and p_value(word, lambda _: 0) <= fdr


def find_secrets(text, fdr=0.05, with_names=False):
    """Return regex-matched and random-looking secrets as ``(kind, start, end)``, ordered by start and then by kind."""
    scans = (
        re.finditer(f"[A-Za-z0-9{extra_chars}]+", text or "")
        for extra_chars in ("", "+/", "_-")
    )
    candidates = {
        match.span(): match[0]
        for matches in scans
        for match in matches
        if is_testable(match[0], fdr)
    }
    total_length = sum(map(len, candidates.values()))
    p_values = {span: p_value(word) for span, word in candidates.items()}
    ranked = sorted(
        (p * total_length / len(candidates[span]), span)
        for span, p in p_values.items()
        if p <= fdr
    )
    n_significant = max(
        (
            rank
            for rank, (weighted_p, _) in enumerate(ranked, 1)
            if weighted_p <= fdr * rank
        ),
        default=0,
    )
    covered = {pos for _, span in ranked[:n_significant] for pos in range(*span)}
    starts = sorted(pos for pos in covered if pos - 1 not in covered)
    ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
    spans = [
        *find_pattern_secrets(text, with_names),
        *(("random", *span) for span in zip(starts, ends, strict=True)),
    ]
    return sorted(spans, key=lambda span: span[1])
