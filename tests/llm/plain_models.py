"""Pure-Python reference implementations of the statistical models."""

import math
import statistics
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

from tests.llm.plain import ASCII_LOWER_TABLE, WORD_PATTERN, words

DISCOUNT, VOCABULARY = 0.75, 2**24


def token_bigrams(text):
    """Split words into tokens of up to five bytes and return their bigrams, with None marking the text's start and end."""
    encoded_words = [word.encode() for word in words(text)]
    tokens = [
        (word[start : start + 5], start > 0)
        for word in encoded_words
        for start in range(0, len(word), 5)
    ]
    return list(zip([None, *tokens], [*tokens, None], strict=True))


class KneserNey:
    """Interpolated Kneser-Ney bigram model for one class, fitted on ``(text, is_marked)`` rows from both classes."""

    def __init__(self, rows, marked, prior=1e-7):
        self.prior = prior
        self.counts = Counter()
        class_counts = Counter()
        contexts = defaultdict(set)
        for text, is_marked in rows:
            self.counts.update(distinct := set(bigrams := token_bigrams(text)))
            class_counts.update(distinct if is_marked == marked else ())
            for (prev_token, _), bigram in pairwise([(None, None), *bigrams]):
                contexts[bigram, is_marked].add(
                    (hashed(prev_token[0]) + prev_token[1]) % 64 if prev_token else 0
                )
        self.continuations = Counter(token for _, token in self.counts)
        class_continuations = Counter()
        for bigram, count in self.counts.items():
            class_continuations[bigram[1]] += class_counts[bigram] / count

        base_rate = (class_continuations.total() + 0.5) / (len(self.counts) + 1)
        self.token_shares = {
            token: self.share(class_continuations[token] / n, n, base_rate)
            for token, n in self.continuations.items()
        }
        self.n_types = sum(self.token_shares.values())
        self.n_continuations = sum(
            self.token_shares[token] * count
            for token, count in self.continuations.items()
        )
        self.pair_shares = {}
        self.types_after = defaultdict(float)
        self.count_after = defaultdict(float)
        for bigram, count in self.counts.items():
            backoff = self.token_shares[bigram[1]]
            n_contexts = len(contexts[bigram, False]) + len(contexts[bigram, True])
            observed = statistics.median(
                [
                    backoff,
                    class_counts[bigram] / count,
                    len(contexts[bigram, marked]) / n_contexts,
                ]
            )
            self.pair_shares[bigram] = share = self.share(observed, n_contexts, backoff)
            self.types_after[bigram[0]] += share
            self.count_after[bigram[0]] += share * count

    def share(self, observed, sample_size, backoff):
        outcomes = (observed, backoff), (1 - observed, 1 - backoff)
        log_ratio = sum(
            sample_size * actual * math.log(actual / expected)
            for actual, expected in outcomes
            if actual > 0
        )
        posterior = self.prior / (
            self.prior
            + (1 - self.prior) * math.sqrt(sample_size) * math.exp(-log_ratio)
        )
        return (
            posterior * (sample_size * observed + backoff) / (sample_size + 1)
            + (1 - posterior) * backoff
        )

    def probability(self, context, token):
        discounted = self.token_shares.get(token, 0) * (
            self.continuations[token] - DISCOUNT
        )
        lower_order_prob = (
            discounted + DISCOUNT * self.n_types / VOCABULARY
        ) / self.n_continuations
        if context not in self.count_after:
            return lower_order_prob
        discounted = self.pair_shares.get((context, token), 0) * (
            self.counts[context, token] - DISCOUNT
        )
        return (
            discounted + DISCOUNT * self.types_after[context] * lower_order_prob
        ) / self.count_after[context]

    def log_likelihood(self, text):
        bigrams = token_bigrams(text)
        return sum(math.log(self.probability(*bigram)) for bigram in bigrams) / len(
            bigrams
        )


def label_posteriors(label_matrix):
    """Use EM to estimate the probability that each text is good from its votes (0 = abstain, 1 = bad, 2 = good, or None)."""
    pseudocounts = [(0.45, 0.45, 0.1), (0.45, 0.01, 0.54)]
    posteriors = [1 / (1 + 3 ** (votes.count(1) - 1.5)) for votes in label_matrix]
    for _ in range(200):
        joint = []
        for weights, class_pseudocounts in zip(
            ([1 - p for p in posteriors], posteriors), pseudocounts, strict=True
        ):
            vote_counts = [list(class_pseudocounts) for _ in label_matrix[0]]
            observed = [
                [
                    (vote_counts[i], vote)
                    for i, vote in enumerate(votes)
                    if vote is not None
                ]
                for votes in label_matrix
            ]
            for weight, votes in zip(weights, observed, strict=True):
                for counts, vote in votes:
                    counts[vote] += weight
            prior = sum(weights) + 1
            joint.append(
                [
                    prior
                    * math.prod(counts[vote] / sum(counts) for counts, vote in votes)
                    for votes in observed
                ]
            )
        posteriors = [
            p_good / (p_bad + p_good) for p_bad, p_good in zip(*joint, strict=True)
        ]
    return posteriors


def mix_hash(value):
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


@cache
def hashed(content):
    return mix_hash(
        sum(
            byte * pow(0x9E3779B97F4A7C15, pos, 2**64)
            for pos, byte in enumerate(content)
        )
    )


def quality_score(text, weights, intercept):
    """Score a text with the hashed-feature linear model. Assumes at least four words in an alphabetic script."""
    cased = [
        text[slice(*match.span())]
        for match in WORD_PATTERN.finditer(text.translate(ASCII_LOWER_TABLE))
    ]
    lowered = words(text)
    ngrams = list(zip(lowered, lowered[1:], lowered[2:], lowered[3:], strict=False))
    feature_groups = (
        (hashed(word.encode()) for word in lowered),
        (
            4 * min(len(word), 24) + 2 * word[0].isupper() + word[-1].isupper()
            for word in cased
        ),
        (
            hashed(separator.encode())
            for separator in WORD_PATTERN.split(text.translate(ASCII_LOWER_TABLE))[1:]
        ),
        (int(math.log2(ngrams.count(ngram))) for ngram in ngrams),
        [int(2 * math.log2(len(cased) + 1))] * len(cased),
    )
    counts = Counter(
        mix_hash(8 * value + i) >> 48
        for i, group in enumerate(feature_groups)
        for value in group
    )
    margin = intercept + sum(
        weights[feature] * math.sqrt(count / len(cased))
        for feature, count in counts.items()
    )
    return 1 / (1 + math.exp(-margin))
