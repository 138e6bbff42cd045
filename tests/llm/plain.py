"""Naive single-machine reference implementations of the operators, used as test oracles."""

import base64
import hashlib
import itertools
import re
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import tiktoken

from telegrid.llm.byte_bpe import SPLIT_PATTERN

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Secret kind -> (regex, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def words(text):
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWER_TABLE))


def word_ngrams(text, n):
    tokens = words(text)
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n, 0) + 1)
        if tokens
    }


def cluster_by_similarity(documents, threshold=0.8):
    """Cluster ``(doc_id, text)`` rows by exact Jaccard similarity and return ``(doc_id, class_id, n_links)`` rows."""
    shingles = [word_ngrams(text, 5) or {text or ""} for _, text in documents]
    inverted_index = defaultdict(list)
    for row, doc_shingles in enumerate(shingles):
        for shingle in doc_shingles:
            inverted_index[shingle].append(row)
    overlaps = Counter()
    for rows, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(itertools.combinations(rows, 2), count))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (len(shingles[a]) + len(shingles[b]) - n) >= threshold
    ]
    clusters = {row: {row} for row in range(len(shingles))}
    for src, dst in edges:
        if clusters[src] is not clusters[dst]:
            clusters |= dict.fromkeys(merged := clusters[src] | clusters[dst], merged)
    degrees = Counter(itertools.chain(*edges))
    doc_ids = [doc_id for doc_id, _ in documents]
    return [
        (
            doc_id,
            min({doc_ids[member] for member in clusters[row]} - {None}, default=None),
            degrees[row],
        )
        for row, doc_id in enumerate(doc_ids)
    ]


def build_benchmark_index(benchmark):
    index = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in word_ngrams(text, 13):
            index[ngram].add(item_id)
    return dict(index), {len(ngram) for ngram in index}


def measure_contamination(text, index, ngram_sizes):
    """Look up every word n-gram in the index and return ``(n_words, n_hit, item_ids, spans, contaminated)``."""
    matches, hits, ids = (
        list(WORD_PATTERN.finditer((text or "").translate(ASCII_LOWER_TABLE))),
        set(),
        set(),
    )
    tokens = [match[0] for match in matches]
    for start, size in itertools.product(range(len(matches)), ngram_sizes):
        if (
            start + size <= len(matches)
            and (ngram := tuple(tokens[start : start + size])) in index
        ):
            hits |= set(range(start, start + size))
            ids |= index[ngram]
    starts = [matches[pos].start() for pos in sorted(hits) if pos - 1 not in hits]
    ends = [matches[pos].end() for pos in sorted(hits) if pos + 1 not in hits]
    spans = list(zip(starts, ends, strict=True))
    return (
        len(matches),
        len(hits),
        sorted(map(str, ids - {None})),
        spans,
        bool(hits) and 20 * len(hits) >= len(matches),
    )


def find_pattern_secrets(text, with_names=False):
    """Return regex-matched secrets as ``(kind, start, end)``, ordered by start and then by pattern order."""
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def load_tiktoken_encoding(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits))
        % 10
        == 0
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(words, min_words=6, min_repeats=4):
    """Compare words at every lag and return the ``(start, length, period)`` runs and the words with repeats removed."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        is_match = np.concatenate([[False], word_ids[lag:] == word_ids[:-lag], [False]])
        starts, ends = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        is_run = ends - starts + lag >= max(min_words, min_repeats * lag)
        for start, end in zip(
            starts[is_run].tolist(), ends[is_run].tolist(), strict=True
        ):
            periods.setdefault((start, end - start + lag), lag)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    repeat_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [word for pos, word in enumerate(words) if pos not in repeat_positions]
