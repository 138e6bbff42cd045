"""Credential detection and redaction using regexes and randomness tests, implemented with column expressions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from telegrid.llm import randomness
from telegrid.llm.columns import (
    let_bind,
    find_matches,
    merge_spans,
    null_to_empty,
    replace_spans,
)

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "<secret>"

# Tie-break order for spans with the same start. All kinds except the last are detected by regex alone.
KINDS = ("assign", "access", "hex", "random")

# Patterns for an assignment to a credential-like name, a cloud access key ID, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_LENGTH = 6

# The non-alphanumeric symbols of base64 and base64url. They can also separate a key from a path or prefix.
_BASE64_SYMBOLS = ("+/", "-_")


def find_secrets(
    documents: DataFrame,
    rate: float = FALSE_DISCOVERY_RATE,
    *,
    with_names: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in ``text``, sorted by start, then kind.

    For an assignment, the span covers the value, or the whole match including the name if ``with_names`` is set.
    Spans of the same kind never overlap, but spans of different kinds may.
    ``random`` spans cover the words that ``randomness`` flags at a per-document false discovery rate of ``rate``,
    whether or not a regex also matches them. The text is tokenized into alphanumeric words, and again with each
    base64 variant's symbols, so keys are detected both inside paths and when they contain those symbols.

    An existing ``secrets`` column is overwritten. Rows are processed independently; null or empty text has no secrets.
    """
    return documents.withColumn(
        "secrets",
        _find_secret_spans(null_to_empty("text"), rate, with_names=with_names),
    )


def redact_secrets(
    documents: DataFrame,
    rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans ``find_secrets`` detects with ``placeholder``, preserving all rows, other text and nulls."""
    spans = _find_secret_spans(null_to_empty("text"), rate)
    return documents.withColumn(
        "text",
        let_bind(spans, lambda bound: replace_spans(col("text"), bound, placeholder)),
    )


def _find_secret_spans(
    text: Column, rate: float, *, with_names: bool = False
) -> Column:
    def build_spans(
        matches: Column, kind: str, length_fn: Callable[[Column], Column]
    ) -> Column:
        def build_span(match: Column) -> Column:
            start = match["end"] - length_fn(match)
            rank = lit(KINDS.index(kind))
            return struct(
                start.alias("start"), rank.alias("rank"), match["end"].alias("end")
            )

        return transform(matches, build_span)

    def match_length(match: Column) -> Column:
        return length(match["value"])

    def assigned_length(match: Column) -> Column:
        return length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))

    def to_hypothesis(match: Column) -> Column:
        p_value = randomness.p_value(match["value"])
        return struct(
            p_value.alias("p_value"),
            match_length(match).alias("weight"),
            match["end"].alias("end"),
        )

    def to_offsets(word: Column) -> Column:
        return struct(
            (word["end"] - word["weight"]).alias("start"), word["end"].alias("end")
        )

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    assignments = F.filter(
        find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: assigned_length(match) >= _MIN_ASSIGNED_LENGTH,
    )
    random_spans = transform(
        randomness.weighted_benjamini_hochberg(
            transform(_words(text, rate), to_hypothesis), rate
        ),
        to_offsets,
    )
    all_spans = concat(
        build_spans(
            assignments, "assign", match_length if with_names else assigned_length
        ),
        build_spans(find_matches(text, _ACCESS_KEY_PATTERN), "access", match_length),
        build_spans(find_matches(text, _HEX_PATTERN), "hex", match_length),
        build_spans(
            merge_spans(random_spans),
            "random",
            lambda span: span["end"] - span["start"],
        ),
    )
    return transform(sort_array(all_spans), resolve_kind)


def _words(text: Column, rate: float) -> Column:
    """Return the ``value`` and ``end`` of each testable word across all tokenizations, without duplicates.

    Only one regex scans the full text; the others run within its matches.
    """
    patterns = [randomness.testable_words("", rate)]
    patterns += [
        f"(?<![A-Za-z0-9])(?=[A-Za-z0-9]*+[{symbols}]){randomness.testable_words(symbols, rate)}"
        for symbols in _BASE64_SYMBOLS
    ]

    def tokenize(candidate: Column) -> Column:
        def find_words(base_offset: Column) -> Column:
            matches = concat(
                *(find_matches(candidate["value"], pattern) for pattern in patterns)
            )
            return transform(
                matches, lambda word: word.withField("end", base_offset + word["end"])
            )

        return let_bind(candidate["end"] - length(candidate["value"]), find_words)

    return flatten(
        transform(
            find_matches(
                text, randomness.testable_words("".join(_BASE64_SYMBOLS), rate)
            ),
            tokenize,
        )
    )
