"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train models on infilling.

Each text is split into prefix, middle and suffix at two line, word or character boundaries, and the middle is moved
to the end. Individual units are never materialized: rank queries on a wavelet matrix of byte classes count the
boundaries, and a binary search over those ranks locates the two sampled ones. No shuffle is required.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    unhex,
    when,
)

from telegrid.llm.batches import flat_bytes, map_texts, to_structs
from telegrid.llm.columns import null_to_empty, with_fields
from telegrid.llm.wavelet_matrix import WaveletMatrix
from telegrid.llm.words import is_white_space, is_utf8_start_byte

SEED = 7

# UTF-8 byte classes: continuation byte, first byte of an ordinary character, first byte of a word, and line feed.
_CLASSES = _CONTINUATION, _PLAIN, _WORD_START, _LINE_FEED = range(4)


class _SplitUnit(NamedTuple):
    """Split rule that places a boundary ``shift`` bytes after every byte whose class is in ``classes``."""

    classes: tuple[int, ...]
    shift: int = 0


# A line includes its line feed, and a word includes its trailing whitespace. A text's leading whitespace counts as a word.
SPLIT_UNITS = {
    "line": _SplitUnit((_LINE_FEED,), shift=1),
    "word": _SplitUnit((_WORD_START,)),
    "character": _SplitUnit((_PLAIN, _WORD_START, _LINE_FEED)),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start the three segments. They must not contain or overlap each other, so parsing is unambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        token_prefixes = [
            token[:end] for token in tokens for end in range(1, len(token))
        ]
        has_nested = any(token in other for token, other in permutations(tokens, 2))
        if has_nested or any(
            token.endswith(token_prefix)
            for token, token_prefix in product(tokens, token_prefixes)
        ):
            raise ValueError(f"Sentinels must not hold or overlap each other: {self}")


def transform(
    documents: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = SEED,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``text``, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the texts are split. Of those, ``suffix_first_percent`` get the form ``spm`` (suffix, prefix,
    middle) and the rest ``psm``. Any segment may be empty. Sampling uses a hash of ``seed`` and ``doc_id``, so it is
    deterministic and independent of other rows. Rows with the same id get the same random values, and a null id is
    treated as an empty string.

    Texts that are not sampled, are empty or null, or contain a sentinel get the form ``plain``: their output is the
    original text (empty for null) and both lengths are null. Existing columns with the added names are overwritten.
    """
    if unit not in SPLIT_UNITS:
        raise ValueError(
            f"Unknown unit {unit!r}; choose from {', '.join(SPLIT_UNITS)}."
        )
    text = null_to_empty("text")
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)

    def is_sampled(draw_idx: int, sample_percent: int) -> Column:
        return (
            conv(substring(digest, 8 * draw_idx + 1, 8), 16, 10).cast("bigint") % 100
            < sample_percent
        )

    is_plain = reduce(
        or_,
        map(text.contains, astuple(sentinels)),
        (text == "") | ~is_sampled(2, percent),
    )
    form = (
        when(is_plain, "plain")
        .when(is_sampled(3, suffix_first_percent), "spm")
        .otherwise("psm")
    )
    text_with_draws = struct(
        text.alias("text"), unhex(substring(digest, 1, 16)).alias("draws")
    )
    splits = map_texts(
        partial(_cuts, SPLIT_UNITS[unit]),
        text_with_draws,
        "n_units bigint, prefix_chars bigint, middle_chars bigint",
    )
    return (
        with_fields(documents, splits, "n_units", "prefix_chars", "middle_chars")
        .withColumn("form", form)
        .withColumns(
            {
                name: when(col("form") != "plain", col(name))
                for name in ("prefix_chars", "middle_chars")
            }
        )
        .withColumn("output", _apply_fim_format(text, sentinels))
    )


def restore(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by ``transform``."""
    prefix_token, suffix_token, middle_token = astuple(sentinels)

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, start_token, -1), end_token, 1)

    middle = substring_index(output, middle_token, -1)
    restored_psm = concat(
        extract_between(prefix_token, suffix_token),
        middle,
        extract_between(suffix_token, middle_token),
    )
    restored_spm = concat(
        extract_between(prefix_token, middle_token),
        middle,
        extract_between(suffix_token, prefix_token),
    )
    return (
        when(form == "psm", restored_psm)
        .when(form == "spm", restored_spm)
        .otherwise(output)
    )


def _apply_fim_format(text: Column, sentinels: Sentinels) -> Column:
    prefix_chars = col("prefix_chars").cast("int")
    middle_chars = col("middle_chars").cast("int")
    form = col("form")
    prefix = lit(sentinels.prefix), left(text, prefix_chars)
    suffix = lit(sentinels.suffix), substr(text, prefix_chars + middle_chars + 1)
    middle = lit(sentinels.middle), substr(text, prefix_chars + 1, middle_chars)
    return (
        when(form == "psm", concat(*prefix, *suffix, *middle))
        .when(form == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _cuts(unit: _SplitUnit, drawn: pa.StructArray) -> pa.Array:
    """Return each text's unit count and the lengths of its prefix and middle in code points."""
    (data, offsets), (draws, _) = map(flat_bytes, drawn.flatten())
    matrix = WaveletMatrix(_classify_bytes(data), len(_CLASSES))
    starts = offsets[:-1]
    ends = offsets[1:]

    # Byte range that can mark an interior boundary in each text. The start and end are always boundaries.
    low = np.minimum(starts + 1 - unit.shift, ends)
    high = np.maximum(ends - unit.shift, low)
    n_units = (
        matrix.rank(unit.classes, high)
        - matrix.rank(unit.classes, low)
        + (ends > starts)
    )

    units_before = np.sort(draws.view(">u4").reshape(-1, 2).T % (n_units + 1), axis=0)
    interior_offsets = (
        matrix.select(unit.classes, units_before, low, high) - 1 + unit.shift
    )
    split_offsets = np.select(
        [units_before == 0, units_before == n_units], [starts, ends], interior_offsets
    )
    prefix_chars, middle_chars = np.diff(
        matrix.rank(
            SPLIT_UNITS["character"].classes, np.vstack([starts, split_offsets])
        ),
        axis=0,
    )
    return to_structs(
        n_units=n_units, prefix_chars=prefix_chars, middle_chars=middle_chars
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    classes = np.where(
        is_utf8_start_byte(data), np.uint8(_PLAIN), np.uint8(_CONTINUATION)
    )
    is_space = is_white_space(data)
    classes[1:][is_space[:-1] & ~is_space[1:]] = _WORD_START
    classes[data == ord("\n")] = _LINE_FEED
    return classes
