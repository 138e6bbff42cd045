"""Column expressions shared by the text operators. All of them run in the JVM."""

import codecs
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from telegrid.functions.arrays import array_literal

_CODE_POINT_BYTES = 4
_KEY_BYTES = 16


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(text, lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into non-empty tokens on ASCII whitespace. Null input returns null."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def text_key() -> Column:
    """Return a 128-bit hash of ``text`` for use as a join key. Null is treated as the empty string."""
    return substring(unhex(sha2(null_to_empty("text"), 256)), 1, _KEY_BYTES).alias(
        "key"
    )


def with_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named struct fields as top-level columns, overwriting only columns with the same names."""
    return df.withColumn(names[0], struct).withColumns(
        {name: col(names[0])[name] for name in names}
    )


def nest_columns(documents: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return documents.select("text", F.struct("*").alias("row"))


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def count_below(
    bounds: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the ascending ``bounds`` that are less than ``value`` using binary search. Null input returns 0."""
    bounds_array = array_literal(bounds, element_type)
    strides = [2**bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(array_literal(strides, "int"), lit(0), advance)


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an array. Uses doubling strides because appending would copy the array at every step."""
    return _prefix_scan(
        values, lambda value, previous: value + coalesce(previous, lit(0))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    def scan_level(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(acc, lambda value, i: combine(value, get(acc, i - stride)))

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let_bind(
        values, lambda array: aggregate(get_levels(array), array, scan_level)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``value`` and ``end``.

    The pattern must not match the empty string.
    """

    def add_end_offsets(values: Column) -> Column:
        strides = zip_with(
            split(text, pattern), values, lambda gap, value: length(gap) + length(value)
        )
        ends = when(size(values) > 0, prefix_sums(array_compact(strides))).otherwise(
            F.array()
        )
        return zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let_bind(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of ``start`` and ``end`` structs."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: (i == 0) | (start > get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let_bind(
        sort_array(spans),
        lambda sorted_spans: let_bind(
            _prefix_scan(sorted_spans["end"], greatest),
            partial(merge_sorted, sorted_spans),
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace the given spans of the text. Spans must be sorted by ``start``; overlapping or adjacent ones are merged."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes,
                start * _CODE_POINT_BYTES + 1,
                (end - start) * _CODE_POINT_BYTES,
            )
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
        ends = array_append(spans["start"], length(text))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        retained_gaps = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        return array_join(
            transform(
                retained_gaps, lambda gap: decode_slice(gap["start"], gap["end"])
            ),
            replacement,
        )

    # UTF-32 is fixed-width, so seeking to an offset does not require scanning the text from the start.
    return when(
        size(spans) > 0, let_bind(encode(text, "UTF-32"), rebuild_text)
    ).otherwise(text)
