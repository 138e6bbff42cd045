"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram_size`` code points is hashed, and the minimum of every ``window_size`` consecutive hashes is
selected along with its position. Two texts with a common substring of ``gram_size + window_size - 1`` code points
share a selected hash within that substring. Matches shorter than ``gram_size`` are never reported.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from telegrid.llm.batches import (
    map_texts,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    to_lists,
    to_structs,
)
from telegrid.llm.columns import let_bind, null_to_empty, with_fields
from telegrid.llm.words import rolling_hashes

GRAM, WINDOW = 16, 25

_FINGERPRINT_SCHEMA = "struct<hashes: array<bigint>, positions: array<int>>"
_PADDING = 0x110000
_LOW_32_MASK = np.uint64(2**32 - 1)


def fingerprint(
    documents: DataFrame,
    columns: Mapping[str, str] | None = None,
    gram_size: int = GRAM,
    window_size: int = WINDOW,
) -> DataFrame:
    """Add a ``fingerprint`` column with the selected ``hashes`` of ``text`` and their ``positions``, in text order.

    Pass ``columns`` to map other output names to source text columns, all processed in one pass. Existing columns
    with an output name are replaced. Rows are processed independently, so duplicates are preserved. Null or empty
    text has no hashes; text shorter than an n-gram or a window has exactly one. Ties go to the rightmost hash.
    """
    columns = columns or {"fingerprint": "text"}

    def winnow_fields(texts: pa.StructArray) -> pa.Array:
        return to_structs(
            **{
                name: winnow(texts.field(name), gram_size, window_size)
                for name in columns
            }
        )

    texts = struct(
        *(null_to_empty(source).alias(name) for name, source in columns.items())
    )
    schema = ", ".join(f"`{name}` {_FINGERPRINT_SCHEMA}" for name in columns)
    return with_fields(documents, map_texts(winnow_fields, texts, schema), *columns)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    total_size = size(array_distinct(left["hashes"])) + size(
        array_distinct(right["hashes"])
    )
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return let_bind(
        union_size,
        lambda n_union: coalesce(try_divide(total_size - n_union, n_union), lit(1.0)),
    )


def matched_positions(left: Column, right: Column) -> Column:
    """For each shared hash, return its last position in ``left`` and its first position in ``right``.

    The positions are in the struct fields ``one`` and ``other``, respectively.
    """

    def tag_hashes(fingerprints: Column, side: int) -> Column:
        def make_entry(value: Column, position: Column) -> Column:
            return struct(
                value.alias("hash"), lit(side).alias("side"), position.alias("position")
            )

        return zip_with(fingerprints["hashes"], fingerprints["positions"], make_entry)

    def match_adjacent(sorted_entries: Column) -> Column:
        def match_previous(entry: Column, index: Column) -> Column:
            previous = get(sorted_entries, index - 1)
            is_match = (previous["hash"] == entry["hash"]) & (
                previous["side"] < entry["side"]
            )
            return when(
                is_match,
                struct(
                    previous["position"].alias("one"), entry["position"].alias("other")
                ),
            )

        return sort_array(array_compact(transform(sorted_entries, match_previous)))

    return let_bind(
        sort_array(concat(tag_hashes(left, 0), tag_hashes(right, 1))), match_adjacent
    )


def fingerprint_digest(fingerprints: Column) -> Column:
    """Return a 64-character hex digest of each fingerprint, for exact matching."""
    return sha2(
        concat_ws(",", *(xxhash64(lit(seed), fingerprints) for seed in range(4))), 256
    )


def winnow(texts: pa.Array, gram_size: int, window_size: int) -> pa.Array:
    """Compute the fingerprints of non-null texts. Hashes are compared by their upper 32 bits."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    padded_lengths = np.maximum(lengths, gram_size + window_size - 1)
    offsets = sizes_to_offsets(padded_lengths)
    code_points = np.full(offsets[-1], _PADDING, np.uint32)
    code_points[concat_ranges(offsets[:-1], lengths)] = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    hashes = rolling_hashes(
        code_points, slice(0, len(code_points) - gram_size + 1), slice(gram_size, None)
    )

    # A key's lower 32 bits decrease with position, so a window's minimum key is its rightmost minimum hash.
    keys = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    n_grams = np.maximum(lengths - gram_size + 1, 1)
    keys[
        concat_ranges(offsets[:-1] + n_grams, np.maximum(window_size - n_grams, 0))
    ] = np.iinfo(np.uint64).max
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step

    min_keys = keys[
        concat_ranges(
            offsets[:-1],
            np.where(lengths > 0, padded_lengths - gram_size - window_size + 2, 0),
        )
    ]
    indices = (~min_keys[run_starts(min_keys)] & _LOW_32_MASK).astype(np.int64)
    hash_offsets = np.searchsorted(indices, offsets)
    positions = (indices - offsets[parent_indices(hash_offsets)]).astype(np.int32)
    return to_structs(
        hashes=to_lists(hashes[indices].view(np.int64), hash_offsets),
        positions=to_lists(positions, hash_offsets),
    )
