"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words and searches it for the
benchmark items' windows, one block at a time. Documents are never shuffled, and results do not depend on sharding.

Items are encoded once as hashes of *anchors*: consecutive, non-overlapping n-grams of half the window size, so every
window contains a complete anchor. An item with no anchor in a shard cannot match it and is skipped before tokenization.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    sort_array,
)

from telegrid.llm.batches import (
    flatten_lists,
    map_texts,
    sizes_to_offsets,
    parent_indices,
    lookup_sorted,
    concat_ranges,
    segment_sums,
    split_text_batches,
    to_lists,
    to_structs,
)
from telegrid.llm.columns import null_to_empty, nest_columns, with_fields
from telegrid.llm.fm_index import FMIndex
from telegrid.llm.sharing import share_as_blocks
from telegrid.llm.words import Words, rolling_hashes, is_utf8_start_byte, windows

WINDOW_WORDS = 13

# Small shards are fastest to index, but each is searched for the whole benchmark, so shard size scales with benchmark size.
LEAST_SHARD_BYTES, MOST_SHARD_BYTES = 2**20, 2**24

# A document is contaminated if at least 1 / ONE_IN of its words are hits.
ONE_IN = 20

_FOUND = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: int, end: int>>"
_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_in: int = ONE_IN,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document word
    is a hit if it falls inside a matching window. The added columns overwrite any with the same names:
    ``n_words``, ``n_hit``, ``item_ids`` (distinct matching ids, sorted as strings), ``spans`` (ranges of
    consecutive hits) and ``contaminated``.

    Null and empty texts have no words and are never contaminated. Documents are matched independently. Items with
    the same id are treated as one item, and an item with a null id produces hits but is omitted from ``item_ids``.
    """
    search, default_shard_bytes = _build_searcher(benchmark, window_words)
    matches = map_texts(
        search, null_to_empty("text"), _FOUND, shard_bytes or default_shard_bytes
    )
    return with_fields(
        documents, matches, "n_words", "n_hit", "item_ids", "spans"
    ).withColumns(
        {
            "item_ids": sort_array(array_compact(array_distinct("item_ids"))),
            "contaminated": (col("n_hit") > 0)
            & (one_in * col("n_hit") >= col("n_words")),
        }
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_in: int = ONE_IN,
) -> DataFrame:
    """Drop contaminated rows and remove matching spans from the rest. Rows without hits are unchanged.

    Removing a span joins the surrounding text, which can create a new match. Search and removal therefore repeat
    until no hits remain, and words removed in every pass count towards the contamination threshold.
    """
    search, shard_bytes = _build_searcher(benchmark, window_words)
    cleaned = map_texts(
        partial(_decontaminate_texts, search, one_in),
        null_to_empty("text"),
        "is_kept boolean, text string",
        shard_bytes,
    )
    retained_df = (
        nest_columns(documents).withColumn("cleaned", cleaned).filter("cleaned.is_kept")
    )
    return retained_df.select(
        col("row").withField("text", coalesce("cleaned.text", "text")).alias("row")
    ).select("row.*")


def _build_searcher(
    benchmark: DataFrame, window_words: int
) -> tuple[Callable[[pa.Array], pa.Array], int]:
    """Return the function tasks use to search a shard for benchmark items, and the recommended shard size in bytes."""
    items_df = benchmark.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    anchors = map_texts(
        partial(_extract_anchors, window_words),
        col("text"),
        "anchor_words bigint, anchors array<bigint>",
    )
    load_blocks, benchmark_bytes = share_as_blocks(
        with_fields(items_df, anchors, "anchor_words", "anchors")
    )
    return lambda shard: _search_shard(shard, load_blocks(), window_words), min(
        max(benchmark_bytes, LEAST_SHARD_BYTES), MOST_SHARD_BYTES
    )


def _extract_anchors(window_words: int, texts: pa.Array) -> pa.Array:
    """Return each item's anchor width and anchor hashes.

    Items shorter than the default width get one anchor with a power-of-two width, to limit the number of distinct widths.
    """
    words = Words.of(texts)
    default_width = (window_words + 1) // 2
    word_counts = np.diff(words.offsets)
    widths = np.where(
        word_counts >= default_width,
        default_width,
        2 ** np.log2(np.maximum(word_counts, 1)).astype(np.int64),
    )
    offsets = sizes_to_offsets(word_counts // widths)
    item_idx = parent_indices(offsets)
    starts = (
        words.offsets[item_idx]
        + (np.arange(len(item_idx)) - offsets[item_idx]) * widths[item_idx]
    )
    hashes = rolling_hashes(words.hashes(), starts, starts + widths[item_idx]).view(
        np.int64
    )
    return to_structs(anchor_words=widths, anchors=to_lists(hashes, offsets))


def _filter_by_anchors(
    words: Words, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each block to the items with at least one anchor that occurs in ``words``."""
    hashes = words.hashes()

    @cache
    def get_ngram_hashes(width: int) -> np.ndarray:
        return np.sort(
            rolling_hashes(hashes, slice(None, -width), slice(width, None)).view(
                np.int64
            )
        )

    for items in blocks:
        (anchors, offsets), widths = (
            flatten_lists(items["anchors"]),
            items["anchor_words"].to_numpy(),
        )
        is_match = np.zeros(len(anchors), bool)
        for width in np.unique(widths[np.diff(offsets) > 0]):
            width_mask = np.repeat(widths == width, np.diff(offsets))
            is_match[width_mask] = (
                lookup_sorted(get_ngram_hashes(width), anchors[width_mask]) >= 0
            )
        yield items.filter(segment_sums(is_match, offsets) > 0)


def _decontaminate_texts(
    search: Callable[[pa.Array], pa.Array], one_in: int, texts: pa.Array
) -> pa.Array:
    """Return each text's ``is_kept`` flag and cleaned ``text``, which is null if nothing was removed."""
    matches = search(texts)
    rows = np.arange(len(texts))
    cleaned_texts = np.full(len(texts), None)
    n_words = matches.field("n_words").to_numpy()
    n_removed = np.zeros(len(texts), np.int64)
    while True:
        n_hit = matches.field("n_hit").to_numpy()
        n_removed[rows] += n_hit
        is_kept = (n_removed == 0) | (one_in * n_removed < n_words)
        needs_cleaning = (n_hit > 0) & is_kept[rows]
        if not needs_cleaning.any():
            return to_structs(
                is_kept=is_kept, text=pa.array(cleaned_texts, pa.string())
            )
        rows = rows[needs_cleaning]
        spans = matches.field("spans").filter(needs_cleaning)
        texts = pa.array(
            map(
                _remove_spans,
                texts.filter(needs_cleaning).to_pylist(),
                spans.to_pylist(),
            )
        )
        cleaned_texts[rows], matches = texts.to_numpy(zero_copy_only=False), search(
            texts
        )


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    retained_ranges = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), None],
        strict=True,
    )
    return "".join(text[start:end] for start, end in retained_ranges)


def _search_shard(
    shard: pa.Array, blocks: Iterable[pa.RecordBatch], window_words: int
) -> pa.Array:
    words = Words.of(shard)
    dict_encoded = pc.dictionary_encode(words.spelled())
    # Append a separator to each document so that matches cannot cross document boundaries.
    offsets = words.offsets + np.arange(len(words.offsets))
    symbols = np.full(offsets[-1], _SEPARATOR, np.int32)
    symbols[concat_ranges(offsets[:-1], np.diff(words.offsets))] = (
        dict_encoded.indices.to_numpy() + _FIRST_WORD
    )
    index = FMIndex(symbols)

    coverage_deltas = np.zeros(len(symbols), np.int64)
    matched_docs = [np.zeros(0, np.int64)]
    matched_item_ids = [pa.array([], pa.string())]
    for items in split_text_batches(_filter_by_anchors(words, blocks)):
        item_words = Words.of(items["text"])
        vocab_idx = pc.index_in(item_words.spelled(), dict_encoded.dictionary)
        starts, ends, window_offsets = windows(item_words.offsets, window_words)
        first_rows, counts = index.search(
            pc.add(vocab_idx, _FIRST_WORD).fill_null(-1).to_numpy(), starts, ends
        )
        if not counts.any():
            continue
        # Deduplicate the matching windows so that each is located only once.
        matched_windows = np.column_stack([first_rows, counts, ends - starts])[
            counts > 0
        ]
        unique_windows, inverse_idx = np.unique(
            matched_windows, axis=0, return_inverse=True
        )
        positions = index.locate(unique_windows[:, 0], unique_windows[:, 1])
        window_idx = parent_indices(sizes_to_offsets(unique_windows[:, 1]))
        np.add.at(coverage_deltas, positions, 1)
        np.add.at(coverage_deltas, positions + unique_windows[window_idx, 2], -1)
        occurrence_docs = np.searchsorted(offsets, positions, "right") - 1
        doc_idx, item_idx = _join_on_key(
            (window_idx, occurrence_docs),
            (inverse_idx, parent_indices(window_offsets)[counts > 0]),
        )
        matched_docs.append(doc_idx)
        matched_item_ids.append(items["item_id"].take(item_idx).cast(pa.string()))

    matched_docs = np.concatenate(matched_docs)
    is_hit = np.cumsum(coverage_deltas) > 0
    item_offsets = sizes_to_offsets(np.bincount(matched_docs, minlength=len(shard)))
    return to_structs(
        n_words=np.diff(words.offsets),
        n_hit=np.diff(sizes_to_offsets(is_hit)[offsets]),
        item_ids=to_lists(
            pa.concat_arrays(matched_item_ids).take(np.argsort(matched_docs)),
            item_offsets,
        ),
        spans=_merge_hit_spans(is_hit, offsets, words),
    )


def _join_on_key(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Inner join two ``(keys, values)`` inputs on key and return the distinct pairs of left and right values."""
    (left_keys, left_values), (right_keys, right_values) = _distinct_pairs(
        *left
    ), _distinct_pairs(*right)
    starts, ends = (
        np.searchsorted(right_keys, left_keys, side) for side in ("left", "right")
    )
    return _distinct_pairs(
        np.repeat(left_values, ends - starts),
        right_values[concat_ranges(starts, ends - starts)],
    )


def _distinct_pairs(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.array(np.divmod(np.unique(values << 32 | other), 2**32))


def _merge_hit_spans(is_hit: np.ndarray, offsets: np.ndarray, words: Words) -> pa.Array:
    """Merge each document's consecutive hits into code point spans, from the first word's start to the last word's end."""
    hit_starts, hit_ends = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )
    doc_idx = np.searchsorted(offsets, hit_starts, "right") - 1
    continuation_offsets = np.flatnonzero(~is_utf8_start_byte(words.data))
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.text_offsets[doc_idx],
            words.starts[hit_starts - doc_idx],
            words.ends[hit_ends - doc_idx - 1],
        )
    )
    spans = to_structs(
        start=(start - text_start).astype(np.int32),
        end=(end - text_start).astype(np.int32),
    )
    return to_lists(spans, np.searchsorted(hit_starts, offsets))
