"""Tokenize Arrow string arrays with the ``tokenizers`` library."""

import itertools
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from telegrid.llm.batches import flat_bytes, sizes_to_offsets, to_binary
from telegrid.llm.words import rolling_hashes

ENCODING_SLICE_BYTES = 2**21
MEMO_BYTES = 64 * 2**20

_WORDS_PER_CALL = 256
# Where a byte pair allows a split: between the two bytes, or before the first.
_BETWEEN, _BEFORE = 1, 2
# Bytes that never start a whitespace character: visible ASCII and the lead bytes of non-whitespace UTF-8 sequences.
_NEVER_SPACE = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}
# The Latin letters, which neither combine with nor change adjacent characters under any common normalization.
_LATIN = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def probe_char_normalization(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table that maps characters to the form the tokenizer's model receives.

    The table covers a leading space and each Latin letter that never splits a word, and is derived by probing the
    tokenizer's normalizer and pre-tokenizer. It is empty if they do more than map such words character by character,
    or if an added token could occur inside one.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        set(content) <= {" ", *_LATIN} for content in added_tokens
    ):
        return {}
    normalized_letters = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN}
    char_map = {
        letter: normalized
        for letter, normalized in normalized_letters.items()
        if pre_tokenize(f"a{letter}a") == [f"a{normalized}a"]
    }
    table = str.maketrans(
        {**char_map, " ": "".join(pre_tokenize(" a")).removesuffix("a")}
    )
    word = "".join(char_map)
    return (
        table
        if word
        and all(
            pre_tokenize(probe) == [probe.translate(table)]
            for probe in (word, f" {word}")
        )
        else {}
    )


class WordCache:
    """Cache of packed token ids per word, stored in flat arrays. Lookups use the hash and then verify the bytes."""

    def __init__(self) -> None:
        # Store the empty word as a sentinel under the maximum hash so that binary search always returns a valid index.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._words = self._ids = pa.array([b""], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    @property
    def nbytes(self) -> int:
        """Memory used by the cache entries, in bytes."""
        return sum(
            array.nbytes for array in (self._hashes, self._rows, self._words, self._ids)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``. Cache misses are computed with ``encode`` and then cached."""
        data, offsets = flat_bytes(words)
        hashes = rolling_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        rows = self._rows[positions]
        misses = order[
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)[
                order
            ]
        ]
        if len(misses):
            new_words, rows[misses] = words.take(misses), len(self) + np.arange(
                len(misses)
            )
            self._ids = pa.concat_arrays([self._ids, encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._ids.take(rows)


class Encoder:
    """Encodes texts without adding special tokens.

    With ``by_word``, each distinct word is tokenized once rather than at every occurrence, which is about ten
    times faster. The ids are identical provided that the tokenizer itself always splits before a space that
    starts a word and between an ASCII letter or digit and ASCII punctuation or whitespace, as the common
    byte-level patterns do, and has no special handling for the start of a text. Words with only Latin letters are
    translated with the table from ``probe_char_normalization`` and passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, *, by_word: bool) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self._by_word = tokenizer, by_word
        self._memo = WordCache()
        self._model = Tokenizer(tokenizer.model)
        self._spellings = probe_char_normalization(tokenizer)
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = set(string.punctuation + string.whitespace) - set(
            added_token_chars
        )
        alphanumeric = string.ascii_letters + string.digits
        split_table = np.zeros((256, 256), np.uint8)
        split_table[
            np.ix_(list(map(ord, alphanumeric)), list(map(ord, delimiters)))
        ] = _BETWEEN
        split_table[ord(" "), list(_NEVER_SPACE)] = _BEFORE * (" " in delimiters)
        self._cuts = split_table.ravel()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and each text's offsets into it. Texts must not be null."""
        if not self._by_word:
            encoded = (
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            data, offsets = flat_bytes(
                pa.array(
                    [np.array(ids, "<u4").tobytes() for ids in encoded], pa.binary()
                )
            )
            return data.view("<u4"), offsets // 4
        words, first_word_idx = self._words(texts)
        dict_encoded = pc.dictionary_encode(words)
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = WordCache()
        ids_by_word = self._memo.ids_of(dict_encoded.dictionary, self._encode_new).cast(
            pa.large_binary()
        )
        data, offsets = flat_bytes(ids_by_word.take(dict_encoded.indices))
        return data.view("<u4"), offsets[first_word_idx] // 4

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flat_bytes(texts)
        split_types = np.empty(len(data) + 1, np.uint8)
        split_types[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        split_types[offsets] = _BETWEEN
        is_boundary = split_types == _BETWEEN
        is_boundary[:-1] |= split_types[1:] == _BEFORE
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        words, letters = words.cast(pa.string()), "".join(
            map(chr, self._spellings)
        ).replace(" ", "")
        if not letters:
            return _encode_packed_ids(self.tokenizer, words.to_pylist())
        is_latin = pc.match_substring_regex(words, f"^ ?[{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        words = words.to_numpy(zero_copy_only=False)
        normalized = [word.translate(self._spellings) for word in words[is_latin]]
        ids = [
            _encode_packed_ids(self._model, normalized),
            _encode_packed_ids(self.tokenizer, words[~is_latin].tolist()),
        ]
        positions = (
            np.where(
                is_latin, np.cumsum(is_latin), len(normalized) + np.cumsum(~is_latin)
            )
            - 1
        )
        return pa.concat_arrays(ids).take(positions)


def _encode_packed_ids(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    ids = [np.zeros(0, "<u4")]
    sizes = [np.zeros(0, np.int64)]
    for batch in itertools.batched(words, _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<u4"))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_binary(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))
