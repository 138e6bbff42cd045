"""Byte-level BPE: encode text to token ids and offsets, and decode ids losslessly back to bytes.

A rank file in ``tiktoken`` format is converted to a ``tokenizers`` tokenizer. That library merges characters
rather than bytes, so each byte is mapped to a printable character; decoding reverses the mapping.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from telegrid.llm.batches import (
    flat_bytes,
    map_texts,
    sizes_to_offsets,
    slice_by_size,
    to_binary,
    to_lists,
    to_structs,
)
from telegrid.llm.columns import null_to_empty, with_fields
from telegrid.llm.encoding import ENCODING_SLICE_BYTES, Encoder
from telegrid.llm.sharing import cache_per_worker
from telegrid.llm.words import is_utf8_start_byte

# Pre-tokenisation pattern. BPE merges are applied separately within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "packed_ids": "binary",
    "decoded_bytes": "binary",
}

_IDS_PER_STEP = 2**20


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused = iter(range(256, 512))
    return [chr(byte if byte in visible else next(unused)) for byte in range(256)]


def tokenizer_from_ranks(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Build a tokenizer from ``<base64 token> <rank>`` lines. Token pairs merge at the rank of their concatenation."""
    byte_to_char = bytes_to_unicode()
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    pairs = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in pairs if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), byte_level]
    )
    return tokenizer


class Codec:
    """An encoder for one vocabulary, with lookup tables for recovering bytes and character offsets from token ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.encoder = Encoder(
            tokenizer_from_ranks(rank_file, pattern), by_word=pattern == SPLIT_PATTERN
        )
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        vocab = self.encoder.tokenizer.get_vocab()
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        # The extra entry after the last id is the fallback for out-of-vocabulary ids.
        unknown = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [id_to_bytes.get(i, unknown) for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        data, offsets = flat_bytes(self._bytes)
        self._characters_begun = np.diff(
            sizes_to_offsets(is_utf8_start_byte(data))[offsets]
        ).astype(np.int32)
        self._characters_touched = self._characters_begun + ~is_utf8_start_byte(
            data[offsets[:-1]]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes. Token bytes are concatenated before any UTF-8 decoding."""
        data, token_offsets = flat_bytes(
            self._bytes.take(np.minimum(ids, len(self._bytes) - 1))
        )
        return to_binary(data, token_offsets[offsets])

    def spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in its text. A character split across tokens is in each span."""
        char_offsets = sizes_to_offsets(self._characters_begun.take(ids))
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        return ends - self._characters_touched.take(ids), ends


def encode(
    documents: DataFrame,
    rank_file: str,
    outputs: Sequence[str] = ("token_ids", "token_starts", "token_ends"),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode each ``text`` and add the requested ``outputs``, replacing any existing columns with those names.

    Besides ids and offsets, the available outputs are ``packed_ids`` (the ids as little-endian 32-bit integers) and
    ``decoded_bytes`` (the result of ``decode`` on the ids). Special-token strings are encoded as ordinary text.
    Null text is treated as empty and produces no tokens. Rows are encoded independently.
    """
    ranks = Path(rank_file).read_bytes()
    codec = cache_per_worker(documents.sparkSession, lambda: Codec(ranks, pattern))

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids, offsets = codec().encoder.encode(texts)
        fields = {
            "token_ids": to_lists(ids.view(np.int32), offsets),
            "packed_ids": to_binary(ids, offsets),
        }
        if "token_starts" in outputs or "token_ends" in outputs:
            fields["token_starts"], fields["token_ends"] = (
                to_lists(x, offsets) for x in codec().spans(ids, offsets)
            )
        if "decoded_bytes" in outputs:
            fields["decoded_bytes"] = codec().decode(ids, offsets)
        return to_structs(**{name: fields[name] for name in outputs})

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_fields(
        documents,
        map_texts(encode_slice, null_to_empty("text"), schema, ENCODING_SLICE_BYTES),
        *outputs,
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_bytes`` and ``decoded_text``, replacing any columns with those names.

    Null lists are treated as empty. Null and out-of-vocabulary ids decode to U+FFFD. In ``decoded_text``,
    incomplete UTF-8 sequences caused by missing tokens also become U+FFFD.
    """
    ranks = Path(rank_file).read_bytes()
    codec = cache_per_worker(df.sparkSession, lambda: Codec(ranks))

    @arrow_udf("binary")
    def decode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in arrays:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for chunk in slice_by_size(sizes, _IDS_PER_STEP):
                ids = (
                    id_lists[chunk].flatten().fill_null(-1).to_numpy().astype(np.uint64)
                )
                yield codec().decode(ids, sizes_to_offsets(sizes[chunk]))

    decoded = df.withColumn("decoded_bytes", decode_batches("token_ids"))
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
