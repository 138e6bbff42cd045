"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from telegrid.errors import StorageError
from telegrid.llm.batches import sizes_to_offsets, concat_ranges

FRAME_BYTES = 2**16

# Magic numbers, checksum flag and seek table struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Writes a seekable file, splitting the input into frames of at most ``frame_bytes`` uncompressed bytes."""

    def __init__(self, file: BinaryIO, frame_bytes: int = FRAME_BYTES) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._pending = bytearray()
        self._entries = []

    def write(self, content: bytes) -> None:
        """Buffer ``content`` and flush any full frames."""
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        """Flush the current frame so that the next byte starts a new one."""
        if content := bytes(self._pending[: self._frame_bytes]):
            del self._pending[: self._frame_bytes]
            frame = self._compressor.compress(content)
            self._file.write(frame)
            self._entries.append(
                struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
            )

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self.end_frame()
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Random-access reader that fetches, decompresses and verifies only the frames covering the requested ranges."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        n_frames, *signature = (
            struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, footer_offset))
            if footer_offset > 0
            else [0]
        )
        if (
            signature != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC]
            or n_frames * _ENTRY_BYTES > footer_offset
        ):
            raise StorageError("The file does not end in a seek table with checksums.")
        table = file.read_at(
            n_frames * _ENTRY_BYTES, footer_offset - n_frames * _ENTRY_BYTES
        )
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self._stored_at = sizes_to_offsets(compressed_sizes).tolist()
        self._content_at = sizes_to_offsets(raw_sizes)
        self.size = int(self._content_at[-1])

    def read(self, starts: np.ndarray, sizes: np.ndarray) -> bytes:
        """Read and concatenate byte ranges of the uncompressed content. Every range must be non-empty."""
        first, last = (
            np.searchsorted(self._content_at, pos, "right") - 1
            for pos in (starts, starts + sizes - 1)
        )
        frame_indices = np.unique(concat_ranges(first, last - first + 1))
        content = memoryview(b"".join(map(self._frame, frame_indices)))
        frame_starts = sizes_to_offsets(
            self._content_at[frame_indices + 1] - self._content_at[frame_indices]
        )
        buffer_offsets = (
            frame_starts[np.searchsorted(frame_indices, first)]
            + starts
            - self._content_at[first]
        )
        return b"".join(
            content[start : start + size]
            for start, size in zip(buffer_offsets, sizes, strict=True)
        )

    def _frame(self, index: int) -> bytes:
        start, end = self._stored_at[index : index + 2]
        try:
            content = zstandard.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise StorageError(f"Frame {index} is damaged: {error}") from error
        if _checksum(content) != self._checksums[index]:
            raise StorageError(f"Frame {index} is damaged: its checksum differs.")
        return content
