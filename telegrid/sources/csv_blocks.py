"""Parse a CSV stream in blocks of complete records.

Records end in LF or CRLF; a bare CR is treated as data. Blank lines are skipped. Empty fields and missing trailing
fields are null. Blocks are parsed with Arrow wherever it follows these rules. The remaining blocks, such as those
with a short record or a bare CR, fall back to field-by-field parsing.
"""

import codecs
import contextlib
import itertools
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv

BLOCK_BYTES = 2**22

_QUOTED = rb'"((?:[^"]++|"")*+)"'
_FIELD = re.compile(rb'(?:%s|(?!"))([^,\n]*?)(,|\r?\n)' % _QUOTED)
_ANY_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_WHOLE_RECORDS = re.compile(rb"(?:%s(?:,%s)*+\n)*+" % (_ANY_FIELD, _ANY_FIELD))


def read_blocks(
    stream: BinaryIO, reader_index: int = 0, n_readers: int = 1
) -> Iterator[pa.Table]:
    """Yield Arrow tables of string columns named from the header. The first reader always yields at least one.

    Blocks are assigned round-robin to readers of the same input. Each reader scans for all block boundaries, since
    whether a line break is quoted depends on the preceding data, but parses only its own blocks.

    Raises ``ValueError`` for invalid UTF-8, a missing header, an unclosed quote or a record with too many fields.
    """
    header, reader_cycle = None, itertools.cycle(range(n_readers))
    for block in _split_blocks(stream):
        if header is None:
            header, header_end = next(_records(block), (None, 0))
            block = block[header_end:]
        if header is not None and next(reader_cycle) == reader_index:
            yield _parse_block(block, len(header)).rename_columns(
                [name or "" for name in header]
            )
    if header is None:
        raise ValueError("There is no header.")


def _split_blocks(stream: BinaryIO) -> Iterator[bytes]:
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    chunk = True
    while chunk:
        chunk = stream.read(max(BLOCK_BYTES, len(remainder)))
        buffer = remainder + (chunk or b"\r\n")
        block_end = (
            _WHOLE_RECORDS.match(buffer).end()
            if b'"' in buffer
            else buffer.rfind(b"\n") + 1
        )
        if chunk or remainder:
            yield buffer[:block_end]
        remainder = buffer[block_end:]
    if remainder:
        raise ValueError("A quote is not closed.")


def _parse_block(block: bytes, n_columns: int) -> pa.Table:
    schema = pa.schema([(str(index), pa.string()) for index in range(n_columns)])
    if block.count(b"\r") == block.count(b"\r\n") and not block.startswith(
        codecs.BOM_UTF8
    ):
        with contextlib.suppress(pa.ArrowInvalid):
            return csv.read_csv(
                pa.BufferReader(block),
                csv.ReadOptions(
                    use_threads=False,
                    block_size=len(block) + 1,
                    column_names=schema.names,
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(
                    column_types=schema, null_values=[""], strings_can_be_null=True
                ),
            )
    records = [fields for fields, _ in _records(block)]
    if any(len(fields) > n_columns for fields in records):
        raise ValueError("A record is longer than the header.")
    return pa.Table.from_pylist(
        [dict(zip(schema.names, fields, strict=False)) for fields in records], schema
    )


def _records(block: bytes) -> Iterator[tuple[list[str | None], int]]:
    """Yield each record's fields and its end offset in the block."""
    fields = []
    for field_match in _FIELD.finditer(block):
        quoted, unquoted, delimiter = field_match.groups()
        if fields or unquoted or quoted is not None or delimiter == b",":
            fields.append(
                ((quoted or b"").replace(b'""', b'"') + unquoted).decode() or None
            )
        if fields and delimiter != b",":
            yield fields, field_match.end()
            fields = []
