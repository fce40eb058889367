"""Strict RFC 4180 parsing of CSV chunks on executors.

Spark's and Python's readers both accept a quote inside an unquoted field and end a record at a lone
carriage return. This parser rejects the former and treats the latter as data. A byte is quoted if an odd
number of quotes precede it, so a chunk can be validated and split with a few vectorised operations.
"""

import codecs
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

QUOTE, COMMA, CR, LF = b'",\r\n'

# Close to Spark's size limit for a single value. In practice, exceeding it indicates an unclosed quote.
MAX_RECORD_BYTES = 1 << 30


def read_chunks(stream: BinaryIO, chunk_size: int) -> Iterator[bytes]:
    """Yield chunks of about ``chunk_size`` bytes that end on record boundaries, skipping any byte order mark."""
    block = (stream.read(len(codecs.BOM_UTF8)) + stream.read(chunk_size)).removeprefix(
        codecs.BOM_UTF8
    )
    pending, in_quotes = bytearray(), False
    while block:
        data = np.frombuffer(block, np.uint8)
        quoted_mask = _quoted_mask(data) ^ in_quotes
        if (
            split_offset := np.flatnonzero((data == LF) & ~quoted_mask).max(initial=-1)
            + 1
        ):
            yield bytes(pending) + block[:split_offset]
            pending.clear()
        pending += block[split_offset:]
        if len(pending) > MAX_RECORD_BYTES:
            raise ValueError(
                f"a record goes on for more than {MAX_RECORD_BYTES:,} bytes"
            )
        block = stream.read(chunk_size)
        in_quotes = quoted_mask[-1]
    if pending:
        yield bytes(pending) + b"\r\n"


def find_validated_record_ends(chunk: bytes) -> np.ndarray:
    """Return each record's end offset, skipping empty lines. Raise ``ValueError`` on invalid UTF-8 or quoting."""
    chunk.decode()
    data = np.frombuffer(chunk, np.uint8)
    quote_offsets = np.flatnonzero(data == QUOTE)
    if len(quote_offsets) % 2:
        raise ValueError("a quote is never closed")
    before = data[quote_offsets[::2] - 1]
    after = quote_offsets[1::2] + 1
    after = np.where(
        (data[after] == CR) & (data.take(after + 1, mode="clip") == LF), LF, data[after]
    )
    if not np.isin(np.concatenate([before, after]), [QUOTE, COMMA, LF]).all():
        raise ValueError("a quote stands in the middle of a field")
    line_ends = np.flatnonzero(data == LF)
    line_ends = line_ends[np.searchsorted(quote_offsets, line_ends) % 2 == 0]
    return line_ends[_non_empty_line_mask(data, line_ends)] + 1


def split_records(chunk: bytes) -> pa.ListArray:
    """Parse a validated chunk into one list of fields per record."""
    data = np.frombuffer(chunk, np.uint8)
    is_quote = data == QUOTE
    quoted_mask = _quoted_mask(data)
    ends_record = (data == LF) & ~quoted_mask
    ends_field = ends_record | ((data == COMMA) & ~quoted_mask)
    # Unescape doubled quotes by keeping only the second one.
    is_syntax = (
        ends_field
        | (is_quote & ~(quoted_mask & np.roll(is_quote, 1)))
        | ((data == CR) & np.roll(ends_record, -1))
    )

    syntax_offsets = np.flatnonzero(is_syntax)
    n_removed_before = np.flatnonzero(ends_field[syntax_offsets])
    field_ends = syntax_offsets[n_removed_before]
    offsets = np.append(0, field_ends - n_removed_before).astype(np.int32)
    fields = pa.StringArray.from_buffers(
        len(field_ends), pa.py_buffer(offsets), pa.py_buffer(data[~is_syntax])
    )
    last_field_indices = np.flatnonzero(ends_record[field_ends])
    records = pa.ListArray.from_arrays(
        np.append(0, last_field_indices + 1).astype(np.int32), fields
    )
    is_non_empty = _non_empty_line_mask(data, field_ends[last_field_indices])
    return records if is_non_empty.all() else records.filter(is_non_empty)


def _quoted_mask(data: np.ndarray) -> np.ndarray:
    return np.logical_xor.accumulate(data == QUOTE)


def _non_empty_line_mask(data: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    return np.diff(line_ends, prepend=-1) > 1 + (data[line_ends - 1] == CR)
