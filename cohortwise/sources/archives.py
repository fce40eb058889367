"""Extract ZIP archives of CSV files on the executors, since Spark has no native ZIP reader.

A compressed member is not splittable, so the task that reads an archive only decompresses and validates it,
emitting small blocks that end on a record boundary. The blocks are then rebalanced across tasks and parsed into
fields. Record counting and type casting are handled by ``operators.records``.

An archive is a row with either its binary ``content`` or a file ``path``. Files are streamed and may be any size.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from cohortwise.functions import csv_text

_METADATA_FIELDS = {
    "archive_id": pa.int64(),
    "member": pa.string(),
    "member_index": pa.int32(),
    "table_name": pa.string(),
    "column_names": pa.list_(pa.string()),
    "first_record": pa.int64(),
}
_QUARANTINE_FIELDS = {
    "problem": pa.string(),
    "content": pa.binary(),
    "path": pa.string(),
}
TEXT_BLOCK_SCHEMA = pa.schema(
    _METADATA_FIELDS | _QUARANTINE_FIELDS | {"text": pa.binary()}
)
CHUNK_SCHEMA = pa.schema(
    _METADATA_FIELDS | _QUARANTINE_FIELDS | {"records": pa.list_(pa.list_(pa.string()))}
)

PIECE_BYTES = 128 * 2**10
BYTES_IN_MEMORY = 4 * 2**20

# Exceptions raised by truncated, corrupt, encrypted or incorrectly encoded archives.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """List a ZIP file, or a directory of them, as a DataFrame of archives. Executors open them through PyArrow."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = (
        reader.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", "*.zip")
        .load(path)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS archive_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS exported_at",
        "path",
    )


def content_digest(archives: DataFrame) -> Column:
    """Return the SHA-256 digest of each archive's content, or null if the content is null."""

    @F.udf("string")
    def hash_file(path: str) -> str:
        with _open_file(path) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    return hash_file("path") if "path" in archives.columns else F.sha2("content", 256)


def extract_archives(
    archives: DataFrame,
    tables: Collection[str] | None = None,
    all_or_nothing: bool = True,
) -> DataFrame:
    """Extract archives into blocks of validated CSV ``text``, keeping only the members of ``tables`` if given.

    Every CSV member yields at least one block, which includes its header. A corrupt archive yields a row with
    the error in ``problem`` and the original archive. With ``all_or_nothing`` that is its only row, at the cost
    of decompressing large archives twice.
    """
    extract_batches = partial(
        _extract_batches, tables=tables, all_or_nothing=all_or_nothing
    )
    archives = archives.select(
        "archive_id", "path" if "path" in archives.columns else "content"
    )
    blocks = archives.mapInArrow(extract_batches, from_arrow_schema(TEXT_BLOCK_SCHEMA))
    return blocks.hint("rebalance", "archive_id", "member", "first_record")


def unpack(archives: DataFrame, tables: Collection[str] | None = None) -> DataFrame:
    """Run ``extract_archives`` and parse each text block into a chunk of ``records``, each a list of fields."""
    return extract_archives(archives, tables).mapInArrow(
        _split_into_records, from_arrow_schema(CHUNK_SCHEMA)
    )


def split_into_columns(blocks: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Parse text blocks into one string column per header. Every block must contain all of ``headers``.

    Records with too few fields are padded with nulls; records with too many raise an error.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            records, column_names = (
                csv_text.split_records(block["text"]),
                block["column_names"],
            )
            offsets, field_counts = (
                records.offsets.to_numpy()[:-1],
                records.value_lengths().to_numpy(),
            )
            if (field_counts > len(column_names)).any():
                record_number = block["first_record"] + np.argmax(
                    field_counts > len(column_names)
                )
                raise ValueError(
                    f"Record {record_number} of {block['member']} has more fields than the header"
                )
            field_indices = [
                pa.array(offsets + pos, mask=field_counts <= pos)
                for pos in map(column_names.index, headers)
            ]
            yield pa.record_batch(
                [records.values.take(indices) for indices in field_indices],
                list(headers),
            )

    return blocks.mapInArrow(
        parse_batches, from_arrow_schema(pa.schema(dict.fromkeys(headers, pa.string())))
    )


def _split_into_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in pa.table(batch).to_batches(
            max(1, BYTES_IN_MEMORY // PIECE_BYTES)
        ):
            chunks = [
                csv_text.split_records(text or b"")
                for text in blocks["text"].to_pylist()
            ]
            offsets = np.cumsum([0, *map(len, chunks)], dtype=np.int32)
            records = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(chunks), mask=blocks["text"].is_null()
            )
            yield blocks.drop_columns(["text"]).append_column("records", records)


def _open_file(path: str) -> BinaryIO:
    """Open a file by its Hadoop path, mapping Hadoop's ``s3a`` scheme to PyArrow's ``s3``."""
    fs, fs_path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
    return fs.open_input_file(fs_path)


def _extract_batches(
    batches: Iterable[pa.RecordBatch],
    tables: Collection[str] | None,
    all_or_nothing: bool,
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for archive in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        for block in _read_or_quarantine(archive, all_or_nothing):
            if tables is None or "problem" in block or block["table_name"] in tables:
                buffer.append({"archive_id": archive["archive_id"], **block})
                buffered_bytes += len(
                    block.get("text") or block.get("content") or block["member"]
                )
            if buffered_bytes >= BYTES_IN_MEMORY:
                yield pa.RecordBatch.from_pylist(buffer, TEXT_BLOCK_SCHEMA)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, TEXT_BLOCK_SCHEMA)


def _read_or_quarantine(archive: dict, all_or_nothing: bool) -> Iterator[dict]:
    with (
        _open_file(archive["path"])
        if "path" in archive
        else io.BytesIO(archive["content"])
    ) as file:
        try:
            yield from (
                _read_validated_blocks(file) if all_or_nothing else _read_blocks(file)
            )
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield {
                **archive,
                "member": "",
                "problem": f"{type(error).__name__}: {error}",
            }


def _read_validated_blocks(file: BinaryIO) -> Iterable[dict]:
    """Validate the entire archive before returning any blocks. Archives too large to buffer are read twice."""
    blocks = _read_blocks(file)
    buffer = []
    buffered_bytes = 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += len(block["text"])
        if buffered_bytes > BYTES_IN_MEMORY:
            deque(blocks, maxlen=0)
            return _read_blocks(file)
    return buffer


def _read_blocks(file: BinaryIO) -> Iterator[dict]:
    with zipfile.ZipFile(file) as archive:
        last_entry_by_name = {
            entry.filename: (index, entry)
            for index, entry in enumerate(archive.infolist())
        }
        for name, (index, entry) in last_entry_by_name.items():
            if name.endswith(".csv"):
                table = name.rpartition("/")[2].removesuffix(".csv")
                with archive.open(entry) as stream:
                    for block in _read_member(stream):
                        yield {
                            "member": name,
                            "member_index": index,
                            "table_name": table,
                            **block,
                        }


def _read_member(stream: BinaryIO) -> Iterator[dict]:
    header, first_record = [], 1
    for text in csv_text.read_chunks(stream, PIECE_BYTES):
        ends = csv_text.find_validated_record_ends(text)
        if not header and len(ends):
            header = csv_text.split_records(text[: ends[0]])[0].as_py()
            text = text[ends[0] :]
            ends = ends[1:]
        if len(ends):
            yield {"column_names": header, "first_record": first_record, "text": text}
            first_record += len(ends)
    if first_record == 1:
        yield {"column_names": header, "first_record": first_record, "text": b""}
