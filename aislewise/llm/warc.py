"""Read web archives (WARC, ISO 28500) into a DataFrame with one row per record.

Archives are streamed, so a task holds one record at a time. Reading resumes after corrupt data: at
the next gzip member if decompression fails, and otherwise at the next line that starts a record.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.tasks import arrow_path
from aislewise.sources.tables import arrow_schema

DAMAGED = "damaged"
DEFAULT_RECORD_BYTES = 128 << 20

_RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date string, "
    "payload_digest string, truncated boolean, status int, "
    "headers array<struct<name string, value string>>, payload binary"
)
_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"

_HEADER_FIELD = re.compile(r"^([^:\s]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_HEADER_END = re.compile(rb"\n\r?\n")
_WARC_VERSION = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_RECORD_TERMINATOR = re.compile(rb"(\r?\n){2}|\s*(WARC/|\Z)")
_NON_WHITESPACE = re.compile(rb"\S")
# Enough bytes to match these patterns or the gzip magic number.
_LOOKAHEAD_BYTES = 16


def read_warc(
    spark: SparkSession, path: str, record_bytes: int = DEFAULT_RECORD_BYTES
) -> DataFrame:
    """Read the records of the plain or gzipped archives at `path`. See `parse_warc` for the output.

    Only the paths pass through Spark. Tasks open the files with PyArrow, so any size is supported.
    """

    def open_archive(row: dict) -> pa.NativeFile:
        file_system, file_path = arrow_path(row["name"])
        return file_system.open_input_file(file_path)

    paths_df = (
        spark.read.format("binaryFile").load(path).select(F.col("path").alias("name"))
    )
    return _parse_archives(paths_df, open_archive, record_bytes)


def parse_warc(
    archives: DataFrame, record_bytes: int = DEFAULT_RECORD_BYTES
) -> DataFrame:
    """Parse the archives in the binary column `content`. Null or empty archives yield no rows.

    `status`, `headers` and `payload` come from the record's HTTP response; for any other record,
    the payload is its content block. An unparseable date is null. A corrupt or truncated section,
    or a record whose declared length exceeds `record_bytes`, yields one row with `warc_type`
    "damaged". Its `record_id` holds the archive name, the number of preceding rows and the error.
    """
    content = F.coalesce("content", F.lit(b""))
    named_df = archives.select(
        F.hex(F.xxhash64(content)).alias("name"), content.alias("content")
    )
    return _parse_archives(
        named_df, lambda row: pa.BufferReader(row["content"]), record_bytes
    )


def _parse_archives(
    archives: DataFrame, open_archive: Callable, record_bytes: int
) -> DataFrame:
    schema = arrow_schema(_RECORD_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            with open_archive(archive) as source:
                for row in iter_archive_records(source, archive["name"], record_bytes):
                    rows.append(row)
                    buffered_bytes += 1024 + len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records_df = archives.mapInArrow(parse_partition, _RECORD_SCHEMA)
    return records_df.withColumn("warc_date", F.col("warc_date").try_cast("timestamp"))


def iter_archive_records(
    source: pa.NativeFile, name: str, record_bytes: int
) -> Iterator[dict]:
    """Yield the rows of one archive. Runs within a task."""
    is_gzipped = source.read_at(2, 0) == _GZIP_MAGIC[:2]
    source.seek(0)
    chunks = (
        _decompress_members(source)
        if is_gzipped
        else iter(lambda: source.read(_READ_BYTES), b"")
    )
    n_rows, is_damaged = 0, False
    for first_chunk in chunks:
        for record in _SegmentReader(chain([first_chunk], chunks)).records(
            record_bytes
        ):
            was_damaged = is_damaged
            is_damaged = isinstance(record, str)
            if is_damaged:
                record = {
                    "warc_type": DAMAGED,
                    "record_id": f"{name}, after {n_rows} rows: {record}",
                }
            if not (is_damaged and was_damaged):
                n_rows += 1
                yield record


def _decompress_members(source: pa.NativeFile) -> Iterator[bytes | None]:
    """Yield decompressed chunks of successive gzip members, and `None` for each corrupt member."""
    data = b""
    while data := data or source.read(_READ_BYTES):
        start = source.tell() - len(data)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            while not decompressor.eof:
                data = data or source.read(_READ_BYTES)
                content = decompressor.decompress(data, _MAX_HEADER_BYTES)
                if not (data or content):
                    raise EOFError
                yield content
                data = decompressor.unused_data or decompressor.unconsumed_tail
        except (zlib.error, EOFError):
            yield None
            source.seek(_find_next_member(source, start + 1))
            data = b""


def _find_next_member(source: pa.NativeFile, start: int) -> int:
    for offset in range(start, source.size(), _READ_BYTES):
        if (
            index := source.read_at(_READ_BYTES + _LOOKAHEAD_BYTES, offset).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return offset + index
    return source.size()


class _SegmentReader:
    """Reads an archive up to EOF or the next corrupt gzip member, buffering only as needed."""

    def __init__(self, chunks: Iterator[bytes | None]):
        self._chunks = chunks
        self._data = bytearray()
        self._is_broken = False

    def records(self, record_bytes: int) -> Iterator[dict | str]:
        """Yield each record, or an error message if it cannot be parsed."""
        while self._skip_to(_NON_WHITESPACE):
            try:
                yield self._take_record(record_bytes)
            except ValueError as error:
                yield str(error)
                del self._data[:1]
                self._skip_to(_WARC_VERSION)
        if self._is_broken:
            yield "broken compression"

    def _take_record(self, record_bytes: int) -> dict:
        data = self._data
        self._fill(_LOOKAHEAD_BYTES)
        if not _WARC_VERSION.match(data):
            raise ValueError("not the start of a record")
        while not (header_end := _HEADER_END.search(data)):
            if len(data) > _MAX_HEADER_BYTES or not self._fill(len(data) + 1):
                raise ValueError("a header without an end")
        start = header_end.end()
        if _WARC_VERSION.search(data, 1, start):
            raise ValueError("a header that is cut short")
        warc_headers = {
            name.lower(): value for name, value in _fields(data[:start], "utf-8")
        }
        length = warc_headers.get("content-length", "")
        if not (length.isdecimal() and int(length) <= record_bytes):
            raise ValueError(f"no length of up to {record_bytes} bytes")
        end = start + int(length)
        self._fill(end + _LOOKAHEAD_BYTES)
        if len(data) < end or not _RECORD_TERMINATOR.match(data, end):
            raise ValueError("a block that does not have its length")
        block = bytes(data[start:end])
        del data[:end]
        return _build_record(warc_headers, block)

    def _fill(self, size: int) -> bool:
        """Try to buffer at least `size` bytes, and return whether that many are available."""
        if len(self._data) < size and not self._is_broken:
            for chunk in self._chunks:
                self._is_broken = chunk is None
                self._data += chunk or b""
                if self._is_broken or len(self._data) >= size:
                    break
        return len(self._data) >= size

    def _skip_to(self, pattern: re.Pattern) -> bool:
        while not (match := pattern.search(self._data)):
            del self._data[:-_LOOKAHEAD_BYTES]
            if not self._fill(len(self._data) + 1):
                self._data.clear()
                return False
        del self._data[: match.start()]
        return True


def _build_record(warc_headers: dict[str, str], block: bytes) -> dict:
    status_match = _HTTP_STATUS.match(block)
    http_headers = []
    payload = block
    if status_match:
        raw_headers, payload, *_ = *_HEADER_END.split(block, maxsplit=1), b""
        http_headers = _fields(raw_headers, "latin-1")
    return {
        "record_id": warc_headers.get("warc-record-id"),
        "warc_type": warc_headers.get("warc-type"),
        "target_uri": warc_headers.get("warc-target-uri", "").strip("<>") or None,
        "warc_date": warc_headers.get("warc-date"),
        "payload_digest": warc_headers.get("warc-payload-digest"),
        "truncated": "warc-truncated" in warc_headers,
        "status": status_match and int(status_match[1]),
        "headers": http_headers,
        "payload": payload,
    }


def _fields(raw_headers: bytes, encoding: str) -> list[tuple[str, str]]:
    text = raw_headers.decode(encoding, "replace")
    if "\n " in text or "\n\t" in text:
        text = _HEADER_CONTINUATION.sub(" ", text)
    return [(name, value.rstrip()) for name, value in _HEADER_FIELD.findall(text)]
