"""Read WARC files (ISO 28500) into one row per record, and write records to WARC files."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, concat_ws, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tastemap.llm.corpus import releasing_shuffles
from tastemap.storage.paths import SharedPath

CRLF = "\r\n"
ROWS_PER_FILE = 20_000

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "warc_fields": _FIELDS_TYPE,
        "start_line": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "error": pa.string(),
    }
)
_FIELD_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
}
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1024
_READ_CHUNK_BYTES = 16 << 10
_BUFFER_BYTES = 256 << 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC_PATTERN = re.compile(rb"\x1f\x8b\x08")
_PADDING_PATTERN = re.compile(rb"\0*")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_CONTINUATION_PATTERN = re.compile(r"\r?\n[ \t]+")
_RECORD_ID_PATTERN = re.compile(r"<[^>]*>")


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into one row per record. Each task loads one file at a time.

    Columns: file, position (the record's index in the file), record_id, record_type, target_uri,
    concurrent_to (a list), refers_to and the remaining warc_fields; start_line (of an HTTP message); fields
    (HTTP headers, or the named fields of a metadata record); and payload, payload_bytes and
    payload_sha256 for the raw content after the HTTP headers. Field names are lowercased, and the
    values of a repeated field are joined with commas. If ``with_payloads`` is false, payload is null.

    Corrupt data produces a row with only file, position and ``error``. Reading resumes at the next record, or
    at the next gzip member after a decompression error. An empty directory returns no rows.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, row in enumerate(_parse_file(content.as_buffer())):
                    batch_bytes += row.get("payload_bytes", 0) + _HEADER_BYTES
                    payload = row.get("payload") if with_payloads else None
                    rows.append(
                        row | {"file": file, "position": position, "payload": payload}
                    )
                    if batch_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(_RECORD_SCHEMA))


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses gzip members from offset ``start``; ``self.start`` tracks the current member."""

    def __init__(self, content: memoryview, start: int):
        self.content = content
        self.start = start
        self.offset = start
        self.member = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self.member.eof:
                self.start = self.offset = _PADDING_PATTERN.match(
                    self.content, self.offset
                ).end()
                if self.offset == len(self.content):
                    return 0
                self.member = zlib.decompressobj(_GZIP_WBITS)
            compressed = self.content[self.offset : self.offset + _READ_CHUNK_BYTES]
            data = self.member.decompress(compressed, len(buffer))
            unread = (
                self.member.unused_data
                if self.member.eof
                else self.member.unconsumed_tail
            )
            self.offset += len(compressed) - len(unread)
            if not (compressed or data):
                raise zlib.error("the file ends inside a member")
        buffer[: len(data)] = data
        return len(data)


def _parse_file(content: pa.Buffer) -> Iterator[dict]:
    if magic_match := _GZIP_MAGIC_PATTERN.match(content):
        in_corrupt_region = False
        while magic_match:
            reader = _GzipMemberReader(memoryview(content), magic_match.start())
            try:
                for row in _parse_records(io.BufferedReader(reader, _BUFFER_BYTES)):
                    in_corrupt_region = False
                    yield row
                return
            except zlib.error as exc:
                if not in_corrupt_region:
                    yield {"error": f"cannot decompress: {exc}"}
                in_corrupt_region, magic_match = True, _GZIP_MAGIC_PATTERN.search(
                    content, reader.start + 1
                )
    else:
        yield from _parse_records(
            io.BufferedReader(pa.BufferReader(content), _BUFFER_BYTES)
        )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    in_corrupt_region = False
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield {"error": "bytes outside a record"}
            continue
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        warc_fields = _parse_header_fields(b"".join(header_lines))
        length = warc_fields.pop("content-length", "")
        block = (
            _read_up_to(stream, int(length))
            if length.isdecimal() and len(length) < 20
            else None
        )
        in_corrupt_region = block is None or len(block) < int(length)
        yield (
            {"error": "no block of the stated length"}
            if in_corrupt_region
            else _build_record_row(warc_fields, block)
        )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_header_fields(lines: bytes) -> dict[str, str]:
    fields = {}
    for line in _LINE_CONTINUATION_PATTERN.sub(
        " ", lines.decode(errors="replace")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _build_record_row(warc_fields: dict[str, str], block: bytes) -> dict:
    row = {
        column: warc_fields.pop(name, None) for name, column in _FIELD_TO_COLUMN.items()
    }
    row["concurrent_to"] = _RECORD_ID_PATTERN.findall(
        warc_fields.pop("warc-concurrent-to", "")
    )
    content_type = warc_fields.get("content-type", "").lower()
    payload = block
    if content_type.startswith("application/http"):
        head, *body = _BLANK_LINE_PATTERN.split(block, 1)
        start_line, _, headers = head.partition(b"\n")
        row |= {
            "start_line": start_line.decode(errors="replace").strip(),
            "fields": _parse_header_fields(headers),
        }
        payload = b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        row["fields"] = _parse_header_fields(block)
    row |= {"warc_fields": warc_fields, "payload": payload}
    return row | {
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
    }


def format_header_fields(fields: dict[str, Column | str]) -> Column:
    """Format each non-null field as a 'Name: value' line. Values must not contain line breaks."""
    return concat_ws(
        "",
        *(
            concat(lit(f"{name}: "), lit(value), lit(CRLF))
            for name, value in fields.items()
        ),
    )


def build_record(fields: dict[str, Column | str], block: Column) -> Column:
    """Build a record struct for ``write_records``, which adds the Content-Length header."""
    return struct(
        format_header_fields(fields).cast("binary").alias("head"),
        block.cast("binary").alias("block"),
    )


def write_records(df: DataFrame, records: Column, path: str) -> None:
    """Write each row's array of ``build_record`` structs to .warc.gz files in the new directory ``path``.

    Each record is its own gzip member. Using Spark's text writer supports any file system and leaves no partial
    output from failed tasks. The line separator it appends to each row supplies the last member's final zero byte.
    """

    @arrow_udf("binary")
    def compress_records_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            (_compress_records(group.as_py())[:-1] for group in groups), pa.binary()
        )

    writer = df.select(compress_records_udf(records).cast("string")).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    with releasing_shuffles(df.sparkSession):
        writer.text(path, compression="none", lineSep="\0")
    for file in SharedPath(df.sparkSession, path).glob("part-*.txt"):
        file.move_to(
            SharedPath(df.sparkSession, file.uri.removesuffix(".txt") + ".warc.gz")
        )


def _compress_records(records: list[dict[str, bytes]]) -> bytes:
    template = b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
    serialized = (
        template % (record["head"], len(record["block"]), record["block"])
        for record in records
    )
    members = b"".join(
        gzip.compress(data, compresslevel=3, mtime=0) for data in serialized
    )
    # The last byte (the size's high byte) must be zero, so append an empty member after a record of 16 MB or more.
    return members + gzip.compress(b"", mtime=0) if members[-1] else members
