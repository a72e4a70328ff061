"""Read and write web pages as WARC 1.1 files, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from silverpay.llm import files, tasks
from silverpay.storage.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_HTTP_NO_CONTENT = b"HTTP/1.1 204 No Content\r\n\r\n"
_READ_BYTES = 1 << 14

# Supported block digest algorithms. Verification is skipped for missing or unsupported digests.
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset do not form a complete, valid record."""


@dataclass(frozen=True)
class Record:
    """A byte range of a WARC file: a parsed record, or corrupt data if ``headers`` is None."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    block: bytes = b""

    @property
    def page_id(self) -> int | None:
        raw_id = (self.headers or {}).get("page-id", "")
        return int(raw_id) if raw_id.removeprefix("-").isdecimal() else None

    @property
    def url(self) -> str | None:
        target_uri = (self.headers or {}).get("warc-target-uri")
        return None if target_uri == _PLACEHOLDER_URL else target_uri

    @property
    def html(self) -> str | None:
        if self.block == _HTTP_NO_CONTENT:
            return None
        return self.block.partition(_BLANK_LINE)[2].decode(errors="replace")


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime, *, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as response records into a new or empty folder.

    Returns one row per ``file`` with its ``records`` and ``bytes`` counts. Output rolls over to a
    new file once the current one reaches ``file_bytes``. ``captured_at`` must be in UTC.

    Each row becomes one record, without deduplication. Nulls round-trip, and spaces, control and
    non-ASCII characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces no files. A retried task overwrites its own files.
    """
    folder = files.create_output_folder(pages.sparkSession, path)
    write = partial(
        _write_files, folder.url(), f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    pages_df = tasks.repartition_if_small(pages.select("page_id", "url", "html"))
    return materialize(
        tasks.map_rows(pages_df, write, "file string, records long, bytes long")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's responses as ``page_id``, ``url``, ``html``, ``file`` and ``offset``.

    Corrupt byte ranges are skipped; ``fixity.audit_replicas`` reports them.
    """

    def read_partition(file_entries: Iterator[dict]) -> Iterator[tuple]:
        for entry in file_entries:
            with files.open_file(entry["path"]) as file:
                for record in iter_records(file):
                    if record.headers and record.headers.get("warc-type") == "response":
                        yield record.page_id, record.url, record.html, entry[
                            "file"
                        ], record.offset

    schema = "page_id long, url string, html string, file string, offset long"
    return tasks.map_rows(list_warc_files(spark, path), read_partition, schema)


def list_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """List each archive's ``path`` and ``file`` name, balanced by size, without reading it."""
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    return files_df.selectExpr("path", "substring_index(path, '/', -1) AS file")


def iter_records(file: BinaryIO, *, with_blocks: bool = True) -> Iterator[Record]:
    """Yield the records and corrupt byte ranges that make up a file.

    A record is valid if its gzip member is intact and its block matches the declared length and
    digest. After corrupt data, reading resumes at the next gzip header. If ``with_blocks`` is
    false, blocks are verified while streaming and never held in memory.
    """
    offset, size = 0, file.seek(0, 2)
    while offset < size:
        file.seek(offset)
        try:
            headers, block = _parse_record(_decompress_member(file), with_blocks)
            record = Record(offset, file.tell() - offset, headers, block)
        except (zlib.error, _CorruptRecordError):
            record = Record(offset, _find_next_gzip_header(file, offset) - offset)
        yield record
        offset += record.length


def _write_files(
    url: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    members = (
        _build_gzip_member(f"{partition_id}/{i}", date, **page)
        for i, page in enumerate(pages)
    )
    for file_index, first_member in enumerate(members):
        name = f"part-{partition_id:06d}-{file_index:04d}.warc.gz"
        count = 0
        size = 0
        with files.created(f"{url}/{name}") as file:
            for member in chain([first_member], members):
                file.write(member)
                count, size = count + 1, size + len(member)
                if size >= file_bytes:
                    break
        yield name, count, size


def _build_gzip_member(
    place: str, date: str, page_id: int | None, url: str | None, html: str | None
) -> bytes:
    block = _HTTP_NO_CONTENT if html is None else _HTTP_OK + html.encode()
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{place}/{digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL if url is None else quote(url, safe=string.punctuation)
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _decompress_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the next gzip member, then position the file just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise _CorruptRecordError
        yield decompressor.decompress(compressed)
    file.seek(-len(decompressor.unused_data), 1)


def _parse_record(
    chunks: Iterator[bytes], with_block: bool
) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its headers and block (empty unless ``with_block`` is set)."""
    headers, remainder = _parse_headers(chunks)
    label, _, expected = headers.get("warc-block-digest", "").partition(":")
    algorithm = label.lower().replace("-", "")
    hasher = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None
    block_chunks = []
    bytes_left = int(headers["content-length"])
    for chunk in chain([remainder], chunks):
        content = chunk[: max(bytes_left, 0)]
        bytes_left = bytes_left - len(chunk)
        if hasher:
            hasher.update(content)
        if with_block:
            block_chunks.append(content)
    if bytes_left not in (0, -len(_BLANK_LINE)) or (
        hasher and not _digest_matches(expected, hasher.digest())
    ):
        raise _CorruptRecordError
    return headers, b"".join(block_chunks)


def _parse_headers(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and any bytes read past them."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if _BLANK_LINE in buffer or not b"WARC/".startswith(buffer[:5]):
            break
    header_bytes, _, remainder = buffer.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if (
        not header_bytes.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise _CorruptRecordError
    return headers, remainder


def _digest_matches(expected: str, digest: bytes) -> bool:
    """Check whether ``expected`` is ``digest`` in base 16, 32 or 64; archives use all three."""
    encodings = (
        base64.b16encode(digest),
        base64.b32encode(digest),
        base64.b64encode(digest),
    )
    return expected.encode().rstrip(b"=").lower() in (
        enc.rstrip(b"=").lower() for enc in encodings
    )


def _find_next_gzip_header(file: BinaryIO, offset: int) -> int:
    """Return the position of the next gzip header after ``offset``, or EOF if there is none."""
    chunk_start = file.seek(offset + 1)
    while len(chunk := file.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (match_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return chunk_start + match_index
        chunk_start = file.seek(chunk_start + len(chunk) - len(_GZIP_MAGIC) + 1)
    return chunk_start + len(chunk)
