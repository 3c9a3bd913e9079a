"""WARC 1.1 records as streams of chunks: what a task reads from one archive, and writes to its own."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow.fs

from cardsieve.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_MAX_HEAD_BYTES = 16 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 4
_HEADER_ACRONYMS = {"warc", "id", "ip", "uri"}


class Chunk(NamedTuple):
    """A stretch of a record's payload. ``n_bytes`` and ``sha1`` cover the payload up to the chunk's end."""

    record_id: str
    chunk_no: int
    is_last: bool
    headers: Mapping[str, str]
    http_head: bytes | None
    data: bytes
    n_bytes: int | None = None
    sha1: str | None = None


def read_chunks(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    """The chunks of a plain or gzipped archive. An empty payload gives one empty chunk.

    Raises ``ValueError`` if a record is malformed, cut off, or at odds with the SHA-1 that it declares.
    """
    system, location = pyarrow.fs.FileSystem.from_uri(path)
    with io.BufferedReader(system.open_input_stream(location), 1 << 16) as stream:
        try:
            while head := _read_head(stream, _MAX_HEAD_BYTES):
                if head.strip():
                    yield from _read_record_chunks(
                        stream, _parse_head(head), chunk_bytes
                    )
        except (KeyError, ValueError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def write_chunks(
    chunks: Iterable[Chunk], folder: str, file_bytes: int
) -> Iterator[tuple[str, int, int]]:
    """Write records as gzip members of new files, and yield each file's path, number of records and size.

    A file is closed after the record that takes it past ``file_bytes``. Its name is unique, so that two
    attempts of a task never write to the same.
    """
    system, location = pyarrow.fs.FileSystem.from_uri(folder)
    chunks = iter(chunks)
    for opening in chunks:
        name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
        system.create_dir(location)
        with system.open_output_stream(
            f"{location}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for first in chain([opening], chunks):
                member = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
                for part in _serialize_record(first, chunks):
                    stream.write(member.compress(part))
                stream.write(member.flush())
                n_records += 1
                if (size := stream.tell()) >= file_bytes:
                    break
        yield f"{folder}/{name}", n_records, size


def _serialize_record(first: Chunk, following: Iterator[Chunk]) -> Iterator[bytes]:
    fields = {"warc-record-id": first.record_id, **first.headers}
    lines = [
        f"{_format_header_name(name)}: {re.sub(r'[\r\n]+', ' ', value)}"
        for name, value in fields.items()
        if value is not None
    ]
    yield "\r\n".join(["WARC/1.1", *lines]).encode() + _RECORD_END + (
        first.http_head or b""
    )
    missing = int(first.headers["content-length"]) - len(first.http_head or b"")
    for number, chunk in enumerate(chain([first], following)):
        if (chunk.record_id, chunk.chunk_no) != (first.record_id, number):
            break
        missing -= len(chunk.data)
        yield chunk.data
        if chunk.is_last and not missing:
            yield _RECORD_END
            return
    raise ValueError(f"The chunks of {first.record_id} are not complete and in order")


def _format_header_name(name: str) -> str:
    return "-".join(
        word.upper() if word in _HEADER_ACRONYMS else word.title()
        for word in name.split("-")
    )


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """The lines up to and including the next empty one, or the first ``limit`` bytes."""
    head = bytearray()
    while line := stream.readline(limit - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_head(head: bytes) -> dict[str, str]:
    """A record's fields by their lower-cased names. Folded lines are joined, and so are repeated fields."""
    version, *lines = re.split(
        r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace").rstrip())
    )
    if not version.startswith("WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")
    fields = {}
    for name, _, value in (line.partition(":") for line in lines):
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_record_chunks(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = headers.pop("warc-record-id")
    size = int(headers["content-length"])
    http_head = None
    if size < 0:
        raise ValueError(f"{record_id} has a negative length")
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head = _read_head(stream, min(size, _MAX_HEAD_BYTES))
        size -= len(http_head)

    digest, n_bytes = hashlib.sha1(), 0
    for number in count():
        data = stream.read(wanted := min(chunk_bytes, size - n_bytes))
        if len(data) < wanted:
            raise ValueError(f"{record_id} is cut off")
        digest.update(data)
        n_bytes += len(data)
        if n_bytes == size and not _matches_declared_digest(digest.digest(), headers):
            raise ValueError(f"{record_id} does not match its digest")
        yield Chunk(
            record_id,
            number,
            n_bytes == size,
            headers,
            http_head,
            data,
            n_bytes,
            digest.hexdigest(),
        )
        if n_bytes == size:
            return


def _matches_declared_digest(sha1: bytes, headers: Mapping[str, str]) -> bool:
    """False only if the record holds its whole payload and declares another SHA-1 for it, in base 32 or 16."""
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    partial = (
        headers.get("warc-type") == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    return (
        algorithm != "sha1"
        or partial
        or declared in (sha1.hex(), base64.b32encode(sha1).decode().lower())
    )
