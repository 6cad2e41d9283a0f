"""Single WARC 1.1 files (ISO 28500) in which every record is a gzip member, as tasks read and write them."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES = 16 * 1024
_BUFFER_BYTES = 1024 * 1024


class Record(NamedTuple):
    """A record's header fields by lower-case name, its content block, and the gzip member that holds both."""

    fields: dict[str, str]
    block: bytes
    member: bytes


def sha1_base32(data: bytes) -> str:
    """The digest in the form that web archives use."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def new_record(
    kind: str, identity: str, fields: Mapping[str, object], block: bytes
) -> Record:
    """A record with these fields, but for those that are None. The same ``identity`` gives the same record id."""
    complete = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>",
        **{name: str(value) for name, value in fields.items() if value is not None},
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in complete.items())]
    )
    member = zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, _GZIP_LEVEL, _GZIP_WBITS
    )
    return Record(
        {name.lower(): value for name, value in complete.items()}, block, member
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def read_archive(uri: str) -> Iterator[Record]:
    """The records of a file, one in memory at a time. A truncated or foreign file raises an error."""
    system, path = _resolve_filesystem(uri)
    with system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        waiting = stream.read(_READ_BYTES)
        while waiting:
            inflater, compressed, content = zlib.decompressobj(_GZIP_WBITS), [], []
            while not inflater.eof:
                if not waiting:
                    raise EOFError(f"{uri} ends inside a record")
                content.append(inflater.decompress(waiting))
                compressed.append(waiting[: len(waiting) - len(inflater.unused_data)])
                waiting = inflater.unused_data or stream.read(_READ_BYTES)
            header, _, rest = b"".join(content).partition(BLANK_LINE)
            version, *lines = header.decode(errors="replace").split("\r\n")
            fields = {
                name.lower(): value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            }
            length = int(fields.get("content-length", 0))
            if not version.startswith("WARC/") or rest[length:] != BLANK_LINE:
                raise ValueError(
                    f"{uri} has a gzip member that is not exactly one WARC record"
                )
            yield Record(fields, rest[:length], b"".join(compressed))


@contextmanager
def new_archive(uri: str, date: str) -> Iterator[pa.NativeFile]:
    """A stream that begins with a ``warcinfo`` record. The file gets its name only once it is complete."""
    system, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fields = {
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    info = new_record(
        "warcinfo",
        uri,
        fields,
        b"software: holdfast\r\nformat: WARC File Format 1.1\r\n",
    )
    with system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.write(info.member)
        yield stream
    system.move(unfinished, path)
