"""Multi-member gzip files that tasks write to shared storage and read back by byte range.

Each file is written to a temporary path and renamed to a content-addressed name once complete. A
retried task therefore produces either the same file or an orphan that no index references.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import TypeVar

from pyarrow import fs
from pyspark import TaskContext

Note = TypeVar("Note")

_COMPRESSION_LEVEL = 4
_BUFFER_BYTES = 1 << 20
# Bounds memory use: member metadata is buffered until the file has its final name.
_MAX_MEMBERS = 100_000


def write_members(
    directory: str,
    suffix: str,
    members: Iterable[tuple[bytes, Note]],
    target_file_bytes: int,
    header: bytes = b"",
) -> Iterator[tuple[Note, str, int, int]]:
    """Write each payload as a gzip member and yield its metadata, file name, offset and length.

    Rolls over to a new file at ``target_file_bytes``. Each file starts with ``header``, if given.
    """
    filesystem, root = _open_filesystem(directory)
    members = iter(members)
    for first_member in members:
        filesystem.create_dir(root)
        temp_path = f"{root}/_{uuid.uuid4().hex}.open"
        entries, digest = [], hashlib.sha256()
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            offset = stream.write(_gzip_compress(header)) if header else 0
            for content, metadata in chain([first_member], members):
                compressed = _gzip_compress(content)
                digest.update(compressed)
                entries.append((metadata, offset, stream.write(compressed)))
                offset += len(compressed)
                if offset >= target_file_bytes or len(entries) >= _MAX_MEMBERS:
                    break
        file_name = (
            f"{TaskContext.get().partitionId():05d}-{digest.hexdigest()[:24]}{suffix}"
        )
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield from (
            (metadata, file_name, start, length) for metadata, start, length in entries
        )


def read_members(
    directory: str, ranges: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each byte range (``file``, ``offset``, ``length``) with its decompressed content.

    Consecutive ranges in one file share a handle, and consecutive identical ranges are read once.
    """
    filesystem, root = _open_filesystem(directory)
    for file_name, file_ranges in groupby(ranges, lambda entry: entry["file"]):
        with filesystem.open_input_file(f"{root}/{file_name}") as source:
            for span, entries in groupby(
                file_ranges, lambda entry: (entry["length"], entry["offset"])
            ):
                content = gzip.decompress(source.read_at(*span))
                yield from ((entry, content) for entry in entries)


def _gzip_compress(content: bytes) -> bytes:
    return gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)


def _open_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", directory))
