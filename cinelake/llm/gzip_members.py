"""Read and write multi-member gzip files from Spark tasks, addressing each member by byte range.

Tasks access storage through Arrow's file systems, which support mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from cinelake.sources import files

LOCATION_SCHEMA = "file string, offset long, length long"
_GZIP, _LEVEL = 31, 3
_CHUNK_BYTES = 16 << 10


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the Spark path `folder` to a fully qualified URI that tasks can open with Arrow."""
    file_system, path = files.resolve_path(spark, folder)
    return re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def write_members(
    uri: str, suffix: str, members: Iterable[tuple[dict, bytes]], target_file_bytes: int
) -> Iterator[list[dict]]:
    """Write gzip members, rolling over at `target_file_bytes`, and yield each file's member metadata and locations.

    Each file is written to a temporary path and renamed to its content hash once complete. Task retries
    are therefore idempotent, and no location references the orphaned files of a failed task.
    """
    file_system, folder = FileSystem.from_uri(uri)
    members = iter(members)
    for first in members:
        temp_path, digest, entries, size = (
            f"{folder}/_draft-{uuid4().hex}",
            hashlib.sha1(),
            [],
            0,
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for metadata, content in chain([first], members):
                member = zlib.compress(content, _LEVEL, _GZIP)
                stream.write(member)
                digest.update(member)
                entries.append(metadata | {"offset": size, "length": len(member)})
                size += len(member)
                if size >= target_file_bytes:
                    break
        file_name = digest.hexdigest() + suffix
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield [entry | {"file": file_name} for entry in entries]


def read_members(uri: str, locations: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield each location with its decompressed content. Consecutive reads from a file reuse its handle."""
    file_system, folder = FileSystem.from_uri(uri)
    for file_name, file_locations in groupby(locations, key=itemgetter("file")):
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            for location in file_locations:
                yield location, zlib.decompress(
                    file.read_at(location["length"], location["offset"]), _GZIP
                )


def scan_members(uri: str, file_name: str) -> Iterator[tuple[dict, bytes]]:
    """Stream each member's location and decompressed content. Raise `ValueError` if the file is truncated."""
    file_system, folder = FileSystem.from_uri(uri)
    with file_system.open_input_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
    ) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_CHUNK_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (chunk := pending or stream.read(_CHUNK_BYTES)):
                    raise ValueError(
                        f"{file_name} ends within the member that starts at byte {offset}"
                    )
                parts.append(decompressor.decompress(chunk))
                pending = decompressor.unused_data
                length += len(chunk) - len(pending)
            yield {"file": file_name, "offset": offset, "length": length}, b"".join(
                parts
            )
            offset += length
