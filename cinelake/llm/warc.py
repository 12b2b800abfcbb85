"""WARC 1.1 web archives with payload deduplication and a capture index for lookups by URL or site."""

from __future__ import annotations

import hashlib
import re
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.capture_index import (
    repartition_by_byte_range,
    find_lines,
    find_lines_by_prefix,
    site_prefixes,
    target_uri,
    url_key,
    write_index,
)
from cinelake.llm.frames import broadcast_if_small, stored_steps
from cinelake.llm.gzip_members import (
    LOCATION_SCHEMA,
    read_members,
    scan_members,
    resolve_folder_uri,
    write_members,
)
from cinelake.operators.relational import join_lookup
from cinelake.sources import files
from cinelake.sources.workspace import materialize

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, refers_to_url string"
)
# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 4 << 20
_CAPTURE_SCHEMA = f"url string, date string, {LOCATION_SCHEMA}"
_BLANK_LINE = b"\r\n\r\n"


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest.hex()}>"


def _page_id(record_id: str) -> int | None:
    match = re.match(r"<urn:x-page:(-?\d+):", record_id)
    return int(match[1]) if match else None


def _format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record with its payload, or as a revisit record with only HTTP headers."""
    original = page["original"]
    digest = page["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Like `_split_headers`, but also strip the angle brackets around WARC 1.0 target URIs."""
    headers, body = _split_headers(record)
    if record.startswith(b"WARC/1.0"):
        headers |= {
            name: value.strip("<>")
            for name, value in headers.items()
            if name.endswith("target-uri")
        }
    return headers, body


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record. Size and digest come from a response's payload, or from a revisit's headers if present."""
    headers, body = _split_record(record)
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        length_match = re.fullmatch(
            "[0-9]{1,18}", http_headers.get("content-length", "")
        )
        sha1_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
        )
        payload = None
        size = length_match and int(length_match[0])
        digest = sha1_match and b32decode(sha1_match[1]).hex()
    return {
        "page_id": _page_id(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": _page_id(headers.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "refers_to_url": headers.get("warc-refers-to-target-uri"),
    }


def _scan_captures(uri: str, filename: str) -> Iterator[dict]:
    """Yield the URL, date and location of each HTTP response and revisit record in a file."""
    for location, record in scan_members(uri, filename):
        headers, body = _split_record(record)
        if (
            not record.startswith(b"WARC/")
            or body[int(headers["content-length"]) :].strip()
        ):
            raise ValueError(
                f"the gzip member at byte {location['offset']} of {filename} is not one WARC record"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        if headers["warc-type"] == "revisit" or (
            headers["warc-type"] == "response" and is_http
        ):
            yield {
                "url": headers["warc-target-uri"],
                "date": headers["warc-date"],
            } | location


def _index_captures(captures: DataFrame, folder: str, block_lines: int) -> None:
    timestamp = F.substring(F.regexp_replace("date", r"\D", ""), 1, 14)
    line = F.concat_ws(
        " ",
        url_key(F.col("url")),
        timestamp,
        F.to_json(F.struct(*captures.drop("date").columns)),
    )
    write_index(captures.select(line.alias("line")), f"{folder}/index", block_lines)


def _parse_locations(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.from_json(F.split("line", " ", 3)[2], LOCATION_SCHEMA).alias("at")
    ).select("at.*")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


@dataclass(frozen=True)
class Archive:
    """WARC files under `folder`/records, and their capture index under `folder`/index."""

    spark: SparkSession
    folder: str

    def locate(self, urls: DataFrame) -> DataFrame:
        """Return `file`, `offset` and `length` for each capture whose URL key matches a `url`. Unknown URLs are omitted."""
        return _parse_locations(
            find_lines(
                urls.select(url_key(F.col("url")).alias("key")), f"{self.folder}/index"
            )
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch the records found by `locate`, reading each once by byte range.

        `payload_bytes` and `payload_digest` describe the full payload. A revisit has a null `payload`, and
        its `refers_to` and `refers_to_url` are the `page_id` and `url` of the original response.
        """
        return self._read(self.locate(urls))

    def fetch_sites(self, sites: DataFrame) -> DataFrame:
        """Like `fetch`, but for all captures of the hosts in the `site` column and their subdomains.

        Each site is a contiguous index range, so other blocks are skipped. A record is returned once even if
        it matches several sites. Null or blank sites match nothing.
        """
        prefixes = sites.select(F.explode(site_prefixes(F.col("site"))).alias("prefix"))
        return self._read(
            _parse_locations(find_lines_by_prefix(prefixes, f"{self.folder}/index"))
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        uri = resolve_folder_uri(self.spark, f"{self.folder}/records")
        schema = StructType.fromDDL(RECORD_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records, buffered_bytes = [], 0
            for _, record in read_members(uri, _rows(batches)):
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= READ_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

        return repartition_by_byte_range(locations, READ_BYTES).mapInArrow(
            read_partition, schema
        )

    def replay(self, urls: DataFrame) -> DataFrame:
        """Like `fetch`, but also resolve revisit payloads. Each original response is looked up once for all its revisits."""
        records = materialize(self.fetch(urls))
        join_keys = ["payload_digest"]
        is_response = F.col("record_type") == "response"
        revisits = records.where(~is_response).drop("payload")
        originals = self.fetch(
            revisits.select(F.col("refers_to_url").alias("url"))
        ).where(is_response)
        payloads = originals.select(*join_keys, "payload").dropDuplicates(join_keys)
        return records.where(is_response).unionByName(
            join_lookup(revisits, payloads, join_keys, "left")
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    block_lines: int = 256,
) -> Archive:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `folder` and build the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest id is written as the response and the others as revisits. Null
    ids sort lowest. Duplicate rows produce duplicate records. All URLs, including null or empty ones, are
    converted with `target_uri`. Other columns are ignored. Empty input produces an empty archive.

    Duplicates are detected by shuffling digests, not payloads. If the duplicate lookup table is small
    enough to broadcast, each page is written by the task that scans it.
    """
    spark = pages.sparkSession
    schema = StructType.fromDDL(_CAPTURE_SCHEMA)
    uri = resolve_folder_uri(spark, files.ensure_folder(spark, f"{folder}/records"))
    arrow_schema = to_arrow_schema(schema)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            ({"url": page["url"], "date": date}, _format_record(page, date))
            for page in _rows(batches)
        )
        for captures in write_members(uri, ".warc.gz", records, file_bytes):
            yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    normalized = pages.select(
        F.col("page_id").cast("long"), target_uri(F.col("url")).alias("url"), payload
    )
    hashed = normalized.withColumns(
        {
            "digest": F.unhex(F.sha1("payload")),
            "payload_bytes": F.octet_length("payload"),
        }
    )
    dedup_keys = ["digest", "payload_bytes"]
    groups = hashed.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        *dedup_keys
    )
    duplicates = groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    ).where("n > 1")

    with stored_steps(spark) as store:
        joined = join_lookup(
            hashed, broadcast_if_small(store(duplicates.drop("n"))), dedup_keys, "left"
        )
        original = F.when(
            ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
        )
        captures = store(
            joined.withColumn("original", original).mapInArrow(write_partition, schema)
        )
        _index_captures(captures, folder, block_lines)
    return Archive(spark, folder)


def index_archive(
    spark: SparkSession, folder: str, *, block_lines: int = 256
) -> Archive:
    """Index `.warc.gz` files from any crawler in `folder`/records. Each file is scanned by a single task.

    Requests, metadata and other non-capture records are skipped. Third-party captures have a null `page_id`.
    A file that is truncated, or not gzipped per record, raises an error that names the file.
    """
    uri = resolve_folder_uri(spark, f"{folder}/records")
    schema = StructType.fromDDL(_CAPTURE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture
            for row in _rows(batches)
            for capture in _scan_captures(uri, row["name"])
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(captures, 4096)
        )

    warc_files = spark.read.load(
        f"{folder}/records", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    filenames = warc_files.select(F.substring_index("path", "/", -1).alias("name"))
    with stored_steps(spark) as store:
        _index_captures(
            store(filenames.mapInArrow(scan_partition, schema)), folder, block_lines
        )
    return Archive(spark, folder)
