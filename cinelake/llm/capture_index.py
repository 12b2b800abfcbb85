"""A two-level index of web captures: sorted lines in gzipped blocks, with a sparse block directory.

Each line contains a URL key, a space and arbitrary text. Keys start with the reversed host, so a site's captures
sort together. The directory has one entry per block, with its first key, last key and byte range. A lookup
binary-searches the directory, reads only the blocks that may contain the key or prefix, and binary-searches those.

The directory is split into sections, one per index file. Tasks receive only the section list, which has
one entry per file regardless of its number of captures, and load sections on demand.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.gzip_members import (
    LOCATION_SCHEMA,
    read_members,
    resolve_folder_uri,
    write_members,
)
from cinelake.sources import files

FILE_BYTES = 256 << 20
NO_URL = "about:blank"
_URL = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
_LOCATION = pa.schema({"file": pa.string(), "offset": pa.int64(), "length": pa.int64()})
_RANGE = pa.struct({"low": pa.string(), "high": pa.string()})


def target_uri(url: Column) -> Column:
    """Return a header-safe URL, trimmed and with all but printable ASCII percent-encoded, or `NO_URL` if blank."""
    encoded = F.replace(
        F.url_encode(F.trim(F.make_valid_utf8(url))), F.lit("+"), F.lit("%20")
    )
    # Double-encode the escapes that must be preserved, so decoding restores only printable characters.
    printable = F.url_decode(F.regexp_replace(encoded, "%(?=[0189A-F]|20|7F)", "%25"))
    return F.when(F.trim(url) != "", printable).otherwise(NO_URL)


def url_key(url: Column) -> Column:
    """`https://www.Example.com:443/a?y=2&x=1#top` as `com,example)/a?x=1&y=2`.

    A URL and its `target_uri` have the same key. Null and `NO_URL` are the empty URL.
    """
    escaped = F.regexp_replace(target_uri(url), f"^{NO_URL}$", "")
    host, port, path, query = (
        F.regexp_extract(escaped, _URL, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\d*\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def site_prefixes(site: Column) -> Column:
    """Return the key prefixes covering a host and its subdomains on any port. `site` may be a host or a URL."""
    host = F.regexp_replace(F.substring_index(url_key(site), ")", 1), r":\d+$", "")
    return F.when(
        host != "", F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "):,"))
    )


def write_index(lines_df: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Sort the materialized `line` column and write it to a new `index_dir`. A key may span blocks and files."""
    spark = lines_df.sparkSession
    uri = resolve_folder_uri(spark, files.ensure_folder(spark, index_dir))

    def encode_block(lines: Sequence[str]) -> tuple[dict, bytes]:
        key_range = {
            "first": lines[0].partition(" ")[0],
            "last": lines[-1].partition(" ")[0],
        }
        return key_range, "".join(f"{line}\n" for line in lines).encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_lines = (line for batch in batches for line in batch["line"].to_pylist())
        for entries in write_members(
            uri,
            ".cdxj.gz",
            map(encode_block, batched(sorted_lines, lines_per_block)),
            FILE_BYTES,
        ):
            section = {
                "first": entries[0]["first"],
                "last": entries[-1]["last"],
            }, json.dumps(entries).encode()
            for (section_entry,) in write_members(
                uri, ".directory.json.gz", [section], FILE_BYTES
            ):
                yield pa.record_batch({"section": [json.dumps(section_entry)]})

    section_rows = (
        lines_df.select("line")
        .orderBy("line")
        .mapInArrow(write_partition, "section string")
        .collect()
    )
    sections = sorted(
        (json.loads(row.section) for row in section_rows),
        key=itemgetter("first", "last"),
    )
    files.write_json_atomic(spark, f"{index_dir}/sections.json", sections)


def _overlapping_entries(
    entries: Sequence[dict], ranges: Sequence[dict]
) -> Iterator[dict]:
    """Return the sorted entries that overlap any of the key `ranges`, each with its overlapping ranges."""
    ranges_by_entry = defaultdict(list)
    for key_range in ranges:
        start = bisect_left(entries, key_range["low"], key=itemgetter("last"))
        for index in range(
            start,
            bisect_left(entries, key_range["high"], start, key=itemgetter("first")),
        ):
            ranges_by_entry[index].append(key_range)
    return (
        entries[index] | {"ranges": ranges_by_entry[index]}
        for index in sorted(ranges_by_entry)
    )


def _find_ranges(
    lower_bounds_df: DataFrame, upper_suffix: str, index_dir: str
) -> DataFrame:
    """Return each `line` in the range [bound, bound + `upper_suffix`) for every distinct lower bound.

    Blocks are repartitioned before they are read, so a large range is scanned by many tasks in parallel.
    """
    spark = lower_bounds_df.sparkSession
    uri = resolve_folder_uri(spark, index_dir)
    sections = files.read_json(spark, f"{index_dir}/sections.json")

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _LOCATION.append(pa.field("ranges", pa.list_(_RANGE)))
        for batch in batches:
            for section, content in read_members(
                uri, _overlapping_entries(sections, batch.to_pylist())
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_overlapping_entries(json.loads(content), section["ranges"])),
                    schema,
                )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, content in read_members(
            uri, (row for batch in batches for row in batch.to_pylist())
        ):
            lines = content.decode().split("\n")[:-1]
            spans = (
                (
                    bisect_left(lines, key_range["low"]),
                    bisect_left(lines, key_range["high"]),
                )
                for key_range in block["ranges"]
            )
            matches = [line for start, end in spans for line in lines[start:end]]
            yield pa.record_batch({"line": pa.array(matches, pa.string())})

    ranges_df = (
        lower_bounds_df.toDF("low")
        .dropna()
        .distinct()
        .orderBy("low")
        .withColumn("high", F.concat("low", F.lit(upper_suffix)))
    )
    blocks_df = ranges_df.mapInArrow(
        find_blocks,
        f"{LOCATION_SCHEMA}, ranges array<struct<low: string, high: string>>",
    )
    return repartition_by_byte_range(blocks_df, 1).mapInArrow(
        search_blocks, "line string"
    )


def find_lines(keys_df: DataFrame, index_dir: str) -> DataFrame:
    """Return each index `line` whose key is in the `key` column. Lookup keys are deduplicated."""
    # "!" sorts immediately after the space that terminates a key.
    return _find_ranges(keys_df.select("key"), "!", index_dir)


def find_lines_by_prefix(prefixes_df: DataFrame, index_dir: str) -> DataFrame:
    """Return each distinct index `line` whose key starts with a value in the `prefix` column."""
    # DEL sorts after every character allowed in a key.
    return _find_ranges(prefixes_df.select("prefix"), "\x7f", index_dir).distinct()


def repartition_by_byte_range(locations_df: DataFrame, range_bytes: int) -> DataFrame:
    """Repartition locations by file and byte range, sorting each partition by file and offset.

    Each row is far smaller than the data it references, so an explicit partition count prevents AQE coalescing.
    """
    num_partitions = int(
        locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = locations_df.repartition(
        num_partitions, "file", F.expr(f"offset DIV {range_bytes}")
    )
    return partitioned_df.sortWithinPartitions("file", "offset")
