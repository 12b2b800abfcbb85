from __future__ import annotations

import gzip
import hashlib
import re
import shutil
from base64 import b32encode
from datetime import UTC, datetime
from pathlib import Path
from string import punctuation
from urllib.parse import quote

import pytest

from cinelake.llm import capture_index, queries
from cinelake.llm.gzip_members import write_members
from cinelake.llm.warc import Archive, index_archive, write_archive
from tests.llm.corpus import run_duckdb, table, with_conflicting_columns
from tests.support import assert_same_rows, settings, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWL_TIMESTAMP = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
# Synthetic pages, including a URL that attempts header injection and a payload that resembles a WARC record.
PAGES = [
    *(
        (page_id, f"http://h{page_id % 7}.example.com/{page_id}", f"<p>{page_id}</p>")
        for page_id in range(60)
    ),
    *((page_id, "https://hot.example.org/", "é" * 500) for page_id in range(100, 140)),
    *(
        (page_id, f"http://example.net/small/{page_id}", "x" * 999)
        for page_id in (200, 201)
    ),
    (300, None, None),
    (301, "", ""),
    (-302, "http://example.net/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (303, "http://bücher.example/😀 ", "y" * 3_000_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(table(spark, PAGE_SCHEMA, PAGES))


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory) -> Archive:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write_archive(
            pages,
            str(tmp_path_factory.mktemp("an archive")),
            CRAWL_TIMESTAMP,
            file_bytes=2000,
            block_lines=4,
        )


def test_url_key_canonicalizes_urls_to_surt_form(spark):
    cases = {
        "https://www.Example.com:443/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@blog.example.com:8080": "com,example,blog:8080)/",
        "http://[::1]/A b": "[::1])/A%20b",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in cases])
    assert (
        dict(
            collect_sorted_tuples(
                urls_df.select("url", capture_index.url_key(urls_df.url))
            )
        )
        == cases
    )


def test_fetch_returns_every_archived_page(pages, archive):
    records_df = archive.fetch(pages)
    expected = run_duckdb(queries.equivalent_sql("archived_pages"), pages=pages)
    assert_same_rows(records_df.drop("url", "payload", "refers_to_url"), expected)
    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert all(
        records_by_id[records_by_id[n].refers_to or n].payload == (html or "").encode()
        for n, _, html in PAGES
    )


def test_target_uris_escape_all_but_printable_ascii(spark):
    urls = [None, "", "  ", " a+b c%20%zz%é%C3 ", "".join(map(chr, range(300))) + "😀"]
    urls_df = table(spark, "url string", [(url,) for url in urls])
    expected = {
        url: quote((url or "").strip(" "), punctuation) or "about:blank" for url in urls
    }
    assert (
        dict(
            collect_sorted_tuples(
                urls_df.select("url", capture_index.target_uri(urls_df.url))
            )
        )
        == expected
    )


def test_replay_by_recorded_url_returns_every_full_payload(pages, archive):
    replayed_df = archive.replay(archive.fetch(pages).select("url"))
    assert collect_sorted_tuples(replayed_df, "page_id", "payload") == sorted(
        (n, (html or "").encode()) for n, _, html in PAGES
    )


def test_replay_resolves_revisit_to_response_at_different_url(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (1, "http://example.com", "z" * 1000),
            (2, "http://example.org/é\t", "z" * 1000),
        ],
    )
    replayed_df = write_archive(pages_df, str(tmp_path), CRAWL_TIMESTAMP).replay(
        pages_df.filter("page_id = 1")
    )
    assert collect_sorted_tuples(replayed_df, "page_id", "record_type", "payload") == [
        (1, "revisit", b"z" * 1000)
    ]


def test_output_files_are_valid_warc(archive):
    record_types = []
    for path in Path(archive.folder).glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2024-05-06T07:08:09Z" in header
            )
            assert remaining[length : length + 4] == b"\r\n\r\n"
            record_types += re.findall(rb"\nWARC-Type: (\w+)", header)
            remaining = remaining[length + 4 :]
    assert (len(record_types), record_types.count(b"revisit")) == (len(PAGES), 39)


def test_lookup_returns_exactly_the_captures_matching_the_url_key(spark, archive):
    urls = [
        "http://WWW.hot.example.org",
        "https://hot.example.org/",
        "https://h1.example.com/1",
    ]
    urls += ["http://before.all.a", "http://after.all.z"]
    records_df = archive.fetch(table(spark, "url string", [(url,) for url in urls]))
    assert collect_sorted_tuples(records_df, "page_id") == [
        (1,),
        *((page_id,) for page_id in range(100, 140)),
    ]


def test_prunes_index_blocks_outside_key_ranges():
    blocks = [
        {"first": first, "last": last} for first, last in ["ab", "bb", "bd", "fg", "hk"]
    ]
    ranges = [{"low": key, "high": f"{key}!"} for key in "bei"]
    assert [
        block["last"] for block in capture_index._overlapping_entries(blocks, ranges)
    ] == ["b", "b", "d", "k"]


def test_site_lookup_includes_ports_and_subdomains_but_not_similar_domains(
    spark, tmp_path
):
    matching_hosts = [
        "example.com",
        "www.example.com",
        "example.com:8080",
        "blog.example.com",
        "a.blog.example.com",
    ]
    other_hosts = [
        "example-shop.com",
        "examples.com",
        "example.com.example.net",
        "example.org",
        "com",
    ]
    rows = [
        (page_id, f"http://{host}/{page_id}", "")
        for page_id, host in enumerate(matching_hosts * 4 + other_hosts * 4)
    ]
    archive = write_archive(
        table(spark, PAGE_SCHEMA, [*rows, (99, None, "")]),
        str(tmp_path),
        CRAWL_TIMESTAMP,
        block_lines=3,
    )
    sites_df = table(
        spark,
        "site string",
        zip(["https://www.Example.com:81/a", "blog.example.com", "", None]),
    )
    assert collect_sorted_tuples(archive.fetch_sites(sites_df), "page_id") == [
        (page_id,) for page_id in range(20)
    ]


def test_rebuilt_index_locates_the_same_records(spark, pages, archive, tmp_path):
    shutil.copytree(f"{archive.folder}/records", tmp_path / "records")
    assert collect_sorted_tuples(
        index_archive(spark, str(tmp_path)).locate(pages)
    ) == collect_sorted_tuples(archive.locate(pages))


def make_warc_record(
    record_type: str, url: str, block: bytes, *extra_headers: str
) -> bytes:
    """Build a synthetic WARC 1.0 record in the style of a third-party crawler."""
    fields = [
        f"warc-type:{record_type}",
        "WARC-Record-ID: <urn:uuid:1>",
        "WARC-Date: 2020-01-02T03:04:05Z",
        *extra_headers,
    ]
    header = "\r\n".join(
        [
            "WARC/1.0",
            *fields,
            f"WARC-Target-URI: <{url}>",
            f"content-length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_and_replays_third_party_warc_files(spark, tmp_path):
    original_url = "http://example.com/"
    revisit_url = "http://example.org/"
    http_header = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n"
    digest = f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(b'page').digest()).decode()}"
    records = [
        make_warc_record("warcinfo", original_url, b"software: none"),
        make_warc_record(
            "request",
            original_url,
            b"GET / HTTP/1.1\r\n\r\n",
            "Content-Type: application/http;msgtype=request",
        ),
        make_warc_record(
            "response",
            original_url,
            http_header + b"page",
            "Content-Type: application/http;msgtype=response",
        ),
        make_warc_record(
            "revisit",
            revisit_url,
            http_header,
            digest,
            f"WARC-Refers-To-Target-URI: <{original_url}>",
        ),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "a crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    replayed_df = index_archive(spark, str(tmp_path)).replay(
        table(spark, "url string", zip([original_url, revisit_url]))
    )
    expected = [
        (original_url, "response", None, b"page"),
        (revisit_url, "revisit", None, b"page"),
    ]
    assert (
        collect_sorted_tuples(replayed_df, "url", "record_type", "page_id", "payload")
        == expected
    )


@pytest.mark.parametrize(
    ("n_records", "end", "complaint"),
    [(1, -5, "ends within"), (2, None, "not one WARC record")],
)
def test_rejects_files_that_do_not_support_range_reads(
    spark, tmp_path, n_records, end, complaint
):
    (tmp_path / "records").mkdir()
    # The file is deliberately truncated, or compressed as a single gzip member instead of one per record.
    (tmp_path / "records" / "bad.warc.gz").write_bytes(
        gzip.compress(make_warc_record("revisit", "a", b"") * n_records)[:end]
    )
    with pytest.raises(Exception, match=complaint):
        index_archive(spark, str(tmp_path))


def test_write_members_is_idempotent_on_task_retry(tmp_path):
    first_attempt, second_attempt = (
        list(write_members(tmp_path.as_uri(), ".gz", [({}, b"a"), ({}, b"b")], 1))
        for _ in range(2)
    )
    assert first_attempt == second_attempt and len(list(tmp_path.iterdir())) == 2


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, "http://example.com", "z" * 1000) for page_id in (None, 0, 0)],
    )
    records_df = write_archive(pages_df, str(tmp_path), CRAWL_TIMESTAMP).fetch(pages_df)
    assert collect_sorted_tuples(records_df, "page_id", "refers_to") == [
        (None, 0),
        (0, None),
        (0, None),
    ]


def test_empty_archive_returns_no_records(spark, pages, tmp_path):
    assert (
        write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path), CRAWL_TIMESTAMP)
        .fetch(pages)
        .count()
        == 0
    )


def test_archived_pages_match_sql_on_sample(spark, sample_dir):
    expected = run_duckdb(
        queries.equivalent_sql("archived_pages"),
        pages=queries.read_table(spark, sample_dir, "pages"),
    )
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
