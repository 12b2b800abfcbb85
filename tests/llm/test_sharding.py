from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from cinelake.llm import frames, queries, sharding
from cinelake.llm.frames import row_bytes
from cinelake.llm.sharding import ShardedTable, write_shards
from tests.llm.corpus import get_physical_plan, table, with_conflicting_columns
from tests.support import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string"
LIMIT = 3000


def split_buckets_recursively(
    entries: list[tuple[int, int]], bucket_id: int = 1, depth: int = 0
) -> list[tuple]:
    total_bytes = sum(size for _, size in entries)
    if total_bytes <= LIMIT or len({address for address, _ in entries}) == 1:
        return (
            [(bucket_id, depth, len(entries), total_bytes, total_bytes > LIMIT)]
            if entries
            else []
        )
    children = {
        child_id: [entry for entry in entries if entry[0] >> (59 - depth) == child_id]
        for child_id in (2 * bucket_id, 2 * bucket_id + 1)
    }
    return [
        bucket
        for child_id, child_entries in children.items()
        for bucket in split_buckets_recursively(child_entries, child_id, depth + 1)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    regular_rows = [(doc_id, "é" * rng.randrange(80)) for doc_id in range(200)]
    hot_key_rows = [(None, f"text {i}") for i in range(100)]
    edge_case_rows = [(900, None), (901, "x" * 9000), *[(902, "same")] * 90]
    return with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, regular_rows + hot_key_rows + edge_case_rows)
    )


@pytest.fixture(scope="module")
def shards(rows, tmp_path_factory) -> ShardedTable:
    return write_shards(rows, str(tmp_path_factory.mktemp("shards")), max_bytes=LIMIT)


def test_splits_only_oversized_buckets(rows, shards):
    entries = collect_sorted_tuples(
        rows.select(sharding._bucket_address(rows, "doc_id"), row_bytes(rows))
    )
    assert collect_sorted_tuples(shards.directory()) == sorted(
        split_buckets_recursively(entries)
    )
    oversized_df = shards.read().join(shards.directory().filter("oversized"), "shard")
    assert set(collect_sorted_tuples(oversized_df, "doc_id")) == {(901,), (902,)}


def test_writes_all_rows_with_one_file_per_shard(rows, shards):
    assert collect_sorted_tuples(shards.read().drop("shard")) == collect_sorted_tuples(
        rows
    )
    assert collect_sorted_tuples(
        shards.read().groupBy("shard").count()
    ) == collect_sorted_tuples(shards.directory(), "shard", "n_rows")
    assert set(
        Counter(
            path.parent for path in Path(shards.folder).glob("rows/*/*.parquet")
        ).values()
    ) == {1}


@pytest.mark.parametrize(
    ("key", "n_rows"), [(17, 1), (None, 100), (902, 90), (5000, 0)]
)
def test_key_lookup_finds_rows_via_shard_directory(spark, shards, key, n_rows):
    assert ShardedTable(spark, shards.folder).find(key).count() == n_rows


def test_adding_rows_only_splits_existing_shards(rows, shards, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    subset_shards = write_shards(
        rows.filter("doc_id < 90"), str(tmp_path), max_bytes=LIMIT
    )
    before = dict(collect_sorted_tuples(subset_shards.read(), "doc_id", "shard"))
    after = dict(collect_sorted_tuples(shards.read(), "doc_id", "shard"))
    assert len(before) == 90 and all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )


def test_extend_matches_full_write_and_rewrites_only_split_shards(
    spark, rows, shards, tmp_path
):
    late_filter = "coalesce(doc_id % 4 = 1, text > 'text 5')"
    initial = write_shards(
        rows.filter(f"NOT {late_filter}"), f"{tmp_path}/first", max_bytes=LIMIT
    )
    initial_rows = collect_sorted_tuples(initial.read())
    extended = initial.extend(
        rows.filter(late_filter).selectExpr("1 AS extra", "*"), f"{tmp_path}/second"
    )
    assert collect_sorted_tuples(extended.directory()) == collect_sorted_tuples(
        shards.directory()
    )
    assert (
        collect_sorted_tuples(extended.read()) == collect_sorted_tuples(shards.read())
        and collect_sorted_tuples(initial.read()) == initial_rows
    )
    assert extended.find(None).count() == 100 and "dynamicpruning" in get_physical_plan(
        extended.read()
    )

    active_shards = {
        shard for (shard,) in collect_sorted_tuples(extended.directory(), "shard")
    }
    n_rewritten = sum(row[-1] not in active_shards for row in initial_rows)
    assert 0 < n_rewritten < len(initial_rows)
    assert (
        spark.read.parquet(f"{extended.folder}/rows").count()
        == n_rewritten + rows.filter(late_filter).count()
    )


def test_extending_empty_table_with_duplicates_creates_one_oversized_shard(
    spark, tmp_path
):
    sharded_table = write_shards(
        table(spark, DOCUMENT_SCHEMA, []), f"{tmp_path}/0", max_bytes=10
    )
    for step in (1, 2):
        sharded_table = sharded_table.extend(
            table(spark, DOCUMENT_SCHEMA, [(1, "same")] * 2), f"{tmp_path}/{step}"
        )
    assert (
        collect_sorted_tuples(sharded_table.directory()) == [(1, 0, 4, 20, True)]
        and collect_sorted_tuples(sharded_table.read()) == [(1, "same", 1)] * 4
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(
        table(spark, f"{DOCUMENT_SCHEMA}, shard string", []), str(tmp_path)
    )
    assert (
        collect_sorted_tuples(shards.directory())
        == collect_sorted_tuples(shards.read())
        == []
    )


def test_sharding_preserves_every_sample_document(spark, sample_dir):
    expected = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        collect_sorted_tuples(queries.document_shards(spark, sample_dir), "doc_id")
        == expected
    )
