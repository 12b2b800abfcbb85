from __future__ import annotations

from collections import Counter
from random import Random
from statistics import variance

import pytest
from pyspark.sql import functions as F

from cinelake.llm import mixing, queries
from cinelake.llm.mixing import cycled_weights, mix_sources, permute_index
from tests.llm.corpus import (
    get_physical_plan,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import settings, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# The weights are 3, 1, 2, 3, 1 and the total budget is 6,000 words. "B", "b" and null are capped at
# twice their size, so the other two sources split the remaining 4,600 words 1:3.
SOURCE_SIZES = {"B": 400, "a": 1500, "b": 0, "é": 1800, None: 300}
TARGET_SIZES = {"B": 800, "a": 1150, "b": 0, "é": 3450, None: 600}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return document rows in which each word encodes its document ID and position."""
    rng = Random(1)
    records = [(-1, None, "b"), (-2, " ", "a")]
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(remaining, rng.choice([1, 5, 16, 40, 333]))
            records.append(
                (
                    len(records),
                    "".join(f" {len(records)}:{i}\n" for i in range(size)),
                    source,
                )
            )
            remaining -= size
    return records


def build_mix_plan(docs_df):
    weights_df = cycled_weights(docs_df, [3, 1, 2])
    return mix_sources(
        docs_df, weights_df, share=1.5, max_epochs=2, block_words=16, shard_blocks=10
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows + rows[:5]))
    )


def test_permutations_are_key_dependent_bijections(spark):
    cases_df = table(
        spark,
        "n long, key int",
        [(n, key) for n in (1, 2, 7, 64, 1000) for key in (0, 1)],
    )
    permuted_df = cases_df.select(
        "n",
        F.transform(
            F.expr("sequence(0, n - 1)"),
            lambda i: permute_index(i, cases_df.n, cases_df.key),
        ),
    )
    actual = collect_sorted_tuples(permuted_df)
    assert all(sorted(permutation) == list(range(n)) for n, permutation in actual)
    assert sum(left == right for left, right in zip(actual[-1][1], actual[-2][1])) < 10


def test_each_source_meets_its_target_word_count(mix, rows):
    usage = mix.usage().collect()
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    assert all(
        (row.source_size, row.target)
        == (SOURCE_SIZES[row.source], TARGET_SIZES[row.source])
        for row in usage
    )
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in SOURCE_SIZES
    } == TARGET_SIZES
    assert all(row.taken <= (1 if row.source == "a" else 2) * row.size for row in usage)
    assert all(row.taken >= row.size for row in usage if row.source != "a")


def test_blocks_and_mixed_documents_contain_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    sampled_counts = {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert (
        Counter(int(word.partition(":")[0]) for word in block_word_counts.elements())
        == sampled_counts
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 2
    )
    mixed_df = mix.mixed_documents()
    assert mixed_df.columns == mix.documents.columns
    assert (
        Counter(word for row in mixed_df.collect() for word in split_words(row.text))
        == block_word_counts
    )
    assert not any(
        operator in get_physical_plan(mixed_df) + get_physical_plan(mix.usage())
        for operator in ("Python", "InArrow", "InPandas")
    )


def test_shards_are_full_and_source_counts_have_multinomial_variance(mix):
    *shards, _ = collect_sorted_tuples(
        mix.slots.groupBy("shard").agg(F.count("*"), F.count_if(F.col("source") == "é"))
    )
    assert {size for _, size, _ in shards} == {10}
    share = TARGET_SIZES["é"] / 6000
    assert variance(count for *_, count in shards) == pytest.approx(
        10 * share * (1 - share), rel=0.5
    )


def test_mix_is_independent_of_partitioning(spark, rows, mix, monkeypatch):
    monkeypatch.setattr(mixing, "SHARDS_PER_SLICE", 3)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        repartitioned_mix = build_mix_plan(
            table(spark, DOCUMENT_SCHEMA, reversed(rows)).repartition(5)
        )
        assert collect_sorted_tuples(
            repartitioned_mix.usage()
        ) == collect_sorted_tuples(mix.usage())
    assert collect_sorted_tuples(repartitioned_mix.slots) == collect_sorted_tuples(
        mix.slots
    )


def test_source_without_weight_is_not_sampled(spark):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(None, "a b c", "kept"), (2, "d", "unknown")]
    )
    usage_df = mix_sources(
        docs_df, table(spark, "source string, weight int", [("kept", 1)])
    ).usage()
    assert collect_sorted_tuples(usage_df, "doc_id", "target", "taken") == [
        (None, 4.0, 4),
        (2, 0.0, 0),
    ]


def test_source_mix_meets_targets_on_sample(spark, sample_dir):
    usage_df = queries.source_mix(spark, sample_dir)
    source_totals = (
        usage_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert all(0 <= row.target - row.taken < 1 for row in source_totals)
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
