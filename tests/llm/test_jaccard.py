from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from cinelake.llm import components, frames, jaccard, queries
from cinelake.llm.jaccard import (
    find_duplicate_clusters,
    deduplicate_by_cluster,
    find_similar_pairs,
)
from cinelake.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, settings, collect_sorted_tuples

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def shingles(text: str | None) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_connected_components(shingle_sets: list[frozenset]) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return text variants above and below the similarity threshold, overlapping windows, and duplicated edge cases."""
    rng = Random(1)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "ONE  two",
        "one\ntwo",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    for size in (30, 60, 120):
        variants = [generate_text(rng, size).split()]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 40)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
            variants.append(words)
        corpus += map(" ".join, variants)
    long_doc = generate_text(rng, 30_000).split()
    corpus += [" ".join(long_doc[i : i + 60]) for i in range(0, 150, 6)] + [
        " ".join(long_doc),
        " ".join(long_doc[:24_500]),
    ]
    rng.shuffle(corpus)
    return corpus


def test_clusters_match_brute_force_with_broadcast_disabled(spark, texts, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(jaccard, "BLOCK_HOLDERS", 3)
    monkeypatch.setattr(jaccard, "PARTY_HOLDERS", 2)
    shingle_sets = list(map(shingles, texts))
    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": 3}):
        clusters_df = find_duplicate_clusters(
            with_conflicting_columns(documents(spark, texts))
        )
    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            find_connected_components(shingle_sets),
        )
    )
    assert (
        collect_sorted_tuples(clusters_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


@pytest.mark.parametrize(("threshold", "n_fragments"), [(0.8, 16), (0.5, 1)])
def test_pair_overlaps_match_brute_force(spark, texts, threshold, n_fragments):
    representative_ids = {
        shingles(text): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
        if split_words(text)
    }
    expected_pairs = sorted(
        (max(left_id, right_id), min(left_id, right_id), len(left & right))
        for (left, left_id), (right, right_id) in combinations(
            representative_ids.items(), 2
        )
        if 10 * len(left & right) >= round(10 * threshold) * len(left | right)
    )
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), threshold=threshold, n_fragments=n_fragments
    )
    assert (
        collect_sorted_tuples(pairs_df, "doc_id", "other_id", "overlap")
        == expected_pairs
    )
    expected_members = [
        (doc_id, representative_ids.get(shingles(text), doc_id))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(members_df, "doc_id", "representative")
        == expected_members
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(2)
    pair_counts = []
    original_links = jaccard._PrefixIndex.links
    base = generate_text(rng, 200).split()
    near_duplicates = [
        " ".join([*base[:i], f"w{n}", *base[i + 1 :]])
        for n in range(1500)
        for i in [rng.randrange(200)]
    ]

    def links_spy(index, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(index, pairs_df)

    monkeypatch.setattr(jaccard._PrefixIndex, "links", links_spy)
    assert collect_sorted_tuples(
        find_duplicate_clusters(documents(spark, near_duplicates))
        .groupBy("component_id")
        .count()
    ) == [(0, 1500)]
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_shared_template_alone_does_not_produce_candidate_pairs(spark, monkeypatch):
    rng = Random(5)
    candidate_counts = []
    original_filter = jaccard._PrefixIndex._promising
    template = generate_text(rng, 170).split()

    def make_page(topic: str) -> list[str]:
        return [*template, *(f"{topic}-{i}" for i in range(30))]

    near_duplicates = [
        [*make_page(topic), f"w{n}"] for topic in "ab" for n in range(300)
    ]
    texts = map(" ".join, [*near_duplicates, *(make_page(str(n)) for n in range(600))])

    def filter_spy(index, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_filter(index, candidates_df)

    monkeypatch.setattr(jaccard._PrefixIndex, "_promising", filter_spy)
    cluster_sizes = collect_sorted_tuples(
        find_duplicate_clusters(documents(spark, texts)).groupBy("component_id").count()
    )
    assert cluster_sizes == [
        (0, 300),
        (300, 300),
        *((doc_id, 1) for doc_id in range(600, 1200)),
    ]
    assert candidate_counts[-1] == 0


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    rows = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    deduplicated_df = deduplicate_by_cluster(rows, find_duplicate_clusters(rows))
    assert deduplicated_df.columns == rows.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_connected_components_resolve_long_chains_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_LINKS", 20)
    shuffled_nodes = Random(3).sample(range(-100, 100), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(500, 600)),
        (7000, 7000),
    ]
    Random(4).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        roots_df = components.component_roots(
            table(spark, "a long, b long", edges), materialize
        )
    assert collect_sorted_tuples(roots_df) == [(n, -100) for n in range(-99, 100)] + [
        (n, 500) for n in range(501, 601)
    ]


def test_near_duplicates_match_sql_on_sample(spark, sample_dir):
    sample_df = queries.read_table(spark, sample_dir, "documents")
    expected = run_duckdb(
        queries.equivalent_sql("near_duplicates"), documents=sample_df
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
