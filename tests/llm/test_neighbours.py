from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import frames, neighbours, queries
from cinelake.llm.neighbours import nearest_neighbours
from tests import support
from tests.llm.corpus import (
    run_duckdb,
    get_physical_plan,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written, with automatic broadcast joins disabled."""
    plans, dataframe_cls = [], type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield plans


@pytest.mark.parametrize(
    ("broadcast_bytes", "band_bytes", "n_broadcasts"),
    [(0, 1 << 20, 0), (4000, 4000, 2)],
)
def test_tiled_search_matches_brute_force(
    spark, monkeypatch, written_plans, broadcast_bytes, band_bytes, n_broadcasts
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(200, 8)) * 10.0 ** rng.integers(-3, 3, (200, 1))
    clustered = 300 + rng.normal(size=(60, 8)) / 100
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None] * 4,
        [float("nan")] * 8,
        [-float("inf")] * 8,
        [1.0, 2.0],
        [2.0, 1.0],
    ]
    rows = [
        *enumerate(
            [*scattered.tolist(), *clustered.tolist(), *[[-500.0] * 8] * 90], -40
        )
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            EMBEDDING_SCHEMA,
            rows + [(1000 + 20 * i, vector) for i, vector in enumerate(edge_cases)],
        )
    )
    actual_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        20,
        block_bytes=400,
        band_bytes=band_bytes,
    )
    assert_same_rows(
        actual_df,
        run_duckdb(queries.equivalent_sql("nearest_vectors"), embeddings=vectors_df),
    )
    assert not any(
        operator in plan
        for plan in written_plans
        for operator in ("Cartesian", "NestedLoop")
    )
    broadcast_plans = [plan for plan in written_plans if "Broadcast" in plan]
    assert [plan.count("Exchange hashpartitioning") for plan in broadcast_plans] == [
        1
    ] * n_broadcasts


@settings(deadline=None, max_examples=150)
@given(
    seed=st.integers(0, 10**6),
    k=st.integers(1, 8),
    n_tiles=st.integers(1, 12),
    noise=st.sampled_from([0, 1e-4, 1]),
)
def test_search_task_returns_exact_top_k_per_query_for_any_tiling(
    seed, k, n_tiles, noise
):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 3)) * 10.0 ** rng.integers(-2, 3, (4, 1))
    ids = rng.permutation(60)
    vectors = centres[rng.integers(0, 4, 60)] + noise * rng.normal(size=(60, 3))
    query_block = {
        "dimensions": 3,
        "query_ids": ids.tobytes(),
        "query_vectors": vectors.tobytes(),
    }
    blocks = filter(
        len,
        np.array_split(
            rng.permutation(neighbours._prune_duplicate_vectors(ids, vectors, k)),
            n_tiles,
        ),
    )
    tiles = [
        query_block
        | {"ids": ids[indices].tobytes(), "vectors": vectors[indices].tobytes()}
        for indices in blocks
    ]
    (result_batch,) = neighbours._search(
        [pa.RecordBatch.from_pylist(tiles)], k, "float64"
    )
    scores = sum(np.outer(column, column) for column in vectors.T)
    expected = [
        [vec_id for _, vec_id in sorted(zip(-row, ids)) if vec_id != query_id][:k]
        for query_id, row in zip(ids, scores)
    ]
    assert result_batch["vec_ids"].to_pylist() == expected


def test_pruning_duplicate_vectors_keeps_only_the_smallest_ids():
    ids = np.arange(1000, 0, -1)
    vectors = np.vstack([np.eye(2), np.ones((998, 2))])
    assert sorted(ids[neighbours._prune_duplicate_vectors(ids, vectors, 3)]) == [
        1,
        2,
        3,
        4,
        999,
        1000,
    ]


def test_handles_duplicate_ids_null_ids_and_fewer_than_k_candidates(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [3.0]), (2, [2.0]), (None, [9.0])]
    vectors_df = table(spark, "vec_id long, embedding array<double>", rows)
    assert collect_sorted_tuples(nearest_neighbours(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    assert (
        collect_sorted_tuples(
            nearest_neighbours(vectors_df, table(spark, EMBEDDING_SCHEMA, []), 5)
        )
        == []
    )


def test_error_bound_pruning_keeps_top_k_with_few_false_positives():
    vectors = np.random.default_rng(2).normal(size=(2000, 64))
    block = neighbours._quantise(
        np.arange(2000).tobytes(), vectors.tobytes(), 64, "float64"
    )
    dot_products = block.codes.astype(float) @ block.codes.T
    candidates = set(
        zip(
            *neighbours._prune_candidates(
                block, block, dot_products, 10, np.full(2000, -np.inf)
            )
        )
    )
    top_k = np.argsort(np.where(np.eye(2000), np.inf, -vectors @ vectors.T))[:, :10]
    assert {
        (query_id, vec_id)
        for query_id, vec_ids in enumerate(top_k)
        for vec_id in vec_ids
    } <= candidates
    assert len(candidates) < 3 * top_k.size


def test_nearest_vectors_match_sql_on_sample(spark, sample_dir):
    vectors_df = queries.read_table(spark, sample_dir, "embeddings")
    expected = run_duckdb(
        queries.equivalent_sql("nearest_vectors"), embeddings=vectors_df
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
