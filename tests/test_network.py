"""Compare the network reports with reference implementations that enumerate every edge."""

from __future__ import annotations

import random

import pytest

from cinelake.analytics import collaborators, network
from cinelake.queries import reports
from cinelake.sources.inputs import InputFolder
from tests.brute_force import network as plain
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables


def generate_edge_case_credits() -> list[tuple]:
    """Generate (actor, film) credits that cover graph edge cases.

    Includes large overlapping casts, many small casts, a long chain, a disconnected component,
    isolated actors, nulls and duplicates.
    """
    rng = random.Random(3)
    large_casts = [
        (actor, film)
        for film, start in ((1, 0), (2, 30), (3, 50), (4, 50))
        for actor in range(start, start + 60)
    ]
    small_casts = [(rng.randrange(150), rng.randrange(10, 60)) for _ in range(220)]
    chain = [
        (actor, 100 + step)
        for step in range(9)
        for actor in (200 + step if step else 0, 201 + step)
    ]
    disconnected = [(actor, film) for actor in (-3, -2, 2**40) for film in (70, 71, 72)]
    return (
        large_casts
        + small_casts
        + chain
        + disconnected
        + small_casts[:20]
        + [(300, 80), (300, 81), (None, 80), (None, 82)]
    )


CAST = generate_edge_case_credits()
DIRECTORS = [
    (director, film)
    for director in (55, 900, None)
    for film in (1, 2, 3, 11, 12, 70, 71, 99)
]


@pytest.fixture(scope="module")
def credits_dir(tmp_path_factory) -> str:
    tables = {"movie_actor_credits": CAST, "movie_director_credits": DIRECTORS}
    staged = {
        name: [{"id": person, "movie_tmdb_id": film} for person, film in rows]
        for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("credits"), **staged)


@pytest.mark.parametrize("min_films", [1, 2, 3])
def test_collaborators_are_exact_when_casts_span_multiple_tiles(
    spark, credits_dir, monkeypatch, min_films
):
    monkeypatch.setattr(collaborators, "TILE_SIZE", 7)
    actual_df = reports.frequent_collaborators(spark, credits_dir, min_films)
    assert_same_rows(
        actual_df, plain.frequent_collaborators(CAST, DIRECTORS, min_films)
    )


@pytest.mark.parametrize(
    "name", ["cast_components", "actor_influence", "costar_distance"]
)
def test_report_matches_reference_on_edge_cases(spark, credits_dir, monkeypatch, name):
    monkeypatch.setattr(network, "SMALLEST_CROWD", 0)
    monkeypatch.setattr(network, "SMALLEST_PRUNE", 0)
    assert_same_rows(
        getattr(reports, name)(spark, credits_dir), getattr(plain, name)(CAST)
    )


@pytest.mark.parametrize(
    "name", ["cast_components", "actor_influence", "costar_distance"]
)
def test_report_matches_reference_on_sample_data(spark, sample_data, name):
    input_dir = str(sample_data / "sf0.01")
    credits = collect_sorted_tuples(
        InputFolder(spark, input_dir).read("movie_actor_credits"), "id", "movie_tmdb_id"
    )
    assert_same_rows(
        getattr(reports, name)(spark, input_dir), getattr(plain, name)(credits)
    )


def test_large_cast_is_processed_without_enumerating_all_pairs(spark):
    """One film has all 100,000 actors (five billion edges), and each actor shares a second film with one co-star."""
    n_actors = 100_000
    cast_df = spark.range(n_actors).selectExpr(
        "id AS person", "explode(array(-1, id DIV 2)) AS film"
    )
    pairs_df = collaborators.frequent_collaborators(cast_df, cast_df.limit(0))
    assert collect_sorted_tuples(
        pairs_df.groupBy(pairs_df.person_b - pairs_df.person_a).count()
    ) == [(1, n_actors // 2)]
    assert collect_sorted_tuples(
        network.connected_components(cast_df).drop("actor_id").distinct()
    ) == [(0, n_actors, n_actors // 2 + 1)]


def test_pagerank_avoids_enumerating_pairs_for_large_overlapping_casts(spark):
    """Each of 90,000 actors is in two of three large casts, so the co-star graph is complete."""
    n_actors = 90_000
    cast_df = spark.range(n_actors).selectExpr(
        "id person", "explode(array(id % 3, (id + 1) % 3, 3 + id DIV 2)) film"
    )
    scores_df = network.actor_pagerank(cast_df, iterations=2)
    assert (
        scores_df.filter(
            f"n_costars = {n_actors - 1} AND abs(score * {n_actors} - 1) < 1e-9"
        ).count()
        == n_actors
    )
