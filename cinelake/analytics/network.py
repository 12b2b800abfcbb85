"""Graph algorithms on the co-star network, where an edge connects two actors who share a movie.

A cast of n people has n² edges, so the full edge list is never materialized. Each algorithm takes
`cast`, the distinct (`person`, `film`) pairs, and propagates values through the movies.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.analytics.collaborators import find_collaborator_pairs, with_credit_count
from cinelake.operators.relational import (
    iterate_with_checkpoints,
    join_lookup,
    union_all,
)
from cinelake.sources.workspace import materialize

# A cast is pooled if its size exceeds both this threshold and the square root of the total credit count.
SMALLEST_CROWD = 1000
# BFS prunes visited actors' credits once their count exceeds both this threshold and half the remaining actors.
SMALLEST_PRUNE = 100_000

HUB_KEYS = ["kind", "hub"]
FILM_HUB, ACTOR_HUB, CELL_HUB = range(3)


def _symmetrize_edges(edges: DataFrame, src: str, dst: str, *columns: str) -> DataFrame:
    """Return each edge in both directions as `source` and `target`."""
    directions = [
        F.struct(F.col(a).alias("source"), F.col(b).alias("target"))
        for a, b in ((src, dst), (dst, src))
    ]
    return edges.select(F.inline(F.array(*directions)), *columns)


def _overcount_corrections(credits: DataFrame) -> DataFrame:
    """Return edges whose negative `weight` makes pairs with multiple shared movies count only once."""
    repeat_pairs = find_collaborator_pairs(
        credits.withColumn("is_actor", F.lit(True)), min_films=2
    )
    return _symmetrize_edges(
        repeat_pairs.withColumn("weight", 1 - F.col("n_movies")),
        "person_a",
        "person_b",
        "weight",
    )


def _select_hub_edges(
    rows: DataFrame, kind: int, person: str, hub: str, weight: str, is_own: str
) -> DataFrame:
    return rows.selectExpr(
        f"{person} person",
        f"{kind} kind",
        f"{hub} hub",
        f"{weight} weight",
        f"{is_own} is_own",
    )


def _cell_correction_edges(pooled_credits: DataFrame) -> list[DataFrame]:
    """Return overcount corrections for actors who share multiple pooled movies.

    There can be too many such pairs to enumerate, so actors with identical sets of pooled movies
    are grouped into a cell (an equivalence class), and only cells are paired.
    """
    actor_movies = pooled_credits.groupBy("person").agg(
        F.sort_array(F.collect_list("film")).alias("films")
    )
    actor_movies = actor_movies.filter(F.size("films") > 1)
    if actor_movies.isEmpty():
        return []
    cells = materialize(
        actor_movies.groupBy("films").agg(F.min("person").alias("source"))
    )
    credits = with_credit_count(
        cells.selectExpr(
            "source AS person", "explode(films) AS film", "false AS is_pooled"
        )
    )
    self_loops = cells.selectExpr(
        "source", "source AS target", "1L - size(films) AS weight"
    )
    corrections = join_lookup(
        join_lookup(actor_movies, cells, ["films"]),
        _overcount_corrections(credits).unionByName(self_loops),
        ["source"],
    )
    return [
        _select_hub_edges(
            corrections,
            CELL_HUB,
            "person",
            "target",
            "weight",
            is_own="source = target",
        )
    ]


def _build_hub_edges(cast: DataFrame) -> DataFrame:
    """Build weighted person-to-hub edges so that summing over an actor's own hubs counts each co-star exactly once.

    Movie hubs count a co-star once per shared movie, and also count the actor. The actor hub
    and cell hub subtract this overcount.
    """
    credits_with_size = materialize(with_credit_count(cast))
    credits = credits_with_size.withColumn(
        "is_pooled",
        F.col("size") > max(SMALLEST_CROWD, math.isqrt(credits_with_size.count())),
    )
    self_counts = credits.groupBy("person").agg(
        F.expr("count_if(NOT is_pooled) + least(count_if(is_pooled), 1) AS n")
    )
    edge_dfs = [
        _select_hub_edges(
            credits, FILM_HUB, "person", "film", weight="1L", is_own="true"
        ),
        _select_hub_edges(
            self_counts, ACTOR_HUB, "person", "person", weight="-n", is_own="true"
        ),
        _select_hub_edges(
            _overcount_corrections(credits),
            ACTOR_HUB,
            "source",
            "target",
            "weight",
            is_own="false",
        ),
    ]
    return union_all(edge_dfs + _cell_correction_edges(credits.filter("is_pooled")))


def actor_pagerank(
    cast: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute degree and PageRank for actors with co-stars. Each pair counts once, however many movies they share."""
    to_hubs = materialize(_build_hub_edges(cast))
    own_hubs = to_hubs.filter("is_own").select(*HUB_KEYS, "person")
    hub_sizes = to_hubs.groupBy(*HUB_KEYS).agg(F.sum("weight").alias("size"))
    degrees = (
        join_lookup(own_hubs, hub_sizes, HUB_KEYS)
        .groupBy("person")
        .agg(F.sum("size").alias("n_costars"))
    )
    actors = materialize(degrees.filter(F.col("n_costars") > 0))
    from_hubs = materialize(join_lookup(own_hubs, actors, ["person"]))
    uniform_score = 1 / max(actors.count(), 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = F.sum(
            F.col("weight") * F.col("score") / F.col("n_costars")
        ).alias("total")
        hub_totals = (
            join_lookup(to_hubs, scores, ["person"])
            .groupBy(*HUB_KEYS)
            .agg(contributions)
        )
        score = (1 - damping) * uniform_score + damping * F.sum("total")
        return (
            join_lookup(from_hubs, hub_totals, HUB_KEYS)
            .groupBy("person", "n_costars")
            .agg(score.alias("score"))
        )

    scores = iterate_with_checkpoints(
        actors.withColumn("score", F.lit(uniform_score)), update_scores, iterations
    )
    return scores.withColumnRenamed("person", "actor_id")


def _top_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with the highest-ranked vertex among itself and its neighbours."""
    directed = _symmetrize_edges(edges, "a", "b")
    log_degree = F.floor(F.log2(F.count("*"))).alias("magnitude")
    rank = F.struct(
        log_degree, F.xxhash64("source", F.lit(seed)).alias("hash"), "source"
    )
    neighbours = join_lookup(
        directed,
        directed.groupBy("source").agg(rank).toDF("target", "rank"),
        ["target"],
    )
    return (
        neighbours.groupBy("source")
        .agg(F.greatest(rank, F.max("rank"))["source"])
        .toDF("person", "label")
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `person` with a representative vertex of their connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the neighbour
    with the highest hash, which shrinks even a long path by a constant factor per iteration. Ranking
    by log degree first contracts a large cast in a single iteration.
    """
    label_maps = []
    for iteration in count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        label_maps.append(materialize(_top_neighbour_labels(edges, seed=iteration)))
        for endpoint in ("a", "b"):
            edges = (
                join_lookup(edges, label_maps[-1].toDF(endpoint, "label"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )

    labels = edges.toDF("person", "label")
    for label_map in reversed(label_maps):
        resolved = join_lookup(
            label_map, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = resolved.select("person", F.coalesce("final", "label").alias("label"))
    return labels


def connected_components(cast: DataFrame) -> DataFrame:
    """Return each actor's connected component, identified by its minimum actor id, with actor and movie counts."""
    # Connecting each cast to one anchor member (a star) gives the same components as a full clique.
    anchored = materialize(
        join_lookup(
            cast, cast.groupBy("film").agg(F.min("person").alias("anchor")), ["film"]
        )
    )
    labels = _component_labels(anchored.selectExpr("person AS a", "anchor AS b"))
    actors = anchored.groupBy("person").agg(
        F.count_if(F.col("person") == F.col("anchor")).alias("n_anchored")
    )
    labelled = materialize(
        actors.join(labels, "person", "left").withColumn(
            "label", F.coalesce("label", "person")
        )
    )
    components = labelled.groupBy("label").agg(
        F.min("person").alias("component_id"),
        F.count("*").alias("n_actors"),
        F.sum("n_anchored").alias("n_movies"),
    )
    return join_lookup(labelled, components, ["label"]).selectExpr(
        "person AS actor_id", "component_id", "n_actors", "n_movies"
    )


def distances_from_top_actor(cast: DataFrame) -> DataFrame:
    """Return each actor's distance and predecessor on a shortest path from the actor with the most movies.

    Runs a breadth-first search (BFS) with no depth limit, making one pass over the remaining credits per level.
    """
    cast = materialize(cast)
    movie_counts = materialize(cast.groupBy("person").count())
    top_actor = movie_counts.orderBy(F.desc("count"), "person").limit(1)
    levels = [
        materialize(top_actor.selectExpr("person", "bigint(NULL) AS via", "0 AS hops"))
    ]
    source = levels[0].first()
    n_remaining = movie_counts.count()
    n_prunable = 0
    while n_frontier := levels[-1].count():
        if n_prunable > max(n_remaining / 2, SMALLEST_PRUNE):
            cast = materialize(
                join_lookup(cast, union_all(levels[:-1]), ["person"], "left_anti")
            )
            n_remaining = n_remaining - n_prunable
            n_prunable = 0
        frontier_movies = (
            join_lookup(cast, levels[-1], ["person"], "left_semi")
            .groupBy("film")
            .agg(F.min("person").alias("via"))
        )
        neighbours = (
            join_lookup(cast, frontier_movies, ["film"])
            .groupBy("person")
            .agg(F.min("via").alias("via"))
        )
        # The graph is undirected, so any visited neighbour must be in one of the last two levels.
        next_frontier = neighbours.join(union_all(levels[-2:]), "person", "left_anti")
        levels.append(materialize(next_frontier.withColumn("hops", F.lit(len(levels)))))
        n_prunable += n_frontier
    return movie_counts.join(union_all(levels), "person", "left").select(
        F.col("person").alias("actor_id"),
        F.lit(source and source.person).cast("bigint").alias("source_id"),
        "hops",
        F.col("via").alias("via_actor_id"),
    )
