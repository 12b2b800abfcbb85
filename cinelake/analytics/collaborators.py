"""Find frequent collaborators without a full self-join of each cast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.relational import join_lookup, top_per_group, union_all
from cinelake.sources.workspace import materialize

# A person's acting and directing credits are keyed separately.
ROLE_KEYS = ["person", "is_actor"]
# Target number of people per tile (salt bucket) when a movie's self-join is split across tasks.
TILE_SIZE = 256


def distinct_credits(staged: DataFrame) -> DataFrame:
    """Return the distinct non-null (`person`, `film`) pairs from staged cast or director records."""
    return (
        staged.select(F.col("id").alias("person"), F.col("movie_tmdb_id").alias("film"))
        .dropna()
        .distinct()
    )


def with_credit_count(credits: DataFrame) -> DataFrame:
    return join_lookup(
        credits, credits.groupBy("film").agg(F.count("*").alias("size")), ["film"]
    )


def _prefix_credits(credits: DataFrame, min_films: int) -> DataFrame:
    """Return the credits used for candidate generation, with each person's `n_films` and suffix movies (`aside`)."""
    largest = top_per_group(
        credits, ROLE_KEYS, [F.desc("size"), "film"], min_films - 1
    ).drop("place")
    suffix_credits = largest.unionByName(credits.filter("is_pooled"))
    suffixes = suffix_credits.groupBy(*ROLE_KEYS).agg(
        F.sort_array(F.collect_set("film")).alias("aside")
    )
    person_stats = (
        credits.groupBy(*ROLE_KEYS)
        .agg(F.count("*").alias("n_films"))
        .filter(F.col("n_films") >= min_films)
    )
    person_stats = person_stats.join(suffixes, ROLE_KEYS, "left").withColumn(
        "aside", F.coalesce("aside", F.array())
    )
    return join_lookup(
        credits.select("film", *ROLE_KEYS), person_stats, ROLE_KEYS
    ).filter(~F.array_contains("aside", F.col("film")))


def _candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return candidate pairs of person `a` and actor `b`, with the number of movies their prefixes share."""
    tile_counts = prefixes.groupBy("film").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("n_tiles")
    )
    tiled = join_lookup(prefixes, tile_counts, ["film"])
    person_struct = F.struct(*ROLE_KEYS, "n_films", "aside")
    salt = F.pmod(F.xxhash64("person"), "n_tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    left = tiled.select("film", salt.alias("tile"), person_struct.alias("a"))
    right = tiled.filter("is_actor").select(
        "film", all_salts.alias("tile"), person_struct.alias("b")
    )
    # The inputs are small but the join output is large, so prevent partition coalescing and broadcast joins.
    n_partitions = prefixes.sparkSession.sparkContext.defaultParallelism
    return (
        left.repartition(n_partitions, "film", "tile")
        .join(
            right.repartition(n_partitions, "film", "tile").hint("merge"),
            ["film", "tile"],
        )
        .filter("IF(a.is_actor, a.person < b.person, a.person != b.person)")
        .groupBy("a", "b")
        .agg(F.count("*").alias("in_prefixes"))
    )


def find_collaborator_pairs(credits: DataFrame, min_films: int) -> DataFrame:
    """Return pairs of credited `person_a` and actor `person_b` with at least `min_films` shared movies (`n_movies`).

    Uses a prefix-filtered set similarity join (Chaudhuri, Ganti and Kaushik, 2006): with movies ordered
    by size, a qualifying pair shares a movie outside both people's `min_films - 1` largest. Those largest
    movies form the suffix, which is only probed to verify candidates. The result is exact, and a very
    large cast generates no candidates from people for whom it is the largest movie.

    `credits` must have `person`, `is_actor`, `film`, the movie's `size` and `is_pooled`. Pooled movies
    must be the largest ones. They always go in the suffix and together count as one movie per pair.
    """
    suffix_keys = F.expr("""concat(
            transform(a.aside, film -> struct(film, b.person, b.is_actor)),
            transform(array_except(b.aside, a.aside), film -> struct(film, a.person, a.is_actor))
        )""")
    probes = _candidate_pairs(materialize(_prefix_credits(credits, min_films))).select(
        F.col("a.is_actor").alias("both_act"),
        F.col("a.person").alias("person_a"),
        F.col("b.person").alias("person_b"),
        (F.col("a.n_films") + F.col("b.n_films")).alias("n_credits"),
        "in_prefixes",
        F.inline_outer(suffix_keys).alias("film", *ROLE_KEYS),
    )
    probe_results = join_lookup(probes, credits, ["film", *ROLE_KEYS], "left")
    n_movies = F.expr(
        "max(in_prefixes) + count_if(NOT is_pooled) + least(count_if(is_pooled), 1)"
    )
    pair_counts = probe_results.groupBy(
        "both_act", "person_a", "person_b", "n_credits"
    ).agg(n_movies.alias("n_movies"))
    return pair_counts.filter(F.col("n_movies") >= min_films)


def frequent_collaborators(
    cast: DataFrame, directors: DataFrame, min_films: int = 2
) -> DataFrame:
    """Return actor-actor and director-actor pairs with their shared movie count and Jaccard similarity."""
    if min_films < 1:
        raise ValueError("min_films must be at least 1")
    credits = union_all(
        [
            cast.withColumn("is_actor", F.lit(True)),
            directors.withColumn("is_actor", F.lit(False)),
        ]
    )
    credits_with_size = materialize(with_credit_count(credits)).withColumn(
        "is_pooled", F.lit(False)
    )
    return find_collaborator_pairs(credits_with_size, min_films).select(
        F.when(F.col("both_act"), "actor_actor")
        .otherwise("director_actor")
        .alias("kind"),
        "person_a",
        "person_b",
        "n_movies",
        (F.col("n_movies") / (F.col("n_credits") - F.col("n_movies"))).alias("overlap"),
    )
