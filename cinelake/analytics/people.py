"""Actor and director reports built from the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.analytics.films import review_stats
from cinelake.functions.numbers import positive_or_null
from cinelake.operators.relational import join_lookup, top_per_group
from cinelake.sources.workspace import materialize

DAYS_PER_YEAR = 365.25


def director_track_record(
    director: DataFrame, movie_direction: DataFrame, movie: DataFrame, review: DataFrame
) -> DataFrame:
    """Aggregate movie counts, revenue and audience ratings per director. Co-directed movies count for each director."""
    movies = movie.join(review_stats(review), "movie_id", "left")
    director_movies = join_lookup(
        movie_direction.select("director_id", "movie_id").distinct(),
        movies,
        ["movie_id"],
    )
    vote_sort_key = F.when(
        F.col("vote_average").isNotNull(), F.struct(-F.col("vote_average"), "movie_id")
    )
    director_stats = director_movies.groupBy("director_id").agg(
        F.count("*").alias("n_movies"),
        F.sum(positive_or_null(F.col("revenue"))).alias("total_revenue"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.sum("n_reviews").alias("n_reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"),
        F.min_by("movie_id", vote_sort_key).alias("best_movie_id"),
    )
    all_directors = director.select("director_id", "name").join(
        director_stats, "director_id", "left"
    )
    return all_directors.fillna(0, ["n_movies", "total_revenue", "n_reviews"])


def appearances(movie_cast: DataFrame, actor: DataFrame) -> DataFrame:
    """Return one row per movie and known actor, with the actor's columns and an `is_lead` flag for top billing."""
    roles = movie_cast.groupBy("movie_id", "actor_id").agg(
        F.bool_or(F.col("order_num") == 0).alias("is_lead")
    )
    return join_lookup(roles, actor, ["actor_id"])


def top_actors_by_genre(
    genre: DataFrame,
    movie_genre: DataFrame,
    movie_cast: DataFrame,
    actor: DataFrame,
    top: int = 10,
) -> DataFrame:
    """Return each genre's top actors by movie count, with their number of lead roles."""
    roles = join_lookup(
        appearances(movie_cast, actor), movie_genre.dropna(), ["movie_id"]
    )
    actor_stats = roles.groupBy(
        "genre_id", "actor_id", F.col("name").alias("actor_name")
    ).agg(F.count("*").alias("n_movies"), F.count_if("is_lead").alias("n_leads"))
    top_actors = top_per_group(
        actor_stats, ["genre_id"], [F.desc("n_movies"), "actor_id"], top
    )
    return top_actors.join(genre, "genre_id").select(
        "genre_id",
        "place",
        F.col("name").alias("genre_name"),
        "actor_id",
        "actor_name",
        "n_movies",
        "n_leads",
    )


def _median_days(df: DataFrame, group_cols: Sequence[str], days_col: str) -> DataFrame:
    """Compute the exact `median` per group from a histogram, whose size is bounded by the range of day values."""
    histogram = (
        df.filter(F.col(days_col).isNotNull()).groupBy(*group_cols, days_col).count()
    )
    window = Window.partitionBy(*group_cols)
    n_rows = F.sum("count")
    cumulative = histogram.withColumns(
        {"up_to": n_rows.over(window.orderBy(days_col)), "total": n_rows.over(window)}
    )
    twice_cumulative = 2 * F.col("up_to")
    lower = F.min(F.when(twice_cumulative >= F.col("total"), F.col(days_col)))
    upper = F.min(F.when(twice_cumulative > F.col("total"), F.col(days_col)))
    return cumulative.groupBy(*group_cols).agg(((lower + upper) / 2).alias("median"))


def cast_demographics(
    movie: DataFrame, movie_cast: DataFrame, actor: DataFrame
) -> DataFrame:
    """Return appearance, actor and lead counts, share of yearly appearances and median age by release year and gender."""
    releases = movie.filter(F.col("release_date").isNotNull()).select(
        "movie_id", "release_date"
    )
    age_days = F.datediff("release_date", "birthday")
    roles = materialize(
        join_lookup(appearances(movie_cast, actor), releases, ["movie_id"]).select(
            F.year("release_date").alias("release_year"),
            "gender",
            "actor_id",
            "is_lead",
            F.when(age_days >= 0, age_days).alias("age"),
        )
    )
    group_cols = ["release_year", "gender"]
    counts = roles.groupBy(*group_cols).agg(
        F.count("*").alias("n_appearances"),
        F.count_distinct("actor_id").alias("n_actors"),
        F.count_if("is_lead").alias("n_leads"),
    )
    year_total = F.sum("n_appearances").over(Window.partitionBy("release_year"))
    return join_lookup(
        counts, _median_days(roles, group_cols, "age"), group_cols, "left"
    ).select(
        *counts.columns,
        (F.col("n_appearances") / year_total).alias("year_share"),
        (F.col("median") / DAYS_PER_YEAR).alias("median_age"),
    )
