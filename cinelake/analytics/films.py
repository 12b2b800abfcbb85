"""Movie reports built from the warehouse tables.

Child tables are aggregated to one row per movie before joining. This prevents fan-out from multiple
genres, directors or actors, and avoids skew from heavily reviewed movies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.dates import SCHEDULE_ANCHOR, WEEK_DAYS, week_end, week_start
from cinelake.functions.numbers import positive_or_null
from cinelake.operators.relational import join_lookup, top_per_group


def review_stats(review: DataFrame) -> DataFrame:
    """Return each movie's review and rating counts, rating sum and mean, and first and last review dates."""
    return review.groupBy("movie_id").agg(
        F.count("*").alias("n_reviews"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )


def join_genre_names(movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    """Add `genre_name` to `movie_genre`, dropping rows with no matching genre."""
    return join_lookup(
        movie_genre, genre.withColumnRenamed("name", "genre_name"), ["genre_id"]
    )


def scorecard(
    movie: DataFrame,
    genre: DataFrame,
    movie_genre: DataFrame,
    director: DataFrame,
    movie_direction: DataFrame,
    movie_cast: DataFrame,
    review: DataFrame,
) -> DataFrame:
    """Return one row per movie with its genres, directors, cast size and review metrics."""

    def collect_names(
        bridge: DataFrame, dimension: DataFrame, join_key: str, alias: str
    ) -> DataFrame:
        joined = join_lookup(bridge, dimension.select(join_key, "name"), [join_key])
        return joined.groupBy("movie_id").agg(
            F.sort_array(F.collect_set("name")).alias(alias)
        )

    scorecards = (
        movie.join(
            collect_names(movie_genre, genre, "genre_id", "genres"), "movie_id", "left"
        )
        .join(
            collect_names(movie_direction, director, "director_id", "directors"),
            "movie_id",
            "left",
        )
        .join(
            movie_cast.groupBy("movie_id").agg(
                F.count_distinct("actor_id").alias("n_actors")
            ),
            "movie_id",
            "left",
        )
        .join(review_stats(review), "movie_id", "left")
    )
    return scorecards.select(
        "movie_id",
        "title",
        "release_date",
        "vote_average",
        *(F.coalesce(name, F.array()).alias(name) for name in ("genres", "directors")),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_actors", "n_reviews", "n_rated")
        ),
        "avg_rating",
        "first_review",
        "last_review",
    )


def genre_year_rollup(
    movie: DataFrame, genre: DataFrame, movie_genre: DataFrame
) -> DataFrame:
    """Roll up movie counts, budget, revenue and votes by genre and year. Subtotals count each movie once."""
    movies = movie.withColumn("release_year", F.year("release_date"))
    per_genre = movies.join(
        join_genre_names(movie_genre, genre), "movie_id", "left"
    ).withColumn("by_genre", F.lit(True))
    rollup_input = per_genre.unionByName(
        movies.withColumn("by_genre", F.lit(False)), allowMissingColumns=True
    )
    group_cols = ["by_genre", "genre_id", "genre_name"]
    totals = rollup_input.groupingSets(
        [[*group_cols, "release_year"], group_cols], *group_cols, "release_year"
    ).agg(
        (F.grouping("release_year") == 0).alias("by_year"),
        F.count("*").alias("n_movies"),
        F.coalesce(F.sum(positive_or_null(F.col("budget"))), F.lit(0)).alias(
            "total_budget"
        ),
        F.coalesce(F.sum(positive_or_null(F.col("revenue"))), F.lit(0)).alias(
            "total_revenue"
        ),
        F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average"))).alias("avg_vote"),
    )
    by_genre = F.col("by_genre")
    by_year = F.col("by_year")
    grain = (
        F.when(by_genre & by_year, "genre_year")
        .when(by_genre, "genre")
        .when(by_year, "year")
        .otherwise("all")
    )
    metric_cols = ["n_movies", "total_budget", "total_revenue", "avg_vote"]
    return totals.select(
        grain.alias("grain"), "genre_id", "release_year", "genre_name", *metric_cols
    )


def weekly_release_stats(
    movie: DataFrame, review: DataFrame, anchor: date = SCHEDULE_ANCHOR
) -> DataFrame:
    """Count releases per schedule week and bucket their reviews as on time, next week, later or undated."""
    releases = movie.filter(F.col("release_date").isNotNull()).select(
        "movie_id", week_end(F.col("release_date"), anchor).alias("week_end")
    )
    daily_counts = join_lookup(
        review.groupBy("movie_id", "date").count(), releases, ["movie_id"]
    )
    days_late = F.datediff("date", "week_end")
    buckets = {
        "n_in_time": days_late <= 0,
        "n_next_week": days_late.between(1, WEEK_DAYS),
        "n_later": days_late > WEEK_DAYS,
        "n_undated": days_late.isNull(),
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col("count"))).alias(name)
        for name, condition in buckets.items()
    ]
    counts = daily_counts.groupBy("week_end").agg(*agg_exprs)
    weekly = (
        releases.groupBy("week_end")
        .agg(F.count("*").alias("n_movies"))
        .join(counts, "week_end", "left")
        .fillna(0)
    )
    return weekly.select(
        week_start(F.col("week_end")).alias("week_start"),
        "week_end",
        "n_movies",
        *buckets,
    )


def box_office_leaders(movie: DataFrame, top: int = 10) -> DataFrame:
    """Return each year's highest-grossing movies with their revenue-to-budget ratio and share of annual revenue."""
    movie_revenue = movie.filter(
        F.col("release_date").isNotNull() & (F.col("revenue") > 0)
    ).select(
        F.year("release_date").alias("release_year"),
        "movie_id",
        "title",
        "budget",
        "revenue",
    )
    yearly_revenue = movie_revenue.groupBy("release_year").agg(
        F.sum("revenue").alias("year_revenue")
    )
    top_movies = top_per_group(
        movie_revenue, ["release_year"], [F.desc("revenue"), "movie_id"], top
    )
    return top_movies.join(yearly_revenue, "release_year").select(
        "release_year",
        "place",
        "movie_id",
        "title",
        "budget",
        "revenue",
        (F.col("revenue") / positive_or_null(F.col("budget"))).alias("return_ratio"),
        (F.col("revenue") / F.col("year_revenue")).alias("year_share"),
    )


def rating_agreement(
    movie: DataFrame, genre: DataFrame, movie_genre: DataFrame, review: DataFrame
) -> DataFrame:
    """Compare movies' mean review ratings with API vote averages per genre, by absolute difference and correlation."""
    voted_movies = movie.filter(
        F.col("vote_average").isNotNull() & (F.col("vote_count") > 0)
    )
    rated_movies = voted_movies.join(
        review_stats(review).filter(F.col("n_rated") > 0), "movie_id"
    )
    review_avg = F.col("avg_rating")
    api_avg = F.col("vote_average")
    has_variance = (F.min(review_avg) < F.max(review_avg)) & (
        F.min(api_avg) < F.max(api_avg)
    )
    correlation = F.try_divide(
        F.covar_pop(review_avg, api_avg),
        F.stddev_pop(review_avg) * F.stddev_pop(api_avg),
    )
    return (
        join_lookup(join_genre_names(movie_genre, genre), rated_movies, ["movie_id"])
        .groupBy("genre_id", "genre_name")
        .agg(
            F.count("*").alias("n_movies"),
            F.avg(review_avg).alias("avg_review_mean"),
            F.avg(api_avg).alias("avg_vote"),
            F.avg(F.abs(review_avg - api_avg)).alias("mean_abs_gap"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )
