"""Reports for dashboards and analysts, computed directly from staged collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.analytics import audience, collaborators, films, network, people, sketches
from cinelake.functions.dates import SCHEDULE_ANCHOR
from cinelake.operators.reviews import deduplicate_reviews, get_latest_versions
from cinelake.queries.tables import latest_review_versions, staged
from cinelake.sources.inputs import InputFolder


def _read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    batch = staged(spark, data_dir)
    return {name: batch.facts(name) for name in names}


def _read_latest_reviews(
    spark: SparkSession, data_dir: str, **measures: Column
) -> DataFrame:
    return get_latest_versions(staged(spark, data_dir).light_sightings(**measures))


def _credits(
    spark: SparkSession, data_dir: str, collection: str = "movie_actor_credits"
) -> DataFrame:
    return collaborators.distinct_credits(InputFolder(spark, data_dir).read(collection))


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres, directors, cast size and review metrics, and register the `movie_scorecard` view."""
    table_names = (
        "movie",
        "genre",
        "movie_genre",
        "director",
        "movie_direction",
        "movie_cast",
        "review",
    )
    scorecard_df = films.scorecard(**_read_tables(spark, data_dir, *table_names))
    scorecard_df.createOrReplaceTempView("movie_scorecard")
    return scorecard_df


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, budgets, revenue and votes by genre and release year, with subtotals."""
    return films.genre_year_rollup(
        **_read_tables(spark, data_dir, "movie", "genre", "movie_genre")
    )


def weekly_release_report(
    spark: SparkSession, data_dir: str, anchor: date = SCHEDULE_ANCHOR
) -> DataFrame:
    """Count reviews per release week that arrive in time for the weekly job, one week late, or later."""
    return films.weekly_release_stats(
        **_read_tables(spark, data_dir, "movie", "review"), anchor=anchor
    )


def box_office_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the highest-grossing films for each release year."""
    return films.box_office_leaders(**_read_tables(spark, data_dir, "movie"), top=top)


def rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between review ratings and the metadata API's vote average, per genre."""
    return films.rating_agreement(
        **_read_tables(spark, data_dir, "movie", "genre", "movie_genre", "review")
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each director's films, revenue and audience ratings."""
    return people.director_track_record(
        **_read_tables(
            spark, data_dir, "director", "movie_direction", "movie", "review"
        )
    )


def top_actors_by_genre(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the actors with the most films in each genre."""
    tables = _read_tables(
        spark, data_dir, "genre", "movie_genre", "movie_cast", "actor"
    )
    return people.top_actors_by_genre(**tables, top=top)


def cast_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actor ages and the gender distribution of all roles and lead roles by release year."""
    return people.cast_demographics(
        **_read_tables(spark, data_dir, "movie", "movie_cast", "actor")
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each named author's activity, helpfulness and ratings relative to the same films' typical ratings."""
    return audience.author_profiles(_read_latest_reviews(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each film's most helpful reviews, ranked using their latest vote counts."""
    return audience.most_helpful(
        _read_latest_reviews(spark, data_dir, review_summary=F.col("review_summary")),
        top,
    )


def review_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's daily review volume and running rating, including pre-release reviews."""
    return audience.daily_review_metrics(
        **_read_tables(spark, data_dir, "review", "movie")
    )


def aspect_mentions(
    spark: SparkSession,
    data_dir: str,
    aspect_words: audience.AspectWords = audience.ASPECT_WORDS,
) -> DataFrame:
    """Measure how often each film's reviews mention acting, story, visuals, sound and direction."""
    keyword_matches = audience.find_aspect_keywords(F.col("review_text"), aspect_words)
    return audience.aspect_mentions(
        _read_latest_reviews(spark, data_dir, signals=keyword_matches), aspect_words
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers for each genre, per month and overall."""
    return sketches.distinct_authors_by_genre(
        **_read_tables(spark, data_dir, "review", "genre", "movie_genre")
    )


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of review length, rating and helpful votes for each film."""
    review_metrics_df = staged(spark, data_dir).light_sightings(
        text_length=sketches.text_length()
    )
    return sketches.review_quantiles(deduplicate_reviews(review_metrics_df))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in favourable and unfavourable reviews, with their counts."""
    return audience.frequent_words(latest_review_versions(spark, data_dir))


def frequent_collaborators(
    spark: SparkSession, data_dir: str, min_films: int = 2
) -> DataFrame:
    """Find actor-actor and director-actor pairs who made at least `min_films` films together."""
    director_credits_df = _credits(spark, data_dir, "movie_director_credits")
    return collaborators.frequent_collaborators(
        _credits(spark, data_dir), director_credits_df, min_films
    )


def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the co-star graph, separating the main network from isolated groups."""
    return network.connected_components(_credits(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph."""
    return network.actor_pagerank(_credits(spark, data_dir))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most-credited actor."""
    return network.distances_from_top_actor(_credits(spark, data_dir))
