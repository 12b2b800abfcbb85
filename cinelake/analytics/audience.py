"""Reports on reviews and their authors.

`latest_reviews` has one row per review with its latest vote counts, as returned by `reviews.get_latest_versions`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import WEEK_DAYS
from cinelake.functions.text import find_words, lower_letters, words
from cinelake.operators.relational import join_lookup, top_per_group
from cinelake.operators.reviews import has_named_author, has_text, is_favourable
from cinelake.sources.workspace import materialize

AspectWords = Mapping[str, Sequence[str]]

# Movie aspects discussed in reviews, mapped to their lowercase keywords.
ASPECT_WORDS: AspectWords = {
    "acting": ("acting", "cast", "performance", "actor", "actress"),
    "story": ("plot", "story", "script", "ending", "dialogue"),
    "visuals": ("cinematography", "lighting", "effects", "camera", "visuals"),
    "sound": ("music", "score", "soundtrack", "sound"),
    "direction": ("direction", "director", "pacing", "editing"),
}


def author_profiles(latest_reviews: DataFrame) -> DataFrame:
    """Return each named author's activity, helpfulness and mean rating, with the overall mean for the same movies."""
    author_movie_stats = materialize(
        latest_reviews.groupBy("author", "movie_id").agg(
            F.count("*").alias("n_reviews"),
            F.count("rating").alias("n_rated"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
            *(
                F.sum(F.coalesce(name, F.lit(0))).alias(name)
                for name in ("rating", "helpful", "not_helpful")
            ),
        )
    )
    mean_rating = F.try_divide(F.sum("rating"), F.sum("n_rated"))
    movie_means = author_movie_stats.groupBy("movie_id").agg(
        mean_rating.alias("film_mean")
    )
    return (
        join_lookup(
            author_movie_stats.filter(has_named_author()), movie_means, ["movie_id"]
        )
        .groupBy("author")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.count("*").alias("n_movies"),
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
            mean_rating.alias("avg_rating"),
            F.try_divide(
                F.sum(F.col("film_mean") * F.col("n_rated")), F.sum("n_rated")
            ).alias("avg_film_rating"),
            F.try_divide(
                F.sum("helpful"), F.sum("helpful") + F.sum("not_helpful")
            ).alias("helpful_share"),
        )
    )


def most_helpful(latest_reviews: DataFrame, top: int = 3) -> DataFrame:
    """Return each movie's top reviews by helpful votes, breaking ties by fewest unhelpful votes."""
    order_by = [F.desc("helpful"), F.asc_nulls_last("not_helpful"), "ingest_seq", "pos"]
    top_reviews = top_per_group(
        latest_reviews.filter(F.col("helpful") > 0), ["movie_id"], order_by, top
    )
    return top_reviews.select(
        "movie_id",
        "place",
        "author",
        "date",
        "rating",
        "review_summary",
        "helpful",
        "not_helpful",
    )


def daily_review_metrics(review: DataFrame, movie: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and cumulative review counts and the cumulative mean rating per movie and review date."""
    daily = (
        review.filter(F.col("date").isNotNull())
        .groupBy("movie_id", "date")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count("rating").alias("n_rated"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    # Pre-aggregating limits each window partition to one row per day, regardless of review volume.
    movie_window = Window.partitionBy("movie_id").orderBy("day")
    enriched = daily.join(movie, "movie_id", "left").withColumn(
        "day", F.unix_date("date")
    )
    return enriched.select(
        "movie_id",
        "date",
        F.datediff("date", "release_date").alias("days_since_release"),
        "n_reviews",
        F.sum("n_reviews")
        .over(movie_window.rangeBetween(1 - WEEK_DAYS, 0))
        .alias("n_last_7_days"),
        F.sum("n_reviews").over(movie_window).alias("n_to_date"),
        F.try_divide(
            F.sum("rating_sum").over(movie_window), F.sum("n_rated").over(movie_window)
        ).alias("rating_to_date"),
    )


def find_aspect_keywords(
    text: Column, aspect_words: AspectWords = ASPECT_WORDS
) -> Column:
    """Return all aspect keywords found in the text, including duplicates."""
    return find_words(
        lower_letters(text),
        {word for keywords in aspect_words.values() for word in keywords},
    )


def aspect_mentions(
    latest_reviews: DataFrame, aspect_words: AspectWords = ASPECT_WORDS
) -> DataFrame:
    """Return the mention count, review count and mean rating per movie and aspect.

    `latest_reviews` must have a `signals` column produced by `find_aspect_keywords`.
    """
    mention_cols = {
        aspect: f"mentions_{index}" for index, aspect in enumerate(aspect_words)
    }

    def count_mentions(aspect: str) -> Column:
        return F.size(
            F.filter("signals", lambda word: word.isin(*aspect_words[aspect]))
        )

    def aggregate_aspect(aspect: str) -> Column:
        mentions = F.col(mention_cols[aspect])
        return F.struct(
            F.lit(aspect).alias("aspect"),
            F.sum(mentions).alias("n_mentions"),
            F.count_if(mentions > 0).alias("n_reviews"),
            F.avg(F.when(mentions > 0, F.col("rating"))).alias("avg_rating"),
            (F.count_if(mentions > 0) / F.count("*")).alias("review_share"),
        )

    mention_counts = latest_reviews.withColumns(
        {name: count_mentions(aspect) for aspect, name in mention_cols.items()}
    )
    movie_aspects = mention_counts.groupBy("movie_id").agg(
        F.array(*map(aggregate_aspect, mention_cols)).alias("aspects")
    )
    return movie_aspects.select("movie_id", F.inline("aspects")).filter(
        F.col("n_mentions") > 0
    )


def frequent_words(latest_reviews: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return words with a relative frequency of at least `min_share` in positive or in negative reviews.

    Counts are exact. Space-separated tokens are aggregated first, so only distinct tokens
    need to be split into words.
    """
    sentiment = F.when(is_favourable(), "positive").when(~is_favourable(), "negative")
    labelled = latest_reviews.filter(has_text() & sentiment.isNotNull())
    tokens = labelled.select(
        sentiment.alias("sentiment"),
        F.explode(F.split("review_text", " ")).alias("token"),
    )
    token_counts = (
        tokens.groupBy("sentiment", "token")
        .count()
        .withColumn("word", F.explode(words(F.col("token"))))
    )
    word_counts = token_counts.groupBy("sentiment", "word").agg(
        F.sum("count").alias("n_occurrences")
    )
    totals = word_counts.groupBy("sentiment").agg(
        F.sum("n_occurrences").alias("n_words")
    )
    # Safe to broadcast: `totals` has at most two rows, one per sentiment.
    return word_counts.join(F.broadcast(totals), "sentiment").filter(
        F.col("n_occurrences") >= min_share * F.col("n_words")
    )
