"""Approximate review statistics using mergeable sketches, whose size does not grow with group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.analytics.films import join_genre_names
from cinelake.operators.relational import join_lookup
from cinelake.operators.reviews import has_named_author, has_text

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
DISTINCT_SKETCH_BITS = 14
# Limits a quantile's rank error to 0.1% of the group size.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_authors_by_genre(
    review: DataFrame, genre: DataFrame, movie_genre: DataFrame
) -> DataFrame:
    """Count reviews and estimate distinct authors per genre and month, plus an `all` period per genre.

    Only reviews with a date and a named author are included.
    """
    eligible_reviews = review.filter(F.col("date").isNotNull() & has_named_author())
    monthly = (
        join_lookup(
            eligible_reviews, join_genre_names(movie_genre, genre), ["movie_id"]
        )
        .groupBy("genre_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_agg("author", DISTINCT_SKETCH_BITS).alias("authors"),
        )
    )
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    n_authors = F.hll_sketch_estimate(F.hll_union_agg("authors"))
    return (
        monthly.withColumn("period", periods)
        .groupBy("genre_id", "period")
        .agg(F.sum("n_reviews").alias("n_reviews"), n_authors.alias("n_reviewers"))
    )


def text_length() -> Column:
    """Return a review's length in code points, or null if it has no text."""
    return F.when(has_text(), F.length("review_text")).cast("double")


def review_quantiles(review: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of `text_length`, `rating` and `helpful` per movie."""

    def summarize_metric(metric: str) -> Column:
        estimates = F.percentile_approx(
            metric, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n_values"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
            *(
                estimates[index].alias(quantile)
                for index, quantile in enumerate(QUANTILES)
            ),
        )

    summaries = F.array(*map(summarize_metric, ("text_length", "rating", "helpful")))
    movie_summaries = review.groupBy("movie_id").agg(summaries.alias("summaries"))
    return movie_summaries.select("movie_id", F.inline("summaries")).filter(
        F.col("n_values") > 0
    )
