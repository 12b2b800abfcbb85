"""Baseline rating model: global mean plus a movie bias and an author bias."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.relational import iterate_with_checkpoints, join_lookup
from cinelake.operators.reviews import has_named_author, get_latest_versions
from cinelake.sources import files
from cinelake.sources.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0


def latest_valid_ratings(observations: DataFrame) -> DataFrame:
    """Return the latest version of each review, if it has a named author and an in-range rating."""
    latest_reviews = get_latest_versions(observations)
    return latest_reviews.filter(
        has_named_author() & F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )


@dataclass(frozen=True)
class RatingModel:
    """Global mean rating with per-movie and per-author biases.

    `films` is keyed by `movie_id` and `authors` by `author`. Both have `n_ratings`, `avg_rating`
    and `offset` (the bias).
    """

    mean: float
    films: DataFrame
    authors: DataFrame

    @classmethod
    def train(
        cls, ratings: DataFrame, iterations: int = 10, shrinkage: float = 5.0
    ) -> RatingModel:
        """Alternately fit movie and author biases, regularised towards 0 with a pseudo-count of `shrinkage`."""
        pair_aggs = [F.count("*").alias("n"), F.sum("rating").alias("total")]
        pairs = materialize(ratings.groupBy("movie_id", "author").agg(*pair_aggs))
        midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
        mean = pairs.select(
            F.coalesce(F.sum("total") / F.sum("n"), F.lit(midpoint))
        ).first()[0]
        bias_aggs = [
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
            (
                F.sum(F.col("total") - F.col("n") * (mean + F.col("offset")))
                / (F.sum("n") + shrinkage)
            ).alias("offset"),
        ]

        def fit_biases(key: str, fixed_biases: DataFrame, fixed_key: str) -> DataFrame:
            return (
                join_lookup(
                    pairs, fixed_biases.select(fixed_key, "offset"), [fixed_key]
                )
                .groupBy(key)
                .agg(*bias_aggs)
            )

        def run_iteration(movie_biases: DataFrame) -> DataFrame:
            return fit_biases(
                "movie_id", fit_biases("author", movie_biases, "movie_id"), "author"
            )

        initial_biases = (
            pairs.withColumn("offset", F.lit(0.0)).groupBy("movie_id").agg(*bias_aggs)
        )
        movie_biases = materialize(
            iterate_with_checkpoints(initial_biases, run_iteration, iterations - 1)
        )
        return cls(mean, movie_biases, fit_biases("author", movie_biases, "movie_id"))

    def save(self, path: str) -> None:
        self.films.write.parquet(f"{path}/films")
        self.authors.write.parquet(f"{path}/authors")
        files.write_text_atomic(
            self.films.sparkSession,
            f"{path}/model.json",
            json.dumps({"mean": self.mean}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        mean = json.loads(files.read_text(spark, f"{path}/model.json"))["mean"]
        return cls(
            mean,
            spark.read.parquet(f"{path}/films"),
            spark.read.parquet(f"{path}/authors"),
        )

    def fair_ratings(self) -> DataFrame:
        """Return each movie's raw mean rating and its rating adjusted for author bias."""
        return self.films.withColumn("fair_rating", self.mean + F.col("offset")).drop(
            "offset"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` rating. An unseen author or movie gets zero bias and sets `is_cold`."""
        joined = join_lookup(
            df,
            self.films.selectExpr("movie_id", "offset AS film_offset"),
            ["movie_id"],
            "left",
        )
        joined = join_lookup(
            joined,
            self.authors.selectExpr("author", "offset AS author_offset"),
            ["author"],
            "left",
        )
        movie_bias = F.col("film_offset")
        author_bias = F.col("author_offset")
        estimate = (
            self.mean
            + F.coalesce(movie_bias, F.lit(0))
            + F.coalesce(author_bias, F.lit(0))
        )
        predicted = F.least(
            F.greatest(estimate, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        is_cold = movie_bias.isNull() | author_bias.isNull()
        return joined.select(
            *df.columns, is_cold.alias("is_cold"), predicted.alias("predicted")
        )
