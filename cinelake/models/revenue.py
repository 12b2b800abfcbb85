"""Predict movie revenue from pre-release features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.numbers import positive_or_null
from cinelake.sources.workspace import materialize

TRAINING_CUTOFF = date(2024, 1, 1)
# Imputed runtime, in minutes, for movies whose runtime is unknown.
DEFAULT_RUNTIME = 100


def film_features(movie: DataFrame, movie_genre: DataFrame) -> DataFrame:
    """Build pre-release features and a nullable `log_revenue` label for movies with a release date and budget."""
    genres = movie_genre.groupBy("movie_id").agg(
        F.collect_set(F.concat(F.lit("genre:"), "genre_id")).alias("genres")
    )
    movies = movie.filter(
        F.col("release_date").isNotNull() & (F.col("budget") > 0)
    ).join(genres, "movie_id", "left")
    runtime = positive_or_null(F.col("runtime"))
    month_tag = F.concat(F.lit("month:"), F.month("release_date"))
    return movies.select(
        "movie_id",
        "budget",
        "release_date",
        F.log(positive_or_null(F.col("revenue"))).alias("log_revenue"),
        F.log("budget").alias("log_budget"),
        F.log(F.coalesce(runtime, F.lit(DEFAULT_RUNTIME))).alias("log_runtime"),
        runtime.isNull().alias("lacks_runtime"),
        F.array_append(F.coalesce("genres", F.array()), month_tag).alias("tags"),
    )


def train(train_df: DataFrame, reg_param: float = 0.02) -> PipelineModel:
    """Fit a ridge regression of `log_revenue` on budget, runtime and every tag in the training data."""
    n_tags = train_df.select(F.explode("tags")).distinct().count()
    stages = [
        CountVectorizer(
            inputCol="tags", outputCol="tag_flags", vocabSize=n_tags, binary=True
        ),
        VectorAssembler(
            inputCols=["log_budget", "log_runtime", "lacks_runtime", "tag_flags"],
            outputCol="features",
        ),
        LinearRegression(
            labelCol="log_revenue", predictionCol="predicted", regParam=reg_param
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def train_and_predict_revenue(
    movie: DataFrame,
    movie_genre: DataFrame,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on movies released before `cutoff`, save the model, and predict log revenue for the rest.

    If the training set is empty, no model is saved and all predictions are null.
    """
    features = materialize(film_features(movie, movie_genre))
    train_df = features.filter(
        (F.col("release_date") < cutoff) & F.col("log_revenue").isNotNull()
    )
    holdout_df = features.filter(F.col("release_date") >= cutoff)
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("predicted", F.lit(None).cast("double"))
    else:
        model = train(train_df)
        model.save(model_path)
        predictions = model.transform(holdout_df)
    return predictions.select("movie_id", "budget", "log_revenue", "predicted")
