"""Model training and inference on staged collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.models import opinions, revenue, sentiment
from cinelake.models.ratings import RatingModel, latest_valid_ratings
from cinelake.queries.tables import latest_review_versions, staged
from cinelake.sources.inputs import InputFolder
from cinelake.sources.workspace import materialize, new_temp_path, save


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = sentiment.TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a sentiment model on rated reviews dated before `cutoff`, and score every review."""
    texts = sentiment.review_texts(latest_review_versions(spark, data_dir), cutoff)
    return sentiment.train_and_score(
        texts, model_dir or new_temp_path(spark, "sentiment-model")
    )


def aspect_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = sentiment.TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Score sentiment for each aspect a review mentions, and save the model, the scores and per-film means."""
    output_dir = output_dir or new_temp_path(spark, "aspect-sentiment")
    texts = sentiment.aspect_texts(latest_review_versions(spark, data_dir), cutoff)
    scores = save(
        sentiment.train_and_score(texts, f"{output_dir}/model"),
        f"{output_dir}/review_scores",
    )
    aggregations = [F.count("*").alias("n_reviews"), F.avg("score").alias("mean_score")]
    film_scores = scores.groupBy("movie_id", "aspect").agg(*aggregations)
    save(film_scores, f"{output_dir}/film_scores")
    return scores.select(
        "ingest_seq",
        "pos",
        "aspect",
        "movie_id",
        "n_sentences",
        "label",
        "in_training",
        "score",
    )


def aspect_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the aspects discussed in reviews and the terms for each, without a predefined lexicon."""
    return opinions.discover_aspects(InputFolder(spark, data_dir).read("movie_reviews"))


def aspect_opinion_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract (aspect phrase, opinion phrase, polarity) triples from every review."""
    labelled_sentences = InputFolder(spark, data_dir).read("labelled_sentences")
    return opinions.extract_opinion_triples(
        latest_review_versions(spark, data_dir),
        labelled_sentences,
        "ingest_seq",
        "pos",
        "movie_id",
    )


def opinion_extraction_accuracy(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compute opinion extraction precision and recall on one fold of the labelled sentences, training on the rest."""
    labelled_sentences = InputFolder(spark, data_dir).read("labelled_sentences")
    is_holdout = F.pmod(F.xxhash64(F.lower(F.trim("sentence"))), F.lit(folds)) == 0
    return opinions.evaluate_extraction(
        labelled_sentences.filter(~is_holdout), labelled_sentences.filter(is_holdout)
    )


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rating, adjusted for per-author rating bias."""
    return RatingModel.train(
        latest_valid_ratings(staged(spark, data_dir).light_sightings())
    ).fair_ratings()


def rating_prediction_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = sentiment.TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on ratings dated before `cutoff`, save the model, and predict ratings dated on or after `cutoff`."""
    model_dir = model_dir or new_temp_path(spark, "rating-model")
    ratings = materialize(
        latest_valid_ratings(staged(spark, data_dir).light_sightings())
    )
    RatingModel.train(ratings.filter(F.col("date") < cutoff)).save(model_dir)
    test_ratings = ratings.filter(F.col("date") >= cutoff).select(
        "ingest_seq", "pos", "movie_id", "author", "rating"
    )
    return RatingModel.load(spark, model_dir).predict(test_ratings)


def revenue_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = revenue.TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on films released before `cutoff`, and predict log revenue for those released on or after it."""
    batch = staged(spark, data_dir)
    model_dir = model_dir or new_temp_path(spark, "revenue-model")
    return revenue.train_and_predict_revenue(
        batch.table("movie"), batch.table("movie_genre"), model_dir, cutoff
    )
