"""Warehouse tables built from staged collections, and pre-load data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import constraints, ingest, review_pages, reviews
from cinelake.operators.normalize import StagedBatch
from cinelake.plans.drain import read_staged_batch
from cinelake.sources.documents import read_review_documents, write_review_documents
from cinelake.sources.inputs import InputFolder
from cinelake.sources.workspace import new_temp_path, save


def staged(spark: SparkSession, data_dir: str) -> StagedBatch:
    """Read all staged documents in a folder as one batch."""
    return read_staged_batch(InputFolder(spark, data_dir))


def table_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre, using its first staged name."""
    return staged(spark, data_dir).table("genre")


def table_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's first staged document, cleaned and cast to the warehouse schema."""
    return staged(spark, data_dir).table("movie")


def table_movie_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film-genre bridge table from all staged versions of each film."""
    return staged(spark, data_dir).table("movie_genre")


def table_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's first staged document, with gender decoded and dates parsed."""
    return staged(spark, data_dir).table("actor")


def table_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's first staged document, with gender decoded and dates parsed."""
    return staged(spark, data_dir).table("director")


def table_movie_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated cast credits."""
    return staged(spark, data_dir).table("movie_cast")


def table_movie_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated director credits."""
    return staged(spark, data_dir).table("movie_direction")


def table_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, typed reviews of all films with a resolved id."""
    return staged(spark, data_dir).table("review")


def review_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IMDb id to film id mapping used to resolve reviews, flagging conflicts between its sources."""
    folder = InputFolder(spark, data_dir)
    return reviews.film_ids(
        folder.read("movie_details"), folder.read("top_popular_movies_details")
    )


def unresolved_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine review documents with no matching film and summarise them per IMDb id."""
    quarantined_df = save(
        staged(spark, data_dir).unresolved(),
        output_dir or new_temp_path(spark, "unresolved"),
    )
    return reviews.summarize_documents(quarantined_df)


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated scrapes to one row per review with its latest vote counts."""
    return reviews.get_latest_versions(staged(spark, data_dir).sightings())


def order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staged reviews within each film, newest first."""
    return reviews.rank_reviews_by_recency(
        InputFolder(spark, data_dir).read("movie_reviews")
    )


def merge_review_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each film's successive scrapes into one ordered list of reviews."""
    return reviews.merge_documents(InputFolder(spark, data_dir).read("movie_reviews"))


def union_review_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the union of staged and newly scraped reviews and return each feed's contribution per film."""
    folder = InputFolder(spark, data_dir)
    pages_df = review_pages.parse_pages(folder.read_spread("review_pages"))
    scraped_df = ingest.review_documents(review_pages.latest_page_per_run(pages_df))
    combined_df = reviews.combine_feeds(folder.read("movie_reviews"), scraped_df)
    return reviews.count_feed_contributions(
        save(combined_df, output_dir or new_temp_path(spark, "combined-reviews"))
    )


def staging_json_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export staged review documents as JSON Lines, read them back and return size metrics per document."""
    output_dir = output_dir or new_temp_path(spark, "review-documents")
    write_review_documents(
        InputFolder(spark, data_dir).read("movie_reviews"), output_dir
    )
    review_texts = F.coalesce(F.array_compact("reviews.review_text"), F.array())
    return read_review_documents(spark, output_dir).select(
        "ingest_seq",
        "run_date",
        "imdb_id",
        F.array_size("reviews").alias("n_entries"),
        F.array_size(review_texts).alias("n_texts"),
        F.length(F.array_join(review_texts, "")).cast("bigint").alias("text_chars"),
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate warehouse column types: invalid dates and strings over the length limit."""
    return constraints.find_invalid_values(InputFolder(spark, data_dir).read)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys staged for the four keyed tables, separating exact duplicates from conflicts."""
    return constraints.find_key_violations(InputFolder(spark, data_dir).read)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing parent keys referenced by orphan rows, for all seven foreign keys."""
    return constraints.find_foreign_key_violations(staged(spark, data_dir).facts)
