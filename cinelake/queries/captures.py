"""Queries over captured listing pages, review pages and API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import ingest, listings, responses, review_pages, tracking
from cinelake.sources.inputs import InputFolder
from cinelake.sources.workspace import new_temp_path, save

RELEASE_FROM = date(2024, 1, 1)
RELEASE_TO = date(2024, 12, 31)


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read_spread("listing_pages")


def _read_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read_spread("review_pages")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read("api_responses")


def _read_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_pages.latest_page_per_run(
        review_pages.extract_page_cursors(_read_review_pages(spark, data_dir))
    )


def extract_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title entries of every listing page in page order, with their IMDb ids and cleaned titles."""
    return listings.parse_listing_entries(_read_listing_pages(spark, data_dir))


def titles_by_release(
    spark: SparkSession,
    data_dir: str,
    release_from: date = RELEASE_FROM,
    release_to: date = RELEASE_TO,
) -> DataFrame:
    """Return the distinct films listed for a release range, numbered in listing order."""
    pages = listings.filter_pages_by_release_range(
        _read_listing_pages(spark, data_dir), release_from, release_to
    )
    return listings.deduplicate_titles(listings.parse_listing_entries(pages))


def listing_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete listing pages to refetch, and how far to expand each."""
    return listings.find_incomplete_pages(_read_listing_pages(spark, data_dir))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven fields of each review from every captured page. Supports both page layouts."""
    return review_pages.page_reviews(_read_review_pages(spark, data_dir))


def review_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review total and newest review date from the latest page per run and film."""
    return _read_cursors(spark, data_dir).select(*review_pages.CURSOR_COLUMNS)


def nest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per run and film, with the latest page's reviews nested in page order."""
    pages = review_pages.latest_page_per_run(
        review_pages.parse_pages(_read_review_pages(spark, data_dir))
    )
    return review_pages.filter_pages_with_reviews(pages).select(
        "run_date", "imdb_id", "n_reviews", "reviews"
    )


def review_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run and film, the reviews expected beyond the stored total that are missing from the page."""
    stored_cursors = tracking.get_stored_cursors(
        InputFolder(spark, data_dir).read("top_popular_movies")
    )
    return review_pages.compute_completeness(
        _read_cursors(spark, data_dir), stored_cursors
    )


def review_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviews added, removed and voted on between a film's consecutive runs, which totals do not show."""
    return review_pages.diff_consecutive_pages(
        review_pages.parse_pages(_read_review_pages(spark, data_dir))
    )


def route_api_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per API request, partitioned by outcome so a fetcher can pick up the retries."""
    outcomes = responses.get_request_outcomes(_read_responses(spark, data_dir))
    return save(
        outcomes, output_dir or new_temp_path(spark, "requests"), "outcome"
    ).select(*outcomes.columns)


def id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each looked-up IMDb id to its TMDB id, per run."""
    return responses.build_crosswalk(_read_responses(spark, data_dir))


def parse_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed but uncleaned document for each successful film request."""
    documents = responses.get_successful_responses(
        _read_responses(spark, data_dir), "movie"
    )
    return documents.withColumn("genre_ids", F.col("genres.id")).drop(
        "ingest_seq", "genres"
    )


def parse_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast and director entries for each successful credits request."""
    return responses.extract_credit_entries(_read_responses(spark, data_dir)).drop(
        "ingest_seq"
    )


def parse_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed but uncleaned document for each successful person request."""
    return responses.get_successful_responses(
        _read_responses(spark, data_dir), "person"
    ).drop("ingest_seq")


def acting_cast_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person documents of cast members who are known for acting."""
    return responses.get_actors(
        parse_credits(spark, data_dir), parse_people(spark, data_dir)
    )


def enrich_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's listed films that have a resolved id and details, with review and credit counts."""
    titles = ingest.title_outcomes(
        extract_listing(spark, data_dir), _read_responses(spark, data_dir)
    )
    return ingest.enrich_titles(
        titles, _read_cursors(spark, data_dir), parse_credits(spark, data_dir)
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, how many titles were dropped at each step between listing and staging."""
    titles = ingest.title_outcomes(
        extract_listing(spark, data_dir), _read_responses(spark, data_dir)
    )
    return ingest.ingestion_funnel(
        InputFolder(spark, data_dir).read("listing_pages"),
        titles,
        _read_cursors(spark, data_dir),
    )
