"""Operational reports on missing, rejected and stale data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions.dates import SCHEDULE_ANCHOR
from cinelake.operators import ingest, monitoring, normalize, responses, review_pages
from cinelake.queries.captures import extract_listing
from cinelake.queries.loads import loaded_warehouse
from cinelake.queries.refresh import top_popular, get_weekly_runs
from cinelake.queries.tables import table_movie
from cinelake.sources.inputs import InputFolder, filter_by_runs
from cinelake.sources.workspace import materialize


def api_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API requests that a fetcher must still send or retry to complete each run."""
    api_responses = InputFolder(spark, data_dir).read("api_responses")
    titles = materialize(
        ingest.title_outcomes(extract_listing(spark, data_dir), api_responses)
    )
    credits = ingest.film_credits(ingest.filter_ingested(titles), api_responses)
    return monitoring.find_pending_requests(
        titles, credits, responses.get_request_outcomes(api_responses)
    )


def schedule_coverage(
    spark: SparkSession, data_dir: str, anchor: date = SCHEDULE_ANCHOR
) -> DataFrame:
    """Report the search coverage of each scheduled release week, to identify weeks that need a backfill."""
    return monitoring.compute_schedule_coverage(
        InputFolder(spark, data_dir).read("listing_pages"), anchor
    )


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per weekly run, the share of all new reviews covered by the ten tracked films."""
    inputs = InputFolder(spark, data_dir)
    runs = get_weekly_runs(inputs)
    cursors = review_pages.latest_page_per_run(
        review_pages.extract_page_cursors(
            filter_by_runs(inputs.read_spread("review_pages"), runs)
        )
    )
    return monitoring.compute_tracking_coverage(
        materialize(cursors), top_popular(spark, data_dir), runs
    )


def stale_movie_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the movie table, whose rows are never updated, that differ from the latest fetch."""
    latest_movies = normalize.get_latest_movies(
        InputFolder(spark, data_dir).read("movie_details")
    )
    return monitoring.find_stale_fields(table_movie(spark, data_dir), latest_movies)


def rejected_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and query its SQL views for rejected row counts by table and violated constraint."""
    loaded_warehouse(spark, data_dir, warehouse_dir).register_views()
    return spark.sql(
        "SELECT table_name, reason, detail, count(*) AS n_rows FROM rejects GROUP BY ALL"
    )
