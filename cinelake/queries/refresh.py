"""Steps of the weekly review refresh, each of which can run independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import (
    ingest,
    listings,
    responses,
    review_pages,
    reviews,
    tracking,
)
from cinelake.operators.relational import last_per_key
from cinelake.operators.tracking import RUN_FILM_KEYS
from cinelake.plans.staging import Staging
from cinelake.plans.tracked import RefreshState
from cinelake.schemas import REVIEW_FIELDS
from cinelake.sources.inputs import InputFolder, filter_by_runs, collect_run_dates
from cinelake.sources.store import TableStore
from cinelake.sources.workspace import materialize, new_temp_path


def get_weekly_runs(folder: InputFolder) -> list[date]:
    return collect_run_dates(listings.filter_weekly_pages(folder.read("listing_pages")))


def _open_state(spark: SparkSession, state_dir: str | None) -> RefreshState:
    return RefreshState(TableStore(spark, state_dir or new_temp_path(spark, "state")))


def _read_selected_pages(folder: InputFolder, selected_df: DataFrame) -> DataFrame:
    """Read the review pages of each run's few selected films, filtering before HTML is parsed or shuffled."""
    return folder.read_spread("review_pages").join(
        F.broadcast(selected_df), RUN_FILM_KEYS, "left_semi"
    )


def _read_cursors_and_latest_pages(folder: InputFolder) -> tuple[DataFrame, DataFrame]:
    cursors_df = tracking.get_stored_cursors(folder.read("top_popular_movies"))
    return cursors_df, tracking.get_latest_pages(
        folder.read_spread("review_pages"), cursors_df
    )


def top_popular(
    spark: SparkSession,
    data_dir: str,
    top: int = tracking.TOP_FILMS,
    candidates: int = tracking.MAX_CANDIDATES,
) -> DataFrame:
    """Select the films to track per weekly run: the first `top` with resolved ids among the first `candidates`."""
    folder = InputFolder(spark, data_dir)
    entries_df = listings.parse_listing_entries(
        listings.filter_weekly_pages(folder.read_spread("listing_pages"))
    )
    return tracking.select_top_films(
        entries_df,
        responses.build_crosswalk(folder.read("api_responses")),
        top,
        candidates,
    )


def top_by_popularity(
    spark: SparkSession, data_dir: str, top: int = tracking.TOP_FILMS
) -> DataFrame:
    """Return each weekly run's top films by popularity score, and whether the listing order agrees."""
    folder = InputFolder(spark, data_dir)
    runs = get_weekly_runs(folder)
    entries_df = materialize(
        listings.parse_listing_entries(
            filter_by_runs(folder.read_spread("listing_pages"), runs)
        )
    )
    responses_df = folder.read_runs("api_responses", runs)
    weekly_entries_df = entries_df.join(
        listings.filter_weekly_pages(folder.read("listing_pages")),
        "ingest_seq",
        "left_semi",
    )
    selected_df = tracking.select_top_films(
        weekly_entries_df, responses.build_crosswalk(responses_df)
    )
    return tracking.rank_by_popularity(
        ingest.filter_ingested(ingest.title_outcomes(entries_df, responses_df)),
        selected_df,
        top,
    )


def rotate_tracked_movies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rotate the stored tracked set for each weekly run and return the films added, kept and expired per run."""
    folder = InputFolder(spark, data_dir)
    state = _open_state(spark, state_dir)
    selected_df = materialize(top_popular(spark, data_dir))
    cursors_df = review_pages.latest_page_per_run(
        review_pages.extract_page_cursors(_read_selected_pages(folder, selected_df))
    )
    selected_with_cursors_df = materialize(
        tracking.with_cursors(selected_df, cursors_df)
    )
    for run_date in get_weekly_runs(folder):
        state.rotate(run_date, selected_with_cursors_df)
    return state.history()


def weekly_late_reviews(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage and return the new reviews that each week's tracked films received by the next weekly run."""
    folder = InputFolder(spark, data_dir)
    runs = get_weekly_runs(folder)
    selected_df = materialize(top_popular(spark, data_dir))
    tracked_df = selected_df.unionByName(tracking.shift_to_next_run(selected_df, runs))
    pages_df = materialize(
        review_pages.latest_page_per_run(
            review_pages.parse_pages(_read_selected_pages(folder, tracked_df))
        )
    )
    prev_cursors_df = tracking.shift_to_next_run(
        tracking.with_cursors(selected_df, pages_df), runs
    )
    late_reviews_df = tracking.slice_new_reviews(
        tracking.find_pages_with_new_reviews(pages_df, prev_cursors_df, RUN_FILM_KEYS)
    )

    staging = Staging(spark, staging_dir or new_temp_path(spark, "staging"))
    staging.add(
        "late-reviews",
        runs[1:],
        {"movie_reviews": ingest.review_documents(late_reviews_df)},
    )
    resolved_df = late_reviews_df.join(
        prev_cursors_df.select(*RUN_FILM_KEYS, "tmdb_id"), RUN_FILM_KEYS
    )
    entries_df = reviews.entries(resolved_df, *RUN_FILM_KEYS, "tmdb_id", "delta")
    return entries_df.select(*RUN_FILM_KEYS, "pos", "tmdb_id", "delta", *REVIEW_FIELDS)


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored films whose review count increased, and what to fetch for each."""
    cursors_df, pages_df = _read_cursors_and_latest_pages(InputFolder(spark, data_dir))
    return tracking.review_worklist(
        tracking.find_pages_with_new_reviews(
            review_pages.extract_page_cursors(pages_df), cursors_df
        )
    )


def refresh_tracked_reviews(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage and return the latest N reviews of each film with a stored cursor, where N is its review count delta."""
    folder = InputFolder(spark, data_dir)
    cursors_df, pages_df = _read_cursors_and_latest_pages(folder)
    new_reviews_df = materialize(
        tracking.slice_new_reviews(
            tracking.find_pages_with_new_reviews(
                review_pages.parse_pages(pages_df), cursors_df
            )
        )
    )

    staging = Staging(spark, staging_dir or new_temp_path(spark, "staging"))
    staging.add(
        "stored-films",
        collect_run_dates(new_reviews_df),
        {"movie_reviews": ingest.review_documents(new_reviews_df)},
    )
    id_map_df = last_per_key(
        folder.read("top_popular_movies_details"), ["imdb_id"], "ingest_seq"
    )
    resolved_df = new_reviews_df.join(
        id_map_df.selectExpr("imdb_id", "id AS movie_id"), "imdb_id", "left"
    )
    entries_df = reviews.entries(resolved_df, "imdb_id", "movie_id", "delta")
    return entries_df.select("imdb_id", "pos", "movie_id", "delta", *REVIEW_FIELDS)


def upsert_tracked(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert each film's latest page cursor into the stored state and return the outcome per film."""
    folder = InputFolder(spark, data_dir)
    state = _open_state(spark, state_dir)
    state.adopt_cursors(folder.read("top_popular_movies"))
    cursors_df = review_pages.extract_page_cursors(folder.read_spread("review_pages"))
    latest_cursors_df = last_per_key(cursors_df, ["imdb_id"], "run_date", "page_seq")
    merged_df = materialize(tracking.upsert_cursors(state.tracked(), latest_cursors_df))
    state.set_tracked(merged_df)
    return merged_df


def expire_tracked(
    spark: SparkSession,
    data_dir: str,
    read_limit: int = tracking.TOP_FILMS,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply the first weekly run to the stored state: expire the films it reads and add those it selects."""
    folder = InputFolder(spark, data_dir)
    first_run = get_weekly_runs(folder)[:1]
    pages_df = filter_by_runs(
        listings.filter_weekly_pages(folder.read_spread("listing_pages")), first_run
    )
    crosswalk_df = responses.build_crosswalk(
        folder.read_runs("api_responses", first_run)
    )
    selected_df = tracking.select_top_films(
        listings.parse_listing_entries(pages_df), crosswalk_df
    )
    films_df = materialize(
        tracking.rotate_tracked_state(
            folder.read("top_popular_movies"), selected_df, read_limit
        )
    )
    _open_state(spark, state_dir).set_tracked(
        films_df.filter(F.col("action") != "expired")
    )
    return films_df.select("imdb_id", "was_read", "action")


def extend_id_map(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Add every weekly selection to the stored id map and return each film's effective mapping."""
    folder = InputFolder(spark, data_dir)
    state = _open_state(spark, state_dir)
    state.adopt_id_map(folder.read("top_popular_movies_details"))
    state.extend_id_map(get_weekly_runs(folder), top_popular(spark, data_dir))
    return state.id_map().drop("ingest_seq")
