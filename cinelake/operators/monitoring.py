"""Completeness and freshness checks: pending requests, missed weeks, untracked review growth and stale details."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.dates import SCHEDULE_ANCHOR, WEEK_DAYS, week_end, week_start
from cinelake.operators import ingest, listings, tracking
from cinelake.operators.relational import join_lookup, union_all
from cinelake.operators.tracking import RUN_FILM_KEYS
from cinelake.sources.inputs import create_metadata_df
from cinelake.sources.workspace import materialize


def find_pending_requests(
    titles: DataFrame, credits: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Find each run's required API requests whose outcome is `never_made` or `retry`.

    Listed titles require an id lookup, matched titles require details, ingested movies require
    credits, and credits require person details. A run also requires the genre list unless it or
    an earlier run has fetched it.
    """

    def build_requests(df: DataFrame, endpoint: str, key: str) -> DataFrame:
        return df.selectExpr(
            "run_date", f"'{endpoint}' AS endpoint", f"string({key}) AS request_key"
        )

    entity_requests = [
        build_requests(titles, "find", "imdb_id"),
        build_requests(titles, "movie", "tmdb_id"),
        build_requests(ingest.filter_ingested(titles), "credits", "tmdb_id"),
        build_requests(credits, "person", "person_id"),
    ]
    genre_successes = outcomes.filter(
        "endpoint = 'genres' AND request_key IS NULL AND outcome = 'ok'"
    )
    first_success = genre_successes.groupBy("endpoint").agg(
        F.min("run_date").alias("listed_on")
    )
    genre_requests = (
        build_requests(titles, "genres", "NULL")
        .distinct()
        .join(first_success, "endpoint", "left")
    )
    genre_requests = genre_requests.filter(
        "listed_on IS NULL OR run_date < listed_on"
    ).drop("listed_on")
    genre_attempts = outcomes.filter(
        "endpoint = 'genres' AND request_key IS NULL"
    ).select(*genre_requests.columns)
    required = union_all(
        [union_all(entity_requests).dropna(), genre_requests, genre_attempts]
    ).distinct()
    statuses = join_lookup(required, outcomes, required.columns, "left").fillna(
        {"outcome": "never_made", "n_responses": 0}
    )
    return statuses.filter(F.col("outcome").isin("never_made", "retry")).select(
        *required.columns, "outcome", "n_responses"
    )


def compute_schedule_coverage(
    listing_pages: DataFrame, anchor: date = SCHEDULE_ANCHOR
) -> DataFrame:
    """Count the days searched in each schedule week, from the earliest requested release date to the latest.

    Searches that returned only error pages are not counted.
    """
    requested = listing_pages.select(
        "run_date", "release_from", "release_to"
    ).withColumn("answered", F.lit(False))
    ranges = requested.union(
        listings.get_successful_searches(listing_pages).withColumn(
            "answered", F.lit(True)
        )
    ).distinct()
    day = F.explode(F.sequence("release_from", "release_to"))
    days = ranges.filter("release_from <= release_to").withColumn("day", day)
    coverage_aggs = [
        F.expr("count(DISTINCT day) FILTER (WHERE answered) AS n_days_searched"),
        F.expr("count(DISTINCT run_date) FILTER (WHERE answered) AS n_runs"),
    ]
    coverage = materialize(
        days.groupBy(week_end(F.col("day"), anchor).alias("week_end")).agg(
            *coverage_aggs
        )
    )
    date_spine = F.sequence(
        F.min("week_end"), F.max("week_end"), F.expr(f"INTERVAL {WEEK_DAYS} DAYS")
    )
    weeks = (
        coverage.select(F.explode(date_spine).alias("week_end"))
        .join(coverage, "week_end", "left")
        .fillna(0)
    )
    needs_backfill = (F.col("n_days_searched") < WEEK_DAYS).alias("needs_backfill")
    return weeks.select(
        week_start(F.col("week_end")).alias("week_start"),
        *weeks.columns,
        needs_backfill,
    )


def compute_tracking_coverage(
    cursors: DataFrame, selections: DataFrame, runs: Sequence[date]
) -> DataFrame:
    """For each of `runs` after the first, count reviews added since the previous run and how many were collected.

    A movie's increase is known when both pages state a total. A tracked movie with no previous page starts
    from 0, like its cursor. Other captured movies count towards `n_unknown`. Only reviews present on a page
    count as collected, and `tracked_share` is null for runs with no new reviews.
    """
    previous = tracking.shift_to_next_run(cursors, runs).selectExpr(
        *RUN_FILM_KEYS,
        "total_reviews AS earlier_total",
        "states_total AS stated_earlier",
    )
    tracked = tracking.shift_to_next_run(selections, runs).select(
        *RUN_FILM_KEYS, F.lit(True).alias("is_tracked")
    )
    is_known = F.col("states_total") & F.coalesce("stated_earlier", "is_tracked")
    delta = F.when(
        is_known, F.expr("greatest(total_reviews - coalesce(earlier_total, 0), 0)")
    )
    movies = (
        cursors.join(previous, RUN_FILM_KEYS, "left")
        .join(tracked, RUN_FILM_KEYS, "left")
        .withColumn("gain", delta)
    )
    metrics = movies.groupBy("run_date").agg(
        F.expr("count_if(gain > 0) AS n_grown"),
        F.expr("count_if(gain > 0 AND is_tracked) AS n_grown_tracked"),
        F.expr("count_if(gain IS NULL) AS n_unknown"),
        F.expr("sum(gain) AS n_new_reviews"),
        F.expr(
            "sum(least(gain, n_reviews)) FILTER (WHERE gain > 0 AND is_tracked) AS n_collected"
        ),
    )
    run_dates = create_metadata_df(
        cursors.sparkSession, zip(runs[1:]), schemas.record(run_date=schemas.DATE)
    )
    coverage = run_dates.join(metrics, "run_date", "left").fillna(0)
    return coverage.withColumn(
        "tracked_share", F.try_divide("n_collected", "n_new_reviews")
    )


def find_stale_fields(loaded_movies: DataFrame, latest_movies: DataFrame) -> DataFrame:
    """Diff two versions of the movie table, returning one row per movie and changed column with both values."""
    columns = schemas.MOVIE.columns[1:]
    versions = loaded_movies.select("movie_id", F.struct(*columns).alias("old")).join(
        latest_movies.select("movie_id", F.struct(*columns).alias("new")), "movie_id"
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in columns
    )
    unpivoted = versions.filter("old != new").selectExpr(
        "movie_id",
        f"stack({len(columns)}, {stack_args}) AS (field, loaded_value, newest_value)",
    )
    return unpivoted.filter("loaded_value IS DISTINCT FROM newest_value")
