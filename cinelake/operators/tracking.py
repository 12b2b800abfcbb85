"""Select the films to track each week and detect their new reviews.

A film's cursor is the review total and latest review date shown on its page. Change detection is
count-based: if the total has increased by N, the N most recent reviews are treated as new.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.numbers import page_count
from cinelake.operators.relational import (
    KeyFilter,
    first_per_key,
    last_per_key,
    top_per_group,
)
from cinelake.schemas import DATE, record
from cinelake.sources.inputs import create_metadata_df
from cinelake.sources.workspace import materialize

TOP_FILMS = 10
MAX_CANDIDATES = 30

# URL path template and page size for the site's reviews, sorted newest first.
REVIEWS_PATH = "/title/%s/reviews/?sort=submission_date%%2Cdesc&dir=desc"
REVIEWS_PER_LOAD = 25

RUN_FILM_KEYS = ["run_date", "imdb_id"]
CURSOR_FIELDS = ("total_reviews", "last_date_review")


def select_top_films(
    entries: DataFrame,
    crosswalk: DataFrame,
    top_n: int = TOP_FILMS,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Select the first `top_n` distinct films with a `tmdb_id` from each run's first `max_candidates` entries."""
    candidates = top_per_group(
        entries, ["run_date"], ["ingest_seq", "pos"], max_candidates, "listing_place"
    )
    deduplicated = first_per_key(candidates, RUN_FILM_KEYS, "listing_place")
    resolved = deduplicated.join(
        crosswalk.filter(F.col("tmdb_id").isNotNull()), RUN_FILM_KEYS
    )
    selected = top_per_group(resolved, ["run_date"], ["listing_place"], top_n)
    return selected.select(
        "run_date", "place", "listing_place", "imdb_id", "tmdb_id", "title"
    )


def rank_by_popularity(
    films: DataFrame, selection: DataFrame, top_n: int = TOP_FILMS
) -> DataFrame:
    """Return each run's `top_n` films by popularity score, flagging those also selected by listing order."""
    ranked = top_per_group(
        films, ["run_date"], [F.desc_nulls_last("popularity"), "imdb_id"], top_n
    )
    selected = selection.select(
        "run_date", "imdb_id", F.lit(True).alias("also_selected")
    )
    flagged = ranked.join(selected, RUN_FILM_KEYS, "left").fillna(
        False, ["also_selected"]
    )
    return flagged.select(
        "run_date",
        "place",
        "imdb_id",
        "tmdb_id",
        "title",
        "popularity",
        "also_selected",
    )


def with_cursors(selection: DataFrame, cursors: DataFrame) -> DataFrame:
    """Join selected films to their cursors from the same run. Films without a page get a 0 total and a null date."""
    joined = selection.join(
        cursors.select("run_date", "imdb_id", *CURSOR_FIELDS), RUN_FILM_KEYS, "left"
    )
    return joined.fillna(0, ["total_reviews"])


def shift_to_next_run(films: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Advance each row's `run_date` to the next date in `runs`, dropping rows that have no next run."""
    next_runs = create_metadata_df(
        films.sparkSession, pairwise(runs), record(run_date=DATE, next_run=DATE)
    )
    return (
        films.join(next_runs, "run_date")
        .withColumn("run_date", F.col("next_run"))
        .drop("next_run")
    )


def get_stored_cursors(state: DataFrame) -> DataFrame:
    """Return the latest stored cursor for each film."""
    return last_per_key(state, ["imdb_id"], "ingest_seq")


def get_latest_pages(
    pages: DataFrame,
    films: DataFrame,
    *extra_keys: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the latest captured page for each film in `films`, optionally also grouped by `extra_keys`.

    Pages are selected from key columns alone, materialized by `keep`, so other pages are never shuffled or parsed.
    """
    page_keys = pages.select("imdb_id", "run_date", "ingest_seq")
    latest = last_per_key(
        page_keys, ["imdb_id", *extra_keys], "run_date", "ingest_seq"
    ).join(films, "imdb_id", "left_semi")
    return KeyFilter(keep(latest.select("ingest_seq")))(pages, "ingest_seq")


def find_pages_with_new_reviews(
    parsed_pages: DataFrame,
    stored_cursors: DataFrame,
    keys: Sequence[str] = ("imdb_id",),
) -> DataFrame:
    """Return pages whose total exceeds the stored total, with the `delta`. Both inputs must have one row per key."""
    previous = stored_cursors.select(
        *keys,
        F.col("total_reviews").alias("stored_total"),
        F.col("last_date_review").alias("stored_date"),
    )
    joined = parsed_pages.join(previous, list(keys)).withColumn(
        "delta", F.col("total_reviews") - F.col("stored_total")
    )
    return joined.filter(F.col("delta") > 0)


def review_worklist(updated_pages: DataFrame) -> DataFrame:
    """Return the URL path to fetch and the number of extra page loads for each film with new reviews."""
    delta = F.col("delta")
    return updated_pages.select(
        "imdb_id",
        "stored_total",
        F.col("total_reviews").alias("page_total"),
        "delta",
        F.when(delta > REVIEWS_PER_LOAD, page_count(delta, REVIEWS_PER_LOAD))
        .otherwise(0)
        .alias("extra_loads"),
        F.format_string(REVIEWS_PATH, "imdb_id").alias("path"),
    )


def slice_new_reviews(updated_pages: DataFrame) -> DataFrame:
    """Keep the first `delta` reviews of each page, or all of them if there is no stored date."""
    # Clamp at 0 because the optimizer may evaluate the slice before filtering out negative deltas.
    n_new = F.expr(
        "IF(stored_date IS NULL, n_reviews, greatest(least(delta, n_reviews), 0))"
    )
    return updated_pages.withColumns(
        {"reviews": F.slice("reviews", 1, n_new.cast("int")), "n_reviews": n_new}
    )


def upsert_cursors(stored_cursors: DataFrame, current_cursors: DataFrame) -> DataFrame:
    """Upsert cursors by film and record the `action` taken. Current values overwrite stored ones, even if null."""

    def pack_cursor(cursors: DataFrame, name: str) -> DataFrame:
        return cursors.select("imdb_id", F.struct(*CURSOR_FIELDS).alias(name))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = pack_cursor(stored_cursors, "old").join(
        pack_cursor(current_cursors, "new"), "imdb_id", "full"
    )
    return merged.withColumn("cursor", F.coalesce(new, old)).select(
        "imdb_id", "cursor.*", action.alias("action")
    )


def diff_tracked_films(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff the tracked films per run. `added` and `kept` rows have the new values, `expired` rows the old ones."""

    def pack_film(tracked: DataFrame, name: str) -> DataFrame:
        return tracked.select(
            *RUN_FILM_KEYS, F.struct("tmdb_id", *CURSOR_FIELDS).alias(name)
        )

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added").when(new.isNull(), "expired").otherwise("kept")
    )
    merged = pack_film(before, "old").join(
        pack_film(after, "new"), RUN_FILM_KEYS, "full"
    )
    return merged.withColumn("film", F.coalesce(new, old)).select(
        *RUN_FILM_KEYS, action.alias("action"), "film.*"
    )


def rotate_tracked_state(
    state: DataFrame, selection: DataFrame, read_limit: int = TOP_FILMS
) -> DataFrame:
    """Return each film's weekly rotation action and cursor, for a state with more films than one run reads.

    Only the first `read_limit` rows are read, so only those films can expire. Selected films never expire.
    """
    read_ids = (
        state.orderBy("ingest_seq")
        .limit(read_limit)
        .select("imdb_id", F.lit(True).alias("was_read"))
        .distinct()
    )
    selected = selection.select("imdb_id", "tmdb_id", F.lit(True).alias("is_selected"))
    films = (
        get_stored_cursors(state)
        .join(read_ids, "imdb_id", "left")
        .join(selected, "imdb_id", "full")
    )
    action = (
        F.when(F.col("ingest_seq").isNull(), "added")
        .when(F.col("is_selected"), "renewed")
        .when(F.col("was_read"), "expired")
        .otherwise("left")
    )
    with_actions = films.select(
        "imdb_id", "was_read", action.alias("action"), "tmdb_id", *CURSOR_FIELDS
    )
    return with_actions.fillna({"was_read": False, "total_reviews": 0})
