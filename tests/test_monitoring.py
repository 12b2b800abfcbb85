"""Test operational reports on synthetic captures and the persisted output of individual pipeline steps."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cinelake.plans.staging import Staging
from cinelake.plans.tracked import RefreshState
from cinelake.queries import captures, operations, predictions, refresh, reports
from cinelake.sources.store import TableStore
from tests.support import collect_sorted_tuples, write_tables
from tests.test_weekly import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_api_responses,
    write_captures,
    listing_page,
    review_page,
)


def test_backfill_is_needed_for_error_pages_but_not_empty_results(spark, tmp_path):
    pages = [
        listing_page(WEEK_1),
        {**listing_page(WEEK_2), "html": "<p>No results</p>", "total_text": "0"},
    ]
    pages += [{**listing_page(WEEK_3), "html": html} for html in (None, "<h1>503</h1>")]
    coverage_df = operations.schedule_coverage(
        spark, write_tables(tmp_path, listing_pages=pages)
    )
    expected = [(WEEK_1, 7, False), (WEEK_2, 7, False), (WEEK_3, 0, True)]
    assert (
        collect_sorted_tuples(
            coverage_df, "week_end", "n_days_searched", "needs_backfill"
        )
        == expected
    )


def test_genre_list_is_requested_until_a_run_succeeds(spark, tmp_path):
    pages = [{**listing_page(run), "run_date": run} for run in (WEEK_1, WEEK_2, WEEK_3)]
    statuses = [(WEEK_1, 503), (WEEK_3, 200)]
    responses = [
        {"endpoint": "genres", "run_date": run, "http_status": code, "body": "{}"}
        for run, code in statuses
    ]
    worklist_df = operations.api_worklist(
        spark, write_tables(tmp_path, listing_pages=pages, api_responses=responses)
    )
    genre_requests_df = worklist_df.filter("endpoint = 'genres'")
    assert collect_sorted_tuples(genre_requests_df, "run_date", "outcome") == [
        (WEEK_1, "retry"),
        (WEEK_2, "never_made"),
    ]


def test_tracking_coverage_counts_known_new_reviews_and_collected_reviews(
    spark, tmp_path
):
    # A and B are tracked. A has 8 new reviews but its page lists 3, B has no previous page,
    # C's previous total is unparseable, and Z has 6 new reviews.
    partial_page = review_page("A", 3)
    unparseable_page = review_page("C", 30)
    partial_page["html"] = partial_page["html"].replace("3 reviews", "10 reviews")
    unparseable_page["html"] = unparseable_page["html"].replace(
        "30 reviews", "many reviews"
    )
    week_1_pages = [review_page("A", 2), unparseable_page, review_page("Z", 1)]
    week_2_pages = [
        partial_page,
        review_page("B", 2),
        review_page("C", 31),
        review_page("Z", 7),
    ]
    input_dir = write_tables(
        tmp_path,
        listing_pages=[
            {**listing_page(run), "run_date": run} for run in (WEEK_1, WEEK_2, WEEK_3)
        ],
        api_responses=[*make_api_responses("A"), *make_api_responses("B")],
        review_pages=week_1_pages
        + [{**page, "run_date": WEEK_2} for page in week_2_pages],
    )
    expected = [(WEEK_2, 3, 2, 1, 16, 5, 5 / 16), (WEEK_3, 0, 0, 0, 0, 0, None)]
    assert (
        collect_sorted_tuples(operations.tracking_coverage(spark, input_dir))
        == expected
    )


def test_refresh_steps_persist_their_results(spark, tmp_path):
    input_dir = write_captures(tmp_path, WEEK_1, WEEK_2)
    write_tables(
        input_dir,
        top_popular_movies=[
            {"imdb_id": "D", "total_reviews": 1, "last_date_review": WEEK_1}
        ],
    )
    for step in (refresh.weekly_late_reviews, refresh.refresh_tracked_reviews):
        returned_authors = collect_sorted_tuples(
            step(spark, input_dir, str(tmp_path / step.__name__)), "author"
        )
        staged_df = Staging(spark, tmp_path / step.__name__).read("movie_reviews")
        assert (
            returned_authors
            and collect_sorted_tuples(staged_df.select(F.explode("reviews.author")))
            == returned_authors
        )
    refresh.expire_tracked(spark, input_dir, state_dir=str(tmp_path / "state"))
    assert collect_sorted_tuples(
        RefreshState(TableStore(spark, tmp_path / "state")).tracked(), "imdb_id"
    ) == [("A",), ("B",), ("C",)]


def test_retryable_requests_are_written_to_separate_partition(spark, tmp_path):
    captures.route_api_responses(
        spark,
        write_tables(tmp_path, api_responses=make_api_responses("A")),
        str(tmp_path / "routed"),
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "routed" / "outcome=retry")), "endpoint"
    ) == [("credits",)]


def test_scorecard_is_registered_as_view(spark, tmp_path):
    reports.movie_scorecard(spark, write_tables(tmp_path, movie_details=[{"id": 4711}]))
    assert collect_sorted_tuples(spark.table("movie_scorecard"), "movie_id") == [
        (4711,)
    ]


def test_saved_revenue_model_vocabulary_includes_all_genres(spark, tmp_path):
    base_film = {"budget": 9, "release_date": "2020-01-01"}
    genres = [{"id": genre_id} for genre_id in range(5000)]
    films = [
        {**base_film, "id": i, "genres": genres[i::10], "revenue": i + 1}
        for i in range(10)
    ]
    input_dir = write_tables(tmp_path, movie_details=films)
    predictions.revenue_model(spark, input_dir, model_dir=str(tmp_path / "model"))
    assert len(PipelineModel.load(str(tmp_path / "model")).stages[0].vocabulary) == 5001
