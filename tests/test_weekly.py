"""Test the weekly job on three weeks of synthetic captures, tracking two of three candidates. `X` has no API ID."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from cinelake import cli, schemas
from cinelake.plans.backfill import backfill
from cinelake.plans.tracked import RefreshState
from cinelake.plans.weekly import WeeklyUpdate
from cinelake.queries.refresh import (
    extend_id_map,
    rotate_tracked_movies,
    upsert_tracked,
)
from cinelake.sources.inputs import InputFolder
from cinelake.sources.store import TableStore
from cinelake.streaming.weekly import mark_runs_finished, start_capture_stream
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

WEEK_1 = date(2024, 11, 29)
WEEK_2 = date(2024, 12, 6)
WEEK_3 = date(2024, 12, 13)
LISTINGS = {WEEK_1: "AXBC", WEEK_2: "DE", WEEK_3: "F"}
REVIEW_TOTALS = {
    WEEK_1: {"A": 2, "B": 0, "C": 1},
    WEEK_2: {"A": 5, "B": 1, "C": 9, "D": 3, "E": 0},
    WEEK_3: {"A": 8, "D": 2, "E": 4, "F": 1},
}


def listing_page(run_date: date) -> dict:
    template = '<li class="ipc-metadata-list-summary-item"><a class="ipc-title-link-wrapper" href="/title/{}/"></a></li>'
    return {
        "release_from": run_date - timedelta(days=6),
        "release_to": run_date,
        "html": "".join(map(template.format, LISTINGS[run_date])),
    }


def review_page(imdb_id: str, total: int) -> dict:
    template = """<article class="user-review-item"><a data-testid="author-link">{}</a>
        <li class="review-date">Nov 25, 2024</li></article>"""
    reviews_html = "".join(
        template.format(f"{imdb_id}{number}") for number in range(total, 0, -1)
    )
    return {
        "imdb_id": imdb_id,
        "html": f'<div data-testid="tturv-total-reviews">{total} reviews</div>{reviews_html}',
    }


def make_api_responses(imdb_id: str) -> list[dict]:
    bodies = {
        ("find", imdb_id): {
            "movie_results": [] if imdb_id == "X" else [{"id": ord(imdb_id)}]
        },
        ("movie", str(ord(imdb_id))): {
            "id": ord(imdb_id),
            "imdb_id": imdb_id,
            "title": imdb_id,
        },
    }
    return [
        {
            "endpoint": endpoint,
            "request_key": key,
            "http_status": 200,
            "body": json.dumps(body),
        }
        for (endpoint, key), body in bodies.items()
    ] + [{"endpoint": "credits", "request_key": str(ord(imdb_id)), "http_status": 503}]


def write_captures(folder, *runs: date) -> str:
    for run_date in runs:
        tables = {
            "listing_pages": [listing_page(run_date)],
            "review_pages": [
                review_page(*page) for page in REVIEW_TOTALS[run_date].items()
            ],
            "api_responses": [
                response
                for imdb_id in LISTINGS[run_date]
                for response in make_api_responses(imdb_id)
            ],
        }
        for name, rows in tables.items():
            ingested_rows = [
                {
                    **row,
                    "run_date": run_date,
                    "ingest_seq": 100 * run_date.toordinal() + i,
                }
                for i, row in enumerate(rows)
            ]
            write_tables(folder / "captures", **{name: ingested_rows})
    return str(folder / "captures")


def open_job(spark, folder) -> WeeklyUpdate:
    return WeeklyUpdate(
        spark, str(folder / "captures"), str(folder / "lake"), top=2, candidates=3
    )


def assert_same_lake(job: WeeklyUpdate, expected_job: WeeklyUpdate) -> None:
    for name in (*schemas.TABLES, "rejects", "tracked", "tracking_history", "id_map"):
        assert_same_rows(
            job.warehouse.store.read(name),
            collect_dicts(expected_job.warehouse.store.read(name)),
        )


@pytest.fixture(scope="module")
def week_by_week(spark, tmp_path_factory) -> WeeklyUpdate:
    folder = tmp_path_factory.mktemp("weeks")
    for run_date in LISTINGS:
        write_captures(folder, run_date)
        open_job(spark, folder).run(run_date)
    return open_job(spark, folder)


def test_late_reviews_are_loaded_once_for_tracked_movies_only(week_by_week):
    authors_by_run = {
        WEEK_1: "A1 A2 C1",
        WEEK_2: "A3 A4 A5 B1 D1 D2 D3",
        WEEK_3: "E1 E2 E3 E4 F1",
    }
    expected = [
        (run_date, author)
        for run_date, authors in authors_by_run.items()
        for author in authors.split()
    ]
    assert (
        collect_sorted_tuples(
            week_by_week.table_with_run("review"), "run_date", "author"
        )
        == expected
    )


def test_state_contains_latest_selection_and_all_selected_ids(week_by_week):
    assert collect_sorted_tuples(week_by_week.state.tracked()) == [
        ("F", ord("F"), 1, date(2024, 11, 25))
    ]
    assert collect_sorted_tuples(week_by_week.state.id_map(), "imdb_id", "id") == [
        (imdb_id, ord(imdb_id)) for imdb_id in "ABDEF"
    ]


def test_skipped_titles_and_failed_requests_are_reported(week_by_week):
    assert collect_sorted_tuples(
        week_by_week.staging.read("skipped_titles"), "imdb_id", "outcome"
    ) == [("X", "unmatched")]
    failed_df = week_by_week.staging.read("failed_requests", ["weekly"], [WEEK_3])
    assert collect_sorted_tuples(failed_df, "endpoint", "request_key", "outcome") == [
        ("credits", str(ord("F")), "retry")
    ]


def test_run_is_noop_for_applied_or_uncaptured_dates(week_by_week):
    commit_counts = len(week_by_week.warehouse.store.commits), len(
        week_by_week.staging.store.commits
    )
    for run_date in (WEEK_3, WEEK_1, WEEK_3 + timedelta(days=1)):
        week_by_week.run(run_date)
    assert (
        len(week_by_week.warehouse.store.commits),
        len(week_by_week.staging.store.commits),
    ) == commit_counts


def test_state_does_not_advance_when_review_commit_fails(
    spark, tmp_path, week_by_week, monkeypatch
):
    write_captures(tmp_path, *LISTINGS)
    original_commit = TableStore.commit

    def fail_second_week_commit(self, label, *changes, **notes):
        if label == f"weekly@{WEEK_2}/children":
            raise ConnectionError
        original_commit(self, label, *changes, **notes)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "commit", fail_second_week_commit)
        open_job(spark, tmp_path).catch_up()
    restarted = open_job(spark, tmp_path)
    assert collect_sorted_tuples(
        restarted.state.tracked(), "imdb_id", "total_reviews"
    ) == [("A", 2), ("B", 0)]
    restarted.catch_up()
    assert_same_lake(restarted, week_by_week)
    assert_same_rows(
        restarted.staging.read("movie_reviews"),
        collect_dicts(week_by_week.staging.read("movie_reviews")),
    )


def test_stream_applies_only_finished_runs_and_matches_batch_job(
    spark, tmp_path, week_by_week
):
    captures = InputFolder(spark, write_captures(tmp_path, WEEK_1, WEEK_2))
    start_capture_stream(open_job(spark, tmp_path)).awaitTermination()
    assert open_job(spark, tmp_path).applied_runs() == []

    mark_runs_finished(captures, [WEEK_1])
    start_capture_stream(open_job(spark, tmp_path)).awaitTermination()
    assert open_job(spark, tmp_path).applied_runs() == [WEEK_1]

    query = start_capture_stream(open_job(spark, tmp_path), every="1 second")
    try:
        write_captures(tmp_path, WEEK_3)
        mark_runs_finished(captures, [WEEK_3, WEEK_2, WEEK_1])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_lake(open_job(spark, tmp_path), week_by_week)


def test_cli_loads_week_rejects_older_week_and_runs_sql(spark, tmp_path, capsys):
    path_args = [
        "--captures",
        write_captures(tmp_path, WEEK_1, WEEK_2),
        "--lake",
        str(tmp_path / "lake"),
    ]
    cli.main(["weekly", *path_args, "--run-date", str(WEEK_2)])
    with pytest.raises(ValueError, match="backfill"):
        cli.main(["weekly", *path_args, "--run-date", str(WEEK_1)])
    cli.main(["backfill", *path_args, "--from", "2024-11-23", "--to", str(WEEK_1)])
    write_captures(tmp_path, WEEK_3)
    cli.main(["weekly", *path_args])
    cli.main(
        [
            "sql",
            *path_args[2:],
            "SELECT array_join(sort_array(collect_list(title)), '') FROM movie",
        ]
    )
    assert "ABCDEF" in capsys.readouterr().out


def test_first_run_loads_late_reviews_using_adopted_state(
    spark, tmp_path, week_by_week
):
    legacy_dir = write_tables(
        tmp_path / "earlier",
        movie_details=[{"id": ord("C")}],
        top_popular_movies=[
            {"imdb_id": "C", "total_reviews": total, "last_date_review": WEEK_1}
            for total in (1, 7)
        ],
        top_popular_movies_details=[{"imdb_id": "C", "id": ord("C")}],
    )
    cli.main(["drain", "--staged", legacy_dir, "--lake", str(tmp_path / "lake")])
    cli.main(["adopt", "--state", legacy_dir, "--lake", str(tmp_path / "lake")])
    write_captures(tmp_path, WEEK_2)
    job = open_job(spark, tmp_path)
    job.run(WEEK_2)
    assert collect_sorted_tuples(job.warehouse.table("review"), "author") == [
        ("C8",),
        ("C9",),
        ("D1",),
        ("D2",),
        ("D3",),
    ]
    with pytest.raises(ValueError, match="already tracks"):
        week_by_week.state.adopt_cursors(
            InputFolder(spark, legacy_dir).read("top_popular_movies")
        )


def test_repeated_backfill_loads_only_new_captures(spark, tmp_path):
    def run_backfill():
        return backfill(
            spark,
            str(tmp_path / "captures"),
            str(tmp_path / "lake"),
            date(2024, 1, 1),
            date(2024, 12, 31),
        )

    write_captures(tmp_path, WEEK_1)
    assert run_backfill().store.commits == run_backfill().store.commits
    write_captures(tmp_path, WEEK_3)
    assert collect_sorted_tuples(run_backfill().table("review"), "author") == [
        ("A1",),
        ("A2",),
        ("C1",),
        ("F1",),
    ]


@pytest.mark.parametrize("step", [rotate_tracked_movies, extend_id_map, upsert_tracked])
def test_refresh_step_is_idempotent(spark, odd_dir, tmp_path, step):
    def run_step_and_collect_state():
        step(spark, odd_dir, state_dir=str(tmp_path))
        state = RefreshState(TableStore(spark, tmp_path))
        return [
            collect_sorted_tuples(df)
            for df in (state.tracked(), state.id_map(), state.history())
        ]

    first_state = run_step_and_collect_state()
    assert any(first_state) and run_step_and_collect_state() == first_state
