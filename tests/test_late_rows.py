"""Test that reloading after synthetic late-arriving rows causes no data loss or duplicates."""

from __future__ import annotations

import json
from datetime import date

from cinelake.plans.backfill import backfill
from cinelake.sources.inputs import InputFolder
from cinelake.streaming.weekly import mark_runs_finished, start_capture_stream
from tests.support import settings, collect_sorted_tuples, write_tables
from tests.test_weekly import (
    WEEK_1,
    WEEK_2,
    make_api_responses,
    write_captures,
    listing_page,
    open_job,
    review_page,
)

LATE_INGEST_SEQ = 10**9


def test_weekly_job_loads_late_pages_without_reverting_tracked_state(spark, tmp_path):
    write_captures(tmp_path, WEEK_1, WEEK_2)
    job = open_job(spark, tmp_path)
    job.catch_up()
    reviews = collect_sorted_tuples(job.table_with_run("review"), "run_date", "author")
    tracked = collect_sorted_tuples(job.state.tracked())

    late_pages = [
        {
            **review_page(*page),
            "run_date": WEEK_2,
            "ingest_seq": LATE_INGEST_SEQ + page[1],
        }
        for page in [("A", 6), ("D", 4)]
    ]
    write_tables(tmp_path / "captures", review_pages=late_pages)
    job.catch_up()
    n_commits = len(job.warehouse.store.commits)
    job.catch_up()
    expected = sorted([*reviews, (WEEK_2, "A6"), (WEEK_2, "D4")])
    assert (
        collect_sorted_tuples(job.table_with_run("review"), "run_date", "author")
        == expected
    )
    assert (
        collect_sorted_tuples(job.state.tracked()),
        len(job.warehouse.store.commits),
    ) == (tracked, n_commits)


def test_stream_keeps_out_of_order_week_pending_until_backfilled(spark, tmp_path):
    captures = InputFolder(spark, write_captures(tmp_path, WEEK_1, WEEK_2))
    for run in (WEEK_2, WEEK_1):
        mark_runs_finished(captures, [run])
        start_capture_stream(open_job(spark, tmp_path)).awaitTermination()
    assert open_job(spark, tmp_path).weeks_to_backfill() == [WEEK_1]
    backfill(spark, captures.path, str(tmp_path / "lake"), date(2024, 11, 23), WEEK_1)
    assert open_job(spark, tmp_path).weeks_to_backfill() == []
