"""Test that jobs parse very large synthetic pages in size-limited batches."""

from __future__ import annotations

import pyarrow as pa
import pytest

from cinelake.cli import named_queries
from cinelake.functions.markup import read_fields
from cinelake.sources.inputs import InputFolder
from cinelake.streaming.weekly import mark_runs_finished, start_capture_stream
from tests.support import collect_sorted_tuples, write_tables
from tests.test_weekly import (
    WEEK_1,
    make_api_responses,
    listing_page,
    open_job,
    review_page,
)


@pytest.fixture
def large_captures(tmp_path, monkeypatch) -> str:
    def read_fields_with_size_check(html: pa.Array, *args) -> list[pa.Array]:
        assert sum(map(len, html.to_pylist()[:-1])) <= 2 << 20, "too many pages at once"
        return read_fields(html, *args)

    monkeypatch.setattr(
        "cinelake.operators.pages.read_fields", read_fields_with_size_check
    )
    # Small tables are normally repartitioned across all cores. Disable that so pages share a partition,
    # as they would in a large table.
    monkeypatch.setattr("cinelake.sources.inputs.SPLIT_BYTES", 0)

    def pad_page(page: dict) -> dict:
        return {**page, "html": " " * (3 << 20) + page["html"]}

    return write_tables(
        tmp_path / "captures",
        listing_pages=[pad_page(listing_page(WEEK_1))] * 2,
        review_pages=[pad_page(review_page(film, 2)) for film in "ABC"],
        api_responses=[
            response for film in "ABC" for response in make_api_responses(film)
        ],
    )


def test_union_review_feeds_limits_parse_batch_size(spark, large_captures):
    feeds_df = named_queries()["union_review_feeds"](spark, large_captures)
    assert collect_sorted_tuples(feeds_df, "imdb_id", "n_scraped_only") == [
        (film, 2) for film in "ABC"
    ]


def test_weekly_stream_limits_parse_batch_size(spark, large_captures, tmp_path):
    mark_runs_finished(InputFolder(spark, large_captures), [WEEK_1])
    start_capture_stream(open_job(spark, tmp_path)).awaitTermination()
    assert collect_sorted_tuples(
        open_job(spark, tmp_path).film_summary(), "title", "n_reviews"
    ) == [(film, 2) for film in "ABC"]
