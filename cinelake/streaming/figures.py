"""Streaming aggregations over reviews, review pages and API responses.

None uses a watermark: a scrape can return reviews of any age, and duplicates must be detected
however late they arrive. The state holds only digests, ids and counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.dates import iso_date, week_end
from cinelake.functions.numbers import plain_decimal
from cinelake.functions.payloads import STATUS_OK, failure_kind
from cinelake.functions.text import digest
from cinelake.operators.review_pages import extract_page_cursors
from cinelake.operators.reviews import TEXT_COLUMNS, entries
from cinelake.schemas import DATE, DOUBLE, LONG, TEXT, record
from cinelake.streaming.job import StreamingAggregateJob


class WeeklyReviewCounts(StreamingAggregateJob):
    """Distinct review count and mean rating per film and schedule week. Deduplication ignores votes."""

    name = "weekly_review_counts"
    keys = ("imdb_id", "week_end")
    figures = record(
        imdb_id=TEXT, week_end=DATE, n_reviews=LONG, n_rated=LONG, avg_rating=DOUBLE
    )

    def arrivals(self) -> DataFrame:
        raw_reviews = entries(self.inbox.stream("movie_reviews"), "imdb_id")
        reviews = raw_reviews.select(
            digest(
                raw_reviews, "imdb_id", "author", "review_date", "rating", *TEXT_COLUMNS
            ).alias("identity"),
            "imdb_id",
            week_end(iso_date(F.col("review_date"))).alias("week_end"),
            plain_decimal(F.col("rating")).alias("rating"),
        )
        return (
            reviews.filter(F.col("week_end").isNotNull())
            .dropDuplicates(["identity"])
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_reviews"),
                F.count("rating").alias("n_rated"),
                F.avg("rating").alias("avg_rating"),
            )
        )


class ReviewCursors(StreamingAggregateJob):
    """Tracks the cursor from each film's latest page, even when pages arrive out of order."""

    name = "review_cursors"
    keys = ("imdb_id",)
    figures = record(
        imdb_id=TEXT,
        run_date=DATE,
        total_reviews=LONG,
        last_date_review=DATE,
        n_pages=LONG,
        peak_total=LONG,
    )

    def arrivals(self) -> DataFrame:
        film_cursors = (
            extract_page_cursors(self.inbox.stream("review_pages"))
            .groupBy("imdb_id")
            .agg(
                F.max(
                    F.struct(
                        "run_date", "page_seq", "total_reviews", "last_date_review"
                    )
                ).alias("newest"),
                F.count("*").alias("n_pages"),
                F.max("total_reviews").alias("peak_total"),
            )
        )
        return film_cursors.select("imdb_id", "newest.*", "n_pages", "peak_total")


class ApiHealth(StreamingAggregateJob):
    """Response counts by status class per run and endpoint, deduplicated on `ingest_seq`."""

    name = "api_health"
    keys = ("run_date", "endpoint")
    figures = record(
        run_date=DATE,
        endpoint=TEXT,
        n_responses=LONG,
        n_ok=LONG,
        n_not_found=LONG,
        n_retryable=LONG,
        n_error=LONG,
        failure_share=DOUBLE,
    )

    def arrivals(self) -> DataFrame:
        status = F.col("http_status")
        status_class = F.when(status == STATUS_OK, "ok").otherwise(failure_kind(status))
        responses = self.inbox.stream("api_responses").select(
            "ingest_seq", *self.keys, "http_status"
        )
        return (
            responses.dropDuplicates(["ingest_seq"])
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_responses"),
                F.count_if(status_class == "ok").alias("n_ok"),
                F.count_if(status_class == "not_found").alias("n_not_found"),
                F.count_if(status_class == "retry").alias("n_retryable"),
                F.count_if(status_class == "error").alias("n_error"),
                (F.count_if(status_class != "ok") / F.count("*")).alias(
                    "failure_share"
                ),
            )
        )
