"""Test that approximate aggregations match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cinelake.analytics import sketches
from cinelake.queries import reports
from cinelake.queries.equivalents import equivalent_sql, inline_dependencies
from tests.support import collect_dicts, run_sql


def test_distinct_authors(spark, data_dir):
    reviews_sql = "SELECT * FROM table_review JOIN table_movie_genre USING (movie_id) JOIN table_genre USING (genre_id)"
    authors_by_group = defaultdict(list)
    for review in run_sql(data_dir, inline_dependencies(reviews_sql)):
        if review["date"] and review["author"] not in (None, "", "Unknown Author"):
            for period in (f"{review['date']:%Y-%m}", "all"):
                authors_by_group[review["genre_id"], period].append(review["author"])

    estimates = collect_dicts(reports.approx_distinct_reviewers(spark, data_dir))
    assert len(estimates) == len(authors_by_group) > 0
    for row in estimates:
        authors = authors_by_group[row["genre_id"], row["period"]]
        assert row["n_reviews"] == len(authors)
        assert abs(row["n_reviewers"] - len(set(authors))) <= 0.03 * len(set(authors))


def assert_quantiles(row: dict, values: list[float]) -> None:
    size = len(values)
    rank_error = 1 + len(values) / 100
    assert (row["n_values"], row["min_value"], row["max_value"]) == (
        size,
        values[0],
        values[-1],
    )
    for name, q in sketches.QUANTILES.items():
        assert (
            row[name]
            in values[
                max(math.ceil(q * size - rank_error) - 1, 0) : math.floor(
                    q * size + rank_error
                )
            ]
        )
    assert row["p50"] <= row["p90"] <= row["p99"]


def test_quantiles(spark, data_dir):
    values = defaultdict(list)
    for review in run_sql(data_dir, equivalent_sql("table_review")):
        review["text_length"] = (
            None
            if review["review_text"] in (None, "No content")
            else len(review["review_text"])
        )
        for metric in ("text_length", "rating", "helpful"):
            if review[metric] is not None:
                values[review["movie_id"], metric].append(review[metric])

    estimates = collect_dicts(reports.approx_review_quantiles(spark, data_dir))
    assert len(estimates) == len(values) > 0
    for row in estimates:
        assert_quantiles(row, sorted(values[row["movie_id"], row["metric"]]))


def test_error_bounds_hold_when_group_exceeds_sketch_size(spark):
    n_rows = 120_000
    reviews_df = spark.range(n_rows, numPartitions=16).selectExpr(
        "1L AS movie_id",
        "double(NULL) AS text_length",
        "double(NULL) AS rating",
        "string(id DIV 2) AS author",
        "DATE '2024-03-05' AS date",
        f"double(id * 7919 % {n_rows}) AS helpful",
    )
    (helpful_quantiles,) = collect_dicts(sketches.review_quantiles(reviews_df))
    assert_quantiles(helpful_quantiles, list(range(n_rows)))

    genre_df = spark.sql("SELECT 1L AS genre_id, 'Drama' AS name")
    movie_genre_df = genre_df.select("genre_id", F.lit(1).alias("movie_id"))
    estimates = collect_dicts(
        sketches.distinct_authors_by_genre(reviews_df, genre_df, movie_genre_df)
    )
    assert [abs(row["n_reviewers"] / (n_rows / 2) - 1) < 0.03 for row in estimates] == [
        True,
        True,
    ]


def test_frequent_words(spark, data_dir):
    counts = {"positive": Counter(), "negative": Counter()}
    for row in run_sql(
        data_dir,
        inline_dependencies(
            "SELECT rating, word FROM review_words WHERE rating >= 7 OR rating <= 4"
        ),
    ):
        counts["positive" if row["rating"] >= 7 else "negative"][row["word"]] += 1

    expected = {
        (sentiment, word, count, word_counts.total())
        for sentiment, word_counts in counts.items()
        for word, count in word_counts.items()
        if count >= 0.0015 * word_counts.total()
    }
    # DuckDB lowercases İ to a plain i, whereas Spark keeps the dot as a combining mark.
    actual_df = reports.approx_frequent_words(spark, data_dir).withColumn(
        "word", F.translate("word", "\u0307", "")
    )
    assert set(map(tuple, actual_df.collect())) == expected
