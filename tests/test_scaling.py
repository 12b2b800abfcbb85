"""Test the physical plan properties that jobs need to scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.cli import named_queries
from cinelake.operators.relational import KeyFilter, join_lookup, number_rows
from cinelake.sources.workspace import materialize
from tests.support import settings, collect_sorted_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name: str) -> str:
        with settings(
            spark, {**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": 2000}
        ):
            named_queries()[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with Spark configured to treat it as large."""
    with settings(spark, NO_BROADCASTS | TINY_PARTITIONS):
        yield spark.range(90_000, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
        )


def largest_task_share(df: DataFrame) -> float:
    sizes = (
        df.select(F.spark_partition_id().alias("task"), *df.columns)
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


def get_shuffle_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle, excluding repartitions that only parallelize a small input."""
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns, args in exchanges
        if "REPARTITION_BY_NUM" not in args
    ]


def test_join_lookup_splits_skewed_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key")) > 0.33
    assert largest_task_share(join_lookup(skewed, counts_df, ["key"])) < 0.1


def test_number_rows_splits_skewed_key_and_matches_window_row_number(skewed):
    numbered_df = number_rows(skewed, ["key"], [F.desc("value")], "number")
    assert largest_task_share(numbered_df) < 0.15
    expected_df = skewed.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value"))),
    )
    assert (
        numbered_df.count() == 90_000 and numbered_df.exceptAll(expected_df).isEmpty()
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_reviewers",
        "approx_review_quantiles",
        "aspect_mentions",
        "check_foreign_keys",
        "director_track_record",
        "most_helpful_reviews",
        "movie_scorecard",
        "rating_agreement",
        "review_timeline",
        "weekly_release_report",
    ],
)
def test_reports_avoid_text_shuffles_broadcasts_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert get_shuffle_columns(plan)
    assert not any(
        {"reviews", "entry", "review_text", "overview"} & columns
        for columns in get_shuffle_columns(plan)
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    ["extract_listing", "extract_reviews", "listing_worklist", "check_column_types"],
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert get_shuffle_columns(plan_of(name)) == []


@pytest.mark.parametrize(
    "name",
    [
        "review_cursor",
        "nest_reviews",
        "review_page_changes",
        "review_completeness",
        "review_worklist",
    ],
)
def test_pages_are_parsed_once_without_shuffling_html(plan_of, name):
    plan = plan_of(name)
    assert plan.count(") MapInArrow") == 1
    assert not any("html" in columns for columns in get_shuffle_columns(plan))


@pytest.mark.parametrize(
    "name",
    [
        "top_popular",
        "box_office_leaders",
        "top_actors_by_genre",
        "most_helpful_reviews",
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_key_filter_pushes_down_range_and_keeps_null_keys(spark, capsys):
    stored_df = materialize(
        spark.range(50, numPartitions=1).selectExpr("nullif(id, 0) AS id")
    )
    filtered_df = KeyFilter(stored_df.where("id IN (7, 9)"))(stored_df, "id")
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in capsys.readouterr().out
    assert collect_sorted_tuples(filtered_df) == [(7,), (9,)]
    for predicate, expected in [
        ("id IS NULL OR id = 3", [(None,), (3,)]),
        ("id IS NULL", [(None,)]),
        ("id < 0", []),
    ]:
        assert (
            collect_sorted_tuples(
                KeyFilter(stored_df.where(predicate))(stored_df, "id")
            )
            == expected
        )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(endpoint,find)" in plan_of("id_crosswalk")
    assert "overview" not in plan_of("box_office_leaders")
    assert "review_text" not in "".join(
        re.findall("ReadSchema: .*", plan_of("check_column_types"))
    )
