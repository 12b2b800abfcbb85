from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.labelled import binary_labels, in_fold
from cinelake.llm.quality_rules import (
    Condition,
    Rule,
    first_matching_rule,
    evaluate_documents,
    learn_rules,
)
from cinelake.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, label int"


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force_and_empty_labels_produce_no_rules(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab  \n\r<#", k=rng.randrange(200))) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \n",
        generate_text(rng, 50),
        generate_text(rng, 40_000),
        *random_texts,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    results_df, rules = evaluate_documents(
        docs_df.union(docs_df), table(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted_tuples(results_df, "doc_id", *COUNT_COLUMNS) == sorted(
        2 * [(n, *compute_expected_counts(t)) for n, t in enumerate(texts)]
    )
    assert rules == [] and results_df.filter("kept = base_failed").isEmpty()
    assert not any(
        operator in get_physical_plan(text_statistics(docs_df))
        for operator in ("Exchange", "Python", "InArrow")
    )


def test_learns_ground_truth_rules_from_noisy_labels(spark):
    rng = Random(2)
    points = [
        (n, rng.randrange(10), rng.randrange(10), rng.randrange(10))
        for n in range(3000)
    ]
    low_quality_ids = {n for n, x, y, _ in points if (x > 5 and y <= 3) or y > 8}
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [
            (n, int((n in low_quality_ids) == (rng.random() < 0.03)))
            for n in range(2000)
        ],
    )
    features_df = table(
        spark, "doc_id long, x int, y int, z int", [*points, (5, None, 1, 1)]
    )
    rules = learn_rules(features_df, labels_df, ["x", "y", "z"])
    assert {frozenset(map(str, rule.conditions)) for rule in rules} == {
        frozenset(["x > 5.5", "y <= 3.5"]),
        frozenset(["y > 8.5"]),
    }
    assert {
        n
        for (n,) in collect_sorted_tuples(
            features_df.filter(first_matching_rule(rules).isNotNull()), "doc_id"
        )
    } == low_quality_ids


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Condition("id", True, 1.5),)),
        Rule((Condition("id", True, 0.5), Condition("id", False, 9.0))),
    ]
    expected = [(0, None), (1, "id > 0.5 AND id <= 9.0"), (2, "id > 1.5")]
    assert (
        collect_sorted_tuples(spark.range(3).select("id", first_matching_rule(rules)))
        == expected
    )


def test_empty_input_produces_no_results(spark):
    assert (
        evaluate_documents(documents(spark, []), table(spark, LABEL_SCHEMA, [(1, 0)]))[
            0
        ].count()
        == 0
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = binary_labels(
        queries.read_table(spark, sample_dir, "labels"), "quality"
    )
    results_df, _ = evaluate_documents(
        queries.read_table(spark, sample_dir, "documents"),
        labels_df.filter(~in_fold(2, 0)),
    )
    held_out_df = results_df.filter("NOT base_failed").join(
        labels_df.filter(in_fold(2, 0)), "doc_id"
    )
    retention_by_label = dict(
        collect_sorted_tuples(
            held_out_df.groupBy("label").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_by_label[0] <= 0.1 and retention_by_label[1] >= 0.98


def test_query_computes_statistics_for_every_sample_document(spark, sample_dir):
    texts = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    results_df = queries.rule_verdicts(spark, sample_dir)
    assert collect_sorted_tuples(results_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *compute_expected_counts(t)) for n, t in texts
    ]
