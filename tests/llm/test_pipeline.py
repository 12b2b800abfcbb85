from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.llm import queries
from cinelake.sources.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def labels(spark, sample_dir) -> dict:
    return {
        row.doc_id: row
        for row in queries.read_table(spark, sample_dir, "labels").collect()
    }


@pytest.fixture(scope="module")
def kept(spark, sample_dir, labels) -> dict[str, list]:
    """Return each stage's output for the sample plus edge cases and exact and near duplicates of its clean documents."""
    sample_df = queries.read_table(spark, sample_dir, "documents")
    clean_df = sample_df.filter(
        F.col("doc_id").isin(
            [n for n, row in labels.items() if row.quality and not row.toxic]
        )
    )
    column_overrides = {
        "doc_id": sample_df.doc_id + 10_000,
        "text": F.concat("text", F.lit(" x")),
    }
    near_duplicates_df = clean_df.filter("n_chars > 1000").withColumns(column_overrides)
    edge_cases_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(None, text, None, None, None) for text in EDGE_CASE_TEXTS],
    )
    docs_df = with_conflicting_columns(
        sample_df.union(clean_df).union(near_duplicates_df).union(edge_cases_df)
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert name == "packing" or docs_df.dtypes == input_dtypes
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def test_filters_drop_toxic_and_low_quality_documents_and_keep_clean_ones(kept, labels):
    def compute_retention_rate(stage: str, predicate) -> float:
        matching_ids = {doc_id for doc_id, row in labels.items() if predicate(row)}
        return len(matching_ids & {row.doc_id for row in kept[stage]}) / len(
            matching_ids
        )

    assert compute_retention_rate("toxicity", lambda row: row.toxic) <= 0.1
    assert compute_retention_rate("quality", lambda row: not row.quality) <= 0.05
    assert (
        compute_retention_rate("quality", lambda row: row.quality and not row.toxic)
        >= 0.98
    )


def test_removes_exact_and_near_duplicates(kept):
    assert any(row.doc_id and row.doc_id >= 10_000 for row in kept["quality"])
    id_counts = Counter(
        row.doc_id for row in kept["near_duplicates"] if row.doc_id is not None
    )
    assert set(id_counts.values()) == {1} and max(id_counts) < 10_000


def test_packing_consumes_the_mixing_output(kept):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in kept[stage])
        for stage in ("near_duplicates", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=25)
    assert all(row.n_chars == len(row.text) for row in kept["mixing"])
    encoded = (
        queries.word_encoder()
        .encode(pa.array([row.text for row in kept["mixing"]]))
        .to_pylist()
    )
    assert sum(row.length for row in kept["packing"]) == sum(
        len(ids) // 4 + 1 for ids in encoded
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    stage_calls, run_dir = [], f"{tmp_path}/run"

    def halve(spark, docs_df, sf_dir):
        stage_calls.append("halve")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs_df, sf_dir):
        stage_calls.append("fail_once")
        return docs_df.filter(
            F.assert_true(
                (F.col("doc_id") < 10) | (len(stage_calls) > 2), "outage"
            ).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="outage"):
        corpus_pipeline.run(spark, sample_dir, run_dir)
    expected_df = queries.read_table(spark, sample_dir, "documents").filter(
        "doc_id % 2 = 0"
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, sample_dir, run_dir), "doc_id"
    ) == collect_sorted_tuples(expected_df, "doc_id")
    assert stage_calls == ["halve", "fail_once", "fail_once"]

    expected_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, str(tmp_path), run_dir)
