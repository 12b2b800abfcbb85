from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.llm import quality_model, queries
from cinelake.llm.labelled import binary_labels, training_sample
from cinelake.llm.quality_model import fit_quality_model
from cinelake.llm.toxicity import Lexicon, dense_features, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


def save_and_reload(spark, model, folder):
    model.save(spark, f"{folder}/model")
    return type(model).load(spark, f"{folder}/model")


def test_the_sample_is_bounded_whole_and_independent_of_partitioning(spark):
    docs = documents(spark, [f"{number:010d}" for number in range(100)] + ["x" * 500])
    labels = table(
        spark, LABEL_SCHEMA, [(number, number % 2) for number in range(1000)]
    )
    assert training_sample(docs, labels, 30, 10_000).count() == 30
    small = collect_sorted_tuples(training_sample(docs, labels, 101, 205))
    assert len(small) == 20 and small == collect_sorted_tuples(
        training_sample(docs.repartition(7), labels, 101, 205)
    )


def test_null_and_conflicting_labels(spark):
    labels = table(
        spark,
        "doc_id long, toxic int",
        [(1, None), (2, 0), (2, 1), (3, 7), (4, 0), (4, 0)],
    )
    assert collect_sorted_tuples(binary_labels(labels, "toxic")) == [(2, 1), (4, 0)]


def test_scores_equal_a_softmax_over_each_text_s_average_vector():
    random = np.random.default_rng(1)
    embeddings = random.normal(size=(500, 4))
    output = random.normal(size=(2, 4))
    texts = pa.array(
        [*EDGE_CASE_TEXTS, "one one", "one two two", generate_text(Random(1), 300)]
    )
    bags = [
        quality_model._bag_of_buckets(texts.slice(at, 1), 500)
        for at in range(len(texts))
    ]
    odds = np.exp([output @ (shares @ embeddings[buckets]) for buckets, shares in bags])
    scores = quality_model._predict_probabilities(texts, output @ embeddings.T)[1]
    assert scores == pytest.approx(odds[:, 1] / odds.sum(1), 1e-5)


def test_toxicity_features_of_hand_written_texts():
    terms = pa.table({"stem": [4], "term": ["grob"], "toxic": [21], "clean": [0]})
    # Made-up abuse for the test.
    texts = pa.array(
        ["YOU are an 1d10t!!", "f.o.o.l idiooot? grobnak here", "thank you", None]
    )
    features = dense_features(texts, Lexicon(terms, 1, ["idiot", "fool"]))
    found = {name: values.tolist() for name, values in features.items()}
    assert found["insult_density"] == found["obfuscation_rate"] == [0.25, 0.5, 0, 0]
    assert (found["hits_16"], found["hits_32"]) == ([1, 3, 0, 0], [1, 2, 0, 0])
    assert found["aimed_density"] == found["capitals_rate"] == [0.25, 0, 0, 0]
    assert (found["exclamation_rate"], found["second_person_rate"]) == (
        [0.5, 0, 0, 0],
        [0.25, 0, 0.5, 0],
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_unseen_forms_of_a_stem_and_odd_rows_are_scored_alike_before_and_after_storing(
    spark, tmp_path, fit
):
    random = Random(2)

    def marked(n_words: int) -> str:
        return " ".join(
            "grob" + "".join(random.choices(SYLLABLES, k=3)) for _ in range(n_words)
        )

    texts = [
        generate_text(random, 60) + marked(15 * (number % 4 == 0))
        for number in range(300)
    ]
    texts += [generate_text(random, 20_000) + marked(5000), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, texts))
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 4 == 0)) for n in [*range(200), 301, 302, 9999]],
    )
    model = fit(docs, labels)
    scored = model.score(docs.union(docs))
    assert sorted(scored.columns) == sorted(
        docs.columns
    ) and "Exchange" not in get_physical_plan(scored)
    rows = collect_sorted_tuples(scored, "doc_id", "score", "features")
    assert len(rows) == 2 * len(set(rows)) == 2 * len(texts)
    assert all(0 <= score <= 1 and other == "mine" for _, score, other in rows)
    assert all(
        (score >= 0.3) == (number % 4 == 0)
        for number, score, _ in rows
        if 200 <= number <= 300
    )
    again = save_and_reload(spark, model, tmp_path).score(docs.union(docs))
    assert collect_sorted_tuples(again, "doc_id", "score", "features") == rows


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality_model, 0.5), (fit_toxicity_model, 0.0)]
)
def test_without_labels_every_score_is_the_same(spark, tmp_path, fit, score):
    docs = documents(spark, ["a b", None])
    model = fit(docs, table(spark, LABEL_SCHEMA, []))
    for version in (model, save_and_reload(spark, model, tmp_path)):
        assert collect_sorted_tuples(version.score(docs), "score") == [(score,)] * 2


@pytest.mark.parametrize(
    ("query", "fit", "column", "folds", "fold"),
    [
        (queries.quality_scores, fit_quality_model, "quality", 5, 0),
        (queries.toxicity_scores, fit_toxicity_model, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy_on_the_sample(
    spark, sample_dir, monkeypatch, query, fit, column, folds, fold
):
    taught = set()

    def recording(docs, labels):
        taught.update(row.doc_id for row in labels.collect())
        return fit(docs, labels)

    monkeypatch.setattr(queries, fit.__name__, recording)
    labels = queries.read_table(spark, sample_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
    rows = query(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert taught == {row.doc_id for row in rows if not row.held_out}
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.label == label
                ]
            )
            >= 0.9
        )
