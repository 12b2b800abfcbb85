"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory, whose labelled
documents are used to train the two classifiers. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.jaccard import find_duplicate_clusters, deduplicate_by_cluster
from cinelake.llm.quality_model import QualityModel
from cinelake.llm.toxicity import ToxicityModel
from cinelake.sources import files
from cinelake.sources.workspace import new_temp_path


def _filter_by_score(
    docs: DataFrame, model: QualityModel | ToxicityModel, condition: Column
) -> DataFrame:
    """Keep rows whose score meets `condition`. Other columns are nested during scoring to avoid name collisions."""
    nested = docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    filtered = model.score(nested).filter(condition)
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null text is scored as empty, and duplicates get the same prediction."""
    return _filter_by_score(
        docs, queries.toxicity_model(spark, sf_dir), F.col("score") < queries.THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows classified as high quality. Null text is scored as empty, and duplicates get the same prediction."""
    return _filter_by_score(
        docs, queries.quality_model(spark, sf_dir), F.col("score") >= queries.THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Rows with no words or no id are retained."""
    return deduplicate_by_cluster(docs, find_duplicate_clusters(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source meets its target. Documents with no words are dropped."""
    mixed = queries.training_mix(docs).mixed_documents()
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence segment, with its token `ids`. Each copy of a document is packed independently."""
    # Use a smaller word cache because the workers still hold memory from earlier stages.
    return queries.packed_pieces(
        docs, replace(queries.word_encoder(), remembered_words=500_000)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet under `folder` and reading it back.

    `folder` defaults to a new path in the shared folder. Pass an interrupted run's folder to skip stages that
    have a completion marker. Each marker is written after its stage's data, so partial output is never read.
    """
    folder = folder or new_temp_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{folder}/{name}.json"
        if not files.exists(spark, marker_path):
            attempt_dir = f"{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{attempt_dir}")
            files.write_json_atomic(
                spark, marker_path, {"input": str(sf_dir), "rows": attempt_dir}
            )
        marker = files.read_json(spark, marker_path)
        if marker["input"] != str(sf_dir):
            raise ValueError(
                f"{folder} holds a run over {marker['input']}, not over {sf_dir}"
            )
        docs = spark.read.parquet(f"{folder}/{marker['rows']}")
    return docs
