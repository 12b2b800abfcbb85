"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import row_bytes
from cinelake.llm.jaccard import find_duplicate_clusters
from cinelake.llm.labelled import binary_labels, in_fold
from cinelake.llm.mixing import MixPlan, cycled_weights, mix_sources
from cinelake.llm.neighbours import nearest_neighbours
from cinelake.llm.packing import pack_documents, explode_pieces
from cinelake.llm.quality_model import QualityModel, fit_quality_model
from cinelake.llm.quality_rules import evaluate_documents
from cinelake.llm.sharding import write_shards
from cinelake.llm.tokens import Encoder, load_encoder
from cinelake.llm.toxicity import ToxicityModel, fit_toxicity_model
from cinelake.llm.warc import write_archive
from cinelake.operators.relational import join_lookup
from cinelake.sources.workspace import new_temp_path

# Scores at or above this threshold are classified as label 1.
THRESHOLD = 0.3
# The fold held out from each model's training data, as (number of folds, fold index).
QUALITY_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equivalent_sql(name: str) -> str:
    """Load the DuckDB reference query that tests run against the same tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def word_encoder() -> Encoder:
    return load_encoder("word_bpe_49k.json", by_word=True)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = binary_labels(read_table(spark, data_dir, "labels"), "quality").filter(
        ~in_fold(*QUALITY_HOLD_OUT)
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = binary_labels(read_table(spark, data_dir, "labels"), "toxic").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return mix_sources(
        documents, cycled_weights(documents, [3, 1, 2]), share=1.5, max_epochs=2
    )


def packed_pieces(documents: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its position and the CRC-32 of its token ids."""
    chunks = explode_pieces(
        pack_documents(documents, encoder or word_encoder(), end_id=1, capacity=2048)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, data_dir, "documents")).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _predictions(
        quality_model(spark, data_dir).score(texts), in_fold(*QUALITY_HOLD_OUT)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _predictions(
        toxicity_model(spark, data_dir).score(texts), in_fold(*TOXICITY_HOLD_OUT)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, read them back, and return each document's size, shard and shard statistics."""
    sharded_table = write_shards(
        read_table(spark, data_dir, "documents"), new_temp_path(spark, "shards")
    )
    documents = sharded_table.read()
    sizes = documents.select(
        "doc_id", row_bytes(documents.drop("shard")).alias("n_bytes"), "shard"
    )
    directory = sharded_table.directory().withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    return join_lookup(sizes, directory, ["shard"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, then fetch each one by URL using the capture index."""
    pages = read_table(spark, data_dir, "pages")
    records = write_archive(
        pages, new_temp_path(spark, "archive"), datetime.now(UTC)
    ).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    labels = binary_labels(read_table(spark, data_dir, "labels"), "quality")
    evaluated, _ = evaluate_documents(read_table(spark, data_dir, "documents"), labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")
