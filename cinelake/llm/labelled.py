"""Select labelled documents for classifier training."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.sources.workspace import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. Any tool can reproduce this split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`. Other values are dropped, and conflicts resolve to 1."""
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def training_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated labelled texts as `draw`, `text` and `label`, independently of input partitioning.

    Documents are sampled in id hash order until `max_examples` is reached or the next one would push
    the total text size over `max_bytes`. Any single text larger than `max_bytes` is skipped, and
    duplicate texts count once per label. Only ids are shuffled to select the sample.
    """
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts = documents.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.octet_length("text") <= max_bytes
    )
    sample = materialize(
        examples.groupBy("text", "label").agg(F.min("draw").alias("draw"))
    )

    sizes = sorted(sample.select("draw", F.octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    over_budget = [
        draw for (draw, _), total in zip(sizes, cumulative_bytes) if total > max_bytes
    ]
    return sample.filter(F.col("draw") < over_budget[0]) if over_budget else sample
