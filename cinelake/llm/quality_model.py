"""A quality classifier based on supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer maps that mean to class probabilities. Feature hashing and scoring run on the executors; only
the hashed features of a bounded sample are collected to the driver, for stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from cinelake.llm.batches import (
    TokenizedTexts,
    as_numpy,
    hash_strings,
    hash_windows,
    map_texts,
    split_words,
    with_text_metric,
)
from cinelake.llm.labelled import training_sample

NGRAM_SIZES = (2, 3, 4)
# Two buckets are reserved. Every text has one end-of-text marker, whose weight in the mean encodes text length.
# All repeated-word bigrams share one embedding, so repetition is detected even for unseen words.
END, STUTTER, RESERVED = 0, 1, 2


class _Features(NamedTuple):
    """Hashed features for a batch of texts.

    The parallel arrays `entries` and `buckets` map vocabulary indices to hash buckets. `pairs` holds the
    bucket of the bigram starting at each word.
    """

    words: TokenizedTexts
    entries: np.ndarray
    buckets: np.ndarray
    pairs: np.ndarray


def _extract_features(texts: pa.Array, n_buckets: int) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * np.uint64(n_buckets - RESERVED)) >> 32).astype(
            np.int32
        ) + RESERVED

    words = split_words(texts)
    word_hashes = hash_strings(words.vocabulary)
    padded = "".join(f" {word} " for word in as_numpy(words.vocabulary))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    vocab_ids = np.arange(len(word_hashes), dtype=np.int32)
    char_word_ids = np.repeat(
        vocab_ids, pc.utf8_length(words.vocabulary).to_numpy() + 2
    )
    word_ids = [vocab_ids]
    buckets = [to_buckets(word_hashes)]
    for size in NGRAM_SIZES:
        starts = np.flatnonzero(char_word_ids[: 1 - size] == char_word_ids[size - 1 :])
        word_ids.append(char_word_ids[starts])
        buckets.append(to_buckets(hash_windows(code_points, size)[starts]))

    bigrams = to_buckets(hash_windows(word_hashes[words.codes], 2))
    bigrams[np.flatnonzero(np.diff(words.codes) == 0)] = STUTTER
    bigrams[np.cumsum(words.counts)[words.counts > 0] - 1] = END
    return _Features(words, np.concatenate(word_ids), np.concatenate(buckets), bigrams)


def _bag_of_buckets(text: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a single text and their normalised frequencies."""
    words, word_ids, buckets, bigrams = _extract_features(text, n_buckets)
    bigrams = bigrams if len(bigrams) else np.array([END])
    unique_buckets, inverse_indices = np.unique(
        np.append(buckets, bigrams), return_inverse=True
    )
    counts = np.bincount(
        inverse_indices,
        np.append(np.bincount(words.codes)[word_ids], np.ones(len(bigrams))),
    )
    return unique_buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _predict_probabilities(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    """Return class probabilities, with one row per class and one column per text.

    The output layer is linear, so averaging per-bucket logits is equivalent to averaging embeddings.
    """
    words, word_ids, buckets, bigrams = _extract_features(texts, bucket_logits.shape[1])
    n_features = words.per_text(np.bincount(word_ids)[words.codes] + 1)

    def average_logits(logits: np.ndarray) -> np.ndarray:
        total = words.per_text(
            np.bincount(word_ids, logits[buckets])[words.codes] + logits[bigrams]
        )
        return np.where(n_features > 0, total / np.maximum(n_features, 1), logits[END])

    return _softmax(np.stack([average_logits(logits) for logits in bucket_logits]))


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and one row of output weights per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1 given the full `text`, without a shuffle.

        Null or blank texts are scored using only the end-of-text marker. Duplicate rows get equal scores.
        Other columns are preserved, and an existing `score` column is replaced.
        """
        bucket_logits = self.output @ self.embeddings.T

        def score_batch(batch: pa.RecordBatch) -> pa.Array:
            return pa.array(
                _predict_probabilities(batch["text"], bucket_logits)[1], pa.float64()
            )

        return with_text_metric(documents, "score", DoubleType(), score_batch)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at `path` as Parquet, one row per dimension."""
        columns = {
            "embeddings": list(self.embeddings.T.copy()),
            "output": list(self.output.T.copy()),
        }
        spark.createDataFrame(
            pa.table({"dimension": range(self.output.shape[1]), **columns})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        model_table = spark.read.parquet(path).toArrow().sort_by("dimension")
        return cls(
            *(
                np.column_stack(model_table[name].to_numpy())
                for name in ("embeddings", "output")
            )
        )


def _run_sgd(
    model: QualityModel,
    examples: Sequence[tuple],
    indices: np.ndarray,
    learning_rate: float,
) -> None:
    """Update `model` in place with one cross-entropy SGD step per index, decaying the learning rate linearly to zero."""
    for step, index in enumerate(indices):
        label, buckets, weights = examples[index]
        embeddings = model.embeddings.take(buckets, axis=0)
        hidden = weights @ embeddings
        error = _softmax(model.output @ hidden)
        error[label] -= 1
        error *= learning_rate * (1 - step / len(indices))
        # Divide by the squared norm of the weights so the mean embedding's step size is independent of text length.
        model.embeddings[buckets] = embeddings - np.outer(
            weights / (weights @ weights), error @ model.output
        )
        model.output[:] -= np.outer(error, hidden)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    n_buckets: int = 1 << 18,
    dimensions: int = 8,
    steps: int = 16_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict `labels` (`doc_id`, `label`) using only the text of `documents`.

    The sample is limited to `max_examples` untruncated texts and `max_bytes` in total; see `training_sample`.
    Training runs for `steps` examples, reshuffling each epoch. If the sample is empty, every score is 0.5.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, weights = zip(
                *(
                    _bag_of_buckets(batch["text"].slice(i, 1), n_buckets)
                    for i in range(len(batch))
                )
            )
            features = batch.select(["draw", "label"]).append_column(
                "buckets", pa.array(buckets)
            )
            yield features.append_column("shares", pa.array(weights))

    sample = training_sample(documents, labels, max_examples, max_bytes)
    features = map_texts(
        sample,
        hash_texts,
        "draw long, label int, buckets array<int>, shares array<float>",
    ).toArrow()
    examples = [
        (
            features["label"][i].as_py(),
            features["buckets"][i].values.to_numpy(),
            features["shares"][i].values.to_numpy(),
        )
        for i in np.lexsort((features["label"], features["draw"]))
    ]
    rng = np.random.default_rng(seed)
    output_weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    model = QualityModel(np.zeros((n_buckets, dimensions), np.float32), output_weights)
    if examples:
        epoch_indices = [
            rng.permutation(len(examples)) for _ in range(0, steps, len(examples))
        ]
        _run_sgd(model, examples, np.concatenate(epoch_indices)[:steps], learning_rate)
    return model
