"""Helpers for processing text in Arrow batches within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in order. Per-word computations run once, on `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text. Expects one value per token."""
        return np.bincount(self.owners, values, len(self.counts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    text_indices = np.repeat(np.arange(len(texts)), token_lists.value_lengths())[
        is_non_empty
    ]
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the sliding window starting at each position, zero-padding past the end."""
    hashes = values.astype(np.uint64) + np.uint64(window_size << 32)
    for offset in range(1, window_size):
        hashes *= _GOLDEN
        hashes[:-offset] += values[offset:]
    hashes = (hashes ^ (hashes >> 30)) * _FIRST
    hashes = (hashes ^ (hashes >> 27)) * _SECOND
    return hashes ^ (hashes >> 31)


def to_blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive runs of `values`, with lengths `counts`, into binary blobs that Spark treats as opaque."""
    offsets = pa.array(np.append(0, np.cumsum(counts)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` to non-empty slices, each with at most `SLICE_BYTES` of `text` excluding its last row.

    Spark's default batches are much larger and have several copies in off-heap memory, so this also
    lowers the session's batch size limit to `SLICE_BYTES` unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, str(SLICE_BYTES))
    return df.mapInArrow(lambda batches: map_fn(_text_slices(batches)), schema)


def with_text_metric(
    documents_df: DataFrame,
    column_name: str,
    data_type: DataType,
    metric_fn: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    """Add or replace `column_name` by applying `metric_fn` to each slice, without a shuffle.

    Invalid UTF-8 bytes in `text` are replaced with U+FFFD.
    """
    sanitized_df = documents_df.drop(column_name).withColumn(
        "text", F.make_valid_utf8("text")
    )

    def append_metric(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column_name, metric_fn(batch))

    return map_texts(
        sanitized_df,
        append_metric,
        StructType([*sanitized_df.schema, StructField(column_name, data_type)]),
    )
