"""Hashed word shingle sets, and a prefilter that counts the shingles each document shares with other documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import (
    from_blobs,
    hash_strings,
    hash_windows,
    map_texts,
    split_words,
    to_blobs,
)

SHINGLES_PER_RANGE = 1 << 20
_KNOWN_SHARED = 0


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad between texts so a short text's shingle cannot include words from the next text.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = hash_windows(padded, width)
    starts = np.cumsum(words.counts + width) - words.counts - width
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and a 128-bit `digest` of the shingle set for each row."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_sets = shingle_sets(batch["text"], width)
            columns = [
                batch["doc_id"],
                list(map(len, hash_sets)),
                list(map(xxhash.xxh3_128_digest, hash_sets)),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "digest"])

    return map_texts(
        texts, compute_digests, "doc_id long, n_shingles long, digest binary"
    )


def hashed_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return `doc_id` and `shingles` for rows whose shingle set matches their `digest` column."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_sets = shingle_sets(batch["text"], width)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
            )
            digest_matches = pc.equal(
                batch["digest"], pa.array(map(xxhash.xxh3_128_digest, hash_sets))
            )
            yield batch.select(["doc_id"]).append_column("shingles", shingles).filter(
                digest_matches
            )

    return map_texts(texts, compute_shingles, "doc_id long, shingles array<long>")


def _partition_shingles(
    batch: pa.RecordBatch, width: int, n_ranges: int
) -> pa.RecordBatch:
    """Partition a batch's shingles into one row per hash range, packing their low 32 bits and document ids."""
    hash_sets = shingle_sets(batch["text"], width)
    hashes = np.concatenate(hash_sets)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, hash_sets)))
    fingerprints = hashes.astype(np.uint32)
    range_ids = ((hashes >> 32) * np.uint64(n_ranges)) >> 32
    # Two occurrences prove a shingle is shared. Mark the rest as shared and spread them across ranges to avoid skew.
    hash_order = np.argsort(hashes)
    excess_indices = hash_order[2:][hashes[hash_order[2:]] == hashes[hash_order[:-2]]]
    fingerprints[excess_indices] = _KNOWN_SHARED
    range_ids[excess_indices] = hash_windows(doc_ids[excess_indices], 1) % np.uint64(
        n_ranges
    )

    range_order = np.argsort(
        range_ids.astype(np.min_scalar_type(n_ranges)), kind="stable"
    )
    ranges, counts = np.unique(range_ids, return_counts=True)
    columns = [
        ranges.astype(np.int64),
        to_blobs(fingerprints[range_order], counts),
        to_blobs(doc_ids[range_order], counts),
    ]
    return pa.record_batch(columns, names=["hash_range", "tags", "owners"])


def _shared_shingle_doc_ids(hash_range: pa.Table) -> pa.Table:
    fingerprints = from_blobs(hash_range["tags"], np.uint32)
    order = np.argsort(fingerprints)
    is_duplicate = np.diff(fingerprints[order]) == 0
    is_shared = (
        np.append(is_duplicate, False)
        | np.append(False, is_duplicate)
        | (fingerprints[order] == _KNOWN_SHARED)
    )
    return pa.table(
        {
            "doc_id": np.sort(
                from_blobs(hash_range["owners"], np.int64)[order[is_shared]]
            )
        }
    )


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `doc_id` and `n_shared`, an upper bound on the number of its shingles that also occur in another row.

    All shingles are shuffled as packed 32-bit fingerprints, in hash ranges of about `SHINGLES_PER_RANGE`
    shingles. Hash collisions can only increase a count. Documents with no shared shingles are omitted.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(total_shingles // SHINGLES_PER_RANGE, 4 * n_partitions)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_partition_shingles(batch, width, n_ranges) for batch in batches)

    ranges = map_texts(
        texts, partition_batches, "hash_range long, tags binary, owners binary"
    ).groupBy("hash_range")
    return (
        ranges.applyInArrow(_shared_shingle_doc_ids, "doc_id long")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_shared"))
    )
