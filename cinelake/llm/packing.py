"""Pack documents into training sequences with minimal padding and balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs `linear * n + quadratic * n**2`. A
training step waits for its most expensive sequence, so pieces are assigned longest first to the lowest-cost
sequence with enough free space. Each task packs its own partition in pools of a few thousand sequences,
so memory is bounded and neither text nor token ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.batches import map_texts
from cinelake.llm.tokens import ID_TYPE, Encoder

SEQUENCE_SCHEMA = (
    "sequence_id long, token_ids binary, n_tokens long, cost double, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class AttentionCost(NamedTuple):
    """Compute cost model. By default, attention equals the rest of the model at 6,144 tokens (hidden size 1,024)."""

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def of(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_balanced_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Piece]]:
    """Pack documents of the given `lengths` into the minimum number of sequences.

    Documents are split every `capacity` tokens. A piece is split further only when it fits in no sequence:
    its head fills the sequence with the most free space and the remainder is requeued. Ties go to the
    earlier document and the earlier sequence.
    """
    piece_heap = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(piece_heap)
    sequences = [[] for _ in range(0, sum(lengths), capacity)]
    # Piece lengths never increase, so a sequence moved to `cost_heap` has enough space until it is used.
    space_heap = [(-capacity, 0.0, seq_index) for seq_index in range(len(sequences))]
    cost_heap = []
    while piece_heap:
        neg_length, doc_index, start = heappop(piece_heap)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, seq_cost, seq_index = heappop(space_heap)
            heappush(cost_heap, (seq_cost, seq_index, -neg_free_space))
        seq_cost, seq_index, free_space = heappop(cost_heap)
        n_packed = min(-neg_length, free_space)
        sequences[seq_index].append(Piece(doc_index, start, n_packed))
        if n_packed < -neg_length:
            heappush(piece_heap, (neg_length + n_packed, doc_index, start + n_packed))
        if n_packed < free_space:
            heappush(
                space_heap,
                (n_packed - free_space, seq_cost + cost.of(n_packed), seq_index),
            )
    return sequences


def _iter_document_pools(
    documents: Iterable[tuple[int, np.ndarray]], pool_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    pool, n_tokens = [], 0
    for doc_id, ids in documents:
        pool.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_sequences: int = 2048,
) -> DataFrame:
    """Return one row per packed sequence, with `token_ids` padded to `capacity`, `n_tokens`, `cost` and `pieces`.

    Each `text` is tokenised in full and terminated with `end_id`, so a null or empty text yields only that
    token. Every token belongs to exactly one piece, and padding totals less than one sequence per pool. Each input
    row is a document, even if its `doc_id` is null or duplicated. Other columns are ignored, and empty input
    produces no sequences. Sequence ids are unique but not consecutive, and depend on the input partitioning.
    """
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    encode = encoder.for_tasks(documents.sparkSession)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
            ):
                yield doc_id, np.frombuffer(ids + end_bytes, ID_TYPE)

    def build_sequence(pool: list[tuple[int, np.ndarray]], pieces: list[Piece]) -> dict:
        tokens = np.full(capacity, pad_id, ID_TYPE)
        piece_metadata = []
        offset = 0
        for doc_index, start, length in pieces:
            doc_id, ids = pool[doc_index]
            tokens[offset : offset + length] = ids[start : start + length]
            piece_metadata.append((doc_id, start, length, len(ids), offset))
            offset += length
        seq_cost = sum(cost.of(piece.length) for piece in pieces)
        return {
            "token_ids": tokens.tobytes(),
            "n_tokens": offset,
            "cost": seq_cost,
            "pieces": piece_metadata,
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _iter_document_pools(
            encode_documents(batches), pool_sequences * capacity
        ):
            for sequences in batched(
                pack_balanced_sequences([len(ids) for _, ids in pool], capacity, cost),
                256,
            ):
                rows = [
                    {"sequence_id": next(sequence_ids), **build_sequence(pool, pieces)}
                    for pieces in sequences
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
            # Release the token ids now; otherwise they stay in memory until the next pool is full.
            pool.clear()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_texts(texts, pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's token ids as `ids`."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    ids = F.substring(
        "token_ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    return pieces.withColumn("ids", ids).drop("token_ids")
