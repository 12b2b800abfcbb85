"""Exact nearest neighbour search by inner product, using a block matrix join on int8-quantised vectors.

Queries and candidates are packed into blocks, and each pair of blocks is a tile. Multiplying a tile's
codes estimates every score within a known error bound. Only pairs that could still be in a query's top k are
rescored from the original vectors, so no neighbour is missed. Each task keeps a running top k per query across
tiles, which progressively tightens pruning, and the per-task lists are combined with a heap merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import merge
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import BROADCAST_BYTES, broadcast_if_small, stored_steps
from cinelake.sources.workspace import new_temp_path

MAX_QUANTISED_VALUE = 127
STRIP_CELLS = 1 << 19
# Conservative bound on the total float64 rounding error, relative to the product of two norms.
ROUNDING_TOLERANCE = 1e-9
_ID_BYTES, _NEIGHBOUR_BYTES = 8, 16
_BLOCK_SCHEMA = "dimensions long, ids binary, vectors binary"
_NEIGHBOUR_LIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class _QuantisedBlock(NamedTuple):
    """Quantised vectors: `codes` times `scales` approximates `originals`, with L2 error bounded by `errors`."""

    ids: np.ndarray
    originals: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray


class _TopK(NamedTuple):
    """Running top-k candidates, one row per query, nearest first. Empty slots (`held` is false) score -inf."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    held: np.ndarray

    @classmethod
    def empty(cls, query_ids: np.ndarray, k: int) -> _TopK:
        shape = len(query_ids), k
        return cls(
            query_ids,
            np.zeros(shape, np.int64),
            np.full(shape, -np.inf),
            np.zeros(shape, bool),
        )

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.append(np.nonzero(self.held)[0], rows)
        ids = np.append(self.ids[self.held], ids)
        scores = np.append(self.scores[self.held], scores)
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - rows[order].searchsorted(rows[order])
        in_top_k = ranks < self.ids.shape[1]
        selected = order[in_top_k]
        slots = rows[selected], ranks[in_top_k]
        self.ids[slots], self.scores[slots], self.held[slots] = (
            ids[selected],
            scores[selected],
            True,
        )

    def lists(self) -> pa.RecordBatch:
        offsets = np.append(0, np.cumsum(self.held.sum(axis=1)))
        lists = [
            pa.ListArray.from_arrays(offsets, values[self.held])
            for values in (self.ids, self.scores)
        ]
        return pa.record_batch(
            [self.query_ids, *lists], names=["query_id", "vec_ids", "scores"]
        )


def _quantise(
    ids: bytes, vectors: bytes, dimensions: int, stored_as: str
) -> _QuantisedBlock:
    originals = (
        np.frombuffer(vectors, stored_as).reshape(-1, dimensions).astype(np.float64)
    )
    max_abs = np.abs(originals).max(axis=1)
    scaled = originals / max_abs[:, None] * MAX_QUANTISED_VALUE
    codes = np.rint(scaled).astype(np.int8)
    scales = max_abs / MAX_QUANTISED_VALUE
    errors = np.linalg.norm(scaled - codes, axis=1) * scales
    norms = np.linalg.norm(scaled, axis=1) * scales
    return _QuantisedBlock(
        np.frombuffer(ids, np.int64),
        originals,
        codes,
        scales,
        errors + ROUNDING_TOLERANCE * norms,
        norms,
    )


def _prune_candidates(
    queries: _QuantisedBlock,
    candidates: _QuantisedBlock,
    products: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose score may reach the query's threshold, a lower bound on its `k`-th best score.

    Missing thresholds are derived from the estimates. The tile's maximum error bound prunes most pairs
    in one comparison, and the rest are checked against their own error bounds.
    """

    def error_bound(
        rows: np.ndarray | slice, norms: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        return (
            queries.errors[rows] * norms
            + (queries.norms + queries.errors)[rows] * errors
        )

    unscaled = products * candidates.scales
    max_error = error_bound(
        slice(None), candidates.norms.max(), candidates.errors.max()
    )
    if len(candidates.ids) > k and np.isneginf(thresholds).any():
        # Use the top k + 1 estimates because one of them may be a self-match.
        thresholds = np.fmax(
            thresholds,
            np.partition(unscaled, -k - 1, axis=1)[:, -k - 1] * queries.scales
            - max_error,
        )
    pruned = unscaled < ((thresholds - max_error) / queries.scales)[:, None]
    rows, cols = np.divmod(np.flatnonzero(~pruned), len(candidates.ids))
    estimates = unscaled[rows, cols] * queries.scales[rows]
    below_threshold = (
        estimates + error_bound(rows, candidates.norms[cols], candidates.errors[cols])
        < thresholds[rows]
    )
    keep_mask = ~below_threshold & (queries.ids[rows] != candidates.ids[cols])
    return rows[keep_mask], cols[keep_mask]


def _search_tile(
    query_block: _QuantisedBlock, candidates: _QuantisedBlock, top_k: _TopK
) -> None:
    # Cast to float to use BLAS, choosing a dtype that represents the sums of int8 products exactly.
    dtype = (
        np.float32
        if query_block.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 1 << 24
        else np.float64
    )
    candidate_codes = candidates.codes.astype(dtype).T
    chunk_size = max(STRIP_CELLS // len(candidates.ids), 1)
    for start in range(0, len(query_block.ids), chunk_size):
        queries, chunk_top_k = (
            arrays._make(array[start : start + chunk_size] for array in arrays)
            for arrays in (query_block, top_k)
        )
        products = queries.codes.astype(dtype) @ candidate_codes
        rows, cols = _prune_candidates(
            queries,
            candidates,
            products,
            chunk_top_k.ids.shape[1],
            chunk_top_k.scores[:, -1],
        )
        # Sum in a fixed order so that identical vectors get identical scores in every tile.
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(
            queries.originals.T, candidates.originals.T
        ):
            scores += query_values[rows] * candidate_values[cols]
        chunk_top_k.offer(rows, candidates.ids[cols], scores)


def _search(
    batches: Iterator[pa.RecordBatch], k: int, stored_as: str
) -> Iterator[pa.RecordBatch]:
    """Search all tiles in a task and yield one top-k list per query."""
    top_k_by_block: dict[int, _TopK] = {}
    for tile in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        queries = _quantise(
            tile["query_ids"], tile["query_vectors"], tile["dimensions"], stored_as
        )
        candidates = _quantise(
            tile["ids"], tile["vectors"], tile["dimensions"], stored_as
        )
        if (block_key := queries.ids[0]) not in top_k_by_block:
            top_k_by_block[block_key] = _TopK.empty(queries.ids, k)
        _search_tile(queries, candidates, top_k_by_block[block_key])
    yield from (top_k.lists() for top_k in top_k_by_block.values())


def _merge_lists(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge each query's sorted lists in chunks to bound memory. The input must be grouped by query."""
    neighbour_lists = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    for query_id, rows in groupby(neighbour_lists, key=itemgetter(0)):
        top_k = []
        for chunk in batched(rows, 64):
            ranked = (
                [(-score, vec_id) for vec_id, score in zip(ids, scores)]
                for _, ids, scores in chunk
            )
            top_k = list(islice(merge(top_k, *ranked), k))
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def _rank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    for rows in batched(_merge_lists(batches, k), 1 << 16):
        yield pa.record_batch(list(zip(*rows)), schema)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the `k` + 1 smallest ids per distinct vector. Other duplicates cannot be in a top k."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(order)) - group_ids[order].searchsorted(group_ids[order]) <= k
    ]


def _pack_blocks(
    vectors: DataFrame, stored_as: str, block_bytes: int, k: int | None = None
) -> DataFrame:
    """Pack vectors into blocks by dimension, without a shuffle. Given `k`, drop duplicates that cannot be in a top k."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                group = batch.filter(lengths == dimensions)
                ids = group["vec_id"].to_numpy()
                values = (
                    group["embedding"]
                    .flatten()
                    .to_numpy()
                    .astype(stored_as)
                    .reshape(-1, dimensions)
                )
                rows = (
                    np.arange(len(ids))
                    if k is None
                    else _prune_duplicate_vectors(ids, values, k)
                )
                rows_per_block = max(block_bytes // values[0].nbytes, 1)
                for block_rows in np.split(
                    rows, range(rows_per_block, len(rows), rows_per_block)
                ):
                    columns = [
                        [dimensions],
                        [ids[block_rows].tobytes()],
                        [values[block_rows].tobytes()],
                    ]
                    yield pa.record_batch(
                        columns, names=["dimensions", "ids", "vectors"]
                    )

    return vectors.mapInArrow(pack_partition, _BLOCK_SCHEMA)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_bytes: int = 4 << 20,
    band_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Self-matches are excluded,
    and ties go to the smaller id. Rows are dropped if the id is null, or if the vector is null, zero or has a
    null or non-finite component. Duplicate ids resolve to the lexicographically smallest vector. Only vectors of
    equal dimension are compared. A query gets fewer than `k` rows only if there are too few candidates, and
    empty input produces no rows.

    Queries are hash-partitioned into bands of about `band_bytes`, including their top-k lists. Each band in turn is
    joined to a scan of the candidates, by broadcast after a size check, and its result is written. Vectors are
    shuffled only to deduplicate ids, so neither memory nor shuffle space grows with the number of queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    output_path = new_temp_path(queries.sparkSession, "neighbours")
    all_float32 = all(
        dict(df.dtypes)["embedding"] == "array<float>" for df in (queries, candidates)
    )
    stored_as = "float32" if all_float32 else "float64"
    query_bytes = (
        F.size("embedding").cast("long") * np.dtype(stored_as).itemsize
        + _ID_BYTES
        + k * _NEIGHBOUR_BYTES
    )

    with stored_steps(spark) as store:
        valid_queries = store(_clean_vectors(queries))
        candidate_blocks = _pack_blocks(
            store(_clean_vectors(candidates)), stored_as, block_bytes, k
        )
        n_bands = (
            valid_queries.agg(F.sum(query_bytes)).first()[0] or 0
        ) // band_bytes + 1
        for band in range(n_bands):
            band_queries = valid_queries.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(n_bands)) == band
            )
            query_blocks = store(
                _pack_blocks(band_queries, stored_as, block_bytes).toDF(
                    "dimensions", "query_ids", "query_vectors"
                )
            )
            tiles = candidate_blocks.join(
                broadcast_if_small(query_blocks), "dimensions"
            )
            neighbour_lists = tiles.mapInArrow(
                partial(_search, k=k, stored_as=stored_as), _NEIGHBOUR_LIST_SCHEMA
            )
            by_query = neighbour_lists.repartition("query_id").sortWithinPartitions(
                "query_id"
            )
            by_query.mapInArrow(partial(_rank, k=k), _RESULT_SCHEMA).write.parquet(
                f"{output_path}/{band}"
            )
    return spark.read.schema(_RESULT_SCHEMA).parquet(
        output_path, recursiveFileLookup=True
    )
