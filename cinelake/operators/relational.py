"""Grouping, join and row numbering operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.workspace import materialize

# Maximum number of ids or digests to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. Tied rows must be exact duplicates."""
    return _one_per_key("min_by", rows, keys, order_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Tied rows must be exact duplicates."""
    return _one_per_key("max_by", rows, keys, order_by)


def _one_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Partial aggregation reduces hot keys before the shuffle, and one aggregate per column allows column pruning.
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    agg_exprs = [
        F.expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark keeps only `limit` rows per group in each task before the shuffle, for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` table with one row per key, using null-safe equality.

    Adaptive execution splits a skewed partition only if the join reads both sides directly from its
    own shuffles and no later step relies on its partitioning. A plain join next to an aggregate
    on the same key shares that aggregate's shuffle and is not split. Null-safe equality
    partitions by a different expression, so the join keeps its own shuffles. Spark still broadcasts
    `lookup` when its size is under the broadcast threshold.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


class KeyFilter:
    """Semi-join filter for large tables, built from `keys`, a materialized column of ids or digests.

    The min/max key range is pushed down to the scan, which skips row groups outside it. If the keys are
    few enough to broadcast, non-matching rows are dropped without a shuffle.
    """

    def __init__(self, keys: DataFrame):
        stats_exprs = "count(*)", "count_if(key IS NULL)", "min(key)", "max(key)"
        n_keys, self._n_nulls, self._low, self._high = (
            keys.toDF("key").selectExpr(*stats_exprs).first()
        )
        self._keys = F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys

    def __call__(self, rows: DataFrame, key: str) -> DataFrame:
        in_range = F.col(key).between(F.lit(self._low), F.lit(self._high))
        candidates = rows.filter(
            in_range | F.col(key).isNull() if self._n_nulls else in_range
        )
        return join_lookup(candidates, self._keys.toDF(key), [key], "left_semi")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size. `order_by` must define a total order.

    A window would sort an entire group in one task. Instead, range partitioning splits large groups,
    each task numbers its own partition, and the window runs only over the per-partition counts.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the result before reading it twice.
    indexed = materialize(
        sorted_rows.withColumns(
            {"_slice": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    stats = indexed.groupBy(*keys, "_slice").agg(
        F.count("*").alias("size"), F.max("_slot").alias("last_slot")
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = stats.select(
        *keys, "_slice", (running_count - F.col("last_slot")).alias("_shift")
    )
    with_offsets = join_lookup(indexed, offsets, [*keys, "_slice"])
    return with_offsets.select(
        *rows.columns, (F.col("_slot") + F.col("_shift")).alias(output_col)
    )


def iterate_with_checkpoints(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    checkpoint_interval: int = 4,
) -> DataFrame:
    """Apply `step` repeatedly, truncating lineage periodically to keep plans small and retries cheap."""
    for iteration in range(1, n_iterations + 1):
        state = step(state)
        if iteration % checkpoint_interval == 0 and iteration < n_iterations:
            state = materialize(state)
    return state
