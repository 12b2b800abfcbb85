"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.workspace import ScratchSpace

# Words are delimited by the six ASCII whitespace characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 64 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """Split text into words, preserving order. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_bytes(rows: DataFrame) -> Column:
    """Return the total byte size of each row's values as UTF-8 strings. Nulls count as zero bytes."""
    sizes = (
        F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
        for name in rows.columns
    )
    return sum(sizes, F.lit(0).cast("long"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame that fits `BROADCAST_BYTES`. Larger ones use a shuffle join."""
    size_bytes = df.agg(F.sum(row_bytes(df) + 8 * (len(df.columns) + 2))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames to shared scratch storage, valid until the context exits.

    Materialized results are never recomputed, so Spark is configured to delete their shuffle files
    immediately instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch.materialize
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
