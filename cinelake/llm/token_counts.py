"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Totals are additive, so a batch of inserts, deletes and updates can be applied without recounting the corpus.
Each batch's deltas and the updated totals are committed atomically under the batch id.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from cinelake.llm.batches import with_text_metric
from cinelake.llm.tokens import ID_TYPE, Encoder
from cinelake.sources.store import TableStore
from cinelake.streaming.job import start_stream

KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add `n_tokens` (the token count of the full text, or 0 for null) and `tokenizer` (the tokenizer version).

    Existing columns with these names are replaced.
    """
    encode = encoder.for_tasks(documents.sparkSession)

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.Array:
        return pc.divide(
            pc.binary_length(encode(batch["text"])), ID_TYPE.itemsize
        ).cast(pa.int64())

    return with_text_metric(
        documents, "n_tokens", LongType(), count_batch_tokens
    ).withColumn("tokenizer", F.lit(encoder.name))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    return counts.select(
        *KEYS,
        F.lit(sign).cast("long").alias("n_documents"),
        token_delta.alias("n_tokens"),
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add one document per row, including duplicates. Null counts are treated as 0."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that retract documents, given their last recorded counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace previous counts. A document's source or language may change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    aggregated = deltas.groupBy(*KEYS).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return aggregated.filter("n_documents != 0 OR n_tokens != 0")


class TokenLedger:
    """Token totals persisted under `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(_TOTALS_SCHEMA)
        self._store = TableStore(spark, path).create(
            {"totals": schema, "deltas": schema}
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if its id was already committed.

        A batch that fails at any point has no effect and can be retried. A batch that retracts more than a
        group contains raises ValueError. Null is treated as a regular key, groups with no remaining
        documents are removed, and an empty batch only records its id.
        """
        store, label = self._store, f"batch {batch_id}"
        store.refresh()
        if store.has(label):
            return False
        appended = store.append("deltas", _aggregate_deltas(deltas))
        updated = store.replace(
            "totals",
            _aggregate_deltas(
                self.totals().unionByName(store.read("deltas", appended.added))
            ),
        )
        invalid_row = (
            store.read("totals", updated.added)
            .filter("n_documents <= 0 OR n_tokens < 0")
            .first()
        )
        if invalid_row:
            raise ValueError(
                f"batch {batch_id} takes back counts that were never added, leaving {invalid_row}"
            )
        store.commit(label, [appended, updated])
        return True

    def follow(
        self, name: str, deltas: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Commit a stream of deltas at a trigger `interval` such as `1 hour`, or until all available data is processed.

        Restarting with the same `name` resumes from the checkpoint. A replayed micro-batch keeps its epoch id,
        which is part of its batch id, so it is applied exactly once.
        """
        checkpoint = f"{self._store.root}/checkpoints/{name}"
        return start_stream(
            deltas,
            lambda batch, epoch_id: self.commit(f"{name}/{epoch_id}", batch),
            checkpoint,
            interval,
        )

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` by `source`, `lang` and `tokenizer`."""
        return self._store.read("totals")

    def changes(self, batch_id: str) -> DataFrame:
        """Return the net deltas that a committed batch applied to each total."""
        return self._store.read(
            "deltas", self._store.folders("deltas", [f"batch {batch_id}"])
        )

    def rollup(self) -> DataFrame:
        """Return totals and subtotals per tokenizer. `all_sources` and `all_langs` distinguish subtotals from null keys."""
        grouping_sets = [
            ["tokenizer", *dimensions]
            for dimensions in (["source", "lang"], ["source"], ["lang"], [])
        ]
        agg_exprs = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
        grouping_flags = [
            F.grouping(name).cast("boolean").alias(f"all_{name}s")
            for name in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(*grouping_flags, *agg_exprs)
        )
