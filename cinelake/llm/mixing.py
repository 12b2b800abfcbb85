"""Mix sources to target weights at block granularity, using only built-in Spark functions.

Each source's documents are concatenated in pseudorandom order and split into blocks of a fixed number of
words. Every output shard samples a block count per source. A source's n-th draw is mapped to a block index
by a per-source, per-epoch permutation, and blocks are joined to the resulting slots on that index.
Planning shuffles only sizes, and all randomness is hash-based, so reruns produce the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import SPACE, WORD, let, word_count, words
from cinelake.operators.relational import join_lookup, number_rows
from cinelake.sources.workspace import materialize

SHUFFLE_ROUNDS = 48
TICKETS_PER_ROW = 256
SHARDS_PER_SLICE = 4096


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a permutation of 0 to `size` - 1 seeded by `key`, without a lookup table or a sort.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size.
    """

    def swap(value: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), size) - value, size)
        return F.when(
            F.xxhash64(key, round_index, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap
    )


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = number_rows(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        capped_total, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (total - (capped_total or 0)) / uncapped_weight) <= scale
        ):
            return sources.withColumn("target", F.least(cap, F.col("weight") * scale))
        scale = next_scale


def _with_prefix_sums(
    rows: DataFrame, keys: list[str], bucket: Column, order: list[Column], size: str
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` within each group, sorted by `order`.

    `bucket` splits each group and must be non-decreasing in that order. Only bucket totals share a group-wide window.
    """
    bucketed = rows.withColumn("slice", bucket)
    totals = bucketed.groupBy(*keys, "slice").agg(F.sum(size).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - F.col("total")
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    joined = join_lookup(
        bucketed,
        totals.select(*keys, "slice", bucket_offset.alias("offset")),
        [*keys, "slice"],
    )
    return joined.withColumn(
        "offset", F.col("offset") + F.sum(size).over(bucket_window) - F.col(size)
    ).drop("slice")


def _with_offsets(
    rows: DataFrame, n_rows: int, keys: list[str], id_col: str, size: str, seed: int
) -> DataFrame:
    """Add each row's cumulative `offset` within its group, ordering rows by a hash of `id_col`.

    Rows are bucketed by the hash's top bits, which limits window partitions to roughly the square root
    of `n_rows`. The offsets do not depend on the number of buckets.
    """
    sort_key = F.xxhash64(id_col, F.lit(seed))
    bucket = F.shiftright(sort_key, 62 - n_rows.bit_length() // 2)
    return _with_prefix_sums(rows, keys, bucket, [sort_key, F.col(id_col)], size)


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample `count` per `shard` and `source` from a multinomial conditioned on each source's total `n_draws`.

    Unconditioned sampling would push a capped source over its cap about half the time. The conditional
    distribution is equivalent to randomly permuting all draws and splitting them into shards.
    """
    n_sources, total_draws = sources.agg(F.count("*"), F.sum("n_draws")).first()
    source_offsets = _with_offsets(
        sources.select("source", "n_draws"), n_sources, [], "source", "n_draws", seed
    )
    batch_starts = F.explode(
        F.sequence(F.lit(0), F.col("n_draws") - 1, F.lit(TICKETS_PER_ROW))
    )
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = source_offsets.withColumn("first", batch_starts).repartition(
        n_partitions, "source", "first"
    )
    batch_end = F.least(F.col("first") + TICKETS_PER_ROW, "n_draws") - 1
    draws = batches.withColumn("ticket", F.explode(F.sequence("first", batch_end)))
    position = permute_index(
        F.col("offset") + F.col("ticket"),
        F.lit(total_draws or 1).cast("long"),
        F.lit(seed),
    )
    return (
        draws.select(F.floor(position / shard_blocks).alias("shard"), "source")
        .groupBy("shard", "source")
        .count()
    )


def _build_draw_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per draw. A source's partial block ends each epoch, and its last draw is truncated to its quota."""
    quotas = (
        sources.withColumn("quota", F.floor("target"))
        .filter("quota > 0")
        .withColumns(
            {
                "n_blocks": F.ceil(F.col("source_size") / block_words),
                "n_full": F.expr(f"source_size DIV {block_words}"),
            }
        )
    )
    n_draws = F.expr(
        f"quota DIV source_size * n_blocks + ceil(quota % source_size / {block_words})"
    )
    source_draws = quotas.withColumn("n_draws", n_draws)
    counts = materialize(_sample_shard_counts(source_draws, shard_blocks, seed))
    bucket = F.expr(f"shard DIV {SHARDS_PER_SLICE}")
    shard_offsets = join_lookup(
        _with_prefix_sums(counts, ["source"], bucket, [F.col("shard")], "count"),
        source_draws,
        ["source"],
    )
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = shard_offsets.repartition(n_partitions, "shard", "source").withColumn(
        "draw", F.explode(F.sequence("offset", F.col("offset") + F.col("count") - 1))
    )
    epoch_draws = draws.withColumns(
        {
            "epoch": F.expr("draw DIV n_blocks"),
            "turn": F.col("draw") % F.col("n_blocks"),
        }
    )
    permuted_block = permute_index(
        F.col("turn"), F.col("n_full"), F.xxhash64("source", "epoch", F.lit(seed))
    )
    remaining_words = (
        F.expr("least(source_size, quota - epoch * source_size)")
        - F.col("turn") * block_words
    )
    return epoch_draws.select(
        "shard",
        F.xxhash64("draw", "source", F.lit(seed)).alias("position"),
        "source",
        "epoch",
        F.when(F.col("turn") < F.col("n_full"), permuted_block)
        .otherwise(F.col("turn"))
        .alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("n_words"),
    )


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("source", F.isnull("source"), "text").alias("content")
    ).alias("identity")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of `documents`.

    `sources` has each source's `source_size`, `weight` and `target`. `placed` has each document's `size`
    and its `offset` within its source. `slots` maps each `shard` and `position` (a sort key) to a
    `source` and `block`, along with its `epoch` and `n_words`.
    """

    documents: DataFrame
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return a span per slot and document: `length` words from document offset `start`, at block offset `at`."""
        first_block, last_block = (
            F.expr(f"({word_offset}) DIV {self.block_words}")
            for word_offset in ("offset", "offset + size - 1")
        )
        blocks = self.placed.filter("size > 0").withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        shift = F.col("block") * self.block_words - F.col("offset")
        start = F.greatest(shift, F.lit(0))
        end = F.least(shift + F.col("n_words"), "size")
        span_cols = {"start": start, "length": end - start, "at": start - shift}
        return (
            join_lookup(blocks, self.slots, ["source", "block"])
            .withColumns(span_cols)
            .filter("length > 0")
        )

    def usage(self) -> DataFrame:
        """Return per-document usage: `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        words_taken = (
            self.spans().groupBy("identity").agg(F.sum("length").alias("taken"))
        )
        rows = join_lookup(
            self.placed.join(words_taken, "identity", "left").fillna(0, "taken"),
            self.sources,
            ["source"],
        )
        return rows.select(
            "identity.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _rows(self) -> DataFrame:
        return self.documents.select(
            _document_key(), F.struct("*").alias("row")
        ).dropDuplicates(["identity"])

    def blocks(self) -> DataFrame:
        """Return the mixed blocks, with the `shard`, `position`, `source` and `words` of every slot."""
        slot_keys = ["shard", "position", "source"]
        doc_spans = (
            self.spans()
            .groupBy("identity")
            .agg(
                F.collect_list(F.struct(*slot_keys, "at", "start", "length")).alias("u")
            )
        )

        def extract_spans(doc_words: Column) -> Column:
            return F.transform(
                "u", lambda span: span.withField("words", _slice_span(doc_words, span))
            )

        pieces = (
            self._rows()
            .join(doc_spans, "identity")
            .select(F.inline(let(words(F.col("row.text")), extract_spans)))
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("at", "words")))
        return pieces.groupBy(*slot_keys).agg(
            F.flatten(sorted_pieces["words"]).alias("words")
        )

    def mixed_documents(self) -> DataFrame:
        """Return the mix as rows of `documents`, once per epoch that samples them, in mix order within a partition.

        A fully sampled document keeps its text. If an epoch samples only some of its blocks, the text is
        the sampled words, each with its trailing whitespace.
        """
        doc_epochs = (
            self.spans()
            .groupBy("identity", "epoch")
            .agg(
                F.min(F.struct("shard", "position", "at")).alias("place"),
                (F.sum("length") == F.min("size")).alias("whole"),
                F.sort_array(F.collect_list(F.struct("start", "length"))).alias(
                    "spans"
                ),
            )
        )
        words_with_space = F.regexp_extract_all("row.text", F.lit(f"{WORD}{SPACE}*"), 0)
        sampled_words = let(
            words_with_space,
            lambda doc_words: F.flatten(
                F.transform("spans", lambda span: _slice_span(doc_words, span))
            ),
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            F.array_join(sampled_words, "")
        )
        mixed = (
            self._rows()
            .join(doc_epochs, "identity")
            .select("place", F.col("row").withField("text", text).alias("row"))
        )
        return mixed.sortWithinPartitions("place").select("row.*")


def _slice_span(doc_words: Column, span: Column) -> Column:
    return F.slice(
        doc_words, (span["start"] + 1).cast("int"), span["length"].cast("int")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 4.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `documents`, allocated by `weights` (`source`, `weight`).

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed. Each source
    contributes its target, rounded down, and is fully consumed before any of its words repeat.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. A null or blank text has size 0 and is never sampled; a long one spans
    multiple blocks. Rows are deduplicated on `doc_id`, `source` and `text`. Other columns do not affect
    the plan, and empty input produces an empty mix.
    """
    sizes = materialize(
        documents.select(
            _document_key(), "source", word_count(F.col("text")).alias("size")
        ).distinct()
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    weighted_sources = materialize(
        join_lookup(totals, positive_weights, ["source"], "left").fillna(0.0, "weight")
    )
    n_documents, n_words = weighted_sources.agg(
        F.sum("n_documents"), F.sum("source_size")
    ).first()

    sources = _with_targets(weighted_sources, share * (n_words or 0), max_epochs)
    offsets = materialize(
        _with_offsets(sizes, n_documents or 0, ["source"], "identity", "size", seed)
    )
    return MixPlan(
        documents,
        sources,
        offsets,
        materialize(_build_draw_slots(sources, block_words, shard_blocks, seed)),
        block_words,
    )
