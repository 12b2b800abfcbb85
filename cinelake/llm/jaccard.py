"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., "FS-Join", 2017).

Shingles are globally ordered by ascending frequency. Pivots split that order into fragments, and therefore each
set into segments. The overlap of two sets is computed per fragment and summed per pair. Lossless filters
reduce the number of candidate pairs:

- documents with identical sets are deduplicated to one representative;
- sets with too few shared shingles to reach the threshold are dropped;
- a pair must share a prefix shingle with enough shingles remaining in both sets to reach the threshold;
- that bound is checked per posting list cell first, so pages that only share boilerplate are never paired.

Shingles are compared by hash. Nothing is capped or sampled; the pivots only balance the fragments.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import component_roots
from cinelake.llm.frames import broadcast_if_small, stored_steps
from cinelake.llm.shingles import hashed_sets, set_digests, count_shared_shingles
from cinelake.operators.relational import join_lookup
from cinelake.sources.workspace import materialize

BLOCK_HOLDERS = 512
# A component with at least this many entries for a shingle gets dedicated cells.
PARTY_HOLDERS = 128
BANDS_PER_OCTAVE = 16
_HASH_BITS = 55


def _shingle_rank(shingle: Column, frequency: Column) -> Column:
    """Return a shingle's global sort key: its log-frequency bucket (four per doubling), then its hash."""
    return F.shiftleft(
        F.floor(4 * F.log2(frequency)), _HASH_BITS
    ) + F.shiftrightunsigned(shingle, 64 - _HASH_BITS)


@dataclass(frozen=True)
class _PrefixIndex:
    """Index of candidate sets, with a `segments` row per fragment and an `entries` row per prefix shingle.

    An entry has the shingle's `rank`, the set's `doc_id` and `size`, and the suffix length from that shingle (`rest`).
    """

    segments: DataFrame
    entries: DataFrame
    threshold: Fraction

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def _promising(self, candidates: DataFrame) -> DataFrame:
        """Apply the positional filter: return the distinct pairs whose suffixes can still meet the threshold."""
        can_match = self.suffices(
            F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
        )
        return (
            candidates.filter(can_match)
            .select("doc_id", F.col("other.doc_id").alias("other_id"))
            .distinct()
        )

    def hub_pairs(self) -> DataFrame:
        """Pair each entry with its shingle's hub (highest `rest` / `size`), giving at most one pair per entry."""
        hub_order = F.struct(-F.col("rest") / F.col("size"), "doc_id")
        hubs = self.entries.groupBy("rank").agg(
            F.min_by(F.struct("doc_id", "size", "rest"), hub_order).alias("other")
        )
        return self._promising(
            join_lookup(self.entries, hubs, ["rank"]).filter("doc_id != other.doc_id")
        )

    def pairs_across(
        self, roots: DataFrame | None, store: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return all candidate pairs that are not already in the same component according to `roots`.

        Only entries outside a shingle's largest component probe for matches, and only in cells whose minimum
        set size and maximum suffix length could meet the threshold. This avoids generating pairs within a cluster
        of near-duplicates or between clearly dissimilar groups. Cells are joined in blocks of about `BLOCK_HOLDERS`.
        """
        postings = _cross_component_entries(
            _with_component(self.entries, roots, "doc_id"), store
        )
        cell_keys = ["rank", "party", "band"]
        bounds = F.min("size").alias("smallest"), F.max("rest").alias("longest")
        cells = store(
            postings.groupBy(*cell_keys).agg(
                *bounds, F.ceil(F.count("*") / BLOCK_HOLDERS).alias("n_blocks")
            )
        )

        def is_probe_target(component_col: str) -> Column:
            return (F.col(component_col) == F.col("crowd")) | (
                F.col(component_col) < F.col("component_id")
            )

        candidate_cells = join_lookup(
            postings.filter("component_id != crowd").drop("party", "band"),
            cells,
            ["rank"],
        )
        can_match = self.suffices(
            F.least("rest", "longest"), F.col("size"), F.col("smallest")
        )
        probed_cells = candidate_cells.filter(
            can_match & (F.isnull("party") | is_probe_target("party"))
        )
        probes = probed_cells.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        targets = join_lookup(postings, cells, cell_keys).select(
            *cell_keys,
            F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("block"),
            F.struct("doc_id", "size", "rest", "component_id").alias("other"),
        )
        candidates = join_lookup(probes, targets, [*cell_keys, "block"]).filter(
            is_probe_target("other.component_id")
        )
        ordered_ids = F.greatest("doc_id", "other_id").alias("doc_id"), F.least(
            "doc_id", "other_id"
        ).alias("other_id")
        return self._promising(candidates).select(*ordered_ids).distinct()

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of each pair and return the pairs that meet the threshold."""
        other_segments = self.segments.toDF(
            "other_id", "other_size", "fragment", "other_segment"
        )
        segment_pairs = join_lookup(
            join_lookup(pairs, self.segments, ["doc_id"]),
            other_segments,
            ["other_id", "fragment"],
        )
        overlaps = segment_pairs.withColumn(
            "overlap", F.size(F.array_intersect("segment", "other_segment"))
        )
        totals = overlaps.groupBy("doc_id", "other_id", "size", "other_size").agg(
            F.sum("overlap").alias("overlap")
        )
        return totals.filter(
            self.suffices(F.col("overlap"), F.col("size"), F.col("other_size"))
        )


def _with_component(rows: DataFrame, roots: DataFrame | None, key: str) -> DataFrame:
    if roots is None:
        return rows.withColumn("component_id", F.col(key))
    joined = join_lookup(rows, roots.toDF(key, "component_id"), [key], "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))


def _cross_component_entries(
    entries: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the entries for shingles found in multiple components, with the largest component as `crowd`.

    An entry's cell is keyed by `band` (its size bucket) and `party` (its component if large, otherwise null).
    """
    group_keys = ["rank", "component_id"]
    largest = F.max_by("component_id", F.struct("count", "component_id")).alias("crowd")
    shingle_stats = (
        entries.groupBy(*group_keys)
        .count()
        .groupBy("rank")
        .agg(largest, F.count("*").alias("n_components"))
    )
    postings = store(
        join_lookup(
            entries,
            shingle_stats.filter("n_components > 1").drop("n_components"),
            ["rank"],
        )
    )
    large_groups = (
        postings.groupBy(*group_keys).count().filter(F.col("count") >= PARTY_HOLDERS)
    )
    tagged = join_lookup(
        postings,
        large_groups.select(*group_keys, F.col("component_id").alias("party")),
        group_keys,
        "left",
    )
    return tagged.withColumn("band", F.floor(BANDS_PER_OCTAVE * F.log2("size")))


def _assign_representatives(
    texts: DataFrame, width: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each document's set size, `digest`, `n_rows` and `representative` (smallest id with the same set)."""
    by_document = set_digests(texts, width).groupBy("doc_id")
    min_digest_aggs = F.min_by("n_shingles", "digest").alias("n_shingles"), F.min(
        "digest"
    ).alias("digest")
    sets = store(by_document.agg(*min_digest_aggs, F.count("*").alias("n_rows")))
    representatives = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"))
    )
    return join_lookup(sets, representatives, ["digest"], "left").withColumn(
        "representative", F.coalesce("representative", "doc_id")
    )


def _build_index(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    threshold: Fraction,
    n_fragments: int,
    store: Callable[[DataFrame], DataFrame],
) -> _PrefixIndex:
    def meets_threshold(n_shared: Column, size: Column) -> Column:
        return n_shared * threshold.denominator >= size * threshold.numerator

    shared_counts = count_shared_shingles(
        texts, width, members.agg(F.sum("n_shingles")).first()[0] or 0
    )
    representatives = members.filter("doc_id = representative AND n_shingles > 0").join(
        shared_counts, "doc_id"
    )
    candidates = store(
        representatives.filter(
            meets_threshold(F.col("n_shared"), F.col("n_shingles"))
        ).select("doc_id", "digest")
    )
    sets = store(
        hashed_sets(
            texts.join(broadcast_if_small(candidates), "doc_id"), width
        ).dropDuplicates(["doc_id"])
    )

    # Shingles unique to one set sort first and never match, so they can be left out of the index.
    sized = sets.withColumn("size", F.size("shingles").cast("long"))
    postings = sized.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shared_postings = join_lookup(
        postings, postings.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    ranks = F.sort_array(
        F.collect_list(_shingle_rank(F.col("shingle"), F.col("count")))
    ).alias("ranks")
    n_ranks = F.size("ranks").cast("long")
    sorted_sets = store(
        shared_postings.groupBy("doc_id", "size")
        .agg(ranks)
        .filter(meets_threshold(n_ranks, F.col("size")))
    )

    min_overlap = F.ceil(F.col("size") * threshold.numerator / threshold.denominator)
    prefixes = sorted_sets.select(
        "doc_id",
        "size",
        n_ranks.alias("listed"),
        F.slice("ranks", 1, (n_ranks - min_overlap + 1).cast("int")).alias("prefix"),
    )
    exploded = prefixes.select(
        "doc_id", "size", "listed", F.posexplode("prefix").alias("place", "rank")
    )
    entries = exploded.select(
        "rank", "doc_id", "size", (F.col("listed") - F.col("place")).alias("rest")
    )
    return _PrefixIndex(
        _split_into_segments(sorted_sets, n_fragments), entries, threshold
    )


def _split_into_segments(sorted_sets: DataFrame, n_fragments: int) -> DataFrame:
    """Split every set at the same pivots, which are quantiles of a sample of one shingle per set."""
    sampled_rank = F.get("ranks", F.pmod(F.hash("doc_id"), F.size("ranks")))
    quantiles = [(i + 1) / n_fragments for i in range(n_fragments)]
    pivots = (
        sorted_sets.agg(F.percentile_approx(sampled_rank, quantiles, 1000)).first()[0]
        or []
    )[:-1]

    def filter_ranks(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

    segments = F.array(
        *(
            filter_ranks(low, high)
            for low, high in pairwise([-1, *sorted(set(pivots)), 2**63 - 1])
        )
    )
    return sorted_sets.select(
        "doc_id", "size", F.posexplode(segments).alias("fragment", "segment")
    ).filter("size(segment) > 0")


def _validate_inputs(
    documents: DataFrame, threshold: float
) -> tuple[DataFrame, Fraction]:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    return texts, Fraction(threshold).limit_denominator(10_000)


def find_duplicate_clusters(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    n_fragments: int = 8,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (smallest id in its cluster), `representative` and `n_rows`.

    Two documents match when the Jaccard similarity of their sets of `width`-word shingles is at least
    `threshold`. A shorter text is a single shingle. A null or blank text has an empty set and never
    matches. Rows with a null id are dropped. The `n_rows` rows sharing an id are treated as one document,
    using the set with the smallest digest if they differ. Other columns are ignored.

    A first pass over hub pairs connects most near-duplicates at linear cost. A second pass verifies all
    remaining cross-component candidates, so the connected components are exact.
    """
    texts, min_similarity = _validate_inputs(documents, threshold)
    with stored_steps(documents.sparkSession) as store:
        members = store(_assign_representatives(texts, width, store))
        index = _build_index(texts, members, width, min_similarity, n_fragments, store)
        roots = component_roots(
            index.links(index.hub_pairs()).select("doc_id", "other_id"), store
        )
        remaining_edges = store(
            index.links(index.pairs_across(roots, store)).select("doc_id", "other_id")
        )
        if not remaining_edges.isEmpty():
            roots = component_roots(roots.union(remaining_edges), store)
        clusters = _with_component(members, roots, "representative")
        return materialize(
            clusters.select(
                "doc_id", "n_shingles", "component_id", "representative", "n_rows"
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    n_fragments: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and a mapping from each document to its set's `representative`.

    Each pair has the representatives `doc_id` > `other_id`, their `overlap` and their `similarity`. The pair count
    is quadratic in cluster size; `find_duplicate_clusters` uses the same matching rules without enumerating them.
    """
    texts, min_similarity = _validate_inputs(documents, threshold)
    with stored_steps(documents.sparkSession) as store:
        members = materialize(_assign_representatives(texts, width, store))
        index = _build_index(texts, members, width, min_similarity, n_fragments, store)
        similarity = F.expr("overlap / (size + other_size - overlap) AS similarity")
        pairs = index.links(index.pairs_across(None, store)).select(
            "doc_id", "other_id", "overlap", similarity
        )
        return materialize(pairs), members.select(
            "doc_id", "n_shingles", "representative"
        )


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row for the smallest `doc_id` in each cluster, plus all rows with a null id."""
    duplicates = materialize(
        clusters.filter("doc_id != component_id OR n_rows > 1").select(
            "doc_id", "component_id"
        )
    )
    duplicates = broadcast_if_small(duplicates)
    repeated_roots = documents.join(
        duplicates.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    row = F.struct(*(f"`{name}`" for name in documents.columns))
    deduplicated = (
        repeated_roots.groupBy("doc_id")
        .agg(F.min_by(row, F.xxhash64("text")).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(documents.join(duplicates, "doc_id", "left_anti"))
