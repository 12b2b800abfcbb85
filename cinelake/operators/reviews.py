"""Resolve, flatten, merge and order staged review documents.

Review text makes up most of the data, so it is shuffled only when the output includes it. Otherwise
it is replaced with a digest before any join or aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.dates import iso_date
from cinelake.functions.numbers import plain_decimal
from cinelake.functions.text import digest
from cinelake.operators.relational import join_lookup, number_rows, union_all
from cinelake.schemas import PLACEHOLDERS, REVIEW_FIELDS
from cinelake.sources.workspace import materialize

TEXT_COLUMNS = ("review_summary", "review_text")
# Columns that may differ between observations of the same review.
OBSERVATION_COLUMNS = ("ingest_seq", "pos", "rating", "helpful", "not_helpful")
UNRESOLVED_SCHEMA = schemas.record(
    schemas.COLLECTIONS["movie_reviews"], reason=schemas.TEXT
)


def has_named_author() -> Column:
    return ~F.col("author").isin("", PLACEHOLDERS["author"])


def has_text() -> Column:
    return F.col("review_text") != PLACEHOLDERS["review_text"]


def is_favourable() -> Column:
    """Return true for ratings of at least 7, false for ratings of at most 4, and null otherwise."""
    return F.when(F.col("rating") >= 7, True).when(F.col("rating") <= 4, False)


def film_ids(details: DataFrame, id_map: DataFrame, *extra_keys: str) -> DataFrame:
    """Resolve each `imdb_id` to its latest `movie_id` in `details`, falling back to the tracked `id_map`.

    `origin` names the source that was used, and `n_ids` > 1 indicates conflicting mappings.
    """
    candidates = union_all(
        source.select(
            "imdb_id", "id", "ingest_seq", F.lit(origin).alias("origin"), *extra_keys
        )
        for origin, source in (("details", details), ("tracked", id_map))
    ).dropna(subset=["imdb_id", "id"])
    details_id, tracked_id = (
        F.max_by("id", F.when(F.col("origin") == origin, F.col("ingest_seq")))
        for origin in ("details", "tracked")
    )
    return candidates.groupBy("imdb_id", *extra_keys).agg(
        F.coalesce(details_id, tracked_id).alias("movie_id"),
        F.when(details_id.isNull(), "tracked").otherwise("details").alias("origin"),
        F.count_distinct("id").alias("n_ids"),
    )


def unresolved(
    documents: DataFrame,
    resolved_ids: DataFrame,
    *extra_keys: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    reviewed: DataFrame | None = None,
) -> DataFrame:
    """Return the full documents whose film id could not be resolved, with a `reason` column.

    Unmatched films are computed from key columns alone and materialized by `keep`. If the result is
    small, Spark can then broadcast it and filter the documents without a shuffle. Callers that already
    have the documents' distinct keys can pass them as `reviewed`.
    """
    join_keys = ["imdb_id", *extra_keys]
    reviewed = (
        documents.select(*join_keys).distinct()
        if reviewed is None
        else reviewed.select(*join_keys)
    )
    unmatched_keys = keep(reviewed.join(resolved_ids, join_keys, "left_anti"))
    return join_lookup(documents, unmatched_keys, join_keys, "left_semi").withColumn(
        "reason", F.lit("unknown_film")
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return the document count, review count, and first and last run dates per `imdb_id`."""
    return documents.groupBy("imdb_id").agg(
        F.count("*").alias("n_documents"),
        F.sum(F.coalesce(F.array_size(F.array_compact("reviews")), F.lit(0))).alias(
            "n_reviews"
        ),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
    )


def entries(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode non-null `reviews` entries into rows with the document's `columns`, `pos` and the review fields."""
    exploded = documents.select(*columns, F.posexplode("reviews").alias("pos", "entry"))
    return exploded.filter(F.col("entry").isNotNull()).select(
        *columns, "pos", "entry.*"
    )


def parse_review_entries(documents: DataFrame, *extra_keys: str) -> DataFrame:
    """Parse each entry into a typed review with its `pos` and its document's `ingest_seq` and `imdb_id`."""
    return entries(documents, "ingest_seq", "imdb_id", *extra_keys).select(
        "ingest_seq",
        "pos",
        "imdb_id",
        "review_summary",
        "review_text",
        plain_decimal(F.col("rating")).alias("rating"),
        "author",
        iso_date(F.col("review_date")).alias("date"),
        F.col("helpful").cast("double"),
        F.col("not_helpful").cast("double"),
        *extra_keys,
    )


def replace_text_with_digest(reviews: DataFrame, **metrics: Column) -> DataFrame:
    """Replace the summary and text columns with a digest and any `metrics` derived from them."""
    non_text_cols = [name for name in reviews.columns if name not in TEXT_COLUMNS]
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return reviews.select(
        *non_text_cols,
        digest(reviews, *TEXT_COLUMNS).alias("text_digest"),
        *metric_cols,
    )


def sightings(
    reviews: DataFrame, resolved_ids: DataFrame, *extra_keys: str
) -> DataFrame:
    """Inner join parsed reviews to `resolved_ids`, replacing `imdb_id` with `movie_id` and the other lookup columns."""
    join_keys = ["imdb_id", *extra_keys]
    film_cols = [name for name in resolved_ids.columns if name not in join_keys]
    idx = reviews.columns.index("imdb_id")
    return join_lookup(reviews, resolved_ids, join_keys).select(
        *reviews.columns[:idx], *film_cols, *reviews.columns[idx + 1 :]
    )


def deduplicate_reviews(observations: DataFrame) -> DataFrame:
    """Deduplicate review observations. Those with different vote counts remain separate rows."""
    return observations.drop("ingest_seq", "pos").distinct()


def deduplicate_with_digest(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate like `deduplicate_reviews` and add the `digest` used to match stored reviews.

    The result is partitioned by digest, so comparing it with stored digests does not reshuffle the text.
    """
    columns = [
        name
        for name in observations.columns
        if name not in ("ingest_seq", "pos", *extra_keys)
    ]
    keyed = observations.select(
        *columns,
        *extra_keys,
        digest(observations, *schemas.REVIEW.columns).alias("digest"),
    )
    if not extra_keys:
        return keyed.dropDuplicates(["digest"])
    # Shuffle each review once, along with the small set of batches that contain it.
    row = F.first(F.struct(*columns)).alias("row")
    batches = F.collect_set(F.struct(*extra_keys)).alias("offers")
    return (
        keyed.groupBy("digest")
        .agg(row, batches)
        .select("row.*", "digest", F.inline("offers"))
    )


def get_latest_versions(observations: DataFrame) -> DataFrame:
    """Return each review's latest observation, regardless of vote changes, and its observation count `n_sightings`.

    The review key consists of all columns not in `OBSERVATION_COLUMNS`.
    """
    keys = [name for name in observations.columns if name not in OBSERVATION_COLUMNS]
    latest = F.max(
        F.struct(
            "ingest_seq", (-F.col("pos")).alias("nearest_top"), *OBSERVATION_COLUMNS[1:]
        )
    ).alias("newest")
    # The leading hash lets Spark's sort distinguish most rows without comparing their text.
    grouped = observations.groupBy(F.xxhash64(*keys), *keys).agg(
        latest, F.count("*").alias("n_sightings")
    )
    return grouped.select(
        *(
            f"newest.{name}" if name in OBSERVATION_COLUMNS else name
            for name in observations.columns
        ),
        "n_sightings",
    )


def rank_reviews_by_recency(documents: DataFrame) -> DataFrame:
    """Assign each entry a 1-based `review_no` within its film, by date descending and then ingestion order."""
    reviews = entries(documents, "imdb_id", "ingest_seq").select(
        "imdb_id",
        "ingest_seq",
        "pos",
        iso_date(F.col("review_date")).alias("date"),
        "author",
    )
    numbered = number_rows(
        reviews,
        ["imdb_id"],
        [F.desc_nulls_last("date"), "ingest_seq", "pos"],
        "review_no",
    )
    return numbered.select(
        "imdb_id", "review_no", "ingest_seq", "pos", "date", "author"
    )


def merge_documents(documents: DataFrame) -> DataFrame:
    """Merge each film's documents in ingestion order, returning one row per entry with a 0-based `pos`.

    The first document is kept as is, including duplicates. Later documents add only new entries.
    """
    all_entries = entries(documents, "imdb_id", "ingest_seq")
    first_seqs = documents.groupBy("imdb_id").agg(F.min("ingest_seq").alias("opener"))
    digests = all_entries.select(
        "imdb_id",
        "ingest_seq",
        "pos",
        digest(all_entries, *REVIEW_FIELDS).alias("digest"),
    )
    with_first_seq = join_lookup(digests, first_seqs, ["imdb_id"])
    distinct_entries = with_first_seq.groupBy("digest", "imdb_id").agg(
        F.min(F.struct("ingest_seq", "pos")).alias("first"),
        # The list is bounded because it only collects positions from the first document.
        F.collect_list(
            F.when(F.col("ingest_seq") == F.col("opener"), F.col("pos"))
        ).alias("in_opener"),
    )
    positions = F.explode(F.array_union("in_opener", F.array("first.pos"))).alias("pos")
    retained_keys = distinct_entries.select("imdb_id", "first.ingest_seq", positions)
    numbered = number_rows(retained_keys, ["imdb_id"], ["ingest_seq", "pos"], "number")
    merged = all_entries.join(numbered.drop("imdb_id"), ["ingest_seq", "pos"])
    return merged.select(
        "imdb_id", (F.col("number") - 1).alias("pos"), "ingest_seq", *REVIEW_FIELDS
    )


def combine_feeds(staged: DataFrame, scraped: DataFrame) -> DataFrame:
    """Union and deduplicate the reviews of two document feeds, adding `in_staged` and `in_scraped` flags."""
    combined = union_all(
        entries(documents, "imdb_id").withColumn("is_staged", F.lit(is_staged))
        for documents, is_staged in ((staged, True), (scraped, False))
    ).withColumn("review_date", iso_date(F.col("review_date")))
    return combined.groupBy("imdb_id", *REVIEW_FIELDS).agg(
        F.bool_or("is_staged").alias("in_staged"),
        F.bool_or(~F.col("is_staged")).alias("in_scraped"),
    )


def count_feed_contributions(combined: DataFrame) -> DataFrame:
    """Count each film's reviews by source: staged only, scraped only or both."""
    in_staged = F.col("in_staged")
    in_scraped = F.col("in_scraped")
    return combined.groupBy("imdb_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(~in_scraped).alias("n_staged_only"),
        F.count_if(~in_staged).alias("n_scraped_only"),
        F.count_if(in_staged & in_scraped).alias("n_both"),
    )
