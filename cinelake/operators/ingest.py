"""Join listed titles to the details, reviews, credits and people fetched in the same run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import responses as api
from cinelake.operators.relational import join_lookup
from cinelake.operators.review_pages import filter_pages_with_reviews

INGESTED = "ingested"
FAILURE_OUTCOMES = ("lookup_failed", "unmatched", "details_failed")


def title_outcomes(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per run and listed title, with its TMDB id and ingestion outcome.

    `outcome` is `ingested`, one of `FAILURE_OUTCOMES`, or `without_id` for the single row that
    aggregates all of a run's entries with no IMDb id.
    """
    listed_titles = (
        entries.filter("within_total")
        .groupBy("run_date", "imdb_id")
        .agg(
            F.min_by("title", F.struct("ingest_seq", "pos")).alias("listed_title"),
            F.count("*").alias("n_entries"),
        )
    )
    resolved = listed_titles.join(
        api.build_crosswalk(responses), ["run_date", "imdb_id"], "left"
    )
    details = api.get_successful_responses(responses, "movie").select(
        "run_date", "request_key", "ingest_seq", "title", "popularity"
    )
    outcome = (
        F.when(F.col("imdb_id").isNull(), "without_id")
        .when(F.col("n_results").isNull(), "lookup_failed")
        .when(F.col("tmdb_id").isNull(), "unmatched")
        .when(F.col("ingest_seq").isNull(), "details_failed")
        .otherwise(INGESTED)
    )
    return api.join_responses(resolved, "tmdb_id", details, "left").select(
        "run_date",
        "imdb_id",
        "tmdb_id",
        "listed_title",
        "title",
        "popularity",
        "n_entries",
        outcome.alias("outcome"),
    )


def filter_ingested(titles: DataFrame) -> DataFrame:
    """Return titles whose id was resolved and whose details were fetched."""
    return titles.filter(F.col("outcome") == INGESTED).drop("outcome", "n_entries")


def _with_review_count(titles: DataFrame, cursors: DataFrame) -> DataFrame:
    counts = filter_pages_with_reviews(cursors).select(
        "run_date", "imdb_id", "n_reviews"
    )
    return titles.join(counts, ["run_date", "imdb_id"], "left")


def enrich_titles(
    titles: DataFrame, cursors: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return ingested titles with review, cast and director counts, defaulting to 0 if none were fetched."""
    credit_counts = credits.groupBy(
        "run_date", F.col("movie_tmdb_id").alias("tmdb_id")
    ).agg(
        F.count_if(F.col("kind") == "cast").alias("n_cast"),
        F.count_if(F.col("kind") == "director").alias("n_directors"),
    )
    movies = join_lookup(
        _with_review_count(filter_ingested(titles), cursors),
        credit_counts,
        ["run_date", "tmdb_id"],
        "left",
    )
    return movies.fillna(0, ["n_reviews", "n_cast", "n_directors"])


def ingestion_funnel(
    runs: DataFrame, titles: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Count listed entries, titles and the drop-off at each ingestion stage for each of `runs`."""

    def has_outcome(outcome: str) -> Column:
        return F.col("outcome") == outcome

    counts = (
        _with_review_count(titles, cursors)
        .groupBy("run_date")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum(F.when(has_outcome("without_id"), F.col("n_entries"))).alias(
                "n_without_id"
            ),
            F.count("imdb_id").alias("n_titles"),
            *(
                F.count_if(has_outcome(outcome)).alias(f"n_{outcome}")
                for outcome in (*FAILURE_OUTCOMES, INGESTED)
            ),
            F.count_if(has_outcome(INGESTED) & (F.col("n_reviews") > 0)).alias(
                "n_with_reviews"
            ),
        )
    )
    return runs.select("run_date").distinct().join(counts, "run_date", "left").fillna(0)


def review_documents(read: DataFrame) -> DataFrame:
    """Convert parsed review pages to staged documents, with dates as yyyy-MM-dd strings."""
    reviews_type = schemas.COLLECTIONS["movie_reviews"]["reviews"].dataType
    return filter_pages_with_reviews(read).select(
        F.col("page_seq").alias("ingest_seq"),
        "run_date",
        "imdb_id",
        F.col("reviews").cast(reviews_type).alias("reviews"),
    )


def film_credits(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the credit entries of ingested movies, once per run even if several titles map to one movie."""
    movie_keys = movies.select(
        "run_date", F.col("tmdb_id").alias("movie_tmdb_id")
    ).distinct()
    return join_lookup(
        api.extract_credit_entries(responses),
        movie_keys,
        ["run_date", "movie_tmdb_id"],
        "left_semi",
    )


def build_staged_collections(
    movies: DataFrame,
    parsed_pages: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    responses: DataFrame,
) -> dict[str, DataFrame]:
    """Build the seven raw staged collections from ingested `movies`, their `credits` and the fetched `people`."""
    movie_keys = movies.select("run_date", "tmdb_id").distinct()
    staged_credits = credits.withColumnsRenamed(
        {"pos": "list_pos", "character": "character_name", "order_num": "cast_order"}
    )
    cast, directors = (
        staged_credits.filter(F.col("kind") == kind) for kind in ("cast", "director")
    )

    def build_person_documents(role_credits: DataFrame) -> DataFrame:
        return api.join_responses(
            role_credits.select("run_date", "list_pos", "person_id"),
            "person_id",
            people,
        )

    documents = {
        "movie_genres": api.extract_genre_entries(responses),
        "movie_details": api.join_responses(
            movie_keys, "tmdb_id", api.get_successful_responses(responses, "movie")
        ),
        "movie_reviews": review_documents(
            parsed_pages.join(movies, ["run_date", "imdb_id"], "left_semi")
        ),
        "movie_actor_credits": cast.withColumnRenamed("person_id", "id"),
        "movie_director_credits": directors.withColumnRenamed("person_id", "id"),
        "actor_details": build_person_documents(cast),
        "director_details": build_person_documents(directors),
    }
    return {
        name: df.select(*schemas.COLLECTIONS[name].names)
        for name, df in documents.items()
    }
