"""Normalise the seven staged collections into the eight warehouse tables.

Each table is first built as a draft: its final rows, with movie and person dates still as strings
so that the load can distinguish invalid dates from missing ones. When `per` specifies grouping
columns, each group is normalised independently and the draft retains those columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.numbers import nan_to_null
from cinelake.functions.text import blank_to_null, gender_name, poster_url
from cinelake.operators import reviews
from cinelake.operators.constraints import typed_columns
from cinelake.operators.relational import (
    first_per_key,
    last_per_key,
    join_lookup,
    union_all,
)
from cinelake.sources.workspace import materialize


def _deduplicate_documents(
    documents: DataFrame, per: Sequence[str], *tiebreakers: str
) -> DataFrame:
    return first_per_key(
        documents.filter(F.col("id").isNotNull()),
        ["id", *per],
        "ingest_seq",
        *tiebreakers,
    )


def draft_genre(documents: DataFrame, *per: str) -> DataFrame:
    """Deduplicate genres by id, keeping the first listed name."""
    return _deduplicate_documents(documents, per, "list_pos").select(
        F.col("id").alias("genre_id"), "name", *per
    )


def _clean_movies(documents: DataFrame, *per: str) -> DataFrame:
    """Convert movie documents to draft rows, replacing blanks and NaN with null and poster paths with full URLs."""
    text_columns = ("title", "homepage", "overview", "status", "tagline")
    cleaned = {
        "movie_id": F.col("id"),
        "poster_path": poster_url(F.col("poster_path")),
        **{name: blank_to_null(F.col(name)) for name in text_columns},
        **{name: nan_to_null(F.col(name)) for name in ("popularity", "vote_average")},
        **{name: F.col(name).cast("double") for name in ("revenue", "vote_count")},
    }
    return documents.withColumns(cleaned).select(*schemas.MOVIE.columns, *per)


def draft_movie(documents: DataFrame, *per: str) -> DataFrame:
    """Build one row per movie from its first document. Nulls are never filled from later documents."""
    return _clean_movies(_deduplicate_documents(documents, per), *per)


def get_latest_movies(documents: DataFrame) -> DataFrame:
    """Build the typed movie table from each movie's latest document, by run date and then ingestion order."""
    latest = last_per_key(
        documents.filter(F.col("id").isNotNull()), ["id"], "run_date", "ingest_seq"
    )
    return _clean_movies(latest).select(*typed_columns(schemas.MOVIE))


def draft_movie_genre(documents: DataFrame, *per: str) -> DataFrame:
    """Return distinct movie-genre pairs across all versions of each movie."""
    pairs = documents.select(
        F.col("id").alias("movie_id"), F.explode("genres").alias("genre"), *per
    )
    return (
        pairs.filter("genre IS NOT NULL")
        .select("movie_id", F.col("genre.id").alias("genre_id"), *per)
        .distinct()
    )


def draft_person(documents: DataFrame, *per: str, key: str) -> DataFrame:
    """Build one row per person from their first document, mapping the gender code to its name."""
    gender = gender_name(F.col("gender")).alias("gender")
    return _deduplicate_documents(documents, per).select(
        F.col("id").alias(key),
        "name",
        gender,
        "birthday",
        "deathday",
        "popularity",
        "place_of_birth",
        *per,
    )


def draft_movie_cast(credits: DataFrame, *per: str) -> DataFrame:
    """Return distinct cast credits. An actor with two roles in a movie has two rows."""
    return credits.select(
        F.col("id").alias("actor_id"),
        blank_to_null(F.col("character_name")).alias("character"),
        F.col("cast_order").alias("order_num"),
        F.col("movie_tmdb_id").alias("movie_id"),
        *per,
    ).distinct()


def draft_movie_direction(credits: DataFrame, *per: str) -> DataFrame:
    """Return distinct director credits."""
    return credits.select(
        F.col("id").alias("director_id"),
        blank_to_null(F.col("known_for_department")).alias("known_for_department"),
        F.col("movie_tmdb_id").alias("movie_id"),
        *per,
    ).distinct()


DRAFT_BUILDERS = {
    "genre": draft_genre,
    "movie": draft_movie,
    "movie_genre": draft_movie_genre,
    "actor": partial(draft_person, key="actor_id"),
    "director": partial(draft_person, key="director_id"),
    "movie_cast": draft_movie_cast,
    "movie_direction": draft_movie_direction,
}


class StagedBatch:
    """A batch of staged documents normalised together into warehouse tables.

    `collection` reads a collection by name. Reviews are matched to movies first through the movie documents
    in `details` (by default the batch's own), then through `id_map` for movies without details in this batch.
    `reviewed` holds the distinct review document keys, which avoids a scan to get them; extra keys are harmless.
    """

    per: tuple[str, ...] = ()
    brings_parents = True

    def __init__(
        self,
        collection: Callable[[str], DataFrame],
        id_map: DataFrame,
        details: DataFrame | None = None,
        reviewed: DataFrame | None = None,
    ):
        self.collection = cache(collection)
        self.id_map = id_map
        self.details = self.collection("movie_details") if details is None else details
        self.reviewed = reviewed

    def _review_keys(self) -> DataFrame:
        if self.reviewed is None:
            return (
                self.collection("movie_reviews").select("imdb_id", *self.per).distinct()
            )
        return self.reviewed.select("imdb_id", *self.per)

    def _serving_id_map(self) -> DataFrame:
        return self.id_map

    @cached_property
    def film_ids(self) -> DataFrame:
        """The mapping from `imdb_id` to `movie_id`."""
        ids = reviews.film_ids(self.details, self._serving_id_map(), *self.per)
        return ids.select("imdb_id", *self.per, "movie_id")

    def _typed_reviews(self) -> DataFrame:
        return reviews.parse_review_entries(self.collection("movie_reviews"), *self.per)

    def sightings(self) -> DataFrame:
        """Return typed rows for all staged reviews that match a known movie, including duplicates."""
        return reviews.sightings(self._typed_reviews(), self.film_ids, *self.per)

    def light_sightings(self, **text_metrics: Column) -> DataFrame:
        """Like `sightings`, but replace the text with a digest and `text_metrics` to avoid shuffling it."""
        return reviews.sightings(
            reviews.replace_text_with_digest(self._typed_reviews(), **text_metrics),
            self.film_ids,
            *self.per,
        )

    def reviewed_films(self) -> DataFrame:
        """Return the `movie_id` of every movie with a review document in this batch."""
        reviewed = self._review_keys().select("imdb_id").distinct()
        return self.film_ids.join(reviewed, "imdb_id").select("movie_id").distinct()

    def mentioned_ids(self) -> DataFrame:
        """Return every movie, person and genre id in the drafts of all tables except `review`."""
        id_exprs = {
            name: "array(id)" for name in schemas.COLLECTIONS if name != "movie_reviews"
        }
        id_exprs |= dict.fromkeys(
            ["movie_actor_credits", "movie_director_credits"],
            "array(id, movie_tmdb_id)",
        )
        id_exprs["movie_details"] = "array_append(coalesce(genres.id, array()), id)"
        return union_all(
            self.collection(name).selectExpr(f"explode({ids})")
            for name, ids in id_exprs.items()
        ).distinct()

    def unresolved(
        self,
        keep: Callable[[DataFrame], DataFrame] = materialize,
        film_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Return review documents with no matching movie. Pass this batch's `film_ids` if already materialised."""
        documents = self.collection("movie_reviews")
        ids = self.film_ids if film_ids is None else film_ids
        return reviews.unresolved(
            documents, ids, *self.per, keep=keep, reviewed=self._review_keys()
        )

    def draft(self, name: str) -> DataFrame:
        """Build the draft of any table except `review`."""
        return DRAFT_BUILDERS[name](
            self.collection(schemas.TABLES[name].collection), *self.per
        )

    def review_draft(self, film_ids: DataFrame) -> DataFrame:
        """Return deduplicated reviews with their digest and any columns `film_ids` adds to this batch's mapping."""
        return reviews.deduplicate_with_digest(
            reviews.sightings(self._typed_reviews(), film_ids, *self.per), *self.per
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table cast to its declared types, before invalid rows are rejected."""
        if name == "review":
            return reviews.deduplicate_reviews(self.sightings())
        return self.draft(name).select(*typed_columns(schemas.TABLES[name]), *self.per)

    def facts(self, name: str) -> DataFrame:
        """Like `table`, but omit the review text to avoid shuffling it."""
        return (
            reviews.deduplicate_reviews(self.light_sightings())
            if name == "review"
            else self.table(name)
        )


class StagedRuns(StagedBatch):
    """Staged documents normalised independently per run. All rows retain their `run_date`.

    An `id_map` entry applies to runs on or after its `valid_from`, or to all runs if that is null.
    """

    per = ("run_date",)

    def _serving_id_map(self) -> DataFrame:
        entries = join_lookup(
            self.id_map.drop("run_date"), self._review_keys(), ["imdb_id"]
        )
        return entries.filter("valid_from IS NULL OR valid_from <= run_date")
