"""Streaming ingestion of staged documents into stored tables.

Rows are deduplicated against the stored tables rather than streaming state, so a restart needs
only the tables themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators import normalize, reviews
from cinelake.operators.constraints import typed_columns
from cinelake.operators.relational import KeyFilter, join_lookup
from cinelake.plans.drain import read_staged_batch
from cinelake.schemas import (
    BINARY,
    LONG,
    MOVIE,
    MOVIE_CAST,
    MOVIE_GENRE,
    REVIEW,
    record,
)
from cinelake.sources.inputs import InputFolder
from cinelake.sources.store import Change
from cinelake.sources.workspace import ScratchSpace
from cinelake.streaming.job import StreamJob


class ReviewDrain(StreamJob):
    """Appends reviews that are not yet stored and quarantines documents for unknown films.

    `film_ids` maps each `imdb_id` to its `movie_id`. By default it is built from the details and the
    id map present in the input folder when the job is created.
    """

    name = "review_drain"
    tables = {
        "review": record(REVIEW.schema, digest=BINARY),
        "unresolved_reviews": reviews.UNRESOLVED_SCHEMA,
    }

    def __init__(
        self, inbox: InputFolder, root: str, film_ids: DataFrame | None = None
    ):
        super().__init__(inbox, root)
        self.film_ids = (
            read_staged_batch(inbox).film_ids
            if film_ids is None
            else film_ids.select("imdb_id", "movie_id")
        )

    def arrivals(self) -> DataFrame:
        return self.inbox.stream("movie_reviews")

    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Change]:
        lookup = self.film_ids.withColumn("is_known", F.lit(True))
        with ScratchSpace(self.inbox.spark) as scratch:
            films = scratch.materialize(
                join_lookup(
                    batch_df.select("imdb_id").distinct(), lookup, ["imdb_id"], "left"
                )
            )
            film_ids = films.filter("is_known").drop("is_known")
            incoming = reviews.deduplicate_with_digest(
                reviews.sightings(reviews.parse_review_entries(batch_df), film_ids)
            )
            existing = self.store.read("review")
            if self.store.folders("review"):
                # Duplicates always belong to the same film, and the batch's film ids are known without reading text.
                existing = KeyFilter(film_ids.select("movie_id"))(existing, "movie_id")
            return self.store.append_all(
                review=incoming.join(existing, "digest", "left_anti"),
                unresolved_reviews=reviews.unresolved(
                    batch_df, film_ids, keep=scratch.materialize, reviewed=films
                ),
            )

    def read(self) -> DataFrame:
        return self.store.read("review").drop("digest")


class MovieLoad(StreamJob):
    """Inserts each film from its first document and never updates it; any document can add genres.

    Deliveries must arrive in `ingest_seq` order. Rows within a delivery may be unordered, so a
    delivery is never split across micro-batches.
    """

    name = "movie_load"
    tables = {"movie": MOVIE.schema, "movie_genre": MOVIE_GENRE.schema}

    def arrivals(self) -> DataFrame:
        return self.inbox.stream("movie_details", in_portions=False).filter(
            F.col("id").isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Change]:
        films = normalize.draft_movie(batch_df).select(*typed_columns(MOVIE))
        genre_links = normalize.draft_movie_genre(batch_df)
        with ScratchSpace(self.inbox.spark) as scratch:
            film_filter = KeyFilter(
                scratch.materialize(batch_df.select("id").distinct())
            )
            existing_films, existing_links = (
                film_filter(self.store.read(name), "movie_id") for name in self.tables
            )
            return self.store.append_all(
                movie=films.join(existing_films, "movie_id", "left_anti"),
                movie_genre=join_lookup(
                    genre_links, existing_links, MOVIE_GENRE.columns, "left_anti"
                ),
            )

    def read(self) -> DataFrame:
        """Return the stored films with their genre counts."""
        genre_counts = (
            self.store.read("movie_genre")
            .groupBy("movie_id")
            .agg(F.count("*").alias("n_genres"))
        )
        return (
            self.store.read("movie")
            .join(genre_counts, "movie_id", "left")
            .fillna(0, ["n_genres"])
        )


class CastLoad(StreamJob):
    """Buffers each cast entry, with no timeout, and loads it once its actor's document has arrived."""

    name = "cast_load"
    tables = {
        "movie_cast": MOVIE_CAST.schema,
        "waiting_cast": MOVIE_CAST.schema,
        "known_actors": record(actor_id=LONG),
    }

    def arrivals(self) -> DataFrame:
        credits = self.inbox.stream("movie_actor_credits").withColumn(
            "is_credit", F.lit(True)
        )
        actors = (
            self.inbox.stream("actor_details")
            .select("id", F.lit(False).alias("is_credit"))
            .dropna()
        )
        return credits.unionByName(actors, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Change]:
        pending_ids = self.store.read("waiting_cast").select("actor_id")
        with ScratchSpace(self.inbox.spark) as scratch:
            return self._release(
                batch_df,
                KeyFilter(
                    scratch.materialize(
                        pending_ids.union(batch_df.select("id")).distinct()
                    )
                ),
            )

    def _release(self, batch_df: DataFrame, actor_filter: KeyFilter) -> list[Change]:
        store = self.store
        incoming_actors = (
            batch_df.filter(~F.col("is_credit"))
            .select(F.col("id").alias("actor_id"))
            .distinct()
        )
        known_actors = actor_filter(store.read("known_actors"), "actor_id")
        actors_change = store.append(
            "known_actors", incoming_actors.join(known_actors, "actor_id", "left_anti")
        )
        known_actors = known_actors.union(
            store.read("known_actors", actors_change.added)
        )

        incoming_cast = normalize.draft_movie_cast(batch_df.filter("is_credit"))
        new_cast = join_lookup(
            incoming_cast,
            actor_filter(self.read().drop("state"), "actor_id"),
            MOVIE_CAST.columns,
            "left_anti",
        )
        pending_cast = new_cast.unionByName(store.read("waiting_cast"))
        joined = join_lookup(
            pending_cast,
            known_actors.withColumn("is_known", F.lit(True)),
            ["actor_id"],
            "left",
        )
        state = F.when(
            F.col("is_known") | F.col("actor_id").isNull(), "released"
        ).otherwise("waiting")
        folders = store.write_split(
            "movie_cast",
            joined.select(*MOVIE_CAST.columns, state.alias("state")),
            by="state",
        )
        return [
            actors_change,
            Change("movie_cast", folders["released"]),
            Change(
                "waiting_cast",
                folders["waiting"],
                retired=store.folders("waiting_cast"),
            ),
        ]

    def read(self) -> DataFrame:
        """Return every distinct cast entry with its `state`: `released` or `waiting`."""
        released = self.store.read("movie_cast").withColumn("state", F.lit("released"))
        return released.unionByName(
            self.store.read("waiting_cast").withColumn("state", F.lit("waiting"))
        )
