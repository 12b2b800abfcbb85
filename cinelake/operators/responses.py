"""Extract request outcomes and typed documents from captured metadata API responses.

A request is identified by run, endpoint and key, and may have several responses. The first successful
one is used, where success means status 200 and a well-formed JSON object as the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinelake import schemas
from cinelake.functions.payloads import STATUS_OK, failure_kind, is_json_object
from cinelake.operators.relational import first_per_key, join_lookup
from cinelake.schemas import INT, LONG, TEXT, record

# The fields that are read from each endpoint's body.
BODY_SCHEMAS = {
    "genres": record(genres=ArrayType(schemas.GENRE_DOCUMENT)),
    "find": record(movie_results=ArrayType(record(id=LONG))),
    "movie": schemas.MOVIE_DOCUMENT,
    "credits": record(
        cast=ArrayType(
            record(id=LONG, character=TEXT, order=INT, known_for_department=TEXT)
        ),
        crew=ArrayType(record(id=LONG, job=TEXT, known_for_department=TEXT)),
    ),
    "person": schemas.PERSON_DOCUMENT,
}

DIRECTOR_JOB = "Director"
ACTING_DEPARTMENT = "Acting"


def _is_successful_response(responses: DataFrame) -> Column:
    if "body" not in responses.columns:
        return F.col("is_answer")
    return (F.col("http_status") == STATUS_OK) & is_json_object(F.col("body"))


def _document(responses: DataFrame, endpoint: str) -> Column:
    return (
        F.from_json("body", BODY_SCHEMAS[endpoint])
        if "body" in responses.columns
        else F.col(endpoint)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with an `is_answer` success flag and one typed column per endpoint.

    This module accepts both raw and parsed responses, so a job that stores the result parses each body once.
    """
    documents = {
        name: F.when(F.col("endpoint") == name, _document(responses, name))
        for name in BODY_SCHEMAS
    }
    return responses.withColumns(
        {"is_answer": _is_successful_response(responses), **documents}
    ).drop("body")


def get_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return each request's outcome: `ok` if any response succeeded, else the failure kind of its last status."""
    keys = ("run_date", "endpoint", "request_key")
    flagged = responses.select(
        *keys,
        "ingest_seq",
        "http_status",
        _is_successful_response(responses).alias("is_answer"),
    )
    requests = flagged.groupBy(*keys).agg(
        F.min(F.when(F.col("is_answer"), F.col("ingest_seq"))).alias("answer_seq"),
        F.count_distinct("ingest_seq").alias("n_responses"),
        F.max_by("http_status", "ingest_seq").alias("last_status"),
    )
    outcome = F.when(F.col("answer_seq").isNotNull(), "ok").otherwise(
        failure_kind(F.col("last_status"))
    )
    return requests.select(
        *keys, outcome.alias("outcome"), "answer_seq", "n_responses", "last_status"
    )


def get_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the `ingest_seq` and uncleaned fields of the first successful response per request to `endpoint`.

    Bodies are parsed before the shuffle, so only the fields that the caller uses are shuffled.
    """
    key = F.col("request_key")
    matches_endpoint = (F.col("endpoint") == endpoint) & (
        key.isNull() if endpoint == "genres" else key.isNotNull()
    )
    parsed = responses.filter(
        matches_endpoint & _is_successful_response(responses)
    ).withColumn("body", _document(responses, endpoint))
    documents = parsed.select("run_date", "request_key", "ingest_seq", "body.*")
    return first_per_key(documents, ["run_date", "request_key"], "ingest_seq")


def join_responses(
    rows: DataFrame, id_column: str, documents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the response document from the same run for the id in `id_column`."""
    keyed = rows.withColumn("request_key", F.col(id_column).cast("string"))
    return join_lookup(keyed, documents, ["run_date", "request_key"], how).drop(
        "request_key"
    )


def extract_genre_entries(responses: DataFrame) -> DataFrame:
    """Explode each run's genre list into one row per entry."""
    entries = F.posexplode("genres").alias("list_pos", "genre")
    exploded = get_successful_responses(responses, "genres").select(
        "ingest_seq", "run_date", entries
    )
    return exploded.select("ingest_seq", "run_date", "list_pos", "genre.*")


def build_crosswalk(responses: DataFrame) -> DataFrame:
    """Map each run's `imdb_id` values to the first matching `tmdb_id`, or null if there is none or it is 0."""
    return get_successful_responses(responses, "find").select(
        "run_date",
        F.col("request_key").alias("imdb_id"),
        F.nullif(F.get("movie_results", 0)["id"], F.lit(0)).alias("tmdb_id"),
        F.coalesce(F.array_size("movie_results"), F.lit(0)).alias("n_results"),
    )


def extract_credit_entries(responses: DataFrame) -> DataFrame:
    """Return one row per cast entry and director, with `pos` as its index in the unfiltered cast or crew list."""

    def build_entry(
        kind: Column, person: Column, pos: Column, character: Column, order: Column
    ) -> Column:
        return F.struct(
            kind.alias("kind"),
            pos.alias("pos"),
            person["id"].alias("person_id"),
            character.cast("string").alias("character"),
            order.cast("int").alias("order_num"),
            person["known_for_department"].alias("known_for_department"),
        )

    def build_cast_entry(person: Column, pos: Column) -> Column:
        return build_entry(
            F.when(person.isNotNull(), "cast"),
            person,
            pos,
            person["character"],
            person["order"],
        )

    def build_crew_entry(person: Column, pos: Column) -> Column:
        return build_entry(
            F.when(person["job"] == DIRECTOR_JOB, "director"),
            person,
            pos,
            F.lit(None),
            F.lit(None),
        )

    key = F.col("request_key")
    movie_id = F.when(key.rlike(r"\A[1-9]\d*\z"), key.try_cast("bigint"))
    credit_lists = F.array_compact(
        F.array(
            F.transform("cast", build_cast_entry), F.transform("crew", build_crew_entry)
        )
    )
    entries = get_successful_responses(
        responses.filter(movie_id.isNotNull()), "credits"
    ).select(
        "ingest_seq",
        "run_date",
        movie_id.alias("movie_tmdb_id"),
        F.inline(F.flatten(credit_lists)),
    )
    return entries.filter(F.col("kind").isNotNull())


def get_actors(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Return cast members known for acting, with their earliest person document and their film count."""
    acting_credits = credits.filter(
        (F.col("kind") == "cast") & (F.col("known_for_department") == ACTING_DEPARTMENT)
    )
    enriched = join_responses(
        acting_credits.select("run_date", "person_id", "movie_tmdb_id"),
        "person_id",
        people,
    )
    return enriched.groupBy("person_id").agg(
        F.min("run_date").alias("first_run"),
        *(
            F.min_by(name, "run_date").alias(name)
            for name in ("name", "gender", "birthday", "popularity")
        ),
        F.count_distinct("movie_tmdb_id").alias("n_movies"),
    )
