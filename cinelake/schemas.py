"""Schemas for the raw captures, staged collections and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [column for schema in base_schemas for column in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Every input row records its ingestion order and the run that fetched it.
INGEST_METADATA = record(ingest_seq=LONG, run_date=DATE)

# Documents exploded from the same list share their capture's `ingest_seq`; `list_pos` orders them.
LIST_INGEST_METADATA = record(INGEST_METADATA, list_pos=INT)

GENRE_DOCUMENT = record(id=LONG, name=TEXT)

MOVIE_DOCUMENT = record(
    id=LONG,
    imdb_id=TEXT,
    title=TEXT,
    budget=LONG,
    homepage=TEXT,
    overview=TEXT,
    popularity=DOUBLE,
    poster_path=TEXT,
    release_date=TEXT,
    revenue=LONG,
    runtime=INT,
    status=TEXT,
    tagline=TEXT,
    vote_average=DOUBLE,
    vote_count=LONG,
    genres=ArrayType(GENRE_DOCUMENT),
)

PERSON_DOCUMENT = record(
    id=LONG,
    name=TEXT,
    gender=INT,
    birthday=TEXT,
    deathday=TEXT,
    popularity=DOUBLE,
    place_of_birth=TEXT,
)

REVIEW_ENTRY = record(
    review_summary=TEXT,
    review_text=TEXT,
    rating=TEXT,
    author=TEXT,
    review_date=TEXT,
    helpful=LONG,
    not_helpful=LONG,
)
REVIEW_FIELDS = tuple(REVIEW_ENTRY.names)

# Default values for review fields whose HTML element is missing from the page.
PLACEHOLDERS = {
    "review_summary": "No summary",
    "review_text": "No content",
    "rating": "No rating",
    "author": "Unknown Author",
}

CAPTURES = {
    "listing_pages": record(
        INGEST_METADATA, release_from=DATE, release_to=DATE, total_text=TEXT, html=TEXT
    ),
    "review_pages": record(INGEST_METADATA, imdb_id=TEXT, html=TEXT),
    "api_responses": record(
        INGEST_METADATA, endpoint=TEXT, request_key=TEXT, http_status=INT, body=TEXT
    ),
}

COLLECTIONS = {
    "movie_genres": record(LIST_INGEST_METADATA, GENRE_DOCUMENT),
    "movie_details": record(INGEST_METADATA, MOVIE_DOCUMENT),
    "movie_reviews": record(
        INGEST_METADATA, imdb_id=TEXT, reviews=ArrayType(REVIEW_ENTRY)
    ),
    "movie_actor_credits": record(
        LIST_INGEST_METADATA,
        id=LONG,
        character_name=TEXT,
        cast_order=INT,
        movie_tmdb_id=LONG,
    ),
    "movie_director_credits": record(
        LIST_INGEST_METADATA, id=LONG, known_for_department=TEXT, movie_tmdb_id=LONG
    ),
    "actor_details": record(LIST_INGEST_METADATA, PERSON_DOCUMENT),
    "director_details": record(LIST_INGEST_METADATA, PERSON_DOCUMENT),
}

STATE = {
    "top_popular_movies": record(
        INGEST_METADATA, imdb_id=TEXT, total_reviews=LONG, last_date_review=DATE
    ),
    "top_popular_movies_details": record(INGEST_METADATA, imdb_id=TEXT, id=LONG),
}

OPINION_LABEL = record(aspect=TEXT, opinion=TEXT, polarity=TEXT)
ANNOTATIONS = {
    "labelled_sentences": record(
        INGEST_METADATA, sentence=TEXT, labels=ArrayType(OPINION_LABEL)
    )
}

INPUTS = CAPTURES | COLLECTIONS | STATE | ANNOTATIONS


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition: its schema, constraints and source collection."""

    name: str
    collection: str
    schema: StructType
    primary_key: str | None = None
    foreign_keys: dict[str, str] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _person_table(role: str) -> Table:
    schema = record(
        **{f"{role}_id": LONG},
        name=TEXT,
        gender=TEXT,
        birthday=DATE,
        deathday=DATE,
        popularity=DOUBLE,
        place_of_birth=TEXT,
    )
    return Table(
        role,
        f"{role}_details",
        schema,
        primary_key=f"{role}_id",
        max_lengths={"name": 100},
    )


GENRE = Table(
    "genre",
    "movie_genres",
    record(genre_id=LONG, name=TEXT),
    primary_key="genre_id",
    max_lengths={"name": 20},
)
MOVIE = Table(
    "movie",
    "movie_details",
    record(
        movie_id=LONG,
        title=TEXT,
        budget=LONG,
        homepage=TEXT,
        overview=TEXT,
        popularity=DOUBLE,
        poster_path=TEXT,
        release_date=DATE,
        revenue=DOUBLE,
        runtime=INT,
        status=TEXT,
        tagline=TEXT,
        vote_average=DOUBLE,
        vote_count=DOUBLE,
    ),
    primary_key="movie_id",
    max_lengths={"status": 50},
)
MOVIE_GENRE = Table(
    "movie_genre",
    "movie_details",
    record(movie_id=LONG, genre_id=LONG),
    foreign_keys={"movie_id": "movie", "genre_id": "genre"},
)
ACTOR = _person_table("actor")
DIRECTOR = _person_table("director")
MOVIE_CAST = Table(
    "movie_cast",
    "movie_actor_credits",
    record(actor_id=LONG, character=TEXT, order_num=INT, movie_id=LONG),
    foreign_keys={"movie_id": "movie", "actor_id": "actor"},
    max_lengths={"character": 255},
)
MOVIE_DIRECTION = Table(
    "movie_direction",
    "movie_director_credits",
    record(director_id=LONG, known_for_department=TEXT, movie_id=LONG),
    foreign_keys={"movie_id": "movie", "director_id": "director"},
    max_lengths={"known_for_department": 20},
)
REVIEW = Table(
    "review",
    "movie_reviews",
    record(
        movie_id=LONG,
        review_summary=TEXT,
        review_text=TEXT,
        rating=DOUBLE,
        author=TEXT,
        date=DATE,
        helpful=DOUBLE,
        not_helpful=DOUBLE,
    ),
    foreign_keys={"movie_id": "movie"},
    max_lengths={"author": 100},
)

# In load order. A foreign key column has the same name as its parent's primary key.
TABLES = {
    table.name: table
    for table in (
        GENRE,
        MOVIE,
        MOVIE_GENRE,
        ACTOR,
        DIRECTOR,
        MOVIE_CAST,
        MOVIE_DIRECTION,
        REVIEW,
    )
}
PARENT_TABLES = tuple(table for table in TABLES.values() if table.primary_key)
CHILD_TABLES = tuple(table for table in TABLES.values() if table.foreign_keys)
