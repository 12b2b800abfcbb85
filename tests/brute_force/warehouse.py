"""In-memory reference warehouse that stores tables as dictionaries and loads them row by row."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

TABLES = (
    "genre",
    "movie",
    "movie_genre",
    "actor",
    "director",
    "movie_cast",
    "movie_direction",
    "review",
)


def to_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def to_number(text):
    return float(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text or "") else None


def _is_invalid_date(text):
    return bool(text) and to_date(text) is None


def _exceeds_length(text, max_length):
    return len(text or "") > max_length


class ReferenceWarehouse:
    """In-memory warehouse. `tables[name]` maps each key (the full row for child tables) to (batch ID, document)."""

    def __init__(self):
        self.tables = {name: {} for name in TABLES}
        self.counts = Counter()

    def _offer(self, batch_id, table, candidates):
        seen_keys = set()
        for row_key, document, is_invalid, foreign_keys in candidates:
            if row_key is None or row_key in seen_keys:
                continue
            seen_keys.add(row_key)
            if row_key in self.tables[table]:
                metric = "n_skipped"
            elif is_invalid or any(
                key is not None and key not in self.tables[name]
                for name, key in foreign_keys.items()
            ):
                metric = "n_rejected"
            else:
                metric = "n_inserted"
                self.tables[table][row_key] = (batch_id, document)
            self.counts[batch_id, table, metric] += 1

    def load(self, batch_id, staged, id_map):
        """Load one batch of staged collections. Documents must be in arrival order."""
        movies = staged["movie_details"]
        movie_ids = id_map | {
            movie["imdb_id"]: movie["id"] for movie in movies if movie["id"] is not None
        }

        def iter_people(documents):
            for person in documents:
                is_invalid = (
                    _exceeds_length(person["name"], 100)
                    or _is_invalid_date(person["birthday"])
                    or _is_invalid_date(person["deathday"])
                )
                yield person["id"], person, is_invalid, {}

        def iter_credits(documents, role, text_field, max_length):
            for credit in documents:
                movie_id = credit["movie_tmdb_id"]
                row = (
                    movie_id,
                    credit["id"],
                    credit[text_field] or None,
                    credit["cast_order"] if role == "actor" else None,
                )
                yield row, None, _exceeds_length(credit[text_field], max_length), {
                    "movie": movie_id,
                    role: credit["id"],
                }

        def iter_movie_genres():
            for movie in movies:
                for genre in movie["genres"] or []:
                    if genre is not None:
                        yield (movie["id"], genre["id"]), None, False, {
                            "movie": movie["id"],
                            "genre": genre["id"],
                        }

        def iter_reviews():
            for document in staged["movie_reviews"]:
                movie_id = movie_ids.get(document["imdb_id"])
                for review in (
                    filter(None, document["reviews"] or [])
                    if movie_id is not None
                    else []
                ):
                    row = {
                        "movie_id": movie_id,
                        **{
                            name: review[name]
                            for name in ("review_summary", "review_text", "author")
                        },
                        "rating": to_number(review["rating"]),
                        "date": to_date(str(review["review_date"])),
                        **{
                            name: to_number(str(review[name]))
                            for name in ("helpful", "not_helpful")
                        },
                    }
                    yield tuple(row.values()), row, _exceeds_length(
                        review["author"], 100
                    ), {"movie": movie_id}

        candidates = {
            "genre": (
                (genre["id"], genre, _exceeds_length(genre["name"], 20), {})
                for genre in staged["movie_genres"]
            ),
            "movie": (
                (
                    movie["id"],
                    movie,
                    _exceeds_length(movie["status"], 50)
                    or _is_invalid_date(movie["release_date"]),
                    {},
                )
                for movie in movies
            ),
            "movie_genre": iter_movie_genres(),
            "actor": iter_people(staged["actor_details"]),
            "director": iter_people(staged["director_details"]),
            "movie_cast": iter_credits(
                staged["movie_actor_credits"], "actor", "character_name", 255
            ),
            "movie_direction": iter_credits(
                staged["movie_director_credits"], "director", "known_for_department", 20
            ),
            "review": iter_reviews(),
        }
        for table in TABLES:
            self._offer(batch_id, table, candidates[table])

    def rows_per_film(self, table):
        return Counter(row[0] for row in self.tables[table])
