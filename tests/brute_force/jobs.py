"""Pure-Python reference implementations of the HTML parsing and incremental load queries.

Each public method of `ReferenceJobs` produces the expected rows for the query with the same name.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from tests.brute_force.pages import parse_listing, parse_review_page, parse_int_token
from tests.brute_force.warehouse import TABLES, ReferenceWarehouse, to_date

COLLECTIONS = (
    "movie_genres",
    "movie_details",
    "movie_reviews",
    "movie_actor_credits",
    "movie_director_credits",
    "actor_details",
    "director_details",
)
EMPTY_PAGE = {"total_reviews": 0, "last_date_review": None, "reviews": []}
CURSOR_FIELDS = "total_reviews last_date_review"


def select_fields(row, names, **extra_fields):
    return {name: row[name] for name in names.split()} | extra_fields


def in_2024(page):
    return page["release_from"].year == page["release_to"].year == 2024


def is_trailing(page):
    return (page["release_from"], page["release_to"]) == (
        page["run_date"] - timedelta(days=6),
        page["run_date"],
    )


def new_reviews(cursor, page):
    delta = page["total_reviews"] - cursor["total_reviews"]
    return delta, (
        []
        if delta <= 0
        else page["reviews"][: delta if cursor["last_date_review"] else None]
    )


class ReferenceJobs:
    def __init__(self, data_dir):
        self._data_dir = data_dir
        self._listings = self._read("listing_pages")
        for page in self._listings:
            page["stated_total"] = total = parse_int_token(page["total_text"], -1)
            page["entries"] = [
                select_fields(
                    page,
                    "ingest_seq run_date stated_total",
                    pos=pos,
                    imdb_id=imdb_id,
                    title=title,
                    within_total=total is None or pos < total,
                )
                for pos, (imdb_id, title) in enumerate(parse_listing(page["html"]))
            ]
        self._weeks = sorted(
            {page["run_date"] for page in self._listings if is_trailing(page)}
        )

        self._all_pages = self._read("review_pages")
        for page in self._all_pages:
            page["total_reviews"], page["blocks"] = parse_review_page(page["html"])
            page["reviews"] = [review for _, review in page["blocks"]]
            dates = [
                review["review_date"]
                for review in page["reviews"]
                if review["review_date"]
            ]
            page["last_date_review"] = (
                dates[0] if dates and page["total_reviews"] else None
            )
        self._pages = dict(
            sorted(
                {
                    (page["run_date"], page["imdb_id"]): page
                    for page in self._all_pages
                }.items()
            )
        )
        self._current = {imdb_id: page for (_, imdb_id), page in self._pages.items()}
        self._stored = {row["imdb_id"]: row for row in self._read("top_popular_movies")}

        self._answers = {}
        for response in self._read("api_responses"):
            try:
                body = json.loads(
                    response["body"] or "",
                    object_hook=lambda fields: defaultdict(lambda: None, fields),
                )
            except ValueError:
                continue
            if response["http_status"] == 200 and isinstance(body, dict):
                request = (
                    response["run_date"],
                    response["endpoint"],
                    response["request_key"],
                )
                self._answers.setdefault(
                    request, body | {"ingest_seq": response["ingest_seq"]}
                )

    def _read(self, name):
        return sorted(
            pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist(),
            key=lambda row: row["ingest_seq"],
        )

    def _runs(self, keep=bool):
        return sorted({page["run_date"] for page in self._listings if keep(page)})

    def _entries(self, run_date=None, keep=bool):
        return [
            entry
            for page in self._listings
            if keep(page) and run_date in (None, page["run_date"])
            for entry in page["entries"]
        ]

    def _api_id(self, run_date, imdb_id):
        response = self._answers.get((run_date, "find", imdb_id)) if imdb_id else None
        results = response and response["movie_results"]
        return results and results[0] and results[0]["id"] or None

    def _document(self, run_date, imdb_id):
        page = self._pages.get((run_date, imdb_id), EMPTY_PAGE)
        return page["reviews"] if page["total_reviews"] else []

    def _credits(self, run_date, tmdb_id):
        response = self._answers.get(
            (run_date, "credits", str(tmdb_id)), {"cast": None, "crew": None}
        )
        cast, crew = (
            [person for person in response[name] or [] if person is not None]
            for name in ("cast", "crew")
        )
        return {
            "actor": cast,
            "director": [person for person in crew if person["job"] == "Director"],
        }

    def _titles(self, run_date, keep=bool):
        valid_entries = [
            entry
            for entry in self._entries(run_date, keep)
            if entry["within_total"] and entry["imdb_id"]
        ]
        return {entry["imdb_id"]: entry["title"] for entry in reversed(valid_entries)}

    def _films(self, run_date, keep=bool):
        id_map = {
            imdb_id: self._api_id(run_date, imdb_id)
            for imdb_id in self._titles(run_date, keep)
        }
        return {
            imdb_id: tmdb_id
            for imdb_id, tmdb_id in id_map.items()
            if tmdb_id and (run_date, "movie", str(tmdb_id)) in self._answers
        }

    def _stage(self, run_date, keep=bool):
        staged = {name: [] for name in COLLECTIONS}
        id_map = self._films(run_date, keep)
        genres = self._answers.get((run_date, "genres", None), {"genres": None})
        for genre in genres["genres"] or []:
            staged["movie_genres"].append(
                {
                    "id": None,
                    "name": None,
                    **(genre or {}),
                    "ingest_seq": genres["ingest_seq"],
                }
            )
        for imdb_id in id_map:
            if self._document(run_date, imdb_id):
                staged["movie_reviews"].append(self._pages[run_date, imdb_id])
        for tmdb_id in set(id_map.values()):
            staged["movie_details"].append(
                self._answers[run_date, "movie", str(tmdb_id)]
            )
            for role, people in self._credits(run_date, tmdb_id).items():
                for person in people:
                    credit = {
                        "character_name": person["character"],
                        "cast_order": person["order"],
                        "movie_tmdb_id": tmdb_id,
                    }
                    staged[f"movie_{role}_credits"].append(
                        select_fields(
                            person, "id known_for_department", ingest_seq=0, **credit
                        )
                    )
                    if (run_date, "person", str(person["id"])) in self._answers:
                        staged[f"{role}_details"].append(
                            self._answers[run_date, "person", str(person["id"])]
                        )
        return staged

    def _selection(self, run_date):
        selected = {}
        for listing_rank, entry in enumerate(
            self._entries(run_date, is_trailing)[:30], 1
        ):
            imdb_id = entry["imdb_id"]
            tmdb_id = self._api_id(run_date, entry["imdb_id"])
            if tmdb_id and imdb_id not in selected and len(selected) < 10:
                ranks = {"place": len(selected) + 1, "listing_place": listing_rank}
                cursor = select_fields(
                    self._pages.get((run_date, imdb_id), EMPTY_PAGE), CURSOR_FIELDS
                )
                selected[imdb_id] = select_fields(
                    entry, "run_date imdb_id title", tmdb_id=tmdb_id, **ranks, **cursor
                )
        return selected

    @staticmethod
    def _in_arrival_order(*batches):
        return {
            name: sorted(
                (row for batch in batches for row in batch[name]),
                key=lambda row: row["ingest_seq"],
            )
            for name in COLLECTIONS
        }

    def _weekly_warehouse(self):
        warehouse = ReferenceWarehouse()
        id_map = {}
        tracked = None
        for run_date in self._weeks:
            staged, selection = self._in_arrival_order(
                self._stage(run_date, is_trailing)
            ), self._selection(run_date)
            if tracked is not None:
                for imdb_id, cursor in tracked.items():
                    _, late_reviews = new_reviews(
                        cursor, self._pages.get((run_date, imdb_id), EMPTY_PAGE)
                    )
                    staged["movie_reviews"].append(
                        {"imdb_id": imdb_id, "reviews": late_reviews}
                    )
                staged["movie_reviews"] += [
                    {"imdb_id": imdb_id, "reviews": self._document(run_date, imdb_id)}
                    for imdb_id in selection
                ]
            id_map |= {imdb_id: row["tmdb_id"] for imdb_id, row in selection.items()}
            warehouse.load(run_date, staged, id_map)
            tracked = selection
        return warehouse, tracked or {}

    def _load_staged(self, get_batch_id):
        """Load the staged collections in batches, yielding the batch ID and warehouse after each load."""
        warehouse = ReferenceWarehouse()
        staged = {name: self._read(name) for name in COLLECTIONS}
        id_map = {
            row["imdb_id"]: row["id"]
            for row in self._read("top_popular_movies_details")
        }
        for batch_id in sorted(
            {get_batch_id(row) for rows in staged.values() for row in rows}
        ):
            warehouse.load(
                batch_id,
                {
                    name: [row for row in rows if get_batch_id(row) == batch_id]
                    for name, rows in staged.items()
                },
                id_map,
            )
            yield batch_id, warehouse

    def extract_listing(self):
        return self._entries()

    def titles_by_release(self):
        entries_by_movie = defaultdict(list)
        for entry in self._entries(keep=in_2024):
            if entry["within_total"] and entry["imdb_id"]:
                entries_by_movie[entry["imdb_id"]].append(entry)
        for rank, entries in enumerate(entries_by_movie.values(), 1):
            n_runs = len({entry["run_date"] for entry in entries})
            yield select_fields(
                entries[0],
                "imdb_id title run_date",
                place=rank,
                n_entries=len(entries),
                n_runs=n_runs,
            )

    def listing_worklist(self):
        for page in self._listings:
            total = page["stated_total"]
            n_entries = len(page["entries"])
            if total is None or total > n_entries:
                yield select_fields(
                    page,
                    "ingest_seq run_date stated_total",
                    n_entries=n_entries,
                    n_missing=total and total - n_entries,
                    extra_loads=total and max(0, math.ceil(total / 50) - 1),
                    path=f"/search/title/?title_type=feature&release_date={page['release_from']},{page['release_to']}",
                )

    def extract_reviews(self):
        for page in self._all_pages:
            for pos, (layout, review) in enumerate(page["blocks"]):
                yield select_fields(
                    page,
                    "ingest_seq run_date imdb_id",
                    pos=pos,
                    layout=layout,
                    **review,
                )

    def review_cursor(self):
        return [
            select_fields(
                page, f"run_date imdb_id {CURSOR_FIELDS}", page_seq=page["ingest_seq"]
            )
            for page in self._pages.values()
        ]

    def nest_reviews(self):
        for key, page in self._pages.items():
            if self._document(*key):
                yield select_fields(
                    page, "run_date imdb_id reviews", n_reviews=len(page["reviews"])
                )

    def review_completeness(self):
        for (_, imdb_id), page in self._pages.items():
            n_expected = max(
                0, new_reviews(self._stored.get(imdb_id, EMPTY_PAGE), page)[0]
            )
            n_extracted = len(page["reviews"])
            yield select_fields(
                page,
                "run_date imdb_id total_reviews",
                n_wanted=n_expected,
                n_extracted=n_extracted,
                n_missing=max(0, n_expected - n_extracted),
            )

    def review_page_changes(self):
        def get_votes_by_review(page):
            review_key = itemgetter(
                "author", "review_date", "review_summary", "review_text"
            )
            return {
                review_key(review): select_fields(review, "helpful not_helpful")
                for review in reversed(page["reviews"])
            }

        for previous_page, page in pairwise(
            sorted(self._pages.values(), key=lambda page: page["imdb_id"])
        ):
            if previous_page["imdb_id"] == page["imdb_id"]:
                old_votes, new_votes = get_votes_by_review(
                    previous_page
                ), get_votes_by_review(page)
                yield select_fields(
                    page,
                    "imdb_id run_date",
                    previous_run=previous_page["run_date"],
                    total_change=page["total_reviews"] - previous_page["total_reviews"],
                    n_added=len(new_votes.keys() - old_votes.keys()),
                    n_gone=len(old_votes.keys() - new_votes.keys()),
                    n_revoted=sum(
                        old_votes[key] != new_votes[key]
                        for key in old_votes.keys() & new_votes.keys()
                    ),
                )

    def enrich_movies(self):
        for run_date in self._runs():
            titles = self._titles(run_date)
            for imdb_id, tmdb_id in self._films(run_date).items():
                credits = self._credits(run_date, tmdb_id)
                yield select_fields(
                    self._answers[run_date, "movie", str(tmdb_id)],
                    "title popularity",
                    run_date=run_date,
                    imdb_id=imdb_id,
                    tmdb_id=tmdb_id,
                    listed_title=titles[imdb_id],
                    n_reviews=len(self._document(run_date, imdb_id)),
                    n_cast=len(credits["actor"]),
                    n_directors=len(credits["director"]),
                )

    def ingest_funnel(self):
        for run_date in self._runs():
            entries = [
                entry for entry in self._entries(run_date) if entry["within_total"]
            ]
            titles, ingested_movies = self._titles(run_date), self._films(run_date)
            ids_with_response = [
                imdb_id
                for imdb_id in titles
                if (run_date, "find", imdb_id) in self._answers
            ]
            matched_ids = [
                imdb_id
                for imdb_id in ids_with_response
                if self._api_id(run_date, imdb_id)
            ]
            yield {
                "run_date": run_date,
                "n_entries": len(entries),
                "n_without_id": sum(entry["imdb_id"] is None for entry in entries),
                "n_titles": len(titles),
                "n_lookup_failed": len(titles) - len(ids_with_response),
                "n_unmatched": len(ids_with_response) - len(matched_ids),
                "n_details_failed": len(matched_ids) - len(ingested_movies),
                "n_ingested": len(ingested_movies),
                "n_with_reviews": sum(
                    bool(self._document(run_date, imdb_id))
                    for imdb_id in ingested_movies
                ),
            }

    def ingest_captures(self):
        for run_date in self._runs():
            for name, documents in self._stage(run_date).items():
                ids = {
                    document["imdb_id" if name == "movie_reviews" else "id"]
                    for document in documents
                } - {None}
                yield {
                    "run_date": run_date,
                    "collection": name,
                    "n_documents": len(documents),
                    "n_ids": len(ids),
                }

    def union_review_feeds(self):
        feeds = defaultdict(lambda: (set(), set()))
        for feed_index, documents in enumerate(
            [self._read("movie_reviews"), self.nest_reviews()]
        ):
            for document in documents:
                for review in filter(None, document["reviews"] or []):
                    normalized_review = review | {
                        "review_date": to_date(str(review["review_date"]))
                    }
                    feeds[document["imdb_id"]][feed_index].add(
                        tuple(normalized_review.values())
                    )
        for imdb_id, (staged, scraped) in feeds.items():
            counts = map(
                len,
                (
                    staged | scraped,
                    staged - scraped,
                    scraped - staged,
                    staged & scraped,
                ),
            )
            yield dict(
                zip(("n_reviews", "n_staged_only", "n_scraped_only", "n_both"), counts),
                imdb_id=imdb_id,
            )

    def top_popular(self):
        return [
            select_fields(row, "run_date place listing_place imdb_id tmdb_id title")
            for run_date in self._weeks
            for row in self._selection(run_date).values()
        ]

    def top_by_popularity(self):
        movies = sorted(
            self.enrich_movies(),
            key=lambda movie: (
                movie["popularity"] is None,
                -(movie["popularity"] or 0),
                movie["imdb_id"],
            ),
        )
        for run_date in self._weeks:
            for rank, movie in enumerate(
                [movie for movie in movies if movie["run_date"] == run_date][:10], 1
            ):
                yield select_fields(
                    movie,
                    "run_date imdb_id tmdb_id title popularity",
                    place=rank,
                    also_selected=movie["imdb_id"] in self._selection(run_date),
                )

    def rotate_tracked_movies(self):
        previous = {}
        for run_date in self._weeks:
            current = self._selection(run_date)
            for imdb_id, row in (previous | current).items():
                action = (
                    "expired"
                    if imdb_id not in current
                    else "kept" if imdb_id in previous else "added"
                )
                yield select_fields(
                    row,
                    f"imdb_id tmdb_id {CURSOR_FIELDS}",
                    run_date=run_date,
                    action=action,
                )
            previous = current

    def weekly_late_reviews(self):
        for previous_run_date, run_date in pairwise(self._weeks):
            for imdb_id, cursor in self._selection(previous_run_date).items():
                delta, late_reviews = new_reviews(
                    cursor, self._pages.get((run_date, imdb_id), EMPTY_PAGE)
                )
                for pos, review in enumerate(late_reviews):
                    yield select_fields(
                        cursor,
                        "imdb_id tmdb_id",
                        run_date=run_date,
                        pos=pos,
                        delta=delta,
                        **review,
                    )

    def review_worklist(self):
        for imdb_id, cursor in self._stored.items():
            delta, _ = new_reviews(cursor, self._current.get(imdb_id, EMPTY_PAGE))
            if delta > 0:
                yield {
                    "imdb_id": imdb_id,
                    "stored_total": cursor["total_reviews"],
                    "page_total": cursor["total_reviews"] + delta,
                    "delta": delta,
                    "extra_loads": 0 if delta <= 25 else math.ceil(delta / 25),
                    "path": f"/title/{imdb_id}/reviews/?sort=submission_date%2Cdesc&dir=desc",
                }

    def refresh_tracked_reviews(self):
        id_map = {
            row["imdb_id"]: row["id"]
            for row in self._read("top_popular_movies_details")
        }
        for imdb_id, cursor in self._stored.items():
            delta, added_reviews = new_reviews(
                cursor, self._current.get(imdb_id, EMPTY_PAGE)
            )
            for pos, review in enumerate(added_reviews):
                yield {
                    "imdb_id": imdb_id,
                    "pos": pos,
                    "movie_id": id_map.get(imdb_id),
                    "delta": delta,
                    **review,
                }

    def upsert_tracked(self):
        for imdb_id, row in (self._stored | self._current).items():
            if imdb_id in self._stored and imdb_id in self._current:
                action = (
                    "unchanged"
                    if select_fields(row, CURSOR_FIELDS)
                    == select_fields(self._stored[imdb_id], CURSOR_FIELDS)
                    else "updated"
                )
            else:
                action = "untouched" if imdb_id in self._stored else "inserted"
            yield select_fields(row, f"imdb_id {CURSOR_FIELDS}", action=action)

    def expire_tracked(self):
        selection = self._selection(self._weeks[0]) if self._weeks else {}
        read_ids = {row["imdb_id"] for row in self._read("top_popular_movies")[:10]}
        for imdb_id in self._stored | selection:
            if imdb_id in selection:
                action = "renewed" if imdb_id in self._stored else "added"
            else:
                action = "expired" if imdb_id in read_ids else "left"
            yield {
                "imdb_id": imdb_id,
                "was_read": imdb_id in read_ids,
                "action": action,
            }

    def extend_id_map(self):
        entries = [
            select_fields(row, "imdb_id id", origin="stored")
            for row in self._read("top_popular_movies_details")
        ]
        entries += [
            select_fields(row, "imdb_id", id=row["tmdb_id"], origin="selected")
            for row in self.top_popular()
        ]
        counts = Counter(entry["imdb_id"] for entry in entries)
        return {
            entry["imdb_id"]: entry | {"n_entries": counts[entry["imdb_id"]]}
            for entry in entries
        }.values()

    def api_worklist(self):
        statuses = defaultdict(dict)
        for response in self._read("api_responses"):
            request = (
                response["run_date"],
                response["endpoint"],
                response["request_key"],
            )
            statuses[request][response["ingest_seq"]] = response["http_status"]
        for run_date in self._runs():
            tmdb_ids = self._films(run_date).values()
            credit_lists = [
                people
                for tmdb_id in tmdb_ids
                for people in self._credits(run_date, tmdb_id).values()
            ]
            required_keys = {
                "find": set(self._titles(run_date)),
                "movie": {
                    self._api_id(run_date, imdb_id)
                    for imdb_id in self._titles(run_date)
                },
                "credits": set(tmdb_ids),
                "person": {
                    person["id"] for people in credit_lists for person in people
                },
            }
            requests = [
                (run_date, endpoint, str(key))
                for endpoint, keys in required_keys.items()
                for key in keys - {None}
            ]
            has_genres = any(
                response_date <= run_date and resource == ["genres", None]
                for response_date, *resource in self._answers
            )
            if statuses[run_date, "genres", None] or (
                not has_genres and self._titles(run_date)
            ):
                requests.append((run_date, "genres", None))
            for request in requests:
                status_codes = list(statuses[request].values())
                if request not in self._answers and (
                    not status_codes or status_codes[-1] in (429, 500, 503)
                ):
                    row = dict(zip(("run_date", "endpoint", "request_key"), request))
                    yield row | {
                        "outcome": "retry" if status_codes else "never_made",
                        "n_responses": len(status_codes),
                    }

    def backfill_release_range(self):
        warehouse = ReferenceWarehouse()
        warehouse.load(
            "backfill",
            self._in_arrival_order(
                *(self._stage(run_date, in_2024) for run_date in self._runs(in_2024))
            ),
            {},
        )
        child_tables = {
            "n_genres": "movie_genre",
            "n_cast": "movie_cast",
            "n_directors": "movie_direction",
            "n_reviews": "review",
        }
        counts = {
            name: warehouse.rows_per_film(table) for name, table in child_tables.items()
        }
        for movie_id, (_, movie) in warehouse.tables["movie"].items():
            movie_fields = {
                "title": movie["title"] or None,
                "release_date": to_date(movie["release_date"]),
                "popularity": movie["popularity"],
            }
            yield {
                "movie_id": movie_id,
                **movie_fields,
                **{name: counts[name][movie_id] for name in child_tables},
            }

    def weekly_update(self):
        warehouse, _ = self._weekly_warehouse()
        return [
            {"run_date": run_date, **review}
            for run_date, review in warehouse.tables["review"].values()
        ]

    def load_batches_incrementally(self):
        for run_date, warehouse in self._load_staged(lambda row: row["run_date"]):
            for table in TABLES:
                counts = {
                    metric: warehouse.counts[run_date, table, metric]
                    for metric in ("n_inserted", "n_skipped", "n_rejected")
                }
                yield {
                    "run_date": run_date,
                    "table_name": table,
                    "n_rows": len(warehouse.tables[table]),
                    **counts,
                }

    def resume_stopped_load(self):
        first_counts, final_counts = Counter(), Counter()
        for is_second_batch, warehouse in self._load_staged(
            lambda row: row["run_date"] >= date(2024, 11, 8)
        ):
            final_counts = {
                table: len(rows) for table, rows in warehouse.tables.items()
            }
            first_counts = first_counts if is_second_batch else final_counts
        for table in TABLES:
            yield {
                "table_name": table,
                "n_after_first": first_counts[table],
                "n_after_restart": final_counts[table],
                "n_after_replay": final_counts[table],
            }

    def stream_weekly_update(self):
        warehouse, tracked = self._weekly_warehouse()
        review_load_dates = defaultdict(list)
        for run_date, review in warehouse.tables["review"].values():
            review_load_dates[review["movie_id"]].append(run_date)
        for movie_id, (movie_load_date, movie) in warehouse.tables["movie"].items():
            yield {
                "movie_id": movie_id,
                "title": movie["title"] or None,
                "loaded_run": movie_load_date,
                "n_reviews": len(review_load_dates[movie_id]),
                "n_late_reviews": sum(
                    run_date > movie_load_date
                    for run_date in review_load_dates[movie_id]
                ),
                "is_tracked": any(
                    row["tmdb_id"] == movie_id for row in tracked.values()
                ),
            }

    def stream_review_cursors(self):
        totals = defaultdict(list)
        for page in self._all_pages:
            totals[page["imdb_id"]].append(page["total_reviews"])
        for imdb_id, page in self._current.items():
            yield select_fields(
                page,
                f"imdb_id run_date {CURSOR_FIELDS}",
                n_pages=len(totals[imdb_id]),
                peak_total=max(totals[imdb_id]),
            )
