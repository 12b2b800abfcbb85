"""Generate small versions of all twelve input tables with a high proportion of edge cases.

All names, pages, reviews and malformed response bodies are synthetic. Values are drawn from small
pools so that duplicates, ties and conflicts are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

NAN = float("nan")
SITE_IDS = [f"tt{number:03d}" for number in range(26)]
FILM_IDS = [5_000_000_000 + number for number in range(20)]
PERSON_IDS = [7_000_000_000 + number for number in range(24)]
STAGED_RUNS = [date(2024, 10, 25), date(2024, 11, 1), date(2024, 11, 8)]
WEEKLY_RUNS = [date(2024, 11, 29) + timedelta(weeks=week) for week in (0, 1, 2, 3, 5)]
EMPTY_WEEK = WEEKLY_RUNS[2]
BACKFILL_RUNS = [date(2024, 12, 2), WEEKLY_RUNS[1]]

VALID_DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-10-25",
    "2024-10-26",
    "2024-11-01",
    "2024-11-09",
]
INVALID_DATES = [
    "2023-02-29",
    "2024-1-5",
    "2024-10-25\n",
    " 2024-10-25",
    "0000-01-01",
    "2024-10-25T10:00",
    "No date",
]
TEXTS = [
    "The acting is good. The PLOT isn't very good!\nThe director's music, the music?",
    'Forecast: acting2 subplots, İstanbul 映画 🎬 "quoted" back\\slash \r\n\u2028 end',
    "No content",
    "",
    None,
]


class EdgeCaseGenerator(random.Random):
    def usually(self, default, *edge_cases):
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def several(self, factory, max_size):
        return self.usually(
            [
                self.usually(factory(), factory(), None)
                for _ in range(self.randint(1, max_size))
            ],
            [],
            None,
        )

    def date_text(self):
        return self.usually(
            self.choice(VALID_DATES), "", None, self.choice(INVALID_DATES)
        )

    def limited_text(self, max_length, *choices):
        return self.usually(
            self.choice(choices),
            "",
            None,
            " padded ",
            "🎬" * max_length,
            "x" * max_length + " ",
        )

    def genre(self):
        return {
            "id": self.usually(self.randint(1, 6), None, 9),
            "name": self.limited_text(20, "Drama", "Épopée", "farce"),
        }

    def film(self, index):
        return {
            "id": self.usually(FILM_IDS[index], FILM_IDS[index], FILM_IDS[0], None),
            "imdb_id": self.usually(SITE_IDS[index], self.choice(SITE_IDS), "", None),
            "title": self.usually(f"Film {index}", "Recut", "", " ", None),
            "budget": self.usually(self.choice([10**6, 10**7, 5 * 10**9]), 0, -5, None),
            "homepage": self.choice(["https://film.example/", "", None]),
            "overview": self.choice(TEXTS),
            "popularity": self.usually(self.choice([0.1, 7.25, 1e9]), NAN, None),
            "poster_path": self.usually("/a.jpg", "", None),
            "release_date": self.date_text(),
            "revenue": self.usually(self.choice([10**6, 2_923_706_026]), 0, -1, None),
            "runtime": self.usually(self.randint(80, 120), 0, None),
            "status": self.limited_text(
                50, "Released", "Released", "Canceled", "canceled"
            ),
            "tagline": self.choice(TEXTS),
            "vote_average": self.usually(self.choice([0.0, 5.5, 7.125]), NAN, None),
            "vote_count": self.usually(12, 0, None),
            "genres": self.several(self.genre, 3),
        }

    def person(self, person_id):
        return {
            "id": self.usually(person_id, person_id, None),
            "name": self.limited_text(100, "Ann", "ann", "Zoë", "𝒵ed", "ｚ", None),
            "gender": self.usually(self.randint(0, 3), -1, 4, None),
            "birthday": self.usually(
                f"19{self.randint(50, 99)}-03-04", self.date_text(), "1999-02-30"
            ),
            "deathday": self.usually(None, self.date_text()),
            "popularity": self.usually(1.5, NAN, float("inf"), None),
            "place_of_birth": self.choice(["Oslo", "", None]),
        }

    def review(self):
        return {
            "review_summary": self.usually("Fine", "No summary", "", None),
            "review_text": self.choice(TEXTS),
            "rating": self.usually(
                self.choice(["2", "8", "8.0"]),
                "+7.5",
                "-0",
                "0",
                "11",
                "8/10",
                "7d",
                "NaN",
                "8\n",
                None,
            ),
            "author": self.limited_text(100, "ann", "Ann", "bo", "Unknown Author"),
            "review_date": self.date_text(),
            "helpful": self.usually(self.randint(0, 2), None),
            "not_helpful": self.usually(0, 1, None),
        }

    def element(self, tag, attributes, *contents):
        """Generate an HTML element with varied case and attribute syntax. It may be missing or empty."""
        attributes = self.usually(
            attributes,
            attributes.replace('"', "'"),
            f'title="a > b"\n{attributes} hidden',
        )
        tag = self.usually(tag, tag.upper())
        html = f"<{tag} {attributes}>{self.choice(contents)}</{tag}>"
        return self.usually(html, html, html, "", f"<{tag} {attributes}></{tag} >")

    def page(self, body):
        decoy = '<article class="user-review-item"><li class="ipc-metadata-list-summary-item">'
        head = (
            f"<!DOCTYPE html><script>if (a<b) write('{decoy}')</script><!-- {decoy} -->"
        )
        banner = '<div class="header bar"><span>3 alerts</span></div><article class="user-review-item-ad"></article>'
        html = f'{head}<body>{banner}{body}<h3 class="ipc-title__text">Seen lately</h3></body>'
        return self.usually(html, html, html, html, None, "", "<h1>503</h1>")

    def listing_entry(self):
        imdb_id = self.choice(SITE_IDS)
        href = self.usually(
            f"/title/{imdb_id}/?a=1&amp;b=2",
            f"https://x.example/title/{imdb_id}",
            "/title//",
            "/list/4/",
        )
        titles = (
            f"12. Film {imdb_id}",
            "\n 1.&nbsp;2001.  <i>Again</i>\u2003",
            "1917",
            "A &amp; B<!-- cut -->",
        )
        heading = self.element("h3", 'class="ipc-title__text"', *titles)
        link = self.element(
            "a", f'href="{href}" class="big ipc-title-link-wrapper"', "<img src=x>"
        )
        return f'<li class="wide ipc-metadata-list-summary-item"><ul><li>2024</li></ul>{link}{heading}</li>'

    def listing_page(self, run, release_from, release_to):
        size = self.randint(0, 22)
        return {
            "run_date": run,
            "release_from": release_from,
            "release_to": release_to,
            "total_text": self.choice(
                [
                    f"1-{size} of {size}",
                    "1-3 of 3",
                    "1-50 of 1,234\u00a0",
                    "of 51",
                    "of many",
                    "",
                    None,
                ]
            ),
            "html": (
                None
                if run == EMPTY_WEEK
                else self.page("".join(self.listing_entry() for _ in range(size)))
            ),
        }

    def review_block(self, is_legacy):
        """Generate review HTML with a `{votes}` placeholder so vote counts can change between captures."""
        review_texts = (
            "Great <b>film</b><br>",
            " a &lt;3 < b&nbsp;<div><div>spoiler</div> <!-- x --> ends</div><p>tail",
            "Plain",
        )
        legacy_rating = self.element(
            "span",
            'class="rating-other-user-rating"',
            "<span>4</span><span>/10</span>",
            "4",
        )
        if is_legacy:
            parts = [
                legacy_rating,
                self.element("a", 'class="title"', " Too long ", "Fine"),
                self.element("div", 'class="show-more__control text"', *review_texts),
                self.element(
                    "span",
                    'class="display-name-link"',
                    "<b><a>bo</a></b>",
                    f"<a>{'y' * 101}</a>",
                    "<a>ann</a>",
                ),
                self.element(
                    "span",
                    'class="review-date"',
                    "5 March 2024",
                    "25 October 2024",
                    "31 June 2024",
                    "Mar 5, 2024",
                ),
            ]
            return f'<div class="imdb-user-review lister-item mode-detail">{"".join(parts)}{{votes}}</div>'
        parts = [
            self.element("span", 'class="ipc-rating-star--rating"', "8", "10", "7d"),
            self.element("h3", 'class="ipc-title__text"', "Slow &amp; sure", "Fine"),
            self.element("div", 'class="ipc-html-content-inner-div"', *review_texts),
            self.element("a", 'data-testid="author-link"', "ann", "Zo&euml;"),
            self.element(
                "li",
                'class="review-date"',
                "Mar 5, 2024",
                "Oct 25, 2024",
                "Feb 30, 2024",
                "2 days ago",
            ),
            self.usually("", "", legacy_rating),
        ]
        return f'<article class="card user-review-item">{"".join(parts)}{{votes}}</article>'

    def votes(self):
        counts = ("0", "0", "0", "87", "1.2K", "32.3K", "3M", "1,200", "-4")
        sentences = (
            "12 out of 15 found this helpful.<a>Vote</a>",
            "900 out of 1,200 found this helpful",
            "1,200 out of 9 found this helpful",
        )
        return (
            self.element("span", 'class="ipc-voting__label__count--up"', *counts)
            + self.element("span", 'class="ipc-voting__label__count--down"', "0")
            + self.element("div", 'class="actions text-muted"', *sentences)
        )

    def review_page(self, blocks, week):
        visible_blocks = blocks[self.randint(0, 5) :]
        count = self.usually(2 * week + self.randint(0, 3), 0, "1,024", "1.2K")
        total_html = self.choice(
            [
                self.element(
                    "div",
                    'data-testid="tturv-total-reviews"',
                    f" {count} <b>reviews</b>",
                ),
                '<div data-testid="tturv-total-reviews">Loading</div>'
                f'<div class="header"><p><span>{count} Reviews</span></div>',
            ]
        )
        return self.page(
            total_html
            + "".join(
                block.replace("{votes}", self.votes()) for block in visible_blocks
            )
        )

    def attempts(self, run, endpoint, key, make_body):
        """Yield the API responses for one request: usually a success, sometimes with failed attempts."""
        for _ in range(self.usually(1, 0, 2, 3, 3)):
            fields = {
                name: value
                for name, value in make_body().items()
                if value is not None or self.random() < 0.5
            }
            body = json.dumps(
                fields | {"extra": [{"id": 1}]}, ensure_ascii=self.random() < 0.5
            )
            body = body.replace("NaN", "null").replace("Infinity", "2")
            malformed_body = self.choice(
                [
                    body[:-1],
                    body + "}",
                    body + body,
                    f"[{body}]",
                    "",
                    "null",
                    "<html>",
                    "{'id': 1}",
                    None,
                ]
            )
            error_status = self.choice([401, 404, 429, 500, 502, 503, None])
            status, body = self.usually(
                (200, body),
                (200, f" {body}\n"),
                (200, malformed_body),
                (error_status, body),
            )
            yield {
                "run_date": run,
                "endpoint": endpoint,
                "request_key": key,
                "http_status": status,
                "body": body,
            }

    def credit(self):
        return {
            "id": self.usually(self.choice(PERSON_IDS), None),
            "character": self.limited_text(255, "Narrator", "Waiter"),
            "order": self.usually(self.randint(0, 2), None),
            "job": self.usually("Director", "director", "Director ", None),
            "known_for_department": self.limited_text(
                20, "Acting", "Acting", "acting", "Directing"
            ),
        }

    def responses(self, run):
        yield from self.attempts(
            run, "genres", None, lambda: {"genres": self.several(self.genre, 8)}
        )
        for index, imdb_id in enumerate([*SITE_IDS, None]):
            match = {"id": FILM_IDS[index % len(FILM_IDS)]}
            results = self.usually(
                [match, {"id": 1}], [], None, [{"id": 0}, match], [None, match]
            )
            yield from self.attempts(
                run, "find", imdb_id, lambda: {"movie_results": results}
            )
        for index, key in enumerate(
            [*map(str, FILM_IDS), None, f"0{FILM_IDS[0]}", "0"]
        ):
            yield from self.attempts(
                run, "movie", key, lambda: self.film(index % len(FILM_IDS))
            )
            yield from self.attempts(
                run,
                "credits",
                key,
                lambda: {
                    "cast": self.several(self.credit, 4),
                    "crew": self.several(self.credit, 2),
                },
            )
        for person_id in PERSON_IDS:
            yield from self.attempts(
                run, "person", str(person_id), lambda: self.person(person_id)
            )

    def arrived(self, rows):
        """Assign non-contiguous `ingest_seq` values that are independent of run date and storage order."""
        rows = list(rows)
        seqs = self.sample(range(-5, 10 * len(rows)), len(rows))
        return [
            {"ingest_seq": seq, "run_date": self.choice(STAGED_RUNS), **row}
            for seq, row in zip(seqs, rows)
        ]


def _generate_captures(gen: EdgeCaseGenerator) -> dict[str, list[dict]]:
    runs = sorted({*WEEKLY_RUNS, *BACKFILL_RUNS})
    listings = [
        gen.listing_page(run, run - timedelta(days=6), run)
        for run in WEEKLY_RUNS
        for _ in range(4)
    ]
    listings += [
        gen.listing_page(run, date(2024, 1, 1), date(2024, 1, 2))
        for run in BACKFILL_RUNS
        for _ in range(2)
    ]
    review_pages = []
    for imdb_id in SITE_IDS:
        is_legacy = gen.random() < 0.4
        blocks = [
            gen.review_block(gen.usually(is_legacy, is_legacy, not is_legacy))
            for _ in range(4)
        ]
        blocks.append(blocks[2])
        for week, run in enumerate(runs):
            for _ in range(gen.usually(1, 0, 2)):
                review_pages.append(
                    {
                        "run_date": run,
                        "imdb_id": imdb_id,
                        "html": gen.review_page(blocks, week),
                    }
                )
    responses = gen.arrived(
        response for run in [*runs, date(2025, 2, 1)] for response in gen.responses(run)
    )
    return {
        "listing_pages": gen.arrived(listings + listings[:2]),
        "review_pages": gen.arrived(review_pages),
        "api_responses": responses + responses[::9],
    }


def _generate_staged_collections(gen: EdgeCaseGenerator) -> dict[str, list[dict]]:
    review_pool = [gen.review() for _ in range(30)]
    review_pool += [{**review, "helpful": 9} for review in review_pool[:8]]
    imdb_ids = [*SITE_IDS, *SITE_IDS[:1] * 12, "", "TT000"]
    credits = [
        {
            **gen.credit(),
            "movie_tmdb_id": gen.usually(gen.choice(FILM_IDS), FILM_IDS[0], 1),
        }
        for _ in range(150)
    ]
    cursor_dates = [date(2024, 3, 5), date(2024, 10, 25), None]
    tables = {
        "movie_genres": [gen.genre() for _ in range(14)],
        "movie_details": [gen.film(gen.randrange(18)) for _ in range(50)],
        "movie_reviews": [
            {
                "imdb_id": gen.choice(imdb_ids),
                "reviews": gen.several(lambda: gen.choice(review_pool), 9),
            }
            for _ in range(120)
        ],
        "movie_actor_credits": [
            {**row, "character_name": row["character"], "cast_order": row["order"]}
            for row in credits[:110] + credits[:20]
        ],
        "movie_director_credits": credits[100:] + credits[-10:],
        "actor_details": [gen.person(gen.choice(PERSON_IDS)) for _ in range(50)],
        "director_details": [gen.person(gen.choice(PERSON_IDS)) for _ in range(40)],
        "top_popular_movies": [
            {
                "imdb_id": gen.choice([*SITE_IDS, "tt999"]),
                "total_reviews": gen.choice([0, 3, 9, 10, 11, 12, 999]),
                "last_date_review": gen.choice(cursor_dates),
            }
            for _ in range(36)
        ],
        "top_popular_movies_details": [
            {"imdb_id": gen.choice(SITE_IDS), "id": gen.choice(FILM_IDS)}
            for _ in range(20)
        ],
    }
    return {name: gen.arrived(rows) for name, rows in tables.items()}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = EdgeCaseGenerator(seed)
    return _generate_captures(gen) | _generate_staged_collections(gen)
