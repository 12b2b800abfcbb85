"""Staging layer: persists each run's documents so that a load can always be replayed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import ingest, listings, review_pages, tracking
from cinelake.operators.relational import union_all
from cinelake.operators.responses import (
    get_successful_responses,
    parse_responses,
    get_request_outcomes,
)
from cinelake.schemas import DATE, INT, LONG, TEXT, record
from cinelake.session import run_in_parallel
from cinelake.sources.inputs import (
    InputFolder,
    collect_high_water_marks,
    filter_by_runs,
    create_metadata_df,
    compute_ingest_stats,
)
from cinelake.sources.store import Change, TableStore
from cinelake.sources.workspace import ScratchSpace

HighWaterMarks = Mapping[date, Mapping[str, int]]

REPORT_SCHEMAS = {
    "skipped_titles": record(
        run_date=DATE,
        imdb_id=TEXT,
        tmdb_id=LONG,
        listed_title=TEXT,
        n_entries=LONG,
        outcome=TEXT,
    ),
    "failed_requests": record(
        run_date=DATE,
        endpoint=TEXT,
        request_key=TEXT,
        outcome=TEXT,
        n_responses=LONG,
        last_status=INT,
    ),
}


class Staging:
    """Stores the seven collections and the skipped-title and failed-request reports by feed and run.

    A feed identifies what a run was staged for, such as the weekly job or one release range:
    the same run produces different documents depending on which of its listing pages are selected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root).create(
            schemas.COLLECTIONS | REPORT_SCHEMAS
        )

    def revision(self, feed: str, run: date) -> int:
        """Return the number of times the run has been staged for the feed."""
        return len(self.store.notes(f"{feed}/{run}"))

    def outdated(self, feed: str, high_water_marks: HighWaterMarks) -> list[date]:
        """Return the runs that are not staged for the feed, or whose high-water marks have changed since staging."""
        notes_by_run = {
            run: self.store.notes(f"{feed}/{run}") for run in high_water_marks
        }
        return [
            run
            for run, notes in notes_by_run.items()
            if not notes or notes[-1].get("marks") != high_water_marks[run]
        ]

    def add(
        self, feed: str, runs: Iterable[date], tables: Mapping[str, DataFrame]
    ) -> None:
        """Stage the rows of `runs`, skipping runs that are already staged."""
        self.replace(
            feed, [run for run in runs if not self.revision(feed, run)], tables
        )

    def replace(
        self,
        feed: str,
        runs: Sequence[date],
        tables: Mapping[str, DataFrame],
        high_water_marks: HighWaterMarks | None = None,
    ) -> None:
        """Overwrite the feed's staged rows for `runs`, with one commit per run."""
        for run, changes in self.store.append_by_run(runs, **tables).items():
            label = f"{feed}/{run}"
            removals = [
                Change(name, retired=self.store.folders(name, [label]))
                for name in tables
            ]
            self.store.commit(
                label,
                [*removals, *changes.values()],
                marks=high_water_marks and high_water_marks[run],
            )

    def read(
        self, name: str, feeds: Sequence[str] | None = None, runs: Sequence[date] = ()
    ) -> DataFrame:
        """Read a collection or report. If `feeds` is given, read only the rows staged for those feeds and `runs`."""
        labels = (
            None
            if feeds is None
            else {f"{feed}/{run}" for feed in feeds for run in runs}
        )
        return self.store.read(name, self.store.folders(name, labels))

    def document_counts(self, feed: str, runs: Sequence[date]) -> DataFrame:
        """Count staged documents and distinct ids per run and collection, including empty collections."""

        def read_ids(name: str) -> DataFrame:
            id_col = F.col("imdb_id" if name == "movie_reviews" else "id").cast(
                "string"
            )
            return self.read(name, [feed], runs).select(
                "run_date", F.lit(name).alias("collection"), id_col.alias("id")
            )

        counts = (
            union_all(map(read_ids, schemas.COLLECTIONS))
            .groupBy("run_date", "collection")
            .agg(
                F.count("*").alias("n_documents"), F.count_distinct("id").alias("n_ids")
            )
        )
        expected_keys = [(run, name) for run in runs for name in schemas.COLLECTIONS]
        expected_df = create_metadata_df(
            self.spark, expected_keys, record(run_date=DATE, collection=TEXT)
        )
        return expected_df.join(counts, ["run_date", "collection"], "left").fillna(0)


class ParsedRuns:
    """Parses the captures of the given runs once and materializes them in `scratch` for downstream steps.

    Only each film's latest review page per run is parsed, and only for films that are listed or `tracked`.
    """

    def __init__(
        self,
        captures: InputFolder,
        listing_pages: DataFrame,
        runs: Sequence[date],
        scratch: ScratchSpace,
        tracked: DataFrame | None = None,
    ):
        self.runs, self.scratch = runs, scratch
        self.entries = scratch.materialize(
            listings.parse_listing_entries(filter_by_runs(listing_pages, runs))
        )

        def parse_review_pages() -> None:
            film_ids = union_all(
                df.select("imdb_id") for df in (self.entries, tracked) if df is not None
            )
            pages = filter_by_runs(captures.read_spread("review_pages"), runs)
            latest_pages = tracking.get_latest_pages(
                pages, film_ids, "run_date", keep=scratch.materialize
            )
            # Parsed pages are far smaller than their HTML. Rebalance to avoid writing small files to staging.
            self.pages = scratch.materialize(
                review_pages.parse_pages(latest_pages).hint("rebalance")
            )

        def resolve_titles_and_credits() -> None:
            self.responses = scratch.materialize(
                parse_responses(captures.read_runs("api_responses", runs))
            )
            self.titles = scratch.materialize(
                ingest.title_outcomes(self.entries, self.responses)
            )
            self.credits = scratch.materialize(
                ingest.film_credits(ingest.filter_ingested(self.titles), self.responses)
            )

        run_in_parallel(
            captures.spark, [parse_review_pages, resolve_titles_and_credits]
        )

    def stage(
        self, staging: Staging, feed: str, high_water_marks: HighWaterMarks
    ) -> None:
        """Stage the listed films, along with reports of skipped titles and failed requests."""
        films = ingest.filter_ingested(self.titles)
        people = get_successful_responses(self.responses, "person")
        documents = ingest.build_staged_collections(
            films, self.pages, self.credits, people, self.responses
        )
        reports = {
            "skipped_titles": self.titles.filter(F.col("outcome") != ingest.INGESTED),
            "failed_requests": get_request_outcomes(self.responses).filter(
                F.col("outcome") != "ok"
            ),
        }
        outdated_runs = [
            run for run in staging.outdated(feed, high_water_marks) if run in self.runs
        ]
        staging.replace(feed, outdated_runs, documents | reports, high_water_marks)


def get_capture_high_water_marks(
    captures: InputFolder, listing_pages: DataFrame, runs: Sequence[date]
) -> HighWaterMarks:
    """Return each run's capture high-water marks. Call this before reading the captures, so that none is skipped."""
    tables = {name: captures.read(name) for name in schemas.CAPTURES} | {
        "listing_pages": listing_pages
    }
    return collect_high_water_marks(
        compute_ingest_stats(
            {name: filter_by_runs(df, runs) for name, df in tables.items()}
        )
    )


def stage_captures(
    captures: InputFolder,
    listing_pages: DataFrame,
    runs: Sequence[date],
    staging: Staging,
    feed: str,
) -> None:
    """Stage the films listed in `listing_pages` for each of `runs`.

    A run is restaged only if new captures have arrived for it, in which case its documents are overwritten.
    """
    high_water_marks = get_capture_high_water_marks(captures, listing_pages, runs)
    if outdated_runs := staging.outdated(feed, high_water_marks):
        with ScratchSpace(captures.spark) as scratch:
            ParsedRuns(captures, listing_pages, outdated_runs, scratch).stage(
                staging, feed, high_water_marks
            )
