"""The scheduled job: load a week's releases, collect late reviews and rotate the tracked films."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.dates import WEEK_DAYS
from cinelake.operators import ingest, tracking
from cinelake.operators.listings import filter_weekly_pages
from cinelake.operators.normalize import StagedBatch, StagedRuns
from cinelake.operators.relational import union_all
from cinelake.operators.responses import build_crosswalk
from cinelake.plans.staging import (
    HighWaterMarks,
    ParsedRuns,
    Staging,
    get_capture_high_water_marks,
)
from cinelake.plans.tracked import RefreshState, build_id_map_entries
from cinelake.plans.warehouse import RUNS_PER_PASS, Warehouse, run_batch, run_of_batch
from cinelake.session import run_in_parallel
from cinelake.sources.inputs import InputFolder, filter_by_runs, collect_run_dates
from cinelake.sources.workspace import ScratchSpace

log = logging.getLogger(__name__)

SOURCE = "weekly"
RELEASES_FEED = "weekly"
REFRESH_FEED = "refresh"
# Lookback window: number of earlier runs checked for late captures when applying a run. `catch_up()` checks all.
RECENT_RUNS = 5


class WeeklyUpdate:
    """Applies weekly runs to the staging area, warehouse and refresh state under `lake_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        captures_dir: str,
        lake_dir: str,
        top: int = tracking.TOP_FILMS,
        candidates: int = tracking.MAX_CANDIDATES,
    ):
        self.captures = InputFolder(spark, captures_dir)
        self.staging = Staging(spark, f"{lake_dir}/staging")
        self.warehouse = Warehouse(spark, f"{lake_dir}/warehouse")
        self.state = RefreshState(self.warehouse.store)
        self.top, self.candidates = top, candidates

    def applied_runs(self) -> list[date]:
        batch_id_parts = (
            batch_id.rpartition("@")
            for batch_id in self.warehouse.loaded_batches()
            if "#" not in batch_id
        )
        return sorted(
            date.fromisoformat(run)
            for source, _, run in batch_id_parts
            if source == SOURCE
        )

    def weeks_to_backfill(self) -> list[date]:
        """Return the runs that were skipped as out of order and whose week no backfill has covered."""
        notes = [commit.notes for commit in self.warehouse.store.commits]
        backfilled_ranges = [
            list(map(date.fromisoformat, note["backfilled"]))
            for note in notes
            if "backfilled" in note
        ]
        out_of_order_runs = sorted(
            date.fromisoformat(note["overtaken"])
            for note in notes
            if "overtaken" in note
        )
        week_end_offset = timedelta(WEEK_DAYS - 1)
        return [
            run
            for run in out_of_order_runs
            if not any(
                start + week_end_offset <= run <= end
                for start, end in backfilled_ranges
            )
        ]

    def table_with_run(self, name: str) -> DataFrame:
        """Read a warehouse table with the `run_date` that loaded each row (null for backfilled rows)."""
        return self.warehouse.store.read(name).select(
            run_of_batch().alias("run_date"), *schemas.TABLES[name].columns
        )

    def film_summary(self) -> DataFrame:
        """Return each loaded film's load run, total and late review counts, and tracking status."""
        films = self.table_with_run("movie").select(
            "movie_id", "title", F.col("run_date").alias("loaded_run")
        )
        review_counts_by_run = (
            self.table_with_run("review").groupBy("movie_id", "run_date").count()
        )
        review_totals = (
            films.join(review_counts_by_run, "movie_id", "left")
            .groupBy(*films.columns)
            .agg(
                F.sum("count").alias("n_reviews"),
                F.sum(
                    F.when(F.col("run_date") > F.col("loaded_run"), F.col("count"))
                ).alias("n_late_reviews"),
            )
        )
        tracked = (
            self.state.tracked()
            .selectExpr("tmdb_id AS movie_id", "true AS is_tracked")
            .distinct()
        )
        return review_totals.join(tracked, "movie_id", "left").fillna(0).fillna(False)

    def run(self, run_date: date) -> None:
        """Apply one run. Rerunning it loads only late-arriving captures; dates without a weekly run are ignored."""
        if self.catch_up([run_date]):
            raise ValueError(
                f"run {run_date} is older than an applied one; backfill its week instead"
            )

    def catch_up(self, runs: Iterable[date] | None = None) -> list[date]:
        """Apply the pending weekly runs in `runs` (default: all captured runs), oldest first.

        The state only moves forward, so runs older than the last applied run need a backfill:
        they are returned, and recorded for `weeks_to_backfill`. Late-arriving captures of runs
        that were already applied are also loaded.
        """
        # A streaming job runs for weeks, so pick up any backfills committed since the last call.
        self.staging.store.refresh()
        self.warehouse.store.refresh()
        listing_pages = filter_weekly_pages(self.captures.read_spread("listing_pages"))
        applied_runs = self.applied_runs()
        requested_runs = collect_run_dates(
            listing_pages if runs is None else filter_by_runs(listing_pages, runs)
        )
        high_water_marks = get_capture_high_water_marks(
            self.captures,
            listing_pages,
            [*requested_runs, *applied_runs[-RECENT_RUNS:]],
        )
        for run in sorted(high_water_marks.keys() & applied_runs):
            self._load_late_captures(run, listing_pages, {run: high_water_marks[run]})

        pending_runs = [run for run in requested_runs if run not in applied_runs]
        out_of_order_runs = [
            run for run in pending_runs if applied_runs and run < applied_runs[-1]
        ]
        for run in out_of_order_runs:
            log.warning(
                "Weekly run %s was passed over; only a backfill can load it", run
            )
            if not self.warehouse.store.has(f"overtaken@{run}"):
                self.warehouse.store.commit(f"overtaken@{run}", overtaken=str(run))
        for run_chunk in batched(pending_runs[len(out_of_order_runs) :], RUNS_PER_PASS):
            with ScratchSpace(self.captures.spark) as scratch:
                self._apply(
                    ParsedRuns(
                        self.captures,
                        listing_pages,
                        run_chunk,
                        scratch,
                        self.state.tracked(),
                    ),
                    high_water_marks,
                )
        return out_of_order_runs

    def _load_late_captures(
        self, run: date, listing_pages: DataFrame, high_water_marks: HighWaterMarks
    ) -> None:
        """Restage an applied run if it has new captures, and load the new rows. Its film selection is unchanged."""
        if self.staging.outdated(RELEASES_FEED, high_water_marks):
            previous_runs = [
                applied_run for applied_run in self.applied_runs() if applied_run < run
            ][-1:]
            history = self.state.history()
            is_expired = F.col("action") == "expired"
            tracked = filter_by_runs(history.filter(~is_expired), previous_runs).union(
                filter_by_runs(history.filter(is_expired), [run])
            )
            tracked = (
                tracked.drop("action").withColumn("run_date", F.lit(run)).distinct()
            )
            with ScratchSpace(self.captures.spark) as scratch:
                parsed = ParsedRuns(
                    self.captures, listing_pages, [run], scratch, tracked
                )
                self._stage_refresh(
                    parsed,
                    tracked,
                    filter_by_runs(
                        history.filter(~is_expired), [run] if previous_runs else []
                    ),
                )
                parsed.stage(self.staging, RELEASES_FEED, high_water_marks)
        base_batch_id = run_batch(SOURCE, run)
        part_number = self.staging.revision(RELEASES_FEED, run) - 1
        if part_number and not self.warehouse.is_loaded(
            f"{base_batch_id}#{part_number}"
        ):
            read_collection = partial(
                self.staging.read, feeds=[RELEASES_FEED, REFRESH_FEED], runs=[run]
            )
            batch = StagedBatch(read_collection, self.state.id_map())
            self.warehouse.load(
                f"{base_batch_id}#{part_number}",
                batch,
                self.warehouse.begun_batches(base_batch_id),
            )

    def _apply(self, parsed: ParsedRuns, high_water_marks: HighWaterMarks) -> None:
        runs = parsed.runs
        top_films = tracking.select_top_films(
            parsed.entries, build_crosswalk(parsed.responses), self.top, self.candidates
        )
        selections = parsed.scratch.materialize(
            tracking.with_cursors(top_films, parsed.pages)
        )
        # The very first run only initializes tracking: its films' reviews are loaded with the week's releases.
        full_refresh_films = filter_by_runs(
            selections, runs if self.applied_runs() else runs[1:]
        )
        write_tasks = [
            partial(parsed.stage, self.staging, RELEASES_FEED, high_water_marks),
            partial(
                self._stage_refresh,
                parsed,
                self.state.tracked_before(runs, selections),
                full_refresh_films,
            ),
            partial(self.state.write_rotations, runs, selections),
        ]
        *_, rotations = run_in_parallel(self.captures.spark, write_tasks)

        existing_ids = self.state.id_map().selectExpr(
            "imdb_id", "id", "-1L AS ingest_seq", "date(NULL) AS valid_from"
        )
        new_ids = build_id_map_entries(selections).selectExpr(
            "imdb_id", "id", "ingest_seq", "run_date AS valid_from"
        )
        read_collection = partial(
            self.staging.read, feeds=[RELEASES_FEED, REFRESH_FEED], runs=runs
        )
        staged_runs = StagedRuns(read_collection, existing_ids.unionByName(new_ids))
        # Commit state and reviews atomically: if only the state advanced, a retry would detect no new reviews.
        self.warehouse.load_runs(dict.fromkeys(runs, SOURCE), staged_runs, rotations)

    def _stage_refresh(
        self, parsed: ParsedRuns, tracked: DataFrame, full_refresh_films: DataFrame
    ) -> None:
        """Stage new reviews for the already `tracked` films, and all reviews for `full_refresh_films`."""
        incremental_pages = tracking.slice_new_reviews(
            tracking.find_pages_with_new_reviews(
                parsed.pages, tracked, tracking.RUN_FILM_KEYS
            )
        )
        full_pages = parsed.pages.join(
            full_refresh_films, tracking.RUN_FILM_KEYS, "left_semi"
        )
        documents = union_all(
            map(ingest.review_documents, (incremental_pages, full_pages))
        )
        # These documents depend on the state, so overwrite any left by an incomplete attempt.
        self.staging.replace(REFRESH_FEED, parsed.runs, {"movie_reviews": documents})
