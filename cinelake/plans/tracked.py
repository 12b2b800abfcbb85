"""Persistent refresh state: the tracked films, the id map and the tracking history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import tracking
from cinelake.schemas import DATE, LONG, TEXT, record
from cinelake.sources.store import Change, TableStore

TRACKED_SCHEMA = record(
    imdb_id=TEXT, tmdb_id=LONG, total_reviews=LONG, last_date_review=DATE
)
STATE_TABLES = {
    "tracked": TRACKED_SCHEMA,
    "tracking_history": record(TRACKED_SCHEMA, run_date=DATE, action=TEXT),
    "id_map": record(schemas.STATE["top_popular_movies_details"], origin=TEXT),
}


class RefreshState:
    """Refresh state backed by a `TableStore`. Sharing the warehouse's store lets it commit atomically with reviews."""

    def __init__(self, store: TableStore):
        self.store = store.create(STATE_TABLES)

    def tracked(self) -> DataFrame:
        """Return one row per tracked film, with its cursor."""
        return self.store.read("tracked")

    def history(self) -> DataFrame:
        """Return the films added, kept and expired by each rotation."""
        return self.store.read("tracking_history").select(
            "run_date", "imdb_id", "action", "tmdb_id", *tracking.CURSOR_FIELDS
        )

    def id_map(self) -> DataFrame:
        """Return each film's latest entry and `n_entries`. Selected entries take precedence over imported ones."""
        sort_key = F.struct(F.col("origin") == "selected", "ingest_seq")
        latest_values = [
            F.max_by(name, sort_key).alias(name)
            for name in ("id", "origin", "ingest_seq")
        ]
        return (
            self.store.read("id_map")
            .groupBy("imdb_id")
            .agg(*latest_values, F.count("*").alias("n_entries"))
        )

    def adopt_id_map(self, entries: DataFrame) -> None:
        """Import a legacy system's id map, unless one has already been imported."""
        if not self.store.has("adopt-id-map"):
            imported_entries = entries.withColumn("origin", F.lit("stored"))
            self.store.commit(
                "adopt-id-map", [self.store.append("id_map", imported_entries)]
            )

    def adopt_cursors(self, cursors: DataFrame) -> None:
        """Initialize the tracked set from a legacy system's cursors, keeping the latest cursor per film."""
        if self.store.has("adopt-cursors"):
            return
        if self.store.folders("tracked"):
            raise ValueError(f"{self.store.root} already tracks films of its own")
        self.store.commit(
            "adopt-cursors",
            [self.store.replace("tracked", tracking.get_stored_cursors(cursors))],
        )

    def set_tracked(self, films: DataFrame) -> None:
        """Atomically replace the tracked set. The old set stays readable until the new one is committed."""
        self.store.commit("set-tracked", [self.store.replace("tracked", films)])

    def extend_id_map(self, runs: Sequence[date], selections: DataFrame) -> None:
        """Append the films selected by `runs` to the id map. Idempotent per run."""
        pending_runs = [run for run in runs if not self.store.has(f"id-map@{run}")]
        for run, changes in self.store.append_by_run(
            pending_runs, id_map=build_id_map_entries(selections)
        ).items():
            self.store.commit(f"id-map@{run}", changes.values())

    def tracked_before(self, runs: Sequence[date], selections: DataFrame) -> DataFrame:
        """Return the films tracked before each run: the stored set for the first, then the previous run's selection."""
        initial_tracked = self.tracked().withColumn("run_date", F.lit(runs[0]))
        return initial_tracked.unionByName(
            tracking.shift_to_next_run(selections, runs).select(
                *initial_tracked.columns
            )
        )

    def write_rotations(
        self, runs: Sequence[date], selections: DataFrame
    ) -> dict[date, list[Change]]:
        """Write each run's selection and return the changes that make it the tracked set. Commit them in run order."""
        history = tracking.diff_tracked_films(
            self.tracked_before(runs, selections), selections
        )
        tables = {
            "tracked": selections,
            "tracking_history": history,
            "id_map": build_id_map_entries(selections),
        }
        changes_by_run = self.store.append_by_run(runs, **tables)
        previous_folders = [
            self.store.folders("tracked"),
            *(changes_by_run[run]["tracked"].added for run in runs),
        ]
        return {
            run: [Change("tracked", retired=folders), *changes_by_run[run].values()]
            for run, folders in zip(runs, previous_folders)
        }

    def rotate(self, run: date, selections: DataFrame) -> None:
        """Apply one run's rotation in its own commit. Replaying the run is a no-op."""
        if not self.store.has(f"rotate@{run}"):
            self.store.commit(
                f"rotate@{run}", self.write_rotations([run], selections)[run]
            )


def build_id_map_entries(selections: DataFrame) -> DataFrame:
    """Convert selections to id map entries. A run selects a film at most once, so its epoch day can be `ingest_seq`."""
    return selections.selectExpr(
        "unix_date(run_date) AS ingest_seq",
        "run_date",
        "imdb_id",
        "tmdb_id AS id",
        "'selected' AS origin",
    )
