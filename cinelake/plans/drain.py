"""Incrementally load collections staged by an external system, run by run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators.normalize import StagedBatch, StagedRuns
from cinelake.plans.recovery import RECOVERY, recover
from cinelake.plans.warehouse import RUNS_PER_PASS, Warehouse, run_batch
from cinelake.sources.inputs import (
    InputFolder,
    collect_high_water_marks,
    filter_by_runs,
    create_metadata_df,
    compute_ingest_stats,
)
from cinelake.sources.workspace import ScratchSpace

SOURCE = "staged"


def read_staged_batch(
    folder: InputFolder, condition: Column | None = None
) -> StagedBatch:
    """Read the folder's staged documents as one batch, optionally filtered by `condition`."""
    read_collection = (
        folder.read
        if condition is None
        else lambda name: folder.read(name).filter(condition)
    )
    return StagedBatch(read_collection, folder.read("top_popular_movies_details"))


def _make_incremental_reader(
    folder: InputFolder,
    start_marks: Mapping[str, int],
    end_marks: Mapping[date, Mapping[str, int]],
) -> Callable[[str], DataFrame]:
    """Return a reader for the runs in `end_marks`, from `start_marks` (exclusive) to their end marks (inclusive)."""

    def read_collection(name: str) -> DataFrame:
        upper_bounds = F.array(
            *(F.lit(marks.get(name)).cast("long") for marks in end_marks.values())
        )
        upper_bound = F.map_from_arrays(F.lit(list(end_marks)), upper_bounds)[
            F.col("run_date")
        ]
        rows = folder.read_runs(name, end_marks).filter(
            F.col("ingest_seq") <= upper_bound
        )
        return (
            rows.filter(F.col("ingest_seq") > start_marks[name])
            if name in start_marks
            else rows
        )

    return read_collection


def _count_review_documents(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the maximum `ingest_seq` and the review document count per run and film.

    Loaded runs are aggregated to one row each, so the result grows with the backlog rather than the full history.
    """
    known_runs = {
        date.fromisoformat(run)
        for metadata in warehouse.store.notes("arrivals")
        for run in metadata["marks"]
    }
    loaded_runs = [
        run for run in known_runs if warehouse.is_loaded(run_batch(SOURCE, run))
    ]
    pending_film_id = F.when(
        ~F.col("run_date").isin(loaded_runs), F.col("imdb_id")
    ).alias("imdb_id")
    agg_exprs = F.max("ingest_seq").alias("ingest_seq"), F.count("*").alias("n_rows")
    return documents.groupBy("run_date", pending_film_id).agg(*agg_exprs)


def _split_runs_into_parts(
    ingest_stats: DataFrame, warehouse: Warehouse
) -> dict[date, list[dict[str, int]]]:
    """Return the high-water marks that split each run into parts, adding a part for runs with new documents.

    The marks are committed before any load, so an interrupted part resumes with exactly the same documents.
    """
    parts: dict[date, list[dict[str, int]]] = {}
    for metadata in warehouse.store.notes("arrivals"):
        for run, marks in metadata["marks"].items():
            parts.setdefault(date.fromisoformat(run), []).append(marks)
    new_parts = {}
    for run, marks in collect_high_water_marks(ingest_stats).items():
        previous = parts[run][-1] if run in parts else {}
        if advanced := {
            name: mark
            for name, mark in marks.items()
            if name not in previous or mark > previous[name]
        }:
            new_parts[str(run)] = previous | advanced
            parts.setdefault(run, []).append(previous | advanced)
    if new_parts:
        warehouse.store.commit("arrivals", marks=new_parts)
    return dict(sorted(parts.items()))


def drain(
    folder: InputFolder, warehouse: Warehouse, id_map: DataFrame | None = None
) -> DataFrame:
    """Load each pending run as a separate batch, oldest first.

    A run is drained only once its last table is committed, and its source documents are retained.
    Late-arriving documents are loaded as an additional part of their run, after which the run's
    orphaned rows are retried. `id_map` defaults to the folder's id map.

    Returns the `compute_ingest_stats` result for all the folder's documents, so reports need not rescan them.
    """
    folder.check_review_documents()
    id_map = folder.read("top_popular_movies_details") if id_map is None else id_map
    collections = {name: folder.read(name) for name in schemas.COLLECTIONS}
    with ScratchSpace(folder.spark) as scratch:
        # A single scan of the review documents yields their high-water marks, counts and film ids.
        review_stats = scratch.materialize(
            _count_review_documents(collections["movie_reviews"], warehouse)
        )
        stats_query = compute_ingest_stats(
            collections | {"movie_reviews": review_stats}
        )
        ingest_stats = create_metadata_df(
            folder.spark, stats_query.collect(), stats_query.schema
        )
        parts = _split_runs_into_parts(ingest_stats, warehouse)
        pending_runs = [
            run for run in parts if not warehouse.is_loaded(run_batch(SOURCE, run))
        ]
        static_id_map = id_map.withColumn("valid_from", F.lit(None).cast("date"))
        for runs in batched(pending_runs, RUNS_PER_PASS):
            read_first_parts = _make_incremental_reader(
                folder, {}, {run: parts[run][0] for run in runs}
            )
            staged = StagedRuns(
                read_first_parts,
                static_id_map,
                reviewed=filter_by_runs(review_stats, runs),
            )
            warehouse.load_runs(dict.fromkeys(runs, SOURCE), staged)

    for run, marks in parts.items():
        batch_prefix = run_batch(SOURCE, run)
        recovery_batch_id = f"{batch_prefix}#{len(marks) - 1}-{RECOVERY}"
        if len(marks) > 1 and not warehouse.is_loaded(recovery_batch_id):
            details = _make_incremental_reader(folder, {}, {run: marks[-1]})(
                "movie_details"
            )
            for part in range(1, len(marks)):
                late_batch = StagedBatch(
                    _make_incremental_reader(
                        folder, marks[part - 1], {run: marks[part]}
                    ),
                    id_map,
                    details,
                )
                warehouse.load(
                    f"{batch_prefix}#{part}",
                    late_batch,
                    warehouse.begun_batches(batch_prefix),
                )
            recover(
                warehouse,
                recovery_batch_id,
                warehouse.begun_batches(batch_prefix),
                details,
                id_map,
            )
    return ingest_stats
