"""Trigger the weekly job automatically as the fetcher completes its runs.

A weekly run needs all three capture tables to be complete, which no single data file indicates.
The fetcher therefore records each completed run in a manifest, which this job reads as a stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans.weekly import WeeklyUpdate
from cinelake.schemas import DATE, record
from cinelake.sources import files
from cinelake.sources.inputs import InputFolder, collect_run_dates
from cinelake.streaming.job import start_stream

MANIFEST_FOLDER = "finished_runs"


def mark_runs_finished(captures: InputFolder, runs: Iterable[date]) -> None:
    """Record in the manifest that all captures for `runs` are written. Runs must be marked oldest first."""
    lines = "".join(json.dumps({"run_date": run.isoformat()}) + "\n" for run in runs)
    files.write_text_atomic(
        captures.spark, f"{captures.path}/{MANIFEST_FOLDER}/{uuid4().hex}.json", lines
    )


def start_capture_stream(job: WeeklyUpdate, every: str | None = None) -> StreamingQuery:
    """Apply each weekly run in the manifest once, in date order, resuming from the lake's stored progress."""
    spark = job.captures.spark
    manifest_dir = files.ensure_folder(spark, f"{job.captures.path}/{MANIFEST_FOLDER}")
    manifest_stream = spark.readStream.schema(record(run_date=DATE)).json(
        manifest_dir, mode="FAILFAST"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.catch_up(collect_run_dates(batch_df))

    return start_stream(
        manifest_stream,
        process_batch,
        f"{job.warehouse.store.root}/checkpoints/weekly_update",
        every,
    )
