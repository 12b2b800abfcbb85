"""Manual backfill job that loads all films in a release date range from their captures."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from cinelake import schemas
from cinelake.operators.listings import filter_pages_by_release_range
from cinelake.operators.normalize import StagedBatch
from cinelake.plans.staging import Staging, stage_captures
from cinelake.plans.warehouse import Warehouse
from cinelake.sources.inputs import InputFolder, empty_table, collect_run_dates


def backfill(
    spark: SparkSession,
    captures_dir: str,
    lake_dir: str,
    release_from: date,
    release_to: date,
) -> Warehouse:
    """Stage the runs that searched within the release range and load all their documents as one batch.

    Rerunning a range is a no-op unless new captures have arrived for it. In that case their runs are
    restaged, and an additional batch inserts the missing rows without quarantining any row twice.
    """
    if release_from > release_to:
        raise ValueError(
            f"the release range {release_from} to {release_to} ends before it starts"
        )
    captures = InputFolder(spark, captures_dir)
    staging = Staging(spark, f"{lake_dir}/staging")
    warehouse = Warehouse(spark, f"{lake_dir}/warehouse")

    pages = filter_pages_by_release_range(
        captures.read_spread("listing_pages"), release_from, release_to
    )
    runs = collect_run_dates(pages)
    feed = f"backfill-{release_from}-{release_to}"
    stage_captures(captures, pages, runs, staging, feed)

    empty_id_map = empty_table(spark, schemas.STATE["top_popular_movies_details"])
    batch = StagedBatch(partial(staging.read, feeds=[feed], runs=runs), empty_id_map)
    revision = sum(staging.revision(feed, run) for run in runs)
    warehouse.load(f"{feed}#{revision}", batch, warehouse.begun_batches(feed))
    if not warehouse.store.has(feed):
        warehouse.store.commit(feed, backfilled=[str(release_from), str(release_to)])
    return warehouse
