"""Reprocess quarantined rows once the film, person or genre they reference has been loaded."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import reviews
from cinelake.operators.normalize import StagedBatch
from cinelake.operators.relational import union_all
from cinelake.plans.loading import reject_folders
from cinelake.plans.warehouse import Warehouse
from cinelake.sources.inputs import empty_table
from cinelake.sources.workspace import ScratchSpace

RECOVERY = "recovery"


class _QuarantinedBatch(StagedBatch):
    """A batch of rejected orphan rows and unresolved review documents, with no parent rows.

    `rejects` maps each child table to its rejected rows. `keep` materializes DataFrames reused across load steps.
    """

    brings_parents = False

    def __init__(
        self,
        rejects: Mapping[str, DataFrame],
        documents: DataFrame,
        id_map: DataFrame,
        details: DataFrame,
        keep: Callable[[DataFrame], DataFrame],
    ):
        def read_collection(name: str) -> DataFrame:
            return (
                documents
                if name == "movie_reviews"
                else empty_table(id_map.sparkSession, schemas.COLLECTIONS[name])
            )

        super().__init__(read_collection, id_map, details)
        self.rejects, self.keep = rejects, keep

    @cached_property
    def film_ids(self) -> DataFrame:
        return self.keep(super().film_ids)

    @cached_property
    def _films(self) -> DataFrame:
        return self.keep(
            super()
            .reviewed_films()
            .union(self._orphans("review").select("movie_id"))
            .distinct()
        )

    def _orphans(self, name: str) -> DataFrame:
        orphan_rows = self.rejects[name].filter(F.col("reason") == "orphan")
        return orphan_rows.select(
            F.from_json("row_json", schemas.TABLES[name].schema).alias("row")
        ).select("row.*")

    def mentioned_ids(self) -> DataFrame:
        link_tables = (
            table for table in schemas.CHILD_TABLES if table is not schemas.REVIEW
        )
        referenced_ids = (
            self._orphans(table.name).select(F.explode(F.array(*table.foreign_keys)))
            for table in link_tables
        )
        return union_all(referenced_ids).union(self.reviewed_films()).distinct()

    def reviewed_films(self) -> DataFrame:
        return self._films

    def draft(self, name: str) -> DataFrame:
        return (
            super().draft(name)
            if schemas.TABLES[name].primary_key
            else self._orphans(name).distinct()
        )

    def review_draft(self, film_ids: DataFrame) -> DataFrame:
        resolved_reviews = reviews.sightings(self._typed_reviews(), film_ids).select(
            *schemas.REVIEW.columns
        )
        return reviews.deduplicate_with_digest(
            resolved_reviews.unionByName(self._orphans("review"))
        )


def recover(
    warehouse: Warehouse,
    batch_id: str,
    source_batch_ids: Collection[str],
    details: DataFrame,
    id_map: DataFrame,
) -> None:
    """Reload the orphan rows and unresolved documents of `source_batch_ids` as the batch `batch_id`.

    Film ids are resolved from the film documents in `details`, falling back to `id_map`. Rows with invalid values
    are not retried. Records that are still rejected or unresolved keep their reason and are not recorded twice.
    """
    store = warehouse.store
    batch_filter = F.col("batch_id").isin(list(source_batch_ids))
    rejects = {
        table.name: store.read("rejects", reject_folders(store, table.name)).filter(
            batch_filter
        )
        for table in schemas.CHILD_TABLES
    }
    documents = (
        store.read("unresolved_reviews").filter(batch_filter).drop("reason", "batch_id")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        warehouse.load(
            batch_id,
            _QuarantinedBatch(rejects, documents, id_map, details, scratch.materialize),
            source_batch_ids,
        )
