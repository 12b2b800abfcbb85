"""A movie table with the latest details per film (SCD Type 1), whereas the warehouse keeps the first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinelake.operators.normalize import get_latest_movies
from cinelake.schemas import DATE, LONG, MOVIE, record
from cinelake.sources.inputs import filter_by_runs
from cinelake.sources.store import TableStore


class CurrentMovies:
    """Merge-on-read table of each film's latest record, with the date range and count of runs that included it.

    A merge appends only the incoming films, so its cost does not grow with the table. Reads select
    each film's latest version, and periodic compaction removes superseded versions.
    """

    compact_after = 16

    def __init__(self, spark: SparkSession, root: str):
        schema = record(
            MOVIE.schema, version=record(run=DATE, mark=LONG), runs=ArrayType(DATE)
        )
        self.store = TableStore(spark, root).create({"movie_versions": schema})

    def _newest(self) -> DataFrame:
        versions_by_movie = self.store.read("movie_versions").groupBy("movie_id")
        return versions_by_movie.agg(
            *(F.max_by(name, "version").alias(name) for name in MOVIE.columns[1:]),
            F.max("version").alias("version"),
            F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"),
        )

    def read(self) -> DataFrame:
        run_stats = [
            "array_min(runs) AS first_run",
            "array_max(runs) AS last_run",
            "bigint(size(runs)) AS n_runs",
        ]
        return self._newest().selectExpr(*MOVIE.columns, *run_stats)

    def merge(self, run: date, details: DataFrame) -> None:
        """Atomically upsert the staged `details` ingested for `run` since its last merge.

        All values of an existing film are overwritten, even with nulls, unless it has a version from a later run.
        """
        label = f"merge-{run}"
        new_details = filter_by_runs(details, [run])
        if previous_merges := self.store.notes(label):
            new_details = new_details.filter(
                F.col("ingest_seq") > previous_merges[-1]["mark"]
            )
        high_water_mark = new_details.agg(F.max("ingest_seq")).first()[0]
        if high_water_mark is None:
            return
        version = F.struct(
            F.lit(run).alias("run"), F.lit(high_water_mark).alias("mark")
        )
        new_versions = get_latest_movies(new_details).withColumns(
            {"version": version, "runs": F.lit([run])}
        )
        changes = [self.store.append("movie_versions", new_versions)]
        if len(self.store.folders("movie_versions")) >= self.compact_after:
            changes.append(self.store.replace("movie_versions", self._newest()))
        self.store.commit(label, changes, mark=high_water_mark)
