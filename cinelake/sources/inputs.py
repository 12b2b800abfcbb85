"""Read raw captures, staged collections and refresh state with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake import schemas
from cinelake.sources import files

REQUIRED_REVIEW_COLUMNS = ("imdb_id", "reviews")
# Below this many bytes per core, a scan has too few splits to use every core.
SPLIT_BYTES = 4 << 20
MICRO_BATCH_BYTES = 256 << 30


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata, such as run dates or table names."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_scan_size_bytes(df: DataFrame) -> int:
    """Return the input size of a plain file scan, using plan statistics from Spark's file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates of `df` in ascending order. There is at most one per calendar day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight as `n_rows`: the existing column if `df` is pre-aggregated, otherwise 1."""
    return F.col("n_rows") if "n_rows" in df.columns else F.lit(1).alias("n_rows")


def compute_ingest_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute max `ingest_seq` and total `n_rows` per `run_date` and `table`. Inputs may be pre-aggregated."""
    tagged_dfs = (
        df.select("run_date", F.lit(name).alias("table"), "ingest_seq", row_weight(df))
        for name, df in tables.items()
    )
    agg_exprs = F.max("ingest_seq").alias("ingest_seq"), F.sum("n_rows").alias("n_rows")
    return (
        reduce(DataFrame.union, tagged_dfs).groupBy("run_date", "table").agg(*agg_exprs)
    )


def collect_high_water_marks(ingest_stats_df: DataFrame) -> dict[date, dict[str, int]]:
    """Collect each table's max `ingest_seq` per run, in date order. Rows ingested later have higher values."""
    high_water_marks: dict[date, dict[str, int]] = {}
    for run_date, table_name, max_seq in sorted(
        ingest_stats_df.select("run_date", "table", "ingest_seq").collect()
    ):
        high_water_marks.setdefault(run_date, {})[table_name] = max_seq
    return high_water_marks


def filter_by_runs(df: DataFrame, runs: Iterable[date]) -> DataFrame:
    """Filter to the given run dates with a predicate that can be pushed down to the scan."""
    return df.where(F.col("run_date").isin(list(runs)))


@dataclass(frozen=True)
class InputFolder:
    """A folder that holds each input table as `<name>.parquet`, either a file or a directory of files."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table. A missing or empty table yields an empty DataFrame with the declared schema."""
        schema = schemas.INPUTS[name]
        if files.exists(self.spark, self.location(name)):
            return self.spark.read.schema(schema).parquet(self.location(name))
        if not files.exists(self.spark, str(self.path)):
            raise FileNotFoundError(f"there is no input folder {self.path}")
        return empty_table(self.spark, schema)

    def read_runs(self, name: str, runs: Iterable[date]) -> DataFrame:
        return filter_by_runs(self.read(name), runs)

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it across all cores if it is small."""
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores, "ingest_seq")
            if get_scan_size_bytes(df) < num_cores * SPLIT_BYTES
            else df
        )

    def stream(self, name: str, in_portions: bool = True) -> DataFrame:
        """Read the named table's directory as a streaming file source.

        A large backlog is split into multiple micro-batches unless `in_portions` is false.
        """
        reader = self.spark.readStream.schema(schemas.INPUTS[name])
        if in_portions:
            reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        return reader.parquet(files.ensure_folder(self.spark, self.location(name)))

    def check_review_documents(self) -> None:
        """Raise `ValueError` if review files lack `imdb_id` or `reviews`, which would otherwise read as all null."""
        location = self.location("movie_reviews")
        if (
            not files.exists(self.spark, location)
            or self.read("movie_reviews").isEmpty()
        ):
            return
        actual_columns = self.spark.read.parquet(location).columns
        missing_columns = [
            name for name in REQUIRED_REVIEW_COLUMNS if name not in actual_columns
        ]
        if missing_columns:
            raise ValueError(
                f"review documents in {location} lack the columns {missing_columns}"
            )
