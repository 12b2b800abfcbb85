"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="cinelake-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_folder()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{shared_folder(spark).rstrip('/')}/cinelake-{app_id}/{prefix}-{uuid4().hex}"
    )


def save(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. `path` must not exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to Parquet.

    Unlike a cached DataFrame, a written table survives executor loss, supports column pruning for
    each reader, and has a known size that Spark uses to decide whether to broadcast it.
    """
    return save(rows, new_temp_path(rows.sparkSession, "step"))


class ScratchSpace:
    """Context manager that materializes temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        path = new_temp_path(self._spark, "scratch")
        self._made.append(path)
        return save(rows, path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        while self._made:
            file_system, path = files.resolve_path(self._spark, self._made.pop())
            file_system.delete(path, True)
