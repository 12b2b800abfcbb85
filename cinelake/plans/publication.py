"""Publish the warehouse as a script of SQL views, for clients that do not run this package."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from cinelake import schemas
from cinelake.plans.warehouse import Warehouse
from cinelake.schemas import Table
from cinelake.sources import files

HEADER = (
    "-- The tables of a cinelake warehouse. Publish again after a load or a delete.\n"
)


def _build_select_sql(warehouse: Warehouse, table: Table) -> str:
    """Build a SELECT over only the table's committed files, excluding rejected, deleted and uncommitted rows."""
    folders = warehouse.store.folders(table.name)
    if not folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in table.schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    file_system, root_path = files.resolve_path(warehouse.spark, warehouse.store.root)
    escaped_root = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", file_system.makeQualified(root_path).toString()
    ).replace("`", "``")
    columns = ", ".join(f"`{name}`" for name in table.columns)
    return f"SELECT {columns}\nFROM parquet.`{escaped_root}/{{{','.join(folders)}}}`"


def publish_sql(warehouse: Warehouse, script_path: str, temporary: bool = True) -> None:
    """Write a script that defines the eight tables as views of the current warehouse snapshot, without copying data.

    Overwrites a previously published script, but raises `FileExistsError` for any other file. If `temporary`
    is false, the views are created in the catalog of the session that runs the script, visible to all its clients.
    """
    spark = warehouse.spark
    if files.exists(spark, script_path) and not HEADER.startswith(
        files.read_text(spark, script_path)[: len(HEADER)]
    ):
        raise FileExistsError(f"{script_path} is not a published script")
    create_clause = (
        "CREATE OR REPLACE TEMPORARY VIEW" if temporary else "CREATE OR REPLACE VIEW"
    )
    statements = (
        f"{create_clause} {name} AS\n{_build_select_sql(warehouse, table)};\n"
        for name, table in schemas.TABLES.items()
    )
    files.overwrite_text(spark, script_path, HEADER + "".join(statements))


def open_published_session(spark: SparkSession, script_path: str) -> SparkSession:
    """Run the published script in a new session and return that session."""
    session = spark.newSession()
    for statement in files.read_text(spark, script_path).split(";\n")[:-1]:
        session.sql(statement)
    return session
