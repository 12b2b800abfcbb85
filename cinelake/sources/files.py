"""File operations not covered by the DataFrame API, using Spark's configured Hadoop file system."""

from __future__ import annotations

import json
import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, so that a stream can monitor it before any files arrive."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden entries, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, f"{posixpath.dirname(path)}/_draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | list:
    return json.loads(read_text(spark, path))


def write_json_atomic(spark: SparkSession, path: str, value: dict | list) -> None:
    write_text_atomic(spark, path, json.dumps(value))
