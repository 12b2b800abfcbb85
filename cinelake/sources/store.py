"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder and becomes part of its table only when a numbered commit file
references it. A failed job therefore exposes no partial writes, data is never overwritten while
it is being read, and commit labels let a restarted job skip completed work.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.schemas import DATE, record
from cinelake.session import run_in_parallel
from cinelake.sources import files
from cinelake.sources.inputs import empty_table, filter_by_runs

# Commits are also bundled into files of this many entries, so loading a long log takes few reads.
BUNDLE_COMMITS = 100
SMALL_FOLDER_BYTES = 64 << 20


@dataclass(frozen=True)
class Change:
    """Folders or individual files to add to and remove from a table on commit."""

    table: str
    added: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Commit:
    label: str
    changes: list[Change]
    notes: dict


class TableStore:
    """A snapshot of the tables under `root` at open time, plus commits made through this instance.

    Supports one writer at a time: a commit fails if another writer has committed since the snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.commits: list[Commit] = []
        self._notes: dict[str, list[dict]] = {}
        self._schemas: dict[str, dict] = {}
        self._added_by: dict[str, dict[str, str]] = defaultdict(dict)
        self._folder_bytes: dict[str, int] = {}
        self.refresh()

    def _log_file(self, log_dir: str, start_version: int) -> str:
        return f"{self.root}/{log_dir}/{start_version:010d}.json"

    def _next_commits(self) -> list[dict]:
        bundle_path, commit_path = (
            self._log_file(log_dir, len(self.commits))
            for log_dir in ("bundles", "commits")
        )
        if len(self.commits) % BUNDLE_COMMITS == 0 and files.exists(
            self.spark, bundle_path
        ):
            return files.read_json(self.spark, bundle_path)
        return (
            [files.read_json(self.spark, commit_path)]
            if files.exists(self.spark, commit_path)
            else []
        )

    def _take_in(self, commit: Commit) -> None:
        self.commits.append(commit)
        self._notes.setdefault(commit.label, []).append(commit.notes)
        self._schemas.update(commit.notes.get("schemas", {}))
        for change in commit.changes:
            label_by_path = self._added_by[change.table]
            label_by_path.update(dict.fromkeys(change.added, commit.label))
            for folder in change.retired:
                del label_by_path[folder]

    def refresh(self) -> None:
        """Load any new commits made by other writers."""
        while log_entries := self._next_commits():
            for entry in log_entries:
                changes = [Change(**change) for change in entry["changes"]]
                self._take_in(Commit(entry["label"], changes, entry["notes"]))

    def commit(
        self, label: str, changes: Iterable[Change] = (), **notes: object
    ) -> None:
        """Commit `changes` atomically and mark the work identified by `label` as complete."""
        commit = Commit(
            label,
            [change for change in changes if change.added or change.retired],
            notes,
        )
        files.write_json_atomic(
            self.spark, self._log_file("commits", len(self.commits)), asdict(commit)
        )
        self._take_in(commit)
        if len(self.commits) % BUNDLE_COMMITS == 0:
            start = len(self.commits) - BUNDLE_COMMITS
            files.write_json_atomic(
                self.spark,
                self._log_file("bundles", start),
                list(map(asdict, self.commits[start:])),
            )

    def has(self, label: str) -> bool:
        return label in self._notes

    def notes(self, label: str) -> list[dict]:
        """Return the metadata of each commit with this label, oldest first."""
        return list(self._notes.get(label, ()))

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._schemas[table])

    def create(self, tables: Mapping[str, StructType]) -> TableStore:
        """Create any missing tables. Raise ValueError if an existing table has a different schema."""
        existing = self._schemas
        requested = {name: schema.jsonValue() for name, schema in tables.items()}
        mismatched = [
            name
            for name in requested
            if existing.get(name, requested[name]) != requested[name]
        ]
        if mismatched:
            raise ValueError(
                f"{self.root} already holds {mismatched} with other columns"
            )
        missing = {
            name: schema for name, schema in requested.items() if name not in existing
        }
        if missing:
            self.commit("create", schemas=missing)
        return self

    def folders(self, table: str, labels: Collection[str] | None = None) -> list[str]:
        """Return the table's active folders, optionally only those added by commits with `labels`."""
        return [
            folder
            for folder, label in self._added_by[table].items()
            if labels is None or label in labels
        ]

    def read(self, table: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the table's committed rows, or the rows in `folders` if given."""
        paths = [
            f"{self.root}/{folder}"
            for folder in (self.folders(table) if folders is None else folders)
        ]
        if not paths:
            return empty_table(self.spark, self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def read_with_file(self, table: str) -> DataFrame:
        """Read the table with a `file` column holding each row's file path, relative to `root`."""
        full_path = F.col("_metadata.file_path") if self.folders(table) else F.lit("")
        relative_path = F.regexp_extract(
            full_path, r"[^/]+/[0-9a-f]{32}(/[^/]+=[^/]+)?/[^/]+$", 0
        )
        return self.read(table).withColumn("file", relative_path)

    def replace_files(
        self, table: str, df: DataFrame, replaced_files: Collection[str]
    ) -> Change:
        """Stage `df` to replace the given files. Other files in their folders are kept and tracked individually."""
        parent_folders = {file.rpartition("/")[0] for file in replaced_files}
        removed_paths = [
            path
            for path in self.folders(table)
            if path in parent_folders or path in replaced_files
        ]
        existing_files = [
            f"{folder}/{name}"
            for folder in removed_paths
            if folder in parent_folders
            for name in files.list_names(self.spark, f"{self.root}/{folder}")
        ]
        retained_files = [file for file in existing_files if file not in replaced_files]
        return Change(
            table, retained_files + self.append(table, df).added, removed_paths
        )

    def append(self, table: str, df: DataFrame) -> Change:
        """Write `df` to a new folder and return the uncommitted change that appends it to the table."""
        folder = f"{table}/{uuid4().hex}"
        df.to(self.schema(table)).write.parquet(f"{self.root}/{folder}")
        return Change(table, [folder])

    def append_all(self, **tables: DataFrame) -> list[Change]:
        """Run `append` for several tables in parallel."""
        return run_in_parallel(
            self.spark,
            (partial(self.append, table, df) for table, df in tables.items()),
        )

    def replace(
        self, table: str, df: DataFrame, folders: list[str] | None = None
    ) -> Change:
        """Stage `df` to replace the whole table, or only `folders` if given."""
        removed_paths = self.folders(table) if folders is None else folders
        return Change(table, self.append(table, df).added, removed_paths)

    def merge_small_folders(self, table: str, at_least: int) -> Change:
        """Compact a table's small folders into one once there are `at_least` of them. Skip larger folders."""
        sizes = self._folder_bytes
        for folder in self.folders(table):
            if folder not in sizes:
                sizes[folder] = files.total_bytes(self.spark, f"{self.root}/{folder}")
        small_folders = [
            folder
            for folder in self.folders(table)
            if sizes[folder] < SMALL_FOLDER_BYTES
        ]
        if len(small_folders) < max(at_least, 2):
            return Change(table)
        n_files = (
            sum(sizes[folder] for folder in small_folders) // SMALL_FOLDER_BYTES + 1
        )
        return self.replace(
            table, self.read(table, small_folders).coalesce(n_files), small_folders
        )

    def write_split(
        self, table: str, df: DataFrame, by: str
    ) -> Mapping[str, list[str]]:
        """Write `df` in one pass, partitioned on `by`, and return the folders for each partition value.

        The partition column must have low cardinality and values that need no escaping in a path.
        """
        folder = f"{table}/{uuid4().hex}"
        df.write.partitionBy(by).parquet(f"{self.root}/{folder}")
        partition_names = files.list_names(self.spark, f"{self.root}/{folder}")
        return defaultdict(
            list,
            {
                name.removeprefix(f"{by}="): [f"{folder}/{name}"]
                for name in partition_names
            },
        )

    def append_by_run(
        self, runs: Sequence[date], **tables: DataFrame
    ) -> dict[date, dict[str, Change]]:
        """Write each table's rows for `runs` in one pass and return separate changes for each run."""
        if not runs:
            return {}

        def write_table(table: str) -> Mapping[str, list[str]]:
            df = filter_by_runs(tables[table], runs).withColumn(
                "run", F.col("run_date")
            )
            return self.write_split(
                table, df.to(record(self.schema(table), run=DATE)), by="run"
            )

        partitions = dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, (partial(write_table, table) for table in tables)
                ),
            )
        )
        return {
            run: {table: Change(table, partitions[table][str(run)]) for table in tables}
            for run in runs
        }
