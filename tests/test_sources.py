"""Test input folders, the shared workspace, the table store and JSON documents."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinelake import schemas
from cinelake.queries.captures import parse_people
from cinelake.schemas import LONG, TEXT, record
from cinelake.sources import files
from cinelake.sources.documents import read_review_documents, write_review_documents
from cinelake.sources.inputs import InputFolder
from cinelake.sources.store import Change, TableStore
from cinelake.sources.workspace import ScratchSpace, materialize, shared_folder
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

TABLE_SCHEMAS = {"numbers": record(id=LONG)}


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputFolder(spark, str(tmp_path / "nowhere")).read("movie_genres")


def test_field_type_mismatch_preserves_response_and_other_fields(spark, tmp_path):
    body = '{"id": 7, "gender": {"code": [2]}, "popularity": "high", "name": "Ann"}'
    response = {
        "endpoint": "person",
        "request_key": "7",
        "http_status": 200,
        "body": body,
    }
    assert collect_sorted_tuples(
        parse_people(spark, write_tables(tmp_path, api_responses=[response])),
        "id",
        "name",
    ) == [(7, "Ann")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(master: str, folder: str | None) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": folder}
        )

    assert shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_session(master, None))


def test_scratch_space_removes_only_its_own_tables(spark):
    unrelated_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        scratch_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert not scratch_file.parent.exists()
    assert unrelated_df.count() == 3


def test_writes_are_invisible_until_committed_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    writer = TableStore(spark, tmp_path).create(TABLE_SCHEMAS)
    change = writer.append("numbers", spark.range(3))
    assert TableStore(spark, tmp_path).read("numbers").isEmpty()
    writer.commit("first", [change])

    reader = TableStore(spark, tmp_path)
    writer.commit(
        "second", [writer.replace("numbers", writer.read("numbers").filter("id = 1"))]
    )
    assert collect_sorted_tuples(reader.read("numbers")) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(TableStore(spark, tmp_path).read("numbers")) == [(1,)]


def test_replace_files_preserves_other_files(spark, tmp_path):
    store = TableStore(spark, tmp_path).create(TABLE_SCHEMAS)
    store.commit("first", [store.append("numbers", spark.range(6, numPartitions=3))])
    for id_to_delete in (0, 5):
        files_before = set(store.read("numbers").inputFiles())
        file = (
            store.read_with_file("numbers").filter(f"id = {id_to_delete}").first().file
        )
        remaining_df = store.read("numbers", [file]).filter(f"id != {id_to_delete}")
        store.commit("delete", [store.replace_files("numbers", remaining_df, {file})])
        assert len(files_before & set(store.read("numbers").inputFiles())) == 2
    assert collect_sorted_tuples(store.read("numbers")) == [(1,), (2,), (3,), (4,)]


def test_stale_writer_must_refresh_before_committing(spark, tmp_path):
    writer = TableStore(spark, tmp_path).create(TABLE_SCHEMAS)
    stale_writer = TableStore(spark, tmp_path)
    writer.commit("first")
    with pytest.raises(FileExistsError):
        stale_writer.commit("also first")
    stale_writer.refresh()
    stale_writer.commit("second")
    assert [commit.label for commit in TableStore(spark, tmp_path).commits] == [
        "create",
        "first",
        "second",
    ]


@pytest.mark.parametrize(("bundle_commits", "n_reads"), [(4, 5), (100, 11)])
def test_commit_log_is_read_from_bundles_when_available(
    spark, tmp_path, monkeypatch, bundle_commits, n_reads
):
    monkeypatch.setattr("cinelake.sources.store.BUNDLE_COMMITS", bundle_commits)
    writer = TableStore(spark, tmp_path).create(TABLE_SCHEMAS)
    stale_reader = TableStore(spark, tmp_path)
    for step in range(10):
        writer.commit(
            f"step {step % 5}",
            [Change("numbers", [f"f{step}"], [f"f{step - 1}"] * (step % 2))],
            step=step,
        )

    read_paths, read_text = [], files.read_text
    monkeypatch.setattr("cinelake.sources.store.BUNDLE_COMMITS", 4)
    monkeypatch.setattr(
        files,
        "read_text",
        lambda session, path: read_paths.append(path) or read_text(session, path),
    )
    new_reader = TableStore(spark, tmp_path)
    assert len(read_paths) == n_reads
    assert new_reader.folders("numbers") == ["f1", "f3", "f5", "f7", "f9"]
    assert new_reader.notes("step 2") == [{"step": 2}, {"step": 7}]
    stale_reader.refresh()
    assert new_reader.commits == stale_reader.commits == writer.commits


def test_only_small_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cinelake.sources.store.SMALL_FOLDER_BYTES", 10_000)
    store = TableStore(spark, tmp_path).create(TABLE_SCHEMAS)
    for start, end in [(2, 9000), (0, 1), (1, 2)]:
        store.commit(
            "append",
            [store.append("numbers", spark.range(start, end, numPartitions=1))],
        )
    large_folder = store.folders("numbers")[0]
    assert store.merge_small_folders("numbers", at_least=3) == Change("numbers")
    store.commit("merge", [store.merge_small_folders("numbers", at_least=2)])
    assert (
        large_folder in store.folders("numbers")
        and len(store.read("numbers").inputFiles()) == 2
    )
    assert collect_sorted_tuples(store.read("numbers")) == [
        (number,) for number in range(9000)
    ]


def test_recreating_table_with_different_schema_raises(spark, tmp_path):
    TableStore(spark, tmp_path).create(TABLE_SCHEMAS).create(TABLE_SCHEMAS)
    with pytest.raises(ValueError, match="numbers"):
        TableStore(spark, tmp_path).create({"numbers": record(id=TEXT)})


def test_review_documents_round_trip_through_json(spark, odd_dir, tmp_path):
    documents_df = InputFolder(spark, odd_dir).read("movie_reviews")
    write_review_documents(documents_df, str(tmp_path / "export"))
    assert_same_rows(
        read_review_documents(spark, str(tmp_path / "export")),
        collect_dicts(documents_df),
    )
    line = (
        next((tmp_path / "export").glob("run_date=*/*.json"))
        .read_bytes()
        .split(b"\n")[0]
    )
    assert list(json.loads(line)) == ["ingest_seq", "Movie ID", "Reviews"]


def test_missing_export_returns_empty_dataframe_with_schema(spark, tmp_path):
    documents_df = read_review_documents(spark, str(tmp_path / "absent"))
    assert (
        documents_df.isEmpty()
        and documents_df.schema == schemas.COLLECTIONS["movie_reviews"]
    )


# These JSON lines are intentionally incomplete or malformed.
@pytest.mark.parametrize(
    "line", ['{"Movie ID": "a"}', '{"Reviews": []}', '{"Movie ID": "a", "Reviews": [{']
)
def test_reading_incomplete_json_document_raises(spark, tmp_path, line):
    (tmp_path / "run_date=2024-11-29").mkdir()
    (tmp_path / "run_date=2024-11-29" / "part.json").write_text(line)
    with pytest.raises(Exception, match="lacks|MALFORMED_RECORD"):
        read_review_documents(spark, str(tmp_path)).collect()
