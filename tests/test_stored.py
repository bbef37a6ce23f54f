"""Tests for stored tables and the shared scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, substring

from wakeline.concurrency import run_concurrently
from wakeline.jobs.maintenance import maintain_tables
from wakeline.sources import keyed, named_files
from wakeline.sources.files import FileSystemClient
from wakeline.sources.keyed import KeyedTable, AppendOnlyTable
from wakeline.sources.stored import StoredTable, VersionedFolder
from wakeline.sources.workspace import freeing_scratch, materialize, new_scratch_path


def make_stored_table(spark, folder, file_format=None):
    return StoredTable(spark, str(folder), col("key"), file_format)


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "key string, amount int")


def content(spark, folder, partitions=None):
    return sorted(
        map(tuple, make_stored_table(spark, folder).read(partitions).collect())
    )


def make_keyed_table(spark, folder, file_format=None):
    return KeyedTable(spark, str(folder), ["key"], substring("key", 1, 12), file_format)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_upsert_writes_incrementally_and_keeps_latest_row_per_key(
    spark, tmp_path, file_format
):
    special_key = "b,c/[d]=%41*"
    table = make_keyed_table(spark, tmp_path, file_format)
    table.upsert(rows(spark, ("a", 1), (special_key, 2), (f"{special_key}2", 7)))
    unchanged_folders = table.folders(["a"])
    initial_folders = table.folders()
    table.upsert(rows(spark, (special_key, 5), ("e", 4)))
    assert table.folders(["a"]) == unchanged_folders and set(initial_folders) < set(
        table.folders()
    )
    assert content(spark, tmp_path) == [
        ("a", 1),
        (special_key, 5),
        (f"{special_key}2", 7),
        ("e", 4),
    ]
    assert content(spark, tmp_path, ["absent"]) == []


def test_delta_compaction_does_not_restore_deleted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 4)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.reconcile(
        None, spark.range(5000).selectExpr("string(id) as key", "int(id) as amount")
    )
    [base] = table.folders()
    for step in range(6):
        existing_df = table.read().filter(f"key = '{step}' or key is null")
        table.reconcile(existing_df, rows(spark, (None, -step)))
    assert table.folders()[0] == base and len(table.folders()) <= 4
    expected = [(None, -5), *[(str(amount), amount) for amount in range(6, 5000)]]
    assert table.read().orderBy("amount").collect() == expected

    superseded = {
        row.superseded for row in maintain_tables(spark, [str(tmp_path)]).collect()
    }
    compacted = StoredTable(spark, str(tmp_path))
    [folder] = compacted.folders()
    assert compacted.read().orderBy("amount").collect() == expected
    assert base in superseded and folder not in superseded and Path(base).exists()


def test_append_only_table_keeps_duplicates_and_limits_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 3)
    log = AppendOnlyTable(spark, str(tmp_path))
    for batch_id in range(6):
        log.add(rows(spark, ("a", 1), ("b", batch_id)), batch_id=batch_id)
    assert len(log.folders()) <= 3 and log.has_batch(5)
    assert content(spark, tmp_path) == [("a", 1)] * 6 + [("b", i) for i in range(6)]


def test_opening_folder_with_many_versions_does_not_list_manifests(
    spark, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(35):
        folder.replace_files({}, number=version)
    monkeypatch.delattr(FileSystemClient, "names")
    assert VersionedFolder(spark, str(tmp_path)).notes == {"number": 34}


def test_failed_write_preserves_previous_version_until_superseded(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    table.replace(rows(spark, ("a", 1)))
    [initial_folder] = table.folders()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows(spark, ("a", 2)).withColumn("amount", raise_error("stopped") + 1)
        )
    assert content(spark, tmp_path) == [("a", 1)]
    assert str(Path(initial_folder).parent) not in table.superseded()
    table.replace(rows(spark, ("b", 3)))
    assert content(spark, tmp_path) == [("b", 3)]
    assert str(Path(initial_folder).parent) in table.superseded()


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    for batch_id in range(3):
        table.append(rows(spark, ("a", batch_id)), batch_id=batch_id)
    table = StoredTable(spark, str(tmp_path))
    table.compact()
    assert (
        len(table.folders(["a"])) == 1 and table.has_batch(2) and not table.has_batch(3)
    )
    assert content(spark, tmp_path) == [("a", 0), ("a", 1), ("a", 2)]


def test_rejects_conflicting_commit_from_concurrent_writer(spark, tmp_path):
    first = make_stored_table(spark, tmp_path)
    second = make_stored_table(spark, tmp_path)
    first.append(rows(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        second.append(rows(spark, ("b", 2)))
    assert content(spark, tmp_path) == [("a", 1)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        make_stored_table(spark, tmp_path).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_cleanup_deletes_only_files_created_in_context(spark):
    def write_scratch():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing = write_scratch()
    with freeing_scratch(spark):
        scoped = [write_scratch(), *run_concurrently(spark, write_scratch)]
    assert [path.exists() for path in (existing, *scoped, write_scratch())] == [
        True,
        False,
        False,
        True,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_shared_folder_rejects_local_path_without_scheme_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(named_files, "runs_locally", lambda _: False)
    with pytest.raises(ValueError, match="local folder"):
        named_files.create_shared_folder(spark, str(tmp_path))
    assert named_files.create_shared_folder(spark, tmp_path.as_uri()).endswith(
        tmp_path.name
    )
