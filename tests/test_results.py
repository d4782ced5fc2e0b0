"""Tests for result storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.samples import create_df
from tieout.filesystem import SUPERSEDED_DIR, Folder
from tieout.operators.changes import DELETED_COLUMN
from tieout.scratch import get_checkpoint_folder, stage, temporary_stages
from tieout.sources import results
from tieout.sources.results import Append, Merge, Result


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, "key string, value int")


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_active_files(location: Path, pattern: str) -> list[Path]:
    return [
        file for file in location.rglob(pattern) if SUPERSEDED_DIR not in file.parts
    ]


def test_keep_others_preserves_table_order(spark, rows, tmp_path):
    Result(spark, tmp_path).save({"B": rows(("b", 1)), "A": rows(("a", 1))})
    Result(spark, tmp_path).save({"C": rows(), "B": rows(("b", 2))}, keep_others=True)
    result = Result(spark, tmp_path)
    assert result.names == ["B", "A", "C"]
    assert [result.read(name).collect() for name in result.names] == [
        [("b", 2)],
        [("a", 1)],
        [],
    ]
    assert result.save({"C": result.read("A")}).names == ["C"]


def test_failed_save_preserves_previous_result(spark, rows, tmp_path):
    Result(spark, tmp_path).save({"A": rows(("a", 1)), "B": rows(("b", 1))})
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("int").alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        Result(spark, tmp_path).save({"A": rows(("a", 2)), "B": failing_df})
    assert_same_rows(Result(spark, tmp_path).read("A"), [("a", 1)])


def test_rejects_concurrent_writer(spark, rows, tmp_path):
    first_writer = Result(spark, tmp_path)
    second_writer = Result(spark, tmp_path)
    first_writer.save({"A": rows(("a", 1))})
    with pytest.raises(FileExistsError):
        second_writer.save({"A": rows(("a", 2))})


def test_rejects_path_traversal_in_table_name(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="table name"):
        Result(spark, tmp_path).save({"../A": rows()})


@pytest.mark.parametrize("most_writes", [2, 24])
def test_merge_upserts_and_deletes_by_key(
    spark, rows, tmp_path, monkeypatch, most_writes
):
    monkeypatch.setattr(results, "MOST_WRITES", most_writes)
    result = Result(spark, tmp_path)
    for batch in (
        [("a", 1), ("b", 1), (None, 1), ("c", 1)],
        [("a", None), (None, 2)],
        [("b", None)],
        [("a", 3)],
    ):
        result.update(
            {
                "T": Merge(
                    rows(*batch).withColumn(DELETED_COLUMN, F.isnull("value")), ["key"]
                )
            }
        )
    expected = [("a", 3), (None, 2), ("c", 1)]
    assert_same_rows(Result(spark, tmp_path).read("T"), expected)
    assert_same_rows(spark.read.parquet(result.compact().path("T")), expected)


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    for batch_id in (0, 1, 1):
        Result(spark, tmp_path).update({"T": Append(rows(("a", batch_id)))}, batch_id)
    assert_same_rows(Result(spark, tmp_path).read("T"), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="behind"):
        Result(spark, tmp_path).update({"T": Append(rows())}, 0)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "xlsx"])
def test_rerun_overwrites_tables_and_preserves_unrelated_files(
    spark, rows, tmp_path, file_format
):
    unrelated_files = [tmp_path / "notes.txt", tmp_path / "T" / "_mine.txt"]
    for path in unrelated_files:
        path.parent.mkdir(exist_ok=True)
        path.write_text("keep")
    Result(spark, tmp_path).save(
        {"T": rows(("a", 1), ("b", 1)), "Gone": rows(("c", 1))}, file_format=file_format
    )
    Result(spark, tmp_path).save({"T": rows(("a", 2))}, file_format=file_format)

    [file] = list_active_files(tmp_path, f"*.{file_format}")
    assert file.parent == tmp_path / "T" and all(
        path.exists() for path in unrelated_files
    )
    assert_same_rows(
        Result(spark, tmp_path).read("T").select("key", "value"), [("a", 2)]
    )
    if file_format == "parquet":
        assert_same_rows(spark.read.parquet(str(tmp_path / "T")), [("a", 2)])


def test_recovers_from_crash_after_commit(spark, rows, tmp_path, monkeypatch):
    Result(spark, tmp_path).save({"T": rows(("a", 1))})
    with monkeypatch.context() as patch:
        patch.setattr(Result, "_settle", lambda _: None)
        Result(spark, tmp_path).save({"T": rows(("a", 2))})
    assert_same_rows(Result(spark, tmp_path).read("T"), [("a", 2)])
    assert len(list_active_files(tmp_path, "*.parquet")) == 1


@pytest.mark.parametrize("renames", range(6))
def test_recovers_from_crash_between_commit_renames(
    spark, rows, tmp_path, monkeypatch, renames
):
    Result(spark, tmp_path).save({"T": rows(("a", 1)), "Gone": rows(("b", 1))})
    unrelated_files = [tmp_path / "T" / "v2 notes", tmp_path / "Gone" / "v12"]
    original_rename = Folder.rename
    remaining_renames = [1] * renames
    for path in unrelated_files:
        path.write_text("keep")
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder,
            "rename",
            lambda *args: remaining_renames.pop() and original_rename(*args),
        )
        Result(spark, tmp_path).save({"T": rows(("a", 2))})
    assert_same_rows(Result(spark, tmp_path).read("T"), [("a", 2)])
    assert len(list_active_files(tmp_path, "*.parquet")) == 1 and all(
        path.read_text() == "keep" for path in unrelated_files
    )


def test_overwrite_uses_constant_number_of_file_operations(
    spark, tmp_path, monkeypatch
):
    original_entry, calls = Folder._entry, []
    monkeypatch.setattr(
        Folder,
        "_entry",
        lambda folder, name: calls.append(name) or original_entry(folder, name),
    )

    def count_file_operations(num_files: int) -> int:
        calls.clear()
        for _ in range(2):
            Result(spark, tmp_path / str(num_files)).save(
                {"T": spark.range(100, numPartitions=num_files)}
            )
        assert (
            len(list_active_files(tmp_path / str(num_files), "*.parquet")) == num_files
        )
        return len(calls)

    assert count_file_operations(1) == count_file_operations(40)


def test_next_save_supersedes_uncommitted_files(spark, rows, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Result, "_commit", lambda *_: None)
        Result(spark, tmp_path).save({"T": rows(("a", 1))}, file_format="csv")
    Result(spark, tmp_path).save({"T": rows(("a", 2))}, file_format="csv")
    assert [file.read_text() for file in list_active_files(tmp_path, "*.csv")] == [
        "key,value\na,2\n"
    ]


def test_deletes_only_files_written_by_same_instance(spark, rows, tmp_path):
    Result(spark, tmp_path).save({"T": rows(("a", 1))}, file_format="csv")
    result = Result(spark, tmp_path)
    for value in (2, 3):
        result.save({"T": rows(("a", value))}, file_format="csv")
    assert [file.read_text() for file in tmp_path.glob("_superseded/T.*/v*")] == [
        "key,value\na,1\n"
    ]


def test_temporary_stages_use_checkpoint_dir_and_are_deleted_on_exit(spark, rows):
    with temporary_stages():
        file = local(stage(rows(("a", 1)), "test").inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
