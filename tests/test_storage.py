"""Tests for warehouse transactions, small-file I/O and scratch storage."""

import shutil
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelhouse.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from channelhouse.sources import files
from channelhouse.sources.catalog import materialize_table, read_table
from channelhouse.sources.datasets import load_table
from channelhouse.sources.filesystem import Folder
from channelhouse.sources.warehouse import ConcurrentWriteError, Transaction, Warehouse
from tests.support.rows import (
    collect_unordered_rows,
    message,
    read_tree,
    collect_rows,
    table,
    collect_values,
    write_tree,
)


def make_numbers_df(spark, *values):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias("n")
    )


def test_multi_table_commit_is_atomic_and_isolated(spark, warehouse, commit):
    commit(Transaction.replace, "left", make_numbers_df(spark, 1))
    pre_commit_df = warehouse.read("left")
    with warehouse.transaction() as transaction:
        transaction.replace("left", make_numbers_df(spark, 2))
        transaction.replace("right", transaction.read("left"))
        assert list(warehouse.snapshot().tables) == ["left"]
        assert collect_rows(warehouse.read("left")) == [(1,)]
    assert (
        collect_rows(warehouse.read("left"))
        == collect_rows(warehouse.read("right"))
        == [(2,)]
    )
    assert collect_rows(pre_commit_df) == [(1,)]


def test_failed_transaction_rolls_back_and_leaves_only_unused_folders(
    spark, warehouse, commit
):
    commit(Transaction.replace, "kept", make_numbers_df(spark, 1))
    with pytest.raises(PySparkException), warehouse.transaction("job") as transaction:
        transaction.append("kept", make_numbers_df(spark, 2))
        uncommitted_folder = transaction.folders("kept")[-1]
        transaction.append(
            "kept", spark.sql("SELECT CAST(raise_error('lost') AS INT) AS n")
        )
    assert collect_rows(warehouse.read("kept")) == [(1,)]
    assert not warehouse.has_committed("job")
    assert uncommitted_folder in warehouse.unused_folders()
    assert not set(warehouse.snapshot().folders("kept")) & set(
        warehouse.unused_folders()
    )


@pytest.mark.parametrize("reached_by", ["link", "copy"])
def test_relocated_warehouse_preserves_tables(
    spark, warehouse, commit, tmp_path, reached_by
):
    for value in (1, 2):
        commit(Transaction.replace, "kept", make_numbers_df(spark, value))
    write_tree(tmp_path / "warehouse", {"kept/notes.txt": b"not a write"})
    if reached_by == "link":
        (tmp_path / "other").symlink_to(tmp_path / "warehouse")
    else:
        shutil.copytree(tmp_path / "warehouse", tmp_path / "other")
    relocated = Warehouse(spark, tmp_path / "other")
    [active_folder], [unused_folder] = (
        relocated.snapshot().folders("kept"),
        relocated.unused_folders(),
    )
    assert active_folder.startswith(relocated.root) and collect_rows(
        relocated.read("kept")
    ) == [(2,)]
    assert collect_rows(spark.read.parquet(unused_folder)) == [(1,)]


def test_reopened_warehouse_recovers_progress_after_each_commit(spark, warehouse):
    for step in range(9):
        with warehouse.transaction("job", step):
            pass
        reopened = Warehouse(spark, warehouse.root)
        assert reopened.has_committed("job", step)
        assert not reopened.has_committed("job", step + 1)


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse, commit):
    with warehouse.transaction() as transaction:
        transaction.append("one", make_numbers_df(spark, 1))
        commit(Transaction.append, "other", make_numbers_df(spark, 2))
    assert set(warehouse.snapshot().tables) == {"one", "other"}
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as transaction:
        transaction.append("one", make_numbers_df(spark, 3))
        commit(Transaction.append, "one", make_numbers_df(spark, 4))
    assert sorted(collect_values(warehouse.read("one"), "n")) == [1, 4]


def test_ids_increase_monotonically_across_empty_append(spark, commit):
    first_ids, _, last_ids = (
        collect_values(
            commit(Transaction.append_with_ids, "log", spark.range(size).toDF("n")),
            "id",
        )
        for size in (20, 0, 20)
    )
    assert len({*first_ids, *last_ids}) == 40
    assert 0 < min(first_ids) <= max(first_ids) < min(last_ids)


def test_append_supports_schema_evolution(spark, warehouse, commit):
    commit(Transaction.append, "log", make_numbers_df(spark, 1))
    commit(
        Transaction.append,
        "log",
        make_numbers_df(spark, 2).withColumn("note", F.lit("new")),
    )
    assert collect_unordered_rows(warehouse.read("log")) == {
        (1, None): 1,
        (2, "new"): 1,
    }


def test_compaction_merges_small_writes_and_skips_large_ones(spark, warehouse, commit):
    commit(Transaction.append, "log", spark.range(50_000))
    for _ in range(3):
        commit(Transaction.append, "log", spark.range(1))
    large_folder = warehouse.snapshot().folders("log")[0]
    commit(Transaction.merge_small_writes, "log")
    assert warehouse.snapshot().folders("log")[:-1] == [large_folder]
    assert warehouse.read("log").count() == 50_003


def test_core_tables_start_empty_and_unknown_tables_raise(warehouse):
    assert warehouse.read("fct_messages").isEmpty()
    with pytest.raises(KeyError, match="no table"):
        warehouse.read("missing")


def test_load_table_reads_from_warehouse_root(spark, warehouse, commit):
    for message_id in (1, 2):
        batch_df = table(spark, "raw_messages", [message("shop", message_id)])
        commit(Transaction.append, "raw_messages", batch_df)
    raw_df = load_table(spark, warehouse.root, "raw_messages")
    assert sorted(collect_values(raw_df, "message_id")) == [1, 2]


def test_materialize_table_overwrites_catalog_table(spark):
    materialize_table(make_numbers_df(spark, 1, 2), "published")
    materialize_table(make_numbers_df(spark, 3), "published")
    assert collect_rows(read_table(spark, "published")) == [(3,)]


def test_files_round_trip_regardless_of_name_size_and_depth(spark, tmp_path):
    tree = {
        f"{top_dir}/{middle_dir}/{leaf_dir}/{name}": name.encode() * size
        for top_dir in ("a b", "_c")
        for middle_dir in ("x=1", "ጤና/only")
        for leaf_dir in ("%20", "[0]*")
        for size, name in enumerate(["empty.bin", ".hidden.bin", "other.txt"])
    }
    root = tmp_path / "odd root%20"
    files.write_files(
        spark.createDataFrame([*tree.items()], "path string, content binary"), root
    )
    assert read_tree(root) == tree
    listing_df = files.list_files(spark, root, ".bin")
    expected = sorted(
        (path, data) for path, data in tree.items() if path.endswith(".bin")
    )
    assert sorted(collect_rows(listing_df)) == [
        (path, len(data)) for path, data in expected
    ]
    assert sorted(collect_rows(files.read_files(listing_df, root))) == expected


def test_keep_going_reports_write_errors_and_writes_remaining_files(spark, tmp_path):
    root = write_tree(tmp_path / "root", {"taken": b"a file, not a folder"})
    rows = [
        ("fine", b"1"),
        ("../outside", b"2"),
        ("taken/below", b"3"),
        ("no content", None),
    ]
    files_df = spark.createDataFrame(rows, "path string, content binary")
    results = collect_rows(files.write_files(files_df, root, keep_going=True))
    assert [path for path, error in results if error is None] == ["fine"]
    assert set(read_tree(tmp_path)) == {"root/taken", "root/fine"}
    with pytest.raises(PySparkException):
        files.write_files(files_df, root)


def test_concurrent_remote_requests_preserve_result_order(tmp_path):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    assert list(files._map_requests(remote_fs, str, range(100))) == [
        str(n) for n in range(100)
    ]


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    before = Folder(spark, scratch_folder(spark, "test"))
    with scratch_scope():
        inside = Folder(spark, scratch_folder(spark, "test"))
        assert inside.exists()
    after = Folder(spark, scratch_folder(spark, "test"))
    assert [folder.exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_file_io_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(48, numPartitions=1).selectExpr(
        "string(id) AS path", "repeat(string(id % 10), 500000) AS content"
    )
    map_in_arrow = type(files_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_with_size_checks(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_checks)
    paths_df = files.write_files(files_df, str(tmp_path)).select("path")
    loaded_df = files.with_content(paths_df, str(tmp_path))
    checksum_columns = "path", F.md5("content")
    assert collect_unordered_rows(
        loaded_df.select(*checksum_columns)
    ) == collect_unordered_rows(files_df.select(*checksum_columns))
