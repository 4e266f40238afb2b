import random
import time
from glob import glob
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aislewise.session import run_concurrently
from aislewise.sources import commits, files
from aislewise.sources.commits import AppendTable, HashPartitionedTable, UpsertTable
from aislewise.sources.scratch import materialize, new_scratch_path, scratch_scope
from aislewise.sources.tables import (
    load_table,
    create_local_df,
    table_path,
    build_range_filter,
    write_table,
)
from tests.support import collect_sorted_tuples, values

SCHEMA = "key int, value string"


def test_upsert_table_supports_updates_deletes_and_time_travel(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    batches = [
        [(1, "a"), (2, "b")],
        [(2, "c"), (3, "d")],
        [(1, "gone")],
        [(1, "e"), (3, "gone")],
    ]
    for commit_id, rows in enumerate(batches):
        table.commit(
            commit_id,
            create_local_df(spark, rows, SCHEMA),
            deleted=F.col("value") == "gone",
        )
    assert [
        dict(collect_sorted_tuples(table.read(before_commit)))
        for before_commit in range(5)
    ] == [
        {},
        {1: "a", 2: "b"},
        {1: "a", 2: "c", 3: "d"},
        {2: "c", 3: "d"},
        {1: "e", 2: "c"},
    ]
    assert not any("commit-0000000000" in path for path in table.read().inputFiles())


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    incomplete_commit_writer = create_local_df(spark, [(1, "lost")], SCHEMA).write
    incomplete_commit_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    incomplete_commit_writer.parquet(f"{tmp_path}/commit-0000000000")
    assert collect_sorted_tuples(table.read()) == [] and table.next_commit() == 0
    for value in ("kept", "repeated"):
        table.commit(0, create_local_df(spark, [(1, value)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(1, "kept")]


def test_write_table_overwrites_only_table_directories(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    assert write_table(spark.range(2), f"{tmp_path}/table").count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_detects_unexpected_file_among_many_part_files(
    spark, tmp_path, monkeypatch
):
    file_names = [*(f"part-{index}.parquet" for index in range(3000)), "notes.txt"]
    monkeypatch.setattr(files, "list_names", lambda *_: iter(file_names))
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))


def test_write_json_overwrites_file_and_changes_fingerprint(spark, tmp_path):
    path = f"{tmp_path}/records/a.json"
    assert (
        files.read_json(spark, path) is None and files.fingerprint(spark, path) is None
    )
    files.write_json(spark, path, {"old": 1})
    old_fingerprint = files.fingerprint(spark, path)
    files.write_json(spark, path, {"new": None})
    assert files.read_json(spark, path) == {"new": None}
    assert list(files.list_names(spark, f"{tmp_path}/records")) == ["a.json"]
    assert (
        old_fingerprint
        != files.fingerprint(spark, path)
        == files.fingerprint(spark, path)
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    table = materialize(spark.range(4), total=F.sum("id"))
    assert (table.count, table.metrics) == (4, {"total": 6})
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert table.path.startswith(checkpoint_dir) and files.exists(spark, table.path)
    table.discard()
    assert not files.exists(spark, table.path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner_table,) = run_concurrently(spark, lambda: materialize(outer_table.df))
    assert files.exists(spark, outer_table.path) and not files.exists(
        spark, inner_table.path
    )


def test_load_table_raises_on_missing_columns(spark, tmp_path):
    write_table(
        spark.range(1).toDF("erasure_id"), table_path(tmp_path, "erasure_requests")
    )
    with pytest.raises(ValueError, match="requested_at, visitorid"):
        load_table(spark, str(tmp_path), "erasure_requests")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_read_skips_commits_before_latest_snapshot(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=4)
    for commit_id in range(6):
        table.commit(
            commit_id, create_local_df(spark, [(commit_id % 3, commit_id)], schema)
        )
    with patch.object(
        commits, "is_finished", wraps=commits.is_finished
    ) as is_finished_spy:
        assert collect_sorted_tuples(table.read()) == [(0, 3), (1, 4), (2, 5)]
    assert {int(call.args[1][-10:]) for call in is_finished_spy.call_args_list} == {
        4,
        5,
    }


def test_range_filter_covers_all_ranges_and_excludes_large_gap(spark):
    ranges = [(n, n + 1) for n in range(0, 400, 4)] + [(5, 30), (900, 900)]
    matched_ids = set(
        values(spark.range(-5, 1000).where(build_range_filter(ranges, "id")), "id")
    )
    assert matched_ids >= {
        n for lower, upper in ranges for n in range(lower, upper + 1)
    }
    assert matched_ids <= {*range(398), 900}


def test_fetch_returns_latest_rows_across_commits_of_different_sizes(spark, tmp_path):
    table = HashPartitionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3, rows_per_file=8
    )
    rng, expected = random.Random(0), {}
    assert (
        collect_sorted_tuples(table.fetch(create_local_df(spark, [(1,)], "key int")))
        == []
    )
    for commit_id, size in enumerate([20, 70, 0, 3, 45]):
        keys = rng.sample(range(90), size)
        rows = [
            (key, rng.choice(["gone", f"a{commit_id}", f"b{commit_id}"]))
            for key in keys
        ]
        table.commit(
            commit_id,
            create_local_df(spark, rows, SCHEMA),
            deleted=F.col("value") == "gone",
        )
        expected = {
            key: value
            for key, value in (expected | dict(rows)).items()
            if value != "gone"
        }

        lookup_keys = [*rng.choices(range(100), k=9), None]
        fetched_df = table.fetch(
            create_local_df(spark, zip(lookup_keys * 2), "key bigint")
        )
        assert collect_sorted_tuples(fetched_df) == sorted(
            row for row in expected.items() if row[0] in lookup_keys
        )
    assert collect_sorted_tuples(table.fetch(spark.range(100).toDF("key"))) == sorted(
        expected.items()
    )
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert (
        collect_sorted_tuples(table.fetch(create_local_df(spark, [], "key int"))) == []
    )


def test_fetch_reads_only_files_containing_requested_keys(spark, tmp_path):
    table = HashPartitionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], rows_per_file=20
    )
    for commit_id, value in enumerate(["old", "new"]):
        rows = [(key, value) for key in range(400 - 100 * commit_id)]
        table.commit(commit_id, create_local_df(spark, rows, SCHEMA))
    part_files = list(tmp_path.glob("commit-*/part-*"))
    unmatched_files = [
        path
        for path in part_files
        if not {7, 8} & set(pq.read_table(path)["key"].to_pylist())
    ]
    assert len(part_files) == 35 and len(unmatched_files) >= 31
    for path in unmatched_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not a Parquet file")
    assert collect_sorted_tuples(table.fetch(spark.range(7, 9).toDF("key"))) == [
        (7, "new"),
        (8, "new"),
    ]


def test_shuffle_files_are_cleaned_up_after_materialize(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 30
    assert materialize(spark.range(1000).repartition(3, "id")).count == 1000
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
