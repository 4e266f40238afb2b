import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from aislewise.sources.commits import AppendTable
from aislewise.sources.tables import load_table
from aislewise.streaming import visits
from aislewise.streaming.feeds import create_replay_source, create_ordered_replay_source
from tests.support import Stopped, settings, sql, collect_sorted_tuples


def run_with_interruptions(monkeypatch, run_stream):
    """Fail after the second batch's first commit and before the third's, then run to completion."""
    original_commit = AppendTable.commit
    pending_failures = [("after", 1), ("before", 2)]

    def maybe_inject_failure(failure_point):
        if pending_failures[:1] == [failure_point]:
            pending_failures.pop(0)
            raise Stopped

    def commit_with_failures(self, commit_id, df):
        maybe_inject_failure(("before", commit_id))
        original_commit(self, commit_id, df)
        maybe_inject_failure(("after", commit_id))

    monkeypatch.setattr(AppendTable, "commit", commit_with_failures)
    while pending_failures:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    return run_stream()


def test_replay_source_orders_files_by_sort_column(spark, odd_shop, tmp_path):
    create_replay_source(
        load_table(spark, odd_shop, "visitor_events"), f"{tmp_path}/feed", ["row_id"]
    )
    part_files = sorted((tmp_path / "feed").glob("part-*"), key=os.path.getmtime)
    row_ids = [
        n
        for path in part_files
        for n in sorted(pq.read_table(path)["row_id"].to_pylist())
    ]
    assert len(part_files) >= 3 and row_ids == sorted(row_ids)


def test_ordered_replay_source_writes_complete_batches_sequentially(spark, tmp_path):
    source = create_ordered_replay_source(
        spark.range(9000).toDF("row_id"), f"{tmp_path}/feed"
    )
    part_files = sorted((tmp_path / "feed").glob("part-*"), key=os.path.getmtime)
    batches = [
        part_files[n : n + source.files_per_batch]
        for n in range(0, len(part_files), source.files_per_batch)
    ]
    row_ids = [
        n
        for batch in batches
        for n in sorted(pq.read_table(batch)["row_id"].to_pylist())
    ]
    assert len(batches) == 3 and row_ids == list(range(9000))
