"""Tests for CSV with multiline quoted fields. All files are synthetic, some intentionally malformed."""

import csv
import gzip
import random
from pathlib import Path

import pandas as pd
import pytest

from aislewise.operators import ordering
from aislewise.plans.reports import explore
from aislewise.sources import csv_records
from aislewise.sources.csv_records import read_records
from tests.support import settings, collect_sorted_tuples

HEADER = "timestamp,visitorid,note,event,itemid"
NOTE_PARTS = [
    "\n",
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    " ",
    "é",
    "0,1,,view,2",
    HEADER,
    '",x,"',
]


def write_text_file(tmp_path, text, file_name="log.csv"):
    (tmp_path / file_name).write_bytes(text.encode())
    return str(tmp_path / file_name)


def override_split_size(spark, n_bytes):
    split_conf = {"spark.sql.files.maxPartitionBytes": str(n_bytes)}
    return settings(
        spark, {**split_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    )


def test_multiline_records_are_assembled_within_input_partition(
    spark, tmp_path, monkeypatch
):
    original_materialize = csv_records.materialize
    materialized_tables = []

    def materialize_spy(df, **metrics):
        materialized_tables.append(original_materialize(df, **metrics))
        return materialized_tables[-1]

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    records = [f'{n},1,"a\r\n\n{n}",view,2' for n in range(50)]
    records_df = read_records(
        spark, write_text_file(tmp_path, "\n".join([HEADER, *records]))
    )
    assert collect_sorted_tuples(records_df, "line_no", "line_text") == [
        (1, HEADER),
        *zip(range(2, 152, 3), records),
    ]
    # Only the first record's three lines are deferred until the split's starting state is resolved.
    assert [table.count for table in materialized_tables] == [53, 3, 1]


def test_rejects_oversized_record_in_middle_of_split(spark, tmp_path):
    path = write_text_file(tmp_path, 'a,b\n1,"x"\n2,"' + "y\n" * 60 + '"\n3,z\n')
    with pytest.raises(ValueError, match="record in line 3 of log.csv has 125 bytes"):
        read_records(spark, path, record_bytes=124)


def test_sparse_positions_get_contiguous_indices_across_blocks_and_files(spark):
    df = spark.range(300).selectExpr("string(id % 11) AS file", "id * id * 7 AS line")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_rows = collect_sorted_tuples(
            ordering.add_row_index_by_position(df, "file", "line", "number")
        )
    assert indexed_rows == [
        (*row, index) for index, row in enumerate(collect_sorted_tuples(df))
    ]
