import gzip

import pytest
from aislewise.plans.reports import explore
from aislewise.sources.csv_files import read_lines, write_lines
from aislewise.sources.event_log import read_event_log
from aislewise.sources.tables import load_table
from tests.odd_shop import CSV_FILES
from tests.support import settings, collect_sorted_tuples, values


def write_csv_folder(tmp_path, **files):
    csv_dir = tmp_path / "csv files"
    csv_dir.mkdir()
    for name, lines in files.items():
        (csv_dir / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(csv_dir)


def test_archived_lines_round_trip_regardless_of_file_name(spark, odd_shop, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_lines(load_table(spark, odd_shop, "event_csv_lines"), f"{tmp_path}/files")
    expected = [
        (file_name, line_no, line)
        for file_name, lines in CSV_FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_tuples(read_lines(spark, f"{tmp_path}/files")) == sorted(
        expected
    )


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 3001)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        lines_df = read_lines(
            spark, write_csv_folder(tmp_path, **{"a b+c": lines}) + "/a b+c.csv"
        )
    assert collect_sorted_tuples(lines_df) == [
        ("a b+c.csv", n, line) for n, line in enumerate(lines, start=1)
    ]


def test_reads_gzipped_csv_with_bom_and_crlf(spark, tmp_path):
    text = "﻿timestamp,visitorid,event,itemid,order.id\r\n5,1,view,2,\r\n\r\n,,other,3,x\r\n"
    (tmp_path / "log.csv.gz").write_bytes(gzip.compress(text.encode()))
    events_df = read_event_log(spark, f"{tmp_path}/log.csv.gz", extra_columns=True)
    assert events_df.columns == [
        "row_id",
        "timestamp_ms",
        "visitorid",
        "event",
        "itemid",
        "order.id",
    ]
    assert collect_sorted_tuples(events_df) == [
        (0, 5, 1, "view", 2, None),
        (1, None, None, "other", 3, "x"),
    ]


def test_preserves_existing_row_ids(spark, tmp_path):
    csv_dir = write_csv_folder(
        tmp_path, log=["row_id,visitorid,event,itemid", "70,1,view,2"]
    )
    assert collect_sorted_tuples(read_event_log(spark, csv_dir)) == [(70, 1, "view", 2)]


def test_malformed_line_raises_unless_skip_bad_input_is_set(spark, tmp_path):
    csv_dir = write_csv_folder(
        tmp_path, log=["visitorid,event,itemid", "1,view", "1,view,2"]
    )
    with pytest.raises(ValueError, match="line 2 of log.csv: malformed"):
        read_event_log(spark, csv_dir)
    assert collect_sorted_tuples(
        read_event_log(spark, csv_dir, skip_bad_input=True)
    ) == [(0, 1, "view", 2)]


@pytest.mark.parametrize("column", ["timestamp", "row_id"])
@pytest.mark.parametrize("value", ["2025-03-03", "1433221332117.0"])
def test_rejects_unparseable_timestamp_or_row_id(spark, tmp_path, column, value):
    csv_dir = write_csv_folder(
        tmp_path, log=[f"{column},visitorid,event,itemid", f"{value},1,view,2"]
    )
    with pytest.raises(ValueError, match="line 2 of log.csv: bad_number"):
        read_event_log(spark, csv_dir)


def test_reads_very_wide_file_when_extra_columns_are_not_requested(spark, tmp_path):
    extra_columns = "".join(f",c{index}" for index in range(1200))
    csv_dir = write_csv_folder(
        tmp_path,
        log=[f"visitorid,event,itemid{extra_columns}", f"1,view,2{extra_columns}"],
    )
    assert collect_sorted_tuples(read_event_log(spark, csv_dir)) == [(0, 1, "view", 2)]


def test_exploration_describes_extra_numeric_columns(spark, tmp_path):
    lines = [
        "timestamp,visitorid,event,itemid,price,n,note",
        "5,1,view,2,1.5,3,7",
        "6,1,view,2,2,,x",
    ]
    explore(spark, write_csv_folder(tmp_path, log=lines), f"{tmp_path}/report")
    means = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report/describe_numeric"), "column_name", "mean"
    )
    assert dict(means) == {
        "timestamp_ms": 5.5,
        "visitorid": 1,
        "itemid": 2,
        "price": 1.75,
        "n": 3,
    }
