"""Read an event log from a Parquet table or from CSV files with headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.csv_fields import TYPES, to_integer, type_rank
from aislewise.operators.ordering import add_row_index_by_position
from aislewise.sources import files
from aislewise.sources.csv_records import read_records
from aislewise.sources.event_csv import (
    ID_COLUMNS,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    UNREADABLE_STATUSES,
    EventFiles,
)
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table, require_columns

_PARQUET_MAGIC = b"PAR1"
_KNOWN_COLUMNS = (*ORDER_COLUMNS, *REQUIRED_COLUMNS)


def read_event_log(
    spark: SparkSession,
    path: str,
    skip_bad_input: bool = False,
    *,
    extra_columns: bool = False,
    own_row_ids: bool = False,
) -> DataFrame:
    """Read the event log at `path`, renaming a `timestamp` column to `timestamp_ms`.

    For CSV, columns beyond the five standard ones are read only if `extra_columns` is set. Quoted
    fields may contain line breaks. A missing `row_id` is generated from record order, unless
    `own_row_ids` requires the input to provide it.

    Raises `FileNotFoundError` if the input is missing and `ValueError` if a required column is.
    Unless `skip_bad_input` is set, also raises `ValueError` for a rejected file, an unreadable
    record or an unclosed quote.
    """
    files.require_path(spark, path)
    if files.read_leading_bytes(spark, path, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        events = read_table(spark, path)
    else:
        records, column_names = _load_readable_records(
            spark, path, skip_bad_input, extra_columns
        )
        if own_row_ids and "row_id" not in column_names:
            raise ValueError(
                f"{path} has no row_id, so new events cannot be told from resent ones"
            )
        events = to_typed_events(records, column_names)
    require_columns(events, ["row_id", *REQUIRED_COLUMNS], f"The event log {path}")
    return _rename_timestamp_column(events)


def read_csv_verbatim(spark: SparkSession, path: str) -> DataFrame:
    """Read all records and columns of CSV event files, prepending a zero-based `record_no`.

    Timestamps and IDs are cast to integers and empty fields become null; other text is unchanged.
    Raises the same errors as `read_event_log`.
    """
    records, column_names = _load_readable_records(
        spark, path, skip_bad_input=False, extra_columns=True
    )
    if "record_no" in column_names:
        raise ValueError(f"{path} has a column record_no of its own")
    columns = {
        name: F.nullif(F.col("values")[i], F.lit(""))
        for i, name in enumerate(column_names)
    }
    events = _add_row_numbers(records, _cast_integer_columns(columns), "record_no")
    require_columns(events, REQUIRED_COLUMNS, f"The event log {path}")
    return _rename_timestamp_column(events)


def read_incoming_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events to match against a log by `row_id`; raise `ValueError` if any has no `row_id`."""
    events = read_event_log(spark, path, own_row_ids=True)
    if not events.where("row_id IS NULL").isEmpty():
        raise ValueError(f"Some events of {path} have no row_id")
    return events


def to_typed_events(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Convert readable CSV records to typed events, generating `row_id` by line order if absent.

    An extra column is inferred as `bigint` or `double` if all its non-empty values have that type.
    """
    columns = {name: F.col("values")[i] for i, name in enumerate(column_names)}
    extra_names = [name for name in column_names if name not in _KNOWN_COLUMNS]
    type_ranks = (
        extra_names
        and records.agg(
            *[F.max(type_rank(columns[name])) for name in extra_names]
        ).first()
    )
    for name, rank in zip(extra_names, type_ranks):
        columns[name] = columns[name].try_cast(
            "string" if rank is None else TYPES[rank]
        )
    columns = _cast_integer_columns(columns)
    if "row_id" in column_names:
        return records.select([column.alias(name) for name, column in columns.items()])
    # Materialize because the log is read repeatedly.
    return materialize(_add_row_numbers(records, columns, "row_id")).df


def _load_readable_records(
    spark: SparkSession, path: str, skip_bad_input: bool, extra_columns: bool
) -> tuple[DataFrame, list[str]]:
    event_files = EventFiles(
        read_records(spark, path, strict=not skip_bad_input), header_no=1
    )
    if not skip_bad_input and (invalid := event_files.rejected_files().first()):
        raise ValueError(
            f"{invalid.file_name} lacks required columns: {invalid.missing_columns}"
        )
    column_names = event_files.column_names(None if extra_columns else _KNOWN_COLUMNS)
    records, rejected_lines = event_files.sorted_out(column_names)
    if not skip_bad_input and (
        invalid := rejected_lines.where(
            F.col("reason").isin(*UNREADABLE_STATUSES)
        ).first()
    ):
        raise ValueError(
            f"Cannot read line {invalid.line_no} of {invalid.file_name}: {invalid.reason}"
        )
    return records, column_names


def _cast_integer_columns(columns: Mapping[str, Column]) -> dict[str, Column]:
    integer_names = {*ORDER_COLUMNS, *ID_COLUMNS}
    return {
        name: to_integer(text) if name in integer_names else text
        for name, text in columns.items()
    }


def _add_row_numbers(
    records: DataFrame, columns: Mapping[str, Column], output_col: str
) -> DataFrame:
    typed_columns = [column.alias(name) for name, column in columns.items()]
    nested = records.select(
        "file_name", "line_no", F.struct(*typed_columns).alias("record")
    )
    numbered = add_row_index_by_position(nested, "file_name", "line_no", "number")
    return numbered.select(F.col("number").alias(output_col), "record.*")


def _rename_timestamp_column(events: DataFrame) -> DataFrame:
    if "timestamp_ms" in events.columns:
        return events
    return events.withColumnRenamed("timestamp", "timestamp_ms")
