"""Table schemas and helpers for reading and writing Parquet tables."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.sources import files

EVENT_SCHEMA = (
    "row_id bigint, timestamp_ms bigint, visitorid bigint, event string, itemid bigint"
)

SCHEMAS = {
    "visitor_events": EVENT_SCHEMA,
    "incoming_events": EVENT_SCHEMA,
    "event_csv_lines": "file_name string, line_no bigint, line_text string",
    "user_vectors": "user_id bigint, model_version bigint, vec array<float>",
    "item_vectors": "item_id bigint, model_version bigint, vec array<float>",
    "dense_layers": "model_version bigint, layer int, unit int, weights array<double>, bias double",
    "model_versions": (
        "model_version bigint, run_id string, embedding_dim int, epochs int, "
        "is_production boolean, registered_at timestamp_ntz"
    ),
    "run_metrics": "run_id string, metric string, metric_value double, logged_at timestamp_ntz",
    "logged_predictions": (
        "test_row_id bigint, model_version bigint, user_id bigint, item_id bigint, "
        "rating double, prediction double, scored_at timestamp_ntz"
    ),
    "ranking_candidates": (
        "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz"
    ),
    "erasure_requests": "erasure_id bigint, visitorid bigint, requested_at timestamp_ntz",
}

# Matches the directory entries left by a complete or partial Spark Parquet write.
_TABLE_ENTRY_PATTERN = re.compile(
    r"\.?(part-.*\.parquet|_SUCCESS|_temporary|__magic.*)(\.crc)?"
)

# Inclusive integer ranges, as (min, max) pairs.
Ranges = Sequence[Sequence[int]]
_MAX_RANGES = 32


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a named table with its declared schema; raise `ValueError` if a column is missing."""
    path = table_path(data_dir, name)
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    table = read_table(spark, path)
    require_columns(table, expected_schema.names, f"The table {path}")
    return table if table.schema == expected_schema else table.to(expected_schema)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table; raise `FileNotFoundError` if it does not exist."""
    files.require_path(spark, path)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads the written data.

    Refuses to overwrite anything but a Parquet table, so a mistyped path cannot destroy other data.
    """
    spark = df.sparkSession
    require_replaceable(spark, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything but a Parquet table written by Spark."""
    for name in files.list_names(spark, path):
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Not overwriting {path}: {name} is no part of a Spark table"
            )


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the write to `path` completed, as shown by its `_SUCCESS` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def compute_key_ranges(
    changes: DataFrame, key: str, bounds: Sequence[int | None] = ()
) -> Ranges:
    """Return a small set of ranges that covers all keys in `changes`.

    Pass the minimum and maximum key as `bounds`, if known, to avoid an extra scan.
    """
    min_max_exprs = F.min(key), F.max(key)
    low, high = bounds or changes.agg(*min_max_exprs).first()
    if low is None:
        return []
    buckets = changes.groupBy(F.width_bucket(key, F.lit(low), F.lit(high), _MAX_RANGES))
    return [
        (min_key, max_key)
        for _, min_key, max_key in buckets.agg(*min_max_exprs).collect()
    ]


def build_range_filter(ranges: Ranges, key: str) -> Column:
    """Build a predicate for Parquet data skipping, merging ranges across all but the widest gaps."""
    if not ranges:
        return F.lit(False)
    lows, highs = zip(*sorted(map(tuple, ranges)))
    gaps = [
        (end, start)
        for end, start in zip(accumulate(highs, max), lows[1:])
        if start > end + 1
    ]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [lows[0], *(bound for gap in widest_gaps for bound in gap), max(highs)]
    return reduce(or_, map(F.col(key).between, bounds[::2], bounds[1::2]))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise `ValueError` listing any of `columns` that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has known size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
