"""Read and write text files as a table of numbered lines: `file_name, line_no, line_text`.

Spark's CSV reader applies one header to all files, by position. Reading lines instead lets each
file have its own header, while large files are still split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.session import get_shuffle_partitions
from aislewise.sources import files
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table, create_local_df

# Columns that identify an input split.
SPLIT_COLUMNS = "uri", "split_start"

# Spark pads part numbers to five digits, so file names only sort correctly up to this many files.
_MAX_FILES = 100_000
# `write_lines` stores each file as a directory of ordered parts: csv=<file name hash>/part-<n>.
_PART_FILE_PATTERN = r"^csv=([0-9a-f]{32})/part-(\d+)[^/]*$"
_FILE_NAMES_PATH = "_archive/names"
# Spark strips a byte order mark (BOM) at the start of a file. Archived lines that start with a BOM
# or with the escape character `_GUARD` are therefore prefixed with `_GUARD`.
_GUARD, _BYTE_ORDER_MARK = "\x1b", "\ufeff"


def write_csv(df: DataFrame, folder: str, order_by: str) -> None:
    """Write CSV files with headers to a new directory, sorted by `order_by` within and across files.

    The `order_by` column is not written. Values are not trimmed, and are quoted if they contain a
    comma, quote or line break. Nulls and empty strings are both written as empty fields.
    """
    partitioned_df = df.repartitionByRange(order_by)
    if get_shuffle_partitions(df.sparkSession) > _MAX_FILES:
        partitioned_df = df.repartitionByRange(_MAX_FILES, order_by)
    writer = partitioned_df.sortWithinPartitions(order_by).drop(order_by).write
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer.option("maxRecordsPerFile", 0)
    writer.csv(
        folder,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        **whitespace_options,
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines as text files in a new directory, splitting large files across tasks.

    File names are stored in a sidecar table, so they can have any length and any characters.
    """
    text = F.col("line_text")
    name_hash = F.md5("file_name").alias("csv")
    needs_escape = text.startswith(_GUARD) | text.startswith(_BYTE_ORDER_MARK)
    escaped_text = (
        F.when(needs_escape, F.concat(F.lit(_GUARD), text))
        .otherwise(text)
        .alias("line_text")
    )
    escaped_df = lines.select(name_hash, "line_no", escaped_text)
    sorted_df = escaped_df.repartitionByRange("csv", "line_no").sortWithinPartitions(
        "csv", "line_no"
    )
    writer = sorted_df.select("csv", "line_text").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("csv").text(folder)
    file_names = lines.select("file_name").distinct().select(name_hash, "file_name")
    file_names.write.parquet(f"{folder}/{_FILE_NAMES_PATH}")


def _read_archived_file_names(spark: SparkSession, folder: str) -> DataFrame:
    schema = "csv string, file_name string"
    path = f"{folder}/{_FILE_NAMES_PATH}"
    if files.exists(spark, path):
        return read_table(spark, path, schema)
    return create_local_df(spark, [], schema)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def input_split_columns() -> list[Column]:
    """Return the file metadata columns that identify an input split, aliased to `SPLIT_COLUMNS`."""
    metadata_fields = "_metadata.file_path", "_metadata.file_block_start"
    return [
        F.col(field).alias(name) for field, name in zip(metadata_fields, SPLIT_COLUMNS)
    ]


def add_file_names(splits: DataFrame, path: str) -> DataFrame:
    """Add the `file_name` and an `archived` flag to the input splits under `path`."""
    spark = splits.sparkSession
    depth = files.resolve_hadoop_path(spark, files.qualify_path(spark, path))[1].depth()
    relative_path = F.regexp_extract(
        "uri", rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.+)$", 1
    )
    file_name = _percent_decode(
        F.coalesce(
            F.nullif(relative_path, F.lit("")), F.substring_index("uri", "/", -1)
        )
    )
    return (
        splits.withColumn("csv", F.regexp_extract(file_name, _PART_FILE_PATTERN, 1))
        .withColumn(
            "part", F.regexp_extract(file_name, _PART_FILE_PATTERN, 2).try_cast("long")
        )
        .join(_read_archived_file_names(spark, path), "csv", "left")
        .withColumn("archived", F.col("file_name").isNotNull())
        .withColumn("file_name", F.coalesce("file_name", file_name))
    )


def file_order_window() -> WindowSpec:
    """Return a window over each file's splits, ordered by part number and byte offset."""
    return Window.partitionBy("file_name").orderBy("part", "split_start")


def unescaped_line_text() -> Column:
    """Return `line_text` without the `write_lines` escape prefix; requires `archived`."""
    is_escaped = F.col("archived") & F.col("line_text").startswith(_GUARD)
    return F.when(is_escaped, F.substr("line_text", F.lit(2))).otherwise(
        F.col("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a directory, numbered from 1 per file.

    Lines are materialized with their position in their input split. Line numbers are then derived
    from cumulative line counts per split, which avoids sorting the lines.
    """
    files.require_path(spark, path)
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    position = F.monotonically_increasing_id().alias("place")
    lines = materialize(
        text_df.select(
            *input_split_columns(), position, F.col("value").alias("line_text")
        )
    ).df

    split_aggs = F.count("*").alias("n_lines"), F.max("place").alias("last_place")
    splits = add_file_names(lines.groupBy(*SPLIT_COLUMNS).agg(*split_aggs), path)
    offset = F.sum("n_lines").over(file_order_window()) - F.col("last_place")
    split_offsets = splits.select(
        *SPLIT_COLUMNS, "file_name", "archived", offset.alias("shift")
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    joined_df = lookup_join(lines, KeyedTable.computed(split_offsets, *SPLIT_COLUMNS))
    return joined_df.select(
        "file_name", line_no, unescaped_line_text().alias("line_text")
    )
