"""Column type inference and summary statistics for arbitrary CSV files with headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.csv_fields import TYPES, to_number, type_rank, unquote
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.statistics import describe_groups
from aislewise.sources.event_csv import read_headers, add_parsed_fields
from aislewise.sources.scratch import materialize

_COLUMN_KEYS = ["file_name", "column_no"]


def describe_columns(lines: DataFrame) -> DataFrame:
    """Profile `file_name, line_no, line_text` rows, returning one row per column of each file.

    Empty lines, malformed lines and repeated headers are skipped and counted. A column's type is
    inferred from all its non-null values, and statistics are computed for numeric columns only.
    Files with an empty or malformed header produce no rows.
    """
    headers = KeyedTable.computed(
        read_headers(lines).where("header_text != ''"), "file_name"
    )
    records = add_parsed_fields(
        lookup_join(lines, headers).where("line_no > header_no")
    )
    is_data_row = F.expr(
        "line_text NOT IN ('', header_text) AND size(fields) = size(names)"
    )
    # Each skipped line produces a single row with a null column position.
    fields = records.select(
        "file_name", F.posexplode_outer(F.when(is_data_row, F.col("fields")))
    )
    values = fields.select("file_name", F.col("pos") + 1, unquote(F.col("col")))
    text_counts = (
        values.toDF(*_COLUMN_KEYS, "text")
        .groupBy(*_COLUMN_KEYS, "text")
        .agg(F.count("*").alias("n"))
    )
    text = F.col("text")
    parsed_cols = {"rank": type_rank(text), "value": to_number(text)}
    value_counts = materialize(text_counts.withColumns(parsed_cols).drop("text")).df

    skipped_counts = value_counts.where("column_no IS NULL").selectExpr(
        "file_name", "n AS n_skipped"
    )
    column_summary = value_counts.groupBy(_COLUMN_KEYS).agg(
        F.max("rank").alias("rank"),
        F.expr("sum(n) FILTER (WHERE rank IS NOT NULL) AS n_filled"),
        F.expr("sum(n) FILTER (WHERE rank IS NULL) AS n_null"),
    )
    column_summary = KeyedTable.computed(column_summary, *_COLUMN_KEYS)
    numeric_columns = column_summary.narrowed(
        lambda df: df.where(F.col("rank") < TYPES.index("string"))
    )
    statistics = describe_groups(
        lookup_join(value_counts, numeric_columns, how="left_semi"), _COLUMN_KEYS
    )

    header_fields = headers.df.select("file_name", F.posexplode("names"))
    columns_df = header_fields.selectExpr(
        "file_name", "pos + 1 AS column_no", "col AS column_name"
    )
    data_type = F.coalesce(F.get(F.lit(list(TYPES)), "rank"), F.lit("string")).alias(
        "data_type"
    )
    count_cols = [
        F.zeroifnull(name).alias(name) for name in ("n_skipped", "n_filled", "n_null")
    ]
    profile_df = columns_df.join(skipped_counts, "file_name", "left").join(
        column_summary.df, _COLUMN_KEYS, "left"
    )
    return profile_df.select(*columns_df.columns, data_type, *count_cols).join(
        statistics, _COLUMN_KEYS, "left"
    )
