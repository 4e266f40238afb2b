"""Parse CSV event files by column name, validating each file against its own header."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.csv_fields import split_record, to_integer, unquote
from aislewise.functions.events import EVENT_WEIGHTS, event_weight
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.ordering import add_row_index
from aislewise.sources.scratch import materialize

REQUIRED_COLUMNS = ("event", "itemid", "visitorid")
ID_COLUMNS = ("visitorid", "itemid")
ORDER_COLUMNS = ("row_id", "timestamp", "timestamp_ms")

# Validation statuses of a line, in the order they are checked.
RECORD_STATUSES = ("empty", "malformed", "bad_id", "unknown_event", "loadable")
UNREADABLE_STATUSES = ("malformed", "bad_id", "bad_number")

_MAX_COLUMNS = 1000


def read_headers(lines: DataFrame) -> DataFrame:
    """Return `file_name, header_no, header_text, names` per file; `names` is empty if malformed."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )
    names = F.transform(split_record(F.col("header_text")), unquote)
    return first_lines.withColumn("names", F.coalesce(names, F.array()))


def add_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` column. The generator stops the optimizer inlining the split into filters."""
    return lines.withColumn(
        "fields", F.explode(F.array(split_record(F.col("line_text"))))
    )


class EventFiles:
    """Parser and validator for CSV files given as a DataFrame of `file_name, line_no, line_text`.

    If every file starts at the same `line_no`, pass it as `header_no` to avoid sorting the lines.
    """

    def __init__(self, lines: DataFrame, header_no: int | None = None):
        self.lines = lines
        missing = F.array_join(
            F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names"), ","
        )
        header_candidates = (
            lines if header_no is None else lines.where(F.col("line_no") == header_no)
        )
        headers = (
            read_headers(header_candidates)
            .drop("header_text")
            .withColumn("missing_columns", missing)
        )
        self._headers = KeyedTable.computed(headers, "file_name")

    def column_names(self, subset: Sequence[str] | None = None) -> list[str]:
        """Return the accepted files' column names by position, optionally limited to `subset`."""
        accepted = self._headers.df.where("missing_columns = ''")
        positions = accepted.select(F.posexplode("names").alias("place", "name"))
        name_filter = (
            F.col("name") != "" if subset is None else F.col("name").isin(list(subset))
        )
        names = (
            positions.where(name_filter)
            .groupBy("name")
            .agg(F.min("place").alias("place"))
        )
        rows = names.orderBy("place", "name").take(_MAX_COLUMNS + 1)
        if len(rows) > _MAX_COLUMNS:
            raise ValueError(
                f"The CSV headers name over {_MAX_COLUMNS} different columns"
            )
        return [row["name"] for row in rows]

    def rejected_files(self) -> DataFrame:
        """Return `file_name, missing_columns` for files whose header lacks a required column."""
        rejected = self._headers.df.where("missing_columns != ''")
        return rejected.select("file_name", "missing_columns")

    def records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return every data line with its validation status in `verdict` (null in rejected files).

        `event`, `visitorid` and `itemid` are typed; `values` holds the text of `columns`, in order.
        If `columns` includes a timestamp or `row_id` whose value is non-empty but not an integer,
        the status is `bad_number`.
        """
        column_aliases = {
            name: f"_place{i}" for i, name in enumerate([*REQUIRED_COLUMNS, *columns])
        }
        positions = {
            alias: (F.array_position("names", name) - 1).cast("int")
            for name, alias in column_aliases.items()
        }
        headers = self._headers.narrowed(
            lambda df: df.withColumns({**positions, "n_fields": F.size("names")}).drop(
                "names"
            )
        )
        lines = lookup_join(self.lines, headers).where(
            F.col("line_no") > F.col("header_no")
        )

        # Project these first: inside a conditional, Spark would re-evaluate them at every use.
        text_columns, integer_columns = {}, {}
        for name, alias in column_aliases.items():
            text_columns[f"{alias}_text"] = unquote(F.col(alias))
            if name in (*ID_COLUMNS, *ORDER_COLUMNS):
                integer_columns[f"{alias}_integer"] = to_integer(F.col(f"{alias}_text"))
        raw_columns = {
            alias: F.nullif(F.get("fields", alias), F.lit("")) for alias in positions
        }
        parsed = (
            add_parsed_fields(lines)
            .withColumns(raw_columns)
            .withColumns(text_columns)
            .withColumns(integer_columns)
        )

        def text_col(name: str) -> Column:
            return F.col(f"{column_aliases[name]}_text")

        def integer_col(name: str) -> Column:
            return F.col(f"{column_aliases[name]}_integer")

        def has_invalid_integer(names: Iterable[str]) -> Column:
            is_invalid = [
                (text_col(name) != "") & integer_col(name).isNull() for name in names
            ]
            return reduce(or_, is_invalid, F.lit(False))

        status = (
            F.when(F.col("missing_columns") != "", None)
            .when(F.col("line_text") == "", "empty")
            .when(~F.array_size("fields").eqNullSafe(F.col("n_fields")), "malformed")
            .when(has_invalid_integer(ID_COLUMNS), "bad_id")
            .when(
                has_invalid_integer(name for name in columns if name in ORDER_COLUMNS),
                "bad_number",
            )
            .when(text_col("event").isin(list(EVENT_WEIGHTS)), "loadable")
            .otherwise("unknown_event")
        )
        return parsed.select(
            *self.lines.columns,
            status.alias("verdict"),
            text_col("event").alias("event"),
            *[integer_col(name).alias(name) for name in ID_COLUMNS],
            F.array(*[text_col(name) for name in columns])
            .cast("array<string>")
            .alias("values"),
        )

    def audit(self) -> DataFrame:
        """Report whether each file is accepted, with its line counts by validation status."""
        counts = {"n_lines": F.count("*")}
        counts |= {
            f"n_{name}": F.count_if(F.col("verdict") == name)
            for name in RECORD_STATUSES
        }
        file_counts = (
            self.records()
            .groupBy("file_name")
            .agg(*[c.alias(n) for n, c in counts.items()])
        )
        return self._headers.df.join(file_counts, "file_name", "left").select(
            "file_name",
            (F.col("missing_columns") == "").alias("accepted"),
            "missing_columns",
            *[F.zeroifnull(name).alias(name) for name in counts],
        )

    def sorted_out(self, columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
        """Parse once and return the readable records and the rejected lines with their `reason`.

        The reason is one of `UNREADABLE_STATUSES`, `empty` or `rejected_file`.
        """
        reason = F.coalesce("verdict", F.lit("rejected_file"))
        is_readable = reason.isin("unknown_event", "loadable")
        rejected_text = F.when(~is_readable, F.col("line_text"))
        records = materialize(
            self.records(columns).withColumn("line_text", rejected_text)
        ).df
        rejected_lines = records.where(~is_readable).select(
            *self.lines.columns, reason.alias("reason")
        )
        return records.where(is_readable), rejected_lines


def to_numbered_interactions(records: DataFrame) -> DataFrame:
    """Convert loadable records to rated interactions, numbered in file name and line order."""
    rated = records.where(F.col("verdict") == "loadable").select(
        "file_name",
        "line_no",
        F.col("visitorid").alias("user_id"),
        F.col("itemid").alias("item_id"),
        event_weight(F.col("event")).alias("rating"),
    )
    numbered = add_row_index(rated, ["file_name", "line_no"], "row_id")
    return numbered.select("row_id", "file_name", "user_id", "item_id", "rating")
