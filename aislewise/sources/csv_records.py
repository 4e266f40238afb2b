"""Splittable reader for CSV records whose quoted fields contain line breaks.

Spark's multi-line mode reads each file in a single task, because a task that starts mid-file cannot
tell whether it is inside quotes. Here each split is scanned once for both possible start states. A
prefix scan over the splits of a file then resolves the actual state. Records that are the same in
both states are merged within the task, so only the lines of the few remaining ones are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.csv_fields import ends_inside_quotes
from aislewise.functions.vectors import run_starts
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources import files
from aislewise.sources.csv_files import (
    SPLIT_COLUMNS,
    file_order_window,
    add_file_names,
    input_split_columns,
    unescaped_line_text,
)
from aislewise.sources.scratch import materialize

DEFAULT_RECORD_BYTES = 64 << 20

# For each split start state (outside or inside quotes), track whether a line ends inside quotes and
# the position of its record's first line, or -1 if the record starts in an earlier split.
_ASSUMED = "outside", "inside"
_SCANNED = (
    "line_text string, place bigint, n_lines bigint, is_whole boolean, "
    + ", ".join(
        f"open_if_{state} boolean, first_if_{state} bigint" for state in _ASSUMED
    )
)


def read_records(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    record_bytes: int = DEFAULT_RECORD_BYTES,
) -> DataFrame:
    """Return `file_name, line_no, line_text` for each record in a file or directory tree.

    A record ends at an LF, CRLF or CR outside quotes and takes the 1-based number of its first
    line. Line breaks inside quotes are preserved. Raises `ValueError` for a multi-line record
    larger than `record_bytes`, or for an unclosed quote. If `strict` is false, each line from the
    unclosed quote onward is returned as a separate record instead.
    """
    files.require_path(spark, path)
    scan = partial(_scan_splits, record_bytes=record_bytes)
    scanned = _read_scanned_lines(spark, path).mapInArrow(
        scan, f"uri string, split_start bigint, {_SCANNED}"
    )
    lines = materialize(scanned, any_open=F.bool_or("open_if_outside"))
    splits = KeyedTable.computed(_resolve_split_states(lines.df, path), *SPLIT_COLUMNS)
    numbered = lookup_join(lines.df, splits).select(
        "file_name",
        "unclosed_no",
        "is_whole",
        (F.col("first_no") + F.col("place")).alias("own_no"),
        F.coalesce(_record_start_line_no(), "inherited_no").alias("line_no"),
        _select_by_start_state("open").alias("is_open"),
        unescaped_line_text().alias("line_text"),
    )
    trimmed_text = F.rtrim("line_text", F.lit("\r\n")).alias("line_text")
    line_columns = "file_name", F.col("own_no").alias("line_no"), trimmed_text
    if not lines.metrics["any_open"]:
        return numbered.select(*line_columns)
    if strict and (unclosed := splits.df.where("unclosed_no IS NOT NULL").first()):
        raise ValueError(
            f"A quote in line {unclosed.unclosed_no} of {unclosed.file_name} never closes"
        )

    is_standalone = F.expr(
        "(line_no = own_no AND NOT is_open) OR line_no <=> unclosed_no"
    )
    fragments = materialize(numbered.where(~F.col("is_whole") & ~is_standalone))
    by_record = fragments.df.groupBy("file_name", "line_no")
    sizes = by_record.agg(F.sum(F.octet_length("line_text")).alias("size"))
    if oversized := sizes.where(F.col("size") > record_bytes).first():
        location = f"line {oversized.line_no} of {oversized.file_name}"
        raise ValueError(
            f"The record in {location} has {oversized.size} bytes; is a quote left open?"
        )
    text = (
        F.when(F.col("is_open"), F.col("line_text"))
        .otherwise(trimmed_text)
        .alias("text")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("own_no", text)))
    merged = by_record.agg(
        F.array_join(sorted_fragments["text"], "").alias("line_text")
    )
    return (
        numbered.where(is_standalone)
        .select(*line_columns)
        .union(materialize(merged).df)
    )


def _read_scanned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators, flagging for each start state if they end in quotes."""
    text = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    terminated = F.concat("value", F.lit("\n"))
    has_bare_cr = F.col("value").contains("\r") & terminated.rlike(r"\r[^\n]")
    split_on_bare_cr = F.when(has_bare_cr, F.split(terminated, r"(?<=\r)(?!\n)"))
    line = F.explode(split_on_bare_cr.otherwise(F.array(terminated))).alias("line_text")
    end_states = {
        state: ends_inside_quotes(F.col("line_text"), state == "inside")
        for state in _ASSUMED
    }
    return text.select(*input_split_columns(), line).withColumns(end_states)


def _scan_splits(
    batches: Iterator[pa.RecordBatch], record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Track the quote state through each split of a task. Lines must arrive in order."""
    split, line_offset, states = None, 0, {}
    for batch in filter(len, batches):
        split_keys = pc.dictionary_encode(batch["uri"]).indices, batch["split_start"]
        for start, end in pairwise(
            [*run_starts(*(key.to_numpy() for key in split_keys)), len(batch)]
        ):
            lines = batch[start:end]
            previous_split = split
            split = [lines[name][0].as_py() for name in SPLIT_COLUMNS]
            if split != previous_split:
                line_offset = 0
                states = {state: (state == "inside", -1) for state in _ASSUMED}
            positions = line_offset + np.arange(len(lines))
            scanned = lines.select([*SPLIT_COLUMNS, "line_text"]).append_column(
                "place", pa.array(positions)
            )
            end_states = [
                lines[state].to_numpy(zero_copy_only=False) for state in _ASSUMED
            ]
            for assumed_state, (began_open, record_start) in states.items():
                is_open = _propagate_quote_state(began_open, *end_states)
                is_continuation = np.append(began_open, is_open[:-1])
                record_starts = np.maximum.accumulate(
                    np.where(is_continuation, record_start, positions)
                )
                scanned = scanned.append_column(
                    f"open_if_{assumed_state}", pa.array(is_open)
                )
                scanned = scanned.append_column(
                    f"first_if_{assumed_state}", pa.array(record_starts)
                )
                states[assumed_state] = is_open[-1], record_starts[-1]
            line_offset += len(lines)
            yield _merge_multiline_records(scanned, record_bytes)


def _merge_multiline_records(
    lines: pa.RecordBatch, record_bytes: int
) -> pa.RecordBatch:
    """Merge each record that is complete in both start states into one row marked `is_whole`."""
    positions, starts_if_outside, starts_if_inside, is_open = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("place", "first_if_outside", "first_if_inside", "open_if_outside")
    )
    ends = np.flatnonzero(
        ~is_open
        & (starts_if_outside == starts_if_inside)
        & (starts_if_outside >= positions[0])
    )
    starts = starts_if_outside[ends] - positions[0]
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(lines["line_text"]).to_numpy())
    )
    within_limit = byte_offsets[ends + 1] - byte_offsets[starts] <= record_bytes
    starts = starts[within_limit]
    ends = ends[within_limit]

    deltas = np.zeros(len(lines) + 1, np.int64)
    deltas[starts + 1] += 1
    deltas[ends + 1] -= 1
    row_offsets = np.flatnonzero(np.cumsum(deltas) == 0)
    texts = pa.ListArray.from_arrays(row_offsets.astype(np.int32), lines["line_text"])
    # A merged row takes its end state from its last line.
    last_lines = lines.drop_columns(["line_text", "place"]).take(row_offsets[1:] - 1)
    merged_columns = {
        "line_text": pc.binary_join(texts, pa.scalar("", texts.type.value_type)),
        "place": positions[row_offsets[:-1]],
        "n_lines": np.diff(row_offsets),
        "is_whole": np.isin(row_offsets[:-1], starts),
    }
    columns = dict(zip(last_lines.schema.names, last_lines.columns))
    return pa.record_batch(
        {name: columns[name] for name in SPLIT_COLUMNS} | merged_columns | columns
    )


def _propagate_quote_state(
    began_open: bool, open_if_outside: np.ndarray, open_if_inside: np.ndarray
) -> np.ndarray:
    """Return whether each line in a consecutive sequence ends inside quotes.

    A line preserves the state, toggles it, or resets it to a fixed value. The state after a line is
    therefore the last reset value XOR the parity of the toggles since that reset.
    """
    parity = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
    last_reset = np.maximum.accumulate(
        (open_if_outside == open_if_inside) * np.arange(1, len(parity) + 1)
    )
    return np.append(began_open, open_if_outside ^ parity)[last_reset] ^ parity


def _resolve_split_states(lines: DataFrame, path: str) -> DataFrame:
    """Resolve each split's initial quote state, first line number and the record it continues."""
    split_summaries = lines.groupBy(*SPLIT_COLUMNS).agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            F.max_by(f"open_if_{state}", "place").alias(f"open_if_{state}")
            for state in _ASSUMED
        ),
        *(F.max(f"first_if_{state}").alias(f"first_if_{state}") for state in _ASSUMED),
    )
    running_window, preceding_window, file_window = (
        file_order_window().rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (0, -1, Window.unboundedFollowing)
    )
    # Quote state propagates across splits as it does across lines; see `_propagate_quote_state`.
    open_if_outside, open_if_inside = (F.col(f"open_if_{state}") for state in _ASSUMED)
    n_toggles = F.count_if(open_if_outside & ~open_if_inside)
    reset_value = F.when(
        open_if_outside == open_if_inside,
        open_if_outside.cast("int") + n_toggles.over(running_window),
    )
    start_state = F.zeroifnull(
        F.last("setting", ignorenulls=True).over(preceding_window)
    ) + n_toggles.over(preceding_window)
    first_line_no = F.zeroifnull(F.sum("n_lines").over(preceding_window)) + 1
    file_ends_open = F.last(_select_by_start_state("open")).over(file_window)
    return (
        add_file_names(split_summaries, path)
        .withColumn("setting", reset_value)
        .withColumns({"began_open": start_state % 2 == 1, "first_no": first_line_no})
        .select(
            *SPLIT_COLUMNS,
            "file_name",
            "archived",
            "began_open",
            "first_no",
            F.max(_record_start_line_no()).over(preceding_window).alias("inherited_no"),
            F.when(
                file_ends_open, F.max(_record_start_line_no()).over(file_window)
            ).alias("unclosed_no"),
        )
    )


def _select_by_start_state(prefix: str) -> Column:
    outside, inside = (F.col(f"{prefix}_if_{state}") for state in _ASSUMED)
    return F.when(F.col("began_open"), inside).otherwise(outside)


def _record_start_line_no() -> Column:
    return F.when(
        _select_by_start_state("first") >= 0,
        F.col("first_no") + _select_by_start_state("first"),
    )
