"""Corpus table loading, the held-out evaluation fold, and bounded sampling for model training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.llm.tasks import use_small_batches, sanitise_text
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table, require_columns, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a corpus table, keeping extra columns. Raise `ValueError` if a column is missing.

    Also configures the session for long texts by calling `use_small_batches`.
    """
    use_small_batches(spark)
    path = table_path(data_dir, table_name)
    df = read_table(spark, path)
    require_columns(
        df, StructType.fromDDL(SCHEMAS[table_name]).names, f"The table {path}"
    )
    return df


def held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the held-out evaluation fold; false for a null `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `text, label` for the documents whose `label_col` in `labels` is 0 or 1.

    Conflicting labels for a document resolve to 1.
    """
    grouped_labels = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id")
    label_lookup = KeyedTable.computed(
        grouped_labels.agg(F.max(label_col).cast("int").alias("label")), "doc_id"
    )
    return lookup_join(docs.select("doc_id", "text"), label_lookup).select(
        sanitise_text().alias("text"), "label"
    )


def sample_predicate(df: DataFrame, max_rows: int, max_bytes: int) -> Column:
    """Build a predicate matching a uniform sample of the distinct rows, and their duplicates.

    Each of the first `max_rows` rows in hash order is selected if its entire `text` fits in what
    remains of `max_bytes`; if none fits, only the shortest is selected. The sample is therefore
    independent of duplicates and partitioning. Only hashes and sizes are shuffled to compute it.
    """
    row_hash = F.xxhash64(*df.columns)
    text_bytes = F.zeroifnull(F.octet_length("text"))
    row_sizes = materialize(
        df.select(row_hash.alias("rank"), text_bytes.alias("size")).distinct()
    )
    is_candidate = F.col("rank") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / (
        row_sizes.count + 1
    )
    candidates = row_sizes.df.where(is_candidate).orderBy("rank").take(max_rows)
    row_sizes.discard()

    selected_hashes, remaining_bytes = [], max_bytes
    for row in candidates:
        if row["size"] <= remaining_bytes:
            selected_hashes.append(row["rank"])
            remaining_bytes -= row["size"]
    selected_hashes = selected_hashes or [
        row["rank"] for row in sorted(candidates, key=lambda row: row["size"])[:1]
    ]
    # A range check covers the hashes before the first skipped row, so they need not be listed.
    prefix_length = sum(
        selected == row["rank"] for selected, row in zip(selected_hashes, candidates)
    )
    in_prefix = (
        row_hash <= selected_hashes[prefix_length - 1]
        if prefix_length
        else F.lit(False)
    )
    return in_prefix | row_hash.isin(selected_hashes[prefix_length:])


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect the distinct rows that match `sample_predicate`."""
    return collect_distinct(df.where(sample_predicate(df, max_rows, max_bytes)))


def collect_distinct(sample_df: DataFrame) -> pa.Table:
    """Deduplicate a sample and collect it in an order that is independent of partitioning."""
    return sample_df.distinct().orderBy(F.xxhash64(*sample_df.columns)).toArrow()
