"""Processing of personal data erasure (right to be forgotten) requests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.session import run_concurrently
from aislewise.sources import files
from aislewise.sources.tables import load_table, read_table, table_path, write_table

# Maps each table with personal data to its visitor id column and its count column in the audit.
PERSONAL_DATA_TABLES = {
    "visitor_events": ("visitorid", "n_events"),
    "incoming_events": ("visitorid", "n_incoming"),
    "user_vectors": ("user_id", "n_vectors"),
    "logged_predictions": ("user_id", "n_predictions"),
    "ranking_candidates": ("user_id", "n_candidates"),
}


def erase(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Copy the personal data tables without the visitors in `erasure_requests`, and audit deletions.

    The inputs are not modified. `erasure_audit` is written last, after every copy has been read
    back and verified to contain none of those visitors.
    """
    input_paths = [table_path(data_dir, name) for name in PERSONAL_DATA_TABLES]
    files.require_no_path_overlap(spark, output_dir, *input_paths)
    requests_df = load_table(spark, data_dir, "erasure_requests").where(
        "visitorid IS NOT NULL"
    )
    visitors_to_erase = KeyedTable.computed(
        requests_df.groupBy("visitorid").agg(F.count("*").alias("n_requests")),
        "visitorid",
    )

    def join_erasure_ids(df: DataFrame, id_column: str, how: str) -> DataFrame:
        ids_df = visitors_to_erase.df.select("visitorid").toDF(id_column)
        id_lookup = KeyedTable(ids_df, (id_column,), visitors_to_erase.size_bytes)
        # The file row index distinguishes duplicate rows, so that salting can spread them too.
        indexed_df = df.withColumn("_place", F.col("_metadata.row_index"))
        return lookup_join(indexed_df, id_lookup, how=how).drop("_place")

    def purge_table(name: str) -> DataFrame:
        id_column, audit_column = PERSONAL_DATA_TABLES[name]
        source_df = read_table(spark, table_path(data_dir, name))
        purged_df = write_table(
            join_erasure_ids(source_df, id_column, "left_anti"),
            table_path(output_dir, name),
        )
        if join_erasure_ids(
            purged_df.select(id_column), id_column, "left_semi"
        ).count():
            raise RuntimeError(f"Erased visitors remain in the copy of {name}")
        deleted_df = join_erasure_ids(
            source_df.select(id_column), id_column, "left_semi"
        )
        return deleted_df.toDF("visitorid").withColumn("source", F.lit(audit_column))

    deleted_dfs = run_concurrently(
        spark, *[partial(purge_table, name) for name in PERSONAL_DATA_TABLES]
    )
    count_exprs = [
        F.count_if(F.col("source") == c).alias(c)
        for _, c in PERSONAL_DATA_TABLES.values()
    ]
    deleted_counts_df = (
        reduce(DataFrame.union, deleted_dfs).groupBy("visitorid").agg(*count_exprs)
    )
    audit_df = visitors_to_erase.df.join(deleted_counts_df, "visitorid", "left").fillna(
        0
    )
    return write_table(audit_df, table_path(output_dir, "erasure_audit"))
