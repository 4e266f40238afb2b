"""Parquet tables bucketed by a key, so that joins on that key do not shuffle them.

Spark only reads bucketing metadata from its catalog, so each call registers an external table and
drops it before returning. Dropping an external table does not delete its data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources import files
from aislewise.sources.tables import require_replaceable


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Overwrite a table with one sorted file per bucket. It remains readable as plain Parquet."""
    spark = df.sparkSession
    require_replaceable(spark, path)
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_catalog_table(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    return read_bucketed(spark, path, df.schema.toNullable().toDDL(), key, n_buckets)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed` with the same key and number of buckets."""
    files.require_path(spark, path)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets:d} BUCKETS"
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"aislewise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
