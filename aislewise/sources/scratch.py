"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of an iterative job and tells the
optimizer its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aislewise.session import eager_shuffle_cleanup
from aislewise.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Subdirectory of the checkpoint directory for this process, or for the innermost `scratch_scope`.
_scratch_folder_name = ContextVar(
    "scratch_folder", default=f"aislewise-{uuid.uuid4().hex}"
)


def _get_scratch_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_scratch_folder_name.get()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete the current scratch directory, invalidating any DataFrames that read from it."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, _get_scratch_dir(spark))
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. The block must save its results elsewhere."""
    token = _scratch_folder_name.set(
        f"{_scratch_folder_name.get()}/scope-{uuid.uuid4().hex}"
    )
    try:
        yield
    finally:
        try:
            release_scratch(spark)
        finally:
            _scratch_folder_name.reset(token)


@dataclass(frozen=True)
class MaterializedTable:
    """A table written by `materialize`, with the metrics observed during the write."""

    df: DataFrame
    count: int
    metrics: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the table's files. Call only once nothing will read the table again."""
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.df.sparkSession, self.path
        )
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame, *, under: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Compute `df` once and write it to a new subdirectory of `under` or the scratch directory.

    The row count and the aggregates in `metrics` are observed during the write, with no extra pass.
    Shuffle files are removed when the job ends so that they do not accumulate across iterations.
    """
    spark = df.sparkSession
    path = (
        f"{under}/table-{uuid.uuid4().hex}"
        if under
        else new_scratch_path(spark, "table")
    )
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    writer = df.observe(
        observation, F.count("*").alias("_count"), *metric_columns
    ).write
    # Dictionary encoding slows down vector writes with no benefit.
    has_vectors = any(isinstance(field.dataType, ArrayType) for field in df.schema)
    writer.option("parquet.enable.dictionary", not has_vectors)
    if any("binary" in dtype for _, dtype in df.dtypes):
        # By default Parquet buffers 100 rows, however large, before checking the page size.
        writer.option("parquet.page.size.row.check.min", 1)
    with eager_shuffle_cleanup(spark):
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    observed = dict(observation.get)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return MaterializedTable(materialized_df, observed.pop("_count"), observed, path)
