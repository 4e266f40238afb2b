"""Parquet file stream sources and helpers for running streaming queries over them."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aislewise.session import default_settings
from aislewise.sources import files
from aislewise.sources.commits import AppendTable
from aislewise.sources.scratch import scratch_scope

# Sort columns that reproduce the physical row order of a Parquet table.
STORAGE_ORDER = ("_metadata.file_path", "_metadata.row_index")

# The streams accept arbitrarily late rows, so their state is unbounded and must stay off-heap.
# These are defaults; values already set on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()

# A table is replayed in at least _MIN_BATCHES micro-batches, or more if its files would otherwise
# exceed _ROWS_PER_FILE rows.
_MIN_BATCHES = 3
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files from a directory, oldest first.

    Without a `poll_interval` (e.g. "1 minute"), the query processes the available files and stops.
    """

    path: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return the source as a streaming DataFrame with the given schema."""
        files.require_path(spark, self.path)
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.path)

    def run_into(
        self,
        stream_df: DataFrame,
        table: AppendTable,
        output_dir: str,
        transform_batch: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, _: batch_df,
    ) -> DataFrame:
        """Commit each micro-batch's new or updated rows under its batch ID and return the table.

        `transform_batch` maps a micro-batch to the rows to commit. The query resumes from its
        checkpoint in `output_dir`. Writes are idempotent: an already committed batch that is
        replayed after a restart adds no rows.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_commit(batch_id):
                # The batch must still be evaluated, or the query's state store would not advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope(table.spark):
                    table.commit(batch_id, transform_batch(batch_df, batch_id))

        interval = self.poll_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        query = _start_query(stream_df.sparkSession, writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return table.read()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the state store defaults, which it copies, then restore the session config."""
    with _settings_lock, default_settings(spark, _STATE_STORE_SETTINGS):
        return writer.start()


def create_replay_source(
    df: DataFrame, folder: str, order: Sequence[str] = STORAGE_ORDER
) -> FileStreamSource:
    """Copy a stored table to a new directory and return it as a source for backfilling a stream.

    File modification times are set to follow `order`. Object stores ignore these updates, so use
    `create_ordered_replay_source` if the stream's result depends on the order.
    """
    spark = df.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    n_files = _compute_batch_count(df.count(), files_per_batch) * files_per_batch
    sort_keys = {f"_order{i}": F.col(name) for i, name in enumerate(order)}
    df.withColumns(sort_keys).repartitionByRange(n_files, *sort_keys).drop(
        *sort_keys
    ).write.parquet(folder)

    part_files = [
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    written_at = file_system.getFileStatus(hadoop_path).getModificationTime() // 1000
    for mtime_seconds, name in enumerate(
        part_files, start=written_at - len(part_files)
    ):
        file_system.setTimes(hadoop_path.suffix(f"/{name}"), 1000 * mtime_seconds, -1)
    return FileStreamSource(folder, files_per_batch)


def create_ordered_replay_source(
    df: DataFrame, folder: str, key: str = "row_id"
) -> FileStreamSource:
    """Copy a table to a new directory as a source with one `key` range per micro-batch, in order.

    `key` must be a unique numeric column. The order holds on any storage backend: each range is
    written as the same number of files, with later modification times than the previous range.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_batches = _compute_batch_count(n_rows, spark.sparkContext.defaultParallelism)
    # Keep enough rows per file that no partition is empty, since it would not be written.
    n_files = max(
        1, min(spark.sparkContext.defaultParallelism, n_rows // n_batches // 1000)
    )
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    (upper_bounds,) = df.agg(
        F.percentile_approx(key, quantiles, 100 * n_batches)
    ).first()

    if files.exists(spark, folder):
        raise FileExistsError(f"A feed needs a new folder, but {folder} exists")
    _wait_for_mtime_advance(spark, f"{folder}/_clock")
    for low, high in pairwise([None, *sorted(set(upper_bounds or []))]):
        in_range = (F.col(key) <= high) & (
            F.lit(True) if low is None else F.col(key) > low
        )
        df.where(in_range).repartition(n_files, key).write.mode("append").parquet(
            folder
        )
        _wait_for_mtime_advance(spark, f"{folder}/_clock")
    return FileStreamSource(folder, n_files)


def _compute_batch_count(n_rows: int, files_per_batch: int) -> int:
    return max(_MIN_BATCHES, math.ceil(n_rows / _ROWS_PER_FILE / files_per_batch))


def _wait_for_mtime_advance(spark: SparkSession, marker_path: str) -> None:
    """Block until a new file would get a later modification time than every existing file."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, marker_path)

    def touch_and_get_mtime() -> int:
        file_system.create(hadoop_path, True).close()
        return file_system.getFileStatus(hadoop_path).getModificationTime()

    initial_mtime = touch_and_get_mtime()
    while touch_and_get_mtime() <= initial_mtime:
        time.sleep(0.01)
