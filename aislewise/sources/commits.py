"""Parquet tables versioned by numbered commits, for incremental batches and streams.

Each commit is a regular Spark write to its own directory and becomes visible only when that write
completes. Commits are therefore atomic and idempotent, and their cost scales with the size of the
change rather than the size of the table. A single writer is assumed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.operators.joins import (
    fits_broadcast,
    fixed_width_bytes,
    split_by_bloom_filter,
)
from aislewise.sources import files
from aislewise.sources.tables import (
    Ranges,
    is_finished,
    compute_key_ranges,
    create_local_df,
    build_range_filter,
    write_table,
)

# Number of hash slots in a hash-partitioned table. This caps both the number of files per commit
# and the number of slot IDs collected to the driver during a lookup.
_SLOTS = 1 << 16

# Clustering is measured over runs of 2**_RUN_BITS rows, roughly one Parquet page. The interquartile
# range of the runs' minimum keys must exceed _LEAST_SPREAD times the average key range of a run.
_RUN_BITS, _LEAST_SPREAD = 14, 8

# Spark includes the partition ID in the name of each output file.
_PARTITION_OF_FILE = "int(split(_metadata.file_name, '-')[1])"


class AppendTable:
    """A table in which each commit appends rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def commits(self, before: int | None = None) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return sorted(self._newest_first("commit", before))

    def next_commit(self) -> int:
        """Return the latest completed commit number plus one, or 0 for a new table."""
        return next(self._newest_first("commit", None), -1) + 1

    def has_commit(self, number: int) -> bool:
        """Return whether the given commit has completed."""
        return is_finished(self.spark, self._folder("commit", number))

    def commit(self, number: int, rows: DataFrame) -> None:
        """Write `rows` as the given commit, unless it has already completed."""
        if not self.has_commit(number):
            self._write("commit", number, rows)

    def changes(self, number: int) -> DataFrame:
        """Return the rows written by the given commit."""
        return self._scan("commit", [number], self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit."""
        return self._scan("commit", self.commits(before), self.schema)

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}-{number:010d}"

    def _newest_first(self, kind: str, before: int | None) -> Iterator[int]:
        """Yield completed numbers, newest first, listing once and checking completion lazily."""
        folders = files.glob_paths(self.spark, f"{self.path}/{kind}-*[0-9]")
        numbers = sorted(
            (int(folder.rsplit("-", 1)[1]) for folder in folders), reverse=True
        )
        candidates = (number for number in numbers if before is None or number < before)
        return (
            number
            for number in candidates
            if is_finished(self.spark, self._folder(kind, number))
        )

    def _latest(self, kind: str, before: int | None) -> list[int]:
        return list(islice(self._newest_first(kind, before), 1))

    def _write(self, kind: str, number: int, rows: DataFrame) -> None:
        write_table(rows, self._folder(kind, number))

    def _scan(self, kind: str, numbers: list[int], schema: str) -> DataFrame:
        if not numbers:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[self._folder(kind, n) for n in numbers]
        )


class OverwriteTable(AppendTable):
    """A table in which each commit overwrites all rows."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit."""
        return self._scan("commit", self._latest("commit", before), self.schema)


class StateTable(OverwriteTable):
    """A streaming state table, where replaying a batch requires only the preceding commit.

    Older commits are deleted if this instance wrote them, so each run retains at most two.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._written = []

    def commit(self, number: int, rows: DataFrame) -> None:
        """Write `rows` as the given commit, unless it has already completed."""
        is_new = not files.exists(self.spark, self._folder("commit", number))
        super().commit(number, rows)
        self._written += [number] * is_new
        while self._written and self._written[0] < number - 1:
            expired_path = self._folder("commit", self._written.pop(0))
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, expired_path
            )
            file_system.delete(hadoop_path, True)


class UpsertTable(AppendTable):
    """A table in which each commit upserts rows by key. Keys must be non-null.

    A full snapshot is written every `snapshot_every` commits, which bounds the number of commits
    merged on read. A `clustered` table is range-clustered by its first key, which must be numeric,
    so that readers can skip key ranges that are not needed or have not changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        clustered: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.clustered = clustered

    def commit(
        self,
        number: int,
        rows: DataFrame,
        deleted: Column | bool = False,
        ranges: Ranges = (),
    ) -> None:
        """Upsert `rows`, which must be unique by key, and delete the keys where `deleted` is true.

        If given, `ranges` must cover the first key of `rows`. Clustered tables store them, which
        saves every reader two scans.
        """
        if self.clustered and not self.has_commit(number):
            files.write_json(self.spark, self._ranges_file(number), {"ranges": ranges})
        commit_df = self._stamped(rows, number, deleted)
        super().commit(number, commit_df if number else self._laid_out(commit_df))
        is_snapshot_due = number > 0 and number % self.snapshot_every == 0
        if is_snapshot_due and not is_finished(
            self.spark, self._folder("snapshot", number)
        ):
            snapshot_df = self._stamped(self.read(before=number + 1), number, False)
            self._write("snapshot", number, self._laid_out(snapshot_df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit.

        Only the changes are deduplicated by key; the large base is just anti-joined against them.
        """
        return self._merged(before, self._scan)

    def ranges(self, number: int) -> Ranges:
        """Return ranges that cover the values of the first key in the given commit."""
        metadata = files.read_json(self.spark, self._ranges_file(number)) or {}
        return metadata.get("ranges") or compute_key_ranges(
            self.changes(number), self.keys[0]
        )

    def _merged(self, before: int | None, scan: Callable[..., DataFrame]) -> DataFrame:
        schema = f"{self.schema}, _commit bigint, _deleted boolean"
        snapshot = self._latest("snapshot", before)
        snapshot_number = max(snapshot, default=-1)
        commits = sorted(
            takewhile(
                lambda n: n > snapshot_number, self._newest_first("commit", before)
            )
        )
        base_numbers = snapshot or commits[:1]
        df = scan("snapshot" if snapshot else "commit", base_numbers, schema)
        delta_commits = [number for number in commits if number > base_numbers[0]]
        if delta_commits:
            changes = scan("commit", delta_commits, schema)
            latest_changes = (
                self._newest(changes) if len(delta_commits) > 1 else changes
            )
            df = self._without(
                df, changes.select(self.keys), delta_commits
            ).unionByName(latest_changes)
        return df.where(~F.col("_deleted")).select(self.columns)

    def _newest(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc("_commit"))
        )
        return changes.withColumn("_age", recency_rank).where("_age = 1").drop("_age")

    def _ranges_file(self, number: int) -> str:
        return f"{self._folder('ranges', number)}.json"

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.clustered:
            return rows
        if not _is_range_clustered(rows, self.keys[0]):
            rows = rows.repartitionByRange(*self.keys)
        return rows.sortWithinPartitions(*self.keys)

    def _without(
        self, rows: DataFrame, keys: DataFrame, commits: list[int]
    ) -> DataFrame:
        if not self.clustered:
            return rows.join(keys, self.keys, "left_anti")
        in_range = build_range_filter(
            [bounds for number in commits for bounds in self.ranges(number)],
            self.keys[0],
        )
        candidate_df = rows.where(in_range)
        unchanged_df = rows.where(~in_range)
        n_keys = keys.count()
        if not fits_broadcast(self.spark, fixed_width_bytes(n_keys, len(self.columns))):
            candidate_df, unmatched_df = split_by_bloom_filter(
                candidate_df, keys, n_keys
            )
            unchanged_df = unchanged_df.unionByName(unmatched_df)
        return candidate_df.join(keys, self.keys, "left_anti").unionByName(unchanged_df)

    def _stamped(
        self, rows: DataFrame, number: int, deleted: Column | bool
    ) -> DataFrame:
        commit_col = F.lit(number).cast("long")
        return rows.select(
            *self.columns, commit_col.alias("_commit"), F.lit(deleted).alias("_deleted")
        )


def _is_range_clustered(rows: DataFrame, key: str) -> bool:
    """Return whether rows span enough partitions and are range-clustered by the numeric `key`."""
    partition_id = F.spark_partition_id()
    run_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
    run_keys = rows.select(partition_id, run_id, F.col(key).cast("double")).toDF(
        "task", "run", "key"
    )
    run_bounds = run_keys.groupBy("task", "run").agg(
        F.min("key").alias("low"), F.max("key").alias("high")
    )
    q1, q3 = (F.percentile_approx("low", quantile) for quantile in (0.25, 0.75))
    clustering_check = _LEAST_SPREAD * F.avg(F.col("high") - F.col("low")) < q3 - q1
    is_clustered, n_partitions = run_bounds.agg(
        clustering_check, F.approx_count_distinct("task")
    ).first()
    return (
        bool(is_clustered)
        and 2 * n_partitions >= rows.sparkSession.sparkContext.defaultParallelism
    )


class HashPartitioner(NamedTuple):
    """A partition count and the expression that maps a row's keys to its partition ID."""

    n_partitions: int
    partition: Column


class HashPartitionedTable(UpsertTable):
    """An upsert table that supports key lookups without a full scan.

    Each commit and snapshot is hash-partitioned by key into files of about `rows_per_file` rows.
    Rows are counted before writing, so they should be cheap to read twice or be pre-partitioned
    using `planned`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        rows_per_file: int = 8192,
    ):
        super().__init__(spark, path, schema, keys, snapshot_every)
        self.rows_per_file = rows_per_file
        self._planned = {}

    def planned(self, number: int, n_rows: int) -> HashPartitioner:
        """Register and return the partitioner for a commit of about `n_rows` rows.

        The commit's rows must then be partitioned accordingly. They are read once and written
        without repartitioning, so the shuffle that produces them can be the final one.
        """
        self._planned["commit", number] = self._layout(n_rows)
        return self._planned["commit", number]

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `wanted`.

        Each key reads at most one file from the latest snapshot and one from each later commit.
        """
        slot_counts = dict(wanted.groupBy(self._slot()).count().collect())
        slots = list(slot_counts)

        def scan_pruned(kind: str, numbers: list[int], schema: str) -> DataFrame:
            dfs = [
                self._scan(kind, [number], schema).where(
                    self._holds(kind, number, slots)
                )
                for number in numbers
            ]
            return reduce(DataFrame.union, dfs) if dfs else self._scan(kind, [], schema)

        candidate_df, _ = split_by_bloom_filter(
            self._merged(None, scan_pruned),
            wanted.select(self.keys),
            sum(slot_counts.values()),
        )
        return candidate_df.join(wanted, self.keys, "left_semi").select(self.columns)

    def _slot(self) -> Column:
        # Numeric hashes depend on the data type, so cast keys to the table schema before hashing.
        struct_type = StructType.fromDDL(self.schema)
        key_cols = [F.col(key).cast(struct_type[key].dataType) for key in self.keys]
        return F.pmod(F.xxhash64(*key_cols), _SLOTS).cast("int")

    def _layout(self, n_rows: int) -> HashPartitioner:
        n_files = min(max(1, math.ceil(n_rows / self.rows_per_file)), _SLOTS)
        return HashPartitioner(n_files, self._slot() % n_files)

    def _write(self, kind: str, number: int, rows: DataFrame) -> None:
        if partitioner := self._planned.pop((kind, number), None):
            partition_error = F.raise_error(
                "The rows of a planned commit are not in its layout"
            )
            partition_check = F.when(
                partitioner.partition == F.spark_partition_id(), True
            )
            rows = rows.where(partition_check.otherwise(partition_error))
        else:
            partitioner = self._layout(rows.count())
            rows = rows.repartitionById(*partitioner)
        metadata = {"files": partitioner.n_partitions}
        files.write_json(self.spark, self._layout_file(kind, number), metadata)
        super()._write(kind, number, rows)

    def _holds(self, kind: str, number: int, slots: list[int]) -> Column:
        """Build a predicate for files containing `slots`, so Spark prunes the rest unopened."""
        n_files = files.read_json(self.spark, self._layout_file(kind, number))["files"]
        partition_ids = ", ".join(map(str, sorted({slot % n_files for slot in slots})))
        return (
            F.expr(f"{_PARTITION_OF_FILE} IN ({partition_ids})")
            if partition_ids
            else F.lit(False)
        )

    def _layout_file(self, kind: str, number: int) -> str:
        return f"{self._folder(kind, number)}.json"
