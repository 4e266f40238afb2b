"""Data skew handling: detect hot keys, such as a promoted item or a crawler, and salt them."""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aislewise.session import get_shuffle_partitions

# Spark config for the row count below which a key is not worth salting.
MIN_HOT_ROWS_KEY = "spark.aislewise.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# The sample fraction is chosen to yield this many rows for a key at the minimum hot row count.
_SAMPLES_PER_HOT_KEY = 100

# Maximum and best-effort minimum number of rows per task when partitioning by key.
_MOST_TASK_ROWS = 500_000
_FEWEST_TASK_ROWS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of a set of key columns, grouped by number of salt buckets.

    They are estimated from a sample, so they may affect partitioning but must never affect results.
    """

    keys: tuple[str, ...]
    by_fan_out: dict[int, list[int]]

    @property
    def hashes(self) -> list[int]:
        """The `xxhash64` of every hot key."""
        return [key_hash for tier in self.by_fan_out.values() for key_hash in tier]

    def without(self, hashes: Collection[int]) -> "HotKeys":
        """Return a copy that excludes the given key hashes."""
        tiers = {
            n: [h for h in tier if h not in hashes]
            for n, tier in self.by_fan_out.items()
        }
        return HotKeys(self.keys, {n: tier for n, tier in tiers.items() if tier})

    def is_hot(self) -> Column:
        """Return a predicate for rows with a hot key."""
        return self.fan_out() > 1

    def fan_out(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        cases = [
            F.when(
                F.expr(
                    f"{hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in tier)})"
                ),
                n_buckets,
            )
            for n_buckets, tier in self.by_fan_out.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def salt(self, *columns: str) -> Column:
        """Return the row's salt, hashed from `columns` so it is deterministic across retries."""
        return (
            F.pmod(F.xxhash64(*columns), self.fan_out()).cast("int")
            if self.hashes
            else F.lit(0)
        )


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """For each set of key columns, find keys that would fill over a quarter of a shuffle partition.

    All key sets share one scan, and only the counts from a small sample are shuffled.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_KEY, str(DEFAULT_MIN_HOT_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    max_hot_keys = 4 * get_shuffle_partitions(spark)

    observation = Observation()
    key_columns = dict.fromkeys(key for keys in key_sets for key in keys)
    sample_df = df.select(*key_columns).sample(fraction, seed=0)
    sample_df = sample_df.observe(observation, F.count("*").alias("n"))
    hashes = F.posexplode(F.array(*[F.xxhash64(*keys) for keys in key_sets]))
    counts_df = (
        sample_df.select(hashes.alias("key_set", "hash"))
        .groupBy("key_set", "hash")
        .count()
    )
    candidates_df = counts_df.where(F.col("count") > min_rows * fraction).orderBy(
        F.desc("count")
    )

    tiers_by_key_set = [defaultdict(list) for _ in key_sets]
    top_keys = candidates_df.take(max_hot_keys * len(key_sets))
    threshold = top_keys and max(
        observation.get["n"] / max_hot_keys, min_rows * fraction
    )
    for key_set_idx, key_hash, count in top_keys:
        if count > threshold:
            tiers_by_key_set[key_set_idx][
                4 ** (1 + math.ceil(math.log(count / threshold, 4)))
            ].append(key_hash)
    return [
        HotKeys(tuple(keys), dict(tiers))
        for keys, tiers in zip(key_sets, tiers_by_key_set)
    ]


def salted_repartition(
    df: DataFrame, n_rows: int, hot_keys: HotKeys, *salt_columns: str
) -> DataFrame:
    """Repartition by a new salted `_task` column and sort each partition by key, then `_task`.

    `n_rows` is the approximate row count, used to choose the number of partitions. A non-hot key
    goes to one partition, while a hot key is spread over several. Once cached, the result supports
    repeated passes over the keys without another shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        math.ceil(n_rows / _MOST_TASK_ROWS),
        min(n_cores, n_rows // _FEWEST_TASK_ROWS),
    )
    partition_id = F.pmod(
        F.xxhash64(*hot_keys.keys, hot_keys.salt(*salt_columns)), n_partitions
    ).cast("int")
    partitioned_df = df.withColumn("_task", partition_id).repartitionById(
        n_partitions, "_task"
    )
    return partitioned_df.sortWithinPartitions(*hot_keys.keys, "_task")
