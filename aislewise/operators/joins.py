"""Skew-aware joins of large DataFrames to lookup tables with one row per key.

A lookup table is broadcast only when its measured size allows. Otherwise the join shuffles, salting
hot keys across several tasks and replicating their lookup rows to each. A bucketed table is not
shuffled; only the left side is.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from aislewise.operators.skew import HotKeys, find_hot_keys
from aislewise.sources.scratch import MaterializedTable, materialize

# Session config key for the broadcast size threshold, in uncompressed bytes.
BROADCAST_BYTES_KEY = "spark.aislewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = StringType, BinaryType, ArrayType, MapType, StructType

# Target and maximum keys per 64-bit Bloom filter word. Above the maximum, it is not worth using.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 8, 32


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_bytes <= _get_broadcast_limit(spark)


def fixed_width_bytes(n_rows: int, n_columns: int) -> int:
    """Return the uncompressed size in bytes of a table of fixed-width columns."""
    return n_rows * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * n_columns)


def _total_bytes(df: DataFrame) -> Column:
    variable_sizes = [
        _variable_width_bytes(F.col(field.name), field.dataType) for field in df.schema
    ]
    row_bytes = sum(
        variable_sizes, F.lit(fixed_width_bytes(1, len(df.columns))).cast("long")
    )
    return F.zeroifnull(F.sum(row_bytes))


def _variable_width_bytes(value: Column, data_type: DataType) -> Column | int:
    """Return the bytes a value uses beyond its fixed-width field, recursing into nested types."""
    if not isinstance(data_type, _VARIABLE_WIDTH_TYPES):
        return 0
    if isinstance(data_type, StructType):
        variable_sizes = [
            _variable_width_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        return sum(variable_sizes, F.lit(fixed_width_bytes(1, len(data_type))))
    if isinstance(data_type, MapType):
        key_bytes = _variable_width_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _variable_width_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        width = 4 if isinstance(element_type, FloatType) else _FIELD_BYTES
        fixed_bytes = _ROW_OVERHEAD_BYTES + width * F.zeroifnull(
            F.array_size(value)
        ).cast("long")
        if not isinstance(element_type, _VARIABLE_WIDTH_TYPES):
            return fixed_bytes
        total = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _variable_width_bytes(x, element_type),
        )
        return F.zeroifnull(total)
    return F.zeroifnull(F.octet_length(value)).cast("long")


@dataclass(frozen=True)
class KeyedTable:
    """A lookup table with at most one row per key and a guaranteed upper bound on its size.

    A `bucketed` table is hash-bucketed on its only key, which is a `bigint`.
    """

    df: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    stored: MaterializedTable | None = None
    bucketed: bool = False

    @classmethod
    def computed(cls, df: DataFrame, *keys: str) -> "KeyedTable":
        """Materialize a derived table, measuring its size during the write."""
        materialized = materialize(df, size_bytes=_total_bytes(df))
        return cls(
            materialized.df, keys, materialized.metrics["size_bytes"], materialized
        )

    def discard(self) -> None:
        """Delete the data materialized by `computed`. Call only after the last read."""
        if self.stored:
            self.stored.discard()

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "KeyedTable":
        """Apply a filter or projection, keeping the size bound, which remains valid."""
        return replace(self, df=transform(self.df))


def lookup_join(
    df: DataFrame,
    *tables: KeyedTable,
    how: str = "inner",
    known: Iterable[HotKeys] = (),
) -> DataFrame:
    """Join `df` to each table on its keys: `inner`, `left`, `left_semi` or `left_anti`.

    The salt is a hash of the whole row, so duplicate rows land in the same partition: add a row id
    or aggregate duplicates first. Pass precomputed hot keys as `known` to avoid a scan of `df`.
    """
    spark = df.sparkSession
    shuffle_keys = [
        t.keys for t in tables if t.bucketed or not fits_broadcast(spark, t.size_bytes)
    ]
    hot_keys = {hot.keys: hot for hot in known if hot.keys in shuffle_keys}
    if keys_to_scan := [keys for keys in shuffle_keys if keys not in hot_keys]:
        hot_keys |= zip(keys_to_scan, find_hot_keys(df, *keys_to_scan))
    joined = df
    for table in tables:
        if table.keys not in hot_keys:
            joined = joined.join(F.broadcast(table.df), list(table.keys), how)
        elif table.bucketed:
            joined = _bucketed_join(
                joined, table, hot_keys[table.keys], df.columns, how
            )
        elif hot_keys[table.keys].hashes:
            joined = _salted_join(joined, table, hot_keys[table.keys], df.columns, how)
        else:
            joined = joined.join(table.df, list(table.keys), how)
    return joined.select(*dict.fromkeys(df.columns + joined.columns))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches without shuffling it.

    Rows match on all columns of `keys_df`, whose roughly `n_keys` keys are broadcast as a blocked
    Bloom filter. The false positive rate is a few percent, so an exact join must follow. If even
    the filter is too large to broadcast, all rows are returned as possible matches.
    """
    max_words = _get_broadcast_limit(df.sparkSession) // fixed_width_bytes(1, 2)
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_words)
    if n_words * _MOST_KEYS_PER_WORD <= n_keys:
        return df, df.limit(0)
    # Cast the keys to the types in `df`, since a number's hash depends on its type.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns]
    )
    word_index = F.shiftrightunsigned(key_hash, 18) % n_words
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    masks = [F.call_function("shiftleft", one, position) for position in bit_positions]
    bits = reduce(lambda left, right: left.bitwiseOR(right), masks)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bits.bitwiseAND(F.col("_bits")) == bits
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def _salted_join(
    df: DataFrame, table: KeyedTable, hot: HotKeys, salt_columns: list[str], how: str
) -> DataFrame:
    replicated_df = table.df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.fan_out() - 1))
    )
    salted_df = df.withColumn("_salt", hot.salt(*salt_columns))
    return salted_df.join(replicated_df, [*table.keys, "_salt"], how).drop("_salt")


def _bucketed_join(
    df: DataFrame, table: KeyedTable, hot: HotKeys, salt_columns: list[str], how: str
) -> DataFrame:
    """Join to a bucketed table without shuffling it.

    A salt column would defeat the bucketing, so hot-key rows are spread across the buckets instead
    and get their values from a broadcast table with one row per hot key.
    """
    (key,) = table.keys
    if not hot.hashes:
        return df.join(table.df.hint("merge"), key, how)
    record = F.struct(*table.df.columns)
    bucketed_df = table.df.select(
        F.col(key).alias("_key"), record.alias("_in_place")
    ).hint("merge")
    hot_lookup_df = F.broadcast(
        table.df.where(hot.is_hot()).select(key, record.alias("_of_hot"))
    )
    join_key = F.when(hot.is_hot(), F.xxhash64(*salt_columns)).otherwise(F.col(key))
    bucket_joined_df = df.withColumn("_key", join_key).join(bucketed_df, "_key", "left")
    joined_df = bucket_joined_df.join(hot_lookup_df, key, "left")

    matched = F.when(hot.is_hot(), F.col("_of_hot")).otherwise(F.col("_in_place"))
    result_df = (
        joined_df
        if how == "left"
        else joined_df.where(matched.isNull() == (how == "left_anti"))
    )
    value_columns = (
        [name for name in table.df.columns if name != key]
        if how in ("inner", "left")
        else []
    )
    return result_df.select(
        *df.columns, *(matched[name].alias(name) for name in value_columns)
    )
