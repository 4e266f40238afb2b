"""Exact-size samples, splits and mini-batches that are independent of partitioning.

Rows are selected in the order of a seeded hash digest. The cutoff digest is found by counting
prefixes, so the selection itself is a plain filter with no sort, shuffle or join.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import floor_div
from aislewise.functions.seeded import DEFAULT_SEED, digest, epoch_shuffle_key
from aislewise.operators.ordering import add_row_index
from aislewise.sources.scratch import materialize

DEFAULT_SAMPLE_SIZE = 20_000
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_VALIDATION_FRACTION = 0.1
DEFAULT_BATCH_SIZE = 256

# Each counting pass resolves this many hex digits of the cutoff, using 16 ** 3 buckets.
_DIGITS_PER_PASS = 3
# The first pass also resolves up to this many correctly estimated digits, with as many buckets each.
_GUESSED_DIGITS = 6


def is_in_first_n(
    rows: DataFrame,
    order: Column,
    size_fn: Callable[[int], int],
    expected_fraction: float = 0.0,
) -> Column:
    """Return a predicate for the first `size_fn(n)` of n rows, ordered by a unique hex digest.

    Digests are uniformly distributed, so `expected_fraction`, the fraction of rows to be selected,
    predicts about half of the cutoff's digits. A bad estimate adds passes, but the result is exact.
    """
    digests = rows.select(order.alias("digest"))
    estimated_cutoff = (
        f"{int(expected_fraction * 16**_GUESSED_DIGITS):0{_GUESSED_DIGITS}x}"
    )
    matches = [
        F.col("digest").startswith(estimated_cutoff[: n + 1])
        for n in range(_GUESSED_DIGITS)
    ]
    buckets = _count_prefixes(digests, sum(match.cast("int") for match in matches))
    total = sum(size for _, size in buckets)
    remaining = min(size_fn(total), total)
    if remaining in (0, total):
        return F.lit(remaining > 0)
    while True:
        for prefix, size in buckets:
            if remaining <= size:
                break
            remaining -= size
        if remaining == size:
            return F.substring(order, 1, len(prefix)) <= prefix
        buckets = _count_prefixes(
            digests.where(F.col("digest").startswith(prefix)), len(prefix)
        )
        if buckets == [(prefix, size)]:
            raise ValueError(
                "Cannot choose an exact number of rows: their keys are not unique"
            )


def _count_prefixes(
    digests: DataFrame, known_digits: Column | int
) -> list[tuple[str, int]]:
    prefix = F.substring("digest", 1, known_digits + _DIGITS_PER_PASS)
    return sorted(digests.groupBy(prefix).count().collect())


def sample_users(
    rows: DataFrame, size: int | None = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows of exactly `size` uniformly sampled users, or of all users if there are fewer.

    Rows with a null `user_id` are never sampled. If `size` is `None`, `rows` is returned unchanged.
    """
    if size is None:
        return rows
    if size < 0:
        raise ValueError("The sample size must not be negative")
    rows = rows.where(F.col("user_id").isNotNull())
    users = materialize(rows.select("user_id").distinct())
    if users.count > size:
        order = digest("sample", seed, "user_id")
        rows = rows.where(
            is_in_first_n(users.df, order, lambda _: size, size / users.count)
        )
    users.discard()
    return rows


def _to_fraction(fraction: float) -> Fraction:
    if not 0 < fraction < 1:
        raise ValueError(
            f"A held-out fraction must lie between 0 and 1, not {fraction}"
        )
    return Fraction(str(fraction))


def is_test_row(
    rows: DataFrame, fraction: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects exactly `ceil(fraction * n)` rows."""
    exact_fraction = _to_fraction(fraction)
    order = digest("split", seed, "row_id")
    return is_in_first_n(rows, order, lambda n: math.ceil(exact_fraction * n), fraction)


def is_validation_row(
    rows: DataFrame,
    fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate that selects exactly `floor(fraction * n)` rows, but at least one."""
    exact_fraction = _to_fraction(fraction)
    order = digest("val", seed, "row_id")
    return is_in_first_n(
        rows, order, lambda n: max(1, math.floor(exact_fraction * n)), fraction
    )


def split_train_test(
    rows: DataFrame, fraction: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test sets."""
    is_test = is_test_row(rows, fraction, seed)
    return rows.where(~is_test), rows.where(is_test)


def assign_subsets(
    rows: DataFrame,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    validation_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `subset` column: `test`, `validation` (sampled from the non-test rows) or `train`."""
    is_test = is_test_row(rows, test_fraction, seed)
    is_validation = is_validation_row(rows.where(~is_test), validation_fraction, seed)
    subset = (
        F.when(is_test, "test").when(is_validation, "validation").otherwise("train")
    )
    return rows.withColumn("subset", subset)


def assign_minibatches(
    rows: DataFrame,
    epochs: Sequence[int],
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a `batch_no` in each shuffled epoch. Only an epoch's last batch can be partial."""
    epoch_rows = rows.select(F.explode(F.lit(list(epochs))).alias("epoch"), "row_id")
    order = [epoch_shuffle_key(seed, F.col("epoch")), "row_id"]
    shuffled = add_row_index(epoch_rows, order, "place", by="epoch")
    batch_no = floor_div(F.col("place"), batch_size)
    return shuffled.select("epoch", "row_id", batch_no.alias("batch_no"))
