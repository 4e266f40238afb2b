"""User sets stored as bitmaps, with exact union, intersection and cardinality.

Each user is assigned a compact index once. A set is stored as one `word, bits` row per non-zero
64-bit word, so a single AND compares 64 users and sets of any size are distributed across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import utc_day, week_start
from aislewise.sources.scratch import materialize


@dataclass(frozen=True)
class Audiences:
    """A collection of user sets, keyed by all columns of `words` except `word` and `bits`.

    Sets can be combined only if they derive from the same call to `of`.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> "Audiences":
        """Build one user set per value of `label_col` and `is_first`.

        `is_first` is true for a user's smallest label. Each user's distinct labels are collected
        into an array, so they must have low cardinality, as days or campaigns do.
        """
        non_null_df = df.select("user_id", label_col).dropna()
        users_df = non_null_df.groupBy("user_id").agg(
            F.sort_array(F.collect_set(label_col)).alias("labels")
        )
        # Sort so that users with the same labels get adjacent indexes and share bitmap words.
        sorted_df = users_df.select("labels").sortWithinPartitions("labels")
        indexed_df = sorted_df.withColumn("number", F.monotonically_increasing_id())
        members_df = indexed_df.select(
            "number", F.posexplode("labels").alias("place", label_col)
        )
        is_first = F.expr("place = 0 AS is_first")
        word = F.shiftright("number", 6).alias("word")
        bits = F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits")
        return cls(
            materialize(members_df.groupBy(label_col, is_first, word).agg(bits)).df
        )

    @property
    def labels(self) -> list[str]:
        """The columns that identify a set."""
        return [name for name in self.words.columns if name not in ("word", "bits")]

    def where(self, condition: Column | str) -> "Audiences":
        """Filter the sets by a condition on their labels."""
        return Audiences(self.words.where(condition))

    def union_by(self, *labels: Column | str) -> "Audiences":
        """Union the sets by new labels (e.g. weeks into months), or into one if none are given."""
        return Audiences(
            self.words.groupBy(*labels, "word").agg(F.bit_or("bits").alias("bits"))
        )

    def intersect(self, other: "Audiences") -> "Audiences":
        """Intersect each set with each set in `other`, which must use different label columns."""
        joined_df = self.words.join(
            other.words.withColumnRenamed("bits", "_theirs"), "word"
        )
        intersection_df = joined_df.withColumn("bits", F.expr("bits & _theirs")).drop(
            "_theirs"
        )
        return Audiences(intersection_df.where("bits != 0"))

    def minus(self, other: "Audiences") -> "Audiences":
        """Subtract the union of all sets in `other` from each set."""
        excluded_df = other.union_by().words.withColumnRenamed("bits", "_theirs")
        joined_df = self.words.join(excluded_df, "word", "left")
        difference_df = joined_df.withColumn(
            "bits", F.expr("bits & ~zeroifnull(_theirs)")
        ).drop("_theirs")
        return Audiences(difference_df.where("bits != 0"))

    def sizes(self) -> DataFrame:
        """Return the labels and user count `n` of each non-empty set."""
        return (
            self.words.groupBy(self.labels)
            .agg(F.sum(F.bit_count("bits")).alias("n"))
            .dropna()
        )


def weekly_retention(df: DataFrame) -> DataFrame:
    """Compute cohort retention by UTC week, for all users and for new users.

    `df` must have `user_id, timestamp_ms`. The result has one row per `week_start` and
    `later_week` with at least one user in common, including each week paired with itself.
    `n_either` counts users active in either week, and `new_retention` is null for a week with no
    new users.
    """
    user_weeks_df = df.select(
        "user_id", week_start(utc_day("timestamp_ms")).alias("week_start")
    )
    cohorts = Audiences.of(user_weeks_df, "week_start")
    weekly_users = cohorts.union_by(F.col("week_start").alias("later_week"))
    overlaps_df = (
        cohorts.intersect(weekly_users).where("week_start <= later_week").sizes()
    )
    retained_df = overlaps_df.groupBy("week_start", "later_week").agg(
        F.sum("n").alias("n_retained"),
        F.sum(F.when(F.col("is_first"), F.col("n")).otherwise(0)).alias(
            "n_new_retained"
        ),
    )

    def cohort_size(count_col: str, week_col: str) -> Column:
        """Return a week's cohort size, which equals its largest overlap (the one with itself)."""
        return F.max(count_col).over(Window.partitionBy(week_col))

    n_users = cohort_size("n_retained", "week_start")
    n_new = cohort_size("n_new_retained", "week_start")
    return retained_df.select(
        "week_start",
        "later_week",
        n_users.alias("n_users"),
        n_new.alias("n_new"),
        "n_retained",
        "n_new_retained",
        (n_users + cohort_size("n_retained", "later_week") - F.col("n_retained")).alias(
            "n_either"
        ),
        (F.col("n_retained") / n_users).alias("retention"),
        F.try_divide("n_new_retained", n_new).alias("new_retention"),
    )
