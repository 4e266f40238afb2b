"""Event log reports: data profiling tables, chart data and a k-core threshold sweep."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import activity, profiling
from aislewise.operators.interactions import apply_event_weights, normalize_id_columns
from aislewise.operators.kcore import DEFAULT_K, k_core
from aislewise.operators.metrics import is_valid_prediction, prediction_errors
from aislewise.session import run_concurrently
from aislewise.sources.event_log import read_event_log
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table, require_columns, write_table

DEFAULT_THRESHOLDS = (1, 2, 3, 5, 10, 20)

_SIZE_COLUMNS = ["n_rows", "n_users", "n_items"]


def _write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def build_and_write(name: str) -> DataFrame:
        return write_table(tables[name](), f"{folder}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(build_and_write, name) for name in tables]
            ),
        )
    )


def explore(
    spark: SparkSession, events_path: str, report_dir: str, skip_bad_input: bool = False
) -> DataFrame:
    """Write all profiling tables for a raw log, and return its size, density and time range.

    Row counts are aggregated once by id and once by day and event name, then reused by seven tables.
    """
    events_df = read_event_log(spark, events_path, skip_bad_input, extra_columns=True)
    require_columns(events_df, ["timestamp_ms"], f"The event log {events_path}")
    profile_tables = {
        "preview_rows": partial(profiling.first_rows, events_df),
        "table_profile": partial(profiling.column_profile, events_df),
        "describe_numeric": partial(profiling.numeric_summary, events_df),
    }

    def write_count_tables() -> DataFrame:
        normalized_df = normalize_id_columns(events_df)
        count_dfs = activity.count_rows_per_id(
            normalized_df
        ), profiling.count_by_day_and_event(events_df)
        materialized = run_concurrently(
            spark, *[partial(materialize, df) for df in count_dfs]
        )
        id_counts_df, event_counts_df = (table.df for table in materialized)
        tables = {
            "event_type_share": partial(
                profiling.event_name_shares, event_counts_df, "n"
            ),
            "daily_interactions": partial(
                profiling.ranked_daily_counts, event_counts_df, "n"
            ),
            "top_items": partial(activity.largest_counts, id_counts_df, "item"),
            "top_users": partial(activity.largest_counts, id_counts_df, "user"),
            "user_activity_stats": partial(
                activity.describe_counts, id_counts_df, "user"
            ),
            "item_popularity_stats": partial(
                activity.describe_counts, id_counts_df, "item"
            ),
            "summary": partial(profiling.log_summary, id_counts_df, event_counts_df),
        }
        summary_df = _write_tables(spark, report_dir, tables)["summary"]
        for table in materialized:
            table.discard()
        return summary_df

    return run_concurrently(
        spark,
        write_count_tables,
        partial(_write_tables, spark, report_dir, profile_tables),
    )[0]


def pruning_impact(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return row, user and item counts before and after pruning, labelled by `stage`."""
    stage_dfs = [
        activity.compute_matrix_shape(df).select(
            F.lit(stage).alias("stage"), *_SIZE_COLUMNS
        )
        for stage, df in {"before": before_df, "after": after_df}.items()
    ]
    return reduce(DataFrame.union, stage_dfs)


def threshold_sweep(
    df: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the k-core size for each `k`. Cores are nested, so each is pruned from the previous."""
    retained_fraction = F.try_divide("n_rows", F.lit(df.count())).alias("kept_share")
    size_dfs = []
    for k in sorted(thresholds):
        df = k_core(df, k)
        shape_df = activity.compute_matrix_shape(df)
        size_dfs.append(
            shape_df.select(
                F.lit(k).alias("k"), *_SIZE_COLUMNS, retained_fraction, "density"
            )
        )
    return reduce(DataFrame.union, size_dfs)


def _kcore_chart(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    sizes_df = pruning_impact(before_df, after_df).toDF(
        "stage", "rows", "users", "items"
    )
    unpivoted_df = sizes_df.unpivot("stage", None, "what", "amount")
    return unpivoted_df.select(F.concat_ws("_", "what", "stage"), "amount")


def _models_chart(predictions_df: DataFrame) -> DataFrame:
    valid_df = predictions_df.where(is_valid_prediction())
    errors_df = prediction_errors(valid_df, ["model_version"])
    baseline_df = valid_df.agg(F.lit("baseline"), F.stddev_pop("rating")).dropna()
    return errors_df.select(F.col("model_version").cast("string"), "rmse").union(
        baseline_df
    )


def _long_tail_chart(core_df: DataFrame) -> DataFrame:
    distribution_df = activity.compute_activity_distribution(core_df, "user")
    histogram_df = activity.activity_histogram(distribution_df).select(
        F.col("bin_no").cast("string"), "n_ids"
    )
    median_df = distribution_df.agg(
        F.lit("median"), activity.activity_quantile(0.5).alias("amount")
    )
    return histogram_df.union(median_df.dropna())


def report(
    spark: SparkSession,
    events_path: str,
    predictions_path: str,
    report_dir: str,
    k: int = DEFAULT_K,
    skip_bad_input: bool = False,
) -> DataFrame:
    """Write the data for four charts: `funnel`, `kcore`, `models` and `long_tail`."""
    events_df = read_event_log(spark, events_path, skip_bad_input)
    predictions_df = read_table(spark, predictions_path)
    ratings_df = apply_event_weights(events_df)
    core_df = k_core(ratings_df.drop("rating"), k)
    charts = {
        "funnel": profiling.count_funnel_stages(events_df).select("stage", "n"),
        "kcore": _kcore_chart(ratings_df, core_df),
        "models": _models_chart(predictions_df),
        "long_tail": _long_tail_chart(core_df),
    }

    def to_chart_schema(chart: str) -> DataFrame:
        points_df = charts[chart].toDF("label", "amount")
        return points_df.select(
            F.lit(chart).alias("chart"), "label", F.col("amount").cast("double")
        )

    written_tables = _write_tables(
        spark, report_dir, {chart: partial(to_chart_schema, chart) for chart in charts}
    )
    return reduce(DataFrame.union, written_tables.values())
