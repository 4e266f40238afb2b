"""Model registry: versions, run metrics and the production alias."""

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import is_finite
from aislewise.models.settings import TrainingSettings
from aislewise.sources import files
from aislewise.sources.commits import AppendTable, OverwriteTable
from aislewise.sources.tables import SCHEMAS, load_table, create_local_df, table_path

# The metric by which versions are promoted; lower is better.
PROMOTION_METRIC = "neural_rmse"

_METRIC_NAMES = ("rmse", "mae", "precision_at_k", "recall_at_k")
_MODEL_NAMES = ("neural", "baseline")
RUN_METRICS = [
    "best_epoch",
    *(f"{model}_{name}" for model in _MODEL_NAMES for name in _METRIC_NAMES),
]

# Hyperparameters recorded per run. The embedding dimension and epochs are stored with the version.
_RUN_SETTINGS_SCHEMA = (
    "run_id string, learning_rate double, batch_size int, patience int, seed bigint"
)


def _latest_value(metric: str) -> Column:
    """Aggregate a run's rows to the latest value of `metric`, or null if it is not finite."""
    logged = F.when(F.col("metric") == metric, F.struct("logged_at", "metric_value"))
    latest = F.max(logged)["metric_value"]
    return F.when(is_finite(latest), latest)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class ModelRegistry:
    """A model registry stored under `root`, optionally initialised from a read-only `base`.

    A directory's plain `model_versions` and `run_metrics` tables provide its initial state. Each
    change atomically commits a full snapshot of the versions, so readers never see a partial
    update or two production versions.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self._base = ModelRegistry(spark, base) if base else None
        self._states = OverwriteTable(
            spark, f"{root}/registry/versions", SCHEMAS["model_versions"]
        )
        self._metrics = AppendTable(
            spark, f"{root}/registry/metrics", SCHEMAS["run_metrics"]
        )
        self._settings = AppendTable(
            spark, f"{root}/registry/settings", _RUN_SETTINGS_SCHEMA
        )

    def versions(self) -> DataFrame:
        """Return one row per registered version."""
        if self._states.commits():
            return self._states.read()
        return self._base.versions() if self._base else self._plain("model_versions")

    def run_metrics(self) -> DataFrame:
        """Return all logged metric values across all runs."""
        if self._metrics.commits():
            return self._metrics.read()
        return self._base.run_metrics() if self._base else self._plain("run_metrics")

    def run_settings(self) -> DataFrame:
        """Return the learning rate, batch size, patience and seed recorded for each run."""
        if self._base and not self._settings.commits():
            return self._base.run_settings()
        return self._settings.read()

    def runs(self) -> DataFrame:
        """Return the latest version and metrics of each run that has a version or metrics."""
        setting_aggs = [
            F.max_by(name, "model_version").alias(name)
            for name in ("embedding_dim", "epochs")
        ]
        version_aggs = [
            F.max(name).alias(name) for name in ("model_version", "is_production")
        ]
        versions_by_run = (
            self.versions().groupBy("run_id").agg(*version_aggs, *setting_aggs)
        )
        metric_aggs = [_latest_value(metric).alias(metric) for metric in RUN_METRICS]
        metrics_by_run = self.run_metrics().groupBy("run_id").agg(*metric_aggs)
        runs = versions_by_run.join(metrics_by_run, "run_id", "full").where(
            "run_id IS NOT NULL"
        )
        rmse_gain = F.col("baseline_rmse") - F.col("neural_rmse")
        return runs.fillna(False, ["is_production"]).withColumn("rmse_gain", rmse_gain)

    def entry(self, version: int) -> Row | None:
        """Return the row for `version`, or None if it is not registered."""
        return self.versions().where(F.col("model_version") == version).first()

    def production(self) -> Row | None:
        """Return the row for the production version, or None if there is none."""
        return self.versions().where("is_production").first()

    def latest_version(self) -> int:
        """Return the highest version number, or 0 if the registry is empty."""
        return self.versions().agg(F.max("model_version")).first()[0] or 0

    def register(
        self,
        version: int,
        settings: TrainingSettings,
        metrics: Mapping[str, float | None],
    ) -> None:
        """Register a version, logging its settings and metrics to a new run. Does not promote."""
        if self.entry(version):
            raise ValueError(f"Version {version} is registered already")
        run_id = self._log(None, metrics)
        settings_row = [
            run_id,
            *(getattr(settings, name) for name in self._settings.columns[1:]),
        ]
        _append(self._settings, [settings_row], self.run_settings)
        entry = (
            version,
            run_id,
            settings.embedding_dim,
            settings.epochs,
            False,
            _utc_now(),
        )
        entry_df = create_local_df(self.spark, [entry], SCHEMAS["model_versions"])
        self._replace_versions(self.versions().union(entry_df))

    def log_metrics(self, version: int, metrics: Mapping[str, float | None]) -> None:
        """Log metrics to the version's run, creating a run if it has none."""
        entry = self.entry(version)
        if entry is None:
            raise ValueError(f"Version {version} is not registered")
        run_id = self._log(entry["run_id"], metrics)
        if entry["run_id"] is None or not self._states.commits():
            run_id_col = F.when(F.col("model_version") == version, run_id).otherwise(
                F.col("run_id")
            )
            self._replace_versions(self.versions().withColumn("run_id", run_id_col))

    def latest_values(self, metric: str = PROMOTION_METRIC) -> DataFrame:
        """Return each version with the latest `value` of `metric`, or null if it is not finite."""
        values = (
            self.run_metrics()
            .groupBy("run_id")
            .agg(_latest_value(metric).alias("value"))
        )
        return self.versions().join(values, "run_id", "left")

    def set_production(self, version: int | None) -> None:
        """Point the production alias at `version`, or clear it if None. Repeats write nothing."""
        if version is not None and self.entry(version) is None:
            raise ValueError(f"Version {version} is not registered")
        current = self.production()
        if (
            current and current["model_version"]
        ) != version or not self._states.commits():
            is_production = F.col("model_version").eqNullSafe(version)
            self._replace_versions(
                self.versions().withColumn("is_production", is_production)
            )

    def _plain(self, name: str) -> DataFrame:
        if files.exists(self.spark, table_path(self.root, name)):
            return load_table(self.spark, self.root, name)
        return create_local_df(self.spark, [], SCHEMAS[name])

    def _replace_versions(self, versions: DataFrame) -> None:
        if not self._metrics.commits():
            self._metrics.commit(0, self.run_metrics())
        if self._base and self._base._settings.commits():
            self._settings.commit(0, self.run_settings())
        self._states.commit(self._states.next_commit(), versions.coalesce(1))

    def _log(self, run_id: str | None, metrics: Mapping[str, float | None]) -> str:
        run_id, now = (
            f"run-{uuid.uuid4().hex[:12]}" if run_id is None else run_id
        ), _utc_now()
        rows = [(run_id, name, value, now) for name, value in metrics.items()]
        _append(self._metrics, rows, self.run_metrics)
        return run_id


def _append(
    table: AppendTable, rows: list, read_initial_rows: Callable[[], DataFrame]
) -> None:
    """Append `rows` to `table`. The first commit also copies the registry's initial rows."""
    df = create_local_df(table.spark, rows, table.schema).coalesce(1)
    commit_id = table.next_commit()
    table.commit(commit_id, df if commit_id else read_initial_rows().union(df))
