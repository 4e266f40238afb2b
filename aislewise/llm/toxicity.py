"""Toxicity scores from a convolutional classifier, with per-language thresholds.

The language is predicted from the text, so a score depends only on the text. A score is the
sigmoid of the logit minus its language's threshold, so the cutoff is 0.5 in every language.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.corpus import collect_distinct, sample_predicate
from aislewise.llm.descent import sigmoid
from aislewise.llm.language import LanguageModel
from aislewise.llm.tasks import (
    CachedBroadcast,
    chunk_slices,
    map_texts,
    release_driver_memory,
    sanitise_text,
)
from aislewise.llm.text_cnn import CnnSettings, Encoded, TextCnn, train_cnn
from aislewise.sources.scratch import materialize

# Logits are clipped to this magnitude, then binned at this width for threshold selection.
_LOGIT_LIMIT = 20.0
_BIN_WIDTH = 0.125
_N_BINS = int(2 * _LOGIT_LIMIT / _BIN_WIDTH) + 1
# Each language's histogram is smoothed with the pooled histogram, weighted as this many texts.
_POOLED_TEXTS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The network, the language model and the thresholds. Without a network, every logit is 0."""

    network: TextCnn | None
    languages: LanguageModel
    default_threshold: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def column(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column of `score, logit, lang_pred` for each text."""
        model = CachedBroadcast(spark, self)
        schema = "score double, logit double, lang_pred string"
        return map_texts(lambda strings: model.value.predict(strings), schema, text)

    def predict(self, strings: pa.Array) -> dict:
        """Compute the fields of `column` for a batch of texts within a task."""
        logits = np.zeros(len(strings))
        if self.network:
            logits += self.network.logits(Encoded.of(strings, self.network.settings))
        logits = logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        languages = self.languages.predict(strings)["lang_pred"]
        thresholds = [
            self.thresholds.get(lang, self.default_threshold)
            for lang in languages.to_pylist()
        ]
        return {
            "score": sigmoid(logits - thresholds),
            "logit": logits,
            "lang_pred": languages,
        }


def fit_toxicity(
    labelled_df: DataFrame,
    language_model: LanguageModel,
    *,
    settings: CnnSettings = CnnSettings(),
    sample_rows: int = 15_000,
    sample_bytes: int = 48 << 20,
    folds: int = 3,
) -> ToxicityModel:
    """Fit a model to rows of `text, label`, where 1 means toxic and 0 clean.

    The network is trained on a sample of at most `sample_rows` whole texts and `sample_bytes`
    bytes, with a quarter of each budget reserved for toxic texts. Very long texts are included if
    they fit; if all texts of a label are too long, the shortest is used. Thresholds are then
    calibrated on held-out scores for all labelled texts. Sampled texts are scored out of fold, by
    one of `folds` additional networks trained on the rest of the sample.

    Duplicate rows count once throughout, null text is treated as empty, and other labels are
    ignored. Unless both labels occur, no network is trained and every text is predicted as the
    observed label, or as clean if there is none.
    """
    valid_df = labelled_df.where(F.col("label").isin(0, 1)).select(
        sanitise_text().alias("text"), "label"
    )
    materialized = materialize(valid_df)
    in_sample = _stratified_sample_predicate(materialized.df, sample_rows, sample_bytes)
    strings, labels = _collect_sample(materialized.df.where(in_sample))
    if 0 < labels.sum() < len(labels):
        release_driver_memory(labelled_df.sparkSession)
        model = ToxicityModel(train_cnn(strings, labels, settings), language_model)
        holdout_histogram = _logit_histogram(model, materialized.df.where(~in_sample))
        model = _calibrate_thresholds(
            model,
            chain(
                holdout_histogram, _out_of_fold_histogram(model, strings, labels, folds)
            ),
        )
    else:
        model = ToxicityModel(
            None, language_model, -_LOGIT_LIMIT if labels.any() else _LOGIT_LIMIT
        )
    materialized.discard()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score, predicted, lang_pred` per row, from its full text only. No shuffle.

    `predicted` is 1 if the score is at least 0.5. Null text is scored as an empty string. Duplicate
    rows and null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    scored_df = docs.select("doc_id", model.column(docs.sparkSession).alias("toxicity"))
    predicted = (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", "toxicity.score", predicted, "toxicity.lang_pred")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the rest unchanged."""
    return docs.where(model.column(docs.sparkSession)["score"] < 0.5)


def find_best_threshold(counts: np.ndarray) -> float:
    """Return the logit that maximises F1, given counts by label and bin. Ties use the middle one."""
    false_pos, true_pos = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    f1 = 2 * true_pos / (true_pos + false_pos + true_pos[0])
    best_bins = np.flatnonzero(f1 >= f1.max() - 1e-12)
    return float(best_bins[len(best_bins) // 2] * _BIN_WIDTH - _LOGIT_LIMIT)


def _stratified_sample_predicate(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> Column:
    in_sample = F.lit(False)
    for label, fraction in enumerate([3 / 4, 1 / 4]):
        has_label = F.col("label") == label
        limits = (int(max_rows * fraction), int(max_bytes * fraction))
        in_sample |= has_label & sample_predicate(labelled_df.where(has_label), *limits)
    return in_sample


def _collect_sample(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    table = pa.concat_tables(
        collect_distinct(sample_df.where(F.col("label") == label)) for label in (0, 1)
    )
    return table["text"].combine_chunks(), np.array(table["label"])


def _logit_histogram(model: ToxicityModel, labelled_df: DataFrame) -> list[tuple]:
    """Count distinct texts by language, label and logit bin."""
    prediction = model.column(labelled_df.sparkSession).alias("raw")
    scored_df = labelled_df.select(
        "label", F.xxhash64("text").alias("digest"), prediction
    )
    logit_bin = F.floor((F.col("raw.logit") + _LOGIT_LIMIT) / _BIN_WIDTH).alias("bin")
    distinct_df = scored_df.select(
        "raw.lang_pred", "label", logit_bin, "digest"
    ).distinct()
    return distinct_df.groupBy("lang_pred", "label", "bin").count().collect()


def _out_of_fold_histogram(
    model: ToxicityModel, strings: pa.Array, labels: np.ndarray, folds: int
) -> Iterator[tuple]:
    """Yield `language, label, bin, count` for the sample, using out-of-fold predictions.

    A fold that contains all texts of a label is scored by `model` itself.
    """
    for fold in range(folds):
        in_fold = np.arange(len(labels)) % folds == fold
        fold_model = model
        if 0 < labels[~in_fold].sum() < (~in_fold).sum():
            network = train_cnn(
                strings.filter(~in_fold), labels[~in_fold], model.network.settings
            )
            fold_model = replace(model, network=network)
        held_out = strings.filter(in_fold)
        for chunk in chunk_slices(held_out):
            predictions = fold_model.predict(held_out[chunk])
            bins = ((predictions["logit"] + _LOGIT_LIMIT) // _BIN_WIDTH).astype(int)
            yield from zip(
                predictions["lang_pred"].to_pylist(),
                labels[in_fold][chunk],
                bins,
                repeat(1),
            )


def _calibrate_thresholds(
    model: ToxicityModel, histogram: Iterable[tuple]
) -> ToxicityModel:
    counts = defaultdict(lambda: np.zeros((2, _N_BINS)))
    for language, label, bin_index, count in histogram:
        counts[language][label, bin_index] += count
    pooled = sum(counts.values())
    prior = pooled * _POOLED_TEXTS / pooled.sum()
    thresholds = {
        language: find_best_threshold(observed + prior)
        for language, observed in counts.items()
    }
    return replace(
        model, default_threshold=find_best_threshold(pooled), thresholds=thresholds
    )
