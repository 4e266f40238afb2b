"""Language identification that models each text as a mixture of languages.

Each language is a smoothed distribution over hashed byte n-grams of lowercased letters, counted
across all training texts. A text is split into short spans, each assumed to be monolingual, and the
language proportions are inferred from the spans' n-gram likelihoods. The fraction of spans better
explained by uniformly random n-grams than by any language is treated as an unknown language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import floor_div
from aislewise.llm.arrays import lengths_to_offsets, parent_indices, ranges
from aislewise.llm.mixture import infer_mixtures, fit_proportions, mean_posteriors
from aislewise.llm.tasks import (
    CachedBroadcast,
    to_binary_lists,
    chunk_slices,
    flatten_binary_lists,
    map_texts,
    sanitise_text,
)
from aislewise.llm.text import Texts, letter_mask

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\pL"
# Tree aggregation fan-in: the number of tasks whose counts are combined before the final sum.
_FAN_IN = 1024
_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_SPAN_BYTES = 48
# Interpolation weight of the all-language background distribution in each language's distribution.
_BACKGROUND_SHARE = 0.02
# Maximum evidence that a single span can contribute against a language, in nats.
_SPAN_EVIDENCE = 12.0

_COUNTS_SCHEMA = "lang string, row int, counts binary"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and log-probabilities indexed by language, n-gram order and hash bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float

    def column(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column of `lang_pred, score, mixture` for each text."""
        model = CachedBroadcast(spark, self)
        return map_texts(
            lambda strings: model.value.predict(strings), _PREDICTION_SCHEMA, text
        )

    def predict(self, strings: pa.Array) -> dict:
        """Compute the fields of `column` for a batch of texts within a task."""
        proportions, score = self._infer(strings)
        labels = pa.array([*self.languages, UNDETERMINED])
        top_lang_idx = np.vstack([proportions, ~proportions.any(axis=0)]).argmax(axis=0)
        text_idx, lang_idx = np.nonzero(proportions.T)
        sort_order = np.lexsort((-proportions[lang_idx, text_idx], text_idx))
        fields = [
            labels.take(lang_idx[sort_order]),
            proportions[lang_idx, text_idx][sort_order],
        ]
        offsets = lengths_to_offsets(np.count_nonzero(proportions, axis=0)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(fields, ["lang", "share"])
        mixture = pa.ListArray.from_arrays(offsets, entries)
        return {
            "lang_pred": labels.take(top_lang_idx),
            "score": score,
            "mixture": mixture,
        }

    def _infer(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        proportions = np.zeros((len(self.languages), len(strings)))
        score = np.zeros(len(strings))
        has_letter = np.array(pc.match_substring_regex(strings, _LETTER_PATTERN))
        if self.languages and has_letter.any():
            likelihoods, noise_likelihoods, n_spans = self._span_likelihoods(
                strings.filter(has_letter)
            )
            mixtures = infer_mixtures(likelihoods, n_spans, self.penalty)
            # Smooth with one pseudo-span shared by all languages, so ambiguous short texts score low.
            confidence = mean_posteriors(
                likelihoods, n_spans, mixtures * n_spans + 1 / len(mixtures)
            )
            known_vs_noise = np.stack(
                [np.ones_like(noise_likelihoods), noise_likelihoods]
            )
            confidence *= fit_proportions(
                known_vs_noise, n_spans, np.ones((2, len(n_spans)), bool)
            )[0][0]
            proportions[:, has_letter] = mixtures
            score[has_letter] = confidence[
                mixtures.argmax(axis=0), np.arange(len(n_spans))
            ].clip(0, 1)
        return proportions, score

    def _span_likelihoods(
        self, strings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return language and noise likelihoods relative to each span's best language, and span counts."""
        buckets, offsets = _ngram_buckets(strings)
        n_positions = np.diff(offsets)
        n_spans = -(-n_positions // _SPAN_BYTES)
        text_idx = parent_indices(n_spans)
        starts = (
            offsets[text_idx]
            + ranges(0, n_spans) * n_positions[text_idx] // n_spans[text_idx]
        )

        log_probs = np.zeros((len(self.languages), len(starts)), np.float32)
        for lang_idx, tables in enumerate(self.log_probabilities):
            for table, order_buckets in zip(tables, buckets):
                log_probs[lang_idx] += np.add.reduceat(table[order_buckets], starts)
        # All n-gram orders cover the same bytes, so average their log-likelihoods.
        log_ratios = (log_probs - log_probs.max(axis=0)) / len(_NGRAM_ORDERS)
        uniform = -np.log(_N_BUCKETS) * np.diff(starts, append=offsets[-1])
        best = log_probs.max(axis=0)
        noise_log_ratios = np.clip(
            uniform - best / len(_NGRAM_ORDERS), -_SPAN_EVIDENCE, _SPAN_EVIDENCE
        )
        return (
            np.exp(np.maximum(log_ratios, -_SPAN_EVIDENCE)),
            np.exp(noise_log_ratios),
            n_spans,
        )


def fit_language_model(docs: DataFrame, *, penalty: float = 10.0) -> LanguageModel:
    """Fit n-gram distributions on the `text, lang` rows that have a label and at least one letter.

    Each task emits one count table per language, regardless of how many rows it reads. `penalty` is
    the log-likelihood gain required to add another language to a text's mixture. Raises
    `ValueError` above `MAX_LANGUAGES`, which bounds the model size (0.75 MiB per language).
    """
    labeled_df = docs.select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    ).dropna()
    task_counts = labeled_df.mapInArrow(_count_ngrams, _COUNTS_SCHEMA)
    grouped_counts = task_counts.withColumn(
        "team", floor_div(F.spark_partition_id(), _FAN_IN)
    )
    partial_sums = grouped_counts.groupBy("lang", "row", "team").applyInArrow(
        _sum_counts, _COUNTS_SCHEMA
    )
    totals = partial_sums.groupBy("lang", "row").applyInArrow(
        _sum_counts, _COUNTS_SCHEMA
    )
    max_rows = MAX_LANGUAGES * len(_NGRAM_ORDERS)
    rows = totals.orderBy("lang", "row").limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        raise ValueError(f"The column lang holds over {MAX_LANGUAGES} languages")

    languages = tuple(rows["lang"].to_pylist()[:: len(_NGRAM_ORDERS)])
    counts = flatten_binary_lists(rows["counts"], np.int64).reshape(
        -1, len(_NGRAM_ORDERS), _N_BUCKETS
    )
    frequencies = (counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)
    background = (frequencies.sum(axis=0) + 1 / _N_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    return LanguageModel(languages, np.log(smoothed), penalty)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, lang_pred, score, mixture` per row, from its full text only, with no shuffle.

    `mixture` lists the selected languages by descending share, with ties broken by name, and
    `lang_pred` is the first. `score` is the expected fraction of the text in that language, so
    gibberish or an unknown language gets the closest known language and a score near 0. Null texts
    and texts without letters get `und`, 0 and an empty list, as do all texts if the model is empty.
    Duplicate rows and null IDs are preserved, and other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", model.column(docs.sparkSession).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows that score above `min_score`, unchanged. The default keeps bilingual texts.

    An empty model cannot score texts, so it drops only those without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    return docs.where(model.column(docs.sparkSession)["score"] > min_score)


def _ngram_buckets(strings: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hash buckets for positions in or just before a word, and per-text offsets."""
    texts = Texts.of(pc.utf8_lower(strings), terminator=" " * max(_NGRAM_ORDERS))
    is_letter = np.append(False, letter_mask(texts.data))
    data = np.append(np.uint8(0), texts.data) * is_letter
    is_ngram_start = is_letter[:-1] | is_letter[1:]
    # Some letters, such as the micro sign, are masked as punctuation. Ensure each text has a position.
    is_ngram_start[texts.bounds[:-1]] = True
    positions = np.flatnonzero(is_ngram_start)
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[positions]
    buckets = []
    for order in _NGRAM_ORDERS:
        hashes = (four_grams & (1 << 8 * order) - 1) * 0x9E3779B1
        buckets.append((hashes >> 32 - _BUCKET_BITS).astype(np.intp))
    return buckets, np.searchsorted(positions, texts.bounds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros((len(_NGRAM_ORDERS), _N_BUCKETS), np.int64))
    for raw_batch in batches:
        batch = raw_batch.filter(
            pc.match_substring_regex(raw_batch["text"], _LETTER_PATTERN)
        )
        for language in batch["lang"].unique().to_pylist():
            strings = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(strings):
                for order_counts, buckets in zip(
                    counts[language], _ngram_buckets(strings[chunk])[0]
                ):
                    order_counts += np.bincount(buckets, minlength=_N_BUCKETS)
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(
                    f"The column lang holds over {MAX_LANGUAGES} languages"
                )
    row_idx = np.arange(len(_NGRAM_ORDERS) + 1, dtype=np.int32)
    for language, tables in counts.items():
        labels = [language] * len(tables)
        packed = to_binary_lists(tables.ravel(), row_idx * _N_BUCKETS)
        yield pa.record_batch({"lang": labels, "row": row_idx[:-1], "counts": packed})


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_N_BUCKETS, np.int64)
    for batch in batches:
        totals += (
            flatten_binary_lists(batch["counts"], np.int64)
            .reshape(-1, _N_BUCKETS)
            .sum(axis=0)
        )
    yield batch[:1].select(["lang", "row"]).append_column("counts", [totals.tobytes()])
