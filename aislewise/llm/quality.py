"""Quality filtering: two count-based heuristics, followed by a content ratio threshold.

A conditional random field (CRF) labels each line as content or boilerplate. It is trained on rows
of `text, content`, where `content` holds one flag per line. Two sources of weak supervision avoid
line-level annotation: the markup of web pages, and document-level quality labels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import segment_sums
from aislewise.llm.corpus import bounded_sample
from aislewise.llm.crf import LinearChainCrf, train_crf
from aislewise.llm.line_features import N_LEVELS, Lines
from aislewise.llm.tasks import map_texts, sanitise_text
from aislewise.session import run_concurrently

_CONTENT, _BOILERPLATE = 0, 1
_CRF_SHAPE = N_LEVELS, 2
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_INVISIBLE_HTML_PATTERN = r"(?is)<(head|script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)"
_MAIN_TAG_PATTERN = r"(?i)</?(article|main)\b[^<>]*>"
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(p|br|div|li|tr|h[1-6]|nav|header|footer|aside|section)\b[^<>]*>"
)
# Named HTML entities that are common in page boilerplate.
_HTML_ENTITIES = {
    "copy": "©",
    "middot": "·",
    "nbsp": " ",
    "quot": '"',
    "lt": "<",
    "gt": ">",
    "amp": "&",
}


def examples_from_pages(pages: DataFrame) -> DataFrame:
    """Extract the visible lines of each `html`, labelling those in `article` or `main` as content.

    Null pages and pages without either element are skipped.
    """
    parts = F.split(
        F.regexp_replace(sanitise_text("html"), _INVISIBLE_HTML_PATTERN, ""),
        _MAIN_TAG_PATTERN,
    )
    # Split inside a generator so the optimizer does not re-evaluate the split for every line.
    split_pages = pages.select(F.explode(F.array(parts)).alias("parts")).where(
        F.size("parts") > 2
    )

    def label_lines(html: Column, index: Column) -> Column:
        is_content = ((index > 0) & (index < F.size("parts") - 1)).alias("content")
        return F.transform(
            _extract_visible_lines(html),
            lambda line: F.struct(line.alias("text"), is_content),
        )

    lines = split_pages.select(
        F.flatten(F.transform("parts", label_lines)).alias("lines")
    )
    return lines.select(F.array_join("lines.text", "\n").alias("text"), "lines.content")


def examples_from_labels(labelled: DataFrame) -> DataFrame:
    """Expand `text, label` to line labels: every line is content if `label` is 1, else none is."""
    n_lines = F.size(F.split("text", "\n"))
    return labelled.select(
        "text", F.array_repeat(F.col("label") == 1, n_lines).alias("content")
    )


def fit_line_model(
    labelled: DataFrame,
    pages: DataFrame,
    *,
    sample_rows: int = 2000,
    sample_bytes: int = 4 << 20,
) -> LinearChainCrf:
    """Train the line classifier on `labelled` texts (`text, label`) and `pages` (`html`).

    Each input is sampled down to at most `sample_rows` whole rows and `sample_bytes` bytes before
    conversion to examples. An article can also contain boilerplate, so its lines count as content
    only if a model trained on the labelled texts agrees.

    Rows are deduplicated. A very long row is used only if it fits in the sample or is the shortest
    row available. If both inputs are empty, the model labels every line as content.
    """
    spark = labelled.sparkSession
    n_partitions = spark.sparkContext.defaultParallelism

    def take_sample(df: DataFrame) -> DataFrame:
        sample = bounded_sample(df, sample_rows, sample_bytes)
        return spark.createDataFrame(sample).repartition(n_partitions)

    markup = pages.select(sanitise_text("html").alias("text"))
    samples = run_concurrently(
        spark,
        lambda: examples_from_labels(
            take_sample(labelled.select("text", "label").dropna())
        ).toArrow(),
        lambda: examples_from_pages(take_sample(markup).toDF("html")).toArrow(),
    )
    (levels, _, labels), (page_levels, page_lengths, markup_labels) = map(
        _build_training_arrays, samples
    )
    # Document-level labels say nothing about transitions, so each line is its own sequence.
    line_data = levels, np.ones(len(labels), int), labels
    page_labels = np.maximum(
        markup_labels,
        train_crf(*line_data, _CRF_SHAPE).decode(page_levels, page_lengths),
    )
    return train_crf(
        *map(np.hstack, zip(line_data, (page_levels, page_lengths, page_labels))),
        _CRF_SHAPE,
    )


def assess_quality(
    docs: DataFrame,
    model: LinearChainCrf,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and filter flags for each `doc_id, text` row, without a shuffle.

    `word_chars` counts the code points in words, `n_symbols` the characters among `#*$%&|<>`,
    `n_dup_lines` the lines that contain a word and duplicate an earlier line, and `n_repeat_words`
    the words in repeated trigrams. `base_failed` is true if the text is too short or too
    repetitive. `content_share` is the fraction of `word_chars` in content lines, and
    `boilerplate_lines` lists the zero-based indices of the other lines. `kept` is true if the text
    passes the base rules and its share is at least `min_content_share`. Thresholds are inclusive.

    Null or empty texts get zero counts and a zero share and are not kept. Long texts are not
    truncated. Duplicate rows and null ids pass through, extra columns are ignored, and empty input
    gives empty output.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        lines = Lines.of(texts)
        is_content = model.decode(lines.levels(), np.diff(lines.bounds)) == _CONTENT
        totals = {
            name: segment_sums(lines.counts[name], lines.bounds)
            for name in _COUNT_COLUMNS
        }
        content_chars = segment_sums(
            lines.counts["word_chars"] * is_content, lines.bounds
        )
        boilerplate_indices = np.flatnonzero(~is_content)
        boilerplate_offsets = np.searchsorted(boilerplate_indices, lines.bounds).astype(
            np.int32
        )
        return {
            **totals,
            "content_share": content_chars / np.maximum(totals["word_chars"], 1),
            "boilerplate_lines": pa.ListArray.from_arrays(
                boilerplate_offsets, lines.numbers[boilerplate_indices]
            ),
        }

    fields = [f"{name} bigint" for name in _COUNT_COLUMNS]
    fields += ["content_share double", "boilerplate_lines array<bigint>"]
    metrics = docs.select(
        "doc_id", map_texts(compute_metrics, ", ".join(fields)).alias("measures")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    passes_filter = ~base_failed & (F.col("content_share") >= min_content_share)
    flag_columns = base_failed.alias("base_failed"), passes_filter.alias("kept")
    return metrics.select("doc_id", "measures.*").select(
        "doc_id", *_COUNT_COLUMNS, *flag_columns, "content_share", "boilerplate_lines"
    )


def _build_training_arrays(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    examples = examples.sort_by("text")
    lines = Lines.of(examples["text"].combine_chunks())
    flags = examples["content"].combine_chunks()
    lengths = np.diff(lines.bounds)
    is_content = np.array(flags.values)[
        np.repeat(flags.offsets[:-1], lengths) + lines.numbers
    ]
    return lines.levels(), lengths, np.where(is_content, _CONTENT, _BOILERPLATE)


def _extract_visible_lines(html: Column) -> Column:
    text = F.regexp_replace(
        F.regexp_replace(html, _BLOCK_TAG_PATTERN, "\n"), "<[^<>]*>", ""
    )
    for name, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return F.array_remove(F.split(text, "\n"), "")
