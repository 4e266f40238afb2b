"""Detect benchmark contamination in training texts by BM25 retrieval and n-gram verification.

Every text is split into overlapping passages, twice as long as the longest item, so that any copy
of an item is fully contained in one passage. Each passage queries an index that stores an item's
question and answer as separate entries. A retrieved question or answer counts as leaked if enough
of its words are covered by trigrams that also occur in the passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import parent_indices, ranges
from aislewise.llm.bm25 import Bm25Index, CollectionStats
from aislewise.llm.tasks import CachedBroadcast, map_texts, sanitise_text
from aislewise.llm.text import terms, window_hashes
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import materialize

_NGRAM_WORDS = 3
_MIN_STRIDE = 32
_LEAK_METRICS = "bm25", "question_overlap", "answer_overlap"
_LEAK_SCHEMA = f"item_id bigint, leaked string, {', '.join(f'{name} double' for name in _LEAK_METRICS)}"
# Maps (question leaked, answer leaked) to the leak type.
_LEAK_TYPES = {(True, True): "both", (True, False): "question", (False, True): "answer"}


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection thresholds and the index size limit.

    `min_bm25` is the fraction of an entry's self-score needed to retrieve it, and `min_overlap` the
    fraction of a question or answer that must match to confirm a leak. Matches of fewer than
    `min_words` words are ignored. The index is broadcast to every executor, so a benchmark larger
    than `index_bytes` is indexed in chunks, with one corpus scan each; results are unaffected.
    """

    min_bm25: float = 0.5
    min_overlap: float = 0.7
    min_words: int = 8
    index_bytes: int = 16 << 20

    def __post_init__(self):
        if min(vars(self).values()) <= 0:
            raise ValueError("All limits must be positive")


@dataclass(frozen=True)
class LeakDetector:
    """A BM25 index of benchmark entries, with the items' word hashes for verifying matches."""

    index: Bm25Index
    item_of_entry: np.ndarray
    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    question_words: np.ndarray
    stride: int
    rules: ContaminationConfig

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaked items, with the leak type and metrics of the best passage."""
        words, stride = terms(texts), self.stride
        hashes = words.hashes()
        n_passages = np.maximum(-(-words.counts // stride) - 1, 1)
        text_indices = parent_indices(n_passages)
        starts = words.bounds[text_indices] + ranges(0, n_passages) * stride
        ends = np.minimum(starts + 2 * stride, words.bounds[text_indices + 1])

        term_ids = self.index.terms_of(hashes)
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        query_starts = np.searchsorted(in_vocab_positions, starts)
        query_lengths = np.searchsorted(in_vocab_positions, ends) - query_starts
        queries = (
            parent_indices(query_lengths),
            term_ids[in_vocab_positions][ranges(query_starts, query_lengths)],
        )

        best_matches = [{} for _ in texts]
        for passage, entry, score in self.index.search(*queries, self.rules.min_bm25):
            item_index = self.item_of_entry[entry]
            if verified := self._verify(
                item_index, hashes[starts[passage] : ends[passage]]
            ):
                leak_type, *overlaps = verified
                leak = self.item_ids[item_index], leak_type, round(score, 9), *overlaps
                best_by_item, candidate = best_matches[text_indices[passage]], (
                    sum(overlaps),
                    round(score, 9),
                    leak,
                )
                best_by_item[item_index] = max(
                    candidate, best_by_item.get(item_index, candidate)
                )
        return [
            [leak for *_, leak in best_by_item.values()]
            for best_by_item in best_matches
        ]

    def _verify(
        self, item_index: int, passage: np.ndarray
    ) -> tuple[str, float, float] | None:
        """Return the leak type and both overlaps, or None if too little of the item matches."""
        words = self.words[self.bounds[item_index] : self.bounds[item_index + 1]]
        ngram_size = min(_NGRAM_WORDS, len(words))
        ngram_matches = np.isin(
            window_hashes(words, ngram_size), window_hashes(passage, ngram_size)
        )
        coverage_masks = np.split(
            np.convolve(ngram_matches, np.ones(ngram_size)) > 0,
            [self.question_words[item_index]],
        )
        overlaps = [float(mask.mean()) if mask.size else 0.0 for mask in coverage_masks]
        leak_flags = tuple(overlap >= self.rules.min_overlap for overlap in overlaps)
        n_matched_words = sum(
            mask.sum()
            for mask, is_leaked in zip(coverage_masks, leak_flags)
            if is_leaked
        )
        return (
            (_LEAK_TYPES[leak_flags], *overlaps)
            if n_matched_words >= self.rules.min_words
            else None
        )


def to_completion_items(
    benchmark: DataFrame, answer_fraction: float = 1 / 3
) -> DataFrame:
    """Convert `item_id, text` to `item_id, question, answer`, with the last words as the answer."""
    words = F.regexp_extract_all(sanitise_text(), F.lit(r"\S+"), 0)
    tokenised = benchmark.select("item_id", words.alias("words"))
    question_length = F.size("words") - F.floor(F.size("words") * answer_fraction).cast(
        "int"
    )
    question = F.slice("words", 1, question_length)
    answer = F.slice("words", question_length + 1, F.size("words"))
    return tokenised.select(
        "item_id",
        F.array_join(question, " ").alias("question"),
        F.array_join(answer, " ").alias("answer"),
    )


def find_too_short_items(
    items: DataFrame, config: ContaminationConfig = ContaminationConfig()
) -> DataFrame:
    """Return `item_id, n_words` for the items that are too short to be detected as leaks."""
    word_counts = _with_word_hashes(items).select(
        "item_id", F.size("words").alias("n_words")
    )
    return word_counts.where(F.col("n_words") < config.min_words)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id, contaminated, n_leaks` for every row, with details of its strongest leak.

    `items` has `item_id, question, answer`. The detail columns are
    `bm25, question_overlap, answer_overlap`, `item_id` and `leaked`, which is `question`, `answer`
    or `both`. Ties go to the lowest item id. If the benchmark fits in a single index, no text is
    shuffled.

    Long texts are searched in full. For rows without a leak, including null or empty texts, the
    metrics are 0 and the other details are null. Duplicate rows and null ids pass through, and
    other columns are ignored. A null question or answer is treated as empty, items reported by
    `find_too_short_items` never match, and duplicate items count once. If `items` is empty, no row
    is contaminated.
    """
    docs_with_leaks = _with_leaks(docs.select("doc_id", "text"), items, config)

    def with_sort_key(leak: Column) -> Column:
        negated_overlap = -(leak["question_overlap"] + leak["answer_overlap"])
        return F.struct(negated_overlap.alias("negated"), leak.alias("leak"))

    best_leak = F.col("best.leak")
    return docs_with_leaks.withColumn(
        "best", F.array_min(F.transform("leaks", with_sort_key))
    ).select(
        "doc.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_leaks"),
        *(
            F.coalesce(best_leak[name], F.lit(0.0)).alias(name)
            for name in _LEAK_METRICS
        ),
        *(best_leak[name].alias(name) for name in ("item_id", "leaked")),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, and return the rest unchanged."""
    return _with_leaks(docs, items, config).where(F.size("leaks") == 0).select("doc.*")


def _with_leaks(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return every row as a `doc` struct, with its `leaks` from all benchmark chunks."""
    leak_columns = _leak_columns_by_chunk(items, config)
    digest = F.xxhash64("text").alias("digest")
    first_chunk_leaks = next(
        leak_columns, F.array().cast(f"array<struct<{_LEAK_SCHEMA}>>")
    )
    docs_with_leaks = docs.select(
        F.struct("*").alias("doc"), digest, first_chunk_leaks.alias("leaks")
    )
    hit_dfs = (
        docs.select(digest, leaks.alias("more")).where("size(more) > 0")
        for leaks in leak_columns
    )
    materialized_hits = [
        materialize(hit_df.dropDuplicates(["digest"])).df for hit_df in hit_dfs
    ]
    if not materialized_hits:
        return docs_with_leaks
    hits_by_digest = reduce(DataFrame.union, materialized_hits).groupBy("digest")
    extra_leaks = KeyedTable.computed(
        hits_by_digest.agg(F.flatten(F.collect_list("more")).alias("more")), "digest"
    )
    all_leaks = F.concat("leaks", F.coalesce("more", F.array()))
    return lookup_join(docs_with_leaks, extra_leaks, how="left").withColumn(
        "leaks", all_leaks
    )


def _with_word_hashes(items: DataFrame) -> DataFrame:
    """Return distinct `item_id, words, n_asked`; `words` has question, then answer word hashes."""

    def hash_words(texts: pa.Array) -> dict:
        words = terms(texts)
        offsets = words.bounds.astype(np.int32)
        hashes = words.hashes().view(np.int64)
        return {"words": pa.ListArray.from_arrays(offsets, hashes)}

    question, answer = (
        map_texts(hash_words, "words array<bigint>", name)["words"]
        for name in ("question", "answer")
    )
    words = F.concat(question, answer).alias("words")
    question_length = F.size(question).alias("n_asked")
    return items.select(
        F.col("item_id").cast("long"), words, question_length
    ).distinct()


def _index_entries(config: ContaminationConfig) -> Column:
    """Return whichever of question and answer reach `min_words`, or the whole item if neither."""
    question_length = F.col("n_asked")
    parts = F.array(
        F.slice("words", 1, question_length),
        F.slice("words", question_length + 1, F.size("words")),
    )
    eligible_parts = F.filter(parts, lambda part: F.size(part) >= config.min_words)
    return F.when(F.size(eligible_parts) > 0, eligible_parts).otherwise(
        F.array("words")
    )


def _leak_columns_by_chunk(
    items: DataFrame, config: ContaminationConfig
) -> Iterator[Column]:
    """Yield a leaks column per chunk. Term weights and stride come from the whole benchmark."""
    eligible_items = _with_word_hashes(items).where(F.size("words") >= config.min_words)
    benchmark = materialize(
        eligible_items.withColumn("entries", _index_entries(config)),
        n_entries=F.sum(F.size("entries")),
        n_words=F.sum(F.size(F.flatten("entries"))),
        longest=F.max(F.size("words")),
        n_bytes=F.zeroifnull(F.sum(8 * F.size("words") + 32)),
    )
    n_entries, n_words, max_item_words, n_bytes = map(
        benchmark.metrics.get, ("n_entries", "n_words", "longest", "n_bytes")
    )
    distinct_terms = F.transform("entries", lambda entry: F.array_distinct(entry))
    entry_terms = benchmark.df.select(F.explode(F.flatten(distinct_terms)))
    doc_freq_df = entry_terms.toDF("term").groupBy("term").count()
    n_chunks = math.ceil(n_bytes / config.index_bytes)
    for chunk_id in range(n_chunks):
        chunk_df = benchmark.df.where(
            F.pmod(F.xxhash64("item_id", "words"), n_chunks) == chunk_id
        )
        if chunk_table := chunk_df.orderBy("item_id").toArrow():
            chunk_terms = chunk_df.select(F.explode("words").alias("term"))
            doc_freq_table = doc_freq_df.join(
                chunk_terms, "term", "left_semi"
            ).toArrow()
            hashes, doc_freqs = (column.to_numpy() for column in doc_freq_table.columns)
            stats = CollectionStats(
                n_entries, n_words / n_entries, hashes.view(np.uint64), doc_freqs
            )
            detector = _build_detector(
                chunk_table, stats, max(_MIN_STRIDE, max_item_words), config
            )
            yield _detect_leaks(CachedBroadcast(items.sparkSession, detector))
    benchmark.discard()


def _build_detector(
    items: pa.Table,
    collection: CollectionStats,
    stride: int,
    config: ContaminationConfig,
) -> LeakDetector:
    words = items["words"].combine_chunks()
    entries_by_item = items["entries"].combine_chunks()
    entries = entries_by_item.flatten()
    entry_hashes, item_hashes = (
        list_array.flatten().to_numpy().view(np.uint64)
        for list_array in (entries, words)
    )
    return LeakDetector(
        Bm25Index.of(
            entry_hashes, entries.value_lengths().to_numpy(), collection=collection
        ),
        entries_by_item.value_parent_indices().to_numpy(),
        items["item_id"].to_pylist(),
        item_hashes,
        words.offsets.to_numpy(),
        items["n_asked"].to_numpy(),
        stride,
        config,
    )


def _detect_leaks(detector: CachedBroadcast) -> Column:
    schema = f"leaks array<struct<{_LEAK_SCHEMA}>>"
    return map_texts(lambda texts: {"leaks": detector.value.leaks(texts)}, schema)[
        "leaks"
    ]
