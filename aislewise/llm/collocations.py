"""Collocation extraction: rank each language's phrases by how strongly their parts co-occur."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.fingerprints import count_phrases
from aislewise.llm.language import UNDETERMINED
from aislewise.llm.tasks import sanitise_text
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.ordering import top_k

# Scores are Dice coefficients in millionths.
_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts (`lang, phrase, count`) and total word counts per language (`lang, n`)."""

    phrases: KeyedTable
    words: KeyedTable


def count_frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 30,
    longest: int = 4,
    block_words: int = 1 << 19,
    fingerprint_bits: int = 64,
) -> PhraseCounts:
    """Count the phrases of 1 to `longest` words that occur at least `min_count` times per `lang`.

    Each `text` is ASCII-lowercased, split into segments at line breaks and `.,;:!?`, and tokenised
    on spaces and tabs. Phrases never cross a segment boundary, and overlapping occurrences all
    count. A task hashes `block_words` words at a time, even within a very long text. Counts are
    exact regardless of `block_words` and `fingerprint_bits`: collisions only affect run time.

    A null `lang` becomes `und`, null or empty texts have no words, and duplicate rows each count.
    Other columns are ignored, and an empty input yields no phrases.
    """
    if min(min_count, longest, block_words) < 1 or not 0 < fingerprint_bits <= 64:
        raise ValueError(
            "Counts and sizes must be positive, and fingerprints have 1 to 64 bits"
        )
    lang = F.when(F.col("lang").isNull(), UNDETERMINED).otherwise(sanitise_text("lang"))
    texts = docs.select(lang.alias("lang"), sanitise_text().alias("text"))
    return PhraseCounts(
        *count_phrases(texts, min_count, longest, block_words, fingerprint_bits)
    )


def score_collocations(
    counts: PhraseCounts, *, absorbed_percent: int = 80
) -> DataFrame:
    """Score the frequent multi-word phrases, returning `lang, phrase, a, l, r, score`.

    `a` is the phrase count, and `l` and `r` are the counts of the left and right parts of its
    lowest-scoring split (the earliest on ties). `score` is their Dice coefficient in millionths,
    rounded down. A phrase is dropped if a longer frequent phrase accounts for at least
    `absorbed_percent` of its occurrences.
    """
    words, n_words = F.col("words"), F.size("words")
    frequent = counts.phrases.df.toDF("lang", "phrase", "a")
    candidates = frequent.withColumn("words", F.split("phrase", " ")).where(n_words > 1)

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    # A phrase is never more frequent than its subphrases, so checking one-word extensions suffices.
    subphrase = F.explode(
        F.array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    subphrases = candidates.where(n_words > 2).select("lang", subphrase, "a")
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_absorbed = 100 * _to_decimal("longer") >= absorbed_percent * _to_decimal("a")
    retained = candidates.join(extension_counts, ["lang", "phrase"], "left").where(
        ~is_absorbed.eqNullSafe(True)
    )

    def build_count_lookup(phrase_col: str, count_col: str) -> KeyedTable:
        renamed = counts.phrases.df.toDF("lang", phrase_col, count_col)
        return KeyedTable(renamed, ("lang", phrase_col), counts.phrases.size_bytes)

    k = F.col("k")
    splits = retained.withColumn(
        "k", F.explode(F.sequence(F.lit(1), n_words - 1))
    ).select(
        "lang",
        "phrase",
        "a",
        k,
        slice_phrase(1, k).alias("first"),
        slice_phrase(k + 1, n_words).alias("rest"),
    )
    split_counts = lookup_join(
        splits, build_count_lookup("first", "l"), build_count_lookup("rest", "r")
    )
    score = F.call_function(
        "div", 2 * _SCORE_SCALE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    min_score_split = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    scored = split_counts.groupBy("lang", "phrase", "a").agg(min_score_split)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_collocations(counts: PhraseCounts, size: int = 2000) -> DataFrame:
    """Return the top `size` collocations per language, with `rank` and the language's word count `n`.

    Phrases are ranked by descending score, then descending count, then UTF-8 byte order.
    """
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lookup_join(
        top_k(score_collocations(counts), sort_order, size, ["lang"]), counts.words
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _to_decimal(col_name: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return F.col(col_name).cast("decimal(20, 0)")
