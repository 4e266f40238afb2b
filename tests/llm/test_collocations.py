import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import corpus, packets
from aislewise.llm.collocations import (
    PhraseCounts,
    count_frequent_phrases,
    top_collocations,
)
from aislewise.llm.fingerprints import Block, filter_frequent_entries
from aislewise.llm.queries import strongest_collocations
from aislewise.operators.joins import KeyedTable
from aislewise.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import collect_sorted_tuples


def texts(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


def reference_counts(rows):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for length in range(1, 5):
                for start in range(len(words) - length + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + length]
                    ] += 1
    return counts


def reference_collocations(rows, min_count, size):
    counts = reference_counts(rows)
    word_totals = Counter()
    for (lang, *words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= 80 * counts[lang, *words[start:end]]
    }
    scored = []
    for (lang, *words), count in candidates.items():
        if (lang, *words) not in subsumed:
            splits = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(len(words))
            ]
            weakest_split = min(
                splits[1:], key=lambda split: 2_000_000 * count // sum(split)
            )
            scored.append(
                (
                    lang,
                    -(2_000_000 * count // sum(weakest_split)),
                    -count,
                    " ".join(words),
                    weakest_split,
                )
            )
    ranks, ranked_rows = Counter(), []
    for lang, neg_score, neg_count, phrase, split in sorted(scored):
        ranks[lang] += 1
        ranked_rows.append(
            (
                lang,
                ranks[lang],
                phrase,
                -neg_count,
                *split,
                word_totals[lang],
                -neg_score,
            )
        )
    return [row for row in ranked_rows if row[1] <= size]


def make_synthetic_rows():
    rng = random.Random(0)
    words = [
        "New York",
        "new york city",
        "a a a",
        "Ünï",
        "ünï",
        "ﬁ",
        "😀 x",
        *"abcdefg",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", " ?! ", "\xa0"]

    def generate_random_text():
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )

    rows = [
        (rng.choice(["en", "en", "de", "und", "", None]), generate_random_text())
        for _ in range(150)
    ]
    return rows + [("en", "one very common line here")] * 75


@pytest.mark.parametrize("block_words, bits", [(1 << 19, 64), (150, 5)])
def test_counts_are_exact_regardless_of_block_size_and_hash_collisions(
    spark, monkeypatch, block_words, bits
):
    monkeypatch.setattr(packets, "FAN_OUT", 9)
    rows = make_synthetic_rows()
    options = {"min_count": 4, "block_words": block_words, "fingerprint_bits": bits}
    counts = count_frequent_phrases(texts(spark, rows).repartition(3), **options)
    expected = [
        (lang, " ".join(words), n)
        for (lang, *words), n in reference_counts(rows).items()
        if n >= 4
    ]
    assert collect_sorted_tuples(counts.phrases.df) == sorted(expected)
    assert collect_sorted_tuples(
        top_collocations(counts, 40)
    ) == reference_collocations(rows, 4, 40)


def test_phrase_fingerprint_is_independent_of_position():
    def compute_fingerprints(text, n_words):
        block = Block.of(text)
        return {
            phrase: fingerprint
            for length, (fingerprints, _, starts) in enumerate(
                block.entries(n_words, 3, 0, 64), start=1
            )
            for phrase, fingerprint in zip(
                block.spell(starts, length).to_pylist(), fingerprints
            )
        }

    first = compute_fingerprints(b"a b c\nb a\n", 5)
    second = compute_fingerprints(b"x\nx a b c\n", 5)
    assert sorted(first) == ["a", "a b", "a b c", "b", "b a", "b c", "c"]
    assert len(set(first.values())) == len(first)
    assert all(second[phrase] == first[phrase] for phrase in first.keys() - {"b a"})


def make_entries(fingerprints, counts, pointers):
    int_columns = {
        "block": np.zeros_like(pointers),
        "pointer": pointers,
        "count": counts,
    }
    return {"fingerprint": fingerprints.astype(np.uint32), **int_columns}


@pytest.mark.parametrize("lot_size", [1, 100, 10_000])
def test_keeps_each_frequent_entry_once_regardless_of_batch_size(lot_size):
    rng = np.random.default_rng(0)
    fingerprints = rng.zipf(1.3, 2000) % 500
    counts = rng.integers(1, 4, 2000)
    index_chunks = np.array_split(np.arange(2000), 70)
    input_batches = (
        make_entries(fingerprints[indices], counts[indices], indices)
        for indices in index_chunks
    )
    actual = [
        pointer
        for batch in filter_frequent_entries(input_batches, 9, lot_size)
        for pointer in batch["pointer"]
    ]
    expected = np.flatnonzero(np.bincount(fingerprints, counts)[fingerprints] >= 9)
    assert sorted(actual) == expected.tolist() and 0 < len(actual) < 2000


def test_memory_is_bounded_for_phrase_with_ten_million_entries():
    ones = np.ones(10_000, np.int64)
    input_batches = (make_entries(ones, ones, ones * i) for i in range(1000))
    tracemalloc.start()
    try:
        n_kept = sum(
            len(batch["count"])
            for batch in filter_frequent_entries(input_batches, 30, 20_000)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_kept == 10_000_000 and peak_bytes < 16 << 20


def test_handles_edge_case_rows_without_broadcast(spark, as_if_large):
    rows = [(lang, text) for text in EDGE_CASE_TEXTS for lang in (None, "und")] + [
        ("xx", "z " * 90_000)
    ]
    counts = count_frequent_phrases(texts(spark, rows), min_count=2, block_words=50_000)
    assert collect_sorted_tuples(top_collocations(counts)) == reference_collocations(
        rows, 2, 2000
    )


@pytest.mark.parametrize("rows", [[], [("en", "too rare"), ("de", "...")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        collect_sorted_tuples(
            top_collocations(count_frequent_phrases(texts(spark, rows)))
        )
        == []
    )


def test_scores_are_exact_beyond_64_bits_and_at_subsumption_threshold(spark):
    scale = 10**18
    counts = {"a": 9 * scale, "b": 9 * scale + 1, "c": 9 * scale, "a b c": 4 * scale}
    counts |= {"a b": 5 * scale, "b c": 5 * scale + 1}
    phrases_df = create_local_df(spark, counts.items(), "phrase string, count bigint")
    phrase_counts = PhraseCounts(
        KeyedTable.computed(
            phrases_df.selectExpr("'en' AS lang", "*"), "lang", "phrase"
        ),
        KeyedTable.computed(
            create_local_df(spark, [("en", 7)], "lang string, n bigint"), "lang"
        ),
    )
    assert collect_sorted_tuples(
        top_collocations(phrase_counts), "rank", "phrase", "l", "score"
    ) == [
        (1, "a b c", 9 * scale, 571_428),
        (2, "b c", 9 * scale + 1, 555_555),
    ]


def test_packet_encoding_round_trips():
    int_columns = {
        "same": [7] * 3,
        "wide": [-(2**61), 0, 2**61],
        "narrow": [300, 555, 301],
    }
    records = {"hash": np.uint64([0, 5, 2**64 - 1])} | {
        k: np.int64(v) for k, v in int_columns.items()
    }
    payloads = [
        packets.encode({k: v[:n] for k, v in records.items()}) for n in (3, 0, 1)
    ]
    decoded = packets.decode(
        pa.array(payloads), {k: v.dtype.type for k, v in records.items()}
    )
    assert all(
        decoded[name].tolist() == [*column, column[0]]
        for name, column in records.items()
    )


def test_query_matches_brute_force_reference(spark, medium_shop):
    rows = collect_sorted_tuples(
        corpus.load(spark, medium_shop, "documents"), "lang", "text"
    )
    expected = reference_collocations(rows, 30, 2000)
    assert (
        collect_sorted_tuples(strongest_collocations(spark, medium_shop))
        == expected
        != []
    )
