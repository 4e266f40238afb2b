import math
from collections import Counter

import numpy as np
import pytest

from aislewise.llm import bm25, corpus
from aislewise.llm.arrays import mix64, parent_indices
from aislewise.llm.bm25 import Bm25Index
from aislewise.llm.decontamination import (
    ContaminationConfig,
    to_completion_items,
    drop_contaminated,
    find_contamination,
    find_too_short_items,
)
from aislewise.llm.queries import benchmark_leaks
from aislewise.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_tuples, values

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (n, generate_text(f"q{n}", 25 + 3 * n), generate_text(f"a{n}", 8))
    for n in range(30)
]


def items(spark, rows=BENCHMARK_ITEMS):
    return add_conflicting_columns(
        create_local_df(spark, rows, "item_id long, question string, answer string")
    )


def reference_scores(queries, item_terms):
    doc_freq = Counter(term for terms in item_terms for term in set(terms))
    avg_length = np.mean([*map(len, item_terms)])

    def compute_bm25(query, terms):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / avg_length)
        return sum(
            math.log((len(item_terms) + 1) / (doc_freq[term] + 0.5))
            * 2.2
            * term_freq
            / (term_freq + length_norm)
            for term, term_freq in Counter(terms).items()
            if term in query
        )

    return {
        (query_id, item_id): compute_bm25(set(query), terms)
        / compute_bm25(set(terms), terms)
        for query_id, query in enumerate(queries)
        for item_id, terms in enumerate(item_terms)
        if terms
    }


@pytest.mark.parametrize("block_items", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.02, 0.31, 0.73])
def test_block_max_wand_matches_exhaustive_scoring(threshold, block_items, monkeypatch):
    monkeypatch.setattr(bm25, "_BOUNDS_AT_ONCE", 3000)
    rng = np.random.default_rng(block_items)
    item_terms, queries = (
        [(rng.zipf(1.3, rng.integers(max_length)) % 150).tolist() for _ in range(70)]
        for max_length in (60, 200)
    )

    def flatten_and_hash(term_lists):
        return mix64(np.array(sum(term_lists, []), np.uint64) + 1), np.array(
            [*map(len, term_lists)]
        )

    index, (hashes, lengths) = Bm25Index.of(
        *flatten_and_hash(item_terms), block_items
    ), flatten_and_hash(queries)
    term_ids = index.terms_of(hashes)
    hits = index.search(
        parent_indices(lengths)[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    expected = {
        pair: score
        for pair, score in reference_scores(queries, item_terms).items()
        if score >= threshold
    }
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


def test_detects_leaks_regardless_of_position_or_formatting_but_ignores_reordered_words(
    spark,
):
    _, question, answer = BENCHMARK_ITEMS[29]
    edited_words = question.split()
    edited_words[10:12] = ["changed"]
    leaked_texts = [
        f"{generate_text(n, 7 * n)} {question} {answer} {generate_text(-n, 200)}"
        for n in range(40)
    ]
    leaked_texts += [
        f"{generate_text('long', 90_000)}\n“{question.upper().replace(' ', ', ')}”: {answer}."
    ]
    leaked_texts += [f"{' '.join(edited_words)} {answer}", question]
    clean_texts = [
        " ".join(sorted(f"{question} {answer}".split())),
        question[:60],
        generate_text("x", 5000),
    ]
    docs = documents(spark, leaked_texts + clean_texts)

    result_df = find_contamination(docs, items(spark))
    assert collect_sorted_tuples(
        result_df.where("contaminated"), "doc_id", "item_id"
    ) == [(n, 29) for n in range(43)]
    assert (
        result_df.where(
            "bm25 > 0.999 AND question_overlap = 1 AND answer_overlap = 1"
        ).count()
        == 41
    )
    assert collect_sorted_tuples(
        result_df.where("doc_id = 42"), "question_overlap", "answer_overlap"
    ) == [(1, 0)]
    assert "Exchange" not in get_query_plan(result_df)
    clean_df = drop_contaminated(docs, items(spark))
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs.columns,
        [43, 44, 45],
    )


def test_matches_question_and_answer_separately_and_ignores_short_matches(spark):
    _, question, answer = BENCHMARK_ITEMS[29]
    short_items = [
        (30, "The", None),
        (31, "which of these five words", "is the answer"),
    ]
    texts = [
        answer,
        question,
        f"{question} {answer}",
        "the end, no",
        *(row[1] for row in short_items),
    ]
    short_items.append((32, question, "no"))
    docs = documents(
        spark,
        [f"{generate_text(0, 50)} {text} {generate_text(1, 50)}" for text in texts],
    )
    docs = docs.union(
        documents(spark, ["Which of these five words is the answer?"], [6])
    )
    benchmark_df = items(spark, BENCHMARK_ITEMS + short_items)
    assert collect_sorted_tuples(
        find_contamination(docs, benchmark_df).dropna(), "doc_id", "item_id", "leaked"
    ) == [
        (0, 29, "answer"),
        (1, 29, "question"),
        (2, 29, "both"),
        (6, 31, "both"),
    ]
    assert collect_sorted_tuples(find_too_short_items(benchmark_df)) == [(30, 1)]


def test_handles_edge_case_documents_and_items(spark):
    edge_case_items = [
        (None, "no id", None),
        (1, None, None),
        (2, "", "?"),
        (3, "twice", ""),
    ]
    edge_case_items += [(4, "Twice", "")] * 2
    result_df = find_contamination(
        make_edge_case_documents(spark),
        items(spark, edge_case_items),
        ContaminationConfig(min_words=1),
    )
    assert result_df.count() == 12
    leaks = collect_sorted_tuples(
        result_df.where("contaminated"), "doc_id", "n_leaks", "item_id"
    )
    assert leaks == [(None, 1, None), (20, 2, 3), (20, 2, 3)]
    assert (
        drop_contaminated(make_edge_case_documents(spark), items(spark, [])).count()
        == 12
    )
    assert (
        collect_sorted_tuples(find_contamination(documents(spark, []), items(spark)))
        == []
    )
    assert values(
        find_contamination(documents(spark, [None, "?"]), items(spark)), "n_leaks"
    ) == [0, 0]


def test_sharded_benchmark_index_matches_single_index(spark, as_if_large):
    item_texts = [f"{question} {answer}" for _, question, answer in BENCHMARK_ITEMS]
    docs = documents(
        spark, [*item_texts, " ".join(item_texts), generate_text("clean", 500), None]
    )
    truncated_docs = documents(
        spark, [text[40:-12] for text in item_texts], range(40, 70)
    )
    result_df = find_contamination(
        docs.union(truncated_docs), items(spark), ContaminationConfig(index_bytes=5000)
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        find_contamination(docs.union(truncated_docs), items(spark))
    )
    assert result_df.where("bm25 BETWEEN 0.5 AND 0.99").count() > 20
    expected = [
        *((n, 1, n) for n in range(30)),
        (30, 30, 0),
        (31, 0, None),
        (32, 0, None),
    ]
    assert (
        collect_sorted_tuples(
            result_df.where("doc_id < 40"), "doc_id", "n_leaks", "item_id"
        )
        == expected
    )


def test_completion_item_uses_last_third_of_text_as_answer(spark):
    text_items_df = create_local_df(
        spark, [(1, "a b\nc d e f g"), (2, None)], "item_id long, text string"
    )
    assert collect_sorted_tuples(to_completion_items(text_items_df)) == [
        (1, "a b c d e", "f g"),
        (2, "", ""),
    ]


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_shop
):
    item_texts = values(corpus.load(spark, medium_shop, "benchmark"), "text")
    docs = collect_sorted_tuples(
        corpus.load(spark, medium_shop, "documents"), "doc_id", "text"
    )
    expected = [
        doc_id
        for doc_id, text in docs
        if any(item_text in text for item_text in item_texts)
    ]
    assert (
        values(benchmark_leaks(spark, medium_shop).where("contaminated"), "doc_id")
        == expected
        != []
    )
