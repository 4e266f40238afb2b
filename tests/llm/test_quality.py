import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from aislewise.llm import corpus
from aislewise.llm.crf import LinearChainCrf
from aislewise.llm.quality import assess_quality, examples_from_pages, fit_line_model
from aislewise.llm.queries import quality_verdicts
from aislewise.sources.tables import create_local_df
from tests.llm.support import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), failed


def pages(spark, htmls):
    return add_conflicting_columns(
        create_local_df(spark, [[html] for html in htmls], "html string")
    )


@pytest.fixture(scope="module")
def model(spark, medium_shop):
    docs, labels, html_pages = (
        corpus.load(spark, medium_shop, name)
        for name in ("documents", "labels", "pages")
    )
    return fit_line_model(corpus.labelled_texts(docs, labels, "quality"), html_pages)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCrf(
        rng.normal(size=(2, 4, 3)), 2 * rng.normal(size=(3, 3)), rng.normal(size=3)
    )
    lengths = np.array([3, 0, 1, 6, 2, 0])
    levels = rng.integers(4, size=(2, lengths.sum()))

    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for sequence_levels in np.split(
        levels, np.cumsum(lengths[lengths > 0])[:-1], axis=1
    ):
        paths = np.array(list(product(range(3), repeat=sequence_levels.shape[1])))
        scores = crf.start[paths[:, 0]] + crf.transition[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        scores += sum(
            crf.emission[feature][sequence_levels[feature], paths].sum(axis=1)
            for feature in (0, 1)
        )
        weights = np.exp(scores) / np.exp(scores).sum()
        log_partition += np.log(np.exp(scores).sum())
        best_labels += paths[scores.argmax()].tolist()
        marginals.append(np.einsum("p,pel->el", weights, np.eye(3)[paths]))
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None])

    assert crf.decode(levels, lengths).tolist() == best_labels
    brute_force_results = np.vstack(marginals), transition_counts, log_partition
    for actual, expected in zip(
        crf.marginals(levels, lengths), brute_force_results, strict=True
    ):
        np.testing.assert_allclose(actual, expected)


def test_base_metrics_match_reference_on_edge_cases_and_thresholds(spark, model):
    distinct_words = [f"u{n}" for n in range(50)]
    boundary_texts = [
        " ".join(distinct_words[:49]),
        " ".join(distinct_words),
        "a b\n\na b \na b\n \n \n<a>|é\na b",
    ]
    boundary_texts += [" ".join(distinct_words[:30] + ["r"] * n) for n in (30, 31)] + [
        "x y",
        "z x y z",
    ]
    doc_ids, texts = make_edge_case_rows()
    doc_ids, texts = [*doc_ids, *range(30, 30 + len(boundary_texts))], [
        *texts,
        *boundary_texts,
    ]
    quality_df = assess_quality(documents(spark, texts, doc_ids), model)
    expected = [
        (doc_id, *reference_base_metrics(text or ""))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert Counter(collect_sorted_tuples(quality_df, *BASE_COLUMNS)) == Counter(
        expected
    )
    assert quality_df.where("kept AND base_failed").count() == 0
    assert collect_sorted_tuples(
        assess_quality(documents(spark, [None]), model), "content_share"
    ) == [(0,)]
    assert collect_sorted_tuples(assess_quality(documents(spark, []), model)) == []


def test_rejects_documents_with_low_content_share(spark, model):
    menu = generate_text("menu", 200).split()
    paragraph = generate_text("body", 60).capitalize() + "."
    texts = ["\n".join([*menu[:n], "", paragraph]) for n in (3, 200)]
    quality_df = assess_quality(documents(spark, texts), model)
    actual = collect_sorted_tuples(
        quality_df, "doc_id", "base_failed", "kept", "boilerplate_lines"
    )
    assert actual == [(0, False, True, [0, 1, 2]), (1, False, False, list(range(200)))]


def test_derives_line_labels_from_html_markup(spark):
    html = (
        "<head><title>t</title></head><nav><li>Home</li></nav><!-- <p>x --><article><h1>Big</h1>"
        "<script>a='</p>'</script><p>One <b>two</b>.</article><footer>&copy; us</footer>"
    )
    assert collect_sorted_tuples(
        examples_from_pages(pages(spark, [html, None, "<p>no article"]))
    ) == [("Home\nBig\nOne two.\n© us", [False, True, True, False])]


def test_untrained_model_classifies_every_line_as_content(spark):
    untrained_model = fit_line_model(
        create_local_df(spark, [], "text string, label int"), pages(spark, [])
    )
    assert collect_sorted_tuples(
        assess_quality(documents(spark, ["a\n##"]), untrained_model), "content_share"
    ) == [(1,)]


def test_query_matches_reference_metrics_and_held_out_labels(spark, medium_shop):
    docs = collect_sorted_tuples(
        corpus.load(spark, medium_shop, "documents"), "doc_id", "text"
    )
    quality_df = quality_verdicts(spark, medium_shop)
    assert collect_sorted_tuples(quality_df, *BASE_COLUMNS) == [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in docs
    ]
    labelled_df = quality_df.join(corpus.load(spark, medium_shop, "labels"), "doc_id")
    labelled_df = (
        labelled_df.where(corpus.held_out()).where("NOT base_failed").toPandas()
    )
    assert (
        labelled_df["kept"] == labelled_df["quality"]
    ).mean() > 0.97 and not labelled_df["kept"].all()
