import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.llm import corpus
from aislewise.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from aislewise.llm.mixture import infer_mixtures, fit_proportions
from aislewise.llm.queries import predicted_languages
from aislewise.sources.tables import create_local_df
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_tuples, values


def make_training_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(None, "aa"), ("no language", None), ("123", "no letters")]
    return fit_language_model(make_training_df(spark, rows).repartition(3))


def test_em_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 60)) ** 4
    proportions, log_likelihood = fit_proportions(
        likelihoods, np.array([60]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.01
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_language_is_added_only_if_gain_exceeds_penalty_and_ties_pick_first():
    likelihoods_with_outlier = np.exp([[0] * 9 + [-9], [-9] * 9 + [0]])
    assert infer_mixtures(likelihoods_with_outlier, np.array([10]), 10).T.tolist() == [
        [1, 0]
    ]
    assert infer_mixtures(likelihoods_with_outlier, np.array([10]), 1)[
        :, 0
    ] == pytest.approx([0.9, 0.1], 0.01)
    assert infer_mixtures(np.ones((2, 3)), np.array([3]), 1).T.tolist() == [[1, 0]]


@pytest.mark.parametrize(
    "sizes", [{"bb": 90}, {"aa": 300, "cc": 40}, {"cc": 200, "bb": 150, "aa": 90}]
)
def test_recovers_known_language_mixture(model, sizes):
    segments = {
        lang: generate_text("unseen", size, lang) for lang, size in sizes.items()
    }
    text = " ".join(segments.values())
    (mixture,) = model.predict(pa.array([text]))["mixture"].to_pylist()
    assert [component["lang"] for component in mixture] == list(sizes)
    expected_shares = [
        len(segment.encode()) / len(text.encode()) for segment in segments.values()
    ]
    assert [component["share"] for component in mixture] == pytest.approx(
        expected_shares, abs=0.03
    )


def test_selected_languages_maximise_penalised_likelihood():
    rng = np.random.default_rng(0)
    subsets = np.array([*product([False, True], repeat=3)][1:])
    for _ in range(40):
        true_langs = rng.choice(3, 30, p=rng.dirichlet([0.4] * 3))
        likelihoods = np.exp(-rng.uniform(3, 9, (3, 30)) * (np.c_[:3] != true_langs))
        log_likelihoods = [
            fit_proportions(likelihoods, np.array([30]), np.c_[subset])[1][0]
            for subset in subsets
        ]
        best_subset = subsets[
            np.argmax(log_likelihoods - subsets.sum(axis=1) * (10 + np.log(30) / 2))
        ]
        assert (
            (infer_mixtures(likelihoods, np.array([30]), 10)[:, 0] > 0) == best_subset
        ).all()


def test_model_matches_naive_ngram_counting(spark):
    texts = {"aa": "Ta ro, ta!", "bb": "schück 7 ein"}

    def compute_ngram_frequencies(text, order):
        letters = (
            b"\0"
            + re.sub(rb"[^a-z\x80-\xff]", b"\0", text.lower().encode())
            + b"\0" * 4
        )
        offsets = [i for i in range(len(letters)) if any(letters[i : i + 2])]
        ngrams = [letters[i : i + order] for i in offsets]
        buckets = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 16
            for ngram in ngrams
        ]
        return np.bincount(buckets, minlength=2**16) / len(ngrams)

    frequencies = np.array(
        [
            [compute_ngram_frequencies(text, order) for order in (2, 3, 4)]
            for text in texts.values()
        ]
    )
    expected = np.log(
        0.98 * frequencies + 0.02 * (frequencies.sum(axis=0) + 2**-16) / 3
    )
    fitted_model = fit_language_model(
        make_training_df(spark, [(text, lang) for lang, text in texts.items()])
    )
    np.testing.assert_allclose(fitted_model.log_probabilities, expected, rtol=1e-5)


def test_filter_drops_unknown_languages_and_gibberish_but_keeps_bilingual_texts(
    spark, medium_shop
):
    docs = corpus.load(spark, medium_shop, "documents")
    docs_by_lang = docs.where("n_chars BETWEEN 2000 AND 4000").groupBy("lang")
    known_texts = [
        text[:1500]
        for _, text in collect_sorted_tuples(
            docs_by_lang.agg(F.min_by("text", "doc_id"))
        )
    ]
    unknown_texts = [
        "Сегодня хорошая погода, и мы пойдём гулять в парк. " * 9,
        "الطقس جميل اليوم وسنذهب للتنزه في الحديقة",
        "今日は天気がいいので公園に散歩に行きます。",
        "qzx vbn kkk wqp jjz xkq " * 20,
    ]
    texts = [
        *known_texts,
        known_texts[0] + known_texts[1],
        known_texts[2] + unknown_texts[1],
        *unknown_texts,
    ]
    fitted_model = fit_language_model(docs)
    input_df = documents(spark, texts)
    assert values(filter_by_language_score(input_df, fitted_model), "doc_id") == list(
        range(6)
    )
    assert set(values(identify_languages(input_df, fitted_model), "lang_pred")) == set(
        fitted_model.languages
    )


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = [
        generate_text(n, n % 4, lang) + " ki ri" for n in range(8) for lang in SYLLABLES
    ]
    unbatched_scores = [model.predict(pa.array([text]))["score"][0] for text in texts]
    assert model.predict(pa.array(texts))["score"] == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_edge_case_rows_get_well_defined_predictions(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    docs = make_edge_case_documents(spark).union(
        documents(spark, ["× ÷ € 😀", "µ"], [9, 10])
    )
    predictions_df = identify_languages(docs, model)
    assert values(
        predictions_df.where("lang_pred = 'und' AND score = 0"), "doc_id"
    ) == [0, 1, 2, 3, 9]
    assert (
        predictions_df.where("lang_pred != 'und' AND score > 0 AND score <= 1").count()
        == 9
    )
    assert "Exchange" not in get_query_plan(predictions_df)
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 9)
    assert collect_sorted_tuples(identify_languages(documents(spark, []), model)) == []


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = fit_language_model(make_training_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["text"]), empty_model)
    ) == [(0, "und", 0, [])]
    assert values(
        filter_by_language_score(documents(spark, ["1", "text", None]), empty_model),
        "doc_id",
    ) == [1]


def test_query_is_accurate_on_held_out_documents(spark, medium_shop):
    docs = corpus.load(spark, medium_shop, "documents")
    predictions_df = predicted_languages(spark, medium_shop)
    held_out = predictions_df.join(docs, "doc_id").where("held_out").toPandas()
    assert 150 < len(held_out) < 250
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
