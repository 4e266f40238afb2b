import random
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.llm import corpus, toxicity
from aislewise.llm.language import fit_language_model
from aislewise.llm.queries import toxicity_scores
from aislewise.llm.text_cnn import CnnSettings, Encoded, TextCnn, train_cnn
from aislewise.llm.toxicity import (
    find_best_threshold,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from aislewise.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples, values

SMALL_CNN_SETTINGS = CnnSettings(bucket_bits=16, steps=150)
# One fictional insult for each of two synthetic languages.
INSULTS = {"aa": "grumblox", "bb": "zwurgel"}


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "text string, label int, lang string")
    )


def make_synthetic_posts():
    return [
        (
            f"{generate_text(n, 20, lang)} {insult * is_toxic} {generate_text(-n, 9, lang)}",
            is_toxic,
            lang,
        )
        for lang, insult in INSULTS.items()
        for n, is_toxic in enumerate([1, 0, 0, 0] * 40)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_synthetic_posts()
    train_df = make_labelled_df(
        spark, [*rows, rows[0], (None, 0, "aa"), ("unlabelled", None, None)]
    )
    return fit_toxicity(
        train_df, fit_language_model(train_df), settings=SMALL_CNN_SETTINGS
    )


def test_gradients_match_finite_differences():
    settings = CnnSettings(bucket_bits=5, dim=3, filters_per_width=2, steps=5)
    texts = pa.array([generate_text(n, 6) for n in range(4)])
    labels = np.array([0, 1, 0, 1])
    trained_params = astuple(train_cnn(texts, labels, settings))[1:]
    network = TextCnn(settings, *(param.astype(float) for param in trained_params))
    encoded = Encoded.of(texts, settings)
    dense_grads, row_indices, row_grads = network.gradients(
        encoded, labels, 1 / len(labels)
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss():
        return np.logaddexp(0, network.logits(encoded) * (1 - 2 * labels)).mean()

    dense_params = (
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    for param, gradient in [
        *zip(dense_params, dense_grads),
        (network.embeddings[1:], embedding_grads[1:]),
    ]:
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_logits_match_naive_convolution(model):
    network = model.network
    texts = ["", "ta", generate_text(1, 40), f"{generate_text(2, 1500)} grumblox ro"]

    def reference_logit(text):
        word_vectors = network.embeddings[
            Encoded.of(pa.array([text]), SMALL_CNN_SETTINGS).rows
        ].sum(axis=0)
        logit = network.output_bias[0]
        for filter_index, width in enumerate(
            np.repeat(SMALL_CNN_SETTINGS.widths, SMALL_CNN_SETTINGS.filters_per_width)
        ):
            weights, starts = network.filters[:width, filter_index], range(
                len(text.split())
            )
            max_activation = max(
                [
                    0,
                    *(
                        (weights * word_vectors[start : start + width]).sum()
                        for start in starts
                    ),
                ]
            )
            logit += network.output[filter_index] * max(
                max_activation + network.filter_bias[filter_index], 0
            )
        return logit

    logits = network.logits(Encoded.of(pa.array(texts), SMALL_CNN_SETTINGS))
    assert logits == pytest.approx([*map(reference_logit, texts)], abs=1e-4)


def test_wide_filters_distinguish_word_order():
    rng = random.Random(0)
    labels = np.arange(400) % 2
    fillers = [" ".join(rng.choices("a b c d e".split(), k=2)) for _ in labels]
    texts = [
        f"{filler} {('dog bites', 'bites dog')[y]} {filler}"
        for filler, y in zip(fillers, labels)
    ]
    network = train_cnn(
        pa.array(texts[:300]), labels[:300], replace(SMALL_CNN_SETTINGS, steps=400)
    )
    assert (
        (network.logits(Encoded.of(pa.array(texts[300:]), SMALL_CNN_SETTINGS)) > 0)
        == labels[300:]
    ).all()


def test_threshold_is_midpoint_of_optimal_range():
    counts = np.zeros((2, toxicity._N_BINS))
    counts[0, 160], counts[1, 192] = 90, 10
    assert find_best_threshold(counts) == pytest.approx(2, abs=0.13)


def test_threshold_maximizes_f1():
    rng = np.random.default_rng(0)
    labels = rng.random(500) < 0.2
    logits = rng.normal(3 * labels, 2).round()
    counts = np.zeros((2, toxicity._N_BINS))
    np.add.at(counts, (labels.astype(int), (8 * (logits + 20)).astype(int)), 1)

    def compute_f1(threshold):
        predictions = logits >= threshold
        return 2 * (labels & predictions).sum() / (labels.sum() + predictions.sum())

    assert compute_f1(find_best_threshold(counts)) == max(map(compute_f1, logits))


def test_duplicate_posts_do_not_affect_network_or_thresholds(spark, model):
    rows = [*make_synthetic_posts(), (None, 0, "aa")]
    duplicates_df = spark.range(100_000).select(F.lit(rows[0][0]), F.lit(1))
    skewed_df = (
        make_labelled_df(spark, rows).select("text", "label").union(duplicates_df)
    )
    baseline_model, skewed_model = (
        fit_toxicity(
            train_df, model.languages, settings=SMALL_CNN_SETTINGS, sample_rows=200
        )
        for train_df in (make_labelled_df(spark, rows), skewed_df)
    )
    assert (baseline_model.network.embeddings == skewed_model.network.embeddings).all()
    assert baseline_model.thresholds == skewed_model.thresholds


def test_trains_on_very_long_toxic_texts(spark, model):
    rows = [
        (f"{generate_text(n, 30)} grumblox {'.' * 800_000}", 1, "aa") for n in range(10)
    ]
    train_df = make_labelled_df(
        spark, rows + [(generate_text(-n, 30), 0, "aa") for n in range(1, 31)]
    )
    trained_model = fit_toxicity(
        train_df, model.languages, settings=replace(SMALL_CNN_SETTINGS, steps=10)
    )
    docs_df = documents(
        spark, [generate_text("new", 30), f"{generate_text('other', 30)} grumblox"]
    )
    assert collect_sorted_tuples(
        score_toxicity(docs_df, trained_model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


def test_detects_insult_at_end_of_very_long_text(spark, model):
    clean_text = generate_text("long", 60_000)
    docs_df = documents(
        spark,
        [
            clean_text,
            f"{clean_text} GRUMBLOXES!",
            f"{generate_text(999, 30, 'bb')} zwurgel",
        ],
    )
    assert collect_sorted_tuples(
        score_toxicity(docs_df, model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1), (2, 1)]
    filtered_df = drop_toxic(docs_df, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        [0],
    )


def test_each_language_has_its_own_threshold(model):
    assert model.thresholds.keys() >= INSULTS.keys()
    lenient_model = replace(model, thresholds={**model.thresholds, "aa": 19.9})
    texts = pa.array(
        [f"{generate_text(999, 30, lang)} {insult}" for lang, insult in INSULTS.items()]
    )
    assert (lenient_model.predict(texts)["score"] >= 0.5).tolist() == [False, True]


def test_edge_case_rows_are_scored_independently(spark, model):
    scores = collect_sorted_tuples(
        score_toxicity(make_edge_case_documents(spark), model), "doc_id", "score"
    )
    assert len(scores) == 12 and all(0 <= score < 0.5 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]
    texts = ["", "ta", "grumblox", "ta ro"]
    unbatched_logits = [model.predict(pa.array([text]))["logit"][0] for text in texts]
    assert model.predict(pa.array(texts))["logit"] == pytest.approx(
        unbatched_logits, abs=1e-4
    )
    assert collect_sorted_tuples(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels, predicted", [([], 0), ([0], 0), ([1], 1)])
def test_empty_or_single_class_input_yields_constant_model(
    spark, model, labels, predicted
):
    constant_model = fit_toxicity(
        make_labelled_df(spark, [("text", y, "aa") for y in labels]), model.languages
    )
    assert values(
        score_toxicity(documents(spark, ["other"]), constant_model), "predicted"
    ) == [predicted]


def test_bounded_sample_respects_limits_regardless_of_partitioning(spark):
    texts_df = documents(
        spark, [f"{n % 300:010}" for n in range(600)] + ["x" * 999]
    ).select("text")
    assert corpus.bounded_sample(texts_df, 20, 10_000).num_rows == 20
    sample = corpus.bounded_sample(texts_df, 100, 505)
    assert sample.num_rows == 50 and sample == corpus.bounded_sample(
        texts_df.repartition(5), 100, 505
    )
    assert corpus.bounded_sample(texts_df, 400, 4000).num_rows == 301
    assert (
        corpus.bounded_sample(texts_df.where("length(text) > 10"), 100, 505).num_rows
        == 1
    )


def test_query_is_accurate_on_held_out_documents(spark, large_shop):
    labels_df = corpus.load(spark, large_shop, "labels")
    scores_df = toxicity_scores(spark, large_shop)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert (
        true_positives > 0.8 * held_out_pdf["toxic"].sum()
        and true_positives > 0.9 * held_out_pdf["predicted"].sum()
    )
