import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from aislewise.llm import corpus, hash_arrays, kneser_ney, packets
from aislewise.llm.arrays import mix64, sort_hashes
from aislewise.llm.hash_arrays import HashArray, open_array, to_bytes, write_array
from aislewise.llm.kneser_ney import fit_ngram_model, load_ngram_model, score_texts
from aislewise.llm.queries import language_model_scores
from tests.llm.support import (
    WORD_PATTERN,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import get_query_plan, collect_sorted_tuples, values

START, END = object(), object()
METRIC_COLUMNS = "n_tokens", "n_known", "base_score", "score"


class ReferenceModel:
    """Textbook implementation of interpolated modified Kneser-Ney smoothing over word tuples."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.unigrams = Counter(ngram[-1] for ngram in counts.elements())
        self.levels = []
        for _ in range(order):
            counts_by_context = defaultdict(Counter)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            discounts = self.discounts(Counter(counts.values()))
            totals = {
                context: (
                    word_counts.total(),
                    sum(discounts[min(n, 3)] for n in word_counts.values()),
                )
                for context, word_counts in counts_by_context.items()
            }
            self.levels.insert(0, (counts, totals, discounts))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        tokens = [START] * (self.order - 1) + words + [END]
        return [tuple(tokens[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram):
        p = 1 / (len(self.unigrams) + 1)
        for length, (counts, totals, discounts) in enumerate(self.levels, start=1):
            suffix = ngram[-length:]
            if suffix[:-1] in totals:
                total, discount_mass = totals[suffix[:-1]]
                p = (
                    counts[suffix]
                    - discounts[min(counts[suffix], 3)]
                    + discount_mass * p
                ) / total
        return p

    def figures(self, texts):
        smoothed_total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        for ngrams in map(self.grams, texts):
            unigram_counts = [self.unigrams[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in unigram_counts
            )
            score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
            yield len(ngrams), np.count_nonzero(unigram_counts), base_score, score


def generate_markov_text(seed, n_words):
    """Generate synthetic text from a Markov chain; one hot bigram makes up a third of the words."""
    rng, state, words = random.Random(seed), 0, []
    while len(words) < n_words:
        state = (3 * state + int(rng.paretovariate(0.8))) % 400
        words += ["Of", "the"] if rng.random() < 0.2 else [f"w{state}"]
    return " ".join(words)


TRAINING_TEXTS = (
    [generate_markov_text(seed, seed % 90) for seed in range(200)]
    + ["a a a a a a a a"] * 50
    + [None]
)
UNSEEN_TEXTS = [generate_markov_text(-seed, 60) for seed in range(1, 20)] + [
    "new w3 OF THE words",
    "",
]


def assert_scores(scored_df, reference_model, texts):
    actual = np.array(
        [row[1:] for row in collect_sorted_tuples(scored_df, "doc_id", *METRIC_COLUMNS)]
    )
    assert actual == pytest.approx(
        np.array([*reference_model.figures(texts)]), rel=1e-9
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    docs = documents(spark, TRAINING_TEXTS).repartition(3)
    return fit_ngram_model(
        docs, str(tmp_path_factory.mktemp("ngrams")), shard_tokens=350, passes=2
    )


def test_scores_match_reference_when_hot_contexts_are_split(spark, model):
    assert (
        len(model.scorer.layout.routing.hot) > 4
        and min(model.scorer.layout.later_shards) > 1
    )
    assert max(values(model.manifest, "n_bytes")) < model.n_bytes / 8
    scored_df = score_texts(documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), model)
    assert_scores(
        scored_df, ReferenceModel(TRAINING_TEXTS, 3), TRAINING_TEXTS + UNSEEN_TEXTS
    )
    assert "Exchange" not in get_query_plan(scored_df)


@pytest.mark.parametrize("order, shard_tokens", [(1, 900), (2, 10**6), (5, 300)])
def test_scores_match_reference_across_orders_and_shard_sizes(
    spark, tmp_path, monkeypatch, order, shard_tokens
):
    monkeypatch.setattr(packets, "FAN_OUT", 7)
    options = {"order": order, "shard_tokens": shard_tokens, "passes": 1}
    model = fit_ngram_model(documents(spark, TRAINING_TEXTS), str(tmp_path), **options)
    texts = TRAINING_TEXTS[::9] + UNSEEN_TEXTS
    assert_scores(
        score_texts(documents(spark, texts), model),
        ReferenceModel(TRAINING_TEXTS, order),
        texts,
    )


def test_scores_match_reference_when_model_is_too_large_to_memory_map(
    spark, model, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_LOT_BYTES", 3000)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    scored_df = score_texts(documents(spark, texts), model, mapped_bytes=0)
    assert_scores(scored_df, ReferenceModel(TRAINING_TEXTS, 3), texts)
    assert (
        collect_sorted_tuples(score_texts(documents(spark, []), model, mapped_bytes=0))
        == []
    )


@pytest.mark.parametrize(
    "context", [(START, START), ("of", "the"), ("w3", "w10"), ("new", "a")]
)
def test_reference_probabilities_sum_to_one(context):
    reference_model = ReferenceModel(TRAINING_TEXTS, 3)
    vocabulary = [*reference_model.unigrams, "unknown"]
    assert sum(
        reference_model.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    text = generate_markov_text("unseen", 2000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 2000))
    loaded_model = load_ngram_model(spark, model.folder)
    original, shuffled = sorted(
        score_texts(documents(spark, [text, shuffled_text]), loaded_model).collect()
    )
    assert (
        original.score > original.base_score
        and 4 * original.perplexity < shuffled.perplexity
    )
    assert original.perplexity == pytest.approx(
        10 ** (-original.score / original.n_tokens)
    )


def test_fits_and_scores_edge_case_rows(spark, tmp_path):
    ids, texts = make_edge_case_rows()
    docs = make_edge_case_documents(spark).union(
        documents(spark, ["x y " * 150_000], [30])
    )
    ids, texts = [*ids, 30], [*texts, "x y " * 150_000]
    scored_df = score_texts(docs, fit_ngram_model(docs, str(tmp_path))).fillna(
        -1, ["doc_id"]
    )
    reference_metrics = ReferenceModel(texts, 3).figures(texts)
    expected = sorted(
        (-1 if doc_id is None else doc_id, *metrics)
        for doc_id, metrics in zip(ids, reference_metrics)
    )
    assert np.array(
        collect_sorted_tuples(scored_df, "doc_id", *METRIC_COLUMNS)
    ) == pytest.approx(np.array(expected))


def test_empty_model_has_no_vocabulary_and_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_ngram_model(spark, str(tmp_path))
    empty_model = fit_ngram_model(documents(spark, []), str(tmp_path))
    assert collect_sorted_tuples(
        score_texts(documents(spark, ["a b"]), empty_model)
    ) == [(0, 3, 0, 0, 0, 1)]
    assert collect_sorted_tuples(score_texts(documents(spark, []), empty_model)) == []
    with pytest.raises(FileExistsError):
        fit_ngram_model(documents(spark, ["a"]), str(tmp_path))


@pytest.mark.parametrize("size", [0, 1, 9, 70_000])
def test_hash_array_lookup_returns_only_stored_entries(size):
    hashes = mix64(np.arange(2 * size + 1, dtype=np.uint64))
    counts = np.random.default_rng(size).integers(1, 2**40, (size, 3))
    serialized = to_bytes([(hashes[:size], counts.T)], 3)
    actual = HashArray(serialized).rows[HashArray(serialized).find(hashes)]
    assert (actual[:size] == counts).all() and not actual[size:].any()
    with pytest.raises(ValueError):
        HashArray(serialized[:-1])


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.append(mix64(np.arange(99, dtype=np.uint64)), np.uint64([7, 3, 7, 1]))
    order, sorted_hashes = sort_hashes(hashes)
    assert (order == np.argsort(hashes, kind="stable")).all() and (
        sorted_hashes == hashes[order]
    ).all()


def test_remote_array_is_cached_locally(spark, tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "arrow_path", lambda uri: (remote_fs, uri.removeprefix("far:"))
    )
    hashes = mix64(np.arange(5, dtype=np.uint64))
    name, _ = write_array("far:arrays", [(hashes, np.arange(10).reshape(2, 5))], 2)
    for folder, keep_copy in [
        ("far:arrays", False),
        ("far:arrays", True),
        ("far:gone", True),
    ]:
        array = open_array(folder, name, keep_copy=keep_copy)
        assert array.rows[array.find(hashes), 1].tolist() == [5, 6, 7, 8, 9]


def test_query_trains_on_ninety_percent_of_documents(spark, small_shop):
    ids, texts = zip(
        *collect_sorted_tuples(
            corpus.load(spark, small_shop, "documents"), "doc_id", "text"
        )
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    reference_model = ReferenceModel(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], 3
    )
    scored_df = language_model_scores(spark, small_shop)
    assert_scores(scored_df, reference_model, texts)
    expected_split = [
        (doc_id, is_held_out, reference_model.unigrams.total())
        for doc_id, is_held_out in zip(ids, held_out)
    ]
    assert (
        collect_sorted_tuples(scored_df, "doc_id", "held_out", "train_tokens")
        == expected_split
    )


def test_oversized_model_is_memory_mapped_in_slices_without_shuffling_lookups(
    spark, model, monkeypatch
):
    array_sizes = dict(collect_sorted_tuples(model.manifest, "name", "n_bytes"))
    slice_sizes = []

    def mapped_arrays_spy(folder, names):
        slice_sizes.append(sum(map(array_sizes.get, names.values())))
        return hash_arrays.MappedArrays(folder, names)

    monkeypatch.setattr(kneser_ney, "MappedArrays", mapped_arrays_spy)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    limit = model.n_bytes * 3 // 4
    docs = documents(spark, texts)
    scored_df = score_texts(docs, model, mapped_bytes=limit)
    assert len(slice_sizes) > 1 and max(slice_sizes) <= limit
    assert_scores(scored_df, ReferenceModel(TRAINING_TEXTS, 3), texts)

    duplicated_df = docs.union(docs).selectExpr(
        "if(doc_id % 2 = 0, doc_id, NULL) AS doc_id", "text"
    )
    sliced_df, unsliced_df = (
        score_texts(duplicated_df, model, mapped_bytes=n)
        for n in (limit, model.n_bytes)
    )
    assert collect_sorted_tuples(
        sliced_df, "doc_id", *METRIC_COLUMNS[:2]
    ) == collect_sorted_tuples(unsliced_df, "doc_id", *METRIC_COLUMNS[:2])


def test_scores_match_reference_when_lookups_are_shuffled_in_multiple_rounds(
    spark, model, monkeypatch
):
    for name, value in {
        "_LOT_BYTES": 3000,
        "_LOTS_PER_TURN": 1,
        "_MOST_TURNS": 3,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    scored_df = score_texts(
        documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), model, mapped_bytes=0
    )
    assert_scores(
        scored_df, ReferenceModel(TRAINING_TEXTS, 3), TRAINING_TEXTS + UNSEEN_TEXTS
    )
