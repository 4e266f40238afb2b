import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aislewise.llm import corpus
from aislewise.llm.queries import balanced_shards
from aislewise.llm.sharding import assign_shards, place
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_sorted_tuples


def word_count():
    return F.size(F.split("text", " "))


def get_shard_loads(sharded_pdf):
    """Assert that slots are contiguous and return byte, token and row totals per shard."""
    by_shard = sharded_pdf.groupby("shard")
    assert all(
        sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"]
    )
    return by_shard.agg({"size": "sum", "n_tokens": "sum", "slot": "count"})


def test_assigns_group_to_shard_with_best_matching_residual_capacity():
    residual = np.array([[0.5, 0.1, 0.3], [0.1, 0.5, 0.3], [0.1, 0.5, 0.3]])
    assert place(np.array([[0, 0.1, 0], [0.2, 0, 0]]), residual).tolist() == [1, 0]
    assert residual[:2, :2].round(9).tolist() == [[0.3, 0.1], [0.1, 0.4]]


def test_shards_match_sequential_greedy_assignment(spark):
    rng = np.random.default_rng(1)
    texts = [
        f"{n}" + "x" * rng.integers(900) + " y" * rng.integers(99) for n in range(90)
    ]
    texts += texts[:10] * 2
    load_by_text = {
        text: np.array([len(text) + 1, text.count(" ") + 1, 1]) for text in texts
    }
    demands = {
        text: n * load_by_text[text] / sum(map(load_by_text.get, texts))
        for text, n in Counter(texts).items()
    }

    def weighted_dot(left, right):
        return sum(weight * a * b for weight, a, b in zip((64, 16, 1), left, right))

    residual = [np.full(3, 1 / 4) for _ in range(4)]
    shard_by_text = {}
    for text in sorted(
        demands, key=lambda text: -weighted_dot(demands[text], demands[text])
    ):
        shard_by_text[text] = max(
            range(4), key=lambda shard: weighted_dot(demands[text], residual[shard])
        )
        residual[shard_by_text[text]] -= demands[text]
    sharded_df = assign_shards(documents(spark, texts), 4, word_count())
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == list(
        enumerate(map(shard_by_text.get, texts))
    )


def test_balances_independent_dimensions_with_multiple_lanes(spark):
    rng = np.random.default_rng(0)
    texts = [
        f"{n}" + "x" * rng.integers(300) + " y" * rng.integers(9) ** 2
        for n in range(6000)
    ]
    docs_df = documents(spark, texts)
    sharded_df = assign_shards(docs_df, 5, word_count(), lane_groups=700)
    shard_loads = get_shard_loads(sharded_df.toPandas())
    assert (shard_loads.max() < 1.02 * shard_loads.min()).all()
    assert collect_sorted_tuples(
        assign_shards(docs_df.repartition(7), 5, word_count(), lane_groups=700)
    ) == collect_sorted_tuples(sharded_df)


def test_colocates_hot_key_and_balances_remaining_shards(spark, as_if_large):
    texts = ["hot text" if n % 3 == 0 else f"text {n:04}" for n in range(9000)]
    sharded_pdf = assign_shards(
        documents(spark, texts), 8, word_count(), lane_groups=2000
    ).toPandas()
    (hot_shard,) = set(sharded_pdf["shard"][sharded_pdf["doc_id"] % 3 == 0])
    row_counts = get_shard_loads(sharded_pdf)["slot"]
    assert row_counts[hot_shard] == 3000 and np.ptp(row_counts.drop(hot_shard)) <= 4


def test_assigns_slot_to_every_edge_case_row(spark):
    sharded_df = assign_shards(make_edge_case_documents(spark), 3, word_count())
    get_shard_loads(sharded_df.toPandas())
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in zip(*make_edge_case_rows())
    ]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert (
        Counter(collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32"))
        == expected
    )
    assert (
        collect_sorted_tuples(assign_shards(documents(spark, []), 3, word_count()))
        == []
    )


def test_query_balances_eight_shards_and_colocates_duplicate_texts(spark, medium_shop):
    docs_df = corpus.load(spark, medium_shop, "documents")
    sharded_pdf = balanced_shards(spark, medium_shop).join(docs_df, "doc_id").toPandas()
    shard_loads = get_shard_loads(sharded_pdf)
    assert len(sharded_pdf) == docs_df.count() and list(shard_loads.index) == list(
        range(8)
    )
    assert (shard_loads.max() < 1.02 * shard_loads.mean()).all()
    assert sharded_pdf.groupby("text")["shard"].nunique().eq(1).all()
