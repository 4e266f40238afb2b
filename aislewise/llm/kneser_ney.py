"""Interpolated modified Kneser-Ney language model for perplexity scoring.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998). The
model is stored as a folder of sorted hash arrays of counts; discounting and interpolation are
applied at scoring time. Each text is treated as one sentence, and the lowest order backs off to a
uniform distribution over the vocabulary plus one unknown token.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.hash_arrays import HashArray, MappedArrays, open_array, to_bytes
from aislewise.llm.ngram_counts import (
    ENTRY_WIDTH,
    MANIFEST_SCHEMA,
    ShardLayout,
    count_ngrams,
)
from aislewise.llm.ngrams import Routing, find_hot_contexts, extract_ngrams
from aislewise.llm.packets import PACKETS, Exchange
from aislewise.llm.tasks import CachedBroadcast, map_texts, sanitise_text
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources import files
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import read_table

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or regular to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
_BASE_SMOOTHING = 0.1
# Bytes of text per lookup task (a "lot"), when the model is too large to memory-map on every worker.
_LOT_BYTES = 2 << 20
# Lookup requests and responses are many times larger than their text, so lots run in rounds. These
# are the target lots per round and the maximum number of rounds; rounds grow to stay within it.
_LOTS_PER_TURN, _MOST_TURNS = 128, 32
# Each model slice costs a pass over the texts, so a model that needs more than this is not sliced.
_MOST_SLICES = 16

_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"
_COUNTS = [f"count{i}" for i in range(ENTRY_WIDTH)]

# Maps (shards, hashes) to rows of counts and the row index of each hash.
LookupFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def estimate_discounts(tallies: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts-of-counts for 1 to 4."""
    n = tallies[:4].astype(float)
    if n.all():
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
        if (discounts > 0).all():
            return discounts
    return np.array(_FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class NgramScorer:
    """Scoring parameters, excluding the counts. `discounts` has one row per order, from 1 up."""

    layout: ShardLayout
    discounts: np.ndarray
    n_tokens: int
    n_types: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    def score(
        self, strings: pa.Array, lookup: LookupFn, home_shards: range | None = None
    ) -> dict[str, np.ndarray]:
        """Compute `n_tokens, n_known, base_score, score` for a batch of texts.

        If `home_shards` is given, score only tokens whose longest n-gram routes to those shards.
        """
        totals = np.zeros((4, len(strings)))
        for ngrams, text_idx in extract_ngrams(strings, self.order):
            if home_shards is not None:
                home_shard, _ = self.layout.routing.place(ngrams)
                in_slice = (home_shards.start <= home_shard) & (
                    home_shard < home_shards.stop
                )
                ngrams, text_idx = ngrams.compress(in_slice, axis=1), text_idx.compress(
                    in_slice
                )
                if not len(text_idx):
                    continue
            rows, row_idx = lookup(*self.layout.addresses(ngrams))
            entries = [
                row_idx[:1],
                *row_idx[1:].reshape(-1, len(text_idx)).astype(np.intp),
            ]
            occurrences = rows[:, 1].take(entries[1])
            smoothed_total = self.n_tokens + _BASE_SMOOTHING * (self.n_types + 1)
            base_probs = (occurrences + _BASE_SMOOTHING) / smoothed_total
            model_probs = self._interpolate(rows, entries[::2], entries[1::2])
            token_metrics = (
                None,
                occurrences > 0,
                np.log10(base_probs),
                np.log10(model_probs),
            )
            totals += [
                np.bincount(text_idx, values, len(strings)) for values in token_metrics
            ]
        n_tokens, n_known = totals[:2].astype(np.int64)
        return dict(
            n_tokens=n_tokens, n_known=n_known, base_score=totals[2], score=totals[3]
        )

    def _interpolate(
        self, rows: np.ndarray, contexts: list, ngrams: list
    ) -> np.ndarray:
        probability = np.full(len(ngrams[0]), 1 / (self.n_types + 1))
        for discounts, context, ngram in zip(self.discounts, contexts, ngrams):
            total, *type_counts = (column.take(context) for column in rows.T)
            count = rows[:, 0].take(ngram)
            discounted = count - np.append(0, discounts).take(
                np.minimum(count, len(discounts))
            )
            backoff_mass = sum(map(np.multiply, discounts, type_counts))
            # An unseen context backs off entirely to the lower order.
            probability = (
                discounted + (backoff_mass + (total == 0)) * probability
            ) / np.maximum(total, 1)
        return probability


@dataclass(frozen=True)
class NgramModel:
    """A persisted model. `manifest` lists its files, and `n_bytes` is their total size."""

    folder: str
    scorer: NgramScorer
    manifest: DataFrame
    n_bytes: int


def fit_ngram_model(
    docs: DataFrame,
    folder: str,
    *,
    order: int = 3,
    shard_tokens: int = 1 << 20,
    passes: int = 4,
) -> NgramModel:
    """Count all n-grams in `text`, without truncation, and write the model to a new folder.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Each
    task counts about `shard_tokens` tokens at a time. The input is read in up to `passes` passes,
    which divides the shuffle's disk usage accordingly. Neither setting affects the model.

    A null or empty text is a single end token, and duplicate rows are each counted. Other columns
    are ignored, and empty input produces an empty model. Raises `FileExistsError` if the folder is
    not empty.
    """
    if min(order, shard_tokens, passes) < 1:
        raise ValueError(
            "The order, the tokens of a shard and the passes must be positive"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitise_text().alias("text"))
    if any(files.list_names(spark, folder)):
        raise FileExistsError(f"A model needs a new folder, but {folder} holds files")
    folder = files.qualify_path(spark, folder)

    hot_contexts, n_tokens = find_hot_contexts(texts, order, shard_tokens)
    spark.createDataFrame(hot_contexts).coalesce(1).write.parquet(
        f"{folder}/hot_contexts"
    )
    routing = Routing.of(hot_contexts)
    passes = min(
        passes, math.ceil(routing.n_shards / spark.sparkContext.defaultParallelism)
    )
    layout, tallies = count_ngrams(texts, folder, order, routing, shard_tokens, passes)
    metadata = {"n_tokens": n_tokens, "later_shards": layout.later_shards}
    files.write_json(
        spark, f"{folder}/model.json", {**metadata, "tallies": tallies.tolist()}
    )
    return load_ngram_model(spark, folder)


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model from a folder. Raises `FileNotFoundError` if fitting did not complete."""
    files.require_path(spark, f"{folder}/model.json")
    metadata = files.read_json(spark, f"{folder}/model.json")
    routing = Routing.of(read_table(spark, f"{folder}/hot_contexts").toArrow())
    tallies = np.array(metadata["tallies"])
    scorer = NgramScorer(
        ShardLayout(routing, tuple(metadata["later_shards"])),
        np.array([estimate_discounts(order_tallies) for order_tallies in tallies]),
        metadata["n_tokens"],
        int(tallies[0].sum()),
    )
    manifest = read_table(spark, f"{folder}/manifest", MANIFEST_SCHEMA)
    (n_bytes,) = manifest.agg(F.sum("n_bytes")).first()
    return NgramModel(files.qualify_path(spark, folder), scorer, manifest, n_bytes)


def score_texts(
    docs: DataFrame, model: NgramModel, *, mapped_bytes: int = 8 << 30
) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, base_score, score, perplexity` per `doc_id, text` row.

    `score` is the log10 probability of the full, untruncated text, and `base_score` is the same
    under an add-0.1 unigram model. `n_known` is the number of tokens seen in training.

    A model of up to `mapped_bytes` is memory-mapped on every worker, with no shuffle. A larger
    model on a shared mount is mapped one slice of that size at a time, and only per-text sums are
    shuffled. Otherwise, lookups are shuffled in rounds, each to the one task that maps its shard.
    All three strategies give the same results up to rounding.

    A null or empty text is a single end token, and identical texts get identical scores. Duplicate
    rows and null IDs are preserved, other columns are ignored, and empty input produces empty
    output. An empty model gives every text scores of 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    if model.n_bytes <= mapped_bytes:
        scored = _score_map_side(texts, model)
    elif slices := _slices(model, mapped_bytes):
        scored = _score_in_slices(texts, model, slices)
    else:
        scored = _score_with_shuffle(texts, model)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _score_map_side(
    texts: DataFrame, model: NgramModel, home_shards: range | None = None
) -> DataFrame:
    """Replace `text` with its scores, optionally restricted to the tokens in `home_shards`."""
    n_home_shards = model.scorer.layout.routing.n_shards
    shard_files = {
        shard: name
        for shard, name in model.manifest.select("shard", "name").collect()
        if home_shards is None or shard in home_shards or shard >= n_home_shards
    }
    mapped_arrays = MappedArrays(f"{model.folder}/arrays", shard_files)
    broadcast_model = CachedBroadcast(texts.sparkSession, (model.scorer, mapped_arrays))

    def score_batch(strings: pa.Array) -> dict:
        scorer, arrays = broadcast_model.value
        return scorer.score(strings, arrays.find, home_shards)

    passthrough_cols = texts.drop("text").columns
    scored = texts.select(
        *passthrough_cols, map_texts(score_batch, _SCORES).alias("scores")
    )
    return scored.select(*passthrough_cols, "scores.*")


def _slices(model: NgramModel, mapped_bytes: int) -> list[range]:
    """Split the home shards into the fewest equal ranges that fit in `mapped_bytes`, or return [].

    A token needs only its home shard and the later shards, which hold the continuations of hot
    contexts. Remote models are not sliced, since every executor would end up with a full copy.
    """
    is_mounted = files.to_local_path(model.manifest.sparkSession, model.folder)
    if not is_mounted or model.n_bytes > _MOST_SLICES * mapped_bytes:
        return []
    n_home_shards = model.scorer.layout.routing.n_shards
    shard_sizes = dict(model.manifest.select("shard", "n_bytes").collect())
    available_bytes = mapped_bytes - sum(
        size for shard, size in shard_sizes.items() if shard >= n_home_shards
    )
    for n_slices in range(2, min(_MOST_SLICES, n_home_shards) + 1):
        bounds = [n_home_shards * i // n_slices for i in range(n_slices + 1)]
        slices = [range(*endpoints) for endpoints in pairwise(bounds)]
        if all(
            sum(shard_sizes.get(shard, 0) for shard in home_shards) <= available_bytes
            for home_shards in slices
        ):
            return slices
    return []


def _score_in_slices(
    texts: DataFrame, model: NgramModel, slices: list[range]
) -> DataFrame:
    """Score each slice in a separate job, then sum the partial scores per distinct text."""
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    parts = [
        materialize(_score_map_side(hashed_texts, model, home_shards))
        for home_shards in slices
    ]
    indexed_parts = [
        part.df.withColumn("part", F.lit(i)) for i, part in enumerate(parts)
    ]
    total_exprs = [
        sum(
            F.max(F.when(F.col("part") == n, F.col(name))) for n in range(len(parts))
        ).alias(name)
        for name in parts[0].df.drop("doc_id", "digest").columns
    ]
    totals_df = (
        reduce(DataFrame.union, indexed_parts).groupBy("digest").agg(*total_exprs)
    )
    scores_by_digest = KeyedTable.computed(totals_df, "digest")
    for part in parts[1:]:
        part.discard()
    return lookup_join(parts[0].df.select("doc_id", "digest"), scores_by_digest).drop(
        "digest"
    )


def _score_with_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Shuffle each lot's distinct hashes to their shards, then score it with the returned counts."""
    total_bytes = F.zeroifnull(F.sum(F.octet_length("text") + 8))
    rows = materialize(
        texts.withColumn("row", F.monotonically_increasing_id()), size=total_bytes
    )
    n_lots = rows.metrics["size"] // _LOT_BYTES + 1
    n_rounds = min(math.ceil(n_lots / _LOTS_PER_TURN), _MOST_TURNS)
    lots_per_round = math.ceil(n_lots / n_rounds)
    (max_shard,) = model.manifest.agg(F.max("shard")).first()
    request_exchange = Exchange.of({"hash": np.uint64, "lot": np.int64}, max_shard + 1)
    response_exchange = Exchange.of(
        {"hash": np.uint64, **dict.fromkeys(_COUNTS, np.int64)}, lots_per_round
    )
    scorer = CachedBroadcast(texts.sparkSession, model.scorer)
    folder = f"{model.folder}/arrays"

    def build_requests(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        strings = pa.concat_arrays([batch["text"] for batch in batches])
        for ngrams, _ in extract_ngrams(strings, scorer.value.order):
            shards, hashes = scorer.value.layout.addresses(ngrams)
            hashes, first_idx = np.unique(hashes, return_index=True)
            lot_ids = np.full(len(hashes), key[0].as_py())
            yield request_exchange.send(
                shards[first_idx], {"hash": hashes, "lot": lot_ids}
            )

    def look_up_counts(requests: pa.Table, manifest_rows: pa.Table) -> pa.Table:
        requested = request_exchange.receive(requests)
        counts = np.zeros((len(requested["hash"]), ENTRY_WIDTH), np.int64)
        if manifest_rows and requests:
            array = open_array(
                folder, manifest_rows["name"][0].as_py(), keep_copy=False
            )
            counts = array.rows[array.find(requested["hash"])]
        hits = np.flatnonzero(counts[:, 0])
        records = {
            "hash": requested["hash"][hits],
            **dict(zip(_COUNTS, counts[hits].T)),
        }
        return pa.table(response_exchange.send(requested["lot"][hits], records))

    def score_lot(responses: pa.Table, lot: pa.Table) -> pa.Table:
        records = response_exchange.receive(responses)
        array = HashArray(
            to_bytes([(records["hash"], [*map(records.get, _COUNTS)])], ENTRY_WIDTH)
        )
        strings = lot["text"].combine_chunks()
        scores = scorer.value.score(
            strings, lambda _, hashes: (array.rows, array.find(hashes))
        )
        return pa.table({"doc_id": lot["doc_id"], **scores})

    def group_lots(round_idx: int) -> GroupedData:
        lot_id = (
            F.pmod(F.xxhash64("row"), n_rounds * lots_per_round)
            - round_idx * lots_per_round
        ).cast("int")
        round_df = rows.df.withColumn("bucket", lot_id).where(
            F.col("bucket").between(0, lots_per_round - 1)
        )
        return response_exchange.grouped(round_df)

    shards = request_exchange.grouped(
        model.manifest.select(F.col("shard").alias("bucket"), "name")
    )
    scored_dfs = []
    for round_idx in range(n_rounds):
        requests = request_exchange.deliver(
            group_lots(round_idx).applyInArrow(build_requests, PACKETS)
        )
        responses = response_exchange.deliver(
            requests.cogroup(shards).applyInArrow(look_up_counts, PACKETS)
        )
        round_scores = responses.cogroup(group_lots(round_idx)).applyInArrow(
            score_lot, f"doc_id bigint, {_SCORES}"
        )
        scored_dfs.append(materialize(round_scores).df)
    rows.discard()
    return reduce(DataFrame.union, scored_dfs)
