"""Predefined corpus queries with production settings. Most take `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import corpus
from aislewise.llm.collocations import count_frequent_phrases, top_collocations
from aislewise.llm.decontamination import to_completion_items, find_contamination
from aislewise.llm.jaccard_join import cluster_near_duplicates
from aislewise.llm.kneser_ney import fit_ngram_model, score_texts
from aislewise.llm.language import fit_language_model, identify_languages
from aislewise.llm.packing import pack_documents, piece_digests
from aislewise.llm.quality import assess_quality, fit_line_model
from aislewise.llm.revisits import resolve_revisits
from aislewise.llm.sharding import assign_shards
from aislewise.llm.shingles import JaccardConfig
from aislewise.llm.token_files import read_token_files, write_token_files
from aislewise.llm.tokenizing import token_count, resolve_tokenizer_path
from aislewise.llm.toxicity import fit_toxicity, score_toxicity
from aislewise.llm.warc import parse_warc
from aislewise.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def archived_revisits(archives: DataFrame) -> DataFrame:
    """Resolve the not-modified captures in a table of WARC archives and report corrupt sections."""
    return resolve_revisits(parse_warc(archives))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Simple-8b token files, read them back and checksum each document."""
    docs = corpus.load(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=END_ID
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by bytes, tokens and rows."""
    n_tokens = token_count(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    sharded = assign_shards(corpus.load(spark, data_dir, "documents"), 8, n_tokens)
    # Assignment depends on sizes rather than keys, so it cannot be predicted for more shards.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document piece."""
    docs = corpus.load(spark, data_dir, "documents")
    return piece_digests(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=END_ID)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count (Jaccard 0.85, four-word shingles)."""
    docs = corpus.load(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, JaccardConfig(words=4, percent=85))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mixture, training on non-holdout documents."""
    docs = corpus.load(spark, data_dir, "documents")
    return _with_holdout_flag(
        identify_languages(docs, fit_language_model(docs.where(~corpus.held_out())))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labelled non-holdout documents."""
    docs = corpus.load(spark, data_dir, "documents")
    train_docs = docs.where(~corpus.held_out())
    labelled = corpus.labelled_texts(
        train_docs, corpus.load(spark, data_dir, "labels"), "toxic"
    )
    return _with_holdout_flag(
        score_toxicity(docs, fit_toxicity(labelled, fit_language_model(train_docs)))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its strongest match."""
    items = to_completion_items(corpus.load(spark, data_dir, "benchmark"))
    return find_contamination(corpus.load(spark, data_dir, "documents"), items)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags with a line model trained on pages and labels."""
    docs, labels = (
        corpus.load(spark, data_dir, name) for name in ("documents", "labels")
    )
    labelled = corpus.labelled_texts(docs.where(~corpus.held_out()), labels, "quality")
    return assess_quality(
        docs, fit_line_model(labelled, corpus.load(spark, data_dir, "pages"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score log-probability and perplexity with a trigram model trained on 90% of the documents."""
    docs = corpus.load(spark, data_dir, "documents")
    n_folds = 10
    model = fit_ngram_model(
        docs.where(~corpus.held_out(n_folds)), new_scratch_path(spark, "ngrams")
    )
    train_tokens = F.lit(model.scorer.n_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
    return _with_holdout_flag(score_texts(docs, model).select(*columns), n_folds)


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, seen 30 or more times."""
    return top_collocations(
        count_frequent_phrases(corpus.load(spark, data_dir, "documents"))
    )


def _with_holdout_flag(results: DataFrame, n_folds: int = 5) -> DataFrame:
    return results.select(
        "doc_id", corpus.held_out(n_folds).alias("held_out"), *results.columns[1:]
    )
