"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. The first four only filter `docs`, preserving any extra columns,
and return empty output for empty input. Models are fitted on the stage's own input.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import corpus
from aislewise.llm.decontamination import to_completion_items, drop_contaminated
from aislewise.llm.jaccard_join import drop_near_duplicates
from aislewise.llm.language import fit_language_model, filter_by_language_score
from aislewise.llm.packing import pack_documents, piece_digests
from aislewise.llm.queries import BYTE_TOKENIZER, END_ID
from aislewise.llm.shingles import JaccardConfig
from aislewise.llm.tasks import release_driver_memory, release_executor_memory
from aislewise.llm.tokenizing import resolve_tokenizer_path
from aislewise.llm.toxicity import drop_toxic, fit_toxicity
from aislewise.session import build_session
from aislewise.sources import files
from aislewise.sources.scratch import materialize, release_scratch, scratch_scope
from aislewise.sources.tables import is_finished, read_table, table_path, write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one known language.

    This removes gibberish, unknown languages, null texts, texts without letters and documents
    exactly at the threshold. Long texts are scored in full, and duplicate rows get the same result.
    A null `lang` only excludes a document from training; if every `lang` is null, all documents
    that contain letters are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Long texts are scored in full, and null texts are treated as empty. Duplicate rows get the same
    score and count once in training. Null labels are ignored; with no labels, all rows are kept.
    """
    release_driver_memory(spark)
    labelled_df = corpus.labelled_texts(
        docs, corpus.load(spark, sf_dir, "labels"), "toxic"
    )
    return drop_toxic(docs, fit_toxicity(labelled_df, fit_language_model(docs)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster, and one copy of duplicate rows.

    Long texts are compared in full, and the similarity threshold is inclusive. Null and empty texts
    are always kept.
    """
    release_driver_memory(spark)
    release_executor_memory(spark)
    return drop_near_duplicates(docs, JaccardConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item's question or answer.

    Long texts are searched in full, thresholds are inclusive, and duplicate rows get the same
    result. Null and empty texts are kept. If no item has at least eight words, nothing is dropped.
    """
    release_driver_memory(spark)
    return drop_contaminated(
        docs, to_completion_items(corpus.load(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents of any length into 1,024-token sequences, returning one row per piece.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed, and
    pieces of equal length are placed in `doc_id` order.
    """
    release_driver_memory(spark)
    release_executor_memory(spark)
    return piece_digests(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=END_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = corpus.load(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.df, materialized
    return docs


def run_into(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, int]:
    """Like `run`, but write each stage's table under `output_dir` and return the row counts.

    An interrupted run resumes from its first unfinished stage. Raises `ValueError` if `output_dir`
    overlaps the corpus or holds a run on different input files, whose outputs would be stale.
    """
    files.require_no_path_overlap(spark, output_dir, data_dir)
    docs = corpus.load(spark, data_dir, "documents")
    input_paths = [
        table_path(data_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    for path in input_paths:
        files.require_path(spark, path)
    manifest = {"inputs": files.fingerprint(spark, *input_paths)}
    manifest_path = f"{output_dir}/run.json"
    existing_manifest = files.read_json(spark, manifest_path)
    if existing_manifest != manifest and any(files.list_names(spark, output_dir)):
        raise ValueError(
            f"{output_dir} holds something other than a run on these input files"
        )
    files.write_json(spark, manifest_path, manifest)

    row_counts = {}
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not is_finished(spark, path):
            with scratch_scope(spark):
                write_table(stage(spark, docs, data_dir), path)
        docs = read_table(spark, path)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="gets one table per stage; give it again to resume"
    )
    args = parser.parse_args()
    with build_session() as spark:
        for name, count in run_into(spark, args.data_dir, args.output_dir).items():
            print(f"{name}: {count} rows")
        release_scratch(spark)


if __name__ == "__main__":
    main()
