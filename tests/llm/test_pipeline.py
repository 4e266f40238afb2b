import gc
import weakref

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm import corpus
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import create_local_df, table_path
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import Stopped, collect_sorted_tuples, values


def write_corpus(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = create_local_df(spark, tables.get(name, []), corpus.SCHEMAS[name])
        add_conflicting_columns(df).write.parquet(table_path(folder, name))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    # "grumblox" is a synthetic toxic term.
    texts = {n: generate_text(n, 80) + " grumblox" * (n < 30) for n in range(150)}
    texts |= {
        200: None,
        201: "",
        202: "404 !!!",
        210: f"{generate_text(210, 80)} grumblox",
    }
    texts |= {
        220: texts[40],
        221: texts[41].upper() + " ta",
        230: f"{generate_text(230, 80)} {benchmark_text}",
    }
    texts |= {240: generate_text(240, 40_000), None: generate_text("no id", 80)}
    docs = [
        (n, text, None if n == 50 else "aa", None, None) for n, text in texts.items()
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=[*docs, docs[60]],
        labels=[
            *[(n, None, int(n < 30)) for n in [0, *range(140)]],
            (141, 1, None),
            (None, 1, 1),
        ],
        benchmark=[(1, benchmark_text), (2, None)],
    )

    docs = corpus.load(spark, folder, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder)).df
        assert (
            filtered_df.columns == docs.columns
            and filtered_df.exceptAll(docs).isEmpty()
        )
        removed_ids[name], docs = (
            values(docs.exceptAll(filtered_df), "doc_id"),
            filtered_df,
        )
    assert removed_ids == {
        "language_id": [200, 201, 202],
        "toxicity": [*range(30), 210],
        "near_duplicates": [60, 220, 221],
        "decontamination": [230],
    }
    pieces_df = corpus_pipeline.pack(spark, docs, folder)
    assert values(pieces_df.where("piece = 0"), "doc_id") == values(docs, "doc_id")


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)))
        == []
    )


def test_pipeline_packs_most_documents_into_nearly_full_sequences(spark, small_shop):
    aggregations = (
        F.count_distinct("doc_id"),
        F.count_distinct("sequence_id"),
        F.sum("length"),
    )
    n_docs, n_sequences, n_tokens = (
        corpus_pipeline.run(spark, small_shop).agg(*aggregations).first()
    )
    assert 0.6 < n_docs / corpus.load(spark, small_shop, "documents").count() < 0.9
    assert n_tokens / n_sequences == pytest.approx(1024, rel=0.03)


def test_interrupted_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    docs = [(n, generate_text(n, 9), "aa", None, None) for n in range(5)]
    folder = write_corpus(spark, tmp_path / "corpus", documents=docs)
    output_path = str(tmp_path / "output")
    input_counts = []

    def drop_first(spark, docs, _):
        input_counts.append(docs.count())
        if input_counts == [5, 4]:
            raise Stopped
        return docs.where(F.col("doc_id") > min(values(docs, "doc_id")))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first), ("two", drop_first)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run_into(spark, folder, output_path)
    assert corpus_pipeline.run_into(spark, folder, output_path) == {"one": 4, "two": 3}
    assert input_counts == [5, 4, 4]

    other_folder = write_corpus(spark, tmp_path / "other", documents=docs[:2])
    with pytest.raises(ValueError, match="these input files"):
        corpus_pipeline.run_into(spark, other_folder, output_path)
    with pytest.raises(ValueError, match="overlaps"):
        corpus_pipeline.run_into(spark, folder, f"{folder}/output")


def test_stage_runs_garbage_collection_on_start(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path))
    docs = corpus.load(spark, folder, "documents")
    gc.disable()
    try:
        garbage = Stopped()
        garbage.cycle, garbage_ref = garbage, weakref.ref(garbage)
        del garbage
        corpus_pipeline.decontaminate(spark, docs, folder)
        assert garbage_ref() is None
    finally:
        gc.enable()
