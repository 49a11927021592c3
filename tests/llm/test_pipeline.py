import random

import pandas as pd

import corpus_pipeline
from quotemill.llm.tables import store
from tests.llm.corpus import (
    make_document_rows,
    documents,
    apply_random_edits,
    generate_words,
    write_corpus,
)
from tests.support import collect_rows, to_pandas


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_words(999, 30)
    clean_texts = [generate_words(i, 100 + i) for i in range(100)]
    # Synthetic low-quality documents.
    low_quality_texts = [
        [f"{word}###" for word in generate_words(500 + i, 150)] for i in range(20)
    ]
    injected_texts = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, random.Random(0)),
        generate_words(700, 120) + benchmark_item,
        None,
        "",
    ]
    rows = make_document_rows([*clean_texts, *low_quality_texts, *injected_texts])
    rows = [row | {"source": "large" if row["doc_id"] % 10 else None} for row in rows]
    rows += [rows[5], {"text": " ".join(generate_words(701, 150))}]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)} for doc_id in range(0, 120, 2)
    ]
    benchmark = [{"item_id": 1, "text": " ".join(benchmark_item)}]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=benchmark)

    docs_df = input_df = documents(
        spark, rows, "score", "rest", "row", "epoch", "document", "a.b"
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = store(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")]

    assert set(ids_by_stage["quality"]) == {*range(100), 120, 121, 122, None}
    assert ids_by_stage["near_duplicates"] == [*range(100), 122]
    assert ids_by_stage["decontamination"] == list(range(100))
    assert 25 < sum(doc_id % 10 == 0 for doc_id in ids_by_stage["mixing"]) <= 40
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert set(collect_rows(docs_df, "score", "rest", "epoch", "`a.b`")) == {
        ("mine",) * 4
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_output_excludes_low_quality_duplicate_and_contaminated_documents(
    spark, medium_data
):
    result_pdf = to_pandas(corpus_pipeline.run(spark, medium_data))
    labels_pdf, benchmark_pdf = (
        pd.read_parquet(f"{medium_data}/{n}.parquet") for n in ("labels", "benchmark")
    )
    assert result_pdf.doc_id.nunique() == result_pdf.text.nunique() > 600
    assert result_pdf.merge(labels_pdf).quality.all()
    assert not any(
        item in text for item in benchmark_pdf.text for text in result_pdf.text
    )
    assert not result_pdf.duplicated(["shard", "slot"]).any()
    assert set(result_pdf.shard) == set(range(8))
