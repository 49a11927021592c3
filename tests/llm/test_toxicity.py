import random

import pandas as pd
import pyarrow as pa
import pytest

from quotemill.llm import jobs, toxicity
from quotemill.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_words,
    write_corpus,
)
from tests.support import collect_column, make_df, to_pandas

# Made-up words that stand in for real insults.
INSULTS = ["grobnik", "zwerf", "plonkhead", "quaggish"]


def sample_text(number: int) -> str:
    """Generate a synthetic text. Every fifth one contains three insults."""
    rng = random.Random(number)
    words = generate_words(number, rng.randrange(20, 200))
    for _ in range(0 if number % 5 else 3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, labels_by_id: dict):
    rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in labels_by_id.items()
    ]
    return make_df(spark, SCHEMAS["labels"], rows)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Fit on data with many near-duplicates of one toxic text that contains a rare benign word."""
    near_duplicates = [f"{sample_text(0)} harmless {number}" for number in range(100)]
    rows = make_document_rows(
        [*map(sample_text, range(300)), *near_duplicates, None, "unlabelled"]
    )
    labels_by_id = {n: int(n % 5 == 0 or n >= 300) for n in range(401)} | {
        401: None,
        None: 1,
    }
    labels_df = make_labels_df(spark, labels_by_id)
    return toxicity.fit(
        documents(spark, rows * 2, "label", "lot", "size"), labels_df.union(labels_df)
    )


def test_toxic_dictionary_contains_only_insults_despite_near_duplicates(model):
    assert set(model.dictionaries.toxic.decode().split()) == set(INSULTS)


def test_classifies_unseen_texts(spark, model):
    texts = [
        sample_text(n).upper() if n % 2 else sample_text(n) for n in range(1000, 1100)
    ]
    scores = collect_column(
        model.score(documents(spark, make_document_rows(texts), "score")),
        "score",
        "doc_id",
    )
    assert [score >= 0.5 for score in scores] == [n % 5 == 0 for n in range(100)]


def test_detects_insult_at_any_offset_and_at_end_of_long_text(model):
    texts = [f"{'b' * offset} plonkhead" for offset in range(300)]
    texts.append(" ".join([*generate_words(0, 200_000), "plonkhead"]))
    assert (
        model.dictionaries.marked_windows(pa.array(texts))[:, model.cutoff] > 0
    ).all()


def test_edge_cases_score_non_toxic_despite_adjacent_toxic_rows(spark, model):
    rows = make_document_rows(
        text for edge_case in EDGE_CASE_TEXTS for text in (edge_case, " ".join(INSULTS))
    )
    scores = collect_column(model.score(documents(spark, rows)), "score", "doc_id")
    assert all(0 <= score < 0.5 for score in scores[::2])
    assert all(0.5 <= score <= 1 for score in scores[1::2])
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("values", "side"), [({}, 0), ({0: 1, 1: 1}, 1), ({0: 0}, -1)])
def test_handles_empty_or_single_class_labels(spark, values, side):
    docs_df = documents(spark, make_document_rows(map(sample_text, range(3))))
    fitted_model = toxicity.fit(docs_df, make_labels_df(spark, values))
    scores = collect_column(fitted_model.score(docs_df), "score", "doc_id")
    assert [(score > 0.5) - (score < 0.5) for score in scores] == [side] * 3


def test_job_detects_held_out_toxic_documents(spark, large_data):
    scores_pdf = to_pandas(jobs.score_toxicity(spark, large_data))
    held_out_pdf = pd.read_parquet(f"{large_data}/labels.parquet").merge(
        scores_pdf[scores_pdf.held_out]
    )
    # Exclude low-quality texts labeled toxic, since some no longer contain any insults.
    positive_rates = (
        held_out_pdf.query("quality == 1 or toxic == 0")
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.01


def test_job_does_not_train_on_held_out_labels(spark, medium_data, tmp_path):
    scores_pdf = to_pandas(jobs.score_toxicity(spark, medium_data)).sort_values(
        "doc_id"
    )
    labeled_pdf = pd.read_parquet(f"{medium_data}/labels.parquet").merge(scores_pdf)
    flipped_labels = labeled_pdf.assign(
        toxic=(labeled_pdf.toxic + labeled_pdf.held_out) % 2
    ).to_dict("records")
    docs_pdf = pd.read_parquet(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text"]
    )
    data_dir = write_corpus(
        tmp_path, documents=docs_pdf.to_dict("records"), labels=flipped_labels
    )
    rerun_scores = collect_column(
        jobs.score_toxicity(spark, data_dir), "score", "doc_id"
    )
    assert rerun_scores == pytest.approx(list(scores_pdf.score))
