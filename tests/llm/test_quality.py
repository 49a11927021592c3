import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.llm import jobs, quality
from quotemill.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_words,
    write_corpus,
)
from tests.support import collect_column, make_df, to_pandas


def sample_text(number: int) -> str:
    """Generate a synthetic text. Every fourth one uses one of three low-quality patterns."""
    words = generate_words(number, random.Random(number).randrange(30, 300))
    low_quality_variants = {
        0: [f"{word}$$$" for word in words],
        4: words[:3] * 40,
        8: map(str.upper, words),
    }
    return " ".join(low_quality_variants.get(number % 12, words))


def make_labels_df(spark, labels_by_id: dict):
    rows = [
        {"doc_id": doc_id, "quality": label} for doc_id, label in labels_by_id.items()
    ]
    return make_df(spark, SCHEMAS["labels"], rows)


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    rows = make_document_rows([*map(sample_text, range(240)), None, "unlabelled"])
    labels_by_id = {n: int(n % 4 > 0) for n in range(240)} | {
        240: 1,
        241: None,
        None: 0,
    }
    labels_df = make_labels_df(spark, labels_by_id)
    docs_df = documents(spark, rows, "label", "fold", "statistics").repartition(5)
    return quality.fit(docs_df, labels_df.union(labels_df))


def test_distributed_fit_matches_closed_form_ridge_solution(model):
    features = model.features(
        quality.extract_text_features(pa.array(map(sample_text, range(240))))
    )
    regularized_gram = features.T @ features + quality.RIDGE_PENALTY * np.eye(
        features.shape[1]
    )
    expected = np.linalg.solve(regularized_gram, features.T @ (np.arange(240) % 4 > 0))
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_filters_unseen_low_quality_documents_and_preserves_columns(spark, model):
    docs_df = documents(
        spark, make_document_rows(map(sample_text, range(1200, 1300))), "score"
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_column(filtered_df, "doc_id", "doc_id") == [
        n for n in range(100) if n % 4
    ]


def test_edge_cases_get_valid_probabilities_and_blank_texts_score_zero(spark, model):
    rows = make_document_rows([*EDGE_CASE_TEXTS, generate_words(0, 300_000)])
    scores = collect_column(
        model.score(documents(spark, rows * 2, "score")), "score", "doc_id"
    )
    assert scores[:6] == [0] * 6 and scores[::2] == scores[1::2]
    assert all(0 <= score <= 1 for score in scores)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("values", "score"), [({}, 0.5), ({0: 1, 1: 1}, 1), ({0: 0}, 0)]
)
def test_handles_empty_or_single_class_labels(spark, values, score):
    docs_df = documents(spark, make_document_rows(map(sample_text, range(3))))
    fitted_model = quality.fit(docs_df, make_labels_df(spark, values))
    assert collect_column(fitted_model.score(docs_df), "score", "doc_id") == [score] * 3


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 25)
    sums = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    means = {
        (a, b): sums[a:b].sum() / counts[a:b].sum() for b in range(26) for a in range(b)
    }
    expected = [
        max(min(means[a, b] for b in range(i + 1, 26)) for a in range(i + 1))
        for i in range(25)
    ]
    assert quality.fit_isotonic(sums, counts) == pytest.approx(expected)


def test_text_features_are_independent_of_adjacent_rows():
    texts = pa.array([*EDGE_CASE_TEXTS, "a b", "c a b c", "a b c", sample_text(4)])
    per_row_features = [
        quality.extract_text_features(texts[row : row + 1]) for row in range(len(texts))
    ]
    assert (quality.extract_text_features(texts) == np.vstack(per_row_features)).all()


def test_job_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    scores_pdf = to_pandas(jobs.score_quality(spark, medium_data)).sort_values("doc_id")
    labeled_pdf = pd.read_parquet(f"{medium_data}/labels.parquet").merge(scores_pdf)
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.97
    flipped_labels = labeled_pdf.assign(
        quality=(labeled_pdf.quality + labeled_pdf.held_out) % 2
    ).to_dict("records")
    docs_pdf = pd.read_parquet(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text"]
    )
    data_dir = write_corpus(
        tmp_path, documents=docs_pdf.to_dict("records"), labels=flipped_labels
    )
    rerun_scores = collect_column(
        jobs.score_quality(spark, data_dir), "score", "doc_id"
    )
    assert rerun_scores == pytest.approx(list(scores_pdf.score), abs=1e-6)
