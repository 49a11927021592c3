import numpy as np
import pytest

from quotemill.llm import jobs
from quotemill.llm.mixing import TemperatureMix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_words,
    tokenize,
)
from tests.support import assert_rows_equal, collect_rows, to_pandas

MAX_DOCUMENT_LENGTH = 30


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["large"] * 900 + ["medium"] * 90 + [None] * 10
    rows = make_document_rows(
        generate_words(i, 1 + i % MAX_DOCUMENT_LENGTH) for i in range(len(sources))
    )
    return documents(
        spark, [row | {"source": s} for row, s in zip(rows, sources, strict=True)]
    )


def test_exponent_achieves_target_entropy(corpus):
    weights_pdf = to_pandas(
        TemperatureMix(target_entropy=1.2, max_epochs=100).weights(corpus)
    )
    unnormalized = weights_pdf.tokens**weights_pdf.exponent
    assert list(weights_pdf.weight) == pytest.approx(
        list(unnormalized / unnormalized.sum())
    )
    assert -(weights_pdf.weight * np.log2(weights_pdf.weight)).sum() == pytest.approx(
        1.2, abs=1e-6
    )


def test_max_epochs_caps_upsampling(corpus):
    weights_pdf = to_pandas(TemperatureMix(evenness=1, max_epochs=3).weights(corpus))
    assert (
        weights_pdf.weight * weights_pdf.tokens.sum() / weights_pdf.tokens
    ).max() == pytest.approx(3, abs=1e-5)
    assert (weights_pdf.quota <= 3 * weights_pdf.tokens).all()


def test_small_token_budget_allows_uniform_weights(corpus):
    weights_df = TemperatureMix(token_budget=300, evenness=1).weights(corpus)
    assert collect_rows(weights_df, "exponent", "quota") == [(0.0, 100)] * 3


def test_rejects_token_budget_exceeding_max_epochs(corpus):
    with pytest.raises(ValueError, match="epochs"):
        TemperatureMix(token_budget=10**9).weights(corpus)


def test_sampling_fills_each_quota_epoch_by_epoch(corpus):
    mix = TemperatureMix(max_epochs=3.5, block_tokens=200)
    weights_pdf = to_pandas(mix.weights(corpus)).fillna("none").set_index("source")
    sampled_pdf = to_pandas(mix.draw(corpus)).fillna({"source": "none"})
    assert not sampled_pdf.duplicated(["doc_id", "epoch"]).any()
    assert set(sampled_pdf.source) == set(weights_pdf.index)
    for source, group in sampled_pdf.sort_values("position").groupby("source"):
        tokens = weights_pdf.tokens[source]
        quota = weights_pdf.quota[source]
        assert quota - MAX_DOCUMENT_LENGTH < group.n_tokens.sum() <= quota
        assert (
            group.groupby("epoch").n_tokens.sum()[: quota // tokens] == tokens
        ).all()
        assert list(group.position * quota) == pytest.approx(
            group.n_tokens.cumsum() - group.n_tokens / 2
        )
    resampled_df = mix.draw(corpus.repartition(5)).select("doc_id", "epoch")
    assert_rows_equal(
        resampled_df, sampled_pdf[["doc_id", "epoch"]].itertuples(index=False)
    )


def test_proportional_mixing_samples_each_non_blank_row_once(spark):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS, generate_words(0, 200_000)]) * 2,
        {"doc_id": None, "text": "no id"},
    ]
    rows.append({"doc_id": 99, "text": " ", "source": "blank"})
    docs_df = documents(spark, rows, "name", "lot", "epoch", "document")
    sampled_df = (
        TemperatureMix(evenness=0)
        .draw(docs_df)
        .select("doc_id", "n_tokens", "epoch", "lot")
    )
    token_counts = ((row["doc_id"], len(tokenize(row["text"]))) for row in rows)
    assert_rows_equal(
        sampled_df,
        [(doc_id, count, 0, "mine") for doc_id, count in token_counts if count],
    )


def test_handles_empty_input(spark):
    assert TemperatureMix().draw(documents(spark, [])).collect() == []


def test_job_token_shares_match_source_weights(spark, large_data):
    by_source = to_pandas(jobs.mix_sources(spark, large_data).drop("text")).groupby(
        "source"
    )
    token_shares = by_source.n_tokens.sum() / by_source.n_tokens.sum().sum()
    assert list(token_shares) == pytest.approx(list(by_source.weight.first()), rel=0.1)
