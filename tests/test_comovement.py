"""Test correlated pairs, groups and factors against the full correlation matrix."""

import numpy as np
import pandas as pd
import pytest

from quotemill.models.factors import compute_factor_loadings
from quotemill.operators.comovement import (
    find_correlated_groups,
    find_correlated_pairs,
    count_required_hash_tables,
    assign_candidate_slices,
)
from quotemill.plans import defaults, learning, studies
from tests.support import (
    assert_rows_equal,
    compute_expected_daily_returns,
    make_df,
    collect_rows,
)


def normalize_rows(returns: pd.DataFrame) -> pd.DataFrame:
    centred = returns.sub(returns.mean(axis=1), axis=0).sort_index()
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def brute_force_correlated_pairs(profiles: pd.DataFrame) -> list[tuple]:
    corr = profiles.to_numpy() @ profiles.to_numpy().T
    stocks = profiles.index
    return [
        (stocks[i], stocks[j], corr[i, j])
        for i, j in np.argwhere(np.triu(corr, 1) >= 0.9)
    ]


def brute_force_groups(profiles: pd.DataFrame) -> list[tuple]:
    groups = {stock: {stock} for stock in profiles.index}
    for left, right, _ in brute_force_correlated_pairs(profiles):
        if right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [(stock, min(group), len(group)) for stock, group in groups.items()]


def make_profiles_df(spark, profiles: pd.DataFrame):
    rows = [
        {"stock": stock, "profile": list(vector)}
        for stock, *vector in profiles.itertuples()
    ]
    return make_df(spark, "stock STRING, profile ARRAY<DOUBLE>", rows)


@pytest.fixture(scope="module")
def given(large_data) -> pd.DataFrame:
    days = pd.read_parquet(f"{large_data}/trading_days.parquet").trade_date
    days = pd.to_datetime(sorted(days[days <= defaults.TABLE_DAY])[-61:])
    closes = compute_expected_daily_returns(large_data).pivot(
        index="stock", columns="date", values="close"
    )[days]
    returns = (closes.diff(axis=1) / closes.shift(axis=1) * 100).iloc[:, 1:]
    return normalize_rows(
        returns[(returns.abs() <= 30).all(axis=1) & (returns.nunique(axis=1) > 1)]
    )


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate synthetic return profiles with a known correlation structure.

    Includes independent profiles, exact duplicates, a cluster of near duplicates, and a chain of
    correlated profiles whose endpoints are not directly linked.
    """
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=60) + 0.3 * rng.normal(size=(120, 60))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * rng.normal(size=60) + np.sin(angles) * rng.normal(size=60)
    returns = np.vstack(
        [rng.normal(size=(200, 60)), cluster, chain, np.tile(chain[3], (30, 1))]
    )
    stocks = [f"{rng.choice(list('Aa株Ü'))}{i}" for i in rng.permutation(len(returns))]
    return normalize_rows(pd.DataFrame(returns, index=stocks))


def test_pairs_and_groups_match_brute_force_on_sample_data(spark, large_data, given):
    assert brute_force_correlated_pairs(given)
    assert_rows_equal(
        studies.correlated_pairs_approx(spark, large_data),
        brute_force_correlated_pairs(given),
    )
    assert_rows_equal(
        studies.comovement_groups(spark, large_data), brute_force_groups(given)
    )


@pytest.mark.parametrize("tile_side", [15, 2048])
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, tiny_groups, planted, tile_side
):
    groups_df = find_correlated_groups(
        make_profiles_df(spark, planted), tile_side=tile_side
    )
    assert_rows_equal(groups_df, brute_force_groups(planted))


def test_uncorrelated_clusters_are_not_compared(spark):
    rng = np.random.default_rng(0)
    returns = np.repeat(rng.normal(size=(4, 60)), 20, axis=0) + 1e-6 * rng.normal(
        size=(80, 60)
    )
    profiles = normalize_rows(pd.DataFrame(returns, index=map(str, range(80))))
    candidates_df = assign_candidate_slices(
        make_profiles_df(spark, profiles), 0.9, tile_side=10
    )
    assert_rows_equal(
        candidates_df.selectExpr("slice DIV 2 - partner DIV 2"),
        [(0,)] * 2 * len(profiles),
    )


def test_lsh_has_high_recall_without_duplicates_or_false_positives(spark, planted):
    actual = collect_rows(
        find_correlated_pairs(make_profiles_df(spark, planted), tile_side=25)
    )
    expected = {
        (left, right): correlation
        for left, right, correlation in brute_force_correlated_pairs(planted)
    }
    assert_rows_equal(
        actual, {(left, right, expected[left, right]) for left, right, _ in actual}
    )
    assert len(actual) >= 0.99 * len(expected)


def test_pair_detection_is_independent_of_other_stocks(spark, planted):
    subset = planted[:100]
    all_pairs, subset_pairs = (
        collect_rows(
            find_correlated_pairs(make_profiles_df(spark, profiles), miss_chance=0.5)
        )
        for profiles in (planted, subset)
    )
    assert 0 < len(subset_pairs) < len(brute_force_correlated_pairs(subset))
    assert_rows_equal(
        subset_pairs, [pair for pair in all_pairs if set(pair[:2]) <= set(subset.index)]
    )


def test_hash_table_count_grows_much_slower_than_bucket_count():
    assert count_required_hash_tables(
        0.9, 0.001, planes=20
    ) < 4 * count_required_hash_tables(0.9, 0.001, planes=13)


def test_factors_match_principal_components(spark, large_data, given):
    _, singular_values, components = np.linalg.svd(
        given.to_numpy(), full_matrices=False
    )
    expected = [
        (stock, i + 1, loading, singular_values[i] ** 2 / len(given))
        for i, component in enumerate(components[:3])
        for stock, loading in (
            given @ (component * np.sign(component[abs(component).argmax()]))
        ).items()
    ]
    assert_rows_equal(learning.return_factors(spark, large_data), expected)


def test_single_stock_yields_one_factor(spark, planted):
    loadings_df = compute_factor_loadings(make_profiles_df(spark, planted[:1]))
    assert_rows_equal(
        loadings_df.selectExpr("factor", "abs(loading)", "explained_share"), [(1, 1, 1)]
    )
