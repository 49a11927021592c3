"""Tests that skew-aware operators match their standard equivalents and split hot keys."""

import math
import random

import pytest

from quotemill.operators.components import find_connected_components
from quotemill.operators.ordered import running_totals, with_sliding_window
from quotemill.operators.quantiles import compute_exact_percentile
from quotemill.operators.skew import detect_skew, mark_first, salted_join
from quotemill.sources.scratch import truncate_lineage
from tests.support import (
    assert_rows_equal,
    make_df,
    get_max_partition_share,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("tiny_groups")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a multi-partition DataFrame: one third hot-key rows, one third null-key duplicates."""
    rng = random.Random(2)
    rows = [
        {"k": "hot", "v": rng.choice([None, 1, *[rng.randrange(999)] * 8])}
        for _ in range(600)
    ]
    rows += [{"k": None, "v": 7}] * 600
    rows += [{"k": f"k{rng.randrange(60)}", "v": rng.randrange(9)} for _ in range(600)]
    rng.shuffle(rows)
    return truncate_lineage(make_df(spark, "k STRING, v LONG", rows).repartition(24))


def test_detects_hot_keys_including_null(skewed):
    is_hot_key = detect_skew(skewed, ["k"]).is_crowded
    assert set(collect_rows(skewed.filter(is_hot_key), "k")) == {("hot",), (None,)}
    assert skewed.filter(~is_hot_key).count() == 600
    assert detect_skew(skewed.filter(~is_hot_key), ["k"]) is None
    is_hot_composite_key = detect_skew(skewed, ["k", "v"]).is_crowded
    assert set(collect_rows(skewed.filter(is_hot_composite_key))) == {(None, 7)}


@pytest.mark.parametrize(("preceding", "following"), [(1, 0), (0, 1), (45, 3)])
def test_skew_aware_sliding_window_matches_standard_window(
    skewed, preceding, following
):
    def apply_window(skew):
        frame = f"ROWS BETWEEN {preceding} PRECEDING AND {following} FOLLOWING"
        return with_sliding_window(
            skewed,
            ["k"],
            ["v"],
            lambda window: {
                "seen": f"collect_list(coalesce(v, -1)) OVER ({window} {frame})"
            },
            crowding=skew,
            preceding=preceding,
            following=following,
            ranked=True,
        )

    result_df = apply_window(detect_skew(skewed, ["k"]))
    assert_rows_equal(result_df, apply_window(None))
    assert (
        get_max_partition_share(result_df)
        < 0.2
        < get_max_partition_share(apply_window(None).filter("size(seen) > 0"))
    )


def test_hot_key_rows_are_not_rescanned_after_counting(skewed):
    df = skewed.filter("k IS DISTINCT FROM 'hot'")
    skew = detect_skew(df, ["k"])
    ranked_df = with_sliding_window(
        df, ["k"], ["v"], lambda window: {}, crowding=skew, ranked=True
    )
    assert skew and get_physical_plan(ranked_df).count("Scan ExistingRDD") == 1


@pytest.mark.parametrize("reverse", [False, True])
def test_range_partitioned_running_totals_match_standard_window(skewed, reverse):
    df = skewed.distinct().selectExpr("*", "hash(k, v) DIV 1000 AS step")
    window = (
        f"PARTITION BY k ORDER BY v {'DESC NULLS FIRST' if reverse else 'NULLS LAST'}"
    )
    expected_df = df.selectExpr("*", f"sum(step) OVER ({window}) AS total").selectExpr(
        "*", f"min(total) OVER ({window}) AS lowest"
    )
    aggregations = {"total": ("sum", "step"), "lowest": ("min", "total")}
    result_df = running_totals(df, ["k"], ["v"], aggregations, reverse=reverse)
    assert_rows_equal(result_df, expected_df)
    assert get_max_partition_share(result_df.filter("lowest <= total")) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("v < 500").selectExpr("int(v) AS v").groupBy("v").count()
    assert_rows_equal(
        salted_join(skewed, lookup_df, ["v"], how), skewed.join(lookup_df, "v", how)
    )
    lookup_df = skewed.filter("k != 'k1'").groupBy("k").count()
    assert_rows_equal(
        salted_join(skewed, lookup_df, ["k"], how), skewed.join(lookup_df, "k", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined_df = salted_join(skewed, skewed.groupBy("k").count(), ["k"], "inner")
    assert get_max_partition_share(joined_df) < 0.3


def test_mark_first_flags_exactly_one_row_per_group(skewed):
    marked_df = mark_first(skewed, ["k"], "v DESC")
    assert_rows_equal(marked_df.drop("is_first"), skewed)
    assert_rows_equal(
        marked_df.filter("is_first").drop("is_first"), skewed.groupBy("k").max("v")
    )
    assert get_max_partition_share(marked_df) < 0.3


@pytest.mark.parametrize("percent", [1, 50, 95])
def test_exact_percentile_matches_sort_based_reference(spark, percent):
    rng = random.Random(percent)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(4000)],
        "tied": [float(rng.randrange(3)) for _ in range(1001)],
        "pair": [1.0, 2.0],
        "single": [5.0],
    }
    rows = [{"k": k, "v": v} for k, values in groups.items() for v in [*values, None]]
    result_df = compute_exact_percentile(
        make_df(spark, "k STRING, v DOUBLE", rows), ["k"], "v", percent, 100
    )
    ranks = {k: len(values) * percent / 100 for k, values in groups.items()}
    assert_rows_equal(
        result_df,
        [
            (
                k,
                sorted(values)[math.ceil(ranks[k]) - 1],
                sorted(values)[math.floor(ranks[k])],
            )
            for k, values in groups.items()
        ],
    )


def test_connected_components_handle_long_paths_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(24), 24)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((199, n) for n in range(100, 199)),
        (500, 500),
    ]
    components_df = find_connected_components(
        make_df(spark, "a INT, b INT", [{"a": a, "b": b} for a, b in edges])
    )
    assert_rows_equal(
        components_df,
        [(n, 0) for n in range(1, 24)] + [(n, 100) for n in range(101, 200)],
    )
