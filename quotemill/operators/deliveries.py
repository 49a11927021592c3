"""Operators for bars delivered by feeds, which may be duplicated, late or corrected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.keys import HAS_BAR_KEY
from quotemill.functions.sql import aliased_columns
from quotemill.operators.skew import keep_first, salted_join
from quotemill.sources.inputs import BAR_KEY, BAR_VALUES

# 2^14 registers put the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def current_bars(deliveries: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return the latest fetched delivery per key, excluding rows with a null stock or date."""
    return keep_first(
        deliveries.filter(HAS_BAR_KEY), keys, "fetched_at DESC, delivery_id DESC"
    )


def find_missing_keys(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a null stock or date, adding a ``reason`` column."""
    return deliveries.filter(f"NOT {HAS_BAR_KEY}").selectExpr(
        "*", "if(stock IS NULL, 'MISSING_STOCK', 'MISSING_DATE') AS reason"
    )


def get_affected_stocks(deliveries: DataFrame) -> DataFrame:
    """Return the distinct stocks among deliveries with a complete bar key."""
    return deliveries.filter(HAS_BAR_KEY).select("stock").distinct()


def get_unmatched_bars(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return bars with no matching delivery, including those with a null stock or date."""
    delivered_keys = deliveries.filter(HAS_BAR_KEY).select(*BAR_KEY).distinct()
    return salted_join(bars, delivered_keys, BAR_KEY, "left_anti")


def upsert(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest deliveries into ``bars`` and add each row's ``outcome``.

    A delivered bar either replaces all rows with the same stock and date (``REPLACED``) or is new
    (``INSERTED``). All other rows are ``KEPT``.
    """
    existing_keys = bars.select(*BAR_KEY).distinct().selectExpr("*", "true AS stored")
    unmatched_bars = get_unmatched_bars(bars, deliveries)
    updates = current_bars(deliveries).join(existing_keys, list(BAR_KEY), "left")
    return unmatched_bars.selectExpr(*bars.columns, "'KEPT' AS outcome").unionByName(
        updates.selectExpr(
            *bars.columns, "if(stored, 'REPLACED', 'INSERTED') AS outcome"
        )
    )


def diff_consecutive_loads(deliveries: DataFrame) -> DataFrame:
    """Count bars added, dropped, changed and unchanged since the previous load, per feed and run.

    To avoid a self-join, ``lag`` finds the last run that contained each bar. The bars last seen in
    the feed's previous run are exactly those present in both loads.
    """
    values_struct = f"struct({', '.join(BAR_VALUES)})"
    bar_window = "PARTITION BY feed_id, stock, date ORDER BY run_id"
    feed_window = "PARTITION BY feed_id ORDER BY run_id"
    return (
        current_bars(deliveries, ["feed_id", "run_id", *BAR_KEY])
        .selectExpr(
            "feed_id",
            "run_id",
            f"lag(run_id) OVER ({bar_window}) AS seen_in",
            f"{values_struct} = lag({values_struct}) OVER ({bar_window}) AS same",
        )
        .groupBy("feed_id", "run_id", "seen_in")
        .agg(*aliased_columns(bars="count(*)", same="count_if(same)"))
        .groupBy("feed_id", "run_id")
        .agg(
            *aliased_columns(
                size="sum(bars)", newest="max(struct(seen_in, bars, same))"
            )
        )
        .selectExpr(
            "*",
            f"lag(run_id) OVER ({feed_window}) AS previous_run_id",
            f"lag(size, 1, 0) OVER ({feed_window}) AS previous_size",
        )
        .selectExpr(
            "*",
            "if(newest.seen_in = previous_run_id, newest.bars, 0) AS shared",
            "if(newest.seen_in = previous_run_id, newest.same, 0) AS unchanged",
        )
        .selectExpr(
            "feed_id",
            "run_id",
            "previous_run_id",
            "size - shared AS added",
            "previous_size - shared AS dropped",
            "shared - unchanged AS changed",
            "unchanged",
        )
    )


def find_conflicting_closes(deliveries: DataFrame) -> DataFrame:
    """Return bars with conflicting closes and their most reported close (the latest on a tie)."""
    reports = deliveries.filter(f"{HAS_BAR_KEY} AND close IS NOT NULL")
    conflicts = (
        reports.select(*BAR_KEY, "close", "fetched_at", "delivery_id")
        .distinct()
        .groupBy(*BAR_KEY, "close")
        .agg(
            *aliased_columns(
                votes="count(*)", last_report="max(struct(fetched_at, delivery_id))"
            )
        )
        .groupBy(*BAR_KEY)
        .agg(
            *aliased_columns(
                reports="sum(votes)",
                distinct_closes="count(*)",
                min_close="min(close)",
                max_close="max(close)",
                consensus="max(struct(votes, last_report, close))",
            )
        )
        .filter("distinct_closes > 1")
    )
    feed_counts = reports.groupBy(*BAR_KEY).agg(
        *aliased_columns(feeds="count(DISTINCT feed_id)")
    )
    return conflicts.join(feed_counts, list(BAR_KEY)).selectExpr(
        *BAR_KEY,
        "reports",
        "feeds",
        "distinct_closes",
        "min_close",
        "max_close",
        "consensus.close AS consensus_close",
        "consensus.votes AS consensus_reports",
    )


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stocks, bars and cumulative bars for each run.

    Only fixed-size HyperLogLog sketches are shuffled; the running union reads one row per run.
    """
    cumulative_sketch = (
        "hll_union_agg(bars) OVER (ORDER BY run_id ROWS UNBOUNDED PRECEDING)"
    )
    return (
        deliveries.filter(HAS_BAR_KEY)
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                stocks=f"hll_sketch_agg(xxhash64(stock), {_SKETCH_BITS})",
                bars=f"hll_sketch_agg(xxhash64(stock, date), {_SKETCH_BITS})",
            )
        )
        .selectExpr(
            "run_id",
            "row_count",
            "hll_sketch_estimate(stocks) AS stocks",
            "hll_sketch_estimate(bars) AS bars",
            f"hll_sketch_estimate({cumulative_sketch}) AS bars_so_far",
        )
    )
