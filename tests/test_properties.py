"""Property-based tests over arbitrary bars, and fault tolerance under task retries."""

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from quotemill.models import drift
from quotemill.operators import analysis, history, snapshots
from quotemill.sources.landing import land_documents, read_landed_documents
from quotemill.sources.scratch import truncate_lineage
from quotemill.operators.staging import stage_bars
from tests.support import assert_rows_equal, day, make_df, collect_rows

# Each example runs several Spark jobs, so use a few examples with many rows each.
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

bars_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "stock": st.sampled_from([*"ABCDEFGH", "", None]),
            "date": st.sampled_from([*map(day, range(300)), None]),
            "close": st.sampled_from([0.0, None])
            | st.floats(-1e6, 1e6).map(lambda x: round(x, 4)),
        }
    ),
    min_size=80,
    max_size=120,
)


@few_large_examples
@given(bars_strategy)
def test_stocks_are_processed_independently(spark, bars):
    all_stocks_df = make_df(spark, "market_data", bars)
    single_stock_df = make_df(
        spark, "market_data", [bar for bar in reversed(bars) if bar["stock"] == "A"]
    )
    for operator in (stage_bars, analysis.analyse_unstaged, drift.fit):
        assert_rows_equal(
            operator(all_stocks_df).filter("stock = 'A'"), operator(single_stock_df)
        )


@few_large_examples
@given(bars_strategy)
def test_prediction_intervals_contain_forecast_and_never_narrow(spark, bars):
    forecasts_df = drift.predict(drift.fit(make_df(spark, "market_data", bars)))
    max_width_by_stock = Counter()
    for stock, _, forecast, lower, upper in sorted(collect_rows(forecasts_df)):
        assert lower <= forecast <= upper
        assert upper - lower >= max_width_by_stock[stock]
        max_width_by_stock[stock] = upper - lower


@few_large_examples
@given(bars_strategy, bars_strategy)
def test_snapshot_merge_preserves_history_and_is_idempotent(
    spark, initial_bars, new_bars
):
    def build_source(bars, run_at):
        snapshot_df = snapshots.build_snapshot_rows(
            make_df(spark, "market_data", bars), run_at
        )
        return truncate_lineage(snapshot_df.filter("fault IS NULL").drop("fault"))

    history_df = snapshots.as_open_versions(build_source(initial_bars, day(400)))
    source_df = build_source(initial_bars[::2] + new_bars, day(401))
    merged_df = truncate_lineage(snapshots.merge_by_timestamp(history_df, source_df))
    assert_rows_equal(history.find_invalid_ids(merged_df), [])
    assert_rows_equal(
        history.get_versions_as_of(merged_df, day(400)),
        history.get_versions_as_of(history_df, day(400)),
    )
    assert_rows_equal(snapshots.merge_by_timestamp(merged_df, source_df), merged_df)


def test_task_retries_do_not_duplicate_output(spark, warehouse, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    documents_df = spark.range(40, numPartitions=3).selectExpr(
        "id AS document_id", "'A' AS stock", "string(id) AS body"
    )
    flaky_df = documents_df.mapInArrow(fail_first_attempt, documents_df.schema)
    assert_rows_equal(warehouse.replace("t", flaky_df), documents_df)
    assert land_documents(flaky_df, str(tmp_path / "landing")) == 40
    assert_rows_equal(
        read_landed_documents(spark, str(tmp_path / "landing")), documents_df
    )
