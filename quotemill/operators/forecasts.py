"""Combine forecasts with actuals for charting, and evaluate previously issued forecasts."""

from pyspark.sql import DataFrame

from quotemill.functions.keys import SERIES_STOCK
from quotemill.functions.prices import is_large_move, percent_change
from quotemill.functions.sql import all_not_null, aliased_columns, union_by_name
from quotemill.operators.ordered import running_totals
from quotemill.operators.quantiles import compute_exact_percentile
from quotemill.operators.skew import keep_first, salted_join
from quotemill.sources.inputs import BAR_KEY
from quotemill.sources.scratch import materialize

FORECAST_VALUES = ("forecast", "lower_bound", "upper_bound")


def add_stock_from_series(forecasts: DataFrame) -> DataFrame:
    """Add a ``stock`` column parsed from each forecast's quoted series name."""
    return forecasts.selectExpr(f"{SERIES_STOCK} AS stock", "*")


def to_actual_rows(bars: DataFrame) -> DataFrame:
    """Convert bars to the chart schema, with the close as ``actual`` and null forecast columns."""
    null_columns = (f"CAST(NULL AS DOUBLE) AS {column}" for column in FORECAST_VALUES)
    return bars.selectExpr("stock", "date", "close AS actual", *null_columns)


def union_with_actuals(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the chart table as the union of all bars and forecasts keyed by ``stock`` and ``ts``."""
    forecast_rows = forecasts.selectExpr(
        "stock", "ts AS date", "CAST(NULL AS DOUBLE) AS actual", *FORECAST_VALUES
    )
    return to_actual_rows(bars).unionByName(forecast_rows)


def get_latest_issues(forecasts: DataFrame) -> DataFrame:
    """Return all rows of each stock's latest issue. Null series are treated as one stock."""
    # Parsed stock names contain no double quotes, so one is a safe null sentinel in the join key.
    keyed = add_stock_from_series(forecasts).selectExpr(
        "*", """coalesce(stock, '"') AS key"""
    )
    latest = keyed.groupBy("key").agg(*aliased_columns(issued_at="max(issued_at)"))
    return salted_join(keyed, latest, ["key", "issued_at"], "left_semi").drop("key")


def compute_accuracy(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute forecast MAPE, bias and interval coverage per issue and lead time."""
    valid_forecasts = forecasts.filter(all_not_null(["series", "ts", "forecast"]))
    in_interval = "CAST(actual BETWEEN lower_bound AND upper_bound AS DOUBLE)"
    has_actual_and_bounds = all_not_null(["actual", "lower_bound", "upper_bound"])
    return (
        _join_actuals(valid_forecasts, closes, "left")
        .groupBy("issued_at", "lead_days")
        .agg(
            *aliased_columns(
                forecasts="count(*)",
                matched="count(actual)",
                mape="avg(100 * abs(forecast - actual) / actual)",
                bias="avg(100 * (forecast - actual) / actual)",
                coverage=f"avg({in_interval}) FILTER (WHERE {has_actual_and_bounds})",
            )
        )
    )


def compute_interval_calibration(
    forecasts: DataFrame, closes: DataFrame, percent: int = 95
) -> DataFrame:
    """Compute the interval width multiplier needed for ``percent`` coverage, per lead time."""
    valid_forecasts = forecasts.filter(
        f"{all_not_null(forecasts.columns)} AND upper_bound > lower_bound"
    )
    scores = materialize(
        _join_actuals(valid_forecasts, closes, "inner").selectExpr(
            "lead_days",
            "abs(actual - forecast) / ((upper_bound - lower_bound) / 2) AS score",
        )
    )
    return (
        scores.groupBy("lead_days")
        .agg(
            *aliased_columns(
                scored="count(*)", share_within="count_if(score <= 1) / count(*)"
            )
        )
        .join(
            compute_exact_percentile(scores, ["lead_days"], "score", percent),
            "lead_days",
        )
        .selectExpr("lead_days", "scored", "share_within", "lower AS width_factor")
    )


def get_closes_as_of_issue(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest close known in ``history`` at issue time, per stock and issue.

    Each stock's issues are indexed chronologically, so a version is visible to one index range. As
    in a segment tree, that range is split into a few aligned power-of-two blocks, and each issue is
    joined only to the blocks that contain it. This avoids a range join of issues and versions.
    """
    issues = (
        add_stock_from_series(forecasts)
        .filter("stock IS NOT NULL")
        .selectExpr("stock", "issued_at AS moment")
    )
    period_bounds = (
        history.filter(all_not_null(["stock", "date", "close"]))
        .groupBy(
            "stock",
            *aliased_columns(
                period="struct(greatest(date, valid_from) AS start, valid_to)"
            ),
        )
        .agg(*aliased_columns(version="max(struct(date, valid_from, close))"))
        .filter("period.valid_to IS NULL OR period.valid_to > period.start")
        .selectExpr("*", "explode(array(period.start, period.valid_to)) AS moment")
    )
    order_by = "moment NULLS LAST, period IS NULL"
    running_window = f"PARTITION BY stock ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    events = materialize(
        union_by_name([period_bounds, issues.distinct()]).selectExpr(
            "*",
            f"count_if(period IS NULL) OVER ({running_window}) AS issued",
            "count_if(period IS NULL) OVER (PARTITION BY stock) AS issues",
        )
    )
    levels_expr = "explode(sequence(0, length(bin(issues)) - 1)) AS level"
    boundary_blocks = (
        "array(if(first % 2 = 1, first, NULL), if(beyond % 2 = 1, beyond - 1, NULL))"
    )
    blocks = (
        events.filter("period IS NOT NULL")
        .groupBy("stock", "period", "version", "issues")
        .agg(*aliased_columns(low="min(issued)", high="max(issued)"))
        .selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS first",
            "shiftright(high, level) AS beyond",
        )
        .filter("first < beyond")
        .selectExpr("*", f"explode(array_compact({boundary_blocks})) AS block")
        .groupBy("stock", "level", "block")
        .agg(*aliased_columns(version="max(version)"))
    )
    return (
        events.filter("period IS NULL")
        .selectExpr("stock", "moment AS issued_at", "issued", levels_expr)
        .selectExpr("*", "shiftright(issued - 1, level) AS block")
        .join(blocks, ["stock", "level", "block"], "left")
        .groupBy("stock", "issued_at")
        .agg(*aliased_columns(version="max(version)"))
        .selectExpr(
            "stock",
            "issued_at",
            "version.date AS known_date",
            "version.close AS known_close",
            "version.valid_from AS known_since",
        )
    )


def compute_forecast_returns(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute ``expected`` and ``realised`` returns at the longest horizon, per stock and issue.

    Both start from the last close as of the issue. The realised return ends at the last later close
    as of the target date. Forecasts missing either close, or with a large move, are excluded.
    """
    lookup_times = (
        add_stock_from_series(
            forecasts.filter(all_not_null(["series", "ts", "forecast"]))
        )
        .groupBy("stock", "issued_at")
        .agg(*aliased_columns(call="max(struct(ts, forecast))"))
        .selectExpr("*", "posexplode(array(issued_at, call.ts)) AS (side, date)")
    )
    # Union the lookup times with the closes and forward-fill to avoid a range join.
    as_of_window = (
        "PARTITION BY stock ORDER BY date, side NULLS FIRST ROWS UNBOUNDED PRECEDING"
    )
    return (
        union_by_name(
            [
                lookup_times,
                closes.selectExpr("stock", "date", "struct(date, close) AS bar"),
            ]
        )
        .selectExpr("*", f"last(bar, true) OVER ({as_of_window}) AS known")
        .filter("side IS NOT NULL")
        .groupBy("stock", "issued_at")
        .agg(
            *aliased_columns(
                forecast="max(call.forecast)",
                entry="max(known.close) FILTER (WHERE side = 0)",
                exit="max(known.close) FILTER (WHERE side = 1 AND known.date > issued_at)",
            )
        )
        .selectExpr(
            "stock",
            "issued_at",
            f"{percent_change('entry', 'forecast')} AS expected",
            f"{percent_change('entry', 'exit')} AS realised",
        )
        .filter(f"NOT {is_large_move('expected')} AND NOT {is_large_move('realised')}")
    )


def compute_returns_by_quintile(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Aggregate ``compute_forecast_returns`` by issue and expected return quintile.

    An issue covers every stock, so ranking is range-partitioned rather than run in a single task.
    """
    returns = materialize(compute_forecast_returns(forecasts, closes))
    ranked = running_totals(
        returns, ["issued_at"], ["expected", "stock"], {"place": ("sum", "1")}
    )
    return (
        ranked.join(materialize(returns.groupBy("issued_at").count()), "issued_at")
        .groupBy(
            "issued_at",
            *aliased_columns(quintile="CAST(5 * (place - 1) DIV count + 1 AS INT)"),
        )
        .agg(
            *aliased_columns(
                stocks="count(*)",
                mean_expected="avg(expected)",
                mean_realised="avg(realised)",
                risers="count_if(realised > 0)",
            )
        )
    )


def get_latest_valid_intervals(forecasts: DataFrame) -> DataFrame:
    """Return the latest interval per stock and date, ignoring rows with nulls or inverted bounds."""
    valid_forecasts = forecasts.filter(
        f"{all_not_null(forecasts.columns)} AND lower_bound <= upper_bound"
    )
    order_by = "issued_at DESC, forecast DESC, upper_bound DESC, lower_bound DESC"
    return keep_first(
        add_stock_from_series(valid_forecasts), ["stock", "ts"], order_by
    ).selectExpr("stock", "ts AS date", "issued_at", "lower_bound", "upper_bound")


def find_interval_breaches(deliveries: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each delivery whose close is outside its forecast interval, with the ``side``."""
    closes = deliveries.select("delivery_id", *BAR_KEY, "close")
    return (
        salted_join(closes, intervals, BAR_KEY, "inner")
        .filter("close NOT BETWEEN lower_bound AND upper_bound")
        .selectExpr(
            *closes.columns,
            "issued_at",
            "lower_bound",
            "upper_bound",
            "if(close < lower_bound, 'BELOW', 'ABOVE') AS side",
        )
        .distinct()
    )


def _join_actuals(forecasts: DataFrame, closes: DataFrame, how: str) -> DataFrame:
    """Join forecasts to their ``actual`` close, deduplicate, and add ``lead_days``."""
    actuals = closes.selectExpr("stock", "date AS ts", "close AS actual")
    return (
        salted_join(add_stock_from_series(forecasts), actuals, ["stock", "ts"], how)
        .distinct()
        .selectExpr(
            "*", "datediff(CAST(ts AS DATE), CAST(issued_at AS DATE)) AS lead_days"
        )
    )
