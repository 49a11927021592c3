"""Per-stock AR(2) model: regress each daily return on the previous two."""

from pyspark.sql import DataFrame

from quotemill.functions.prices import BY_DATE, is_large_move
from quotemill.functions.sql import aliased_columns
from quotemill.operators.series import with_returns

# Predictors with a squared correlation above this threshold are treated as collinear.
_MAX_COLLINEARITY = 0.999999


def fit_ar2(closes: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit least-squares AR(2) weights per stock and forecast its ``next_close``.

    Examples are excluded if the return or either lag is a large move. The normal equations are
    solved in closed form from a single aggregation of means and covariances, where ``y`` is the
    return, ``a`` is lag 1 and ``b`` is lag 2.
    """
    is_usable = " AND ".join(f"NOT {is_large_move(x)}" for x in "yab")
    filter_clause = "FILTER (WHERE usable)"
    means = {f"mean_{x}": f"avg({x}) {filter_clause}" for x in "yab"}
    covariances = {
        x + z: f"covar_pop({x}, {z}) {filter_clause}"
        for x, z in ("aa", "bb", "ab", "ya", "yb", "yy")
    }
    next_return = "intercept + weight_1 * last_y + weight_2 * last_a"
    return (
        with_returns(closes)
        .selectExpr(
            "stock",
            "date",
            "close",
            "daily_return AS y",
            f"lag(daily_return, 1) OVER ({BY_DATE}) AS a",
            f"lag(daily_return, 2) OVER ({BY_DATE}) AS b",
        )
        .selectExpr("*", f"{is_usable} AS usable")
        .groupBy("stock")
        .agg(
            *aliased_columns(
                examples="count_if(usable)",
                varies=" AND ".join(
                    f"min({x}) {filter_clause} < max({x}) {filter_clause}" for x in "ab"
                ),
                last_close="max_by(close, date)",
                last_y="max_by(y, date)",
                last_a="max_by(a, date)",
                **means,
                **covariances,
            )
        )
        .filter(f"examples >= {min_examples} AND varies")
        .filter(f"ab * ab <= {_MAX_COLLINEARITY} * aa * bb")
        .selectExpr(
            "*",
            "try_divide(ya * bb - yb * ab, aa * bb - ab * ab) AS weight_1",
            "try_divide(yb * aa - ya * ab, aa * bb - ab * ab) AS weight_2",
        )
        .selectExpr("*", "mean_y - weight_1 * mean_a - weight_2 * mean_b AS intercept")
        .selectExpr(
            "stock",
            "examples",
            "intercept",
            "weight_1",
            "weight_2",
            "sqrt(greatest(yy - weight_1 * ya - weight_2 * yb, 0)) AS rmse",
            f"last_close * (1 + ({next_return}) / 100) AS next_close",
        )
    )
