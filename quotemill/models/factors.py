"""Common factors of recent returns, extracted by PCA on ``profiles.build_return_profiles``."""

from pyspark.sql import DataFrame

from quotemill.functions.sql import double_literal
from quotemill.operators.profiles import compute_principal_components
from quotemill.sources.scratch import materialize

_FACTORS_TYPE = (
    "ARRAY<STRUCT<factor: INT, explained_share: DOUBLE, axis: ARRAY<DOUBLE>>>"
)
_LOADING = (
    "aggregate(zip_with(profile, axis, (x, y) -> x * y), 0D, (total, x) -> total + x)"
)


def compute_factor_loadings(profiles: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each stock's ``loading`` on the top factors, and each factor's ``explained_share``.

    Tasks aggregate their stocks into a days-by-days matrix. Only that matrix is collected to the
    driver and decomposed, and its size is independent of the number of stocks.
    """
    profiles = materialize(profiles)
    factor_structs = ", ".join(
        f"struct({factor_id}, {double_literal(variance_ratio)}, array({', '.join(map(double_literal, component))}))"
        for factor_id, (variance_ratio, component) in enumerate(
            compute_principal_components(profiles)[:num_factors], start=1
        )
    )
    return profiles.selectExpr(
        "*", f"inline(CAST(array({factor_structs}) AS {_FACTORS_TYPE}))"
    ).selectExpr("stock", "factor", f"{_LOADING} AS loading", "explained_share")
