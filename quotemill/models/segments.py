"""Stock segmentation using k-means clustering on standardised return features."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from quotemill.functions.prices import is_large_move
from quotemill.functions.sql import aliased_exprs, double_literal, aliased_columns
from quotemill.operators.series import with_returns
from quotemill.sources.scratch import truncate_lineage, materialize

FEATURES = {
    "mean_return": "avg(daily_return)",
    "volatility": "stddev_samp(daily_return)",
    "up_share": "count_if(daily_return > 0) / count(*)",
}


def compute_stock_features(closes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute ``FEATURES`` for stocks with at least ``min_returns``, excluding large moves."""
    return (
        with_returns(closes)
        .filter(f"NOT {is_large_move('daily_return')}")
        .groupBy("stock")
        .agg(*aliased_columns(return_count="count(*)", **FEATURES))
        .filter(f"return_count >= {min_returns}")
        .drop("return_count")
    )


def assign_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each stock's ``segment``, numbered from 0 in order of increasing volatility.

    Duplicate feature vectors are clustered as one weighted point to avoid empty segments.
    """
    features = materialize(features)
    scaling_params = features.selectExpr(
        *(
            f"array(avg({name}), if(min({name}) < max({name}), 1 / stddev_pop({name}), 0))"
            for name in FEATURES
        )
    ).first()
    if not any(factor for _, factor in scaling_params):
        return features.selectExpr("*", "0 AS segment")
    standardised = {
        f"z_{name}": f"({name} - {double_literal(mean)}) * {double_literal(factor)}"
        for name, (mean, factor) in zip(FEATURES, scaling_params, strict=True)
    }
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    points = assembler.transform(features.selectExpr("*", *aliased_exprs(standardised)))
    weighted_points = truncate_lineage(points.groupBy("features").count())
    # KMeans needs k distinct initial centres, and each initialisation step finds at least one more.
    k = weighted_points.limit(num_segments).count()
    k_means = KMeans(
        k=k, initSteps=k, seed=seed, weightCol="count", maxIter=100, tol=0.01
    )
    model = k_means.fit(weighted_points)
    volatilities = np.array(model.clusterCenters())[
        :, list(FEATURES).index("volatility")
    ]
    segment_ids = ", ".join(map(str, volatilities.argsort().argsort()))
    predictions = model.transform(points)
    return predictions.selectExpr(
        *features.columns, f"array({segment_ids})[prediction] AS segment"
    )
