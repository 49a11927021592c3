"""Linear models fitted with Spark ML and stored as a table of ``feature`` and ``weight``."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from quotemill.functions.sql import double_literal

INTERCEPT = "intercept"


def fit_weights(
    estimator: Predictor, examples: DataFrame, default_weights: Mapping[str, float]
) -> DataFrame:
    """Fit ``estimator`` to the ``label`` column using the features named in ``default_weights``.

    Fall back to ``default_weights`` and a zero intercept if ``examples`` is empty.
    """
    weights = [0.0, *default_weights.values()]
    if not examples.isEmpty():
        assembler = VectorAssembler(
            inputCols=list(default_weights), outputCol="features"
        )
        fitted = estimator.fit(
            assembler.transform(examples).select("features", "label")
        )
        weights = [fitted.intercept, *fitted.coefficients.toArray()]
    model = pa.table({"feature": [INTERCEPT, *default_weights], "weight": weights})
    return examples.sparkSession.createDataFrame(model).coalesce(1)


def weighted_sum(model: DataFrame) -> str:
    """Return the model's linear predictor as a SQL expression over the feature columns."""
    terms = (
        f"{double_literal(weight)} * {1 if feature == INTERCEPT else feature}"
        for feature, weight in sorted(model.select("feature", "weight").collect())
    )
    return f"({' + '.join(terms)})"
