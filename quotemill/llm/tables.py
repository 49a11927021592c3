"""Corpus table schemas and DataFrame helpers shared by all operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return a predicate for documents in ``fold``. The split is deterministic by ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def resolve_document_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    The files are not needed once the table is written, and some are as large as the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def wrap_row() -> Column:
    """Wrap all input columns in a ``document`` struct to avoid column name collisions."""
    return F.struct("*").alias("document")


def unwrap_rows(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any of the same name."""
    input_cols = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("document")[name].alias(name) for name in input_cols), *result_cols
    )


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return ``use(value)`` without Spark recomputing ``value`` at each reference in a lambda."""
    return F.transform(F.array(value), use)[0]
