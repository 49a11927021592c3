"""Detect and mitigate data skew.

A symbol can appear in many feeds, so a stock's raw row count is unbounded. A key is *skewed* if it
has more rows than both an average shuffle partition and ``spark.quotemill.maxGroupRows``. Skewed
keys are split across tasks. Skew detection affects only the query plan, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_GROUP_ROWS_SETTING = "spark.quotemill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

# Expected sample count for a key at the threshold, enough to estimate its size to about 10%.
_SAMPLE_HITS = 100
_MAX_SALTS = 4096


@dataclass(frozen=True)
class KeySkew:
    """A predicate matching rows with skewed keys, and the table's estimated row count."""

    is_crowded: Column
    table_rows: int


_SKEW_CACHE: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_skew(df: DataFrame, keys: Sequence[str]) -> KeySkew | None:
    """Detect skewed values of ``keys``, including nulls. Return None if there are none.

    This scans the key columns, so ``df`` should be cheap to read. The result is cached for the
    DataFrame's lifetime. By definition, skewed values can't outnumber the shuffle partitions.
    """
    spark, (lock, cache) = df.sparkSession, _SKEW_CACHE.setdefault(df, (Lock(), {}))
    cache_key = (tuple(keys), get_max_group_rows(spark), get_shuffle_partitions(spark))
    with lock:
        if cache_key not in cache:
            cache[cache_key] = _sample_skewed_keys(df, *cache_key)
    return cache[cache_key]


def mark_skewed_keys(
    df: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Flag skewed keys in ``is_crowded``, which is a literal false if there is no skew.

    Skew is detected on ``among`` if provided, otherwise on ``df``.
    """
    skew = detect_skew(df if among is None else among, keys)
    return df.withColumn("is_crowded", skew.is_crowded if skew else F.lit(False))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting any skewed join keys in ``df``.

    Adaptive query execution can't split a skewed partition if the other side comes directly from
    an aggregation, as lookups usually do. Only lookup rows with skewed keys are replicated.
    """
    skew = detect_skew(df, keys)
    if skew is None:
        return df.join(lookup, list(keys), how)
    max_salt = F.when(skew.is_crowded, _get_salt_count(df) - 1).otherwise(0)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return _with_salt(df, skew).join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's first row. Spark limits groups before the shuffle, so skew is harmless."""
    return _with_is_first(df, keys, order_by).filter("is_first").drop("is_first")


def mark_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add ``is_first``, which is true for exactly one row per group.

    Skewed groups are ranked in two stages: within each salt bucket, then across their first rows.
    """
    skew = detect_skew(df, keys)
    if skew is None:
        return _with_is_first(df, keys, order_by)
    locally_ranked = _with_is_first(
        _with_salt(df, skew), [*keys, "_salt"], order_by
    ).drop("_salt")
    is_candidate = skew.is_crowded & F.col("is_first")
    globally_ranked = _with_is_first(
        locally_ranked.filter(is_candidate).drop("is_first"), keys, order_by
    )
    return locally_ranked.filter(~is_candidate).unionByName(globally_ranked)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has few input splits.

    With about one split per core, each split left empty by a filter or large row group idles a core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    return (
        df.repartition(max(num_cores, num_splits), key)
        if num_splits < 2 * num_cores
        else df
    )


def _sample_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int, num_partitions: int
) -> KeySkew | None:
    fraction = min(1.0, _SAMPLE_HITS / threshold)
    # Cast the keys so a joined table produces the same hashes even if its key types differ.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    sample = df.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    # After sorting, the first row is the rollup's grand total.
    counts = sample.rollup("key_hash").count()
    top_counts = counts.orderBy(F.desc("count"), "key_hash").take(num_partitions + 1)
    estimated_rows = round(top_counts[0]["count"] / fraction) if top_counts else 0
    threshold = max(threshold, estimated_rows // num_partitions)
    skewed_hashes = [
        value for value, count in top_counts[1:] if count > threshold * fraction
    ]
    return (
        KeySkew(key_hash.isin(skewed_hashes), estimated_rows) if skewed_hashes else None
    )


def _with_is_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} = 1 AS is_first")


def _get_salt_count(df: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)


def _with_salt(df: DataFrame, skew: KeySkew) -> DataFrame:
    """Add ``_salt``, derived only from the row and its partition id so retries are deterministic."""
    salt = F.pmod(
        F.hash(*df.columns, F.spark_partition_id()), F.lit(_get_salt_count(df))
    )
    return df.withColumn("_salt", F.when(skew.is_crowded, salt).otherwise(0))
