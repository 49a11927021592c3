"""Helpers that merge a batch into a stored table, rewriting only the affected partitions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation

from quotemill.functions.sql import aliased_columns
from quotemill.sources.warehouse import Warehouse

# A batch rewrites whole stock buckets. Choose the count so that each bucket takes a few tasks.
STOCK_BUCKETS = 8
# Compaction fan-in: this many appended partitions with equal batch counts are merged into one.
PARTS_PER_FUSION = 16


def stock_bucket_expr(
    warehouse: Warehouse, stream_name: str, buckets: int | None = None
) -> str:
    """Return the SQL for a stock's hash bucket. A stream's first run fixes its bucket count."""
    journal = warehouse.journal(f"layouts/{stream_name}")
    if not journal.newest()[0]:
        journal.add(1, {"buckets": buckets or STOCK_BUCKETS})
    stored_buckets = journal.newest()[1]["buckets"]
    if buckets not in (None, stored_buckets):
        raise ValueError(
            f"The tables of {stream_name} have {stored_buckets} buckets, not {buckets}."
        )
    return f"CAST(pmod(xxhash64(stock), {stored_buckets}) AS STRING)"


def month_partition_expr(column: str) -> str:
    """Return an SQL expression that partitions by calendar month.

    Feeds resend recent days, so older months are not rewritten.
    """
    return f"concat(year({column}), '-', month({column}))"


def bar_partition_expr(
    warehouse: Warehouse, stream_name: str, buckets: int | None = None
) -> str:
    """Return an SQL expression that partitions by month and ``stock_bucket_expr``."""
    return f"concat({month_partition_expr('date')}, '_', {stock_bucket_expr(warehouse, stream_name, buckets)})"


def merge_rows(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    part: str,
    combine: Callable[[DataFrame], DataFrame],
    notes: Mapping | None = None,
    touched: list[str] | None = None,
) -> list[str]:
    """Merge ``df`` into its partitions by applying ``combine`` to their existing and new rows.

    Returns the affected partition labels. Pass them as ``touched`` if they are already known.
    """
    if touched is None:
        touched = collect_partition_labels(df, part)
    if warehouse.exists(table):
        df = warehouse.read(table, touched).unionByName(df)
    overwrite_partitions(warehouse, table, combine(df), part, touched, notes)
    return touched


def replace_rows_by_key(
    warehouse: Warehouse,
    table: str,
    keys: DataFrame,
    df: DataFrame,
    part: str,
    touched: Sequence[str],
) -> None:
    """Replace all rows matching ``keys`` with ``df``. They must lie in the ``touched`` partitions."""
    if warehouse.exists(table):
        unmatched_df = warehouse.read(table, touched).join(
            keys, keys.columns, "left_anti"
        )
        df = df.unionByName(unmatched_df)
    overwrite_partitions(warehouse, table, df, part, touched)


def overwrite_partitions(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    part: str,
    labels: Sequence[str],
    notes: Mapping | None = None,
) -> None:
    """Overwrite partitions with evenly sized files.

    The rebalance hint makes Spark coalesce small partitions and split large ones.
    """
    rebalanced_df = (
        df.selectExpr("*", f"{part} AS _part").hint("rebalance", "_part").drop("_part")
    )
    warehouse.replace_parts(table, rebalanced_df, part, labels, notes)


def prepare_batch_partition(warehouse: Warehouse, batch_id: int, *tables: str) -> str:
    """Compact earlier partitions of ``tables`` when due, and return this batch's partition label.

    Compaction is tiered, so the partition count and the number of times a row is rewritten grow
    only logarithmically with the batch count. Earlier batches are never replayed, and a retry of
    this batch finds them already compacted.
    """
    span = 1
    while batch_id and batch_id % (span * PARTS_PER_FUSION) == 0:
        span *= PARTS_PER_FUSION
    *earlier_labels, batch_label = (
        f"batch-{batch}" for batch in range(batch_id - span, batch_id + 1)
    )
    for table in tables:
        labels = sorted(warehouse.state(table).parts.keys() & earlier_labels)
        if len(labels) > 1:
            warehouse.replace_parts(
                table, warehouse.read(table, labels), f"'{earlier_labels[0]}'", labels
            )
    return batch_label


def collect_partition_labels(
    df: DataFrame, part: str, during: Callable[[DataFrame], None] | None = None
) -> list[str]:
    """Collect the distinct partition labels of ``df``; there is at most one per month and bucket.

    ``during`` is a write callback that must read all the rows anyway. If given, it is called with
    them and an ``Observation`` collects the non-null labels, which saves a scan.
    """
    if during is None:
        return [label for (label,) in df.selectExpr(part).distinct().collect()]
    observation = Observation()
    labelled_df = df.selectExpr("*", f"{part} AS _part")
    during(
        labelled_df.observe(
            observation, *aliased_columns(labels="collect_set(_part)")
        ).drop("_part")
    )
    return observation.get["labels"]
