"""User-defined data quality checks for any table. Each check passes, fails or reports an error."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

type TableReader = Callable[[str], DataFrame]

_ROW_LEVEL_RULES = ("not_null", "condition")
_RESULT_SCHEMA = pa.schema(
    {
        "check_name": pa.string(),
        "table_name": pa.string(),
        "tested": pa.int64(),
        "failures": pa.int64(),
        "status": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Check:
    """A named rule for the rows of ``table`` that match ``where``. Nulls fail only ``not_null``.

    - ``not_null``: the column ``subject`` is not null.
    - ``condition``: the SQL predicate ``subject`` is not false.
    - ``unique``: ``subject``, a column or composite key, has no duplicates. Each duplicated value
      counts as one failure.
    - ``occurs_in``: the value of ``subject`` exists in ``target``, given as ``table.column``.
    """

    name: str
    table: str
    rule: Literal["not_null", "condition", "unique", "occurs_in"]
    subject: str | Sequence[str]
    target: str = ""
    where: str = "true"


def run_checks(
    spark: SparkSession, checks: Sequence[Check], read_table: TableReader
) -> DataFrame:
    """Run the checks and return one row each with ``tested``, ``failures``, ``status``, ``error``.

    The status is ``PASS``, ``FAIL``, or ``ERROR`` with null counts if a table or column is missing
    or an expression fails. Row-level checks on the same table share a single scan.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("Every check needs a name of its own.")
    batches = defaultdict(list)
    for check in checks:
        batches[
            check.table, None if check.rule in _ROW_LEVEL_RULES else check.name
        ].append(check)
    results = [
        result
        for batch in batches.values()
        for result in _run_check_batch(batch, read_table)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(results, _RESULT_SCHEMA))


def _run_check_batch(batch: list[Check], read_table: TableReader) -> list[dict]:
    try:
        results = [
            {
                "tested": tested,
                "failures": failures,
                "status": "FAIL" if failures else "PASS",
            }
            for tested, failures in _compute_check_counts(batch, read_table).first()
        ]
    except (PySparkException, Py4JJavaError, ValueError) as error:
        if len(batch) > 1:
            return [
                result
                for check in batch
                for result in _run_check_batch([check], read_table)
            ]
        results = [{"status": "ERROR", "error": str(error).strip().splitlines()[0]}]
    identifiers = (
        {"check_name": check.name, "table_name": check.table} for check in batch
    )
    return [
        identifier | result
        for identifier, result in zip(identifiers, results, strict=True)
    ]


def _compute_check_counts(batch: list[Check], read_table: TableReader) -> DataFrame:
    """Return a single row with a ``[tested, failures]`` array for each check."""
    check, df = batch[0], read_table(batch[0].table)
    if check.rule in _ROW_LEVEL_RULES:
        return df.agg(*map(_row_check_counts, batch))
    # Aggregate by key first so that hot keys don't cause skew.
    columns = [check.subject] if isinstance(check.subject, str) else check.subject
    key_counts = df.filter(check.where).groupBy(F.struct(*columns).alias("key")).count()
    key_not_null = F.lit(True)
    for field in key_counts.schema["key"].dataType.names:
        key_not_null &= F.col("key")[field].isNotNull()
    if check.rule == "unique":
        failures = F.count_if(key_not_null & (F.col("count") > 1))
    elif check.rule == "occurs_in" and "." in check.target:
        table, column = check.target.split(".", 1)
        reference_values = (
            read_table(table).select(F.col(column).alias("known")).distinct()
        )
        key_counts = key_counts.select("*", "key.*").toDF("key", "count", "value")
        key_counts = key_counts.join(
            reference_values, F.col("value") == F.col("known"), "left"
        )
        failures = F.sum(F.when(key_not_null & F.col("known").isNull(), F.col("count")))
    else:
        raise ValueError(
            f"There is no rule {check.rule!r} with the target {check.target!r}."
        )
    return key_counts.agg(F.array(F.zeroifnull(F.sum("count")), F.zeroifnull(failures)))


def _row_check_counts(check: Check) -> Column:
    in_scope = F.expr(check.where)
    is_violation = (
        F.col(check.subject).isNull()
        if check.rule == "not_null"
        else ~F.expr(check.subject)
    )
    return F.array(F.count_if(in_scope), F.count_if(F.when(in_scope, is_violation)))
