"""Test helpers for building small tables and comparing results."""

import importlib.util
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources.inputs import SCHEMAS


def day(number: float) -> datetime:
    """Convert a day number to a timestamp. Day 1 is 2024-01-01; fractions set the time of day."""
    return datetime(2023, 12, 31) + timedelta(days=number)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or DDL; omitted columns are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def series(stock: str | None, closes: Iterable[float | None]) -> list[dict]:
    """Build bars for one stock on consecutive days."""
    return [
        {"stock": stock, "date": day(number), "close": close}
        for number, close in enumerate(closes, start=1)
    ]


def make_closes_df(
    spark: SparkSession, **closes_by_stock: Iterable[float | None]
) -> DataFrame:
    bars = [
        bar
        for stock, closes in closes_by_stock.items()
        for bar in series(stock, closes)
    ]
    return make_df(spark, "market_data", bars).select("stock", "date", "close")


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=_order
    )


def collect_column(df: DataFrame, column: str, by: str = "date") -> list:
    return [value for _, value in sorted(collect_rows(df, by, column))]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_expected_daily_returns(data_dir: str) -> pd.DataFrame:
    """Compute reference daily closes and returns with pandas, sorted by stock and date."""
    bars = pd.read_parquet(f"{data_dir}/market_data.parquet")
    daily = bars[bars.close > 0].groupby(["stock", "date"], as_index=False).close.max()
    previous_close = daily.groupby("stock").close.shift()
    return daily.assign(
        daily_return=(daily.close - previous_close) / previous_close * 100
    )


def get_job_sql(job: Callable) -> str | None:
    """Return the job's DuckDB SQL from its companion `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        (
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_order)
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _order(row: Sequence) -> list:
    """Sort by non-numeric values, then rounded numbers, so float error doesn't reorder rows.

    Scaling by pi keeps decimal prices and their means away from rounding boundaries.
    """
    numbers = [
        value for value in row if value is None or isinstance(value, float | int)
    ]
    exact_key = [repr(value) for value in row if not isinstance(value, float | int)]
    rounded_key = [
        (value is None, round((value or 0) * math.pi, 5)) for value in numbers
    ]
    return [exact_key, rounded_key, [value or 0 for value in numbers]]
