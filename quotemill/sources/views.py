"""Views over the raw bars that persist across Spark sessions.

A view is a SQL statement stored in the warehouse alongside the tables. It contains no data or file
paths: it selects from ``raw_bars`` or ``marked_bars``, temporary views refreshed on each raw table
load. If a session uses several warehouses, those names refer to the most recently read one.
"""

from pyspark.sql import DataFrame

from quotemill.operators.skew import mark_skewed_keys
from quotemill.sources.files import Folder, Journal
from quotemill.sources.inputs import BAR_COLUMNS, read_input
from quotemill.sources.warehouse import SESSION_VIEWS_LOCK, Warehouse

RAW_BARS = "raw_bars"
# Raw bars plus an ``is_crowded`` flag for skewed stocks that must be split across tasks.
MARKED_BARS = "marked_bars"

_RAW_TABLE = "market_data"


def define_view(
    warehouse: Warehouse, name: str, statement: str, data_dir: str = ""
) -> None:
    """Create or replace a view. It reads ``data_dir``'s raw table until the warehouse has one."""
    fallback_dir = Folder(warehouse.spark, data_dir).path if data_dir else None
    definition = {"statement": statement, "data_dir": fallback_dir}
    journal = _get_view_journal(warehouse, name)
    version, current_definition = journal.newest()
    if current_definition != definition:
        journal.add(version + 1, definition)


def read_view(warehouse: Warehouse, name: str, marked: bool = False) -> DataFrame:
    """Read a stored view and register it as a temporary view that reflects subsequent loads.

    If ``marked`` is true, add an ``is_crowded`` flag for stocks that are skewed in the raw table.
    """
    spark, (_, definition) = (
        warehouse.spark,
        _get_view_journal(warehouse, name).newest(),
    )
    if definition is None:
        raise LookupError(f"There is no view {name} in {warehouse.root}.")
    fallback_dir = None if warehouse.exists(_RAW_TABLE) else definition["data_dir"]
    bars = (
        read_input(spark, fallback_dir, _RAW_TABLE)
        if fallback_dir
        else warehouse.read(_RAW_TABLE)
    )
    with SESSION_VIEWS_LOCK:
        for source_view, transform in {
            RAW_BARS: _select_bar_columns,
            MARKED_BARS: _with_skew_flag,
        }.items():
            if source_view in definition["statement"].lower():
                transform(bars).createOrReplaceTempView(source_view)
                warehouse.follow(
                    _RAW_TABLE, source_view, transform, also_in=fallback_dir
                )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition['statement']}"
        )
        df = spark.table(name)
    return mark_skewed_keys(df, ["stock"], among=bars) if marked else df


def expose_all(warehouse: Warehouse) -> None:
    """Register every warehouse table and view so Spark SQL can query it by name."""
    warehouse.expose_tables()
    for name in warehouse.journal_names("views"):
        read_view(warehouse, name)


def _get_view_journal(warehouse: Warehouse, name: str) -> Journal:
    return warehouse.journal(f"views/{name}")


def _select_bar_columns(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS)


def _with_skew_flag(bars: DataFrame) -> DataFrame:
    return mark_skewed_keys(bars, ["stock"]).select(*BAR_COLUMNS, "is_crowded")
