"""The views that the jobs publish over the raw table."""

from pyspark.sql import DataFrame

from quotemill.models.drift import TRAINING_COLUMNS
from quotemill.operators.staging import build_staging_sql
from quotemill.plans import tables
from quotemill.sources.inputs import BAR_COLUMNS, CLOSE_COLUMNS
from quotemill.sources.views import MARKED_BARS, RAW_BARS, define_view, read_view
from quotemill.sources.warehouse import Warehouse

VIEW_DEFINITIONS = {
    tables.STAGING: build_staging_sql(MARKED_BARS, BAR_COLUMNS),
    tables.STAGED_CLOSES: build_staging_sql(MARKED_BARS, CLOSE_COLUMNS),
    tables.TRAINING: f"SELECT {', '.join(TRAINING_COLUMNS)} FROM {RAW_BARS}",
}


def define(warehouse: Warehouse, name: str, data_dir: str = "") -> None:
    """Persist the named view's definition in the warehouse so any session can read it."""
    define_view(warehouse, name, VIEW_DEFINITIONS[name], data_dir)


def publish_view(
    warehouse: Warehouse, name: str, data_dir: str = "", marked: bool = False
) -> DataFrame:
    """Create or replace the named view and return it as a DataFrame."""
    define(warehouse, name, data_dir)
    return read_view(warehouse, name, marked)
