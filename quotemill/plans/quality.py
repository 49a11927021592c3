"""Data quality checks and cleaning jobs for the raw bars."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.prices import LARGE_MOVE_THRESHOLD_PCT
from quotemill.operators import calendar, faults, quality
from quotemill.operators.cleaning import validate_bars
from quotemill.operators.declared import Check, run_checks
from quotemill.operators.staging import stage_closes
from quotemill.plans import defaults, tables
from quotemill.plans.inputs import read_bars, read_closes
from quotemill.sources.inputs import BAR_COLUMNS, read_any, read_input
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default checks for ``declared_checks``. If the raw bars have no ``vwap`` column, the
# ``vwap_filled`` check reports an error.
STANDARD_CHECKS = (
    Check("range_ordered", "market_data", "condition", "low <= high"),
    Check("known_stock", "market_data", "occurs_in", "stock", "quote_feeds.stock"),
    Check("vwap_filled", "market_data", "not_null", "vwap"),
    Check("close_filled", "bar_deliveries", "not_null", "close"),
    Check("delivery_once", "bar_deliveries", "unique", "delivery_id"),
    Check("known_run", "bar_deliveries", "occurs_in", "run_id", "refresh_runs.run_id"),
    Check(
        "one_open_version",
        "market_data_snapshot",
        "unique",
        "id",
        where="valid_to IS NULL",
    ),
    Check(
        "bounds_ordered", "issued_forecasts", "condition", "lower_bound <= upper_bound"
    ),
)


class QualityCheckError(Exception):
    """Raised when a blocking check fails."""


def publish_report(
    warehouse: Warehouse,
    bars: DataFrame,
    today: date,
    blocking: Sequence[str] = (),
    checks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run all checks, save the report and log failures. Only ``blocking`` checks raise."""
    report = _build_report(bars, today, checks)
    report = warehouse.replace(tables.QUALITY_REPORT, report)
    failure_counts = dict(report.select("check_name", "failures").collect())
    if unknown_checks := sorted(set(blocking) - failure_counts.keys()):
        raise ValueError(f"There are no checks named {unknown_checks}.")
    failed_checks = {name: count for name, count in failure_counts.items() if count}
    if failed_checks:
        log.warning("Failures by check: %s", failed_checks)
    if blocking_failures := sorted(failed_checks.keys() & set(blocking)):
        raise QualityCheckError(", ".join(blocking_failures))
    return report


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.TABLE_DAY,
    checks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run all declared checks on the raw and staged bars, and count the failures per check.

    Returns one row per check. Nulls fail only the not-null checks, and failures never stop the job.
    ``checks`` maps the names of additional rules for raw rows to SQL predicates.
    """
    return _build_report(read_bars(spark, data_dir), today, checks)


def declared_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checks: Sequence[Check | Mapping] = STANDARD_CHECKS,
) -> DataFrame:
    """Run declarative checks on any table, including referential integrity, and report each status.

    Each check is a ``declared.Check`` or a mapping of its fields. If one can't be evaluated, the
    rest still run. Its error is logged and saved with the report in the ``declared_checks`` table.
    """
    checks = [check if isinstance(check, Check) else Check(**check) for check in checks]
    results = run_checks(spark, checks, partial(read_any, spark, data_dir))
    for result in results.filter("status = 'ERROR'").collect():
        log.error("Check %s can't be evaluated: %s", result.check_name, result.error)
    report = Warehouse(spark, output_dir).replace(
        tables.DECLARED_CHECKS, results.coalesce(1)
    )
    return report.drop("error")


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = quality.REQUIRED_COLUMNS,
) -> DataFrame:
    """Return raw bars with nulls in required columns, one row per bar and null column."""
    return quality.find_null_values(read_bars(spark, data_dir), columns)


def check_unique(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[Sequence[str]] = quality.UNIQUE_KEYS,
) -> DataFrame:
    """Find duplicate values of keys declared unique.

    Returns one row per check and key value, with its count in ``occurrences``. Null keys are
    ignored.
    """
    return quality.find_duplicate_keys(read_bars(spark, data_dir), keys)


def check_expression(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Mapping[str, str] = quality.ROW_RULES,
    today: date = defaults.TABLE_DAY,
) -> DataFrame:
    """Return raw bars that violate row-level rules, one row per bar and violated rule.

    ``rules`` maps names to SQL predicates, which may reference ``today``. A null result passes.
    """
    return quality.find_rule_violations(read_bars(spark, data_dir), today, rules)


def check_not_future(
    spark: SparkSession, data_dir: str, *, today: date = defaults.TABLE_DAY
) -> DataFrame:
    """Return raw bars dated after 00:00 on ``today``."""
    return check_expression(
        spark, data_dir, rules=_select_rule("date_not_future"), today=today
    )


def check_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw bars with a negative close."""
    return check_expression(spark, data_dir, rules=_select_rule("close_not_negative"))


def check_return_range(
    spark: SparkSession, data_dir: str, *, limit: float = LARGE_MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Find daily returns whose absolute value exceeds ``limit``, over the full history."""
    return quality.find_return_outliers(stage_closes(read_bars(spark, data_dir)), limit)


def clean_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = defaults.TABLE_DAY,
) -> DataFrame:
    """Split raw bars into a clean table, deduplicated by stock and date, and a quarantine table.

    Symbols are trimmed and uppercased first. Returns the union of both tables, with a ``verdict``
    per row: ``KEPT``, ``DUPLICATE`` or the name of its first validation failure.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.distribute(
        validate_bars(read_bars(spark, data_dir), today),
        f"if(verdict = 'KEPT', '{tables.CLEAN_BARS}', '{tables.QUARANTINED_BARS}')",
        {
            tables.QUARANTINED_BARS: (*BAR_COLUMNS, "verdict"),
            tables.CLEAN_BARS: BAR_COLUMNS,
        },
    )
    valid_bars = warehouse.read(tables.CLEAN_BARS).selectExpr("*", "'KEPT' AS verdict")
    return valid_bars.unionByName(warehouse.read(tables.QUARANTINED_BARS))


def missing_trading_days(
    spark: SparkSession, data_dir: str, *, today: date = defaults.TABLE_DAY
) -> DataFrame:
    """Find ranges of trading days on which a stock has no close, so they can be backfilled.

    Returns one row per gap. Weekends and holidays neither count as missing nor split a gap.
    """
    trading_days = read_input(spark, data_dir, "trading_days")
    return calendar.find_gaps(read_bars(spark, data_dir), trading_days, today)


def fill_trading_days(
    spark: SparkSession, data_dir: str, *, today: date = defaults.TABLE_DAY
) -> DataFrame:
    """Forward-fill each stock's close over missing trading days.

    ``observed_on`` is the date the close was observed. Later closes never fill earlier days.
    """
    trading_days = read_input(spark, data_dir, "trading_days")
    return calendar.fill_forward(read_bars(spark, data_dir), trading_days, today)


def stale_price_runs(
    spark: SparkSession, data_dir: str, *, min_bars: int = 5
) -> DataFrame:
    """Find stale prices: runs of consecutive bars with an identical close.

    These usually indicate a halted stock or a stalled feed. A run is ``ongoing`` if it includes the
    stock's latest bar.
    """
    return faults.find_stale_price_runs(read_closes(spark, data_dir), min_bars)


def classify_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify return outliers as one-day spikes (bad prints), rebounds or persistent level shifts.

    For a spike, refetch the bar. For a level shift, check for a stock split.
    """
    return faults.classify_large_moves(read_closes(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stock splits from persistent price jumps and back-adjust earlier closes.

    Returns one row per stock and date. ``split_ratio`` is new shares per old share on a split's
    first bar and 1 otherwise. ``adjusted_close`` is ``close`` times ``adjustment_factor``. Bad
    prints and jumps that match no common split ratio are not adjusted.
    """
    return faults.adjust_for_splits(read_closes(spark, data_dir))


def _select_rule(rule_name: str) -> dict[str, str]:
    return {rule_name: quality.ROW_RULES[rule_name]}


def _build_report(
    bars: DataFrame, today: date, checks: Mapping[str, str] | None
) -> DataFrame:
    rules = {**quality.ROW_RULES, **(checks or {})}
    return quality.build_report(bars, stage_closes(bars), today, rules=rules)
