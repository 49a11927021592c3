"""Resumable end-to-end pipeline from landed documents to forecasts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import aliased_columns, union_by_name, timestamp_literal
from quotemill.models.drift import HORIZON, CONFIDENCE_LEVEL
from quotemill.plans import defaults, tables, views
from quotemill.plans.analysis import publish_analysis
from quotemill.plans.forecasting import train_and_forecast
from quotemill.plans.history import seed_history, take_snapshot
from quotemill.plans.ingest import load_documents
from quotemill.plans.inputs import get_latest_run_id, read_bars, read_documents
from quotemill.plans.quality import publish_report
from quotemill.session import run_concurrently
from quotemill.sources.inputs import has_input, read_input
from quotemill.sources.views import read_view
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# With LOAD_FIRST, every table reflects the latest documents. LOAD_LATE runs the analysis, checks
# and snapshot on the previous load before overwriting it. Stages within the same step run
# concurrently.
LOAD_FIRST = (("load",), ("models", "checks"), ("snapshot",), ("forecast",))
LOAD_LATE = (("models",), ("checks",), ("snapshot",), ("load",), ("forecast",))

STAGE_TABLES = {
    "load": tables.RAW,
    "models": tables.ANALYSIS,
    "checks": tables.QUALITY_REPORT,
    "snapshot": tables.HISTORY,
    "forecast": tables.ACTUALS_AND_FORECASTS,
}

_DAILY_FIGURES = "raw_rows analysis_rows checks failures history_rows opened closed forecast_rows".split()


@dataclass(frozen=True)
class RefreshSettings:
    """Configuration for a refresh run.

    ``checks`` maps the names of additional rules for raw rows to SQL predicates. Only failures of
    ``blocking_checks`` stop the run. Forecasts cover ``horizon`` days, with bounds at confidence
    ``level``. A series that can't be trained is skipped, or stops the run if ``on_error`` is
    ``abort``. ``seed_from`` is a data directory to seed the history from if the warehouse has none.
    """

    checks: Mapping[str, str] | None = None
    blocking_checks: Sequence[str] = ()
    horizon: int = HORIZON
    level: float = CONFIDENCE_LEVEL
    on_error: str = "skip"
    seed_from: str | None = None


USUAL_SETTINGS = RefreshSettings()
# Default settings for the final run of ``refresh_daily``.
LAST_RUN_SETTINGS = {
    "checks": {"volume_positive": "volume > 0"},
    "horizon": 14,
    "level": 0.9,
}


@dataclass(frozen=True)
class RefreshStages:
    """The stages of a refresh run. Each is idempotent and shares state only through tables."""

    warehouse: Warehouse
    data_dir: str
    run_id: int | None
    run_at: datetime
    settings: RefreshSettings

    def load(self) -> None:
        documents = read_documents(self.warehouse.spark, self.data_dir, self.run_id)
        load_documents(self.warehouse, documents)

    def models(self) -> None:
        views.define(self.warehouse, tables.STAGING)
        staged_closes = views.publish_view(
            self.warehouse, tables.STAGED_CLOSES, marked=True
        )
        publish_analysis(self.warehouse, staged_closes)

    def checks(self) -> None:
        today = self.run_at.date()
        settings = self.settings
        publish_report(
            self.warehouse, self._bars, today, settings.blocking_checks, settings.checks
        )

    def snapshot(self) -> None:
        version = self.warehouse.state(tables.RAW).version
        take_snapshot(
            self.warehouse, self._bars, self.run_at, self.settings.seed_from, version
        )

    def forecast(self) -> None:
        training_data = views.publish_view(self.warehouse, tables.TRAINING)
        settings = self.settings
        train_and_forecast(
            self.warehouse,
            training_data,
            settings.horizon,
            settings.level,
            settings.on_error,
        )

    @property
    def _bars(self) -> DataFrame:
        return self.warehouse.read(tables.RAW)


class SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately and test recovery."""


def run_stages(
    warehouse: Warehouse,
    data_dir: str,
    run_at: datetime | None = None,
    order: Sequence[Sequence[str]] = LOAD_FIRST,
    settings: RefreshSettings = USUAL_SETTINGS,
    run_id: int | None = None,
) -> dict[str, int]:
    """Run the pending stages and return the attempt number in which each stage completed.

    The run time, the documents' ``run_id`` (the latest by default), the stage order and each
    completed stage are recorded in the warehouse journal. If ``run_at`` is omitted or matches the
    last run, that run is resumed; this is a no-op if it already finished. An error stops the run
    and leaves every published table readable.
    """
    journal = warehouse.journal("refresh")
    last_record_number, run = journal.newest()
    if run_at is not None and (run is None or run["run_at"] != run_at.isoformat()):
        run = {
            "run_at": run_at.isoformat(),
            "order": list(order),
            "attempt": 0,
            "completed": {},
        }
        run["run_id"] = (
            get_latest_run_id(warehouse.spark, data_dir) if run_id is None else run_id
        )
    if run is None:
        raise LookupError(f"There is no run to resume in {warehouse.root}.")
    if run_id not in (None, run["run_id"]):
        raise ValueError(
            f"The run of {run['run_at']} had other documents; give a later time."
        )

    pending_steps = _get_pending_steps(run)
    if not pending_steps:
        log.warning(
            "The run of %s has already finished; nothing is refreshed.", run["run_at"]
        )
        return run["completed"]

    run = {**run, "attempt": run["attempt"] + 1}
    journal.add(last_record_number + 1, run)
    run_at = datetime.fromisoformat(run["run_at"])
    stages = RefreshStages(warehouse, data_dir, run["run_id"], run_at, settings)
    record_numbers = count(last_record_number + 2)
    for step in pending_steps:
        log.info(
            "Run of %s, attempt %s: %s", run["run_at"], run["attempt"], ", ".join(step)
        )
        results = run_concurrently(
            warehouse.spark, *(getattr(stages, stage) for stage in step)
        )
        for stage, _ in zip(step, results, strict=True):
            run = {**run, "completed": {**run["completed"], stage: run["attempt"]}}
            journal.add(next(record_numbers), run)
    return run["completed"]


def refresh(
    warehouse: Warehouse,
    data_dir: str,
    settings: RefreshSettings = USUAL_SETTINGS,
    run_id: int | None = None,
    run_at: datetime | None = None,
) -> datetime:
    """Run the full pipeline on one run's documents (the latest by default) and return the run time.

    ``run_at`` defaults to the current time, adjusted to be later than the last run. If it is
    omitted and the last run was interrupted on the same documents, that run is resumed with its
    original run time instead.
    """
    if run_id is None:
        run_id = get_latest_run_id(warehouse.spark, data_dir)
    if run_at is None:
        run_at = _get_next_run_time(warehouse.journal("refresh").newest()[1], run_id)
    elif run_at.tzinfo:
        run_at = run_at.astimezone(UTC).replace(tzinfo=None)
    run_stages(warehouse, data_dir, run_at, settings=settings, run_id=run_id)
    return run_at


def fail_before_publish(table: str) -> Callable[[str, DataFrame], None]:
    """Return a warehouse audit hook that raises after ``table`` is written, before publishing."""

    def audit(name: str, df: DataFrame) -> None:
        if name == table:
            raise SimulatedFailure(f"Stopped before publishing {table}.")

    return audit


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime | None = defaults.REFRESH_AT,
    run_id: int | None = None,
    checks: Mapping[str, str] | None = None,
    blocking_checks: Sequence[str] = (),
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    on_error: str = "skip",
) -> DataFrame:
    """Refresh all tables from the latest documents, then read back and summarize each one.

    Only documents are required: the snapshot initializes the history if there is none. If
    ``run_at`` is None, the job uses the current time or resumes an interrupted run on the same
    documents. ``checks`` maps the names of additional rules for raw rows to SQL predicates, and
    only ``blocking_checks`` stop the run. ``on_error`` controls whether to ``skip`` a series that
    can't be trained or ``abort`` the run.
    """
    warehouse = Warehouse(spark, output_dir)
    seed_from = data_dir if has_input(spark, data_dir, tables.HISTORY) else None
    settings = RefreshSettings(
        checks, blocking_checks, horizon, level, on_error, seed_from
    )
    refresh(warehouse, data_dir, settings, run_id, run_at)
    raw_bars = warehouse.read(tables.RAW)
    history = warehouse.read(tables.HISTORY)
    outputs = {
        "raw": raw_bars,
        "staging": read_view(warehouse, tables.STAGING),
        "analysis": warehouse.read(tables.ANALYSIS),
        "failed_checks": warehouse.read(tables.QUALITY_REPORT).filter("NOT passed"),
        "history": history,
        "open_history": history.filter("valid_to IS NULL"),
        "forecast": warehouse.read(tables.FORECAST).selectExpr(
            "series AS stock", "ts AS date"
        ),
        "final": warehouse.read(tables.ACTUALS_AND_FORECASTS),
    }
    return _summarize_tables(outputs)


def refresh_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_settings: Mapping = LAST_RUN_SETTINGS,
) -> DataFrame:
    """Run the full pipeline for each document batch at wall-clock time, accumulating history.

    Batches are processed in ``run_id`` order. The last uses ``last_settings``, a mapping of
    ``RefreshSettings`` fields. Returns one row per run with the table row counts after that run and
    the number of versions it ``opened`` and ``closed``. Any history in the inputs is ignored.
    """
    root = Warehouse(spark, output_dir).root
    run_stats = []
    runs = read_input(spark, data_dir, "quote_documents").select("run_id").distinct()
    run_ids = sorted(run_id for (run_id,) in runs.collect())
    for run_id in run_ids:
        warehouse = Warehouse(spark, root)
        settings = (
            RefreshSettings(**last_settings)
            if run_id == run_ids[-1]
            else USUAL_SETTINGS
        )
        run_at = refresh(warehouse, data_dir, settings, run_id)
        run_stats.append((run_id, *_compute_daily_stats(warehouse, run_at).first()))
    schema = ", ".join(f"{name} BIGINT" for name in ("run_id", *_DAILY_FIGURES))
    return spark.createDataFrame(run_stats, schema)


def refresh_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Simulate a failure in the snapshot stage, then resume the run from its persisted state.

    Returns one row per stage, with the attempt that completed it and its table's row count.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(tables.RAW, read_bars(spark, data_dir))
    seed_history(warehouse, data_dir)
    failing_warehouse = Warehouse(
        spark, warehouse.root, audit=fail_before_publish(tables.HISTORY)
    )
    try:
        run_stages(failing_warehouse, data_dir, run_at, LOAD_LATE)
    except SimulatedFailure as exc:
        log.warning("%s Starting again.", exc)

    restarted_warehouse = Warehouse(spark, warehouse.root)
    completed_stages = run_stages(restarted_warehouse, data_dir)
    return union_by_name(
        restarted_warehouse.read(STAGE_TABLES[stage]).selectExpr(
            f"'{stage}' AS stage",
            f"{stage_no} AS stage_no",
            f"{attempt} AS finished_in",
            "count(*) AS row_count",
        )
        for stage_no, (stage, attempt) in enumerate(completed_stages.items(), start=1)
    )


def _get_pending_steps(run: dict) -> list[list[str]]:
    steps = (
        [stage for stage in step if stage not in run["completed"]]
        for step in run["order"]
    )
    return [step for step in steps if step]


def _get_next_run_time(last_run: dict | None, run_id: int | None) -> datetime:
    if last_run is None:
        return defaults.now()
    last_run_at = datetime.fromisoformat(last_run["run_at"])
    if last_run["run_id"] == run_id and _get_pending_steps(last_run):
        return last_run_at
    return max(defaults.now(), last_run_at + timedelta(microseconds=1))


def _summarize_tables(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute every table's row count, distinct stock count and latest date in one aggregation."""
    keys = union_by_name(
        df.selectExpr(
            f"'{name}' AS output_name", *({"stock", "date"} & set(df.columns))
        )
        for name, df in outputs.items()
    )
    stock_stats = keys.groupBy("output_name", "stock").agg(
        *aliased_columns(size="count(*)", date="max(date)")
    )
    # Placeholders keep empty tables in the result; tables with no stock column get a null count.
    placeholders = ", ".join(
        f"('{name}', 0L, {'0L' if 'stock' in df.columns else 'NULL'})"
        for name, df in outputs.items()
    )
    placeholders = keys.sparkSession.sql(
        f"VALUES {placeholders} AS blanks(output_name, size, zero)"
    )
    return (
        union_by_name([stock_stats, placeholders])
        .groupBy("output_name")
        .agg(
            *aliased_columns(
                row_count="sum(size)",
                stocks="count(stock) + max(zero)",
                latest_date="max(date)",
            )
        )
    )


def _compute_daily_stats(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Compute run statistics, aggregating before the union so most table scans read no columns."""
    run_at_sql = timestamp_literal(run_at)
    report = warehouse.read(tables.QUALITY_REPORT)
    history = warehouse.read(tables.HISTORY)
    counts = [
        warehouse.read(tables.RAW).selectExpr("count(*) AS raw_rows"),
        warehouse.read(tables.ANALYSIS).selectExpr("count(*) AS analysis_rows"),
        report.selectExpr("count(*) AS checks", "sum(failures) AS failures"),
        history.selectExpr(
            "count(*) AS history_rows",
            f"count_if(valid_from = {run_at_sql}) AS opened",
            f"count_if(valid_to = {run_at_sql}) AS closed",
        ),
        warehouse.read(tables.FORECAST).selectExpr("count(*) AS forecast_rows"),
    ]
    return union_by_name(counts).selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in _DAILY_FIGURES)
    )
