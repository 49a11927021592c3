"""Names of the tables and views that the batch jobs publish.

The raw and history tables have the same names as the input tables they supersede.
"""

RAW = "market_data"
REJECTED_QUOTES = "rejected_quotes"
REJECTED_DELIVERIES = "rejected_deliveries"
QUARANTINED_DOCUMENTS = "quarantined_documents"
LOAD_LOG = "load_log"
BACKFILL = "backfilled_bars"
REJECTED_BACKFILL = "rejected_backfill"

STAGING = "stg_market_data"
STAGED_CLOSES = "stg_market_closes"
STAGED_BARS = "staged_bars"
ANALYSIS = "market_analysis"

QUALITY_REPORT = "quality_report"
DECLARED_CHECKS = "declared_checks"
CLEAN_BARS = "clean_bars"
QUARANTINED_BARS = "quarantined_bars"

HISTORY = "market_data_snapshot"
HISTORY_ARCHIVE = "market_data_snapshot_archive"
SNAPSHOT_SOURCE = "snapshot_source"
UNTRACKED_BARS = "untracked_bars"
DISCARDED_VERSIONS = "discarded_versions"

TRAINING = "forecast_training"
BASELINE_MODEL = "baseline_model"
MODEL = "forecast_model"
MODEL_METRICS = "forecast_metrics"
FORECAST = "forecast"
ACTUALS_AND_FORECASTS = "actuals_and_forecasts"

POOLED_MODEL = "pooled_model"
DIRECTION_MODEL = "direction_model"
VOLATILITY_MODEL = "volatility_model"
BAR_NORMS = "bar_norms"
