"""DuckDB SQL equivalents of the ``refresh`` jobs."""

from quotemill.plans.analysis_sql import MARKET_ANALYSIS, STG_MARKET_DATA
from quotemill.plans.forecasting_sql import FORECAST_MARKET_DATA
from quotemill.plans.history_sql import SNAPSHOT_MERGE
from quotemill.plans.ingest_sql import INGEST_QUOTES
from quotemill.plans.quality_sql import QUALITY_REPORT

SUMMARY = (
    "count(*) AS row_count, count(DISTINCT stock) AS stocks, max(date) AS latest_date"
)

REFRESH_ALL = f"""
WITH market_data AS MATERIALIZED ({INGEST_QUOTES}),
    report AS ({QUALITY_REPORT.replace("2025-03-31", "2025-04-25")}),
    history AS ({SNAPSHOT_MERGE.replace("2025-03-31", "2025-04-25")}),
    chart AS ({FORECAST_MARKET_DATA})
SELECT 'raw' AS output_name, {SUMMARY} FROM market_data
UNION ALL SELECT 'staging', {SUMMARY} FROM ({STG_MARKET_DATA})
UNION ALL SELECT 'analysis', {SUMMARY} FROM ({MARKET_ANALYSIS})
UNION ALL SELECT 'failed_checks', count(*), NULL, NULL FROM report WHERE NOT passed
UNION ALL SELECT 'history', {SUMMARY} FROM history
UNION ALL SELECT 'open_history', {SUMMARY} FROM history WHERE valid_to IS NULL
UNION ALL SELECT 'forecast', {SUMMARY} FROM chart WHERE forecast IS NOT NULL
UNION ALL SELECT 'final', {SUMMARY} FROM chart
"""

REFRESH_RESUME = f"""
WITH loaded AS MATERIALIZED ({INGEST_QUOTES})
SELECT 'models' AS stage, 1 AS stage_no, 1 AS finished_in, count(*) AS row_count
FROM ({MARKET_ANALYSIS})
UNION ALL SELECT 'checks', 2, 1, count(*) FROM ({QUALITY_REPORT})
UNION ALL SELECT 'snapshot', 3, 2, count(*) FROM ({SNAPSHOT_MERGE})
UNION ALL SELECT 'load', 4, 2, count(*) FROM loaded
UNION ALL SELECT 'forecast', 5, 2, count(*)
FROM (WITH market_data AS (FROM loaded) {FORECAST_MARKET_DATA})
"""
