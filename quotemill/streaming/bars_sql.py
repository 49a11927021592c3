"""DuckDB reference queries for the expected final output of the ``bars`` streams."""

from quotemill.plans.analysis_sql import MARKET_ANALYSIS, BARS_WITH_METRICS
from quotemill.plans.forecasting_sql import FORECAST_PREDICT
from quotemill.plans.inputs_sql import CURRENT_DELIVERIES, TYPED_ENTRIES

STREAM_INGEST_QUOTES = f"""
SELECT document_id, run_id, stock, open, high, low, close, volume, date
FROM {TYPED_ENTRIES} WHERE is_valid AND entry_no <= 90
"""

STREAM_UPSERT_BARS = f"""
SELECT stock, open, high, low, close, volume, date, delivery_id, fetched_at
FROM {CURRENT_DELIVERIES}
"""

STREAM_MARKET_ANALYSIS = f"WITH market_data AS {CURRENT_DELIVERIES} {MARKET_ANALYSIS}"

STREAM_FORECAST_REFRESH = f"""
WITH market_data AS {CURRENT_DELIVERIES}
SELECT series AS stock, ts, forecast, lower_bound, upper_bound FROM ({FORECAST_PREDICT})
"""

STREAM_RETURN_ALERTS = f"""
WITH market_data AS {CURRENT_DELIVERIES}
SELECT stock, date, close, previous_close, daily_return
FROM {BARS_WITH_METRICS} WHERE abs(daily_return) > 30
"""

STREAM_CLOSE_HISTORY = """
WITH reports AS (
    SELECT stock, date, arg_max(close, delivery_id) AS close, fetched_at AS valid_from
    FROM bar_deliveries WHERE stock IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM reports
    QUALIFY close IS DISTINCT FROM lag(close) OVER (PARTITION BY stock, date ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY stock, date ORDER BY valid_from) AS valid_to
FROM changes
"""
