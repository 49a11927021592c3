"""DuckDB SQL equivalents of the ``analysis`` jobs."""

from quotemill.plans.deliveries_sql import UPSERT_BARS
from quotemill.plans.ingest_sql import INGEST_QUOTES

BARS_WITH_METRICS = """(
    SELECT *,
        count(*) OVER (PARTITION BY stock) - row_number() OVER series + 1 AS recency_rank,
        lag(close) OVER series AS previous_close,
        (close - previous_close) / nullif(previous_close, 0) * 100 AS daily_return,
        avg(close) OVER (series ROWS 7 PRECEDING) AS moving_avg_7d,
        avg(close) OVER (series ROWS 30 PRECEDING) AS moving_avg_30d,
        if(close - moving_avg_7d >= 1e-9, 'ABOVE_7D_MA', 'BELOW_7D_MA') AS price_position_7d,
        if(close - moving_avg_30d >= 1e-9, 'ABOVE_30D_MA', 'BELOW_30D_MA') AS price_position_30d
    FROM market_data
    WINDOW series AS (PARTITION BY stock ORDER BY date, close, open, high, low, volume)
)"""

STG_MARKET_DATA = f"""
SELECT stock, open, high, low, close, volume, date, previous_close, daily_return
FROM {BARS_WITH_METRICS}
"""

MARKET_ANALYSIS = f"""
SELECT stock, date, close, daily_return, moving_avg_7d, moving_avg_30d,
    price_position_7d, price_position_30d
FROM {BARS_WITH_METRICS} WHERE recency_rank <= 90
"""

MARKET_ANALYSIS_INCREMENTAL = f"""
WITH merged AS MATERIALIZED ({UPSERT_BARS})
SELECT *, EXISTS (FROM merged m WHERE m.stock = a.stock AND outcome <> 'KEPT') AS recomputed
FROM (WITH market_data AS (FROM merged) FROM ({MARKET_ANALYSIS})) a
"""

MOVING_AVERAGES_FULL = f"""
SELECT stock, recency_rank, date, close, moving_avg_7d, moving_avg_30d FROM {BARS_WITH_METRICS}
"""

VIEW_STATS = f"""
SELECT stock, count(*) AS training_rows, max(date) AS last_date, count(*) AS staging_rows,
    count(daily_return) AS return_count, max(abs(daily_return)) AS largest_move
FROM ({STG_MARKET_DATA}) GROUP BY stock
"""

LASTING_VIEWS = f"""
SELECT 'BEFORE' AS phase, * FROM ({VIEW_STATS})
UNION ALL
SELECT 'AFTER', * FROM (WITH market_data AS ({INGEST_QUOTES}) {VIEW_STATS})
"""
