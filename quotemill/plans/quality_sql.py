"""DuckDB SQL equivalents of the ``quality`` jobs."""

from quotemill.plans.analysis_sql import BARS_WITH_METRICS
from quotemill.plans.inputs_sql import DAILY_SERIES

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{column}' AS column_name, * FROM market_data WHERE {column} IS NULL"
    for column in ("stock", "open", "high", "low", "close", "volume", "date")
)

CHECK_UNIQUE = """
SELECT 'unique_stock' AS check_name, stock, CAST(NULL AS TIMESTAMP) AS date, count(*) AS occurrences
FROM market_data WHERE stock IS NOT NULL GROUP BY stock HAVING count(*) > 1
UNION ALL
SELECT 'unique_date', NULL, date, count(*)
FROM market_data WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'unique_stock_date', stock, date, count(*)
FROM market_data WHERE stock IS NOT NULL AND date IS NOT NULL
GROUP BY stock, date HAVING count(*) > 1
"""

CHECK_NOT_FUTURE = """
SELECT 'date_not_future' AS check_name, * FROM market_data WHERE date > TIMESTAMP '2025-03-31'
"""

CHECK_NOT_NEGATIVE = (
    "SELECT 'close_not_negative' AS check_name, * FROM market_data WHERE close < 0"
)

CHECK_EXPRESSION = f"""
{CHECK_NOT_FUTURE}
UNION ALL {CHECK_NOT_NEGATIVE}
UNION ALL SELECT 'close_positive', * FROM market_data WHERE close <= 0
"""

CHECK_RETURN_RANGE = f"""
SELECT stock, date, daily_return FROM {BARS_WITH_METRICS} WHERE abs(daily_return) > 30
"""

QUALITY_REPORT = f"""
WITH checks AS (
    SELECT unnest([
        'not_null_stock', 'not_null_open', 'not_null_high', 'not_null_low', 'not_null_close',
        'not_null_volume', 'not_null_date', 'unique_stock', 'unique_date', 'unique_stock_date',
        'date_not_future', 'close_not_negative', 'close_positive', 'daily_return_range'
    ]) AS check_name
), violations AS (
    SELECT 'not_null_' || column_name AS violated FROM ({CHECK_NOT_NULL})
    UNION ALL SELECT check_name FROM ({CHECK_UNIQUE})
    UNION ALL SELECT check_name FROM ({CHECK_EXPRESSION})
    UNION ALL SELECT 'daily_return_range' FROM ({CHECK_RETURN_RANGE})
)
SELECT check_name, count(violated) AS failures, failures = 0 AS passed
FROM checks LEFT JOIN violations ON violated = check_name GROUP BY check_name
"""

CLEAN_BARS = """
WITH tidied AS (
    SELECT * REPLACE (translate(
        trim(stock, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS stock)
    FROM market_data
), judged AS (
    SELECT *,
        CASE
            WHEN coalesce(stock, '') = '' OR date IS NULL
                OR open + high + low + close + volume IS NULL THEN 'MISSING_VALUE'
            WHEN date > TIMESTAMP '2025-03-31' THEN 'FUTURE_DATE'
            WHEN close <= 0 THEN 'BAD_CLOSE'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high OR volume < 0
                THEN 'BAD_RANGE'
        END AS fault
    FROM tidied
)
SELECT * EXCLUDE (fault),
    coalesce(fault, if(row_number() OVER best = 1, 'KEPT', 'DUPLICATE')) AS verdict
FROM judged
WINDOW best AS (PARTITION BY stock, date, fault
    ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC)
"""

MISSING_TRADING_DAYS = """
WITH covered AS (
    SELECT stock, trade_date AS day,
        lead(trade_date) OVER (PARTITION BY stock ORDER BY trade_date) AS next_day
    FROM market_data JOIN trading_days ON trade_date = CAST(date AS DATE)
    WHERE stock IS NOT NULL AND close IS NOT NULL AND trade_date <= DATE '2025-03-31'
    GROUP BY stock, trade_date
)
SELECT stock, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM covered JOIN trading_days ON trade_date > day AND trade_date < next_day
GROUP BY stock, day
"""

FILL_TRADING_DAYS = """
WITH observed AS (
    SELECT stock, trade_date AS observed_on, last(close ORDER BY date, close) AS close,
        lead(trade_date, 1, trade_date + 1) OVER (PARTITION BY stock ORDER BY trade_date) AS until
    FROM market_data JOIN trading_days ON trade_date = CAST(date AS DATE)
    WHERE stock IS NOT NULL AND close > 0 AND trade_date <= DATE '2025-03-31'
    GROUP BY stock, trade_date
)
SELECT stock, trade_date, close, observed_on, trade_date <> observed_on AS filled
FROM observed JOIN trading_days ON trade_date >= observed_on AND trade_date < until
"""

STALE_PRICE_RUNS = f"""
SELECT stock, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY stock, close ORDER BY date) AS spell,
        n = max(n) OVER (PARTITION BY stock) AS is_last
    FROM {DAILY_SERIES}
)
GROUP BY stock, close, spell HAVING bars >= 5
"""

CLASSIFY_RETURN_OUTLIERS = f"""
WITH moves AS (
    SELECT *, lag(daily_return) OVER series AS return_before,
        lag(close, 2) OVER series AS older, lead(close) OVER series AS later
    FROM {DAILY_SERIES} WINDOW series AS (PARTITION BY stock ORDER BY date)
)
SELECT stock, date, daily_return,
    CASE
        WHEN abs(return_before) > 30 AND abs((close - older) / older * 100) <= 30 THEN 'REBOUND'
        WHEN later IS NULL THEN 'UNCONFIRMED'
        WHEN abs((later - previous_close) / previous_close * 100) <= 30 THEN 'SPIKE'
        ELSE 'LEVEL_SHIFT'
    END AS kind
FROM moves WHERE abs(daily_return) > 30
"""

DECLARED_CHECKS = """
SELECT *,
    CASE WHEN failures = 0 THEN 'PASS' WHEN failures > 0 THEN 'FAIL' ELSE 'ERROR' END AS status
FROM (
    SELECT 'range_ordered' AS check_name, 'market_data' AS table_name, count(*) AS tested,
        count(*) FILTER (low > high) AS failures
    FROM market_data
    UNION ALL
    SELECT 'known_stock', 'market_data', count(*),
        count(stock) FILTER (stock NOT IN (SELECT stock FROM quote_feeds))
    FROM market_data
    UNION ALL
    SELECT 'vwap_filled', 'market_data', NULL, NULL
    UNION ALL
    SELECT 'close_filled', 'bar_deliveries', count(*), count(*) - count(close) FROM bar_deliveries
    UNION ALL
    SELECT 'delivery_once', 'bar_deliveries', count(*), count(*) FILTER (copy = 2)
    FROM (SELECT row_number() OVER (PARTITION BY delivery_id) AS copy FROM bar_deliveries)
    UNION ALL
    SELECT 'known_run', 'bar_deliveries', count(*),
        count(*) FILTER (run_id NOT IN (SELECT run_id FROM refresh_runs))
    FROM bar_deliveries
    UNION ALL
    SELECT 'one_open_version', 'market_data_snapshot', count(*), count(id) FILTER (copy = 2)
    FROM (
        SELECT id, row_number() OVER (PARTITION BY id) AS copy
        FROM market_data_snapshot WHERE valid_to IS NULL
    )
    UNION ALL
    SELECT 'bounds_ordered', 'issued_forecasts', count(*),
        count(*) FILTER (lower_bound > upper_bound)
    FROM issued_forecasts
)
"""
