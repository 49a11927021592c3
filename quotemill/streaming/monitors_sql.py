"""DuckDB reference queries for the expected final output of the ``monitors`` streams."""

STREAM_QUALITY_WINDOWS = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (stock IS NULL OR date IS NULL OR open + high + low + close + volume IS NULL)
        AS incomplete,
    count(*) FILTER (close <= 0) AS not_positive,
    count(*) FILTER (date > fetched_at) AS future_dated,
    count(*) FILTER (received_at - fetched_at > INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM bar_deliveries) GROUP BY ALL
"""

STREAM_SILENT_FEEDS = """
SELECT feed_id, fetched_at AS silent_from,
    lead(fetched_at) OVER (PARTITION BY feed_id ORDER BY fetched_at) AS resumed_at,
    epoch(coalesce(resumed_at, max(fetched_at) OVER ()) - fetched_at) / 3600 AS silent_hours
FROM (SELECT DISTINCT feed_id, fetched_at FROM bar_deliveries)
QUALIFY silent_hours > 72
"""

STREAM_FORECAST_BREACHES = """
WITH intervals AS (
    SELECT replace(series, '"', '') AS stock, ts AS date, issued_at, lower_bound, upper_bound
    FROM issued_forecasts WHERE forecast IS NOT NULL AND lower_bound <= upper_bound
    QUALIFY row_number() OVER (PARTITION BY stock, ts
        ORDER BY issued_at DESC, forecast DESC, upper_bound DESC, lower_bound DESC) = 1
)
SELECT DISTINCT delivery_id, stock, date, close, issued_at, lower_bound, upper_bound,
    if(close < lower_bound, 'BELOW', 'ABOVE') AS side
FROM bar_deliveries JOIN intervals USING (stock, date)
WHERE close < lower_bound OR close > upper_bound
"""
