"""DuckDB SQL equivalents of the ``forecasting`` jobs."""

from quotemill.plans.inputs_sql import DAILY_CLOSES, DAILY_SERIES

MARGIN = "1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1)))"
BOUNDED_FORECAST = f"""
    last_close + h * drift AS forecast,
    forecast - {MARGIN} AS lower_bound, forecast + {MARGIN} AS upper_bound"""

USABLE_CLOSES = """(
    SELECT stock, date, close, close - lag(close) OVER (PARTITION BY stock ORDER BY date) AS change
    FROM market_data WHERE stock IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)"""

RUNNING_FITS = f"""(
    SELECT *, close AS last_close, (close - first(close) OVER so_far) / nullif(n - 1, 0) AS drift,
        stddev_samp(close - previous_close) OVER so_far AS sigma
    FROM {DAILY_SERIES} WINDOW so_far AS (PARTITION BY stock ORDER BY date)
)"""

FORECASTS_WITH_ACTUALS = f"""(
    SELECT f.*, c.close AS actual, CAST(ts::DATE - issued_at::DATE AS INT) AS lead_days
    FROM (SELECT DISTINCT * FROM issued_forecasts) f
    LEFT JOIN {DAILY_CLOSES} c ON c.stock = replace(series, '"', '') AND c.date = ts
    WHERE series IS NOT NULL AND ts IS NOT NULL AND forecast IS NOT NULL
)"""

ACTUALS = """
SELECT stock, date, close AS actual,
    NULL::DOUBLE AS forecast, NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
FROM market_data
"""

FORECAST_FIT = f"""
WITH series AS (
    SELECT stock, count(date) AS n, max(date) AS last_date,
        arg_min(close, date) AS oldest, arg_max(close, date) AS newest,
        stddev_samp(change) AS scatter,
        CASE
            WHEN count(DISTINCT date) < n THEN 'REPEATED_DATES'
            WHEN n < 3 THEN 'TOO_SHORT'
            ELSE 'OK'
        END AS status
    FROM (SELECT DISTINCT stock FROM market_data WHERE stock IS NOT NULL)
    LEFT JOIN {USABLE_CLOSES} USING (stock) GROUP BY stock
)
SELECT stock, n, last_date, if(status = 'OK', newest, NULL) AS last_close,
    if(status = 'OK', (newest - oldest) / (n - 1), NULL) AS drift,
    if(status = 'OK', scatter, NULL) AS sigma, status
FROM series
"""

FORECAST_PREDICT = f"""
SELECT stock AS series, last_date + to_days(h) AS ts, {BOUNDED_FORECAST}
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS h FROM ({FORECAST_FIT}) WHERE status = 'OK')
"""

FORECAST_MARKET_DATA = f"""
{ACTUALS}
UNION ALL
SELECT stock, last_date + to_days(h), NULL, forecast, forecast - margin, forecast + margin
FROM (
    SELECT *, drift * drift * (n - 1) AS signal,
        last_close + if(drift = 0, 0, h * drift * signal / (signal + 9 * sigma ^ 2)) AS forecast,
        1.959963984540054 * sqrt(sigma ^ 2 * h * (1 + h / (n - 1)) + 2 * echo * (h - 1)) AS margin
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS h FROM ({FORECAST_FIT}) WHERE status = 'OK')
    JOIN (
        SELECT stock, greatest(covar_pop(change, earlier), 0) AS echo
        FROM (
            SELECT *, lag(change) OVER (PARTITION BY stock ORDER BY date) AS earlier
            FROM {USABLE_CLOSES})
        GROUP BY stock
    ) USING (stock)
)
"""

FORECAST_EVALUATE = f"""
WITH numbered AS (
    SELECT *, 8 - row_number() OVER (PARTITION BY stock ORDER BY date DESC) AS h
    FROM {USABLE_CLOSES} WINDOW whole AS (PARTITION BY stock)
    QUALIFY count(*) OVER whole >= 10 AND count(*) OVER whole = count(DISTINCT date) OVER whole
), fits AS (
    SELECT stock, count(*) AS n, arg_max(close, date) AS last_close,
        (last_close - arg_min(close, date)) / (n - 1) AS drift, stddev_samp(change) AS sigma
    FROM numbered WHERE h < 1 GROUP BY stock
), trials AS (
    SELECT stock, n, close, {BOUNDED_FORECAST}, abs(close - forecast) AS miss
    FROM fits JOIN numbered USING (stock) WHERE h >= 1
)
SELECT stock, n AS train_rows, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
    avg(100 * miss / nullif(abs(close), 0)) AS mape,
    avg(200 * miss / nullif(abs(close) + abs(forecast), 0)) AS smape,
    count(*) FILTER (close BETWEEN lower_bound AND upper_bound) / 7 AS coverage
FROM trials GROUP BY stock, n
"""

FORECAST_BACKTEST = f"""
WITH forecasts AS (
    SELECT stock, h, n + h AS n, last_close, {BOUNDED_FORECAST}
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS h FROM {RUNNING_FITS} WHERE n >= 3)
)
SELECT stock, h AS step, count(*) AS origins,
    avg(abs(close - forecast)) AS mae, avg(abs(close - last_close)) AS naive_mae,
    count(*) FILTER (close BETWEEN lower_bound - 1e-6 AND upper_bound + 1e-6) AS covered
FROM forecasts JOIN {DAILY_SERIES} USING (stock, n) GROUP BY stock, h
"""

FORECAST_MODEL_SELECTION = f"""
WITH predictions AS (
    SELECT stock, n + 1 AS n, unnest([1, 2, 3, 4]) AS preference,
        unnest(['LAST', 'DRIFT', 'MEAN_8', 'MEAN_31']) AS method,
        unnest([close, close + drift, moving_avg_7d, moving_avg_30d]) AS predicted
    FROM {RUNNING_FITS} fits WHERE fits.n >= 31
), scores AS (
    SELECT stock, count(close) AS trials, method, avg(abs(close - predicted)) AS mae,
        arg_max(predicted, n) AS forecast, preference
    FROM predictions LEFT JOIN {DAILY_SERIES} USING (stock, n) GROUP BY ALL
)
SELECT * EXCLUDE (preference)
FROM (FROM scores QUALIFY mae <= min(mae) OVER (PARTITION BY stock) + 1e-9)
QUALIFY preference = min(preference) OVER (PARTITION BY stock)
"""

STOCK_OUTLOOK = f"""
SELECT stock, date, close, moving_avg_7d, moving_avg_30d, {BOUNDED_FORECAST}
FROM (SELECT *, if(n >= 3, 7, NULL) AS h FROM {RUNNING_FITS})
QUALIFY n = max(n) OVER (PARTITION BY stock)
"""

UNION_ACTUAL_FORECAST = f"""
{ACTUALS}
UNION ALL
SELECT replace(series, '"', '') AS stock, ts, NULL, forecast, lower_bound, upper_bound
FROM issued_forecasts QUALIFY issued_at = max(issued_at) OVER (PARTITION BY stock)
"""

FORECAST_ACCURACY = f"""
SELECT issued_at, lead_days, count(*) AS forecasts, count(actual) AS matched,
    avg(100 * abs(forecast - actual) / actual) AS mape,
    avg(100 * (forecast - actual) / actual) AS bias,
    avg((lower_bound <= actual)::INT * (actual <= upper_bound)::INT) AS coverage
FROM {FORECASTS_WITH_ACTUALS} GROUP BY ALL
"""

FORECAST_INTERVAL_CALIBRATION = f"""
SELECT lead_days, count(*) AS scored, avg((score <= 1)::INT) AS share_within,
    list(score ORDER BY score)[(95 * scored + 99) // 100] AS width_factor
FROM (
    SELECT lead_days, abs(actual - forecast) / ((upper_bound - lower_bound) / 2) AS score
    FROM {FORECASTS_WITH_ACTUALS} WHERE actual IS NOT NULL AND upper_bound > lower_bound
)
GROUP BY lead_days
"""

FORECAST_KNOWN_CLOSE = """
SELECT i.stock, issued_at, date AS known_date, close AS known_close, valid_from AS known_since
FROM (
    SELECT DISTINCT replace(series, '"', '') AS stock, issued_at
    FROM issued_forecasts WHERE series IS NOT NULL
) i
LEFT JOIN market_data_snapshot h ON h.stock = i.stock AND close IS NOT NULL AND date <= issued_at
    AND valid_from <= issued_at AND coalesce(valid_to, 'infinity') > issued_at
QUALIFY row_number() OVER (
    PARTITION BY i.stock, issued_at ORDER BY date DESC, valid_from DESC, close DESC) = 1
"""

FORECAST_RANKING_BACKTEST = f"""
WITH closes AS MATERIALIZED {DAILY_CLOSES}, calls AS (
    SELECT DISTINCT ON (1, 2) replace(series, '"', '') AS stock, issued_at, ts, forecast
    FROM issued_forecasts WHERE series IS NOT NULL AND ts IS NOT NULL AND forecast IS NOT NULL
    ORDER BY ts DESC, forecast DESC
), prices AS (
    SELECT stock, issued_at, forecast,
        arg_max(close, date) FILTER (date <= issued_at) AS bought,
        arg_max(close, date) FILTER (date > issued_at AND date <= ts) AS sold
    FROM calls JOIN closes USING (stock) GROUP BY stock, issued_at, forecast
), returns AS (
    SELECT *, (forecast - bought) / bought * 100 AS expected,
        (sold - bought) / bought * 100 AS realised
    FROM prices WHERE abs(expected) <= 30 AND abs(realised) <= 30
)
SELECT issued_at, quintile, count(*) AS stocks, avg(expected) AS mean_expected,
    avg(realised) AS mean_realised, count(*) FILTER (realised > 0) AS risers
FROM (
    SELECT *, CAST(
        5 * (row_number() OVER (PARTITION BY issued_at ORDER BY expected, stock) - 1)
        // count(*) OVER (PARTITION BY issued_at) + 1 AS INT) AS quintile
    FROM returns
)
GROUP BY issued_at, quintile
"""
