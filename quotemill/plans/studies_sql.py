"""DuckDB SQL equivalents of the ``studies`` jobs that produce exact results."""

from quotemill.plans.inputs_sql import DAILY_CLOSES, DAILY_SERIES

CALENDAR_MOVING_AVERAGES = f"""
SELECT a.stock, a.date, a.close,
    avg(b.close) FILTER (b.date > a.date - INTERVAL 7 DAY) AS avg_7_days,
    count(*) FILTER (b.date > a.date - INTERVAL 7 DAY) AS bars_7_days,
    avg(b.close) AS avg_30_days, count(*) AS bars_30_days
FROM {DAILY_CLOSES} a JOIN {DAILY_CLOSES} b
    ON b.stock = a.stock AND b.date <= a.date AND b.date > a.date - INTERVAL 30 DAY
GROUP BY a.stock, a.date, a.close
"""

RESAMPLE_BARS = """
WITH kept AS (
    FROM market_data
    WHERE stock IS NOT NULL AND date IS NOT NULL AND open + high + low IS NOT NULL
        AND close > 0 AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY stock, date
        ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC) = 1
)
SELECT stock, grain, CAST(date_trunc(grain, date) AS DATE) AS period_start,
    arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['WEEK', 'MONTH']) AS grain FROM kept) GROUP BY ALL
"""

MOVING_AVERAGE_CROSSOVERS = f"""
SELECT stock, date, if(moving_avg_7d - moving_avg_30d >= 1e-9, 'UP', 'DOWN') AS direction,
    close, moving_avg_7d, moving_avg_30d
FROM {DAILY_SERIES} WHERE n >= 31
QUALIFY direction <> lag(direction) OVER (PARTITION BY stock ORDER BY date)
"""

TREND_STREAKS = f"""
SELECT stock, min(date) AS start_date, max(date) AS end_date, price_position_30d, count(*) AS bars,
    arg_min(close, date) AS start_close, arg_max(close, date) AS end_close
FROM (
    SELECT *,
        if(close - moving_avg_30d >= 1e-9, 'ABOVE_30D_MA', 'BELOW_30D_MA') AS price_position_30d,
        n - row_number() OVER (PARTITION BY stock, price_position_30d ORDER BY date) AS spell
    FROM {DAILY_SERIES}
)
GROUP BY stock, price_position_30d, spell
"""

TREND_SIGNAL_BACKTEST = f"""
WITH signals AS (
    SELECT *, unnest(['ABOVE_7D_MA', 'ABOVE_30D_MA']) AS signal,
        close - unnest([moving_avg_7d, moving_avg_30d]) >= 1e-9 AS held
    FROM {DAILY_SERIES}
), steps AS (
    SELECT *, lead(close) OVER series AS later, lag(held, 1, false) OVER series AS held_before
    FROM signals WINDOW series AS (PARTITION BY stock, signal ORDER BY date)
    QUALIFY later IS NOT NULL
)
SELECT stock, signal, count(*) FILTER (held) AS held_steps,
    count(*) FILTER (held AND NOT held_before) AS entries,
    product(if(held, later / close, 1)) AS signal_growth,
    arg_max(later, date) / arg_min(close, date) AS hold_growth
FROM steps GROUP BY stock, signal
"""

ROLLING_VOLATILITY = f"""
SELECT *, daily_return / nullif(lag(volatility) OVER (PARTITION BY stock ORDER BY date), 0)
    AS return_score
FROM (
    SELECT stock, date, daily_return,
        CASE
            WHEN n <= 30 THEN NULL
            WHEN min(daily_return) OVER recent = max(daily_return) OVER recent THEN 0
            ELSE stddev_samp(daily_return) OVER recent
        END AS volatility
    FROM {DAILY_SERIES} WINDOW recent AS (PARTITION BY stock ORDER BY date ROWS 29 PRECEDING)
)
"""

STOCK_PERFORMANCE = f"""
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY stock ORDER BY date) AS peak,
        (peak - close) / peak * 100 AS drawdown
    FROM {DAILY_CLOSES}
)
SELECT stock, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
    (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) * 100 AS total_return,
    max(drawdown) AS max_drawdown,
    first(reached ORDER BY drawdown DESC, date) FILTER (drawdown > 0) AS peak_date,
    first(date ORDER BY drawdown DESC, date) FILTER (drawdown > 0) AS trough_date
FROM (SELECT *, min(date) OVER (PARTITION BY stock, peak) AS reached FROM falls) GROUP BY stock
"""

MARKET_BREADTH = f"""
SELECT date, count(*) AS stocks,
    count(*) FILTER (daily_return > 0) AS advancers,
    count(*) FILTER (daily_return < 0) AS decliners,
    count(*) FILTER (daily_return = 0) AS unchanged,
    count(*) FILTER (close - moving_avg_30d >= 1e-9) AS above_30d,
    median(daily_return) AS median_return,
    CAST(sum(advancers - decliners) OVER (ORDER BY date) AS BIGINT) AS advance_decline_line
FROM {DAILY_SERIES} GROUP BY date
"""

TOP_MOVERS = f"""
SELECT date, if(daily_return > 0, 'GAINER', 'LOSER') AS side,
    CAST(row_number() OVER ranking AS INT) AS place, stock, close, daily_return
FROM {DAILY_SERIES} WHERE daily_return <> 0 AND abs(daily_return) <= 30
WINDOW ranking AS (PARTITION BY date, daily_return > 0 ORDER BY abs(daily_return) DESC, stock)
QUALIFY place <= 10
"""

EQUAL_WEIGHT_INDEX = f"""
SELECT trade_date, count(*) AS members, avg(daily_return) AS mean_return,
    100 * product(1 + mean_return / 100) OVER (ORDER BY trade_date) AS index_level
FROM {DAILY_SERIES} JOIN trading_days ON date = trade_date
WHERE abs(daily_return) <= 30 GROUP BY trade_date
"""

STOCK_BETA = f"""
WITH ordinary AS (FROM {DAILY_SERIES} WHERE abs(daily_return) <= 30)
SELECT s.stock, count(*) AS pairs, regr_slope(s.daily_return, b.daily_return) AS beta,
    regr_intercept(s.daily_return, b.daily_return) AS alpha,
    if(count(DISTINCT s.daily_return) > 1, corr(s.daily_return, b.daily_return), NULL)
        AS correlation
FROM ordinary s JOIN ordinary b USING (date, previous_date)
WHERE b.stock = 'ZZIDX.XQA' AND s.stock <> b.stock
GROUP BY s.stock HAVING pairs >= 20 AND count(DISTINCT b.daily_return) > 1
"""

_WILDER_SMOOTHING_TEMPLATE = """CASE WHEN n >= 15 THEN list_reduce(
    list_prepend(list_avg({0}[2:15]), {0}[16:]), lambda mean, move: (13 * mean + move) / 14) END"""

TECHNICAL_INDICATORS = f"""
WITH bars AS (
    SELECT DISTINCT ON (stock, date) * FROM market_data
    WHERE stock IS NOT NULL AND date IS NOT NULL AND low > 0 AND close BETWEEN low AND high
        AND volume >= 0
    ORDER BY close DESC, volume DESC, high DESC, low DESC
), so_far AS (
    SELECT stock, date, close, count(*) OVER series AS n,
        list(greatest(close - p, 0)) OVER series AS gains,
        list(greatest(p - close, 0)) OVER series AS losses,
        list(greatest(high, p) - least(low, p)) OVER series AS ranges,
        sum(CASE WHEN close > p THEN volume WHEN close < p THEN -volume ELSE 0 END) OVER series
            AS balance
    FROM (SELECT *, lag(close) OVER (PARTITION BY stock ORDER BY date) AS p FROM bars)
    WINDOW series AS (PARTITION BY stock ORDER BY date)
)
SELECT stock, date, close, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi_14,
    {_WILDER_SMOOTHING_TEMPLATE.format("ranges")} AS atr_14, CAST(balance AS BIGINT) AS on_balance_volume
FROM (
    SELECT *, {_WILDER_SMOOTHING_TEMPLATE.format("gains")} AS gain, {_WILDER_SMOOTHING_TEMPLATE.format("losses")} AS loss FROM so_far
)
"""
