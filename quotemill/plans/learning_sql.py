"""DuckDB SQL equivalents of the ``learning`` jobs whose results can be reproduced exactly."""

from quotemill.plans.inputs_sql import DAILY_CLOSES, DAILY_SERIES

EXPONENTIAL_MOVING_AVERAGES = f"""
SELECT stock, date, close,
    list_reduce(so_far, lambda ema, price: 2 / 8 * price + (1 - 2 / 8) * ema) AS ema_7,
    list_reduce(so_far, lambda ema, price: 2 / 31 * price + (1 - 2 / 31) * ema) AS ema_30
FROM (SELECT *, list(close) OVER (PARTITION BY stock ORDER BY date) AS so_far FROM {DAILY_CLOSES})
"""

ADAPTIVE_RETURN_LIMITS = f"""
WITH RECURSIVE passes AS (
    SELECT stock, count(*) AS return_count, 0 AS rounds, list(daily_return) AS kept
    FROM {DAILY_SERIES} WHERE daily_return IS NOT NULL GROUP BY stock HAVING count(*) >= 20
    UNION ALL
    SELECT stock, return_count, rounds + 1, inside
    FROM (
        SELECT *, list_filter(kept, lambda r: r BETWEEN centre - reach AND centre + reach) AS inside
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) AS reach FROM passes)
    )
    WHERE len(inside) < len(kept) AND reach > 0
)
SELECT stock, return_count, rounds, return_count - len(kept) AS outliers,
    list_avg(kept) - 3 * list_stddev_samp(kept) AS lower_limit,
    list_avg(kept) + 3 * list_stddev_samp(kept) AS upper_limit
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY stock)
"""
