"""DuckDB SQL equivalents of the ``deliveries`` jobs."""

from quotemill.plans.inputs_sql import CURRENT_DELIVERIES

UPSERT_BARS = f"""
SELECT stock, open, high, low, close, volume, date, 'KEPT' AS outcome
FROM market_data ANTI JOIN bar_deliveries USING (stock, date)
UNION ALL
SELECT stock, open, high, low, close, volume, date,
    if(EXISTS (FROM market_data m WHERE m.stock = d.stock AND m.date = d.date),
        'REPLACED', 'INSERTED')
FROM {CURRENT_DELIVERIES} d
"""

LOAD_DIFF = """
WITH bars AS (
    SELECT feed_id, run_id, stock, date, to_json((open, high, low, close, volume)) AS bar
    FROM bar_deliveries WHERE stock IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, run_id, stock, date ORDER BY fetched_at DESC, delivery_id DESC) = 1
), loads AS (
    SELECT feed_id, run_id,
        lag(run_id) OVER (PARTITION BY feed_id ORDER BY run_id) AS previous_run_id
    FROM bars GROUP BY feed_id, run_id
), newer AS (
    SELECT loads.*, stock, date, bar AS new_bar FROM loads JOIN bars USING (feed_id, run_id)
), older AS (
    SELECT l.feed_id, l.run_id, stock, date, bar AS old_bar
    FROM loads l JOIN bars b ON b.feed_id = l.feed_id AND b.run_id = l.previous_run_id
)
SELECT feed_id, run_id, max(previous_run_id) AS previous_run_id,
    count(*) FILTER (old_bar IS NULL) AS added,
    count(*) FILTER (new_bar IS NULL) AS dropped,
    count(*) FILTER (old_bar <> new_bar) AS changed,
    count(*) FILTER (old_bar = new_bar) AS unchanged
FROM newer FULL JOIN older USING (feed_id, run_id, stock, date) GROUP BY ALL
"""

RECONCILE_CLOSES = """
WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY stock, date, close) AS votes
    FROM (SELECT DISTINCT * FROM bar_deliveries)
    WHERE stock IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)
SELECT stock, date, count(*) AS reports, count(DISTINCT feed_id) AS feeds,
    count(DISTINCT close) AS distinct_closes, min(close) AS min_close, max(close) AS max_close,
    last(close ORDER BY votes, fetched_at, delivery_id) AS consensus_close,
    max(votes) AS consensus_reports
FROM reports GROUP BY stock, date HAVING distinct_closes > 1
"""
