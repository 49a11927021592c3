"""DuckDB SQL equivalents of the ``history`` jobs."""

from quotemill.plans.analysis_sql import BARS_WITH_METRICS

RUN_TIME = "TIMESTAMP '2025-03-31 22:00:00'"
BAR_ID = "stock || '_' || strftime(date, '%Y-%m-%d %H:%M:%S')"

TRACKED_BARS = f"""(
    SELECT {BAR_ID} AS id, stock, date, close,
        if(recency_rank <= 90, moving_avg_7d, NULL) AS moving_avg_7d,
        if(recency_rank <= 90, moving_avg_30d, NULL) AS moving_avg_30d,
        {RUN_TIME} AS updated_at
    FROM {BARS_WITH_METRICS}
    QUALIFY id IS NOT NULL AND count(*) OVER (PARTITION BY id) = 1
)"""

SNAPSHOT_INITIAL = f"""
SELECT *, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM {TRACKED_BARS}
"""

SNAPSHOT_MERGE = f"""
WITH source AS ({SNAPSHOT_INITIAL})
SELECT * REPLACE (
    if(valid_to IS NULL AND updated_at < {RUN_TIME} AND id IN (SELECT id FROM source),
        {RUN_TIME}, valid_to) AS valid_to)
FROM market_data_snapshot
UNION ALL
SELECT * FROM source s
WHERE NOT EXISTS (
    FROM market_data_snapshot h
    WHERE h.id = s.id AND h.valid_to IS NULL AND h.updated_at >= {RUN_TIME})
"""

SNAPSHOT_CHANGED_ONLY = f"""
WITH source AS (
    SELECT {BAR_ID} AS id, stock, date, close FROM market_data WHERE id IS NOT NULL
), left_alone AS (
    SELECT id FROM source GROUP BY id HAVING count(*) > 1
    UNION
    SELECT id FROM market_data_snapshot
    WHERE id IS NOT NULL AND valid_to IS NULL AND updated_at >= {RUN_TIME}
)
SELECT id, stock, date, close, valid_from,
    if(valid_to IS NULL AND id IS NOT NULL AND id NOT IN (FROM left_alone) AND NOT EXISTS (
        FROM source s WHERE s.id = h.id AND s.close IS NOT DISTINCT FROM h.close),
        {RUN_TIME}, valid_to) AS valid_to
FROM market_data_snapshot h
UNION ALL
SELECT *, {RUN_TIME}, NULL FROM source s
WHERE id NOT IN (FROM left_alone) AND NOT EXISTS (
    FROM market_data_snapshot h
    WHERE h.id = s.id AND h.valid_to IS NULL AND h.close IS NOT DISTINCT FROM s.close)
"""

SNAPSHOT_REPLAY_RUNS = f"""
WITH loaded AS (
    SELECT {BAR_ID} AS id, * FROM bar_deliveries JOIN refresh_runs USING (run_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, id ORDER BY fetched_at DESC, delivery_id DESC) = 1
), averaged AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, stock ORDER BY date DESC) <= 90 AS recent,
        if(recent, avg(close) OVER (series ROWS 7 PRECEDING), NULL) AS moving_avg_7d,
        if(recent, avg(close) OVER (series ROWS 30 PRECEDING), NULL) AS moving_avg_30d
    FROM loaded
    WINDOW series AS (PARTITION BY run_id, stock ORDER BY date)
    QUALIFY run_id = min(run_id) OVER (PARTITION BY id, run_at)
)
SELECT id, stock, date, close, moving_avg_7d, moving_avg_30d, run_at AS updated_at,
    run_at AS valid_from, lead(run_at) OVER (PARTITION BY id ORDER BY run_at) AS valid_to
FROM averaged
"""

HISTORY_AS_OF = """
SELECT id, stock, date, close, moving_avg_7d, moving_avg_30d, valid_from
FROM market_data_snapshot
WHERE id IS NOT NULL AND valid_from <= TIMESTAMP '2025-03-10 18:51:47'
    AND coalesce(valid_to > TIMESTAMP '2025-03-10 18:51:47', true)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, close DESC,
    moving_avg_7d DESC, moving_avg_30d DESC, stock DESC, date DESC) = 1
"""

HISTORY_COMPACT = """
WITH versions AS (
    SELECT *, coalesce(valid_to, 'infinity') AS ends,
        dense_rank() OVER (ORDER BY id, stock, date, close, moving_avg_7d, moving_avg_30d) AS kind
    FROM market_data_snapshot WHERE id IS NOT NULL AND ends > valid_from
), starts AS (
    SELECT DISTINCT kind, valid_from AS period_start FROM versions v
    WHERE NOT EXISTS (
        FROM versions e
        WHERE e.kind = v.kind AND e.valid_from < v.valid_from AND e.ends >= v.valid_from)
)
SELECT id, stock, date, close, moving_avg_7d, moving_avg_30d, period_start AS valid_from,
    nullif(max(ends), 'infinity') AS valid_to, count(*) AS versions
FROM versions v ASOF JOIN starts s ON v.kind = s.kind AND v.valid_from >= s.period_start
GROUP BY ALL
"""

HISTORY_RETENTION = """
SELECT *, if(valid_to <= TIMESTAMP '2025-03-01', 'ARCHIVE', 'LIVE') AS tier
FROM market_data_snapshot
"""

HISTORY_INTEGRITY = """
SELECT id, count(*) AS versions,
    count(*) FILTER (valid_to IS NULL) AS open_versions,
    count(*) FILTER (valid_to <= valid_from) AS empty_periods,
    count(*) FILTER (coalesce(valid_to, 'infinity') > next_from) AS overlap_count,
    count(*) FILTER (valid_to < next_from) AS gap_count
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, valid_to) AS next_from
    FROM market_data_snapshot WHERE id IS NOT NULL
)
GROUP BY id HAVING open_versions <> 1 OR empty_periods > 0 OR overlap_count > 0 OR gap_count > 0
"""

HISTORY_RESTATEMENTS = """
SELECT id, valid_from AS changed_at, lag(valid_from) OVER versions AS previous_at,
    lag(close) OVER versions AS old_close, close AS new_close,
    (new_close - old_close) / nullif(old_close, 0) * 100 AS change_pct
FROM (SELECT id, valid_from, max(close) AS close FROM market_data_snapshot GROUP BY ALL)
WHERE id IS NOT NULL
WINDOW versions AS (PARTITION BY id ORDER BY valid_from)
QUALIFY previous_at IS NOT NULL AND old_close IS DISTINCT FROM new_close
"""

HISTORY_REPAIR = """
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to)
FROM (
    SELECT DISTINCT ON (id, valid_from) * FROM market_data_snapshot WHERE id IS NOT NULL
    ORDER BY updated_at DESC, close DESC, moving_avg_7d DESC, moving_avg_30d DESC, stock DESC,
        date DESC
)
"""
