"""DuckDB SQL equivalents of the individual ``steps``."""

from quotemill.plans.analysis_sql import BARS_WITH_METRICS, STG_MARKET_DATA
from quotemill.plans.forecasting_sql import ACTUALS, FORECAST_FIT, FORECAST_PREDICT
from quotemill.plans.history_sql import BAR_ID, RUN_TIME, TRACKED_BARS
from quotemill.plans.ingest_sql import (
    ENTRIES_WITHIN_BUDGET,
    INGEST_QUOTES,
    VALIDATE_QUOTE_DOCUMENTS,
)
from quotemill.plans.inputs_sql import SERIES_MEMBERS, TYPED_ENTRIES

BAR = "stock, open, high, low, close, volume, date"

PARSE_QUOTE_JSON = f"""
SELECT document_id, if(entries IS NULL, status, NULL) AS unreadable,
    CAST(entries AS INT) AS entry_count, entry_key AS first_key
FROM ({VALIDATE_QUOTE_DOCUMENTS})
LEFT JOIN (FROM {SERIES_MEMBERS} WHERE entry_no = 1) USING (document_id)
"""

TAG_SYMBOL = f"SELECT document_id, feed_id, entry_key, stock FROM {TYPED_ENTRIES}"

CAST_BARS = f"""
SELECT document_id, entry_no, {BAR},
    CASE
        WHEN date IS NULL THEN 'INVALID_DATE'
        WHEN open IS NULL THEN 'INVALID_OPEN'
        WHEN high IS NULL THEN 'INVALID_HIGH'
        WHEN low IS NULL THEN 'INVALID_LOW'
        WHEN close IS NULL THEN 'INVALID_CLOSE'
        WHEN volume IS NULL THEN 'INVALID_VOLUME'
    END AS fault
FROM {TYPED_ENTRIES}
"""

FIRST_N_PER_FEED = (
    f"SELECT document_id, entry_no, {BAR} FROM {TYPED_ENTRIES} WHERE entry_no <= 90"
)

SHARED_ROW_BUDGET = (
    f"SELECT run_id, document_id, entry_no, {BAR} FROM {ENTRIES_WITHIN_BUDGET}"
)

UNION_FEEDS = f"SELECT run_id, feed_id, {BAR} FROM {TYPED_ENTRIES} WHERE is_valid"

LOAD_FULL_REFRESH = INGEST_QUOTES

SCAN_MARKET_DATA = f"SELECT {BAR} FROM market_data"

MATERIALIZE_VIEW = (
    f"SELECT stock, date, close, previous_close, daily_return FROM {BARS_WITH_METRICS}"
)

MATERIALIZE_TABLE = STG_MARKET_DATA

PREVIOUS_CLOSE = f"SELECT stock, date, close, previous_close FROM {BARS_WITH_METRICS}"

DAILY_RETURN = f"SELECT stock, date, close, daily_return FROM {BARS_WITH_METRICS}"

NULLIF_SAFE_DIVIDE = f"""
SELECT *, close / nullif(previous_close, 0) AS growth FROM ({PREVIOUS_CLOSE})
"""

ABS_RETURN = (
    f"SELECT stock, date, abs(daily_return) AS abs_return FROM {BARS_WITH_METRICS}"
)

MOVING_AVG_7D = f"SELECT stock, date, close, moving_avg_7d FROM {BARS_WITH_METRICS}"

MOVING_AVG_30D = f"SELECT stock, date, close, moving_avg_30d FROM {BARS_WITH_METRICS}"

RECENCY_RANK = f"SELECT stock, date, close, recency_rank FROM {BARS_WITH_METRICS}"

LATEST_N_PER_STOCK = f"""
SELECT stock, date, close, CAST(recency_rank AS INT) AS recency_rank
FROM {BARS_WITH_METRICS} WHERE recency_rank <= 90
"""

PRICE_POSITION_7D = f"""
SELECT stock, date, close, moving_avg_7d, price_position_7d FROM {BARS_WITH_METRICS}
"""

PRICE_POSITION_30D = f"""
SELECT stock, date, close, moving_avg_30d, price_position_30d FROM {BARS_WITH_METRICS}
"""

JOIN_BARS_METRICS = f"""
SELECT stock, date, m.close, moving_avg_7d, moving_avg_30d
FROM market_data m LEFT JOIN (
    SELECT stock, date, moving_avg_7d, moving_avg_30d FROM {BARS_WITH_METRICS} WHERE recency_rank <= 90
) USING (stock, date)
"""

SNAPSHOT_KEY = f"SELECT {BAR_ID} AS id, stock, date FROM market_data"

STAMP_RUN_TIME = f"SELECT stock, date, close, {RUN_TIME} AS updated_at FROM market_data"

SNAPSHOT_SOURCE = f"SELECT * FROM {TRACKED_BARS}"

TRAINING_PROJECTION = "SELECT date, close, stock FROM market_data"

FORECAST_SKIP_BAD_SERIES = (
    f"SELECT stock, n, status FROM ({FORECAST_FIT}) WHERE status <> 'OK'"
)

FORECAST_INTERVALS = (
    f"SELECT *, upper_bound - lower_bound AS width FROM ({FORECAST_PREDICT})"
)

PERSIST_FORECAST = FORECAST_PREDICT

STRIP_SERIES_QUOTES = (
    """SELECT replace(series, '"', '') AS stock, * FROM issued_forecasts"""
)

ALIGN_WITH_NULLS = f"""
{ACTUALS}
UNION ALL SELECT stock, ts, NULL, forecast, lower_bound, upper_bound FROM ({STRIP_SERIES_QUOTES})
"""
