"""DuckDB subqueries shared by the SQL equivalents of several job modules."""

DAILY_CLOSES = """(
    SELECT stock, date, max(close) AS close
    FROM market_data
    WHERE stock IS NOT NULL AND date IS NOT NULL AND close > 0
    GROUP BY stock, date
)"""

DAILY_SERIES = f"""(
    SELECT *,
        row_number() OVER series AS n,
        lag(date) OVER series AS previous_date,
        lag(close) OVER series AS previous_close,
        (close - previous_close) / previous_close * 100 AS daily_return,
        avg(close) OVER (series ROWS 7 PRECEDING) AS moving_avg_7d,
        avg(close) OVER (series ROWS 30 PRECEDING) AS moving_avg_30d
    FROM {DAILY_CLOSES}
    WINDOW series AS (PARTITION BY stock ORDER BY date)
)"""

CURRENT_DELIVERIES = """(
    SELECT * FROM bar_deliveries
    WHERE stock IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock, date ORDER BY fetched_at DESC, delivery_id DESC) = 1
)"""

DOCUMENT_MEMBERS = r"""(
    SELECT *, json_type(value) AS type FROM (
        SELECT document_id, unnest(json_keys(body)) AS key, unnest(body -> '$.*') AS value,
            generate_subscripts(json_keys(body), 1) AS place
        FROM quote_documents WHERE json_valid(body) AND regexp_matches(body, '^\s*{')
    )
    QUALIFY place = max(place) OVER (PARTITION BY document_id, key)
)"""

DOCUMENT_SERIES = f"""(
    SELECT document_id, value AS series FROM {DOCUMENT_MEMBERS}
    WHERE key = 'Time Series (Daily)' AND type = 'OBJECT'
)"""

SERIES_MEMBERS = f"""(
    SELECT document_id, entry_key, arg_max_null(value, place) AS fields,
        CAST(row_number() OVER (PARTITION BY document_id ORDER BY min(place)) AS INT) AS entry_no
    FROM (
        SELECT document_id, unnest(json_keys(series)) AS entry_key,
            unnest(series -> '$.*') AS value, generate_subscripts(json_keys(series), 1) AS place
        FROM {DOCUMENT_SERIES}
    )
    GROUP BY document_id, entry_key
)"""

ENTRY_MEMBERS = f"""(
    SELECT document_id, entry_no, key, value ->> '$' AS text, json_type(value) AS type FROM (
        SELECT document_id, entry_no, unnest(json_keys(fields)) AS key,
            unnest(fields -> '$.*') AS value, generate_subscripts(json_keys(fields), 1) AS place
        FROM {SERIES_MEMBERS} WHERE json_type(fields) = 'OBJECT'
    )
    QUALIFY place = max(place) OVER (PARTITION BY document_id, entry_no, key)
)"""

TYPED_ENTRIES = rf"""(
    WITH numbers AS (
        SELECT *,
            TRY_CAST(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DOUBLE) AS price,
            TRY_CAST(regexp_extract(text, '^-?\d+$') AS BIGINT) AS whole
        FROM {ENTRY_MEMBERS}
    ), bars AS (
        SELECT document_id, entry_no,
            max(price) FILTER (key = '1. open') AS open,
            max(price) FILTER (key = '2. high') AS high,
            max(price) FILTER (key = '3. low') AS low,
            max(price) FILTER (key = '4. close') AS close,
            max(whole) FILTER (key = '5. volume') AS volume
        FROM numbers GROUP BY ALL
    )
    SELECT document_id, run_id, feed_id, fetched_at, stock, entry_no, entry_key,
        open, high, low, close, volume,
        TRY_CAST(regexp_extract(entry_key, '^\d{{4}}-\d\d-\d\d$') AS TIMESTAMP) AS date,
        open + high + low + close + volume IS NOT NULL AND date IS NOT NULL AS is_valid
    FROM {SERIES_MEMBERS}
    LEFT JOIN bars USING (document_id, entry_no)
    JOIN quote_documents USING (document_id)
)"""
