"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from quotemill.plans.inputs_sql import (
    DOCUMENT_MEMBERS,
    DOCUMENT_SERIES,
    ENTRY_MEMBERS,
    TYPED_ENTRIES,
)

ENTRIES_WITHIN_BUDGET = f"""(
    WITH RECURSIVE sizes AS MATERIALIZED (
        SELECT run_id, document_id, len(list_distinct(json_keys(series))) AS size,
            row_number() OVER (PARTITION BY run_id ORDER BY feed_id, document_id) AS place
        FROM {DOCUMENT_SERIES} JOIN quote_documents USING (document_id)
    ), filling AS (
        SELECT run_id, document_id, place, least(size, 90) AS taken, least(size, 90) AS held
        FROM sizes WHERE place = 1
        UNION ALL
        SELECT s.run_id, s.document_id, s.place,
            least(s.size, 90 * s.place - f.held), least(f.held + s.size, 90 * s.place)
        FROM filling f JOIN sizes s ON s.run_id = f.run_id AND s.place = f.place + 1
    )
    SELECT entries.* FROM {TYPED_ENTRIES} entries JOIN filling USING (document_id)
    WHERE entry_no <= taken
)"""

INGEST_QUOTES = f"""
SELECT stock, open, high, low, close, volume, date
FROM {ENTRIES_WITHIN_BUDGET}
WHERE is_valid AND run_id = (SELECT max(run_id) FROM quote_documents)
"""

LOAD_ALL_OR_NOTHING = f"""
WITH documents AS (
    SELECT run_id, count(*) FILTER (series IS NULL) AS unreadable_documents
    FROM quote_documents LEFT JOIN {DOCUMENT_SERIES} USING (document_id) GROUP BY run_id
), runs AS (
    SELECT run_id, unreadable_documents, count(entry_no) AS batch_entries,
        count(*) FILTER (NOT is_valid) AS invalid_entries,
        if(unreadable_documents + invalid_entries = 0, 'COMMITTED', 'ROLLED_BACK') AS status
    FROM documents LEFT JOIN {ENTRIES_WITHIN_BUDGET} USING (run_id)
    GROUP BY run_id, unreadable_documents
)
SELECT *,
    max(run_id) FILTER (status = 'COMMITTED') OVER so_far AS published_run_id,
    arg_max(batch_entries, run_id) FILTER (status = 'COMMITTED') OVER so_far AS published_rows
FROM runs WINDOW so_far AS (ORDER BY run_id)
"""

BACKFILL_FROM_DOCUMENTS = f"""
SELECT stock, open, high, low, close, volume, date, document_id,
    count(*) OVER (PARTITION BY stock, date) AS reports
FROM {TYPED_ENTRIES} WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY fetched_at DESC, document_id DESC) = 1
"""

SCAN_QUOTE_DOCUMENTS = """
SELECT document_id, stock, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM quote_documents
WHERE body <> '' AND run_id = (SELECT max(run_id) FROM quote_documents)
"""

FLATTEN_DAILY_SERIES = f"""
SELECT document_id, entry_no, entry_key, stock, open, high, low, close, volume, date
FROM {TYPED_ENTRIES}
"""

VALIDATE_QUOTE_DOCUMENTS = rf"""
WITH counted AS (
    SELECT document_id, count(entry_no) AS entries,
        count(*) FILTER (NOT is_valid) AS invalid_entries,
        max(date) FILTER (is_valid) AS newest_date
    FROM {DOCUMENT_SERIES} LEFT JOIN {TYPED_ENTRIES} USING (document_id) GROUP BY document_id
)
SELECT document_id,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'EMPTY_BODY'
        WHEN NOT json_valid(body) THEN 'MALFORMED'
        WHEN entries IS NULL THEN 'NO_SERIES'
        WHEN entries = 0 THEN 'EMPTY_SERIES'
        WHEN invalid_entries > 0 THEN 'BAD_ENTRIES'
        ELSE 'OK'
    END AS status,
    entries, invalid_entries, newest_date
FROM quote_documents LEFT JOIN counted USING (document_id)
"""

QUOTE_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT document_id, 'DOCUMENT' AS scope, key, type, key = 'Time Series (Daily)' AS known
    FROM {DOCUMENT_MEMBERS}
    UNION ALL
    SELECT document_id, 'ENTRY', key, type,
        key IN ('1. open', '2. high', '3. low', '4. close', '5. volume')
    FROM {ENTRY_MEMBERS}
)
SELECT run_id, scope, key AS member_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
        ELSE 'number'
    END AS value_type,
    count(*) AS occurrences, count(DISTINCT document_id) AS documents, known
FROM members JOIN quote_documents USING (document_id) GROUP BY ALL
"""

FEED_FRESHNESS = f"""
WITH good AS (
    SELECT feed_id, max(fetched_at) AS last_good_at, CAST(max(date) AS DATE) AS newest_date
    FROM {TYPED_ENTRIES} WHERE is_valid GROUP BY feed_id
), feeds AS (
    SELECT feed_id, f.stock, count(document_id) AS documents, last_good_at,
        count(document_id) FILTER (coalesce(fetched_at > last_good_at, true)) AS failures_since,
        newest_date
    FROM quote_feeds f LEFT JOIN good USING (feed_id) LEFT JOIN quote_documents USING (feed_id)
    GROUP BY ALL
)
SELECT *, if(newest_date IS NULL, NULL, (
    SELECT count(*) FROM trading_days
    WHERE trade_date > newest_date AND trade_date <= DATE '2025-04-25')) AS days_behind
FROM feeds
"""
