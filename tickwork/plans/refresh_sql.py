"""Reference SQL (DuckDB dialect) for the refresh jobs of :mod:`tickwork.plans.refresh`.

Standalone statements over views named after the tables; they restate each
job's result in plain SQL as an independent check of the Spark plans.
"""

from __future__ import annotations

from tickwork.plans.bars_sql import LOADED_BARS_SQL, indicators_sql

# Landed deliveries as typed daily bars, one row per (batch_id, seq).
TYPED_LANDED_SQL = """
SELECT DISTINCT ON (batch_id, seq) batch_id, seq::INT AS seq, landed_at, symbol, ts::DATE AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume::BIGINT AS volume
FROM landed_bars
"""

LANDED_BARS_TYPED_SQL = TYPED_LANDED_SQL

REQUESTS_SQL = """
SELECT request_id, symbol AS raw_symbol, upper(trim(symbol)) AS symbol, as_of FROM refresh_requests
"""

EXCEPTIONS_SQL = "SELECT DISTINCT date, lower(trim(kind)) AS kind FROM session_exceptions"

FULL_DAY_GATE_SQL = f"""
SELECT request_id, symbol, as_of FROM ({REQUESTS_SQL})
WHERE isodow(as_of) <= 5
  AND as_of NOT IN (SELECT date FROM ({EXCEPTIONS_SQL}) WHERE kind IN ('holiday', 'early_close'))
"""

STORED_LAST_DATE_SQL = f"""
WITH b AS ({LOADED_BARS_SQL}),
r AS (SELECT DISTINCT symbol FROM ({REQUESTS_SQL}))
SELECT r.symbol, coalesce(max(b.date), DATE '2000-01-01') AS last_date, count(b.date) > 0 AS has_history
FROM r LEFT JOIN b ON b.symbol = r.symbol GROUP BY r.symbol
"""

WINDOWS_SQL = f"""
SELECT g.request_id, g.symbol, g.as_of, l.last_date + 1 AS fetch_start, g.as_of + 1 AS fetch_end
FROM ({FULL_DAY_GATE_SQL}) g JOIN ({STORED_LAST_DATE_SQL}) l ON l.symbol = g.symbol
WHERE l.last_date + 1 <= g.as_of
"""

FETCH_WINDOWS_SQL = f"SELECT request_id, symbol, fetch_start::DATE AS fetch_start, fetch_end::DATE AS fetch_end FROM ({WINDOWS_SQL})"

LANDED_RANGE_SCAN_SQL = f"""
SELECT w.request_id, w.symbol, t.date, t.batch_id, t.seq, t.landed_at, t.open, t.high, t.low, t.close, t.volume
FROM ({WINDOWS_SQL}) w JOIN ({TYPED_LANDED_SQL}) t
  ON t.symbol = w.symbol AND t.date >= w.fetch_start AND t.date < w.fetch_end
"""

# Newest fetched row per (symbol, date) inside any window of the symbol.
ADDITIONS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT t.*, row_number() OVER (PARTITION BY t.symbol, t.date ORDER BY t.landed_at DESC, t.batch_id DESC, t.seq DESC) AS rn
  FROM ({TYPED_LANDED_SQL}) t
  WHERE EXISTS (SELECT 1 FROM ({WINDOWS_SQL}) w
                WHERE w.symbol = t.symbol AND t.date >= w.fetch_start AND t.date < w.fetch_end))
WHERE rn = 1
"""

REFRESH_INCREMENTAL_SQL = f"""
SELECT * FROM ({LOADED_BARS_SQL}) UNION ALL SELECT * FROM ({ADDITIONS_SQL})
"""

CHANGED_SYMBOLS_SQL = f"""
WITH b AS ({LOADED_BARS_SQL}), a AS ({ADDITIONS_SQL}),
before AS (SELECT symbol, count(*) AS n FROM b GROUP BY symbol)
SELECT a.symbol, coalesce(max(before.n), 0) AS bars_before, coalesce(max(before.n), 0) + count(*) AS bars_after,
       min(a.date) AS first_new_date, max(a.date) AS last_new_date
FROM a LEFT JOIN before ON before.symbol = a.symbol GROUP BY a.symbol
"""

REFRESH_REQUEST_OUTCOMES_SQL = f"""
WITH r AS ({REQUESTS_SQL}), g AS ({FULL_DAY_GATE_SQL}), w AS ({WINDOWS_SQL}), t AS ({TYPED_LANDED_SQL}),
days AS (SELECT w.request_id, count(DISTINCT t.date) AS n FROM w JOIN t
         ON t.symbol = w.symbol AND t.date >= w.fetch_start AND t.date < w.fetch_end GROUP BY w.request_id)
SELECT r.request_id, r.symbol, r.as_of,
  CASE WHEN r.request_id NOT IN (SELECT request_id FROM g) THEN 'gated'
       WHEN r.request_id NOT IN (SELECT request_id FROM w) THEN 'current'
       WHEN coalesce(days.n, 0) > 0 THEN 'fetched' ELSE 'empty' END AS outcome,
  coalesce(days.n, 0) AS fetched_days
FROM r LEFT JOIN days ON days.request_id = r.request_id
"""

UNKNOWN_SYMBOL_REQUESTS_SQL = f"""
SELECT request_id, raw_symbol, symbol, as_of FROM ({REQUESTS_SQL}) r
WHERE r.symbol NOT IN (SELECT symbol FROM ({LOADED_BARS_SQL}))
  AND r.symbol NOT IN (SELECT symbol FROM ({TYPED_LANDED_SQL}))
"""

LATE_DELIVERIES_SQL = f"""
SELECT t.batch_id, t.seq, t.symbol, t.date, t.landed_at, (t.landed_at::DATE - t.date)::INT AS days_late,
       coalesce(b.symbol IS NOT NULL AND NOT (
         t.open IS NOT DISTINCT FROM b.open AND t.high IS NOT DISTINCT FROM b.high AND
         t.low IS NOT DISTINCT FROM b.low AND t.close IS NOT DISTINCT FROM b.close AND
         t.volume IS NOT DISTINCT FROM b.volume), false) AS revised
FROM ({TYPED_LANDED_SQL}) t LEFT JOIN ({LOADED_BARS_SQL}) b ON b.symbol = t.symbol AND b.date = t.date
WHERE t.landed_at::DATE - t.date > 7
"""

# Stored rows (priority 0) and typed landed rows (priority 1) with their delivery order.
_VERSIONS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, 'stored' AS source, 0 AS priority,
       NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS batch_id, NULL::INT AS seq
FROM ({LOADED_BARS_SQL})
UNION ALL
SELECT symbol, date, open, high, low, close, volume, 'landed', 1, landed_at, batch_id, seq
FROM ({TYPED_LANDED_SQL})
"""

MERGE_KEEP_LAST_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, source FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
    ORDER BY priority DESC, landed_at DESC, batch_id DESC, seq DESC) AS rn FROM ({_VERSIONS_SQL}))
WHERE rn = 1
"""

MERGE_KEEP_FIRST_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, source FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
    ORDER BY priority ASC, landed_at ASC, batch_id ASC, seq ASC) AS rn FROM ({_VERSIONS_SQL}))
WHERE rn = 1
"""

MERGE_CONFLICTS_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
f AS ({MERGE_KEEP_FIRST_SQL}), l AS ({MERGE_KEEP_LAST_SQL}),
g AS (SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS versions,
             count(*) FILTER (WHERE priority = 1) AS deliveries
      FROM v GROUP BY symbol, date)
SELECT g.symbol, g.date, g.versions, g.deliveries, f.close AS first_close, l.close AS last_close
FROM g JOIN f USING (symbol, date) JOIN l USING (symbol, date)
WHERE g.versions >= 2
"""

_SERIES = "'$.\"Time Series (Daily)\"'"

PAYLOAD_VALIDATE_SQL = f"""
SELECT response_id, symbol, fetched_at, status, reject_reason IS NULL AS accepted, reject_reason FROM (
  SELECT *, CASE WHEN status <> 200 THEN 'bad_status'
                 WHEN body IS NULL OR NOT json_valid(body) THEN 'no_series'
                 WHEN json_type(body) <> 'OBJECT' THEN 'no_series'
                 WHEN coalesce(json_type(body, {_SERIES}), 'NULL') <> 'OBJECT' THEN 'no_series' END AS reject_reason
  FROM api_responses)
"""

_ACCEPTED_SQL = f"""
SELECT a.* FROM api_responses a JOIN ({PAYLOAD_VALIDATE_SQL}) v USING (response_id) WHERE v.accepted
"""

PAYLOAD_BARS_SQL = f"""
SELECT a.response_id, a.symbol, a.fetched_at, strptime(e.key, '%Y-%m-%d')::DATE AS date,
  CASE WHEN isnan(TRY_CAST(json_extract_string(e.value, '$."1. open"') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(e.value, '$."1. open"') AS DOUBLE) END AS open,
  CASE WHEN isnan(TRY_CAST(json_extract_string(e.value, '$."2. high"') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(e.value, '$."2. high"') AS DOUBLE) END AS high,
  CASE WHEN isnan(TRY_CAST(json_extract_string(e.value, '$."3. low"') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(e.value, '$."3. low"') AS DOUBLE) END AS low,
  CASE WHEN isnan(TRY_CAST(json_extract_string(e.value, '$."4. close"') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(e.value, '$."4. close"') AS DOUBLE) END AS close,
  TRY_CAST(json_extract_string(e.value, '$."5. volume"') AS DECIMAL(38, 6))::BIGINT AS volume
FROM ({_ACCEPTED_SQL}) a, json_each(json_extract(a.body, {_SERIES})) e
"""

PAYLOAD_ROW_COUNT_SQL = f"""
SELECT a.response_id, a.symbol, count(p.date) AS bars, min(p.date) AS first_date, max(p.date) AS last_date
FROM ({_ACCEPTED_SQL}) a LEFT JOIN ({PAYLOAD_BARS_SQL}) p USING (response_id)
GROUP BY a.response_id, a.symbol
"""

LATEST_SNAPSHOT_PER_SYMBOL_SQL = f"""
WITH c AS (SELECT c.*, a.fetched_at FROM ({PAYLOAD_ROW_COUNT_SQL}) c JOIN api_responses a USING (response_id))
SELECT symbol, response_id, fetched_at, bars, last_date, accepted_count FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol) AS accepted_count FROM c)
WHERE rn = 1
"""

RESPONSE_OUTCOMES_BY_DAY_SQL = f"""
SELECT fetched_at::DATE AS fetched_day, coalesce(reject_reason, 'accepted') AS outcome,
       count(*) AS responses, count(DISTINCT symbol) AS symbols
FROM ({PAYLOAD_VALIDATE_SQL}) GROUP BY 1, 2
"""

SNAPSHOT_NEW_DATES_SQL = f"""
WITH b AS ({LOADED_BARS_SQL}),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, response_id) AS rn
    FROM ({PAYLOAD_BARS_SQL}))
  WHERE rn = 1),
last AS (SELECT symbol, max(date) AS last_date FROM b GROUP BY symbol)
SELECT f.symbol, f.date, f.response_id, f.open, f.high, f.low, f.close, f.volume,
       coalesce(f.date < last.last_date, false) AS gap_fill
FROM first f LEFT JOIN last USING (symbol)
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = f.symbol AND b.date = f.date)
"""

REFRESH_SNAPSHOT_SQL = f"""
SELECT * FROM ({LOADED_BARS_SQL})
UNION ALL
SELECT symbol, date, open, high, low, close, volume FROM ({SNAPSHOT_NEW_DATES_SQL})
"""

_TICKERS = ["VXQ", "ALDR", "BRVN", "CQTA", "DMEX", "FYNN"]


def _flatten_sql() -> str:
    parts = []
    for t in _TICKERS:
        parts.append(
            f"""SELECT download_id, '{t}' AS symbol, date::DATE AS date,
       CASE WHEN isnan(open.{t}) THEN NULL ELSE open.{t} END AS open,
       CASE WHEN isnan(high.{t}) THEN NULL ELSE high.{t} END AS high,
       CASE WHEN isnan(low.{t}) THEN NULL ELSE low.{t} END AS low,
       CASE WHEN isnan(close.{t}) THEN NULL ELSE close.{t} END AS close,
       volume.{t}::BIGINT AS volume
FROM frame_downloads"""
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""
SELECT * FROM ({union})
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR volume IS NOT NULL
"""


# Long bars of the basket frames, one row per (download, ticker, day).
VENDOR_FRAME_FLATTEN_SQL = _flatten_sql()

REFRESH_FROM_FRAMES_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY download_id DESC) AS rn
    FROM ({VENDOR_FRAME_FLATTEN_SQL}))
  WHERE rn = 1)
SELECT symbol, date, open, high, low, close, volume FROM f
UNION ALL
SELECT * FROM ({LOADED_BARS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.symbol = b.symbol AND f.date = b.date)
"""

REFRESH_INCREMENTAL_STREAM_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM ({MERGE_KEEP_LAST_SQL})
"""

REFRESH_SNAPSHOT_STREAM_SQL = REFRESH_SNAPSHOT_SQL

FEATURE_TABLE_STREAM_SQL = f"""
SELECT * FROM ({indicators_sql("date BETWEEN DATE '2001-01-01' AND DATE '2027-01-08'", REFRESH_INCREMENTAL_STREAM_SQL)})
WHERE COLUMNS(*) IS NOT NULL
"""

DELIVERY_COUNTS_BY_DAY_SQL = """
SELECT landed_at::DATE AS landed_day, symbol, count(DISTINCT batch_id) AS deliveries,
       count(DISTINCT (batch_id, seq)) AS bar_rows, min(ts::DATE) AS oldest_bar
FROM landed_bars GROUP BY 1, 2
"""

NIGHTLY_REFRESH_FEATURES_SQL = f"""
SELECT * FROM ({indicators_sql("date BETWEEN DATE '2001-01-01' AND DATE '2027-01-08'", REFRESH_INCREMENTAL_SQL)})
WHERE COLUMNS(*) IS NOT NULL AND symbol IN (SELECT symbol FROM ({ADDITIONS_SQL}))
"""
