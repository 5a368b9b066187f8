"""Reference SQL (DuckDB dialect) for the bar jobs of :mod:`tickwork.plans.bars`.

Each constant is a standalone statement over views named after the tables
(``stored_bars``, ``session_exceptions``, ...). They restate what each job
returns in plain SQL, with recursive CTEs for the smoothers, and serve as an
independent check of the Spark plans.
"""

from __future__ import annotations

# Stored history rows typed: lenient date, NaN prices as null.
TYPED_HISTORY_SQL = """
SELECT symbol, trade_date,
       CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
            THEN try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume::BIGINT AS volume
FROM stored_bars
"""

# One bar per (symbol, date): the greatest (close, high, low, open, volume), null lowest.
LOADED_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             open DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM ({TYPED_HISTORY_SQL}) WHERE date IS NOT NULL)
WHERE rn = 1
"""

HISTORY_LOAD_SQL = LOADED_BARS_SQL

INVALID_HISTORY_ROWS_SQL = f"""
SELECT symbol, trade_date,
       CASE WHEN date IS NULL THEN 'bad_date' ELSE 'missing_price' END AS reason
FROM ({TYPED_HISTORY_SQL})
WHERE date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
"""

DATE_RANGE_FILTER_SQL = f"""
SELECT * FROM ({LOADED_BARS_SQL}) WHERE date BETWEEN DATE '2001-01-01' AND DATE '2025-06-30'
"""

LATEST_BAR_PER_SYMBOL_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM ({LOADED_BARS_SQL}))
WHERE rn = 1
"""

CALENDAR_FEATURES_SQL = f"""
SELECT symbol, date,
       (isodow(date) - 1)::INT AS day_of_week,
       weekofyear(date)::INT AS week_of_year,
       month(date)::INT AS month,
       quarter(date)::INT AS quarter,
       (date = last_day(date))::INT AS is_month_end,
       (date = last_day(date) AND month(date) % 3 = 0)::INT AS is_quarter_end
FROM ({LOADED_BARS_SQL})
"""


def indicators_sql(where: str, source: str = LOADED_BARS_SQL) -> str:
    """All derived columns over complete bars of ``source`` matching ``where``, smoothers by recursion."""
    return f"""
WITH RECURSIVE
base AS (
  SELECT *,
         row_number() OVER w AS t,
         lag(close) OVER w AS prev
  FROM ({source})
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND ({where})
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
stepped AS (
  SELECT *,
         CASE WHEN prev IS NULL THEN high - low
              ELSE greatest(high - low, abs(high - prev), abs(low - prev)) END AS tr,
         coalesce(close - prev, 0.0) AS d
  FROM base
),
seeded AS (
  SELECT *, avg(tr) OVER (PARTITION BY symbol ORDER BY t ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr_mean
  FROM stepped
),
rec AS (
  SELECT symbol, t, close AS e12, close AS e26, 0.0::DOUBLE AS g, 0.0::DOUBLE AS l,
         close AS n10, 1.0::DOUBLE AS w10, close AS n20, 1.0::DOUBLE AS w20,
         0.0::DOUBLE AS atr, NULL::DOUBLE AS sig
  FROM seeded WHERE t = 1
  UNION ALL
  SELECT s.symbol, s.t,
         (11.0 / 13) * r.e12 + (2.0 / 13) * s.close,
         (25.0 / 27) * r.e26 + (2.0 / 27) * s.close,
         (13.0 / 14) * r.g + (1.0 / 14) * greatest(s.d, 0.0),
         (13.0 / 14) * r.l + (1.0 / 14) * greatest(-s.d, 0.0),
         (9.0 / 11) * r.n10 + s.close, (9.0 / 11) * r.w10 + 1,
         (19.0 / 21) * r.n20 + s.close, (19.0 / 21) * r.w20 + 1,
         CASE WHEN s.t < 14 THEN 0.0 WHEN s.t = 14 THEN s.tr_mean ELSE r.atr + (s.tr - r.atr) / 14 END,
         CASE WHEN s.t < 26 THEN NULL
              WHEN s.t = 26 THEN ((11.0 / 13) * r.e12 + (2.0 / 13) * s.close) - ((25.0 / 27) * r.e26 + (2.0 / 27) * s.close)
              ELSE 0.8 * r.sig + 0.2 * (((11.0 / 13) * r.e12 + (2.0 / 13) * s.close) - ((25.0 / 27) * r.e26 + (2.0 / 27) * s.close)) END
  FROM rec r JOIN seeded s ON s.symbol = r.symbol AND s.t = r.t + 1
),
windows AS (
  SELECT b.*,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE close / prev - 1 END AS returns,
    CASE WHEN prev IS NULL OR prev = 0 OR close = 0 THEN NULL ELSE ln(close / prev) END AS log_returns,
    CASE WHEN t >= 10 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS ma_10,
    CASE WHEN t >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
    CASE WHEN t >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50,
    CASE WHEN t >= 14 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS rolling_std_14,
    CASE WHEN t >= 20 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd_20,
    lag(close, 1) OVER (PARTITION BY symbol ORDER BY date) AS close_lag_1,
    lag(close, 2) OVER (PARTITION BY symbol ORDER BY date) AS close_lag_2,
    lag(close, 3) OVER (PARTITION BY symbol ORDER BY date) AS close_lag_3,
    lag(volume, 1) OVER (PARTITION BY symbol ORDER BY date) AS volume_lag_1,
    lag(volume, 2) OVER (PARTITION BY symbol ORDER BY date) AS volume_lag_2,
    lag(volume, 3) OVER (PARTITION BY symbol ORDER BY date) AS volume_lag_3
  FROM base b
),
joined AS (
  SELECT w.*, r.g, r.l, r.e12, r.e26, r.n10, r.w10, r.n20, r.w20, r.atr, r.sig,
    lag(w.returns, 1) OVER (PARTITION BY w.symbol ORDER BY w.date) AS return_lag_1,
    lag(w.returns, 2) OVER (PARTITION BY w.symbol ORDER BY w.date) AS return_lag_2,
    lag(w.returns, 3) OVER (PARTITION BY w.symbol ORDER BY w.date) AS return_lag_3
  FROM windows w JOIN rec r ON r.symbol = w.symbol AND r.t = w.t
)
SELECT symbol, date, open, high, low, close, volume, returns, log_returns,
  CASE WHEN t < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi_14,
  CASE WHEN t >= 26 THEN e12 - e26 END AS macd,
  CASE WHEN t >= 34 THEN sig END AS macd_signal,
  CASE WHEN t >= 34 THEN (e12 - e26) - sig END AS macd_diff,
  ma_10, ma_50, n10 / w10 AS ema_10, n20 / w20 AS ema_20, ma_20,
  CASE WHEN ma_20 IS NULL OR ma_20 = 0 THEN NULL ELSE close / ma_20 END AS price_ma_ratio,
  rolling_std_14, atr AS atr_14,
  ma_20 + 2 * sd_20 AS bb_upper, ma_20 - 2 * sd_20 AS bb_lower, 4 * sd_20 AS bb_width,
  close_lag_1, return_lag_1, volume_lag_1, close_lag_2, return_lag_2, volume_lag_2,
  close_lag_3, return_lag_3, volume_lag_3,
  (isodow(date) - 1)::INT AS day_of_week, weekofyear(date)::INT AS week_of_year,
  month(date)::INT AS month, quarter(date)::INT AS quarter,
  (date = last_day(date))::INT AS is_month_end,
  (date = last_day(date) AND month(date) % 3 = 0)::INT AS is_quarter_end
FROM joined
"""


# Every derived column over all complete bars, no date filter.
INDICATORS_SQL = indicators_sql("TRUE")

DAILY_RETURNS_SQL = f"SELECT symbol, date, returns, log_returns FROM ({INDICATORS_SQL})"
RSI_14_SQL = f"SELECT symbol, date, rsi_14 FROM ({INDICATORS_SQL})"
MACD_SQL = f"SELECT symbol, date, macd, macd_signal, macd_diff FROM ({INDICATORS_SQL})"
MOVING_AVERAGES_SQL = f"SELECT symbol, date, ma_10, ma_20, ma_50, price_ma_ratio FROM ({INDICATORS_SQL})"
EMA_SQL = f"SELECT symbol, date, ema_10, ema_20 FROM ({INDICATORS_SQL})"
ROLLING_VOLATILITY_SQL = f"SELECT symbol, date, rolling_std_14 FROM ({INDICATORS_SQL})"
ATR_14_SQL = f"SELECT symbol, date, atr_14 FROM ({INDICATORS_SQL})"
BOLLINGER_BANDS_SQL = f"SELECT symbol, date, bb_upper, bb_lower, bb_width FROM ({INDICATORS_SQL})"
LAG_FEATURES_SQL = f"""
SELECT symbol, date, close_lag_1, return_lag_1, volume_lag_1, close_lag_2, return_lag_2, volume_lag_2,
       close_lag_3, return_lag_3, volume_lag_3 FROM ({INDICATORS_SQL})
"""


# Complete feature rows with the date filter applied before every indicator.
FEATURE_TABLE_SQL = f"""
SELECT * FROM ({indicators_sql("date BETWEEN DATE '2001-01-01' AND DATE '2025-06-30'")})
WHERE COLUMNS(*) IS NOT NULL
"""

LATEST_FEATURES_PER_SYMBOL_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM (
    SELECT * FROM ({indicators_sql("date BETWEEN DATE '2001-01-01' AND DATE '2027-01-08'")})
    WHERE COLUMNS(*) IS NOT NULL))
WHERE rn = 1
"""

RETURN_RANK_BY_DATE_SQL = f"""
SELECT date, symbol, returns,
       row_number() OVER (PARTITION BY date ORDER BY returns DESC, symbol ASC)::INT AS rank,
       count(*) OVER (PARTITION BY date) AS symbols
FROM ({DAILY_RETURNS_SQL}) WHERE returns IS NOT NULL
"""

RSI_EXTREMES_SQL = f"""
SELECT symbol, date, rsi_14, CASE WHEN rsi_14 < 30 THEN 'oversold' ELSE 'overbought' END AS zone
FROM ({RSI_14_SQL}) WHERE rsi_14 < 30 OR rsi_14 > 70
"""

MA_CROSSOVERS_SQL = f"""
SELECT symbol, date,
       CASE WHEN g_prev <= 0 AND g > 0 THEN 'up' ELSE 'down' END AS direction, ma_10, ma_50
FROM (
  SELECT *, lag(g) OVER (PARTITION BY symbol ORDER BY date) AS g_prev FROM (
    SELECT symbol, date, ma_10, ma_50,
           CASE WHEN abs(ma_10 - ma_50) <= 1e-12 * greatest(abs(ma_10), abs(ma_50)) THEN 0.0
                ELSE ma_10 - ma_50 END AS g
    FROM ({MOVING_AVERAGES_SQL}) WHERE ma_10 IS NOT NULL AND ma_50 IS NOT NULL))
WHERE (g_prev <= 0 AND g > 0) OR (g_prev >= 0 AND g < 0)
"""

BOLLINGER_BREAKOUTS_SQL = f"""
SELECT symbol, date, close, bb_upper, bb_lower,
       CASE WHEN close - bb_upper > 1e-12 * greatest(abs(close), abs(bb_upper)) THEN 'above' ELSE 'below' END AS side
FROM ({INDICATORS_SQL})
WHERE close - bb_upper > 1e-12 * greatest(abs(close), abs(bb_upper))
   OR bb_lower - close > 1e-12 * greatest(abs(close), abs(bb_lower))
"""

MONTH_END_CLOSES_SQL = f"""
SELECT symbol, month, date, close,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE close / prev - 1 END AS month_return
FROM (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY month) AS prev FROM (
    SELECT symbol, date_trunc('month', date)::DATE AS month, max(date) AS date,
           arg_max(close, date) AS close
    FROM ({LOADED_BARS_SQL}) WHERE close IS NOT NULL GROUP BY 1, 2))
"""

# Exchange sessions from weekdays and the exception calendar.
SESSIONS_SQL = """
WITH ex AS (SELECT DISTINCT date, lower(trim(kind)) AS kind FROM session_exceptions)
SELECT d::DATE AS date, EXISTS (SELECT 1 FROM ex WHERE ex.date = d::DATE AND kind = 'early_close') AS early_close
FROM generate_series(DATE '2000-01-03', DATE '2027-01-08', INTERVAL 1 DAY) g(d)
WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT date FROM ex WHERE kind = 'holiday')
"""

TRADING_SESSIONS_SQL = SESSIONS_SQL

BAR_GAPS_SQL = f"""
WITH b AS ({LOADED_BARS_SQL}), s AS ({SESSIONS_SQL}),
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM b GROUP BY symbol)
SELECT span.symbol, s.date FROM span JOIN s ON s.date BETWEEN span.lo AND span.hi
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = span.symbol AND b.date = s.date)
"""

STALE_SYMBOLS_SQL = f"""
WITH b AS ({LOADED_BARS_SQL}), s AS ({SESSIONS_SQL}),
last AS (SELECT symbol, max(date) AS last_date FROM b GROUP BY symbol)
SELECT symbol, last_date,
       (SELECT count(*) FROM s WHERE s.date > last.last_date AND s.date <= DATE '2027-01-08') AS sessions_behind
FROM last WHERE sessions_behind > 5
"""

SYMBOL_COVERAGE_SQL = f"""
WITH b AS ({LOADED_BARS_SQL}), s AS ({SESSIONS_SQL}),
hol AS (SELECT DISTINCT date FROM session_exceptions WHERE lower(trim(kind)) = 'holiday'),
gaps AS ({BAR_GAPS_SQL})
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       (SELECT count(*) FROM gaps WHERE gaps.symbol = b.symbol) AS missing_sessions,
       count(*) FILTER (WHERE isodow(date) >= 6 OR date IN (SELECT date FROM hol)) AS off_session_bars,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price_bars
FROM b GROUP BY symbol
"""

BAR_CSV_EXPORT_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date)::INT AS line,
       strftime(date, '%Y-%m-%d') AS date_text, open, high, low, close, volume
FROM ({LOADED_BARS_SQL})
"""
