"""DuckDB SQL stating the results for landed tables, used by the tests.

Each constant is a complete query over the raw tables registered as views
under their own names. The ``*_CTE`` constants are common table expressions
that the other SQL constants of the package build on.
"""

# Clean bars: newest fetch per (symbol, date), NaN read as NULL, winner kept
# only when it passes every bar rule.
CLEAN_BARS_CTE = """
bars_rows AS (
  SELECT symbol, date, exchange,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, fetched_at
  FROM price_bars
), bars_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) AS rn
  FROM bars_rows
), bars_winner AS (
  SELECT symbol, date, exchange, open, high, low, close, adj_close, volume, fetched_at,
         CASE WHEN close IS NULL THEN 'close_missing'
              WHEN close <= 0 THEN 'close_not_positive'
              WHEN high < low THEN 'high_below_low'
              WHEN volume < 0 THEN 'negative_volume'
              WHEN isodow(date) >= 6 THEN 'weekend_date' END AS rule
  FROM bars_ranked WHERE rn = 1
), clean_bars AS (
  SELECT symbol, date, exchange, open, high, low, close, adj_close, volume, fetched_at
  FROM bars_winner WHERE rule IS NULL
)"""

CLEAN_LEVELS_CTE = """
levels_rows AS (
  SELECT index_id, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, fetched_at
  FROM index_levels
), levels_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY index_id, date ORDER BY fetched_at DESC) AS rn
  FROM levels_rows
), clean_levels AS (
  SELECT index_id, date, open, high, low, close, volume, fetched_at
  FROM levels_ranked
  WHERE rn = 1 AND close IS NOT NULL AND close > 0
    AND NOT coalesce(high < low, false) AND isodow(date) < 6
)"""

CURRENT_MACRO_CTE = """
macro_ranked AS (
  SELECT series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         realtime_start,
         row_number() OVER (PARTITION BY series_id, date ORDER BY realtime_start DESC) AS rn
  FROM macro_observations
), current_macro AS (
  SELECT series_id, date, value, realtime_start FROM macro_ranked WHERE rn = 1
)"""

CLEAN_PRICE_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean_bars"

CLEAN_INDEX_LEVELS_SQL = f"WITH {CLEAN_LEVELS_CTE} SELECT * FROM clean_levels"

CURRENT_MACRO_SQL = f"WITH {CURRENT_MACRO_CTE} SELECT * FROM current_macro"

QUARANTINED_PRICE_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, exchange, open, high, low, close, adj_close, volume, fetched_at, rule
FROM bars_winner WHERE rule IS NOT NULL"""
