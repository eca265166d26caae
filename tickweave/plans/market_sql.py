"""DuckDB SQL stating the results for the price-side queries, used by the tests.

Parameters are the job's defaults: target index TCX100, bars and index
levels from 2015-08-01 (inclusive) to 2024-12-31 (exclusive).
"""

from tickweave.sources.landing_sql import CLEAN_BARS_CTE, CLEAN_LEVELS_CTE

# DuckDB divides by zero to infinity, so ratios guard the denominator.

TARGET_CTE = f"""
{CLEAN_LEVELS_CTE}, target_rows AS (
  SELECT date, close FROM clean_levels
  WHERE index_id = 'TCX100' AND date >= DATE '2015-08-01' AND date < DATE '2024-12-31'
), target_next AS (
  SELECT date, close AS index_close, lead(close) OVER (ORDER BY date) AS next_close
  FROM target_rows
), target AS (
  SELECT date, index_close,
         CASE WHEN index_close = 0 THEN NULL ELSE next_close / index_close - 1 END AS target_return
  FROM target_next WHERE next_close IS NOT NULL
)"""

PANEL_CTE = f"""
{CLEAN_BARS_CTE}, requested AS (
  SELECT DISTINCT symbol FROM index_members WHERE index_id = 'TCX100'
), scanned AS (
  SELECT symbol, date, open, high, low, close, volume FROM clean_bars
  WHERE symbol IN (SELECT symbol FROM requested)
    AND date >= DATE '2015-08-01' AND date < DATE '2024-12-31'
), panel AS (
  SELECT d.date, s.symbol, b.open, b.high, b.low, b.close, b.volume
  FROM (SELECT DISTINCT date FROM scanned) d
  CROSS JOIN (SELECT DISTINCT symbol FROM scanned) s
  LEFT JOIN scanned b ON b.date = d.date AND b.symbol = s.symbol
)"""

INDEX_TARGET_SQL = f"WITH {TARGET_CTE} SELECT date, index_close, target_return FROM target"

DIRECTION_LABEL_SQL = f"""WITH {TARGET_CTE}
SELECT date, target_return, CAST(target_return > 0 AS INTEGER) AS label FROM target"""

TARGET_ROLLING_STATS_SQL = f"""WITH {TARGET_CTE}
SELECT date, target_return,
  CASE WHEN count(target_return) OVER w3 = 3 THEN avg(target_return) OVER w3 END AS target_mean3,
  CASE WHEN count(target_return) OVER w3 = 3 THEN stddev_samp(target_return) OVER w3 END AS target_std3,
  CASE WHEN count(target_return) OVER p3 = 3 THEN avg(target_return) OVER p3 END AS causal_mean3,
  CASE WHEN count(target_return) OVER p3 = 3 THEN stddev_samp(target_return) OVER p3 END AS causal_std3
FROM target
WINDOW w3 AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       p3 AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"""

VALUE_RANGE_SQL = f"""WITH {TARGET_CTE}
SELECT min(target_return) AS min_return, max(target_return) AS max_return FROM target"""

SCAN_BARS_SQL = f"WITH {PANEL_CTE} SELECT * FROM scanned"

SCAN_INDEX_SQL = f"""WITH {CLEAN_LEVELS_CTE}
SELECT index_id, date, close FROM clean_levels
WHERE index_id = 'TCX100' AND date >= DATE '2015-08-01' AND date < DATE '2024-12-31'"""

STOCK_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

TARGET_SPINE_SQL = f"""WITH {PANEL_CTE}, {TARGET_CTE}
SELECT p.*, t.index_close, t.target_return FROM panel p JOIN target t USING (date)"""

DROP_INCOMPLETE_SQL = f"""WITH {PANEL_CTE}
SELECT * FROM panel
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL"""

NULL_TOTAL_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(coalesce(sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT
                + (close IS NULL)::INT + (volume IS NULL)::INT), 0) AS BIGINT) AS missing,
       CAST(count(*) * 5 AS BIGINT) AS cells
FROM panel"""

INCOMPLETE_ROWS_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL
                             OR close IS NULL OR volume IS NULL) AS BIGINT) AS incomplete
FROM panel"""

FORWARD_FILL_SQL = f"""WITH {PANEL_CTE}
SELECT date, symbol,
  last_value(close IGNORE NULLS) OVER w AS close_ffill,
  last_value(volume IGNORE NULLS) OVER w AS volume_ffill
FROM panel
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BACKWARD_FILL_SQL = f"""WITH {PANEL_CTE}
SELECT date, symbol,
  first_value(close IGNORE NULLS) OVER w AS close_bfill,
  first_value(volume IGNORE NULLS) OVER w AS volume_bfill
FROM panel
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

FORWARD_RETURN_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, close,
  CASE WHEN close = 0 THEN NULL
       ELSE lead(close) OVER (PARTITION BY symbol ORDER BY date) / close - 1 END AS forward_return
FROM clean_bars"""

LAG_FEATURES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, lag(close) OVER w AS close_lag1, lag(volume) OVER w AS volume_lag1,
       lag(close, 5) OVER w AS close_lag5
FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

STOCK_RETURNS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date,
  CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS return
FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

LAGGED_RETURNS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date,
  CASE WHEN lag(close, 2) OVER w = 0 THEN NULL
       ELSE lag(close) OVER w / lag(close, 2) OVER w - 1 END AS return_lag1
FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

ROLLING_MEAN_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date,
  CASE WHEN count(close) OVER w = 3 THEN avg(close) OVER w END AS close_mean3,
  CASE WHEN count(volume) OVER w = 3 THEN avg(volume) OVER w END AS volume_mean3
FROM clean_bars
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

ROLLING_STD_SQL = f"""WITH {CLEAN_BARS_CTE}, r AS (
  SELECT symbol, date, close,
    CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date) = 0 THEN NULL
         ELSE close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 END AS ret
  FROM clean_bars
)
SELECT symbol, date,
  CASE WHEN count(close) OVER w = 3 THEN stddev_samp(close) OVER w END AS close_std3,
  CASE WHEN count(ret) OVER w = 3 THEN stddev_samp(ret) OVER w END AS return_std3
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

ROW_ORDINAL_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS BIGINT) AS ordinal
FROM clean_bars"""
