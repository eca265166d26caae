"""DuckDB SQL stating the results of the studies over all stocks, used by the tests."""

from tickweave.plans.forecasts_sql import SCORED_CTE
from tickweave.sources.landing_sql import CLEAN_BARS_CTE, CLEAN_LEVELS_CTE

TOP_CONSTITUENTS_SQL = f"""WITH {CLEAN_BARS_CTE}, months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2015-08-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), listed AS (
  SELECT DISTINCT i.index_id, m.month, i.symbol
  FROM index_members i JOIN months m
    ON i.start_date <= m.month AND (i.end_date IS NULL OR i.end_date >= m.month)
), traded AS (
  SELECT symbol, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS month, sum(close * volume) AS traded_value
  FROM clean_bars GROUP BY 1, 2
), ranked AS (
  SELECT index_id, month, row_number() OVER (PARTITION BY index_id, month ORDER BY traded_value DESC, symbol) AS rank,
         symbol, traded_value
  FROM listed JOIN traded USING (symbol, month) WHERE traded_value > 0
)
SELECT index_id, month, CAST(rank AS INTEGER) AS rank, symbol, traded_value FROM ranked WHERE rank <= 20"""

_RETURNS_CTE = f"""{CLEAN_BARS_CTE}, returns AS (
  SELECT symbol, date, close, CAST(volume AS DOUBLE) AS volume,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM clean_bars
)"""


def _zscore(value: str) -> str:
    return f"""CASE WHEN count({value}) OVER w = 20 THEN
      CASE WHEN min({value}) OVER w = max({value}) OVER w THEN 0.0
           ELSE ({value} - avg({value}) OVER w) / stddev_samp({value}) OVER w END END"""


ROLLING_ZSCORE_FEATURES_SQL = f"""WITH {_RETURNS_CTE}
SELECT symbol, date, {_zscore('ret')} AS return_z, {_zscore('volume')} AS volume_z
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

MARKET_BREADTH_SQL = f"""WITH {_RETURNS_CTE}, days AS (
  SELECT symbol, date, ret, count(*) OVER w = 250 AND close = max(close) OVER w AS high,
         count(*) OVER w = 250 AND close = min(close) OVER w AS low
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
), members AS (
  SELECT DISTINCT i.index_id, d.* FROM days d JOIN index_members i
    ON i.symbol = d.symbol AND i.start_date <= d.date AND (i.end_date IS NULL OR i.end_date >= d.date)
  WHERE d.ret IS NOT NULL
)
SELECT index_id, date, count(*) AS members, count(*) FILTER (WHERE ret > 0) AS advancers,
       count(*) FILTER (WHERE ret < 0) AS decliners, count(*) FILTER (WHERE high) AS new_highs,
       count(*) FILTER (WHERE low) AS new_lows, avg(ret) AS mean_return, stddev_samp(ret) AS return_std
FROM members GROUP BY index_id, date"""

FORECAST_BACKTEST_SQL = f"""WITH {SCORED_CTE}, growth AS (
  SELECT run_id, index_id, date, prediction, product(1 + CASE WHEN prediction = 1 THEN actual ELSE 0 END) OVER w AS strategy,
         product(1 + actual) OVER w AS hold
  FROM scored WINDOW w AS (PARTITION BY run_id, index_id ORDER BY date ROWS UNBOUNDED PRECEDING)
), falls AS (
  SELECT *, 1 - strategy / greatest(1, max(strategy) OVER (PARTITION BY run_id, index_id ORDER BY date ROWS UNBOUNDED PRECEDING)) AS fall
  FROM growth
)
SELECT run_id, index_id, count(*) AS days, count(*) FILTER (WHERE prediction = 1) AS days_held,
       arg_max(strategy, date) - 1 AS strategy_return, arg_max(hold, date) - 1 AS hold_return, max(fall) AS max_drawdown
FROM falls GROUP BY run_id, index_id"""

# Every stock day that the model for all stocks forecasts, with the realised return.
STOCK_FORECAST_DAYS_SQL = f"""WITH {CLEAN_BARS_CTE}, placed AS (
  SELECT symbol, date, row_number() OVER w AS place, lead(close) OVER w / close - 1 AS actual FROM clean_bars
  WHERE date >= DATE '2015-08-01' AND date < DATE '2024-12-31'
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), examples AS (
  SELECT *, dense_rank() OVER (ORDER BY date) - 1 AS day FROM placed WHERE place > 2 AND actual IS NOT NULL
)
SELECT symbol, date, actual FROM examples WHERE day >= floor(0.8 * (SELECT count(DISTINCT date) FROM examples))"""

# Gains of stored runs over a forecast that needs no model, before they are tested.
RUN_GAINS_SQL = f"""WITH {SCORED_CTE}, gains AS (
  SELECT 'regression' AS model, run_id, index_id, actual ^ 2 - (actual - predicted) ^ 2 AS gain FROM scored
  UNION ALL
  SELECT 'classification', run_id, index_id,
         ln(2) + ln(CASE WHEN label = 1 THEN clipped ELSE 1 - clipped END)
  FROM (SELECT *, greatest(1e-15, least(1 - 1e-15, probability)) AS clipped FROM scored)
)
SELECT model, run_id, index_id, count(*) AS days, avg(gain) AS mean_gain,
       CASE WHEN min(gain) < max(gain) THEN avg(gain) / (stddev_samp(gain) / sqrt(count(*))) END AS t_value
FROM gains GROUP BY ALL"""

RELEASE_EVENT_STUDY_SQL = f"""WITH {_RETURNS_CTE}, {CLEAN_LEVELS_CTE.strip()}, calendar AS (
  SELECT date, row_number() OVER (ORDER BY date) AS place, close / lag(close) OVER (ORDER BY date) - 1 AS own
  FROM clean_levels WHERE index_id = 'TCX100'
), released AS (
  SELECT series_id, date, min(realtime_start) AS released_on, arg_min(value, realtime_start) AS value
  FROM macro_observations
  WHERE value IS NOT NULL AND NOT isnan(value) AND series_id IN ('POLRATE', 'CPXALL', 'JOBLESS', 'OUTPUTQ', 'YLD10', 'MONEYB')
  GROUP BY series_id, date
), moves AS (
  SELECT *, value - lag(value) OVER (PARTITION BY series_id ORDER BY date) AS change FROM released
), events AS (
  SELECT m.series_id, m.date AS period, CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS move,
         (SELECT min(place) FROM calendar c WHERE c.date >= m.released_on) AS day0
  FROM moves m WHERE change IS NOT NULL AND released_on >= (SELECT min(date) FROM calendar)
)
SELECT e.series_id, e.move, CAST(c.place - e.day0 AS INTEGER) AS "offset", count(DISTINCT e.period) AS releases,
       count(*) AS returns, avg(r.ret) AS mean_return, avg(r.ret - c.own) AS mean_excess
FROM events e JOIN calendar c ON c.place BETWEEN e.day0 - 5 AND e.day0 + 5 JOIN returns r ON r.date = c.date
WHERE r.ret IS NOT NULL AND c.own IS NOT NULL GROUP BY 1, 2, 3"""
