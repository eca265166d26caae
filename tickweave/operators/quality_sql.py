"""DuckDB SQL stating the results for the data-quality and profile jobs, used by the tests."""

from tickweave.sources.landing_sql import CLEAN_BARS_CTE, CLEAN_LEVELS_CTE

_BAR_COLUMNS = (
    "symbol", "exchange", "date", "open", "high", "low", "close", "adj_close", "volume",
    "fetched_at",
)
_DOUBLES = ("open", "high", "low", "close", "adj_close")


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"{c} IS NULL"


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS nulls "
    f"FROM price_bars"
    for c in _BAR_COLUMNS
)

_TABLES = {
    "price_bars": 10, "listings": 8, "index_members": 4, "index_levels": 8,
    "macro_series": 6, "macro_observations": 4, "forecasts": 7,
}

TABLE_SHAPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows, CAST({n} AS INTEGER) AS columns "
    f"FROM {t}"
    for t, n in _TABLES.items()
)

BAR_QUALITY_REPORT_SQL = f"""WITH {CLEAN_BARS_CTE}, {CLEAN_LEVELS_CTE}, raw AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(count(*) - count(DISTINCT (date, fetched_at)) AS BIGINT) AS repeated_rows,
         CAST(count(DISTINCT date) AS BIGINT) AS keys
  FROM price_bars GROUP BY symbol
), restated AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS restated_keys FROM (
    SELECT symbol, date FROM price_bars GROUP BY symbol, date
    HAVING count(DISTINCT fetched_at) >= 2) GROUP BY symbol
), win AS (
  SELECT symbol,
    CAST(count(*) FILTER (WHERE rule IS NOT NULL) AS BIGINT) AS quarantined_keys,
    CAST(count(*) FILTER (WHERE rule IS NULL) AS BIGINT) AS clean_keys,
    CAST(count(*) FILTER (WHERE rule IS NULL AND (open IS NULL OR high IS NULL OR low IS NULL
          OR adj_close IS NULL OR volume IS NULL)) AS BIGINT) AS null_field_rows,
    min(date) FILTER (WHERE rule IS NULL) AS first_date,
    max(date) FILTER (WHERE rule IS NULL) AS last_date
  FROM bars_winner GROUP BY symbol
), cal AS (
  SELECT DISTINCT date FROM clean_levels WHERE index_id = 'TCX100'
), missing AS (
  SELECT w.symbol, CAST(count(*) AS BIGINT) AS missing_days
  FROM win w JOIN cal c ON c.date BETWEEN w.first_date AND w.last_date
  WHERE NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = w.symbol AND b.date = c.date)
  GROUP BY w.symbol
)
SELECT r.symbol, r.raw_rows, r.repeated_rows, r.keys, coalesce(s.restated_keys, 0) AS restated_keys,
  coalesce(w.quarantined_keys, 0) AS quarantined_keys, coalesce(w.clean_keys, 0) AS clean_keys,
  coalesce(w.null_field_rows, 0) AS null_field_rows, w.first_date, w.last_date,
  CAST(coalesce(m.missing_days, 0) AS BIGINT) AS missing_days
FROM raw r LEFT JOIN restated s USING (symbol) LEFT JOIN win w USING (symbol)
LEFT JOIN missing m USING (symbol)"""

SYMBOL_COVERAGE_SQL = f"""WITH {CLEAN_BARS_CTE}, stats AS (
  SELECT symbol, count(*) AS n, min(date) AS first_date, max(date) AS last_date
  FROM clean_bars WHERE date >= DATE '2015-08-01' AND date < DATE '2024-12-31'
  GROUP BY symbol
)
SELECT r.index_id, r.symbol, coalesce(s.n > 0, false) AS has_bars,
       CAST(coalesce(s.n, 0) AS BIGINT) AS bar_count, s.first_date, s.last_date
FROM (SELECT DISTINCT index_id, symbol FROM index_members) r LEFT JOIN stats s USING (symbol)"""

LISTING_CHECK_SQL = f"""WITH {CLEAN_BARS_CTE}, counts AS (
  SELECT symbol, count(*) AS n FROM listings GROUP BY symbol
)
SELECT b.symbol, b.date,
  CASE WHEN c.n IS NULL THEN 'unlisted' ELSE 'outside_listing' END AS issue,
  CAST(coalesce(c.n, 0) AS BIGINT) AS listing_count
FROM clean_bars b LEFT JOIN counts c USING (symbol)
WHERE NOT EXISTS (
  SELECT 1 FROM listings l WHERE l.symbol = b.symbol AND l.listed_on <= b.date
    AND (l.delisted_on IS NULL OR b.date <= l.delisted_on))"""

QUARANTINE_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT rule, exchange, CAST(fetched_at AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS keys
FROM bars_winner WHERE rule IS NOT NULL GROUP BY ALL"""

MACRO_RELEASE_LAGS_SQL = """WITH v AS (
  SELECT DISTINCT series_id, date, realtime_start FROM macro_observations
), p AS (
  SELECT series_id, date, count(*) AS n, min(realtime_start) AS first FROM v GROUP BY ALL
)
SELECT series_id, CAST(count(*) AS BIGINT) AS periods, CAST(sum(n) AS BIGINT) AS vintages,
  CAST(min(first - date) AS INTEGER) AS min_lag_days,
  CAST(median(first - date) AS DOUBLE) AS median_lag_days,
  CAST(max(first - date) AS INTEGER) AS max_lag_days
FROM p GROUP BY series_id"""
