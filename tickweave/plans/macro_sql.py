"""DuckDB SQL stating the results for the macro queries, used by the tests.

Parameters are the job's defaults: series POLRATE, CPXALL, JOBLESS, OUTPUTQ,
YLD10 and MONEYB over 2015-08-01 to 2024-12-31 (both inclusive), target index
TCX100.
"""

from tickweave.plans.market_sql import TARGET_CTE
from tickweave.sources.landing_sql import CURRENT_MACRO_CTE

SCANNED_MACRO_CTE = f"""
{CURRENT_MACRO_CTE}, scanned_macro AS (
  SELECT series_id, date, value FROM current_macro
  WHERE series_id IN ('POLRATE', 'CPXALL', 'JOBLESS', 'OUTPUTQ', 'YLD10', 'MONEYB')
    AND date BETWEEN DATE '2015-08-01' AND DATE '2024-12-31'
)"""

MACRO_WIDE_CTE = f"""
{SCANNED_MACRO_CTE}, macro_wide AS (
  SELECT date,
    max(value) FILTER (WHERE series_id = 'POLRATE') AS polrate,
    max(value) FILTER (WHERE series_id = 'CPXALL') AS cpxall,
    max(value) FILTER (WHERE series_id = 'JOBLESS') AS jobless,
    max(value) FILTER (WHERE series_id = 'OUTPUTQ') AS outputq,
    max(value) FILTER (WHERE series_id = 'YLD10') AS yld10,
    max(value) FILTER (WHERE series_id = 'MONEYB') AS moneyb
  FROM scanned_macro GROUP BY date
)"""


def _fill(col: str, frame: str) -> str:
    return (
        f"coalesce(last_value({col} IGNORE NULLS) OVER ({frame} ROWS BETWEEN UNBOUNDED "
        f"PRECEDING AND CURRENT ROW), first_value({col} IGNORE NULLS) OVER ({frame} ROWS "
        f"BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {col}"
    )


_COLS = ("polrate", "cpxall", "jobless", "outputq", "yld10", "moneyb")
_FILLED = ",\n    ".join(_fill(c, "ORDER BY date") for c in _COLS)

MACRO_GRID_CTE = f"""
{MACRO_WIDE_CTE}, macro_grid AS (
  SELECT date,
    {_FILLED}
  FROM macro_wide
)"""

CARRY_CTE = f"""
{MACRO_GRID_CTE}, {TARGET_CTE}, exact AS (
  SELECT t.date, g.polrate, g.cpxall, g.jobless, g.outputq, g.yld10, g.moneyb
  FROM target t LEFT JOIN macro_grid g USING (date)
), carried AS (
  SELECT date,
    {_FILLED}
  FROM exact
)"""

SCAN_MACRO_SQL = f"WITH {SCANNED_MACRO_CTE} SELECT * FROM scanned_macro"

MACRO_WIDE_SQL = f"WITH {MACRO_WIDE_CTE} SELECT * FROM macro_wide"

MACRO_GRID_SQL = f"WITH {MACRO_GRID_CTE} SELECT * FROM macro_grid"

MISSING_TIMELINE_SQL = f"""WITH {MACRO_WIDE_CTE}
SELECT date, series_id, missing FROM (
  SELECT date, 'POLRATE' AS series_id, CAST(polrate IS NULL AS INTEGER) AS missing FROM macro_wide
  UNION ALL SELECT date, 'CPXALL', CAST(cpxall IS NULL AS INTEGER) FROM macro_wide
  UNION ALL SELECT date, 'JOBLESS', CAST(jobless IS NULL AS INTEGER) FROM macro_wide
  UNION ALL SELECT date, 'OUTPUTQ', CAST(outputq IS NULL AS INTEGER) FROM macro_wide
  UNION ALL SELECT date, 'YLD10', CAST(yld10 IS NULL AS INTEGER) FROM macro_wide
  UNION ALL SELECT date, 'MONEYB', CAST(moneyb IS NULL AS INTEGER) FROM macro_wide
)"""

MACRO_EXACT_JOIN_SQL = f"WITH {CARRY_CTE} SELECT * FROM exact"

MACRO_CARRY_JOIN_SQL = f"WITH {CARRY_CTE} SELECT * FROM carried"


def _asof(series: str) -> str:
    col = series.lower()
    return f"""(SELECT t.date, m.value AS {col} FROM target t
      ASOF LEFT JOIN (SELECT date, value FROM scanned_macro
                      WHERE series_id = '{series}' AND value IS NOT NULL) m
      ON t.date >= m.date) a_{col}"""


_ASOF_JOINS = "\n  ".join(
    f"JOIN {_asof(s)} USING (date)"
    for s in ("POLRATE", "CPXALL", "JOBLESS", "OUTPUTQ", "YLD10", "MONEYB")
)

MACRO_ASOF_JOIN_SQL = f"""WITH {SCANNED_MACRO_CTE}, {TARGET_CTE}
SELECT t.date, polrate, cpxall, jobless, outputq, yld10, moneyb
FROM target t
  {_ASOF_JOINS}"""

MACRO_KNOWN_ASOF_SQL = f"""WITH {TARGET_CTE}, series AS (
  SELECT unnest(['POLRATE', 'CPXALL', 'JOBLESS', 'OUTPUTQ', 'YLD10', 'MONEYB']) AS series_id
), known AS (
  SELECT DISTINCT series_id, date, realtime_start, value FROM macro_observations
  WHERE value IS NOT NULL AND NOT isnan(value)
), best AS (
  SELECT t.date AS day, k.series_id,
         max({{'obs_date': k.date, 'realtime_start': k.realtime_start, 'value': k.value}}) AS b
  FROM target t JOIN known k ON k.realtime_start <= t.date
  GROUP BY t.date, k.series_id
)
SELECT t.date, s.series_id, b.b.value AS value, b.b.obs_date AS obs_date,
       b.b.realtime_start AS realtime_start
FROM target t CROSS JOIN series s
LEFT JOIN best b ON b.day = t.date AND b.series_id = s.series_id"""


def _z(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN min({col}) OVER () = max({col}) OVER () "
        f"THEN 0.0 ELSE ({col} - avg({col}) OVER ()) / stddev_pop({col}) OVER () END AS {col}_z"
    )


STANDARDIZE_SQL = f"""WITH {CARRY_CTE}
SELECT date, {", ".join(_z(c) for c in _COLS)}
FROM carried"""

CHANGE_FLAG_SQL = f"""WITH {CURRENT_MACRO_CTE}
SELECT series_id, date, value,
  CASE WHEN lag(value) OVER w IS NULL OR value IS NULL OR value <> lag(value) OVER w
       THEN 1 ELSE 0 END AS changed
FROM current_macro WINDOW w AS (PARTITION BY series_id ORDER BY date)"""
