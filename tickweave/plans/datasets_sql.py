"""DuckDB SQL stating the results for the modeling datasets, used by the tests.

The SQL follows the datasets' definitions literally: stock and macro columns
are filled per symbol, and completeness is checked row by row. The Spark
plans compute the macro part once per date instead; agreement of the two is
what the tests check.
"""

from tickweave.plans.macro_sql import MACRO_GRID_CTE
from tickweave.plans.market_sql import PANEL_CTE, TARGET_CTE

_MACRO = ("polrate", "cpxall", "jobless", "outputq", "yld10", "moneyb")
_FIELDS = ("open", "high", "low", "close", "volume")
_SERIES = ("POLRATE", "CPXALL", "JOBLESS", "OUTPUTQ", "YLD10", "MONEYB")


def _ffill(c: str) -> str:
    return (
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


def _bfill(c: str) -> str:
    return (
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )


def _both(c: str) -> str:
    return f"coalesce({_ffill(c)}, {_bfill(c)}) AS {c}"


_SPINE = """spine AS (
  SELECT p.*, t.index_close, t.target_return FROM panel p JOIN target t USING (date)
)"""

MODELING_CTE = f"""
{PANEL_CTE}, {TARGET_CTE}, {MACRO_GRID_CTE}, {_SPINE}, joined AS (
  SELECT s.*, g.polrate, g.cpxall, g.jobless, g.outputq, g.yld10, g.moneyb
  FROM spine s LEFT JOIN macro_grid g USING (date)
), modeling AS (
  SELECT date, symbol, {", ".join(_both(c) for c in _FIELDS)}, index_close, target_return,
         {", ".join(_both(c) for c in _MACRO)}
  FROM joined
)"""


def _asof(series: str) -> str:
    col = series.lower()
    return f"""JOIN (SELECT d.date, m.value AS {col} FROM spine_dates d
      ASOF LEFT JOIN (SELECT date, value FROM scanned_macro
                      WHERE series_id = '{series}' AND value IS NOT NULL) m
      ON d.date >= m.date) a_{col} USING (date)"""


MODELING_CAUSAL_CTE = f"""
{PANEL_CTE}, {TARGET_CTE}, {MACRO_GRID_CTE}, {_SPINE}, spine_dates AS (
  SELECT DISTINCT date FROM spine
), asof_macro AS (
  SELECT d.date, polrate, cpxall, jobless, outputq, yld10, moneyb FROM spine_dates d
  {" ".join(_asof(s) for s in _SERIES)}
), modeling AS (
  SELECT date, symbol, {", ".join(f"{_ffill(c)} AS {c}" for c in _FIELDS)},
         index_close, target_return, a.polrate, a.cpxall, a.jobless, a.outputq, a.yld10, a.moneyb
  FROM spine s JOIN asof_macro a USING (date)
)"""

MODELING_DATASET_SQL = f"WITH {MODELING_CTE} SELECT * FROM modeling"

MODELING_DATASET_CAUSAL_SQL = f"WITH {MODELING_CAUSAL_CTE} SELECT * FROM modeling"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) - 1 END"


PANEL_STOCK_FEATURES_SQL = f"""WITH {MODELING_CTE}
SELECT date, symbol, close,
  {_ratio("close", "lag(close) OVER w")} AS return,
  {_ratio("lag(close) OVER w", "lag(close, 2) OVER w")} AS return_lag1
FROM modeling WINDOW w AS (PARTITION BY symbol ORDER BY date)"""


def _roll(fn: str, c: str, frame: str) -> str:
    return f"CASE WHEN count({c}) OVER {frame} = 3 THEN {fn}({c}) OVER {frame} END"


_UPDATED = (
    "CASE WHEN lag(outputq) OVER w IS NULL OR outputq IS NULL OR outputq <> lag(outputq) "
    "OVER w THEN 1 ELSE 0 END"
)

MACRO_DAILY_FEATURES_SQL = f"""WITH {MODELING_CTE}, daily AS (
  SELECT DISTINCT date, {", ".join(_MACRO)} FROM modeling
)
SELECT date,
  {", ".join(f"lag({c}) OVER w AS {c}_lag1" for c in _MACRO)},
  {", ".join(f"{_ratio(c, f'lag({c}) OVER w')} AS {c}_pct_change" for c in _MACRO)},
  {_roll("avg", "polrate", "w3")} AS polrate_ma3,
  {_roll("avg", "jobless", "w3")} AS jobless_ma3,
  {_roll("stddev_samp", "cpxall", "w3")} AS cpxall_std3,
  {_UPDATED} AS outputq_updated
FROM daily
WINDOW w AS (ORDER BY date), w3 AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

_SCALED = tuple(f"{c}_lag1" for c in _MACRO) + ("polrate_ma3", "jobless_ma3", "cpxall_std3")
_REG = _SCALED + ("target_mean3", "target_std3", "outputq_updated")
_CLS = (
    tuple(f"{c}_lag1" for c in _MACRO)
    + ("index_close_lag1",)
    + tuple(f"{c}_pct_change" for c in _MACRO)
    + ("target_mean3", "target_std3", "outputq_updated")
)


def _features(kind: str, causal: bool) -> str:
    frame = "p3" if causal else "w3"
    cols = [f"lag({c}) OVER w AS {c}_lag1" for c in _MACRO]
    if kind == "regression":
        cols += [
            f"{_roll('avg', 'polrate', 'w3')} AS polrate_ma3",
            f"{_roll('avg', 'jobless', 'w3')} AS jobless_ma3",
            f"{_roll('stddev_samp', 'cpxall', 'w3')} AS cpxall_std3",
        ]
    else:
        cols += ["CAST(target_return > 0 AS INTEGER) AS label"]
        cols += ["lag(index_close) OVER w AS index_close_lag1"]
        cols += [f"{_ratio(c, f'lag({c}) OVER w')} AS {c}_pct_change" for c in _MACRO]
    cols += [
        f"{_roll('avg', 'target_return', frame)} AS target_mean3",
        f"{_roll('stddev_samp', 'target_return', frame)} AS target_std3",
        f"CAST({_UPDATED} AS DOUBLE) AS outputq_updated",
    ]
    names = _REG if kind == "regression" else _CLS
    nonnull = " AND ".join(
        f"{c} IS NOT NULL" for c in ("index_close", "target_return", *_MACRO, *names)
    )
    return f""", daily AS (
  SELECT DISTINCT date, index_close, target_return, {", ".join(_MACRO)} FROM modeling
), feats AS (
  SELECT date, index_close, target_return, {", ".join(_MACRO)},
    {", ".join(cols)}
  FROM daily
  WINDOW w AS (ORDER BY date),
         w3 AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         p3 AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), sym AS (
  SELECT date, symbol, open, high, low, close, volume,
    {_ratio("lag(close) OVER ws", "lag(close, 2) OVER ws")} AS return_lag1
  FROM modeling WINDOW ws AS (PARTITION BY symbol ORDER BY date)
), bad AS (
  SELECT DISTINCT date FROM sym
  WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
     OR return_lag1 IS NULL
), kept AS (
  SELECT *, row_number() OVER (ORDER BY date) - 1 AS ordinal, count(*) OVER () AS n
  FROM feats WHERE date NOT IN (SELECT date FROM bad) AND {nonnull}
)"""


def _zscore(c: str, causal: bool) -> str:
    fit = "WHERE ordinal < floor(n * 0.8)" if causal else ""
    return f"""CASE WHEN (SELECT min({c}) FROM kept {fit}) = (SELECT max({c}) FROM kept {fit})
      THEN 0.0 ELSE ({c} - (SELECT avg({c}) FROM kept {fit}))
                    / (SELECT stddev_pop({c}) FROM kept {fit}) END AS {c}"""


def _long(names: tuple[str, ...], extra: str, scaled: bool, causal: bool) -> str:
    if scaled:
        z = ", ".join(_zscore(c, causal) for c in _SCALED)
        rest = ", ".join(c for c in names if c not in _SCALED)
        src = f"(SELECT date, {extra}, {z}, {rest} FROM kept)"
    else:
        src = "kept"
    unions = "\n  UNION ALL ".join(
        f"SELECT date, '{c}' AS feature, CAST({c} AS DOUBLE) AS value, {extra} FROM {src} k"
        for c in names
    )
    return f"""
SELECT date, feature, value, {extra} FROM (
  {unions}
  UNION ALL SELECT s.date, s.symbol || '_return_lag1', s.return_lag1, {extra}
  FROM sym s JOIN kept k USING (date)
)"""


REGRESSION_DATASET_SQL = (
    f"WITH {MODELING_CTE}{_features('regression', False)}"
    + _long(_REG, "target_return", scaled=True, causal=False)
)

REGRESSION_DATASET_CAUSAL_SQL = (
    f"WITH {MODELING_CAUSAL_CTE}{_features('regression', True)}"
    + _long(_REG, "target_return", scaled=True, causal=True)
)

CLASSIFICATION_DATASET_SQL = (
    f"WITH {MODELING_CTE}{_features('classification', False)}"
    + _long(_CLS, "target_return, label", scaled=False, causal=False)
)

CLASSIFICATION_DATASET_CAUSAL_SQL = (
    f"WITH {MODELING_CAUSAL_CTE}{_features('classification', True)}"
    + _long(_CLS, "target_return, label", scaled=False, causal=True)
)

FEATURES_VS_TARGET_SQL = f"""SELECT * FROM ({REGRESSION_DATASET_SQL}) r
WHERE feature IN ({", ".join(f"'{c}_lag1'" for c in _MACRO)})"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH r AS ({REGRESSION_DATASET_SQL}), d AS (
  SELECT DISTINCT date FROM r
), o AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS BIGINT) AS ordinal,
         count(*) OVER () AS n FROM d
)
SELECT date, ordinal, CASE WHEN ordinal < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM o"""

PANEL_SPLIT_SQL = f"""WITH {MODELING_CTE}, d AS (
  SELECT DISTINCT date FROM modeling
), o AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS ordinal, count(*) OVER () AS n FROM d
)
SELECT m.date, m.symbol,
  CASE WHEN o.ordinal < floor(o.n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM modeling m JOIN o USING (date)"""
