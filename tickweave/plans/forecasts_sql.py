"""DuckDB SQL stating the results for scoring stored forecasts, used by the tests."""

from tickweave.sources.landing_sql import CLEAN_LEVELS_CTE

SCORED_CTE = f"""
{CLEAN_LEVELS_CTE}, kept_forecasts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, date
                                 ORDER BY created_at DESC, forecast_id DESC) AS rn
    FROM forecasts) WHERE rn = 1
), actuals AS (
  SELECT index_id, date, next_close / close - 1 AS actual FROM (
    SELECT index_id, date, close,
           lead(close) OVER (PARTITION BY index_id ORDER BY date) AS next_close
    FROM clean_levels) WHERE next_close IS NOT NULL
), scored AS (
  SELECT f.run_id, f.index_id, f.date, a.actual, f.predicted_return AS predicted,
         CAST(a.actual > 0 AS INTEGER) AS label, CAST(f.prob_up > 0.5 AS INTEGER) AS prediction,
         f.prob_up AS probability
  FROM kept_forecasts f JOIN actuals a USING (index_id, date)
  WHERE f.predicted_return IS NOT NULL AND NOT isnan(f.predicted_return)
    AND f.prob_up IS NOT NULL AND NOT isnan(f.prob_up)
), cells AS (
  SELECT run_id,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM scored GROUP BY run_id
)"""

SCORED_FORECASTS_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored"

FLAG_CORRECT_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, date, probability, label = prediction AS correct FROM scored"""

RMSE_BY_RUN_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, CAST(count(*) AS BIGINT) AS n, sqrt(avg((actual - predicted) ^ 2)) AS rmse
FROM scored GROUP BY run_id"""

R2_BY_RUN_SQL = f"""WITH {SCORED_CTE}, m AS (
  SELECT run_id, avg(actual) AS mean_actual FROM scored GROUP BY run_id
), s AS (
  SELECT run_id, sum((actual - predicted) ^ 2) AS sse, sum((actual - mean_actual) ^ 2) AS sst
  FROM scored JOIN m USING (run_id) GROUP BY run_id
)
SELECT run_id, CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM s"""

ACCURACY_BY_RUN_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, avg(CAST(label = prediction AS DOUBLE)) AS accuracy FROM scored GROUP BY run_id"""

CONFUSION_MATRIX_BY_RUN_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, 0 AS label, 0 AS prediction, CAST(tn AS BIGINT) AS count FROM cells
UNION ALL SELECT run_id, 0, 1, fp FROM cells
UNION ALL SELECT run_id, 1, 0, fn FROM cells
UNION ALL SELECT run_id, 1, 1, tp FROM cells"""

CLASSIFICATION_REPORT_BY_RUN_SQL = f"""WITH {SCORED_CTE}, pc AS (
  SELECT run_id, '0' AS class, tn AS hit, tn + fn AS pred, tn + fp AS sup, tn + fp + fn + tp AS n
  FROM cells
  UNION ALL SELECT run_id, '1', tp, tp + fp, tp + fn, tn + fp + fn + tp FROM cells
), m AS (
  SELECT run_id, class, sup, n,
    CASE WHEN pred = 0 THEN 0.0 ELSE hit / pred END AS precision,
    CASE WHEN sup = 0 THEN 0.0 ELSE hit / sup END AS recall
  FROM pc
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m
)
SELECT run_id, class, precision, recall, f1, CAST(sup AS BIGINT) AS support FROM f
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(n) AS BIGINT)
FROM f GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg',
  CASE WHEN max(n) = 0 THEN 0.0 ELSE sum(precision * sup) / max(n) END,
  CASE WHEN max(n) = 0 THEN 0.0 ELSE sum(recall * sup) / max(n) END,
  CASE WHEN max(n) = 0 THEN 0.0 ELSE sum(f1 * sup) / max(n) END,
  CAST(max(n) AS BIGINT)
FROM f GROUP BY run_id"""

LOG_LOSS_BY_RUN_SQL = f"""WITH {SCORED_CTE}, c AS (
  SELECT run_id, label, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM scored
)
SELECT run_id, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM c GROUP BY run_id"""

CONFIDENCE_HISTOGRAM_SQL = f"""WITH {SCORED_CTE}, r AS (
  SELECT run_id,
    CASE WHEN min(probability) = max(probability) THEN min(probability) - 0.5
         ELSE min(probability) END AS lo,
    CASE WHEN min(probability) = max(probability) THEN max(probability) + 0.5
         ELSE max(probability) END AS hi
  FROM scored GROUP BY run_id
), b AS (
  SELECT s.run_id, least(19, CAST(floor((s.probability - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER)) AS bin,
         s.label = s.prediction AS correct
  FROM scored s JOIN r USING (run_id)
), grid AS (
  SELECT r.run_id, r.lo, (r.hi - r.lo) / 20 AS w, g.bin, c.correct
  FROM r CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) g
  CROSS JOIN (SELECT unnest([true, false]) AS correct) c
)
SELECT g.run_id, g.bin, g.correct, g.lo + g.bin * g.w AS bin_low, g.lo + (g.bin + 1) * g.w AS bin_high,
  CAST((SELECT count(*) FROM b WHERE b.run_id = g.run_id AND b.bin = g.bin AND b.correct = g.correct)
       AS BIGINT) AS count
FROM grid g"""

PREDICTED_VS_ACTUAL_SQL = f"""WITH {SCORED_CTE}, ends AS (
  SELECT index_id, min(actual) AS line_min, max(actual) AS line_max FROM actuals GROUP BY index_id
)
SELECT s.run_id, s.date, s.actual, s.predicted, e.line_min, e.line_max
FROM scored s JOIN ends e USING (index_id)"""

PREDICTION_TIMELINE_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY date) - 1 AS BIGINT) AS position,
       date, actual, predicted
FROM scored"""

DIRECTION_TIMELINE_SQL = f"""WITH {SCORED_CTE}
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY date) - 1 AS BIGINT) AS observation,
       label, prediction
FROM scored"""
