"""DuckDB statements for the publication of models."""

from textloom.plans.runs_sql import CLASSIFIER_REPORT, MLM_REPORT

# A candidate is published if no earlier one of its stage and model is at least as good.
PUBLISH_BEST_MODELS = f"""
WITH cr AS ({CLASSIFIER_REPORT}), mr AS ({MLM_REPORT}),
heads AS (
  SELECT run_id, epoch, count(DISTINCT name) FILTER (name IN ('W1', 'b1', 'W2', 'b2')) AS found,
         bool_and(coalesce(len(weights), 0) = list_product(shape)) AS whole
  FROM head_weights GROUP BY run_id, epoch),
m AS (
  SELECT run_id, test_loss AS test_metric, -test_loss AS score FROM mr
  UNION ALL
  SELECT cr.run_id, test_accuracy, test_accuracy FROM cr
  JOIN heads h ON h.run_id = cr.run_id AND h.epoch = cr.best_epoch AND found = 4 AND whole),
c AS (
  SELECT r.stage, r.model, run_id, f.published_at, test_metric, score
  FROM m JOIN run_params r USING (run_id)
  JOIN (SELECT run_id, max(ts) AS published_at FROM batch_log WHERE split = 'test' GROUP BY run_id) f USING (run_id)
  WHERE NOT isnan(test_metric)),
p AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM c e WHERE e.stage = c.stage AND e.model = c.model AND e.score >= c.score
    AND (e.published_at, e.run_id) < (c.published_at, c.run_id)))
SELECT stage, model, run_id, published_at, test_metric,
       score = max(score) OVER (PARTITION BY stage, model) AS current
FROM p
"""
