"""DuckDB statements that state what the run-log jobs return."""

# Batch log with repeated rows once, and epoch rows of the latest attempt.
_CLEAN = """
d AS (SELECT DISTINCT * FROM batch_log),
top AS (SELECT run_id, epoch, max(attempt) AS attempt FROM d WHERE epoch IS NOT NULL GROUP BY ALL),
cur AS (SELECT d.* FROM d JOIN top USING (run_id, epoch, attempt))
"""

_EPOCH_METRICS = f"""
{_CLEAN},
em AS (
  SELECT run_id, epoch, split, attempt, count(*)::BIGINT AS batches, sum(n_rows)::BIGINT AS examples,
         avg(loss) AS loss,
         sum(CASE WHEN loss IS NOT NULL THEN loss * n_rows END) / sum(CASE WHEN loss IS NOT NULL THEN n_rows END)
           AS loss_row_weighted,
         100.0::DOUBLE * sum(correct) / sum(CASE WHEN correct IS NOT NULL THEN n_rows END) AS accuracy
  FROM cur GROUP BY run_id, epoch, split, attempt)
"""

EPOCH_METRICS = f"WITH {_EPOCH_METRICS} SELECT * FROM em"

# Usable val values of each run's stage metric, smaller "better" is better.
_STAGE_VALUES = f"""
{_EPOCH_METRICS},
sv AS (
  SELECT em.run_id, r.stage, em.epoch,
         CASE WHEN r.stage = 'mlm' THEN 'loss' ELSE 'accuracy' END AS metric,
         CASE WHEN r.stage = 'mlm' THEN em.loss ELSE em.accuracy END AS value
  FROM em JOIN run_params r USING (run_id)
  WHERE em.split = 'val' AND r.stage IN ('mlm', 'clf')),
u AS (
  SELECT *, CASE WHEN stage = 'mlm' THEN value ELSE -value END AS better FROM sv
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ((stage = 'mlm' AND value < 'inf'::DOUBLE) OR (stage = 'clf' AND value > 0)))
"""

_BEST_EPOCH = f"""
{_STAGE_VALUES},
be AS (
  SELECT run_id, stage, metric, epoch AS best_epoch, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY better, epoch) AS rn FROM u) WHERE rn = 1)
"""

BEST_EPOCH = f"WITH {_BEST_EPOCH} SELECT * FROM be"

CHECKPOINT_EPOCHS = f"""
WITH {_STAGE_VALUES},
p AS (SELECT *, min(better) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM u),
c AS (SELECT * FROM p WHERE prev IS NULL OR better < prev)
SELECT run_id, epoch, value, epoch = max(epoch) OVER (PARTITION BY run_id) AS is_last FROM c
"""

RUNNING_METRICS = f"""
WITH {_CLEAN},
t AS (SELECT * FROM cur WHERE split = 'train'),
r AS (
  SELECT run_id, epoch, batch,
         sum(loss) OVER w / count(loss) OVER w AS running_loss,
         100.0::DOUBLE * sum(correct) OVER w / sum(CASE WHEN correct IS NOT NULL THEN n_rows END) OVER w
           AS running_accuracy
  FROM t
  WINDOW w AS (PARTITION BY run_id, epoch ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM r WHERE batch % 5000 = 0
"""

STEP_TIMING = f"""
WITH {_CLEAN},
p AS (SELECT * FROM cur UNION ALL SELECT * FROM d WHERE epoch IS NULL)
SELECT run_id, epoch, split, count(*)::BIGINT AS batches, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN count(*) > 1 THEN date_diff('microsecond', min(ts), max(ts)) / 1000.0 / (count(*) - 1) END
         AS ms_per_batch
FROM p GROUP BY run_id, epoch, split
"""

# Per run: last attempt, complete epochs, test rows.
_RESUME = f"""
{_CLEAN},
comp AS (SELECT run_id, count(DISTINCT epoch) AS ce, max(epoch) AS me FROM cur WHERE split = 'val' GROUP BY ALL),
pr AS (SELECT run_id, max(attempt) AS last_attempt, count_if(split = 'test') AS tests,
              count(DISTINCT attempt) AS attempts, max(ts) AS last_ts FROM d GROUP BY ALL),
rp AS (
  SELECT r.run_id, r.stage, r.started_at, pr.last_attempt, pr.attempts, pr.last_ts,
         coalesce(comp.ce, 0)::INTEGER AS completed_epochs, coalesce(pr.tests > 0, false) AS finished, comp.me
  FROM run_params r LEFT JOIN pr USING (run_id) LEFT JOIN comp USING (run_id))
"""

TRAINING_RESUME_POINT = f"""
WITH {_RESUME}
SELECT run_id, last_attempt::INTEGER AS last_attempt, completed_epochs, finished,
       CASE WHEN NOT finished THEN coalesce(me + 1, 0) END::INTEGER AS resume_epoch,
       CASE WHEN NOT finished THEN coalesce(last_attempt + 1, 1) END::INTEGER AS resume_attempt
FROM rp
"""

TRAINING_TIME = f"""
WITH {_RESUME}
SELECT run_id, stage, date_diff('microsecond', started_at, last_ts) / 1e6 AS seconds,
       coalesce(attempts, 0)::INTEGER AS attempts, completed_epochs AS epochs_completed, finished
FROM rp
"""

METRIC_NAN_AUDIT = """
WITH d AS (SELECT DISTINCT * FROM batch_log),
j AS (SELECT d.*, r.stage FROM d LEFT JOIN run_params r USING (run_id)),
g AS (
  SELECT run_id, attempt, epoch, split,
         count_if(coalesce(isnan(loss), false))::BIGINT AS nan_losses,
         count_if(loss IS NULL)::BIGINT AS null_losses,
         count_if(coalesce(stage = 'clf', false) AND correct IS NULL)::BIGINT AS null_correct
  FROM j GROUP BY run_id, attempt, epoch, split)
SELECT * FROM g WHERE nan_losses + null_losses + null_correct > 0
"""

PARTIAL_PASS_AUDIT = """
WITH d AS (SELECT DISTINCT * FROM batch_log WHERE epoch IS NOT NULL),
top AS (SELECT run_id, epoch, max(attempt) AS top FROM d GROUP BY ALL)
SELECT run_id, attempt, epoch, split, count(*)::BIGINT AS batches, max(batch) AS last_batch, max(ts) AS last_ts
FROM d JOIN top USING (run_id, epoch) WHERE attempt < top
GROUP BY run_id, attempt, epoch, split
"""

RUN_PARAMS_VALIDATE = """
WITH d AS (SELECT DISTINCT * FROM batch_log),
lg AS (SELECT run_id, count(DISTINCT epoch) AS ne FROM d GROUP BY ALL),
mlm AS (SELECT run_id AS parent_run FROM run_params WHERE stage = 'mlm')
SELECT r.run_id,
       coalesce(r.optimizer_name IN ('AdamW', 'Adam'), false) AS optimizer_ok,
       coalesce((r.stage = 'mlm' AND r.chunk_size IS NOT NULL) OR (r.stage = 'clf' AND r.max_len IS NOT NULL), false)
         AS stage_ok,
       CASE WHEN r.stage = 'mlm' THEN true
            ELSE coalesce(r.stage = 'clf' AND r.parent_run IN (SELECT parent_run FROM mlm), false) END AS parent_ok,
       lg.run_id IS NOT NULL AS logged,
       coalesce(lg.ne, 0)::INTEGER AS epochs_logged,
       coalesce(lg.ne, 0) <= r.epochs AS within_plan
FROM run_params r LEFT JOIN lg USING (run_id)
"""

_TEST_PASS = """
tp AS (
  SELECT run_id, count(*)::BIGINT AS test_batches, avg(loss) AS test_loss,
         100.0::DOUBLE * sum(correct) / sum(CASE WHEN correct IS NOT NULL THEN n_rows END) AS acc
  FROM (SELECT DISTINCT * FROM batch_log) WHERE split = 'test' GROUP BY ALL),
summ AS (
  SELECT r.run_id, r.stage, tp.test_batches, tp.test_loss, CASE WHEN r.stage <> 'mlm' THEN tp.acc END AS test_accuracy
  FROM run_params r LEFT JOIN tp USING (run_id))
"""

_CLASSIFIER_REPORT = f"""
{_BEST_EPOCH}, {_TEST_PASS},
cr AS (
  SELECT r.run_id, be.best_epoch, be.value AS best_val_accuracy, v.loss AS val_loss_at_best,
         summ.test_loss, summ.test_accuracy
  FROM run_params r
  LEFT JOIN be ON be.run_id = r.run_id
  LEFT JOIN (SELECT * FROM em WHERE split = 'val') v ON v.run_id = r.run_id AND v.epoch = be.best_epoch
  LEFT JOIN summ ON summ.run_id = r.run_id
  WHERE r.stage = 'clf')
"""

CLASSIFIER_REPORT = f"WITH {_CLASSIFIER_REPORT} SELECT * FROM cr"

_MLM_REPORT = """
mr AS (
  SELECT r.run_id, be.best_epoch, be.value AS best_val_loss, exp(be.value) AS best_val_perplexity,
         summ.test_loss, exp(summ.test_loss) AS test_perplexity
  FROM run_params r LEFT JOIN be USING (run_id) LEFT JOIN summ USING (run_id)
  WHERE r.stage = 'mlm')
"""

MLM_REPORT = f"WITH {_CLASSIFIER_REPORT}, {_MLM_REPORT} SELECT * FROM mr"

RUN_LEADERBOARD = f"""
WITH {_CLASSIFIER_REPORT}, {_MLM_REPORT},
b AS (SELECT run_id, 'mlm' AS stage, test_loss AS test_metric FROM mr
      UNION ALL SELECT run_id, 'clf', test_accuracy FROM cr),
k AS (SELECT * FROM b WHERE test_metric IS NOT NULL)
SELECT k.stage, k.run_id,
       rank() OVER (PARTITION BY k.stage ORDER BY isnan(k.test_metric),
                    CASE WHEN k.stage = 'mlm' THEN k.test_metric ELSE -k.test_metric END)::INTEGER AS rank,
       k.test_metric, r.learning_rate, r.optimizer_name, r.batch_size
FROM k LEFT JOIN run_params r USING (run_id)
"""

HPARAM_COMPARISON = f"""
WITH {_BEST_EPOCH},
o AS (SELECT r.*, CASE WHEN lower(trim(optimizer_name)) = 'adamw' THEN 'AdamW'
                       WHEN lower(trim(optimizer_name)) = 'adam' THEN 'Adam'
                       ELSE trim(optimizer_name) END AS optimizer FROM run_params r)
SELECT o.stage, o.optimizer, o.learning_rate, o.batch_size, count(*)::BIGINT AS runs,
       count(be.value)::BIGINT AS runs_with_best, avg(be.value) AS mean_best_value
FROM o LEFT JOIN be USING (run_id)
GROUP BY o.stage, o.optimizer, o.learning_rate, o.batch_size
"""

STAGE_LINEAGE = f"""
WITH {_CLASSIFIER_REPORT}, {_MLM_REPORT},
c AS (SELECT run_id AS clf_run, parent_run FROM run_params WHERE stage = 'clf'),
f AS (SELECT run_id AS parent_run FROM run_params WHERE stage = 'mlm')
SELECT c.clf_run, c.parent_run, c.parent_run IN (SELECT parent_run FROM f) AND c.parent_run IS NOT NULL AS parent_found,
       mr.best_val_loss AS parent_best_val_loss, mr.test_loss AS parent_test_loss,
       cr.best_val_accuracy, cr.test_accuracy
FROM c LEFT JOIN mr ON mr.run_id = c.parent_run LEFT JOIN cr ON cr.run_id = c.clf_run
"""

RUN_METRICS_LOG = f"""
WITH {_EPOCH_METRICS},
t AS (SELECT * FROM cur WHERE split = 'train'),
steps AS (
  SELECT run_id, epoch, batch, sum(loss) OVER w / count(loss) OVER w AS v FROM t
  WINDOW w AS (PARTITION BY run_id, epoch ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (
  SELECT run_id, 'Loss/' || split AS tag, epoch, NULL::BIGINT AS step, loss AS value FROM em
  UNION ALL
  SELECT run_id, 'Accuracy/' || split, epoch, NULL::BIGINT, accuracy FROM em WHERE accuracy IS NOT NULL
  UNION ALL
  SELECT run_id, 'Loss/train_steps', epoch, batch, v FROM steps WHERE batch % 5000 = 0)
SELECT s.run_id, r.model, s.tag, s.epoch, s.step, s.value FROM s LEFT JOIN run_params r USING (run_id)
"""

# The streamed versions end in the same tables as the batch jobs.
STREAM_BATCH_LOG_DEDUP = "SELECT DISTINCT * FROM batch_log"
STREAM_EPOCH_METRICS = EPOCH_METRICS
STREAM_RUNNING_METRICS = RUNNING_METRICS
STREAM_BEST_EPOCH_ALERTS = CHECKPOINT_EPOCHS
