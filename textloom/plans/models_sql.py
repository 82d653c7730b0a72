"""DuckDB statements that state what the model jobs return."""

from textloom.plans.prep_sql import _MASKED, _TOKEN_STREAM

HASHED_FEATURES = """
WITH t AS (
  SELECT row_id, unnest(input_ids) AS id, unnest(attention_mask) AS m FROM token_rows WHERE input_ids IS NOT NULL),
b AS (SELECT row_id, (('0x' || substr(md5(id::VARCHAR), 1, 8))::UBIGINT % 64)::INTEGER AS bucket FROM t WHERE m = 1),
c AS (SELECT row_id, bucket, count(*) AS n FROM b GROUP BY ALL),
tot AS (SELECT row_id, sum(n) AS total FROM c GROUP BY ALL),
grid AS (SELECT tot.row_id, g.j, tot.total FROM tot, range(0, 64) g(j)),
f AS (
  SELECT grid.row_id, list(coalesce(c.n, 0)::DOUBLE / grid.total ORDER BY grid.j) AS features
  FROM grid LEFT JOIN c ON c.row_id = grid.row_id AND c.bucket = grid.j GROUP BY grid.row_id)
SELECT r.row_id, f.features FROM token_rows r LEFT JOIN f USING (row_id)
"""

# Tensor rows of checkpoints with exactly the expected tensors.
_VALID_HEADS = """
exp AS (SELECT * FROM (VALUES ('W1', [64, 64]), ('b1', [64]), ('W2', [2, 64]), ('b2', [2])) AS e(name, want)),
hw AS (SELECT h.*, exp.want FROM head_weights h LEFT JOIN exp USING (name)),
per AS (
  SELECT run_id, epoch, name, count(*) AS n,
         max(CASE WHEN want IS NULL THEN 1 ELSE 0 END) AS unexpected,
         max(CASE WHEN want IS NOT NULL AND shape <> want THEN 1 ELSE 0 END) AS bad_shape,
         max(CASE WHEN len(weights) <> list_reduce(shape, lambda a, b: a * b) THEN 1 ELSE 0 END) AS bad_len,
         max(CASE WHEN list_bool_or(list_transform(weights, lambda x: isnan(x) OR isinf(x))) THEN 1 ELSE 0 END) AS nonfinite
  FROM hw GROUP BY ALL),
probs AS (
  SELECT run_id, epoch, 'extra ' || name AS p FROM per WHERE unexpected = 1 OR n > 1
  UNION ALL SELECT run_id, epoch, 'shape ' || name FROM per WHERE bad_shape = 1
  UNION ALL SELECT run_id, epoch, 'length ' || name FROM per WHERE bad_len = 1
  UNION ALL SELECT run_id, epoch, 'nonfinite ' || name FROM per WHERE nonfinite = 1
  UNION ALL
  SELECT c.run_id, c.epoch, 'missing ' || exp.name
  FROM (SELECT DISTINCT run_id, epoch FROM head_weights) c CROSS JOIN exp
  WHERE NOT EXISTS (SELECT 1 FROM head_weights h WHERE h.run_id = c.run_id AND h.epoch = c.epoch AND h.name = exp.name)),
bad AS (SELECT run_id, epoch, list_sort(list_distinct(list(p))) AS problems FROM probs GROUP BY ALL),
good AS (
  SELECT h.* FROM head_weights h
  WHERE h.name IN ('W1', 'b1', 'W2', 'b2')
    AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.run_id = h.run_id AND bad.epoch = h.epoch))
"""

CHECKPOINT_VALIDATE = f"WITH {_VALID_HEADS} SELECT run_id, epoch, problems FROM bad"

# Logits of every valid checkpoint on every well-formed embedding.
_SCORES = f"""
{_VALID_HEADS},
w AS (SELECT run_id, epoch, name, unnest(weights)::DOUBLE AS v, generate_subscripts(weights, 1) - 1 AS k FROM good),
x AS (SELECT vec_id, unnest(embedding)::DOUBLE AS xv, generate_subscripts(embedding, 1) - 1 AS j FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) = 64),
a1 AS (
  SELECT w.run_id, w.epoch, x.vec_id, w.k // 64 AS i, sum(w.v * x.xv) AS s
  FROM w JOIN x ON w.name = 'W1' AND w.k % 64 = x.j GROUP BY ALL),
h AS (
  SELECT a1.run_id, a1.epoch, a1.vec_id, a1.i, greatest(a1.s + b.v, 0) AS hv
  FROM a1 JOIN w b ON b.name = 'b1' AND b.run_id = a1.run_id AND b.epoch = a1.epoch AND b.k = a1.i),
z AS (
  SELECT h.run_id, h.epoch, h.vec_id, w2.k // 64 AS c, sum(w2.v * h.hv) AS s
  FROM h JOIN w w2 ON w2.name = 'W2' AND w2.run_id = h.run_id AND w2.epoch = h.epoch AND w2.k % 64 = h.i GROUP BY ALL),
zb AS (
  SELECT z.run_id, z.epoch, z.vec_id, z.c, z.s + b2.v AS logit
  FROM z JOIN w b2 ON b2.name = 'b2' AND b2.run_id = z.run_id AND b2.epoch = z.epoch AND b2.k = z.c),
lg AS (
  SELECT run_id, epoch, vec_id, max(CASE WHEN c = 0 THEN logit END) AS logit0, max(CASE WHEN c = 1 THEN logit END) AS logit1
  FROM zb GROUP BY ALL),
ck AS (SELECT DISTINCT run_id, epoch FROM good),
sc AS (
  SELECT ck.run_id, ck.epoch, e.vec_id, lg.logit0, lg.logit1,
         CASE WHEN lg.logit0 IS NULL THEN NULL WHEN lg.logit0 >= lg.logit1 THEN 0 ELSE 1 END::INTEGER AS pred
  FROM ck CROSS JOIN embeddings e
  LEFT JOIN lg ON lg.run_id = ck.run_id AND lg.epoch = ck.epoch AND lg.vec_id = e.vec_id)
"""

SCORE_HEAD = f"WITH {_SCORES} SELECT run_id, epoch, vec_id, logit0, logit1, pred FROM sc"

EVALUATE_HEAD = f"""
WITH {_SCORES},
lab AS (
  SELECT vec_id, CASE WHEN label > 2 THEN 1 ELSE 0 END AS y,
         (row_number() OVER (ORDER BY vec_id) - 1) // 16 AS batch
  FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64),
r AS (
  SELECT sc.run_id, sc.epoch, lab.batch, sc.pred = lab.y AS hit,
         greatest(logit0, logit1) + ln(exp(logit0 - greatest(logit0, logit1)) + exp(logit1 - greatest(logit0, logit1)))
           - CASE WHEN lab.y = 0 THEN logit0 ELSE logit1 END AS loss
  FROM sc JOIN lab USING (vec_id) WHERE sc.logit0 IS NOT NULL),
bm AS (SELECT run_id, epoch, batch, avg(loss) AS bl FROM r GROUP BY ALL),
agg AS (SELECT run_id, epoch, count(*)::BIGINT AS rows, 100.0::DOUBLE * count_if(hit) / count(*) AS accuracy,
               avg(loss) AS loss_row_mean FROM r GROUP BY ALL)
SELECT agg.*, (SELECT avg(bl) FROM bm WHERE bm.run_id = agg.run_id AND bm.epoch = agg.epoch) AS loss_batch_mean FROM agg
"""

_TRAIN_COUNTS = f"""
{_TOKEN_STREAM},
cp AS (SELECT split, chunk_id, unnest(input_ids) AS t, generate_subscripts(input_ids, 1) AS p, input_ids FROM chunks
       WHERE split = 'train'),
cnt AS (
  SELECT kind, context, token, count(*)::BIGINT AS count FROM (
    SELECT 'unigram' AS kind, NULL::INTEGER AS context, t AS token FROM cp WHERE t >= 4
    UNION ALL SELECT 'left', input_ids[p - 1], t FROM cp WHERE t >= 4 AND p > 1
    UNION ALL SELECT 'right', input_ids[p + 1], t FROM cp WHERE t >= 4 AND p < len(input_ids))
  GROUP BY ALL)
"""

COUNT_MODEL_FIT = f"WITH {_TRAIN_COUNTS} SELECT * FROM cnt"

_MASKED_LM_LOSS = f"""
{_TRAIN_COUNTS}, {_MASKED},
mk AS (
  SELECT split, chunk_id, i, label, y,
         lag(y) OVER (PARTITION BY split, chunk_id ORDER BY i) AS l,
         lead(y) OVER (PARTITION BY split, chunk_id ORDER BY i) AS r
  FROM k WHERE split IN ('val', 'test')),
lab AS (SELECT * FROM mk WHERE label <> -100),
tl AS (SELECT context, sum(count) AS total FROM cnt WHERE kind = 'left' GROUP BY ALL),
tr AS (SELECT context, sum(count) AS total FROM cnt WHERE kind = 'right' GROUP BY ALL),
tu AS (SELECT sum(count) AS total FROM cnt WHERE kind = 'unigram'),
j AS (
  SELECT lab.split, lab.l, lab.r,
         coalesce(cl.count, 0) AS cl, coalesce(cr.count, 0) AS cr, coalesce(cu.count, 0) AS cu,
         coalesce(tl.total, 0) AS tl, coalesce(tr.total, 0) AS tr, (SELECT total FROM tu) AS tu
  FROM lab
  LEFT JOIN cnt cl ON cl.kind = 'left' AND cl.context = lab.l AND cl.token = lab.label
  LEFT JOIN cnt cr ON cr.kind = 'right' AND cr.context = lab.r AND cr.token = lab.label
  LEFT JOIN cnt cu ON cu.kind = 'unigram' AND cu.token = lab.label
  LEFT JOIN tl ON tl.context = lab.l
  LEFT JOIN tr ON tr.context = lab.r),
ks AS (SELECT * FROM (VALUES (0.01::DOUBLE), (0.1::DOUBLE), (1.0::DOUBLE)) AS t(k)),
p AS (
  SELECT ks.k, j.split,
         -ln(((CASE WHEN l IS NULL THEN 1.0 / 8000 ELSE (cl + ks.k) / (tl + ks.k * 8000) END)
            + (CASE WHEN r IS NULL THEN 1.0 / 8000 ELSE (cr + ks.k) / (tr + ks.k * 8000) END)
            + (cu + ks.k) / (tu + ks.k * 8000)) / 3.0) AS loss
  FROM j, ks),
mll AS (SELECT k, split, count(*)::BIGINT AS positions, avg(loss) AS loss, exp(avg(loss)) AS perplexity FROM p GROUP BY ALL)
"""

MASKED_LM_LOSS = f"WITH {_MASKED_LM_LOSS} SELECT * FROM mll"

MLM_COUNT_MODEL_SELECTION = f"""
WITH {_MASKED_LM_LOSS},
best AS (SELECT k, loss AS val_loss FROM mll WHERE split = 'val' AND loss IS NOT NULL AND NOT isnan(loss)
         ORDER BY loss, k LIMIT 1)
SELECT best.k, best.val_loss, t.loss AS test_loss, exp(t.loss) AS test_perplexity
FROM best LEFT JOIN (SELECT * FROM mll WHERE split = 'test') t USING (k)
"""
