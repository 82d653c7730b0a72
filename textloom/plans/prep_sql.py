"""DuckDB statements that state what the data-preparation jobs return.

Each constant is a standalone query over the input tables registered as
views under their names; tests compare the Spark job with it.
"""

# Holdout split of the documents: val by the first seed, then test by the second.
def _doc_split(s1: int, s2: int, name: str = "s") -> str:
    return f"""
{name}_r1 AS (
  SELECT doc_id, text,
         row_number() OVER (ORDER BY md5('{s1}:' || doc_id::VARCHAR), doc_id) - 1 AS o1,
         count(*) OVER () AS n
  FROM documents),
{name}_v AS (SELECT *, o1 < ceil(0.2 * n) AS is_val FROM {name}_r1),
{name}_r2 AS (
  SELECT doc_id, text,
         row_number() OVER (ORDER BY md5('{s2}:' || doc_id::VARCHAR), doc_id) - 1 AS o2,
         count(*) OVER () AS m
  FROM {name}_v WHERE NOT is_val),
{name} AS (
  SELECT doc_id, text, 'val' AS split, o1::BIGINT AS ord FROM {name}_v WHERE is_val
  UNION ALL
  SELECT doc_id, text,
         CASE WHEN o2 < ceil(0.15 * m) THEN 'test' ELSE 'train' END,
         (CASE WHEN o2 < ceil(0.15 * m) THEN o2 ELSE o2 - ceil(0.15 * m) END)::BIGINT
  FROM {name}_r2)
"""


DOC_SPLIT_MLM = _doc_split(42, 33)

# Holdout split of every post row (copies included): seeds 10 then 9.
_TWEET_ORDER = 'text NULLS FIRST, date NULLS FIRST, flag NULLS FIRST, "user" NULLS FIRST, sentiment NULLS FIRST'
TWEET_SPLIT = f"""
t1 AS (
  SELECT *, row_number() OVER (ORDER BY md5('10:' || ids::VARCHAR), {_TWEET_ORDER}) - 1 AS o1,
         count(*) OVER () AS n
  FROM tweets),
tv AS (SELECT *, o1 < ceil(0.2 * n) AS is_val FROM t1),
t2 AS (
  SELECT *, row_number() OVER (ORDER BY md5('9:' || ids::VARCHAR), {_TWEET_ORDER}) - 1 AS o2,
         count(*) OVER () AS m
  FROM tv WHERE NOT is_val),
ts AS (
  SELECT ids, sentiment, date, flag, "user", text, 'val' AS split, o1::BIGINT AS ord FROM tv WHERE is_val
  UNION ALL
  SELECT ids, sentiment, date, flag, "user", text,
         CASE WHEN o2 < ceil(0.15 * m) THEN 'test' ELSE 'train' END,
         (CASE WHEN o2 < ceil(0.15 * m) THEN o2 ELSE o2 - ceil(0.15 * m) END)::BIGINT
  FROM t2)
"""

SPLIT_DOCUMENTS = f"WITH {DOC_SPLIT_MLM} SELECT doc_id, split, ord FROM s"

SPLIT_TWEETS = f"WITH {TWEET_SPLIT} SELECT ids, sentiment, text, split, ord FROM ts"

SPLIT_OVERLAP_AUDIT = f"""
WITH {DOC_SPLIT_MLM}, {_doc_split(10, 9, "c")},
pairs AS (SELECT s.split AS mlm_split, c.split AS clf_split, count(*) AS docs FROM s JOIN c USING (doc_id) GROUP BY ALL),
sizes AS (SELECT split AS clf_split, count(*) AS n FROM c GROUP BY ALL)
SELECT mlm_split, clf_split, docs::BIGINT AS docs, 100.0::DOUBLE * docs / n AS share FROM pairs JOIN sizes USING (clf_split)
"""

SHUFFLE_BATCHES = f"""
WITH {DOC_SPLIT_MLM},
e AS (SELECT doc_id, unnest(range(0, 5))::INTEGER AS epoch FROM s WHERE split = 'train'),
o AS (SELECT doc_id, epoch,
             (row_number() OVER (PARTITION BY epoch ORDER BY md5('7:' || epoch::VARCHAR || ':' || doc_id::VARCHAR), doc_id) - 1)::BIGINT AS ord
      FROM e)
SELECT doc_id, epoch, ord, (ord // 32)::BIGINT AS batch_id FROM o
"""

BATCH_PLAN = f"""
WITH {TWEET_SPLIT},
sizes AS (SELECT * FROM (VALUES ('train', 32), ('val', 16), ('test', 16)) AS t(split, batch_size)),
c AS (SELECT split, count(*) AS rows FROM ts GROUP BY ALL),
j AS (SELECT sizes.split, sizes.batch_size::INTEGER AS batch_size, coalesce(c.rows, 0)::BIGINT AS rows
      FROM sizes LEFT JOIN c USING (split))
SELECT split, batch_size, rows, ceil(rows / batch_size)::BIGINT AS batches,
       CASE WHEN rows > 0 THEN (rows - (ceil(rows / batch_size) - 1) * batch_size)::BIGINT END AS last_batch_rows
FROM j
"""

CLASSIFIER_EXAMPLES = """
SELECT ids, sentiment, coalesce(text, '') AS text,
       CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment > 2 THEN 1 ELSE 0 END::INTEGER AS label
FROM tweets
"""

LABEL_BALANCE_BY_SPLIT = f"""
WITH {TWEET_SPLIT},
l AS (SELECT split, CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment > 2 THEN 1 ELSE 0 END::INTEGER AS label FROM ts)
SELECT split, label, count(*)::BIGINT AS rows,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM l GROUP BY split, label
"""

DUPLICATE_TEXT_LEAKAGE = f"""
WITH {TWEET_SPLIT},
x AS (SELECT text, split, count(*) AS n FROM ts WHERE text IS NOT NULL AND length(text) > 0 GROUP BY ALL),
pairs AS (SELECT * FROM (VALUES ('train', 'val', 1), ('train', 'test', 2), ('val', 'test', 3)) AS p(split_a, split_b, k))
SELECT p.split_a, p.split_b,
       count(b.text)::BIGINT AS shared_texts,
       coalesce(sum(b.n), 0)::BIGINT AS rows_b
FROM pairs p
LEFT JOIN x a ON a.split = p.split_a
LEFT JOIN x b ON b.split = p.split_b AND b.text = a.text
GROUP BY p.split_a, p.split_b
"""

# Word-mode vocabulary from the training documents.
_VOCAB = """
w AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r]+')) AS token FROM s WHERE split = 'train'),
wc AS (SELECT token, count(*) AS count FROM w GROUP BY ALL),
vocab AS (
  SELECT token, (row_number() OVER (ORDER BY count DESC, token) + 3)::INTEGER AS id, count::BIGINT AS count FROM wc
  UNION ALL SELECT * FROM (VALUES ('<s>', 0, NULL), ('<pad>', 1, NULL), ('</s>', 2, NULL), ('<unk>', 3, NULL)) AS sp(token, id, count)
  UNION ALL SELECT '<mask>', (count(*) + 4)::INTEGER, NULL FROM wc)
"""

VOCABULARY_BUILD = f"WITH {DOC_SPLIT_MLM}, {_VOCAB} SELECT token, id, count FROM vocab"

TOKENIZE_WORDS = f"""
WITH {DOC_SPLIT_MLM}, {_VOCAB},
toks AS (
  SELECT doc_id, split, unnest(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r]+')) AS token,
         generate_subscripts(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r]+'), 1) AS pos
  FROM s),
ids AS (
  SELECT t.doc_id, list(coalesce(v.id, 3) ORDER BY t.pos) AS body
  FROM toks t LEFT JOIN (SELECT token, id FROM vocab WHERE count IS NOT NULL) v USING (token)
  GROUP BY t.doc_id)
SELECT s.doc_id, s.split, [0] || coalesce(ids.body, []::INTEGER[]) || [2] AS input_ids,
       list_transform([0] || coalesce(ids.body, []::INTEGER[]) || [2], lambda x: 1) AS attention_mask,
       (len(coalesce(ids.body, []::INTEGER[])) + 2)::INTEGER AS n_tokens
FROM s LEFT JOIN ids USING (doc_id)
"""

ENCODE_FIXED_LENGTH = """
WITH b AS (
  SELECT row_id, split, coalesce(input_ids, []::INTEGER[]) AS ids FROM token_rows),
c AS (
  SELECT row_id, split, ids,
         CASE WHEN len(ids) > 0 AND ids[1] = 0 THEN 2 ELSE 1 END AS st,
         CASE WHEN len(ids) > 0 AND ids[len(ids)] = 2 THEN len(ids) - 1 ELSE len(ids) END AS en
  FROM b),
k AS (SELECT row_id, split, ids, st, least(greatest(en - st + 1, 0), 254) AS keep FROM c)
SELECT row_id, split,
       [0] || ids[st:st + keep - 1] || [2] || list_resize([]::INTEGER[], 254 - keep, 1) AS input_ids,
       list_resize([]::INTEGER[], keep + 2, 1) || list_resize([]::INTEGER[], 254 - keep, 0) AS attention_mask
FROM k
"""

FIXED_LENGTH_WASTE = """
WITH l AS (SELECT split, input_ids IS NULL AS is_null,
                  CASE WHEN input_ids IS NULL THEN 2 ELSE len(input_ids) END AS L FROM token_rows)
SELECT split, count(*)::BIGINT AS rows, count_if(is_null)::BIGINT AS null_rows, sum(L)::BIGINT AS tokens,
       count_if(L > 256)::BIGINT AS truncated_rows, sum(greatest(L - 256, 0))::BIGINT AS cut_tokens,
       sum(greatest(256 - L, 0))::BIGINT AS pad_tokens,
       100.0::DOUBLE * sum(greatest(256 - L, 0)) / (256 * count(*)) AS pad_share
FROM l GROUP BY split
"""

# Every token of each split's stream with its global position.
_TOKEN_STREAM = """
offs AS (
  SELECT row_id, split, input_ids, attention_mask,
         coalesce(sum(len(input_ids)) OVER (PARTITION BY split ORDER BY row_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o,
         sum(len(input_ids)) OVER (PARTITION BY split) AS total
  FROM token_rows WHERE input_ids IS NOT NULL),
tok AS (
  SELECT split, o, total, unnest(input_ids) AS id, unnest(attention_mask) AS m,
         generate_subscripts(input_ids, 1) - 1 AS i
  FROM offs),
placed AS (SELECT split, (o + i) // 128 AS chunk_id, (o + i) % 128 AS p, id, m, total FROM tok),
chunks AS (
  SELECT split, chunk_id::BIGINT AS chunk_id, list(id ORDER BY p) AS input_ids, list(m ORDER BY p) AS attention_mask
  FROM placed WHERE chunk_id < total // 128 GROUP BY split, chunk_id)
"""

PACK_CHUNKS = f"WITH {_TOKEN_STREAM} SELECT split, chunk_id, input_ids, attention_mask, input_ids AS labels FROM chunks"

# Every token with its position in the row and in its split's stream, regrouped by chunk and row.
CHUNK_PROVENANCE = """
WITH t AS (SELECT split, row_id, generate_subscripts(input_ids, 1) - 1 AS i FROM token_rows),
s AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY row_id, i) - 1 AS p, count(*) OVER (PARTITION BY split) AS n FROM t)
SELECT split, (p // 128)::BIGINT AS chunk_id, row_id, min(p % 128)::INT AS chunk_start, min(i)::INT AS row_start,
       count(*)::INT AS length
FROM s WHERE p // 128 < n // 128 GROUP BY split, p // 128, row_id
"""

PACK_SUMMARY = """
SELECT split, count(*)::BIGINT AS rows, count_if(input_ids IS NULL)::BIGINT AS null_rows,
       coalesce(sum(len(input_ids)), 0)::BIGINT AS tokens,
       (coalesce(sum(len(input_ids)), 0) // 128)::BIGINT AS chunks,
       (coalesce(sum(len(input_ids)), 0) % 128)::BIGINT AS dropped
FROM token_rows GROUP BY split
"""

MINIMUM_SLICE_CHUNK_COUNTS = f"""
WITH {DOC_SPLIT_MLM},
t AS (SELECT split, len(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r]+')) + 2 AS n FROM s)
SELECT split, count(*)::BIGINT AS documents, sum(n)::BIGINT AS tokens,
       (sum(n) // 128)::BIGINT AS chunks, (sum(n) % 128)::BIGINT AS dropped
FROM t GROUP BY split
"""

# Hash draws of every chunk position (seed 42, epoch 0) and the corruption rule.
_MASKED = """
pos AS (
  SELECT split, chunk_id, unnest(input_ids) AS x, unnest(attention_mask) AS m,
         generate_subscripts(input_ids, 1) - 1 AS i
  FROM chunks),
h AS (SELECT *, md5('42:0:' || split || ':' || chunk_id::VARCHAR || ':' || i::VARCHAR) AS hx FROM pos),
u AS (SELECT *, ('0x' || substr(hx, 1, 8))::UBIGINT / 4294967296.0 AS u1,
                ('0x' || substr(hx, 9, 8))::UBIGINT / 4294967296.0 AS u2,
                ('0x' || substr(hx, 17, 8))::UBIGINT / 4294967296.0 AS u3 FROM h),
c AS (SELECT *, x >= 4 AND u1 < 0.15 AS chosen FROM u),
k AS (SELECT *,
        CASE WHEN NOT chosen THEN x WHEN u2 < 0.8 THEN 7999 WHEN u2 < 0.9 THEN floor(u3 * 8000)::INTEGER ELSE x END AS y,
        CASE WHEN chosen THEN x ELSE -100 END AS label,
        CASE WHEN NOT chosen THEN 0 WHEN u2 < 0.8 THEN 1 WHEN u2 < 0.9 THEN 2 ELSE 3 END AS kind
      FROM c)
"""

MASK_CHUNKS = f"""
WITH {_TOKEN_STREAM}, {_MASKED}
SELECT split, chunk_id, list(y::INTEGER ORDER BY i) AS input_ids, list(m ORDER BY i) AS attention_mask,
       list(label::INTEGER ORDER BY i) AS labels
FROM k GROUP BY split, chunk_id
"""

MASK_SUMMARY = f"""
WITH {_TOKEN_STREAM}, {_MASKED}
SELECT split, count(DISTINCT chunk_id)::BIGINT AS chunks, count(*)::BIGINT AS positions,
       count_if(x >= 4)::BIGINT AS eligible, count_if(chosen)::BIGINT AS chosen,
       count_if(kind = 1)::BIGINT AS to_mask, count_if(kind = 2)::BIGINT AS to_random, count_if(kind = 3)::BIGINT AS kept
FROM k GROUP BY split
"""

MLM_EVAL_FEED = f"""
WITH {_TOKEN_STREAM}, {_MASKED}
SELECT split, chunk_id, (chunk_id // 16)::BIGINT AS batch_id,
       list(y::INTEGER ORDER BY i) AS input_ids, list(m ORDER BY i) AS attention_mask,
       list(label::INTEGER ORDER BY i) AS labels
FROM k WHERE split IN ('val', 'test') GROUP BY split, chunk_id
"""

# Word-mode classifier examples of the posts: split, label, train vocabulary, 256 ids.
_TWEET_EXAMPLES = f"""
{TWEET_SPLIT},
lab AS (
  SELECT ids, split, ord, coalesce(text, '') AS t,
         CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment > 2 THEN 1 ELSE 0 END::INTEGER AS label
  FROM ts),
tw AS (SELECT unnest(regexp_extract_all(t, '[^ \\t\\n\\r]+')) AS token FROM lab WHERE split = 'train'),
twc AS (SELECT token, count(*) AS count FROM tw GROUP BY ALL),
tvocab AS (SELECT token, (row_number() OVER (ORDER BY count DESC, token) + 3)::INTEGER AS id FROM twc),
ttoks AS (
  SELECT split, ord, unnest(regexp_extract_all(t, '[^ \\t\\n\\r]+')) AS token,
         generate_subscripts(regexp_extract_all(t, '[^ \\t\\n\\r]+'), 1) AS pos
  FROM lab),
tids AS (
  SELECT split, ord, list(coalesce(v.id, 3) ORDER BY pos) AS body
  FROM ttoks LEFT JOIN tvocab v USING (token) GROUP BY split, ord),
te AS (
  SELECT lab.ids, lab.split, lab.ord, lab.label, coalesce(tids.body, []::INTEGER[]) AS body
  FROM lab LEFT JOIN tids USING (split, ord)),
tk AS (SELECT *, least(len(body), 254) AS keep FROM te),
ex AS (
  SELECT ids, split, ord,
         [0] || body[1:keep] || [2] || list_resize([]::INTEGER[], 254 - keep, 1) AS input_ids,
         list_resize([]::INTEGER[], keep + 2, 1) || list_resize([]::INTEGER[], 254 - keep, 0) AS attention_mask,
         label
  FROM tk)
"""

ENCODE_TWEETS_WORDS = f"WITH {_TWEET_EXAMPLES} SELECT * FROM ex"

CLASSIFIER_TRAINING_FEED = f"""
WITH {_TWEET_EXAMPLES},
e AS (SELECT ex.*, unnest(range(0, 5))::INTEGER AS epoch FROM ex WHERE split = 'train' AND label IS NOT NULL),
o AS (SELECT *, (row_number() OVER (PARTITION BY epoch ORDER BY md5('7:' || epoch::VARCHAR || ':' || ord::VARCHAR), ord) - 1)::BIGINT
               AS pos FROM e)
SELECT ord, epoch, pos, (pos // 32)::BIGINT AS batch_id, input_ids, attention_mask, label FROM o
"""

MLM_TRAINING_FEED = f"""
WITH {_TOKEN_STREAM},
ep AS (SELECT c.*, unnest(range(0, 5))::INTEGER AS epoch FROM chunks c WHERE split = 'train'),
pos AS (
  SELECT chunk_id, epoch, unnest(input_ids) AS x, unnest(attention_mask) AS m, generate_subscripts(input_ids, 1) - 1 AS i
  FROM ep),
h AS (SELECT *, md5('42:' || epoch::VARCHAR || ':train:' || chunk_id::VARCHAR || ':' || i::VARCHAR) AS hx FROM pos),
u AS (SELECT *, ('0x' || substr(hx, 1, 8))::UBIGINT / 4294967296.0 AS u1,
                ('0x' || substr(hx, 9, 8))::UBIGINT / 4294967296.0 AS u2,
                ('0x' || substr(hx, 17, 8))::UBIGINT / 4294967296.0 AS u3 FROM h),
k AS (SELECT *, x >= 4 AND u1 < 0.15 AS chosen FROM u),
mk AS (
  SELECT chunk_id, epoch,
         list((CASE WHEN NOT chosen THEN x WHEN u2 < 0.8 THEN 7999 WHEN u2 < 0.9 THEN floor(u3 * 8000)::INTEGER ELSE x END)::INTEGER
              ORDER BY i) AS input_ids,
         list(m ORDER BY i) AS attention_mask,
         list((CASE WHEN chosen THEN x ELSE -100 END)::INTEGER ORDER BY i) AS labels
  FROM k GROUP BY chunk_id, epoch),
o AS (SELECT *, (row_number() OVER (PARTITION BY epoch ORDER BY md5('7:' || epoch::VARCHAR || ':' || chunk_id::VARCHAR), chunk_id) - 1)::BIGINT
               AS ord FROM mk)
SELECT chunk_id, epoch, ord, (ord // 32)::BIGINT AS batch_id, input_ids, attention_mask, labels FROM o
"""
