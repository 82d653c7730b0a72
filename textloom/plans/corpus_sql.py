"""DuckDB statements that state what the corpus profiling jobs return."""

CORPUS_STATS = """
SELECT 'all' AS scope, NULL::INTEGER AS sentiment, count(*)::BIGINT AS rows, count(DISTINCT ids)::BIGINT AS distinct_ids,
       max(length(text))::INTEGER AS max_chars, count_if(length(text) = 0)::BIGINT AS empty_texts
FROM tweets
UNION ALL
SELECT 'label', sentiment, count(*)::BIGINT, count(DISTINCT ids)::BIGINT, max(length(text))::INTEGER,
       count_if(length(text) = 0)::BIGINT
FROM tweets GROUP BY sentiment
"""

LABEL_CONFLICTS = """
SELECT ids, count(*)::BIGINT AS rows,
       coalesce(list_sort(list_distinct(list(sentiment) FILTER (WHERE sentiment IS NOT NULL))), []::INTEGER[]) AS labels,
       (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END))::BIGINT AS texts
FROM tweets GROUP BY ids
HAVING count(DISTINCT sentiment) > 1 OR count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) > 1
"""

# Readable records of usable fetches, with their position in the payload.
_INDEX_RECORDS = """
ok AS (SELECT * FROM index_feed WHERE status = 200 AND payload IS NOT NULL AND json_valid(payload)),
recs AS (
  SELECT fetch_id, fetched_at,
         unnest(from_json(payload, '{"data": [{"day": "VARCHAR", "score": "VARCHAR", "band": "VARCHAR"}]}').data) AS r,
         generate_subscripts(from_json(payload, '{"data": [{"day": "VARCHAR", "score": "VARCHAR", "band": "VARCHAR"}]}').data, 1) AS pos
  FROM ok),
parsed AS (
  SELECT fetch_id, fetched_at, pos,
         CASE WHEN regexp_full_match(r.day, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(r.day, '%d-%m-%Y')::DATE END AS day,
         try_cast(trim(r.score) AS DOUBLE) AS num, trim(r.score) AS txt, r.band AS band
  FROM recs),
good AS (
  SELECT fetch_id, fetched_at, pos, day, num::INTEGER AS score, band FROM parsed
  WHERE day IS NOT NULL AND num IS NOT NULL AND num = floor(num) AND num BETWEEN 0 AND 100
    AND regexp_full_match(txt, '[0-9]+(\\.0+)?')),
daily AS (
  SELECT day, score, band, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn FROM good)
  WHERE rn = 1)
"""

INDEX_FEED_LOAD = f"WITH {_INDEX_RECORDS} SELECT * FROM daily"

_DAILY_POSTS = """
dd AS (SELECT DISTINCT sentiment, ids, date, flag, "user", text FROM tweets),
dp AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3,4} [0-9]{4}')
                 THEN try_strptime(substr(date, 25) || ' ' || substr(date, 5, 3) || ' ' || substr(date, 9, 2), '%Y %b %d')::DATE
            END AS day
  FROM dd),
days AS (
  SELECT day, count_if(sentiment = 4)::BIGINT AS positives, count_if(sentiment = 0)::BIGINT AS negatives,
         count_if(sentiment = 2)::BIGINT AS neutrals
  FROM dp WHERE day IS NOT NULL GROUP BY day)
"""

DAILY_SENTIMENT_VS_INDEX = f"""
WITH {_INDEX_RECORDS}, {_DAILY_POSTS}
SELECT days.day, positives, negatives, neutrals,
       CASE WHEN positives + negatives > 0 THEN 100.0::DOUBLE * positives / (positives + negatives) END AS positive_share,
       daily.score AS index_score, daily.band AS index_band
FROM days LEFT JOIN daily USING (day)
"""

STREAM_DAILY_SENTIMENT = f"""
WITH {_DAILY_POSTS}
SELECT day, positives, negatives, neutrals,
       CASE WHEN positives + negatives > 0 THEN 100.0::DOUBLE * positives / (positives + negatives) END AS positive_share
FROM days
"""

STREAM_INDEX_UPSERT = INDEX_FEED_LOAD
