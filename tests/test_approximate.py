"""Approximate jobs stay inside their stated error against exact DuckDB answers."""

from __future__ import annotations

from paths import data_root
from oracle import duck
from textloom.plans import corpus, prep_sql

SCALE = "sf0.01"


def _dir():
    return f"{data_root()}/{SCALE}"


def test_text_length_quantiles(spark):
    got = corpus.text_length_quantiles(spark, _dir()).collect()
    con = duck(_dir())
    for r in got:
        where = "TRUE" if r.scope == "all" else ("sentiment IS NULL" if r.sentiment is None else f"sentiment = {r.sentiment}")
        lengths = [x[0] for x in con.execute(
            f"SELECT length(text) FROM tweets WHERE text IS NOT NULL AND {where} ORDER BY 1").fetchall()]
        n = len(lengths)
        assert r.rows == n and r.max_chars == max(lengths)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in lengths if x < v)
            hi = sum(1 for x in lengths if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.scope, r.sentiment, q, v)


def test_approx_distinct_words(spark):
    got = {r.split: r for r in corpus.approx_distinct_words(spark, _dir()).collect()}
    sql = f"""WITH {prep_sql.TWEET_SPLIT},
      w AS (SELECT split, unnest(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r]+')) AS w FROM ts)
      SELECT split, count(*), count(DISTINCT w) FROM w GROUP BY split
      UNION ALL SELECT 'all', count(*), count(DISTINCT w) FROM w"""
    exact = {s: (n, d) for s, n, d in duck(_dir()).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for s, (n, d) in exact.items():
        assert got[s].words == n
        assert abs(got[s].distinct_words - d) <= 0.02 * d


def test_approx_top_words(spark):
    got = corpus.approx_top_words(spark, _dir()).collect()
    sql = f"""WITH {prep_sql.TWEET_SPLIT},
      w AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r]+')) AS w FROM ts WHERE split = 'train')
      SELECT w, count(*) AS c FROM w GROUP BY w ORDER BY c DESC, w"""
    exact = duck(_dir()).execute(sql).fetchall()
    total = sum(c for _, c in exact)
    counts = dict(exact)
    assert len(got) <= 1000
    for r in got:
        assert abs(r.count_estimate - counts[r.word]) <= 0.0001 * total
    kth = exact[min(999, len(exact) - 1)][1]
    reported = {r.word for r in got}
    for w, c in exact:
        if c > kth + 0.0002 * total:
            assert w in reported
    ranks = sorted((r.rank, -r.count_estimate, r.word) for r in got)
    assert [x[0] for x in ranks] == list(range(1, len(got) + 1))
    assert ranks == sorted(ranks, key=lambda x: (x[1], x[2]))
