"""Hand-worked cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.functions.hashing import hash_key, hex_draw
from textloom.functions.text import binarize_label, post_day, words
from textloom.operators import count_model, head, runlog
from textloom.operators.splits import batch_plan, epoch_order, exact_split
from textloom.operators.tokenize import look_up_words, tokenize_words
from textloom.operators.vocabulary import build_vocabulary
from textloom.sources import index_feed


def test_hash_draw(spark):
    row = spark.range(1).select(hash_key(42, 0).alias("h"), hex_draw(hash_key(42, 0), 1).alias("u")).first()
    assert row.h[:8] == "a91867c7"
    assert round(row.u, 6) == 0.660529


def test_binarize_label(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (4,), (None,)], "s int")
    assert [r.l for r in df.select(binarize_label(F.col("s")).alias("l")).collect()] == [0, 0, 1, 1, None]


@pytest.mark.parametrize(
    "seeds,val,test,train",
    [((42, 33), [8, 5], [2, 1], [0, 7, 9, 4, 6, 3]), ((10, 9), [5, 1], [4, 3], [2, 8, 9, 6, 0, 7])],
)
def test_split_hand_cases(spark, seeds, val, test, train):
    rows = exact_split(spark.range(10).withColumnRenamed("id", "doc_id"), "doc_id", seeds).collect()
    by = {s: [r.doc_id for r in sorted((r for r in rows if r.split == s), key=lambda r: r.ord)] for s in ("val", "test", "train")}
    assert by == {"val": val, "test": test, "train": train}


def test_split_with_copies_is_exact_and_partition_free(spark):
    # Made-up rows: repeated rows, a repeated id with other texts, nulls.
    data = [(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "b"), (3, "c"), (4, "d")] * 5 + [(5, "e")]
    df = spark.createDataFrame(data, "ids long, text string")
    out = exact_split(df, "ids", (10, 9), tie_cols=["text"], copies=True, hot_rows=4)
    n = len(data)
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    n_val = math.ceil(0.2 * n)
    assert sizes["val"] == n_val and sizes["test"] == math.ceil(0.15 * (n - n_val))
    assert sum(sizes.values()) == n
    for s in ("val", "test", "train"):
        ords = sorted(r.ord for r in out.filter(F.col("split") == s).collect())
        assert ords == list(range(sizes[s]))
    again = exact_split(df.repartition(7), "ids", (10, 9), tie_cols=["text"], copies=True, hot_rows=4)
    def key(r):
        return (r.split, r.ord, r.ids, r.text or "")

    assert sorted(map(key, out.collect())) == sorted(map(key, again.collect()))


def test_split_refines_a_hot_id(spark):
    # Made-up rows: one id holds most rows, all distinct, with null and repeated texts.
    hot = [(7, f"t{i % 40:02d}" if i % 9 else None) for i in range(120)]
    data = hot + [(i, "x") for i in range(30)]
    df = spark.createDataFrame(data, "ids long, text string")
    plain = exact_split(df, "ids", (10, 9), tie_cols=["text"], copies=True)
    refined = exact_split(df, "ids", (10, 9), tie_cols=["text"], copies=True, hot_bucket_weight=10)

    def key(r):
        return (r.split, r.ord, r.ids, r.text or "")

    assert sorted(map(key, plain.collect())) == sorted(map(key, refined.collect()))

@pytest.mark.parametrize("ids", [0, 1, 2, 3, 7, 60])
@pytest.mark.parametrize("limit", [1 << 16, 2])
def test_split_without_ranks_is_the_same_split(spark, ids, limit):
    # Made-up rows: up to eight texts an id, some of them repeated or null.
    data = [(i if i % 5 else None, f"t{j // 2}" if j % 3 else None) for i in range(ids) for j in range(1 + i % 8)]
    df = spark.createDataFrame(data, "ids long, text string")
    split = lambda **how: exact_split(df, "ids", (10, 9), tie_cols=["text"], copies=True, **how).drop("ord").collect()
    plain = split(ranked=False, hot_bucket_weight=limit)
    assert sorted(map(repr, plain)) == sorted(map(repr, split()))


def test_split_without_ranks_moves_no_other_ids(spark):
    data = [(i // 3, f"text {i}") for i in range(900)]
    df = spark.createDataFrame(data, "ids long, text string")
    out = exact_split(df, "ids", (10, 9), tie_cols=["text"], copies=True, ranked=False)
    # Rows that stay in place keep their order, so all but the two cut ids come in the order of their texts.
    texts = [int(r["text"][5:]) for r in out.collect()]
    assert texts[:-6] == sorted(texts[:-6])


def test_split_moves_whole_rows_once(spark, capsys):
    df = spark.createDataFrame([(i % 50, f"text {i}") for i in range(90)], "ids long, text string")
    exact_split(df, "ids", (10, 9), tie_cols=["text"], copies=True).explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[[^\]]*\btext#", capsys.readouterr().out)
    assert len(moved) == 1


def test_epoch_orders_move_whole_rows_once(spark, capsys):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(70)], "k long, text string")
    ordered = epoch_order(df, "k", 7, 3, 32)
    ordered.explain("formatted")
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[[^\]]*\btext#", capsys.readouterr().out)) == 1
    keys = epoch_order(df.select("k"), "k", 7, 3, 32).withColumn("text", F.concat(F.lit("text "), "k"))
    assert sorted(ordered.select(keys.columns).collect()) == sorted(keys.collect())
    assert ordered.count() == 210


def test_batches(spark):
    ordered = epoch_order(spark.range(70).withColumnRenamed("id", "k"), "k", 7, 2, 32)
    sizes = sorted(r["count"] for r in ordered.filter(F.col("epoch") == 0).groupBy("batch_id").count().collect())
    assert sizes == [6, 32, 32]
    per_epoch = {e: sorted(r.k for r in ordered.filter(F.col("epoch") == e).collect()) for e in (0, 1)}
    assert per_epoch[0] == per_epoch[1] == list(range(70))
    plan = batch_plan(spark.createDataFrame([("train", 70)], "split string, rows long"), {"train": 32, "val": 16})
    got = {r.split: (r.batches, r.last_batch_rows) for r in plan.collect()}
    assert got == {"train": (3, 6), "val": (0, None)}


def test_words_and_tokenize(spark):
    # Made-up texts: blanks, tabs, a null and a word spelled like a marker.
    texts = [(1, "a b\ta"), (2, "  "), (3, None), (4, "<s> c\r\nb")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r.w for r in df.select(words(F.col("text")).alias("w")).orderBy("doc_id").collect()] == [
        ["a", "b", "a"], [], [], ["<s>", "c", "b"]]
    vocab = build_vocabulary(df.filter(F.col("doc_id") != 4))
    v = {r.token: (r.id, r["count"]) for r in vocab.collect()}
    assert v["a"] == (4, 2) and v["b"] == (5, 1) and v["<mask>"][0] == 6
    tok = {r.doc_id: r.input_ids for r in tokenize_words(df, "doc_id", "text", vocab).collect()}
    assert tok == {1: [0, 4, 5, 4, 2], 2: [0, 2], 3: [0, 2], 4: [0, 3, 3, 5, 2]}
    for limit in (0, 100):
        assert {r.doc_id: r.input_ids for r in look_up_words(df, "doc_id", "text", vocab, max_shipped_tokens=limit).collect()} == tok


def test_words_are_looked_up_where_the_texts_are(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b")], "key long, text string")
    vocab = spark.createDataFrame([("a", 4, 2), ("b", 5, 3)], "token string, id int, count long")
    encoded = look_up_words(df, "key", "text", vocab)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.input_ids for r in encoded.collect()) == [[0, 4, 5, 2], [0, 4, 5, 2], [0, 5, 2]]


def test_post_day(spark):
    df = spark.createDataFrame([("Mon Apr 06 22:19:45 PDT 2026",), ("2026-04-06 10:00:00",), ("",)], "d string")
    got = [r.day for r in df.select(post_day(F.col("d")).alias("day")).collect()]
    assert str(got[0]) == "2026-04-06" and got[1] is None and got[2] is None


def test_head_and_loss(spark):
    x = np.array([[1.0, -2.0]])
    w1, b1 = np.eye(2), np.zeros(2)
    w2, b2 = np.array([[1.0, 1.0], [2.0, 0.0]]), np.array([0.0, -0.5])
    z = np.maximum(x @ w1.T + b1, 0) @ w2.T + b2
    assert z.tolist() == [[1.0, 1.5]]
    rows = [(2.0, 0.0, 0, 0), (0.0, 0.0, 1, 0), (-1.0, 3.0, 1, 1)]
    df = spark.createDataFrame(rows, "logit0 double, logit1 double, label int, batch long")
    df = df.withColumn("pred", F.when(F.col("logit0") >= F.col("logit1"), 0).otherwise(1))
    losses = [round(r.l, 6) for r in df.select(head.row_loss(F.col("logit0"), F.col("logit1"), F.col("label")).alias("l")).collect()]
    assert losses == [0.126928, 0.693147, 0.01815]
    scored = df.withColumn("run_id", F.lit("r")).withColumn("epoch", F.lit(0))
    ev = head.evaluate_batches(head.batch_scores(scored)).first()
    assert round(ev.accuracy, 6) == 66.666667
    assert round(ev.loss_batch_mean, 6) == 0.214094 and round(ev.loss_row_mean, 6) == 0.279408


def test_array_scoring_functions(spark):
    from textloom.functions.arrays import cross_entropy, pool_first_token, predict_class

    rows = [([2.0, 0.0], 0), ([0.0, 0.0], 1), ([-1.0, 3.0], 1)]
    df = spark.createDataFrame(rows, "z array<double>, y int")
    got = df.select(predict_class(F.col("z")).alias("p"), cross_entropy(F.col("z"), F.col("y")).alias("l")).collect()
    assert [r.p for r in got] == [0, 0, 1]
    assert [round(r.l, 6) for r in got] == [0.126928, 0.693147, 0.01815]
    h = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0]],)], "h array<array<double>>")
    assert h.select(pool_first_token(F.col("h")).alias("v")).first().v == [1.0, 2.0]


def test_run_id_format():
    import datetime as dt

    from textloom.sources.tables import new_run_id

    assert new_run_id("ip-10-0-2-17", dt.datetime(2026, 5, 1, 13, 57, 14)) == "May01_13-57-14_ip-10-0-2-17"


def test_running_and_best(spark):
    log = [("r", 1, 0, "train", b, None, 32, loss, None) for b, loss in enumerate([4.0, 2.0, 3.0, 1.0, 5.0])]
    df = spark.createDataFrame(log, "run_id string, attempt int, epoch int, split string, batch long, ts timestamp, n_rows int, loss double, correct int")
    got = sorted((r.batch, r.running_loss) for r in runlog.running_metrics(df, interval=2).collect())
    assert got == [(0, 4.0), (2, 3.0), (4, 3.0)]
    runs = spark.createDataFrame([("m", "mlm"), ("c", "clf")], "run_id string, stage string")
    vals = [("m", e, "val", v, None) for e, v in enumerate([3.0, 2.0, 2.0, 2.5, 1.5])] + [
        ("c", e, "val", None, v) for e, v in enumerate([0.0, 70.0, 80.0, 80.0, 75.0])]
    metrics = spark.createDataFrame(vals, "run_id string, epoch int, split string, loss double, accuracy double")
    ck = {(r.run_id, r.epoch): r.is_last for r in runlog.checkpoint_epochs(metrics, runs).collect()}
    assert ck == {("m", 0): False, ("m", 1): False, ("m", 4): True, ("c", 1): False, ("c", 2): True}
    best = {r.run_id: r.best_epoch for r in runlog.best_epoch(metrics, runs).collect()}
    assert best == {"m": 4, "c": 2}


def test_count_model_hand_case(spark):
    chunks = spark.createDataFrame([([0, 10, 11, 2],)], "input_ids array<int>")
    got = sorted((r.kind, r.context, r.token, r["count"]) for r in count_model.fit_counts(chunks).collect())
    assert got == [("left", 0, 10, 1), ("left", 10, 11, 1), ("right", 2, 11, 1), ("right", 11, 10, 1),
                   ("unigram", None, 10, 1), ("unigram", None, 11, 1)]


def test_index_feed_rules(spark):
    # Made-up fetches: a revision, a repeated record, a bad score, a 429 and truncated JSON.
    feed = [
        (1, "2026-03-02 10:00:00", 200, '{"data":[{"day":"01-03-2026","score":"41.0","band":"fear"}]}'),
        (2, "2026-03-03 10:00:00", 200, '{"data":[{"day":"01-03-2026","score":" 45 ","band":"Calm"},{"day":"01-03-2026","score":"46","band":"calm"}]}'),
        (3, "2026-03-03 11:00:00", 200, '{"data":[{"day":"02-03-2026","score":"4x","band":"calm"}]}'),
        (4, "2026-03-04 10:00:00", 429, None),
        (5, "2026-03-04 11:00:00", 200, '{"data":[{"day":"03-03-2026"'),
    ]
    df = spark.createDataFrame(feed, "fetch_id long, fetched_at string, status int, payload string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    recs = index_feed.parse_records(df)
    daily = {str(r.day): (r.score, r.band, r.fetch_id) for r in index_feed.daily_from_records(recs).collect()}
    assert daily == {"2026-03-01": (46, "calm", 2)}
    c = index_feed.load_counts(df, recs).first()
    assert (c.skipped_fetches, c.dropped_records) == (2, 1)
    again = index_feed.upsert_daily(index_feed.daily_from_records(recs), index_feed.daily_from_records(recs))
    assert {str(r.day): r.score for r in again.collect()} == {"2026-03-01": 46}
