"""Stored tables between runs of a job, restarts, published models and caller-supplied encoders."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.operators import head
from textloom.operators.encoders import encode_first_token
from textloom.plans import corpus, models, prep, runs, serving
from textloom.session import output_dir, table
from textloom.sources.tables import read_store, replace_partitions


@pytest.mark.parametrize("job", [runs.run_metrics_log, runs.run_summary_log, corpus.index_feed_load, models.checkpoint_store,
                                 serving.publish_best_models])
def test_a_second_run_leaves_the_store_as_it_is(spark, sf01, job):
    store = output_dir(spark, "store")
    first = sorted(map(str, job(spark, sf01, store).collect()))
    assert first and sorted(map(str, job(spark, sf01, store).collect())) == first


def test_a_run_replaces_only_its_own_partition(spark):
    path, schema = output_dir(spark, "store"), "run_id string, v int"
    replace_partitions(spark.createDataFrame([("2026", 1), ("2027", 2)], schema), path, "run_id")
    replace_partitions(spark.createDataFrame([("2027", 3)], schema), path, "run_id")
    assert sorted(map(tuple, read_store(spark, path, schema).collect())) == [("2026", 1), ("2027", 3)]


def test_only_strictly_better_models_are_published(spark):
    day = dt.datetime(2026, 5, 1)
    rows = [("clf", "m", f"r{i}", day + dt.timedelta(days=i), float(v)) for i, v in enumerate([80, 79, 80, 83])]
    rows += [("mlm", "m", "a", day, 2.0), ("mlm", "m", "b", day, 1.5)]
    df = spark.createDataFrame(rows, "stage string, model string, run_id string, published_at timestamp_ntz, test_metric double")
    got = {r.run_id: r.current for r in serving.publications(df).collect()}
    assert got == {"r0": False, "r3": True, "a": False, "b": True}


def test_restarted_fit_ends_like_an_unbroken_one(spark, sf01):
    rows = sorted(models.restart_head_fit(spark, sf01).collect())
    assert [(r.epoch, r.attempt) for r in rows] == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 2)]
    for r in rows:
        assert r.val_loss == pytest.approx(r.unbroken_val_loss, rel=1e-6)
        assert r.val_accuracy == pytest.approx(r.unbroken_val_accuracy, abs=0.5)
    assert rows[3].val_loss != rows[2].val_loss


def test_posts_are_scored_by_the_best_published_head(spark, sf01):
    published = serving.publish_best_models(spark, sf01).filter("current and stage = 'clf'").orderBy(F.desc("test_metric"), "run_id").first()
    got = serving.score_posts(spark, sf01)
    assert got.count() == table(spark, sf01, "tweets").count()
    assert got.select("run_id").distinct().collect() == [(published.run_id,)]
    assert got.filter((F.col("pred") == 1) != (F.col("p_positive") > 0.5)).count() == 0
    assert got.groupBy("text").agg((F.max("p_positive") - F.min("p_positive")).alias("d")).filter("d > 1e-12").count() == 0
    exposed = serving.test_score_by_exposure(spark, sf01).collect()
    test = prep.tweets_split(spark, sf01).filter("split = 'test' and sentiment in (0, 1, 2, 3, 4) and length(text) > 0")
    assert 0 < sum(r.rows for r in exposed) and all(0 <= r.accuracy <= 100 and r.loss > 0 for r in exposed)
    assert sum(r.rows for r in exposed) >= test.count()
    lags = serving.mood_index_lead_lag(spark, sf01).collect()
    assert sorted(r.lag for r in lags) == list(range(-7, 8))
    assert all(r.correlation is None or -1 <= r.correlation <= 1 for r in lags)


def test_caller_supplied_encoder(spark):
    df = spark.createDataFrame([(1, [0, 9, 2], [1, 1, 1]), (2, [0, 2, 1], [1, 1, 0])], "row_id long, input_ids array<int>, attention_mask array<int>")
    sums = lambda ids, mask: np.repeat((ids * mask).sum(axis=1)[:, None, None], ids.shape[1], axis=1)
    assert dict(map(tuple, encode_first_token(df, sums, "row_id").collect())) == {1: [11.0], 2: [2.0]}


def test_encoder_gets_rows_of_similar_length_together(spark):
    rows = [(i, [7] * 9, [1] * (9 if i % 2 else 2) + [0] * (0 if i % 2 else 7)) for i in range(64)]
    df = spark.createDataFrame(rows, "row_id long, input_ids array<int>, attention_mask array<int>").coalesce(1)
    longest = lambda ids, mask: np.full((*ids.shape, 1), mask.sum(axis=1).max())
    assert dict(map(tuple, encode_first_token(df, longest, "row_id").collect())) == {i: [9.0 if i % 2 else 2.0] for i in range(64)}


def test_hashed_attention_ignores_padding(spark, sf001):
    from textloom.operators.encoders import hashed_attention, token_vector

    ids, mask = np.array([[0, 7, 2, 1]]), np.array([[1, 1, 1, 0]])
    full, short = hashed_attention(ids, mask)[0, 0], hashed_attention(ids[:, :3], mask[:, :3])[0, 0]
    e = [token_vector(t) for t in (0, 7, 2)]
    w = [np.exp(e[0] @ v / 8) for v in e]
    assert np.allclose(full, short) and np.allclose(full, sum(a * v for a, v in zip(w, e)) / sum(w))
    out = models.encoder_features(spark, sf001)
    assert out.count() == table(spark, sf001, "token_rows").count()
    assert out.filter(F.size("features") != 64).count() == 0


def test_malformed_checkpoint_is_not_stored(spark):
    shapes = {"W1": [64, 64], "b1": [64], "W2": [2, 64], "b2": [2]}
    good = [("a", 0, n, s, [0.5] * int(np.prod(s))) for n, s in shapes.items()]
    short = [("b", 0, n, s, [0.5] * (int(np.prod(s)) - (n == "b1"))) for n, s in shapes.items()]
    missing = [("c", 0, n, s, [0.5] * int(np.prod(s))) for n, s in shapes.items() if n != "W2"]
    infinite = [("d", 0, n, s, [float("inf")] * int(np.prod(s))) for n, s in shapes.items()]
    weights = spark.createDataFrame(good + short + missing + infinite, models.WEIGHTS_SCHEMA)
    metrics = spark.createDataFrame([(r, 0, "val", 0.5, 90.0) for r in "abcde"], "run_id string, epoch int, split string, loss double, accuracy double")
    params = spark.createDataFrame([(r, "clf") for r in "abcde"], "run_id string, stage string")
    rows, report = models.best_checkpoints(weights, metrics, params)
    assert {r.run_id for r in rows.collect()} == {"a", "d"}
    assert {r.run_id: r.problems for r in report.collect()} == {"b": ["length b1"], "c": ["missing W2"], "e": ["missing checkpoint"]}
    assert [h[0] for h in head.collect_heads(weights)] == ["a", "d"]
