"""Streamed tables equal their batch results in any order of arrival."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from textloom.operators import runlog
from textloom.streaming import jobs


def arrivals(spark, folder, rows, schema, parts):
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.mode("append").parquet(folder)


def test_batch_log_keeps_late_rows_and_corrects_notices(spark, tmp_path):
    start = datetime(2026, 4, 1)
    log = []
    for epoch in range(3):
        for split in ("train", "val"):
            for b in range(4):
                at = start + timedelta(hours=30 * epoch + 7 * b)
                log.append(("123", 1, epoch, split, b, at, 16, 1.0 / (1 + epoch + b), 9 + epoch))
    rows = log + log[:7]  # some rows arrive twice
    random.Random(3).shuffle(rows)
    arrivals(spark, f"{tmp_path}/in", rows, jobs.BATCH_LOG_SCHEMA, 4)
    runs = spark.createDataFrame([("123", "clf")], "run_id string, stage string")
    out = f"{tmp_path}/out"
    jobs.stream_batch_log(spark, f"{tmp_path}/in", out, runs)
    assert sorted(map(tuple, jobs.clean_log(spark, out).collect())) == sorted(log)
    metrics = runlog.epoch_metrics(spark.createDataFrame(log, jobs.BATCH_LOG_SCHEMA))
    best = {(r.run_id, r.epoch): r.value for r in runlog.checkpoint_epochs(metrics, runs).collect()}
    told = {(r.run_id, r.epoch): r.value for r in jobs.notices(spark, out).collect()}
    assert best and best == told


def val_batch(epoch, batch, correct, attempt=1, split="val"):
    return ("7", attempt, epoch, split, batch, datetime(2026, 4, 1), 10, 0.5, correct)


@pytest.mark.parametrize("arriving", [
    # The second validation batch takes epoch 1 from 90% to 50%.
    [[val_batch(0, 0, 6), val_batch(0, 1, 6)], [val_batch(1, 0, 9)], [val_batch(1, 1, 1)]],
    # A restart repeats epoch 0 and stops before its validation.
    [[val_batch(0, 0, 6)], [val_batch(0, 0, 5, attempt=2, split="train")]],
    # A withdrawn checkpoint comes back.
    [[val_batch(0, 0, 6)], [val_batch(0, 0, 5, 2, "train")], [val_batch(0, 0, 6, 2)]],
])
def test_checkpoints_hold_after_every_arrival(spark, tmp_path, arriving):
    runs = spark.createDataFrame([("7", "clf")], "run_id string, stage string")
    seen = []
    for rows in arriving:
        seen += rows
        arrivals(spark, f"{tmp_path}/in", rows, jobs.BATCH_LOG_SCHEMA, 1)
        jobs.stream_batch_log(spark, f"{tmp_path}/in", f"{tmp_path}/out", runs)
        metrics = runlog.epoch_metrics(spark.createDataFrame(seen, jobs.BATCH_LOG_SCHEMA))
        want = sorted(map(tuple, runlog.checkpoint_epochs(metrics, runs).collect()))
        assert sorted(map(tuple, jobs.run_table(spark, f"{tmp_path}/out", "checkpoints").select("run_id", "epoch", "value", "is_last").collect())) == want
        assert sorted(map(tuple, jobs.notices(spark, f"{tmp_path}/out").collect())) == [w[:3] for w in want]


def test_monitored_days_hold_in_any_order_and_after_a_restart(spark, tmp_path):
    """Made-up posts; the stand-in model calls a post positive if its text is long."""
    rng = random.Random(2)
    rows = [(rng.choice([0, 4, 2, None]), i, f"Mon Apr 0{rng.randrange(1, 9)} 10:00:00 PDT 2026", "NO_QUERY", "someone", "w" * rng.randrange(10)) for i in range(80)]
    rows += [(4, 99, "", "NO_QUERY", "someone", "no day")]
    twice = rows + rows[:30]
    rng.shuffle(twice)

    def predict(posts):
        p = F.length("text") / F.lit(10.0)
        return posts.withColumns({"p_positive": p, "pred": (p >= 0.5).cast("int")})

    for part in (twice[:50], twice[50:], []):
        if part:
            arrivals(spark, f"{tmp_path}/in", part, jobs.TWEETS_SCHEMA, 2)
        jobs.stream_model_monitor(spark, f"{tmp_path}/in", f"{tmp_path}/out", predict)
    want = {}
    for sentiment, _, date, _, _, text in rows[:80]:
        day = want.setdefault(int(date[8:10]), [0, 0, 0, 0.0])
        label = {0: 0, 2: 0, 4: 1}.get(sentiment)
        day[0] += 1
        day[1] += label is not None
        day[2] += label == int(len(text) >= 5)
        day[3] += len(text) / 10
    got = {r.day.day: (r.posts, r.labelled, r.accuracy, pytest.approx(r.mean_p_positive)) for r in jobs.monitored_days(spark, f"{tmp_path}/out").collect()}
    assert {d: (n, k, 100 * c / k if k else None, p / n) for d, (n, k, c, p) in want.items()} == got


def test_replayed_rows_count_as_new(spark, tmp_path):
    path = f"{tmp_path}/clean"
    at = datetime(2026, 4, 1)
    batch = spark.createDataFrame([("7", 1, None, "test", 0, at, 1, float("nan"), None)] * 2, jobs.BATCH_LOG_SCHEMA)
    for _ in range(2):
        fresh = jobs._first_seen(spark, batch, 5, path, jobs.BATCH_LOG_SCHEMA, "run_id")
        assert fresh.count() == 1
        jobs._append(fresh, path, "run_id")
    assert jobs._first_seen(spark, batch, 6, path, jobs.BATCH_LOG_SCHEMA, "run_id").count() == 0


def test_few_rows_of_a_day_are_stored_in_one_file(spark, tmp_path, monkeypatch):
    """Made-up posts of two days, dealt to many tasks."""
    rows = [(4, i, "", "NO_QUERY", "someone", f"post {i}", datetime(2026, 4, 1 + i % 2).date()) for i in range(200)]
    schema = f"{jobs.TWEETS_SCHEMA}, post_day date"
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        for limit, files in ((100, 1), (30, 4)):
            monkeypatch.setattr(jobs, "FILE_ROWS", limit)
            path = tmp_path / str(limit)
            jobs._append(jobs._first_seen(spark, spark.createDataFrame(rows, schema), 0, str(path), schema, "post_day"), str(path), "post_day")
            per_day = [len(list(day.glob("mb=0/*.parquet"))) for day in path.glob("post_day=*")]
            assert len(per_day) == 2 and 1 <= min(per_day) and max(per_day) <= files
            assert spark.read.parquet(str(path)).select("ids").distinct().count() == 200
    finally:
        spark.conf.set(key, before)
