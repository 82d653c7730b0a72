"""Laws of the fitted models and the run registry, on the sf0.01 tables."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paths import data_root
from textloom.functions.text import binarize_label
from textloom.operators.head import head_logits
from textloom.plans import models, runs
from textloom.session import table


def _dir():
    return f"{data_root()}/sf0.01"


def test_fit_classifier_head_laws(spark):
    out = {r.epoch: r for r in models.fit_classifier_head(spark, _dir()).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4]
    for r in out.values():
        assert 0 <= r.train_accuracy <= 100 and 0 <= r.val_accuracy <= 100
        assert r.train_loss >= 0 and r.val_loss >= 0
    assert out[4].train_loss <= out[0].train_loss
    split = models.embedding_splits(spark, _dir())
    train_major = split.filter(F.col("split") == "train").groupBy("label").count().orderBy(F.desc("count")).first().label
    val = split.filter(F.col("split") == "val")
    share = 100.0 * val.filter(F.col("label") == train_major).count() / val.count()
    assert max(r.val_accuracy for r in out.values()) >= share - 2


def test_tweet_classifier_laws(spark):
    out = models.fit_tweet_classifier(spark, _dir()).collect()
    best = [r for r in out if r.is_best]
    assert len(best) == 1
    b = best[0]
    top = max(r.val_accuracy for r in out)
    assert b.val_accuracy == top and b.epoch == min(r.epoch for r in out if r.val_accuracy == top)
    assert b.test_accuracy is not None and all(r.test_accuracy is None for r in out if not r.is_best)
    from textloom.plans import prep

    ex = prep.tweets_split(spark, _dir()).withColumn("label", binarize_label(F.col("sentiment")))
    val = ex.filter((F.col("split") == "val") & F.col("label").isNotNull())
    major = val.groupBy("label").count().orderBy(F.desc("count")).first()["count"]
    assert b.val_accuracy > 100.0 * major / val.count()


def test_run_registry_reads_back(spark):
    reg = {r.run_id: r for r in runs.run_summary_log(spark, _dir()).collect()}
    params = {r.run_id: r for r in table(spark, _dir(), "run_params").collect()}
    assert reg.keys() == params.keys()
    for rid, r in reg.items():
        p = params[rid]
        assert r.host == rid.split("_", 2)[2]
        for k, v in r.params.items():
            stored = p[k]
            if isinstance(stored, float):
                assert float(v) == stored or (math.isnan(stored) and math.isnan(float(v)))
            else:
                assert v == str(stored)
        for k in runs.runlog.PARAM_KEYS:
            assert (k in r.params) == (p[k] is not None)


def test_every_grid_point_reaches_the_majority_share(spark, sf01):
    from textloom.plans import models

    rows = models.head_hyperparameter_search(spark, sf01).collect()
    data = models.embedding_splits(spark, sf01).filter("split = 'val' and label is not null")
    counts = [r["count"] for r in data.groupBy("label").count().collect()]
    least = 100.0 * max(counts) / sum(counts) - 2
    assert len(rows) == 6 and all(r.best_val_accuracy >= least for r in rows), (least, rows)


def test_scoring_holds_one_hidden_layer_at_a_time():
    r = np.random.default_rng(0)
    x, heads = r.normal(size=(2048, 64)), [r.normal(size=(32, *shape)) for shape in ((64, 64), (64,), (2, 64), (2,))]
    tracemalloc.start()
    z = head_logits(x, *heads)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < z.nbytes + 4 * x.nbytes
    w1, b1, w2, b2 = (part[5] for part in heads)
    assert np.allclose(z[5, 7], w2 @ np.maximum(w1 @ x[7] + b1, 0) + b2)
