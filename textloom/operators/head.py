"""Classifier-head checkpoints: validate, load, score and evaluate.

A head maps a 64-wide vector ``x`` to logits ``W2 . relu(W1 . x + b1) + b2``.
Checkpoints are stored as tensor rows (run_id, epoch, name, shape,
weights) in row-major order. Groups of valid checkpoints, of about 9 MB
each, are broadcast to an Arrow map that scores every vector with every
checkpoint of the group, one matrix product per checkpoint and batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from textloom.operators.ordering import balanced_buckets, prefix_offsets

# Expected tensors of a head: name and shape.
HEAD_SHAPES = {"W1": [64, 64], "b1": [64], "W2": [2, 64], "b2": [2]}
MAX_CHECKPOINTS_PER_PASS = 256
# Rows x checkpoints whose scores a task holds at a time, and rows whose hidden layer it holds.
MAX_SCORES = 1 << 16
MAX_HIDDEN_ROWS = 1 << 12


def _product(shape):
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, x: acc * x)


def checkpoint_problems(weights: DataFrame, shapes: dict[str, list[int]] = HEAD_SHAPES) -> DataFrame:
    """Per (run_id, epoch) with a problem: the sorted distinct problem texts."""
    spark = weights.sparkSession
    exp = spark.createDataFrame([(k, v) for k, v in shapes.items()], "name string, want array<int>")
    w = weights.join(F.broadcast(exp), "name", "left")
    per_name = w.groupBy("run_id", "epoch", "name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("want").isNull().cast("int")).alias("_unexpected"),
        F.max((F.col("want").isNotNull() & (F.col("shape") != F.col("want"))).cast("int")).alias("_shape"),
        F.max((F.coalesce(F.size("weights"), F.lit(0)) != _product(F.col("shape"))).cast("int")).alias("_len"),
        F.max(F.exists("weights", lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))).cast("int")).alias("_nf"),
    )
    probs = F.filter(
        F.array(
            F.when((F.col("_unexpected") == 1) | (F.col("_rows") > 1), F.concat(F.lit("extra "), F.col("name"))),
            F.when(F.col("_shape") == 1, F.concat(F.lit("shape "), F.col("name"))),
            F.when(F.col("_len") == 1, F.concat(F.lit("length "), F.col("name"))),
            F.when(F.col("_nf") == 1, F.concat(F.lit("nonfinite "), F.col("name"))),
        ),
        lambda x: x.isNotNull(),
    )
    found = per_name.select("run_id", "epoch", "name", probs.alias("_p"))
    ckpts = weights.select("run_id", "epoch").distinct()
    names = F.array(*[F.lit(n) for n in shapes])
    missing = (
        ckpts.select("run_id", "epoch", F.explode(names).alias("name"))
        .join(weights.select("run_id", "epoch", "name").distinct(), ["run_id", "epoch", "name"], "left_anti")
        .select("run_id", "epoch", F.array(F.concat(F.lit("missing "), F.col("name"))).alias("_p"))
    )
    allp = found.select("run_id", "epoch", "_p").unionByName(missing)
    g = allp.groupBy("run_id", "epoch").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_p")))).alias("problems"))
    return g.filter(F.size("problems") > 0)


def valid_checkpoints(weights: DataFrame) -> DataFrame:
    """Tensor rows of checkpoints that have exactly the expected tensors; their weights may be non-finite."""
    misshapen = F.exists("problems", lambda p: ~p.startswith("nonfinite "))
    bad = checkpoint_problems(weights).filter(misshapen).select("run_id", "epoch")
    return weights.join(bad, ["run_id", "epoch"], "left_anti").filter(F.col("name").isin(*HEAD_SHAPES))


def collect_heads(weights: DataFrame) -> Iterator[tuple]:
    """Valid checkpoints as (run_id, epoch, W1, b1, W2, b2) numpy tuples, in order.

    They are fetched as they are used, so the driver holds one group of them.
    """
    tensors = F.map_from_entries(F.collect_list(F.struct("name", "weights"))).alias("t")
    per_head = valid_checkpoints(weights).groupBy("run_id", "epoch").agg(tensors).orderBy("run_id", "epoch")
    for r in per_head.toLocalIterator():
        t = {name: np.asarray(w, dtype=np.float64) for name, w in r["t"].items()}
        yield r["run_id"], r["epoch"], t["W1"].reshape(64, 64), t["b1"], t["W2"].reshape(2, 64), t["b2"]


def _stack(heads):
    w1 = np.stack([h[2] for h in heads])
    b1 = np.stack([h[3] for h in heads])
    w2 = np.stack([h[4] for h in heads])
    b2 = np.stack([h[5] for h in heads])
    return w1, b1, w2, b2


def vectors_matrix(col: pa.Array, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """(n x width) float64 matrix of a list<float> column and its validity mask."""
    n = len(col)
    ok = np.zeros(n, dtype=bool)
    x = np.zeros((n, width), dtype=np.float64)
    lengths = col.value_lengths().to_numpy(zero_copy_only=False)
    valid = ~np.asarray(col.is_null().to_numpy(zero_copy_only=False))
    lengths = np.where(valid, np.nan_to_num(lengths, nan=0), 0).astype(np.int64)
    ok = valid & (lengths == width)
    if ok.any():
        flat = col.filter(pa.array(ok)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        x[ok] = flat.reshape(-1, width)
    return x, ok


def head_logits(x: np.ndarray, w1: np.ndarray, b1: np.ndarray, w2: np.ndarray, b2: np.ndarray) -> np.ndarray:
    """(heads x rows x 2) logits of stacked heads; one hidden layer is held at a time."""
    z = np.empty((len(w1), len(x), 2))
    for i in range(len(w1)):
        hidden = np.maximum(x @ w1[i].T + b1[i], 0.0)
        z[i] = np.einsum("ni,ci->nc", hidden, w2[i]) + b2[i]
    return z


def score_heads(vectors: DataFrame, heads: Iterable[tuple], keep: Sequence[str] = ("vec_id",),
                vec_col: str = "embedding") -> DataFrame:
    """One row per checkpoint and vector: the kept columns, two logits and the predicted class.

    A null or wrongly sized vector gives null logits and prediction; the
    first class wins a tie.
    """
    spark = vectors.sparkSession
    rows = vectors.select(*keep, vec_col)
    schema = StructType([StructField("run_id", StringType()), StructField("epoch", IntegerType()),
                         *[rows.schema[c] for c in keep], StructField("logit0", DoubleType()),
                         StructField("logit1", DoubleType()), StructField("pred", IntegerType())])
    parts = []
    heads = iter(heads)
    while group := list(islice(heads, MAX_CHECKPOINTS_PER_PASS)):
        shipped = spark.sparkContext.broadcast(([h[0] for h in group], [h[1] for h in group], _stack(group)))

        def score(batches, shipped=shipped):
            run_ids, epochs, (w1, b1, w2, b2) = shipped.value
            k = len(run_ids)
            step = max(1, min(MAX_HIDDEN_ROWS, MAX_SCORES // k))
            run_ids, epochs = pa.array(run_ids, type=pa.string()), np.array(epochs, dtype=np.int32)
            for whole in batches:
                for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                    n = batch.num_rows
                    x, ok = vectors_matrix(batch.column(len(keep)))
                    z = head_logits(x, w1, b1, w2, b2)
                    z0, z1, valid = z[:, :, 0].reshape(-1), z[:, :, 1].reshape(-1), np.tile(ok, k)
                    pred = np.where(z0 >= z1, 0, 1).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            run_ids.take(pa.array(np.repeat(np.arange(k), n))),
                            pa.array(np.repeat(epochs, n)),
                            *[pa.concat_arrays([batch.column(i)] * k) for i in range(len(keep))],
                            pa.array(z0, mask=~valid),
                            pa.array(z1, mask=~valid),
                            pa.array(pred, mask=~valid),
                        ],
                        names=schema.names,
                    )

        parts.append(rows.mapInArrow(score, schema))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def row_loss(z0, z1, label):
    """Cross-entropy of two logits: logsumexp(z) - z[label], computed stably."""
    m = F.greatest(z0, z1)
    lse = m + F.log(F.exp(z0 - m) + F.exp(z1 - m))
    return lse - F.when(label == 0, z0).otherwise(z1)


def eval_batches(labelled: DataFrame, key_col: str, batch_size: int) -> DataFrame:
    """Batch number of each row: consecutive ``batch_size`` rows in key order."""
    o = prefix_offsets(labelled, [F.col(key_col)], balanced_buckets(labelled, key_col), start="_rank", total="_n")
    return o.withColumn("batch", F.floor(F.col("_rank") / batch_size).cast("long")).drop("_rank", "_n")


def batch_scores(scored: DataFrame, by: Sequence[str] = ("run_id", "epoch")) -> DataFrame:
    """Rows, mean loss and correct predictions of each checkpoint and batch.

    ``scored`` holds logit0, logit1, pred, label and batch per row.
    """
    s = scored.withColumn("_loss", row_loss(F.col("logit0"), F.col("logit1"), F.col("label")))
    return s.groupBy(*by, "batch").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("_loss").alias("loss"), F.count_if(F.col("pred") == F.col("label")).alias("correct")
    )


def evaluate_batches(batches: DataFrame, by: Sequence[str] = ("run_id", "epoch")) -> DataFrame:
    """Rows, accuracy, row-mean and batch-mean loss per checkpoint."""
    return batches.groupBy(*by).agg(
        F.sum("n_rows").cast("long").alias("rows"),
        (F.lit(100.0) * F.sum("correct") / F.sum("n_rows")).alias("accuracy"),
        (F.sum(F.col("loss") * F.col("n_rows")) / F.sum("n_rows")).alias("loss_row_mean"),
        F.avg("loss").alias("loss_batch_mean"),
    )


def score_batches(vectors: DataFrame, heads: Iterable[tuple], key_col: str = "vec_id", vec_col: str = "embedding",
                  label_col: str = "label", batch_size: int = 16) -> DataFrame:
    """``batch_scores`` of every checkpoint over the labelled vectors.

    A row gets its batch before it is scored, so that only sums of batches
    are shuffled, however many checkpoints there are.
    """
    valid = vectors.filter(F.col(label_col).isNotNull() & F.col(vec_col).isNotNull() & (F.size(vec_col) == 64))
    valid = valid.select(F.col(key_col), F.col(vec_col), F.col(label_col).alias("label"))
    rows = valid.join(eval_batches(valid.select(key_col), key_col, batch_size), key_col)
    return batch_scores(score_heads(rows, heads, ["label", "batch"], vec_col))


def evaluate_heads(vectors: DataFrame, heads: Iterable[tuple], key_col: str = "vec_id", vec_col: str = "embedding",
                   label_col: str = "label", batch_size: int = 16) -> DataFrame:
    """One evaluation pass per checkpoint over labelled vectors."""
    return evaluate_batches(score_batches(vectors, heads, key_col, vec_col, label_col, batch_size))
