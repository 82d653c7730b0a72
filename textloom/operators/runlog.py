"""Training-log analytics over the batch log and the run registry.

The batch log holds one row per evaluated batch of a run, with repeats,
late rows and restarts. Every reader here applies the same cleaning:

* rows equal in all columns count once (``dropDuplicates``; NaN equals NaN);
* for epochs, only the highest attempt that has rows for a (run, epoch)
  counts. That attempt is found by an aggregate (partial on the map side)
  and joined back, never by a window over a whole run, so one huge run
  does not sort in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_INTERVAL = 5000


def dedup(log: DataFrame) -> DataFrame:
    """Rows equal in all columns count once."""
    return log.dropDuplicates()


def latest_attempts(log: DataFrame) -> DataFrame:
    """Epoch rows of the highest attempt present for each (run, epoch)."""
    ep = log.filter(F.col("epoch").isNotNull())
    top = ep.groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    return ep.join(top, ["run_id", "epoch", "attempt"], "left_semi")


def clean_epochs(log: DataFrame) -> DataFrame:
    return latest_attempts(dedup(log))


def _accuracy(correct: Column, n_rows: Column) -> Column:
    """100 * sum(correct) / sum(n_rows) over batches with a correct count."""
    return F.lit(100.0) * F.sum(correct) / F.sum(F.when(correct.isNotNull(), n_rows))


def pass_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Batches, examples, batch-mean and row-weighted loss, accuracy per pass."""
    has_loss = F.col("loss").isNotNull()
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n_rows").cast("long").alias("examples"),
        F.avg("loss").alias("loss"),
        (F.sum(F.when(has_loss, F.col("loss") * F.col("n_rows"))) / F.sum(F.when(has_loss, F.col("n_rows")))).alias(
            "loss_row_weighted"
        ),
        _accuracy(F.col("correct"), F.col("n_rows")).alias("accuracy"),
    )


def epoch_metrics(log: DataFrame) -> DataFrame:
    """Loss and accuracy per run, epoch and split under the latest attempt."""
    m = pass_metrics(clean_epochs(log), ["run_id", "epoch", "split", "attempt"])
    return m.select("run_id", "epoch", "split", "attempt", "batches", "examples", "loss", "loss_row_weighted", "accuracy")


def _usable(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def stage_values(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Validation value of the stage's metric per run and epoch.

    mlm runs are judged on val loss (lower is better), clf runs on val
    accuracy (higher is better); ``better`` is the value with the sign
    that makes smaller better. Runs absent from the registry are dropped.
    """
    val = metrics.filter(F.col("split") == "val")
    j = val.join(runs.select("run_id", "stage"), "run_id", "inner").filter(F.col("stage").isin("mlm", "clf"))
    value = F.when(F.col("stage") == "mlm", F.col("loss")).otherwise(F.col("accuracy"))
    j = j.select(
        "run_id", "stage", "epoch",
        F.when(F.col("stage") == "mlm", F.lit("loss")).otherwise(F.lit("accuracy")).alias("metric"),
        value.alias("value"),
    )
    j = j.filter(_usable(F.col("value")))
    start_ok = F.when(F.col("stage") == "mlm", F.col("value") < F.lit(float("inf"))).otherwise(F.col("value") > 0)
    return j.filter(start_ok).withColumn(
        "better", F.when(F.col("stage") == "mlm", F.col("value")).otherwise(-F.col("value"))
    )


def best_epoch(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Best epoch per run on the stage's val metric, earliest on a tie."""
    v = stage_values(metrics, runs)
    best = v.groupBy("run_id", "stage", "metric").agg(
        F.min_by(F.struct("epoch", "value"), F.struct("better", "epoch")).alias("_b")
    )
    return best.select(
        "run_id", "stage", "metric", F.col("_b.epoch").alias("best_epoch"), F.col("_b.value").alias("value")
    )


def checkpoint_epochs(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Epochs that strictly beat every earlier usable epoch of their run.

    A run has one row per epoch here, so the window over a run is small.
    """
    v = stage_values(metrics, runs)
    w = Window.partitionBy("run_id").orderBy("epoch")
    prev = F.min("better").over(w.rowsBetween(Window.unboundedPreceding, -1))
    c = v.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("better") < F.col("_prev")))
    last = F.max("epoch").over(Window.partitionBy("run_id"))
    return c.select("run_id", "epoch", "value", (F.col("epoch") == last).alias("is_last"))


def running_metrics(log: DataFrame, interval: int = STEP_INTERVAL) -> DataFrame:
    """Loss and accuracy since the start of each epoch at every ``interval``-th batch.

    Batches are summed into segments ending at each logged point (an
    aggregate with map-side combine), and a running total runs over the
    small segment table, so a long epoch never sorts in one task.
    """
    t = clean_epochs(log).filter(F.col("split") == "train")
    seg = F.ceil(F.col("batch") / F.lit(interval)).cast("long")
    has_loss = F.col("loss").isNotNull()
    segs = t.groupBy("run_id", "epoch", seg.alias("_k")).agg(
        F.sum(F.when(has_loss, F.col("loss"))).alias("_ls"),
        F.count_if(has_loss).alias("_ln"),
        F.sum("correct").alias("_c"),
        F.sum(F.when(F.col("correct").isNotNull(), F.col("n_rows"))).alias("_cn"),
    )
    w = Window.partitionBy("run_id", "epoch").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    run = segs.select(
        "run_id", "epoch", (F.col("_k") * interval).alias("batch"),
        (F.sum("_ls").over(w) / F.sum("_ln").over(w)).alias("running_loss"),
        (F.lit(100.0) * F.sum("_c").over(w) / F.sum("_cn").over(w)).alias("running_accuracy"),
    )
    points = t.filter(F.col("batch") % interval == 0).select("run_id", "epoch", "batch").distinct()
    return points.join(run, ["run_id", "epoch", "batch"], "inner").select(
        "run_id", "epoch", "batch", "running_loss", "running_accuracy"
    )


def _micros_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", a, b)


def step_timing(log: DataFrame) -> DataFrame:
    """Milliseconds per batch of every pass, from batch completion times."""
    d = dedup(log)
    passes = latest_attempts(d).unionByName(d.filter(F.col("epoch").isNull()))
    g = passes.groupBy("run_id", "epoch", "split").agg(
        F.count(F.lit(1)).alias("batches"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    ms = _micros_between(F.col("first_ts"), F.col("last_ts")) / F.lit(1000.0)
    return g.select(
        "run_id", "epoch", "split", "batches", "first_ts", "last_ts",
        F.when(F.col("batches") > 1, ms / (F.col("batches") - 1)).alias("ms_per_batch"),
    )


def resume_points(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per run: last attempt, complete epochs, finished, and where to restart."""
    d = dedup(log)
    latest = latest_attempts(d)
    complete = latest.filter(F.col("split") == "val").groupBy("run_id").agg(
        F.countDistinct("epoch").alias("_ce"), F.max("epoch").alias("_me")
    )
    per_run = d.groupBy("run_id").agg(
        F.max("attempt").alias("last_attempt"),
        F.count_if(F.col("split") == "test").alias("_tests"),
        F.countDistinct("attempt").alias("_attempts"),
        F.max("ts").alias("_last_ts"),
    )
    j = runs.join(per_run, "run_id", "left").join(complete, "run_id", "left")
    finished = F.coalesce(F.col("_tests") > 0, F.lit(False))
    return j.select(
        "*",
        F.coalesce(F.col("_ce"), F.lit(0)).cast("int").alias("completed_epochs"),
        finished.alias("finished"),
        F.when(~finished, F.coalesce(F.col("_me") + 1, F.lit(0))).cast("int").alias("resume_epoch"),
        F.when(~finished, F.coalesce(F.col("last_attempt") + 1, F.lit(1))).cast("int").alias("resume_attempt"),
    )


def training_resume_point(runs: DataFrame, log: DataFrame) -> DataFrame:
    r = resume_points(runs, log)
    return r.select(
        "run_id", F.col("last_attempt").cast("int"), "completed_epochs", "finished", "resume_epoch", "resume_attempt"
    )


def training_time(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Wall-clock seconds from a run's start to its last logged batch."""
    r = resume_points(runs, log)
    secs = _micros_between(F.col("started_at").cast("timestamp_ntz"), F.col("_last_ts")) / F.lit(1e6)
    return r.select(
        "run_id", "stage", secs.alias("seconds"),
        F.coalesce(F.col("_attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.col("completed_epochs").alias("epochs_completed"), "finished",
    )


def metric_nan_audit(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Passes with NaN or null losses, or null correct counts in clf runs."""
    d = dedup(log).join(runs.select("run_id", "stage"), "run_id", "left")
    is_clf = F.coalesce(F.col("stage") == "clf", F.lit(False))
    g = d.groupBy("run_id", "attempt", "epoch", "split").agg(
        F.count_if(F.isnan("loss")).alias("nan_losses"),
        F.count_if(F.col("loss").isNull()).alias("null_losses"),
        F.count_if(is_clf & F.col("correct").isNull()).alias("null_correct"),
    )
    return g.filter((F.col("nan_losses") + F.col("null_losses") + F.col("null_correct")) > 0)


def partial_pass_audit(log: DataFrame) -> DataFrame:
    """Passes of stopped attempts that a higher attempt of the run superseded."""
    ep = dedup(log).filter(F.col("epoch").isNotNull())
    top = ep.groupBy("run_id", "epoch").agg(F.max("attempt").alias("_top"))
    old = ep.join(top, ["run_id", "epoch"]).filter(F.col("attempt") < F.col("_top"))
    return old.groupBy("run_id", "attempt", "epoch", "split").agg(
        F.count(F.lit(1)).alias("batches"), F.max("batch").alias("last_batch"), F.max("ts").alias("last_ts")
    )


def run_params_validate(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per registry row: optimizer, stage settings, parent, logged epochs vs plan."""
    mlm = runs.filter(F.col("stage") == "mlm").select(F.col("run_id").alias("parent_run"), F.lit(True).alias("_pf"))
    logged = dedup(log).groupBy("run_id").agg(F.countDistinct("epoch").alias("_ne"))
    j = runs.join(mlm, "parent_run", "left").join(logged, "run_id", "left")
    stage_ok = ((F.col("stage") == "mlm") & F.col("chunk_size").isNotNull()) | (
        (F.col("stage") == "clf") & F.col("max_len").isNotNull()
    )
    parent_ok = F.when(F.col("stage") == "mlm", F.lit(True)).otherwise(
        (F.col("stage") == "clf") & F.coalesce(F.col("_pf"), F.lit(False))
    )
    n = F.coalesce(F.col("_ne"), F.lit(0)).cast("int")
    return j.select(
        "run_id",
        F.coalesce(F.col("optimizer_name").isin("AdamW", "Adam"), F.lit(False)).alias("optimizer_ok"),
        F.coalesce(stage_ok, F.lit(False)).alias("stage_ok"),
        F.coalesce(parent_ok, F.lit(False)).alias("parent_ok"),
        F.col("_ne").isNotNull().alias("logged"),
        n.alias("epochs_logged"),
        (n <= F.col("epochs")).alias("within_plan"),
    )


PARAM_KEYS = [
    "batch_size", "eval_batch_size", "epochs", "learning_rate", "optimizer_name",
    "chunk_size", "max_len", "dropout", "model", "dataset",
]


def test_pass(log: DataFrame) -> DataFrame:
    """Per run: batches, mean batch loss and accuracy of its test rows."""
    t = dedup(log).filter(F.col("split") == "test")
    return t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_batches"),
        F.avg("loss").alias("test_loss"),
        _accuracy(F.col("correct"), F.col("n_rows")).alias("_acc"),
    )


def run_summary(runs: DataFrame, log: DataFrame) -> DataFrame:
    """One registry row per run: parameters as text, host and test metrics."""
    kv = []
    for k in PARAM_KEYS:
        kv += [F.lit(k), F.col(k).cast("string")]
    params = F.map_filter(F.create_map(*kv), lambda _k, v: v.isNotNull())
    host = F.when(F.col("run_id").rlike("^[^_]*_[^_]*_"), F.regexp_extract("run_id", r"^[^_]*_[^_]*_(.*)$", 1))
    j = runs.join(test_pass(log), "run_id", "left")
    return j.select(
        "run_id", "stage", params.alias("params"), host.alias("host"),
        F.col("test_batches").cast("long"), "test_loss",
        F.when(F.col("stage") != "mlm", F.col("_acc")).alias("test_accuracy"),
    )


def normalized_optimizer(name: Column) -> Column:
    t = F.trim(name)
    return F.when(F.lower(t) == "adamw", F.lit("AdamW")).when(F.lower(t) == "adam", F.lit("Adam")).otherwise(t)
