"""Run-log jobs: metrics, best epochs, reports, audits and stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.operators import runlog
from textloom.session import materialize, output_dir, table
from textloom.sources.tables import log_run, log_scalars


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "batch_log")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_params")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy per run, epoch and split under the latest attempt."""
    return runlog.epoch_metrics(_log(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best epoch per run: lowest val loss (mlm) or highest val accuracy (clf)."""
    return runlog.best_epoch(epoch_metrics(spark, data_dir), _runs(spark, data_dir))


def checkpoint_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs at which each run saves a checkpoint on its stage's val metric."""
    return runlog.checkpoint_epochs(epoch_metrics(spark, data_dir), _runs(spark, data_dir))


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss and accuracy since each epoch began, every 5,000th batch."""
    return runlog.running_metrics(_log(spark, data_dir))


def step_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds per batch of every pass."""
    return runlog.step_timing(_log(spark, data_dir))


def training_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock training time, attempts and completed epochs per run."""
    return runlog.training_time(_runs(spark, data_dir), _log(spark, data_dir))


def training_resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each unfinished run must restart (epoch and attempt)."""
    return runlog.training_resume_point(_runs(spark, data_dir), _log(spark, data_dir))


def metric_nan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes with NaN or missing losses, or missing correct counts in clf runs."""
    return runlog.metric_nan_audit(_log(spark, data_dir), _runs(spark, data_dir))


def partial_pass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial passes of stopped attempts that a restart superseded."""
    return runlog.partial_pass_audit(_log(spark, data_dir))


def run_params_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of each run's stored parameters before use."""
    return runlog.run_params_validate(_runs(spark, data_dir), _log(spark, data_dir))


def run_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_summary(_runs(spark, data_dir), _log(spark, data_dir))


def run_summary_log(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run registry: hyperparameters, host and test metrics, kept in the table ``store``.

    A run's row replaces its earlier one; rows of other runs stay.
    """
    return log_run(run_summary_frame(spark, data_dir), store or output_dir(spark, "run_registry"))


def run_results(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Epoch metrics and run summaries, written once: a few rows per run for all reports."""
    metrics = materialize(epoch_metrics(spark, data_dir), "epoch_metrics")
    return metrics, materialize(run_summary_frame(spark, data_dir), "run_summary")


def classifier_report(spark: SparkSession, data_dir: str, results: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Best epoch, its val loss, and the test pass per classifier run."""
    runs = _runs(spark, data_dir).filter(F.col("stage") == "clf").select("run_id")
    metrics, summary = results or run_results(spark, data_dir)
    best = runlog.best_epoch(metrics, _runs(spark, data_dir)).select(
        "run_id", "best_epoch", F.col("value").alias("best_val_accuracy")
    )
    val = metrics.filter(F.col("split") == "val").select(
        "run_id", F.col("epoch").alias("best_epoch"), F.col("loss").alias("val_loss_at_best")
    )
    tests = summary.select("run_id", "test_loss", "test_accuracy")
    j = runs.join(best, "run_id", "left").join(val, ["run_id", "best_epoch"], "left").join(tests, "run_id", "left")
    return j.select("run_id", "best_epoch", "best_val_accuracy", "val_loss_at_best", "test_loss", "test_accuracy")


def mlm_report(spark: SparkSession, data_dir: str, results: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Best epoch, val and test loss and perplexity per masked-LM run."""
    runs = _runs(spark, data_dir).filter(F.col("stage") == "mlm").select("run_id")
    metrics, summary = results or run_results(spark, data_dir)
    best = runlog.best_epoch(metrics, _runs(spark, data_dir))
    best = best.select("run_id", "best_epoch", F.col("value").alias("best_val_loss"))
    j = runs.join(best, "run_id", "left").join(summary.select("run_id", "test_loss"), "run_id", "left")
    return j.select(
        "run_id", "best_epoch", "best_val_loss", F.exp("best_val_loss").alias("best_val_perplexity"),
        "test_loss", F.exp("test_loss").alias("test_perplexity"),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of each stage ranked by test result, with main hyperparameters.

    The ranking window is over runs, not over data rows.
    """
    results = run_results(spark, data_dir)
    m = mlm_report(spark, data_dir, results).select("run_id", F.lit("mlm").alias("stage"), F.col("test_loss").alias("test_metric"))
    c = classifier_report(spark, data_dir, results).select(
        "run_id", F.lit("clf").alias("stage"), F.col("test_accuracy").alias("test_metric")
    )
    both = m.unionByName(c).filter(F.col("test_metric").isNotNull())
    nan_last = F.isnan("test_metric").cast("int")
    order = F.when(F.col("stage") == "mlm", F.col("test_metric")).otherwise(-F.col("test_metric"))
    w = Window.partitionBy("stage").orderBy(nan_last, order)
    params = _runs(spark, data_dir).select("run_id", "learning_rate", "optimizer_name", "batch_size")
    return both.withColumn("rank", F.rank().over(w).cast("int")).join(params, "run_id", "left").select(
        "stage", "run_id", "rank", "test_metric", "learning_rate", "optimizer_name", "batch_size"
    )


def hparam_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs grouped by optimizer, learning rate and batch size on their best val result."""
    runs = _runs(spark, data_dir)
    best = best_epoch(spark, data_dir).select("run_id", F.col("value").alias("_v"))
    j = runs.withColumn("optimizer", runlog.normalized_optimizer(F.col("optimizer_name"))).join(best, "run_id", "left")
    return j.groupBy("stage", "optimizer", "learning_rate", "batch_size").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("_v").alias("runs_with_best"),
        F.avg("_v").alias("mean_best_value"),
    )


def stage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier run next to the masked-LM run it started from."""
    runs = _runs(spark, data_dir)
    clf = runs.filter(F.col("stage") == "clf").select(F.col("run_id").alias("clf_run"), "parent_run")
    mlm_ids = runs.filter(F.col("stage") == "mlm").select(F.col("run_id").alias("parent_run"), F.lit(True).alias("_f"))
    results = run_results(spark, data_dir)
    mr = mlm_report(spark, data_dir, results).select(
        F.col("run_id").alias("parent_run"), F.col("best_val_loss").alias("parent_best_val_loss"),
        F.col("test_loss").alias("parent_test_loss"),
    )
    cr = classifier_report(spark, data_dir, results).select(F.col("run_id").alias("clf_run"), "best_val_accuracy", "test_accuracy")
    j = clf.join(mlm_ids, "parent_run", "left").join(mr, "parent_run", "left").join(cr, "clf_run", "left")
    found = F.coalesce(F.col("_f"), F.lit(False))
    return j.select(
        "clf_run", "parent_run", found.alias("parent_found"),
        F.when(found, F.col("parent_best_val_loss")).alias("parent_best_val_loss"),
        F.when(found, F.col("parent_test_loss")).alias("parent_test_loss"),
        "best_val_accuracy", "test_accuracy",
    )


def metric_series(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Scalar series per run: epoch losses and accuracies, running train loss."""
    m = runlog.epoch_metrics(log)
    tags = []
    for split in ("train", "val"):
        s = m.filter(F.col("split") == split)
        tags.append(s.select("run_id", F.lit(f"Loss/{split}").alias("tag"), "epoch", F.lit(None).cast("long").alias("step"),
                             F.col("loss").alias("value")))
        tags.append(
            s.filter(F.col("accuracy").isNotNull()).select(
                "run_id", F.lit(f"Accuracy/{split}").alias("tag"), "epoch", F.lit(None).cast("long").alias("step"),
                F.col("accuracy").alias("value"),
            )
        )
    steps = runlog.running_metrics(log).select(
        "run_id", F.lit("Loss/train_steps").alias("tag"), "epoch", F.col("batch").alias("step"),
        F.col("running_loss").alias("value"),
    )
    allv = tags[0]
    for t in tags[1:] + [steps]:
        allv = allv.unionByName(t)
    return allv.join(runs.select("run_id", "model"), "run_id", "left").select(
        "run_id", "model", "tag", "epoch", "step", "value"
    )


def run_metrics_log(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Scalar series of every run, kept in the table ``store`` by model and run.

    A run's series replace its earlier ones; series of other runs stay.
    """
    series = metric_series(_log(spark, data_dir), _runs(spark, data_dir))
    out = log_scalars(series, store or output_dir(spark, "run_metrics"))
    return out.select("run_id", "model", "tag", "epoch", "step", "value")
