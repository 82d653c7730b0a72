"""Structured Streaming jobs over arriving posts, batch-log rows and index fetches.

Every job reads a folder of Parquet files as a stream and writes through
``foreachBatch`` into tables under an output folder, with a checkpoint so
a restart resumes without loss or repeats:

* appends go to one sub-folder per micro-batch id, written in overwrite
  mode, so a replayed batch replaces its own output and nothing else;
* tables that are "updated in place" are rewritten per affected run_id
  partition (dynamic partition overwrite) or as a new version folder.

Repeated rows are found by comparing each micro-batch with the rows that
earlier ones stored for the same runs or days. There is no watermark, so no
row is dropped for being late, however late it is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import binarize_label, post_day
from textloom.operators import runlog
from textloom.plans.corpus import daily_sentiment
from textloom.plans.ingest import TWEET_COLS, quarantine_reason
from textloom.sources import index_feed as feed_ops

BATCH_LOG_SCHEMA = (
    "run_id string, attempt int, epoch int, split string, batch bigint, ts timestamp_ntz, "
    "n_rows int, loss double, correct int"
)
TWEETS_SCHEMA = "sentiment int, ids bigint, date string, flag string, user string, text string"
INDEX_FEED_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, status int, payload string"
LOG_COLS = ["run_id", "attempt", "epoch", "split", "batch", "ts", "n_rows", "loss", "correct"]
# Row ids of streamed posts: micro-batch id in the high bits, the row's
# position id (partition << 33 | row) in the low 41 bits.
BATCH_ID_SHIFT = 41
MAX_BATCH_PARTITIONS = 255
# Rows of a day or run that a micro-batch stores in one file, about.
FILE_ROWS = 50_000


def _read_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int | None):
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(source)


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _first_seen(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, schema: str, part: str) -> DataFrame:
    """Rows of ``batch`` that no earlier micro-batch stored under ``path``, each once.

    ``path`` is partitioned by ``part`` and ``mb``, the micro-batch. Only
    partitions that ``batch`` touches are read. Rows of this or a later
    micro-batch are ignored, so a replay gives the same rows.

    The rows of a partition go to as few tasks as their number allows, since
    each task that writes them adds a file.
    """
    cols = batch.columns
    sizes = {r[0]: r[1] for r in batch.groupBy(part).count().collect()}
    tasks = math.ceil(max(sizes.values(), default=1) / FILE_ROWS)
    rows = batch.withColumn("mb", F.lit(batch_id))
    if _exists(spark, path):
        touched = list(sizes)
        stored = spark.read.schema(f"{schema}, mb int").parquet(path)
        rows = rows.unionByName(stored.filter(F.col(part).isin(touched) & (F.col("mb") < batch_id)).select(*cols, "mb"))
    rows = rows.withColumn("_task", F.pmod(F.xxhash64(*cols), F.lit(tasks))).repartition(part, "_task")
    return rows.groupBy(*cols, "_task").agg(F.min("mb").alias("mb")).filter(F.col("mb") == batch_id).drop("_task")


def _append(rows: DataFrame, path: str, part: str) -> None:
    """Store the rows of one micro-batch; a replay overwrites its own partitions."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, "mb").parquet(path)


def _latest_version(spark: SparkSession, base: str, below: int | None = None) -> str | None:
    """Newest ``v=<n>`` folder under ``base`` with a finished write (and n < below).

    A replayed micro-batch reads the version before its own, so redoing it
    gives the same table.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name[2:])
            if below is not None and n >= below:
                continue
            best = n if best is None or n > best else best
    return None if best is None else f"{base}/v={best}"


# --------------------------------------------------------------------- posts


def stream_tweet_ingest(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = 1) -> None:
    """Validate arriving posts; append valid rows and the quarantine per batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.coalesce(MAX_BATCH_PARTITIONS)
        keyed = b.select(
            (F.lit(batch_id).cast("long") * F.lit(1 << BATCH_ID_SHIFT) + F.monotonically_increasing_id()).alias("row_id"),
            *TWEET_COLS,
            quarantine_reason(F.col("sentiment")).alias("reason"),
        )
        status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
        keyed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/batches/mb={batch_id}")

    _run(_read_stream(spark, source, TWEETS_SCHEMA, files_per_trigger), sink, f"{out}/_checkpoint")


def ingested_tweets(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    stored = spark.read.parquet(f"{out}/batches")
    valid = stored.filter(F.col("status") == "valid").select("row_id", *TWEET_COLS)
    quarantine = stored.filter(F.col("status") == "quarantine").select("row_id", *TWEET_COLS, "reason")
    return valid, quarantine


def stream_daily_sentiment(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = 1) -> None:
    """Daily positive/negative/neutral counts kept current as posts arrive.

    Posts are stored by day, and only those not seen before count. Each
    batch's counts are added to the daily table, which is rewritten as a
    new version.
    """
    s = _read_stream(spark, source, TWEETS_SCHEMA, files_per_trigger)
    s = s.withColumn("post_day", post_day(F.col("date"))).filter(F.col("post_day").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append(_first_seen(spark, batch, batch_id, f"{out}/posts", f"{TWEETS_SCHEMA}, post_day date", "post_day"), f"{out}/posts", "post_day")
        stored = spark.read.schema(f"{TWEETS_SCHEMA}, post_day date, mb int").parquet(f"{out}/posts")
        counts = daily_sentiment(stored.filter(F.col("mb") == batch_id).select(*TWEET_COLS)).select("day", "positives", "negatives", "neutrals")
        prev = _latest_version(spark, f"{out}/daily", below=batch_id)
        if prev is not None:
            counts = counts.unionByName(spark.read.parquet(prev).select("day", "positives", "negatives", "neutrals"))
        merged = counts.groupBy("day").agg(*[F.sum(c).cast("long").alias(c) for c in ("positives", "negatives", "neutrals")])
        merged.write.mode("overwrite").parquet(f"{out}/daily/v={batch_id}")

    _run(s, sink, f"{out}/_checkpoint")


def daily_table(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest_version(spark, f"{out}/daily")
    d = spark.read.parquet(latest)
    total = F.col("positives") + F.col("negatives")
    return d.select(
        "day", "positives", "negatives", "neutrals",
        F.when(total > 0, F.lit(100.0) * F.col("positives") / total).alias("positive_share"),
    )


# --------------------------------------------------------------- index feed


def stream_index_upsert(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = 1) -> None:
    """Merge arriving index fetches into the daily mood table (newest fetch wins)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        recs = feed_ops.parse_records(batch)
        daily = feed_ops.daily_from_records(recs)
        prev = _latest_version(spark, f"{out}/daily", below=batch_id)
        current = spark.read.parquet(prev) if prev is not None else None
        feed_ops.upsert_daily(current, daily).write.mode("overwrite").parquet(f"{out}/daily/v={batch_id}")
        feed_ops.load_counts(batch, recs).write.mode("overwrite").parquet(f"{out}/load_counts/mb={batch_id}")

    _run(_read_stream(spark, source, INDEX_FEED_SCHEMA, files_per_trigger), sink, f"{out}/_checkpoint")


def index_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(_latest_version(spark, f"{out}/daily")).select(*feed_ops.DAILY_COLS)


# ---------------------------------------------------------------- batch log


# The tables kept for each run. A row without an epoch stands for a run that has none.
LOG_TABLES = {
    "epoch_metrics": "run_id string, epoch int, split string, attempt int, batches bigint, examples bigint, loss double, loss_row_weighted double, accuracy double",
    "running_metrics": "run_id string, epoch int, batch bigint, running_loss double, running_accuracy double",
    "checkpoints": "run_id string, epoch int, value double, is_last boolean",
}
NOTICES_SCHEMA = "run_id string, epoch int, value double, withdrawn boolean, mb int"


def stream_batch_log(spark: SparkSession, source: str, out: str, runs: DataFrame | None = None,
                     files_per_trigger: int | None = 1,
                     tables: Collection[str] = tuple(LOG_TABLES)) -> None:
    """Deduplicate the arriving batch log and keep per-run tables current.

    Each micro-batch appends its first-seen rows to the clean log, then
    recomputes the requested per-run tables (epoch metrics, running
    metrics, checkpoint epochs) for the runs it touched only, rewriting
    those runs' partitions. New checkpoints are appended to a notices table.
    Rows that arrive later, or a restart that repeats an epoch, can change a
    checkpoint's value or take it back; a notice of that follows.
    """
    s = _read_stream(spark, source, BATCH_LOG_SCHEMA, files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append(_first_seen(spark, batch.select(*LOG_COLS), batch_id, f"{out}/clean", BATCH_LOG_SCHEMA, "run_id"), f"{out}/clean", "run_id")
        if not tables:
            return
        touched = batch.select("run_id").distinct()
        log = clean_log(spark, out).filter(F.col("run_id").isin([r["run_id"] for r in touched.collect()]))
        em = runlog.epoch_metrics(log)
        if "epoch_metrics" in tables:
            _overwrite_runs(em, touched, f"{out}/epoch_metrics")
        if "running_metrics" in tables:
            _overwrite_runs(runlog.running_metrics(log), touched, f"{out}/running_metrics")
        if runs is not None and "checkpoints" in tables:
            _overwrite_runs(runlog.checkpoint_epochs(em, runs), touched, f"{out}/checkpoints")
            now = run_table(spark, out, "checkpoints").join(touched, "run_id", "left_semi").select("run_id", "epoch", "value")
            # A replay must not see what it announced the first time.
            told = notices(spark, out, below=batch_id).join(touched, "run_id", "left_semi")
            new = now.join(told, ["run_id", "epoch", "value"], "left_anti").withColumn("withdrawn", F.lit(False))
            gone = told.join(now, ["run_id", "epoch"], "left_anti").withColumn("withdrawn", F.lit(True))
            new.unionByName(gone).write.mode("overwrite").parquet(f"{out}/notices/mb={batch_id}")

    _run(s, sink, f"{out}/_checkpoint")


def _overwrite_runs(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the stored rows of all ``touched`` runs, also of those that have none any more."""
    (
        touched.join(rows, "run_id", "left")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def clean_log(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{BATCH_LOG_SCHEMA}, mb int").parquet(f"{out}/clean").select(*LOG_COLS)


def run_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One of ``LOG_TABLES`` as it stands."""
    stored = spark.read.schema(LOG_TABLES[name]).parquet(f"{out}/{name}")
    return stored.filter(F.col("epoch").isNotNull())


def notices(spark: SparkSession, out: str, below: int | None = None) -> DataFrame:
    """The checkpoints announced and not withdrawn, by micro-batches before ``below`` if given."""
    if not _exists(spark, f"{out}/notices"):
        return spark.createDataFrame([], "run_id string, epoch int, value double")
    sent = spark.read.schema(NOTICES_SCHEMA).parquet(f"{out}/notices")
    if below is not None:
        sent = sent.filter(F.col("mb") < below)
    last = sent.groupBy("run_id", "epoch").agg(F.max_by(F.struct("value", "withdrawn"), "mb").alias("last"))
    return last.filter(~F.col("last.withdrawn")).select("run_id", "epoch", "last.value")


# ------------------------------------------------------------ model monitor


def stream_model_monitor(spark: SparkSession, source: str, out: str, predict: Callable[[DataFrame], DataFrame],
                         files_per_trigger: int | None = 1) -> None:
    """Annotate arriving posts with ``predict`` and keep its daily accuracy and mood current.

    ``predict`` returns the posts that it is given with ``p_positive`` and
    ``pred``. Posts without a readable day are left out; posts equal in all
    columns count once, however far apart they arrive, and none is too late.
    Each micro-batch stores its first-seen posts with their predictions by
    day, and adds their sums to the daily table as a new version.
    """
    posts = _read_stream(spark, source, TWEETS_SCHEMA, files_per_trigger)
    posts = posts.withColumn("post_day", post_day(F.col("date"))).filter(F.col("post_day").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = _first_seen(spark, batch, batch_id, f"{out}/annotated", f"{TWEETS_SCHEMA}, post_day date", "post_day")
        _append(predict(fresh), f"{out}/annotated", "post_day")
        label = binarize_label(F.col("sentiment"))
        sums = annotated_posts(spark, out).filter(F.col("mb") == batch_id).groupBy(F.col("post_day").alias("day")).agg(
            F.count("*").alias("posts"), F.count(label).alias("labelled"), F.count_if(F.col("pred") == label).alias("right"),
            F.sum(F.col("p_positive").cast("decimal(38,18)")).alias("p_positive"),
        )
        before = _latest_version(spark, f"{out}/daily", below=batch_id)
        if before is not None:
            sums = sums.unionByName(spark.read.parquet(before))
        # Decimals add up to the same in any order.
        added = [F.sum(c).cast("decimal(38,18)" if c == "p_positive" else "long").alias(c) for c in sums.columns[1:]]
        sums.groupBy("day").agg(*added).write.mode("overwrite").parquet(f"{out}/daily/v={batch_id}")

    _run(posts, sink, f"{out}/_checkpoint")


def annotated_posts(spark: SparkSession, out: str) -> DataFrame:
    """Every post seen, once, with its prediction."""
    return spark.read.schema(f"{TWEETS_SCHEMA}, p_positive double, pred int, post_day date, mb int").parquet(f"{out}/annotated")


def monitored_days(spark: SparkSession, out: str) -> DataFrame:
    """Posts, accuracy in percent and mean probability of a positive mood for each day."""
    latest = _latest_version(spark, f"{out}/daily")
    if latest is None:
        return spark.createDataFrame([], "day date, posts long, labelled long, accuracy double, mean_p_positive double")
    return spark.read.parquet(latest).select(
        "day", "posts", "labelled", F.try_divide(F.lit(100.0) * F.col("right"), F.col("labelled")).alias("accuracy"),
        (F.col("p_positive").cast("double") / F.col("posts")).alias("mean_p_positive"),
    )
