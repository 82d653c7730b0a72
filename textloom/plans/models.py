"""Model jobs: features, head scoring and fitting, count model, checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType

from textloom.functions.text import binarize_label
from textloom.operators import count_model, fitting, head, runlog
from textloom.operators.encoders import Encoder, encode_first_token, hashed_attention
from textloom.operators.encoding import encode_fixed_length
from textloom.operators.features import add_hashed_features
from textloom.operators.features import hashed_features as bag_features
from textloom.operators.splits import exact_split
from textloom.plans import prep
from textloom.session import materialize, output_dir, table
from textloom.sources.tables import read_store, replace_partitions

SMOOTHING = (0.01, 0.1, 1.0)
GRID_RATES = (1e-4, 1e-3, 1e-2)
GRID_OPTIMIZERS = ("Adam", "AdamW")
HEAD_RATE = 1e-2
BATCH_COLS = ["epoch", "split", "batch", "ts", "n_rows", "loss", "correct"]
WEIGHTS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("epoch", IntegerType()),
        StructField("name", StringType()),
        StructField("shape", ArrayType(IntegerType())),
        StructField("weights", ArrayType(FloatType())),
    ]
)


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-wide hashed bag of attended token ids for every tokenized row."""
    return bag_features(table(spark, data_dir, "token_rows"), "row_id")


def score_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and predicted class of every vector under every valid checkpoint."""
    heads = head.collect_heads(table(spark, data_dir, "head_weights"))
    return head.score_heads(table(spark, data_dir, "embeddings"), heads)


def evaluate_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy (batch and row mean) and accuracy per checkpoint."""
    heads = head.collect_heads(table(spark, data_dir, "head_weights"))
    emb = table(spark, data_dir, "embeddings").withColumn("label", binarize_label(F.col("label")))
    return head.evaluate_heads(emb, heads).select("run_id", "epoch", "rows", "accuracy", "loss_row_mean", "loss_batch_mean")


def encoder_features(spark: SparkSession, data_dir: str, encoder: Encoder = hashed_attention) -> DataFrame:
    """First hidden vector of ``encoder`` over every tokenized row, cut or padded to 256 ids."""
    rows = encode_fixed_length(table(spark, data_dir, "token_rows"), "input_ids", prep.MAX_LEN)
    return encode_first_token(rows, encoder, "row_id")


def checkpoint_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoints with missing, extra, misshapen or non-finite tensors."""
    return head.checkpoint_problems(table(spark, data_dir, "head_weights"))


def best_checkpoints(weights: DataFrame, metrics: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to store, report of runs whose best checkpoint is unusable)."""
    clf = runs.filter(F.col("stage") == "clf")
    best = runlog.best_epoch(metrics, clf).select("run_id", F.col("best_epoch").alias("epoch"), F.col("value").alias("val_accuracy"))
    val = metrics.filter(F.col("split") == "val").select("run_id", "epoch", F.col("loss").alias("val_loss"))
    best = best.join(val, ["run_id", "epoch"], "left")
    w = weights.dropDuplicates(["run_id", "epoch", "name"])
    unusable = F.filter("problems", lambda p: p.startswith("missing ") | p.startswith("length "))
    bad = head.checkpoint_problems(w).select("run_id", "epoch", unusable.alias("problems")).filter(F.size("problems") > 0)
    chosen = best.join(bad, ["run_id", "epoch"], "left")
    report = chosen.filter(F.col("problems").isNotNull()).select("run_id", "epoch", "problems")
    missing = chosen.join(w.select("run_id", "epoch").distinct(), ["run_id", "epoch"], "left_anti").select(
        "run_id", "epoch", F.array(F.lit("missing checkpoint")).alias("problems")
    )
    good = chosen.filter(F.col("problems").isNull()).drop("problems")
    rows = w.join(good, ["run_id", "epoch"], "inner").select(
        "run_id", "epoch", "name", "shape", "weights", "val_accuracy", "val_loss"
    )
    return rows, report.unionByName(missing)


CHECKPOINT_SCHEMA = (
    "run_id string, epoch int, name string, shape array<int>, weights array<float>, val_accuracy double, val_loss double"
)


def checkpoint_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Best-epoch head weights per classifier run, kept in the folder ``store`` and loaded back.

    A run's new best replaces only that run's earlier one. Runs whose best
    checkpoint is missing or malformed are reported next to the table.
    """
    metrics = runlog.epoch_metrics(table(spark, data_dir, "batch_log"))
    rows, report = best_checkpoints(table(spark, data_dir, "head_weights"), metrics, table(spark, data_dir, "run_params"))
    base = store or output_dir(spark, "checkpoints")
    replace_partitions(rows, f"{base}/heads", "run_id")
    replace_partitions(report, f"{base}/problems", "run_id")
    return load_checkpoints(spark, f"{base}/heads")


def load_checkpoints(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Stored checkpoint rows, optionally of one run (a partition read)."""
    df = read_store(spark, path, CHECKPOINT_SCHEMA)
    return df if run_id is None else df.filter(F.col("run_id") == run_id)


def train_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.packed_chunks(spark, data_dir).filter(F.col("split") == "train")


def count_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and neighbour counts of ordinary tokens over clean train chunks."""
    return count_model.fit_counts(train_chunks(spark, data_dir))


def masked_lm_loss_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = materialize(prep.packed_chunks(spark, data_dir), "chunks")
    counts = materialize(count_model.fit_counts(chunks.filter(F.col("split") == "train")), "token_counts")
    ev = prep.mask_tokens(chunks.filter(F.col("split").isin("val", "test")), prep.MASK_SEED, 0, prep.VOCAB_SIZE, prep.MASK_ID)
    positions = count_model.masked_positions(ev)
    return count_model.score_positions(positions, counts, SMOOTHING, prep.VOCAB_SIZE)


def masked_lm_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-model loss and perplexity on masked val and test chunks per k."""
    return masked_lm_loss_frame(spark, data_dir).select("k", "split", "positions", "loss", "perplexity")


def mlm_count_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothing value chosen on val loss, with its test loss and perplexity."""
    return count_model.choose_k(masked_lm_loss_frame(spark, data_dir))


def embedding_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = table(spark, data_dir, "embeddings").withColumn("label", binarize_label(F.col("label")))
    return exact_split(emb, "vec_id", prep.CLF_SEEDS).filter(F.col("label").isNotNull())


def fit_and_report(spark: SparkSession, data: DataFrame, configs, key_col: str, vec_col: str, run_prefix: str,
                   batches_per_epoch: int = 4, epochs: int = prep.EPOCHS, dropout: float = 0.3, resume=None):
    """Fit the configurations on train rows and evaluate every epoch on val.

    Returns (fit results, head tuples, scores of the val batches per run and
    epoch, the written data). The test split is not touched here.
    """
    data = materialize(data.select(key_col, "split", "label", vec_col), "head_data")
    train = data.filter(F.col("split") == "train")
    results = fitting.fit_heads(train, configs, key_col, vec_col, "label", epochs=epochs, batches_per_epoch=batches_per_epoch,
                                dropout=dropout, seed=prep.SHUFFLE_SEED, resume=resume)
    heads = []
    for i, r in enumerate(results):
        heads += fitting.as_heads(f"{run_prefix}{i}", r)
    val = head.score_batches(data.filter(F.col("split") == "val"), heads, key_col, vec_col)
    return results, heads, materialize(val, "val_batches"), data


def write_batch_log(spark: SparkSession, path: str, run_id: str, result: fitting.FitResult, attempt: int = 1,
                    **passes: DataFrame) -> DataFrame:
    """Write a fit's batches in the form of a batch log: those of the fit and of the named evaluation passes.

    A test pass follows training and has no epoch.
    """
    train = spark.createDataFrame(result.batches, "epoch int, batch long, ts timestamp_ntz, n_rows int, loss double, correct int")
    log = train.withColumn("split", F.lit("train"))
    for split, batches in passes.items():
        epoch = F.lit(None).cast("int") if split == "test" else F.col("epoch")
        log = log.unionByName(batches.select(
            epoch.alias("epoch"), "batch", F.localtimestamp().alias("ts"), F.col("n_rows").cast("int"), "loss",
            F.col("correct").cast("int"), F.lit(split).alias("split"),
        ))
    log.select(F.lit(run_id).alias("run_id"), F.lit(attempt).alias("attempt"), *BATCH_COLS).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def best_val_epochs(val_rows, run_ids, epochs: int) -> tuple[dict, dict]:
    """Earliest epoch with the highest usable val accuracy, per run (or None)."""
    by_run: dict = {}
    for r in val_rows:
        by_run.setdefault(r["run_id"], {})[r["epoch"]] = r
    best = {}
    for rid in run_ids:
        acc = [(by_run.get(rid, {}).get(e), e) for e in range(epochs)]
        usable = [(v["accuracy"], e) for v, e in acc if v is not None and v["accuracy"] is not None and v["accuracy"] == v["accuracy"]]
        best[rid] = max(usable, key=lambda t: (t[0], -t[1]))[1] if usable else None
    return best, by_run


def test_once(data: DataFrame, heads, best: dict, key_col: str, vec_col: str) -> DataFrame:
    """Scores of the test batches under each run's chosen epoch, in one pass over the test split."""
    chosen = [h for h in heads if best.get(h[0]) is not None and h[1] == best[h[0]]]
    return materialize(head.score_batches(data.filter(F.col("split") == "test"), chosen, key_col, vec_col), "test_batches")


def epoch_log(result: fitting.FitResult, val: DataFrame) -> DataFrame:
    """Train and val loss and accuracy of each fitted epoch of one run."""
    train = [(e, result.train_loss[e], result.train_accuracy[e]) for e in result.train_loss]
    val = head.evaluate_batches(val).select("epoch", F.col("loss_row_mean").alias("val_loss"), F.col("accuracy").alias("val_accuracy"))
    train = val.sparkSession.createDataFrame(train, "epoch int, train_loss double, train_accuracy double")
    return train.join(val, "epoch", "left").select("epoch", "train_loss", "train_accuracy", "val_loss", "val_accuracy")


def fit_classifier_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 64-64-2 head with Adam for five epochs on the embeddings.

    Each epoch's weights are stored as tensor rows, and the metrics are
    written as the run's batch log and epoch log.
    """
    data = embedding_splits(spark, data_dir)
    (r,), _, val, _ = fit_and_report(spark, data, [fitting.HeadConfig(HEAD_RATE)], "vec_id", "embedding", "head_fit_")
    base = output_dir(spark, "head_fit")
    spark.createDataFrame(fitting.weights_rows("head_fit_0", r), WEIGHTS_SCHEMA).write.parquet(f"{base}/weights")
    write_batch_log(spark, f"{base}/batch_log", "head_fit_0", r, val=val)
    epoch_log(r, val).write.parquet(f"{base}/epoch_log")
    return spark.read.parquet(f"{base}/epoch_log")


def run_attempt(spark: SparkSession, data: DataFrame, store: str, run_id: str, epochs: int, attempt: int = 1) -> DataFrame:
    """Fit a head up to ``epochs`` and store its log and state in the folder ``store``.

    A later attempt goes on from the run's stored state alone. Returns the
    epoch log of this attempt.
    """
    states = f"{store}/states"
    resume = [fitting.load_state(spark.read.parquet(states), run_id)] if attempt > 1 else None
    (r,), _, val, _ = fit_and_report(spark, data, [fitting.HeadConfig(HEAD_RATE)], "vec_id", "embedding", run_id,
                                     epochs=epochs, resume=resume)
    log = epoch_log(r, val).withColumn("attempt", F.lit(attempt))
    log.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{store}/epoch_log")
    rows = [row for state in r.states.values() for row in fitting.state_rows(run_id, state)]
    spark.createDataFrame(rows, fitting.STATE_SCHEMA).write.mode("append").parquet(states)
    return spark.read.parquet(f"{store}/epoch_log").filter(F.col("run_id") == run_id)


def restart_head_fit(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop a fit after some epochs, restart it from its stored state, and set an unbroken fit beside it."""
    data = materialize(embedding_splits(spark, data_dir), "embedding_split")
    store = output_dir(spark, "restarted_fit")
    whole = run_attempt(spark, data, store, "unbroken", prep.EPOCHS)
    run_attempt(spark, data, store, "stopped", stop_after)
    log = run_attempt(spark, data, store, "stopped", prep.EPOCHS, attempt=2)
    whole = whole.select("epoch", F.col("val_loss").alias("unbroken_val_loss"), F.col("val_accuracy").alias("unbroken_val_accuracy"))
    return log.join(whole, "epoch").select(
        "epoch", "attempt", "train_loss", "val_loss", "val_accuracy", "unbroken_val_loss", "unbroken_val_accuracy"
    )


def head_hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid of learning rates and optimizers fitted together, chosen on val accuracy.

    All six heads are fitted in the same passes over the data; each grid
    point's chosen epoch is scored on the test split once.
    """
    data = embedding_splits(spark, data_dir)
    grid = [fitting.HeadConfig(lr, opt) for lr in GRID_RATES for opt in GRID_OPTIMIZERS]
    _, heads, val, data = fit_and_report(spark, data, grid, "vec_id", "embedding", "grid_")
    run_ids = [f"grid_{i}" for i in range(len(grid))]
    best, by_run = best_val_epochs(head.evaluate_batches(val).collect(), run_ids, prep.EPOCHS)
    tests = {r["run_id"]: r for r in head.evaluate_batches(test_once(data, heads, best, "vec_id", "embedding")).collect()}
    rows = []
    for rid, c in zip(run_ids, grid):
        e = best[rid]
        acc = by_run[rid][e]["accuracy"] if e is not None else None
        t = tests.get(rid)
        rows.append([c.learning_rate, c.optimizer_name, e, acc, t["accuracy"] if t else None])
    order = sorted([r for r in rows if r[3] is not None], key=lambda r: (-r[3], r[0], 0 if r[1] == "Adam" else 1))
    chosen = (order[0][0], order[0][1]) if order else None
    out = [(r[0], r[1], r[2], r[3], r[4], (r[0], r[1]) == chosen) for r in rows]
    return spark.createDataFrame(
        out, "learning_rate double, optimizer_name string, best_epoch int, best_val_accuracy double, test_accuracy double, chosen boolean"
    )


def tweet_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = prep.tweet_examples(spark, data_dir).filter(F.col("label").isNotNull())
    ex = ex.select(F.col("ord").cast("long").alias("key"), "split", "label", "input_ids", "attention_mask")
    return add_hashed_features(ex, ["key", "split", "label"])


def classifier_run(spark: SparkSession, data: DataFrame, run_id: str, config, base: str,
                   epochs: int = prep.EPOCHS, dropout: float = 0.3, batches_per_epoch: int = 8) -> DataFrame:
    """Fit one head on (key, split, label, features) rows, choose on val, test once, store.

    Returns one row per epoch with train and val loss, val accuracy,
    is_best and, on the best row only, the test loss and accuracy. The
    batch log, the epoch log and the best epoch's weights with their val
    accuracy and loss are stored in the folder ``base``.
    """
    (r,), heads, val, data = fit_and_report(
        spark, data, [config], "key", "features", f"{run_id}#", batches_per_epoch=batches_per_epoch,
        epochs=epochs, dropout=dropout,
    )
    rid = f"{run_id}#0"
    best, by_run = best_val_epochs(head.evaluate_batches(val).collect(), [rid], epochs)
    best_e, vals = best[rid], by_run.get(rid, {})
    test = test_once(data, heads, best, "key", "features")
    test_row = head.evaluate_batches(test).first()
    write_batch_log(spark, f"{base}/batch_log", run_id, r, val=val, test=test)
    rows = []
    for e in r.train_loss:
        v = vals.get(e)
        is_best = e == best_e
        rows.append((
            e, r.train_loss[e], v["loss_row_mean"] if v else None, v["accuracy"] if v else None, is_best,
            test_row["loss_row_mean"] if is_best and test_row else None,
            test_row["accuracy"] if is_best and test_row else None,
        ))
    if best_e is not None:
        v = vals[best_e]
        stored = [(*row, v["accuracy"], v["loss_row_mean"]) for row in fitting.weights_rows(run_id, r) if row[1] == best_e]
        replace_partitions(spark.createDataFrame(stored, CHECKPOINT_SCHEMA), f"{base}/checkpoints", "run_id")
    log = spark.createDataFrame(
        rows, "epoch int, train_loss double, val_loss double, val_accuracy double, is_best boolean, test_loss double, test_accuracy double"
    )
    log.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").parquet(f"{base}/epoch_log")
    return spark.read.parquet(f"{base}/epoch_log").drop("run_id")


def fit_tweet_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier stage on the posts: word-mode examples, hashed features, fitted head.

    The best epoch (earliest highest val accuracy) is scored on test once,
    and its head weights are stored with their val accuracy and loss.
    """
    data = tweet_feature_table(spark, data_dir)
    return classifier_run(spark, data, "tweet_clf", fitting.HeadConfig(HEAD_RATE), output_dir(spark, "tweet_classifier"))
