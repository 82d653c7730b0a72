"""The published models and what they say: publication, batch predictions, and checks of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import binarize_label, post_day
from textloom.operators import head, runlog
from textloom.operators.comparison import compare_predictions
from textloom.operators.encoding import encode_fixed_length
from textloom.operators.features import add_hashed_features
from textloom.operators.splits import exact_split
from textloom.operators.tokenize import tokenize_bpe
from textloom.plans import models, prep, runs
from textloom.plans.corpus import index_daily
from textloom.session import materialize, output_dir, table
from textloom.sources.tables import read_store, replace_partitions

PUBLISHED_SCHEMA = "stage string, model string, run_id string, published_at timestamp_ntz, test_metric double, current boolean"
LAGS = range(-7, 8)


def publications(candidates: DataFrame) -> DataFrame:
    """Candidates that strictly beat every earlier one of their stage and model.

    ``candidates`` has stage, model, run_id, published_at and test_metric
    (a loss for mlm runs, an accuracy for clf runs). The last of them is
    the current one. There is one row per run, so the windows are small.
    """
    key = ["stage", "model"]
    score = F.when(F.col("stage") == "mlm", -F.col("test_metric")).otherwise(F.col("test_metric"))
    in_order = Window.partitionBy(*key).orderBy("published_at", "run_id")
    earlier = F.max("_score").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    best = candidates.withColumn("_score", score).withColumn("_earlier", earlier)
    best = best.filter(F.col("_earlier").isNull() | (F.col("_score") > F.col("_earlier")))
    current = F.lead("run_id").over(in_order).isNull()
    return best.select(*key, "run_id", "published_at", "test_metric", current.alias("current"))


def publish(spark: SparkSession, data_dir: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Publish finished runs in the folder ``store``; returns all publications and the current heads."""
    log, params = table(spark, data_dir, "batch_log"), table(spark, data_dir, "run_params")
    results = runs.run_results(spark, data_dir)
    checkpoints, _ = models.best_checkpoints(table(spark, data_dir, "head_weights"), results[0], params)
    checkpoints = materialize(checkpoints, "checkpoints")
    tested = runs.mlm_report(spark, data_dir, results).select("run_id", F.col("test_loss").alias("test_metric")).unionByName(
        runs.classifier_report(spark, data_dir, results)
        .join(checkpoints.select("run_id").distinct(), "run_id", "left_semi")
        .select("run_id", F.col("test_accuracy").alias("test_metric"))
    )
    finish = log.filter(F.col("split") == "test").groupBy("run_id").agg(F.max("ts").alias("published_at"))
    finished = tested.filter(F.col("test_metric").isNotNull() & ~F.isnan("test_metric")).join(finish, "run_id")
    finished = finished.join(params.select("run_id", "stage", "model"), "run_id")

    earlier = read_store(spark, f"{store}/publications", PUBLISHED_SCHEMA).drop("current")
    candidates = earlier.unionByName(finished.join(earlier, "run_id", "left_anti"))
    published = materialize(publications(candidates), "publications")
    replace_partitions(published, f"{store}/publications", "stage")

    # Only heads of newly published models are written; each replaces its model's earlier head.
    heads = f"{store}/heads"
    schema = f"model string, {models.CHECKPOINT_SCHEMA}"
    new = published.filter("current and stage = 'clf'").join(read_store(spark, heads, schema), ["model", "run_id"], "left_anti")
    replace_partitions(materialize(checkpoints.join(new.select("run_id", "model"), "run_id"), "new_heads"), heads, "model")
    return read_store(spark, f"{store}/publications", PUBLISHED_SCHEMA), read_store(spark, heads, schema)


def publish_best_models(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """History of published models: a run's model is published if it beats the one published before."""
    return publish(spark, data_dir, store or output_dir(spark, "published"))[0]


def published_head(spark: SparkSession, data_dir: str) -> list[tuple]:
    """The head of the best published classifier; empty if none is published."""
    published, heads = publish(spark, data_dir, output_dir(spark, "published"))
    best = published.filter("current and stage = 'clf'").orderBy(F.desc("test_metric"), "run_id").first()
    return list(head.collect_heads(heads.filter(F.col("run_id") == (best["run_id"] if best else None))))


def post_features(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], DataFrame]:
    """A function that adds to posts the features that heads read."""
    vocab, merges = table(spark, data_dir, "vocab"), table(spark, data_dir, "merges")

    def features(posts: DataFrame) -> DataFrame:
        keep = posts.columns
        ids = tokenize_bpe(posts, keep[0], "text", vocab, merges, keep_cols=keep)
        return add_hashed_features(encode_fixed_length(ids, "input_ids", prep.MAX_LEN), keep)

    return features


def published_classifier(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], DataFrame]:
    """A function that adds run_id, epoch, p_positive and pred of the best published classifier to posts.

    It gives no rows if no classifier is published. The model stays the same
    between calls.
    """
    chosen, features = published_head(spark, data_dir), post_features(spark, data_dir)

    def predict(posts: DataFrame) -> DataFrame:
        keep = posts.columns
        scored = head.score_heads(features(posts), chosen, keep, "features")
        p = 1 / (1 + F.exp(F.col("logit0") - F.col("logit1")))
        return scored.select(*keep, "run_id", "epoch", p.alias("p_positive"), "pred")

    return predict


def predict_posts(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    """``posts`` with run_id, epoch, p_positive and pred of the best published classifier."""
    return published_classifier(spark, data_dir)(posts)


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every post, labelled or not, by the best published classifier."""
    return materialize(predict_posts(spark, data_dir, table(spark, data_dir, "tweets").select("ids", "text")), "predictions")


def test_score_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test score of the published classifier by whether either stage was trained on the text."""
    clf = prep.tweets_split(spark, data_dir, ranked=False).withColumnRenamed("split", "clf_split")
    split = exact_split(clf, "ids", prep.MLM_SEEDS, tie_cols=prep.TWEET_TIES, copies=True, ranked=False)
    label = binarize_label(F.col("sentiment"))
    # Posts with the same text get the same prediction, so each text is scored once.
    texts = split.filter(F.length("text") > 0).groupBy("text").agg(
        F.count_if((F.col("clf_split") == "test") & (label == 1)).alias("positives"),
        F.count_if((F.col("clf_split") == "test") & (label == 0)).alias("negatives"),
        F.max(F.col("split") == "train").alias("seen_by_mlm"), F.max(F.col("clf_split") == "train").alias("seen_by_clf"),
    )
    scored = predict_posts(spark, data_dir, texts.filter("positives + negatives > 0"))
    by_label = F.array(*[F.struct(F.lit(k).alias("label"), F.col(n).alias("n")) for k, n in ((1, "positives"), (0, "negatives"))])
    rows = scored.select("seen_by_mlm", "seen_by_clf", "p_positive", "pred", F.inline(by_label)).filter("n > 0")
    loss = -F.log(F.when(F.col("label") == 1, F.col("p_positive")).otherwise(1 - F.col("p_positive")))
    return rows.groupBy("seen_by_mlm", "seen_by_clf").agg(
        F.sum("n").alias("rows"),
        (F.lit(100.0) * F.sum(F.when(F.col("pred") == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"),
        (F.sum(loss * F.col("n")) / F.sum(F.when(loss.isNotNull(), F.col("n")))).alias("loss"),
    )


def challenger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each other stored head beats the published classifier on the test posts by more than chance.

    Both heads are scored on the same posts; posts equal in all columns count
    once. There are no rows without a published classifier or test posts.
    """
    published = published_head(spark, data_dir)
    test = prep.tweets_split(spark, data_dir, ranked=False).filter("split = 'test'").select(*prep.TWEET_COLS).dropDuplicates()
    labelled = test.select("text", binarize_label(F.col("sentiment")).alias("label")).filter("label is not null")
    features = post_features(spark, data_dir)(labelled).select("label", "features")
    scored = head.score_heads(features, published, ["label", "features"], "features")
    posts = materialize(scored.select("label", "features", F.col("pred").alias("published_pred")), "published_predictions")
    challengers = (h for h in head.collect_heads(table(spark, data_dir, "head_weights")) if h[:2] not in [p[:2] for p in published])
    return compare_predictions(head.score_heads(posts, challengers, ["label", "published_pred"], "features"))


def mood_index_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the posts' predicted daily mood with the mood index some days later or earlier.

    A positive lag means that the posts come first.
    """
    posts = table(spark, data_dir, "tweets").select(*prep.TWEET_COLS).dropDuplicates()
    scored = predict_posts(spark, data_dir, posts.select("date", "text"))
    mood = scored.groupBy(post_day(F.col("date")).alias("day")).agg(F.avg("p_positive").alias("mood"))
    lags = spark.createDataFrame([(lag,) for lag in LAGS], "lag int")
    moods = mood.filter(F.col("day").isNotNull()).withColumn("lag", F.explode(F.array(*map(F.lit, LAGS))))
    pairs = moods.withColumn("day", F.date_add("day", F.col("lag"))).join(index_daily(spark, data_dir).select("day", "score"), "day")
    per_lag = pairs.groupBy("lag").agg(
        F.count("score").alias("days"), F.corr("mood", F.col("score").cast("double")).alias("r"),
        (F.min("mood") < F.max("mood")).alias("_moves"), (F.min("score") < F.max("score")).alias("_index_moves"),
    )
    r = F.when(F.col("_moves") & F.col("_index_moves"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    return lags.join(per_lag, "lag", "left").select("lag", F.coalesce("days", F.lit(0)).cast("long").alias("days"), r.alias("correlation"))
