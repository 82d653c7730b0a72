"""Corpus profiling jobs over the labelled posts and the mood index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import post_day, words
from textloom.plans.prep import TWEET_COLS, tweets_split
from textloom.session import materialize, output_dir, table
from textloom.sources import index_feed as feed_ops
from textloom.sources.tables import read_store, replace_partitions


def _scoped(df: DataFrame, *aggs) -> DataFrame:
    """Aggregate over all rows (scope 'all') and per stored sentiment ('label')."""
    g = df.rollup("sentiment").agg(*aggs, F.grouping("sentiment").alias("_g"))
    return g.withColumn("scope", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("label"))).drop("_g")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids, longest text and empty texts, overall and per sentiment."""
    tw = table(spark, data_dir, "tweets")
    g = _scoped(
        tw,
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ids").alias("distinct_ids"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
        F.count_if(F.length("text") == 0).alias("empty_texts"),
    )
    return g.select("scope", "sentiment", "rows", "distinct_ids", "max_chars", "empty_texts")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids whose rows disagree on sentiment or text."""
    tw = table(spark, data_dir, "tweets")
    g = tw.groupBy("ids").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("sentiment")).alias("labels"),
        (F.countDistinct("text") + F.max(F.col("text").isNull().cast("int"))).alias("texts"),
    )
    return g.filter((F.size("labels") > 1) | (F.col("texts") > 1)).select(
        "ids", "rows", "labels", F.col("texts").cast("long")
    )


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 text lengths, overall and per sentiment."""
    tw = table(spark, data_dir, "tweets").filter(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], 10000)
    g = _scoped(tw, F.count(F.lit(1)).alias("rows"), F.max(F.length("text")).cast("int").alias("max_chars"), q.alias("_q"))
    return g.select(
        "scope", "sentiment", "rows", "max_chars",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences (exact) and distinct words (HyperLogLog) per classifier split.

    Words are counted inside the scan stage; only sketches are shuffled.
    """
    s = tweets_split(spark, data_dir).select("split", F.explode_outer(words(F.col("text"))).alias("w"))
    g = s.groupBy("split").agg(F.count("w").alias("words"), F.hll_sketch_agg("w", F.lit(16)).alias("_sketch"))
    scopes = g.select(F.explode(F.array("split", F.lit("all"))).alias("split"), "words", "_sketch")
    return scopes.groupBy("split").agg(
        F.sum("words").cast("long").alias("words"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("distinct_words"),
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent training words with their counts.

    Counts are exact (map-side combined word counts, well inside the
    allowed error); the top ``k`` is taken per partition and merged, with
    no global sort of the vocabulary.
    """
    s = tweets_split(spark, data_dir).filter(F.col("split") == "train")
    counts = s.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    top = counts.orderBy(F.col("count_estimate").desc(), F.col("word")).limit(k)
    w = Window.orderBy(F.col("count_estimate").desc(), F.col("word"))
    return top.select("word", "count_estimate", F.row_number().over(w).cast("int").alias("rank"))


def index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed_ops.parse_records(table(spark, data_dir, "index_feed"))
    return feed_ops.daily_from_records(recs)


def index_feed_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Daily mood table from the stored index responses, newest fetch winning.

    The daily rows are upserted into the table kept in the folder ``store``,
    one row per day; skipped fetches and dropped records are counted next to
    it.
    """
    feed = table(spark, data_dir, "index_feed")
    recs = feed_ops.parse_records(feed)
    daily = feed_ops.daily_from_records(recs)
    base = store or output_dir(spark, "index_daily")
    days = f"{base}/days"
    merged = feed_ops.upsert_daily(read_store(spark, days, feed_ops.DAILY_SCHEMA), daily)
    merged = materialize(merged.withColumn("year", F.year("day")), "index_daily_merged")
    replace_partitions(merged, days, "year")
    feed_ops.load_counts(feed, recs).write.mode("append").parquet(f"{base}/_load_counts")
    return read_store(spark, days, feed_ops.DAILY_SCHEMA)


def daily_sentiment(tweets: DataFrame) -> DataFrame:
    """Positive, negative and neutral posts per day written in the date text."""
    d = tweets.select(*TWEET_COLS).dropDuplicates().withColumn("day", post_day(F.col("date")))
    g = d.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_if(F.col("sentiment") == 4).alias("positives"),
        F.count_if(F.col("sentiment") == 0).alias("negatives"),
        F.count_if(F.col("sentiment") == 2).alias("neutrals"),
    )
    return g.withColumn(
        "positive_share",
        F.when(F.col("positives") + F.col("negatives") > 0,
               F.lit(100.0) * F.col("positives") / (F.col("positives") + F.col("negatives"))),
    )


def daily_sentiment_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of positive posts next to that day's mood index."""
    s = daily_sentiment(table(spark, data_dir, "tweets"))
    idx = index_daily(spark, data_dir).select("day", F.col("score").alias("index_score"), F.col("band").alias("index_band"))
    return s.join(idx, "day", "left").select(
        "day", "positives", "negatives", "neutrals", "positive_share", "index_score", "index_band"
    )
